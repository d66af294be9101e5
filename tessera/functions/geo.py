"""Geodesy and planar geometry as native Spark expressions.

* ``geodesic_distance`` -- metres between two WGS84 points on the ellipsoid
  (Vincenty's inverse formula, stepped with ``aggregate`` so the whole
  computation stays in the JVM and each term is built once).
* ``point_in_polygon`` -- even-odd rule over all rings of a polygon, with
  points on an edge treated as outside (strict interior).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import col_

# WGS84 ellipsoid: semi-major axis in metres and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = WGS84_A * (1 - WGS84_F)


def _let(values: dict[str, str], body: str, var: str) -> str:
    """SQL text binding ``values`` once as struct ``var`` for ``body``.

    An ``aggregate`` over a one-element array, so each bound expression
    appears once in the plan however often ``body`` uses it.
    """
    fields = ", ".join(f"'{k}', {v}" for k, v in values.items())
    return f"aggregate(array(0), named_struct({fields}), ({var}, _i) -> {var}, {var} -> {body})"


def _terms(lam: str, body: str, level: str) -> str:
    """Vincenty's per-step terms for longitude difference ``lam``; ``body`` sees struct ``x{level}``."""
    x = f"x{level}"
    w, v, u, t = f"w{level}", f"v{level}", f"u{level}", f"t{level}"
    with_c2m = _let({"ss": f"{w}.ss", "cs": f"{w}.cs", "sig": f"{w}.sig", "sa": f"{w}.sa", "c2a": f"{w}.c2a",
                     "c2m": f"CASE WHEN {w}.c2a = 0 THEN 0D ELSE {w}.cs - 2 * c.su1 * c.su2 / {w}.c2a END"},
                    body, x)
    with_c2a = _let({"ss": f"{v}.ss", "cs": f"{v}.cs", "sig": f"{v}.sig", "sa": f"{v}.sa",
                     "c2a": f"1 - {v}.sa * {v}.sa"}, with_c2m, w)
    with_sigma = _let({"ss": f"{u}.ss", "cs": f"{u}.cs", "sig": f"atan2({u}.ss, {u}.cs)",
                       "sa": f"CASE WHEN {u}.ss = 0 THEN 0D ELSE c.cu1 * c.cu2 * {u}.sl / {u}.ss END"},
                      with_c2a, v)
    with_sin_sigma = _let({"sl": f"{t}.sl",
                           "ss": f"sqrt(power(c.cu2 * {t}.sl, 2) + power(c.cu1 * c.su2 - c.su1 * c.cu2 * {t}.cl, 2))",
                           "cs": f"c.su1 * c.su2 + c.cu1 * c.cu2 * {t}.cl"}, with_sigma, u)
    return _let({"sl": f"sin({lam})", "cl": f"cos({lam})"}, with_sin_sigma, t)


def _vincenty_sql(lon1: str, lat1: str, lon2: str, lat2: str, iterations: int) -> str:
    f = repr(WGS84_F)
    rad = repr(math.pi / 180.0)
    a2, b2, b = repr(WGS84_A ** 2), repr(WGS84_B ** 2), repr(WGS84_B)
    new_lam = (f"c.L + (1 - k.C) * {f} * xs.sa * (xs.sig + k.C * xs.ss * "
               f"(xs.c2m + k.C * xs.cs * (-1 + 2 * xs.c2m * xs.c2m)))")
    step_body = "named_struct('c', c, 'lam', " + _let(
        {"C": f"{f} / 16 * xs.c2a * (4 + {f} * (4 - 3 * xs.c2a))"}, new_lam, "k") + ")"
    step = _terms("st.lam", step_body, "s")
    metres = _let({"uu": f"xf.c2a * ({a2} - {b2}) / {b2}"}, _let(
        {"A": "1 + q.uu / 16384 * (4096 + q.uu * (-768 + q.uu * (320 - 175 * q.uu)))",
         "B": "q.uu / 1024 * (256 + q.uu * (-128 + q.uu * (74 - 47 * q.uu)))"},
        f"CASE WHEN xf.ss = 0 THEN 0D ELSE {b} * k.A * (xf.sig - k.B * xf.ss * (xf.c2m + k.B / 4 * "
        f"(xf.cs * (-1 + 2 * xf.c2m * xf.c2m) - k.B / 6 * xf.c2m * (-3 + 4 * xf.ss * xf.ss) "
        f"* (-3 + 4 * xf.c2m * xf.c2m)))) END", "k"), "q")
    finish = _terms("st.lam", metres, "f")
    consts = _let({"u1": f"atan((1 - {f}) * tan(`{lat1}` * {rad}))", "u2": f"atan((1 - {f}) * tan(`{lat2}` * {rad}))",
                   "L": f"(`{lon2}` - `{lon1}`) * {rad}"},
                  "named_struct('L', g.L, 'su1', sin(g.u1), 'cu1', cos(g.u1), 'su2', sin(g.u2), 'cu2', cos(g.u2))", "g")
    init = _let({"c": consts}, "named_struct('c', h.c, 'lam', h.c.L)", "h")
    step_fn = f"(st, _n) -> {_bind_c(step)}"
    finish_fn = f"st -> {_bind_c(finish)}"
    return f"aggregate(sequence(1, {iterations}), {init}, {step_fn}, {finish_fn})"


def _bind_c(body: str) -> str:
    """Evaluate ``body`` with ``c`` bound to the constants struct ``st.c``."""
    return f"aggregate(array(0), st.c, (c, _i) -> c, c -> {body})"


def geodesic_distance(lon1: str, lat1: str, lon2: str, lat2: str, iterations: int = 8) -> Column:
    """Ellipsoidal distance in metres between two WGS84 points (named columns); 0 for equal points.

    Vincenty's inverse formula with a fixed number of steps, which reaches
    sub-millimetre accuracy at city and country scale. Nearly antipodal
    points, where the method does not converge, are not supported. The
    expression is written once as SQL text so building it costs one call.
    """
    return F.expr(_vincenty_sql(lon1, lat1, lon2, lat2, iterations))


def add_geodesic_distance(df: DataFrame, lon1: str, lat1: str, lon2: str, lat2: str,
                          out: str = "dist") -> DataFrame:
    """``df`` with ``out`` = ``geodesic_distance`` of the two points."""
    return df.withColumn(out, geodesic_distance(lon1, lat1, lon2, lat2))


def metres_per_degree_lower_bound(abs_lat_deg) -> Column:
    """A lower bound of the metres covered by one degree near latitude ``abs_lat_deg``.

    Takes the smaller of the shortest meridian degree (at the equator) and a
    parallel degree at that latitude, less 1% for the geodesic shortcut.
    """
    phi = F.least(col_(abs_lat_deg), F.lit(89.9)) * (math.pi / 180.0)
    e2 = WGS84_F * (2 - WGS84_F)
    parallel = (math.pi / 180.0) * WGS84_A * F.cos(phi) / F.sqrt(1 - e2 * F.sin(phi) ** 2)
    meridian_min = (math.pi / 180.0) * WGS84_A * (1 - e2)
    return F.least(parallel, F.lit(meridian_min)) * 0.99


def ring_edges(ring: Column) -> Column:
    """Edges ``{a, b}`` of a ring of ``{lon, lat}`` points, closing it back to the start."""
    n = F.size(ring)
    return F.transform(ring, lambda p, i: F.struct(
        p.alias("a"), F.element_at(ring, ((i + 1) % n) + 1).alias("b")))


def point_in_polygon(lon, lat, rings, eps: float = 1e-12) -> Column:
    """True when the point lies strictly inside the polygon given as a list of rings.

    Even-odd crossings over the edges of every ring, so holes work; a point
    on any edge or vertex is not inside.
    """
    x, y = col_(lon), col_(lat)
    edges = F.flatten(F.transform(col_(rings), ring_edges))

    def step(acc, e):
        xa, ya, xb, yb = e["a"]["lon"], e["a"]["lat"], e["b"]["lon"], e["b"]["lat"]
        cross = (xb - xa) * (y - ya) - (yb - ya) * (x - xa)
        on_edge = ((F.abs(cross) <= eps) & (x >= F.least(xa, xb)) & (x <= F.greatest(xa, xb))
                   & (y >= F.least(ya, yb)) & (y <= F.greatest(ya, yb)))
        straddles = (ya > y) != (yb > y)
        crosses = F.when(straddles, x < (xb - xa) * (y - ya) / (yb - ya) + xa).otherwise(F.lit(False))
        return F.struct(
            (acc["n"] + F.when(crosses, 1).otherwise(0)).alias("n"),
            (acc["edge"] | on_edge).alias("edge"))

    init = F.struct(F.lit(0).alias("n"), F.lit(False).alias("edge"))
    return F.aggregate(edges, init, step, lambda acc: (acc["n"] % 2 == 1) & ~acc["edge"])
