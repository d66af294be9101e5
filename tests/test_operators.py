"""Operators against brute force and known values."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import geo
from tessera.functions.json_objects import nested_object_entries, object_entries
from tessera.functions.numeric import int_div
from tessera.operators.constraints import conflicting_keys, missing_references
from tessera.operators.fold import ordered_fold
from tessera.operators.keys import continue_sequence, dense_ids
from tessera.operators.pairs import pair_counts
from tessera.operators import pairs, spatial
from tessera.operators.spatial import nearest_positions, points_in_polygons
from tessera.plans.delivery import dish_companions
from tessera.sources.csv_files import read_csv


def test_dense_ids_follow_the_order_without_gaps(spark):
    df = spark.createDataFrame([(f"k{i:03d}",) for i in random.Random(3).sample(range(500), 200)], "k string")
    rows = dense_ids(df, ["k"], partitions=7).collect()
    ordered = sorted(rows, key=lambda r: r.k)
    assert [r.id for r in ordered] == list(range(1, 201))


def test_sequence_continues_after_stored_keys(spark):
    stored = spark.createDataFrame([(5,), (9,)], "id long")
    new = spark.createDataFrame([(30, "b"), (10, "a"), (20, "a")], "seq long, v string")
    got = sorted((r.seq, r.id) for r in continue_sequence(new, stored, "id", ["seq"]).collect())
    assert got == [(10, 10), (20, 11), (30, 12)]
    empty = spark.createDataFrame([], "id long")
    assert sorted(r.id for r in continue_sequence(new, empty, "id", ["seq"]).collect()) == [1, 2, 3]


def test_conflicts_ignore_exact_repeats(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "a"), (2, "b")], "k long, v string")
    assert [(r.k, r.n) for r in conflicting_keys(df, ["k"]).collect()] == [(2, 2)]


def test_missing_references_label_each_side(spark):
    child = spark.createDataFrame([(1, 1), (9, 1), (1, 9), (9, 9), (None, None)], "a long, b long")
    pa = spark.createDataFrame([(1,)], "id long")
    got = sorted((r.a, r.b, r.missing) for r in missing_references(
        child, {"left": ("a", pa, "id"), "right": ("b", pa, "id")}).collect())
    assert got == [(1, 9, "right"), (9, 1, "left"), (9, 9, "both")]


def test_integer_division_truncates_toward_zero(spark):
    row = spark.range(1).select(int_div(F.lit(1250), 100).alias("a"), int_div(F.lit(-1250), 100).alias("b"),
                                int_div(F.lit(199), 100).alias("c")).collect()[0]
    assert (row.a, row.b, row.c) == (12, -12, 1)


def test_json_objects_keep_the_last_repeated_key(spark):
    df = spark.createDataFrame([('{"a": {"x": 1, "x": 2}, "b": {"y": 3}, "a": {"z": 4.5}}',)], "j string")
    top = df.select(object_entries("j").alias("e")).collect()[0].e
    assert [e.key for e in top] == ["b", "a"]
    nested = df.select(F.explode(nested_object_entries("j")).alias("e")).select("e.key", F.explode("e.value")).collect()
    assert sorted((r.key, r.col.key, r.col.value) for r in nested) == [("a", "z", "4.5"), ("b", "y", "3")]


@pytest.mark.parametrize("a,b,metres", [
    ((0.0, 0.0), (1.0, 1.0), 156899.568),
    ((37.6, 55.7), (37.6, 55.7), 0.0),
    ((144 + 25 / 60 + 29.52440 / 3600, -(37 + 57 / 60 + 3.72030 / 3600)),
     (143 + 55 / 60 + 35.38390 / 3600, -(37 + 39 / 60 + 10.15610 / 3600)), 54972.271),
])
def test_geodesic_distance_matches_known_values(spark, a, b, metres):
    df = spark.createDataFrame([(a[0], a[1], b[0], b[1])], "x1 double, y1 double, x2 double, y2 double")
    got = df.select(geo.geodesic_distance("x1", "y1", "x2", "y2").alias("d")).collect()[0].d
    assert got == pytest.approx(metres, rel=1e-7, abs=1e-6)


def test_nearest_positions_equal_brute_force(spark):
    rnd = random.Random(7)
    pts = [(rnd.choice(["a", "b"]), round(37.3 + rnd.random() * 0.6, 4), round(55.5 + rnd.random() * 0.4, 4))
           for _ in range(120)]
    pts += [("c", 37.5, 55.6)]
    df = spark.createDataFrame(pts, "g string, lon double, lat double").distinct()
    got = {(r.g, r.lon, r.lat): r.dist for r in nearest_positions(df, "g", "lon", "lat").collect()}
    a, b = df.alias("a"), df.select(F.col("g").alias("g2"), F.col("lon").alias("lon2"), F.col("lat").alias("lat2"))
    brute = (a.join(b, (F.col("g") == F.col("g2")) & ((F.col("lon") != F.col("lon2")) | (F.col("lat") != F.col("lat2"))))
             .groupBy("g", "lon", "lat").agg(F.min(geo.geodesic_distance("lon", "lat", "lon2", "lat2")).alias("d")))
    want = {(r.g, r.lon, r.lat): r.d for r in brute.collect()}
    assert set(got) == set(want)
    assert all(math.isclose(got[k], want[k], rel_tol=1e-9) for k in want)


def test_a_dense_cluster_gets_a_finer_first_grid_and_exact_answers(spark):
    rnd = random.Random(11)
    cluster = {("a", 37.5 + i * 1e-6, 55.6 + j * 1e-6) for i in range(20) for j in range(20)}
    spread = {("a", round(37.3 + rnd.random() * 0.6, 4), round(55.5 + rnd.random() * 0.4, 4)) for _ in range(60)}
    df = spark.createDataFrame(sorted(cluster | spread), "g string, lon double, lat double")
    cell, _ = spatial._grid_start(df, "g", "lon", "lat")
    assert spatial._fullest_cell(df, "g", "lon", "lat", cell) <= spatial.CELL_CAPACITY
    got = {(r.g, r.lon, r.lat): r.dist for r in nearest_positions(df, "g", "lon", "lat").collect()}
    a, b = df.alias("a"), df.select(F.col("g").alias("g2"), F.col("lon").alias("lon2"), F.col("lat").alias("lat2"))
    brute = (a.join(b, (F.col("g") == F.col("g2")) & ((F.col("lon") != F.col("lon2")) | (F.col("lat") != F.col("lat2"))))
             .groupBy("g", "lon", "lat").agg(F.min(geo.geodesic_distance("lon", "lat", "lon2", "lat2")).alias("d")))
    want = {(r.g, r.lon, r.lat): r.d for r in brute.collect()}
    assert set(got) == set(want)
    assert all(math.isclose(got[k], want[k], rel_tol=1e-9) for k in want)


def test_closest_positions_are_the_nearest_of_all(spark):
    rnd = random.Random(12)
    for n in (2, 3, 400):
        rows = [(rnd.choice("ab") if n > 3 else "a", 37 + rnd.random(), 55 + rnd.random()) for _ in range(n)]
        df = spark.createDataFrame(rows, "g string, lon double, lat double")
        near = nearest_positions(df, "g", "lon", "lat").collect()
        least = min(r.dist for r in near)
        assert sorted(map(tuple, spatial.closest_positions(df, "g", "lon", "lat").collect())) == sorted(tuple(r) for r in near if r.dist == least)
    assert spatial.closest_positions(df.limit(1), "g", "lon", "lat").count() == 0


def test_point_in_polygon_with_a_hole(spark):
    outer = [{"lon": 0.0, "lat": 0.0}, {"lon": 4.0, "lat": 0.0}, {"lon": 4.0, "lat": 4.0}, {"lon": 0.0, "lat": 4.0}]
    hole = [{"lon": 1.0, "lat": 1.0}, {"lon": 2.0, "lat": 1.0}, {"lon": 2.0, "lat": 2.0}, {"lon": 1.0, "lat": 2.0}]
    polys = spark.createDataFrame([("ring", [outer, hole])],
                                  "name string, rings array<array<struct<lon:double,lat:double>>>")
    pts = spark.createDataFrame([(1, 0.5, 0.5), (2, 1.5, 1.5), (3, 3.0, 3.0), (4, 4.0, 2.0), (5, 9.0, 9.0)],
                                "id int, lon double, lat double")
    got = {r.id: r.name for r in points_in_polygons(pts, "lon", "lat", polys, "rings", ["name"]).collect()}
    assert got == {1: "ring", 2: None, 3: "ring", 4: None, 5: None}


def test_ordered_fold_equals_a_plain_loop(spark):
    rnd = random.Random(11)
    reqs = [(rnd.choice("abc"), i, rnd.randint(-20, 20)) for i in range(60)]
    start = {"a": 1000, "b": 700, "c": 5000}
    df = spark.createDataFrame(reqs, "k string, seq long, v int")
    init = spark.createDataFrame(list(start.items()), "k string, s int")
    out = ordered_fold(df, "k", "seq", "v", init, "s", lambda cur, v: cur + v * 2)
    got = {(r.k, r.seq): (r.old, r.new) for r in out.collect()}
    state = dict(start)
    for k, seq, v in reqs:
        assert got[(k, seq)] == (state[k], state[k] + 2 * v)
        state[k] += 2 * v


def test_a_key_listed_twice_folds_once_per_listing_in_order(spark):
    reqs = [("a", i, i % 7 - 3) for i in range(500)] + [("b", 1000, 5), ("z", 1, 9)]
    df = spark.createDataFrame(reqs, "k string, seq long, v int").repartition(7)
    init = spark.createDataFrame([("a", 100), ("a", 900), ("b", None)], "k string, s int")
    out = ordered_fold(df, "k", "seq", "v", init, "s", lambda cur, v: max(cur * 2 // 2 + v, 0))
    chains = {}
    for r in out.orderBy("k", "seq").collect():
        chains.setdefault((r.k, r.seq), []).append((r.old, r.new))
    for start in (100, 900):
        state = start
        for _, seq, v in reqs[:500]:
            new = max(state + v, 0)
            assert (state, new) in chains[("a", seq)]
            state = new
    assert all(len(v) == 2 for k, v in chains.items() if k[0] == "a")
    assert chains[("b", 1000)] == [(None, None)]
    assert not any(k[0] == "z" for k in chains)


def test_pair_counts_of_small_and_huge_groups_equal_brute_force(spark):
    from itertools import combinations
    groups = {1: range(90), 2: range(40, 130), 3: [5], 4: [5, 77], 5: [77, 5, 101]}
    rows = spark.createDataFrame([(g, i) for g, items in groups.items() for i in items], "g long, i long")
    want = Counter(pair for items in groups.values() for pair in combinations(sorted(items), 2))
    for block in (16, 500):
        assert {(r.a, r.b): r.together for r in pair_counts(rows, "g", "i", block).collect()} == want
    assert pair_counts(rows.where("g = 0"), "g", "i").count() == 0


def test_tasks_of_dish_companions_grow_with_the_pairs(spark, monkeypatch):
    monkeypatch.setattr(pairs, "ROWS_PER_TASK", 20)
    items = spark.createDataFrame([(order, dish) for order in (1, 1, 2) for dish in range(60)], "order_id long, item long")
    dishes = spark.range(60).withColumnRenamed("id", "object_id")
    found = dish_companions(items, dishes)
    plan = found._jdf.queryExecution().toString()
    tasks = 2 * (60 * 59 // 2) // 20
    for keys in (r"_group#\d+L?, _i#\d+, _j#\d+", r"a#\d+L?", r"b#\d+L?"):
        assert re.search(rf"hashpartitioning\({keys}, {tasks}\)", plan), keys
    assert {(r.item, r.rank): (r.companion, r.together, r.share) for r in found.where("item < 2").collect()} == {
        (item, rank): (other, 2, 1.0) for item in (0, 1) for rank, other in enumerate([1 - item, 2, 3], 1)}


def test_polygons_of_very_different_sizes_equal_brute_force(spark):
    rnd = random.Random(4)
    boxes = [("country", -20.0, -20.0, 40.0), *((f"b{i}", rnd.uniform(-1, 1), rnd.uniform(-1, 1), 10 ** rnd.uniform(-4, 0)) for i in range(60))]
    rows = [(n, [[{"lon": x, "lat": y}, {"lon": x + s, "lat": y}, {"lon": x + s, "lat": y + s}, {"lon": x, "lat": y + s}]]) for n, x, y, s in boxes]
    polygons = spark.createDataFrame(rows, "name string, rings array<array<struct<lon:double,lat:double>>>")
    points = [(i, rnd.uniform(-1.5, 1.5), rnd.uniform(-1.5, 1.5)) for i in range(300)] + [(900, 99.0, 0.0), (901, 99.0, 0.0), (902, None, 0.0)]
    found = points_in_polygons(spark.createDataFrame(points, "id int, lon double, lat double"), "lon", "lat", polygons, "rings", ["name"])
    want = {(i, n) for i, x, y in points if x is not None for n, x0, y0, s in boxes if x0 < x < x0 + s and y0 < y < y0 + s}
    assert {(r.id, r.name) for r in found.collect()} == want | {(900, None), (901, None), (902, None)}
    assert spatial.bounding_cells(polygons, "rings").count() <= 4 * len(boxes)
    assert points_in_polygons(spark.createDataFrame(points, "id int, lon double, lat double"), "lon", "lat",
                              polygons.limit(0), "rings", ["name"]).where("name IS NULL").count() == len(points)


def test_csv_tells_quoted_null_from_null(spark, tmp_path):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("a", T.StringType()), T.StructField("b", T.StringType())])
    (tmp_path / "a.csv").write_text('id,a,b\n1,null,"null"\n2,"null","null"\n3,"x,""null"",y",\n4, null,"nullx"\n')
    want = [(1, None, "null"), (2, "null", "null"), (3, 'x,"null",y', None), (4, " null", "nullx")]
    assert sorted(map(tuple, read_csv(spark, str(tmp_path), schema).collect())) == want
    (tmp_path / "b.csv").write_text('id,a,b\r\n5,"two\nlines, ""null""","null"\r\nnull,null,z\r\n')
    rows = read_csv(spark, str(tmp_path), schema).collect()
    assert {tuple(r) for r in rows} == {*want, (5, 'two\nlines, "null"', "null"), (None, None, "z")} and len(rows) == 6
    (tmp_path / "c.csv").write_text("id,a,b\nsix,a,b\n")
    with pytest.raises(Exception, match="MALFORMED|FAILFAST"):
        read_csv(spark, str(tmp_path), schema).collect()
