"""Time tracking and payroll: rate changes, project closing, work logging, salaries.

The routines of the source system work one call at a time. Here each takes
a whole table of requests: requests that would have raised an error come
back as rejected rows with a reason, and the rest are applied together.
Requests that depend on earlier ones (rate changes to one employee, a second
close of one project) keep their order through a sequence number.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.dates import as_date
from tessera.functions.numeric import fail_if, int_div, round_int
from tessera.operators.constraints import missing_references
from tessera.operators.fold import ordered_fold
from tessera.operators.keys import continue_sequence
from tessera.session import work_path
from tessera.sources import load
from tessera.sources.sinks import append_rows, materialize, rewrite_changed, store_and_reload, write_table

# Lowest hourly rate a percentage change may produce.
RATE_FLOOR = 500
# Monthly hours paid at the base rate; hours above are paid at OVERTIME_FACTOR.
MONTH_HOURS = 160
OVERTIME_FACTOR = 1.25
# Start date of every employee's first rate history row.
HISTORY_SEED_DATE = dt.date(2020, 12, 26)
# Work log limits: allowed hours per entry, review above this many, review when older than this many days.
MIN_HOURS, MAX_HOURS, REVIEW_HOURS, REVIEW_AGE_DAYS = 1, 24, 16, 7
# Bonus hours per member on closing are capped here; 0.75 of the unspent estimate is shared.
BONUS_CAP, BONUS_SHARE = 16, 0.75

REQUEST_SCHEMA = "array<struct<employee_id:string,rate_change:string>>"
_BATCH_SHIFT = 1 << 32


# --- rate changes -----------------------------------------------------------------------------


def rate_requests(batches: DataFrame, batch_col: str = "batch", json_col: str = "requests") -> DataFrame:
    """Request rows ``seq, employee_id, rate_change`` from JSON array texts.

    Each batch row holds one JSON array of ``{employee_id, rate_change}``;
    request order is batch order, then position in the array. Numbers
    written as text (``"10"``) are read as numbers.
    """
    items = batches.select(F.col(batch_col).cast("long").alias("_b"),
                           F.posexplode(F.from_json(F.col(json_col), REQUEST_SCHEMA)).alias("_pos", "_r"))
    return items.select((F.col("_b") * _BATCH_SHIFT + F.col("_pos")).alias("seq"),
                        F.col("_r.employee_id").alias("employee_id"),
                        F.col("_r.rate_change").cast("int").alias("rate_change"))


def changed_rate(rate: int, change: int | None) -> int | None:
    """``(rate div 100) * (100 + change)``, at least the floor; NULL when the change is NULL.

    ``div`` truncates toward zero. Applied to one request at a time by the
    ordered fold, since each result is the next request's rate.
    """
    if change is None:
        return None
    hundreds = abs(rate) // 100 if rate >= 0 else -(abs(rate) // 100)
    return max(hundreds * (100 + change), RATE_FLOOR)


def rate_changes(employees: DataFrame, requests: DataFrame) -> DataFrame:
    """One change row per applied request: ``employee_id, seq, old_rate, new_rate``.

    Requests for one employee compound in ``seq`` order; unknown ids change nothing.
    """
    steps = ordered_fold(requests.select(F.col("employee_id").alias("id"), "seq", "rate_change"),
                         "id", "seq", "rate_change", employees.select("id", "rate"), "rate", changed_rate)
    return steps.select(F.col("id").alias("employee_id"), "seq",
                        F.col("old").cast("int").alias("old_rate"), F.col("new").cast("int").alias("new_rate"))


def apply_rate_changes(employees: DataFrame, changes: DataFrame) -> DataFrame:
    """Employees with the rate after their last change (others unchanged)."""
    last = changes.groupBy("employee_id").agg(F.max_by("new_rate", "seq").alias("_new"))
    return (employees.join(last, employees["id"] == last["employee_id"], "left")
                     .select("id", "name", F.when(F.col("employee_id").isNotNull(), F.col("_new"))
                             .otherwise(F.col("rate")).cast("int").alias("rate")))


def update_rates(spark: SparkSession, employees: DataFrame, batches: DataFrame, out_dir: str) -> DataFrame:
    """Apply the request batches, write the new employees snapshot and the change rows."""
    changes = store_and_reload(spark, rate_changes(employees, rate_requests(batches)), f"{out_dir}/rate_changes")
    return store_and_reload(spark, apply_rate_changes(employees, changes), f"{out_dir}/employees")


def index_salary(employees: DataFrame, p: int = 22) -> DataFrame:
    """Raise every rate by ``p`` percent, ``p + 2`` for rates below the current average."""
    avg = employees.agg(F.avg("rate").alias("_avg"))
    base = int_div(F.col("rate"), 100)
    new = F.when(F.col("rate") < F.col("_avg"), base * (102 + p)).otherwise(base * (100 + p))
    return employees.crossJoin(F.broadcast(avg)).select("id", "name", new.cast("int").alias("rate"))


# --- rate history -----------------------------------------------------------------------------


def project_cost(logs: DataFrame, history: DataFrame) -> DataFrame:
    """Monthly hours and labour cost per project, each hour at the employee's rate on the day of work.

    ``history`` has ``employee_id, rate, from_date``, at most one rate per employee and day. Hours of
    unknown employees, NULL rates and days before the first entry are counted apart.
    """
    periods = history.distinct().withColumn(
        "_until", F.lead("from_date").over(Window.partitionBy("employee_id").orderBy("from_date")))
    worked = logs.groupBy("project_id", "employee_id", "work_date").agg(F.sum("work_hours").alias("_hours")).alias("w")
    valid = ((F.col("w.employee_id") == F.col("p.employee_id")) & (F.col("work_date") >= F.col("from_date"))
             & (F.col("_until").isNull() | (F.col("work_date") < F.col("_until"))))
    return (worked.join(periods.alias("p"), valid, "left").groupBy("project_id", F.trunc("work_date", "month").alias("month"))
            .agg(F.sum("_hours").alias("hours"), F.sum(F.col("_hours") * F.col("rate")).alias("cost"),
                 F.coalesce(F.sum(F.when(F.col("rate").isNull(), F.col("_hours"))), F.lit(0)).cast("long").alias("uncosted_hours")))


def history_rows(employees: DataFrame, changes: DataFrame, as_of) -> DataFrame:
    """Seed rows, then a row per change whose old and new rate differ (NULL counts as a value).

    ``order`` ranks rows of one day: seed rows first, changes in request order.
    """
    seed = employees.select(F.col("id").alias("employee_id"), "rate",
                            F.lit(HISTORY_SEED_DATE).alias("from_date"), F.lit(-1).cast("long").alias("order"))
    real = changes.where(~F.col("old_rate").eqNullSafe(F.col("new_rate")))
    moved = real.select("employee_id", F.col("new_rate").alias("rate"), as_date(as_of).alias("from_date"),
                        F.col("seq").cast("long").alias("order"))
    return seed.unionByName(moved)


def record_history(spark: SparkSession, rows: DataFrame, history_path: str, first_run: bool) -> DataFrame:
    """Number history rows after the stored ones and append them; returns the appended rows.

    Seed rows are appended only for employees without any stored row.
    """
    stored = spark.read.parquet(history_path) if not first_run else None
    if stored is not None:
        seeds = F.col("order") == -1
        rows = rows.where(~seeds).unionByName(rows.where(seeds).join(stored.select("employee_id"), "employee_id", "left_anti"))
    numbered = continue_sequence(rows, stored, "id", ["from_date", "order", "employee_id"])
    result = numbered.select("id", "employee_id", F.col("rate").cast("int").alias("rate"), "from_date", "order")
    append_rows(result, history_path)
    return result


def rate_on_date(history: DataFrame, d) -> DataFrame:
    """Each employee's rate on day ``d``: the latest row on or before it, later changes winning ties."""
    valid = history.where(F.col("from_date") <= as_date(d))
    return valid.groupBy("employee_id").agg(F.max_by("rate", F.struct("from_date", "order")).alias("rate"))


def merged_staff(employees: DataFrame, staff: DataFrame) -> DataFrame:
    """Employees after merging the list ``staff`` (id, name, rate): ``id, name, rate, old_rate, change``.

    Unknown ids are inserted, known ones take the list's name and rate, and employees not listed stay.
    ``change`` is ``inserted``, ``updated`` or ``unchanged``; NULL counts as a value. Repeated rows of
    the list count once; an id listed with two different rows fails the job.
    """
    row = F.struct("name", "rate")
    listed = staff.groupBy("id").agg(F.min(row).alias("_new"), F.max(row).alias("_other"))
    twice = fail_if(~F.col("_new").eqNullSafe(F.col("_other")), "an id is listed with two different rows")
    listed = listed.select("id", F.coalesce(twice, F.col("_new")).alias("_new"))
    stored = employees.select("id", F.struct("name", "rate").alias("_old"))
    both = stored.join(listed, "id", "full")
    change = (F.when(F.col("_old").isNull(), "inserted")
              .when(F.col("_new").isNull() | F.col("_new").eqNullSafe(F.col("_old")), "unchanged").otherwise("updated"))
    kept = F.coalesce("_new", "_old")
    return both.select("id", kept["name"].alias("name"), kept["rate"].cast("int").alias("rate"),
                       F.col("_old.rate").alias("old_rate"), change.alias("change"))


def sync_staff(spark: SparkSession, employees: DataFrame, staff: DataFrame, history_path: str, out_path: str,
               as_of=None) -> DataFrame:
    """Merge a staff list, store the employees at ``out_path`` and record every new rate in the rate history.

    History rows carry ``as_of``, by default the current date, and rank after all rows stored before.
    Merging the same list into the result changes no employee and adds no history.
    """
    merged = materialize(merged_staff(employees, staff), "merged-staff")
    stored = spark.read.parquet(history_path)
    last = stored.agg(F.coalesce(F.max("order"), F.lit(-1)).alias("_last"))
    moved = merged.where(~F.col("old_rate").eqNullSafe(F.col("rate"))).crossJoin(F.broadcast(last)).select(
        F.col("id").alias("employee_id"), "rate", as_date(as_of or dt.date.today()).alias("from_date"),
        (F.col("_last") + 1).alias("order"))
    record_history(spark, moved, history_path, first_run=False)
    return store_and_reload(spark, merged.drop("old_rate"), out_path)


# --- projects and work logs -------------------------------------------------------------------


def project_balance(projects: DataFrame, logs: DataFrame) -> DataFrame:
    """Hours spent against estimate for every project."""
    spent = logs.groupBy("project_id").agg(F.sum("work_hours").alias("spent"),
                                          F.count_distinct("employee_id").alias("members"))
    joined = projects.join(spent, projects["id"] == spent["project_id"], "left")
    return joined.select(F.col("id").alias("project_id"), "is_active", "estimated_time", "spent",
                         F.coalesce("members", F.lit(0)).alias("members"),
                         (F.col("estimated_time") - F.col("spent")).alias("saved"))


def close_projects(projects: DataFrame, logs: DataFrame, requests: DataFrame, as_of) -> dict[str, DataFrame]:
    """Close requested projects and share bonus hours among their members.

    A request for a project already inactive (or closed by an earlier
    request) is rejected. A closed project with an estimate, logged hours
    and hours left over gives each distinct member of its logs
    ``min(16, round(0.75 * saved) div members)`` hours dated ``as_of``.
    Returns ``results``, ``bonus_logs`` and the new ``projects`` snapshot.
    """
    order = Window.partitionBy("project_id").orderBy("seq")
    reqs = requests.withColumn("_nth", F.row_number().over(order))
    balance = project_balance(projects, logs).select("project_id", "is_active", "estimated_time", "spent", "members")
    joined = reqs.join(balance, "project_id", "left")
    closes = (F.col("_nth") == 1) & ~F.col("is_active").eqNullSafe(F.lit(False))
    share = round_int(F.col("saved_hours") * BONUS_SHARE)
    has_bonus = (F.col("estimated_time").isNotNull() & F.col("spent").isNotNull() & (F.col("spent") != 0)
                 & (F.col("estimated_time") >= F.col("spent")) & (F.col("members") > 0))
    bonus = F.when(closes & has_bonus,
                   F.least(F.lit(BONUS_CAP).cast("long"), int_div(share, F.col("members"))).cast("int"))
    results = (joined.withColumn("saved_hours", F.col("estimated_time") - F.col("spent"))
               .select("project_id", "seq", F.when(closes, "closed").otherwise("rejected").alias("outcome"),
                       bonus.alias("bonus_hours")))
    members = logs.select("project_id", "employee_id").distinct()
    bonus_logs = (results.where(F.col("bonus_hours").isNotNull())
                  .join(members, "project_id")
                  .select("employee_id", "project_id", as_date(as_of).alias("work_date"),
                          F.col("bonus_hours").alias("work_hours"),
                          F.lit(False).alias("required_review"), F.lit(False).alias("is_paid")))
    counts = bonus_logs.groupBy("project_id").agg(F.count(F.lit(1)).alias("_rows"))
    results = (results.join(counts, "project_id", "left")
               .select("project_id", "outcome", "bonus_hours",
                       F.when(F.col("bonus_hours").isNotNull(), F.coalesce("_rows", F.lit(0)))
                       .otherwise(F.lit(0)).cast("long").alias("bonus_rows")))
    closed = results.where(F.col("outcome") == "closed").select(F.col("project_id").alias("_closed")).distinct()
    new_projects = (projects.join(closed, projects["id"] == closed["_closed"], "left")
                    .select("id", "name", F.when(F.col("_closed").isNotNull(), F.lit(False))
                            .otherwise(F.col("is_active")).alias("is_active"), "estimated_time"))
    return {"results": results, "bonus_logs": bonus_logs, "projects": new_projects}


def log_work(requests: DataFrame, projects: DataFrame, as_of) -> DataFrame:
    """Validate work log requests: closed project first, then hours out of range, else flag.

    Accepted entries need review above 16 hours, when dated after ``as_of``
    or more than 7 days before it; NULL values never reject or flag.
    """
    day = as_date(as_of)
    active = projects.select(F.col("id").alias("_pid"), F.col("is_active").alias("_active"))
    joined = requests.join(active, requests["project_id"] == active["_pid"], "left")
    closed = F.col("_active").eqNullSafe(F.lit(False))
    bad_hours = (F.col("work_hours") < MIN_HOURS) | (F.col("work_hours") > MAX_HOURS)
    reason = F.when(closed, "project closed").when(F.coalesce(bad_hours, F.lit(False)), "hours out of range")
    review = (F.coalesce(F.col("work_hours") > REVIEW_HOURS, F.lit(False))
              | F.coalesce(F.col("work_date") > day, F.lit(False))
              | F.coalesce(F.col("work_date") < F.date_sub(day, REVIEW_AGE_DAYS), F.lit(False)))
    return joined.select("employee_id", "project_id", "work_date", "work_hours",
                         F.when(reason.isNull(), "accepted").otherwise("rejected").alias("outcome"),
                         reason.alias("reason"),
                         F.when(reason.isNull(), review).alias("required_review"))


def accepted_logs(results: DataFrame) -> DataFrame:
    """Accepted requests as work log rows, unpaid."""
    return results.where(F.col("outcome") == "accepted").select(
        "employee_id", "project_id", "work_date", "work_hours", "required_review", F.lit(False).alias("is_paid"))


def logs_reference_check(logs: DataFrame, employees: DataFrame, projects: DataFrame) -> DataFrame:
    """Work logs whose employee or project does not exist."""
    return missing_references(logs.select("employee_id", "project_id", "work_date", "work_hours"),
                              {"employee": ("employee_id", employees, "id"),
                               "project": ("project_id", projects, "id")})


# --- reports ----------------------------------------------------------------------------------


def best_workers_all(employees: DataFrame, logs: DataFrame, top: int = 3) -> DataFrame:
    """Per project, the ``top`` employee names by total hours (namesakes merge)."""
    names = employees.select(F.col("id").alias("employee_id"), F.col("name").alias("employee"))
    per_employee = logs.groupBy("project_id", "employee_id").agg(F.sum("work_hours").alias("work_hours"))
    per_name = (per_employee.join(names, "employee_id")
                .groupBy("project_id", "employee").agg(F.sum("work_hours").alias("work_hours")))
    w = Window.partitionBy("project_id").orderBy(F.desc_nulls_last("work_hours"), F.asc("employee"))
    return (per_name.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
                    .select("project_id", "employee", "work_hours", "rank"))


def best_workers(employees: DataFrame, logs: DataFrame, project_id: str, top: int = 3) -> DataFrame:
    """The ``top`` employee names by total hours on one project."""
    one = (logs.where(F.col("project_id") == F.lit(project_id))
           .groupBy("employee_id").agg(F.sum("work_hours").alias("work_hours")))
    names = employees.select(F.col("id").alias("employee_id"), F.col("name").alias("employee"))
    per_name = one.join(names, "employee_id").groupBy("employee").agg(F.sum("work_hours").alias("work_hours"))
    return per_name.orderBy(F.desc_nulls_last("work_hours"), F.asc("employee")).limit(top)


def _salary(hours, rate):
    base = F.col(hours).cast("decimal(20,2)") * F.col(rate)
    over = (F.lit(MONTH_HOURS) * F.col(rate) + (F.col(hours) - MONTH_HOURS) * F.col(rate)
            * F.lit(OVERTIME_FACTOR).cast("decimal(4,2)"))
    return F.when(F.col(hours) <= MONTH_HOURS, base).otherwise(over).cast("decimal(20,2)")


def _payable(logs: DataFrame) -> DataFrame:
    return logs.where(F.col("is_paid").eqNullSafe(F.lit(False)) & F.col("required_review").eqNullSafe(F.lit(False)))


def month_salary(employees: DataFrame, logs: DataFrame, date_from, date_to) -> DataFrame:
    """Salary for unpaid, unflagged hours in ``[date_from, date_to]``; hours over 160 at 1.25."""
    rows = _payable(logs).where((F.col("work_date") >= as_date(date_from)) & (F.col("work_date") <= as_date(date_to)))
    hours = rows.groupBy("employee_id").agg(F.sum("work_hours").alias("worked_hours"))
    joined = hours.join(employees, hours["employee_id"] == employees["id"])
    return joined.select("id", F.col("name").alias("employee"), "worked_hours",
                         _salary("worked_hours", "rate").alias("salary"))


def salary_by_month(employees: DataFrame, logs: DataFrame, year: int = 2023) -> DataFrame:
    """``month_salary`` for every calendar month of ``year``, the 160 hours applying per month."""
    rows = _payable(logs).where((F.col("work_date") >= F.lit(dt.date(year, 1, 1)))
                                & (F.col("work_date") < F.lit(dt.date(year + 1, 1, 1))))
    hours = rows.groupBy(F.month("work_date").alias("month"), "employee_id").agg(
        F.sum("work_hours").alias("worked_hours"))
    joined = hours.join(employees, hours["employee_id"] == employees["id"])
    return joined.select("month", "id", F.col("name").alias("employee"), "worked_hours",
                         _salary("worked_hours", "rate").alias("salary"))


# --- payroll ----------------------------------------------------------------------------------


def store_by_month(logs: DataFrame, path: str) -> None:
    """Store work logs in a folder per month (``month`` is e.g. 202310), as ``pay_month`` expects them."""
    month = F.year("work_date") * 100 + F.month("work_date")
    write_table(logs.withColumn("month", month), path, partition_by=["month"], one_file_per_partition=True)


def pay_month(spark: SparkSession, employees: DataFrame, logs_path: str, payments_path: str, date_from, date_to) -> DataFrame:
    """Pay the salaries due for ``[date_from, date_to]`` and mark their logs as paid.

    One row per employee with logs in the range: hours and salary paid now, hours paid earlier, and
    hours held back (under review, without a flag, or without a rate). Payments are appended to
    ``payments_path``. Only months whose logs change are written again, and a second run pays
    nothing. Payments are stored before the logs are marked: if the job is stopped in between, take
    the last payments back before running it again.
    """
    first, last = as_date(date_from), as_date(date_to)
    months = F.col("month").between(F.year(first) * 100 + F.month(first), F.year(last) * 100 + F.month(last))
    logs = spark.read.parquet(logs_path).where(months)
    due = materialize(month_salary(employees, logs, date_from, date_to).where("salary IS NOT NULL"), "salaries")
    inside = F.col("work_date").between(first, last)
    hours = logs.where(inside).groupBy(F.col("employee_id").alias("id")).agg(
        F.coalesce(F.sum("work_hours"), F.lit(0)).alias("_all"),
        F.coalesce(F.sum(F.when(F.col("is_paid"), F.col("work_hours"))), F.lit(0)).alias("earlier_hours"))
    paid = F.coalesce("worked_hours", F.lit(0)).cast("long")
    report = employees.select("id", F.col("name").alias("employee")).join(hours, "id").join(
        due.select("id", "worked_hours", "salary"), "id", "left").select(
        "id", "employee", paid.alias("paid_hours"), "salary", "earlier_hours", (F.col("_all") - F.col("earlier_hours") - paid).alias("held_hours"))
    report = materialize(report, "payroll")
    append_rows(due.select("id", first.alias("date_from"), last.alias("date_to"), "worked_hours", "salary"), payments_path)
    marked = logs.join(due.select(F.col("id").alias("employee_id"), F.lit(True).alias("_due")), "employee_id", "left")
    now = F.coalesce(F.col("_due") & inside & F.col("work_hours").isNotNull() & ~F.col("is_paid") & ~F.col("required_review"), F.lit(False))
    updated = marked.withColumn("_changed", now).withColumn("is_paid", F.when(now, F.lit(True)).otherwise(F.col("is_paid")))
    rewrite_changed(updated.select(*logs.columns, "_changed"), logs_path, "month", "_changed")
    return report


def review_long_days(spark: SparkSession, employees: DataFrame, logs_path: str) -> DataFrame:
    """Days on which an employee logged more than REVIEW_HOURS in total; their logs go to review.

    ``newly_flagged`` counts the logs that were not under review before. The logs are stored by month,
    and only months with newly flagged logs are written again.
    """
    logs = spark.read.parquet(logs_path)
    flagged = F.coalesce("required_review", F.lit(False))
    days = logs.groupBy("employee_id", "work_date").agg(
        F.sum("work_hours").alias("work_hours"), F.count_distinct("project_id").alias("projects"),
        F.count_if(~flagged).alias("newly_flagged")).where(F.col("work_hours") > REVIEW_HOURS)
    days = materialize(days, "long-days")
    long = days.select("employee_id", "work_date", F.lit(True).alias("_long"))
    marked = logs.join(long, ["employee_id", "work_date"], "left")
    updated = marked.withColumn("_changed", F.col("_long").isNotNull() & ~flagged).withColumn(
        "required_review", F.when(F.col("_long"), F.lit(True)).otherwise(F.col("required_review")))
    rewrite_changed(updated.select(*logs.columns, "_changed"), logs_path, "month", "_changed")
    names = employees.select(F.col("id").alias("employee_id"), F.col("name").alias("employee"))
    return days.join(names, "employee_id", "left").select("employee_id", "employee", "work_date", "work_hours", "projects", "newly_flagged")


# --- readers: (spark, source_dir) -> DataFrame ----------------------------------------------


def index_salary_job(spark: SparkSession, source_dir: str, p: int = 22, out_dir: str | None = None) -> DataFrame:
    """Index all rates and write the new employees snapshot."""
    return store_and_reload(spark, index_salary(load(spark, source_dir, "employees"), p),
                            out_dir or work_path(spark, "employees_indexed"))


def best_workers_all_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return best_workers_all(load(spark, source_dir, "employees"), load(spark, source_dir, "work_logs"))


def month_salary_report(spark: SparkSession, source_dir: str, date_from="2023-10-01",
                        date_to="2023-10-31") -> DataFrame:
    return month_salary(load(spark, source_dir, "employees"), load(spark, source_dir, "work_logs"),
                        date_from, date_to)


def salary_by_month_report(spark: SparkSession, source_dir: str, year: int = 2023) -> DataFrame:
    return salary_by_month(load(spark, source_dir, "employees"), load(spark, source_dir, "work_logs"), year)


def project_balance_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return project_balance(load(spark, source_dir, "projects"), load(spark, source_dir, "work_logs"))


def logs_reference_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return logs_reference_check(load(spark, source_dir, "work_logs"), load(spark, source_dir, "employees"),
                                load(spark, source_dir, "projects"))


def write_close_results(out: dict[str, DataFrame], logs_path: str, projects_path: str) -> None:
    """Persist a closing batch: the new projects snapshot and the appended bonus logs."""
    write_table(out["projects"], projects_path)
    append_rows(out["bonus_logs"], logs_path)


def pay_month_job(spark: SparkSession, source_dir: str, date_from="2023-10-01", date_to="2023-10-31") -> DataFrame:
    """Store the logs by month, then run the payroll of one month over them."""
    target = work_path(spark, "payroll")
    store_by_month(load(spark, source_dir, "work_logs"), f"{target}/work_logs")
    return pay_month(spark, load(spark, source_dir, "employees"), f"{target}/work_logs", f"{target}/payments", date_from, date_to)


def review_long_days_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the logs by month, then send the long days among them to review."""
    path = work_path(spark, "reviewed_logs")
    store_by_month(load(spark, source_dir, "work_logs"), path)
    return review_long_days(spark, load(spark, source_dir, "employees"), path)
