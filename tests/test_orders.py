import datetime as dt
import os
from collections import defaultdict

import pytest

from lotbook.operators import order_lines as ol
from lotbook.plans import order_jobs
from oracle import _norm, diff, rows_of_spark
import upsert_brute

LINE_SCHEMA = ("report_path STRING, row_no BIGINT, report_date DATE, order_id STRING, order_date DATE, "
               "ship_date DATE, sku STRING, description STRING, quantity BIGINT, batch STRING, "
               "best_before DATE, status STRING")
D = dt.date(2024, 6, 1)


def line(order, qty, batch="B", best=D, ship=D, row=0, path="r1"):
    return (path, row, D, order, D, ship, "S", "desc", qty, batch, best, "Shipped")


def test_collapse_rules(spark):
    rows = [line("O1", 2, row=1), line("O1", 3, row=2), line("O2", 1, batch=None, row=3),
            line("O3", 1, batch=None, row=4), line("O3", 4, batch=None, row=5),
            line("O4", 1, best=None, row=6), line("O4", 1, best=None, row=7), line("O5", None, row=8),
            line("O6", None, row=9), line("O6", None, row=10),
            line("O7", 2, ship=None, row=11), line("O7", 2, ship=None, row=12)]
    df = spark.createDataFrame(rows, LINE_SCHEMA)
    got = sorted((r.order_id, r.quantity) for r in ol.collapse_duplicates(df).collect())
    assert got == [("O1", 5), ("O2", 1), ("O4", 2), ("O5", None), ("O6", 0)]


def test_collapse_is_idempotent(spark, sf001):
    once = order_jobs.collapse_duplicates(spark, sf001)
    again = ol.collapse_duplicates(once.withColumn("row_no", once["quantity"] * 0))
    assert rows_of_spark(once) == rows_of_spark(again)


def _upsert_input(spark, rows):
    df = spark.createDataFrame(rows, LINE_SCHEMA)
    return ol.collapse_duplicates(df).join(df.select("report_path", "report_date").distinct(), "report_path")


def test_upsert_keeps_decisions_and_takes_only_new_reports(spark, data_root, workdir):
    d, root = f"{data_root}/sf0.01", f"{workdir}/t"
    first = rows_of_spark(order_jobs.order_lines_upsert(spark, d, root))
    assert rows_of_spark(order_jobs.order_lines_upsert(spark, d, root)) == first
    assert len(os.listdir(f"{root}/data/_all")) == 1  # nothing new, so no second version
    rejected = order_jobs.upsert_decisions(spark, d).where("not applied").select("report_path")
    assert rows_of_spark(order_jobs.rejected_reports(spark, root).select("report_path")) == rows_of_spark(rejected)


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_upsert_matches_sequential_merge(spark, data_root, sf, null_safe):
    d = f"{data_root}/{sf}"
    reps, dates = defaultdict(list), {}
    for r in order_jobs.collapsed_with_dates(spark, d).collect():
        reps[r["report_path"]].append(r.asDict())
        dates[r["report_path"]] = r["report_date"]
    expected, rejected = upsert_brute.apply_reports([(dates[p], p, rs) for p, rs in reps.items()], null_safe)
    job = order_jobs.order_lines_upsert_null_safe if null_safe else order_jobs.order_lines_upsert
    got = rows_of_spark(job(spark, d).select(*upsert_brute.COLS))
    assert got == {tuple(_norm(v) for v in k): n for k, n in expected.items()}
    assert len(rejected) == order_jobs.upsert_decisions(spark, d, null_safe).where("not applied").count()


def test_committed_reload_replaces_table(spark, sf001, workdir):
    first = order_jobs.order_lines_reload(spark, sf001, "2024-06-03", table_root=f"{workdir}/t")
    second = order_jobs.order_lines_reload(spark, sf001, "2024-06-10", table_root=f"{workdir}/t")
    assert rows_of_spark(second) == rows_of_spark(order_jobs.reload_lines(spark, sf001, "2024-06-10"))
    assert first.count() > 0


@pytest.mark.parametrize("name", ["normalize_order_lines", "collapse_duplicates", "split_duplicates",
                                  "order_lines_exact_repeats", "latest_order_line_state",
                                  "ambiguous_upsert_check", "order_status_transitions", "open_order_backlog",
                                  "order_line_quarantine"])
def test_matches_sql_statement(spark, data_root, name):
    for sf in ("sf0.01", "odd"):
        d = f"{data_root}/{sf}"
        assert diff(getattr(order_jobs, name)(spark, d), getattr(order_jobs, name.upper() + "_SQL"), d) == ""


def test_reload_matches_sql_statement(spark, sf001):
    assert diff(order_jobs.order_lines_reload(spark, sf001), order_jobs.ORDER_LINES_RELOAD_SQL, sf001) == ""


def test_incremental_upsert_resumes_and_rebuilds(spark, data_root, workdir):
    """Stepwise merges in date order, a stop and restart, and a late report all end at the batch upsert."""
    d = f"{data_root}/sf0.01"
    raw = spark.read.parquet(f"{d}/order_report_lines.parquet")
    paths = sorted(r[0] for r in raw.select("report_path").distinct().collect())
    early, late, rest = paths[:3], paths[3], paths[4:8]
    land = f"{workdir}/land"
    os.makedirs(land)

    def landed(selection):
        raw.where(raw.report_path.isin(selection)).write.mode("overwrite").parquet(f"{land}/order_report_lines.parquet")
        return land
    root = f"{workdir}/table"
    order_jobs.apply_new_reports(spark, landed(early), root)
    order_jobs.apply_new_reports(spark, landed(early + rest), root)        # later reports: stepwise
    got = order_jobs.apply_new_reports(spark, landed(early + rest + [late]), root)  # late report: rebuild
    assert rows_of_spark(got) == rows_of_spark(order_jobs.order_lines_upsert(spark, land))
    again = order_jobs.apply_new_reports(spark, land, root)
    assert rows_of_spark(again) == rows_of_spark(got)


def test_incremental_upsert_stepwise_equals_batch(spark, data_root, workdir):
    """Reports arriving in date order are merged one by one and end at the batch upsert."""
    d = f"{data_root}/sf0.01"
    raw = spark.read.parquet(f"{d}/order_report_lines.parquet")
    paths = sorted(r[0] for r in raw.select("report_path").distinct().collect())[:10]
    land, root = f"{workdir}/land", f"{workdir}/table"
    os.makedirs(land)
    for upto in (4, 10):
        raw.where(raw.report_path.isin(paths[:upto])).write.mode("overwrite").parquet(
            f"{land}/order_report_lines.parquet")
        got = order_jobs.apply_new_reports(spark, land, root)
    assert rows_of_spark(got) == rows_of_spark(order_jobs.order_lines_upsert(spark, land))
