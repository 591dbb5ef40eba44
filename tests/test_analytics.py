import json
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lotbook.plans import analytics, trace_jobs
from oracle import diff, duck

SQL_CHECKED = {
    analytics: ["sales_by_week_group", "ship_lead_time_by_group", "unrouted_lines", "double_routed_lines",
                "unknown_sku_volume", "return_rate_by_batch", "returns_without_order", "batch_movements_weekly",
                "batch_mass_balance", "days_of_cover", "expiry_exposure", "slow_moving_batches",
                "top_batches_per_product", "sold_past_best_before", "batch_lifecycle", "group_movements_weekly",
                "shipped_before_older_batch"],
    trace_jobs: ["flatten_order_documents", "explode_batch_lines", "batch_trace", "recall_exposure_by_batch",
                 "customer_batch_history", "recall_recipients"],
}
SQL_CHECKED[trace_jobs] += ["trace_reconciliation", "trace_skipped_responses", "recipient_households"]
CASES = [(m, n) for m, names in SQL_CHECKED.items() for n in names]


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_matches_sql_statement(spark, data_root, module, name):
    for sf in ("sf0.01", "odd"):
        d = f"{data_root}/{sf}"
        assert diff(getattr(module, name)(spark, d), getattr(module, name.upper() + "_SQL"), d) == ""


def test_approx_distinct_orders_within_bounds(spark, sf001):
    got = {(r.sku, r.order_date): (r.orders, r.rows)
           for r in analytics.approx_distinct_orders_per_sku_day(spark, sf001).collect()}
    exact = {(s, d): (o, n) for s, d, o, n in duck(sf001).sql(
        "SELECT sku, DATE '1899-12-30' + CAST(floor(order_serial) AS INTEGER), count(DISTINCT order_number), count(*) "
        "FROM order_report_lines WHERE order_serial IS NOT NULL AND NOT isnan(order_serial) GROUP BY ALL").fetchall()}
    assert got.keys() == exact.keys()
    ok = sum(1 for k, (est, rows) in got.items()
             if abs(est - exact[k][0]) <= 0.05 * exact[k][0] + 1 and est <= rows and rows == exact[k][1])
    assert ok >= 0.99 * len(got)


def test_approx_recipients_within_bounds(spark, sf001):
    trace = trace_jobs.batch_trace(spark, sf001).where(F.col("batch_title").isNotNull() & F.col("email").isNotNull())
    exact = {r.batch_title: (r.n, r.u) for r in trace.groupBy("batch_title").agg(
        F.countDistinct(F.lower(F.trim("email"))).alias("n"), F.sum("quantity").alias("u")).collect()}
    got = {r.batch_title: (r.recipients, r.units) for r in trace_jobs.approx_recipients_per_batch(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(g[0] - exact[k][0]) <= 0.05 * exact[k][0] + 1 and g[1] == exact[k][1] for k, g in got.items())


def test_lead_time_quantile_ranks(spark, sf001):
    rows = analytics._lead_rows(spark, sf001).select("product_group", "days").collect()
    by = defaultdict(list)
    for r in rows:
        by[r.product_group].append(r.days)
    for r in analytics.approx_lead_time_quantiles(spark, sf001).collect():
        days = sorted(by[r.product_group])
        assert r.lines == len(days)
        for q, v in ((0.5, r.p50_days), (0.9, r.p90_days)):
            target = math.ceil(q * len(days))
            ranks = [i + 1 for i, d in enumerate(days) if d == v]
            assert any(abs(rk - target) <= 0.01 * len(days) + 1 for rk in ranks)


def test_audit_sample_is_stratified_and_stable(spark, sf001):
    a = analytics.audit_sample(spark, sf001)
    rows = a.collect()
    keys = [(r.stratum, r.report_path, r.row_no) for r in rows]
    assert len(keys) == len(set(keys))
    assert Counter(map(tuple, analytics.audit_sample(spark, sf001).collect())) == Counter(map(tuple, rows))
    sizes = dict(duck(sf001).sql("""
        WITH x AS (SELECT DISTINCT ON (report_path, row_no) * FROM order_report_lines),
        r AS (SELECT DISTINCT product_group, match_on, match_value FROM routes WHERE report = 'sales'),
        m AS (SELECT r.product_group AS stratum FROM x JOIN r ON (r.match_on = 'description' AND r.match_value = x.description)
                OR (r.match_on = 'sku' AND r.match_value = x.sku)
              UNION ALL SELECT 'unrouted' FROM x WHERE NOT EXISTS (SELECT 1 FROM r WHERE (r.match_on = 'description'
                AND r.match_value = x.description) OR (r.match_on = 'sku' AND r.match_value = x.sku)))
        SELECT stratum, count(*) FROM m GROUP BY stratum""").fetchall())
    got = Counter(r.stratum for r in rows)
    for stratum, n in sizes.items():
        assert abs(got.get(stratum, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1


def test_harvest_matches_paging_loop(spark, data_root):
    for sf in ("sf0.01", "odd"):
        d = f"{data_root}/{sf}"
        pages = spark.read.parquet(f"{d}/order_pages.parquet").collect()
        runs = defaultdict(dict)
        for p in pages:
            runs[p.run_id][p.page] = p
        expected = []
        for run, by_page in runs.items():
            taken, page = [], 0
            while page in by_page:
                p = by_page[page]
                try:
                    items = json.loads(p.body) if p.status_code == 200 and p.body else None
                except ValueError:
                    items = None
                if not isinstance(items, list) or not items:
                    break
                for pos, e in enumerate(items):
                    if isinstance(e, dict) and e.get("WebshopOrderId") is not None:
                        taken.append((run, page, pos, str(e["WebshopOrderId"])))
                if len(items) < 30:
                    break
                page += 1
            expected += taken[:10_000]
        got = [tuple(r) for r in trace_jobs.order_id_harvest(spark, d).collect()]
        assert Counter(got) == Counter(expected)


def test_households_match_union_find(spark, data_root):
    d = f"{data_root}/odd"
    flat = trace_jobs.flatten_order_documents(spark, d).collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    addr_of = defaultdict(set)
    for r in flat:
        if r.email is None or r.postal_code is None or r.house_number is None:
            continue
        rec = r.email.strip().lower()
        addr = "|".join(["".join(r.postal_code.split()).upper(), r.house_number.strip(),
                         (r.house_number_addition or "").strip().lower()])
        addr_of[rec].add(addr)
        a, b = find(("r", rec)), find(("a", addr))
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = defaultdict(set)
    for rec in addr_of:
        groups[find(("r", rec))].add(rec)
    expected = {}
    for members in groups.values():
        addrs = set().union(*(addr_of[m] for m in members))
        for m in members:
            expected[m] = (min(members), len(members), len(addrs))
    got = {r.recipient: (r.household, r.size, r.addresses) for r in trace_jobs.recipient_households(spark, d).collect()}
    assert got == expected


def test_stop_reasons_match_paging_loop(spark, data_root):
    for sf in ("sf0.01", "sf0.1", "odd"):
        d = f"{data_root}/{sf}"
        runs = defaultdict(dict)
        for p in spark.read.parquet(f"{d}/order_pages.parquet").collect():
            runs[p.run_id][p.page] = p
        expected = {}
        for run, by_page in runs.items():
            page, found, end = 0, 0, None
            while page in by_page:
                p = by_page[page]
                try:
                    items = json.loads(p.body) if p.status_code == 200 and p.body else None
                except ValueError:
                    items = None
                if not isinstance(items, list):
                    end = (page, "failed")
                    break
                if not items:
                    end = (page, "empty")
                    break
                found += sum(1 for e in items if isinstance(e, dict) and e.get("WebshopOrderId") is not None)
                if len(items) < 30:
                    end = (page, "short")
                    break
                page += 1
            if end is None:
                end = ((page - 1 if page > 0 else None), "gap") if page <= max(by_page) else (max(by_page), "exhausted")
            expected[run] = (end[0], end[1], found, min(found, 10_000), found > 10_000)
        got = {r.run_id: (r.last_page, r.reason, r.ids_found, r.ids_kept, r.capped)
               for r in trace_jobs.harvest_stop_reasons(spark, d).collect()}
        assert got == expected


def test_rollforward_laws(spark, sf001):
    rows = analytics.batch_rollforward(spark, sf001).collect()
    by = defaultdict(list)
    for r in rows:
        by[(r.sku, r.batch)].append(r)
    checked = 0
    for key, days in by.items():
        days.sort(key=lambda r: r.day)
        prev = None
        for r in days:
            if r.expected is None:
                assert prev is None or prev.expected is None
                continue
            if prev is None or prev.expected is None:
                assert r.expected == r.snapshot_quantity and r.difference == 0   # anchor day
            else:
                assert r.expected - prev.expected == r.movement
                checked += 1
            prev = r
    assert checked > 0
