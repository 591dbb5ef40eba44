"""Reusable SQL text for the plain-SQL statements of the jobs (DuckDB dialect).

The statements restate what a job computes in plain SQL over the
landed tables, registered as views under their table names. Tests run them
in DuckDB and compare the results with the Spark jobs as multisets.
"""


def serial(col: str) -> str:
    """Serial day number to DATE (NULL and NaN give NULL)."""
    return (f"(CASE WHEN {col} IS NULL OR isnan({col}) THEN NULL "
            f"ELSE DATE '1899-12-30' + CAST(floor({col}) AS INTEGER) END)")


def path_date(col: str) -> str:
    """First real YYYY-MM-DD date in a path."""
    return (f"(list_filter(list_transform(regexp_extract_all({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}'), "
            f"lambda x: CAST(try_strptime(x, '%Y-%m-%d') AS DATE)), lambda x: x IS NOT NULL)[1])")


def utc_day(col: str) -> str:
    return f"CAST(timezone('UTC', {col}) AS DATE)"


def week_monday(col: str) -> str:
    return f"({col} - CAST(isodow({col}) - 1 AS INTEGER))"


DISTINCT_ORDER_ROWS = "(SELECT DISTINCT ON (report_path, row_no) * FROM order_report_lines)"

NORMALIZED = f"""(SELECT report_path, row_no, {path_date('report_path')} AS report_date,
  order_number AS order_id, {serial('order_serial')} AS order_date, {serial('ship_serial')} AS ship_date,
  sku, description, quantity, batch, {serial('best_before_serial')} AS best_before,
  order_status AS status FROM {DISTINCT_ORDER_ROWS})"""

COLLAPSED = f"""(SELECT report_path, order_id, order_date, ship_date, sku, description,
  CAST(CASE WHEN count(*) = 1 THEN sum(quantity) ELSE coalesce(sum(quantity), 0) END AS BIGINT) AS quantity,
  batch, best_before, status
 FROM {NORMALIZED}
 GROUP BY report_path, order_id, order_date, ship_date, sku, description, batch, best_before, status
 HAVING count(*) = 1 OR (order_id IS NOT NULL AND order_date IS NOT NULL AND ship_date IS NOT NULL
   AND sku IS NOT NULL AND description IS NOT NULL AND batch IS NOT NULL AND status IS NOT NULL))"""

LATEST_STATE = f"""(WITH n AS (SELECT * FROM {NORMALIZED} WHERE report_date IS NOT NULL),
 lastrep AS (SELECT order_id, sku, batch, best_before, max((report_date, report_path)) AS v
             FROM n GROUP BY ALL)
 SELECT n.order_id, n.order_date, n.ship_date, n.sku, n.description,
        CAST(sum(n.quantity) AS BIGINT) AS quantity, n.batch, n.best_before, n.status, n.report_date
 FROM n JOIN lastrep l ON n.order_id IS NOT DISTINCT FROM l.order_id AND n.sku IS NOT DISTINCT FROM l.sku
   AND n.batch IS NOT DISTINCT FROM l.batch AND n.best_before IS NOT DISTINCT FROM l.best_before
   AND (n.report_date, n.report_path) = l.v
 GROUP BY n.order_id, n.order_date, n.ship_date, n.sku, n.description, n.batch, n.best_before,
          n.status, n.report_date, n.report_path)"""
