"""Stock jobs over the warehouse snapshot table.

Each job takes the folder holding the landed tables and returns a DataFrame;
the statement job also commits its output table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lotbook.functions.dates import week_bounds
from lotbook.operators import stock as ops
from lotbook.plans.sql_fragments import utc_day
from lotbook.sinks.scratch import job_folder
from lotbook.sinks.tables import VersionedTable
from lotbook.sources.tables import read_table

# The week the stock jobs report on unless told otherwise (Monday to Sunday).
DEFAULT_START = "2024-06-03"
DEFAULT_END = "2024-06-09"
# The day on which the week so far is reported, unless told otherwise.
DEFAULT_TODAY = "2024-06-12"


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stock_snapshots", ops.SNAPSHOT_COLUMNS)


def stock_change(spark: SparkSession, data_dir: str, start_day=DEFAULT_START,
                 end_day=DEFAULT_END) -> DataFrame:
    """Opening, closing and change per product and batch between two snapshot days."""
    return ops.stock_change(snapshots(spark, data_dir), start_day, end_day)


def stock_statement(spark: SparkSession, data_dir: str, start_day=DEFAULT_START,
                    end_day=DEFAULT_END) -> DataFrame:
    """The three-section statement (opening, change, closing) for two days."""
    return ops.stock_statement(snapshots(spark, data_dir), start_day, end_day)


def write_stock_statement(spark: SparkSession, data_dir: str, root: str | None = None, start_day=DEFAULT_START,
                          end_day=DEFAULT_END) -> DataFrame:
    """Commit the statement of a day pair to the statement table, replacing any
    earlier statement of the same pair; returns the committed rows. ``root`` is
    a new folder in the shared one by default."""
    table = VersionedTable(spark, root or job_folder(spark, "stock_statement"))
    table.commit(stock_statement(spark, data_dir, start_day, end_day), part=f"{start_day}_{end_day}")
    return table.read()


def reported_stock_change(spark: SparkSession, data_dir: str, root: str | None = None, start_day=DEFAULT_START,
                          end_day=DEFAULT_END) -> DataFrame:
    """``stock_change`` of a day pair, whose statement is written to the statement table first."""
    write_stock_statement(spark, data_dir, root, start_day, end_day)
    return stock_change(spark, data_dir, start_day, end_day)


def stock_change_asof(spark: SparkSession, data_dir: str, today=DEFAULT_TODAY, start_day=None, end_day=None,
                      max_age: int = 7) -> DataFrame:
    """Stock change of the week that holds ``today`` (None: the current day), as far as it has come.

    Either day may be given instead of the week's Monday or Sunday.
    """
    today = dt.date.fromisoformat(str(today)) if today else dt.datetime.now(dt.timezone.utc).date()
    return ops.stock_change_asof(snapshots(spark, data_dir), *week_bounds(today, start_day, end_day), today, max_age)


def weekly_stock_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock change of every Monday-to-Sunday week, tagged with its Monday."""
    return ops.weekly_stock_change(snapshots(spark, data_dir))


def stock_change_by_product(spark: SparkSession, data_dir: str, start_day=DEFAULT_START,
                            end_day=DEFAULT_END) -> DataFrame:
    """Weekly stock movement per product."""
    return ops.stock_change_by_product(stock_change(spark, data_dir, start_day, end_day))


def batches_new_and_gone(spark: SparkSession, data_dir: str, start_day=DEFAULT_START,
                         end_day=DEFAULT_END) -> DataFrame:
    """Batches that appeared or vanished between two snapshot days."""
    return ops.batches_new_and_gone(snapshots(spark, data_dir), start_day, end_day)


def daily_closing_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-of-day stock per product and batch for every day with a snapshot."""
    return ops.daily_closing_stock(snapshots(spark, data_dir))


def duplicate_snapshot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys with more than one snapshot row on a day."""
    return ops.duplicate_snapshot_keys(snapshots(spark, data_dir))


def snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days inside a batch's life without any snapshot."""
    return ops.snapshot_gaps(snapshots(spark, data_dir))


def stock_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-over-day rises of a batch's end-of-day stock."""
    return ops.stock_jumps(ops.daily_closing_stock(snapshots(spark, data_dir)))


def _day_rows(day: str) -> str:
    return f"SELECT product, batch, quantity FROM stock_snapshots WHERE {utc_day('snapshot_ts')} = DATE '{day}'"


def _pairs(o: str, c: str, keys: str, cond: str) -> str:
    return f"""
SELECT {keys.replace('K.', 'o.')}, o.quantity AS quantity_start, c.quantity AS quantity_end,
       c.quantity - o.quantity AS change
FROM {o} o JOIN {c} c ON {cond}
UNION ALL
SELECT {keys.replace('K.', 'o.')}, o.quantity, 0, 0 - o.quantity FROM {o} o
WHERE NOT EXISTS (SELECT 1 FROM {c} c WHERE {cond})
UNION ALL
SELECT {keys.replace('K.', 'c.')}, 0, c.quantity, c.quantity FROM {c} c
WHERE NOT EXISTS (SELECT 1 FROM {o} o WHERE {cond})"""


_KEY_COND = "o.product = c.product AND o.batch IS NOT DISTINCT FROM c.batch"

# Plain-SQL statement: opening, closing and change for the default week.
STOCK_CHANGE_SQL = (f"WITH op AS ({_day_rows(DEFAULT_START)}), cl AS ({_day_rows(DEFAULT_END)})"
                    + _pairs("op", "cl", "K.product, K.batch", _KEY_COND))


def _latest_rows(day: str, today: str) -> str:
    return f"""SELECT product, batch, quantity, day FROM (SELECT *, {utc_day('snapshot_ts')} AS day FROM stock_snapshots)
  WHERE day BETWEEN DATE '{day}' - 7 AND least(DATE '{day}', DATE '{today}')
  QUALIFY day = max(day) OVER (PARTITION BY product, batch)"""


# Plain-SQL statement: the week of 12 June 2024 as known on that day.
STOCK_CHANGE_ASOF_SQL = f"""WITH o AS ({_latest_rows('2024-06-10', '2024-06-12')}), c AS ({_latest_rows('2024-06-16', '2024-06-12')})
SELECT coalesce(o.product, c.product) AS product, coalesce(o.batch, c.batch) AS batch, o.day AS start_snapshot, c.day AS end_snapshot,
  CASE WHEN o.day IS NULL THEN 0 ELSE o.quantity END AS quantity_start, CASE WHEN c.day IS NULL THEN 0 ELSE c.quantity END AS quantity_end,
  quantity_end - quantity_start AS change
FROM o FULL JOIN c ON {_KEY_COND}"""

# Plain-SQL statement: every Monday-to-Sunday week.
WEEKLY_STOCK_CHANGE_SQL = f"""WITH d AS (SELECT product, batch, quantity, {utc_day('snapshot_ts')} AS day
  FROM stock_snapshots),
op AS (SELECT day AS week_start, product, batch, quantity FROM d WHERE isodow(day) = 1),
cl AS (SELECT day - 6 AS week_start, product, batch, quantity FROM d WHERE isodow(day) = 7)
""" + _pairs("op", "cl", "K.week_start, K.product, K.batch", "o.week_start = c.week_start AND " + _KEY_COND)

# Plain-SQL statement: the statement sections for the default week.
STOCK_STATEMENT_SQL = f"""WITH op AS ({_day_rows(DEFAULT_START)}), cl AS ({_day_rows(DEFAULT_END)}),
ch AS ({_pairs("op", "cl", "K.product, K.batch", _KEY_COND)})
SELECT 'opening' AS section, product, batch, quantity FROM op
UNION ALL SELECT DISTINCT 'opening', product, batch, 0 FROM cl c
  WHERE NOT EXISTS (SELECT 1 FROM op o WHERE {_KEY_COND})
UNION ALL SELECT 'closing', product, batch, quantity FROM cl
UNION ALL SELECT DISTINCT 'closing', product, batch, 0 FROM op o
  WHERE NOT EXISTS (SELECT 1 FROM cl c WHERE {_KEY_COND})
UNION ALL SELECT 'change', product, batch, change FROM ch"""

# Plain-SQL statement: product roll-up of the default week.
STOCK_CHANGE_BY_PRODUCT_SQL = f"""WITH ch AS ({STOCK_CHANGE_SQL})
SELECT product, count(DISTINCT batch) + max(CASE WHEN batch IS NULL THEN 1 ELSE 0 END) AS batches,
  CAST(sum(quantity_start) AS BIGINT) AS quantity_start, CAST(sum(quantity_end) AS BIGINT) AS quantity_end,
  CAST(sum(change) AS BIGINT) AS change FROM ch GROUP BY product"""

# Plain-SQL statement: new and vanished batches of the default week.
BATCHES_NEW_AND_GONE_SQL = f"""WITH s AS (SELECT DISTINCT product, batch FROM ({_day_rows(DEFAULT_START)})),
e AS (SELECT DISTINCT product, batch FROM ({_day_rows(DEFAULT_END)}))
SELECT product, batch, 'new' AS kind FROM e c WHERE NOT EXISTS (SELECT 1 FROM s o WHERE {_KEY_COND})
UNION ALL
SELECT product, batch, 'gone' FROM s o WHERE NOT EXISTS (SELECT 1 FROM e c WHERE {_KEY_COND})"""

# Plain-SQL statement: end-of-day stock.
DAILY_CLOSING_STOCK_SQL = f"""WITH d AS (SELECT *, {utc_day('snapshot_ts')} AS stock_date FROM stock_snapshots),
l AS (SELECT stock_date, product, batch, max(snapshot_ts) AS last_ts, count(*) AS snapshots FROM d GROUP BY ALL)
SELECT l.stock_date, l.product, l.batch,
  (SELECT max(quantity) FROM d WHERE d.stock_date = l.stock_date AND d.product = l.product
     AND d.batch IS NOT DISTINCT FROM l.batch AND d.snapshot_ts = l.last_ts) AS quantity,
  l.snapshots, l.last_ts FROM l"""

# Plain-SQL statement: repeated snapshot keys.
DUPLICATE_SNAPSHOT_KEYS_SQL = f"""SELECT {utc_day('snapshot_ts')} AS stock_date, product, batch, count(*) AS rows,
  count(DISTINCT (quantity, snapshot_ts)) AS distinct_rows, min(quantity) AS min_quantity,
  max(quantity) AS max_quantity
FROM stock_snapshots GROUP BY ALL HAVING count(*) > 1"""

# Plain-SQL statement: missing snapshot days.
SNAPSHOT_GAPS_SQL = f"""WITH d AS (SELECT DISTINCT product, batch, {utc_day('snapshot_ts')} AS day FROM stock_snapshots),
r AS (SELECT product, batch, min(day) AS lo, max(day) AS hi FROM d GROUP BY ALL),
c AS (SELECT product, batch, CAST(unnest(generate_series(lo + 1, hi - 1, INTERVAL 1 DAY)) AS DATE) AS missing_date
      FROM r WHERE hi - lo > 1)
SELECT product, batch, missing_date FROM c
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.product = c.product AND d.batch IS NOT DISTINCT FROM c.batch
                  AND d.day = c.missing_date)"""

# Plain-SQL statement: day-over-day rises of end-of-day stock.
STOCK_JUMPS_SQL = f"""WITH c AS (SELECT * FROM ({DAILY_CLOSING_STOCK_SQL}) WHERE batch IS NOT NULL AND quantity IS NOT NULL),
p AS (SELECT product, batch, lag(stock_date) OVER w AS prev_date, stock_date,
        lag(quantity) OVER w AS prev_quantity, quantity FROM c
      WINDOW w AS (PARTITION BY product, batch ORDER BY stock_date))
SELECT product, batch, prev_date, stock_date, prev_quantity, quantity, quantity - prev_quantity AS rise
FROM p WHERE prev_date IS NOT NULL AND quantity > prev_quantity"""
