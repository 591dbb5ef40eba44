"""Mending the product-group routes: which route was probably meant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotbook.operators.routing import ROUTE_COLUMNS
from lotbook.operators.suggestions import MAX_DISTANCE, nearest_routes, plain_text
from lotbook.plans.analytics import UNROUTED_LINES_SQL, unrouted_lines
from lotbook.sources.tables import read_table


def route_suggestions(spark: SparkSession, data_dir: str, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The nearest product group of every report description that lands in none, with the volume it would gain."""
    unrouted = (unrouted_lines(spark, data_dir).where(plain_text("description") != "").groupBy("report", "description")
                .agg(F.sum("rows").alias("rows"), F.sum("quantity").cast("bigint").alias("quantity")))
    return nearest_routes(unrouted, read_table(spark, data_dir, "routes", ROUTE_COLUMNS), max_distance)


def _plain(column: str) -> str:
    return f"regexp_replace(trim(lower({column}), ' '), ' +', ' ', 'g')"


# Plain-SQL statement: every unrouted description against every route of its report.
ROUTE_SUGGESTIONS_SQL = f"""WITH u AS (SELECT report, description, CAST(sum(rows) AS BIGINT) AS rows, CAST(sum(quantity) AS BIGINT) AS quantity
  FROM ({UNROUTED_LINES_SQL}) WHERE {_plain('description')} <> '' GROUP BY ALL),
n AS (SELECT DISTINCT u.report, u.description, r.product_group, r.match_value,
        CAST(levenshtein({_plain('u.description')}, {_plain('r.match_value')}) AS INTEGER) AS distance
      FROM u JOIN routes r ON r.report = u.report AND r.match_on = 'description' WHERE distance <= {MAX_DISTANCE}
      QUALIFY distance = min(distance) OVER (PARTITION BY u.report, u.description))
SELECT u.report, u.description, n.product_group, n.match_value, n.distance, u.rows, u.quantity
FROM u LEFT JOIN n ON n.report = u.report AND n.description = u.description"""
