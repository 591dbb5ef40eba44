"""Which fields the landed responses hold, and how that changes from run to run."""

from __future__ import annotations

import json
from collections import Counter
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TYPES = {bool: "boolean", int: "number", float: "number", str: "string", dict: "object", list: "array"}


def _no_number(text: str):
    raise ValueError(f"{text} is no JSON")


def fields_of(body: str) -> set[tuple[str, str]]:
    """Paths and types of all fields of a JSON object or array; none for anything else.

    A path joins the names of members from the top with dots, and every array on
    the way adds ``[]``. Members with value null are no fields; of repeated
    members the last counts.
    """
    try:
        top = json.loads(body, parse_constant=_no_number)
    except (ValueError, RecursionError):
        return set()
    found, waiting = set(), [("", top)] if isinstance(top, (dict, list)) else []
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, list):
            waiting += [(f"{path}[]", item) for item in value if isinstance(item, (dict, list))]
            continue
        for name, member in value.items():
            if member is not None:
                own = f"{path}.{name}" if path else name
                found.add((own, TYPES[type(member)]))
                if isinstance(member, (dict, list)):
                    waiting.append((own, member))
    return found


def run_fields(responses: DataFrame) -> DataFrame:
    """Per run and field its ``types`` and the number of ``responses`` that hold it, from responses with status 200."""
    def count(batches):
        for batch in batches:
            # A field that a body holds with several types is counted once for each set of types.
            held = Counter()
            for run_id, body in zip(batch["run_id"], batch["body"]):
                types: dict[str, set] = {}
                for path, kind in fields_of(body):
                    types.setdefault(path, set()).add(kind)
                held.update((run_id, path, ",".join(sorted(kinds))) for path, kinds in types.items())
            yield pd.DataFrame([(*key, n) for key, n in held.items()], columns=["run_id", "path", "types", "n"])

    counted = (responses.where("status_code = 200 and body is not null").select("run_id", "body")
               .mapInPandas(count, "run_id string, path string, types string, n long"))
    types = F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.split("types", ",")))))
    return counted.groupBy("run_id", "path").agg(F.array_join(types, ",").alias("types"), F.sum("n").alias("responses"))


def schema_drift(endpoints: dict[str, DataFrame]) -> DataFrame:
    """Fields per endpoint and run with their ``change`` since the run before: 'added', 'removed', 'retyped' or NULL.

    Runs follow each other by their smallest response id; those without any field
    are passed over. A removed field has 0 responses and no types. The first run
    of an endpoint has no changes.
    """
    found = reduce(DataFrame.unionByName, [run_fields(r).withColumn("endpoint", F.lit(name)) for name, r in endpoints.items()])
    starts = reduce(DataFrame.unionByName, [r.groupBy("run_id").agg(F.min("response_id").alias("start")).withColumn("endpoint", F.lit(name))
                                            for name, r in endpoints.items()])
    # One row per run: its number among the endpoint's runs, and the run after it.
    in_order = Window.partitionBy("endpoint").orderBy("start", "run_id")
    runs = starts.join(found.select("endpoint", "run_id").distinct(), ["endpoint", "run_id"]).select(
        "endpoint", "run_id", F.row_number().over(in_order).alias("number"), F.lead("run_id").over(in_order).alias("next_run"))
    numbered = found.join(runs, ["endpoint", "run_id"])
    # Every field is also told to the run after its own, so that two runs meet in one group.
    now = numbered.select("endpoint", "run_id", "path", "types", "responses", F.lit(None).cast("string").alias("before"), (F.col("number") == 1).alias("first"))
    told = numbered.where("next_run is not null").select(
        "endpoint", F.col("next_run").alias("run_id"), "path", F.lit(None).cast("string").alias("types"), F.lit(0).cast("long").alias("responses"),
        F.col("types").alias("before"), F.lit(False).alias("first"))
    change = (F.when(F.col("first"), None).when(F.col("before").isNull(), "added").when(F.col("types").isNull(), "removed")
              .when(F.col("types") != F.col("before"), "retyped"))
    return (now.unionByName(told).groupBy("endpoint", "run_id", "path")
            .agg(F.max("types").alias("types"), F.sum("responses").alias("responses"), F.max("before").alias("before"), F.max("first").alias("first"))
            .select("endpoint", "run_id", "path", "types", "responses", change.alias("change")))
