"""Pages landing in any order, with stops in between, give the ids of the batch harvest."""

import json
import random

from pyspark.sql import functions as F

from lotbook.plans import trace_jobs
from lotbook.streaming import harvest
from oracle import rows_of_spark


def test_any_arrival_order_and_restarts(spark, sf001, workdir):
    pages = spark.read.parquet(f"{sf001}/order_pages.parquet")
    landing, expected = f"{workdir}/landing", rows_of_spark(trace_jobs.order_id_harvest(spark, sf001))
    shuffled = pages.withColumn("part", F.pmod(F.xxhash64("response_id", F.lit(5)), F.lit(4)))
    for part in range(4):
        shuffled.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(landing)
        found = rows_of_spark(harvest.order_harvest_stream(spark, sf001, f"{workdir}/state", source=landing, max_files=1))
        assert not found - expected and max(found.values(), default=1) == 1
    assert found == expected


def test_a_run_in_any_order():
    """Runs with failed, empty, short and missing pages, elements without an id, and a cap inside a page."""
    rng = random.Random(1)
    for _ in range(500):
        size, cap = 3, rng.choice([4, 7, 100])
        pages = {n: rng.choice([["a", "b", "c"]] * 8 + [["a", None, "c"], ["a"], [], None]) for n in range(rng.randint(1, 8)) if rng.random() < 0.95}
        expected, page = [], 0
        while page in pages and pages[page] is not None:
            expected += [(page, i, x) for i, x in enumerate(pages[page]) if x]
            if len(pages[page]) < size:
                break
            page += 1
        order, waiting, found = rng.sample(sorted(pages), len(pages)), {}, []
        next_page, taken, ended = 0, 0, False
        for number in order:
            if not ended:
                waiting[number] = pages[number]
                next_page, taken, ended, ids = harvest.follow_run(next_page, taken, json.loads(json.dumps(waiting), object_hook=lambda d: {int(k): v for k, v in d.items()}), size, cap)
                found += ids
                waiting = {n: p for n, p in waiting.items() if n >= next_page}
        assert found == expected[:cap]
