"""Order ids of running harvests, output as soon as their run is sure to take them."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.state import GroupStateTimeout

from lotbook.operators.harvest import MAX_ORDERS, PAGE_SIZE, parsed_pages
from lotbook.session import shared_dir
from lotbook.sinks.tables import VersionedTable, new_version_id
from lotbook.sources.tables import table_path
from lotbook.streaming.common import run_until_caught_up, schema_of, table_stream

HARVEST = "run_id string, page int, pos int, order_id string"


def follow_run(next_page: int, taken: int, waiting: dict[int, list | None], page_size: int = PAGE_SIZE,
               max_orders: int = MAX_ORDERS) -> tuple[int, int, bool, list[tuple[int, int, str]]]:
    """Take a run's waiting pages as far as they follow each other.

    ``waiting`` maps page numbers to their elements' order ids (None where an
    element has none), or to None for a failed page; pages that are settled are
    removed. Returns the next page awaited, the number of ids taken so far,
    whether the run has ended, and the new ids as (page, position, id).
    """
    ids: list[tuple[int, int, str]] = []
    while next_page in waiting:
        page = waiting.pop(next_page)
        found = [(next_page, pos, order_id) for pos, order_id in enumerate(page or ()) if order_id is not None]
        ids += found[:max_orders - taken]
        taken = min(taken + len(found), max_orders)
        if page is None or len(page) < page_size or taken == max_orders:
            return next_page, taken, True, ids
        next_page += 1
    return next_page, taken, False, ids


def harvested_ids(pages: DataFrame, page_size: int = PAGE_SIZE, max_orders: int = MAX_ORDERS) -> DataFrame:
    """The ids of a stream of landed pages, which may arrive in any order.

    Of a run, the state holds its pages behind a missing one and how far it has
    come. Once the run has ended only the mark that it has is kept, so that
    pages still to land are known to be too late.
    """
    def follow(key, batches, state):
        next_page, taken, ended, waiting = state.get if state.exists else (0, 0, False, "{}")
        if ended:
            for _ in batches:
                pass
            return
        waiting = {int(page): ids for page, ids in json.loads(waiting).items()}
        for batch in batches:
            for page, failed, ids in zip(batch["page"], batch["failed"], batch["ids"]):
                if page >= next_page:  # a page that lands again was settled before
                    waiting.setdefault(int(page), None if failed else list(ids))
        next_page, taken, ended, ids = follow_run(next_page, taken, waiting, page_size, max_orders)
        state.update((next_page, taken, ended, "{}" if ended else json.dumps(waiting)))
        yield pd.DataFrame([(key[0], *row) for row in ids], columns=["run_id", "page", "pos", "order_id"])

    read = parsed_pages(pages).selectExpr("run_id", "page", "failed", "transform(items, i -> i.WebshopOrderId) as ids")
    return read.groupBy("run_id").applyInPandasWithState(
        follow, HARVEST, "next_page int, taken int, ended boolean, waiting string", "append", GroupStateTimeout.NoTimeout)


def order_harvest_stream(spark: SparkSession, data_dir: str, state_root: str | None = None, source: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    """All order ids that the harvest runs take, in the table that they are appended to while pages land.

    A micro-batch's ids are one part of the table, so one that is repeated after
    a stop replaces its own ids.
    """
    state_root = state_root or f"{shared_dir(spark)}/streams/order_harvest_stream/{new_version_id()}"
    source = source or table_path(data_dir, "order_pages")
    table = VersionedTable(spark, f"{state_root}/ids")
    pages = table_stream(spark, source, schema_of(spark, source), max_files)
    run_until_caught_up(harvested_ids(pages), lambda ids, epoch_id: table.commit(ids, part=f"epoch-{epoch_id:012d}"),
                        f"{state_root}/checkpoint", "append")
    return table.read(HARVEST)
