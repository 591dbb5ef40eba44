"""Packing tokenised documents into training sequences of a fixed capacity.

Sequences are planned from the number of pieces of each length, at most one
count per token of capacity however many documents there are. The plan starts
as best-fit decreasing's and is bettered, where it wastes a sequence, by bin
completion (Korf, 2002): take the largest piece left, enumerate the
undominated fillings of the room beside it, and branch on them, dropping
branches whose waste already exceeds what a better plan could afford. Spark
then numbers the pieces of each length and looks up their places.
"""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotbook.llm.batches import TEXT_BYTES, leaves_no_memory, text_slices
from lotbook.llm.vocabulary import Vocabulary
from lotbook.sinks.scratch import materialize

#: Fillings looked at beside one largest piece, and those kept to branch on.
LOOKED_AT, KEPT = 400, 4
#: Fillings tried in all before the best plan so far is taken.
TRIED = 20_000

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = 4096, end_id: int = 1,
                 text_bytes: int = TEXT_BYTES) -> DataFrame:
    """Token ids of every text, closed by ``end_id``, cut into pieces of at most ``capacity``.

    ``ids`` holds little-endian unsigned 32-bit ids; ``start`` is the number of
    the document's ids before the piece. Only documents longer than the
    capacity are cut. A NULL text counts as empty and yields the end id alone;
    repeated rows each yield their pieces. Fewer ``text_bytes`` at once take less
    memory and more time.
    """
    @leaves_no_memory
    def cut(batches):
        encoder = Vocabulary(vocabulary)
        for batch in text_slices(batches, text_bytes=text_bytes):
            for first, ids, lengths in encoder.encode_texts(batch.column("text")):
                ids = np.insert(ids, np.cumsum(lengths), end_id).astype("<u4")
                lengths = lengths + 1
                pieces = -(-lengths // capacity)
                row = np.repeat(np.arange(len(lengths)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(lengths[row] - start, capacity)
                ends = np.concatenate([[0], np.cumsum(length * 4)]).astype(np.int32)
                binary = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(ends), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row + first)), pa.array(piece, pa.int32()),
                     pa.array(start, pa.int64()), pa.array(length, pa.int64()), binary],
                    names=["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECE_SCHEMA)


def fillings(counts: dict[int, int], lengths: list[int], room: int) -> list[tuple[int, ...]]:
    """Undominated ways to fill ``room``, least waste first.

    ``lengths`` are the lengths in stock, ascending. Every filling ends with the
    largest piece that still fits, and one that wastes more than the largest
    single piece would is dominated by that piece and left out.
    """
    found: list[tuple[int, tuple[int, ...]]] = []
    looked_at, worst = 0, room

    def extend(chosen: tuple[int, ...], room: int, largest: int) -> bool:
        """Whether to stop: nothing beats a filling without waste."""
        nonlocal looked_at, worst
        at = bisect_right(lengths, min(room, largest)) - 1
        while at >= 0 and chosen.count(lengths[at]) >= counts[lengths[at]]:
            at -= 1
        if at < 0:
            looked_at += 1
            if room <= worst:
                found.append((room, chosen))
                if len(chosen) == 1:
                    worst = room
            return room == 0 or looked_at >= LOOKED_AT
        first = at
        while at >= 0 and lengths[at] * 2 >= lengths[first]:
            length = lengths[at]
            left = counts[length] - chosen.count(length)
            copies = min(left, 1 if length * 32 > room else room // length)  # small pieces go in by the handful
            if copies and extend(chosen + (length,) * copies, room - length * copies, length):
                return True
            at -= 1
        return False

    extend((), room, room)
    return [chosen for _, chosen in sorted(found, key=lambda f: (f[0], len(f[1])))[:KEPT]]


def best_fit(stock: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing: each piece, largest first, goes where it leaves the least room.

    Sequences filled alike are kept as one with their number.
    """
    by_room: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    rooms: list[int] = []  # ascending

    def put(sequence: tuple[int, ...], n: int, room: int) -> None:
        if n and room not in by_room:
            insort(rooms, room)
            by_room[room] = []
        if n:
            by_room[room].append((sequence, n))

    for length in sorted(stock, reverse=True):
        left = stock[length]
        while left:
            at = bisect_left(rooms, length)
            room = rooms[at] if at < len(rooms) else capacity
            each = min(room // length, left)  # the room beside a piece is the least for the next one
            sequence, n = by_room[room].pop() if at < len(rooms) else ((), left // each)
            if at < len(rooms) and not by_room[room]:
                del by_room[room], rooms[at]
            filled = min(n, left // each)
            put(sequence, n - filled, room)
            put(sequence + (length,) * each, filled, room - each * length)
            left -= filled * each
    return [filled for alike in by_room.values() for filled in alike]


def plan_sequences(stock: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Sequences as (piece lengths, how many alike), as few in all as the search finds, never more than best fit's.

    It ends early once the plan meets the lower bound, all tokens over capacity.
    """
    counts = {length: n for length, n in stock.items() if n}
    lengths = sorted(counts)
    total = sum(length * n for length, n in counts.items())
    least = -(-total // capacity)
    best = best_fit(counts, capacity)
    fewest = sum(n for _, n in best)
    used, waste, tried, descended = 0, 0, 0, False
    taken: list[tuple[tuple[int, ...], int]] = []

    def options() -> Iterator[tuple[int, ...]]:
        largest = lengths[-1]
        counts[largest] -= 1
        around = fillings(counts, lengths, capacity - largest)
        counts[largest] += 1
        return iter([(largest, *f) for f in around])

    def put_back() -> None:
        nonlocal used, waste
        sequence, n = taken.pop()
        for length in set(sequence):
            if not counts[length]:
                lengths.insert(bisect_right(lengths, length), length)
            counts[length] += n * sequence.count(length)
        used, waste = used - n, waste - n * (capacity - sum(sequence))

    branches = [options()] if fewest > least else []
    while branches:
        sequence = next(branches[-1], None)
        if sequence is None:
            branches.pop()
            if taken:
                put_back()
            continue
        n = min(counts[length] // sequence.count(length) for length in set(sequence))
        for length in set(sequence):
            counts[length] -= n * sequence.count(length)
            if not counts[length]:
                lengths.remove(length)
        taken.append((sequence, n))
        used, waste, tried = used + n, waste + n * (capacity - sum(sequence)), tried + 1
        if not lengths and used < fewest:
            best, fewest = list(taken), used
        ended = not lengths or waste > (fewest - 1) * capacity - total
        descended = descended or ended  # the first plan is always followed to its end
        if fewest == least or descended and tried >= TRIED:
            break
        if ended:
            put_back()
        else:
            branches.append(options())
    return best


def _places(plan: list[tuple[tuple[int, ...], int]]) -> pd.DataFrame:
    """For each length, stretches of piece numbers and where they go, ordered by (length, first)."""
    rows, numbered, sequence_id = [], {}, 0
    for sequence, n in plan:
        offset = 0
        for length in dict.fromkeys(sequence):
            alike = sequence.count(length)
            first = numbered.get(length, 0)
            rows.append((length, first, sequence_id, offset, alike))
            numbered[length] = first + n * alike
            offset += length * alike
        sequence_id += n
    return pd.DataFrame(rows, columns=["length", "first", "sequence", "offset", "alike"]).sort_values(
        ["length", "first"], ignore_index=True)


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` at which each is placed.

    Needs a column ``length`` (1 to ``capacity``); all other columns are kept.
    Sequences have no gaps: their pieces follow each other from offset 0. An
    empty table stays empty.
    """
    pieces = materialize(pieces, "pieces")
    stock = {row["length"]: row["n"] for row in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = _places(plan_sequences(stock, capacity))
    # Pieces of a length are numbered in blocks, so that a frequent length is spread over many tasks.
    blocks = max(1024, sum(stock.values()) // 1_000_000)
    names = [c for c in pieces.columns if c != "length"]
    blocked = pieces.withColumn("_block", F.pmod(F.xxhash64(*names), F.lit(blocks)))
    before = (blocked.groupBy("length", "_block").agg(F.count("*").alias("_n"))
              .withColumn("_before", F.sum("_n").over(
                  Window.partitionBy("length").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)))
              .select("length", "_block", F.coalesce("_before", F.lit(0)).alias("_before")))
    within = Window.partitionBy("length", "_block").orderBy(*[n for n in names if n in ("doc_id", "piece")] or names)
    numbered = blocked.withColumn("_nth", F.row_number().over(within) - 1).join(before, ["length", "_block"])
    keys = places["length"].to_numpy(np.int64) << 44 | places["first"].to_numpy(np.int64)
    sequence, offset, alike, first = (places[c].to_numpy(np.int64) for c in ("sequence", "offset", "alike", "first"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, nth: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, length.to_numpy() << 44 | nth.to_numpy(), side="right") - 1
        beyond = nth.to_numpy() - first[at]
        return pd.DataFrame({"sequence_id": sequence[at] + beyond // alike[at],
                             "offset": offset[at] + beyond % alike[at] * length.to_numpy()})

    return (numbered.withColumn("_place", place("length", F.col("_before") + F.col("_nth")))
            .select(*pieces.columns, "_place.sequence_id", "_place.offset"))


def pack_documents(spark, data_dir: str) -> DataFrame:
    """Every document's pieces, a checksum of their ids and their place in 4096-token sequences."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    pieces = token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
