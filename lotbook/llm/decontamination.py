"""Benchmark items that stand inside training documents.

A short item inside a long document has next to no Jaccard similarity with it,
so items are partitioned by size and every partition looks at windows of its
own length (after Zhu et al., "LSH Ensemble", 2016). Windows and items get
one-permutation MinHash signatures with about as many bins as a window has
shingles; where any bin agrees, the item's shingles are looked up in the whole
document. An item of whose shingles most are there has leaked. Other shingles
may hide an item's in a bin, but not in all bins of a long item (less than once
in a billion); for short items every shingle has a bin to itself.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotbook.llm.batches import FEWER_BYTES, leaves_no_memory, run_hashes, split_words, text_slices, word_hashes
from lotbook.sinks.scratch import materialize

SHINGLE_WORDS = 5
LEAKED_FROM = 0.8
#: Items of up to so many shingles are short.
SHORT = 32
#: Benchmark items, and bytes of their texts, held by the driver and a task at once; more are searched for in several passes.
ITEMS_AT_ONCE, ITEM_BYTES_AT_ONCE = 20_000, 16 << 20
_EMPTY = np.uint64(2**64 - 1)
SCHEMA = "doc_id long, item_id long, shared int, containment double"


def plain_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lower-case words of letters and digits, so that case and punctuation hide nothing."""
    return split_words(pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pN]+", " "))


def _shingle_hashes(words: pa.Array, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' shingles in a row, and how many each text has."""
    hashes = run_hashes(word_hashes(words.dictionary_encode()), counts, SHINGLE_WORDS)
    return hashes, np.maximum(counts - SHINGLE_WORDS + 1, 0)


def window_signatures(hashes: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """MinHash signatures of windows of ``2 * size`` shingles, one every ``size``, and each one's text.

    Any ``size`` consecutive shingles lie in one window. A signature has a bin
    for each shingle of a window and holds the bin's least hash.
    """
    bins = 2 * size
    blocks = -(-counts // size)
    first = np.cumsum(blocks) - blocks
    place = np.arange(len(hashes)) - np.repeat(np.cumsum(counts) - counts, counts)
    block = np.repeat(first, counts) + place // size
    least = np.full((int(blocks.sum()), bins), _EMPTY)
    np.minimum.at(least.ravel(), block * bins + (hashes % np.uint64(bins)).astype(np.int64), hashes)
    text = np.repeat(np.arange(len(counts)), blocks)
    follows = np.flatnonzero(text[1:] == text[:-1])
    windows = least.copy()
    windows[follows] = np.minimum(least[follows], least[follows + 1])
    return windows, text


class Items:
    """Benchmark items by size, with their signatures as sorted bin values."""

    def __init__(self, rows: list[tuple[int, str]]):
        words, counts = plain_words(pa.array([text for _, text in rows], pa.large_string()))
        flat, ends = words.to_pylist(), np.cumsum(counts)
        hashes, shingles = _shingle_hashes(words, counts)
        self.ids = [item_id for item_id, _ in rows]
        self.shingles = [set(shingled(flat[end - n:end])) for end, n in zip(ends, counts)]
        values = defaultdict(list)
        for item, end in enumerate(np.cumsum(shingles)):
            signature, size = hashes[end - shingles[item]:end], SHORT
            if shingles[item] > SHORT:
                size = 1 << int(shingles[item] - 1).bit_length()
                signature = window_signatures(signature, shingles[item:item + 1], size)[0].ravel()
            if len(signature):
                values[size] += [(value, item) for value in np.unique(signature[signature != _EMPTY])]
        self.by_size = {size: (np.array([v for v, _ in sorted(found)], np.uint64), np.array([i for _, i in sorted(found)]))
                        for size, found in values.items()}

    def candidates(self, hashes: np.ndarray, counts: np.ndarray) -> dict[int, set[int]]:
        """Texts with the items that agree with one of their windows in some bin."""
        found = defaultdict(set)
        for size, (values, items) in self.by_size.items():
            if size == SHORT:
                flat, text, bins = hashes, np.repeat(np.arange(len(counts)), counts), 1
            else:
                windows, text = window_signatures(hashes, counts, size)
                flat, bins = windows.ravel(), windows.shape[1]
            at = np.minimum(np.searchsorted(values, flat), len(values) - 1)
            for hit in np.flatnonzero(values[at] == flat):
                low, high = at[hit], np.searchsorted(values, flat[hit], side="right")
                found[int(text[hit // bins])].update(items[low:high].tolist())
        return found


def shingled(words: list[str]) -> list[str]:
    return [" ".join(words[i:i + SHINGLE_WORDS]) for i in range(len(words) - SHINGLE_WORDS + 1)]


def find_leaks(docs: DataFrame, benchmark: DataFrame, leaked_from: float = LEAKED_FROM) -> DataFrame:
    """Pairs of document and benchmark item of whose distinct shingles a share of ``leaked_from`` or more is in the text.

    One row per document row and item: ``doc_id``, ``item_id``, the number of
    ``shared`` shingles and their share, ``containment``. Items of fewer than
    five words prove nothing and are left out, as are NULL texts on either
    side. Equal benchmark rows count once.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null").distinct()
    n, size = items.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text").cast("long")), F.lit(0))).first()
    passes = max(1, -(-n // ITEMS_AT_ONCE), -(-size // ITEM_BYTES_AT_ONCE))

    def search(i: int) -> DataFrame:
        return _search(docs, [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i).collect()], leaked_from)

    # Of several passes each is finished, and its items are let go, before the next one.
    return search(0) if passes == 1 else reduce(DataFrame.union, [materialize(search(i), "leaks") for i in range(passes)])


def _search(docs: DataFrame, rows: list[tuple[int, str]], leaked_from: float) -> DataFrame:
    @leaves_no_memory
    def search(batches):
        items = Items(rows)
        for batch in text_slices(batches, text_bytes=FEWER_BYTES):
            words, counts = plain_words(batch.column("text"))
            ends, found = np.cumsum(counts), []
            for text, possible in items.candidates(*_shingle_hashes(words, counts)).items():
                here = set(shingled(words.slice(ends[text] - counts[text], counts[text]).to_pylist()))
                for item in possible:
                    shared = len(items.shingles[item] & here)
                    if shared >= leaked_from * len(items.shingles[item]):
                        found.append((text, items.ids[item], shared, shared / len(items.shingles[item])))
            text, item, shared, share = zip(*found) if found else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(text, pa.int64())), pa.array(item, pa.int64()),
                 pa.array(shared, pa.int32()), pa.array(share, pa.float64())],
                names=["doc_id", "item_id", "shared", "containment"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, SCHEMA)


def benchmark_leaks(spark, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return find_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
