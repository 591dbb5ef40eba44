"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in few bits are found by pigeonhole: with the 64 bits
cut into more blocks than bits may differ, two close fingerprints agree on the
remaining blocks, so they meet under one of the keys made from them. More
blocks give longer keys; their number follows the number of fingerprints, and
any number finds every close pair. Fingerprints that meet are compared bit by
bit; groups report only the links that hold them together, never all pairs.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lotbook.llm.batches import leaves_no_memory, text_slices
from lotbook.operators.components import connected_components
from lotbook.sinks.scratch import materialize

SHINGLE_WORDS = 4
MAX_BITS = 4
#: Fingerprints of one key compared in one task; larger groups are compared part against part.
GROUP_PART = 2048


def simhash(text: str, words_each: int = SHINGLE_WORDS) -> int:
    """64-bit fingerprint of a text's word shingles, repeats included; 0 without words."""
    words = text.encode().lower().split()  # on bytes: A-Z and ASCII white space only
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(words_each))) if len(words) > words_each else [words]
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, runs), repeat(42)), np.uint64)
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 14):
        octets = hashes[part:part + (1 << 14)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes), bitorder="little").tobytes(), "little", signed=True)


def fingerprints(docs: DataFrame, words_each: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and SimHash ``fingerprint`` (as a signed long) of every text; NULL counts as empty."""
    @leaves_no_memory
    def hashed(batches):
        for batch in text_slices(batches):
            values = [simhash(t, words_each) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values, pa.int64())],
                                             names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(hashed, "doc_id long, fingerprint long")


def block_masks(n: int, max_bits: int = MAX_BITS) -> list[int]:
    """Masks of which two fingerprints within ``max_bits`` always agree on one.

    The fewest blocks are taken for which few of ``n`` random fingerprints meet.
    """
    blocks = max_bits + 1
    while blocks < 3 * max_bits and n / 2 ** (64 * (blocks - max_bits) / blocks) > 0.125:
        blocks += 1
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    parts = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def spanning_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Positions to link so that whatever is connected by close pairs stays connected."""
    links, waiting = [], np.arange(len(prints))
    while len(waiting) > 1:
        reached, waiting = [waiting[0]], waiting[1:]
        while reached and len(waiting):
            at = reached.pop()
            near = np.bitwise_count(prints[waiting] ^ prints[at]) <= max_bits
            if near.any():
                links += [(at, other) for other in waiting[near]]
                reached += list(waiting[near])
                waiting = waiting[~near]
    return links


def close_links(nodes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` between nodes ``(fingerprint, node)`` that connect all within ``max_bits``."""
    masks = block_masks(nodes.count(), max_bits)
    keyed = nodes.select("fingerprint", "node", F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(mask))) for i, mask in enumerate(masks)])).alias("key"))
    crowded = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / GROUP_PART).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), parts).cast("int")
    meetings = F.expr("filter(transform(sequence(0, parts - 1), p -> struct(least(p, own) as low, greatest(p, own) as high)),"
                      " m -> parts = 1 or m.low < m.high)")
    # A fingerprint has many keys, so ``keyed`` is far larger than its source lets Spark expect: it must not be broadcast.
    groups = (keyed.join(crowded.hint("merge"), "key").withColumn("parts", parts).withColumn("own", own)
              .select("key", F.explode(meetings).alias("meeting"), "fingerprint", "node")
              .groupBy("key", "meeting").agg(F.collect_list(F.struct("fingerprint", "node")).alias("members"))
              .select("members"))

    @leaves_no_memory
    def linked(batches):
        for batch in batches:
            column = batch.column(0)
            ends = column.offsets.to_numpy()
            prints = column.values.field("fingerprint").to_numpy().view(np.uint64)
            nodes = column.values.field("node").to_numpy()
            pairs = [nodes[[start + a, start + b]] for start, end in zip(ends, ends[1:])
                     for a, b in spanning_links(prints[start:end], max_bits)]
            a, b = np.array(pairs, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return groups.mapInArrow(linked, "a long, b long")


def near_duplicates(docs: DataFrame, words_each: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest doc_id reachable over close fingerprints.

    Texts without words have fingerprint 0 and are linked like any other. Rows
    that repeat a doc_id are each placed by their own text. A row without a doc_id
    gets the component of its fingerprint, NULL if no row there has an id.
    """
    prints = materialize(fingerprints(docs, words_each), "fingerprints")
    # Copies share a fingerprint: one row each goes on, named by its smallest document.
    nodes = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "fingerprint-nodes")
    links = close_links(nodes.where("node is not null"), max_bits)
    components = connected_components(links).withColumnRenamed("component", "linked")
    labels = nodes.join(components, "node", "left").select("fingerprint", F.coalesce("linked", "node").alias("component_id"))
    return prints.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_groups(spark, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, with its fingerprint in hexadecimal."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
