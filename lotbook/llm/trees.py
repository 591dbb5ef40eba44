"""Document fingerprints that show where two versions of a text differ.

A fingerprint is a Merkle tree: a text's sections, their paragraphs and the
sentences of these each have a hash, and every node's hash is made from those
below it. Equal roots mean equal texts; below differing roots only the branches
that differ need a look.

As text, a fingerprint is ``root;section;section...``, a section is
``hash,paragraph,paragraph...``, and a paragraph is its hash, a colon and the
six hexadecimal digits of each sentence.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lotbook.llm.batches import text_slices

#: A sentence runs to its closing punctuation or to a table's column mark, white space included.
SENTENCE = re.compile(r"[^.!?|]*[.!?|]+\s*|[^.!?|]+$")
#: Where no blank line ends a section, one paragraph in so many does, chosen by its hash, so that edits elsewhere don't move it.
PARAGRAPHS_PER_SECTION = 8
LEAF = 6
#: Stands for a missing doc_id in the order of documents.
NO_ID = -2**63
COMPARISON = {"doc_id": pa.int64(), "n_chars": pa.int64(), "edited_sha256": pa.string(), "fingerprint": pa.string(),
              "edited_fingerprint": pa.string(), "near_edited": pa.float64(), "near_next": pa.float64()}


def fingerprint(text: str) -> str:
    """The Merkle tree of ``text``; line breaks end paragraphs."""
    sections, section = [], []
    for paragraph in text.split("\n"):
        leaves = "".join([f"{xxh64_intdigest(s) & 0xFFFFFF:06x}" for s in SENTENCE.findall(paragraph)])
        digest = xxh64_intdigest(paragraph)
        section.append(f"{digest & 0xFFFFFFFF:08x}:{leaves}")
        if not paragraph or digest >> 32 & PARAGRAPHS_PER_SECTION - 1 == 0:
            sections.append(section)
            section = []
    if section:
        sections.append(section)
    nodes = [f"{xxh64_intdigest(','.join(s)):016x},{','.join(s)}" for s in sections]
    root = hashlib.blake2b(text.encode(), digest_size=16)
    root.update(";".join(nodes).encode())
    return f"{root.hexdigest()};{';'.join(nodes)}"


def _differing(a: list[str], b: list[str]) -> tuple[list[str], list[str]]:
    """Branches of each side without an equal one on the other."""
    left, right = Counter(a), Counter(b)
    return list((left - right).elements()), list((right - left).elements())


def changed_branches(a: str, b: str) -> tuple[list[str], list[str]]:
    """Paragraphs (as their nodes) that only the first and only the second fingerprint has."""
    if a.split(";", 1)[0] == b.split(";", 1)[0]:
        return [], []
    sections = _differing(a.split(";")[1:], b.split(";")[1:])
    return _differing(*([p for s in side for p in s.split(",")[1:]] for side in sections))


def _sentences(paragraphs: list[str]) -> list[str]:
    """Leaves below paragraphs; one without sentences counts as one of its own."""
    return [leaves[i:i + LEAF] for p in paragraphs for leaves in [p.split(":")[1] or "-"] for i in range(0, len(leaves), LEAF)]


def likeness(a: str, b: str) -> float:
    """Share of sentences that two fingerprints have in common, 1 for equal texts."""
    left, right = changed_branches(a, b)
    if not left and not right:
        return 1.0 if a.split(";", 1)[0] == b.split(";", 1)[0] else 1 - 1e-9  # the same parts in another order
    size = max(sum(len(_sentences(s.split(",")[1:])) for s in tree.split(";")[1:]) for tree in (a, b))
    only_left, only_right = _differing(_sentences(left), _sentences(right))
    return 1 - max(len(only_left), len(only_right)) / size


def with_next(docs: DataFrame) -> DataFrame:
    """``slot``, ``id`` and ``text`` of all documents, dealt into ranges of ids that each end with what follows them.

    Partitions hold whole ranges in descending order of id; equal ids are in
    order of a hash of their text, rows without an id come last. The number
    ``slot`` is twice the range, and one more for the copy of the next range's
    first document. The largest document follows the smallest.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), "text")
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ends = np.unique(docs.approxQuantile("id", [(i + 1) / parts for i in range(parts - 1)], 0.1 / parts) or [0.0])

    @F.pandas_udf("int")
    def range_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(ends, ids.to_numpy(), side="left").astype(np.int32))

    firsts = sorted(tuple(r) for r in docs.groupBy(range_of("id").alias("range")).agg(F.max("id")).collect())
    followed = {first: firsts[(i + 1) % len(firsts)][0] for i, (_, first) in enumerate(firsts)}

    @F.pandas_udf("array<int>")
    def slots(ids: pd.Series) -> pd.Series:
        own = np.searchsorted(ends, ids.to_numpy(), side="left") * 2
        return pd.Series([[o, followed[i] * 2 + 1] if i in followed else [o] for o, i in zip(own.tolist(), ids.tolist())])

    return (docs.select(F.explode(slots("id")).alias("slot"), "id", "text")
            .repartition(F.shiftright("slot", 1)).sortWithinPartitions("slot", F.desc("id"), F.xxhash64("text")))


def edit_comparisons(docs: DataFrame) -> DataFrame:
    """Every document's fingerprint beside those of an edited copy and of the next document.

    The edited text has its last third of code points replaced by as many (or
    all) from the start of the next document in descending order of doc_id.
    ``near_edited`` and ``near_next`` are the fingerprints' likeness. NULL texts
    count as empty; one document alone follows itself; repeated rows follow
    each other.
    """
    def compare(batches):
        before = None
        for batch in text_slices(batches):
            rows = []
            for slot, doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
                known = None
                if before and before[0] >> 1 == slot >> 1:
                    _, own_id, own, own_print = before
                    known, replaced = fingerprint(text), len(own) // 3
                    edited = own[:len(own) - replaced] + text[:replaced]
                    edited_print = fingerprint(edited)
                    rows.append((None if own_id == NO_ID else own_id, len(own), hashlib.sha256(edited.encode()).hexdigest(),
                                 own_print, edited_print, likeness(own_print, edited_print), likeness(own_print, known)))
                before = None if slot & 1 else (slot, doc_id, text, known or fingerprint(text))
            columns = zip(*rows) if rows else [()] * len(COMPARISON)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, COMPARISON.values())],
                                             names=list(COMPARISON))

    return with_next(docs).mapInArrow(
        compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
                 " near_edited double, near_next double")


def document_fingerprints(spark, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how well they tell an edit from another text."""
    return edit_comparisons(spark.read.parquet(f"{data_dir}/documents.parquet"))
