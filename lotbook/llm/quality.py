"""Text quality by a factorisation machine over hashed words, structure and metadata.

Besides a weight, every feature has a short vector; each pair of features in a
text adds the product of their vectors. The sum over all pairs costs no more
than one pass over the features, as half of "square of the sum minus sum of the
squares" (Rendle, "Factorization Machines", 2010).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from lotbook.llm.batches import split_words, sum_per_text, text_slices
from lotbook.llm.samples import bounded_sample, held_out

#: Buckets that words are hashed into, and steps that each structure statistic is told apart by.
BUCKETS, STEPS = 1 << 15, 12
#: Labelled texts of each label that the model is fitted on.
SAMPLE_TEXTS = 4000
RANK, PASSES, BATCH, RATE, DECAY = 6, 12, 64, 0.08, 1e-5
GOOD_FROM = 0.7

#: Byte classes counted in each text, as shares of its bytes.
CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:!?", b"#$%&*+/<=>@\\^_`{|}~", b" \t\r\n\v\f", b"!", b"\n")
STATISTICS = len(CLASSES) + 4


class Features(NamedTuple):
    """Features of consecutive texts in one row: number, value, and how many each text has."""
    index: np.ndarray
    value: np.ndarray
    counts: np.ndarray


def _structure(texts: pa.Array, words_per_text: np.ndarray, distinct_words: np.ndarray) -> np.ndarray:
    """Structure statistics between 0 and 1, texts by statistics."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    start = texts.offset
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[start:start + len(texts) + 1]
    content = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    columns = []
    for letters in CLASSES:
        member = np.zeros(256, np.uint8)
        member[list(letters)] = 1
        columns.append(sum_per_text(member[content], sizes) / np.maximum(sizes, 1))
    lines = [t.split("\n") for t in texts.to_pylist()]
    columns.append(np.array([1 - len(set(line)) / len(line) for line in lines]))
    columns.append(distinct_words / np.maximum(words_per_text, 1))
    columns.append(np.minimum(sizes / np.maximum(words_per_text, 1) / 20, 1))
    columns.append(np.minimum(np.log2(sizes + 1) / 20, 1))
    return np.stack(columns, axis=1)


def features(texts: pa.Array, metadata: np.ndarray) -> Features:
    """``metadata`` is texts by columns, NaN where a value is missing."""
    words, per_text = split_words(pc.utf8_lower(texts))
    coded = words.dictionary_encode()
    bucket = np.array([xxh32_intdigest(w) % BUCKETS for w in coded.dictionary.to_pylist()], np.int64)
    owner = np.repeat(np.arange(len(texts)), per_text)
    keys, uses = np.unique(owner * BUCKETS + bucket[coded.indices.to_numpy()], return_counts=True)
    distinct = np.bincount(keys // BUCKETS, minlength=len(texts))
    # Word values have length 1 in each text, so that long texts don't outweigh their structure.
    values = uses / np.sqrt(np.maximum(sum_per_text(uses.astype(float) ** 2, distinct), 1))[keys // BUCKETS]
    statistics = np.minimum((_structure(texts, per_text, distinct) ** 0.5 * STEPS).astype(np.int64), STEPS - 1)
    known = np.where(np.isnan(metadata), -1, np.log2(np.maximum(metadata, 0) + 1))
    steps = np.concatenate([statistics, np.clip(known.astype(np.int64) // 2 + 1, 0, STEPS - 1)], axis=1)
    steps += BUCKETS + STEPS * np.arange(steps.shape[1])
    ends = np.cumsum(distinct)
    at = np.repeat(ends, steps.shape[1])
    return Features(np.insert(keys % BUCKETS, at, steps.ravel()), np.insert(values, at, 1.0).astype(np.float32),
                    distinct + steps.shape[1])


class Machine:
    """Weights ``bias``, ``weight`` (per feature) and ``vector`` (features by ``RANK``)."""

    def __init__(self, metadata_columns: int):
        size = BUCKETS + STEPS * (STATISTICS + metadata_columns)
        self.bias = 0.0
        self.weight = np.zeros(size, np.float32)
        self.vector = np.random.default_rng(0).normal(0, 0.02, (size, RANK)).astype(np.float32)

    def _sums(self, f: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        starts = np.cumsum(f.counts) - f.counts  # every text has its structure features
        scaled = self.vector[f.index] * f.value[:, None]
        total = np.add.reduceat(scaled, starts)
        pairs = (total ** 2 - np.add.reduceat(scaled ** 2, starts)).sum(axis=1) / 2
        return self.bias + np.add.reduceat(self.weight[f.index] * f.value, starts) + pairs, total, scaled

    def score(self, f: Features) -> np.ndarray:
        """Probability of label 1."""
        return 1 / (1 + np.exp(-np.clip(self._sums(f)[0].astype(float), -30, 30)))

    def fit(self, f: Features, label: np.ndarray) -> None:
        """Minimise log loss with steps scaled per weight (AdaGrad)."""
        rng, ends = np.random.default_rng(1), np.cumsum(f.counts)
        seen_weight, seen_vector = np.full_like(self.weight, 1e-2), np.full_like(self.vector, 1e-2)
        for _ in range(PASSES):
            order = rng.permutation(len(label))
            for first in range(0, len(order), BATCH):
                rows = order[first:first + BATCH]
                at = np.concatenate([np.arange(ends[r] - f.counts[r], ends[r]) for r in rows])
                own = Features(f.index[at], f.value[at], f.counts[rows])
                raw, total, scaled = self._sums(own)
                error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - label[rows]) / len(rows)
                step = np.repeat(error, own.counts).astype(np.float32) * own.value
                index, place = np.unique(own.index, return_inverse=True)
                slope = np.bincount(place, step) + DECAY * self.weight[index]
                towards = step[:, None] * (np.repeat(total, own.counts, axis=0) - scaled)
                slopes = np.stack([np.bincount(place, column) for column in towards.T], axis=1) + DECAY * self.vector[index]
                seen_weight[index] += slope ** 2
                seen_vector[index] += slopes ** 2
                self.weight[index] -= RATE * slope / np.sqrt(seen_weight[index])
                self.vector[index] -= RATE * slopes / np.sqrt(seen_vector[index])
                self.bias -= RATE * error.sum()


def _batch_features(batch: pa.RecordBatch, metadata: list[str]) -> Features:
    columns = [pc.fill_null(batch.column(f"_m{i}"), float("nan")).to_numpy(zero_copy_only=False) for i in range(len(metadata))]
    return features(batch.column("text"), np.stack(columns, axis=1) if columns else np.zeros((batch.num_rows, 0)))


def _inputs(docs: DataFrame, metadata: list[str], *more: str) -> DataFrame:
    return docs.select(*more, "text", *[F.col(c).cast("double").alias(f"_m{i}") for i, c in enumerate(metadata)])


def learn(docs: DataFrame, labels: DataFrame, metadata: list[str], sample_texts: int = SAMPLE_TEXTS) -> Machine:
    """A machine fitted on about ``sample_texts`` texts of each ``quality`` (0 or 1).

    Spark makes the features; the driver gets those of the sample only. Without
    labelled rows the machine scores every text about 0.5.
    """
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("_label"))
    # Drawn from the labels alone, the sample is small enough to send to wherever the texts are.
    chosen = F.broadcast(bounded_sample(known, "_label", sample_texts))
    sample = _inputs(docs, metadata, "doc_id").join(chosen, "doc_id")

    def extract(batches):
        for batch in text_slices(batches):
            f = _batch_features(batch, metadata)
            offsets = pa.array(np.concatenate([[0], np.cumsum(f.counts)]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("_label"), pa.ListArray.from_arrays(offsets, pa.array(f.index, pa.int32())),
                 pa.ListArray.from_arrays(offsets, pa.array(f.value, pa.float32()))], names=["label", "index", "value"])

    rows = (sample.withColumn("_label", F.col("_label").cast("int"))
            .mapInArrow(extract, "label int, index array<int>, value array<float>")
            .orderBy("label", F.hash("index", "value")).toArrow().combine_chunks())
    machine = Machine(len(metadata))
    if rows.num_rows:
        index, value = (pc.list_flatten(rows[c]).to_numpy() for c in ("index", "value"))
        machine.fit(Features(index, value, pc.list_value_length(rows["index"]).to_numpy().astype(np.int64)),
                    rows["label"].to_numpy())
    return machine


def score(docs: DataFrame, machine: Machine, metadata: list[str]) -> DataFrame:
    """``doc_id`` and ``score``, the probability of good quality, for every row; NULL texts count as empty."""
    def judge(batches):
        for batch in text_slices(batches):
            for part in range(0, batch.num_rows, 1000):
                own = batch.slice(part, 1000)
                yield pa.RecordBatch.from_arrays([own.column("doc_id"), pa.array(machine.score(_batch_features(own, metadata)))],
                                                 names=["doc_id", "score"])

    return _inputs(docs, metadata, F.col("doc_id").cast("long")).mapInArrow(judge, "doc_id long, score double")


def document_quality(spark, data_dir: str) -> DataFrame:
    """The quality score of every document, learned from the labelled ones that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    machine = learn(docs.where(~held_out()), labels.where(~held_out()), ["n_chars"])
    return score(docs, machine, ["n_chars"]).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
