"""Exact subword token counts without tokenising every text.

Pre-tokens of a batch lie in one ragged array of symbols. In each round every
pre-token applies its lowest-ranked merge at once, so a round is a handful of
array operations whatever the number of pre-tokens; those with no merge left
drop out. What remains of a pre-token's symbols is its token count.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotbook.llm.batches import sum_per_text, text_slices
from lotbook.llm.vocabulary import Vocabulary

NO_MERGE = np.iinfo(np.int64).max


class Merges:
    """The merge ranks of a byte-pair vocabulary as sorted arrays."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        if model["type"] != "BPE" or model.get("continuing_subword_prefix") or model.get("byte_fallback"):
            raise ValueError(f"{path} is no plain byte-pair vocabulary")
        vocab, self.size = model["vocab"], len(model["vocab"])
        ending = model.get("end_of_word_suffix") or ""
        letters = [s for s in vocab if len(s) == 1]
        widest = max(map(ord, letters)) + 1
        self.inner, self.last = np.full((2, widest), -1, np.int64)
        for letter in letters:
            self.inner[ord(letter)] = vocab[letter]
            self.last[ord(letter)] = vocab.get(letter + ending, -1)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        made = np.array([vocab[a + b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.made = keys[order], order, made

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], NO_MERGE)

    def count(self, pretokens: list[str]) -> np.ndarray:
        """How many tokens each pre-token becomes."""
        lengths = np.array([len(p) for p in pretokens], np.int64)
        letters = np.frombuffer("".join(pretokens).encode("utf-32-le"), np.uint32).astype(np.int64)
        letters = np.minimum(letters, len(self.inner) - 1)
        symbols = self.inner[letters]
        ends = np.cumsum(lengths)[lengths > 0] - 1
        symbols[ends] = self.last[letters[ends]]
        owner = np.repeat(np.arange(len(lengths)), lengths)[symbols >= 0]
        symbols = symbols[symbols >= 0]
        counts = np.bincount(owner, minlength=len(lengths))
        while len(symbols) > 1:
            rank = np.where(owner[1:] == owner[:-1], self.rank(symbols[:-1], symbols[1:]), NO_MERGE)
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            sizes = np.diff(starts, append=len(owner))
            lowest = np.repeat(np.minimum.reduceat(np.append(rank, NO_MERGE), starts), sizes)
            hits = np.flatnonzero((rank == lowest[:-1]) & (rank != NO_MERGE))
            if not len(hits):
                break
            # In a row of overlapping hits, as in "aaaa", every other one is a merge.
            first = np.diff(hits, prepend=-2) != 1
            nth = np.arange(len(hits)) - np.maximum.accumulate(np.where(first, np.arange(len(hits)), 0))
            hits = hits[nth % 2 == 0]
            symbols[hits] = self.made[rank[hits]]
            going_on = lowest != NO_MERGE
            going_on[hits + 1] = False
            np.subtract.at(counts, owner[hits], 1)
            symbols, owner = symbols[going_on], owner[going_on]
        return counts


def _pretokens(vocabulary: Vocabulary, parts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct pre-tokens, those of all parts in a row, how many each part has; special strings are pre-token ''."""
    seen: dict[str, int] = {"": 0}
    order, counts = [], np.zeros(len(parts), np.int64)
    normalize = vocabulary.tokenizer.normalizer.normalize_str if vocabulary.tokenizer.normalizer else str
    split = vocabulary.tokenizer.pre_tokenizer.pre_tokenize_str
    for i, part in enumerate(parts):
        before = len(order)
        for text, special in vocabulary.apart(part):
            if special:
                order.append(0)
            else:
                order += [seen.setdefault(p, len(seen)) for p, _ in split(normalize(text))]
        counts[i] = len(order) - before
    return list(seen), np.array(order, np.int64), counts


def token_counts(docs: DataFrame, vocabulary: str, limit: int = 2048) -> DataFrame:
    """Per document its UTF-8 bytes, its tokens, and whether these exceed ``limit``.

    Begin and end tokens are not counted; strings of special tokens inside a
    text count one each, as the vocabulary's library reads them. A NULL text
    counts as empty (0 bytes, 0 tokens); repeated rows are counted each.
    """
    def count(batches):
        words, merges = Vocabulary(vocabulary), Merges(vocabulary)
        for batch in text_slices(batches):
            texts = batch.column("text")
            parts, order, per_text = words.distinct_parts(texts)
            pretokens, used, per_part = _pretokens(words, parts)
            tokens = merges.count(pretokens)
            tokens[0] = 1
            per_part = sum_per_text(tokens[used], per_part)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pc.binary_length(texts).cast(pa.int64()),
                 pa.array(sum_per_text(per_part[order], per_text), pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])

    return (docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, to size training runs and find over-long texts."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return token_counts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
