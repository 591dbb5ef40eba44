"""Passages that an earlier document already has, cut out of later ones.

A phrase is a run of consecutive words. Documents are dealt into blocks of
bounded size. First, blocks exchange one short hash for each stretch of a text
(the least among a phrase's shorter runs, which equal phrases share), so only
phrases that may recur are looked at again. Those are then confirmed by hashes of
96 bits: each is traced to the smallest document that has it. At last every block compiles its
recurring phrases, joined to passages, into Aho-Corasick automata and streams
all its documents through them to find every occurrence.

What blocks exchange is summed up per block, so a passage in very many
documents is no larger a group than there are blocks.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from lotbook.llm.batches import ragged_take, run_hashes, split_words

PHRASE_WORDS = 13
#: Words of the shorter runs of which the one with the least hash stands for a phrase.
ANCHOR_WORDS = 5
BLOCK_BYTES = 8 << 20
#: Passages in one automaton; a block with more has several.
PASSAGES_EACH = 20_000
#: Stands for a missing doc_id: no document comes later.
NO_ID = 2**63 - 1


def word_keys(words: pa.Array) -> np.ndarray:
    """Two independent 64-bit hashes of every word."""
    return np.frombuffer(b"".join(map(xxh3_128_digest, words.to_pylist())), np.uint64).reshape(-1, 2)


def _sorted_groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts equal rows of two numbers together, earlier ones first, and where in it a new row begins."""
    order = np.argsort(keys[:, 0], kind="stable")
    first, second = keys[order].T
    new = np.append(True, first[1:] != first[:-1])[:len(keys)]
    if (second[1:] != second[:-1])[~new[1:]].any():  # rows that share the first number only
        order = np.lexsort((keys[:, 1], keys[:, 0]))
        first, second = keys[order].T
        new = np.append(True, (first[1:] != first[:-1]) | (second[1:] != second[:-1]))
    return order, new


class _Block:
    """The words of a block's documents as codes, with the hash and place of every phrase.

    Rows reach a task in any order; they are sorted, so that places stay the
    same from one pass to the next.
    """

    def __init__(self, table: pa.Table):
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.doc_ids = table["doc_id"].to_numpy()
        words, self.counts = split_words(table["text"].combine_chunks().cast(pa.large_string()))
        coded = words.dictionary_encode()
        self.words, self.codes = coded.dictionary, coded.indices.to_numpy()
        self.hashes = word_keys(coded.dictionary)[self.codes]
        self.starts = np.cumsum(self.counts) - self.counts
        phrases = np.maximum(self.counts - PHRASE_WORDS + 1, 0)
        self.owner = np.repeat(np.arange(len(phrases)), phrases)
        self.place = np.arange(len(self.owner)) + np.repeat(self.starts - np.cumsum(phrases) + phrases, phrases)

    def phrases(self) -> np.ndarray:
        """Both hashes of every phrase."""
        return np.stack([run_hashes(half, self.counts, PHRASE_WORDS) for half in self.hashes.T], axis=1).view(np.int64)

    def anchors(self) -> np.ndarray:
        """For every phrase the least hash of its shorter runs."""
        runs = np.zeros(len(self.codes), np.uint64)  # of the run that starts at each word
        counts = np.maximum(self.counts - ANCHOR_WORDS + 1, 0)
        at = np.arange(counts.sum()) + np.repeat(self.starts - np.cumsum(counts) + counts, counts)
        runs[at] = run_hashes(self.hashes[:, 0], self.counts, ANCHOR_WORDS)
        least = runs[self.place]
        for i in range(1, PHRASE_WORDS - ANCHOR_WORDS + 1):
            np.minimum(least, runs[self.place + i], out=least)
        return least.view(np.int64)


def _anchor_rows(key: tuple, table: pa.Table) -> pa.Table:
    block = _Block(table)
    anchors, doc_ids = block.anchors(), block.doc_ids[block.owner]
    order = np.argsort(anchors, kind="stable")
    anchors, doc_ids = anchors[order], doc_ids[order]
    starts = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1])[:len(anchors)])
    several = np.minimum.reduceat(doc_ids, starts) < np.maximum.reduceat(doc_ids, starts) if len(starts) else np.zeros(0, bool)
    return pa.table({"block": pa.array(np.full(len(starts), key[0].as_py(), np.int32)), "anchor": anchors[starts], "several": several})


def _phrase_rows(key: tuple, table: pa.Table, recurring: pa.Table) -> pa.Table:
    """Distinct phrases of a block with a recurring anchor: where each is first, its smallest document, and if there are several."""
    block = _Block(table)
    chosen = np.flatnonzero(np.isin(block.anchors(), recurring["anchor"].to_numpy()))
    phrases = block.phrases()[chosen]
    order, new = _sorted_groups(phrases)
    starts, doc_ids = np.flatnonzero(new), block.doc_ids[block.owner[chosen[order]]]
    first, last = (ufunc.reduceat(doc_ids, starts) if len(starts) else doc_ids for ufunc in (np.minimum, np.maximum))
    at = order[starts]
    in_text = np.argsort(at)  # neighbours share their document, so rows take less space
    at, first, last = at[in_text], first[in_text], last[in_text]
    return pa.table({"block": pa.array(np.full(len(at), key[0].as_py(), np.int32)), "place": chosen[at].astype(np.int32),
                     "phrase": phrases[at, 0], "check": phrases[at, 1].astype(np.int32), "first": first, "several": first < last})


def _as_text(codes: np.ndarray) -> str:
    """One character per code, leaving out the range that UTF-16 reserves."""
    return (codes + np.where(codes >= 0xD800, 0x800, 0)).astype("<u4").tobytes().decode("utf-32-le")


def join_phrases(phrases: np.ndarray, owner: np.ndarray, known: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    """Passages of a block: where one occurs, its words, and the smallest document that has it.

    ``phrases`` are those of all documents (``owner``) in a row, numbered from
    0; ``known`` are the recurring ones, with ``first`` the smallest document of
    each. Phrases that follow each other wherever they occur in the block
    make one passage, so that passages are few and cover the same words.
    """
    uses = np.bincount(phrases)
    at = np.empty(len(uses), np.int64)
    at[phrases[::-1]] = np.arange(len(phrases))[::-1]  # the first place is written last
    recurring, source = np.zeros(len(uses), bool), np.zeros(len(uses), np.int64)
    recurring[known], source[known] = True, first
    after = np.where(np.append(owner[1:] == owner[:-1], False)[:len(owner)], np.append(phrases[1:], -1)[:len(owner)], -1)
    least, most = np.full(len(uses), len(uses)), np.full(len(uses), -1)
    np.minimum.at(least, phrases, after)
    np.maximum.at(most, phrases, after)
    joined = recurring & (least == most) & (least >= 0)
    joined &= recurring[least] & (uses[least] == uses) & (source[least] == source)
    begins = recurring.copy()
    begins[least[joined]] = False
    order = known[np.argsort(at[known])]  # phrases of a passage first occur one after the other
    begin = np.flatnonzero(begins[order])
    lengths = np.diff(begin, append=len(order)) + PHRASE_WORDS - 1
    return at[order[begin]], lengths, source[order[begin]]


def find_passages(codes: np.ndarray, counts: np.ndarray, places: np.ndarray, lengths: np.ndarray, first: np.ndarray,
                  doc_ids: np.ndarray) -> np.ndarray:
    """Which words are covered by a passage that a smaller document has.

    The passages start at ``places`` of ``codes`` and have ``lengths`` words;
    ``first`` is the smallest document with each.
    """
    changes = np.zeros(len(codes) + 1, np.int64)
    ends = np.cumsum(counts)
    for part in range(0, len(places), PASSAGES_EACH):
        sizes = lengths[part:part + PASSAGES_EACH]
        patterns = codes[ragged_take(places[part:part + PASSAGES_EACH], sizes)]
        known, numbered = np.unique(patterns, return_inverse=True)
        letters = np.zeros(int(codes.max()) + 1, np.int64)  # 0: in no passage
        letters[known] = np.arange(1, len(known) + 1)
        automaton, keys, at = ahocorasick.Automaton(), _as_text(numbered + 1), 0
        for size, document in zip(sizes.tolist(), first[part:part + PASSAGES_EACH].tolist()):
            automaton.add_word(keys[at:at + size], (size, document))
            at += size
        automaton.make_automaton()
        text = _as_text(letters[codes])
        for start, end, doc_id in zip((ends - counts).tolist(), ends.tolist(), doc_ids.tolist()):
            for last, (size, document) in automaton.iter(text[start:end]):
                if document < doc_id:
                    changes[start + last + 1 - size] += 1
                    changes[start + last + 1] -= 1
    return np.cumsum(changes[:-1]) > 0


def _cut(table: pa.Table, confirmed: pa.Table) -> pa.Table:
    block = _Block(table)
    order, new = _sorted_groups(block.phrases())
    phrases = np.empty(len(order), np.int64)
    phrases[order] = np.cumsum(new) - 1
    starts, lengths, first = join_phrases(phrases, block.owner, phrases[confirmed["place"].to_numpy()], confirmed["first"].to_numpy())
    removed = find_passages(block.codes, block.counts, block.place[starts], lengths, first, block.doc_ids)
    running = np.concatenate([[0], np.cumsum(removed)])
    ends = np.cumsum(block.counts)
    left = np.concatenate([[0], ends - running[ends]])
    kept = pa.ListArray.from_arrays(pa.array(left, pa.int32()), block.words.take(pa.array(block.codes[~removed])))
    doc_ids = pa.array(block.doc_ids, mask=block.doc_ids == NO_ID)
    return pa.table({"doc_id": doc_ids, "n_words": block.counts, "n_removed": running[ends] - running[ends - block.counts],
                     "kept": pc.binary_join(kept, pa.scalar(" ", pa.large_string())).cast(pa.string())})


def cut_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words left over joined by single spaces.

    A word goes if it lies in a phrase of 13 words that a document with a
    smaller doc_id has too; phrases are judged in the texts as given. NULL and
    empty texts have no words. Rows that repeat a doc_id leave each other alone;
    a row without an id comes after all others.
    """
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    texts = texts.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(size // BLOCK_BYTES + 1)).cast("int").alias("block"), "doc_id", "text")
    blocks = texts.groupBy("block")

    of_anchor = Window.partitionBy("anchor")
    recurring = (blocks.applyInArrow(_anchor_rows, "block int, anchor long, several boolean")
                 .withColumn("blocks", F.count("*").over(of_anchor)).where("several or blocks > 1").select("block", "anchor"))
    of_phrase = Window.partitionBy("phrase", "check")
    confirmed = (blocks.cogroup(recurring.groupBy("block"))
                 .applyInArrow(_phrase_rows, "block int, place int, phrase long, check int, first long, several boolean")
                 .withColumn("smallest", F.min("first").over(of_phrase)).where("several or smallest < first")
                 .select("block", "place", F.col("smallest").alias("first")))
    return blocks.cogroup(confirmed.groupBy("block")).applyInArrow(_cut, "doc_id long, n_words long, n_removed long, kept string")


def documents_without_repeats(spark, data_dir: str) -> DataFrame:
    """How much of every document repeats an earlier one, with a digest of what is left."""
    found = cut_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
