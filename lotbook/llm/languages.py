"""Language of a text from piece probabilities, summed over all ways to cut its words.

Every language has its own probabilities for the pieces of one fixed public
vocabulary. A word's probability is the sum over all its segmentations, found
by the forward algorithm for all distinct words of a batch at once; a text's is
the product over its words.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lotbook.llm.batches import FEWER_BYTES, leaves_no_memory, split_words, text_slices
from lotbook.llm.samples import bounded_sample, held_out

#: Texts of each language that piece probabilities are learned from.
SAMPLE_TEXTS = 1500
#: Words looked at together, and their letters, the room after shorter words included; a longer word is scored alone.
WORDS_AT_ONCE, LETTERS_AT_ONCE = 10_000, 200_000
#: Letters after which running probabilities are scaled, so that long words don't fall to 0.
SCALED_EVERY = 16
UNKNOWN = "und"
#: Count that every piece has in every language before any text is read.
PRIOR = 0.05
START = "▁"
_BASE = np.uint64(0x9E3779B97F4A7C15)


def letter_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lower-case runs of letters of all texts, and how many each text has."""
    letters = pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL]+", " ")
    return split_words(letters)


def of_similar_length(words: list[str]) -> Iterator[list[int]]:
    """Positions of all words, shortest first, in parts of bounded size."""
    part: list[int] = []
    for i in sorted(range(len(words)), key=lambda i: len(words[i])):
        if part and (len(part) == WORDS_AT_ONCE or (len(part) + 1) * (len(words[i]) + 1) > LETTERS_AT_ONCE):
            yield part
            part = []
        part.append(i)
    if part:
        yield part


class Pieces:
    """The letter pieces of a vocabulary, found in many words at once by a hash of their letters."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
        pieces = sorted(p for p in pieces if p.removeprefix(START).isalpha())
        self.keys = self._keys(pieces)
        #: Beginnings of longer pieces.
        self.begun = self._keys({p[:n] for p in pieces for n in range(1, len(p))})
        self.longest = max(map(len, pieces))
        #: One more than the pieces: a letter that is no piece.
        self.size = len(pieces) + 1

    @classmethod
    def _keys(cls, texts: Iterable[str]) -> np.ndarray:
        texts = sorted(texts, key=len)
        return np.sort(np.concatenate([cls._hash(np.array(list(alike), f"<U{n}").view(np.uint32).reshape(-1, n).astype(np.uint64))
                                       for n, alike in groupby(texts, len)]))

    @staticmethod
    def _longer(key: np.ndarray, letter: np.ndarray) -> np.ndarray:
        key = (key ^ letter) * _BASE
        return key ^ key >> np.uint64(31)

    @classmethod
    def _hash(cls, letters: np.ndarray) -> np.ndarray:
        return reduce(cls._longer, letters.T, np.zeros(len(letters), np.uint64))

    @staticmethod
    def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return at, keys[at] == wanted

    def within(self, words: list[str]) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """Word lengths, and for each piece length from 1 on where such pieces end, in order, and which they are.

        An end is the place of the last letter times the number of words, plus the word's position.
        """
        width = max(map(len, words)) + 1
        letters = np.array([START + w for w in words], f"<U{width}").view(np.uint32).reshape(len(words), width).T
        lengths = (letters > 0).sum(axis=0)
        letters = letters.ravel()
        ends = np.flatnonzero(letters)
        key, found = np.zeros(len(ends), np.uint64), []
        for size in range(1, self.longest + 1):
            key = self._longer(key, letters[ends].astype(np.uint64))
            piece, known = self._find(self.keys, key)
            found.append((ends, np.where(known, piece, self.size - 1)) if size == 1 else (ends[known], piece[known]))
            more = self._find(self.begun, key)[1] & (ends + len(words) < len(letters))
            ends, key = ends[more] + len(words), key[more]
        return lengths, found


def word_scores(pieces: Pieces, words: list[str], chances: np.ndarray) -> np.ndarray:
    """Log probability of every word in every language; ``chances`` is languages by pieces."""
    scores = np.zeros((len(words), len(chances)))
    of_piece = np.ascontiguousarray(chances.T)
    for own in of_similar_length(words):
        lengths, found = pieces.within([words[i] for i in own])
        places = np.arange(lengths.max() + 1) * len(own)
        found = [(size, ends, piece, np.searchsorted(ends, places).tolist()) for size, (ends, piece) in enumerate(found, 1)]
        scale = np.zeros((len(own), len(chances)))
        forward = deque([np.ones_like(scale)], maxlen=pieces.longest)
        for place in range(len(places) - 1):
            total = np.zeros_like(scale)
            for size, ends, piece, first in found:
                low, high = first[place], first[place + 1]
                if low < high:
                    word = ends[low:high] - places[place]
                    total[word] += forward[-size][word] * of_piece[piece[low:high]]
            total[lengths <= place] = forward[-1][lengths <= place]
            forward.append(total)
            if place % SCALED_EVERY == SCALED_EVERY - 1:
                scale += np.log(total)
                forward = deque([f / total for f in forward], maxlen=pieces.longest)
        scores[own] = np.log(forward[-1]) + scale
    return scores


def learn(docs: DataFrame, vocabulary: str, sample_texts: int = SAMPLE_TEXTS) -> tuple[list[str], np.ndarray]:
    """Languages and their piece probabilities, from about ``sample_texts`` texts of each ``lang``.

    Rows without a language or a text teach nothing. What comes to the driver
    is one count per piece and language.
    """
    sample = bounded_sample(docs.where("lang is not null and text is not null").select("doc_id", "lang", "text"),
                            "lang", sample_texts)

    @leaves_no_memory
    def count(batches):
        pieces = Pieces(vocabulary)
        for batch in text_slices(batches, text_bytes=FEWER_BYTES):
            langs = batch.column("lang").dictionary_encode()
            words, per_text = letter_words(batch.column("text"))
            coded = words.dictionary_encode()
            owner = np.repeat(langs.indices.to_numpy(), per_text)
            distinct = coded.dictionary.to_pylist()
            uses = np.zeros((len(langs.dictionary), len(distinct)))
            np.add.at(uses, (owner, coded.indices.to_numpy()), 1)
            totals = np.zeros((len(uses), pieces.size))
            for own in of_similar_length(distinct):
                for ends, piece in pieces.within([distinct[i] for i in own])[1]:
                    for total, use in zip(totals, uses[:, own]):
                        total += np.bincount(piece, use[ends % len(own)], minlength=pieces.size)
            lang, piece = np.nonzero(totals)
            yield pa.RecordBatch.from_arrays([langs.dictionary.take(pa.array(lang)), pa.array(piece, pa.int32()),
                                              pa.array(totals[lang, piece])], names=["lang", "piece", "n"])

    counts = sample.select("lang", "text").mapInArrow(count, "lang string, piece int, n double")
    table = counts.groupBy("lang", "piece").agg(F.sum("n").alias("n")).toArrow()
    langs = sorted(set(table["lang"].to_pylist()))
    chances = np.full((len(langs), Pieces(vocabulary).size), PRIOR)
    row = np.searchsorted(np.array(langs, object), table["lang"].to_numpy().astype(object)) if langs else []
    np.add.at(chances, (row, table["piece"].to_numpy()), table["n"].to_numpy())
    return langs, chances / chances.sum(axis=1, keepdims=True)


def identify(docs: DataFrame, vocabulary: str, langs: list[str], chances: np.ndarray) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``, the probability of that language among those learned.

    A text without a letter, an empty or NULL one, and any text when no
    language was learned, is ``und`` with score 0. Ties go to the language
    first in the alphabet. Repeated rows are judged each.
    """
    @leaves_no_memory
    def judge(batches):
        pieces = Pieces(vocabulary)
        for batch in text_slices(batches, text_bytes=FEWER_BYTES):
            words, per_text = letter_words(batch.column("text"))
            coded = words.dictionary_encode()
            ends = np.cumsum(per_text)
            if len(words) and langs:
                of_word = word_scores(pieces, coded.dictionary.to_pylist(), chances)
                order = coded.indices.to_numpy()
                running = [np.concatenate([[0], np.cumsum(column[order])]) for column in of_word.T]
                total = np.stack([r[ends] - r[ends - per_text] for r in running], axis=1)
                share = np.exp(total - total.max(axis=1, keepdims=True))
                share /= share.sum(axis=1, keepdims=True)
                best = share.argmax(axis=1)
                names, score = np.array(langs, object)[best], share.max(axis=1)
            else:
                names, score = np.full(len(ends), UNKNOWN, object), np.zeros(len(ends))
            names[per_text == 0], score[per_text == 0] = UNKNOWN, 0
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(score)],
                                             names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(judge, "doc_id long, lang_pred string, score double")


def document_languages(spark, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = identify(docs, vocabulary, *learn(docs.where(~held_out()), vocabulary))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
