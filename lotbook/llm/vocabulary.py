"""A public subword vocabulary (a ``tokenizers`` JSON file) applied to the distinct words of a batch.

Many texts share their words, so a batch is reduced to its distinct words
first. That is exact for vocabularies that ignore white space; for others each
whole text counts as one word.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lotbook.llm.batches import ragged_take, split_words, sum_per_text

#: Words joined into one call of the library.
WORDS_PER_CALL = 256
#: Parts whose token ids are laid out at once.
PARTS_AT_ONCE = 500_000


class Vocabulary:
    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.ignores_space = self.ids(" a \n b") == self.ids("a") + self.ids("b")
        self.ignores_case = self.ids("A") == self.ids("a")
        self._specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")" if self.special else "(?!)")
        self._tail = "".join(set(string.punctuation) - set("".join(self.special)))

    def ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def apart(self, text: str) -> list[tuple[str, bool]]:
        """``text`` in stretches, each with whether it is the string of a special token."""
        if not self._specials.search(text):
            return [(text, False)]
        return [(t, t in self.special) for t in self._specials.split(text) if t]

    def distinct_parts(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Distinct parts, the parts of all texts as numbers in reading order, and how many each text has.

        A part is a word, or the word's stem and its closing punctuation apart:
        where a letter or digit meets such punctuation, a token always ends.
        """
        if not self.ignores_space:
            coded = texts.dictionary_encode()
            return coded.dictionary.to_pylist(), coded.indices.to_numpy(), np.ones(len(texts), np.int64)
        words, counts = split_words(texts)
        coded = words.dictionary_encode()
        words = coded.dictionary
        low = pc.ascii_lower(words) if self.ignores_case else words
        stems = pc.ascii_rtrim(low, characters=self._tail)
        cut = pc.and_(pc.not_equal(stems, low), pc.match_substring_regex(stems, "[0-9A-Za-zÀ-ÖØ-öø-ž]$"))
        for text in self.special:
            special = pc.match_substring(words, text, ignore_case=True)
            low, cut = pc.if_else(special, words, low), pc.and_not(cut, special)
        heads = pc.if_else(cut, stems, low).dictionary_encode()
        parts, tails = heads.dictionary.to_pylist(), {"": 0}
        pairs = np.zeros((len(words), 2), np.int32)
        pairs[:, 0] = heads.indices.to_numpy()
        pairs[cut.to_numpy(zero_copy_only=False), 1] = [
            tails.setdefault(word[len(stem):], len(tails))
            for word, stem in zip(low.filter(cut).to_pylist(), stems.filter(cut).to_pylist())]
        pairs[:, 1] += len(parts)
        return parts + list(tails), pairs[coded.indices.to_numpy()].ravel(), counts * 2

    def encode_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all parts in a row, and how many each part has."""
        special = next(iter(self.special), None)
        if special is None or not self.ignores_space:
            found = [e.ids for e in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)]
        else:
            # Joined by a special token, many parts go through one call and come apart again.
            odd = [i for i, p in enumerate(parts) if self._specials.search(p)]
            clean = list(parts)
            for i in odd:
                clean[i] = ""
            calls = [special.join(clean[i:i + WORDS_PER_CALL]) + special for i in range(0, len(clean), WORDS_PER_CALL)]
            ids = np.concatenate([np.array(e.ids, np.int32) for e in
                                  self.tokenizer.encode_batch_fast(calls, add_special_tokens=False)])
            ends = np.flatnonzero(ids == self.special[special])
            lengths = np.diff(ends, prepend=-1) - 1
            ids = np.delete(ids, ends)
            if not odd:
                return ids, lengths
            found = np.split(ids, np.cumsum(lengths)[:-1])
            for i in odd:
                found[i] = self.ids(parts[i])
        lengths = np.array([len(f) for f in found], np.int64)
        return np.concatenate([np.array(f, np.int32) for f in found]), lengths

    def encode_texts(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Groups of consecutive texts: the first one's number, their token ids in a row, how many each has."""
        parts, order, counts = self.distinct_parts(texts)
        ids, lengths = self.encode_parts(parts)
        starts = np.cumsum(lengths) - lengths
        ends = np.cumsum(counts)
        first = 0
        while first < len(counts):
            used = ends[first - 1] if first else 0
            stop = max(first + 1, int(np.searchsorted(ends, used + PARTS_AT_ONCE, side="right")))
            own = order[used:ends[stop - 1]]
            taken = lengths[own]
            yield first, ids[ragged_take(starts[own], taken)], sum_per_text(taken, counts[first:stop])
            first = stop
