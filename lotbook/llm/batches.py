"""Arrow batches of documents, cut so that a task's memory stays bounded."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

#: Text bytes handled at once; a single longer text is handled alone.
TEXT_BYTES = 18 << 20
#: The same for work that holds many numbers per word.
FEWER_BYTES = 8 << 20
#: Multiplier that spreads bits when hashes are combined.
ODD = np.uint64(0x9E3779B97F4A7C15)


def release_memory() -> None:
    """Hand free memory back to the system: Python workers live on from task to task."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()  # where NumPy's arrays lie


def leaves_no_memory(work: Callable) -> Callable:
    """``work`` on a task's batches, after which its memory goes back to the system, that of the last batch included."""
    @wraps(work)
    def run(batches):
        yield from work(batches)
        release_memory()

    return run


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text", text_bytes: int = TEXT_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, NULL texts as '', in slices of about ``text_bytes``."""
    release_memory()
    for batch in batches:
        at = batch.schema.get_field_index(column)
        texts = pc.fill_null(batch.column(at).cast(pa.large_string()), "")
        batch = batch.set_column(at, column, texts)
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(ends):
            used = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, used + text_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
            release_memory()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words between ASCII white space, and how many each text has."""
    lists = pc.ascii_split_whitespace(texts)
    words, owner = pc.list_flatten(lists), pc.list_parent_indices(lists).to_numpy()
    real = pc.not_equal(words, "")
    if not pc.all(real).as_py():
        words, owner = words.filter(real), owner[real.to_numpy(zero_copy_only=False)]
    return words, np.bincount(owner, minlength=len(texts))


def ragged_take(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of the stretches ``[start, start + length)``, one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - ends + lengths, lengths)


def sum_per_text(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum of each text's consecutive ``counts[i]`` values."""
    ends = np.cumsum(counts)
    running = np.concatenate([[0], np.cumsum(values)])
    return running[ends] - running[ends - counts]


def word_hashes(words: pa.DictionaryArray) -> np.ndarray:
    """64-bit hash of every word."""
    return np.array([xxh64_intdigest(w) for w in words.dictionary.to_pylist()], np.uint64)[words.indices.to_numpy()]


def run_hashes(of_word: np.ndarray, counts: np.ndarray, length: int) -> np.ndarray:
    """Hashes of every ``length`` consecutive words of one text, all texts in a row."""
    n = max(len(of_word) - length + 1, 0)
    hashes = np.zeros(n, np.uint64)
    for i in range(length):
        hashes = (hashes ^ of_word[i:i + n]) * ODD
        hashes ^= hashes >> np.uint64(32)
    owner = np.repeat(np.arange(len(counts)), counts)
    return hashes[owner[:n] == owner[length - 1:]] if n else hashes
