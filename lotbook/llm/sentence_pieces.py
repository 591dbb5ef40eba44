"""Exact SentencePiece encoding (merge type) without running merges over whole texts.

An encoding by merges is the only sequence of pieces in which every two
neighbours, merged anew, stay as they are. So a word is read from the left:
Aho-Corasick gives the longest piece at each place; where it does not go with
the piece before it, a shorter one is tried, and where none does, the place is
marked as failed and the piece before it is given up. Every place fails at most
once, so the work grows with the length of the word.

Texts are cut between characters that no piece has side by side, such as before
a space, and only their distinct words are encoded.
"""

from __future__ import annotations

import os
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lotbook.llm.batches import FEWER_BYTES, ragged_take, sum_per_text, text_slices

#: How the library writes a space.
SPACE = "\u2581"
#: Token ids of texts decoded at once, unless a single text has more.
IDS_AT_ONCE = 1_000_000
#: Pairs of pieces whose check is remembered.
PAIRS_KEPT = 500_000

SCHEMA = "doc_id long, n_tokens long, ids binary, decoded string"


class PieceEncoder:
    """The pieces of a merge-type model with byte fallback and no text normalisation."""

    def __init__(self, path: str):
        self.library = SentencePieceProcessor(model_file=path)
        size = self.library.get_piece_size()
        special = {i for i in range(size) if self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i)}
        self.ids = {self.library.id_to_piece(i): i for i in range(size) if i not in special}
        self.scores = {piece: self.library.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(map(self.library.is_byte, self.bytes)) or self.library.normalize("A  ﬁ ") != f"{SPACE}A{SPACE}{SPACE}ﬁ{SPACE}":
            raise ValueError(f"{path} is no merge-type model with byte fallback, a leading space and unchanged text")
        # For every two bytes, whether a character may end with the first and the next one start with the second in some piece.
        self.joined = np.zeros((256, 256), bool)
        self.joined[:, 0x80:0xC0] = True  # these never start a character
        for piece in self.ids:
            letters = np.frombuffer(piece.replace(SPACE, " ").encode(), np.uint8)
            self.joined[letters[:-1], letters[1:]] = True
        self.gap = min(set(map(chr, range(128))) - set("".join(self.ids)))  # in no piece: keeps words apart in one text
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, len(piece))
        self.automaton.make_automaton()
        self.agreed: dict[tuple[str, str], bool] = {}

    def merged(self, text: str) -> list[str]:
        """``text`` after all merges, the best scored first, of equal ones the leftmost."""
        symbols = list(text)
        while True:
            best, at = None, 0
            for i in range(len(symbols) - 1):
                score = self.scores.get(symbols[i] + symbols[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                return symbols
            symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]

    def agree(self, before: str, piece: str) -> bool:
        """Whether ``piece`` can follow ``before`` ('' at the start of a word)."""
        known = self.agreed.get((before, piece))
        if known is None:
            if len(self.agreed) >= PAIRS_KEPT:
                self.agreed.clear()
            known = self.merged(before + piece) == ([before, piece] if before else [piece])
            self.agreed[before, piece] = known
        return known

    def split(self, word: str, longest: list[int]) -> list[str]:
        """The pieces of ``word``; ``longest`` is the length of the longest piece at each place, 0 for none."""
        pieces, at, failed = [], 0, bytearray(len(word) + 1)
        length = longest[0] or 1
        while at < len(word):
            before = pieces[-1] if pieces else ""
            while length:
                piece = word[at:at + length]
                if (length == 1 or piece in self.ids) and not failed[at + length] and self.agree(before, piece):
                    break
                length -= 1
            if length:
                pieces.append(piece)
                at += length
                length = (longest[at] or 1) if at < len(word) else 0
            else:
                failed[at] = 1
                length = len(pieces.pop())
                at -= length
        return pieces

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in a row, and how many each has."""
        text = self.gap.join(words)
        longest = [0] * len(text)
        for end, length in self.automaton.iter(text):  # longer pieces from the same place end later
            longest[end + 1 - length] = length
        ids, lengths, start = [], np.zeros(len(words), np.int64), 0
        for i, word in enumerate(words):
            had = len(ids)
            for piece in self.split(word, longest[start:start + len(word)]) if word else ():
                known = self.ids.get(piece)
                ids += [known] if known is not None else [self.bytes[b] for b in piece.encode()]
            lengths[i] = len(ids) - had
            start += len(word) + 1
        return np.array(ids, np.int32), lengths

    def distinct_words(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Distinct words, those of all texts as numbers in reading order, and how many each text has."""
        space, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
        texts = pc.replace_substring(texts, SPACE, " ")
        texts = pc.if_else(pc.equal(texts, nothing), nothing, pc.binary_join_element_wise(space, texts, nothing))
        texts = pa.concat_arrays([texts.cast(pa.large_string())])
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        letters = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[:ends[-1]]
        begins = np.zeros(len(letters) + 1, bool)
        begins[1:-1] = ~self.joined[letters[:-1], letters[1:]]
        begins[ends] = True
        places = np.flatnonzero(begins)
        words = pa.Array.from_buffers(pa.large_string(), len(places) - 1, [None, pa.py_buffer(places.astype(np.int64)), texts.buffers()[2]])
        coded = words.dictionary_encode()
        counts = np.diff(np.searchsorted(places, ends))
        return [w.replace(" ", SPACE) for w in coded.dictionary.to_pylist()], coded.indices.to_numpy(), counts


@lru_cache(maxsize=1)
def encoder(path: str) -> PieceEncoder:
    """Kept while the Python worker lives."""
    return PieceEncoder(path)


def encode(docs: DataFrame, model: str) -> DataFrame:
    """Per document its number of tokens, its ids and the text that these give when decoded.

    ``ids`` holds little-endian unsigned 32-bit ids with the model's begin and
    end ids. A NULL text counts as empty and has these two alone. Repeated rows
    are encoded each; other columns are left out.
    """
    def encoded(batches):
        pieces = encoder(model)
        first_id, last_id = pieces.library.bos_id(), pieces.library.eos_id()
        for batch in text_slices(batches, text_bytes=FEWER_BYTES):
            words, order, counts = pieces.distinct_words(batch.column("text"))
            ids, lengths = pieces.encode_words(words)
            starts, ends = np.cumsum(lengths) - lengths, np.cumsum(counts)
            sizes = sum_per_text(lengths[order], counts)
            tokens, done = np.cumsum(sizes), 0
            while done < len(counts):
                stop = max(done + 1, int(np.searchsorted(tokens, (tokens[done - 1] if done else 0) + IDS_AT_ONCE, side="right")))
                own = order[ends[done] - counts[done]:ends[stop - 1]]
                inner, size = ids[ragged_take(starts[own], lengths[own])], sizes[done:stop]
                edges = np.cumsum(size)
                marked = np.insert(inner, np.stack([edges - size, edges], 1).ravel(), [first_id, last_id] * len(size)).astype("<u4")
                bounds = np.concatenate([[0], np.cumsum(size + 2)])
                texts = [pieces.library.decode(marked[a:b].tolist()) for a, b in zip(bounds, bounds[1:])]
                binary = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer((bounds * 4).astype(np.int32)), pa.py_buffer(marked)])
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(done, stop - done), pa.array(size + 2), binary,
                                                  pa.array(texts, pa.string())], names=["doc_id", "n_tokens", "ids", "decoded"])
                done = stop

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encoded, SCHEMA)


def document_pieces(spark, data_dir: str) -> DataFrame:
    """Tokens of every document with digests of its ids and of the text they decode to."""
    found = encode(spark.read.parquet(f"{data_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return found.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
