import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from lotbook.llm import packing, token_counts

SCHEMA = "doc_id long, text string, ids string, length string"
# Texts made up to hit the odd corners of normalising and splitting.
TEXTS = ["", None, "It's A<|endoftext|>b, x<!! é «!!» don't'", "12,3 a b İstanbul ΑΣ ß' á, <|STARTOFTEXT|>",
         "aaaaaaaaaaaaaaaaaaa bbb!!! " * 900, "same text", "same text", "a" * 3000, "\n \t"]


@pytest.fixture
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture
def docs(spark):
    return spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(TEXTS)], SCHEMA)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_counts_equal_the_library(docs, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    library = Tokenizer.from_file(path)
    for row in token_counts.token_counts(docs, path, limit=2).collect():
        text = TEXTS[row.doc_id] or ""
        assert row.n_tokens == len(library.encode(text, add_special_tokens=False).ids)
        assert row.n_bytes == len(text.encode()) and row.over_limit == (row.n_tokens > 2)


def test_pieces_hold_the_ids_and_sequences_have_no_gaps(docs, vocabulary):
    library = Tokenizer.from_file(vocabulary)
    rows = packing.pack(packing.token_pieces(docs, vocabulary, capacity=512), capacity=512).collect()
    ids, sequences = {}, {}
    for row in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert row.start == 512 * row.piece and row.length == len(row.ids) // 4 <= 512
        ids.setdefault(row.doc_id, []).extend(np.frombuffer(row.ids, "<u4").tolist())
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    assert ids == {i: library.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(TEXTS)}
    for placed in sequences.values():
        ends = np.cumsum([length for _, length in sorted(placed)])
        assert [offset for offset, _ in sorted(placed)] == [0, *ends[:-1]] and ends[-1] <= 512
    assert len(sequences) == -(-sum(map(len, ids.values())) // 512)


def test_one_frequent_length_and_an_empty_table(spark):
    pieces = spark.range(5000).selectExpr("id as doc_id", "if(id % 50 = 0, 30L, 35L) as length", "'x' as offset_note")
    rows = packing.pack(pieces, capacity=100).collect()
    places = {(r.sequence_id, r.offset + i) for r in rows for i in range(r.length)}
    assert len(places) == sum(r.length for r in rows) and len({r.sequence_id for r in rows}) < 2500
    assert packing.pack(pieces.limit(0)).count() == 0


@pytest.mark.parametrize("lengths, capacity, fewest", [
    ([60, 50, 40, 30, 20], 100, 2), ([1] * 5000, 4096, 2), ([6, 5, 5, 4, 4, 3, 3], 10, 3), ([7, 7, 7], 10, 3), ([], 10, 0),
    ([49, 41, 34, 33, 29, 26, 26, 22, 20, 19], 100, 3),
    ([195, 219, 235, 311, 320, 342, 355, 357, 368, 378, 387, 392, 394, 398, 423, 438, 447, 464, 472, 473], 1000, 8)])
def test_plans_use_the_fewest_sequences(lengths, capacity, fewest):
    stock = {n: lengths.count(n) for n in set(lengths)}
    plan = packing.plan_sequences(dict(stock), capacity)
    placed = [n for sequence, copies in plan for n in sequence * copies]
    assert sorted(placed) == sorted(lengths) and all(sum(sequence) <= capacity for sequence, _ in plan)
    assert sum(copies for _, copies in plan) == fewest


def test_checksum_is_of_little_endian_ids(docs, vocabulary):
    row = packing.token_pieces(docs.where("doc_id = 5"), vocabulary).selectExpr("ids", "crc32(ids) as c").first()
    assert row.c == zlib.crc32(bytes(row.ids)) and row.ids[-4:] == b"\x01\x00\x00\x00"
