import random

import numpy as np
import pyarrow as pa

from lotbook.llm import passages

SCHEMA = "doc_id long, text string, block string, first string, kept string"


def plain_cut(docs):
    """Every phrase of every document against every smaller document."""
    words = [(i, "".join(" " if c in "\t\n\v\f\r" else c for c in t or "").split(" ")) for i, t in docs]
    words = [(i, [w for w in ws if w]) for i, ws in words]
    first = {}
    for i, ws in words:
        for at in range(len(ws) - 12):
            phrase = tuple(ws[at:at + 13])
            first[phrase] = min(i, first.get(phrase, i))
    result = []
    for i, ws in words:
        gone = {at + n for at in range(len(ws) - 12) if first[tuple(ws[at:at + 13])] < i for n in range(13)}
        result.append((i, len(ws), len(gone), " ".join(w for at, w in enumerate(ws) if at not in gone)))
    return sorted(result)


def test_cuts_equal_a_search_of_all_phrases(spark, monkeypatch):
    monkeypatch.setattr(passages, "BLOCK_BYTES", 20_000)
    rng = random.Random(9)
    words = [f"w{i}" for i in range(300)] + ["É", "é", "The", "the x"]
    shared = [rng.choices(words, k=k) for k in (12, 13, 14, 40, 200)]
    docs = []
    for i in rng.sample(range(-50, 1000), 150):
        text = rng.choices(words, k=rng.choice([0, 5, 13, 100]))
        for _ in range(rng.randrange(4)):
            passage = list(rng.choice(shared))
            if rng.random() < 0.3:
                passage[rng.randrange(len(passage))] = "edit"
            at = rng.randrange(len(text) + 1)
            text[at:at] = passage
        docs.append((i, rng.choice([" ", "\n", " \t "]).join(text)))
    docs += [(1001, docs[5][1]), (1002, docs[5][1]), (1002, docs[5][1]), (1003, None), (1004, "a b " * 20_000), (1005, "b a " * 2000)]
    found = passages.cut_repeated_passages(spark.createDataFrame([(*d, "x", "x", "x") for d in docs], SCHEMA)).collect()
    assert sorted(map(tuple, found)) == plain_cut(docs)


def test_missing_ids_and_an_empty_table(spark):
    text = " ".join(map(str, range(100)))
    rows = [(None, text), (3, text), (None, text + " end"), (2, "")]
    found = passages.cut_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id or 0), r.n_removed, r.kept[-3:]) for r in found) == [(0, 100, ""), (0, 100, "end"), (2, 0, ""), (3, 0, " 99")]
    assert passages.cut_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_several_automata_find_the_same(monkeypatch):
    rng = np.random.default_rng(1)
    codes, counts, doc_ids = rng.integers(0, 3, 4000), np.array([1500, 0, 2500]), np.array([7, 8, 9])
    places = np.unique(rng.integers(0, 1400, 300))
    lengths, first = rng.integers(13, 30, len(places)), rng.integers(5, 10, len(places))
    whole = passages.find_passages(codes, counts, places, lengths, first, doc_ids)
    monkeypatch.setattr(passages, "PASSAGES_EACH", 40)
    assert whole.any() and (passages.find_passages(codes, counts, places, lengths, first, doc_ids) == whole).all()


def test_phrases_with_one_hash_in_common_stay_apart(monkeypatch):
    """The first of both hashes is made equal for all words of the same length."""
    rng = random.Random(3)
    shared = [" ".join(rng.choices("abcdefghij", k=k)) for k in (13, 20, 60)]
    docs = [(i, " ".join([*rng.choices("abcdefghij", k=rng.randrange(30)), rng.choice(shared), *rng.choices("klm", k=9)])) for i in range(40)]
    real = passages.word_keys
    monkeypatch.setattr(passages, "word_keys", lambda words: np.where([True, False], np.uint64(7), real(words)))
    table = pa.table({"doc_id": [d[0] for d in docs], "text": [d[1] for d in docs]})
    anchors = passages._anchor_rows((pa.scalar(0),), table)
    assert len(anchors) == 1
    found = passages._phrase_rows((pa.scalar(0),), table, anchors)
    confirmed = found.filter(found["several"])
    assert len(set(confirmed["phrase"].to_pylist())) == 1 < len(confirmed)
    shuffled = table.take(rng.sample(range(len(table)), len(table)))  # rows may come in another order in each pass
    assert sorted(tuple(r.values()) for r in passages._cut(shuffled, confirmed).to_pylist()) == plain_cut(docs)
