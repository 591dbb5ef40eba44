import os
import random
import zlib
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from lotbook.llm import languages, quality
from lotbook.llm.samples import held_out

SCHEMA = "doc_id long, text string, lang string, score string, n_chars long"


def plain_score(word, chances, known):
    """Sum over all ways to cut the word, by recursion."""
    @cache
    def from_letter(i):
        if i == len(word):
            return 1.0
        return sum(chances[known.get(word[i:j], len(known) if j == i + 1 else None)] * from_letter(j)
                   for j in range(i + 1, len(word) + 1) if j == i + 1 or word[i:j] in known)
    return from_letter(0)


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_word_scores_sum_all_segmentations(vocabulary):
    pieces = languages.Pieces(vocabulary)
    words = ["the", "straße", "a", "nationality", "ñandú", "語x", "donaudampfschifffahrtsgesellschaftskapitän"]
    chances = np.random.default_rng(0).dirichlet(np.ones(pieces.size), 2)
    known = {}
    for text in {("▁" + w)[i:j] for w in words for i in range(len(w) + 1) for j in range(i + 1, len(w) + 2)}:
        key = pieces._hash(np.array([[ord(c) for c in text]], np.uint64))[0]
        at = np.searchsorted(pieces.keys, key)
        if at < len(pieces.keys) and pieces.keys[at] == key:
            known[text] = at
    assert max(map(len, known)) > 6
    for scores, word in zip(languages.word_scores(pieces, words, chances), words):
        for score, chance in zip(scores, chances):
            table = {i: chance[i] for i in known.values()} | {len(known): chance[-1]}
            assert np.isclose(score, np.log(plain_score("▁" + word, table, known)))


def test_languages_of_held_out_documents(spark, vocabulary, data_root):
    found = languages.document_languages(spark, f"{data_root}/sf0.01")
    truth = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").selectExpr("doc_id", "lang as truth")
    rows = found.join(truth, "doc_id").where("held_out").collect()
    assert np.mean([r.truth == r.lang_pred for r in rows]) > 0.97 and all(0 <= r.score <= 1 for r in rows)


def test_odd_texts_have_a_defined_language(spark, vocabulary):
    rows = [(1, "the house of the rising", "en", "", 1), (2, "das Haus der Sonne", "de", "", 1), (3, None, "en", "", 1),
            (4, "", None, "", 1), (5, "12 !?", "de", "", 1), (6, "x" * 100_000, None, "", 1), (None, "the house", None, "", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {r.doc_id: r for r in languages.identify(docs, vocabulary, *languages.learn(docs, vocabulary)).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 4, 5, None)] == ["en", "de", "und", "und", "und", "en"]
    assert found[3].score == 0 and len(found) == len(rows)
    none = languages.identify(docs, vocabulary, *languages.learn(docs.limit(0), vocabulary)).collect()
    assert {(r.lang_pred, r.score) for r in none} == {("und", 0)}


def test_pairwise_terms_equal_the_sum_over_pairs():
    machine = quality.Machine(1)
    f = quality.features(pa.array(["A b b c.\nA b b c.", ""], pa.large_string()), np.array([[8.0], [np.nan]]))
    x = np.zeros((2, len(machine.weight)))
    x[np.repeat([0, 1], f.counts), f.index] = f.value
    machine.weight[:] = np.random.default_rng(3).normal(size=len(machine.weight))
    for row, raw in zip(x, machine._sums(f)[0]):
        used = np.flatnonzero(row)
        pairs = sum(machine.vector[i] @ machine.vector[j] * row[i] * row[j] for i in used for j in used if i < j)
        assert np.isclose(raw, machine.weight @ row + pairs, atol=1e-4)


def test_quality_of_held_out_documents(spark, data_root):
    found = quality.document_quality(spark, f"{data_root}/sf0.01")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    rows = found.join(labels, "doc_id").where("held_out").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.95


def test_odd_texts_have_a_score(spark):
    rng = random.Random(0)
    rows = [(i, "".join(rng.choices("ab \n!", k=i)), None, "", None) for i in range(50)] + [(50, None, None, "", 3), (None, "word " * 50_000, None, "", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)] + [(3, None), (None, 1)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        scores = [r.score for r in quality.score(docs, quality.learn(docs, known, ["n_chars"]), ["n_chars"]).collect()]
        assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores)


def test_held_out_part(spark):
    rows = spark.range(100).withColumnRenamed("id", "doc_id").select("doc_id", held_out().alias("out")).collect()
    assert all(r.out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)
