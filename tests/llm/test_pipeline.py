"""The documents and the credential are made up for the test."""

import random

import corpus_pipeline

SECRET = "q8Zr3Lm9Xw2Kp7Vt5Bn1"


def made_documents(words):
    rng = random.Random(1)
    text = lambda n: " ".join(rng.choices(words, k=n))
    item = text(30)
    docs = {i: text(80) for i in range(40)}
    docs[40] = docs[3] + " more"
    docs[41] = docs[5]
    docs[42] = f"{text(50)} {item.upper()} {text(50)}"
    docs[43] = f"{text(60)} token = {SECRET}"
    docs[44], docs[45], docs[46] = None, "", "12 34 ..."
    return docs, item


def test_every_stage_takes_effect(spark, tmp_path):
    docs, item = made_documents([f"{a}{b}{c}" for a in "bdfglm" for b in ("a", "ei", "o") for c in ("n", "rst", "l")])
    rows = [(i, t, "en", f"s{i % 4}", len(t or ""), "extra") for i, t in docs.items()] + [(7, docs[7], "en", "s3", 1, "extra")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, component_id string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns, left = kept.columns, set(docs)
    for (name, stage), dropped in zip(corpus_pipeline.STAGES[:4], [{44, 45, 46}, {40, 41}, {42}, set()]):
        kept = stage(spark, kept, str(tmp_path)).cache()
        left -= dropped
        assert kept.columns == columns and {r.doc_id for r in kept.collect()} == left, name
    assert kept.count() == len(left)
    assert {r.doc_id: r.text for r in kept.collect()} == {i: docs[i].replace(SECRET, "[secret removed]") for i in left}
    sequences = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in sequences.collect()} == left


def test_an_empty_table_passes(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_documents_stay_when_no_language_is_labelled(spark, tmp_path):
    texts = ["the house", "été", "語", None, "", "12 34 ..."]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {0, 1, 2}


def test_missing_languages_are_filled_in(spark, tmp_path):
    """Texts of invented words, each language with letters of its own."""
    rng = random.Random(4)
    text = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(30))
    rows = [(i, text("abcdef" if i % 2 else "tuvwxyz"), ["en", "fr"][i % 2] if i < 40 else None, "x") for i in range(60)]
    rows += [(60, "12", None, "x"), (41, rows[41][1], None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, _guessed string")
    kept = corpus_pipeline.known_language(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.lang) for r in kept.collect()) == sorted((i, ["en", "fr"][i % 2]) for i, *_ in rows if i != 60)


def test_one_row_of_each_group_stays_where_ids_repeat_or_lack(spark, tmp_path):
    rng = random.Random(2)
    a, b, c, d, e = (" ".join(f"w{rng.randrange(10**6)}" for _ in range(80)) for _ in range(5))
    rows = [(1, a, "x"), (2, a, "x"), (2, b, "x"), (3, c, "x"), (3, d, "x"), (3, d, "y"),
            (None, c, "x"), (None, e, "x"), (None, e, "x"), (None, e + " more", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = [(r.doc_id, r.text.removesuffix(" more")) for r in corpus_pipeline.one_of_each_group(spark, docs, str(tmp_path)).collect()]
    assert sorted(kept, key=str) == sorted([(1, a), (2, b), (3, c), (3, d), (None, e)], key=str)
