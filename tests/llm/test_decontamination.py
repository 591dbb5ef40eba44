import random
import re

from lotbook.llm import decontamination

SCHEMA = "doc_id long, text string, item_id string, containment string"


def plain_leaks(docs, items):
    def shingles(text):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}
    return {(d, i): len(shingles(item) & shingles(text)) / len(shingles(item))
            for d, text in docs for i, item in items
            if shingles(item) and len(shingles(item) & shingles(text)) >= 0.8 * len(shingles(item))}


def test_leaks_equal_a_search_of_all_pairs(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)] + ["the", "é"]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([1, 4, 5, 6, 15, 33, 60, 300])))) for i in range(60)]
    items += [(60, None), (61, ""), (62, items[20][1]), (62, items[20][1])]
    docs = []
    for i in range(150):
        text = rng.choices(words, k=rng.choice([0, 3, 50, 3000]))
        if i % 2:
            leak = (rng.choice(items)[1] or "").upper().split(" ")
            for _ in range(rng.randrange(3)):  # some leaks are changed, a little or too much
                leak[rng.randrange(len(leak))] = "changed"
            at = rng.randrange(len(text) + 1)
            text[at:at] = leak
        docs.append((i, rng.choice([" ", ", ", "\n"]).join(text)))
    docs += [(150, None), (151, "one two " * 60_000 + items[5][1])]
    found = decontamination.find_leaks(spark.createDataFrame([(*d, "clash", "clash") for d in docs], SCHEMA),
                                       spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id): r.containment for r in found} == plain_leaks(docs, items)
    assert len(found) == len({(r.doc_id, r.item_id) for r in found}) > 40


def test_several_passes_and_empty_tables(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "ITEMS_AT_ONCE", 2)
    items = spark.createDataFrame([(i, f"{i} b c d e f") for i in range(7)], "item_id long, text string")
    docs = spark.createDataFrame([(i, f"x {i} b c d e f y", "", "") for i in range(7)], SCHEMA)
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, items).collect()} == {(i, i) for i in range(7)}
    assert decontamination.find_leaks(docs, items.limit(0)).count() == 0
    assert decontamination.find_leaks(docs.limit(0), items).count() == 0


def test_long_benchmarks_are_searched_in_passes(spark, monkeypatch):
    """Made-up items, of which few fit into a pass."""
    monkeypatch.setattr(decontamination, "ITEM_BYTES_AT_ONCE", 300)
    texts = [" ".join(f"w{i}x{j}" for j in range(20)) for i in range(12)]
    docs = spark.createDataFrame([(i, f"before {t} after") for i, t in enumerate(texts)], "doc_id long, text string")
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, items).collect()) == [(i, i) for i in range(12)]
