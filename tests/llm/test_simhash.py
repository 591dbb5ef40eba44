import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from lotbook.llm import simhash

SCHEMA = "doc_id long, text string, fingerprint string, node string, component_id string"


def plain_fingerprint(text):
    """The definition, one bit at a time."""
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in "".join(" " if c in " \t\n\v\f\r" else c for c in lowered).split(" ") if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(len(words) - 3)] or ([" ".join(words)] if words else [])
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints, max_bits):
    """Smallest id reachable, by comparing everything with everything until nothing changes."""
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= max_bits and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_groups_equal_all_pairs(spark):
    rng = random.Random(7)
    words = [f"wörd{i}" for i in range(300)] + ["The", "OF", " ", "É"]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 3, 4, 60, 200]))) for _ in range(60)]
    for base in texts[:20]:  # copies with a few changed words, so that some chains of close fingerprints arise
        for _ in range(6):
            copy = base.split(" ")
            copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append("\t\n".join(copy))
    texts += ["", None, " \n ", texts[0], texts[0], "long " * 40_000]
    rows = [(i, t, "clash", "clash", "clash") for i, t in enumerate(texts)]
    rng.shuffle(rows)
    found = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {r.doc_id: r.fingerprint & (1 << 64) - 1 for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == plain_components(prints, 4)


def test_empty_tables_and_rows_without_an_id(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    docs = spark.createDataFrame([(None, "a b c d e"), (4, "a b c d e"), (4, "a b c d e"), (None, "other words")], "doc_id long, text string")
    found = simhash.near_duplicates(docs).collect()
    assert sorted((r.doc_id, r.component_id) for r in found if r.doc_id) == [(4, 4), (4, 4)]
    assert {r.component_id for r in found if r.doc_id is None} == {4, None}


@pytest.mark.parametrize("n", [10, 10**6, 10**10])
def test_close_fingerprints_share_a_key(n):
    masks, rng = simhash.block_masks(n), random.Random(n)
    for _ in range(2000):
        differing = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(differing & mask & (1 << 64) - 1 == 0 for mask in masks)


def test_crowded_keys_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP_PART", 8)
    prints = sorted({sum(1 << b for b in random.Random(i).sample(range(12), 3)) for i in range(150)})
    nodes = spark.createDataFrame([(p, i) for i, p in enumerate(prints)], "fingerprint long, node long")
    links = [tuple(r) for r in simhash.close_links(nodes, 2).collect()]
    assert all((prints[a] ^ prints[b]).bit_count() <= 2 for a, b in links)
    reached = {i: i for i in range(len(prints))}
    for _ in prints:
        for a, b in links:
            reached[a] = reached[b] = min(reached[a], reached[b])
    assert reached == plain_components(dict(enumerate(prints)), 2)


def test_keys_of_fingerprints_are_not_broadcast(spark, workdir):
    spark.range(50).selectExpr("xxhash64(id) as fingerprint", "id as node").write.parquet(f"{workdir}/nodes")
    links = simhash.close_links(spark.read.parquet(f"{workdir}/nodes"))
    assert "BroadcastExchange" not in links._jdf.queryExecution().toString()


def test_spanning_links_are_few():
    close = np.arange(16, dtype=np.uint64)
    assert len(simhash.spanning_links(close, 4)) == 15
