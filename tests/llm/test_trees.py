import hashlib
import random

from lotbook.llm import trees

SCHEMA = "doc_id long, text string, slot string, id string, fingerprint string"


def test_comparisons_follow_descending_ids(spark):
    rng = random.Random(2)
    texts = {rng.randrange(-10**17, 10**17): "".join(rng.choices("ab .!\n|é😀", k=rng.randrange(90))) for _ in range(120)}
    ids = sorted(texts, reverse=True)
    texts[ids[3]], texts[ids[7]], texts[ids[9]] = None, texts[ids[8]], "long. " * 30_000
    docs = [(i, texts[i], "clash", "clash", "clash") for i in texts]
    found = {r.doc_id: r for r in trees.edit_comparisons(spark.createDataFrame(docs, SCHEMA)).collect()}
    assert set(found) == set(ids)
    for doc_id, next_id in zip(ids, ids[1:] + ids[:1]):
        row, own, after = found[doc_id], texts[doc_id] or "", texts[next_id] or ""
        replaced = len(own) // 3
        edited = own[:len(own) - replaced] + after[:replaced]
        assert (row.n_chars, row.edited_sha256) == (len(own), hashlib.sha256(edited.encode()).hexdigest())
        assert (row.fingerprint, row.edited_fingerprint) == (trees.fingerprint(own), trees.fingerprint(edited))
        assert (row.near_next == 1) == (own == after) and (row.near_edited == 1) == (own == edited)


def test_repeated_missing_and_single_rows(spark):
    rows = [(5, "a."), (5, "a."), (5, "b."), (None, "c."), (None, None), (1, "d.")]
    assert sorted(r.n_chars for r in trees.edit_comparisons(spark.createDataFrame(rows, "doc_id long, text string")).collect()) == [0, 2, 2, 2, 2, 2]
    alone = trees.edit_comparisons(spark.createDataFrame(rows[:1], "doc_id long, text string")).collect()
    assert [(r.doc_id, r.near_next) for r in alone] == [(5, 1.0)]
    assert trees.edit_comparisons(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_differing_branches_locate_an_edit():
    lines = [f"Line {i}. It says {i * 7}!" for i in range(100)]
    edited = [*lines[:40], "Line 40. It says something else!", *lines[41:]]
    a, b = trees.fingerprint("\n".join(lines)), trees.fingerprint("\n".join(edited))
    left, right = trees.changed_branches(a, b)
    assert len(left) == len(right) == 1
    assert left[0] in trees.fingerprint(lines[40]) and right[0] in trees.fingerprint(edited[40])
    assert 0.98 < trees.likeness(a, b) < 1 and trees.likeness(a, a) == 1
    assert trees.likeness(a, trees.fingerprint("Nothing. In. Common.")) < 0.05
