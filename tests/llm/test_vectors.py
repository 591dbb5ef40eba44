import hashlib
import math

import numpy as np
import pytest

from lotbook.llm import clustering, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, whole string, sums string"


def floors(vector, scale):
    return [math.floor(float(np.float32(x)) * scale) for x in vector]


def nearest(vector, centres):
    distances = [sum((a - b) ** 2 for a, b in zip(vector, c)) for c in centres]
    return distances.index(min(distances)), min(distances)


def moved(centres, members):
    return [[sum(column) // len(own) for column in zip(*own)] if own else c for c, own in zip(centres, members)]


def trained(vectors, centres, rounds):
    """Plain k-means: every vector against every centre."""
    for _ in range(rounds):
        members = [[] for _ in centres]
        for v in vectors:
            members[nearest(v, centres)[0]].append(v)
        centres = moved(centres, members)
    return centres


@pytest.fixture(scope="module")
def rows():
    """Loose groups, copies of one vector, ties, extreme values, and vectors to be left out; ids and labels repeat or are missing."""
    rng = np.random.default_rng(3)
    middles = rng.normal(0, 0.2, (9, 64))
    found = [(i, (middles[i % 9] + rng.normal(0, 0.1, 64)).tolist(), i % 4 or None) for i in range(300)]
    found += [(i, [0.5] * 64, 1) for i in range(300, 420)]
    found += [(i, [0.001 * (i % 3)] * 64, 2) for i in range(420, 450)]
    found += [(450, [3e4] * 64, 3), (451, [-3e4] * 32 + [3e4] * 32, 3), (7, [0.1] * 64, 1), (None, [0.2] * 64, None)]
    found += [(460, None, 1), (461, [], 1), (462, [0.1] * 63, 1), (463, [float("nan")] + [0.1] * 63, 1),
              (464, [float("-inf")] + [0.1] * 63, 1), (465, [None] + [0.1] * 63, 1), (466, [0.1] * 65, 1)]
    return found


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame([(*r, "clash", "clash", "clash") for r in rows], SCHEMA).repartition(5)


def sound(rows, scale):
    return [(i, floors(v, scale), label) for i, v, label in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]


def test_clusters_equal_plain_k_means(table, rows):
    kept = sound(rows, 256)
    name = [(i is None, hashlib.sha256(f"2:{i}".encode()).hexdigest(), v) for i, v, _ in kept]
    centres = trained([v for _, v, _ in kept], [v for *_, v in sorted(name)[:12]], 3)
    found, own = clustering.cluster(table, k=12, rounds=3)
    assert own.tolist() == centres
    order = lambda r: (r[0] is None, r)
    assert sorted(map(tuple, found.collect()), key=order) == sorted([(i, *nearest(v, centres)) for i, v, _ in kept], key=order)


def test_codes_equal_plain_k_means(table, rows):
    kept = sound(rows, 4096)
    first = sorted((i is None, i or 0, v) for i, v, _ in kept)[:16]
    cut = lambda v, p: v[p * 8:p * 8 + 8]
    books = [trained([cut(v, p) for _, v, _ in kept], [cut(v, p) for *_, v in first], 4) for p in range(8)]
    found, own = vector_codes.compress(table, rounds=4)
    assert own.tolist() == books
    expected = []
    for i, v, label in kept:
        codes, errors = zip(*(nearest(cut(v, p), books[p]) for p in range(8)))
        expected.append((str(i), str(label), bytes(codes), sum(errors)))
    assert sorted((str(r.vec_id), str(r.label), bytes(r.codes), r.error) for r in found.collect()) == sorted(expected)


def test_few_and_no_vectors(spark, table):
    few, centres = clustering.cluster(table.where("vec_id < 3"), k=40)
    assert few.count() == len(centres) == 3 and few.where("distance != 0").isEmpty()
    few, books = vector_codes.compress(table.where("vec_id < 3"))
    assert few.count() == books.shape[1] == 3 and few.where("error != 0").isEmpty()
    for operator in (clustering.cluster, vector_codes.compress):
        none, centres = operator(table.where("vec_id = 460"))
        assert none.count() == centres.size == 0


def test_whole_table(spark, sf001):
    vectors = spark.read.parquet(f"{sf001}/embeddings.parquet")
    found = clustering.clustered_embeddings(spark, sf001).collect()
    assert len(found) == vectors.count() and {r.inertia for r in found} == {sum(r.distance for r in found)}
    codes = vector_codes.coded_embeddings(spark, sf001).collect()
    assert len(codes) == len(found) and all(len(r.code) == 16 for r in codes)
    assert sum({r.label_error for r in codes}) == sum(r.error for r in codes)
