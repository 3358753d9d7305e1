"""Vector codes against plain k-means over all entries (vectors made up for the tests)."""

import hashlib
import math

import numpy as np
import pytest

from fiscalspark.llm import queries, vector_codes

ODD = [(900, None, 1), (901, [], 1), (902, [float("nan")] * 16, 1), (903, [1.0, None] * 8, 1), (904, [float("-inf")] * 16, None),
       (905, [1.0] * 5, 2), (906, [1e30] * 16, 2)]


def plain_codes(rows, parts=8, entries=16, rounds=6):
    vectors = {i: [math.floor(x * 4096) for x in v] for i, v, _ in rows}
    width = len(next(iter(vectors.values()))) // parts
    cut = {i: [v[p * width:(p + 1) * width] for p in range(parts)] for i, v in vectors.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((x - y) ** 2 for x, y in zip(part, e)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            near = {i: nearest(c[p], book)[1] for i, c in cut.items()}
            for k in range(len(book)):
                own = [cut[i][p] for i in near if near[i] == k]
                if own:
                    book[k] = [sum(x) // len(own) for x in zip(*own)]
    found = {i: [nearest(c[p], books[p]) for p in range(parts)] for i, c in cut.items()}
    return {i: ("".join(f"{k:02x}" for _, k in f), sum(e for e, _ in f)) for i, f in found.items()}, books


@pytest.mark.parametrize("n", [3, 400])
def test_codes_equal_plain_search(spark, tmp_path, n):
    points = np.random.default_rng(n).normal(size=(n, 16)).round(2)
    points[n // 2:n // 2 + 40] = points[0]
    points[n // 3:n // 2] = np.sign(points[n // 3:n // 2])  # many ties
    rows = [(i, p.tolist(), i % 3 or None) for i, p in enumerate(points)]
    spark.createDataFrame(ODD + rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    single = [(i, np.float32(v).tolist(), label) for i, v, label in rows]
    want, books = plain_codes(single)
    found = queries.compressed_vectors(spark, str(tmp_path)).collect()
    assert {r["vec_id"]: (r["code"], r["error"]) for r in found} == want
    by_label = {label: sum(want[i][1] for i, _, other in rows if other == label) for _, _, label in rows}
    assert {r["vec_id"]: r["label_error"] for r in found} == {i: by_label[label] for i, _, label in rows}
    listed = ",".join(str(x) for book in books for entry in book for x in entry)
    assert {r["codebooks_sha256"] for r in found} == {hashlib.sha256(listed.encode()).hexdigest()}


def test_no_usable_vectors(spark):
    table = spark.createDataFrame(ODD[:5], "vec_id long, embedding array<float>, label int")
    assert vector_codes.vector_codes(table)[0].count() == 0
