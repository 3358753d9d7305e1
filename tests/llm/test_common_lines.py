"""Removal of common lines against counting every line (texts made up for the tests)."""

import hashlib
import random
from collections import Counter

import pytest

from fiscalspark.llm import common_lines, queries

WHITE = " \t\n\x0b\x0c\r"
TEXTS = [None, "", "\n", " \n\t", "Licence A\r\nown 1\n licence a \nown 1", "LICENCE A", "É x\né x", "\x1clicence a", "licence a\n\nlast\n"]


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(WHITE))


def plain(rows, min_docs, keep_first=False):
    n_docs = Counter(k for _, text in rows for k in {key(line) for line in (text or "").split("\n")} if k)
    first = {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        for line in (text or "").split("\n"):
            first.setdefault(key(line), doc_id)
    for doc_id, text in rows:
        kept, spared = [], set()
        for line in (text or "").split("\n"):
            k = key(line)
            if n_docs[k] < min_docs or keep_first and first[k] == doc_id and k not in spared:
                kept.append(line)
                spared.add(k) if n_docs[k] >= min_docs else None
        yield doc_id, text if text is None else "\n".join(kept), (text or "").count("\n") + 1 - len(kept)


def made_up_rows():
    chance = random.Random(2)
    lines = ["Menu", " menu ", "Top  of page", "all rights reserved."] + [f"own line {i}" for i in range(60)]
    texts = TEXTS + ["\n".join(chance.choice(lines) for _ in range(chance.randrange(1, 12))) for _ in range(80)] + ["menu\n" * 5000]
    return list(enumerate(texts))


@pytest.mark.parametrize("keep_first", [False, True])
@pytest.mark.parametrize("broadcast_lines, most_bits", [(200_000, 1 << 27), (0, 64)])
def test_lines_equal_plain_counts(spark, monkeypatch, broadcast_lines, most_bits, keep_first):
    monkeypatch.setattr(common_lines, "BROADCAST_LINES", broadcast_lines)
    monkeypatch.setattr(common_lines, "MOST_BITS", most_bits)  # 64 bits let every line through to the exact count
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "a", "b") for r in rows], "doc_id long, text string, digest string, common_id string").repartition(5)
    found = common_lines.remove_common_lines(docs, min_docs=4, keep_first=keep_first, dropped_col="dropped")
    assert found.columns == [*docs.columns, "dropped"]
    assert sorted((r["doc_id"], r["text"], r["dropped"]) for r in found.collect()) == sorted(plain(rows, 4, keep_first))


def test_filters_pass_few_single_lines():
    seen = common_lines.SeenFilters(1 << 16)
    texts = [b"\n".join(b"%d" % i for i in range(n, n + 100)) for n in range(0, 4000, 90)]  # neighbours share ten lines
    for text in texts:
        seen.add(common_lines.distinct_digests(text))
    everything = [common_lines.xxhash.xxh3_128_digest(b"%d" % i) for i in range(4000)]
    passed = common_lines.contains(seen.twice, common_lines.places_of(everything, seen.bits))
    shared = [i for i in range(90, 4000) if i % 90 < 10]
    assert passed[shared].all() and passed.sum() < len(shared) + 60


def test_counts_and_digests(spark, tmp_path):
    rows = [(i, text or "") for i, text in made_up_rows()]
    spark.createDataFrame(rows[:1] + [(1, None)] + rows[2:], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    want = [(i, text.count("\n") + 1, dropped, hashlib.sha256(kept.encode()).hexdigest())
            for (i, text), (_, kept, dropped) in zip(rows, plain(rows, 10))]
    assert sorted(map(tuple, queries.documents_without_common_lines(spark, str(tmp_path)).collect())) == want


def test_empty_table(spark):
    assert common_lines.remove_common_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
