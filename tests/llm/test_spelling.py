"""Spelling variants against comparing all words with each other (words made up for the tests)."""

import random

import pytest

from fiscalspark.llm import spelling


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(counts, times):
    nears = {w: [x for x in counts if near(w, x)] for w in counts}
    best = {w: min(x, key=lambda y: (-counts[y], y)) for w, x in nears.items() if x}
    forms = {w: f for w, f in best.items() if counts[f] >= times * counts[w]}
    for word, n in counts.items():
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        yield word, form, root, n, len(nears[word]), counts[form] if form else None


@pytest.mark.parametrize("leaf_words", [1, 32])
def test_variants_equal_all_pairs(spark, monkeypatch, leaf_words):
    monkeypatch.setattr(spelling, "LEAF_WORDS", leaf_words)
    chance = random.Random(4)
    counts = {}
    for _ in range(40):
        word = "".join(chance.choice("abé") for _ in range(chance.randrange(4, 9)))
        for _ in range(12):
            at = chance.randrange(len(word) + 1)
            word = word[:at] + chance.choice(["", "a", "b", "é"]) + word[at + chance.randrange(2):]
            counts[word] = chance.choice([2, 2, 3, 20, 300])
    # A chain of forms, ties, a word of many equal letters and a very long one.
    counts |= {"chained": 2, "chainedx": 20, "chainedxy": 200, "tiedword": 2, "tiedwora": 30, "tiedworb": 30,
               "a" * 40: 2, "a" * 41: 50, "z" * 3000: 3, "z" * 3001: 40}
    counts = {w: n for w, n in counts.items() if len(w) >= 5}
    texts = [None, "", "1 2 ; once abcd", "CHAINED chained"] + [" ".join([w] * n) for w, n in counts.items() if w != "chained"]
    docs = spark.createDataFrame([(t, "clash", 1) for t in texts], "text string, word string, n int")
    found = spelling.spelling_variants(docs, min_length=5, min_count=2, times_as_frequent=10)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, found.collect())) == sorted(plain_variants(counts, 10))


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
    assert spelling.spelling_variants(spark.createDataFrame([(None,), ("a b",)], "text string")).count() == 0
