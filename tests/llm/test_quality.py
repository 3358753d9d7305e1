"""Quality measures against a plain version, and the cascade's verdicts."""

import re

from fiscalspark.llm import quality

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, words string, kept string"


def plain_measures(text):
    text = text or ""
    words = WORDS.findall(text)
    lines = [line for line in text.split("\n") if WORDS.search(line)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = {}
    for i, window in enumerate(windows):
        seen.setdefault(window, []).append(i)
    covered = {i + k for places in seen.values() if len(places) > 1 for i in places for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


TEXTS = [
    None, "", " \n\t ", "one", "a b c d e f g h", "a b c d e f g h a b c d e f g h", "x " * 40, "é ü  🙂 # <b> | ** \x0b\x0c\r",
    "same line\nsame line\n\n\nother\nsame line", "\x00 \x1f nul", " ".join(f"w{i % 13}" for i in range(60)),
    " ".join(f"word{i}" for i in range(3000)) + " " + " ".join(f"word{i}" for i in range(100, 130)),
    " ".join(f"word{i}" for i in range(30)), " ".join(f"WORD{i}!!" for i in range(30)), " ".join(f"word{i} |" for i in range(30)),
]


def rows(texts):
    return [(i, t, "clashes with a working name", "so does this") for i, t in enumerate(texts)]


def test_measures_equal_plain_version(spark):
    docs = spark.createDataFrame(rows(TEXTS), SCHEMA)
    found = {r["doc_id"]: r for r in quality.quality_report(docs).collect()}
    for i, text in enumerate(TEXTS):
        n_words, *_, n_repeat = plain = plain_measures(text)
        assert tuple(found[i])[1:6] == plain, text
        assert found[i]["base_failed"] == (n_words < 20 or 100 * n_repeat > 30 * n_words)


def test_good_documents_stay_with_their_columns(spark):
    mostly_digits = (len(TEXTS), " ".join(f"w{i}" for i in range(1000, 1030)), None, None)
    docs = spark.createDataFrame([*rows(TEXTS), *rows(TEXTS)[-3:], mostly_digits], SCHEMA)
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    report = {r["doc_id"] for r in quality.quality_report(docs).collect() if r["kept"]}
    assert sorted(r["doc_id"] for r in kept.collect()) == [11, 12, 12]
    assert report == {11, 12}


def test_verdict_does_not_depend_on_rule_order(spark):
    docs = spark.createDataFrame(rows(TEXTS), SCHEMA).selectExpr("doc_id", "coalesce(text, '') AS text")
    m = quality.measures(docs.text, quality.words_of(docs.text))
    names = list(quality.RULES)
    both = docs.select(quality.judged(docs, m, names).isNull().alias("a"), quality.judged(docs, m, names[::-1]).isNull().alias("b"))
    assert both.where("a <> b").count() == 0


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert quality.quality_report(docs).count() == 0
    assert quality.keep_good(docs).count() == 0
