"""Quality rules for documents, as a cascade that stops at the first failure.

Rules differ in what they cost and how much they reject.  Both are measured on
a bounded sample, and the rules are then tried in order of documents rejected
per second.  The order only affects speed: a document is kept if it passes all
rules, whatever their order.  Everything runs as generated or built-in Spark
expressions.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscalspark.llm.bindings import bind

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8

Measures = Mapping[str, Column]
Rule = Callable[[Measures], Column]

#: Each rule says when a document is rejected.
BASE_RULES: dict[str, Rule] = {
    "too_short": lambda m: m["n_words"] < 20,
    "repeated_passages": lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"],
}
RULES: dict[str, Rule] = BASE_RULES | {
    "symbols": lambda m: 10 * m["n_symbols"] > m["n_words"],
    "repeated_lines": lambda m: (m["n_dup_lines"] > 3) & (100 * m["n_dup_lines"] > 30 * m["n_lines"]),
    "word_length": lambda m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 20 * m["n_words"]),
    "exclamations": lambda m: 5 * m["n_exclamations"] > m["n_words"],
    "capitals": lambda m: 2 * m["n_capital_words"] > m["n_words"],
    "digits": lambda m: 2 * m["n_digits"] > m["word_chars"],
}


def words_of(text: Column) -> Column:
    """Words between ASCII white space, as an array."""
    inner = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, r"[ \t-\r]+"))


def _repeated_words(words: Column) -> Column:
    """Words inside windows of eight words that occur twice or more in the text.

    Windows are compared by 64-bit hashes.  Only texts with a repeated hash
    pay for sorting their windows to find out where they are.
    """
    def count(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = bind(ordered, lambda s: F.array_sort(F.transform(
            F.filter(s, lambda x, i: (F.get(s, i - 1)["h"].eqNullSafe(x["h"])) | (F.get(s, i + 1)["h"].eqNullSafe(x["h"]))),
            lambda x: x["i"])))
        covered = bind(starts, lambda p: F.aggregate(
            F.transform(p, lambda x, i: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(p, i + 1) - x, F.lit(WINDOW_WORDS)))),
            F.lit(0), lambda total, x: total + x))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(covered)

    half = WINDOW_WORDS // 2

    def halves(w: Column) -> Column:
        return F.transform(w, lambda word, i: F.xxhash64(word, *[F.get(w, i + k) for k in range(1, half)]))

    def windows(h: Column) -> Column:
        return F.when(F.size(h) > WINDOW_WORDS, F.transform(
            F.sequence(F.lit(0), F.size(h) - WINDOW_WORDS), lambda i: F.xxhash64(F.get(h, i), F.get(h, i + half)))
        ).otherwise(F.array().cast("array<bigint>"))

    return bind(bind(bind(words, halves), windows), count)


def measures(text: Column, words: Column) -> dict[str, Column]:
    """What the rules look at, as expressions over a text that isn't null and its words."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    found = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(f"[{SYMBOLS}]")),
        "n_dup_lines": bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": _repeated_words(words),
        "n_lines": F.size(lines),
        "n_exclamations": F.length(text) - F.length(F.replace(text, F.lit("!"), F.lit(""))),
        "n_capital_words": F.regexp_count(text, F.lit(r"\p{Lu}{2,}+")),
        "n_digits": F.length(text) - F.length(F.regexp_replace(text, "[0-9]++", "")),
    }
    return {name: value.cast("long") for name, value in found.items()}


def cascade_order(docs: DataFrame, text_col: str, rules: Mapping[str, Rule], sample_rows: int) -> list[str]:
    """Names of ``rules`` by rejected documents per second on the first ``sample_rows`` documents."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    m = measures(text, words_of(text))

    def seconds_and_share(rule: Rule) -> tuple[float, float]:
        verdicts = docs.select(rule(m).alias("rejected")).limit(sample_rows)
        verdicts.collect()  # compiles the expression
        began = time.perf_counter()
        rejected = [row[0] for row in verdicts.collect()]
        return time.perf_counter() - began, sum(rejected) / max(1, len(rejected))

    figures = {name: seconds_and_share(rule) for name, rule in rules.items()}
    return sorted(rules, key=lambda name: (-figures[name][1] / figures[name][0], figures[name][0]))


def judged(docs: DataFrame, m: Measures, order: list[str], rules: Mapping[str, Rule] = RULES) -> Column:
    """The first rule that rejects the document, or null; later rules aren't evaluated."""
    verdict = F.lit(None).cast("string")
    for name in reversed(order):
        verdict = F.when(rules[name](m), F.lit(name)).otherwise(verdict)
    return verdict


def quality_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample_rows: int = 1000) -> DataFrame:
    """Measures and verdict of every document.

    Returns one row per input row: ``doc_id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words`` (long), ``base_failed``, ``kept`` (boolean)
    and ``failed_rule``, the first rule that rejected it.  A null text has no
    words and fails.  The basic measures are reported for all documents; the
    other rules only run where the basic ones pass.
    """
    order = cascade_order(docs, text_col, {k: r for k, r in RULES.items() if k not in BASE_RULES}, sample_rows)
    shown = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    text = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    split = text.withColumn("words", words_of(F.col("text")))
    m = measures(F.col("text"), F.col("words"))
    measured = split.select("doc_id", "text", "words", *[m[name].alias(name) for name in shown])
    m |= {name: F.col(name) for name in shown}
    failed = judged(measured, m, [*BASE_RULES, *order])
    return measured.select("doc_id", *shown, F.coalesce(BASE_RULES["too_short"](m) | BASE_RULES["repeated_passages"](m),
                                                        F.lit(True)).alias("base_failed"), failed.alias("failed_rule")) \
        .select("doc_id", *shown, "base_failed", F.isnull("failed_rule").alias("kept"), "failed_rule")


def keep_good(docs: DataFrame, text_col: str = "text", sample_rows: int = 1000) -> DataFrame:
    """``docs`` without the documents that a rule rejects; null and empty texts are rejected.

    Here all rules take part in the cascade, so most rejected documents only
    cost their cheapest rules.
    """
    order = cascade_order(docs, text_col, RULES, sample_rows)
    text = F.coalesce(F.col(text_col), F.lit(""))
    verdict = bind(words_of(text), lambda words: F.coalesce(judged(docs, measures(text, words), order), F.lit("")))
    return docs.where(verdict == "")
