"""Personal data in texts: proposed by patterns, confirmed by checksums, weighed by context.

Patterns propose spans.  Those with a checksum (card numbers by Luhn, account
numbers by mod 97) must pass it.  Forms that are ambiguous by themselves start
with a low score and only count if a telling word stands shortly before them.
All of it is built-in Spark expressions on the row itself, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscalspark.llm.bindings import bind


class Kind(NamedTuple):
    name: str
    pattern: str
    hint: str  # a text without a match of this holds no such data
    valid: Callable[[Column], Column]
    score: float
    context: str | None = None  # words before the span that raise the score


#: Spans below this score are dropped.
THRESHOLD = 0.5
CONTEXT_CHARS = 40
CONTEXT_GAIN = 0.4


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _digit(digits: Column, place: Column) -> Column:
    return F.ascii(F.substring(digits, place, F.lit(1))) - 48


def passes_luhn(match: Column) -> Column:
    """Whether the digits in ``match``, every second one from the right doubled, sum to a multiple of ten."""
    def total(digits: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(1), F.length(digits)), F.lit(0),
            lambda s, i: s + bind(_digit(digits, -i), lambda d: F.when(i % 2 == 1, d).when(d > 4, 2 * d - 9).otherwise(2 * d)))

    return bind(_digits(match), total) % 10 == 0


def passes_mod_97(match: Column) -> Column:
    """Whether an account number, its first four characters moved to the end and letters read as 10 to 35, is 1 modulo 97."""
    def rest(account: Column) -> Column:
        moved = F.concat(F.substring(account, 5, 100), F.substring(account, 1, 4))
        return bind(moved, lambda t: F.aggregate(
            F.sequence(F.lit(1), F.length(t)), F.lit(0),
            lambda s, i: bind(F.ascii(F.substring(t, i, F.lit(1))), lambda c: F.when(
                c < 65, s * 10 + c - 48).otherwise(s * 100 + c - 55) % 97)))

    return bind(F.replace(match, F.lit(" "), F.lit("")), rest) == 1


def _no_check(match: Column) -> Column:
    return F.lit(True)


#: Characters of an account number by country, of the registry and of those who use the form without being in it.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
IBAN = "(?:" + "|".join(f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
                        for length, countries in IBAN_LENGTHS.items()) + ")"


#: In the order in which spans that start together are listed.  Repetitions are possessive (++), so that
#: long runs of matching characters take linear time.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", _no_check, 1.0),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+", r"[0-9]\.[0-9]",
         lambda m: m.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]|)(?:\.|$)){4}$"), 0.8),
    Kind("card", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])", r"[0-9][ -]?[0-9][ -]?[0-9]",
         passes_luhn, 0.8),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]", lambda m: F.length(_digits(m)).between(9, 15), 0.7),
    Kind("iban", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}}){IBAN}(?![A-Za-z0-9])", "[A-Z]{2}[0-9]{2}", passes_mod_97, 0.9),
    Kind("local_phone", r"(?<![0-9+.)-])(?<![0-9+] )\(?0[0-9]{1,4}\)?(?:[ ./-]?[0-9]{2,4}){2,4}+(?![0-9])", r"0[0-9]",
         lambda m: F.length(_digits(m)).between(9, 11), 0.2, r"(?i)\b(?:phone|mobile|call|tel|tél|téléphone|telefon|teléfono|fax)\b"),
    Kind("secret", r"(?<![A-Za-z0-9_/+-])[A-Za-z0-9_/+-]{20,}+(?:={1,2}+(?![A-Za-z0-9_/+-]))?", r"(?i)token|secret|passw|key",
         lambda m: m.rlike("[0-9]") & m.rlike("[A-Za-z]"), 0.2,
         r"(?i)(?:token|secret|password|passwd|api[_ -]?key|access[_ -]?key)(?:\W*|[A-Za-z0-9_-]*[\"']?\s*[=:]\W*)$"),
)
BASE_KINDS = ("email", "ip", "card", "phone")
SPAN = "array<struct<start:int,rank:int,end:int,kind:string,score:double>>"


#: Lists grow in parts of this size, since each step copies the part it adds to.
PART = 128


def appended(parts: Column, items: Column) -> Column:
    """``parts(full, last)``, a list in parts, with ``items`` added."""
    longer = F.size(parts["last"]) >= PART
    return F.struct(F.when(longer, F.concat(parts["full"], F.array(parts["last"]))).otherwise(parts["full"]).alias("full"),
                    F.when(longer, items).otherwise(F.concat(parts["last"], items)).alias("last"))


def everything(parts: Column) -> Column:
    return F.concat(F.flatten(parts["full"]), parts["last"])


def _spans_of(text: Column, rank: int, kind: Kind) -> Column:
    """Spans of one kind, from left to right, positions in code points.

    The parts between matches and the matches themselves alternate, so their
    lengths add up to the positions.  The context of a match is the text before
    it, earlier matches included.  After a span that counts thanks to a telling
    word, this word stands for the text up to there, so that it serves a whole list.
    """
    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["before"])
        end = start + F.length(part["match"])
        score, next_context = F.lit(kind.score), F.lit("")
        if kind.context:
            context = F.right(F.concat(state["context"], part["before"]), F.lit(CONTEXT_CHARS))
            word = F.regexp_extract(context, kind.context, 0)
            score += F.when(word != "", CONTEXT_GAIN).otherwise(0.0)
            next_context = F.when(part["valid"] & (score >= THRESHOLD), F.concat(word, F.lit(" "))).otherwise(
                F.right(F.concat(context, part["match"]), F.lit(CONTEXT_CHARS)))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind.name).alias("kind"), score.alias("score"))
        # The list must stay out of inner lambda functions, whose results are copied.
        return F.struct(end.alias("at"), next_context.alias("context"), F.when(
            part["valid"] & (score >= THRESHOLD), appended(state["found"], F.array(span).cast(SPAN))).otherwise(state["found"]).alias("found"))

    none = F.array().cast(SPAN)
    empty = F.struct(F.array().cast(f"array<{SPAN}>").alias("full"), none.alias("last"))
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    parts = F.zip_with(F.split(text, kind.pattern, -1), matches,
                       lambda before, match: F.struct(before.alias("before"), match.alias("match"), kind.valid(match).alias("valid")))
    found = F.aggregate(F.filter(parts, lambda p: p["match"].isNotNull()),
                        F.struct(F.lit(0).alias("at"), F.lit("").alias("context"), empty.alias("found")), step, lambda state: everything(state["found"]))
    return F.when(text.rlike(kind.hint), found).otherwise(none)


def personal_data(text: Column) -> Column:
    """All spans in ``text``: ``array<struct<start, rank, end, kind, score>>``, by start and then kind; null is empty.

    Positions count code points from 0, ``end`` exclusive.  Spans of different
    kinds may overlap.
    """
    text = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(*[_spans_of(text, rank, kind) for rank, kind in enumerate(KINDS)]))


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind, as in ``<email>``; overlapping spans become one.  Null stays null."""
    def step(state: Column, span: Column) -> Column:
        apart = span["start"] >= state["at"]
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(apart, appended(state["out"], F.array(
                F.substring(text, state["at"] + 1, span["start"] - state["at"]), F.concat(F.lit("<"), span["kind"], F.lit(">")))))
            .otherwise(state["out"]).alias("out"))

    empty = F.struct(F.array().cast("array<array<string>>").alias("full"), F.array().cast("array<string>").alias("last"))
    start = F.struct(F.lit(0).alias("at"), empty.alias("out"))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        spans, start, step, lambda s: F.concat(F.array_join(everything(s["out"]), ""), F.substring(text, s["at"] + 1, F.length(text)))))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id long, spans)`` for every input row; null and empty texts have no spans."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), personal_data(F.col(text_col)).alias("spans"))


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in the text masked; all rows and columns stay."""
    text = docs[text_col]
    return docs.withColumn(text_col, bind(personal_data(text), lambda spans: masked(text, spans)))
