"""Spans of personal data against a plain version.  All data below are made up for the tests."""

import re

from fiscalspark.llm import pii

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SCHEMA = "doc_id long, text string, spans string, at int"


def luhn(digits):
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d)
    return total % 10 == 0


def plain_spans(text):
    found = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m.group())
            good = {"email": True, "ip": all(int(p) <= 255 for p in m.group().split(".")) if kind == "ip" else False,
                    "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]
            if good:
                found.append((m.start(), rank, m.end(), kind))
    return sorted(found)


TEXTS = [
    None, "", "nothing here", "a@b.c", "a@b.com_x@y.z a@b", "..%@x-.y..z a@@b.c é🙂 jo.doe+1@mail.example.org.",
    "1.2.3.4.5.6.7.8 999.1.1.1 001.002.003.004 1.2.3 0000000000255.1.1.1", "4111 1111 1111 1111, 4111-1111-1111-1112 4111  111111111111",
    "5 4111111111111111 1234567890123456789012345 0000 0000 0000", "+1 (017) 555-7713 rest +1 +33 1 23 45 67 89. ++49 30 1234567 8)",
    "1 " * 20_000, "9" * 50_000, "a" * 50_000 + "@x" + ".y" * 20_000, "+" + "1 " * 9_000, "🙂" * 300 + "a@b.cd 🙂 +15550001111",
]


def test_base_spans_equal_plain_version(spark):
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(TEXTS)], SCHEMA)
    for row in pii.find_personal_data(docs).collect():
        got = [(s["start"], s["rank"], s["end"], s["kind"]) for s in row["spans"] if s["kind"] in pii.BASE_KINDS]
        assert got == plain_spans(TEXTS[row["doc_id"]]), row["doc_id"]


def kinds(spark, text):
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    return [s["kind"] for s in pii.find_personal_data(docs).first()["spans"]]


def test_checksums_and_context_confirm_other_kinds(spark):
    assert kinds(spark, "pay to GB82 WEST 1234 5698 7654 32 today") == ["iban"]
    assert kinds(spark, "pay to GB82 WEST 1234 5698 7654 33 today") == []
    assert kinds(spark, "call me, phone 01 23 45 67 89") == ["local_phone"]
    assert kinds(spark, "part number 01 23 45 67 89") == []
    assert kinds(spark, 'token = "f3ef4d6b2755a36d7d9c2aa1"') == ["secret"]
    assert kinds(spark, "the token ring; commit f3ef4d6b2755a36d7d9c2aa1") == []

def found(spark, texts):
    """The marked parts of each text, with their kinds."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [[(s["kind"], texts[r["doc_id"]][s["start"]:s["end"]]) for s in r["spans"]]
            for r in pii.find_personal_data(docs).orderBy("doc_id").collect()]


def test_secrets_directly_after_their_names(spark):
    value = "f3ef4d6b2755a36d7d9c2aa1"
    names = ["api_key=", "run --token=", "SECRET_KEY: ", "AWS_SECRET_ACCESS_KEY=", "GITHUB_TOKEN_FOR_BUILD_2=", "?access_token="]
    assert found(spark, [f"{name}{value} and so on" for name in names]) == [[("secret", value)]] * len(names)
    assert found(spark, [f"password={value}==", f"token ring, commit={value}"]) == [[("secret", f"{value}==")], []]


def test_account_numbers_end_at_the_length_of_their_country(spark):
    numbers = ["BE68 5390 0754 7034", "AT61 1904 3002 3457 3201", "ES91 2100 0418 4502 0005 1332", "DE89370400440532013000",
                   "FR14 2004 1010 0505 0001 3M02 606", "NO93 8601 1117 947"]
    for after in (" BIC KREDBEBB", " 2024 12"):
        assert found(spark, [f"IBAN {number}{after}" for number in numbers]) == [[("iban", number)] for number in numbers]


def test_one_telling_word_serves_a_list(spark):
    numbers = [f"01 23 45 67 {n}" for n in range(80, 90)]
    values = [f"f3ef4d6b2755a36d7d9c2aa{n}" for n in range(3)]
    texts = ["phone " + " or ".join(numbers), f"phone {numbers[0]}. " + "Much later, " * 4 + f"part number {numbers[1]}", "tokens: " + ", ".join(values)]
    assert found(spark, texts) == [
        [("local_phone", n) for n in numbers], [("local_phone", numbers[0])], [("secret", v) for v in values]]



def test_masking_keeps_all_else(spark):
    rows = [(1, "é a@b.cd, call +1 (017) 555-7713!", "s", 1), (2, None, None, None), (3, "plain", "s", 2), (3, "plain", "s", 2), (4, "", "", 3)]
    docs = spark.createDataFrame(rows, SCHEMA)
    out = pii.mask_personal_data(docs)
    assert out.columns == docs.columns
    assert sorted(out.collect(), key=lambda r: r[0]) == [
        (1, "é <email>, call <phone>!", "s", 1), (2, None, None, None), (3, "plain", "s", 2), (3, "plain", "s", 2), (4, "", "", 3)]


def test_overlapping_spans_are_masked_once(spark):
    docs = spark.createDataFrame([(1, "x +4111 1111 1111 1111 y")], "doc_id long, text string")
    assert pii.mask_personal_data(docs).first()["text"] in ("x <phone> y", "x +<card> y")


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert pii.find_personal_data(docs).count() == 0
    assert pii.mask_personal_data(docs).count() == 0
