"""File names against specs, and lines of text files against the standard library's reader (all files made up for the tests)."""

import csv
import fnmatch
import io
import random

import pytest

from fiscalspark.sources.delivered_files import csv_scan, source_manifest, unreadable_files

FILES = "file_id long, service long, annee int, exercice string, path string, encoding string, separator string, content binary"
SPECS = "spec_id long, service long, annee int, exercice string, source_type string, file_pattern string"


def file_table(spark, contents):
    """Rows of ``(content, encoding, separator[, path])``."""
    rows = [(i, 1, 2024, "PLF", r[3] if len(r) > 3 else f"f{i}.csv", r[1], r[2], r[0]) for i, r in enumerate(contents)]
    return spark.createDataFrame(rows, FILES)


def plain_lines(text, separator):
    rows = [r for r in csv.reader(io.StringIO(text, newline=""), delimiter=separator or ";") if r]
    return [(n, rows[0], (r + [None] * len(rows[0]))[:len(rows[0])]) for n, r in enumerate(rows[1:], 1)] if rows else []


def test_lines_equal_standard_reader(spark):
    chance = random.Random(3)
    texts = ["", "\n\r\n", "only;header", 'a;b\n"x;\r\ny";2\n\n;\r\n"q""q";"open to the\nend', 'a;a\n1\n1;2;3\rlast "word";"x"y"z;t\n', "é; \n \t;' '\n",
             'h1;h2\n' + '"' + 'line\n""' * 20_000 + '";end\n', ";;\n;;\n"]
    texts += ["".join(chance.choice(['"', '""', ";", ",", "\n", "\r\n", "\r", "a", "é", " "]) for _ in range(60)) for _ in range(120)]
    separators = [chance.choice([None, ";", ","]) for _ in texts]
    got = {}
    for r in csv_scan(file_table(spark, [(t.encode(), "utf-8", s) for t, s in zip(texts, separators)])).collect():
        got.setdefault(r["file_id"], []).append((r["row_no"], r["headers"], r["cells"]))
    for i, (text, separator) in enumerate(zip(texts, separators)):
        assert sorted(got.get(i, []), key=lambda r: r[0]) == plain_lines(text, separator), repr(text)[:200]


def test_encodings_and_unreadable_files(spark):
    text = "clé;é\n1;à\n"
    utf, latin = text.encode(), text.encode("latin-1")
    files = file_table(spark, [
        (utf, "utf-8", None), (b"\xef\xbb\xbf" + utf, "utf-8-sig", None), (latin, "latin-1", None), (utf, None, None), (latin, None, None),
        (latin, "utf-8", None), (utf, "cp1252", None), (None, None, None), (utf, None, "::"), (utf, None, None, "notes.txt"), (utf, None, None, "sub/LOUD.CSV")])
    got = {r["file_id"]: (r["headers"], r["cells"]) for r in csv_scan(files).collect()}
    assert got == {i: (["clé", "é"], ["1", "à"]) for i in (0, 1, 2, 3, 4, 10)}
    assert {r["file_id"]: r["problem"] for r in unreadable_files(files).collect()} == {
        5: "bytes invalid in the encoding", 6: "unknown encoding", 7: "no content", 8: "unusable separator"}


def test_specs_find_their_files(spark):
    specs = [(1, "csv", "plf_{annee}_*.csv"), (2, "csv", "PLF*.csv"), (3, "csv", "none?.csv"), (4, "xls", "*[Cc]redits*.xls"), (5, "csv", "sub.csv"), (6, "xls", "t?p.xls")]
    paths = ["plf_2024_a.csv", "PLF1.csv", "PLF2.csv", "none.csv", "archive/x/my credits.xls", "deep/sub.csv", "top.xls", "deep/tip.xls"]
    table = spark.createDataFrame([(i, 1, 2024, "PLF", kind, glob) for i, kind, glob in specs] + [(7, 2, 2024, "PLF", "csv", "*")], SPECS)
    files = file_table(spark, [(b"", None, None, p) for p in paths])
    got = {r["spec_id"]: tuple(r)[4:] for r in source_manifest(table, files).collect()}
    assert got == {1: ("ok", 1, 0, paths[0]), 2: ("ambiguous", 2, None, None), 3: ("missing", 0, None, None), 4: ("ok", 1, 4, paths[4]),
                   5: ("missing", 0, None, None), 6: ("ok", 1, 6, "top.xls"), 7: ("missing", 0, None, None)}


@pytest.mark.parametrize("glob", ["*", "a*c", "[a-c]?", "[!a]*", "a.c", "a+(b)", "[^]", "[[]x", "x[", r"\d", "[&&]", "$^"])
def test_patterns_equal_standard_matching(spark, glob):
    names = ["abc", "a.c", "ac", "b1", "a+(b)", "^", "[x", "x[", r"\d", "5", "&", "$^", "", "a\nc"]
    table = spark.createDataFrame([(1, 1, 2024, "PLF", "csv", glob)], SPECS)
    matches = source_manifest(table, file_table(spark, [(b"", None, None, n) for n in names])).first()["matches"]
    assert matches == sum(fnmatch.fnmatchcase(n, glob) for n in names)
