"""Delivered credit files as raw bytes: which file belongs to which spec, and the lines of text files.

Everything here is native expressions.  A file's text is cut into lines and
lines into cells by patterns that never go back over what they have matched,
so time grows with the length of the text and quoted line breaks are safe.
Only the listing of names is read to match files with specs, not their content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UTF_8, LATIN_1 = "UTF-8", "ISO-8859-1"
#: Names that deliveries use for their encoding.
ENCODINGS = {"utf-8": UTF_8, "utf-8-sig": UTF_8, "latin-1": LATIN_1}
DEFAULT_SEPARATOR = ";"


# Which file belongs to which spec ----------------------------------------------------------

def glob_pattern(glob: Column) -> Column:
    """The regular expression for a file name pattern with ``*``, ``?`` and ``[...]``.

    As usual in such patterns, ``[a-c]`` stands for the letters from a to c and
    ``[!a]`` for any character but a.
    """
    def part(token: Column) -> Column:
        inside = F.regexp_replace(F.substring(token, F.lit(2), F.length(token) - 2), r"([\\\[\]&^])", r"\\$1")
        return (F.when(token == "*", ".*").when(token == "?", ".")
                .when(token.startswith("[!"), F.concat(F.lit("[^"), F.substring(inside, F.lit(2), F.length(inside)), F.lit("]")))
                .when(F.length(token) > 1, F.concat(F.lit("["), inside, F.lit("]")))
                .otherwise(F.concat(F.lit(r"\Q"), token, F.lit(r"\E"))))

    tokens = F.regexp_extract_all(glob, F.lit(r"(?s)(\[!?[^\]][^\]]*\]|.)"), F.lit(1))
    return F.concat(F.lit("(?s)^"), F.array_join(F.transform(tokens, part), ""), F.lit(r"\z"))


def source_manifest(specs: DataFrame, files: DataFrame) -> DataFrame:
    """One row per spec: the file that fits it, or whether there is none or more than one.

    A file fits if service, year and stage are equal and its name matches the
    spec's pattern.  Files in subfolders only count for workbooks, and only if
    no file outside of them fits.
    """
    slice_of = ["service", "annee", "exercice"]
    patterns = specs.select("spec_id", *slice_of, glob_pattern(F.replace("file_pattern", F.lit("{annee}"), F.col("annee").cast("string"))).alias("pattern"))
    listed = files.select(*slice_of, "file_id", "path", F.substring_index("path", "/", -1).alias("name"), F.contains("path", F.lit("/")).alias("below"))
    found = patterns.join(listed, slice_of).where(F.rlike("name", F.col("pattern"))).groupBy("spec_id", "below").agg(
        F.count("*").alias("n"), F.min(F.struct("file_id", "path")).alias("file"))
    top, below = (found.where(c).select("spec_id", F.col("n").alias(f"n_{name}"), F.col("file").alias(f"file_{name}"))
                  for name, c in (("top", "NOT below"), ("below", "below")))
    matched = specs.select("spec_id", *slice_of, "source_type").join(top, "spec_id", "left").join(below, "spec_id", "left")
    further = F.col("n_top").isNull() & (F.col("source_type") == "xls")
    matches = F.coalesce(F.when(further, F.col("n_below")).otherwise(F.col("n_top")), F.lit(0).cast("long"))
    file = F.when(matches == 1, F.when(further, F.col("file_below")).otherwise(F.col("file_top")))
    status = F.when(matches == 0, "missing").when(matches == 1, "ok").otherwise("ambiguous")
    return matched.select("spec_id", *slice_of, status.alias("status"), matches.alias("matches"),
                          file["file_id"].alias("file_id"), file["path"].alias("path"))


# Lines of text files --------------------------------------------------------------------------

def _patterns(separator: Column) -> tuple[Column, Column]:
    """Patterns of a whole line and of a cell, with the separator before it."""
    plain = F.concat(F.lit(r"[^\r\n\Q"), separator, F.lit(r"\E]*+"))
    cell = F.concat(F.lit(r'(?>"[^"]*+(?:""[^"]*+)*+(?:"'), plain, F.lit(r"|\z)|"), plain, F.lit(")"))
    quoted = F.concat(F.lit(r"\Q"), separator, F.lit(r"\E"))
    line = F.concat(F.lit("((?:"), cell, quoted, F.lit(")*+"), cell, F.lit(r")(?:\r\n|\r|\n|\z)"))
    return line, F.concat(quoted, F.lit("("), cell, F.lit(")"))


def cells_of(line: Column, separator: Column) -> Column:
    """The cells of a line, without the quotes around them."""
    quoted = r'(?s)^"([^"]*+(?:""[^"]*+)*+)"?(.*)$'

    def unquoted(cell: Column) -> Column:
        inside = F.replace(F.regexp_extract(cell, quoted, 1), F.lit('""'), F.lit('"'))
        return F.when(cell.startswith('"'), F.concat(inside, F.regexp_extract(cell, quoted, 2))).otherwise(cell)

    return F.transform(F.regexp_extract_all(F.concat(separator, line), _patterns(separator)[1], F.lit(1)), unquoted)


def _decoded(files: DataFrame) -> DataFrame:
    """Text files with their separator, their text, and the reason if they can't be read."""
    as_text = F.col("content").cast("string")
    valid = F.is_valid_utf8(as_text)
    declared = F.col("encoding")
    encoding = F.when(declared.isNull(), F.when(valid, UTF_8).otherwise(LATIN_1))
    for name, meant in ENCODINGS.items():
        encoding = encoding.when(declared == name, meant)
    known = files.where(F.lower("path").endswith(".csv")).withColumns({
        "separator": F.coalesce("separator", F.lit(DEFAULT_SEPARATOR)), "encoding": encoding, "valid": valid})
    problem = (F.when(F.col("content").isNull(), "no content").when(F.col("encoding").isNull(), "unknown encoding")
               .when((F.col("encoding") == UTF_8) & ~F.col("valid"), "bytes invalid in the encoding")
               .when((F.length("separator") != 1) | F.col("separator").isin('"', "\r", "\n"), "unusable separator"))
    text = F.when(F.col("encoding") == LATIN_1, F.decode("content", LATIN_1)).otherwise(F.regexp_replace(as_text, "^﻿", ""))
    return known.withColumn("problem", problem).withColumn("text", F.when(F.col("problem").isNull(), text)).drop("content", "valid")


def unreadable_files(files: DataFrame) -> DataFrame:
    """``(file_id, path, problem)`` of each text file that can't be read."""
    return _decoded(files).where(F.col("problem").isNotNull()).select("file_id", "path", "problem")


def opened_files(files: DataFrame) -> DataFrame:
    """Each readable text file with its ``headers`` and its later ``lines``, still in one piece each.

    All columns but the content stay.  Lines end in LF, CRLF or CR, unless they
    are inside a quoted cell; empty lines don't count.  A file without any line
    isn't listed.
    """
    text = _decoded(files).where(F.col("problem").isNull()).drop("problem")
    every = F.filter(F.regexp_extract_all("text", _patterns(F.col("separator"))[0], F.lit(1)), lambda line: line != "")
    split = text.withColumn("every", every).where(F.size("every") > 0).drop("text")
    return split.withColumns({"headers": cells_of(F.get("every", F.lit(0)), F.col("separator")),
                              "lines": F.slice("every", 2, F.greatest(F.size("every") - 1, F.lit(0)))}).drop("every")


def csv_scan(files: DataFrame) -> DataFrame:
    """One row per line of each text file, every cell as text, in the order of the headers.

    Cells missing at the end of a line are NULL, and surplus ones are left out.
    """
    lines = opened_files(files).select("file_id", "headers", "separator", F.posexplode("lines").alias("place", "line"))
    width = F.size("headers")
    cells = lines.select("file_id", (F.col("place") + 1).cast("long").alias("row_no"), "headers", cells_of(F.col("line"), F.col("separator")).alias("cells"))
    missing = F.array_repeat(F.lit(None).cast("string"), F.greatest(width - F.size("cells"), F.lit(0)))
    return cells.withColumn("cells", F.concat(F.slice("cells", F.lit(1), width), missing))


# The file that fits each delivery spec, or why there is none (DuckDB dialect).
SOURCE_MANIFEST_SQL = """
WITH fits AS (
  SELECT s.spec_id, f.file_id, f.path, contains(f.path, '/') AS below
  FROM delivery_specs s JOIN credit_files f USING (service, annee, exercice)
  WHERE regexp_extract(f.path, '[^/]*$') GLOB replace(s.file_pattern, '{annee}', CAST(s.annee AS VARCHAR))),
counted AS (
  SELECT s.*, f.file_id, f.path
  FROM delivery_specs s LEFT JOIN fits f ON f.spec_id = s.spec_id AND (NOT f.below OR (
    s.source_type = 'xls' AND NOT EXISTS (SELECT 1 FROM fits t WHERE t.spec_id = s.spec_id AND NOT t.below))))
SELECT spec_id, service, annee, exercice,
  CASE count(file_id) WHEN 0 THEN 'missing' WHEN 1 THEN 'ok' ELSE 'ambiguous' END AS status, count(file_id) AS matches,
  CASE WHEN count(file_id) = 1 THEN min(file_id) END AS file_id, CASE WHEN count(file_id) = 1 THEN min(path) END AS path
FROM counted GROUP BY spec_id, service, annee, exercice"""
