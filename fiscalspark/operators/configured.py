"""Credit files loaded by the spec of their delivery: which header fills which column, and how its cells are typed.

Everything a spec says is looked up once per file: for each column its place
among the headers, its type and its recodes.  Lines then carry these few values
along and are typed in plain expressions, whatever the layout of their file.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscalspark.functions.cleaning import AMOUNT_TYPE, DECIMAL_PATTERN, GROUPING_SPACES, INTEGER_PATTERN, NAN_PATTERN, clean
from fiscalspark.operators.credits import ALLOWED_BUDGET_TYPES
from fiscalspark.session import written_once
from fiscalspark.sources.delivered_files import cells_of, opened_files, source_manifest

#: Columns that a spec can fill, and their types.
TARGETS = {
    "type_budget": "string", "mission_code": "string", "programme_code": "int", "action_code": "string", "sous_action_code": "string",
    "categorie_code": "int", "titre_code": "int", "ae": AMOUNT_TYPE, "cp": AMOUNT_TYPE, "ministere_code": "int", "ministere_nom": "string",
}
#: Columns that stay empty for files without commitments, which only list the hierarchy.
AMOUNT_DETAILS = ("cp", "titre_code", "categorie_code", "ministere_code", "ministere_nom")
FILE_COLUMNS = ("spec_id", "service", "annee", "exercice", "file_id")


def binding(target: str) -> Column:
    """What a file's spec says about one column: place of the cell (0 if none), type, and texts to replace."""
    of_target = F.get(F.filter("columns", lambda c: c["name"] == target), F.lit(0))
    recodes = F.filter("recodes", lambda r: r["name"] == target)
    backwards = F.array_position(F.reverse("headers"), of_target["source"])  # of equal headers the last one counts
    place = F.when(backwards > 0, F.size("headers") - backwards + 1).otherwise(0)
    return F.struct(F.coalesce(place, F.lit(0)).cast("int").alias("place"), of_target["type"].alias("type"),
                    recodes["raw"].alias("raw"), recodes["value"].alias("value"))


def recoded(text: Column, bound: Column) -> Column:
    """``text`` replaced if the spec has another text for it."""
    known = F.array_position(bound["raw"], text)
    return F.when(known > 0, F.get(bound["value"], (known - 1).cast("int"))).otherwise(text)


def typed(text: Column, kind: Column, dtype: str) -> tuple[Column, Column]:
    """``(value, bad)`` of a cell by the type that its spec names; ``bad`` if it isn't empty but can't be converted."""
    whole, is_float = kind.isin("integer", "space_int"), kind.isin("float", "float_to_int")
    plain = F.when(kind == "space_int", F.translate(text, GROUPING_SPACES, "")).otherwise(text)
    number = F.when(F.when(whole, plain.rlike(INTEGER_PATTERN)).otherwise(plain.rlike(DECIMAL_PATTERN)), plain)
    truncated = number.try_cast("decimal(38,9)").try_cast("long").try_cast(dtype)
    as_number = truncated if dtype == "int" else F.when(kind == "float_to_int", truncated).otherwise(number.try_cast(dtype))
    value = F.when(whole | is_float, as_number).otherwise(text.try_cast(dtype))
    return value, text.isNotNull() & value.isNull() & ~(is_float & text.rlike(NAN_PATTERN))


def typed_file_lines(specs: DataFrame, files: DataFrame) -> DataFrame:
    """Every line of the files that fit a spec, typed, with its unconvertible cells in ``bad_cells``.

    A line without budget type and programme is ``blank``.  ``bad_cells`` also
    names budget types that don't exist.
    """
    fitting = source_manifest(specs, files).where("status = 'ok'").select(*FILE_COLUMNS)
    # Written first: its size is then known, and Spark needn't move the files to join them.
    wanted = written_once(fitting.join(specs.select("spec_id", "columns", "recodes"), "spec_id"))
    opened = opened_files(files.select("file_id", "path", "encoding", "separator", "content").join(wanted, "file_id"))
    bound = opened.select(*FILE_COLUMNS, "separator", "lines", *[binding(t).alias(f"of_{t}") for t in TARGETS])
    lines = bound.select(*FILE_COLUMNS, "separator", *[f"of_{t}" for t in TARGETS], F.posexplode("lines").alias("place", "line"))
    cells = lines.select("*", cells_of(F.col("line"), F.col("separator")).alias("cells"))
    raw = cells.select(*FILE_COLUMNS, (F.col("place") + 1).cast("long").alias("row_no"), *[f"of_{t}" for t in TARGETS],
                       *[F.get("cells", F.col(f"of_{t}.place") - 1).alias(f"raw_{t}") for t in TARGETS])
    texts = raw.select("*", *[recoded(clean(f"raw_{t}"), F.col(f"of_{t}")).alias(f"text_{t}") for t in TARGETS])
    results = {t: typed(F.col(f"text_{t}"), F.col(f"of_{t}.type"), dtype) for t, dtype in TARGETS.items()}
    values = texts.select(*FILE_COLUMNS, "row_no", *[f"raw_{t}" for t in TARGETS], *[value.alias(t) for t, (value, _) in results.items()],
                          *[bad.alias(f"bad_{t}") for t, (_, bad) in results.items()])
    blank = F.col("type_budget").isNull() & (F.coalesce("programme_code", F.lit(0)) == 0)
    outside = ~blank & ~F.col("type_budget").isin(*ALLOWED_BUDGET_TYPES)
    bad = {t: F.col(f"bad_{t}") for t in TARGETS}
    bad["type_budget"] = bad["type_budget"] | F.coalesce(outside, F.lit(False))
    cells = [F.when(is_bad, F.struct(F.lit(t).alias("column"), F.col(f"raw_{t}").alias("value"))) for t, is_bad in bad.items()]
    bad_cells = F.when(reduce(Column.__or__, bad.values()), F.array_compact(F.array(*cells)))
    return values.select(*FILE_COLUMNS, "row_no", *TARGETS, blank.alias("blank"), bad_cells.alias("bad_cells"))


def file_verdicts(lines: DataFrame) -> DataFrame:
    """Per file: whether it is rejected, and whether any of its lines has a commitment."""
    kept_ae = ~F.col("blank") & F.col("ae").isNotNull()
    return lines.groupBy(*FILE_COLUMNS).agg(F.max(F.col("bad_cells").isNotNull()).alias("rejected"), F.max(kept_ae).alias("has_ae"))


def accepted_lines(lines: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The lines to store; those of files without commitments are reduced to their place in the hierarchy."""
    kept = lines.where("NOT blank").join(verdicts.where("NOT rejected").select("spec_id", "has_ae"), "spec_id")
    reduced = {t: F.when(F.col("has_ae"), F.col(t)).alias(t) for t in AMOUNT_DETAILS}
    return kept.select(*FILE_COLUMNS, "row_no", *[reduced.get(t, F.col(t)) for t in TARGETS])


def bad_cells(lines: DataFrame) -> DataFrame:
    """One row per cell for which a file is rejected."""
    return lines.select(*FILE_COLUMNS, "row_no", F.inline("bad_cells"))
