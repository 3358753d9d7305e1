"""Yearly budget hierarchy from tagged nomenclature files.

A nomenclature file lists one line per node, tagged MIN (ministry), MSN
(mission), PGM (programme), ACT (action) or SSA (sous-action).  Codes only
mean something within their year, so ``annee`` leads every key.  When a code
repeats within a year the line with the smallest (source_file, row_no) wins;
``min_by`` picks it during the partial aggregate, before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalspark.functions.cleaning import clean_or_empty, is_integer_text, to_truncated_int

def _order():
    return F.struct(F.col("source_file"), F.col("row_no"))


def tagged_lines(nomenclature_rows: DataFrame) -> DataFrame:
    """Trimmed cells; a missing cell is the empty string."""
    cells = ("type_ligne", "type_budget", "code", "mission", "ministere", "libelle",
             "libelle_abrege", "comment_fp")
    return nomenclature_rows.select(
        "source_file", "row_no", "annee", *[clean_or_empty(c).alias(c) for c in cells])


def _first_per_key(df: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    picked = F.min_by(F.struct(*values), _order()).alias("v")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def _null_if_empty(c: str):
    return F.when(F.col(c) != "", F.col(c))


def missions(nomenclature_rows: DataFrame) -> DataFrame:
    lines = tagged_lines(nomenclature_rows).filter(
        (F.col("type_ligne") == "MSN") & (F.col("code") != ""))
    first = _first_per_key(lines, ["annee", "code"],
                           ["type_budget", "libelle", "libelle_abrege"])
    return first.select(
        F.col("annee").cast("int").alias("annee"), "code", "type_budget", "libelle",
        _null_if_empty("libelle_abrege").alias("libelle_abrege"))


def programmes(nomenclature_rows: DataFrame) -> DataFrame:
    lines = tagged_lines(nomenclature_rows).filter(
        (F.col("type_ligne") == "PGM") & is_integer_text(F.col("code")))
    lines = lines.withColumn("code_int", F.col("code").try_cast("int")).filter(
        F.col("code_int").isNotNull())
    first = _first_per_key(lines, ["annee", "code_int"],
                           ["libelle", "libelle_abrege", "mission", "ministere",
                            "type_budget", "comment_fp"])
    ministere_value, _ = to_truncated_int(F.when(F.col("ministere") != "", F.col("ministere")))
    return first.select(
        F.col("annee").cast("int").alias("annee"),
        F.col("code_int").alias("code"),
        "libelle",
        _null_if_empty("libelle_abrege").alias("libelle_abrege"),
        F.col("mission").alias("mission_code"),
        ministere_value.alias("ministere_code"),
        "type_budget",
        _null_if_empty("comment_fp").alias("commentaire"),
        F.lit(None).cast("string").alias("canonical_id"),
    )


def ministeres(nomenclature_rows: DataFrame) -> DataFrame:
    lines = tagged_lines(nomenclature_rows).filter(
        (F.col("type_ligne") == "MIN") & is_integer_text(F.col("code")))
    lines = lines.withColumn("code_int", F.col("code").try_cast("int")).filter(
        F.col("code_int").isNotNull())
    first = _first_per_key(lines, ["annee", "code_int"], ["libelle", "libelle_abrege"])
    return first.select(
        F.col("annee").cast("int").alias("annee"), F.col("code_int").alias("code"),
        "libelle", _null_if_empty("libelle_abrege").alias("libelle_abrege"))


def actions(nomenclature_rows: DataFrame) -> DataFrame:
    """ACT and SSA nodes from compound codes such as ``120-03`` and ``120-03-02``."""
    lines = tagged_lines(nomenclature_rows).filter(F.col("type_ligne").isin("ACT", "SSA"))
    is_act = F.col("type_ligne") == "ACT"
    parts = F.when(is_act, F.split("code", "-", 2)).otherwise(F.split("code", "-", 3))
    lines = lines.withColumn("parts", parts)
    need = F.when(is_act, 2).otherwise(3)
    lines = lines.filter(F.size("parts") >= need)
    prog_text = F.get("parts", 0)
    lines = lines.withColumn(
        "programme_code", F.when(is_integer_text(prog_text), prog_text.try_cast("int"))
    ).filter(F.col("programme_code").isNotNull())
    lines = lines.select(
        "source_file", "row_no", "annee",
        F.col("type_ligne").alias("level"),
        "programme_code",
        F.when(is_act, F.lit(None).cast("string")).otherwise(F.get("parts", 1)).alias("action_code"),
        F.when(is_act, F.get("parts", 1)).otherwise(F.get("parts", 2)).alias("code"),
        "libelle",
    )
    keys = ["annee", "level", "programme_code", "action_code", "code"]
    first = _first_per_key(lines, keys, ["libelle"])
    return first.select(F.col("annee").cast("int").alias("annee"), "level",
                        "programme_code", "action_code", "code", "libelle")


def hierarchy_years(nomenclature_rows: DataFrame) -> DataFrame:
    """Years with a programme hierarchy, newest first."""
    return programmes(nomenclature_rows).select("annee").distinct().orderBy(F.desc("annee"))


# Reference SQL (DuckDB dialect) over the raw table nomenclature_rows.

def _nomenclature_ctes() -> str:
    from fiscalspark.functions.cleaning import sql_clean_or_empty, sql_truncated_int
    cells = ("type_ligne", "type_budget", "code", "mission", "ministere", "libelle",
             "libelle_abrege", "comment_fp")
    trimmed = ", ".join(f"{sql_clean_or_empty(c)} AS {c}" for c in cells)
    ministere = sql_truncated_int("NULLIF(ministere, '')")
    first = "ROW_NUMBER() OVER (PARTITION BY {keys} ORDER BY source_file, row_no) = 1"
    return f"""
nom_lines AS (
  SELECT source_file, row_no, annee, {trimmed} FROM nomenclature_rows),
nomenclature_missions AS (
  SELECT CAST(annee AS INTEGER) AS annee, code, type_budget, libelle,
    NULLIF(libelle_abrege, '') AS libelle_abrege
  FROM nom_lines WHERE type_ligne = 'MSN' AND code <> ''
  QUALIFY {first.format(keys='annee, code')}),
nomenclature_programmes AS (
  SELECT CAST(annee AS INTEGER) AS annee, CAST(code AS INTEGER) AS code, libelle,
    NULLIF(libelle_abrege, '') AS libelle_abrege, mission AS mission_code,
    {ministere} AS ministere_code, type_budget, NULLIF(comment_fp, '') AS commentaire,
    CAST(NULL AS VARCHAR) AS canonical_id
  FROM nom_lines
  WHERE type_ligne = 'PGM' AND regexp_full_match(code, '[+-]?[0-9]+')
    AND TRY_CAST(code AS INTEGER) IS NOT NULL
  QUALIFY {first.format(keys='annee, CAST(code AS INTEGER)')}),
nomenclature_ministeres AS (
  SELECT CAST(annee AS INTEGER) AS annee, CAST(code AS INTEGER) AS code, libelle,
    NULLIF(libelle_abrege, '') AS libelle_abrege
  FROM nom_lines
  WHERE type_ligne = 'MIN' AND regexp_full_match(code, '[+-]?[0-9]+')
    AND TRY_CAST(code AS INTEGER) IS NOT NULL
  QUALIFY {first.format(keys='annee, CAST(code AS INTEGER)')}),
nom_compound AS (
  SELECT source_file, row_no, annee, type_ligne AS level, libelle,
    CASE WHEN type_ligne = 'ACT' THEN regexp_extract(code, '^([^-]*)-(.*)$', 1)
         ELSE regexp_extract(code, '^([^-]*)-([^-]*)-(.*)$', 1) END AS prog_text,
    CASE WHEN type_ligne = 'SSA' THEN regexp_extract(code, '^([^-]*)-([^-]*)-(.*)$', 2) END AS action_code,
    CASE WHEN type_ligne = 'ACT' THEN regexp_extract(code, '^([^-]*)-(.*)$', 2)
         ELSE regexp_extract(code, '^([^-]*)-([^-]*)-(.*)$', 3) END AS code,
    CASE WHEN type_ligne = 'ACT' THEN regexp_matches(code, '^[^-]*-')
         ELSE regexp_matches(code, '^[^-]*-[^-]*-') END AS enough
  FROM nom_lines WHERE type_ligne IN ('ACT', 'SSA')),
nomenclature_actions AS (
  SELECT CAST(annee AS INTEGER) AS annee, level, CAST(prog_text AS INTEGER) AS programme_code,
    action_code, code, libelle
  FROM nom_compound
  WHERE enough AND regexp_full_match(prog_text, '[+-]?[0-9]+')
    AND TRY_CAST(prog_text AS INTEGER) IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY annee, level, CAST(prog_text AS INTEGER), action_code, code
                             ORDER BY source_file, row_no) = 1)"""


NOMENCLATURE_CTES = _nomenclature_ctes()

# The yearly hierarchy tables built from the tagged files.
NOMENCLATURE_MISSIONS_SQL = f"WITH {NOMENCLATURE_CTES}\nSELECT * FROM nomenclature_missions"
NOMENCLATURE_PROGRAMMES_SQL = f"WITH {NOMENCLATURE_CTES}\nSELECT * FROM nomenclature_programmes"
NOMENCLATURE_MINISTERES_SQL = f"WITH {NOMENCLATURE_CTES}\nSELECT * FROM nomenclature_ministeres"
NOMENCLATURE_ACTIONS_SQL = f"WITH {NOMENCLATURE_CTES}\nSELECT * FROM nomenclature_actions"
# Years with a programme hierarchy.
LIST_YEARS_SQL = (f"WITH {NOMENCLATURE_CTES}\n"
                  "SELECT DISTINCT annee FROM nomenclature_programmes ORDER BY annee DESC")
