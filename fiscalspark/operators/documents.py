"""Plan and report PDFs classified from their paths.

Nothing is opened: the register is built from the listing alone.  A path
relative to its delivery folder reads ``<type>/<MSN or PGM>/<code>/<name>``;
the name decides the level and codes.  Special file names listed by the user
are classified by their own rule at any depth.

Every rule is a native regular expression over the listing, so
classification is a narrow projection.  The special-name table is a small
user list; it joins on the file name and adaptive execution broadcasts it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# File-name shapes, each anchored at the start of the name only.
MISSION_PLAN = r"^PAP[0-9]{4}_(.+?)_(.+?)_([A-Z]{2})\.pdf"
MISSION_FR = r"^FR_[0-9]{4}_(PLF|PLR)_[A-Z]+_MSN_([A-Z]{2})\.pdf"
PROGRAMME_FR = r"^FR_[0-9]{4}_(PLF|PLR)_([A-Z]{2,3})_PGM_([0-9]{3})\.pdf"

REGISTER_KEY = ("annee", "exercice", "type_document", "type_budget", "niveau",
                "mission_code", "programme_code")

REGISTER_COLUMNS = ("root", "path", "annee", "exercice", "type_document", "type_budget",
                    "niveau", "mission_code", "programme_code", "filename", "titre")


def _candidate(niveau: str, type_budget: Column, mission: Column, programme: Column,
               titre: Column) -> Column:
    return F.struct(
        F.lit(niveau).alias("niveau"),
        type_budget.alias("type_budget"),
        mission.alias("mission_code"),
        programme.cast("int").alias("programme_code"),
        titre.alias("titre"),
    )


def classify(document_files: DataFrame, special_documents: DataFrame) -> DataFrame:
    """Every listed file with its classification, NULL ``hit`` when unparsed."""
    segments = F.split("path", "/")
    df = document_files.select(
        "root", "path", "annee", "exercice", "type_document",
        F.element_at(segments, -1).alias("filename"),
        F.size(segments).alias("depth"),
        F.get(segments, 0).alias("seg_type"),
        F.get(segments, 1).alias("seg_level"),
    )
    specials = special_documents.select(
        F.col("filename").alias("special_name"),
        F.col("type_budget").alias("special_type"),
        F.col("mission_code").alias("special_mission"),
        F.col("programme_code").alias("special_programme"),
    )
    df = df.join(specials, df["filename"] == specials["special_name"], "left")

    name = F.col("filename")
    four = F.col("depth") == 4
    in_msn = four & (F.col("seg_level") == "MSN")
    in_pgm = four & (F.col("seg_level") == "PGM")
    null_text = F.lit(None).cast("string")

    plan = _candidate(
        "MSN", F.col("seg_type"), F.regexp_extract(name, MISSION_PLAN, 3), F.lit(None),
        F.translate(F.regexp_extract(name, MISSION_PLAN, 2), "_", " "))
    fr_msn = _candidate("MSN", F.col("seg_type"), F.regexp_extract(name, MISSION_FR, 2),
                        F.lit(None), null_text)
    fr_pgm = _candidate("PGM", F.col("seg_type"), F.regexp_extract(name, PROGRAMME_FR, 2),
                        F.regexp_extract(name, PROGRAMME_FR, 3), null_text)
    stem = F.regexp_replace(name, r"\.[^.]*$", "")
    special_title = F.when(stem.contains("_"),
                           F.translate(F.element_at(F.split(stem, "_", 4), -1), "_", " "))
    special = _candidate("MSN", F.col("special_type"), F.col("special_mission"),
                         F.col("special_programme"), special_title)

    hit = (F.when(in_msn & name.rlike(MISSION_PLAN), plan)
           .when(in_msn & name.rlike(MISSION_FR), fr_msn)
           .when(in_pgm & name.rlike(PROGRAMME_FR), fr_pgm)
           .when(F.col("special_name").isNotNull(), special))
    return df.select("root", "path", "annee", "exercice", "type_document", "filename",
                     hit.alias("hit"))


def candidates(document_files: DataFrame, special_documents: DataFrame) -> DataFrame:
    """Parsed files in register shape, before de-duplication."""
    c = classify(document_files, special_documents).filter(F.col("hit").isNotNull())
    return c.select(
        "root", "path", F.col("annee").cast("int").alias("annee"), "exercice",
        "type_document", "hit.type_budget", "hit.niveau", "hit.mission_code",
        "hit.programme_code", "filename", "hit.titre")


def register(document_files: DataFrame, special_documents: DataFrame) -> DataFrame:
    """The document register: the smallest path wins per complete key.

    Rows with a NULL key part are never duplicates of each other and all stay.
    """
    c = candidates(document_files, special_documents)
    complete = F.lit(True)
    for k in REGISTER_KEY:
        complete = complete & F.col(k).isNotNull()
    rank = F.row_number().over(
        Window.partitionBy(*REGISTER_KEY).orderBy("path", "root"))
    ranked = c.withColumn("rank", F.when(complete, rank).otherwise(F.lit(1)))
    return ranked.filter(F.col("rank") == 1).select(*REGISTER_COLUMNS)


def load_summary(document_files: DataFrame, special_documents: DataFrame) -> DataFrame:
    """Files found, parsed and unparsed per delivery folder, before de-duplication."""
    c = classify(document_files, special_documents)
    parsed = F.col("hit").isNotNull()
    return c.groupBy("root").agg(
        F.count(F.lit(1)).alias("found"),
        F.count_if(parsed).alias("parsed"),
        F.count_if(~parsed).alias("unparsed"),
        F.count_if(F.col("hit.niveau") == "MSN").alias("msn"),
        F.count_if(F.col("hit.niveau") == "PGM").alias("pgm"),
    )


def list_documents(register_df: DataFrame, annee: int, programme_code=None,
                   mission_code=None) -> DataFrame:
    """A year's documents across stages; only ``None`` means no filter."""
    df = register_df.filter(F.col("annee") == annee)
    if programme_code is not None:
        df = df.filter(F.col("programme_code") == programme_code)
    if mission_code is not None:
        df = df.filter(F.col("mission_code") == mission_code)
    return df.orderBy("type_budget", "niveau", "programme_code", "path")


def facets(register_df: DataFrame) -> DataFrame:
    """Document counts for the year facet and each year-and-attribute facet."""
    sets = [("annee",), ("annee", "exercice"), ("annee", "type_document"),
            ("annee", "type_budget"), ("annee", "niveau")]
    cols = ["annee", "exercice", "type_document", "type_budget", "niveau"]
    g = register_df.groupingSets([list(s) for s in sets], *cols).agg(
        F.count(F.lit(1)).alias("documents"), F.grouping_id().alias("gid"))
    # grouping_id has one bit per column, the last column being the lowest bit.
    facet = F.lit(None).cast("string")
    for s in sets:
        bits = sum(1 << (len(cols) - 1 - i) for i, c in enumerate(cols) if c not in s)
        facet = F.when(F.col("gid") == bits, F.lit(",".join(s))).otherwise(facet)
    return g.select(facet.alias("facet"), *cols, "documents")


# Reference SQL (DuckDB dialect) over document_files and special_documents.
REGISTER_CTES = f"""
doc_parts AS (
  SELECT root, path, CAST(annee AS INTEGER) AS annee, exercice, type_document,
    string_split(path, '/') AS seg
  FROM document_files),
doc_named AS (
  SELECT *, seg[len(seg)] AS filename, len(seg) AS depth, seg[1] AS seg_type,
    seg[2] AS seg_level
  FROM doc_parts),
doc_classified AS (
  SELECT d.root, d.path, d.annee, d.exercice, d.type_document, d.filename,
    CASE
      WHEN depth = 4 AND seg_level = 'MSN' AND regexp_matches(d.filename, '{MISSION_PLAN}') THEN 'plan'
      WHEN depth = 4 AND seg_level = 'MSN' AND regexp_matches(d.filename, '{MISSION_FR}') THEN 'fr_msn'
      WHEN depth = 4 AND seg_level = 'PGM' AND regexp_matches(d.filename, '{PROGRAMME_FR}') THEN 'fr_pgm'
      WHEN s.filename IS NOT NULL THEN 'special'
    END AS rule,
    d.seg_type, s.type_budget AS s_type, s.mission_code AS s_mission,
    s.programme_code AS s_programme
  FROM doc_named d LEFT JOIN special_documents s ON d.filename = s.filename),
doc_candidates AS (
  SELECT root, path, annee, exercice, type_document,
    CASE WHEN rule = 'special' THEN s_type ELSE seg_type END AS type_budget,
    CASE WHEN rule = 'fr_pgm' THEN 'PGM' ELSE 'MSN' END AS niveau,
    CASE rule WHEN 'plan' THEN regexp_extract(filename, '{MISSION_PLAN}', 3)
              WHEN 'fr_msn' THEN regexp_extract(filename, '{MISSION_FR}', 2)
              WHEN 'fr_pgm' THEN regexp_extract(filename, '{PROGRAMME_FR}', 2)
              ELSE s_mission END AS mission_code,
    CASE rule WHEN 'fr_pgm' THEN CAST(regexp_extract(filename, '{PROGRAMME_FR}', 3) AS INTEGER)
              WHEN 'special' THEN s_programme END AS programme_code,
    filename,
    CASE rule WHEN 'plan' THEN replace(regexp_extract(filename, '{MISSION_PLAN}', 2), '_', ' ')
              WHEN 'special' THEN CASE WHEN regexp_replace(filename, '[.][^.]*$', '') LIKE '%\\_%' ESCAPE '\\'
                THEN replace(CASE WHEN len(string_split(regexp_replace(filename, '[.][^.]*$', ''), '_')) <= 4
                       THEN string_split(regexp_replace(filename, '[.][^.]*$', ''), '_')[-1]
                       ELSE array_to_string(string_split(regexp_replace(filename, '[.][^.]*$', ''), '_')[4:], '_')
                     END, '_', ' ') END
    END AS titre
  FROM doc_classified WHERE rule IS NOT NULL),
document_register AS (
  SELECT {", ".join(REGISTER_COLUMNS)} FROM doc_candidates
  QUALIFY annee IS NULL OR exercice IS NULL OR type_document IS NULL OR type_budget IS NULL
    OR niveau IS NULL OR mission_code IS NULL OR programme_code IS NULL
    OR ROW_NUMBER() OVER (PARTITION BY {", ".join(REGISTER_KEY)} ORDER BY path, root) = 1)"""

# The document register.
DOCUMENT_REGISTER_SQL = f"WITH {REGISTER_CTES}\nSELECT * FROM document_register"

# Files found, parsed and unparsed per delivery folder, before de-duplication.
DOCUMENT_LOAD_SUMMARY_SQL = f"""WITH {REGISTER_CTES}
SELECT root, count(*) AS found, count(rule) AS parsed, count(*) - count(rule) AS unparsed,
  count(*) FILTER (WHERE rule IN ('plan', 'fr_msn', 'special')) AS msn,
  count(*) FILTER (WHERE rule = 'fr_pgm') AS pgm
FROM doc_classified GROUP BY root"""

# The registered documents of the latest year that has any.
LIST_DOCUMENTS_SQL = f"""WITH {REGISTER_CTES}
SELECT * FROM document_register WHERE annee = (SELECT max(annee) FROM document_register)"""
