"""Older bill and enacted-law deliveries (vintages), one table of cells.

Vintage files have shifting headers: the mission and programme columns go by
several names and amounts sit under per-file headers.  Headers are resolved
per file from the small table of distinct headers, then cells are pivoted to
one record per line with a single group-by on (source_file, row_no).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscalspark.functions.cleaning import is_number_text, lenient_amount, to_truncated_int, trim_ws
from fiscalspark.session import written_once

# Files whose amounts are bound to headers by role.
PROFILED_PREFIXES = ("LFI_2021", "LFI_2022", "LFI_2023")
MEASURES = ("AE", "CP")
ROLES = ("total", "bill_t2", "bill_ht2", "amend_t2", "amend_ht2")
COMPONENT_ROLES = ("bill_t2", "bill_ht2", "amend_t2", "amend_ht2")
# A total column holding only one of these values in its first lines is a flag.
FLAG_VALUES = ("4.0", "4")
FLAG_SAMPLE_LINES = 20

# Header names of the mission and programme columns, in order of preference.
MISSION_HEADERS = ("Code Mission", "mission")
PROGRAMME_HEADERS = ("Code Programme", "Programme", "programme")
FILE_PATTERN = r"^(PLF|LFI)_([0-9]{4})_"


def _role_matches(header: Column, measure: str, role: str) -> Column:
    has = header.contains
    amend = has("Amend") | has("AMD") | has("amd")
    rule = {
        "total": has("LFI") & has("T2 + H"),
        "bill_t2": has("PLF") & has("T2") & ~has("Hors"),
        "bill_ht2": has("PLF") & (has("Hors T2") | has("HT2")) & ~has("+"),
        "amend_t2": has("T2") & amend & ~has("Hors"),
        "amend_ht2": amend & (has("Hors") | has("HT2")) & ~has("+"),
    }[role]
    return has(measure) & rule


def _profiled(source_file: Column) -> Column:
    ok = F.lit(False)
    for p in PROFILED_PREFIXES:
        ok = ok | source_file.startswith(p)
    return ok


def delivery_profile(cells: DataFrame) -> DataFrame:
    """For each enacted-law file, measure and role: the bound header and match count."""
    headers = (cells.filter(_profiled(F.col("source_file")))
               .select("source_file", "col_no", "header").distinct())
    roles = F.array(*[
        F.struct(F.lit(m).alias("measure"), F.lit(r).alias("role"),
                 _role_matches(F.col("header"), m, r).alias("ok"))
        for m in MEASURES for r in ROLES])
    exploded = headers.select("source_file", "col_no", "header", F.explode(roles).alias("r"))
    return exploded.groupBy("source_file", F.col("r.measure").alias("measure"),
                            F.col("r.role").alias("role")).agg(
        F.max_by(F.when(F.col("r.ok"), F.col("header")),
                 F.when(F.col("r.ok"), F.col("col_no"))).alias("header"),
        F.count_if("r.ok").alias("matches"))


def _header_bindings(cells: DataFrame, profile: DataFrame) -> DataFrame:
    """(source_file, col_no) -> field name, for the columns each file needs."""
    headers = cells.select("source_file", "col_no", "header").distinct()
    year = F.regexp_extract("source_file", FILE_PATTERN, 2)
    profiled = _profiled(F.col("source_file"))

    def pick(names, field, extra=None):
        prio = F.lit(None).cast("int")
        for i, n in enumerate(names):
            prio = F.when(F.col("header") == n, F.lit(i)).otherwise(prio)
        cond = prio.isNotNull() if extra is None else (prio.isNotNull() & extra)
        return headers.filter(cond).groupBy("source_file").agg(
            F.min_by("col_no", F.struct(prio, F.col("col_no"))).alias("col_no")
        ).withColumn("field", F.lit(field))

    parts = [pick(MISSION_HEADERS, "mission"), pick(PROGRAMME_HEADERS, "programme")]
    for m, low in (("AE", "ae"), ("CP", "cp")):
        plain = headers.filter(~profiled & (
            (F.col("header") == f"{m} PLF 2019") | (F.col("header") == f"{low}PlfNp1")
            | (F.col("header") == f"{m} PLF") | (F.col("header") == low)
            | (F.col("header") == F.concat(F.lit(f"{m} LFI "), year))))
        parts.append(plain.groupBy("source_file").agg(F.min("col_no").alias("col_no"))
                     .withColumn("field", F.lit(f"{low}_total")))
    bound = profile.filter(F.col("header").isNotNull())
    # Bound headers carry their col_no back through the distinct header list.
    bound = bound.join(headers.filter(profiled), ["source_file", "header"]).groupBy(
        "source_file", "measure", "role").agg(F.max("col_no").alias("col_no"))
    parts.append(bound.select("source_file", "col_no", F.concat(
        F.lower("measure"), F.lit("_"), F.col("role")).alias("field")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _file_rules(cells: DataFrame, bindings: DataFrame) -> DataFrame:
    """``(source_file, flagged)`` of the files that give lines.

    A profiled file needs a header for both totals.  It is ``flagged`` if all
    its commitment totals in the first lines are one and the same flag value.
    """
    profiled = _profiled(F.col("source_file"))
    totals = bindings.groupBy("source_file").agg(F.count_if(F.col("field").isin("ae_total", "cp_total")).alias("totals"))
    sample = (cells.filter(profiled & (F.col("row_no") <= FLAG_SAMPLE_LINES))
              .join(bindings.filter("field = 'ae_total'"), ["source_file", "col_no"])
              .select("source_file", trim_ws("value").alias("v")).filter("v != ''"))
    flags = sample.groupBy("source_file").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    same = (F.col("lo") == F.col("hi")) & F.col("lo").isin(*FLAG_VALUES)
    return (totals.filter(F.col("source_file").rlike(FILE_PATTERN) & (~profiled | (F.col("totals") == 2)))
            .join(flags, "source_file", "left").select("source_file", F.coalesce(same, F.lit(False)).alias("flagged")))


def vintage_records(cells: DataFrame) -> DataFrame:
    """One record per vintage line: stage, year, mission, programme, whole euros."""
    # Both tables have a few rows per file; written first, they are broadcast to the cells.
    bindings = written_once(_header_bindings(cells, delivery_profile(cells)))
    files = written_once(_file_rules(cells, bindings))
    fields = ["mission", "programme", "ae_total", "cp_total"] + [
        f"{m}_{r}" for m in ("ae", "cp") for r in COMPONENT_ROLES]
    bound = cells.join(bindings, ["source_file", "col_no"]).join(files, "source_file")
    lines = bound.groupBy("source_file", "row_no", "flagged").agg(
        *[F.max(F.when(F.col("field") == f, F.col("value"))).alias(f) for f in fields])

    def amount(m: str) -> Column:
        parts = [lenient_amount(F.col(f"{m}_{r}")) for r in COMPONENT_ROLES]
        total = parts[0]
        for p in parts[1:]:
            total = total + p
        return F.when(F.col("flagged"), total).otherwise(lenient_amount(F.col(f"{m}_total")))

    programme = trim_ws("programme")
    prog_value, _ = to_truncated_int(programme)
    kept = lines.filter(programme.isNotNull() & (programme != "") & is_number_text(programme) & prog_value.isNotNull())
    return kept.select(
        "source_file", "row_no",
        F.regexp_extract("source_file", FILE_PATTERN, 1).alias("exercice"),
        F.regexp_extract("source_file", FILE_PATTERN, 2).cast("int").alias("annee"),
        F.coalesce(trim_ws("mission"), F.lit("")).alias("mission"),
        prog_value.alias("programme_code"),
        amount("ae").alias("ae"), amount("cp").alias("cp"))


def vintage_mission_totals(records: DataFrame) -> DataFrame:
    return (records.filter(F.col("mission") != "")
            .groupBy("exercice", "annee", "mission").agg(
                F.sum("ae").cast("long").alias("ae"), F.sum("cp").cast("long").alias("cp"),
                F.count_distinct("programme_code").alias("nb_pgm")))


def vintage_programme_totals(records: DataFrame) -> DataFrame:
    return (records.filter(F.col("programme_code") != 0)
            .groupBy("exercice", "annee", "programme_code").agg(
                F.sum("ae").cast("long").alias("ae"), F.sum("cp").cast("long").alias("cp"),
                F.min_by("mission", F.struct("source_file", "row_no")).alias("mission")))


# Reference SQL (DuckDB dialect) over the raw table vintage_cells.

def _vintage_ctes() -> str:
    from fiscalspark.functions.cleaning import WHITESPACE_CHARS, sql_decimal

    def lenient(text: str) -> str:
        plain = f"trim(replace(replace(replace({text}, ' ', ''), '{chr(0xA0)}', ''), ',', '.'), '{WHITESPACE_CHARS}')"
        return f"coalesce(TRY_CAST(trunc({sql_decimal(plain, 'DECIMAL(38,6)')}) AS BIGINT), 0)"

    rules = {
        "total": "contains(header, 'LFI') AND contains(header, 'T2 + H')",
        "bill_t2": "contains(header, 'PLF') AND contains(header, 'T2') AND NOT contains(header, 'Hors')",
        "bill_ht2": "contains(header, 'PLF') AND regexp_matches(header, 'Hors T2|HT2') AND NOT contains(header, '+')",
        "amend_t2": "contains(header, 'T2') AND regexp_matches(header, 'Amend|AMD|amd') AND NOT contains(header, 'Hors')",
        "amend_ht2": "regexp_matches(header, 'Amend|AMD|amd') AND regexp_matches(header, 'Hors|HT2') AND NOT contains(header, '+')"}
    roles = " UNION ALL ".join(
        f"SELECT source_file, col_no, header, '{m}' AS measure, '{r}' AS role, contains(header, '{m}') AND {rule} AS ok FROM vintage_headers"
        for m in MEASURES for r, rule in rules.items())
    profiled = "regexp_matches(source_file, '^LFI_202[123]')"

    def cell(names: tuple[str, ...]) -> str:
        return "coalesce(" + ", ".join(f"max(value) FILTER (header = '{n}' AND col_no = first_col)" for n in names) + ")"

    def total(m: str, low: str) -> str:
        plain = f"header IN ('{m} PLF 2019', '{low}PlfNp1', '{m} PLF', '{low}', '{m} LFI ' || source_file[5:8])"
        return (f"CASE WHEN NOT {profiled} THEN {lenient(f'max(value) FILTER ({plain})')} WHEN flagged THEN "
                + " + ".join(lenient(f"max(value) FILTER (field = '{m} {r}')") for r in COMPONENT_ROLES)
                + " ELSE " + lenient(f"max(value) FILTER (field = '{m} total')") + f" END AS {low}")

    return f"""vintage_headers AS (SELECT DISTINCT source_file, col_no, header FROM vintage_cells),
vintage_roles AS ({roles}),
vintage_profile AS (
  SELECT source_file, measure, role, max_by(header, col_no) FILTER (ok) AS header, max(col_no) FILTER (ok) AS col_no, count(*) FILTER (ok) AS matches
  FROM vintage_roles WHERE {profiled} GROUP BY source_file, measure, role),
vintage_firsts AS (SELECT source_file, header, min(col_no) AS first_col FROM vintage_headers GROUP BY ALL),
vintage_named AS (
  SELECT c.*, f.first_col, unnest(coalesce((SELECT list(p.measure || ' ' || p.role) FROM vintage_profile p
    WHERE p.source_file = c.source_file AND p.col_no = c.col_no), [NULL])) AS field
  FROM vintage_cells c JOIN vintage_firsts f USING (source_file, header)),
vintage_files AS (
  SELECT source_file, count(DISTINCT field) FILTER (field IN ('AE total', 'CP total')) = 2 AS complete,
    coalesce(list_distinct(list(trim(value, '{WHITESPACE_CHARS}')) FILTER (field = 'AE total' AND row_no <= {FLAG_SAMPLE_LINES}
      AND trim(value, '{WHITESPACE_CHARS}') <> '')) IN (['4.0'], ['4']), false) AS flagged
  FROM vintage_named GROUP BY source_file),
vintage_lines AS (
  SELECT source_file, row_no, trim({cell(MISSION_HEADERS)}, '{WHITESPACE_CHARS}') AS mission,
    trim({cell(PROGRAMME_HEADERS)}, '{WHITESPACE_CHARS}') AS programme, {total('AE', 'ae')}, {total('CP', 'cp')}
  FROM vintage_named JOIN vintage_files USING (source_file)
  WHERE complete OR NOT {profiled}
  GROUP BY source_file, row_no, flagged),
vintage_records AS (
  SELECT source_file, row_no, source_file[1:3] AS exercice, CAST(source_file[5:8] AS INTEGER) AS annee, coalesce(mission, '') AS mission,
    TRY_CAST(trunc({sql_decimal('programme', 'DECIMAL(38,9)')}) AS INTEGER) AS programme_code, ae, cp
  FROM vintage_lines WHERE {sql_decimal('programme', 'DECIMAL(38,9)')} IS NOT NULL)"""


VINTAGE_CTES = _vintage_ctes()

# The amount roles of each enacted-law file and the headers bound to them.
DELIVERY_PROFILE_SQL = f"WITH {VINTAGE_CTES}\nSELECT source_file, measure, role, header, matches FROM vintage_profile"

# One record per line of the older files.
VINTAGE_RECORDS_SQL = f"WITH {VINTAGE_CTES}\nSELECT * FROM vintage_records"

# Their totals per step and mission, and per step and programme.
VINTAGE_MISSION_TOTALS_SQL = f"""WITH {VINTAGE_CTES}
SELECT exercice, annee, mission, CAST(sum(ae) AS BIGINT) AS ae, CAST(sum(cp) AS BIGINT) AS cp, count(DISTINCT programme_code) AS nb_pgm
FROM vintage_records WHERE mission <> '' GROUP BY exercice, annee, mission"""
VINTAGE_PROGRAMME_TOTALS_SQL = f"""WITH {VINTAGE_CTES}
SELECT exercice, annee, programme_code, CAST(sum(ae) AS BIGINT) AS ae, CAST(sum(cp) AS BIGINT) AS cp,
  arg_min(mission, (source_file, row_no)) AS mission
FROM vintage_records WHERE programme_code <> 0 GROUP BY exercice, annee, programme_code"""
