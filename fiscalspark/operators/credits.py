"""Credit deliveries: typing, validation, version selection and audit.

A credit delivery is a set of files, each a list of raw text lines.  Loading
works per file: every cell is converted, any unconvertible cell or invalid
budget type rejects the whole file, and for every (annee, exercice) slice only
the newest version that has accepted lines is kept.

Scale notes.  Typing is a narrow projection.  File verdicts and current
versions come from one partial aggregate whose output has one row per file and
slice, so it is tiny and adaptive execution broadcasts it into the joins.  The
only wide shuffle over lines is the final de-duplication of copied lines on
(source_file, row_no).  Totals and first lines type every line only once: lines
are grouped within their files first, and files are judged by these groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fiscalspark.functions.cleaning import (
    NAN_PATTERN,
    clean,
    to_decimal,
    to_integer,
    to_spaced_integer,
    to_truncated_int,
    whitespace_in,
)
from fiscalspark.session import written_once

# Budget types a credit line may carry, compared exactly after trimming.
ALLOWED_BUDGET_TYPES = ("BG", "BA", "CAS", "CCF")

# Stages of the legislative cycle: bill, enacted law, outturn.
STAGES = ("PLF", "LFI", "PLR")

FACT_COLUMNS = (
    "annee", "exercice", "type_budget", "mission_code", "programme_code",
    "action_code", "sous_action_code", "categorie_code", "titre_code",
    "ae", "cp", "ae_fdc_adp", "cp_fdc_adp", "ministere_code", "ministere_nom",
    "source_file", "row_no",
)

LABEL_COLUMNS = ("mission_libelle", "programme_libelle", "action_libelle",
                 "sous_action_libelle")


# Length of the runs of lines that are dealt out together to find copies.
LINES_DEALT_TOGETHER = 8192

# Raw cells that are converted to numbers.
CONVERTED_CELLS = ("programme", "categorie", "titre", "ministere", "ae", "cp",
                   "ae_fdc_adp", "cp_fdc_adp", "annee_cell")

# Short cells that sums are made of or checked by.
SHORT_CELLS = ("type_budget", "loi_cell", "mission_code", *CONVERTED_CELLS)

# How each typed column is converted: target -> (raw cell, converter per
# layout).  "*" stands for every layout not named; None leaves the cell
# unconverted (NULL, never a finding).
TYPING_RULES = {
    "programme_code": ("programme", {"labelled": "truncated", "*": "integer"}),
    "categorie_code": ("categorie", {"labelled": "truncated", "*": "integer"}),
    "titre_code": ("titre", {"*": "integer"}),
    "ministere_code": ("ministere", {"*": "truncated"}),
    "ae": ("ae", {"coded": "spaced", "*": "decimal"}),
    "cp": ("cp", {"coded": "spaced", "*": "decimal"}),
    "ae_fdc_adp": ("ae_fdc_adp", {"*": "decimal"}),
    "cp_fdc_adp": ("cp_fdc_adp", {"*": "decimal"}),
    "annee_cell_value": ("annee_cell", {"workbook": "integer", "*": None}),
}

CONVERTERS = {
    "integer": lambda text: to_integer(text)[0],
    "truncated": lambda text: to_truncated_int(text)[0],
    "decimal": lambda text: to_decimal(text)[0],
    "spaced": lambda text: to_spaced_integer(text)[0],
}

# Converters for which the text ``nan`` is a NULL rather than a failure.
NAN_IS_NULL = ("truncated", "decimal")


def _converted(cell: str, by_layout: dict) -> Column:
    """The typed value of a cell, by the one converter that the layout of its line picks."""
    def value(conv: str | None) -> Column:
        return CONVERTERS[conv](F.col(f"t_{cell}")) if conv else F.lit(None)

    picked = value(by_layout["*"])
    for name, conv in by_layout.items():
        if name != "*":
            picked = F.when(F.col("layout") == name, value(conv)).otherwise(picked)
    return picked


def _failed(target: str, cell: str, by_layout: dict) -> Column:
    """Whether a cell should have been converted to ``target`` and wasn't.

    Reads the value computed one projection earlier, so ``nan`` is only looked
    for in cells without one.
    """
    def failed(conv: str | None) -> Column:
        return ~F.col(f"t_{cell}").rlike(NAN_PATTERN) if conv in NAN_IS_NULL else F.lit(conv is not None)

    picked = failed(by_layout["*"])
    for name, conv in by_layout.items():
        if name != "*":
            picked = F.when(F.col("layout") == name, failed(conv)).otherwise(picked)
    return F.col(f"t_{cell}").isNotNull() & F.col(target).isNull() & picked


def typed_lines(credit_rows: DataFrame,
                allowed_budget_types=ALLOWED_BUDGET_TYPES, to_sum: bool = False) -> DataFrame:
    """Every raw line with typed columns, its slice and its problems.

    Lines are not de-duplicated here; copies are identical, so every
    aggregate that only tests existence is unaffected by them.
    Adds one ``bad_<column>`` flag per converted column, their disjunction
    ``has_bad``, ``blank`` and ``domain_bad``, and keeps the raw text of the
    converted cells as ``raw_<cell>`` for the findings.  Plain boolean
    columns keep the whole typing stage inside generated code; the list of
    failing cells is only built for the few lines that have one.

    ``to_sum`` is for :func:`file_totals`, which takes every line: white space is
    then only looked for as far as the line can hold it.  Filters on such lines
    would be slow, as Spark copies that test into them for every cell.
    """
    whitespace = F.col("whitespace") if to_sum else None
    if to_sum:
        credit_rows = credit_rows.withColumn("whitespace", whitespace_in(*SHORT_CELLS))
    text_cells = credit_rows.select(
        "source_file", "row_no", "received_at", "version", "layout",
        F.col("annee").alias("file_annee"), F.col("exercice").alias("file_exercice"),
        clean("type_budget", whitespace).alias("type_budget"),
        F.col("type_budget").alias("type_budget_raw"),
        clean("loi_cell", whitespace).alias("loi_cell_value"),
        clean("mission_code", whitespace).alias("mission_code"),
        clean("action").alias("action_code"),
        clean("sous_action").alias("sous_action_code"),
        clean("ministere_nom").alias("ministere_nom"),
        *[clean(c).alias(c) for c in LABEL_COLUMNS],
        *[F.col(c).alias(f"raw_{c}") for c in CONVERTED_CELLS],
        *[clean(c, whitespace).alias(f"t_{c}") for c in CONVERTED_CELLS],
    )
    values = text_cells.select(*text_cells.columns, *[
        _converted(cell, by_layout).alias(target) for target, (cell, by_layout) in TYPING_RULES.items()])
    df = values.select(
        *[c for c in values.columns if not c.startswith("t_")],
        *[_failed(target, cell, by_layout).alias(f"bad_{target}")
          for target, (cell, by_layout) in TYPING_RULES.items()],
    )
    has_bad = F.lit(False)
    for target in TYPING_RULES:
        has_bad = has_bad | F.col(f"bad_{target}")
    is_workbook = F.col("layout") == "workbook"
    blank = F.col("type_budget").isNull() & F.coalesce(
        F.col("programme_code") == 0, F.lit(True))
    domain_bad = (~blank & F.col("type_budget").isNotNull()
                  & ~F.col("type_budget").isin(*allowed_budget_types))
    # One projection for the derived columns: chained withColumn calls would
    # each re-analyse the whole wide plan.
    return df.withColumns({
        "annee": F.when(is_workbook & F.col("annee_cell_value").isNotNull(),
                        F.col("annee_cell_value")).otherwise(F.col("file_annee")),
        "exercice": F.when(is_workbook & F.col("loi_cell_value").isNotNull(),
                           F.col("loi_cell_value")).otherwise(F.col("file_exercice")),
        "has_bad": has_bad,
        "blank": blank,
        "domain_bad": domain_bad,
    })


def load_findings(lines: DataFrame) -> DataFrame:
    """One row per distinct failing (source_file, row_no, column)."""
    cells = F.array(*[
        F.when(F.col(f"bad_{target}"),
               F.struct(F.lit(cell).alias("column"), F.col(f"raw_{cell}").alias("value")))
        for target, (cell, _) in TYPING_RULES.items()
    ])
    # The test sits inside the generator rather than in a filter: a filter on
    # has_bad would be pushed below the typing projections as a copy of every
    # conversion rule.  Exploding NULL yields no row, so clean lines vanish.
    conversion = (
        lines.select("source_file", "row_no",
                     F.explode(F.when(F.col("has_bad"), cells)).alias("cell"))
        .filter(F.col("cell").isNotNull())
        .select("source_file", "row_no", F.col("cell.column").alias("column"),
                F.col("cell.value").alias("value"),
                F.lit("conversion").alias("reason"))
    )
    domain = lines.filter("domain_bad").select(
        "source_file", "row_no", F.lit("type_budget").alias("column"),
        F.col("type_budget_raw").alias("value"), F.lit("domain").alias("reason"))
    return conversion.unionByName(domain).dropDuplicates(
        ["source_file", "row_no", "column"])


def failed_file_findings(credit_rows: DataFrame, slices: DataFrame) -> DataFrame:
    """As :func:`load_findings`, but typing only the files that ``slices`` show to have problems."""
    failed = file_verdicts(slices).filter("failed").select("source_file")
    return load_findings(typed_lines(credit_rows.join(F.broadcast(failed), "source_file", "left_semi")))


def file_slices(lines: DataFrame) -> DataFrame:
    """Per file and line slice: whether the file has problems, kept lines.

    Partial aggregation collapses lines map-side; the result has about one
    row per file, whatever the number of lines.
    """
    has_problem = F.col("has_bad") | F.col("domain_bad")
    return lines.groupBy("source_file", "version", "annee", "exercice").agg(
        F.max(has_problem).alias("has_problem"),
        F.max(~F.col("blank")).alias("has_kept"),
    )


def file_verdicts(slices: DataFrame) -> DataFrame:
    """source_file -> failed flag."""
    return slices.groupBy("source_file").agg(F.max("has_problem").alias("failed"))


def current_versions(slices: DataFrame) -> DataFrame:
    """(annee, exercice) -> highest version with kept lines of accepted files."""
    verdicts = file_verdicts(slices)
    accepted = (slices.filter("has_kept")
                .join(verdicts.filter(~F.col("failed")), "source_file", "left_semi"))
    return accepted.groupBy("annee", "exercice").agg(
        F.max("version").alias("version"))


def current_groups(groups: DataFrame) -> DataFrame:
    """The groups of lines that credit_load keeps, out of groups within files.

    ``groups`` has the columns of :func:`file_slices` and any others, with one
    or more rows per file slice.  It is read several times.
    """
    failed = file_verdicts(groups).filter("failed").select("source_file")
    return (groups.filter("has_kept").join(failed, "source_file", "left_anti")
            .join(current_versions(groups), ["annee", "exercice", "version"], "left_semi"))


def file_totals(lines: DataFrame, *codes: str) -> DataFrame:
    """Amounts and number of ``lines`` per file slice and ``codes``, with the columns of :func:`file_slices`.

    Copies of a line count once; only the columns needed here are shuffled to
    find them.  Lines with and without a commitment are summed apart.
    Runs of lines of one file are dealt out together before copies are looked
    for: a task that reads lines then holds none of them in memory, and most
    lines of a sum meet in one task.  The number of partitions is given, so
    that adaptive execution doesn't merge them into large ones.
    """
    problem = (F.col("has_bad") | F.col("domain_bad")).alias("has_problem")
    slice_codes = ["source_file", "version", "annee", "exercice", *codes]
    run = F.floor(F.col("row_no") / LINES_DEALT_TOGETHER).alias("run")
    once = lines.select(*slice_codes, run, "row_no", "ae", "cp", problem, (~F.col("blank")).alias("has_kept"))
    partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    once = once.repartition(partitions, "source_file", "run").distinct()
    return written_once(once.groupBy(*slice_codes, "has_kept", F.col("ae").isNotNull().alias("has_ae")).agg(
        F.max("has_problem").alias("has_problem"), F.sum("ae").alias("ae"), F.sum("cp").alias("cp"), F.count(F.lit(1)).alias("lines")))


def first_lines(lines: DataFrame) -> DataFrame:
    """The first kept line of each file, combination of codes and labels: all that the hierarchy needs of the lines.

    Copies can't change which line is first, so they needn't be removed.
    """
    codes = ["source_file", "version", "annee", "exercice", "type_budget", "mission_code", "programme_code", "action_code", "sous_action_code"]
    groups = lines.groupBy(*codes, *LABEL_COLUMNS, (~F.col("blank")).alias("has_kept")).agg(
        F.max(F.col("has_bad") | F.col("domain_bad")).alias("has_problem"), F.min("row_no").alias("row_no"))
    return current_groups(written_once(groups))


def kept_lines(lines: DataFrame, with_labels: bool = True, slices: DataFrame | None = None) -> DataFrame:
    """Lines credit_load keeps: typed, de-duplicated, optionally with labels.

    File verdicts and current versions come from one row per file slice, which
    is written first: its size is then known, so Spark broadcasts it into both
    joins instead of shuffling the lines by file.  Copies of a line
    are identical, so a final ``distinct`` over the projected columns removes
    them with a hash aggregate (no sort): the only wide shuffle over lines.
    ``slices`` are the written file slices of these lines, if there are any yet.
    """
    slices = written_once(file_slices(lines)) if slices is None else slices
    current = current_versions(slices)
    failed = file_verdicts(slices).filter("failed").select("source_file")
    columns = FACT_COLUMNS + (LABEL_COLUMNS if with_labels else ())
    return (lines.filter(~F.col("blank"))
            .join(failed, "source_file", "left_anti")
            .join(current, ["annee", "exercice", "version"], "left_semi")
            .select(*columns)
            .distinct())


def credit_facts(credit_rows: DataFrame) -> DataFrame:
    """Typed budget facts: the lines kept by the load rules."""
    return kept_lines(typed_lines(credit_rows), with_labels=False)


def file_identity(credit_rows: DataFrame) -> DataFrame:
    """Year and stage of each file as the file states it.

    Workbooks state them in cells: the most frequent non-NULL annee_cell and
    loi_cell win (ties to the smaller); other files use their columns.
    """
    base = credit_rows.select(
        "source_file", "version", "annee", "exercice", "layout", "received_at",
        clean("annee_cell").alias("annee_cell_t"), clean("loi_cell").alias("loi_cell_t"))

    def most_frequent(col: str, alias: str, cast: str | None) -> DataFrame:
        value = F.col(col).try_cast(cast) if cast else F.col(col)
        counts = (base.filter(F.col("layout") == "workbook")
                  .select("source_file", value.alias("v")).filter(F.col("v").isNotNull())
                  .groupBy("source_file", "v").count())
        return counts.groupBy("source_file").agg(
            F.min_by("v", F.struct((-F.col("count")).alias("neg"), F.col("v"))).alias(alias))

    files = base.groupBy("source_file").agg(
        F.min("version").alias("version"),
        F.min("annee").alias("col_annee"),
        F.min("exercice").alias("col_exercice"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    return (files.join(most_frequent("annee_cell_t", "cell_annee", "int"), "source_file", "left")
            .join(most_frequent("loi_cell_t", "cell_exercice", None), "source_file", "left")
            .select("source_file", "version",
                    F.coalesce("cell_annee", "col_annee").alias("annee"),
                    F.coalesce("cell_exercice", "col_exercice").alias("exercice"),
                    "first_received", "last_received"))


def audited_slices(lines: DataFrame) -> DataFrame:
    """Per file and line slice the distinct lines kept and the findings, as :func:`file_slices` with numbers.

    Copies of a line are collapsed first, in a shuffle of a few short columns.
    """
    problems = F.col("domain_bad").cast("int")
    for target in TYPING_RULES:
        problems = problems + F.col(f"bad_{target}").cast("int")
    once = lines.groupBy("source_file", "version", "annee", "exercice", "row_no").agg(
        F.max(F.coalesce(problems, F.lit(0))).alias("findings"), F.max((~F.col("blank")).cast("int")).alias("kept"))
    counted = once.groupBy("source_file", "version", "annee", "exercice").agg(F.sum("findings").alias("findings"), F.sum("kept").alias("kept"))
    return counted.withColumns({"has_problem": F.col("findings") > 0, "has_kept": F.col("kept") > 0})


def load_audit(credit_rows: DataFrame, slices: DataFrame | None = None) -> DataFrame:
    """One audit row per delivered file, all of it derived from one small table of file slices.

    ``slices`` is that table, the written :func:`audited_slices`, if there is one yet.
    """
    slices = written_once(audited_slices(typed_lines(credit_rows))) if slices is None else slices
    failed = file_verdicts(slices).filter("failed").select("source_file")
    current = (slices.filter("has_kept").join(failed, "source_file", "left_anti")
               .join(current_versions(slices), ["annee", "exercice", "version"], "left_semi")
               .select("source_file", F.lit(True).alias("current")).distinct())
    totals = slices.groupBy("source_file").agg(F.sum("findings").alias("findings"), F.sum("kept").alias("kept"))
    rejected = F.col("findings") > 0
    return file_identity(credit_rows).join(totals, "source_file").join(current, "source_file", "left").select(
        "source_file",
        F.col("annee").cast("int").alias("annee"),
        "exercice",
        F.col("version").cast("int").alias("version"),
        F.when(rejected, "rejected").otherwise("accepted").alias("status"),
        F.when(rejected, F.lit(0).cast("long")).otherwise(F.col("kept")).alias("rows_loaded"),
        "findings",
        F.coalesce("current", F.lit(False)).alias("current"),
        "first_received", "last_received",
    )


def delivery_manifest(credit_rows: DataFrame, stages=STAGES) -> DataFrame:
    """Per year and stage: files, versions, current version and status."""
    delivered = credit_rows.groupBy("annee", "exercice").agg(
        F.count_distinct("source_file").alias("files"),
        F.array_sort(F.collect_set("version")).alias("versions"),
        F.max("version").alias("top_version"),
    )
    lines = typed_lines(credit_rows)
    slices = file_slices(lines)
    current = current_versions(slices).withColumnRenamed("version", "current_version")
    verdicts = file_verdicts(slices)
    accepted_any = (credit_rows.select("annee", "exercice", "source_file").distinct()
                    .join(verdicts, "source_file")
                    .groupBy("annee", "exercice")
                    .agg(F.max(~F.col("failed")).alias("any_accepted")))
    years = credit_rows.agg(F.min("annee").alias("lo"), F.max("annee").alias("hi"))
    grid = years.select(
        F.explode(F.sequence("lo", "hi")).alias("annee")
    ).select("annee", F.explode(F.array(*[F.lit(s) for s in stages])).alias("exercice"))
    out = (grid.join(delivered, ["annee", "exercice"], "left")
           .join(current, ["annee", "exercice"], "left")
           .join(accepted_any, ["annee", "exercice"], "left"))
    status = (F.when(F.col("files").isNull(), "missing")
              .when(~F.coalesce("any_accepted", F.lit(False)), "rejected")
              .when(F.col("current_version") == F.col("top_version"), "ok")
              .otherwise("stale"))
    return out.select(
        F.col("annee").cast("int").alias("annee"), "exercice",
        F.coalesce("files", F.lit(0).cast("long")).alias("files"),
        F.coalesce("versions", F.array().cast("array<int>")).alias("versions"),
        F.col("current_version").cast("int").alias("current_version"),
        status.alias("status"),
    )


def late_lines(credit_rows: DataFrame) -> DataFrame:
    """Lines received after a higher version of their slice began arriving."""
    starts = credit_rows.groupBy("annee", "exercice", "version").agg(
        F.min("received_at").alias("start"))
    higher = Window.partitionBy("annee", "exercice").orderBy(F.desc("version")).rowsBetween(
        Window.unboundedPreceding, -1)
    thresholds = starts.select(
        "annee", "exercice", "version",
        F.min("start").over(higher).alias("threshold"),
    ).filter(F.col("threshold").isNotNull())
    lines = credit_rows.select("source_file", "row_no", "annee", "exercice",
                               "version", "received_at")
    late = (lines.join(thresholds, ["annee", "exercice", "version"])
            .filter(F.col("received_at") > F.col("threshold")))
    delay = F.floor((F.unix_micros("received_at") - F.unix_micros("threshold")) / 1_000_000)
    return late.dropDuplicates(["source_file", "row_no"]).select(
        "source_file", "row_no", "annee", "exercice", "version", "received_at",
        delay.cast("long").alias("delay_seconds"))


def prefer_text_deliveries(credit_rows: DataFrame) -> DataFrame:
    """Mark which files to load when a delivery exists as text and as workbook."""
    files = credit_rows.select("source_file", "annee", "exercice", "version").distinct()
    lower = F.lower("source_file")
    files = files.withColumn("is_csv", lower.endswith(".csv")).withColumn(
        "is_xls", lower.endswith(".xls"))
    has_csv = files.groupBy("annee", "exercice", "version").agg(
        F.max("is_csv").alias("slice_has_csv"))
    return files.join(has_csv, ["annee", "exercice", "version"]).select(
        "source_file", "annee", "exercice", "version",
        (F.col("is_csv") | (F.col("is_xls") & ~F.col("slice_has_csv"))).alias("chosen"))


# Reference SQL (DuckDB dialect) over the raw table credit_rows, used to test
# the load rules with a second engine.  CTE bodies compose into queries.

def _credit_lines_ctes() -> str:
    from fiscalspark.functions.cleaning import (
        sql_clean, sql_decimal, sql_integer, sql_is_nan, sql_spaced_integer, sql_truncated_int,
    )
    cells = CONVERTED_CELLS
    text = ",\n    ".join(f"{c} AS r_{c}, {sql_clean(c)} AS t_{c}" for c in cells)

    def by_layout(labelled: str, coded: str, other: str) -> str:
        return (f"CASE WHEN layout = 'labelled' THEN {labelled} "
                f"WHEN layout = 'coded' THEN {coded} ELSE {other} END")

    prog = by_layout(sql_truncated_int("t_programme"), sql_integer("t_programme"),
                     sql_integer("t_programme"))
    cat = by_layout(sql_truncated_int("t_categorie"), sql_integer("t_categorie"),
                    sql_integer("t_categorie"))
    values = {
        "programme_code": prog, "categorie_code": cat, "titre_code": sql_integer("t_titre"),
        "ministere_code": sql_truncated_int("t_ministere"),
        "ae": by_layout(sql_decimal("t_ae"), sql_spaced_integer("t_ae"), sql_decimal("t_ae")),
        "cp": by_layout(sql_decimal("t_cp"), sql_spaced_integer("t_cp"), sql_decimal("t_cp")),
        "ae_fdc_adp": sql_decimal("t_ae_fdc_adp"), "cp_fdc_adp": sql_decimal("t_cp_fdc_adp"),
        "annee_cell_value": f"CASE WHEN layout = 'workbook' THEN {sql_integer('t_annee_cell')} END",
    }
    source = {"programme_code": "programme", "categorie_code": "categorie", "titre_code": "titre",
              "ministere_code": "ministere", "ae": "ae", "cp": "cp", "ae_fdc_adp": "ae_fdc_adp",
              "cp_fdc_adp": "cp_fdc_adp", "annee_cell_value": "annee_cell"}
    nan_ok = {"ae", "cp", "ae_fdc_adp", "cp_fdc_adp", "ministere_code"}
    labelled_nan = {"programme_code", "categorie_code"}

    def bad(target: str) -> str:
        t = f"t_{source[target]}"
        exempt = f"{sql_is_nan(t)}" if target in nan_ok else "false"
        if target in labelled_nan:
            exempt = f"(layout = 'labelled' AND {sql_is_nan(t)})"
        if target in ("ae", "cp"):
            exempt = f"(layout <> 'coded' AND {sql_is_nan(t)})"
        if target == "annee_cell_value":
            return f"(layout = 'workbook' AND {t} IS NOT NULL AND {target} IS NULL)"
        return f"({t} IS NOT NULL AND {target} IS NULL AND NOT {exempt})"

    value_sql = ",\n    ".join(f"{v} AS {k}" for k, v in values.items())
    bad_sql = ",\n    ".join(f"{bad(k)} AS bad_{k}" for k in values)
    labels = ",\n    ".join(f"{sql_clean(c)} AS {c}" for c in LABEL_COLUMNS)
    return f"""
credit_text AS (
  SELECT source_file, row_no, received_at, version, layout,
    annee AS file_annee, exercice AS file_exercice,
    {sql_clean('type_budget')} AS type_budget, type_budget AS type_budget_raw,
    {sql_clean('loi_cell')} AS loi_cell_value, {sql_clean('mission_code')} AS mission_code,
    {sql_clean('action')} AS action_code, {sql_clean('sous_action')} AS sous_action_code,
    {sql_clean('ministere_nom')} AS ministere_nom,
    {labels},
    {text}
  FROM credit_rows),
credit_values AS (
  SELECT *, {value_sql}
  FROM credit_text),
credit_flags AS (
  SELECT *, {bad_sql}
  FROM credit_values),
credit_lines AS (
  SELECT *,
    CASE WHEN layout = 'workbook' AND annee_cell_value IS NOT NULL THEN annee_cell_value
         ELSE file_annee END AS annee,
    CASE WHEN layout = 'workbook' AND loi_cell_value IS NOT NULL THEN loi_cell_value
         ELSE file_exercice END AS exercice,
    (type_budget IS NULL AND coalesce(programme_code = 0, true)) AS blank
  FROM credit_flags),
credit_checked AS (
  SELECT *,
    (NOT blank AND type_budget IS NOT NULL
     AND type_budget NOT IN ({", ".join(repr(t) for t in ALLOWED_BUDGET_TYPES)})) AS domain_bad,
    ({" OR ".join(f"bad_{k}" for k in values)}) AS bad_any
  FROM credit_lines),
credit_files AS (
  SELECT source_file, bool_or(bad_any OR domain_bad) AS failed
  FROM credit_checked GROUP BY source_file),
credit_current AS (
  SELECT annee, exercice, max(version) AS version
  FROM credit_checked JOIN credit_files USING (source_file)
  WHERE NOT failed AND NOT blank GROUP BY annee, exercice),
credit_kept AS (
  SELECT DISTINCT {", ".join(FACT_COLUMNS + LABEL_COLUMNS)}
  FROM credit_checked JOIN credit_files USING (source_file)
  JOIN credit_current USING (annee, exercice, version)
  WHERE NOT failed AND NOT blank),
credit_facts AS (
  SELECT DISTINCT {", ".join(FACT_COLUMNS)} FROM credit_kept)"""


CREDIT_CTES = _credit_lines_ctes()

# Typed budget facts kept by the load rules.
CREDIT_LOAD_SQL = f"WITH {CREDIT_CTES}\nSELECT * FROM credit_facts"


def _findings_union() -> str:
    parts = []
    for target, src in (("programme_code", "programme"), ("categorie_code", "categorie"),
                        ("titre_code", "titre"), ("ministere_code", "ministere"), ("ae", "ae"),
                        ("cp", "cp"), ("ae_fdc_adp", "ae_fdc_adp"), ("cp_fdc_adp", "cp_fdc_adp"),
                        ("annee_cell_value", "annee_cell")):
        parts.append(f"SELECT source_file, row_no, '{src}' AS \"column\", r_{src} AS value, "
                     f"'conversion' AS reason FROM credit_checked WHERE bad_{target}")
    parts.append("SELECT source_file, row_no, 'type_budget', type_budget_raw, 'domain' "
                 "FROM credit_checked WHERE domain_bad")
    return "\nUNION ALL\n".join(parts)


# Every unconvertible cell and out-of-domain budget type.
CREDIT_LOAD_FINDINGS_SQL = f"WITH {CREDIT_CTES}\nSELECT DISTINCT * FROM (\n{_findings_union()})"


def _most_frequent_sql(name: str, value: str) -> str:
    """Per workbook file, its most frequent non-NULL value of ``value``, ties to the smaller."""
    return f"""
audit_{name} AS (
  SELECT source_file, v AS cell_{name} FROM (
    SELECT source_file, v, row_number() OVER (
      PARTITION BY source_file ORDER BY count(*) DESC, v) AS rn
    FROM (SELECT source_file, {value} AS v FROM credit_text WHERE layout = 'workbook')
    WHERE v IS NOT NULL GROUP BY source_file, v)
  WHERE rn = 1)"""


def _audit_sql() -> str:
    from fiscalspark.functions.cleaning import sql_integer
    return f"""WITH {CREDIT_CTES},
audit_findings AS (
  SELECT source_file, count(*) AS findings
  FROM (SELECT DISTINCT * FROM ({_findings_union()})) GROUP BY source_file),
audit_kept AS (
  SELECT source_file, count(DISTINCT row_no) AS kept_rows
  FROM credit_checked WHERE NOT blank GROUP BY source_file),
audit_current AS (SELECT DISTINCT source_file FROM credit_facts),
{_most_frequent_sql("annee", sql_integer("t_annee_cell"))},
{_most_frequent_sql("loi", "loi_cell_value")},
audit_files AS (
  SELECT source_file, min(version) AS version, min(annee) AS col_annee,
    min(exercice) AS col_exercice, min(received_at) AS first_received,
    max(received_at) AS last_received
  FROM credit_rows GROUP BY source_file)
SELECT f.source_file, CAST(coalesce(y.cell_annee, f.col_annee) AS INTEGER) AS annee,
  coalesce(s.cell_loi, f.col_exercice) AS exercice, CAST(f.version AS INTEGER) AS version,
  CASE WHEN v.failed THEN 'rejected' ELSE 'accepted' END AS status,
  CASE WHEN v.failed THEN 0 ELSE coalesce(k.kept_rows, 0) END AS rows_loaded,
  coalesce(a.findings, 0) AS findings,
  c.source_file IS NOT NULL AS current,
  f.first_received, f.last_received
FROM audit_files f
JOIN credit_files v USING (source_file)
LEFT JOIN audit_annee y USING (source_file)
LEFT JOIN audit_loi s USING (source_file)
LEFT JOIN audit_findings a USING (source_file)
LEFT JOIN audit_kept k USING (source_file)
LEFT JOIN audit_current c USING (source_file)"""


# One audit row per delivered file.
LOAD_AUDIT_SQL = _audit_sql()

# Per year and stage of the delivered range: files, versions, current version, status.
DELIVERY_MANIFEST_SQL = f"""WITH {CREDIT_CTES},
manifest_grid AS (
  SELECT annee, unnest([{", ".join(repr(x) for x in STAGES)}]) AS exercice
  FROM (SELECT unnest(range(min(annee), max(annee) + 1)) AS annee FROM credit_rows)),
manifest_delivered AS (
  SELECT annee, exercice, count(DISTINCT source_file) AS files,
    list_sort(list(DISTINCT version)) AS versions, max(version) AS top_version
  FROM credit_rows GROUP BY annee, exercice),
manifest_accepted AS (
  SELECT r.annee, r.exercice, bool_or(NOT f.failed) AS any_accepted
  FROM (SELECT DISTINCT annee, exercice, source_file FROM credit_rows) r
  JOIN credit_files f USING (source_file) GROUP BY r.annee, r.exercice)
SELECT CAST(g.annee AS INTEGER) AS annee, g.exercice, coalesce(d.files, 0) AS files,
  coalesce(d.versions, []) AS versions, CAST(c.version AS INTEGER) AS current_version,
  CASE WHEN d.files IS NULL THEN 'missing'
       WHEN NOT coalesce(a.any_accepted, false) THEN 'rejected'
       WHEN c.version = d.top_version THEN 'ok' ELSE 'stale' END AS status
FROM manifest_grid g
LEFT JOIN manifest_delivered d USING (annee, exercice)
LEFT JOIN credit_current c USING (annee, exercice)
LEFT JOIN manifest_accepted a USING (annee, exercice)"""

# Lines received after a higher version of their slice began arriving.
LATE_LINES_SQL = """
WITH starts AS (
  SELECT annee, exercice, version, min(received_at) AS start
  FROM credit_rows GROUP BY ALL),
thresholds AS (
  SELECT a.annee, a.exercice, a.version, min(b.start) AS threshold
  FROM starts a JOIN starts b ON a.annee = b.annee AND a.exercice = b.exercice
   AND b.version > a.version
  GROUP BY ALL)
SELECT DISTINCT c.source_file, c.row_no, c.annee, c.exercice, c.version, c.received_at,
  CAST(floor((epoch_us(c.received_at) - epoch_us(t.threshold)) / 1000000) AS BIGINT) AS delay_seconds
FROM credit_rows c JOIN thresholds t USING (annee, exercice, version)
WHERE c.received_at > t.threshold"""

# Files to load when a delivery exists both as text and as workbook.
PREFER_TEXT_DELIVERIES_SQL = """
WITH files AS (
  SELECT DISTINCT source_file, annee, exercice, version,
    lower(source_file) LIKE '%.csv' AS is_csv, lower(source_file) LIKE '%.xls' AS is_xls
  FROM credit_rows),
slices AS (SELECT annee, exercice, version, bool_or(is_csv) AS has_csv FROM files GROUP BY ALL)
SELECT source_file, annee, exercice, version, (is_csv OR (is_xls AND NOT has_csv)) AS chosen
FROM files JOIN slices USING (annee, exercice, version)"""
