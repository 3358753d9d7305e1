"""Spending roll-ups over the budget facts.

Each roll-up aggregates the facts first and joins labels afterwards: label
tables are unique per (annee, code), so joining after the aggregate gives the
same answer while the join sees one row per group instead of one per line.
Partial aggregation runs map-side, so a hot key (one programme holds a large
share of lines) is collapsed before the shuffle.  Sums stay exact decimals.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fiscalspark.functions.rounding import percent_of
from fiscalspark.operators import credits

TOTAL_TYPE = "decimal(38,2)"

SUMMED_KEYS = ("annee", "exercice", "type_budget", "mission_code", "programme_code")

# Digit-group separator of French amounts: the narrow no-break space.
NARROW_NBSP = "\u202f"


def _sum(c: str) -> Column:
    return F.sum(c).cast(TOTAL_TYPE)


def summed_groups(lines: DataFrame) -> DataFrame:
    """As :func:`summed_facts`, straight from the typed credit lines: each line is typed once and summed within its file."""
    groups = credits.current_groups(credits.file_totals(lines, *SUMMED_KEYS[2:]))
    return groups.groupBy(*SUMMED_KEYS, "has_ae").agg(_sum("ae").alias("ae"), _sum("cp").alias("cp"), F.sum("lines").alias("lines")).drop("has_ae")


def summed_facts(facts: DataFrame) -> DataFrame:
    """Facts summed by year, stage, budget type, mission and programme, with the number of ``lines``.

    Lines with and without a commitment are summed apart, so a filter on ``ae``
    has the same effect as on single lines.  The result grows with the number
    of programmes only; every roll-up that asks for no finer detail reads it.
    """
    keys = list(SUMMED_KEYS)
    return facts.groupBy(*keys, F.col("ae").isNotNull().alias("has_ae")).agg(
        _sum("ae").alias("ae"), _sum("cp").alias("cp"), F.count(F.lit(1)).alias("lines")).drop("has_ae")


def budget_by_mission(facts: DataFrame, missions: DataFrame, exercice: str | None = None) -> DataFrame:
    if exercice is not None:
        facts = facts.filter(F.col("exercice") == exercice)
    agg = facts.groupBy("annee", "mission_code").agg(
        _sum("ae").alias("total_ae"), _sum("cp").alias("total_cp"),
        F.count_distinct("programme_code").alias("nb_programmes"))
    labels = missions.select("annee", F.col("code").alias("mission_code"),
                             F.col("libelle").alias("mission_libelle"), "type_budget")
    return agg.join(labels, ["annee", "mission_code"], "left").select(
        "annee", "mission_code", "mission_libelle", "type_budget", "total_ae", "total_cp",
        "nb_programmes")


def budget_by_programme(facts: DataFrame, programmes: DataFrame,
                        mission_code: str | None = None) -> DataFrame:
    if mission_code is not None:
        facts = facts.filter(F.col("mission_code") == mission_code)
    agg = facts.groupBy("annee", "programme_code").agg(
        F.min("mission_code").alias("mission_code"),
        _sum("ae").alias("total_ae"), _sum("cp").alias("total_cp"))
    labels = programmes.select("annee", F.col("code").alias("programme_code"),
                               F.col("libelle").alias("programme_libelle"), "ministere_code")
    return agg.join(labels, ["annee", "programme_code"], "left").select(
        "annee", "programme_code", "programme_libelle", "mission_code", "ministere_code",
        "total_ae", "total_cp")


def budget_by_titre(facts: DataFrame, budget_codes: DataFrame) -> DataFrame:
    agg = facts.groupBy("annee", "titre_code").agg(
        _sum("ae").alias("total_ae"), _sum("cp").alias("total_cp"))
    titres = budget_codes.filter(F.col("kind") == "titre").select(
        F.col("code").alias("titre_text"), F.col("libelle").alias("titre_libelle"))
    joined = agg.join(titres, agg["titre_code"].cast("string") == titres["titre_text"], "left")
    return joined.select("annee", "titre_code", "titre_libelle", "total_ae", "total_cp")


def budget_by_ministere(facts: DataFrame) -> DataFrame:
    return (facts.filter(F.col("ministere_nom").isNotNull())
            .groupBy("annee", "ministere_nom").agg(
                F.count_distinct("programme_code").alias("nb_programmes"),
                F.count_distinct("mission_code").alias("nb_missions"),
                _sum("ae").alias("total_ae"), _sum("cp").alias("total_cp")))


def budget_hierarchy(facts: DataFrame, missions: DataFrame, programmes: DataFrame) -> DataFrame:
    agg = facts.groupBy("annee", "ministere_nom", "mission_code", "programme_code").agg(
        _sum("ae").alias("total_ae"), _sum("cp").alias("total_cp"))
    m = missions.select("annee", F.col("code").alias("mission_code"),
                        F.col("libelle").alias("mission_libelle"), "type_budget")
    p = programmes.select("annee", F.col("code").alias("programme_code"),
                          F.col("libelle").alias("programme_libelle"))
    return (agg.join(m, ["annee", "mission_code"], "left")
            .join(p, ["annee", "programme_code"], "left")
            .select("annee", "ministere_nom", "mission_code", "mission_libelle", "type_budget",
                    "programme_code", "programme_libelle", "total_ae", "total_cp"))


def year_stats(facts: DataFrame, missions: DataFrame, programmes: DataFrame,
               actions: DataFrame, register_df: DataFrame, years: DataFrame) -> DataFrame:
    """Headline figures for the given years (a one-column ``annee`` frame); ``facts`` are summed ones."""
    zero = F.lit(0).cast("long")
    none = F.lit(None).cast(TOTAL_TYPE)

    def counted(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("annee").agg(F.count(F.lit(1)).alias(name))

    parts = [
        counted(missions, "missions"),
        counted(programmes, "programmes"),
        counted(actions.filter(F.col("level") == "ACT"), "actions"),
        counted(actions.filter(F.col("level") == "SSA"), "sous_actions"),
        facts.groupBy("annee").agg(F.sum("lines").alias("lignes_budget"),
                                   _sum("ae").alias("total_ae"), _sum("cp").alias("total_cp")),
        counted(register_df, "documents"),
    ]
    out = years.select(F.col("annee").cast("int").alias("annee")).distinct()
    for p in parts:
        out = out.join(p, "annee", "left")
    counts = ["missions", "programmes", "actions", "sous_actions", "lignes_budget", "documents"]
    return out.select(
        "annee", *[F.coalesce(c, zero).alias(c) for c in counts[:5]],
        F.coalesce("total_ae", none).alias("total_ae"), F.coalesce("total_cp", none).alias("total_cp"),
        F.coalesce("documents", zero).alias("documents"))


def global_stats(stats: DataFrame) -> DataFrame:
    """Corpus figures summed over the years whose stats are given."""
    return stats.agg(
        F.count(F.lit(1)).alias("years"),
        F.coalesce(F.sum("programmes"), F.lit(0)).cast("long").alias("programmes"),
        F.coalesce(F.sum("actions"), F.lit(0)).cast("long").alias("actions"),
        F.coalesce(F.sum("documents"), F.lit(0)).cast("long").alias("documents"),
        F.coalesce(F.sum("lignes_budget"), F.lit(0)).cast("long").alias("fact_rows"))


def mission_overview(missions: DataFrame, by_mission: DataFrame) -> DataFrame:
    t = by_mission.select("annee", F.col("mission_code").alias("code"), "total_cp", "nb_programmes")
    return missions.join(t, ["annee", "code"], "left").select(
        "annee", "code", "type_budget", "libelle", "libelle_abrege", "total_cp",
        F.coalesce("nb_programmes", F.lit(0).cast("long")).alias("nb_programmes"))


def _scaled(v: Column, divisor: int, digits: int) -> Column:
    """``v / divisor`` rounded half away from zero, as text with a decimal comma."""
    rounded = F.round(v, digits + 1 - len(str(divisor)))  # before dividing, which would round by itself
    q = (rounded / F.lit(Decimal(divisor))).cast(f"decimal(38,{digits})")
    return F.translate(q.cast("string"), ".", ",")


def french_amount(v: Column) -> Column:
    """Report text for an amount: ``Md€`` from a billion, ``M€`` from a million,
    else grouped euros with a narrow no-break space and a decimal comma."""
    a = F.abs(v)
    text = F.abs(v).cast("decimal(38,3)").cast("string")
    int_part = F.split(text, r"\.").getItem(0)
    frac = F.regexp_replace(F.split(text, r"\.").getItem(1), "0+$", "")
    grouped = F.regexp_replace(int_part, r"(\d)(?=(\d{3})+$)", "$1" + NARROW_NBSP)
    sign = F.when(v < 0, F.lit("-")).otherwise(F.lit(""))
    euros = F.concat(sign, grouped, F.when(frac != "", F.concat(F.lit(","), frac)).otherwise(F.lit("")),
                     F.lit(" €"))
    return (F.when(v.isNull(), F.lit(""))
            .when(a >= F.lit(Decimal(1_000_000_000)), F.concat(_scaled(v, 1_000_000_000, 1), F.lit(" Md€")))
            .when(a >= F.lit(Decimal(1_000_000)), F.concat(_scaled(v, 1_000_000, 0), F.lit(" M€")))
            .otherwise(euros))


def billions(v: Column) -> Column:
    return F.when(v.isNull(), F.lit("")).otherwise(
        F.concat(_scaled(v, 1_000_000_000, 2), F.lit(" Md€")))


def format_amount_columns(by_mission: DataFrame) -> DataFrame:
    return by_mission.select(
        "annee", "mission_code",
        french_amount(F.col("total_ae")).alias("ae_text"),
        french_amount(F.col("total_cp")).alias("cp_text"),
        billions(F.col("total_ae")).alias("ae_md"))


def yearly_ae(facts: DataFrame) -> DataFrame:
    """AE per year and mission and per year and programme, from one scan."""
    keyed = facts.filter(F.col("ae").isNotNull()).select(
        "annee", "ae",
        F.explode(F.array(
            F.struct(F.lit("mission").alias("level"), F.col("mission_code").alias("code")),
            F.struct(F.lit("programme").alias("level"),
                     F.col("programme_code").cast("string").alias("code")),
        )).alias("k"))
    keyed = keyed.filter(F.col("k.code").isNotNull() & (F.col("k.code") != ""))
    return keyed.groupBy(F.col("k.level").alias("level"), "annee",
                         F.col("k.code").alias("code")).agg(_sum("ae").alias("ae"))


def action_categorie_rollup(facts: DataFrame) -> DataFrame:
    """Totals for every prefix of mission > programme > action > categorie."""
    levels = ["mission_code", "programme_code", "action_code", "categorie_code"]
    sets = [["annee", "exercice", *levels[:i]] for i in range(len(levels) + 1)]
    g = facts.groupingSets(sets, "annee", "exercice", *levels).agg(
        _sum("ae").alias("total_ae"), _sum("cp").alias("total_cp"),
        F.count(F.lit(1)).alias("lines"), F.grouping_id().alias("gid"))
    return g.select("annee", "exercice",
                    (F.lit(len(levels)) - F.bit_count("gid")).cast("int").alias("depth"),
                    *levels, "total_ae", "total_cp", "lines")


def year_on_year_gaps(facts: DataFrame) -> DataFrame:
    """Per stage and programme: AE by year against the previous loaded year."""
    per = (facts.filter(F.col("programme_code").isNotNull())
           .groupBy("exercice", "programme_code", "annee").agg(_sum("ae").alias("ae")))
    steps = facts.select("exercice", "annee").distinct()
    steps = steps.withColumn("prev_annee", F.lag("annee").over(
        Window.partitionBy("exercice").orderBy("annee")))
    prev = per.select("exercice", "programme_code", F.col("annee").alias("prev_annee"),
                      F.col("ae").alias("prev_ae"))
    out = (per.join(steps, ["exercice", "annee"], "left")
           .join(prev, ["exercice", "programme_code", "prev_annee"], "left"))
    delta = (F.col("ae") - F.col("prev_ae")).cast(TOTAL_TYPE)
    pct = percent_of(F.col("delta"), F.col("prev_ae"))
    running = F.sum(F.coalesce("ae", F.lit(0))).over(
        Window.partitionBy("exercice", "programme_code").orderBy("annee")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (out.withColumn("delta", delta)
            .select("exercice", "programme_code", "annee", "ae", "prev_annee", "prev_ae", "delta",
                    pct.alias("pct"), running.cast(TOTAL_TYPE).alias("running_ae")))


def approx_programme_counts(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    return facts.groupBy("annee", "exercice").agg(
        F.approx_count_distinct("programme_code", rsd).alias("programmes"),
        F.approx_count_distinct("mission_code", rsd).alias("missions"),
        F.count(F.lit(1)).alias("lines"))


def approx_amount_quantiles(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    q = F.percentile_approx("ae", [0.25, 0.5, 0.75, 0.99], accuracy)
    g = facts.filter(F.col("ae").isNotNull()).groupBy("annee", "exercice", "type_budget").agg(
        q.alias("q"), F.count(F.lit(1)).alias("lines"))
    return g.select("annee", "exercice", "type_budget",
                    *[F.col("q")[i].cast("decimal(20,2)").alias(n)
                      for i, n in enumerate(["q25", "q50", "q75", "q99"])], "lines")


# Reference SQL (DuckDB dialect) over the raw tables.
def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


def _bases():
    from fiscalspark.operators.credits import CREDIT_CTES
    from fiscalspark.operators.nomenclature import NOMENCLATURE_CTES
    return CREDIT_CTES, NOMENCLATURE_CTES


_CREDIT, _NOM = _bases()

BUDGET_BY_MISSION_SQL = _with(_CREDIT, _NOM) + """
SELECT f.annee, f.mission_code, m.libelle AS mission_libelle, m.type_budget,
  CAST(sum(ae) AS DECIMAL(38,2)) AS total_ae, CAST(sum(cp) AS DECIMAL(38,2)) AS total_cp,
  count(DISTINCT programme_code) AS nb_programmes
FROM credit_facts f LEFT JOIN nomenclature_missions m
  ON m.annee = f.annee AND m.code = f.mission_code
GROUP BY f.annee, f.mission_code, m.libelle, m.type_budget"""

BUDGET_BY_PROGRAMME_SQL = _with(_CREDIT, _NOM) + """
SELECT g.annee, g.programme_code, p.libelle AS programme_libelle, g.mission_code,
  p.ministere_code, g.total_ae, g.total_cp
FROM (SELECT annee, programme_code, min(mission_code) AS mission_code,
        CAST(sum(ae) AS DECIMAL(38,2)) AS total_ae, CAST(sum(cp) AS DECIMAL(38,2)) AS total_cp
      FROM credit_facts GROUP BY annee, programme_code) g
LEFT JOIN nomenclature_programmes p ON p.annee = g.annee AND p.code = g.programme_code"""

BUDGET_BY_TITRE_SQL = _with(_CREDIT) + """
SELECT g.annee, g.titre_code, b.libelle AS titre_libelle, g.total_ae, g.total_cp
FROM (SELECT annee, titre_code, CAST(sum(ae) AS DECIMAL(38,2)) AS total_ae,
        CAST(sum(cp) AS DECIMAL(38,2)) AS total_cp
      FROM credit_facts GROUP BY annee, titre_code) g
LEFT JOIN budget_codes b ON b.kind = 'titre' AND b.code = CAST(g.titre_code AS VARCHAR)"""

BUDGET_BY_MINISTERE_SQL = _with(_CREDIT) + """
SELECT annee, ministere_nom, count(DISTINCT programme_code) AS nb_programmes,
  count(DISTINCT mission_code) AS nb_missions,
  CAST(sum(ae) AS DECIMAL(38,2)) AS total_ae, CAST(sum(cp) AS DECIMAL(38,2)) AS total_cp
FROM credit_facts WHERE ministere_nom IS NOT NULL GROUP BY annee, ministere_nom"""

BUDGET_HIERARCHY_SQL = _with(_CREDIT, _NOM) + """
SELECT g.annee, g.ministere_nom, g.mission_code, m.libelle AS mission_libelle, m.type_budget,
  g.programme_code, p.libelle AS programme_libelle, g.total_ae, g.total_cp
FROM (SELECT annee, ministere_nom, mission_code, programme_code,
        CAST(sum(ae) AS DECIMAL(38,2)) AS total_ae, CAST(sum(cp) AS DECIMAL(38,2)) AS total_cp
      FROM credit_facts GROUP BY ALL) g
LEFT JOIN nomenclature_missions m ON m.annee = g.annee AND m.code = g.mission_code
LEFT JOIN nomenclature_programmes p ON p.annee = g.annee AND p.code = g.programme_code"""

YEARLY_AE_SQL = _with(_CREDIT) + """
SELECT 'mission' AS level, annee, mission_code AS code, CAST(sum(ae) AS DECIMAL(38,2)) AS ae
FROM credit_facts WHERE ae IS NOT NULL AND mission_code IS NOT NULL AND mission_code <> ''
GROUP BY ALL
UNION ALL
SELECT 'programme', annee, CAST(programme_code AS VARCHAR), CAST(sum(ae) AS DECIMAL(38,2))
FROM credit_facts WHERE ae IS NOT NULL AND programme_code IS NOT NULL GROUP BY ALL"""

ACTION_CATEGORIE_ROLLUP_SQL = _with(_CREDIT) + """
SELECT annee, exercice, CAST(4 - (grouping(mission_code) + grouping(programme_code)
    + grouping(action_code) + grouping(categorie_code)) AS INTEGER) AS depth,
  mission_code, programme_code, action_code, categorie_code,
  CAST(sum(ae) AS DECIMAL(38,2)) AS total_ae, CAST(sum(cp) AS DECIMAL(38,2)) AS total_cp,
  count(*) AS lines
FROM credit_facts
GROUP BY GROUPING SETS ((annee, exercice), (annee, exercice, mission_code),
  (annee, exercice, mission_code, programme_code),
  (annee, exercice, mission_code, programme_code, action_code),
  (annee, exercice, mission_code, programme_code, action_code, categorie_code))"""

YEAR_ON_YEAR_GAPS_SQL = _with(_CREDIT) + """
, per AS (SELECT exercice, programme_code, annee, CAST(sum(ae) AS DECIMAL(38,2)) AS ae
          FROM credit_facts WHERE programme_code IS NOT NULL GROUP BY ALL),
steps AS (SELECT exercice, annee, lag(annee) OVER (PARTITION BY exercice ORDER BY annee) AS prev_annee
          FROM (SELECT DISTINCT exercice, annee FROM credit_facts))
SELECT p.exercice, p.programme_code, p.annee, p.ae, s.prev_annee, q.ae AS prev_ae,
  CAST(p.ae - q.ae AS DECIMAL(38,2)) AS delta,
  CASE WHEN q.ae IS NOT NULL AND q.ae <> 0
       THEN CAST(round(CAST(p.ae - q.ae AS DECIMAL(38,2)) * 100 / q.ae, 1) AS DOUBLE) END AS pct,
  CAST(sum(coalesce(p.ae, 0)) OVER (PARTITION BY p.exercice, p.programme_code ORDER BY p.annee
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running_ae
FROM per p JOIN steps s USING (exercice, annee)
LEFT JOIN per q ON q.exercice = p.exercice AND q.programme_code = p.programme_code
  AND q.annee = s.prev_annee"""


def _register_ctes() -> str:
    from fiscalspark.operators.documents import REGISTER_CTES
    return REGISTER_CTES


_REG = _register_ctes()

# Every mission of the yearly table with its payment total and programme count.
MISSION_OVERVIEW_SQL = _with(_CREDIT, _NOM, """
overview_totals AS (
  SELECT annee, mission_code, CAST(sum(cp) AS DECIMAL(38,2)) AS total_cp,
    count(DISTINCT programme_code) AS nb_programmes
  FROM credit_facts GROUP BY annee, mission_code)""") + """
SELECT m.annee, m.code, m.type_budget, m.libelle, m.libelle_abrege, t.total_cp,
  coalesce(t.nb_programmes, 0) AS nb_programmes
FROM nomenclature_missions m
LEFT JOIN overview_totals t ON t.annee = m.annee AND t.mission_code = m.code"""

# Headline figures per year seen in facts, hierarchy files or documents.
_YEAR_FIGURES = """
SELECT y.annee,
  (SELECT count(*) FROM nomenclature_missions t WHERE t.annee = y.annee) AS missions,
  (SELECT count(*) FROM nomenclature_programmes t WHERE t.annee = y.annee) AS programmes,
  (SELECT count(*) FROM nomenclature_actions t WHERE t.annee = y.annee AND level = 'ACT') AS actions,
  (SELECT count(*) FROM nomenclature_actions t WHERE t.annee = y.annee AND level = 'SSA') AS sous_actions,
  (SELECT count(*) FROM credit_facts t WHERE t.annee = y.annee) AS lignes_budget,
  (SELECT CAST(sum(ae) AS DECIMAL(38,2)) FROM credit_facts t WHERE t.annee = y.annee) AS total_ae,
  (SELECT CAST(sum(cp) AS DECIMAL(38,2)) FROM credit_facts t WHERE t.annee = y.annee) AS total_cp,
  (SELECT count(*) FROM document_register t WHERE t.annee = y.annee) AS documents
FROM {years} y"""

YEAR_STATS_SQL = _with(_CREDIT, _NOM, _REG, """
stats_years AS (
  SELECT annee FROM credit_facts
  UNION SELECT CAST(annee AS INTEGER) FROM nomenclature_rows
  UNION SELECT annee FROM document_register)""") + _YEAR_FIGURES.format(years="stats_years")

# Corpus figures summed over the years that have a programme hierarchy.
GLOBAL_STATS_SQL = _with(_CREDIT, _NOM, _REG, """
hierarchy_years AS (SELECT DISTINCT annee FROM nomenclature_programmes)""") + f"""
SELECT count(*) AS years, sum(programmes) AS programmes, sum(actions) AS actions,
  sum(documents) AS documents, sum(lignes_budget) AS fact_rows
FROM ({_YEAR_FIGURES.format(years="hierarchy_years")})"""


def _facets_sql() -> str:
    dims = ("exercice", "type_document", "type_budget", "niveau")
    parts = []
    for chosen in (None, *dims):
        facet = "annee" if chosen is None else f"annee,{chosen}"
        cols = ", ".join(d if d == chosen else f"CAST(NULL AS VARCHAR) AS {d}" for d in dims)
        group = "annee" if chosen is None else f"annee, {chosen}"
        parts.append(f"SELECT '{facet}' AS facet, annee, {cols}, count(*) AS documents\n"
                     f"FROM document_register GROUP BY {group}")
    return _with(_REG) + "\nUNION ALL\n".join(parts)


# Document counts per facet combination of the register.
DOCUMENT_FACETS_SQL = _facets_sql()
