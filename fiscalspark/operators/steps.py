"""The stage-to-stage graph: bill, enacted law and outturn, year after year.

A step is a loaded (annee, exercice) that carries commitments.  Steps form a
tiny ordered table; totals per step are aggregated from the facts once and
linked to the next step by an equi-join through that table.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fiscalspark.functions.rounding import percent_of

TOTAL_TYPE = "decimal(38,2)"

# Order of stages within a year: bill, enacted law, outturn; others sit with LFI.
STAGE_RANK = {"PLF": 0, "LFI": 1, "PLR": 2}
OTHER_STAGE_RANK = 1
# Display name of a stage where it differs from its code.
STAGE_DISPLAY = {"PLR": "PLRG"}


def _rank(c: Column) -> Column:
    r = F.lit(OTHER_STAGE_RANK)
    for stage, rank in STAGE_RANK.items():
        r = F.when(c == stage, F.lit(rank)).otherwise(r)
    return r


def _display(c: Column) -> Column:
    shown = c
    for stage, text in STAGE_DISPLAY.items():
        shown = F.when(c == stage, F.lit(text)).otherwise(shown)
    return shown


def step_sequence(facts: DataFrame) -> DataFrame:
    steps = facts.filter(F.col("ae").isNotNull()).select("annee", "exercice").distinct()
    w = Window.orderBy("annee", _rank(F.col("exercice")), "exercice")
    return steps.select(
        "annee", "exercice",
        F.row_number().over(w).cast("int").alias("ordinal"),
        F.concat(_display(F.col("exercice")), F.lit(" "), F.col("annee").cast("string")).alias("label"),
        F.lead("annee").over(w).alias("next_annee"),
        F.lead("exercice").over(w).alias("next_exercice"))


def step_mission_totals(facts: DataFrame) -> DataFrame:
    f = facts.filter(F.col("ae").isNotNull() & F.col("mission_code").isNotNull()
                     & (F.col("mission_code") != ""))
    return f.groupBy("annee", "exercice", "mission_code").agg(
        F.sum("ae").cast(TOTAL_TYPE).alias("ae"), F.sum("cp").cast(TOTAL_TYPE).alias("cp"),
        F.count_distinct("programme_code").alias("nb_pgm"))


def step_programme_totals(facts: DataFrame) -> DataFrame:
    f = facts.filter(F.col("ae").isNotNull() & F.col("programme_code").isNotNull()
                     & (F.col("programme_code") != 0))
    return f.groupBy("annee", "exercice", "programme_code").agg(
        F.sum("ae").cast(TOTAL_TYPE).alias("ae"), F.sum("cp").cast(TOTAL_TYPE).alias("cp"),
        F.min("mission_code").alias("mission_code"))


def mission_labels(mission_totals: DataFrame, missions: DataFrame, steps: DataFrame) -> DataFrame:
    """One label per mission code: the earliest non-empty one among step years."""
    codes = (mission_totals.select(F.col("mission_code").alias("code"))
             .unionByName(missions.select("code")).distinct())
    step_years = steps.select("annee").distinct()
    named = (missions.join(step_years, "annee", "left_semi")
             .filter(F.col("libelle").isNotNull() & (F.trim("libelle") != ""))
             .groupBy("code").agg(F.min_by("libelle", "annee").alias("label")))
    return codes.join(named, "code", "left").select(
        "code", F.coalesce("label", F.lit("")).alias("label"))


def graph_nodes(level: str, mission_totals: DataFrame, programme_totals: DataFrame,
                steps: DataFrame, labels: DataFrame, mission: str | None = None) -> DataFrame:
    s = steps.select("annee", "exercice", "ordinal", F.col("label").alias("step_label"))
    if level == "mission":
        rows = mission_totals
        if mission is not None:
            rows = rows.filter(F.col("mission_code") == mission)
        rows = rows.select("annee", "exercice", F.col("mission_code").alias("code"), "ae")
        rows = rows.join(labels.withColumnRenamed("label", "m_label"), "code", "left")
        label = F.when(F.coalesce("m_label", F.lit("")) != "", F.col("m_label")).otherwise(F.col("code"))
    elif level == "programme":
        rows = programme_totals
        if mission is not None:
            rows = rows.filter(F.col("mission_code") == mission)
        rows = rows.select("annee", "exercice", F.col("programme_code").cast("string").alias("code"), "ae")
        label = F.col("code")
    else:
        raise ValueError(f"unknown level {level!r}")
    return rows.join(s, ["annee", "exercice"]).select(
        F.concat("step_label", F.lit("::"), "code").alias("id"), "annee", "exercice", "ordinal",
        "code", "ae", label.alias("label"))


def variance(nodes: DataFrame, steps: DataFrame) -> DataFrame:
    """Links between adjacent steps for codes present at both."""
    nxt = steps.select("annee", "exercice", "next_annee", "next_exercice")
    a = nodes.join(nxt, ["annee", "exercice"]).select(
        F.col("id").alias("source"), "code", F.col("ae").alias("a1"),
        F.col("annee").alias("y1"), F.col("exercice").alias("e1"),
        F.col("next_annee").alias("y2"), F.col("next_exercice").alias("e2"))
    b = nodes.select(F.col("id").alias("target"), "code", F.col("ae").alias("a2"),
                     F.col("annee").alias("y2"), F.col("exercice").alias("e2"))
    j = a.join(b, ["y2", "e2", "code"])
    ae1 = F.coalesce("a1", F.lit(Decimal(0))).cast(TOTAL_TYPE)
    ae2 = F.coalesce("a2", F.lit(Decimal(0))).cast(TOTAL_TYPE)
    j = j.select("source", "target", "code", ae1.alias("ae1"), ae2.alias("ae2"), "y1", "e1", "y2", "e2")
    delta = (F.col("ae2") - F.col("ae1")).cast(TOTAL_TYPE)
    pct = percent_of(delta, F.col("ae1"))
    value = F.greatest(F.lit(1.0), F.least("ae1", "ae2").cast("double") / 1e6)
    transition = (((F.col("y1") == F.col("y2")) & (F.col("e1") == "PLF")
                   & F.col("e2").isin("LFI", "PLR")) | (F.col("e1") == "PLR"))
    return j.select("source", "target", "code", "ae1", "ae2", value.alias("value"),
                    delta.alias("delta"), pct.alias("pct"), transition.alias("transition"))


def step_totals(nodes: DataFrame, steps: DataFrame) -> DataFrame:
    t = nodes.groupBy("annee", "exercice").agg(
        F.sum(F.coalesce("ae", F.lit(Decimal(0)))).cast(TOTAL_TYPE).alias("total_ae"))
    return t.join(steps.select("annee", "exercice", "label"), ["annee", "exercice"]).select(
        "annee", "exercice", "label", "total_ae")


def step_flow_export(steps: DataFrame, mission_totals: DataFrame, programme_totals: DataFrame,
                     labels: DataFrame) -> DataFrame:
    """One record per step: mission and programme totals, with mission labels."""
    m = mission_totals.groupBy("annee", "exercice").agg(F.array_sort(F.collect_list(
        F.struct("mission_code", "ae", "cp", "nb_pgm"))).alias("missions"))
    p = programme_totals.groupBy("annee", "exercice").agg(F.array_sort(F.collect_list(
        F.struct("programme_code", "ae", "cp", "mission_code"))).alias("programmes"))
    named = (mission_totals.select("annee", "exercice", F.col("mission_code").alias("code"))
             .join(labels, "code", "left")
             .groupBy("annee", "exercice")
             .agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("code", "label"))))
                  .alias("mission_labels")))
    return (steps.join(m, ["annee", "exercice"], "left").join(p, ["annee", "exercice"], "left")
            .join(named, ["annee", "exercice"], "left"))


# Reference SQL (DuckDB dialect) over the raw tables.
def _step_ctes() -> str:
    from fiscalspark.operators.credits import CREDIT_CTES
    rank = " ".join(f"WHEN '{k}' THEN {v}" for k, v in STAGE_RANK.items())
    return CREDIT_CTES + f""",
step_sequence AS (
  SELECT annee, exercice,
    CAST(row_number() OVER w AS INTEGER) AS ordinal,
    (CASE exercice WHEN 'PLR' THEN 'PLRG' ELSE exercice END) || ' ' || CAST(annee AS VARCHAR) AS label,
    lead(annee) OVER w AS next_annee, lead(exercice) OVER w AS next_exercice
  FROM (SELECT DISTINCT annee, exercice FROM credit_facts WHERE ae IS NOT NULL)
  WINDOW w AS (ORDER BY annee, CASE exercice {rank} ELSE {OTHER_STAGE_RANK} END, exercice)),
step_mission_totals AS (
  SELECT annee, exercice, mission_code, CAST(sum(ae) AS DECIMAL(38,2)) AS ae,
    CAST(sum(cp) AS DECIMAL(38,2)) AS cp, count(DISTINCT programme_code) AS nb_pgm
  FROM credit_facts WHERE ae IS NOT NULL AND mission_code IS NOT NULL AND mission_code <> ''
  GROUP BY ALL),
step_programme_totals AS (
  SELECT annee, exercice, programme_code, CAST(sum(ae) AS DECIMAL(38,2)) AS ae,
    CAST(sum(cp) AS DECIMAL(38,2)) AS cp, min(mission_code) AS mission_code
  FROM credit_facts WHERE ae IS NOT NULL AND programme_code IS NOT NULL AND programme_code <> 0
  GROUP BY ALL)"""


STEP_CTES = _step_ctes()

STEP_SEQUENCE_SQL = f"WITH {STEP_CTES}\nSELECT * FROM step_sequence"
STEP_MISSION_TOTALS_SQL = f"WITH {STEP_CTES}\nSELECT * FROM step_mission_totals"
STEP_PROGRAMME_TOTALS_SQL = f"WITH {STEP_CTES}\nSELECT * FROM step_programme_totals"


def _label_ctes() -> str:
    from fiscalspark.operators.nomenclature import NOMENCLATURE_CTES
    return STEP_CTES + ", " + NOMENCLATURE_CTES + """,
label_codes AS (
  SELECT mission_code AS code FROM step_mission_totals
  UNION SELECT code FROM nomenclature_missions),
label_named AS (
  SELECT code, arg_min(libelle, annee) AS label FROM nomenclature_missions
  WHERE annee IN (SELECT annee FROM step_sequence)
    AND libelle IS NOT NULL AND trim(libelle) <> ''
  GROUP BY code),
mission_labels AS (
  SELECT c.code, coalesce(n.label, '') AS label
  FROM label_codes c LEFT JOIN label_named n ON n.code = c.code),
step_mission_nodes AS (
  SELECT s.label || '::' || t.mission_code AS id, t.annee, t.exercice, s.ordinal,
    t.mission_code AS code, t.ae,
    CASE WHEN coalesce(l.label, '') <> '' THEN l.label ELSE t.mission_code END AS label
  FROM step_mission_totals t JOIN step_sequence s USING (annee, exercice)
  LEFT JOIN mission_labels l ON l.code = t.mission_code)"""


LABEL_CTES = _label_ctes()

# One display label per mission code, and the mission-level nodes and step totals.
MISSION_LABELS_SQL = f"WITH {LABEL_CTES}\nSELECT * FROM mission_labels"
STEP_GRAPH_NODES_SQL = f"WITH {LABEL_CTES}\nSELECT * FROM step_mission_nodes"
STEP_TOTALS_SQL = f"""WITH {LABEL_CTES}
SELECT s.annee, s.exercice, s.label, CAST(sum(coalesce(n.ae, 0)) AS DECIMAL(38,2)) AS total_ae
FROM step_mission_nodes n JOIN step_sequence s USING (annee, exercice)
GROUP BY s.annee, s.exercice, s.label"""
