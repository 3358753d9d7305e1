"""The year-to-year hierarchy graph.

Nodes are missions, programmes or actions of a year; links join the same raw
code in two adjacent loaded years (not canonical ids, and a missing year is
bridged rather than skipped over by a per-code lag).  Every step is an
equi-join through the small table of year pairs, so no per-year loop runs on
the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def year_pairs(years: DataFrame) -> DataFrame:
    """Each loaded year with the next loaded year (tiny, so one window is fine)."""
    w = Window.orderBy("annee")
    return (years.select("annee").distinct()
            .select(F.col("annee").alias("from_year"), F.lead("annee").over(w).alias("to_year"))
            .filter(F.col("to_year").isNotNull()))


def mission_programme_counts(missions: DataFrame, programmes: DataFrame) -> DataFrame:
    counts = programmes.groupBy("annee", F.col("mission_code").alias("code")).agg(
        F.count_distinct("code").alias("nb_pgm"))
    return missions.join(counts, ["annee", "code"], "left").select(
        "annee", "code", "libelle", "type_budget",
        F.coalesce("nb_pgm", F.lit(0).cast("long")).alias("nb_pgm"))


def programme_action_counts(programmes: DataFrame, actions: DataFrame) -> DataFrame:
    counts = (actions.filter(F.col("level") == "ACT")
              .groupBy("annee", F.col("programme_code").alias("code"))
              .agg(F.count_distinct(F.col("code")).alias("nb_act")))
    return programmes.join(counts, ["annee", "code"], "left").select(
        "annee", "code", "libelle", "mission_code", "type_budget",
        F.coalesce("nb_act", F.lit(0).cast("long")).alias("nb_act"))


def actions_with_parents(actions: DataFrame, programmes: DataFrame) -> DataFrame:
    parents = programmes.select("annee", F.col("code").alias("programme_code"), "mission_code",
                                "type_budget")
    return (actions.filter(F.col("level") == "ACT")
            .join(parents, ["annee", "programme_code"], "inner")
            .select("annee", "programme_code", "code", "libelle", "mission_code", "type_budget"))


def _pair_join(pairs: DataFrame, left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    a = left.join(pairs, left["annee"] == pairs["from_year"]).drop("annee")
    return a.join(right.withColumnRenamed("annee", "to_year"), ["to_year", *keys])


def mission_flows(pairs: DataFrame, counts: DataFrame) -> DataFrame:
    left = counts.select("annee", "code")
    right = counts.select("annee", "code", F.col("nb_pgm").alias("value"))
    return _pair_join(pairs, left, right, ["code"]).select(
        "from_year", "to_year", "code", F.col("value").cast("long").alias("value"))


def programme_flows(pairs: DataFrame, counts: DataFrame) -> DataFrame:
    left = counts.select("annee", "code", F.col("mission_code").alias("from_parent"))
    right = counts.select("annee", "code", F.col("mission_code").alias("to_parent"), "nb_act")
    j = _pair_join(pairs, left, right, ["code"])
    return j.select("from_year", "to_year", "code", "from_parent", "to_parent",
                    (~F.col("from_parent").eqNullSafe(F.col("to_parent"))).alias("moved"),
                    F.greatest("nb_act", F.lit(1)).cast("long").alias("value"))


def action_flows(pairs: DataFrame, with_parents: DataFrame) -> DataFrame:
    left = with_parents.select("annee", "programme_code", "code")
    right = with_parents.select("annee", "programme_code", "code", F.col("mission_code").alias("parent"))
    j = _pair_join(pairs, left, right, ["programme_code", "code"])
    return j.select("from_year", "to_year", "programme_code", "code", "parent",
                    F.lit(1).cast("long").alias("value"))


def _node_id(annee: Column, code: Column) -> Column:
    return F.concat(annee.cast("string"), F.lit("::"), code)


def graph_nodes(level: str, mission_counts: DataFrame, programme_counts: DataFrame,
                with_parents: DataFrame, yearly: DataFrame, type_budget: str | None = None,
                mission: str | None = None, sizing: str = "count") -> DataFrame:
    """Graph nodes of one level, filtered and weighted."""
    if level == "mission":
        rows = mission_counts
        parent, count = "code", "nb_pgm"
        code = F.col("code")
    elif level == "programme":
        rows = programme_counts
        parent, count = "mission_code", "nb_act"
        code = F.col("code").cast("string")
    elif level == "action":
        rows = with_parents
        parent, count = "mission_code", None
        code = F.concat(F.col("programme_code").cast("string"), F.lit("-"), F.col("code"))
    else:
        raise ValueError(f"unknown level {level!r}")
    if type_budget is not None:
        rows = rows.filter(F.col("type_budget") == type_budget)
    if mission is not None:
        rows = rows.filter(F.col(parent) == mission)
    rows = rows.select("annee", code.alias("node_code"), F.col("libelle").alias("label"),
                       (F.col(count) if count else F.lit(1)).alias("n"))
    if level != "action" and sizing == "ae":
        ae = yearly.filter(F.col("level") == level).select(
            "annee", F.col("code").alias("node_code"), F.col("ae").alias("node_ae"))
        rows = rows.join(ae, ["annee", "node_code"], "left")
        weight = F.when(F.col("node_ae").isNotNull(),
                        F.greatest(F.lit(1.0), F.col("node_ae").cast("double") / 1e6)
                        ).otherwise(F.greatest(F.lit(1.0), F.col("n").cast("double")))
    elif level == "action":
        weight = F.lit(1.0)
    else:
        weight = F.greatest(F.lit(1.0), F.col("n").cast("double"))
    return rows.select(_node_id(F.col("annee"), F.col("node_code")).alias("id"), "annee",
                       F.col("node_code").alias("code"), "label", weight.alias("weight"))


def graph_links(level: str, nodes: DataFrame, flows: DataFrame, yearly: DataFrame,
                sizing: str = "count") -> DataFrame:
    """Flows of one level whose two ends are both nodes."""
    if level == "action":
        code = F.concat(F.col("programme_code").cast("string"), F.lit("-"), F.col("code"))
    else:
        code = F.col("code").cast("string")
    moved = F.col("moved") if level == "programme" else F.lit(False)
    links = flows.select("from_year", "to_year", code.alias("link_code"), "value",
                         moved.alias("moved"))
    links = links.select(
        "from_year", "link_code", "value", "moved",
        _node_id(F.col("from_year"), F.col("link_code")).alias("source"),
        _node_id(F.col("to_year"), F.col("link_code")).alias("target"))
    ids = nodes.select("id")
    links = (links.join(ids.withColumnRenamed("id", "source"), "source", "left_semi")
             .join(ids.withColumnRenamed("id", "target"), "target", "left_semi"))
    if level != "action" and sizing == "ae":
        ae = yearly.filter(F.col("level") == level).select(
            F.col("annee").alias("from_year"), F.col("code").alias("link_code"),
            F.col("ae").alias("src_ae"))
        links = links.join(ae, ["from_year", "link_code"], "left")
        weight = F.when(F.col("src_ae").isNotNull(),
                        F.greatest(F.lit(1.0), F.col("src_ae").cast("double") / 1e6)
                        ).otherwise(F.col("value").cast("double"))
    else:
        weight = F.col("value").cast("double")
    return links.select("source", "target", weight.alias("weight"), F.coalesce("moved", F.lit(False)).alias("moved"))


def entity_churn(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Per year: nodes, links out, moved links, appeared and disappeared nodes."""
    bounds = nodes.agg(F.min("annee").alias("first"), F.max("annee").alias("last"))
    incoming = links.select(F.col("target").alias("id")).distinct().withColumn("has_in", F.lit(True))
    outgoing = links.select(F.col("source").alias("id")).distinct().withColumn("has_out", F.lit(True))
    n = (nodes.select("id", "annee").join(incoming, "id", "left").join(outgoing, "id", "left"))
    first = bounds.select("first").scalar()
    last = bounds.select("last").scalar()
    per_year = n.groupBy("annee").agg(
        F.count(F.lit(1)).alias("nodes"),
        F.count_if(F.col("has_in").isNull() & (F.col("annee") != first)).alias("appeared"),
        F.count_if(F.col("has_out").isNull() & (F.col("annee") != last)).alias("disappeared"))
    link_year = links.join(nodes.select(F.col("id").alias("source"), "annee"), "source")
    per_link = link_year.groupBy("annee").agg(
        F.count(F.lit(1)).alias("links"), F.count_if("moved").alias("moved"))
    zero = F.lit(0).cast("long")
    return per_year.join(per_link, "annee", "left").select(
        "annee", "nodes", F.coalesce("links", zero).alias("links"),
        F.coalesce("moved", zero).alias("moved"), "appeared", "disappeared")


def rename_detection(flows: DataFrame, programmes: DataFrame, events: DataFrame) -> DataFrame:
    """Programmes whose label changes between adjacent loaded years."""
    labels = programmes.select("annee", "code", F.trim("libelle").alias("lbl"))
    old = labels.select(F.col("annee").alias("from_year"), "code", F.col("lbl").alias("old_label"))
    new = labels.select(F.col("annee").alias("to_year"), "code", F.col("lbl").alias("new_label"))
    changed = (flows.select("from_year", "to_year", "code")
               .join(old, ["from_year", "code"]).join(new, ["to_year", "code"])
               .filter(~F.col("old_label").eqNullSafe(F.col("new_label"))))
    renames = events.filter((F.col("type") == "rename") & F.col("code").isNotNull()).select(
        F.col("code").alias("r_code"), F.col("year").alias("r_year")).distinct()
    cond = ((changed["code"] == renames["r_code"]) & (renames["r_year"] > changed["from_year"])
            & (renames["r_year"] <= changed["to_year"]))
    recorded = changed.join(renames, cond, "left_semi").select(
        "from_year", "code", F.lit(True).alias("recorded"))
    return changed.join(recorded, ["from_year", "code"], "left").select(
        "from_year", "to_year", "code", "old_label", "new_label",
        F.coalesce("recorded", F.lit(False)).alias("recorded"))


def code_stability(programmes: DataFrame, years: DataFrame, flows: DataFrame) -> DataFrame:
    """Span, presence, gaps, mission and label changes of each programme code."""
    ordinal = years.select("annee").distinct().withColumn(
        "ord", F.row_number().over(Window.orderBy("annee")))
    p = programmes.join(ordinal, "annee")
    per = p.groupBy("code").agg(
        F.min("annee").alias("first_year"), F.max("annee").alias("last_year"),
        F.count(F.lit(1)).alias("years_present"),
        (F.max("ord") - F.min("ord") + 1).alias("span_years"),
        F.count_distinct("mission_code").alias("missions"),
        F.count_distinct(F.trim("libelle")).alias("labels"))
    moves = flows.filter("moved").groupBy("code").agg(F.count(F.lit(1)).alias("moves"))
    return per.join(moves, "code", "left").select(
        "code", "first_year", "last_year", "years_present",
        (F.col("span_years") - F.col("years_present")).cast("long").alias("gaps"),
        "missions", "labels", F.coalesce("moves", F.lit(0).cast("long")).alias("moves"))


def year_flow_export(mission_counts: DataFrame, programme_counts: DataFrame,
                     with_parents: DataFrame, m_flows: DataFrame, p_flows: DataFrame,
                     a_flows: DataFrame, yearly: DataFrame) -> DataFrame:
    """One record per year for the year-to-year graph.

    Records grow with the hierarchy of one year, never with the facts.
    """
    def nested(df: DataFrame, key: str, name: str, cols: list[str]) -> DataFrame:
        return df.groupBy(F.col(key).alias("annee")).agg(
            F.array_sort(F.collect_list(F.struct(*cols))).alias(name))

    parts = [
        nested(mission_counts, "annee", "missions", ["code", "libelle", "type_budget", "nb_pgm"]),
        nested(programme_counts, "annee", "programmes",
               ["mission_code", "code", "libelle", "type_budget", "nb_act"]),
        nested(with_parents, "annee", "actions",
               ["programme_code", "code", "libelle", "mission_code", "type_budget"]),
        nested(m_flows, "from_year", "mission_flows", ["code", "to_year", "value"]),
        nested(p_flows, "from_year", "programme_flows",
               ["code", "to_year", "from_parent", "to_parent", "moved", "value"]),
        nested(a_flows, "from_year", "action_flows",
               ["programme_code", "code", "to_year", "parent", "value"]),
        yearly.filter(F.col("level") == "mission").groupBy("annee").agg(
            F.map_from_entries(F.collect_list(F.struct("code", "ae"))).alias("ae_by_mission")),
        yearly.filter(F.col("level") == "programme").groupBy("annee").agg(
            F.map_from_entries(F.collect_list(F.struct("code", "ae"))).alias("ae_by_programme")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.join(p, "annee", "full")
    return out


# Reference SQL (DuckDB dialect) over nomenclature_rows.
def _graph_ctes() -> str:
    from fiscalspark.operators.nomenclature import NOMENCLATURE_CTES
    return NOMENCLATURE_CTES + """,
year_pairs AS (
  SELECT annee AS from_year, lead(annee) OVER (ORDER BY annee) AS to_year
  FROM (SELECT DISTINCT annee FROM nomenclature_programmes)
  QUALIFY to_year IS NOT NULL),
mission_programme_counts AS (
  SELECT m.annee, m.code, m.libelle, m.type_budget,
    (SELECT count(DISTINCT p.code) FROM nomenclature_programmes p
     WHERE p.annee = m.annee AND p.mission_code = m.code) AS nb_pgm
  FROM nomenclature_missions m),
programme_action_counts AS (
  SELECT p.annee, p.code, p.libelle, p.mission_code, p.type_budget,
    (SELECT count(DISTINCT a.code) FROM nomenclature_actions a
     WHERE a.level = 'ACT' AND a.annee = p.annee AND a.programme_code = p.code) AS nb_act
  FROM nomenclature_programmes p),
actions_with_parents AS (
  SELECT a.annee, a.programme_code, a.code, a.libelle, p.mission_code, p.type_budget
  FROM nomenclature_actions a JOIN nomenclature_programmes p
    ON p.annee = a.annee AND p.code = a.programme_code
  WHERE a.level = 'ACT')"""


GRAPH_CTES = _graph_ctes()

YEAR_PAIRS_SQL = f"WITH {GRAPH_CTES}\nSELECT * FROM year_pairs"
MISSION_PROGRAMME_COUNTS_SQL = f"WITH {GRAPH_CTES}\nSELECT * FROM mission_programme_counts"
PROGRAMME_ACTION_COUNTS_SQL = f"WITH {GRAPH_CTES}\nSELECT * FROM programme_action_counts"
ACTIONS_WITH_PARENTS_SQL = f"WITH {GRAPH_CTES}\nSELECT * FROM actions_with_parents"
MISSION_FLOWS_SQL = f"WITH {GRAPH_CTES}" + """
SELECT y.from_year, y.to_year, a.code, b.nb_pgm AS value
FROM year_pairs y JOIN mission_programme_counts a ON a.annee = y.from_year
JOIN mission_programme_counts b ON b.annee = y.to_year AND b.code = a.code"""
PROGRAMME_FLOWS_SQL = f"WITH {GRAPH_CTES}" + """
SELECT y.from_year, y.to_year, a.code, a.mission_code AS from_parent, b.mission_code AS to_parent,
  a.mission_code IS DISTINCT FROM b.mission_code AS moved, greatest(b.nb_act, 1) AS value
FROM year_pairs y JOIN programme_action_counts a ON a.annee = y.from_year
JOIN programme_action_counts b ON b.annee = y.to_year AND b.code = a.code"""
ACTION_FLOWS_SQL = f"WITH {GRAPH_CTES}" + """
SELECT y.from_year, y.to_year, a.programme_code, a.code, b.mission_code AS parent,
  CAST(1 AS BIGINT) AS value
FROM year_pairs y JOIN actions_with_parents a ON a.annee = y.from_year
JOIN actions_with_parents b ON b.annee = y.to_year AND b.programme_code = a.programme_code
  AND b.code = a.code"""

# Programmes whose label changes between adjacent loaded years, and whether a
# rename event records it.
RENAME_DETECTION_SQL = f"WITH {GRAPH_CTES}" + """
SELECT y.from_year, y.to_year, a.code, trim(a.libelle) AS old_label, trim(b.libelle) AS new_label,
  EXISTS (SELECT 1 FROM identity_events e
          WHERE e.type = 'rename' AND e.code = a.code
            AND e.year > y.from_year AND e.year <= y.to_year) AS recorded
FROM year_pairs y JOIN nomenclature_programmes a ON a.annee = y.from_year
JOIN nomenclature_programmes b ON b.annee = y.to_year AND b.code = a.code
WHERE trim(a.libelle) IS DISTINCT FROM trim(b.libelle)"""
