"""Programme identity across years.

Programme numbers are only meaningful within a year.  Users list the codes to
follow (``stable`` ones exist since the start, ``created`` ones appeared
later) and record events (rename, move, split).  This module gives listed
codes a canonical id, maps them to every year they exist, turns events into
identity event rows and groups codes linked by chains of moves into lineages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalspark.session import use_checkpoint_folder

# Defaults for a stable code that never appears in any loaded year.
UNSEEN_LABEL_PREFIX = "Programme "
UNSEEN_YEAR = 2014

ENTITY_COLUMNS = ("canonical_id", "entity_type", "label", "created_year", "notes", "origin")


def _pgm_id(code_col) -> F.Column:
    return F.concat(F.lit("PGM:"), F.col(code_col).cast("string"))


def canonical_entities(rules: DataFrame, events: DataFrame,
                       programmes: DataFrame) -> DataFrame:
    """One canonical entity per id: stable codes, created codes, move targets."""
    seen = programmes.groupBy("code").agg(
        F.max_by("libelle", "annee").alias("latest_label"),
        F.min_by("libelle", "annee").alias("earliest_label"),
        F.min("annee").alias("first_year"))
    stable = (rules.filter(F.col("kind") == "stable").select("code").distinct()
              .join(seen, "code", "left")
              .select(_pgm_id("code").alias("canonical_id"),
                      F.coalesce("latest_label",
                                 F.concat(F.lit(UNSEEN_LABEL_PREFIX), F.col("code").cast("string"))
                                 ).alias("label"),
                      F.coalesce("first_year", F.lit(UNSEEN_YEAR)).alias("created_year"),
                      F.lit(1).alias("priority"), F.lit("stable").alias("origin")))
    created = (rules.filter(F.col("kind") == "created").select("code").distinct()
               .join(seen, "code", "inner")
               .select(_pgm_id("code").alias("canonical_id"),
                       F.col("earliest_label").alias("label"),
                       F.col("first_year").alias("created_year"),
                       F.lit(2).alias("priority"), F.lit("created").alias("origin")))
    targets = (events.filter(F.col("type") == "move")
               .select("year", F.explode("targets").alias("t"))
               .select(F.coalesce(F.col("t.canonical_id"), _pgm_id("t.code")).alias("canonical_id"),
                       F.coalesce(F.col("t.label"),
                                  F.concat(F.lit(UNSEEN_LABEL_PREFIX), F.col("t.code").cast("string"))
                                  ).alias("label"),
                       F.col("year").alias("created_year"),
                       F.lit(3).alias("priority"), F.lit("move").alias("origin"))
               .filter(F.col("canonical_id").isNotNull()))
    allc = stable.unionByName(created).unionByName(targets)
    best = allc.groupBy("canonical_id").agg(
        F.min(F.struct("priority", "created_year", "label", "origin")).alias("b"))
    return best.select(
        "canonical_id", F.lit("programme").alias("entity_type"),
        F.col("b.label").alias("label"), F.col("b.created_year").cast("int").alias("created_year"),
        F.lit(None).cast("string").alias("notes"), F.col("b.origin").alias("origin"))


def canonical_year_mapping(rules: DataFrame, programmes: DataFrame) -> DataFrame:
    """Each listed code in each year it exists, with that year's label."""
    listed = rules.select("code").distinct()
    return programmes.join(listed, "code", "inner").select(
        _pgm_id("code").alias("canonical_id"), "annee",
        F.lit("programme").alias("entity_type"), F.col("code").cast("string").alias("code"),
        "libelle", F.lit("same").alias("relation"))


def with_canonical_ids(rules: DataFrame, programmes: DataFrame) -> DataFrame:
    """The programme table with canonical ids stamped on listed codes."""
    listed = rules.select("code").distinct().withColumn("listed", F.lit(True))
    joined = programmes.join(listed, "code", "left")
    return joined.withColumn(
        "canonical_id",
        F.when(F.col("listed"), _pgm_id("code")).otherwise(F.col("canonical_id"))
    ).drop("listed")


def entity_events(events: DataFrame) -> DataFrame:
    """Identity event rows from rename, move and split events."""
    text = F.coalesce("description", "note", F.lit(""))

    def shown(c):
        return F.coalesce(F.col(c).cast("string"), F.lit("None"))

    rename = events.filter(F.col("type") == "rename").select(
        F.col("year").alias("annee"), F.lit("rename").alias("event_type"),
        F.concat(F.lit("PGM:"), shown("code")).alias("source_canonical_id"),
        F.lit(None).cast("string").alias("target_canonical_id"),
        F.concat(shown("old_label"), F.lit(" → "), shown("new_label")).alias("description"))
    source_text = F.array_join(F.transform(
        F.coalesce("sources", F.array()),
        lambda s: F.concat(F.coalesce(s["code"].cast("string"), F.lit("None")), F.lit(" ("),
                           F.coalesce(s["label"], F.lit("")), F.lit(")"))), ", ")
    move = events.filter(F.col("type") == "move").select(
        "year", source_text.alias("src"), text.alias("description"),
        F.explode("targets").alias("t")).select(
        F.col("year").alias("annee"), F.lit("move").alias("event_type"),
        F.col("src").alias("source_canonical_id"),
        F.coalesce(F.col("t.canonical_id"),
                   F.concat(F.lit("PGM:"), F.coalesce(F.col("t.code").cast("string"), F.lit("None")))
                   ).alias("target_canonical_id"),
        "description")
    split = events.filter(F.col("type") == "split").select(
        F.col("year").alias("annee"), F.lit("split").alias("event_type"),
        F.lit(None).cast("string").alias("source_canonical_id"),
        F.lit(None).cast("string").alias("target_canonical_id"),
        text.alias("description"))
    return rename.unionByName(move).unionByName(split).withColumn(
        "annee", F.col("annee").cast("int"))


def reconciliation_summary(rules: DataFrame, programmes: DataFrame,
                           event_rows: DataFrame) -> DataFrame:
    """Counts of identity work attempted: entities, mappings, events."""
    years_per_code = programmes.groupBy("code").agg(F.count(F.lit(1)).alias("years"))
    r = rules.join(years_per_code, "code", "left")
    attempted = (F.col("kind") == "stable") | (
        (F.col("kind") == "created") & F.col("years").isNotNull())
    rule_rows = r.select(attempted.cast("long").alias("entity"),
                         F.coalesce("years", F.lit(0)).cast("long").alias("mapping"),
                         F.lit(0).cast("long").alias("event"))
    event_marks = event_rows.select(F.lit(0).cast("long").alias("entity"),
                                    F.lit(0).cast("long").alias("mapping"),
                                    F.lit(1).cast("long").alias("event"))
    return rule_rows.unionByName(event_marks).agg(
        F.coalesce(F.sum("entity"), F.lit(0)).cast("long").alias("entities"),
        F.coalesce(F.sum("mapping"), F.lit(0)).cast("long").alias("mappings"),
        F.coalesce(F.sum("event"), F.lit(0)).cast("long").alias("events"))


def unmatched_programmes(stamped: DataFrame) -> DataFrame:
    return stamped.filter(F.col("canonical_id").isNull()).select("annee", "code", "libelle")


def programme_lineage(events: DataFrame) -> DataFrame:
    """Connected components of codes linked by move events.

    The graph is kept bipartite (code -- event) so that no pairwise edges are
    emitted within an event.  An event links codes only if it names some on both
    sides; other codes are lineages of their own.  Labels propagate as minimum codes through
    alternating aggregations until nothing changes; lineage is cut with
    ``checkpoint()`` in the cluster's checkpoint folder every iteration.
    """
    spark = events.sparkSession
    moves = events.filter(F.col("type") == "move")
    use_checkpoint_folder(spark)
    ev = (moves.dropDuplicates().select(F.monotonically_increasing_id().alias("event"), "sources", "targets")
          .checkpoint())  # so that event numbers don't change
    src = ev.select("event", F.explode("sources").alias("x")).select("event", F.col("x.code").alias("code"))
    tgt = ev.select("event", F.explode("targets").alias("x")).select("event", F.col("x.code").alias("code"))
    edges = src.unionByName(tgt).filter(F.col("code").isNotNull()).distinct().checkpoint()
    linking = (src.filter("code IS NOT NULL").select("event")
               .intersect(tgt.filter("code IS NOT NULL").select("event")))
    links = edges.join(linking, "event", "left_semi").checkpoint()

    labels = edges.select("code").distinct().withColumn("label", F.col("code"))
    while True:
        event_label = links.join(labels, "code").groupBy("event").agg(F.min("label").alias("elabel"))
        spread = links.join(event_label, "event").select("code", F.col("elabel").alias("label"))
        new_labels = spread.unionByName(labels).groupBy("code").agg(F.min("label").alias("label"))
        new_labels = new_labels.checkpoint()
        changed = new_labels.join(labels.withColumnRenamed("label", "old"), "code").filter(
            F.col("label") != F.col("old")).limit(1).count()
        labels = new_labels
        if changed == 0:
            break
    members = labels.groupBy("label").agg(F.count(F.lit(1)).alias("members"))
    event_counts = (edges.join(labels, "code").select("label", "event").distinct()
                    .groupBy("label").agg(F.count(F.lit(1)).alias("events")))
    return (labels.join(members, "label").join(event_counts, "label")
            .select("code", F.col("label").alias("lineage_id"), "members", "events"))


def _nomenclature_sql() -> str:
    from fiscalspark.operators.nomenclature import NOMENCLATURE_CTES
    return NOMENCLATURE_CTES


_NOM_SQL = _nomenclature_sql()

# Every yearly programme row stamped with its canonical id when its code is listed.
PROGRAMME_CANONICAL_IDS_SQL = f"""WITH {_NOM_SQL}
SELECT annee, code,
  CASE WHEN code IN (SELECT code FROM identity_rules) THEN 'PGM:' || code
       ELSE canonical_id END AS canonical_id
FROM nomenclature_programmes"""

# Yearly programmes left without a canonical id.
UNMATCHED_PROGRAMMES_SQL = f"""WITH {_NOM_SQL}
SELECT annee, code, libelle FROM nomenclature_programmes
WHERE code NOT IN (SELECT code FROM identity_rules)"""

# Each listed programme in every year it exists, with that year's label.
CANONICAL_YEAR_MAPPING_SQL = f"""WITH {_NOM_SQL}
SELECT 'PGM:' || code AS canonical_id, annee, 'programme' AS entity_type,
  CAST(code AS VARCHAR) AS code, libelle, 'same' AS relation
FROM nomenclature_programmes
WHERE code IN (SELECT code FROM identity_rules)"""

# Rename, move and split events as identity event rows.
ENTITY_EVENTS_SQL = """
SELECT CAST(year AS INTEGER) AS annee, 'rename' AS event_type, 'PGM:' || code AS source_canonical_id,
  NULL::VARCHAR AS target_canonical_id,
  coalesce(old_label, 'None') || ' → ' || coalesce(new_label, 'None') AS description
FROM identity_events WHERE type = 'rename'
UNION ALL
SELECT CAST(year AS INTEGER), 'move',
  array_to_string(list_transform(sources, lambda s: s.code || ' (' || coalesce(s.label, '') || ')'), ', '),
  coalesce(t.canonical_id, 'PGM:' || t.code),
  coalesce(description, note, '')
FROM (SELECT *, unnest(targets) AS t FROM identity_events WHERE type = 'move')
UNION ALL
SELECT CAST(year AS INTEGER), 'split', NULL, NULL, coalesce(description, note, '')
FROM identity_events WHERE type = 'split'"""
