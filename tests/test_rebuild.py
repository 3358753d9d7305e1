"""The full rebuild, run twice with changed deliveries in between."""

from pyspark.sql import functions as F

from fiscalspark.plans.rebuild import full_rebuild
from tests.conftest import RAW_TABLES, data_dir


def test_second_rebuild_replaces_slices_and_keeps_stored_rows(spark, tmp_path):
    first, second, changed = (str(tmp_path / name) for name in ("first", "second", "changed"))
    source = data_dir("sf0.001")
    counts = {r["table"]: r["rows"] for r in full_rebuild(spark, source, first).collect()}
    assert counts["quarantined_lines"] > 0 and counts["document_load_summary"] > 0

    def stored(folder, table):
        return spark.read.parquet(f"{folder}/{table}")

    gone = stored(first, "action").agg(F.max("annee")).first()[0]
    for name in RAW_TABLES:
        rows = spark.read.parquet(f"{source}/{name}.parquet")
        if name == "nomenclature_rows":
            rows = rows.where(F.col("annee") != gone)
        if name == "budget_codes":  # made-up labels, and a code that wasn't there before
            new = rows.where("kind = 'titre'").limit(1).withColumn("code", F.lit("99"))
            rows = rows.union(new).withColumn("libelle", F.lit("relabelled"))
        rows.write.parquet(f"{changed}/{name}.parquet")
    full_rebuild(spark, changed, second, previous_dir=first)

    assert stored(first, "action").where(F.col("annee") == gone).count() > 0
    assert stored(second, "action").where(F.col("annee") == gone).count() == 0
    titres = {r["code"]: r["libelle"] for r in stored(first, "titre").collect()}
    assert {r["code"]: r["libelle"] for r in stored(second, "titre").collect()} == titres | {"99": "relabelled"}
    log = stored(second, "load_log")
    assert log.count() == 2 * stored(first, "load_log").count() > 0
    assert log.select("loaded_at").distinct().count() == 2

    findings = stored(first, "load_findings").select("source_file").distinct()
    credit_rows = spark.read.parquet(f"{source}/credit_rows.parquet")
    assert counts["quarantined_lines"] == credit_rows.join(findings, "source_file").count()
    assert stored(first, "load_log").join(findings, "source_file").count() == 0
