"""Queries over one small budget of two years, with all expected rows written by hand (everything made up for the tests)."""

from __future__ import annotations

import datetime
import json
from decimal import Decimal

import pytest

from fiscalspark import api
from tests.builders import credit_frame, credit_line, nomenclature_frame

NOMENCLATURE = {
    2023: ["MSN BG AA - - Écoles Ecol", "MSN BG BB - - Routes -", "PGM BG 101 AA 7 Primaire -", "PGM BG 102 AA - Lycées -", "PGM BG 201 BB - Ponts -",
           "ACT - 101-01 - - Classes -", "ACT - 101-02 - - Cantines -", "SSA - 101-02-01 - - Repas -"],
    2025: ["MSN BG AA - - Écoles -", "MSN BG CC - - Mers -", "PGM BG 101 AA - Primaire -", "PGM BG 201 AA - Quais -", "PGM BG 301 CC - Ports -",
           "ACT - 101-01 - - Classes -"],
}
MISSION_PATH, PROGRAMME_PATH, UNKNOWN_PATH = (
    "BG/MSN/AA/FR_2025_PLF_BG_MSN_AA.pdf", "BG/PGM/101/FR_2025_PLF_AA_PGM_101.pdf", "BG/PGM/999/FR_2025_PLF_ZZ_PGM_999.pdf")
MILLION = Decimal(1_000_000)


@pytest.fixture(scope="module")
def budget(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("budget"))
    lines = [credit_line("PLF_2023_v1_01.csv", 1, programme="101", ae="2000000", cp="1", programme_libelle="Écoles primaires"),
             credit_line("PLF_2023_v1_01.csv", 2, programme="101", ae="1000000", cp="1"),
             credit_line("PLF_2023_v1_01.csv", 3, programme="201", mission_code="BB", ae="500000", cp="2"),
             credit_line("PLF_2025_v1_01.csv", 1, programme="101", ae="6000000", cp="3", titre="3"),
             credit_line("PLF_2025_v1_01.csv", 2, programme="201", ae=None, cp="5"),
             credit_line("PLF_2025_v1_01.csv", 3, programme="401", mission_code="DD", ae="3000000", cp=None),
             credit_line("LFI_2025_v1_01.csv", 1, programme="101", ae="3000000", cp="4")]
    tagged = [(f"n{year}", n, year, *(None if c == "-" else c for c in line.split()), None) for year, rows in NOMENCLATURE.items() for n, line in enumerate(rows)]
    arrived = datetime.datetime(2025, 1, 1)
    tables = {
        "credit_rows": credit_frame(spark, lines),
        "nomenclature_rows": nomenclature_frame(spark, tagged),
        "document_files": spark.createDataFrame(
            [("PLF_2025", p, 2025, "PLF", "PAP", 1, arrived) for p in (MISSION_PATH, PROGRAMME_PATH, UNKNOWN_PATH)],
            "root string, path string, annee int, exercice string, type_document string, size_bytes long, modified_at timestamp"),
        "special_documents": spark.createDataFrame([], "filename string, type_budget string, mission_code string, programme_code int"),
        "identity_rules": spark.createDataFrame([(101, "stable"), (999, "stable"), (301, "created"), (888, "created")], "code int, kind string"),
        "identity_events": spark.createDataFrame(
            [("move", 2024, None, None, None, None, None, [(201, "Ponts")], [(301, None, None), (960, "PGM:960-B", "Bassins")])],
            "type string, year int, code int, old_label string, new_label string, description string, note string, "
            "sources array<struct<code:int,label:string>>, targets array<struct<code:int,canonical_id:string,label:string>>"),
        "staffing_rows": spark.createDataFrame(
            [("s", 1, 2025, "PLF", "AA", "101", "1 200"), ("s", 2, 2025, "PLF", "BB", "0101", "0,5"), ("s", 3, 2025, "LFI", "CC", "301", "7")],
            "source_file string, row_no long, annee int, exercice string, mission string, programme string, etpt string"),
    }
    for name, table in tables.items():
        table.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_lists_and_search(spark, budget):
    assert rows(api.list_actions(spark, budget, 2023, 101)) == [("01", "Classes"), ("02", "Cantines")]
    assert rows(api.list_sous_actions(spark, budget, 2023, 101, "02")) == [("01", "Repas")]
    assert [r["code"] for r in api.search_missions(spark, budget, " ÉCO ", 2023).collect()] == ["AA"]
    assert [r["code"] for r in api.search_missions(spark, budget, "ecol", 2023).collect()] == ["AA"]
    assert api.search_missions(spark, budget, "ecol", 2025).count() == 0
    assert api.search_missions(spark, budget, "", 2023, "BA").count() == 0


def test_mission_tree(spark, budget):
    tree = {(r["annee"], r["code"]): json.loads(json.dumps(r["programmes"])) for r in api.mission_tree(spark, budget).collect()}
    assert tree == {
        (2023, "AA"): [[101, "Primaire", 7, [["01", "Classes", []], ["02", "Cantines", [["01", "Repas"]]]]], [102, "Lycées", None, []]],
        (2023, "BB"): [[201, "Ponts", None, []]],
        (2025, "AA"): [[101, "Primaire", None, [["01", "Classes", []]]], [201, "Quais", None, []]],
        (2025, "CC"): [[301, "Ports", None, []]]}


def test_merged_hierarchy(spark, budget):
    programmes = [(r["annee"], r["code"], r["libelle"], r["mission_code"], r["ministere_code"], r["updated"])
                  for r in api.hierarchy_upsert_programmes(spark, budget).orderBy("annee", "code").collect()]
    assert programmes == [
        (2023, 101, "Écoles primaires", "AA", 7, True), (2023, 102, "Lycées", "AA", None, False), (2023, 201, "", "BB", None, True),
        (2025, 101, "", "AA", None, True), (2025, 201, "", "AA", None, True), (2025, 301, "Ports", "CC", None, False), (2025, 401, "", "DD", None, True)]
    assert rows(api.hierarchy_upsert_missions(spark, budget)) == [
        (2023, "AA", "BG", "", "Ecol", True), (2023, "BB", "BG", "", None, True),
        (2025, "AA", "BG", "", None, True), (2025, "CC", "BG", "Mers", None, False), (2025, "DD", "BG", "", None, True)]
    origins = {(r["annee"], r["code"]): r["origin"] for r in api.hierarchy_backfilled(spark, budget).collect()}
    assert origins == {(y, c): "hierarchy" for y, c, *_ in programmes} | {(2025, 999): "documents"}


def test_identities(spark, budget):
    assert rows(api.canonical_entities(spark, budget)) == sorted([
        ("PGM:101", "programme", "Primaire", 2023, None, "stable"), ("PGM:999", "programme", "Programme 999", 2014, None, "stable"),
        ("PGM:301", "programme", "Ports", 2025, None, "created"), ("PGM:960-B", "programme", "Bassins", 2024, None, "move")], key=repr)
    assert rows(api.reconciliation_summary(spark, budget)) == [(3, 3, 2)]
    assert rows(api.code_stability(spark, budget)) == [
        (101, 2023, 2025, 2, 0, 1, 1, 0), (102, 2023, 2023, 1, 0, 1, 1, 0), (201, 2023, 2025, 2, 0, 2, 2, 1), (301, 2025, 2025, 1, 0, 1, 1, 0)]


def test_document_corpus(spark, budget):
    known = (2025, "PLF", "BG", "AA", "Écoles", MISSION_PATH, [(101, "Primaire", PROGRAMME_PATH)], "PLF")
    unknown = (2025, "PLF", "BG", "ZZ", "ZZ", None, [(999, "", UNKNOWN_PATH)], "PLF")

    def plain(df):
        return sorted((*tuple(r)[:6], [tuple(p) for p in r["programmes"]], r["folder"]) for r in df.collect())

    assert plain(api.corpus_tree(spark, budget)) == [known, unknown]
    assert plain(api.search_corpus(spark, budget, " écoles")) == [known]
    assert plain(api.search_corpus(spark, budget, "99")) == [unknown]
    assert rows(api.corpus_stats(spark, budget)) == [(2025, "PLF", "BG", 1, 2, 2, 3), (2025, "PLF", None, 1, 2, 2, 3)]
    assert rows(api.document_amount_links(spark, budget)) == [
        ("PLF_2025", PROGRAMME_PATH, 2025, "PLF", 101, "AA", 6 * MILLION, Decimal(3), 1, 1),
        ("PLF_2025", UNKNOWN_PATH, 2025, "PLF", 999, "ZZ", None, None, 0, 0)]


def test_year_graph(spark, budget):
    assert rows(api.year_graph_nodes(spark, budget)) == [
        ("2023::101", 2023, "101", "Primaire", 3.0), ("2023::102", 2023, "102", "Lycées", 1.0), ("2023::201", 2023, "201", "Ponts", 1.0),
        ("2025::101", 2025, "101", "Primaire", 9.0), ("2025::201", 2025, "201", "Quais", 1.0), ("2025::301", 2025, "301", "Ports", 1.0)]
    assert rows(api.year_graph_links(spark, budget)) == [("2023::101", "2025::101", 3.0, False), ("2023::201", "2025::201", 1.0, True)]
    assert rows(api.entity_churn(spark, budget)) == [(2023, 3, 2, 1, 0, 1), (2025, 3, 0, 0, 1, 0)]
    records = {r["annee"]: r.asDict(True) for r in api.year_flow_export(spark, budget).collect()}
    assert set(records) == {2023, 2025}
    assert len(records[2023]["missions"]) == 2 and len(records[2025]["missions"]) == 2


def test_step_graph(spark, budget):
    assert rows(api.step_variance(spark, budget)) == [
        ("PLF 2023::AA", "PLF 2025::AA", "AA", 3 * MILLION, 6 * MILLION, 3.0, 3 * MILLION, 100.0, False),
        ("PLF 2025::AA", "LFI 2025::AA", "AA", 6 * MILLION, 3 * MILLION, 3.0, -3 * MILLION, -50.0, True)]
    records = {(r["annee"], r["exercice"]): r.asDict(True) for r in api.step_flow_export(spark, budget).collect()}
    assert {step: [m["mission_code"] for m in r["missions"]] for step, r in records.items()} == {
        (2023, "PLF"): ["AA", "BB"], (2025, "PLF"): ["AA", "DD"], (2025, "LFI"): ["AA"]}


def test_approximate_figures_are_exact_on_few_lines(spark, budget):
    assert rows(api.approx_programme_counts(spark, budget)) == [(2023, "PLF", 2, 2, 3), (2025, "LFI", 1, 1, 1), (2025, "PLF", 3, 2, 3)]
    assert (2025, "LFI", "BG", *[3 * MILLION] * 4, 1) in rows(api.approx_amount_quantiles(spark, budget))


def test_programme_dossiers(spark, budget):
    found = {(r["annee"], r["exercice"], r["programme_code"]): r for r in api.programme_dossier(spark, budget).collect()}
    assert set(found) == {(2023, "PLF", 101), (2023, "PLF", 201), (2025, "PLF", 101), (2025, "PLF", 201), (2025, "PLF", 401),
                          (2025, "PLF", 999), (2025, "LFI", 101), (2025, "LFI", 301)}
    one = found[2025, "PLF", 101]
    assert tuple(one)[3:] == ("Primaire", "AA", None, 6 * MILLION, Decimal(3), [(3, 6 * MILLION, Decimal(3))], Decimal("1200.50"),
                              [f"PLF_2025/{PROGRAMME_PATH}"], [f"PLF_2025/{MISSION_PATH}"])
    assert tuple(found[2025, "LFI", 301])[3:] == ("Ports", "CC", None, None, None, [], Decimal(7), [], [])
    assert tuple(found[2025, "PLF", 999])[3:] == (None, None, None, None, None, [], None, [f"PLF_2025/{UNKNOWN_PATH}"], [])
