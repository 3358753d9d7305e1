"""Credit load rules on hand-built deliveries (all lines made up for the tests)."""

from __future__ import annotations

from decimal import Decimal

from fiscalspark.operators import credits
from tests.builders import credit_frame, credit_line


def _facts(spark, lines):
    return credits.credit_facts(credit_frame(spark, lines))


def test_layout_conversions_and_blank_lines(spark):
    lines = [
        credit_line("PLF_2020_v1_00.csv", 1, layout="coded", programme=" 0120 ",
                    ae="12 345", cp="1 000", ministere="7.0", categorie="21"),
        credit_line("PLF_2020_v1_00.csv", 2, layout="coded", type_budget=" ", programme="0",
                    ae="", cp=""),
        credit_line("PLF_2021_v1_00.csv", 1, layout="labelled", programme="120.0",
                    categorie="21.0", ae="nan", cp="5.5"),
    ]
    rows = {(r.annee, r.row_no): r for r in _facts(spark, lines).collect()}
    assert set(rows) == {(2020, 1), (2021, 1)}
    coded = rows[(2020, 1)]
    assert (coded.programme_code, coded.ae, coded.cp, coded.ministere_code) == (
        120, Decimal("12345.00"), Decimal("1000.00"), 7)
    labelled = rows[(2021, 1)]
    assert labelled.programme_code == 120 and labelled.ae is None
    assert labelled.cp == Decimal("5.50")


def test_bad_cell_rejects_whole_file_and_older_version_stays(spark):
    lines = [
        credit_line("LFI_2022_v1_00.csv", 1), credit_line("LFI_2022_v1_00.csv", 2),
        credit_line("LFI_2022_v2_00.csv", 1, ae="n/a"), credit_line("LFI_2022_v2_00.csv", 2),
    ]
    facts = _facts(spark, lines).collect()
    assert sorted((r.source_file, r.row_no) for r in facts) == [
        ("LFI_2022_v1_00.csv", 1), ("LFI_2022_v1_00.csv", 2)]
    findings = credits.load_findings(credits.typed_lines(credit_frame(spark, lines))).collect()
    assert [(f.source_file, f.row_no, f.column, f.value, f.reason) for f in findings] == [
        ("LFI_2022_v2_00.csv", 1, "ae", "n/a", "conversion")]


def test_newer_version_replaces_older_and_copies_count_once(spark):
    lines = [
        credit_line("PLR_2023_v1_00.xls", 1, layout="workbook"),
        credit_line("PLR_2023_v2_00.xls", 1, layout="workbook"),
        credit_line("PLR_2023_v2_00.xls", 1, layout="workbook"),
        credit_line("PLR_2023_v2_00.xls", 2, layout="workbook", annee_cell="2022", loi_cell="PLR"),
    ]
    facts = sorted((r.annee, r.source_file, r.row_no) for r in _facts(spark, lines).collect())
    assert facts == [(2022, "PLR_2023_v2_00.xls", 2), (2023, "PLR_2023_v2_00.xls", 1)]


def test_budget_type_domain_is_case_sensitive(spark):
    lines = [credit_line("PLF_2024_v1_00.csv", 1, type_budget="bg "),
             credit_line("PLF_2024_v1_00.csv", 2, type_budget=None, programme=None)]
    df = credit_frame(spark, lines)
    findings = credits.load_findings(credits.typed_lines(df)).collect()
    assert [(f.row_no, f.column, f.value, f.reason) for f in findings] == [
        (1, "type_budget", "bg ", "domain")]
    assert _facts(spark, lines).count() == 0
    audit = credits.load_audit(df).collect()
    assert [(a.status, a.rows_loaded, a.findings, a.current) for a in audit] == [
        ("rejected", 0, 1, False)]


def test_manifest_marks_missing_rejected_and_stale(spark):
    lines = [credit_line("PLF_2020_v1_00.csv", 1),
             credit_line("PLF_2020_v2_00.csv", 1, ae="1 234,56"),
             credit_line("LFI_2021_v1_00.csv", 1, titre="2.5")]
    m = {(r.annee, r.exercice): r for r in
         credits.delivery_manifest(credit_frame(spark, lines)).collect()}
    assert (m[(2020, "PLF")].status, m[(2020, "PLF")].current_version) == ("stale", 1)
    assert m[(2020, "PLF")].versions == [1, 2]
    assert m[(2021, "LFI")].status == "rejected"
    assert m[(2020, "PLR")].status == "missing" and m[(2020, "PLR")].files == 0
