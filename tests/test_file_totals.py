"""Totals, first lines and findings taken from lines grouped within their files (all lines made up for the tests)."""

from __future__ import annotations

from decimal import Decimal

import pytest

from fiscalspark import api
from fiscalspark.operators import credits, hierarchy, rollups
from tests.builders import credit_frame, credit_line


@pytest.fixture(scope="module")
def credit_rows(spark):
    lines = [credit_line("PLF_2024_v1_01.csv", 1, ae="1", mission_libelle="Old"),
             credit_line("PLF_2024_v2_01.csv", 2, ae="20", mission_libelle="Later"),
             credit_line("PLF_2024_v2_01.csv", 1, ae="10", mission_libelle=None, ministere_nom="Culture"),
             credit_line("PLF_2024_v2_01.csv", 3, ae=None),
             credit_line("PLF_2024_v2_01.csv", 4, type_budget=None, programme=None),
             credit_line("PLF_2024_v3_01.csv", 1, ae="100"),
             credit_line("PLF_2024_v3_01.csv", 2, ae="unknown")]
    return credit_frame(spark, lines + lines[1:3])


@pytest.fixture
def no_second_pass(monkeypatch):
    """Fails where lines are gathered whole or judged in a pass of their own."""
    def unwanted(*args, **kwargs):
        raise AssertionError("the lines are read a second time")

    monkeypatch.setattr(credits, "kept_lines", unwanted)
    monkeypatch.setattr(credits, "file_slices", unwanted)


def test_totals_count_copies_once_and_leave_out_rejected_and_older_files(credit_rows, no_second_pass):
    summed = rollups.summed_groups(credits.typed_lines(credit_rows)).select("programme_code", "ae", "lines").collect()
    assert sorted(map(tuple, summed), key=repr) == [(101, Decimal("30.00"), 2), (101, None, 1)]


def test_totals_by_ministry(credit_rows, no_second_pass):
    totals = credits.file_totals(credits.typed_lines(credit_rows), "ministere_nom", "mission_code", "programme_code")
    assert [tuple(r) for r in rollups.budget_by_ministere(credits.current_groups(totals)).collect()] == [
        (2024, "Culture", 1, 1, Decimal("10.00"), Decimal("90.00"))]


def test_attributes_come_from_the_first_line_even_when_empty(credit_rows, no_second_pass):
    found = hierarchy.credit_hierarchy_extract(credits.first_lines(credits.typed_lines(credit_rows)))
    assert [(r["mission_code"], r["libelle"]) for r in found.where("level = 'MSN'").collect()] == [("AA", None)]


def test_bad_cells_are_found_in_rejected_files(credit_rows):
    slices = credits.file_slices(credits.typed_lines(credit_rows))
    found = credits.failed_file_findings(credit_rows, slices).select("source_file", "row_no", "column", "value").collect()
    assert [tuple(r) for r in found] == [("PLF_2024_v3_01.csv", 2, "ae", "unknown")]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lines_are_dealt_out_before_copies_are_looked_for(credit_rows, monkeypatch):
    monkeypatch.setattr(credits, "written_once", lambda df: df)
    plan = plan_of(credits.file_totals(credits.typed_lines(credit_rows), "programme_code"))
    assert plan.count("Exchange") == 2
    assert "Aggregate" not in plan.rpartition("Exchange")[2]


def test_attributes_are_reduced_within_files_before_they_are_sorted(credit_rows):
    plan = plan_of(hierarchy.credit_hierarchy_extract(credits.first_lines(credits.typed_lines(credit_rows))))
    assert "HashAggregate" in plan.rpartition("partial_min_by")[2].partition("Generate")[0]


def test_amounts_are_converted_by_the_rule_of_their_layout_only(credit_rows):
    assert "(layout#" in (plan := plan_of(credits.typed_lines(credit_rows).select("ae")))
    assert "= coded) THEN CASE WHEN RLIKE(translate(" in plan


def test_cells_are_trimmed_of_any_white_space_and_of_few_characters_in_ascii_lines(spark):
    cells = [("\t101\x1f", "\r7.50 ", "BG\n"), ("\u3000101\t", "\u00a07.50", "\u2003BG"), ("101", "7.50\u2028", "\x0bBG")]
    rows = credit_frame(spark, [credit_line("PLF_2024_v1_01.csv", i, programme=p, ae=ae, type_budget=b) for i, (p, ae, b) in enumerate(cells)])
    typed = credits.typed_lines(rows, to_sum=True).select("programme_code", "ae", "type_budget", "has_bad")
    assert [tuple(r) for r in typed.collect()] == [(101, Decimal("7.50"), "BG", False)] * 3
    assert "octet_length" in plan_of(typed)


def test_spending_by_lineage_sums_lines_by_programme_only(spark, credit_rows, tmp_path, monkeypatch):
    credit_rows.write.parquet(f"{tmp_path}/credit_rows.parquet")
    code = "array<struct<code:int,canonical_id:string,label:string>>"
    spark.createDataFrame([("move", 2024, [(101, None, None)], [(90, None, None)])], f"type string, year int, sources {code}, targets {code}").write.parquet(
        f"{tmp_path}/identity_events.parquet")
    summed_by, file_totals = [], credits.file_totals
    monkeypatch.setattr(credits, "file_totals", lambda lines, *codes: summed_by.append(codes) or file_totals(lines, *codes))
    assert [tuple(r) for r in api.lineage_spending(spark, str(tmp_path)).collect()] == [(90, 2024, "PLF", [101], Decimal("30.00"), Decimal("270.00"))]
    assert summed_by == [("programme_code",)]
