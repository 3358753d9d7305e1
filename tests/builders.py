"""Small hand-built raw tables for unit tests (all values made up for the tests)."""

from __future__ import annotations

import datetime

CREDIT_SCHEMA = (
    "source_file string, row_no bigint, received_at timestamp, annee int, exercice string, "
    "version int, layout string, annee_cell string, loi_cell string, type_budget string, "
    "mission_code string, mission_libelle string, programme string, programme_libelle string, "
    "action string, action_libelle string, sous_action string, sous_action_libelle string, "
    "categorie string, titre string, ae string, cp string, ae_fdc_adp string, cp_fdc_adp string, "
    "ministere string, ministere_nom string")
CREDIT_COLUMNS = [c.split()[0] for c in CREDIT_SCHEMA.split(", ")]

T0 = datetime.datetime(2024, 1, 1)


def credit_line(source_file: str, row_no: int, **cells) -> dict:
    """One raw credit line; the file name gives stage, year and version."""
    stage, year, version = source_file.split("_")[:3]
    layout = cells.pop("layout", "labelled")
    base = {c: None for c in CREDIT_COLUMNS}
    base.update(source_file=source_file, row_no=row_no,
                received_at=T0 + datetime.timedelta(hours=row_no), annee=int(year),
                exercice=stage, version=int(version[1:]), layout=layout,
                type_budget="BG", mission_code="AA", programme="101", titre="2",
                categorie="21", ae="100.00", cp="90.00")
    base.update(cells)
    return base


def credit_frame(spark, lines: list[dict]):
    return spark.createDataFrame([tuple(r[c] for c in CREDIT_COLUMNS) for r in lines],
                                 CREDIT_SCHEMA)


NOMENCLATURE_SCHEMA = ("source_file string, row_no bigint, annee int, type_ligne string, "
                       "type_budget string, code string, mission string, ministere string, "
                       "libelle string, libelle_abrege string, comment_fp string")


def nomenclature_frame(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, NOMENCLATURE_SCHEMA)
