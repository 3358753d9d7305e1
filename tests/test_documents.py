"""Document classification by path (all paths made up for the tests)."""

from __future__ import annotations

import datetime

from fiscalspark.operators import documents

PATHS = {
    "BG/MSN/AB/PAP2025_BG_Voies_navigables_AB.pdf": ("MSN", "BG", "AB", None, "Voies navigables"),
    "BG/MSN/AB/FR_2025_PLF_BG_MSN_AB.pdf": ("MSN", "BG", "AB", None, None),
    "CAS/MSN/YA/PAP2025_CS_CAS_Phares_YA.pdf": ("MSN", "CAS", "YA", None, "CAS Phares"),
    "BG/PGM/120/FR_2025_PLF_AB_PGM_120.pdf": ("PGM", "BG", "AB", 120, None),
    "BG/PGM/999/FR_1999_PLR_AB_PGM_120.pdf": ("PGM", "BG", "AB", 120, None),
    "CAS/PGM/704/FR_2025_PLF_CAS_PGM_704.pdf": ("PGM", "CAS", "CAS", 704, None),
    "CCO/CCO/PAP2025_CS_CCO_Ateliers_publics.pdf": ("MSN", "CCO", None, None, "Ateliers publics"),
    "COM/COM/FR_2025_PLF_COM.pdf": ("MSN", "COM", None, None, "COM"),
    "BG/PGM/FR_2025_PLF_AB_PGM_120.pdf": None,
    "BG/PGM/120/notes.pdf": None,
}


def _frames(spark):
    ts = datetime.datetime(2025, 1, 1)
    files = spark.createDataFrame(
        [("PLF_2025", p, 2025, "PLF", "PAP", 10, ts) for p in PATHS],
        "root string, path string, annee int, exercice string, type_document string, "
        "size_bytes bigint, modified_at timestamp")
    specials = spark.createDataFrame(
        [("PAP2025_CS_CCO_Ateliers_publics.pdf", "CCO", None, None),
         ("FR_2025_PLF_COM.pdf", "COM", None, None)],
        "filename string, type_budget string, mission_code string, programme_code int")
    return files, specials


def test_path_rules(spark):
    files, specials = _frames(spark)
    got = {r.path: (r.niveau, r.type_budget, r.mission_code, r.programme_code, r.titre)
           for r in documents.candidates(files, specials).collect()}
    assert got == {p: v for p, v in PATHS.items() if v is not None}


def test_register_keeps_smallest_path_and_all_null_keys(spark):
    files, specials = _frames(spark)
    kept = {r.path for r in documents.register(files, specials).collect()}
    # Two PGM names give the same complete key: the smaller path stays.
    assert "BG/PGM/120/FR_2025_PLF_AB_PGM_120.pdf" in kept
    assert "BG/PGM/999/FR_1999_PLR_AB_PGM_120.pdf" not in kept
    # Mission documents have a NULL programme, so both shapes stay.
    assert {"BG/MSN/AB/PAP2025_BG_Voies_navigables_AB.pdf",
            "BG/MSN/AB/FR_2025_PLF_BG_MSN_AB.pdf"} <= kept
    summary = documents.load_summary(files, specials).first()
    assert (summary.found, summary.parsed, summary.unparsed, summary.msn, summary.pgm) == (
        10, 8, 2, 5, 3)
