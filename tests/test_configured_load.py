"""Loading delivered files by their specs, against a plain reading of the same files, and the stored table behind it."""

import csv
import io
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from fiscalspark import api
from fiscalspark.functions.cleaning import WHITESPACE_CHARS
from fiscalspark.operators.configured import AMOUNT_DETAILS, TARGETS
from tests.conftest import data_dir

COLUMN = "struct<name:string,source:string,type:string>"
SPECS = ("spec_id long, service long, annee int, exercice string, source_type string, file_pattern string, "
         f"columns array<{COLUMN}>, recodes array<struct<name:string,raw:string,value:string>>")
FILES = "file_id long, service long, annee int, exercice string, path string, encoding string, separator string, content binary"


def text_of(row):
    encoding = {None: None, "utf-8": "utf-8-sig", "utf-8-sig": "utf-8-sig", "latin-1": "latin-1"}[row["encoding"]]
    for one in [encoding] if encoding else ["utf-8-sig", "latin-1"]:
        try:
            return bytes(row["content"]).decode(one)
        except UnicodeDecodeError:
            continue


def converted(text, kind, dtype):
    """The value of a cell; raises if it has none."""
    if kind in ("float", "float_to_int") and text.lower().lstrip("+-") == "nan":
        return None
    if kind == "string":
        return text
    number = Decimal(text.replace(" ", "").replace(" ", "") if kind == "space_int" else text)
    if kind in ("integer", "space_int") and not text.replace(" ", "").replace(" ", "").lstrip("+-").isdigit():
        raise ValueError(text)
    return int(number) if dtype == "int" else number.quantize(Decimal("0.01"), ROUND_HALF_UP)


def plain_load(manifest, specs, files):
    for spec_id, file_id in manifest:
        spec, row = specs[spec_id], files[file_id]
        text = text_of(row) if row["content"] is not None and row["path"].lower().endswith(".csv") else None
        lines = [r for r in csv.reader(io.StringIO(text or "", newline=""), delimiter=row["separator"] or ";") if r]
        kept, bad = [], False
        for n, cells in enumerate(lines[1:], 1):
            by_header, out = dict(zip(lines[0], cells)), dict.fromkeys(TARGETS)
            for c in spec["columns"]:
                cell = (by_header.get(c["source"]) or "").strip(WHITESPACE_CHARS) or None
                cell = next((r["value"] for r in spec["recodes"] if (r["name"], r["raw"]) == (c["name"], cell)), cell)
                try:
                    out[c["name"]] = None if cell is None else converted(cell, c["type"], TARGETS[c["name"]])
                except (ValueError, ArithmeticError):
                    bad = True
            if out["type_budget"] or out["programme_code"]:
                bad |= out["type_budget"] not in (None, "BG", "BA", "CAS", "CCF")
                kept.append((n, out))
        with_ae = any(out["ae"] is not None for _, out in kept)
        for n, out in [] if bad else kept:
            out |= {} if with_ae else dict.fromkeys(AMOUNT_DETAILS)
            yield spec_id, n, file_id, spec["annee"], spec["exercice"], *out.values()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_load_equals_plain_reading(spark, folder):
    path = data_dir(folder)
    specs = {r["spec_id"]: r for r in spark.read.parquet(f"{path}/delivery_specs.parquet").collect()}
    files = {r["file_id"]: r for r in spark.read.parquet(f"{path}/credit_files.parquet").collect()}
    manifest = [(r["spec_id"], r["file_id"]) for r in api.source_manifest(spark, path).where("status = 'ok'").collect()]
    want = list(plain_load(manifest, specs, files))
    assert sorted(map(tuple, api.configured_load(spark, path).collect()), key=repr) == sorted(want, key=repr)
    assert len({r[0] for r in want}) > 5


def delivery(spark, contents, kind="float"):
    """One spec for each year in ``contents``, and its file."""
    columns = [("type_budget", "Type", "string"), ("programme_code", "Prog", "integer"), ("ae", "AE", kind), ("cp", "CP", "float")]
    specs = [(year, 1, year, "PLF", "csv", "{annee}.csv", columns, [("type_budget", "general", "BG")]) for year in contents]
    files = [(year, 1, year, "PLF", f"{year}.csv", None, None, f"Type;Prog;AE;CP\n{text}".encode()) for year, text in contents.items()]
    return spark.createDataFrame(specs, SPECS), spark.createDataFrame(files, FILES)


def stored(table):
    out = defaultdict(list)
    for r in table.rows().orderBy("row_no").collect():
        out[r["annee"]].append((r["type_budget"], r["programme_code"], r["ae"] and str(r["ae"]), r["cp"] and str(r["cp"])))
    return dict(out)
