"""Columns compared by value, against exact shares of distinct values."""

import json
from itertools import product

import pytest
from pyspark.sql import functions as F

from relink.functions.cells import parse_fields
from relink.operators.column_match import match_columns
from relink.plans.metadata import match_renamed_columns


def values(cell):
    if isinstance(cell, str):
        return {p for p in cell.replace("\t", " ").replace("\r", " ").replace("\n", " ").split(" ") if p}
    if isinstance(cell, list):
        return set().union(*map(values, cell))
    return {json.dumps(cell, separators=(",", ":"), sort_keys=True, ensure_ascii=False)}


def expected(stored, fresh):
    """Exact similarities of ``(table_id, fields)`` rows."""
    sides = []
    for rows in (stored, fresh):
        held = {}
        for table, fields in rows:
            for name, cell in fields.items():
                if cell is not None:
                    held.setdefault((table, name), set()).update(values(cell))
        sides.append(held)
    old, new = sides
    return {
        (t, a, b): ((t, a) not in new, (t, b) not in old, len(old[t, a] & new[t, b]) / max(1, len(old[t, a] | new[t, b])))
        for (t, a), (u, b) in product(old, new) if t == u
    }


def check(got, want):
    rows = {tuple(r)[:3]: tuple(r)[3:] for r in got.collect()}
    assert {k: v[:2] for k, v in rows.items()} == {k: v[:2] for k, v in want.items()}
    for k, v in want.items():
        assert rows[k][2] == pytest.approx(v[2], abs=0.05), k


def test_renamed_columns_share_their_values(spark):
    # Made-up records: "Note" became "Remark", and "Size" became text.
    stored = [("t", {"Note": f"line {i}\n\tÉté  {i * 7}", "Size": i, "Tags": ["a", f"b {i}", None, ["c"]], "Blank": "  "}) for i in range(300)]
    fresh = [("t", {"Remark": f"line {i} Été {i * 7}", "Size": str(i), "Other": {"id": i}, "Blank": "", "Gone": None}) for i in range(100, 400)]
    stored += [("only stored", {"x": 1}), ("t", {}), stored[0]]
    cells = lambda rows: spark.createDataFrame([(t, json.dumps(f)) for t, f in rows], "table_id string, fields_json string").select(
        "table_id", F.explode(parse_fields("fields_json")).alias("field_name", "value")).where(~F.is_variant_null("value"))
    got = match_columns(cells(stored), cells(fresh))
    check(got, expected(stored, fresh))
    pairs = {(r["stored_column"], r["fresh_column"]): r for r in got.collect()}
    assert pairs["Note", "Remark"]["similarity"] > 0.4 and pairs["Note", "Remark"]["stored_only"] and pairs["Note", "Remark"]["fresh_only"]
    assert pairs["Note", "Other"]["similarity"] == 0 and pairs["Blank", "Blank"]["similarity"] == 0


def test_landed_columns_match_exact_similarities(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/landed_records.parquet").join(spark.read.parquet(f"{sf0001}/extract_runs.parquet").select(
        "extract_id", "schema_version"), "extract_id").select("schema_version", "table_id", "fields_json").distinct().collect()
    side = lambda version: [(r["table_id"], json.loads(r["fields_json"])) for r in rows if r["schema_version"] == version]
    check(match_renamed_columns(spark, sf0001), expected(side(1), side(2)))
