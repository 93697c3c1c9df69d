"""Compaction of the landing against a plain reading of which rows are needed."""

import json

from pyspark.sql import functions as F

from relink.plans.upkeep import compact_landing, needed_rows
from relink.sources.tables import read_landed


def place(row):
    return row["extracted_at"], row["landed_at"], row["extract_id"], row["fields_json"]


def needed(rows):
    records = {}
    for row in set(rows):
        records.setdefault((row["table_id"], row["record_id"]), []).append(row)
    kept = set()
    for versions in records.values():
        versions.sort(key=place)
        kept |= {versions[0], versions[-1]}
        last = {}
        for row in versions:
            last.update({name: row for name, cell in json.loads(row["fields_json"]).items() if cell is not None})
        kept |= set(last.values())
    return kept


def test_only_needed_rows_stay(spark, sf0001):
    landed = read_landed(spark, sf0001)
    want = needed(landed.collect())
    got = compact_landing(spark, sf0001)
    rows = got.collect()
    assert got.columns == landed.columns and len(rows) == len(want) < landed.count() and set(rows) == want
    assert set(needed_rows(got).collect()) == want


def test_later_rows_join_a_compacted_landing(spark, sf0001):
    # A fifth of the records, landed in two parts that overlap in time.
    landed = read_landed(spark, sf0001).where(F.crc32("record_id") % 5 == 0)
    later = F.crc32("source_file") % 3 == 0
    first = needed_rows(landed.where(~later))
    both = needed_rows(first.unionByName(landed.where(later))).collect()
    assert len(both) == len(set(both)) and set(both) == needed(landed.collect())
