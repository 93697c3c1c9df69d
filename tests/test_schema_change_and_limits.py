"""Hand-written rows with expected results for schema changes, odd names, late
arrivals and values at the edge of a format."""

import uuid
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from relink.functions import render
from relink.operators import merge
from relink.operators.components import component_roots
from relink.operators.versions import VORDER, state
from relink.sources import snapshots as S
from relink.sources.tables import LANDED_COLUMNS
from relink.streaming.landed_stream import append_distinct


def test_field_names_with_dots(spark):
    v = spark.sql("select * from values ('r', 1, '5'), ('r', 2, null) t(record_id, o, seats)").withColumnRenamed("o", VORDER)
    for policy, want in (("upsert", "5"), ("insert_only", "5")):
        row = state(v, {"No. of Seats": F.col("seats"), "a`b": F.col("seats")}, policy).first()
        assert (row["No. of Seats"], row["a`b"]) == (want, want)


def test_insert_only_merge_after_a_schema_change(spark):
    old = spark.createDataFrame([("a", 90, "red", "gone")], "record_id string, runtime long, team string, old string")
    new = spark.createDataFrame(
        [("a", "91", ["blue"], 1), ("b", "2 h", ["red", "blue"], 2)], "record_id string, runtime string, team array<string>, added int")
    rows = merge.merge_insert_only(*merge.align_types(old, new)).orderBy("record_id").collect()
    assert [r.asDict() for r in rows] == [
        {"record_id": "a", "runtime": "90", "team": ["red"], "old": "gone", "added": None},
        {"record_id": "b", "runtime": "2 h", "team": ["red", "blue"], "old": None, "added": 2},
    ]


def test_text_like_the_null_marker_survives_csv(spark, scratch):
    texts = ["\\N", "\\\\N", "\\\\\\N", "N", "", " \\N", None]
    S.write_csv_snapshot(spark.createDataFrame(list(enumerate(texts)), "i int, t string"), f"{scratch}/snap")
    assert [r.t for r in S.read_csv_snapshot(spark, f"{scratch}/snap").orderBy("i").collect()] == texts


def test_a_failed_load_leaves_the_old_rows(spark, scratch):
    database = f"load_{uuid.uuid4().hex[:8]}"
    S.ensure_database(spark, database, f"{scratch}/{database}.db")
    spark.range(5).select(F.col("id").alias("n")).write.saveAsTable(f"{database}.t")
    spark.createDataFrame([('{"n": 8.5}',), ('{"n": "x7"}',)], "value string").write.text(f"{scratch}/bad")
    spark.createDataFrame([('{"n": 8}',)], "value string").write.text(f"{scratch}/good")
    before = spark.table(f"{database}.t")
    with pytest.raises(Exception, match="MALFORMED|malformed|FAILFAST"):
        S.load_table_truncate(spark, database, "t", f"{scratch}/bad")
    assert spark.table(f"{database}.t").count() == 5
    S.load_table_truncate(spark, database, "t", f"{scratch}/good")
    assert [r.n for r in spark.table(f"{database}.t").collect()] == [8]
    assert before.count() == 5  # a reader of the old rows can finish


def test_tables_are_replaced_by_frames_that_read_them(spark, scratch):
    database = f"load_{uuid.uuid4().hex[:8]}"
    S.ensure_database(spark, database, f"{scratch}/{database}.db")
    read = lambda: [r.asDict() for r in S.read_named_table(spark, database, "t").orderBy("a b").collect()]
    assert S.read_named_table(spark, database, "t") is None
    S.write_named_table(spark.createDataFrame([(1,), (2,)], "`a b` int"), database, "t")
    S.write_named_table(spark.table(f"{database}.t").where("`a b` > 1").withColumn("new.one", F.array(F.lit("x"))), database, "t")
    assert read() == [{"a b": 2, "new.one": ["x"]}]
    S.write_named_table(spark.table(f"{database}.t").select(F.col("a b").cast("string")), database, "t")
    assert read() == [{"a b": "2"}]
    spark.sql(f"alter table {database}.t rename to {database}.t{S.NEXT}")  # as a change of columns stopped half way leaves it
    assert read() == [{"a b": "2"}]


@pytest.mark.parametrize("number, text", [
    ("1e30", "1" + "0" * 30), ("1e-15", "0." + "0" * 14 + "1"), ("-2.50", "-2.5"), ("-0.0", "0"), ("100000", "100000"), ("1.5e3", "1500"),
])
def test_numbers_without_exponent(spark, number, text):
    row = spark.range(1).select(F.parse_json(F.lit(number)).alias("v")).select(
        render.plain_number(F.col("v")), render.plain_number(F.col("v"), ",")).first()
    assert tuple(row) == (text, text.replace(".", ","))


def test_unknown_locale_is_an_error():
    assert render.locale("DE-de").decimal_mark == "," and render.locale(None) == render.locale("en-ie")
    with pytest.raises(ValueError, match="xx-yy"):
        render.locale("xx-yy")


def test_late_first_arrivals_are_kept_and_copies_dropped(spark, scratch):
    start = datetime(2026, 1, 10)
    def rows(*numbers):
        return spark.createDataFrame(
            [(n, "b", "t", f"r{n}", start, start, start - timedelta(days=n), "f", "{}") for n in numbers],
            "extract_id long, base_id string, table_id string, record_id string, created_time timestamp, "
            "extracted_at timestamp, landed_at timestamp, source_file string, fields_json string").select(*LANDED_COLUMNS)
    table = f"{scratch}/table"
    append_distinct(rows(0, 1, 1), 0, table)
    append_distinct(rows(1, 5, 0, 9), 1, table)
    append_distinct(rows(1, 5, 0, 9), 1, table)  # the epoch is repeated after a stop
    append_distinct(rows(9, 2), 2, table)
    assert sorted(r.extract_id for r in spark.read.parquet(table).collect()) == [0, 1, 2, 5, 9]


def test_components_of_long_chains_cycles_and_hubs(spark):
    chain = [(i, i + 1) if i % 3 else (i + 1, i) for i in range(3000)]
    edges = [*chain, (5000, 5001), (5001, 5002), (5002, 5000), (6000, 6000), *((7000, 7000 + i) for i in range(200))]
    got = {r.node: r.root for r in component_roots(spark.createDataFrame(edges, "a long, b long")).collect()}
    want = {i: 0 for i in range(1, 3001)} | {5001: 5000, 5002: 5000} | {7000 + i: 7000 for i in range(1, 200)}
    assert got == want
