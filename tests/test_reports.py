"""Reports over several linked tables, with records made up for the tests and
expected results written by hand."""

import json
from datetime import date, datetime, timedelta, timezone

from relink.plans import reports
from relink.sources.tables import BASE_FIELDS, EXTRACT_RUNS, LANDED_RECORDS

START = datetime(2026, 1, 10, tzinfo=timezone.utc)


def write_landing(spark, root, tables, records):
    """``tables``: fields (name, type) by table name; ``records``: table name,
    record id and cells, each landing a day after the one before."""
    declared = [
        ("b", "Base", 1, START, table, table, n, i, f"{table}{i}", name, kind, None, None)
        for n, (table, fields) in enumerate(tables.items()) for i, (name, kind) in enumerate(fields)
    ]
    landed = [
        (i, "b", table, record, START, at, at, f"page{i}", json.dumps(cells))
        for i, (table, record, cells) in enumerate(records) for at in [START + timedelta(days=i)]
    ]
    runs = [(i, "b", table, 1, START, START, "succeeded", None) for i, (table, _, _) in enumerate(records)]
    for name, rows, schema in (
        ("base_fields", declared, BASE_FIELDS), ("extract_runs", runs, EXTRACT_RUNS), ("landed_records", landed + landed[:2], LANDED_RECORDS)
    ):
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")


def test_revenue_counts_once_for_each_studio(spark, scratch):
    tables = {
        "Studios": [("Name", "singleLineText")],
        "Titles": [("Name", "singleLineText"), ("Studio", "multipleRecordLinks")],
        "Screenings": [("Name", "singleLineText"), ("Title", "multipleRecordLinks"), ("Starts At", "dateTime"), ("Revenue", "number")],
    }
    january, february = "2026-01-31T23:59:59.000Z", "2026-02-01T00:00:00.000Z"
    write_landing(spark, scratch, tables, [
        ("Screenings", "s1", {"Title": ["t2"], "Starts At": january, "Revenue": 99}),
        ("Studios", "A", {"Name": "Same"}), ("Studios", "B", {"Name": "Same"}), ("Studios", "C", {}),
        ("Titles", "t1", {"Studio": ["A", "A"]}), ("Titles", "t2", {"Studio": ["A", "B"]}),
        ("Titles", "t3", {"Studio": ["gone"]}), ("Titles", "t4", {"Studio": "A"}), ("Titles", "t5", {"Studio": ["C"]}),
        ("Screenings", "s1", {"Title": ["t1", "t1", "t2"], "Revenue": 10}),
        ("Screenings", "s2", {"Title": ["t3", "t4"], "Starts At": january, "Revenue": 5.5}),
        ("Screenings", "s3", {"Title": ["t1"], "Starts At": january, "Revenue": "7"}),
        ("Screenings", "s4", {"Title": ["t1"], "Starts At": "soon", "Revenue": 3}),
        ("Screenings", "s5", {"Starts At": january, "Revenue": 1}),
        ("Screenings", "s6", {"Title": ["t1", "t5"], "Starts At": february, "Revenue": 2}),
    ])
    got = {tuple(r) for r in reports.studio_revenue_report(spark, scratch).collect()}
    first, second = date(2026, 1, 1), date(2026, 2, 1)
    assert got == {
        (first, "A", "Same", 1, 10.0), (first, "B", "Same", 1, 10.0), (first, None, None, 2, 6.5),
        (second, "A", "Same", 1, 2.0), (second, "C", None, 1, 2.0),
    }


def test_attachments_are_listed_once_with_their_newest_address(spark, scratch):
    tables = {t: [("Name", "singleLineText"), ("Files", "multipleAttachments"), ("Notes", "singleLineText")] for t in ("One", "Two")}
    file = lambda id, url, **more: {"id": id, "url": url, **more}
    write_landing(spark, scratch, tables, [
        ("One", "r1", {"Files": [file("old", "u0"), file("x", "u1", size=1)]}),
        ("One", "r1", {"Files": [file("x", "u2", size=2, filename="f", type="t"), file("x", "u3"), {"url": "no id"}, "text", None]}),
        ("One", "r1", {"Name": "the files stay as they were"}),
        ("Two", "r1", {"Files": [file("y", None, size="big"), file("X", "u4")]}),
        ("One", "r2", {"Files": [file("y", "u5", filename=3)], "Notes": [file("z", "not an attachment field")]}),
        ("Two", "r3", {"Files": "x"}),
    ])
    got = {tuple(r) for r in reports.attachment_manifest(spark, scratch).collect()}
    assert got == {
        ("b", "x", "u2", "f", 2, "t", 1), ("b", "X", "u4", None, None, None, 1), ("b", "y", "u5", None, None, None, 2),
    }
