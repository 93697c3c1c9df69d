"""Jobs over small landing folders with hand-written rows and expected results.
All records are made up for the tests."""

import glob
import json
import os
import random
from dataclasses import replace
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from relink.operators.links import resolve_links
from relink.plans import bridges, graph, increments, publish, timeline, titles, upkeep
from relink.plans.context import Landing
from relink.plans.publish import published_rows
from relink.sources import snapshots as S
from relink.sources.tables import BASE_FIELDS, EXPORT_CONFIG, EXTRACT_RUNS, LANDED_RECORDS

START = datetime(2026, 1, 10, tzinfo=timezone.utc)


@pytest.fixture()
def landing(spark, scratch):
    """Writes a landing folder of one table, Titles, from its fields (id, name
    and type by schema version) and its records (id, schema version, cells).
    Records land one day after another; the run's number is its schema version."""

    def write(fields, records):
        declared = [
            ("b", "Base", version, START, "tT", "Titles", 0, i, fid, name, kind, "tT" if "Links" in kind else None, None)
            for version, columns in fields.items() for i, (fid, name, kind) in enumerate(columns)
        ]
        runs = [(v, "b", "tT", v, START, START, "succeeded", None) for v in fields]
        landed = [
            (version, "b", "tT", record, START, at, at, f"page{i}", cells if isinstance(cells, str) else json.dumps(cells))
            for i, (record, version, cells) in enumerate(records) for at in [START + timedelta(days=i)]
        ]
        for name, rows, schema in (
            ("export_config", [("b", "tT", "Titles", False, "upsert", "{base_id}/{table_id}", "json", None, None)], EXPORT_CONFIG),
            ("base_fields", declared, BASE_FIELDS), ("extract_runs", runs, EXTRACT_RUNS), ("landed_records", landed, LANDED_RECORDS)
        ):
            spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
        return scratch

    return write


NAMED = {1: [("f0", "Title", "singleLineText"), ("f1", "Size", "number"), ("f2", "Next", "multipleRecordLinks")]}


def test_fields_that_swap_names_keep_their_values(spark, landing):
    root = landing(
        {
            1: [("f0", "Title", "singleLineText"), ("f1", "Notes", "singleLineText"), ("f2", "Summary", "singleLineText")],
            2: [("f0", "Title", "singleLineText"), ("f1", "Summary", "singleLineText"), ("f2", "Notes", "singleLineText")],
        },
        [("r1", 1, {"Notes": "mine", "Summary": "other"}), ("r2", 1, {"Summary": "other"}), ("r2", 2, {"Summary": "mine", "Notes": "other"}),
         ("r3", 1, {"Summary": "other"})],
    )
    got = {r.record_id: r.summary for r in titles.migrate_renamed_fields(spark, root).collect()}
    assert got == {"r1": "mine", "r2": "mine", "r3": None}


def test_fanout_quantiles_of_known_lengths(spark, landing):
    root = landing(NAMED, [(f"r{n}", 1, {"Next": ["r1"] * n}) for n in range(1, 11)] + [("none", 1, {"Title": "x"})])
    assert [tuple(r) for r in graph.link_fanout_quantiles(spark, root).collect()] == [("tT", "Next", 10, 5, 9, 10, 10)]


def test_records_without_links_spread_over_the_label_join(spark):
    rows = [(f"r{i}", None if i % 2 else [], i) for i in range(50)] + [("x", ["a", None, "x", "a"], 99)]
    df = spark.createDataFrame(rows, "record_id string, cast array<string>, n int")
    lookup = spark.createDataFrame([("t", "a", "Anna"), ("t", "x", "self"), ("t", "r1", "r")], "table_id string, record_id string, label string")
    got = {r.record_id: (r.cast, r.n) for r in resolve_links(df, "record_id", {"cast": "t"}, lookup).collect()}
    assert got == {r: ([], n) for r, _, n in rows[:-1]} | {"x": (["Anna", None, "self", "Anna"], 99)}


def published(ld, report):
    return {(r.record_id, r.column): json.loads(r.value) for r in published_rows(ld, report).collect()}


def test_increments_follow_version_order_and_new_labels(spark, landing, scratch):
    root = landing(NAMED, [
        ("a", 1, {"Title": "A", "Next": ["b", "c"]}), ("b", 1, {"Title": "old", "Size": 1}), ("b", 1, {"Title": "new"}), ("c", 1, {"Title": "C"}),
    ])
    ld, day = Landing(spark, root), lambda n: START + timedelta(days=n)
    after = lambda until: published(ld, increments.export_increment(ld, f"{scratch}/out", until))

    first = after(day(2))
    assert first == {("a", "title"): "A", ("a", "next"): ["old", None], ("b", "title"): "old", ("b", "size"): 1, ("b", "next"): []}
    last = after(None)
    assert last == first | {("a", "next"): ["new", "C"], ("b", "title"): "new", ("c", "title"): "C", ("c", "next"): []}
    versions = len(S.version_dirs(spark, f"{scratch}/out/b/tT"))
    assert after(None) == last and len(S.version_dirs(spark, f"{scratch}/out/b/tT")) == versions


def test_increments_take_late_pages_and_touch_only_their_buckets(spark, landing, scratch):
    """A page that lands in the moment the last run ended is taken by the next one."""
    root = landing(NAMED, [(f"r{i}", 1, {"Title": str(i)}) for i in range(40)])
    ld, out = Landing(spark, root), f"{scratch}/out"
    increments.export_increment(ld, out)
    last = ld.landed.orderBy(F.desc("landed_at")).limit(1)
    late = last.withColumn("record_id", F.lit("late")).withColumn("fields_json", F.lit('{"Title": "late"}'))
    early = late.withColumn("extracted_at", F.col("extracted_at") - F.expr("interval 90 days")).withColumn("record_id", F.lit("r1"))
    more = Landing(spark, root, ld.landed.unionByName(late).unionByName(early))
    rows = published(more, increments.export_increment(more, out))
    assert rows["late", "title"] == "late" and rows["r1", "title"] == "1" and len(rows) == 2 * 41
    newest = S.latest_version(spark, f"{out}/_state", ("current", "schema"))
    assert len(S.list_dir(spark, f"{newest}/cells/t=tT")) <= 4  # two folders, a marker and perhaps its checksum


def test_increments_join_worn_link_parts_and_survive_a_stop(spark, landing, scratch, monkeypatch):
    root = landing(NAMED, [("hub", 1, {"Title": "v0"}), *((f"r{i}", 1, {"Title": str(i), "Next": ["hub"]}) for i in range(4)), ("hub", 1, {"Title": "v1"})])
    monkeypatch.setattr(increments, "MOST_PARTS", 2)
    ld, out = Landing(spark, root), f"{scratch}/out"
    for day in range(1, 6):
        increments.export_increment(ld, out, START + timedelta(days=day))
    with monkeypatch.context() as stopped:
        stopped.setattr(increments.StoredState, "complete", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            increments.export_increment(ld, out)
    rows = published(ld, increments.export_increment(ld, out))
    assert [rows[f"r{i}", "next"] for i in range(4)] == [["v1"]] * 4


def test_increments_store_landed_text_once(spark, landing, scratch):
    draw = random.Random(5)
    rows = [(f"r{i}", 1, {"Title": f"{draw.getrandbits(8000):x}"}) for i in range(100)]
    increments.export_increment(Landing(spark, landing(NAMED, rows)), f"{scratch}/out")
    stored = sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(f"{scratch}/out/_state") for f in files)
    assert stored < 1.5 * sum(len(r[2]["Title"]) for r in rows)


def test_increments_reduce_frequent_records_alike(spark, landing, scratch, monkeypatch):
    versions = [{"Title": "A"}, {"Size": 1}, {"Title": "B", "Size": None}, {"Next": ["r"]}, {"Size": 2}, {"Next": ["s", "r"]}, {"Title": None}]
    ld = Landing(spark, landing(NAMED, [*(("r", 1, v) for v in versions), ("s", 1, {"Title": "S"}), ("s", 1, {"Size": 3})]))
    same = ld.landed.withColumns({c: F.lit(START) for c in ("extracted_at", "landed_at")})  # then the text decides
    for i, rows in enumerate((ld.landed, same)):
        ld, found = Landing(spark, ld.root, rows), []
        for most in (1000, 2):
            monkeypatch.setattr(increments, "FREQUENT", most)
            out = f"{scratch}/{i}-{most}"
            increments.export_increment(ld, out, START + timedelta(days=4))
            found.append(published(ld, increments.export_increment(ld, out)))
        full = published(ld, publish.export_upsert_run(ld, f"{scratch}/{i}-full"))
        assert found == [full, full]


def test_cells_of_a_field_that_became_a_link_are_kept(spark, landing, scratch):
    root = landing(
        {1: [("f0", "Title", "singleLineText"), ("f1", "Team", "singleLineText")], 2: [("f0", "Title", "singleLineText"), ("f1", "Team", "multipleRecordLinks")]},
        [("a", 1, {"Title": "A", "Team": "Red"}), ("b", 1, {"Title": "B", "Team": "Blue"}), ("b", 2, {"Title": "B", "Team": ["a", "x"]})],
    )
    rows = {(r.record_id, r.column): json.loads(r.value) for r in publish.export_upsert(spark, root).collect()}
    assert rows == {("a", "title"): "A", ("a", "team"): "Red", ("b", "title"): "B", ("b", "team"): ["A", None]}


def test_history_has_one_span_for_each_state(spark, landing, scratch):
    root = landing(NAMED, [
        ("r", 1, "{}"), ("r", 1, '{"Size": 100000}'), ("r", 1, '{"Size": 1e5, "Title": null}'), ("r", 1, '{"Title": "a \\"1.50\\" b"}'),
        ("r", 1, '{"Next": [1.50, "1.50"]}'), ("r", 1, '{"Next": [1.5, "1.50"]}'), ("r", 1, '{"Next": [1.5, "1.5"]}'), ("s", 1, '{"Title": "s"}'),
    ])
    got = [(r.record_id, (r.valid_from.astimezone(timezone.utc) - START).days, r.valid_to and (r.valid_to.astimezone(timezone.utc) - START).days, json.loads(r.fields))
           for r in timeline.export_history(spark, root).orderBy("record_id", "valid_from").collect()]
    titled = {"Size": 100000, "Title": 'a "1.50" b'}
    assert got == [
        ("r", 0, 1, {}), ("r", 1, 3, {"Size": 100000}), ("r", 3, 4, titled), ("r", 4, 6, titled | {"Next": [1.5, "1.50"]}),
        ("r", 6, None, titled | {"Next": [1.5, "1.5"]}), ("s", 7, None, {"Title": "s"}),
    ]


@pytest.mark.parametrize("many", [1, 10_000])
def test_history_moves_landed_rows_once(spark, landing, monkeypatch, many):
    monkeypatch.setattr(timeline, "MANY_ROWS", many)
    root = landing(NAMED, [
        ("r", 1, {"Title": "a"}), ("s", 1, {}), ("r", 1, {"Size": 1}), ("r", 1, {"Title": "a", "Size": 1.0}), ("r", 1, {"Title": "b"}),
    ])
    day = lambda n: START + timedelta(days=n)
    spans = timeline.record_spans(Landing(spark, root))
    got = {(r.record_id, r.valid_from.astimezone(timezone.utc), r.valid_to and r.valid_to.astimezone(timezone.utc),
            tuple(sorted(json.loads(r.fields).items()))) for r in spans.collect()}
    assert got == {
        ("r", day(0), day(2), (("Title", "a"),)), ("r", day(2), day(4), (("Size", 1), ("Title", "a"))),
        ("r", day(4), None, (("Size", 1), ("Title", "b"))), ("s", day(1), None, ()),
    }
    # Whole rows are dealt once for the states; all that is dealt besides comes from records that are cut.
    moved = [line for line in spans._jdf.queryExecution().optimizedPlan().toString().splitlines() if "RepartitionByExpression" in line]
    assert moved and all("hour" in line for line in moved)


def test_cleanup_leaves_the_last_complete_snapshot_and_foreign_files(spark, landing, scratch, monkeypatch):
    root = landing(NAMED, [("a", 1, {"Title": "A"}), ("b", 1, {"Title": "B"}), ("c", 1, {"Title": "C"})])
    table = f"{scratch}/out/b/tT"
    S.write_csv_snapshot(spark.range(1), table)
    monkeypatch.setattr(S, "_written", set())  # as if another process had written it
    cuts = (START + timedelta(days=1), START + timedelta(days=2))
    rows = upkeep.snapshot_cleanup(spark, root, f"{scratch}/out", cuts).collect()
    assert sorted(r.records for r in rows) == [1, 2] and sorted(S.list_dir(spark, table)) == ["v=000001", "v=000003"]
    assert upkeep.remove_superseded_snapshots(Landing(spark, root), f"{scratch}/out") == []


@pytest.mark.parametrize("chunk", [2, 1000])
def test_bridge_rows_are_all_combinations(spark, chunk):
    rows = [("r", "x", ["a", "b", "b"], [1, None]), ("s", None, None, []), ("t", "y", ["c"], [7, 8, 9])]
    df = spark.createDataFrame(rows, "record_id string, `a label` string, `p.q` array<string>, n array<int>")
    got = sorted(map(tuple, bridges.combinations(df, ["p.q", "n"], chunk).collect()), key=repr)
    assert got == sorted(((r, label, p, n) for r, label, ps, ns in rows for p in ps or [None] for n in ns or [None]), key=repr)


def test_stored_bridge_is_much_smaller_than_its_text(spark, landing, scratch):
    text, tags = "A title that stands in every combination", [f"tag {i}" for i in range(60)]
    root = landing(
        {1: [("f0", "Title", "singleLineText"), ("f1", "Tags", "multipleSelects"), ("f2", "Moods", "multipleSelects")]},
        [("r", 1, {"Title": text, "Tags": tags, "Moods": tags})],
    )
    ld = Landing(spark, root)
    ld.export_config = [replace(c, is_fact=True) for c in ld.export_config]
    table, label = bridges.export_bridges_run(ld, f"{scratch}/out", "bridge_" + os.path.basename(scratch).replace("-", "_").lower())["tT"]
    assert spark.table(table).where(F.col(label) == text).distinct().count() == 3600
    stored = sum(os.path.getsize(f) for f in glob.glob(f"{scratch}/out/b/JSON/Titles_JOIN.json/v=000001/data/part-*"))
    assert 0 < stored < 3600 * len(text) / 5
