"""Operators on small frames built by the tests (ids and texts made up)."""

import datetime as dt
import random

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from relink.functions import cells as C
from relink.functions.names import NameCollisionError, normalize_name, normalized_names
from relink.functions.render import locale, render
from relink.operators import links as L
from relink.operators import merge as M
from relink.operators.sequence import as_of_last, with_previous
from relink.operators.versions import VORDER, insert_only_state, upsert_state, versions
from relink.plans.titles import explode_bridge_frame
from relink.sources import snapshots as S
from relink.sources.tables import LANDED_RECORDS

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def landed(spark, rows):
    """rows: (table_id, record_id, minutes after T0, fields_json[, extract_id])."""
    out = []
    for r in rows:
        table, rec, minute, fj = r[:4]
        ext = r[4] if len(r) > 4 else 1
        t = T0 + dt.timedelta(minutes=minute)
        out.append((ext, "app1", table, rec, T0, t, t + dt.timedelta(minutes=1), "page-1.json", fj))
    return spark.createDataFrame(out, LANDED_RECORDS)


def test_kinds_and_typed_cells(spark):
    df = spark.createDataFrame(
        [('{"s": "007", "i": 7, "d": 1116.00, "b": true, "a": ["x", null], "o": {"k": 1}, "n": null}',)],
        "j string",
    )
    m = C.parse_fields("j")
    row = df.select(
        *[C.kind(C.cell(m, k)).alias(k) for k in "sidbaon"],
        C.as_integer(C.cell(m, "s")).alias("s_int"),
        C.as_text(C.cell(m, "s")).alias("s_text"),
        C.as_text_or_number(C.cell(m, "d")).alias("d_text"),
        C.as_string_array(C.cell(m, "a")).alias("arr"),
    ).first()
    assert (row.s, row.i, row.d, row.b, row.a, row.o, row.n) == (
        "string", "integer", "decimal", "boolean", "array", "object", None)
    assert row.s_int is None and row.s_text == "007"
    assert row.d_text == "1116"
    assert row.arr == ["x", None]


def test_two_link_fields_share_a_target_table(spark):
    # The same place is both start and end; another table has an equal id.
    trips = spark.createDataFrame(
        [(7, ["north"], ["south", "north"], 2.5), (8, None, ["north"], None)],
        "trip int, start array<string>, stops array<string>, hours double",
    )
    labels = spark.createDataFrame(
        [("place", "north", "North Pier"), ("place", "south", "South Gate"), ("crew", "north", "wrong table")],
        "table_id string, record_id string, label string",
    )
    out = L.resolve_links(trips, "trip", {"start": "place", "stops": "place"}, labels).orderBy("trip").collect()
    assert [tuple(r) for r in out] == [
        (7, ["North Pier"], ["South Gate", "North Pier"], 2.5), (8, [], ["North Pier"], None),
    ]


def test_resolve_links_edge_cases(spark):
    people = landed(spark, [
        ("P", "p0", 0, "{}"), ("P", "p1", 0, '{"Name": "Ash"}'), ("P", "p2", 0, '{"Name": "Robin"}'),
        ("P", "p2", 5, '{"Name": null}'),  # a cleared label keeps the last non-null one
    ])
    lookup = L.labels(versions(people), {"P": ["Name"]}, "upsert")
    cases = spark.createDataFrame(
        [("a", ["p2", "p1"]), ("b", ["p1", "p1"]), ("c", ["p1", "p9", "p2"]), ("d", ["p0"]), ("e", []), ("f", None)],
        "record_id string, cast array<string>",
    )
    got = {r.record_id: r.cast for r in L.resolve_links(cases, "record_id", {"cast": "P"}, lookup).collect()}
    assert got == {
        "a": ["Robin", "Ash"], "b": ["Ash", "Ash"], "c": ["Ash", None, "Robin"],
        "d": [None], "e": [], "f": [],
    }


def test_versions_drop_copies_and_order_ties(spark):
    rows = [
        ("T", "r1", 0, '{"a": 1}'), ("T", "r1", 0, '{"a": 1}'),  # a page landed twice
        ("T", "r1", 10, '{"a": 3}'), ("T", "r1", 10, '{"a": 2}'),  # same times, text decides
    ]
    v = versions(landed(spark, rows))
    assert v.count() == 3
    st = upsert_state(v.withColumn("_f", C.parse_fields("fields_json")), {"a": C.cell(F.col("_f"), "a")})
    assert st.select(C.as_integer(F.col("a"))).first()[0] == 3
    first = insert_only_state(v.withColumn("_f", C.parse_fields("fields_json")), {"a": C.cell(F.col("_f"), "a")})
    assert first.select(C.as_integer(F.col("a"))).first()[0] == 1


def test_upsert_state_matches_brute_force_with_a_hot_record(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(400):
        rec = "hot" if rnd.random() < 0.4 else f"r{rnd.randrange(20)}"
        cells = {}
        if rnd.random() < 0.7:
            cells["x"] = rnd.choice([None, rnd.randrange(5)])
        if rnd.random() < 0.5:
            cells["y"] = rnd.choice(["a", "b", None])
        import json
        rows.append(("T", rec, rnd.randrange(0, 5000), json.dumps(cells)))
    v = versions(landed(spark, rows)).withColumn("_f", C.parse_fields("fields_json"))
    st = upsert_state(v, {"x": C.cell(F.col("_f"), "x"), "y": C.cell(F.col("_f"), "y")})
    got = {r.record_id: (r.x, r.y) for r in st.select("record_id", F.to_json("x").alias("x"), F.to_json("y").alias("y")).collect()}
    import json
    want = {}
    ordered = sorted(set(rows), key=lambda r: (r[2], r[2], 1, r[3]))
    for _, rec, _, fj in ordered:
        cur = want.setdefault(rec, [None, None])
        d = json.loads(fj)
        for i, k in enumerate("xy"):
            if d.get(k) is not None:
                cur[i] = json.dumps(d[k])
    assert got == {k: tuple(v) for k, v in want.items()}


def test_with_previous_equals_plain_lag(spark):
    rnd = random.Random(3)
    rows = [("T", "hot" if rnd.random() < 0.5 else f"r{rnd.randrange(5)}", rnd.randrange(0, 600), f'{{"n": {i}}}')
            for i in range(300)]
    v = versions(landed(spark, rows))
    got = with_previous(v, ["table_id", "record_id"], ["fields_json"], bucket_unit="hour")
    w = Window.partitionBy("table_id", "record_id").orderBy(VORDER)
    want = v.withColumn("prev_fields_json", F.lag("fields_json").over(w))
    cols = ["record_id", "fields_json", "prev_fields_json"]
    assert sorted(got.select(cols).collect()) == sorted(want.select(cols).collect())


def test_as_of_last_matches_brute_force(spark):
    rnd = random.Random(11)
    events = [("k1" if rnd.random() < 0.7 else "k2", T0 + dt.timedelta(minutes=rnd.randrange(0, 900)), i, f"L{i}")
              for i in range(120)]
    probes = [("k1" if rnd.random() < 0.7 else "k3", T0 + dt.timedelta(minutes=rnd.randrange(0, 900)), j)
              for j in range(80)]
    ev = spark.createDataFrame(events, "k string, t timestamp, o int, v string")
    pr = spark.createDataFrame(probes, "k string, t timestamp, pid int")
    got = {r.pid: r.v for r in as_of_last(ev, pr, "k", "t", "o", "v").collect()}
    want = {}
    for k, t, pid in probes:
        cands = [e for e in events if e[0] == k and e[1] <= t]
        want[pid] = max(cands, key=lambda e: (e[1], e[2]))[3] if cands else None
    assert got == want


def test_merge_truth_table(spark):
    snap = spark.createDataFrame(
        [("r1", 1, "a"), ("r2", 2, "b"), ("r3", 3, "c"), ("r4", None, "d")], "record_id string, qty bigint, legacy string"
    )
    ext = spark.createDataFrame(
        [("r1", 10, "red"), ("r2", None, "blue"), ("r4", 4, None), ("r5", 5, "green")],
        "record_id string, qty bigint, color string",
    )
    ins = {r.record_id: (r.qty, r.legacy, r.color) for r in M.merge_insert_only(snap, ext).collect()}
    assert ins == {"r1": (1, "a", None), "r2": (2, "b", None), "r3": (3, "c", None), "r4": (None, "d", None),
                   "r5": (5, None, "green")}
    ups = {r.record_id: (r.qty, r.legacy, r.color) for r in M.merge_upsert(snap, ext).collect()}
    assert ups == {"r1": (10, "a", "red"), "r2": (2, "b", "blue"), "r3": (3, "c", None), "r4": (4, "d", None),
                   "r5": (5, None, "green")}
    again = M.merge_upsert(M.merge_upsert(snap, ext), ext)
    assert sorted(again.collect()) == sorted(M.merge_upsert(snap, ext).collect())


def test_insert_only_merge_keeps_every_bridge_row(spark):
    old = spark.createDataFrame([("m1", "a"), ("m1", "b")], "record_id string, v string")
    new = spark.createDataFrame([("m1", "z"), ("m2", "c"), ("m2", "d")], "record_id string, v string")
    assert sorted(tuple(r) for r in M.merge_insert_only(old, new).collect()) == [
        ("m1", "a"), ("m1", "b"), ("m2", "c"), ("m2", "d")]


def test_explode_bridge_is_the_product(spark):
    b = spark.createDataFrame(
        [("m1", "Alpha", ["Robin", "Ash"], ["drama", "noir"]), ("m2", "Beta", ["Ash"], None), ("m3", "Gamma", [], None)],
        "record_id string, Title string, Cast array<string>, Genres array<string>",
    )
    rows = explode_bridge_frame(b, ["Cast", "Genres"]).collect()
    assert len(rows) == 6
    assert sorted((r.record_id, r.Cast, r.Genres) for r in rows if r.record_id == "m3") == [("m3", None, None)]


def test_csv_snapshot_keeps_text(spark, scratch):
    vals = ["007", "NA", " pad ", 'a,"b"', "l1\nl2", "c\r\nd", "back\\slash", "é漢", "", None]
    df = spark.createDataFrame([(i, v, [v, None]) for i, v in enumerate(vals)], "i int, v string, arr array<string>")
    dest = f"{scratch}/snap"
    S.write_csv_snapshot(df, dest)
    back = S.read_csv_snapshot(spark, dest)
    assert back.schema == df.schema
    assert sorted(back.collect()) == sorted(df.collect())


def test_incomplete_version_is_never_read(spark, scratch):
    dest = f"{scratch}/snap"
    a = spark.createDataFrame([(1,)], "i int")
    S.write_csv_snapshot(a, dest)
    S.write_csv_data(spark.createDataFrame([(2,)], "i int"), S.next_version_dir(spark, dest))
    assert [r.i for r in S.read_csv_snapshot(spark, dest).collect()] == [1]
    S.write_csv_snapshot(spark.createDataFrame([(3,)], "i int"), dest)
    assert [r.i for r in S.read_csv_snapshot(spark, dest).collect()] == [3]


def test_ndjson_snapshot_keeps_null_columns(spark, scratch):
    df = spark.createDataFrame([("r1", None, [{"id": "a", "size": 3}])], "record_id string, notes string, photos array<struct<id:string,size:bigint>>")
    v = S.write_ndjson_snapshot(df, f"{scratch}/nd")
    back = S.read_ndjson_version(spark, v)
    assert back.schema == df.schema and back.collect() == df.collect()


def test_name_rules():
    assert normalize_name("Author(s)") == "author(s)"
    assert normalize_name("Runtime (min)") == "runtime_(min)"
    try:
        normalized_names("Observers", ["First Name", "first_name", "Record ID"])
    except NameCollisionError as e:
        assert "first_name" in str(e) and "record_id" in str(e)
    else:
        raise AssertionError("collision not reported")


def test_render_en_ie(spark):
    df = spark.createDataFrame(
        [("dateTime", '"2024-01-01T00:00:07.000Z"'), ("dateTime", '"2024-07-01T12:00:00.000Z"'),
         ("date", '"2024-03-05"'), ("number", "1116.50"), ("number", "-0.0"), ("number", "1e5"),
         ("checkbox", "true"), ("multipleSelects", '["a", "b"]'), ("multipleSelects", '"bare"'),
         ("formula", '{"error": "#ERROR!"}'), ("multipleAttachments", '[{"filename": "p.jpg", "url": "u"}]')],
        "t string, j string",
    )
    out = [r[0] for r in df.select(render(F.col("t"), F.parse_json("j"), locale("en-ie"), "America/New_York")).collect()]
    assert out == ["31/12/2023 19:00", "1/7/2024 08:00", "5/3/2024", "1116.5", "0", "100000", "checked",
                   "a, b", "bare", "#ERROR!", "p.jpg (u)"]


def test_plans_have_no_python_udf_or_cartesian_product(spark):
    people = landed(spark, [("P", "p1", 0, '{"Name": "Ash"}')])
    lookup = L.labels(versions(people), {"P": ["Name"]})
    df = spark.createDataFrame([("a", ["p1"])], "record_id string, cast array<string>")
    plan = L.resolve_links(df, "record_id", {"cast": "P"}, lookup)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "CartesianProduct" not in plan


def test_utc_day_and_hour_ignore_the_session_zone(spark):
    from relink.functions.times import utc_day, utc_hour

    ts = dt.datetime(2026, 1, 2, 1, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        day, hour = df.select(utc_day(F.col("t")), F.unix_micros(utc_hour(F.col("t")))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert day == dt.date(2026, 1, 2)
    assert hour == int(dt.datetime(2026, 1, 2, 1, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000


def walk_brute_force(nxt):
    out = {}
    for start in nxt:
        cur, seen, depth, cyclic = start, {start}, 0, False
        while True:
            n = nxt.get(cur)
            if n is None:
                break
            if n in seen:
                cyclic = True
                break
            seen.add(n)
            cur, depth = n, depth + 1
        out[start] = (cur, depth, cyclic)
    return out


def test_walks_by_doubling_match_brute_force(spark):
    from relink.plans.graph import walk_first_links

    nxt = {}
    for i in range(40):  # a long chain ending at c39
        nxt[f"c{i:02d}"] = f"c{i + 1:02d}" if i < 39 else None
    for i in range(7):  # a cycle of seven with a tail of five
        nxt[f"y{i}"] = f"y{(i + 1) % 7}"
    for i in range(5):
        nxt[f"t{i}"] = f"t{i + 1}" if i < 4 else "y3"
    nxt["self"] = "self"
    nxt["lone"] = None
    nxt["into_chain"] = "c30"
    rows = [(k, v) for k, v in nxt.items()]
    got = {r.id: (r.root_id, r.depth, r.cyclic)
           for r in walk_first_links(spark.createDataFrame(rows, "id string, next_id string")).collect()}
    assert got == walk_brute_force(nxt)


def test_components_on_a_long_path_and_a_star(spark):
    from relink.plans.graph import connected_components

    path = [f"p{i:03d}" for i in range(120)]
    star = ["hub"] + [f"s{i:02d}" for i in range(30)]
    nodes = spark.createDataFrame([((n, "T"),) for n in path + star + ["alone"]],
                                  "node struct<record_id:string,table_id:string>")
    # the path is linked in a shuffled order of ids, the star through a hub
    pairs = [((path[i + 1], "T"), (path[i], "T")) for i in range(len(path) - 1)]
    pairs += [(("hub", "T"), (s, "T")) for s in star[1:]]
    edges = spark.createDataFrame(pairs, "a struct<record_id:string,table_id:string>, b struct<record_id:string,table_id:string>")
    got = {r.node.record_id: r.label.record_id for r in connected_components(nodes, edges).collect()}
    assert all(got[n] == "p000" for n in path)
    assert all(got[n] == "hub" for n in star)
    assert got["alone"] == "alone"
