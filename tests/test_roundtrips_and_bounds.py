"""Queries without reference SQL, checked by exact round trips, brute force
or their stated error bounds, on the sf0.01 tables."""

import os

from pyspark.sql import functions as F

from relink.plans import graph, publish, titles
from relink.plans.context import Landing


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_csv_snapshot_roundtrip_is_exact(spark, sf001, scratch):
    ld = Landing(spark, sf001)
    want = rows(publish.typed_state(ld, "People", publish.PEOPLE_COLUMNS, "upsert"))
    got = rows(publish.csv_snapshot_roundtrip(spark, sf001, dest=os.path.join(scratch, "csv")))
    assert got == want


def test_ndjson_snapshot_roundtrip_is_exact(spark, sf001, scratch):
    ld = Landing(spark, sf001)
    src = publish.typed_state(ld, "Samples", publish.SAMPLE_COLUMNS, "upsert")
    back = publish.ndjson_snapshot_roundtrip(spark, sf001, dest=os.path.join(scratch, "nd"))
    assert back.schema == src.schema
    assert rows(back) == rows(src)


def test_named_table_roundtrip_is_exact(spark, sf001):
    want = rows(titles.titles_fact(Landing(spark, sf001)))
    assert rows(titles.named_table_roundtrip(spark, sf001)) == want


def test_warehouse_counts_are_distinct_records(spark, sf001):
    ld = Landing(spark, sf001)
    records = {r.table_id: r.n for r in ld.landed.groupBy("table_id").agg(F.countDistinct("record_id").alias("n")).collect()}
    got = {(r.base_id, r.table_name): r.row_count for r in publish.export_warehouse(spark, sf001).collect()}
    for cfg in ld.export_config:
        assert got[(cfg.base_id, cfg.table_name.replace(" ", "_"))] == records.get(cfg.table_id, 0)


def test_two_hops_equal_one_hop_composition(spark, sf001):
    """Brute force over collected states: screening titles, then each
    title's studios, then studio labels."""
    ld = Landing(spark, sf001)
    scr = {r.record_id: r.titles for r in graph._field_state(ld, "Screenings", "Title", "titles").collect()}
    tit = {r.record_id: r.studios for r in graph._field_state(ld, "Titles", "Studio", "studios").collect()}
    lab = {r.record_id: r.label for r in ld.labels([ld.tid("Studios")]).collect()}
    want = {}
    for rec, ids in scr.items():
        out = []
        for t in ids or []:
            if t not in tit:
                out.append(None)
            else:
                out.extend(lab.get(s) for s in (tit[t] or []))
        want[rec] = out
    got = {r.record_id: r.studios for r in graph.resolve_two_hops(spark, sf001).collect()}
    assert got == want


def test_self_link_walks_match_brute_force(spark, sf001):
    ld = Landing(spark, sf001)
    st = {r.record_id: r._ids for r in graph._field_state(ld, "Titles", "Sequel Of", "_ids").collect()}
    want = {}
    for start in st:
        cur, seen, depth, cyclic = start, {start}, 0, False
        while True:
            ids = st.get(cur) or []
            nxt = ids[0] if ids else None
            if nxt is None or nxt not in st:
                break
            if nxt in seen:
                cyclic = True
                break
            seen.add(nxt)
            cur, depth = nxt, depth + 1
        want[start] = (cur, depth, cyclic)
    got = {r.record_id: (r.root_id, r.depth, r.cyclic) for r in graph.sequel_chains(spark, sf001).collect()}
    assert got == want


def test_components_match_union_find(spark, sf001):
    ld = Landing(spark, sf001)
    nodes = [(r.table_id, r.record_id) for r in graph.records_with_version(ld).collect()]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for e in graph.edges(ld).where("target_exists").collect():
        a, b = find((e.table_id, e.record_id)), find((e.target_table_id, e.target_id))
        if a != b:
            parent[a] = b
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    want = {}
    for members in groups.values():
        cid = min(m[1] for m in members)
        for m in members:
            want[m] = (cid, len(members))
    got = {(r.table_id, r.record_id): (r.component_id, r.component_size)
           for r in graph.link_components(spark, sf001).collect()}
    assert got == want


def test_studio_roots_match_brute_force(spark, sf001):
    ld = Landing(spark, sf001)
    st = {r.record_id: r._ids for r in graph._field_state(ld, "Studios", "Parent", "_ids").collect()}
    lab = {r.record_id: r.label for r in ld.labels([ld.tid("Studios")]).collect()}
    want = {}
    for start in st:
        cur, seen, depth, cyclic = start, {start}, 0, False
        while True:
            ids = st.get(cur) or []
            nxt = ids[0] if ids else None
            if nxt is None or nxt not in st:
                break
            if nxt in seen:
                cyclic = True
                break
            seen.add(nxt)
            cur, depth = nxt, depth + 1
        want[start] = (cur, lab.get(cur), depth, cyclic)
    got = {r.record_id: (r.root_id, r.root_label, r.depth, r.cyclic)
           for r in graph.studio_parent_roots(spark, sf001).collect()}
    assert got == want
