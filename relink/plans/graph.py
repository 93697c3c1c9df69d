"""Jobs over the record graph that link fields form across all tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from relink.functions import cells as C
from relink.operators.sequence import as_of_last
from relink.operators.components import component_roots
from relink.operators.versions import VORDER, upsert_cells, upsert_state, version_cells
from relink.plans.context import Landing
from relink.session import reliable_checkpoint


def _link_fields(ld: Landing):
    return ld.catalog.all_link_fields()


def link_field_frame(ld: Landing) -> DataFrame:
    """Link fields of the latest schema: ``table_id, field_name, target_table_id``."""
    rows = [(f.table_id, f.name, f.linked_table_id) for f in _link_fields(ld)]
    return ld.spark.createDataFrame(rows, "table_id string, field_name string, target_table_id string")


def _target_of(ld: Landing) -> Column:
    expr = None
    for f in _link_fields(ld):
        cond = (F.col("table_id") == f.table_id) & (F.col("field_name") == f.name)
        expr = F.when(cond, F.lit(f.linked_table_id)) if expr is None else expr.when(cond, F.lit(f.linked_table_id))
    return expr


def link_states(ld: Landing) -> DataFrame:
    """Upsert state of every link cell: ``table_id, record_id, field_name,
    target_table_id, ids`` (``ids`` null when the cell is not an array)."""
    fields = _link_fields(ld)
    tables = sorted({f.table_id for f in fields})
    cond = None
    for f in fields:
        c = (F.col("table_id") == f.table_id) & (F.col("field_name") == f.name)
        cond = c if cond is None else (cond | c)
    v = ld.state_versions.where(F.col("table_id").isin(*tables))
    cells = version_cells(v, ["table_id", "record_id", VORDER]).where(cond)
    st = upsert_cells(cells)
    return st.select(
        "table_id", "record_id", "field_name", _target_of(ld).alias("target_table_id"),
        C.as_string_array(F.col("value")).alias("ids"),
    )


def records_with_version(ld: Landing) -> DataFrame:
    """``(table_id, record_id)`` of every record with a landed version."""
    return ld.landed.select("table_id", "record_id").distinct()


def edges(ld: Landing) -> DataFrame:
    """One row per link element of every current link cell, with target existence."""
    st = link_states(ld)
    e = st.select(
        "table_id", "record_id", "field_name", "target_table_id",
        F.posexplode("ids").alias("pos", "target_id"),
    )
    known = records_with_version(ld).select(
        F.col("table_id").alias("target_table_id"), F.col("record_id").alias("target_id"),
        F.lit(True).alias("_exists"),
    )
    j = e.join(known, ["target_table_id", "target_id"], "left")
    return j.select(
        "table_id", "record_id", "field_name", F.col("pos").cast("int"), "target_id",
        "target_table_id", F.coalesce("_exists", F.lit(False)).alias("target_exists"),
    )


def link_edges(spark: SparkSession, root: str) -> DataFrame:
    """The record graph: one edge per linked id of every link field in every
    table's current state, with position and whether the target landed."""
    return edges(Landing(spark, root))


def dangling_links(spark: SparkSession, root: str) -> DataFrame:
    """Per link field, references to records that never landed (zeros kept)."""
    ld = Landing(spark, root)
    e = edges(ld)
    dangling = ~F.col("target_exists")
    agg = e.groupBy("table_id", "field_name").agg(
        F.count(F.lit(1)).alias("refs"),
        F.count(F.when(dangling, 1)).alias("dangling_refs"),
        F.countDistinct(F.when(dangling, F.col("target_id"))).alias("dangling_ids"),
    )
    base = link_field_frame(ld).select("table_id", "field_name")
    j = base.join(agg, ["table_id", "field_name"], "left")
    return j.select(
        "table_id", "field_name",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("refs", "dangling_refs", "dangling_ids")],
    )


def backlinks(spark: SparkSession, root: str) -> DataFrame:
    """Inverse of every link field: for each target, who points at it and how often."""
    e = edges(Landing(spark, root))
    return e.groupBy("target_table_id", "target_id", "table_id", "field_name").agg(
        F.count(F.lit(1)).alias("refs"),
        F.array_sort(F.collect_set("record_id")).alias("sources"),
    )


def top_linked_targets(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The most referenced targets of each link field, ranked (a top-k report).

    The rank filter lets Spark limit each group before the shuffle
    (window group limit), so only ``top`` rows per task and field move."""
    e = edges(Landing(spark, root))
    counts = e.groupBy("table_id", "field_name", "target_id").agg(F.count(F.lit(1)).alias("refs"))
    w = Window.partitionBy("table_id", "field_name").orderBy(F.desc("refs"), F.asc("target_id"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("table_id", "field_name", F.col("rank").cast("int"), "target_id", "refs")
    )


def link_fanout_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of link-array length per link field."""
    st = link_states(Landing(spark, root)).where(F.col("ids").isNotNull())
    n = F.size("ids")
    return st.groupBy("table_id", "field_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.percentile_approx(n, 0.5, accuracy).cast("int").alias("p50"),
        F.percentile_approx(n, 0.9, accuracy).cast("int").alias("p90"),
        F.percentile_approx(n, 0.99, accuracy).cast("int").alias("p99"),
        F.max(n).cast("int").alias("max_len"),
    )


def scan_primary_labels(spark: SparkSession, root: str) -> DataFrame:
    """Id-to-label lookup of every table (upsert state of the primary field)."""
    return Landing(spark, root).labels(policy="upsert")


def _field_state(ld: Landing, table: str, field: str, alias: str) -> DataFrame:
    tid = ld.tid(table)
    st = upsert_state(ld.table_versions(tid), {alias: C.cell(F.col("_f"), field)})
    return st.select("record_id", C.as_string_array(F.col(alias)).alias(alias))


def resolve_two_hops(spark: SparkSession, root: str) -> DataFrame:
    """Studio labels reached from each screening through its titles, in order."""
    ld = Landing(spark, root)
    scr = _field_state(ld, "Screenings", "Title", "titles")
    tit = _field_state(ld, "Titles", "Studio", "studios")
    studios_tid = ld.tid("Studios")
    lab = ld.labels([studios_tid]).select(F.col("record_id").alias("studio_id"), "label")
    hop1 = scr.select("record_id", F.posexplode("titles").alias("p1", "title_id"))
    t = tit.select(F.col("record_id").alias("title_id"), F.lit(True).alias("_t"), "studios")
    j = hop1.join(t, "title_id", "left")
    pieces = F.when(
        F.col("_t").isNull(), F.array(F.struct(F.lit(0).alias("p2"), F.lit(None).cast("string").alias("studio_id")))
    ).otherwise(
        F.transform(F.coalesce("studios", F.array().cast("array<string>")),
                    lambda s, i: F.struct(i.alias("p2"), s.alias("studio_id")))
    )
    hop2 = j.select("record_id", "p1", F.explode(pieces).alias("_p")).select(
        "record_id", "p1", "_p.p2", "_p.studio_id"
    )
    k = hop2.join(lab, "studio_id", "left")
    g = k.groupBy("record_id").agg(
        F.array_sort(F.collect_list(F.struct("p1", "p2", "label"))).alias("_s")
    )
    out = scr.select("record_id").join(g, "record_id", "left")
    return out.select(
        "record_id",
        F.coalesce(F.transform("_s", lambda e: e.getField("label")), F.array().cast("array<string>")).alias("studios"),
    )


def resolve_links_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Each Screenings version's title links resolved to the titles' labels
    as they stood when that version was extracted (an as-of lookup)."""
    ld = Landing(spark, root)
    scr_v = ld.table_versions(ld.tid("Screenings"), whole_rows=True)
    scr = scr_v.select(
        "record_id", "extract_id", "extracted_at", "landed_at", "tie",
        C.as_string_array(C.cell(F.col("_f"), "Title")).alias("_ids"),
    )
    probes = scr.select(
        F.struct("record_id", "extract_id", "extracted_at", "landed_at", "tie").alias("_ver"),
        F.posexplode("_ids").alias("pos", "title_id"),
    ).select(F.col("title_id"), F.col("_ver.extracted_at").alias("t"), "_ver", "pos")
    tid = ld.tid("Titles")
    primary = ld.catalog.primary_names(tid)
    tv = ld.table_versions(tid)
    lab = C.as_text_or_json(F.coalesce(*[C.cell(F.col("_f"), n) for n in primary]))
    events = tv.select(
        F.col("record_id").alias("title_id"), F.col("extracted_at").alias("t"), VORDER, lab.alias("label")
    ).where(F.col("label").isNotNull())
    resolved = as_of_last(events, probes, "title_id", "t", VORDER, "label")
    g = resolved.groupBy("_ver").agg(F.array_sort(F.collect_list(F.struct("pos", "label"))).alias("_s"))
    base = scr.select(F.struct("record_id", "extract_id", "extracted_at", "landed_at", "tie").alias("_ver"))
    out = base.join(g, "_ver", "left")
    return out.select(
        "_ver.record_id", "_ver.extract_id", "_ver.extracted_at", "_ver.landed_at",
        F.coalesce(F.transform("_s", lambda e: e.getField("label")), F.array().cast("array<string>")).alias("titles"),
    )


# -- iterative graph jobs ---------------------------------------------------

def _cut(df: DataFrame) -> DataFrame:
    """Materialize an iteration's state in the checkpoint folder and cut its
    lineage, so a lost executor recomputes one round, not the whole loop."""
    return reliable_checkpoint(df)


def _jump(state: DataFrame, rounds: int, frozen_after: int | None = None) -> DataFrame:
    """Pointer doubling on ``id, p, d``: each round every node jumps to its
    pointer's pointer and adds its distance.  A terminal points at itself
    with distance 0, so walks that end stop moving.  Rounds stop early when
    no pointer moves, except pointers already ``frozen_after`` steps along,
    which are known to circle."""
    s = _cut(state)
    for _ in range(rounds):
        a, b = s.alias("a"), s.alias("b")
        j = a.join(b, F.col("a.p") == F.col("b.id"), "left").select(
            F.col("a.id").alias("id"),
            F.coalesce(F.col("b.p"), F.col("a.p")).alias("p"),
            (F.col("a.d") + F.coalesce(F.col("b.d"), F.lit(0))).alias("d"),
            (F.coalesce(F.col("b.p"), F.col("a.p")) != F.col("a.p")).alias("_moved"),
            F.col("a.d").alias("_d_before"),
        )
        s = _cut(j)
        moving = F.col("_moved")
        if frozen_after is not None:
            moving = moving & (F.col("_d_before") <= frozen_after)
        done = s.where(moving).isEmpty()
        s = s.select("id", "p", "d")
        if done:
            break
    return s


def walk_first_links(nodes: DataFrame) -> DataFrame:
    """Walk from every node along ``next_id`` (already null when the target
    is not a node) until there is no next node or the next node was already
    visited on this walk.  Returns ``id, root_id, depth, cyclic``.

    Computed by pointer doubling, so the number of rounds grows with the
    logarithm of the walk length, not the length itself:

    1. jump towards terminals; walks that reach one give root and depth;
    2. the others run into a cycle.  Their pointers after N steps lie on
       the cycle; the cycle's smallest id and its length follow by doubling
       over the cycle;
    3. tails are measured by jumping again with cycle nodes as terminals.
       A walk entering its cycle at ``e`` after ``a`` moves visits the whole
       cycle and stops before revisiting ``e``: root is ``e``'s predecessor
       on the cycle and depth is ``a + length - 1``.
    """
    spark = nodes.sparkSession
    nodes = _cut(nodes.select("id", "next_id"))
    n = max(nodes.count(), 2)
    rounds = (n - 1).bit_length() + 1
    state = nodes.select(
        "id",
        F.coalesce("next_id", "id").alias("p"),
        F.when(F.col("next_id").isNull(), 0).otherwise(1).alias("d"),
    )
    jumped = _jump(state, rounds, frozen_after=n)
    terminal = nodes.where(F.col("next_id").isNull()).select(F.col("id").alias("p"), F.lit(True).alias("_t"))
    reached = jumped.join(terminal, "p", "left")
    acyclic = reached.where(F.col("_t")).select(
        "id", F.col("p").alias("root_id"), F.col("d").cast("int").alias("depth"), F.lit(False).alias("cyclic")
    )
    circling = reached.where(F.col("_t").isNull()).select("id", "p")
    if circling.isEmpty():
        return acyclic

    # Nodes on cycles: every circling walk's pointer is n or more steps on.
    on_cycle = _cut(circling.select(F.col("p").alias("id")).distinct())
    cyc = on_cycle.join(nodes, "id").select("id", "next_id")
    # Smallest id of each cycle by doubling the window (id, pointer, min).
    m = cyc.select("id", F.col("next_id").alias("p"), F.col("id").alias("m"))
    for _ in range(rounds):
        a, b = m.alias("a"), m.alias("b")
        m = _cut(a.join(b, F.col("a.p") == F.col("b.id")).select(
            F.col("a.id").alias("id"), F.col("b.p").alias("p"), F.least(F.col("a.m"), F.col("b.m")).alias("m")
        ))
    lengths = m.groupBy("m").agg(F.count(F.lit(1)).alias("cycle_len"))
    cycle_info = m.join(lengths, "m").select("id", "cycle_len")
    pred = cyc.select(F.col("next_id").alias("entry"), F.col("id").alias("root_id"))

    # Tails: jump again over circling nodes with cycle nodes as terminals.
    flagged = circling.select("id").join(on_cycle.withColumn("_c", F.lit(True)), "id", "left").join(nodes, "id")
    tail_state = flagged.select(
        "id",
        F.when(F.col("_c"), F.col("id")).otherwise(F.col("next_id")).alias("p"),
        F.when(F.col("_c"), 0).otherwise(1).alias("d"),
    )
    tails = _jump(tail_state, rounds).select("id", F.col("p").alias("entry"), F.col("d").alias("a"))
    cyclic = (
        tails.join(cycle_info.withColumnRenamed("id", "entry"), "entry")
        .join(pred, "entry")
        .select(
            "id", "root_id", (F.col("a") + F.col("cycle_len") - 1).cast("int").alias("depth"),
            F.lit(True).alias("cyclic"),
        )
    )
    return acyclic.unionByName(cyclic)


def self_link_nodes(ld: Landing, table: str, field: str) -> DataFrame:
    """``id, next_id``: each record and the first id of its self-link cell,
    kept only if that id is a record of the same table."""
    st = _field_state(ld, table, field, "_ids")
    first = st.select(F.col("record_id").alias("id"), F.get(F.col("_ids"), 0).alias("_n"))
    ids = st.select(F.col("record_id").alias("_n"), F.lit(True).alias("_ok"))
    j = first.join(ids, "_n", "left")
    return j.select("id", F.when(F.col("_ok"), F.col("_n")).alias("next_id"))


def sequel_chains(spark: SparkSession, root: str) -> DataFrame:
    """Each title's walk back along 'Sequel Of' to the first of its series."""
    ld = Landing(spark, root)
    w = walk_first_links(self_link_nodes(ld, "Titles", "Sequel Of"))
    return w.select(F.col("id").alias("record_id"), "root_id", "depth", "cyclic")


def studio_parent_roots(spark: SparkSession, root: str) -> DataFrame:
    """Each studio rolled up its 'Parent' hierarchy to the top-level parent."""
    ld = Landing(spark, root)
    w = walk_first_links(self_link_nodes(ld, "Studios", "Parent"))
    lab = ld.labels([ld.tid("Studios")]).select(F.col("record_id").alias("root_id"), F.col("label").alias("root_label"))
    return w.join(lab, "root_id", "left").select(
        F.col("id").alias("record_id"), "root_id", "root_label", "depth", "cyclic"
    )


def connected_components(nodes: DataFrame, edge_pairs: DataFrame) -> DataFrame:
    """``node, label`` for every row of ``nodes``: the smallest node of its
    component in the undirected graph of ``edge_pairs`` (``a, b``); nodes
    without edges are their own label."""
    roots = component_roots(edge_pairs)
    return nodes.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("label"))


def link_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected components of the undirected link graph over all tables:
    each record with its component's smallest record id and size."""
    ld = Landing(spark, root)
    # Node keys order by record id first, so a component's smallest node
    # carries its smallest record id.
    nodes = records_with_version(ld).select(F.struct("record_id", "table_id").alias("node"))
    e = edges(ld).where(F.col("target_exists")).select(
        F.struct("record_id", "table_id").alias("a"),
        F.struct(F.col("target_id").alias("record_id"), F.col("target_table_id").alias("table_id")).alias("b"),
    )
    comp = connected_components(nodes, e)
    sizes = comp.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "label").select(
        F.col("node.table_id").alias("table_id"), F.col("node.record_id").alias("record_id"),
        F.col("label.record_id").alias("component_id"), "component_size",
    )


def link_components_deep(spark: SparkSession, root: str) -> DataFrame:
    """Connected components of the links between journal entries, whose chains
    run over many thousands of entries: each entry with its component's
    smallest entry and size.  Links to entries that don't exist connect nothing."""
    links = spark.read.parquet(f"{root.rstrip('/')}/entry_links.parquet")
    entries = links.select(F.col("entry_id").alias("node")).distinct()
    known = links.select(F.col("entry_id").alias("a"), F.col("linked_id").alias("b")).where("b is not null").join(
        entries.withColumnRenamed("node", "b"), "b", "left_semi"
    )
    comp = reliable_checkpoint(connected_components(entries, known))
    sizes = comp.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "label").select(
        F.col("node").alias("entry_id"), F.col("label").alias("component_id"), "component_size"
    )


# Reference SQL (DuckDB, tables registered as views under their names).

PRIMARY_LABELS_SQL = """
WITH prim AS (SELECT DISTINCT table_id, field_name FROM base_fields WHERE field_pos = 0),
v AS (SELECT DISTINCT table_id, record_id, extract_id, extracted_at, landed_at, fields_json FROM landed_records),
vn AS (SELECT *, row_number() OVER (PARTITION BY table_id, record_id
                                    ORDER BY extracted_at, landed_at, extract_id, fields_json) AS n FROM v),
c AS (SELECT vn.table_id, vn.record_id, vn.n, json_extract(vn.fields_json, '$."' || p.field_name || '"') AS c
      FROM vn JOIN prim p USING (table_id))
SELECT table_id, record_id,
       arg_max(CASE WHEN json_type(c) = 'VARCHAR' THEN json_extract_string(c, '$') ELSE CAST(c AS VARCHAR) END, n)
         FILTER (WHERE c IS NOT NULL AND json_type(c) <> 'NULL') AS label
FROM c GROUP BY table_id, record_id
"""

LINK_EDGES_SQL = """
WITH latest AS (
  SELECT base_id, arg_max(schema_version, captured_at) AS v
  FROM (SELECT DISTINCT base_id, schema_version, captured_at FROM base_fields) GROUP BY base_id
),
lf AS (SELECT DISTINCT f.table_id, f.field_name, f.linked_table_id
       FROM base_fields f JOIN latest l ON f.base_id = l.base_id AND f.schema_version = l.v
       WHERE f.field_type = 'multipleRecordLinks'),
v AS (SELECT DISTINCT table_id, record_id, extract_id, extracted_at, landed_at, fields_json FROM landed_records),
vn AS (SELECT *, row_number() OVER (PARTITION BY table_id, record_id
                                    ORDER BY extracted_at, landed_at, extract_id, fields_json) AS n FROM v),
c AS (SELECT vn.table_id, vn.record_id, lf.field_name, lf.linked_table_id, vn.n,
             json_extract(vn.fields_json, '$."' || lf.field_name || '"') AS c
      FROM vn JOIN lf USING (table_id)),
st AS (SELECT table_id, record_id, field_name, linked_table_id, arg_max(c, n) AS c
       FROM c WHERE c IS NOT NULL AND json_type(c) <> 'NULL' GROUP BY ALL),
e AS (SELECT table_id, record_id, field_name, linked_table_id, CAST(u.i - 1 AS INTEGER) AS pos, u.x AS target_id
      FROM st, unnest(from_json(c, '["VARCHAR"]')) WITH ORDINALITY AS u(x, i)
      WHERE json_type(c) = 'ARRAY'),
known AS (SELECT DISTINCT table_id, record_id FROM landed_records)
SELECT e.table_id, e.record_id, e.field_name, e.pos, e.target_id, e.linked_table_id AS target_table_id,
       k.record_id IS NOT NULL AS target_exists
FROM e LEFT JOIN known k ON k.table_id = e.linked_table_id AND k.record_id = e.target_id
"""


DANGLING_LINKS_SQL = """
WITH latest AS (
  SELECT base_id, arg_max(schema_version, captured_at) AS v
  FROM (SELECT DISTINCT base_id, schema_version, captured_at FROM base_fields) GROUP BY base_id
),
lf AS (SELECT DISTINCT f.table_id, f.field_name, f.linked_table_id
       FROM base_fields f JOIN latest l ON f.base_id = l.base_id AND f.schema_version = l.v
       WHERE f.field_type = 'multipleRecordLinks'),
v AS (SELECT DISTINCT table_id, record_id, extract_id, extracted_at, landed_at, fields_json FROM landed_records),
vn AS (SELECT *, row_number() OVER (PARTITION BY table_id, record_id
                                    ORDER BY extracted_at, landed_at, extract_id, fields_json) AS n FROM v),
c AS (SELECT vn.table_id, vn.record_id, lf.field_name, lf.linked_table_id, vn.n,
             json_extract(vn.fields_json, '$."' || lf.field_name || '"') AS c
      FROM vn JOIN lf USING (table_id)),
st AS (SELECT table_id, record_id, field_name, linked_table_id, arg_max(c, n) AS c
       FROM c WHERE c IS NOT NULL AND json_type(c) <> 'NULL' GROUP BY ALL),
e AS (SELECT table_id, record_id, field_name, linked_table_id AS target_table_id, u.x AS target_id
      FROM st, unnest(from_json(c, '["VARCHAR"]')) AS u(x) WHERE json_type(c) = 'ARRAY'),
known AS (SELECT DISTINCT table_id, record_id FROM landed_records),
d AS (SELECT e.*, k.record_id IS NULL AS dangling FROM e
      LEFT JOIN known k ON k.table_id = e.target_table_id AND k.record_id = e.target_id)
SELECT lf.table_id, lf.field_name, count(d.target_id) AS refs,
       count(d.target_id) FILTER (WHERE d.dangling) AS dangling_refs,
       count(DISTINCT d.target_id) FILTER (WHERE d.dangling) AS dangling_ids
FROM lf LEFT JOIN d USING (table_id, field_name) GROUP BY lf.table_id, lf.field_name
"""

BACKLINKS_SQL = """
WITH latest AS (
  SELECT base_id, arg_max(schema_version, captured_at) AS v
  FROM (SELECT DISTINCT base_id, schema_version, captured_at FROM base_fields) GROUP BY base_id
),
lf AS (SELECT DISTINCT f.table_id, f.field_name, f.linked_table_id
       FROM base_fields f JOIN latest l ON f.base_id = l.base_id AND f.schema_version = l.v
       WHERE f.field_type = 'multipleRecordLinks'),
v AS (SELECT DISTINCT table_id, record_id, extract_id, extracted_at, landed_at, fields_json FROM landed_records),
vn AS (SELECT *, row_number() OVER (PARTITION BY table_id, record_id
                                    ORDER BY extracted_at, landed_at, extract_id, fields_json) AS n FROM v),
c AS (SELECT vn.table_id, vn.record_id, lf.field_name, lf.linked_table_id, vn.n,
             json_extract(vn.fields_json, '$."' || lf.field_name || '"') AS c
      FROM vn JOIN lf USING (table_id)),
st AS (SELECT table_id, record_id, field_name, linked_table_id, arg_max(c, n) AS c
       FROM c WHERE c IS NOT NULL AND json_type(c) <> 'NULL' GROUP BY ALL),
e AS (SELECT table_id, record_id, field_name, linked_table_id AS target_table_id, u.x AS target_id
      FROM st, unnest(from_json(c, '["VARCHAR"]')) AS u(x) WHERE json_type(c) = 'ARRAY'),
known AS (SELECT DISTINCT table_id, record_id FROM landed_records)
SELECT target_table_id, target_id, table_id, field_name, count(*) AS refs,
       list_sort(list(DISTINCT record_id)) AS sources
FROM e GROUP BY ALL
"""

TOP_TARGETS_SQL = """
WITH latest AS (
  SELECT base_id, arg_max(schema_version, captured_at) AS v
  FROM (SELECT DISTINCT base_id, schema_version, captured_at FROM base_fields) GROUP BY base_id
),
lf AS (SELECT DISTINCT f.table_id, f.field_name, f.linked_table_id
       FROM base_fields f JOIN latest l ON f.base_id = l.base_id AND f.schema_version = l.v
       WHERE f.field_type = 'multipleRecordLinks'),
v AS (SELECT DISTINCT table_id, record_id, extract_id, extracted_at, landed_at, fields_json FROM landed_records),
vn AS (SELECT *, row_number() OVER (PARTITION BY table_id, record_id
                                    ORDER BY extracted_at, landed_at, extract_id, fields_json) AS n FROM v),
c AS (SELECT vn.table_id, vn.record_id, lf.field_name, lf.linked_table_id, vn.n,
             json_extract(vn.fields_json, '$."' || lf.field_name || '"') AS c
      FROM vn JOIN lf USING (table_id)),
st AS (SELECT table_id, record_id, field_name, linked_table_id, arg_max(c, n) AS c
       FROM c WHERE c IS NOT NULL AND json_type(c) <> 'NULL' GROUP BY ALL),
e AS (SELECT table_id, record_id, field_name, linked_table_id AS target_table_id, u.x AS target_id
      FROM st, unnest(from_json(c, '["VARCHAR"]')) AS u(x) WHERE json_type(c) = 'ARRAY'),
known AS (SELECT DISTINCT table_id, record_id FROM landed_records),
cnt AS (SELECT table_id, field_name, target_id, count(*) AS refs FROM e GROUP BY ALL)
SELECT table_id, field_name,
       CAST(row_number() OVER (PARTITION BY table_id, field_name ORDER BY refs DESC, target_id) AS INTEGER) AS rank,
       target_id, refs
FROM cnt QUALIFY rank <= 10
"""

SCREENING_TITLES_AS_OF_SQL = """
WITH scr AS (SELECT DISTINCT table_id FROM base_fields WHERE table_name = 'Screenings'),
titles AS (SELECT DISTINCT table_id FROM base_fields WHERE table_name = 'Titles'),
sv AS (SELECT DISTINCT l.* FROM landed_records l JOIN scr USING (table_id)),
e AS (SELECT sv.*, u.i AS pos, u.x AS title_id
      FROM sv, unnest(from_json(json_extract(sv.fields_json, '$."Title"'), '["VARCHAR"]')) WITH ORDINALITY AS u(x, i)
      WHERE json_type(sv.fields_json, '$."Title"') = 'ARRAY'),
tv AS (SELECT DISTINCT l.record_id AS title_id, l.extracted_at, l.landed_at, l.extract_id, l.fields_json
       FROM landed_records l JOIN titles USING (table_id)
       WHERE json_type(l.fields_json, '$."Title"') = 'VARCHAR'),
tl AS (SELECT title_id, extracted_at,
              arg_max(json_extract_string(fields_json, '$."Title"'), (landed_at, extract_id, fields_json)) AS label
       FROM tv GROUP BY ALL),
r AS (SELECT e.*, tl.label FROM e ASOF LEFT JOIN tl ON e.title_id = tl.title_id AND e.extracted_at >= tl.extracted_at),
g AS (SELECT extract_id, base_id, record_id, created_time, extracted_at, landed_at, source_file, fields_json,
             list(label ORDER BY pos) AS titles
      FROM r GROUP BY ALL)
SELECT sv.record_id, sv.extract_id, sv.extracted_at, sv.landed_at, coalesce(g.titles, []) AS titles
FROM sv LEFT JOIN g USING (extract_id, base_id, record_id, created_time, extracted_at, landed_at, source_file, fields_json)
"""

TWO_HOP_STUDIOS_SQL = """
WITH tid AS (SELECT DISTINCT table_id, table_name FROM base_fields),
prim AS (SELECT DISTINCT table_id, field_name FROM base_fields WHERE field_pos = 0),
v AS (SELECT DISTINCT table_id, record_id, extract_id, extracted_at, landed_at, fields_json FROM landed_records),
vn AS (SELECT *, row_number() OVER (PARTITION BY table_id, record_id
                                    ORDER BY extracted_at, landed_at, extract_id, fields_json) AS n FROM v),
state AS (
  SELECT vn.table_id, vn.record_id, k.field, arg_max(json_extract(vn.fields_json, '$."' || k.field || '"'), vn.n)
           FILTER (WHERE json_type(vn.fields_json, '$."' || k.field || '"') NOT IN ('NULL')) AS c
  FROM vn JOIN tid USING (table_id)
  JOIN (SELECT 'Screenings' AS t, 'Title' AS field UNION ALL SELECT 'Titles', 'Studio') k ON k.t = tid.table_name
  GROUP BY ALL),
scr AS (SELECT s.record_id, s.c FROM state s JOIN tid USING (table_id) WHERE tid.table_name = 'Screenings'),
tit AS (SELECT s.record_id, s.c FROM state s JOIN tid USING (table_id) WHERE tid.table_name = 'Titles'),
titles_all AS (SELECT DISTINCT v.record_id FROM v JOIN tid USING (table_id) WHERE tid.table_name = 'Titles'),
studios AS (SELECT DISTINCT table_id FROM tid WHERE table_name = 'Studios'),
lab AS (SELECT vn.record_id,
               arg_max(CASE WHEN json_type(vn.fields_json, '$."' || p.field_name || '"') = 'VARCHAR'
                            THEN json_extract_string(vn.fields_json, '$."' || p.field_name || '"')
                            ELSE CAST(json_extract(vn.fields_json, '$."' || p.field_name || '"') AS VARCHAR) END, vn.n)
                 FILTER (WHERE json_type(vn.fields_json, '$."' || p.field_name || '"') NOT IN ('NULL')) AS label
        FROM vn JOIN studios USING (table_id) JOIN prim p USING (table_id) GROUP BY vn.record_id),
hop1 AS (SELECT scr.record_id, u.i AS p1, u.x AS title_id
         FROM scr, unnest(from_json(scr.c, '["VARCHAR"]')) WITH ORDINALITY AS u(x, i) WHERE json_type(scr.c) = 'ARRAY'),
pieces AS (
  SELECT h.record_id, h.p1, 0 AS p2, NULL::VARCHAR AS studio_id, true AS missing
  FROM hop1 h WHERE h.title_id NOT IN (SELECT record_id FROM titles_all)
  UNION ALL
  SELECT h.record_id, h.p1, u.i, u.x, false
  FROM hop1 h JOIN tit ON tit.record_id = h.title_id,
       unnest(CASE WHEN json_type(tit.c) = 'ARRAY' THEN from_json(tit.c, '["VARCHAR"]') ELSE [] END) WITH ORDINALITY AS u(x, i)),
named AS (SELECT pieces.*, CASE WHEN missing THEN NULL ELSE lab.label END AS label
          FROM pieces LEFT JOIN lab ON lab.record_id = pieces.studio_id),
agg AS (SELECT record_id, list(label ORDER BY p1, p2) AS studios FROM named GROUP BY record_id),
screenings AS (SELECT DISTINCT v.record_id FROM v JOIN tid USING (table_id) WHERE tid.table_name = 'Screenings')
SELECT s.record_id, coalesce(agg.studios, []) AS studios FROM screenings s LEFT JOIN agg USING (record_id)
"""
