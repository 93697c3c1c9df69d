"""Jobs on one table at a time: typed flattening, link resolution, snapshot
merges, point-in-time snapshots and the star projections.

The examples the library ships use the Titles, People and Screenings
tables of the screen catalog base; every job takes the table by name and
finds its fields, links and targets in the declared schema.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relink.functions import cells as C
from relink.functions.names import normalize_name
from relink.operators import links as L
from relink.operators import merge as M
from relink.operators.versions import VORDER, latest_state, state, upsert_state, version_cells
from relink.plans.context import Landing
from relink.plans.history import changed_cells
from relink.session import fresh_work_dir
from relink.sources import snapshots as S

UTC = dt.timezone.utc
CUT = dt.datetime(2026, 2, 15, tzinfo=UTC)
AS_OF = dt.datetime(2026, 3, 1, tzinfo=UTC)
DIFF_FROM = dt.datetime(2026, 2, 1, tzinfo=UTC)


def _cell(name: str) -> Column:
    """Cell ``name`` of the parsed cell map ``_f`` of a versions frame."""
    return C.cell(F.col("_f"), name)


# -- typed Titles columns used by snapshots and merges ----------------------

# Export column -> (field name in the landed cells, typing function).
TITLE_SNAPSHOT_COLUMNS = {
    "title": ("Title", C.as_text),
    "release_year": ("Release Year", C.as_integer),
    "runtime_min": ("Runtime (min)", C.as_text_or_number),
    "synopsis": ("Synopsis", C.as_text),
    "summary": ("Summary", C.as_text),
    "box_office": ("Box Office", C.as_number),
    "cast": ("Cast", C.as_string_array),
}


def raw_columns(spec: dict) -> dict[str, Column]:
    return {out: _cell(name) for out, (name, _) in spec.items()}


def typed(df: DataFrame, spec: dict, key: str = "record_id") -> DataFrame:
    """Apply each column's typing function to its raw (variant) state."""
    return df.select(key, *[fn(F.col(out)).alias(out) for out, (_, fn) in spec.items()])


def title_versions(ld: Landing, table: str = "Titles") -> DataFrame:
    return ld.table_versions(ld.tid(table))


def split_at(v: DataFrame, cut: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Versions extracted before ``cut`` and at or after it."""
    before = v.where(F.col("extracted_at") < F.lit(cut))
    after = v.where(F.col("extracted_at") >= F.lit(cut))
    return before, after


def snapshot_and_extract(ld: Landing, snapshot_policy: str, cut: dt.datetime = CUT):
    """Raw (variant) snapshot S and extract E of Titles around ``cut``: S is
    each record's state under ``snapshot_policy`` over versions before the
    cut, E the latest version at or after it."""
    v = title_versions(ld)
    before, after = split_at(v, cut)
    raw = raw_columns(TITLE_SNAPSHOT_COLUMNS)
    return state(before, raw, snapshot_policy), latest_state(after, raw)


def union_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Earlier Titles snapshot (insert-only state before the cut) appended
    with the fresh extract (latest version after it), matched by name."""
    s, e = snapshot_and_extract(Landing(spark, root), "insert_only")
    s = typed(s, TITLE_SNAPSHOT_COLUMNS).withColumn("source", F.lit("snapshot"))
    e = typed(e, TITLE_SNAPSHOT_COLUMNS).withColumn("source", F.lit("extract"))
    out = M.union_by_name(s, e)
    return out.select("source", "record_id", *TITLE_SNAPSHOT_COLUMNS)


def merge_insert_only(spark: SparkSession, root: str) -> DataFrame:
    """Fresh Titles extract merged insert-only into the earlier snapshot."""
    s, e = snapshot_and_extract(Landing(spark, root), "insert_only")
    return typed(M.merge_insert_only(s, e), TITLE_SNAPSHOT_COLUMNS)


def merge_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Fresh Titles extract upserted into the earlier (upsert-state) snapshot:
    non-null extract cells win, cleared cells keep their old value."""
    s, e = snapshot_and_extract(Landing(spark, root), "upsert")
    return typed(M.merge_upsert(s, e), TITLE_SNAPSHOT_COLUMNS)


def create_or_merge_table(
    extract: DataFrame, dest: str, policy: str, key: str = "record_id"
) -> tuple[str, DataFrame]:
    """Write ``extract`` as the snapshot at ``dest`` if none exists (exact
    check), otherwise merge it into the stored snapshot by ``policy`` and
    publish the result as the next version.  Returns the version folder and
    the published rows read back with their stored schema."""
    spark = extract.sparkSession
    previous = S.read_csv_snapshot(spark, dest)
    if previous is None:
        out = extract
    else:
        out = M.merge(previous, extract, policy, key).select(*previous.columns, *[
            c for c in extract.columns if c not in previous.columns
        ])
    version = S.write_csv_snapshot(out, dest)
    return version, S.read_csv_version(spark, version)


def create_or_merge(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Two export runs of Titles into an empty destination: the first writes
    the extract before the cut as the snapshot, the second merges the
    extract after it by the table's configured policy and replaces it."""
    ld = Landing(spark, root)
    tid = ld.tid("Titles")
    policy = next(c.policy for c in ld.export_config if c.table_id == tid)
    dest = dest or fresh_work_dir(spark, "create-or-merge")
    v = title_versions(ld)
    before, after = split_at(v, CUT)
    raw = raw_columns(TITLE_SNAPSHOT_COLUMNS)
    e1 = typed(latest_state(before, raw), TITLE_SNAPSHOT_COLUMNS)
    e2 = typed(latest_state(after, raw), TITLE_SNAPSHOT_COLUMNS)
    create_or_merge_table(e1, dest, policy)
    _, final = create_or_merge_table(e2, dest, policy)
    return final


def snapshot_as_of(spark: SparkSession, root: str, moment: dt.datetime = AS_OF) -> DataFrame:
    """Titles as they stood at ``moment``: upsert state over the versions
    that had landed by then (late rows count only once landed)."""
    v = title_versions(Landing(spark, root)).where(F.col("landed_at") <= F.lit(moment))
    return typed(upsert_state(v, raw_columns(TITLE_SNAPSHOT_COLUMNS)), TITLE_SNAPSHOT_COLUMNS)


def snapshot_diff(
    spark: SparkSession, root: str, t1: dt.datetime = DIFF_FROM, t2: dt.datetime = AS_OF
) -> DataFrame:
    """Cell-by-cell changes of the Titles snapshot between two moments, both
    states taken in one aggregation."""
    ld = Landing(spark, root)
    v = ld.table_versions(ld.tid("Titles")).drop("_f")
    cells = version_cells(v.where(F.col("landed_at") <= F.lit(max(t1, t2))), ["record_id", "landed_at", VORDER])

    def at(moment):
        return F.max_by("value", F.when(F.col("landed_at") <= F.lit(moment), F.col(VORDER)))

    states = cells.groupBy("record_id", "field_name").agg(at(t1).alias("_old"), at(t2).alias("_new"))
    return changed_cells(states, "record_id", "field_name")


# Output column -> (field name in the latest schema, typing function).
MIGRATED_COLUMNS = {
    "summary": ("Summary", C.as_text),
    "runtime_min": ("Runtime (min)", C.as_text_or_number),
    "box_office": ("Box Office", C.as_number),
}


def cell_of_field(ld: Landing, table_id: str, latest: str) -> Column:
    """The cell of the field now called ``latest``, under the name that it had
    in the schema of each version's own run (column ``schema_version``).  So
    two fields that swapped names keep their own values."""
    cat = ld.catalog
    field_id = next((f.field_id for f in cat.table_fields(table_id) if f.name == latest), None)
    named = [
        F.when(F.col("schema_version") == version, _cell(f.name))
        for version in cat.versions(table_id)
        for f in cat.table_fields(table_id, version)
        if f.field_id == field_id
    ]
    return F.coalesce(*named) if named else _cell(latest)


def migrate_renamed_fields(spark: SparkSession, root: str) -> DataFrame:
    """Titles values carried across renames and retypes by stable field id:
    each output column gathers its field's cells, whatever the field was
    called at the time, and keeps the last non-null one in version order."""
    ld = Landing(spark, root)
    tid = ld.tid("Titles")
    raw = {out: cell_of_field(ld, tid, latest) for out, (latest, _) in MIGRATED_COLUMNS.items()}
    st = upsert_state(ld.table_versions(tid, with_schema=True), raw)
    return st.select("record_id", *[fn(F.col(out)).alias(out) for out, (_, fn) in MIGRATED_COLUMNS.items()])


# -- typed flattening -------------------------------------------------------

def declared_struct(ld: Landing, table_id: str) -> str:
    """DDL of a struct with one VARIANT member per declared field name."""
    names = ld.catalog.all_field_names(table_id)
    return "struct<" + ", ".join(f"`{n}`: variant" for n in names) + ">"


def flatten_records(spark: SparkSession, root: str) -> DataFrame:
    """Every Screenings version lifted into typed columns beside its record
    id, parsing ``fields_json`` with the declared schema."""
    ld = Landing(spark, root)
    tid = ld.tid("Screenings")
    v = ld.table_versions(tid, whole_rows=True).drop("_f")
    s = F.from_json(F.col("fields_json"), declared_struct(ld, tid))
    d = v.withColumn("_s", s)

    def c(name):
        return C.present(F.col("_s").getField(name))

    return d.select(
        "record_id", "extract_id", "extracted_at", "landed_at",
        C.as_text(c("Screening Code")).alias("screening_code"),
        C.as_string_array(c("Title")).alias("title"),
        C.as_text(c("Venue")).alias("venue"),
        C.as_instant(c("Starts At")).alias("starts_at"),
        C.as_integer(c("Seats Sold")).alias("seats_sold"),
        C.as_number(c("Ticket Price")).alias("ticket_price"),
        C.json_text(c("Revenue")).alias("revenue"),
    )


# -- links of one table -----------------------------------------------------

def link_targets(ld: Landing, table_id: str) -> dict[str, tuple[str, str]]:
    """Export column -> (link field name, target table id), latest schema."""
    return {
        normalize_name(f.name): (f.name, f.linked_table_id)
        for f in ld.catalog.link_fields(table_id)
    }


def resolved_table(
    ld: Landing, table: str, policy: str, extra: dict | None = None
) -> DataFrame:
    """One row per record of ``table`` under ``policy`` with its link
    fields resolved to labels (state of the targets under the same policy)
    plus the typed ``extra`` columns (export name -> (field, typing))."""
    tid = ld.tid(table)
    links = link_targets(ld, tid)
    extra = extra or {}
    raw = {out: _cell(name) for out, (name, _) in links.items()}
    raw.update({out: _cell(name) for out, (name, _) in extra.items()})
    st = state(ld.table_versions(tid), raw, policy)
    ids = st.select(
        "record_id",
        *[C.as_string_array(F.col(out)).alias(out) for out in links],
        *[fn(F.col(out)).alias(out) for out, (_, fn) in extra.items()],
    )
    lookup = ld.labels(sorted({t for _, t in links.values()}), policy)
    return L.resolve_links(ids, "record_id", {out: t for out, (_, t) in links.items()}, lookup)


def resolve_links(spark: SparkSession, root: str) -> DataFrame:
    """Titles with every link id replaced by the linked record's label
    (upsert state), keeping order, repeats and array length."""
    return resolved_table(Landing(spark, root), "Titles", "upsert")


def explode_links(spark: SparkSession, root: str) -> DataFrame:
    """Titles cast links as one row per linked id with its position; a title
    without links keeps one placeholder row."""
    ld = Landing(spark, root)
    st = upsert_state(ld.table_versions(ld.tid("Titles")), {"cast": _cell("Cast")})
    ids = st.select("record_id", C.as_string_array(F.col("cast")).alias("cast"))
    return L.explode_links(ids, "record_id", "cast", "pos", "person_id").select(
        "record_id", F.col("pos").cast("int"), "person_id"
    )


TITLE_FACT_COLUMNS = {
    "title": ("Title", C.as_text),
    "release_year": ("Release Year", C.as_integer),
    "genres": ("Genres", C.as_string_array),
    "status": ("Status", C.as_text),
    "added_on": ("Added On", C.as_instant),
    "rating": ("Rating", C.as_number),
    "featured": ("Featured", C.as_checkbox),
}


def titles_fact(ld: Landing) -> DataFrame:
    """The link-resolved Titles fact under the insert-only state."""
    r = resolved_table(ld, "Titles", "insert_only", TITLE_FACT_COLUMNS)
    return r.select(
        "record_id", "title", "release_year", "cast", "studio", "genres", "status",
        "added_on", "rating", "featured",
    )


def named_table_roundtrip(
    spark: SparkSession, root: str, database: str | None = None, name: str = "titles"
) -> DataFrame:
    """Write the resolved Titles fact to a named catalog table, replacing
    earlier contents, and read it back by name."""
    ld = Landing(spark, root)
    if database is None:
        work = fresh_work_dir(spark, "named-table")
        database = "relink_" + work.rsplit("-", 1)[-1]
        S.ensure_database(spark, database, f"{work}/{database}.db")
    else:
        S.ensure_database(spark, database)
    fact = titles_fact(ld)
    S.write_named_table(fact, database, name)
    return S.read_named_table(spark, database, name)


# -- star projections -------------------------------------------------------

def dimension(ld: Landing, table: str, policy: str = "insert_only") -> DataFrame:
    """Dimension of a table: record id and every field not typed as an array
    in the latest schema, under declared names; cells kept as variants."""
    tid = ld.tid(table)
    scalars = [f.name for f in ld.catalog.table_fields(tid) if not f.is_array]
    return state(ld.table_versions(tid), {n: _cell(n) for n in scalars}, policy)


def project_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The People dimension: every scalar field, all array fields dropped."""
    d = dimension(Landing(spark, root), "People")
    return d.select(
        "record_id",
        C.as_text(F.col("Name")).alias("Name"),
        C.as_date(F.col("Born")).alias("Born"),
        C.as_text(F.col("Email")).alias("Email"),
        C.as_text(F.col("Bio")).alias("Bio"),
    )


def typing_for(field_type: str):
    """Bridge typing of an array field: link labels are resolved separately,
    string arrays stay strings, objects become their JSON text."""
    if field_type in ("multipleAttachments", "multipleCollaborators"):
        return C.as_json_array
    return C.as_string_array


def bridge_source(ld: Landing, table: str, policy: str = "insert_only") -> DataFrame:
    """Label, array fields and record id of a fact, links resolved to labels;
    array columns named with spaces turned into ``_``."""
    tid = ld.tid(table)
    fields = ld.catalog.table_fields(tid)
    primary = fields[0].name
    arrays = [f for f in fields if f.is_array]
    links = {f.name.replace(" ", "_"): (f.name, f.linked_table_id) for f in arrays if f.is_link}
    others = {f.name.replace(" ", "_"): (f.name, typing_for(f.type)) for f in arrays if not f.is_link}
    raw = {primary: _cell(primary)}
    raw.update({out: _cell(name) for out, (name, _) in links.items()})
    raw.update({out: _cell(name) for out, (name, _) in others.items()})
    st = state(ld.table_versions(tid), raw, policy)
    ids = st.select(
        "record_id",
        C.as_text_or_json(F.col(primary)).alias(primary),
        *[
            (C.as_string_array(F.col(out)) if out in links else others[out][1](F.col(out))).alias(out)
            for out in [f.name.replace(" ", "_") for f in arrays]
        ],
    )
    lookup = ld.labels(sorted({t for _, t in links.values()}), policy)
    return L.resolve_links(ids, "record_id", {o: t for o, (_, t) in links.items()}, lookup)


def project_bridge(spark: SparkSession, root: str) -> DataFrame:
    """The resolved Titles fact cut to its label, array fields and record id."""
    return bridge_source(Landing(spark, root), "Titles")


def explode_bridge_frame(bridge: DataFrame, array_columns: list[str]) -> DataFrame:
    """Explode each array column in turn: the Cartesian product of a record's
    arrays, a null or empty array contributing one null."""
    out = bridge
    for c in array_columns:
        out = out.withColumn(c, F.explode_outer(F.col(f"`{c}`")))
    return out


def explode_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Every combination of the Titles bridge's array elements, per record."""
    b = bridge_source(Landing(spark, root), "Titles")
    arrays = [c for c in b.columns if c not in ("record_id", "Title")]
    return explode_bridge_frame(b, arrays).select("record_id", "Title", *arrays)


# Reference SQL (DuckDB, tables registered as views under their names).

TITLE_LINK_LABELS_SQL = """
WITH titles AS (SELECT DISTINCT table_id FROM base_fields WHERE table_name = 'Titles'),
prim AS (SELECT DISTINCT table_id, field_name FROM base_fields WHERE field_pos = 0),
links AS (SELECT DISTINCT f.field_name, f.linked_table_id FROM base_fields f JOIN titles USING (table_id)
          WHERE f.field_type = 'multipleRecordLinks'),
v AS (SELECT DISTINCT table_id, record_id, extract_id, extracted_at, landed_at, fields_json FROM landed_records),
vn AS (SELECT *, row_number() OVER (PARTITION BY table_id, record_id
                                    ORDER BY extracted_at, landed_at, extract_id, fields_json) AS n FROM v),
lab AS (
  SELECT vn.table_id, vn.record_id,
         arg_max(json_extract_string(json_extract(vn.fields_json, '$."' || p.field_name || '"'), '$'), vn.n)
           FILTER (WHERE json_type(vn.fields_json, '$."' || p.field_name || '"') NOT IN ('NULL')) AS label
  FROM vn JOIN prim p USING (table_id) GROUP BY ALL),
recs AS (SELECT DISTINCT record_id FROM vn JOIN titles USING (table_id)),
c AS (SELECT vn.record_id, l.field_name, l.linked_table_id, vn.n,
             json_extract(vn.fields_json, '$."' || l.field_name || '"') AS c
      FROM vn JOIN titles USING (table_id) JOIN links l ON TRUE),
st AS (SELECT record_id, field_name, linked_table_id, arg_max(c, n) AS c
       FROM c WHERE c IS NOT NULL AND json_type(c) <> 'NULL' GROUP BY ALL),
e AS (SELECT record_id, field_name, linked_table_id, u.i AS pos, u.x AS target_id
      FROM st, unnest(from_json(c, '["VARCHAR"]')) WITH ORDINALITY AS u(x, i) WHERE json_type(c) = 'ARRAY'),
r AS (SELECT e.record_id, e.field_name, list(lab.label ORDER BY e.pos) AS labels
      FROM e LEFT JOIN lab ON lab.table_id = e.linked_table_id AND lab.record_id = e.target_id GROUP BY ALL)
SELECT recs.record_id,
       coalesce(any_value(r.labels) FILTER (WHERE r.field_name = 'Cast'), []) AS cast,
       coalesce(any_value(r.labels) FILTER (WHERE r.field_name = 'Studio'), []) AS studio,
       coalesce(any_value(r.labels) FILTER (WHERE r.field_name = 'Sequel Of'), []) AS sequel_of
FROM recs LEFT JOIN r USING (record_id) GROUP BY recs.record_id
"""

TITLES_UPSERT_MERGE_SQL = """
WITH titles AS (SELECT DISTINCT table_id FROM base_fields WHERE table_name = 'Titles'),
v AS (SELECT DISTINCT l.record_id, l.extract_id, l.extracted_at, l.landed_at, l.fields_json
      FROM landed_records l JOIN titles USING (table_id)),
vn AS (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY extracted_at, landed_at, extract_id, fields_json) AS n
       FROM v),
keys AS (SELECT unnest(['Title', 'Release Year', 'Runtime (min)', 'Synopsis', 'Summary', 'Box Office', 'Cast']) AS k),
c AS (SELECT vn.record_id, vn.n, vn.extracted_at, keys.k, json_extract(vn.fields_json, '$."' || keys.k || '"') AS c
      FROM vn JOIN keys ON TRUE),
nn AS (SELECT * FROM c WHERE c IS NOT NULL AND json_type(c) <> 'NULL'),
s AS (SELECT record_id, k, arg_max(c, n) AS c FROM nn
      WHERE extracted_at < TIMESTAMPTZ '2026-02-15 00:00:00+00' GROUP BY ALL),
e_last AS (SELECT record_id, max(n) AS n FROM vn WHERE extracted_at >= TIMESTAMPTZ '2026-02-15 00:00:00+00' GROUP BY ALL),
e AS (SELECT nn.record_id, nn.k, nn.c FROM nn JOIN e_last USING (record_id, n)),
recs AS (SELECT DISTINCT record_id FROM vn WHERE extracted_at < TIMESTAMPTZ '2026-02-15 00:00:00+00'
         UNION SELECT record_id FROM e_last),
m AS (SELECT coalesce(e.record_id, s.record_id) AS record_id, coalesce(e.k, s.k) AS k, coalesce(e.c, s.c) AS c
      FROM s FULL JOIN e ON s.record_id = e.record_id AND s.k = e.k)
SELECT recs.record_id,
  any_value(json_extract_string(c, '$')) FILTER (WHERE k = 'Title' AND json_type(c) = 'VARCHAR') AS title,
  any_value(TRY_CAST(c AS BIGINT)) FILTER (WHERE k = 'Release Year' AND json_type(c) IN ('BIGINT', 'UBIGINT')) AS release_year,
  any_value(CASE WHEN json_type(c) = 'VARCHAR' THEN json_extract_string(c, '$') ELSE CAST(c AS VARCHAR) END)
    FILTER (WHERE k = 'Runtime (min)' AND json_type(c) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')) AS runtime_min,
  any_value(json_extract_string(c, '$')) FILTER (WHERE k = 'Synopsis' AND json_type(c) = 'VARCHAR') AS synopsis,
  any_value(json_extract_string(c, '$')) FILTER (WHERE k = 'Summary' AND json_type(c) = 'VARCHAR') AS summary,
  any_value(TRY_CAST(c AS DOUBLE)) FILTER (WHERE k = 'Box Office' AND json_type(c) IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS box_office,
  any_value(from_json(c, '["VARCHAR"]')) FILTER (WHERE k = 'Cast' AND json_type(c) = 'ARRAY') AS cast
FROM recs LEFT JOIN m USING (record_id) GROUP BY recs.record_id
"""

TITLES_SNAPSHOT_DIFF_SQL = """
WITH titles AS (SELECT DISTINCT table_id FROM base_fields WHERE table_name = 'Titles'),
v AS (SELECT DISTINCT l.record_id, l.extract_id, l.extracted_at, l.landed_at, l.fields_json
      FROM landed_records l JOIN titles USING (table_id)),
vn AS (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY extracted_at, landed_at, extract_id, fields_json) AS n
       FROM v),
c AS (SELECT record_id, landed_at, n, k AS field_name, json_extract(fields_json, '$."' || k || '"') AS c
      FROM vn, unnest(json_keys(fields_json)) AS t(k)),
nn AS (SELECT * FROM c WHERE json_type(c) <> 'NULL'),
a AS (SELECT record_id, field_name, arg_max(c, n) AS c FROM nn
      WHERE landed_at <= TIMESTAMPTZ '2026-02-01 00:00:00+00' GROUP BY ALL),
b AS (SELECT record_id, field_name, arg_max(c, n) AS c FROM nn
      WHERE landed_at <= TIMESTAMPTZ '2026-03-01 00:00:00+00' GROUP BY ALL)
SELECT coalesce(a.record_id, b.record_id) AS record_id, coalesce(a.field_name, b.field_name) AS field_name,
       CAST(a.c AS VARCHAR) AS old_value, CAST(b.c AS VARCHAR) AS new_value
FROM a FULL JOIN b ON a.record_id = b.record_id AND a.field_name = b.field_name
WHERE CAST(a.c AS VARCHAR) IS DISTINCT FROM CAST(b.c AS VARCHAR)
"""

TITLES_INSERT_ONLY_MERGE_SQL = """
WITH titles AS (SELECT DISTINCT table_id FROM base_fields WHERE table_name = 'Titles'),
v AS (SELECT DISTINCT l.record_id, l.extract_id, l.extracted_at, l.landed_at, l.fields_json
      FROM landed_records l JOIN titles USING (table_id)),
vn AS (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY extracted_at, landed_at, extract_id, fields_json) AS n
       FROM v),
s AS (SELECT record_id, arg_min(fields_json, n) AS j FROM vn
      WHERE extracted_at < TIMESTAMPTZ '2026-02-15 00:00:00+00' GROUP BY record_id),
e AS (SELECT record_id, arg_max(fields_json, n) AS j FROM vn
      WHERE extracted_at >= TIMESTAMPTZ '2026-02-15 00:00:00+00' GROUP BY record_id),
m AS (SELECT record_id, j FROM s
      UNION ALL SELECT record_id, j FROM e WHERE record_id NOT IN (SELECT record_id FROM s))
SELECT record_id,
  CASE WHEN json_type(j, '$."Title"') = 'VARCHAR' THEN json_extract_string(j, '$."Title"') END AS title,
  CASE WHEN json_type(j, '$."Release Year"') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(json_extract(j, '$."Release Year"') AS BIGINT) END AS release_year,
  CASE WHEN json_type(j, '$."Runtime (min)"') = 'VARCHAR' THEN json_extract_string(j, '$."Runtime (min)"')
       WHEN json_type(j, '$."Runtime (min)"') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN CAST(json_extract(j, '$."Runtime (min)"') AS VARCHAR) END AS runtime_min,
  CASE WHEN json_type(j, '$."Synopsis"') = 'VARCHAR' THEN json_extract_string(j, '$."Synopsis"') END AS synopsis,
  CASE WHEN json_type(j, '$."Summary"') = 'VARCHAR' THEN json_extract_string(j, '$."Summary"') END AS summary,
  CASE WHEN json_type(j, '$."Box Office"') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN TRY_CAST(json_extract(j, '$."Box Office"') AS DOUBLE) END AS box_office,
  CASE WHEN json_type(j, '$."Cast"') = 'ARRAY' THEN from_json(json_extract(j, '$."Cast"'), '["VARCHAR"]') END AS cast
FROM m
"""

TITLE_CAST_POSITIONS_SQL = """
WITH titles AS (SELECT DISTINCT table_id FROM base_fields WHERE table_name = 'Titles'),
v AS (SELECT DISTINCT l.record_id, l.extract_id, l.extracted_at, l.landed_at, l.fields_json
      FROM landed_records l JOIN titles USING (table_id)),
vn AS (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY extracted_at, landed_at, extract_id, fields_json) AS n
       FROM v),
st AS (SELECT record_id,
              arg_max(json_extract(fields_json, '$."Cast"'), n)
                FILTER (WHERE json_type(fields_json, '$."Cast"') NOT IN ('NULL')) AS c
       FROM vn GROUP BY record_id),
arr AS (SELECT record_id, CASE WHEN json_type(c) = 'ARRAY' THEN from_json(c, '["VARCHAR"]') END AS ids FROM st)
SELECT record_id, CAST(u.i - 1 AS INTEGER) AS pos, u.x AS person_id
FROM arr, unnest(ids) WITH ORDINALITY AS u(x, i) WHERE len(ids) > 0
UNION ALL
SELECT record_id, NULL, NULL FROM arr WHERE ids IS NULL OR len(ids) = 0
"""

TITLES_AS_OF_SQL = """
WITH titles AS (SELECT DISTINCT table_id FROM base_fields WHERE table_name = 'Titles'),
v AS (SELECT DISTINCT l.record_id, l.extract_id, l.extracted_at, l.landed_at, l.fields_json
      FROM landed_records l JOIN titles USING (table_id)
      WHERE l.landed_at <= TIMESTAMPTZ '2026-03-01 00:00:00+00'),
vn AS (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY extracted_at, landed_at, extract_id, fields_json) AS n
       FROM v),
keys AS (SELECT unnest(['Title', 'Release Year', 'Runtime (min)', 'Synopsis', 'Summary', 'Box Office', 'Cast']) AS k),
c AS (SELECT vn.record_id, vn.n, keys.k, json_extract(vn.fields_json, '$."' || keys.k || '"') AS c
      FROM vn JOIN keys ON TRUE),
s AS (SELECT record_id, k, arg_max(c, n) AS c FROM c WHERE c IS NOT NULL AND json_type(c) <> 'NULL' GROUP BY ALL),
recs AS (SELECT DISTINCT record_id FROM vn)
SELECT recs.record_id,
  any_value(json_extract_string(c, '$')) FILTER (WHERE k = 'Title' AND json_type(c) = 'VARCHAR') AS title,
  any_value(TRY_CAST(c AS BIGINT)) FILTER (WHERE k = 'Release Year' AND json_type(c) IN ('BIGINT', 'UBIGINT')) AS release_year,
  any_value(CASE WHEN json_type(c) = 'VARCHAR' THEN json_extract_string(c, '$') ELSE CAST(c AS VARCHAR) END)
    FILTER (WHERE k = 'Runtime (min)' AND json_type(c) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')) AS runtime_min,
  any_value(json_extract_string(c, '$')) FILTER (WHERE k = 'Synopsis' AND json_type(c) = 'VARCHAR') AS synopsis,
  any_value(json_extract_string(c, '$')) FILTER (WHERE k = 'Summary' AND json_type(c) = 'VARCHAR') AS summary,
  any_value(TRY_CAST(c AS DOUBLE)) FILTER (WHERE k = 'Box Office' AND json_type(c) IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS box_office,
  any_value(from_json(c, '["VARCHAR"]')) FILTER (WHERE k = 'Cast' AND json_type(c) = 'ARRAY') AS cast
FROM recs LEFT JOIN s USING (record_id) GROUP BY recs.record_id
"""

TITLES_UNION_SQL = """
WITH titles AS (SELECT DISTINCT table_id FROM base_fields WHERE table_name = 'Titles'),
v AS (SELECT DISTINCT l.record_id, l.extract_id, l.extracted_at, l.landed_at, l.fields_json
      FROM landed_records l JOIN titles USING (table_id)),
vn AS (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY extracted_at, landed_at, extract_id, fields_json) AS n
       FROM v),
s AS (SELECT 'snapshot' AS source, record_id, arg_min(fields_json, n) AS j FROM vn
      WHERE extracted_at < TIMESTAMPTZ '2026-02-15 00:00:00+00' GROUP BY record_id),
e AS (SELECT 'extract' AS source, record_id, arg_max(fields_json, n) AS j FROM vn
      WHERE extracted_at >= TIMESTAMPTZ '2026-02-15 00:00:00+00' GROUP BY record_id),
m AS (SELECT * FROM s UNION ALL SELECT * FROM e)
SELECT source, record_id,
  CASE WHEN json_type(j, '$."Title"') = 'VARCHAR' THEN json_extract_string(j, '$."Title"') END AS title,
  CASE WHEN json_type(j, '$."Release Year"') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(json_extract(j, '$."Release Year"') AS BIGINT) END AS release_year,
  CASE WHEN json_type(j, '$."Runtime (min)"') = 'VARCHAR' THEN json_extract_string(j, '$."Runtime (min)"')
       WHEN json_type(j, '$."Runtime (min)"') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN CAST(json_extract(j, '$."Runtime (min)"') AS VARCHAR) END AS runtime_min,
  CASE WHEN json_type(j, '$."Synopsis"') = 'VARCHAR' THEN json_extract_string(j, '$."Synopsis"') END AS synopsis,
  CASE WHEN json_type(j, '$."Summary"') = 'VARCHAR' THEN json_extract_string(j, '$."Summary"') END AS summary,
  CASE WHEN json_type(j, '$."Box Office"') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN TRY_CAST(json_extract(j, '$."Box Office"') AS DOUBLE) END AS box_office,
  CASE WHEN json_type(j, '$."Cast"') = 'ARRAY' THEN from_json(json_extract(j, '$."Cast"'), '["VARCHAR"]') END AS cast
FROM m
"""

SCREENINGS_TYPED_SQL = """
WITH scr AS (SELECT DISTINCT table_id FROM base_fields WHERE table_name = 'Screenings'),
v AS (SELECT DISTINCT l.* FROM landed_records l JOIN scr USING (table_id))
SELECT record_id, extract_id, extracted_at, landed_at,
  CASE WHEN json_type(fields_json, '$."Screening Code"') = 'VARCHAR'
       THEN json_extract_string(fields_json, '$."Screening Code"') END AS screening_code,
  CASE WHEN json_type(fields_json, '$."Title"') = 'ARRAY'
       THEN from_json(json_extract(fields_json, '$."Title"'), '["VARCHAR"]') END AS title,
  CASE WHEN json_type(fields_json, '$."Venue"') = 'VARCHAR' THEN json_extract_string(fields_json, '$."Venue"') END AS venue,
  CASE WHEN json_type(fields_json, '$."Starts At"') = 'VARCHAR'
        AND regexp_matches(json_extract_string(fields_json, '$."Starts At"'),
                           '^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}(:\\d{2}(\\.\\d{1,9})?)?Z$')
       THEN TRY_CAST(json_extract_string(fields_json, '$."Starts At"') AS TIMESTAMPTZ) END AS starts_at,
  CASE WHEN json_type(fields_json, '$."Seats Sold"') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(json_extract(fields_json, '$."Seats Sold"') AS BIGINT) END AS seats_sold,
  CASE WHEN json_type(fields_json, '$."Ticket Price"') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN TRY_CAST(json_extract(fields_json, '$."Ticket Price"') AS DOUBLE) END AS ticket_price,
  CASE WHEN json_type(fields_json, '$."Revenue"') <> 'NULL'
       THEN CAST(json_extract(fields_json, '$."Revenue"') AS VARCHAR) END AS revenue
FROM v
"""

PEOPLE_DIMENSION_SQL = """
WITH people AS (SELECT DISTINCT table_id FROM base_fields WHERE table_name = 'People'),
v AS (SELECT DISTINCT l.record_id, l.extract_id, l.extracted_at, l.landed_at, l.fields_json
      FROM landed_records l JOIN people USING (table_id)),
f AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY record_id
                                                 ORDER BY extracted_at, landed_at, extract_id, fields_json) = 1)
SELECT record_id,
  CASE WHEN json_type(fields_json, '$."Name"') = 'VARCHAR' THEN json_extract_string(fields_json, '$."Name"') END AS "Name",
  CASE WHEN json_type(fields_json, '$."Born"') = 'VARCHAR'
        AND regexp_matches(json_extract_string(fields_json, '$."Born"'), '^\\d{4}-\\d{2}-\\d{2}$')
       THEN TRY_CAST(json_extract_string(fields_json, '$."Born"') AS DATE) END AS "Born",
  CASE WHEN json_type(fields_json, '$."Email"') = 'VARCHAR' THEN json_extract_string(fields_json, '$."Email"') END AS "Email",
  CASE WHEN json_type(fields_json, '$."Bio"') = 'VARCHAR' THEN json_extract_string(fields_json, '$."Bio"') END AS "Bio"
FROM f
"""

TITLES_MIGRATED_SQL = """
WITH titles AS (SELECT DISTINCT table_id FROM base_fields WHERE table_name = 'Titles'),
v AS (SELECT DISTINCT l.record_id, l.extract_id, l.extracted_at, l.landed_at, l.fields_json
      FROM landed_records l JOIN titles USING (table_id)),
vn AS (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY extracted_at, landed_at, extract_id, fields_json) AS n
       FROM v),
c AS (SELECT record_id, n,
        coalesce(CASE WHEN json_type(fields_json, '$."Synopsis"') <> 'NULL' THEN json_extract(fields_json, '$."Synopsis"') END,
                 CASE WHEN json_type(fields_json, '$."Summary"') <> 'NULL' THEN json_extract(fields_json, '$."Summary"') END) AS sc,
        CASE WHEN json_type(fields_json, '$."Runtime (min)"') <> 'NULL' THEN json_extract(fields_json, '$."Runtime (min)"') END AS rc,
        CASE WHEN json_type(fields_json, '$."Box Office"') <> 'NULL' THEN json_extract(fields_json, '$."Box Office"') END AS bc
      FROM vn),
s AS (SELECT record_id, arg_max(sc, n) FILTER (WHERE sc IS NOT NULL) AS sc,
             arg_max(rc, n) FILTER (WHERE rc IS NOT NULL) AS rc, arg_max(bc, n) FILTER (WHERE bc IS NOT NULL) AS bc
      FROM c GROUP BY record_id)
SELECT record_id,
  CASE WHEN json_type(sc) = 'VARCHAR' THEN json_extract_string(sc, '$') END AS summary,
  CASE WHEN json_type(rc) = 'VARCHAR' THEN json_extract_string(rc, '$')
       WHEN json_type(rc) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(rc AS VARCHAR) END AS runtime_min,
  CASE WHEN json_type(bc) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(bc AS DOUBLE) END AS box_office
FROM s
"""

TITLES_TWO_RUNS_SQL = """
WITH titles AS (SELECT DISTINCT table_id FROM base_fields WHERE table_name = 'Titles'),
v AS (SELECT DISTINCT l.record_id, l.extract_id, l.extracted_at, l.landed_at, l.fields_json
      FROM landed_records l JOIN titles USING (table_id)),
vn AS (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY extracted_at, landed_at, extract_id, fields_json) AS n
       FROM v),
runs AS (SELECT 1 AS run, record_id, arg_max(fields_json, n) AS j FROM vn
         WHERE extracted_at < TIMESTAMPTZ '2026-02-15 00:00:00+00' GROUP BY record_id
         UNION ALL
         SELECT 2, record_id, arg_max(fields_json, n) FROM vn
         WHERE extracted_at >= TIMESTAMPTZ '2026-02-15 00:00:00+00' GROUP BY record_id),
t AS (SELECT run, record_id,
  CASE WHEN json_type(j, '$."Title"') = 'VARCHAR' THEN json_extract_string(j, '$."Title"') END AS title,
  CASE WHEN json_type(j, '$."Release Year"') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(json_extract(j, '$."Release Year"') AS BIGINT) END AS release_year,
  CASE WHEN json_type(j, '$."Runtime (min)"') = 'VARCHAR' THEN json_extract_string(j, '$."Runtime (min)"')
       WHEN json_type(j, '$."Runtime (min)"') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN CAST(json_extract(j, '$."Runtime (min)"') AS VARCHAR) END AS runtime_min,
  CASE WHEN json_type(j, '$."Synopsis"') = 'VARCHAR' THEN json_extract_string(j, '$."Synopsis"') END AS synopsis,
  CASE WHEN json_type(j, '$."Summary"') = 'VARCHAR' THEN json_extract_string(j, '$."Summary"') END AS summary,
  CASE WHEN json_type(j, '$."Box Office"') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN TRY_CAST(json_extract(j, '$."Box Office"') AS DOUBLE) END AS box_office,
  CASE WHEN json_type(j, '$."Cast"') = 'ARRAY' THEN from_json(json_extract(j, '$."Cast"'), '["VARCHAR"]') END AS cast
  FROM runs),
a AS (SELECT * FROM t WHERE run = 1),
b AS (SELECT * FROM t WHERE run = 2)
SELECT coalesce(b.record_id, a.record_id) AS record_id, coalesce(b.title, a.title) AS title,
       coalesce(b.release_year, a.release_year) AS release_year, coalesce(b.runtime_min, a.runtime_min) AS runtime_min,
       coalesce(b.synopsis, a.synopsis) AS synopsis, coalesce(b.summary, a.summary) AS summary,
       coalesce(b.box_office, a.box_office) AS box_office, coalesce(b.cast, a.cast) AS cast
FROM a FULL JOIN b ON a.record_id = b.record_id
"""

TITLES_BRIDGE_SQL = """
WITH titles AS (SELECT DISTINCT table_id FROM base_fields WHERE table_name = 'Titles'),
prim AS (SELECT DISTINCT table_id, field_name FROM base_fields WHERE field_pos = 0),
v AS (SELECT DISTINCT table_id, record_id, extract_id, extracted_at, landed_at, fields_json FROM landed_records),
firstv AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY table_id, record_id
                                                      ORDER BY extracted_at, landed_at, extract_id, fields_json) = 1),
lab AS (SELECT f.table_id, f.record_id,
               CASE WHEN json_type(f.fields_json, '$."' || p.field_name || '"') = 'VARCHAR'
                    THEN json_extract_string(f.fields_json, '$."' || p.field_name || '"')
                    WHEN json_type(f.fields_json, '$."' || p.field_name || '"') <> 'NULL'
                    THEN CAST(json_extract(f.fields_json, '$."' || p.field_name || '"') AS VARCHAR) END AS label
        FROM firstv f JOIN prim p USING (table_id)),
t AS (SELECT f.record_id, f.fields_json FROM firstv f JOIN titles USING (table_id)),
links AS (SELECT DISTINCT f.field_name, f.linked_table_id FROM base_fields f JOIN titles USING (table_id)
          WHERE f.field_type = 'multipleRecordLinks'),
e AS (SELECT t.record_id, l.field_name, u.i, lab.label
      FROM t JOIN links l ON json_type(t.fields_json, '$."' || l.field_name || '"') = 'ARRAY',
           unnest(from_json(json_extract(t.fields_json, '$."' || l.field_name || '"'), '["VARCHAR"]')) WITH ORDINALITY AS u(x, i)
      LEFT JOIN lab ON lab.table_id = l.linked_table_id AND lab.record_id = u.x),
r AS (SELECT record_id, field_name, list(label ORDER BY i) AS labels FROM e GROUP BY ALL)
SELECT t.record_id,
  CASE WHEN json_type(t.fields_json, '$."Title"') = 'VARCHAR' THEN json_extract_string(t.fields_json, '$."Title"')
       WHEN json_type(t.fields_json, '$."Title"') <> 'NULL' THEN CAST(json_extract(t.fields_json, '$."Title"') AS VARCHAR)
       END AS "Title",
  coalesce((SELECT labels FROM r WHERE r.record_id = t.record_id AND r.field_name = 'Cast'), []) AS "Cast",
  coalesce((SELECT labels FROM r WHERE r.record_id = t.record_id AND r.field_name = 'Studio'), []) AS "Studio",
  CASE WHEN json_type(t.fields_json, '$."Genres"') = 'ARRAY'
       THEN from_json(json_extract(t.fields_json, '$."Genres"'), '["VARCHAR"]') END AS "Genres",
  CASE WHEN json_type(t.fields_json, '$."Poster"') = 'ARRAY'
       THEN list_transform(from_json(json_extract(t.fields_json, '$."Poster"'), '["JSON"]'), lambda x: CAST(x AS VARCHAR)) END AS "Poster",
  CASE WHEN json_type(t.fields_json, '$."Curators"') = 'ARRAY'
       THEN list_transform(from_json(json_extract(t.fields_json, '$."Curators"'), '["JSON"]'), lambda x: CAST(x AS VARCHAR)) END AS "Curators",
  CASE WHEN json_type(t.fields_json, '$."Cast Names"') = 'ARRAY'
       THEN from_json(json_extract(t.fields_json, '$."Cast Names"'), '["VARCHAR"]') END AS "Cast_Names",
  coalesce((SELECT labels FROM r WHERE r.record_id = t.record_id AND r.field_name = 'Sequel Of'), []) AS "Sequel_Of"
FROM t
"""

# The bridge rows: each array of the bridge above unnested in turn, an empty
# or null array giving one null.
TITLES_BRIDGE_ROWS_SQL = "WITH b0 AS (" + TITLES_BRIDGE_SQL + """),
b1 AS (SELECT b0.* EXCLUDE ("Cast"), u.x AS "Cast" FROM b0,
       unnest(CASE WHEN len(b0."Cast") > 0 THEN b0."Cast" ELSE [NULL] END) AS u(x)),
b2 AS (SELECT b1.* EXCLUDE ("Studio"), u.x AS "Studio" FROM b1,
       unnest(CASE WHEN len(b1."Studio") > 0 THEN b1."Studio" ELSE [NULL] END) AS u(x)),
b3 AS (SELECT b2.* EXCLUDE ("Genres"), u.x AS "Genres" FROM b2,
       unnest(CASE WHEN len(b2."Genres") > 0 THEN b2."Genres" ELSE [NULL] END) AS u(x)),
b4 AS (SELECT b3.* EXCLUDE ("Poster"), u.x AS "Poster" FROM b3,
       unnest(CASE WHEN len(b3."Poster") > 0 THEN b3."Poster" ELSE [NULL] END) AS u(x)),
b5 AS (SELECT b4.* EXCLUDE ("Curators"), u.x AS "Curators" FROM b4,
       unnest(CASE WHEN len(b4."Curators") > 0 THEN b4."Curators" ELSE [NULL] END) AS u(x)),
b6 AS (SELECT b5.* EXCLUDE ("Cast_Names"), u.x AS "Cast_Names" FROM b5,
       unnest(CASE WHEN len(b5."Cast_Names") > 0 THEN b5."Cast_Names" ELSE [NULL] END) AS u(x)),
b7 AS (SELECT b6.* EXCLUDE ("Sequel_Of"), u.x AS "Sequel_Of" FROM b6,
       unnest(CASE WHEN len(b6."Sequel_Of") > 0 THEN b6."Sequel_Of" ELSE [NULL] END) AS u(x))
SELECT record_id, "Title", "Cast", "Studio", "Genres", "Poster", "Curators", "Cast_Names", "Sequel_Of" FROM b7
"""
