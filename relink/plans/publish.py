"""Publishing jobs: rendered cells, snapshot round trips and the export
pipelines that merge each run into the previous snapshot.

Every export writes a new snapshot version per table (see
:mod:`relink.sources.snapshots`), so a run can be stopped at any moment and
simply started again; readers always see the last complete snapshot.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relink.functions import cells as C
from relink.functions.names import NameCollisionError, normalized_names
from relink.functions.render import locale, render
from relink.operators import links as L
from relink.operators import merge as M
from relink.operators.versions import (
    VORDER, first_versions, state, version_cells, with_schema_version,
)
from relink.plans.context import Landing
from relink.plans.titles import explode_bridge_frame
from relink.session import fresh_work_dir, reliable_checkpoint
from relink.sources import snapshots as S
from relink.sources.catalog import TableConfig

log = logging.getLogger("relink")

VERSION_KEY = ["table_id", "record_id", "extract_id", "extracted_at", "landed_at", "tie"]


@dataclass
class ExportReport:
    """What an export run wrote and which tables it had to skip."""

    written: dict[str, str] = field(default_factory=dict)
    errors: dict[str, str] = field(default_factory=dict)


# -- rendering --------------------------------------------------------------

def _types_with_targets(ld: Landing) -> DataFrame:
    return ld.declared_schema_broadcast("table_id", "schema_version", "field_name", "field_type", "linked_table_id")


def rendered_cells(
    ld: Landing, versions: DataFrame, cfg: TableConfig, user_locale: str | None = None
) -> DataFrame:
    """Display text of every non-null cell of the given versions of one
    table, by row-schema type, in ``user_locale`` or else the configured one.  Links show the targets' labels (insert-only
    state), skipping unknown or unlabelled targets."""
    v = with_schema_version(versions, ld.runs)
    cells = version_cells(v, [*VERSION_KEY, "schema_version"]).join(
        _types_with_targets(ld), ["table_id", "schema_version", "field_name"], "left"
    )
    loc = locale(user_locale or cfg.user_locale)
    tz = cfg.time_zone or "UTC"
    is_link = F.col("field_type") == C.LINK_TYPE
    plain = cells.where(~is_link | F.col("field_type").isNull()).select(
        *VERSION_KEY, "field_name", render(F.col("field_type"), F.col("value"), loc, tz).alias("text")
    )
    link_cells = cells.where(is_link)
    ids = link_cells.select(
        *VERSION_KEY, "field_name", "linked_table_id",
        C.as_string_array(F.col("value")).alias("_ids"),
        F.when(C.kind(F.col("value")) == "string", C.as_text(F.col("value"))).alias("_bare"),
    )
    targets = sorted({f.linked_table_id for f in ld.catalog.fields if f.table_id == cfg.table_id and f.is_link})
    lab = ld.labels(targets, "insert_only").select(
        F.col("table_id").alias("linked_table_id"), F.col("record_id").alias("_id"), "label"
    ) if targets else None
    exploded = ids.select(*VERSION_KEY, "field_name", "linked_table_id", F.posexplode("_ids").alias("pos", "_id"))
    if lab is not None:
        named = exploded.join(lab, ["linked_table_id", "_id"]).where(F.col("label").isNotNull())
    else:
        named = exploded.withColumn("label", F.lit(None).cast("string")).where(F.lit(False))
    joined = named.groupBy(*VERSION_KEY, "field_name").agg(
        F.array_sort(F.collect_list(F.struct("pos", "label"))).alias("_s")
    )
    links = ids.join(joined, [*VERSION_KEY, "field_name"], "left").select(
        *VERSION_KEY, "field_name",
        F.when(F.col("_ids").isNotNull(),
               F.coalesce(F.array_join(F.transform("_s", lambda e: e.getField("label")), loc.list_separator), F.lit("")))
        .otherwise(F.coalesce(F.col("_bare"), F.lit(""))).alias("text"),
    )
    return plain.unionByName(links)


def string_tables(ld: Landing) -> list[TableConfig]:
    return [c for c in ld.export_config if c.cell_format == "string"]


def render_cells(spark: SparkSession, root: str, user_locale: str | None = None) -> DataFrame:
    """Display text of every landed cell of the string-format tables, in
    ``user_locale`` or else in each table's configured locale."""
    ld = Landing(spark, root)
    out = None
    for cfg in string_tables(ld):
        v = ld.versions.where(F.col("table_id") == cfg.table_id)
        r = rendered_cells(ld, v, cfg, user_locale)
        out = r if out is None else out.unionByName(r)
    if out is None:
        return spark.createDataFrame([], "table_id string, record_id string, extract_id bigint, "
                                     "extracted_at timestamp, landed_at timestamp, field_name string, text string")
    return out.select("table_id", "record_id", "extract_id", "extracted_at", "landed_at", "field_name", "text")


def render_cells_locales(
    spark: SparkSession, root: str, locales: tuple[str, ...] = ("en-us", "de-de", "sv-se")
) -> DataFrame:
    """The rendered cells once for each locale, to publish one export for
    readers of several countries."""
    out = None
    for name in locales:
        r = render_cells(spark, root, name)
        r = r.select(F.lit(name).alias("locale"), *r.columns)
        out = r if out is None else out.unionByName(r)
    return out


# -- snapshot round trips ---------------------------------------------------

PEOPLE_COLUMNS = {
    "name": ("Name", C.as_text),
    "born": ("Born", C.as_date),
    "roles": ("Roles", C.as_string_array),
    "agency": ("Agency", C.as_string_array),
    "email": ("Email", C.as_text),
    "bio": ("Bio", C.as_text),
}

PHOTO = "struct<id:string,url:string,filename:string,size:bigint,type:string>"
SAMPLE_COLUMNS = {
    "sample_id": ("Sample ID", C.as_text),
    "site": ("Site", C.as_string_array),
    "collected_by": ("Collected By", C.as_string_array),
    "collected_at": ("Collected At", C.as_instant),
    "ph": ("pH", C.as_number),
    "depth_m": ("Depth (m)", C.as_number),
    "notes": ("Notes", C.as_text),
    "photos": ("Photos", lambda v: C.as_struct_array(v, PHOTO)),
    "flags": ("Flags", C.as_string_array),
}


def typed_state(ld: Landing, table: str, spec: dict, policy: str) -> DataFrame:
    tid = ld.tid(table)
    raw = {out: C.cell(F.col("_f"), name) for out, (name, _) in spec.items()}
    st = state(ld.table_versions(tid), raw, policy)
    return st.select("record_id", *[fn(F.col(out)).alias(out) for out, (_, fn) in spec.items()])


def csv_snapshot_roundtrip(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Write the typed People snapshot as CSV (header, arrays as JSON text,
    schema stored beside it) and return the rows read back with that schema."""
    ld = Landing(spark, root)
    df = typed_state(ld, "People", PEOPLE_COLUMNS, "upsert")
    dest = dest or fresh_work_dir(spark, "csv-roundtrip")
    version = S.write_csv_snapshot(df, dest)
    return S.read_csv_version(spark, version)


def ndjson_snapshot_roundtrip(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Write the typed Samples snapshot as NDJSON (null fields kept, nesting
    intact) and return the rows read back with the stored schema."""
    ld = Landing(spark, root)
    df = typed_state(ld, "Samples", SAMPLE_COLUMNS, "upsert")
    dest = dest or fresh_work_dir(spark, "ndjson-roundtrip")
    version = S.write_ndjson_snapshot(df, dest)
    return S.read_ndjson_version(spark, version)


# -- shared pieces of the exports ------------------------------------------

def destination(cfg: TableConfig, out_root: str) -> str:
    rel = cfg.destination.format(base_id=cfg.base_id, table_id=cfg.table_id, table_name=cfg.table_name)
    return f"{out_root.rstrip('/')}/{rel}"


def long_rows(snapshot: DataFrame, base_id: str, table_name: str) -> DataFrame:
    """One row per (record, column) with a non-null value.  String columns
    are taken as they are (JSON text in the upsert export, display text in
    the string export); other columns are turned into JSON text."""
    entries = []
    for f in snapshot.schema.fields:
        if f.name == "record_id":
            continue
        c = F.col(f"`{f.name}`")
        value = c if f.dataType.simpleString() == "string" else F.to_json(c)
        entries.append(F.struct(F.lit(f.name).alias("column"), value.alias("value")))
    if not entries:
        return snapshot.sparkSession.createDataFrame(
            [], "base_id string, table_name string, record_id string, column string, value string"
        )
    return snapshot.select(
        F.lit(base_id).alias("base_id"), F.lit(table_name).alias("table_name"), "record_id",
        F.explode(F.array(*entries)).alias("_e"),
    ).select("base_id", "table_name", "record_id", "_e.column", "_e.value").where(F.col("value").isNotNull())


# -- upsert export ----------------------------------------------------------

def upsert_snapshot(ld: Landing, cfg: TableConfig, labels: DataFrame | None = None) -> DataFrame:
    """A table's upsert export built from its landed versions; see
    :func:`build_upsert_snapshot`.  ``labels`` may supply a label lookup
    shared by all tables of a run."""
    tid = cfg.table_id
    v = with_schema_version(ld.table_versions(tid), ld.runs)
    names = value_fields(ld, tid)
    cells = v.select(
        "record_id", VORDER, linked_ids(ld, tid, F.col("_f")).alias("ids"),
        *[F.to_json(C.cell(F.col("_f"), n)).alias(f"f{i}") for i, n in enumerate(names)],
    )
    records = cells.groupBy("record_id").agg(
        F.max_by("ids", VORDER).alias("ids"),
        *[F.max_by(f"f{i}", F.when(F.col(f"f{i}").isNotNull(), F.col(VORDER))).alias(f"f{i}") for i in range(len(names))],
    )
    targets = upsert_link_targets(ld, tid)
    if not targets:
        lookup = None
    elif labels is not None:
        lookup = labels
    else:
        lookup = ld.labels(targets, "upsert")
    return build_upsert_snapshot(ld, cfg, records, lookup)


def upsert_link_targets(ld: Landing, table_id: str) -> list[str]:
    return sorted({f.linked_table_id for f in ld.catalog.fields if f.table_id == table_id and f.is_link})


def link_fields(ld: Landing, table_id: str) -> dict[str, str]:
    """Fields that are links in some schema version, with their target tables."""
    return {f.name: f.linked_table_id for f in ld.catalog.fields if f.table_id == table_id and f.is_link}


def value_fields(ld: Landing, table_id: str) -> list[str]:
    """Fields whose column holds JSON text: all but those that every schema
    version which has them declares as links."""
    plain = {f.name for f in ld.catalog.fields if f.table_id == table_id and not f.is_link}
    return [n for n in ld.catalog.all_field_names(table_id) if n in plain or n not in link_fields(ld, table_id)]


def linked_ids(ld: Landing, table_id: str, fields: Column) -> Column:
    """The ids of each link field, as ``l0, l1, ...``, of a version with the cells
    ``fields`` and a ``schema_version``.  A field that this schema doesn't declare
    as a link has no value, not an empty list."""
    declared = {(f.name, f.schema_version) for f in ld.catalog.fields if f.table_id == table_id and f.is_link}
    ids = [
        F.when(F.col("schema_version").isin(sorted({version for n, version in declared if n == name})),
               F.coalesce(C.as_string_array(C.cell(fields, name)), F.array().cast("array<string>")))
        for name in link_fields(ld, table_id)
    ]
    return F.struct(*[e.alias(f"l{i}") for i, e in enumerate(ids)]) if ids else F.lit(None)


def build_upsert_snapshot(ld: Landing, cfg: TableConfig, records: DataFrame, lookup: DataFrame | None) -> DataFrame:
    """A table's upsert export: one row per record, one column per
    normalized field name of any schema version.

    ``records``: one row a record with its ``record_id``, the ``ids`` that its
    latest version links to (:func:`linked_ids`) and ``f0, f1, ...``, the
    upsert-state cells of the :func:`value_fields` as JSON text.  ``lookup``: labels
    of the link targets.  A link column holds the labels of the ids where the
    row's schema declares the field a link, and the state cell where it declares
    the field something else."""
    names = ld.catalog.all_field_names(cfg.table_id)
    export = normalized_names(cfg.table_name, names)
    columns = {n: F.col(f"f{i}") for i, n in enumerate(value_fields(ld, cfg.table_id))}
    links = link_fields(ld, cfg.table_id)
    if links:
        ids = records.select(
            "record_id", *[F.col(f"ids.l{i}").alias(f"l{i}") for i in range(len(links))],
            *[F.col(f"ids.l{i}").isNotNull().alias(f"is{i}") for i in range(len(links))],
        )
        resolved = L.resolve_links(ids, "record_id", {f"l{i}": t for i, t in enumerate(links.values())}, lookup)
        records = records.drop("ids").join(resolved, "record_id", "left")
        for i, n in enumerate(links):
            columns[n] = F.when(F.col(f"is{i}"), F.to_json(f"l{i}")).otherwise(columns[n]) if n in columns else F.when(F.col(f"is{i}"), F.col(f"l{i}"))
    return records.select("record_id", *[columns[n].alias(export[n]) for n in names])


def shared_labels(ld: Landing, tables: list[str]) -> DataFrame | None:
    """Labels of every link target of ``tables``, computed once and stored, which
    serve all tables of a run."""
    targets = sorted({t for table_id in tables for t in upsert_link_targets(ld, table_id)})
    return reliable_checkpoint(ld.labels(targets, policy="upsert")) if targets else None


def export_upsert_run(
    ld: Landing, out_root: str, tables: list[str] | None = None, snapshot_of=None, merge: bool = True
) -> ExportReport:
    """One run of the upsert export over every upsert-policy table (or the
    named subset): merge into the previous snapshot, publish a new version.
    ``snapshot_of(cfg)`` builds a table's fresh snapshot (from the landed
    versions by default).  Without ``merge`` it replaces the previous one."""
    report = ExportReport()
    if snapshot_of is None:
        shared = shared_labels(ld, [
            c.table_id for c in ld.export_config if c.policy == "upsert" and (tables is None or c.table_id in tables)
        ])
        snapshot_of = lambda cfg: upsert_snapshot(ld, cfg, shared)
    for cfg in ld.export_config:
        if cfg.policy != "upsert" or (tables is not None and cfg.table_id not in tables):
            continue
        try:
            fresh = snapshot_of(cfg)
        except NameCollisionError as err:
            log.error("%s", err)
            report.errors[cfg.table_id] = str(err)
            continue
        dest = destination(cfg, out_root)
        report.written[cfg.table_id] = (
            _merge_and_publish(fresh, dest, "upsert")[0] if merge else S.write_csv_snapshot(fresh, dest, compressed=True)
        )
    return report


def _merge_and_publish(fresh: DataFrame, dest: str, policy: str) -> tuple[str, DataFrame]:
    spark = fresh.sparkSession
    previous = S.read_csv_snapshot(spark, dest)
    if previous is None:
        out = fresh
    else:
        fresh_aligned = fresh.select(*[F.col(f"`{c}`") for c in fresh.columns])
        merged = M.merge(previous, fresh_aligned, policy)
        ordered = [c for c in fresh.columns] + [c for c in previous.columns if c not in fresh.columns]
        out = merged.select(*[F.col(f"`{c}`") for c in ordered])
    version = S.write_csv_snapshot(out, dest)
    return version, S.read_csv_version(spark, version)


def latest_published(ld: Landing, out_root: str, policy: str) -> ExportReport:
    """The newest complete snapshot version of every table of ``policy``."""
    report = ExportReport()
    for cfg in ld.export_config:
        if cfg.policy == policy:
            v = S.latest_version(ld.spark, destination(cfg, out_root))
            if v is not None:
                report.written[cfg.table_id] = v
    return report


def published_rows(ld: Landing, report: ExportReport) -> DataFrame:
    out = None
    by_id = {c.table_id: c for c in ld.export_config}
    for tid, version in report.written.items():
        cfg = by_id[tid]
        snap = S.read_csv_version(ld.spark, version)
        rows = long_rows(snap, cfg.base_id, cfg.table_name)
        out = rows if out is None else out.unionByName(rows)
    if out is None:
        return ld.spark.createDataFrame(
            [], "base_id string, table_name string, record_id string, column string, value string"
        )
    return out


def export_upsert(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Export every upsert-policy table to a CSV snapshot at its destination
    and return the published cells as (table, record, column, JSON value)."""
    ld = Landing(spark, root)
    out_root = out_root or fresh_work_dir(spark, "export-upsert")
    report = export_upsert_run(ld, out_root)
    return published_rows(ld, report)


def export_rerun_after_stop(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """An upsert export restarted after a stop: the first run publishes some
    tables and leaves one table's new version half written (data without
    its commit marker); the restarted run needs no clean-up and ends with
    the snapshots of one uninterrupted run."""
    ld = Landing(spark, root)
    out_root = out_root or fresh_work_dir(spark, "export-rerun")
    upsert_tables = [c for c in ld.export_config if c.policy == "upsert"]
    half = len(upsert_tables) // 2
    labels = shared_labels(ld, [c.table_id for c in upsert_tables[: half + 1]])
    export_upsert_run(ld, out_root, [c.table_id for c in upsert_tables[:half]], lambda cfg: upsert_snapshot(ld, cfg, labels))
    if half < len(upsert_tables):
        cfg = upsert_tables[half]
        try:
            partial = upsert_snapshot(ld, cfg, labels)
            dest = destination(cfg, out_root)
            # The stopped run got as far as this table's data files but
            # never committed the version's schema.
            S.write_csv_data(partial.limit(1), S.next_version_dir(spark, dest))
        except NameCollisionError:
            pass
    report = export_upsert_run(ld, out_root)
    return published_rows(ld, report)


# -- string export ----------------------------------------------------------

def string_snapshot(ld: Landing, cfg: TableConfig) -> DataFrame:
    """A table's display-text snapshot under the insert-only state: the
    rendered cells of each record's first version, one column per
    normalized field name of any schema version."""
    cat = ld.catalog
    names = cat.all_field_names(cfg.table_id)
    export = normalized_names(cfg.table_name, names)
    v = ld.versions.where(F.col("table_id") == cfg.table_id)
    first = first_versions(v)
    r = rendered_cells(ld, first, cfg)
    wide = r.groupBy("record_id").pivot("field_name", names).agg(F.first("text"))
    records = first.select("record_id")
    wide = records.join(wide, "record_id", "left")
    return wide.select("record_id", *[F.col(f"`{n}`").alias(export[n]) for n in names])


def export_strings_run(ld: Landing, out_root: str) -> ExportReport:
    report = ExportReport()
    for cfg in string_tables(ld):
        try:
            fresh = string_snapshot(ld, cfg)
        except NameCollisionError as err:
            log.error("%s", err)
            report.errors[cfg.table_id] = str(err)
            continue
        version, _ = _merge_and_publish(fresh, destination(cfg, out_root), "insert_only")
        report.written[cfg.table_id] = version
    return report


def export_strings(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Export every string-format table as display text, merged insert-only
    into the previous snapshot, and return the published cells."""
    ld = Landing(spark, root)
    out_root = out_root or fresh_work_dir(spark, "export-strings")
    report = export_strings_run(ld, out_root)
    return published_rows(ld, report)


# -- star export ------------------------------------------------------------

def typed_by_declaration(field_type: str):
    if field_type in ("number", "currency"):
        return C.as_number
    if field_type == "checkbox":
        return C.as_checkbox
    if field_type == "date":
        return C.as_date
    if field_type == "dateTime":
        return C.as_instant
    if field_type in ("multipleSelects", "multipleLookupValues"):
        return C.as_string_array
    if field_type in ("multipleAttachments", "multipleCollaborators"):
        return C.as_json_array
    if field_type == "formula":
        return C.json_text
    return C.as_text_or_json


def star_fact(ld: Landing, table_id: str, labels: DataFrame | None = None) -> DataFrame:
    """Resolved fact: every field under its declared name (insert-only state).
    ``labels`` may supply an insert-only label lookup shared by a run."""
    fields = ld.catalog.table_fields(table_id)
    links = {f.name: f.linked_table_id for f in fields if f.is_link}
    raw = {f.name: C.cell(F.col("_f"), f.name) for f in fields}
    st = state(ld.table_versions(table_id), raw, "insert_only")
    typed = st.select(
        "record_id",
        *[(C.as_string_array(F.col(f"`{f.name}`")) if f.is_link else typed_by_declaration(f.type)(F.col(f"`{f.name}`"))).alias(f.name)
          for f in fields],
    )
    if not links:
        return typed
    lookup = labels if labels is not None else ld.labels(sorted(set(links.values())), "insert_only")
    return L.resolve_links(typed, "record_id", links, lookup)


def bridge_of_fact(ld: Landing, table_id: str, fact: DataFrame) -> DataFrame:
    """The bridge of a resolved fact: its label, its array fields (spaces in
    names turned into ``_``) and record id, each array exploded in turn."""
    fields = ld.catalog.table_fields(table_id)
    arrays = [f for f in fields if f.is_array]
    b = fact.select(
        "record_id", F.col(f"`{fields[0].name}`"),
        *[F.col(f"`{f.name}`").alias(f.name.replace(" ", "_")) for f in arrays],
    )
    return explode_bridge_frame(b, [f.name.replace(" ", "_") for f in arrays])


def star_dimension(ld: Landing, table_id: str) -> DataFrame:
    fields = [f for f in ld.catalog.table_fields(table_id) if not f.is_array]
    raw = {f.name: C.cell(F.col("_f"), f.name) for f in fields}
    st = state(ld.table_versions(table_id), raw, "insert_only")
    return st.select("record_id", *[typed_by_declaration(f.type)(F.col(f"`{f.name}`")).alias(f.name) for f in fields])


def star_database(base_id: str, prefix: str) -> str:
    return f"{prefix}_{base_id.lower()}"


def export_star_run(ld: Landing, prefix: str, location_root: str | None = None) -> list[tuple[str, str, int]]:
    """One run of the star export into one catalog database per base;
    returns (base_id, table_name, row count) of every written table."""
    spark = ld.spark
    out = []
    labels = None
    for cfg in ld.export_config:
        db = star_database(cfg.base_id, prefix)
        S.ensure_database(spark, db, f"{location_root}/{db}.db" if location_root else None)
        name = S.table_name(cfg.table_name)
        tables: list[tuple[str, DataFrame]] = []
        if cfg.is_fact:
            if labels is None:
                targets = sorted({
                    t for c in ld.export_config if c.is_fact for t in upsert_link_targets(ld, c.table_id)
                })
                labels = reliable_checkpoint(ld.labels(targets, policy="insert_only")) if targets else None
            # The fact feeds two writes, so it is stored once.
            fact = reliable_checkpoint(star_fact(ld, cfg.table_id, labels))
            tables.append((name, fact))
            tables.append((f"{name}_join", bridge_of_fact(ld, cfg.table_id, fact)))
        else:
            tables.append((name, star_dimension(ld, cfg.table_id)))
        for tname, fresh in tables:
            existing = S.read_named_table(spark, db, tname)
            merged = fresh if existing is None else M.merge_insert_only(*M.align_types(existing, fresh))
            S.write_named_table(merged, db, tname)
            out.append((cfg.base_id, tname, spark.table(f"`{db}`.`{tname}`").count()))
    return out


def export_star(spark: SparkSession, root: str, prefix: str | None = None) -> DataFrame:
    """Star export of each base into named catalog tables (facts, bridges,
    dimensions), merged insert-only.  Runs twice over the same input, as a
    re-run would, and reports the row count of each table after the second
    run."""
    ld = Landing(spark, root)
    work = fresh_work_dir(spark, "export-star")
    prefix = prefix or ("star_" + work.rsplit("-", 1)[-1])
    export_star_run(ld, prefix, work)
    counts = export_star_run(ld, prefix, work)
    return spark.createDataFrame(counts, "base_id string, table_name string, row_count bigint")


# -- warehouse export -------------------------------------------------------

def warehouse_state(ld: Landing, cfg: TableConfig) -> DataFrame:
    """Insert-only state with field names as given; cells keep their JSON
    structure (nested arrays and objects) for the NDJSON file."""
    names = ld.catalog.all_field_names(cfg.table_id)
    raw = {n: C.cell(F.col("_f"), n) for n in names}
    return state(ld.table_versions(cfg.table_id), raw, "insert_only")


def export_warehouse_run(ld: Landing, out_root: str, prefix: str) -> list[tuple[str, str, int]]:
    spark = ld.spark
    out = []
    for cfg in ld.export_config:
        db = star_database(cfg.base_id, prefix)
        S.ensure_database(spark, db, f"{out_root}/{db}.db")
        name = cfg.table_name.replace(" ", "_")
        path = f"{out_root}/{cfg.base_id}/JSON/{name}.json"
        snap = warehouse_state(ld, cfg)
        version = S.write_ndjson_snapshot(snap, path)
        data = f"{version}/data"
        if not spark.catalog.tableExists(f"`{db}`.`{name}`"):
            S.load_table_autodetect(spark, db, name, data)
        else:
            S.load_table_truncate(spark, db, name, data)
        out.append((cfg.base_id, name, S.count_loaded_rows(spark, db, name)))
    return out


def export_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Publish each table's insert-only snapshot as NDJSON and load it into a
    catalog table (created with an inferred schema on the first run, then
    truncated and refilled); runs twice and reports counts after the load."""
    ld = Landing(spark, root)
    work = fresh_work_dir(spark, "export-warehouse")
    prefix = "wh_" + work.rsplit("-", 1)[-1]
    export_warehouse_run(ld, work, prefix)
    counts = export_warehouse_run(ld, work, prefix)
    return spark.createDataFrame(counts, "base_id string, table_name string, row_count bigint")


# Reference SQL (DuckDB, tables registered as views under their names).

RENDERED_CELLS_SQL = """
WITH cfg AS (SELECT DISTINCT table_id, time_zone FROM export_config WHERE cell_format = 'string'),
bf AS (SELECT DISTINCT table_id, schema_version, field_name, field_type, linked_table_id FROM base_fields),
prim AS (SELECT DISTINCT table_id, field_name FROM base_fields WHERE field_pos = 0),
allv AS (SELECT DISTINCT table_id, record_id, extract_id, extracted_at, landed_at, fields_json FROM landed_records),
firstv AS (SELECT * FROM allv QUALIFY row_number() OVER (PARTITION BY table_id, record_id
                                                         ORDER BY extracted_at, landed_at, extract_id, fields_json) = 1),
lab AS (SELECT f.table_id, f.record_id,
               CASE WHEN json_type(f.fields_json, '$."' || p.field_name || '"') = 'VARCHAR'
                    THEN json_extract_string(f.fields_json, '$."' || p.field_name || '"')
                    WHEN json_type(f.fields_json, '$."' || p.field_name || '"') <> 'NULL'
                    THEN CAST(json_extract(f.fields_json, '$."' || p.field_name || '"') AS VARCHAR) END AS label
        FROM firstv f JOIN prim p USING (table_id)),
v AS (SELECT DISTINCT l.*, r.schema_version FROM landed_records l JOIN cfg USING (table_id)
      LEFT JOIN extract_runs r ON r.extract_id = l.extract_id),
c AS (SELECT v.table_id, v.record_id, v.extract_id, v.extracted_at, v.landed_at, v.fields_json, k AS field_name,
             json_extract(v.fields_json, '$."' || k || '"') AS c, bf.field_type, bf.linked_table_id, cfg.time_zone
      FROM v JOIN cfg USING (table_id), unnest(json_keys(v.fields_json)) AS u(k)
      LEFT JOIN bf ON bf.table_id = v.table_id AND bf.schema_version = v.schema_version AND bf.field_name = k),
t AS (SELECT *, json_type(c) AS kind, CASE WHEN json_type(c) = 'VARCHAR' THEN json_extract_string(c, '$') END AS s,
             CASE WHEN json_type(c) = 'ARRAY' THEN from_json(c, '["JSON"]') END AS elems
      FROM c WHERE json_type(c) <> 'NULL'),
links AS (
  SELECT t.table_id, t.record_id, t.extract_id, t.extracted_at, t.landed_at, t.fields_json, t.field_name,
         coalesce(string_agg(lab.label, ', ' ORDER BY u.i) FILTER (WHERE lab.label IS NOT NULL), '') AS text
  FROM t, unnest(t.elems) WITH ORDINALITY AS u(x, i)
  LEFT JOIN lab ON lab.table_id = t.linked_table_id AND lab.record_id = json_extract_string(u.x, '$')
  WHERE t.field_type = 'multipleRecordLinks' AND t.kind = 'ARRAY'
  GROUP BY ALL),
num AS (SELECT *, CASE WHEN kind IN ('BIGINT', 'UBIGINT') THEN CAST(c AS VARCHAR)
                       WHEN kind = 'DOUBLE' THEN regexp_replace(regexp_replace(printf('%.10f', CAST(c AS DOUBLE)),
                                                                  '(\\.\\d*?)0+$', '\\1'), '\\.$', '') END AS n0
        FROM t),
num2 AS (SELECT *, CASE WHEN n0 IN ('-0') THEN '0' ELSE n0 END AS n FROM num),
plain AS (
  SELECT table_id, record_id, extract_id, extracted_at, landed_at, fields_json, field_name,
    CASE
      WHEN field_type = 'multipleRecordLinks' THEN coalesce(s, '')
      WHEN field_type = 'dateTime' THEN CASE
        WHEN regexp_matches(s, '^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}(:\\d{2}(\\.\\d{1,9})?)?Z$')
             AND TRY_CAST(s AS TIMESTAMPTZ) IS NOT NULL
        THEN strftime(timezone(time_zone, CAST(s AS TIMESTAMPTZ)), '%-d/%-m/%Y %H:%M')
        ELSE coalesce(s, CAST(c AS VARCHAR)) END
      WHEN field_type = 'date' THEN CASE
        WHEN regexp_matches(s, '^\\d{4}-\\d{2}-\\d{2}$') AND TRY_CAST(s AS DATE) IS NOT NULL
        THEN strftime(CAST(s AS DATE), '%-d/%-m/%Y') ELSE coalesce(s, CAST(c AS VARCHAR)) END
      WHEN field_type IN ('number', 'currency') THEN coalesce(n, s, CAST(c AS VARCHAR))
      WHEN field_type = 'checkbox' THEN CASE WHEN kind = 'BOOLEAN' AND CAST(c AS VARCHAR) = 'true' THEN 'checked'
                                            ELSE coalesce(s, CAST(c AS VARCHAR)) END
      WHEN field_type = 'multipleAttachments' THEN CASE WHEN kind = 'ARRAY' THEN array_to_string(list_transform(elems,
             lambda x: json_extract_string(x, '$.filename') || ' (' || json_extract_string(x, '$.url') || ')'), ', ')
           ELSE coalesce(s, CAST(c AS VARCHAR)) END
      WHEN field_type = 'multipleCollaborators' THEN CASE WHEN kind = 'ARRAY' THEN array_to_string(list_transform(elems,
             lambda x: json_extract_string(x, '$.name')), ', ') ELSE coalesce(s, CAST(c AS VARCHAR)) END
      WHEN field_type IN ('multipleSelects', 'multipleLookupValues') THEN CASE WHEN kind = 'ARRAY'
           THEN array_to_string(list_transform(elems, lambda x: CASE
                  WHEN json_type(x) = 'VARCHAR' THEN json_extract_string(x, '$')
                  WHEN json_type(x) IN ('BIGINT', 'UBIGINT') THEN CAST(x AS VARCHAR)
                  WHEN json_type(x) = 'DOUBLE' THEN regexp_replace(regexp_replace(printf('%.10f', CAST(x AS DOUBLE)),
                                                     '(\\.\\d*?)0+$', '\\1'), '\\.$', '')
                  ELSE CAST(x AS VARCHAR) END), ', ')
           ELSE coalesce(s, CAST(c AS VARCHAR)) END
      WHEN field_type = 'formula' THEN CASE
        WHEN n IS NOT NULL THEN n WHEN s IS NOT NULL THEN s
        WHEN kind = 'OBJECT' THEN coalesce(json_extract_string(c, '$.error'), json_extract_string(c, '$.specialValue'),
                                           CAST(c AS VARCHAR))
        ELSE CAST(c AS VARCHAR) END
      ELSE coalesce(s, CAST(c AS VARCHAR)) END AS text
  FROM num2 WHERE NOT (field_type = 'multipleRecordLinks' AND kind = 'ARRAY'))
SELECT table_id, record_id, extract_id, extracted_at, landed_at, field_name, text FROM plain
UNION ALL
SELECT table_id, record_id, extract_id, extracted_at, landed_at, field_name, text FROM links
"""

STRING_EXPORT_SQL = """
WITH cfg AS (SELECT DISTINCT table_id, time_zone FROM export_config WHERE cell_format = 'string'),
bf AS (SELECT DISTINCT table_id, schema_version, field_name, field_type, linked_table_id FROM base_fields),
prim AS (SELECT DISTINCT table_id, field_name FROM base_fields WHERE field_pos = 0),
allv AS (SELECT DISTINCT table_id, record_id, extract_id, extracted_at, landed_at, fields_json FROM landed_records),
firstv AS (SELECT * FROM allv QUALIFY row_number() OVER (PARTITION BY table_id, record_id
                                                         ORDER BY extracted_at, landed_at, extract_id, fields_json) = 1),
lab AS (SELECT f.table_id, f.record_id,
               CASE WHEN json_type(f.fields_json, '$."' || p.field_name || '"') = 'VARCHAR'
                    THEN json_extract_string(f.fields_json, '$."' || p.field_name || '"')
                    WHEN json_type(f.fields_json, '$."' || p.field_name || '"') <> 'NULL'
                    THEN CAST(json_extract(f.fields_json, '$."' || p.field_name || '"') AS VARCHAR) END AS label
        FROM firstv f JOIN prim p USING (table_id)),
v0 AS (SELECT DISTINCT l.* FROM landed_records l JOIN cfg USING (table_id)
       QUALIFY row_number() OVER (PARTITION BY l.table_id, l.record_id
                                  ORDER BY l.extracted_at, l.landed_at, l.extract_id, l.fields_json,
                                           l.base_id, l.created_time, l.source_file) = 1),
v AS (SELECT v0.*, r.schema_version FROM v0 LEFT JOIN extract_runs r ON r.extract_id = v0.extract_id),
c AS (SELECT v.table_id, v.record_id, v.extract_id, v.extracted_at, v.landed_at, v.fields_json, k AS field_name,
             json_extract(v.fields_json, '$."' || k || '"') AS c, bf.field_type, bf.linked_table_id, cfg.time_zone
      FROM v JOIN cfg USING (table_id), unnest(json_keys(v.fields_json)) AS u(k)
      LEFT JOIN bf ON bf.table_id = v.table_id AND bf.schema_version = v.schema_version AND bf.field_name = k),
t AS (SELECT *, json_type(c) AS kind, CASE WHEN json_type(c) = 'VARCHAR' THEN json_extract_string(c, '$') END AS s,
             CASE WHEN json_type(c) = 'ARRAY' THEN from_json(c, '["JSON"]') END AS elems
      FROM c WHERE json_type(c) <> 'NULL'),
links AS (
  SELECT t.table_id, t.record_id, t.extract_id, t.extracted_at, t.landed_at, t.fields_json, t.field_name,
         coalesce(string_agg(lab.label, ', ' ORDER BY u.i) FILTER (WHERE lab.label IS NOT NULL), '') AS text
  FROM t, unnest(t.elems) WITH ORDINALITY AS u(x, i)
  LEFT JOIN lab ON lab.table_id = t.linked_table_id AND lab.record_id = json_extract_string(u.x, '$')
  WHERE t.field_type = 'multipleRecordLinks' AND t.kind = 'ARRAY'
  GROUP BY ALL),
num AS (SELECT *, CASE WHEN kind IN ('BIGINT', 'UBIGINT') THEN CAST(c AS VARCHAR)
                       WHEN kind = 'DOUBLE' THEN regexp_replace(regexp_replace(printf('%.10f', CAST(c AS DOUBLE)),
                                                                  '(\\.\\d*?)0+$', '\\1'), '\\.$', '') END AS n0
        FROM t),
num2 AS (SELECT *, CASE WHEN n0 IN ('-0') THEN '0' ELSE n0 END AS n FROM num),
plain AS (
  SELECT table_id, record_id, extract_id, extracted_at, landed_at, fields_json, field_name,
    CASE
      WHEN field_type = 'multipleRecordLinks' THEN coalesce(s, '')
      WHEN field_type = 'dateTime' THEN CASE
        WHEN regexp_matches(s, '^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}(:\\d{2}(\\.\\d{1,9})?)?Z$')
             AND TRY_CAST(s AS TIMESTAMPTZ) IS NOT NULL
        THEN strftime(timezone(time_zone, CAST(s AS TIMESTAMPTZ)), '%-d/%-m/%Y %H:%M')
        ELSE coalesce(s, CAST(c AS VARCHAR)) END
      WHEN field_type = 'date' THEN CASE
        WHEN regexp_matches(s, '^\\d{4}-\\d{2}-\\d{2}$') AND TRY_CAST(s AS DATE) IS NOT NULL
        THEN strftime(CAST(s AS DATE), '%-d/%-m/%Y') ELSE coalesce(s, CAST(c AS VARCHAR)) END
      WHEN field_type IN ('number', 'currency') THEN coalesce(n, s, CAST(c AS VARCHAR))
      WHEN field_type = 'checkbox' THEN CASE WHEN kind = 'BOOLEAN' AND CAST(c AS VARCHAR) = 'true' THEN 'checked'
                                            ELSE coalesce(s, CAST(c AS VARCHAR)) END
      WHEN field_type = 'multipleAttachments' THEN CASE WHEN kind = 'ARRAY' THEN array_to_string(list_transform(elems,
             lambda x: json_extract_string(x, '$.filename') || ' (' || json_extract_string(x, '$.url') || ')'), ', ')
           ELSE coalesce(s, CAST(c AS VARCHAR)) END
      WHEN field_type = 'multipleCollaborators' THEN CASE WHEN kind = 'ARRAY' THEN array_to_string(list_transform(elems,
             lambda x: json_extract_string(x, '$.name')), ', ') ELSE coalesce(s, CAST(c AS VARCHAR)) END
      WHEN field_type IN ('multipleSelects', 'multipleLookupValues') THEN CASE WHEN kind = 'ARRAY'
           THEN array_to_string(list_transform(elems, lambda x: CASE
                  WHEN json_type(x) = 'VARCHAR' THEN json_extract_string(x, '$')
                  WHEN json_type(x) IN ('BIGINT', 'UBIGINT') THEN CAST(x AS VARCHAR)
                  WHEN json_type(x) = 'DOUBLE' THEN regexp_replace(regexp_replace(printf('%.10f', CAST(x AS DOUBLE)),
                                                     '(\\.\\d*?)0+$', '\\1'), '\\.$', '')
                  ELSE CAST(x AS VARCHAR) END), ', ')
           ELSE coalesce(s, CAST(c AS VARCHAR)) END
      WHEN field_type = 'formula' THEN CASE
        WHEN n IS NOT NULL THEN n WHEN s IS NOT NULL THEN s
        WHEN kind = 'OBJECT' THEN coalesce(json_extract_string(c, '$.error'), json_extract_string(c, '$.specialValue'),
                                           CAST(c AS VARCHAR))
        ELSE CAST(c AS VARCHAR) END
      ELSE coalesce(s, CAST(c AS VARCHAR)) END AS text
  FROM num2 WHERE NOT (field_type = 'multipleRecordLinks' AND kind = 'ARRAY')),
cells_out AS (SELECT table_id, record_id, field_name, text FROM plain
              UNION ALL SELECT table_id, record_id, field_name, text FROM links),
names AS (SELECT DISTINCT table_id, field_name FROM base_fields),
normed AS (SELECT table_id, lower(replace(field_name, ' ', '_')) AS col FROM names
           UNION ALL SELECT DISTINCT table_id, 'record_id' FROM names),
bad AS (SELECT DISTINCT table_id FROM normed GROUP BY table_id, col HAVING count(*) > 1),
conf AS (SELECT DISTINCT base_id, table_id, table_name FROM export_config WHERE cell_format = 'string')
SELECT conf.base_id, conf.table_name, cells_out.record_id, lower(replace(cells_out.field_name, ' ', '_')) AS "column",
       cells_out.text AS value
FROM cells_out JOIN conf USING (table_id) WHERE cells_out.table_id NOT IN (SELECT table_id FROM bad)
"""

UPSERT_EXPORT_SQL = """
WITH cfg AS (SELECT DISTINCT base_id, table_id, table_name FROM export_config WHERE policy = 'upsert'),
names AS (SELECT DISTINCT table_id, field_name FROM base_fields),
normed AS (SELECT table_id, lower(replace(field_name, ' ', '_')) AS col FROM names
           UNION ALL SELECT DISTINCT table_id, 'record_id' FROM names),
bad AS (SELECT DISTINCT table_id FROM normed GROUP BY table_id, col HAVING count(*) > 1),
links AS (SELECT DISTINCT table_id, schema_version, field_name FROM base_fields WHERE field_type = 'multipleRecordLinks'),
anylink AS (SELECT DISTINCT table_id, field_name, linked_table_id FROM base_fields WHERE field_type = 'multipleRecordLinks'),
prim AS (SELECT DISTINCT table_id, field_name FROM base_fields WHERE field_pos = 0),
v AS (SELECT DISTINCT table_id, record_id, extract_id, extracted_at, landed_at, fields_json FROM landed_records),
vn AS (SELECT *, row_number() OVER (PARTITION BY table_id, record_id
                                    ORDER BY extracted_at, landed_at, extract_id, fields_json) AS n FROM v),
labc AS (SELECT vn.table_id, vn.record_id, vn.n, json_extract(vn.fields_json, '$."' || p.field_name || '"') AS c
         FROM vn JOIN prim p USING (table_id)),
lab AS (SELECT table_id, record_id,
               arg_max(CASE WHEN json_type(c) = 'VARCHAR' THEN json_extract_string(c, '$') ELSE CAST(c AS VARCHAR) END, n)
                 FILTER (WHERE c IS NOT NULL AND json_type(c) <> 'NULL') AS label
        FROM labc GROUP BY table_id, record_id),
cells AS (SELECT vn.table_id, vn.record_id, vn.n, k AS field_name, json_extract(vn.fields_json, '$."' || k || '"') AS c
          FROM vn JOIN cfg USING (table_id), unnest(json_keys(vn.fields_json)) AS u(k)),
st AS (SELECT table_id, record_id, field_name, arg_max(c, n) AS c FROM cells WHERE json_type(c) <> 'NULL' GROUP BY ALL),
nonlink AS (SELECT st.* FROM st LEFT JOIN anylink a USING (table_id, field_name) WHERE a.field_name IS NULL),
latest AS (SELECT vn.table_id, vn.record_id, vn.fields_json, r.schema_version
           FROM vn JOIN cfg USING (table_id) LEFT JOIN extract_runs r ON r.extract_id = vn.extract_id
           QUALIFY row_number() OVER (PARTITION BY vn.table_id, vn.record_id ORDER BY vn.n DESC) = 1),
lk AS (SELECT latest.table_id, latest.record_id, a.field_name, a.linked_table_id,
              CASE WHEN l.field_name IS NOT NULL AND json_type(latest.fields_json, '$."' || a.field_name || '"') = 'ARRAY'
                   THEN from_json(json_extract(latest.fields_json, '$."' || a.field_name || '"'), '["VARCHAR"]')
                   ELSE [] END AS ids
       FROM latest JOIN anylink a USING (table_id)
       LEFT JOIN links l ON l.table_id = latest.table_id AND l.schema_version = latest.schema_version
                        AND l.field_name = a.field_name),
el AS (SELECT lk.table_id, lk.record_id, lk.field_name, u.i, lab.label
       FROM lk, unnest(lk.ids) WITH ORDINALITY AS u(x, i)
       LEFT JOIN lab ON lab.table_id = lk.linked_table_id AND lab.record_id = u.x),
lres AS (SELECT lk.table_id, lk.record_id, lk.field_name,
                coalesce((SELECT list(el.label ORDER BY el.i) FROM el
                          WHERE el.table_id = lk.table_id AND el.record_id = lk.record_id
                            AND el.field_name = lk.field_name), []) AS labels
         FROM lk)
SELECT cfg.base_id, cfg.table_name, nonlink.record_id, lower(replace(nonlink.field_name, ' ', '_')) AS "column",
       CAST(nonlink.c AS VARCHAR) AS value
FROM nonlink JOIN cfg USING (table_id) WHERE nonlink.table_id NOT IN (SELECT table_id FROM bad)
UNION ALL
SELECT cfg.base_id, cfg.table_name, lres.record_id, lower(replace(lres.field_name, ' ', '_')),
       CAST(to_json(lres.labels) AS VARCHAR)
FROM lres JOIN cfg USING (table_id) WHERE lres.table_id NOT IN (SELECT table_id FROM bad)
"""

STAR_COUNTS_SQL = """
WITH latest AS (
  SELECT base_id, arg_max(schema_version, captured_at) AS v
  FROM (SELECT DISTINCT base_id, schema_version, captured_at FROM base_fields) GROUP BY base_id
),
conf AS (SELECT DISTINCT base_id, table_id, table_name, is_fact FROM export_config),
recs AS (SELECT table_id, count(DISTINCT record_id) AS n FROM landed_records GROUP BY table_id),
af AS (SELECT DISTINCT f.table_id, f.field_name
       FROM base_fields f JOIN latest l ON f.base_id = l.base_id AND f.schema_version = l.v
       WHERE f.field_type IN ('multipleRecordLinks', 'multipleSelects', 'multipleAttachments',
                              'multipleCollaborators', 'multipleLookupValues')),
v AS (SELECT DISTINCT table_id, record_id, extract_id, extracted_at, landed_at, fields_json FROM landed_records),
firstv AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY table_id, record_id
                                                      ORDER BY extracted_at, landed_at, extract_id, fields_json) = 1),
lens AS (SELECT firstv.table_id, firstv.record_id,
                greatest(1, CASE WHEN json_type(firstv.fields_json, '$."' || af.field_name || '"') = 'ARRAY'
                                 THEN json_array_length(firstv.fields_json, '$."' || af.field_name || '"') ELSE 0 END) AS k
         FROM firstv JOIN af USING (table_id)),
per AS (SELECT table_id, record_id, round(exp(sum(ln(k)))) AS rows_ FROM lens GROUP BY ALL),
bridge AS (SELECT f.table_id, sum(coalesce(per.rows_, 1)) AS n
           FROM firstv f LEFT JOIN per USING (table_id, record_id) GROUP BY f.table_id)
SELECT conf.base_id, lower(replace(conf.table_name, ' ', '_')) AS table_name, coalesce(recs.n, 0) AS row_count
FROM conf LEFT JOIN recs USING (table_id)
UNION ALL
SELECT conf.base_id, lower(replace(conf.table_name, ' ', '_')) || '_join', CAST(coalesce(bridge.n, 0) AS BIGINT)
FROM conf LEFT JOIN bridge USING (table_id) WHERE conf.is_fact
"""

WAREHOUSE_COUNTS_SQL = """
WITH conf AS (SELECT DISTINCT base_id, table_id, table_name FROM export_config),
recs AS (SELECT table_id, count(DISTINCT record_id) AS n FROM landed_records GROUP BY table_id)
SELECT conf.base_id, replace(conf.table_name, ' ', '_') AS table_name, coalesce(recs.n, 0) AS row_count
FROM conf LEFT JOIN recs USING (table_id)
"""
