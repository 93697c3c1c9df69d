"""The upsert export, run by run, from newly landed rows and stored state.

A full export rebuilds every record from all landed history.  Here each run
reads only the rows that landed since the previous one and merges them into a
stored state.  What it finds changed decides which records are built anew; all
others are copied from the previous snapshot.

The state lies in a folder of numbered versions, cut into buckets by record::

    _state/v=000002/cells/t=<table>/b=<bucket>/   a row for each record: latest version, last non-null cells it lacks
    _state/v=000002/links/b=<bucket>/             which records link to a record
    _state/v=000002/current/                      where each bucket's newest copy lies
    _state/v=000002/schema/                       written last: the version is complete

A run writes only the buckets it touches and refers to older versions for the
rest.  A stopped run leaves a version that nobody refers to, and can simply be
repeated.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relink.functions import cells as C
from relink.operators import links as L
from relink.operators.versions import version_cells
from relink.plans.context import Landing
from relink.plans.publish import (
    ExportReport, build_upsert_snapshot, destination, export_upsert_run, latest_published, linked_ids, published_rows,
    upsert_link_targets, value_fields,
)
from relink.session import fresh_work_dir
from relink.sources import snapshots as S

# Field name of the per-record row that carries the record's latest version;
# it cannot clash with a real field name, which never holds a NUL character.
LATEST_ROW = "\u0000latest"
STATE_KEY = ["table_id", "record_id", "field_name"]
MONTHLY = (dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc), dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc), None)
BUCKETS = 16  # of each table; a run that touches few records rewrites few of them
MOST_PARTS = 8  # versions that one bucket of links may lie in before it is written anew
FREQUENT = 1000  # a record with more new rows than this, and more than this fraction of all, is reduced before it is dealt

ORDER = "struct<extracted_at: timestamp, landed_at: timestamp, extract_id: bigint>"
RECORDS = (
    f"table_id string, record_id string, o {ORDER}, fields_json string, "
    f"older array<struct<field_name: string, value: string, o: {ORDER}>>, changed array<string>"
)
LINKS = "target_table string, target_id string, table_id string, record_id string"


def bucket_of(record: str):
    return F.pmod(F.xxhash64(record), F.lit(BUCKETS)).cast("int")


class StoredState:
    """The newest complete version of the state under ``root``, if there is one."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        version = S.latest_version(spark, root, parts=("current", "schema"))
        self.until, self.places = None, defaultdict(list)
        if version:
            for r in spark.read.parquet(f"{version}/current").collect():  # a row for each bucket and version
                self.until = r["until"]
                self.places[r["part"]].append(r["version"])

    def read(self, parts: list[str], schema: str) -> DataFrame:
        paths = [f"{version}/{part}" for part in parts for version in self.places.get(part, [])]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def records(self, tables: list[str]) -> DataFrame:
        return self.read([p for p in self.places if p.split("/")[0] == "cells" and p.split("/")[1][2:] in tables], RECORDS)

    def complete(self, version: str, until: dt.datetime) -> None:
        """Make ``version`` the current one."""
        rows = [(part, v, until) for part, versions in self.places.items() for v in versions]
        self.spark.createDataFrame(rows, "part string, version string, until timestamp").coalesce(1).write.parquet(f"{version}/current")
        S.complete_version(self.spark.createDataFrame([], RECORDS), "parquet", version)


def landed_state(rows: DataFrame) -> DataFrame:
    """Of landed rows, the last non-null cell of each record and field, and each
    record's latest version under the name ``LATEST_ROW``."""
    whole = F.struct("o", "fields_json")
    cells = version_cells(rows, ["table_id", "record_id", "o", "fields_json"]).withColumn("value", F.to_json("value"))
    latest = rows.select("table_id", "record_id", "o", "fields_json", F.lit(LATEST_ROW).alias("field_name"), F.col("fields_json").alias("value"))
    return cells.unionByName(latest).groupBy(*STATE_KEY).agg(F.max_by("value", whole).alias("value"), F.max("o").alias("o"))


def frequent_records(rows: DataFrame, n_rows: int) -> list[int]:
    """Hashes of the records that have so many of the ``n_rows`` rows that these
    shouldn't meet in one task; there are fewer than ``FREQUENT``."""
    most = max(FREQUENT, n_rows // FREQUENT)
    return [r[0] for r in rows.groupBy(F.xxhash64("table_id", "record_id")).count().where(F.col("count") > most).collect()]


def merged_state(stored: DataFrame, rows: DataFrame, frequent: list[int]) -> DataFrame:
    """The state after the landed ``rows`` joined the ``stored`` one, with the names
    of the cells that they ``changed``.

    Whole rows are dealt, and taken apart only then: a cell is much shorter than
    the keys and moments it would travel with.  Rows that share their place in
    version order landed at the same moment, so ``rows`` holds all of them or
    none, and wins a tie."""
    rows = rows.select("table_id", "record_id", F.struct("extracted_at", "landed_at", "extract_id").alias("o"), "fields_json")
    row = lambda new: F.struct("o", F.lit(new).alias("new"), "fields_json").alias("row")
    cell = lambda name, value, o, new: F.struct(name.alias("field_name"), value.alias("value"), o.alias("o"), F.lit(new).alias("new"))
    both = stored.select("table_id", "record_id", row(False), F.transform("older", lambda c: cell(c["field_name"], c["value"], c["o"], False)).alias("cells"))
    if frequent:
        often = F.xxhash64("table_id", "record_id").isin(frequent)
        few = landed_state(rows.where(often)).groupBy("table_id", "record_id").agg(
            F.collect_list(cell(F.col("field_name"), F.col("value"), F.col("o"), True)).alias("cells")
        )
        both, rows = both.unionByName(few, allowMissingColumns=True), rows.where(~often)
    both = both.unionByName(rows.select("table_id", "record_id", row(True)), allowMissingColumns=True)
    # Dealt by bucket, so that each is written by one task; no grouping below needs another shuffle.
    record = ["table_id", "b", "record_id"]
    dealt = both.withColumn("b", bucket_of("record_id")).repartition("table_id", "b").groupBy(*record).agg(
        F.flatten(F.collect_list("cells")).alias("cells"), F.array_sort(F.collect_set("row")).alias("rows")
    )
    # A row's cells have its place in version order; those that came without their row have none and go with a last, empty one.
    parsed = F.filter(F.map_entries(C.parse_fields("row.fields_json")), lambda e: ~F.is_variant_null(e["value"]))
    own = lambda name, value: F.struct(name.alias("field_name"), value.alias("value"), F.col("row.o").alias("o"), F.col("row.new").alias("new"))
    of_row = F.concat(
        F.coalesce(F.transform(parsed, lambda e: own(e["key"], F.to_json(e["value"]))), F.array()),
        F.array(own(F.lit(LATEST_ROW), F.col("row.fields_json"))),
    )
    rows_and_rest = F.concat("rows", F.array(F.lit(None)))
    single = dealt.select(*record, "cells", F.posexplode(rows_and_rest).alias("place", "row")).select(
        *record, F.when(F.col("row").isNull(), -1).otherwise(F.col("place")).alias("place"),
        F.inline(F.when(F.col("row").isNull(), F.col("cells")).otherwise(of_row)),
    )
    before = F.max(F.when(~F.col("new"), F.struct("value", "o.extract_id")))
    last = F.max_by(F.struct("value", "o", "new", "place"), F.struct("o", "new", "place"))
    changed = F.col("last.new") & ~F.struct("last.value", F.when(F.col("field_name") == LATEST_ROW, F.col("last.o.extract_id"))).eqNullSafe(
        F.struct("before.value", F.when(F.col("field_name") == LATEST_ROW, F.col("before.extract_id")))
    )
    merged = single.groupBy(*record, "field_name").agg(last.alias("last"), before.alias("before"))
    latest = F.max(F.when(F.col("field_name") == LATEST_ROW, F.col("last")))
    return merged.groupBy(*record).agg(
        latest.alias("latest"), F.collect_list(F.when(F.col("field_name") != LATEST_ROW, F.struct("field_name", "last.value", "last.o", "last.place"))).alias("cells"),
        F.collect_list(F.when(changed, F.col("field_name"))).alias("changed"),
    ).select(
        *record, "latest.o", F.col("latest.value").alias("fields_json"), F.transform(
            F.filter("cells", lambda c: (c["place"] < 0) | (c["place"] != F.col("latest.place"))),
            lambda c: F.struct(c["field_name"].alias("field_name"), c["value"].alias("value"), c["o"].alias("o")),
        ).alias("older"), "changed",
    )


def links_of(ld: Landing, latest: DataFrame) -> DataFrame:
    """Which records the latest versions ``latest`` link to."""
    declared = ld.declared_schema_broadcast("table_id", "field_name", "linked_table_id").where("linked_table_id is not null").distinct()
    cells = version_cells(latest, ["table_id", "record_id"])
    return cells.join(F.broadcast(declared), ["table_id", "field_name"]).select(
        F.col("linked_table_id").alias("target_table"), F.explode(C.as_string_array(F.col("value"))).alias("target_id"), "table_id", "record_id"
    ).where("target_id is not null").distinct()


def written_parts(df: DataFrame, version: str, kind: str, columns: dict[str, str]) -> list[str]:
    """Write ``df`` below ``version`` in one folder for each value of ``columns``
    (folder name to column), and return these folders."""
    named = df.withColumns({f: F.col(c) for f, c in columns.items()})
    named.write.partitionBy(*columns).option("compression", "zstd").parquet(f"{version}/{kind}")
    found = [kind]
    for folder in columns:
        found = [f"{p}/{n}" for p in found for n in S.list_dir(df.sparkSession, f"{version}/{p}") if n.startswith(f"{folder}=")]
    return found


def keep_links(state: StoredState, version: str, links: DataFrame) -> None:
    """Add links to the stored index.  Links that a record no longer has stay in
    it; they only cause the record to be built once more than needed."""
    dealt = links.withColumn("of", bucket_of("target_id")).repartition("of", bucket_of("record_id"))
    for part in written_parts(dealt, version, "links", {"b": "of"}):
        state.places[part].append(version)
    worn = [p for p, v in state.places.items() if p.startswith("links/") and len(v) > MOST_PARTS]
    if worn:
        whole = state.read(worn, LINKS).distinct().withColumn("of", bucket_of("target_id"))
        for part in written_parts(whole, f"{version}/joined", "links", {"b": "of"}):
            state.places[part] = [f"{version}/joined"]


def changed_records(ld: Landing, state: StoredState, changes: DataFrame) -> DataFrame:
    """Records to build anew: changed ones, and those that link to a record whose
    label changed."""
    primary = reduce(Column.__or__, [
        (F.col("table_id") == t) & F.arrays_overlap("changed", F.array(*map(F.lit, names))) for t, names in ld.primary().items() if names
    ], F.lit(False))
    labels = changes.where(primary).select(F.col("table_id").alias("target_table"), F.col("record_id").alias("target_id"))
    buckets = [f"links/b={r[0]}" for r in labels.select(bucket_of("target_id")).distinct().collect()]
    linking = state.read(buckets, LINKS).join(labels, ["target_table", "target_id"], "left_semi")
    return changes.select("table_id", "record_id").unionByName(linking.select("table_id", "record_id")).distinct()


def state_records(ld: Landing, stored: DataFrame, table_id: str) -> DataFrame:
    """The records of a table for :func:`build_upsert_snapshot`, from its ``stored`` ones."""
    rows = stored.withColumn("extract_id", F.col("o.extract_id")).join(ld.runs.select("extract_id", "schema_version"), "extract_id", "left")
    rows = rows.withColumn("_f", C.parse_fields("fields_json"))
    older = lambda name: F.get(F.filter("older", lambda c: c["field_name"] == name), F.lit(0))["value"]
    return rows.select("record_id", linked_ids(ld, table_id, F.col("_f")).alias("ids"), *[
        F.coalesce(F.to_json(C.cell(F.col("_f"), n)), older(n)).alias(f"f{i}") for i, n in enumerate(value_fields(ld, table_id))
    ])


def state_labels(ld: Landing, stored: DataFrame, table_ids: list[str]) -> DataFrame | None:
    """Labels of the ``stored`` records of ``table_ids``."""
    if not table_ids:
        return None
    primary = ld.primary(table_ids)
    named = lambda c: reduce(Column.__or__, [(F.col("table_id") == t) & c["field_name"].isin(*names) for t, names in primary.items()])
    older = F.array_max(F.transform(F.filter("older", named), lambda c: F.struct(c["o"].alias("o"), c["value"].alias("value"))))["value"]
    label = F.coalesce(L.label_cell(C.parse_fields("fields_json"), primary), F.parse_json(older))
    return stored.select("table_id", "record_id", label.alias("_l")).where("_l is not null").select(
        "table_id", "record_id", C.as_text_or_json(F.col("_l")).alias("label")
    )


def export_increment(ld: Landing, out_root: str, until: dt.datetime | None = None) -> ExportReport:
    """Take in the rows that landed before ``until`` (all, if None) and since the
    previous run, and publish the tables that they change.

    The moment at which the previous run ended is read again, because more pages
    may have landed in it; repeated rows change nothing.  The new state counts
    only once every snapshot is published.  A run without changes publishes nothing."""
    spark, state_root = ld.spark, f"{out_root}/_state"
    state = StoredState(spark, state_root)
    new = ld.landed if until is None else ld.landed.where(F.col("landed_at") < F.lit(until))
    if state.until is not None:
        new = new.where(F.col("landed_at") >= F.lit(state.until))
    version = S.next_version_dir(spark, state_root)
    touched = new.groupBy("table_id", bucket_of("record_id").alias("b")).agg(
        F.max("landed_at").alias("last"), F.count(F.lit(1)).alias("n_rows")
    ).collect()
    if not touched:
        return latest_published(ld, out_root, "upsert")

    stored = state.read([f"cells/t={r['table_id']}/b={r['b']}" for r in touched], RECORDS)
    merged = merged_state(stored, new, frequent_records(new, sum(r["n_rows"] for r in touched)))
    parts = written_parts(merged, version, "cells", {"t": "table_id", "b": "b"})
    changes = spark.read.schema(RECORDS).parquet(*[f"{version}/{p}" for p in parts]).where(F.size("changed") > 0)
    if changes.isEmpty():
        return latest_published(ld, out_root, "upsert")
    for part in parts:
        state.places[part] = [version]
    keep_links(state, version, links_of(ld, changes.where(F.array_contains("changed", LATEST_ROW))))
    changed_records(ld, state, changes).write.parquet(f"{version}/records")
    records = spark.read.parquet(f"{version}/records")

    def snapshot_of(cfg) -> DataFrame:
        mine = records.where(F.col("table_id") == cfg.table_id).select("record_id")
        targets = upsert_link_targets(ld, cfg.table_id)
        rows = state_records(ld, state.records([cfg.table_id]).join(mine, "record_id", "left_semi"), cfg.table_id)
        built = build_upsert_snapshot(ld, cfg, rows, state_labels(ld, state.records(targets), targets))
        previous = S.read_csv_snapshot(spark, destination(cfg, out_root))
        return built if previous is None else previous.join(mine, "record_id", "left_anti").unionByName(built, allowMissingColumns=True)

    tables = [r[0] for r in records.select("table_id").distinct().collect()]
    export_upsert_run(ld, out_root, tables, snapshot_of, merge=False)
    state.complete(version, max(r["last"] for r in touched))
    return latest_published(ld, out_root, "upsert")


def export_upsert_incremental(
    spark: SparkSession, root: str, out_root: str | None = None, cuts: tuple[dt.datetime | None, ...] = MONTHLY
) -> DataFrame:
    """Export the landing folder in one run for each moment of ``cuts``, and
    return the cells published by the last one."""
    ld = Landing(spark, root)
    out_root = out_root or fresh_work_dir(spark, "export-increments")
    for until in cuts:
        report = export_increment(ld, out_root, until)
    return published_rows(ld, report)
