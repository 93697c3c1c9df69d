"""Versions of records and their states.

A *version* is a distinct landed row of one record: a page landed twice
yields one version.  Versions are ordered by ``extracted_at``, then
``landed_at``, then ``extract_id``, then the ``fields_json`` text.

The version order is carried as the compact struct ``vorder``.  Its last
member ``tie`` ranks distinct rows that agree on the three leading keys by
their ``fields_json`` text, so the long text never travels through later
shuffles.  One aggregation computes both the distinct rows and ``tie``;
its partial (map-side) phase collapses repeated pages before they are
shuffled, however many copies there are.

States are built with ``min_by`` / ``max_by`` aggregates rather than
windows: an aggregate combines on the map side, so a record with a huge
share of all versions (a constantly re-landed heartbeat) does not put all
its rows into one task.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relink.functions.cells import parse_fields

VERSION_KEY = ["table_id", "record_id", "extracted_at", "landed_at", "extract_id"]
ROW_PAYLOAD = ["fields_json", "base_id", "created_time", "source_file"]
VORDER = "vorder"


def versions(landed: DataFrame, payload: list[str] | None = None) -> DataFrame:
    """Distinct landed rows, each with its place ``vorder`` in version order.

    Columns: the version key, ``payload`` (all remaining landed columns by
    default), ``tie`` and ``vorder``.  Jobs that only need record states pass
    ``payload=["fields_json"]``: rows that differ only in envelope columns
    hold the same cells at the same place in the order, so states are
    unchanged while the scan reads fewer columns.
    """
    payload = list(payload or ROW_PAYLOAD)
    grouped = landed.select(*VERSION_KEY, *payload).groupBy(*VERSION_KEY).agg(
        F.array_sort(F.collect_set(F.struct(*payload))).alias("_rows")
    )
    out = grouped.select(*VERSION_KEY, F.posexplode("_rows").alias("tie", "_r")).select(
        *VERSION_KEY, "tie", *[F.col(f"_r.{c}").alias(c) for c in payload]
    )
    return out.withColumn(VORDER, F.struct("extracted_at", "landed_at", "extract_id", "tie"))


def with_schema_version(v: DataFrame, runs: DataFrame) -> DataFrame:
    """Attach the run's ``schema_version`` (the row schema) to each version."""
    return v.join(runs.select("extract_id", "schema_version"), "extract_id", "left")


def version_cells(v: DataFrame, keep: list[str]) -> DataFrame:
    """Long form: one row per version and non-null cell (``field_name``, ``value``)."""
    return v.select(
        *keep, F.explode(parse_fields("fields_json")).alias("field_name", "value")
    ).where(~F.is_variant_null("value"))


def first_versions(v: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The first version of each record in version order (insert-only state)."""
    keys = keys or ["table_id", "record_id"]
    rest = [c for c in v.columns if c not in keys]
    return (
        v.groupBy(*keys)
        .agg(F.min_by(F.struct(*rest), F.col(VORDER)).alias("_v"))
        .select(*keys, "_v.*")
    )


def last_versions(v: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The last version of each record in version order."""
    keys = keys or ["table_id", "record_id"]
    rest = [c for c in v.columns if c not in keys]
    return (
        v.groupBy(*keys)
        .agg(F.max_by(F.struct(*rest), F.col(VORDER)).alias("_v"))
        .select(*keys, "_v.*")
    )


def upsert_cells(cells: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per record and field name, the last non-null cell in version order."""
    keys = keys or ["table_id", "record_id"]
    return cells.groupBy(*keys, "field_name").agg(
        F.max_by("value", F.col(VORDER)).alias("value")
    )


def needed_rows(landed: DataFrame) -> DataFrame:
    """The landed rows that records' states depend on, each once: a record's first
    and last version, and those that hold the last non-null cell of a field.

    Rows landed later can be added to the result and reduced again; that gives
    the same rows as reducing all of them at once."""
    every, record = versions(landed, [c for c in ROW_PAYLOAD if c in landed.columns]), ["table_id", "record_id"]
    cells = version_cells(every, [*record, VORDER])
    ends = every.groupBy(*record).agg(F.array(F.min(VORDER), F.max(VORDER)).alias("_kept")).select(*record, F.explode("_kept").alias("_kept"))
    holders = cells.groupBy(*record, "field_name").agg(F.max(VORDER).alias("_kept")).select(*record, "_kept")
    kept = ends.unionByName(holders).distinct()
    place = ["extracted_at", "landed_at", "extract_id", "tie"]
    kept = kept.select(*[F.col(c).alias(f"_{c}") for c in record], *[F.col(f"_kept.{c}").alias(f"_{c}") for c in place])
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in [*record, *place]])
    return every.join(kept, same, "left_semi").select(*landed.columns)


def upsert_state(v: DataFrame, cols: Mapping[str, Column], key: str = "record_id") -> DataFrame:
    """Wide upsert state: for each named cell expression, its last non-null
    value in version order.  ``cols`` map output names to variant cells
    computed from the version row, such as cells of its parsed ``_f`` map."""
    # Cells go by position until the end: a field's name may hold any character.
    pre = v.select(key, VORDER, *[e.alias(f"_c{i}") for i, e in enumerate(cols.values())])
    return pre.groupBy(key).agg(
        *[
            F.max_by(f"_c{i}", F.when(F.col(f"_c{i}").isNotNull(), F.col(VORDER))).alias(n)
            for i, n in enumerate(cols)
        ]
    )


def _row_state(v: DataFrame, cols: Mapping[str, Column], key: str, pick) -> DataFrame:
    """The cells of one version of each record, chosen by ``pick`` (``min_by`` or
    ``max_by``) in version order."""
    names = [f"_c{i}" for i in range(len(cols))]
    pre = v.select(key, VORDER, F.struct(*[e.alias(n) for n, e in zip(names, cols.values())]).alias("_s"))
    picked = pre.groupBy(key).agg(pick("_s", F.col(VORDER)).alias("_s"))
    return picked.select(key, *[F.col("_s").getField(n).alias(out) for n, out in zip(names, cols)])


def insert_only_state(
    v: DataFrame, cols: Mapping[str, Column], key: str = "record_id"
) -> DataFrame:
    """Wide insert-only state: the cells of each record's first version."""
    return _row_state(v, cols, key, F.min_by)


def latest_state(v: DataFrame, cols: Mapping[str, Column], key: str = "record_id") -> DataFrame:
    """Wide state of each record's last version only (absent cells stay null)."""
    return _row_state(v, cols, key, F.max_by)


def state(v: DataFrame, cols: Mapping[str, Column], policy: str, key: str = "record_id"):
    """State under a merge policy: ``upsert`` or ``insert_only``."""
    if policy == "upsert":
        return upsert_state(v, cols, key)
    if policy == "insert_only":
        return insert_only_state(v, cols, key)
    raise ValueError(f"unknown policy {policy!r}")
