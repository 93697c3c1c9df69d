"""Snapshot storage: CSV, newline-delimited JSON and catalog tables.

A file snapshot lives in a destination folder as numbered versions::

    <dest>/v=000001/data/part-*.csv     (or .json)
    <dest>/v=000001/schema/part-*.txt   the stored Spark schema (JSON)

A version is *complete* when both its data and its schema were committed
(each has Spark's ``_SUCCESS`` marker).  Readers take the newest complete
version, so a run stopped midway never exposes an empty, partial or mixed
snapshot, and the next run simply writes the next number.  Old versions are
kept for readers that may still use them, until :func:`remove_superseded`.

CSV has no arrays and binds columns by position, so non-scalar columns are
written as JSON text and the snapshot is always read with its own stored
schema, never by inference: ``"007"`` stays text and ``NA`` is not null.
"""

from __future__ import annotations

import json
import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

DEFAULT_NULL_MARKER = "\\N"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_VERSION_RE = re.compile(r"^v=(\d{6,})$")
ZIPPED_ROWS = 1_000_000
ZIPPED = {"compression": "gzip", "maxRecordsPerFile": str(ZIPPED_ROWS)}
NEXT = "_next"  # added to a table's name until the new table takes its place

_written: set[str] = set()  # version folders that this process began; only these are ever removed


def csv_options(null_marker: str = DEFAULT_NULL_MARKER) -> dict[str, str]:
    """CSV options that keep text intact both ways: no trimming, quotes
    escaped by doubling, an explicit null marker so the empty string stays
    distinct from null, microsecond timestamps with their offset."""
    return {
        "header": "true",
        "quote": '"',
        "escape": '"',
        "nullValue": null_marker,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "lineSep": "\n",
        "timestampFormat": TIMESTAMP_FORMAT,
        "dateFormat": "yyyy-MM-dd",
        "encoding": "UTF-8",
    }


# -- file system helpers (Hadoop API, so every store Spark reads works) ----

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Exact existence check of a file or folder."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def _numbers(spark: SparkSession, dest: str) -> list[int]:
    return sorted(int(m.group(1)) for n in list_dir(spark, dest) if (m := _VERSION_RE.match(n)))


def latest_version(spark: SparkSession, dest: str, parts: tuple[str, ...] = ("data", "schema")) -> str | None:
    """Folder of the newest complete version, one whose ``parts`` are all
    committed, or None if there is none."""
    for version in reversed(version_dirs(spark, dest)):
        if all(path_exists(spark, f"{version}/{part}/_SUCCESS") for part in parts):
            return version
    return None


def version_dirs(spark: SparkSession, dest: str) -> list[str]:
    """Folders of all versions at ``dest``, complete or not, oldest first."""
    return [f"{dest.rstrip('/')}/v={n:06d}" for n in _numbers(spark, dest)]


def snapshot_exists(spark: SparkSession, dest: str) -> bool:
    return latest_version(spark, dest) is not None


def _next_version(spark: SparkSession, dest: str) -> str:
    nums = _numbers(spark, dest)
    version = f"{dest.rstrip('/')}/v={(nums[-1] if nums else 0) + 1:06d}"
    _written.add(version)
    return version


def remove_superseded(spark: SparkSession, dest: str) -> list[str]:
    """Remove the versions of ``dest`` that this process wrote, but for the
    newest complete one, and return their folders.

    Versions of other processes and all other files stay.  A version's schema
    goes first, after which it no longer counts as complete, so stopping at any
    moment leaves the newest complete version the one that readers find.  No
    other thread may be writing to ``dest``."""
    newest = latest_version(spark, dest)
    old = [v for v in sorted(_written) if v.rsplit("/", 1)[0] == dest.rstrip("/") and v != newest and path_exists(spark, v)]
    for version in old:
        for part in (f"{version}/schema", version):
            fs, path = _fs(spark, part)
            fs.delete(path, True)
        _written.discard(version)
    return old


def _write_schema(spark: SparkSession, schema: StructType, fmt: str, path: str) -> None:
    doc = json.dumps({"format": fmt, "schema": json.loads(schema.json())})
    spark.createDataFrame([(doc,)], "value string").coalesce(1).write.text(path)


def complete_version(df: DataFrame, fmt: str, version_dir: str) -> None:
    """Store the schema of a version whose data is written; now it counts as complete."""
    _write_schema(df.sparkSession, df.schema, fmt, f"{version_dir}/schema")


def read_stored_schema(spark: SparkSession, version_dir: str) -> tuple[str, StructType]:
    doc = json.loads(spark.read.text(f"{version_dir}/schema").head()[0])
    return doc["format"], StructType.fromJson(doc["schema"])


# -- CSV ----------------------------------------------------------------------

def _marker_like(marker: str) -> str:
    return r"^\\*" + re.escape(marker) + "$"


def _guarded(text: Column, marker: str) -> Column:
    """Text that would read back as null gets a backslash in front, one more if
    it has some already; :func:`_unguarded` takes it off."""
    return F.when(text.rlike(_marker_like(marker)), F.concat(F.lit("\\"), text)).otherwise(text)


def _unguarded(text: Column, marker: str) -> Column:
    return F.when(text.rlike(_marker_like("\\" + marker)), F.substring(text, 2, 2**31 - 1)).otherwise(text)


def _is_scalar(t: DataType) -> bool:
    return not isinstance(t, (ArrayType, MapType, StructType, VariantType))


def write_csv_snapshot(
    df: DataFrame, dest: str, null_marker: str = DEFAULT_NULL_MARKER, compressed: bool = False
) -> str:
    """Publish ``df`` as a new complete CSV version of ``dest``; returns its folder.

    Non-scalar columns are stored as JSON text.  The data is written first,
    then the schema; only then does the version count as complete.
    ``compressed`` writes gzip files of ``ZIPPED_ROWS`` rows at most."""
    spark = df.sparkSession
    target = _next_version(spark, dest)
    write_csv_data(df, target, null_marker, compressed)
    _write_schema(spark, df.schema, "csv", f"{target}/schema")
    return target


def next_version_dir(spark: SparkSession, dest: str) -> str:
    """Folder the next snapshot version of ``dest`` will be written to."""
    return _next_version(spark, dest)


def write_csv_data(df: DataFrame, version_dir: str, null_marker: str = DEFAULT_NULL_MARKER, compressed: bool = False) -> None:
    """Write the data part of a CSV version (arrays and structs as JSON text).
    Without its schema part the version does not count as complete."""
    def encoded_cell(f: StructField) -> Column:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, StringType):
            return _guarded(c, null_marker)
        return c if _is_scalar(f.dataType) else F.to_json(c)

    encoded = df.select(*[encoded_cell(f).alias(f.name) for f in df.schema.fields])
    encoded.write.options(**csv_options(null_marker), **(ZIPPED if compressed else {})).csv(f"{version_dir}/data")


def _physical_csv_schema(schema: StructType) -> StructType:
    return StructType(
        [
            StructField(f.name, f.dataType if _is_scalar(f.dataType) else StringType(), True)
            for f in schema.fields
        ]
    )


def read_csv_version(
    spark: SparkSession, version_dir: str, null_marker: str = DEFAULT_NULL_MARKER
) -> DataFrame:
    fmt, schema = read_stored_schema(spark, version_dir)
    if fmt != "csv":
        raise ValueError(f"{version_dir} holds a {fmt} snapshot, not csv")
    raw = (
        spark.read.schema(_physical_csv_schema(schema))
        .options(**csv_options(null_marker), multiLine="true", mode="FAILFAST")
        .csv(f"{version_dir}/data")
    )
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, StringType):
            c = _unguarded(c, null_marker)
        cols.append((c if _is_scalar(f.dataType) else F.from_json(c, f.dataType)).alias(f.name))
    return raw.select(*cols)


def read_csv_snapshot(
    spark: SparkSession, dest: str, null_marker: str = DEFAULT_NULL_MARKER
) -> DataFrame | None:
    """The newest complete CSV snapshot of ``dest`` with its stored schema,
    or None when there is none."""
    v = latest_version(spark, dest)
    return None if v is None else read_csv_version(spark, v, null_marker)


def read_foreign_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """A CSV written elsewhere (no stored schema): every column read as text."""
    schema = StructType([StructField(c, StringType()) for c in columns])
    return spark.read.schema(schema).options(**csv_options(), multiLine="true").csv(path)


# -- NDJSON -------------------------------------------------------------------

def json_options() -> dict[str, str]:
    """JSON options: null fields written, microsecond timestamps."""
    return {"ignoreNullFields": "false", "timestampFormat": TIMESTAMP_FORMAT, "encoding": "UTF-8"}


def write_ndjson_snapshot(df: DataFrame, dest: str, compressed: bool = False) -> str:
    """Publish ``df`` as a new complete NDJSON version; nested values stay nested.

    ``compressed`` writes gzip files.  One of these can't be read by several tasks,
    so each holds ``ZIPPED_ROWS`` rows at most."""
    spark = df.sparkSession
    target = _next_version(spark, dest)
    df.write.options(**json_options(), **(ZIPPED if compressed else {})).json(f"{target}/data")
    _write_schema(spark, df.schema, "json", f"{target}/schema")
    return target


def read_ndjson_version(spark: SparkSession, version_dir: str) -> DataFrame:
    fmt, schema = read_stored_schema(spark, version_dir)
    if fmt != "json":
        raise ValueError(f"{version_dir} holds a {fmt} snapshot, not json")
    return spark.read.schema(schema).options(**json_options(), mode="FAILFAST").json(f"{version_dir}/data")


def read_ndjson_snapshot(spark: SparkSession, dest: str) -> DataFrame | None:
    v = latest_version(spark, dest)
    return None if v is None else read_ndjson_version(spark, v)


# -- catalog tables -----------------------------------------------------------

def table_name(name: str) -> str:
    """Catalog-safe table name: lower case, spaces as ``_``."""
    return name.replace(" ", "_").lower()


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    if location:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    else:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


def _exists(spark: SparkSession, database: str, name: str) -> bool:
    """Whether the table exists; a change of its columns that was stopped half
    way is brought to its end first."""
    if not spark.catalog.tableExists(f"`{database}`.`{name}`") and spark.catalog.tableExists(f"`{database}`.`{name}{NEXT}`"):
        spark.sql(f"ALTER TABLE `{database}`.`{name}{NEXT}` RENAME TO `{database}`.`{name}`")
    return spark.catalog.tableExists(f"`{database}`.`{name}`")


def write_named_table(df: DataFrame, database: str, name: str) -> str:
    """Create ``database.name`` from the rows of ``df``, or replace its rows.

    The rows go to a folder of their own, and the table is pointed at it once
    they are complete.  A failed or stopped write therefore leaves the old rows
    in place, ``df`` may read the table it replaces, and whoever reads the old
    rows can finish: their folder stays.  New columns are added to the table; one
    that ``df`` lacks becomes null.  Where a column's type changes, a new table
    takes the old one's name."""
    spark, full = df.sparkSession, f"`{database}`.`{name}`"
    folder = f"{spark.catalog.getDatabase(database).locationUri.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(folder)
    if not _exists(spark, database, name):
        spark.catalog.createTable(full, path=folder, source="parquet", schema=df.schema)
        return full
    held = {f.name.lower(): f.dataType for f in spark.table(full).schema}
    if all(held.get(f.name.lower(), f.dataType) == f.dataType for f in df.schema):
        added = StructType([StructField(f.name, f.dataType) for f in df.schema if f.name.lower() not in held])
        if added:
            spark.sql(f"ALTER TABLE {full} ADD COLUMNS ({added.toDDL()})")
        spark.sql(f"ALTER TABLE {full} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(full)
        return full
    if spark.catalog.tableExists(f"`{database}`.`{name}{NEXT}`"):  # left by a run that stopped before the change
        spark.sql(f"ALTER TABLE `{database}`.`{name}{NEXT}` RENAME TO `{database}`.`{name}_{uuid.uuid4().hex[:12]}`")
    spark.catalog.createTable(f"`{database}`.`{name}{NEXT}`", path=folder, source="parquet", schema=df.schema)
    spark.sql(f"ALTER TABLE {full} RENAME TO `{database}`.`{name}_{uuid.uuid4().hex[:12]}`")
    _exists(spark, database, name)
    return full


def read_named_table(spark: SparkSession, database: str, name: str) -> DataFrame | None:
    return spark.table(f"`{database}`.`{name}`") if _exists(spark, database, name) else None


def load_table_autodetect(spark: SparkSession, database: str, name: str, json_path: str) -> str:
    """Create ``database.name`` from newline-delimited JSON, inferring the
    schema from the file (the first load of a table)."""
    return write_named_table(spark.read.options(**json_options()).json(json_path), database, name)


def load_table_truncate(spark: SparkSession, database: str, name: str, json_path: str) -> str:
    """Replace every row of the existing ``database.name`` from
    newline-delimited JSON read with the table's stored schema.  A value that
    doesn't fit its column fails the load, and the old rows stay."""
    schema = spark.table(f"`{database}`.`{name}`").schema
    return write_named_table(spark.read.schema(schema).options(**json_options(), mode="FAILFAST").json(json_path), database, name)


def count_loaded_rows(spark: SparkSession, database: str, name: str) -> int:
    """Row count of a catalog table after a load (an aggregate on Spark)."""
    return spark.table(f"`{database}`.`{name}`").count()


def timestamp_columns(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, TimestampType)]
