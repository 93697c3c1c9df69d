"""Readers for the landed extracts and their metadata tables.

Every table is read with a declared schema, never by inference, so a
changed file cannot silently retype a column.  ``root`` is a directory (any
Hadoop-compatible URI) holding one Parquet dataset per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LANDED_RECORDS = StructType(
    [
        StructField("extract_id", LongType()),
        StructField("base_id", StringType()),
        StructField("table_id", StringType()),
        StructField("record_id", StringType()),
        StructField("created_time", TimestampType()),
        StructField("extracted_at", TimestampType()),
        StructField("landed_at", TimestampType()),
        StructField("source_file", StringType()),
        StructField("fields_json", StringType()),
    ]
)
LANDED_COLUMNS = [f.name for f in LANDED_RECORDS.fields]

EXTRACT_RUNS = StructType(
    [
        StructField("extract_id", LongType()),
        StructField("base_id", StringType()),
        StructField("table_id", StringType()),
        StructField("schema_version", IntegerType()),
        StructField("started_at", TimestampType()),
        StructField("finished_at", TimestampType()),
        StructField("status", StringType()),
        StructField("reported_records", LongType()),
    ]
)

BASE_FIELDS = StructType(
    [
        StructField("base_id", StringType()),
        StructField("base_name", StringType()),
        StructField("schema_version", IntegerType()),
        StructField("captured_at", TimestampType()),
        StructField("table_id", StringType()),
        StructField("table_name", StringType()),
        StructField("table_pos", IntegerType()),
        StructField("field_pos", IntegerType()),
        StructField("field_id", StringType()),
        StructField("field_name", StringType()),
        StructField("field_type", StringType()),
        StructField("linked_table_id", StringType()),
        StructField("options_json", StringType()),
    ]
)

EXPORT_CONFIG = StructType(
    [
        StructField("base_id", StringType()),
        StructField("table_id", StringType()),
        StructField("table_name", StringType()),
        StructField("is_fact", BooleanType()),
        StructField("policy", StringType()),
        StructField("destination", StringType()),
        StructField("cell_format", StringType()),
        StructField("user_locale", StringType()),
        StructField("time_zone", StringType()),
    ]
)


def _path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, root: str) -> DataFrame:
    """One row per record per landed page."""
    return spark.read.schema(LANDED_RECORDS).parquet(_path(root, "landed_records"))


def read_runs(spark: SparkSession, root: str) -> DataFrame:
    """One row per extraction run of one table."""
    return spark.read.schema(EXTRACT_RUNS).parquet(_path(root, "extract_runs"))


def read_base_fields(spark: SparkSession, root: str) -> DataFrame:
    """Declared schema: one row per field of each table and schema version.

    The metadata may hold copies of a row; they are dropped here."""
    return spark.read.schema(BASE_FIELDS).parquet(_path(root, "base_fields")).dropDuplicates()


def read_export_config(spark: SparkSession, root: str) -> DataFrame:
    """What to export and how, one row per table (copies dropped)."""
    return (
        spark.read.schema(EXPORT_CONFIG)
        .parquet(_path(root, "export_config"))
        .dropDuplicates(["table_id"])
    )
