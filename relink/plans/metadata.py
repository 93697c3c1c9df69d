"""Jobs over the declared schema: catalog, field roles, export names and
schema changes.  They read only the small ``base_fields`` table, except
``scan_bases``, which adds landed volumes per table, and
``match_renamed_columns``, which compares landed values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from relink.functions.cells import ARRAY_TYPES, LINK_TYPE
from relink.functions.names import RECORD_KEY, normalize_column
from relink.operators.column_match import match_columns
from relink.operators.versions import version_cells, with_schema_version
from relink.plans.context import Landing


def latest_fields(fields: DataFrame) -> DataFrame:
    """Rows of each base's latest schema version (greatest ``captured_at``)."""
    latest = fields.groupBy("base_id").agg(
        F.max_by("schema_version", F.struct("captured_at", "schema_version")).alias("_latest")
    )
    return fields.join(latest, "base_id").where(F.col("schema_version") == F.col("_latest")).drop("_latest")


def catalog_frame(fields: DataFrame) -> DataFrame:
    """Every table and field of the latest schema, in declared order."""
    return latest_fields(fields).select(
        "base_id", "schema_version", "table_id", "table_name", "table_pos", "field_pos",
        "field_id", "field_name", "field_type",
        F.when(F.col("field_type") == LINK_TYPE, F.col("linked_table_id")).alias("linked_table_id"),
    )


def scan_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The catalog that drives typed reads: one row per field of every table
    of each base's latest captured schema, with table and field positions
    (field 0 is the primary field).  Names and types are kept as declared."""
    return catalog_frame(Landing(spark, root).base_fields)


def classify_frame(fields: DataFrame) -> DataFrame:
    cat = latest_fields(fields)
    primary = cat.where(F.col("field_pos") == 0).select(
        F.col("table_id").alias("_tt"),
        F.col("schema_version").alias("_tv"),
        F.col("field_name").alias("target_label_field"),
    )
    role = (
        F.when(F.col("field_pos") == 0, "primary")
        .when(F.col("field_type") == LINK_TYPE, "link")
        .when(F.col("field_type").isin(*ARRAY_TYPES), "array")
        .otherwise("scalar")
    )
    classified = cat.withColumn("role", role).withColumn(
        "target_table_id", F.when(F.col("role") == "link", F.col("linked_table_id"))
    )
    joined = classified.join(
        primary,
        (F.col("_tt") == F.col("target_table_id")) & (F.col("_tv") == F.col("schema_version")),
        "left",
    )
    return joined.select(
        "base_id", "table_id", "field_pos", "field_name", "role", "target_table_id",
        "target_label_field",
    )


def classify_fields(spark: SparkSession, root: str) -> DataFrame:
    """Role of each declared field (primary, link, array or scalar) by exact
    type name, and for links the target table and its label field."""
    return classify_frame(Landing(spark, root).base_fields)


def normalize_frame(fields: DataFrame) -> DataFrame:
    names = fields.select("table_id", "field_name").distinct()
    keys = fields.select("table_id").distinct().withColumn("field_name", F.lit(RECORD_KEY))
    allnames = names.unionByName(keys).distinct().withColumn("normalized", normalize_column(F.col("field_name")))
    w = Window.partitionBy("table_id", "normalized")
    return allnames.withColumn("collides", F.count(F.lit(1)).over(w) > 1)


def normalize_column_names(spark: SparkSession, root: str) -> DataFrame:
    """Export column name of every field name of every schema version plus
    the record key, flagging names that collide within their table."""
    return normalize_frame(Landing(spark, root).base_fields)


def schema_diff_frame(fields: DataFrame, old: int = 1, new: int = 2) -> DataFrame:
    a = fields.where(F.col("schema_version") == old).select(
        "table_id", "field_id", F.col("field_name").alias("old_name"), F.col("field_type").alias("old_type")
    )
    b = fields.where(F.col("schema_version") == new).select(
        "table_id", "field_id", F.col("field_name").alias("new_name"), F.col("field_type").alias("new_type")
    )
    j = a.join(b, ["table_id", "field_id"], "full")
    change = F.explode(
        F.array_compact(
            F.array(
                F.when(F.col("old_name").isNull(), F.lit("added")),
                F.when(F.col("new_name").isNull(), F.lit("removed")),
                F.when(
                    F.col("old_name").isNotNull() & F.col("new_name").isNotNull()
                    & (F.col("old_name") != F.col("new_name")),
                    F.lit("renamed"),
                ),
                F.when(
                    F.col("old_name").isNotNull() & F.col("new_name").isNotNull()
                    & (F.col("old_type") != F.col("new_type")),
                    F.lit("retyped"),
                ),
            )
        )
    )
    return j.select("table_id", "field_id", change.alias("change"), "old_name", "new_name", "old_type", "new_type")


def schema_diff(spark: SparkSession, root: str) -> DataFrame:
    """Fields added, removed, renamed or retyped between schema versions 1
    and 2 of each table, matched by their stable field id."""
    return schema_diff_frame(Landing(spark, root).base_fields)


def match_renamed_columns(spark: SparkSession, root: str) -> DataFrame:
    """Compare the columns landed under schema version 1 with those landed under
    version 2 by their values, as a stored snapshot without field ids is compared
    with a fresh extract."""
    ld = Landing(spark, root)
    cells = version_cells(with_schema_version(ld.landed, ld.runs), ["table_id", "schema_version"])
    return match_columns(cells.where("schema_version = 1"), cells.where("schema_version = 2"))


def scan_bases(spark: SparkSession, root: str) -> DataFrame:
    """Work list of a multi-base export: every table of each base's latest
    schema with its declared field count and landed records and versions."""
    ld = Landing(spark, root)
    cat = latest_fields(ld.base_fields)
    tables = cat.groupBy("base_id", "base_name", "table_id", "table_name").agg(
        F.count(F.lit(1)).alias("fields")
    )
    distinct_rows = ld.landed.distinct()
    volume = distinct_rows.groupBy("table_id").agg(
        F.countDistinct("record_id").alias("records"), F.count(F.lit(1)).alias("versions")
    )
    return tables.join(volume, "table_id", "left").select(
        "base_id", "base_name", "table_id", "table_name",
        F.col("fields").cast("bigint").alias("fields"),
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.coalesce("versions", F.lit(0)).cast("bigint").alias("versions"),
    )


# Reference SQL (DuckDB, tables registered as views under their names).

LATEST_CATALOG_SQL = """
WITH latest AS (
  SELECT base_id, arg_max(schema_version, captured_at) AS v
  FROM (SELECT DISTINCT base_id, schema_version, captured_at FROM base_fields)
  GROUP BY base_id
)
SELECT DISTINCT f.base_id, f.schema_version, f.table_id, f.table_name, f.table_pos, f.field_pos,
       f.field_id, f.field_name, f.field_type,
       CASE WHEN f.field_type = 'multipleRecordLinks' THEN f.linked_table_id END AS linked_table_id
FROM base_fields f JOIN latest l ON f.base_id = l.base_id AND f.schema_version = l.v
"""

SCHEMA_CHANGES_SQL = """
WITH a AS (SELECT DISTINCT table_id, field_id, field_name, field_type FROM base_fields WHERE schema_version = 1),
     b AS (SELECT DISTINCT table_id, field_id, field_name, field_type FROM base_fields WHERE schema_version = 2),
     j AS (
       SELECT coalesce(a.table_id, b.table_id) AS table_id, coalesce(a.field_id, b.field_id) AS field_id,
              a.field_name AS old_name, b.field_name AS new_name, a.field_type AS old_type, b.field_type AS new_type
       FROM a FULL JOIN b ON a.table_id = b.table_id AND a.field_id = b.field_id)
SELECT table_id, field_id, 'added' AS change, old_name, new_name, old_type, new_type FROM j WHERE old_name IS NULL
UNION ALL
SELECT table_id, field_id, 'removed', old_name, new_name, old_type, new_type FROM j WHERE new_name IS NULL
UNION ALL
SELECT table_id, field_id, 'renamed', old_name, new_name, old_type, new_type FROM j
WHERE old_name IS NOT NULL AND new_name IS NOT NULL AND old_name <> new_name
UNION ALL
SELECT table_id, field_id, 'retyped', old_name, new_name, old_type, new_type FROM j
WHERE old_name IS NOT NULL AND new_name IS NOT NULL AND old_type <> new_type
"""

TABLE_VOLUMES_SQL = """
WITH latest AS (
  SELECT base_id, arg_max(schema_version, captured_at) AS v
  FROM (SELECT DISTINCT base_id, schema_version, captured_at FROM base_fields)
  GROUP BY base_id
),
t AS (
  SELECT f.base_id, f.base_name, f.table_id, f.table_name, count(*) AS fields
  FROM (SELECT DISTINCT * FROM base_fields) f JOIN latest l ON f.base_id = l.base_id AND f.schema_version = l.v
  GROUP BY ALL
),
v AS (
  SELECT table_id, count(DISTINCT record_id) AS records, count(*) AS versions
  FROM (SELECT DISTINCT * FROM landed_records) GROUP BY table_id
)
SELECT t.base_id, t.base_name, t.table_id, t.table_name, t.fields,
       coalesce(v.records, 0) AS records, coalesce(v.versions, 0) AS versions
FROM t LEFT JOIN v USING (table_id)
"""

FIELD_ROLES_SQL = """
WITH latest AS (
  SELECT base_id, arg_max(schema_version, captured_at) AS v
  FROM (SELECT DISTINCT base_id, schema_version, captured_at FROM base_fields) GROUP BY base_id
),
f AS (SELECT DISTINCT b.* FROM base_fields b JOIN latest l ON b.base_id = l.base_id AND b.schema_version = l.v)
SELECT f.base_id, f.table_id, f.field_pos, f.field_name,
       CASE WHEN f.field_pos = 0 THEN 'primary'
            WHEN f.field_type = 'multipleRecordLinks' THEN 'link'
            WHEN f.field_type IN ('multipleSelects', 'multipleAttachments', 'multipleCollaborators',
                                  'multipleLookupValues') THEN 'array'
            ELSE 'scalar' END AS role,
       CASE WHEN f.field_pos <> 0 AND f.field_type = 'multipleRecordLinks' THEN f.linked_table_id END AS target_table_id,
       CASE WHEN f.field_pos <> 0 AND f.field_type = 'multipleRecordLinks' THEN p.field_name END AS target_label_field
FROM f LEFT JOIN f p ON p.table_id = f.linked_table_id AND p.schema_version = f.schema_version AND p.field_pos = 0
"""

EXPORT_NAMES_SQL = """
WITH n AS (SELECT DISTINCT table_id, field_name FROM base_fields
           UNION SELECT DISTINCT table_id, 'record_id' FROM base_fields),
m AS (SELECT table_id, field_name, lower(replace(field_name, ' ', '_')) AS normalized FROM n)
SELECT table_id, field_name, normalized, count(*) OVER (PARTITION BY table_id, normalized) > 1 AS collides FROM m
"""
