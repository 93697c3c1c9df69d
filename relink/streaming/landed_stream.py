"""Structured Streaming jobs over the landing folder.

Landed pages arrive as files; the stream reads them with the declared
schema, keeps its progress in a checkpoint folder, and can be stopped and
restarted from that checkpoint.  ``Trigger.AvailableNow`` drains what has
arrived and stops, which is also how the jobs are run in batch-like
schedules; a long-running deployment uses a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relink.functions.times import utc_hour
from relink.operators.versions import needed_rows
from relink.plans.context import Landing
from relink.session import fresh_work_dir
from relink.sources.tables import LANDED_COLUMNS, LANDED_RECORDS

# Rows may land up to 72 hours after extraction; state for an extraction
# hour is kept a little longer than that.
LATE_TOLERANCE = "73 hours"


def read_landed_stream(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Landed rows as a stream from the landing dataset of ``root``."""
    r = spark.readStream.schema(LANDED_RECORDS)
    if max_files:
        r = r.option("maxFilesPerTrigger", str(max_files))
    path = f"{root.rstrip('/')}/landed_records.parquet"
    if is_directory(spark, path):
        return r.parquet(path)
    # A single landed file: watch its folder, admitting only that file name.
    return r.option("pathGlobFilter", "landed_records.parquet").parquet(root)


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def _run(writer, checkpoint: str) -> None:
    """Drain what has arrived.  Rows that came too late for a watermark fail
    the run instead of vanishing."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    late = sum(s["numRowsDroppedByWatermark"] for p in q.recentProgress for s in p["stateOperators"])
    if late:
        raise RuntimeError(f"{late} rows arrived later than {LATE_TOLERANCE} and were not counted")


def append_distinct(batch: DataFrame, epoch: int, table: str) -> None:
    """Append the rows of a micro-batch that ``table`` doesn't hold yet.

    Copies share their ``landed_at``, so only the days that the batch touches
    are read again, and no state has to be kept, however late a row comes.  Every
    epoch has its own folder; a repeated epoch replaces its own rows only."""
    spark = batch.sparkSession
    day = F.date_format("landed_at", "yyyy-MM-dd")
    rows = batch.dropDuplicates(LANDED_COLUMNS).withColumn("landed_day", day)
    if epoch:
        days = [r[0] for r in rows.select("landed_day").distinct().collect()]
        held = spark.read.schema(f"{LANDED_RECORDS.toDDL()}, epoch bigint, landed_day string").parquet(table).where(
            (F.col("epoch") < epoch) & F.col("landed_day").isin(days)
        )
        same = [rows[c].eqNullSafe(held[c]) for c in ("landed_day", *LANDED_COLUMNS)]
        rows = rows.join(held, same, "left_anti")
    rows.write.mode("overwrite").partitionBy("landed_day").parquet(f"{table}/epoch={epoch}")


def stream_dedupe_landed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream the landing folder, append each distinct landed row once to a
    Parquet table, and return that table."""
    work = out or fresh_work_dir(spark, "stream-dedupe")
    table = f"{work}/table"
    landed = read_landed_stream(spark, root).writeStream.foreachBatch(lambda batch, epoch: append_distinct(batch, epoch, table))
    _run(landed, f"{work}/_checkpoint")
    return spark.read.schema(LANDED_RECORDS).parquet(f"{work}/table").select(*LANDED_COLUMNS)


def table_activity_stream(stream: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Versions and distinct records per table and extraction hour, each as
    a streaming dedupe followed by a count.  The watermark on
    ``extracted_at`` accepts rows landing up to 72 hours late."""
    hour = utc_hour(F.col("extracted_at")).alias("hour")
    base = stream.withWatermark("extracted_at", LATE_TOLERANCE)
    versions = (
        base.dropDuplicates(LANDED_COLUMNS)
        .groupBy("table_id", hour).agg(F.count(F.lit(1)).alias("versions"))
    )
    records = (
        base.select("table_id", "record_id", "extracted_at", hour)
        .dropDuplicates(["table_id", "hour", "record_id"])
        .groupBy("table_id", "hour").agg(F.count(F.lit(1)).alias("records"))
    )
    return versions, records


def _complete_to_table(df: DataFrame, path: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return df.writeStream.outputMode("complete").foreachBatch(write)


def stream_table_activity(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream the landing folder and count versions and distinct records per
    table and extraction hour; late rows count in their own hour."""
    work = out or fresh_work_dir(spark, "stream-activity")
    versions, records = table_activity_stream(read_landed_stream(spark, root))
    _run(_complete_to_table(versions, f"{work}/versions"), f"{work}/_ck_versions")
    _run(_complete_to_table(records, f"{work}/records"), f"{work}/_ck_records")
    v = spark.read.parquet(f"{work}/versions")
    r = spark.read.parquet(f"{work}/records")
    return v.join(r, ["table_id", "hour"], "full").select(
        "table_id", "hour",
        F.coalesce("versions", F.lit(0)).cast("bigint").alias("versions"),
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
    )


STATE_COLUMNS = ["table_id", "record_id", "extract_id", "extracted_at", "landed_at", "fields_json"]  # all that a record's state needs


def _latest_epoch_dir(spark: SparkSession, root: str, before: int) -> str | None:
    from relink.sources.snapshots import list_dir, path_exists

    done = sorted(
        int(n.split("=", 1)[1]) for n in list_dir(spark, root)
        if n.startswith("epoch=") and path_exists(spark, f"{root}/{n}/_SUCCESS")
    )
    done = [e for e in done if e < before]
    return f"{root}/epoch={done[-1]}" if done else None


def stream_export_upsert(
    spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep every upsert-policy table's CSV snapshot current as landed rows
    stream in.

    What a later batch needs of earlier ones are the landed rows on which
    records' states depend (:func:`needed_rows`).  Each micro-batch joins its rows
    to them and stores what is still needed in a folder of its own; a replayed
    epoch rewrites its folder from the same inputs.  So the state lies in files,
    not in the executors' memory.  The tables touched by the batch, or linking to
    a touched table, publish a new snapshot version built from these rows.  The
    final snapshots equal the batch upsert export."""
    from relink.plans.publish import export_upsert_run, latest_published, published_rows, upsert_link_targets

    work = out or fresh_work_dir(spark, "stream-export")
    kept, exports = f"{work}/needed_rows", f"{work}/exports"
    ld = Landing(spark, root)

    def on_batch(batch: DataFrame, epoch_id: int) -> None:
        rows, previous = batch.select(*STATE_COLUMNS), _latest_epoch_dir(spark, kept, epoch_id)
        if previous:
            rows = rows.unionByName(spark.read.parquet(previous))
        needed_rows(rows).write.mode("overwrite").parquet(f"{kept}/epoch={epoch_id}")
        touched = {r.table_id for r in batch.select("table_id").distinct().collect()}
        affected = [
            c.table_id for c in ld.export_config
            if c.policy == "upsert" and (c.table_id in touched or touched.intersection(upsert_link_targets(ld, c.table_id)))
        ]
        # The rows give whole snapshots, so nothing is merged with the previous ones.
        export_upsert_run(Landing(spark, root, spark.read.parquet(f"{kept}/epoch={epoch_id}")), exports, affected, merge=False)

    stream = read_landed_stream(spark, root, max_files_per_trigger)
    _run(stream.writeStream.foreachBatch(on_batch), f"{work}/_checkpoint")
    return published_rows(ld, latest_published(ld, exports, "upsert"))


# Reference SQL (DuckDB, tables registered as views under their names).

DISTINCT_LANDED_SQL = """
SELECT DISTINCT extract_id, base_id, table_id, record_id, created_time, extracted_at, landed_at, source_file, fields_json
FROM landed_records
"""

HOURLY_ACTIVITY_SQL = """
WITH d AS (SELECT DISTINCT * FROM landed_records)
SELECT table_id, date_trunc('hour', extracted_at) AS hour, count(*) AS versions, count(DISTINCT record_id) AS records
FROM d GROUP BY ALL
"""
