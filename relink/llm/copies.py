"""Exact deduplication over a stream of arriving documents.

Arrivals pass through a streaming aggregation whose keyed state lives in
RocksDB, on disk, and never expires: for every text seen it holds the digest,
the id of the document that stays, the file that holds its content, and the
number of copies.  A hit in that state is not trusted blindly: the bytes of both texts are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relink.llm.text import lower_ascii, numbered, with_keys
from relink.session import fresh_work_dir, reliable_checkpoint

STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Many small stores: don't let each set disk space aside.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
}


def normalised(text: Column) -> Column:
    """The form in which texts are compared: A to Z lower-cased, null as empty."""
    return lower_ascii(F.coalesce(text, F.lit("")))


def text_digest(text: Column) -> Column:
    """SHA-256 of the normalised text, in lower-case hex."""
    return F.sha2(normalised(text), 256)


def retained(spark: SparkSession, arrivals: str, state: str) -> DataFrame:
    """Feed the files of ``arrivals`` that the state in folder ``state`` has
    not seen yet into it, and return the whole state: one row a digest with
    ``_digest, _keep_id, _held_in, _copies``.

    Calling this again after more arrivals were appended takes in only those,
    and finds their copies among all earlier documents."""
    schema = spark.read.parquet(arrivals).schema
    before = {k: spark.conf.get(k, None) for k in STATE_CONF}
    for k, v in STATE_CONF.items():
        spark.conf.set(k, v)
    try:
        seen = spark.readStream.schema(schema).parquet(arrivals).groupBy("_digest").agg(
            F.max(F.struct("_id", "_file")).alias("_last"), F.count(F.lit(1)).alias("_copies")
        )
        seen.writeStream.format("noop").outputMode("update").option("checkpointLocation", state).trigger(
            availableNow=True
        ).start().awaitTermination()
        held = spark.read.format("statestore").load(state)
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    last, copies = held.schema["value"].dataType.names
    last = F.col(f"value.{last}")
    return held.select(
        F.col("key._digest").alias("_digest"), last["_id"].alias("_keep_id"), last["_file"].alias("_held_in"),
        F.col(f"value.{copies}").alias("_copies"),
    )


def find_copies(docs: DataFrame, key: str, text: str, digest=text_digest) -> DataFrame:
    """One row for each row of ``docs``: its key, ``keep_id`` (the largest key
    among documents of equal normalised text), ``group_size``, ``kept`` and
    ``digest``.

    A null text equals an empty one.  A null key stays only where no equal
    text has a key.  Rows that share key and text share one fate.  ``digest``
    turns a text column into a digest column; where a digest meets different
    texts, the bytes decide, so a weak digest costs time but no correctness."""
    spark = docs.sparkSession
    work = fresh_work_dir(spark, "copies")
    source = docs.select(F.col(key).alias("_id"), F.col(text).alias("_text"))
    source.select("_id", digest(F.col("_text")).alias("_digest"), F.input_file_name().alias("_file")).write.parquet(
        f"{work}/arrivals"
    )
    state = reliable_checkpoint(retained(spark, f"{work}/arrivals", f"{work}/state"))
    repeated = state.where("_copies > 1").select("_digest", "_keep_id")
    hits = source.select("_id", normalised(F.col("_text")).alias("_bytes"), digest(F.col("_text")).alias("_digest")).join(
        repeated, "_digest"
    )
    hits.write.parquet(f"{work}/hits")
    hits = spark.read.parquet(f"{work}/hits")
    held = hits.where(F.col("_id").eqNullSafe(F.col("_keep_id"))).groupBy("_digest").agg(F.min("_bytes").alias("_held"))
    different = reliable_checkpoint(
        hits.join(held, "_digest").where(F.col("_bytes") != F.col("_held")).select("_id", "_digest")
    )
    members = spark.read.parquet(f"{work}/arrivals").select("_id", "_digest").join(
        state.select("_digest", "_keep_id", "_copies"), "_digest"
    )
    others = None
    if not different.isEmpty():
        members, others = _split(docs, key, text, digest, members, different)
    out = members.select(
        F.col("_id").alias(key), F.col("_keep_id").alias("keep_id"), F.col("_copies").alias("group_size"),
        F.col("_id").eqNullSafe(F.col("_keep_id")).alias("kept"), F.col("_digest").alias("digest"),
    )
    return out if others is None else out.unionByName(others)


def _split(docs, key, text, digest, members, different):
    """Take documents whose bytes differ from the retained text out of its
    group, and look for copies among them alone."""
    less = different.groupBy("_digest").agg(F.count(F.lit(1)).alias("_less"))
    same = members.join(different, ["_id", "_digest"], "left_anti").join(less, "_digest", "left").withColumn(
        "_copies", F.col("_copies") - F.coalesce("_less", F.lit(0))
    )
    return same, find_copies(with_keys(docs, key, different.select("_id"), "left_semi"), key, text, digest)


def drop_copies(docs: DataFrame, key: str, text: str) -> DataFrame:
    """One row of each group of equal texts, one with the largest key; columns
    as given.  Rows that share key and text are copies too."""
    rows, row = numbered(docs, "copies")
    rows = rows.withColumn(row, F.struct(F.col(key).alias("key"), F.col(row).alias("row")))
    return with_keys(rows, row, find_copies(rows, row, text).where("kept").select(row), "left_semi").drop(row)


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the equal document that stays in its place."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return find_copies(docs, "doc_id", "text").withColumnRenamed("digest", "text_sha256")
