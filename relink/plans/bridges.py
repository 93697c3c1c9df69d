"""Bridges of the warehouse export: every combination of a fact's array elements."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relink.plans.context import Landing
from relink.plans.publish import star_database, star_fact, upsert_link_targets
from relink.session import fresh_work_dir, reliable_checkpoint
from relink.sources import snapshots as S

CHUNK = 50_000  # combinations that one task makes of a record before another takes over


def combinations(df: DataFrame, arrays: Sequence[str], chunk: int = CHUNK) -> DataFrame:
    """One row for each combination of one element from each of ``arrays``; the
    other columns are repeated.

    A null or empty array gives a single null.  A row's combinations are
    numbered, and ranges of numbers are dealt to tasks, so that one row with a
    huge product doesn't keep one task busy."""
    sizes = [F.greatest(F.coalesce(F.size(f"`{a}`"), F.lit(0)), F.lit(1)).cast("long") for a in arrays]
    product = reduce(lambda a, b: a * b, sizes, F.lit(1).cast("long"))
    ranges = df.withColumn("_all", product).withColumn("_from", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_all") - 1, F.lit(chunk).cast("long"))))
    dealt = ranges.repartition(*[F.col(f"`{c}`") for c in df.columns if c not in arrays], "_from")
    one = dealt.withColumn("_n", F.explode(F.sequence("_from", F.least(F.col("_from") + chunk, "_all") - 1)))
    chosen, step = {}, F.lit(1).cast("long")
    for a, size in zip(arrays, sizes):
        chosen[a] = F.get(F.col(f"`{a}`"), (F.floor(F.col("_n") / step) % size).cast("int"))
        step = step * size
    return one.select(*[chosen[c].alias(c) if c in chosen else F.col(f"`{c}`") for c in df.columns])


def export_bridges_run(ld: Landing, out_root: str, prefix: str) -> dict[str, tuple[str, str]]:
    """Write the bridge of every fact table as newline-delimited JSON and load it
    into a catalog table; returns each fact's table and label column.

    A bridge repeats its texts in every combination, so its files are compressed."""
    spark, loaded = ld.spark, {}
    facts = [c for c in ld.export_config if c.is_fact]
    targets = sorted({t for c in facts for t in upsert_link_targets(ld, c.table_id)})
    labels = reliable_checkpoint(ld.labels(targets, "insert_only")) if targets else None
    for cfg in facts:
        fields = ld.catalog.table_fields(cfg.table_id)
        arrays = [f.name for f in fields if f.is_array]
        fact = star_fact(ld, cfg.table_id, labels).select("record_id", *[F.col(f"`{n}`") for n in dict.fromkeys([fields[0].name, *arrays])])
        db, name = star_database(cfg.base_id, prefix), f"{cfg.table_name.replace(' ', '_')}_JOIN"
        S.ensure_database(spark, db, f"{out_root}/{db}.db")
        version = S.write_ndjson_snapshot(combinations(fact, arrays), f"{out_root}/{cfg.base_id}/JSON/{name}.json", compressed=True)
        load = S.load_table_autodetect if S.read_named_table(spark, db, name) is None else S.load_table_truncate
        loaded[cfg.table_id] = (load(spark, db, name, f"{version}/data"), fields[0].name)
    return loaded


def export_warehouse_bridges(spark: SparkSession, root: str) -> DataFrame:
    """Load the bridges of all fact tables twice, as a later run would, and count
    each record's rows in the loaded tables."""
    ld = Landing(spark, root)
    work = fresh_work_dir(spark, "export-bridges")
    prefix = "wh_" + work.rsplit("-", 1)[-1]
    export_bridges_run(ld, work, prefix)
    loaded = export_bridges_run(ld, work, prefix)
    counts = [
        spark.table(loaded[c.table_id][0]).groupBy("record_id").agg(
            F.first(f"`{loaded[c.table_id][1]}`").alias("label"), F.count(F.lit(1)).alias("row_count")
        ).select(F.lit(c.base_id).alias("base_id"), F.lit(c.table_name).alias("table_name"), "record_id", "label", "row_count")
        for c in ld.export_config if c.table_id in loaded
    ]
    empty = spark.createDataFrame([], "base_id string, table_name string, record_id string, label string, row_count bigint")
    return reduce(DataFrame.unionByName, counts, empty)
