"""Keeping the storage of landed rows and published snapshots small."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relink.operators.versions import needed_rows
from relink.plans.context import Landing
from relink.plans.increments import MONTHLY
from relink.plans.publish import destination, export_upsert_run, upsert_snapshot
from relink.session import fresh_work_dir
from relink.sources import snapshots as S


def remove_superseded_snapshots(ld: Landing, out_root: str, policy: str = "upsert") -> list[str]:
    """Of every table of ``policy``, remove the snapshots that this process wrote
    but for the newest complete one; returns the removed folders."""
    return [v for cfg in ld.export_config if cfg.policy == policy for v in S.remove_superseded(ld.spark, destination(cfg, out_root))]


def stored_snapshots(ld: Landing, out_root: str, policy: str = "upsert") -> DataFrame:
    """One row for each snapshot found at the tables' destinations, with the
    number of records read from it."""
    found = [
        S.read_csv_version(ld.spark, version).agg(F.count(F.lit(1)).alias("records")).select(
            F.lit(cfg.base_id).alias("base_id"), F.lit(cfg.table_name).alias("table_name"), "records"
        )
        for cfg in ld.export_config if cfg.policy == policy for version in S.version_dirs(ld.spark, destination(cfg, out_root))
    ]
    empty = ld.spark.createDataFrame([], "base_id string, table_name string, records bigint")
    return reduce(DataFrame.unionByName, found, empty)


def snapshot_cleanup(
    spark: SparkSession, root: str, out_root: str | None = None, cuts: tuple[dt.datetime, ...] = MONTHLY[:-1]
) -> DataFrame:
    """Export what had landed by each moment of ``cuts``, stop one more export
    while it writes, clean up, and list the snapshots that are left."""
    out_root = out_root or fresh_work_dir(spark, "snapshot-cleanup")
    ld = Landing(spark, root)
    for until in cuts:
        export_upsert_run(Landing(spark, root, ld.landed.where(F.col("landed_at") < F.lit(until))), out_root, merge=False)
    cfg = next(c for c in ld.export_config if c.policy == "upsert")
    # The stopped run wrote a table's data, but not the schema that completes it.
    S.write_csv_data(upsert_snapshot(ld, cfg), S.next_version_dir(spark, destination(cfg, out_root)))
    remove_superseded_snapshots(ld, out_root)
    return stored_snapshots(ld, out_root)


def compact_landing(spark: SparkSession, root: str) -> DataFrame:
    """Write the landed rows that exports still need to a folder of their own, and
    read them from there.  The full landing stays as it is."""
    folder = f"{fresh_work_dir(spark, 'compact-landing')}/landed_records.parquet"
    needed_rows(Landing(spark, root).landed).write.parquet(folder)
    return spark.read.parquet(folder)
