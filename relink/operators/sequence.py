"""Previous element in version order, without one task per record.

A plain ``lag`` over ``Window.partitionBy(record)`` sends every version of
a record to one task; a record holding a large share of all rows (a
constantly re-landed heartbeat) would then be sorted by a single task.

:func:`with_previous` splits each record's versions into time buckets that
follow the version order (``extracted_at`` truncated to a unit):

1. ``lag`` within each (record, bucket): buckets are small, so the work is
   spread over many tasks even for a hot record;
2. the last version of each (record, bucket) is found by an aggregate and
   the previous non-empty bucket's last version by a ``lag`` over buckets
   only (a record has at most one row per bucket unit of its time span);
3. the first version of a bucket takes the previous bucket's last version.

The result equals a global ``lag`` over the record's version order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from relink.operators.versions import VORDER


def with_previous(
    v: DataFrame,
    keys: Sequence[str],
    payload: Sequence[str],
    bucket_unit: str = "minute",
    order_time: str = "extracted_at",
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<c>`` for each payload column: the value of the previous
    row of the same ``keys`` in ``vorder`` order (null for the first).

    ``vorder`` must begin with ``order_time`` so buckets follow the order."""
    keys = list(keys)
    b = "_bucket"
    rows = v.withColumn(b, F.date_trunc(bucket_unit, F.col(order_time)))
    packed = F.struct(*[F.col(c) for c in payload])

    w_in = Window.partitionBy(*keys, b).orderBy(VORDER)
    local = rows.withColumn("_prev", F.lag(packed).over(w_in)).withColumn(
        "_first", F.row_number().over(w_in) == 1
    )

    last_per_bucket = rows.groupBy(*keys, b).agg(F.max_by(packed, F.col(VORDER)).alias("_last"))
    w_b = Window.partitionBy(*keys).orderBy(b)
    boundary = last_per_bucket.select(
        *keys, b, F.lag("_last").over(w_b).alias("_bucket_prev")
    )

    joined = local.join(boundary, [*keys, b], "left")
    prev = F.when(F.col("_first"), F.col("_bucket_prev")).otherwise(F.col("_prev"))
    out = joined.withColumn("_p", prev)
    return out.select(
        *[c for c in v.columns],
        *[F.col("_p").getField(c).alias(f"{prefix}{c}") for c in payload],
    )


def as_of_last(
    events: DataFrame,
    probes: DataFrame,
    key: str,
    time: str,
    order: str,
    value: str,
    bucket_unit: str = "minute",
) -> DataFrame:
    """For every probe row, the ``value`` of the last event of the same
    ``key`` whose ``time`` is at or before the probe's ``time``.

    ``events``: ``key, time, order, value`` (non-null values; ``order``
    breaks ties between events at one time).  ``probes``: ``key, time`` and
    any payload columns; the result is ``probes`` plus ``value``.

    Like :func:`with_previous`, the scan runs per (key, time bucket), and the
    value carried into a bucket from earlier buckets comes from one
    aggregate row per bucket, so a hot key is spread over many tasks.
    """
    b = "_bucket"
    payload = [c for c in probes.columns if c not in (key, time)]
    ev = events.select(
        key, time, F.lit(0).alias("_kind"), F.col(order).alias("_o"), F.col(value).alias("_v"),
        *[F.lit(None).cast(probes.schema[c].dataType).alias(c) for c in payload],
    )
    pr = probes.select(
        key, time, F.lit(1).alias("_kind"), F.lit(None).cast(events.schema[order].dataType).alias("_o"),
        F.lit(None).cast(events.schema[value].dataType).alias("_v"), *payload,
    )
    rows = ev.unionByName(pr).withColumn(b, F.date_trunc(bucket_unit, F.col(time)))
    w_in = (
        Window.partitionBy(key, b)
        .orderBy(time, "_kind", "_o")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = rows.withColumn("_in", F.last("_v", ignorenulls=True).over(w_in)).where(F.col("_kind") == 1)

    last_in_bucket = ev.withColumn(b, F.date_trunc(bucket_unit, F.col(time))).groupBy(key, b).agg(
        F.max_by("_v", F.struct(time, "_o")).alias("_bl")
    )
    # One row per event bucket and per probe bucket of a key (bounded by the
    # key's time span, not by its row count).  A probe bucket sorts before
    # the event bucket of the same start, so it only sees earlier buckets.
    probe_buckets = local.select(key, b).distinct().select(
        key, b, F.lit(0).alias("_bk"), F.lit(None).cast(events.schema[value].dataType).alias("_bl")
    )
    bucket_rows = last_in_bucket.select(key, b, F.lit(1).alias("_bk"), "_bl").unionByName(probe_buckets)
    w_b = Window.partitionBy(key).orderBy(b, "_bk").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        bucket_rows.withColumn("_carry", F.last("_bl", ignorenulls=True).over(w_b))
        .where(F.col("_bk") == 0)
        .select(key, b, "_carry")
    )
    out = local.join(carried, [key, b], "left")
    return out.select(
        key, time, *payload, F.coalesce(F.col("_in"), F.col("_carry")).alias(value)
    )
