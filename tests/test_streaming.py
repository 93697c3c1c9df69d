"""Streaming jobs against their batch counterparts."""

import os

from relink.plans import publish
from relink.plans.context import Landing
from relink.streaming import landed_stream


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_export_equals_batch_export_and_restarts_cleanly(spark, sf0001, scratch):
    batch = rows(publish.export_upsert(spark, sf0001, out_root=os.path.join(scratch, "batch")))
    work = os.path.join(scratch, "stream")
    first = rows(landed_stream.stream_export_upsert(spark, sf0001, out=work))
    assert first == batch
    again = rows(landed_stream.stream_export_upsert(spark, sf0001, out=work))
    assert again == batch
    assert not os.path.exists(os.path.join(work, "_checkpoint", "state"))  # nothing is held in executors' memory


def test_stream_dedupe_equals_distinct_rows(spark, sf0001, scratch):
    got = rows(landed_stream.stream_dedupe_landed(spark, sf0001, out=os.path.join(scratch, "dd")))
    want = rows(Landing(spark, sf0001).landed.distinct())
    assert got == want


def test_late_and_repeated_rows_across_micro_batches(spark, sf0001, scratch):
    """Three landed files streamed one per micro-batch.  The record ids and
    values are made up for the test; the schema tables come from sf0.001."""
    import datetime as dt

    from relink.plans.context import Landing
    from relink.sources.tables import LANDED_RECORDS

    root = os.path.join(scratch, "landing")
    for t in ("base_fields", "extract_runs", "export_config"):
        spark.read.parquet(os.path.join(sf0001, f"{t}.parquet")).write.parquet(os.path.join(root, f"{t}.parquet"))
    ld = Landing(spark, root)
    counters = ld.tid("Counters")
    run = ld.runs.where(f"table_id = '{counters}'").orderBy("extract_id").first()
    t0 = dt.datetime(2026, 1, 10, tzinfo=dt.timezone.utc)

    def row(rec, minutes, landed_after, fields):
        at = t0 + dt.timedelta(minutes=minutes)
        return (run.extract_id, run.base_id, counters, rec, t0, at, at + dt.timedelta(minutes=landed_after),
                "page-x.json", fields)

    files = [
        [row("recA", 10, 1, '{"Counter": "a", "Value": 1}'), row("recB", 10, 1, '{"Counter": "b"}')],
        # a late row extracted before recA's first row, and a page landed twice
        [row("recA", 5, 600, '{"Counter": "early", "Value": 0, "Updated At": "2026-01-10T00:05:00.000Z"}'),
         row("recB", 10, 1, '{"Counter": "b"}')],
        [row("recA", 20, 1, '{"Value": null}'), row("recC", 30, 1, '{"Counter": "c", "Value": 3}')],
    ]
    for i, rows_ in enumerate(files):
        spark.createDataFrame(rows_, LANDED_RECORDS).coalesce(1).write.mode("append").parquet(
            os.path.join(root, "landed_records.parquet")
        )
    batch = rows(publish.export_upsert(spark, root, out_root=os.path.join(scratch, "batch")))
    streamed = rows(landed_stream.stream_export_upsert(
        spark, root, out=os.path.join(scratch, "stream"), max_files_per_trigger=1))
    assert streamed == batch
    cells = {(r[2], r[3]): r[4] for r in batch if r[1] == "Counters"}
    assert cells[("recA", "counter")] == '"a"'
    assert cells[("recA", "value")] == "1"
    assert cells[("recA", "updated_at")] == '"2026-01-10T00:05:00.000Z"'
