"""The history of every record: each of its states with the time in which it held."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from relink.functions import cells as C
from relink.functions.render import same_text
from relink.plans.context import Landing
from relink.session import fresh_work_dir, reliable_checkpoint
from relink.sources import snapshots as S

RECORD = ["table_id", "record_id"]
PIECE = [*RECORD, "hour"]
MANY_ROWS = 10_000  # of one record, beyond which its time is cut into hours
MOST_CUT = 100_000  # records that are cut; every task is sent their ids
MOST_FIELDS = 100_000  # names of all tables' fields, which every task is sent
SPANS = "record_id string, valid_from timestamp, valid_to timestamp, fields string, table_id string"


def landed_names(landed: DataFrame) -> DataFrame:
    """The names of each table's fields, as landed, and each as a JSON string."""
    found = landed.select("table_id", F.explode(F.json_object_keys("fields_json")).alias("name")).distinct().limit(MOST_FIELDS + 1).collect()
    if len(found) > MOST_FIELDS:
        raise ValueError(f"more than {MOST_FIELDS} field names")
    tables = {}
    for r in found:
        tables.setdefault(r["table_id"], []).append(r["name"])
    rows = [(t, sorted(names), [json.dumps(n) for n in sorted(names)]) for t, names in tables.items()]
    return landed.sparkSession.createDataFrame(rows, "table_id string, names array<string>, keys array<string>")


def in_pieces(landed: DataFrame) -> DataFrame:
    """Landed rows dealt by record, so that no later step has to move them again.

    Records with very many rows are cut into hours, named in ``hour``, and stay
    spread out.  It is null for all others."""
    many = max(MANY_ROWS, landed.count() // MOST_CUT)  # there can be no more than MOST_CUT such records
    busy = landed.groupBy(*RECORD).count().where(F.col("count") > many).select(*RECORD, F.lit(True).alias("busy"))
    return landed.join(F.broadcast(reliable_checkpoint(busy)), RECORD, "left").select(
        *RECORD, F.when(F.col("busy"), F.date_trunc("hour", "extracted_at")).alias("hour"),
        "extracted_at", "landed_at", "extract_id", "fields_json",
    ).repartition(*PIECE)


def running_states(pieces: DataFrame, names: DataFrame, width: int) -> DataFrame:
    """``fields``, each record's upsert state as JSON text after all versions of
    each ``extracted_at``, and ``before``, that at the end of the hours before a
    piece of a record, null for its first piece.

    The last value of each field is sought within the piece and, where there is
    none, in one row for each earlier hour."""
    at = range(width)
    versions = pieces.groupBy(*PIECE, "extracted_at").agg(
        F.array_sort(F.collect_set(F.struct("landed_at", "extract_id", "fields_json"))).alias("rows")
    ).select(*PIECE, "extracted_at", F.posexplode("rows").alias("place", "row"))
    # Each cell as it stands in the JSON text, with its name; null where the version has none.
    cells = versions.join(F.broadcast(names), "table_id", "left").withColumn("_f", C.parse_fields("row.fields_json")).select(
        *PIECE, "extracted_at", "place",
        *[F.concat(F.get("keys", F.lit(i)), F.lit(":"), F.to_json(C.present(F.try_element_at("_f", F.get("names", F.lit(i)))))).alias(f"c{i}")
          for i in at],
    )
    last = lambda i, order: F.max_by(f"c{i}", F.when(F.col(f"c{i}").isNotNull(), F.col(order))).alias(f"c{i}")
    text = lambda found: F.concat(F.lit("{"), F.array_join(F.array(*found).cast("array<string>"), ","), F.lit("}"))
    moments = cells.groupBy(*PIECE, "extracted_at").agg(*[last(i, "place") for i in at])
    so_far = Window.partitionBy(*PIECE).orderBy("extracted_at").rowsBetween(Window.unboundedPreceding, 0)
    within = moments.select(*PIECE, "extracted_at", *[F.last(f"c{i}", ignorenulls=True).over(so_far).alias(f"c{i}") for i in at])
    hours = moments.where("hour is not null").groupBy(*PIECE).agg(*[last(i, "extracted_at") for i in at])
    earlier = Window.partitionBy(*RECORD).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select(
        *PIECE, (F.count(F.lit(1)).over(earlier) > 0).alias("later"), *[F.last(f"c{i}", ignorenulls=True).over(earlier).alias(f"b{i}") for i in at]
    )
    return within.join(carried, PIECE, "left").select(
        *PIECE, "extracted_at", text([F.coalesce(f"c{i}", f"b{i}") for i in at]).alias("fields"),
        F.when(F.col("later"), text([F.col(f"b{i}") for i in at])).alias("before"),
    )


def record_spans(ld: Landing) -> DataFrame:
    """Each state of each record with the time from which and until which it held.

    Late rows take their place by extraction.  States that differ only in how a
    number is written are one.  The last span of a record is open."""
    names = landed_names(ld.landed)
    width = names.agg(F.max(F.size("names"))).first()[0] or 0
    states = running_states(in_pieces(ld.landed), names, width).withColumn("same", same_text(F.col("fields")))
    previous = F.coalesce(F.lag("same").over(Window.partitionBy(*PIECE).orderBy("extracted_at")), same_text(F.col("before")))
    starts = states.withColumn("previous", previous).where("previous is null or previous <> same").select(
        *PIECE, F.col("extracted_at").alias("valid_from"), "fields"
    )
    # A span ends with the next one of its piece, or else with the first one of a later hour.
    hours = starts.where("hour is not null").groupBy(*PIECE).agg(F.min("valid_from").alias("first"))
    following = hours.select(*PIECE, F.lead("first").over(Window.partitionBy(*RECORD).orderBy("hour")).alias("following"))
    ended = starts.withColumn("next", F.lead("valid_from").over(Window.partitionBy(*PIECE).orderBy("valid_from"))).join(following, PIECE, "left")
    return ended.select("record_id", "valid_from", F.coalesce("next", "following").alias("valid_to"), "fields", "table_id")


def export_history(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Store the history of every source table in a folder of its own, as a new
    complete version, and return all of them."""
    dest = f"{out_root or fresh_work_dir(spark, 'export-history')}/history"
    version = S.next_version_dir(spark, dest)
    spans = record_spans(Landing(spark, root))
    spans.write.partitionBy("table_id").parquet(f"{version}/data")
    S.complete_version(spans, "parquet", version)
    stored = spark.read.schema(SPANS).parquet(f"{version}/data")
    return stored.select("table_id", "record_id", "valid_from", "valid_to", "fields")
