"""Reports and work lists over the current state of several tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from relink.functions import cells as C
from relink.functions.times import MICROS_PER_HOUR, utc_day
from relink.operators.versions import VORDER, upsert_state, version_cells, versions
from relink.plans.context import Landing
from relink.plans.metadata import latest_fields

ATTACHMENTS = "multipleAttachments"


def studio_revenue_report(spark: SparkSession, root: str) -> DataFrame:
    """Screenings and their revenue by UTC month and studio.

    A screening counts once, with its full revenue, for each studio of its
    titles, however often a link repeats; without a known studio it counts under
    a null one.  Screenings without a numeric revenue or a valid start are left out."""
    ld, fields = Landing(spark, root), F.col("_f")
    shown = upsert_state(
        ld.table_versions(ld.tid("Screenings")),
        {"revenue": C.cell(fields, "Revenue"), "start": C.cell(fields, "Starts At"), "titles": C.cell(fields, "Title")},
    ).select(
        "record_id", C.as_number(F.col("revenue")).alias("revenue"),
        F.trunc(utc_day(C.as_instant(F.col("start"))), "month").alias("month"), C.as_string_array(F.col("titles")).alias("titles"),
    ).where("revenue is not null and month is not null")
    made = upsert_state(ld.table_versions(ld.tid("Titles")), {"studios": C.cell(fields, "Studio")}).select(
        F.col("record_id").alias("title_id"), F.explode(F.array_distinct(C.as_string_array(F.col("studios")))).alias("studio_id")
    )
    studios = ld.labels([ld.tid("Studios")]).select(F.col("record_id").alias("studio_id"), F.col("label").alias("studio"))
    credited = shown.select("record_id", F.explode(F.array_distinct("titles")).alias("title_id")).join(
        made.join(studios, "studio_id"), "title_id"
    ).select("record_id", "studio_id", "studio").distinct()
    return shown.join(credited, "record_id", "left").groupBy("month", "studio_id", "studio").agg(
        F.count(F.lit(1)).alias("screenings"), F.sum("revenue").alias("revenue")
    )


def _member(element: Column, name: str) -> Column:
    return F.try_variant_get(element, f"$.{name}", "variant")


def attachment_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every file attached to a current record once, as a list of what to copy.

    Addresses of attachments expire, so the one extracted last is given, with
    name, size and type from the same cell; ``records`` counts the records that
    hold the file.  Elements without a text id are ignored."""
    ld = Landing(spark, root)
    tables = [t for _, t, _ in ld.catalog.tables() if any(f.type == ATTACHMENTS for f in ld.catalog.table_fields(t))]
    # Loading the catalog has bounded the number of declared fields.
    declared = F.broadcast(
        latest_fields(ld.base_fields).where(F.col("field_type") == ATTACHMENTS).select("base_id", "table_id", "field_name").distinct()
    )
    held = version_cells(
        versions(ld.landed.where(F.col("table_id").isin(tables)), ["fields_json"]), ["table_id", "record_id", VORDER]
    ).join(declared, ["table_id", "field_name"]).groupBy("base_id", "table_id", "record_id", "field_name").agg(
        F.max_by("value", VORDER).alias("value"), F.max(VORDER).alias("_from")
    )
    elements = F.when(C.kind(F.col("value")) == "array", F.try_variant_get("value", "$", "array<variant>"))
    files = held.select("base_id", "table_id", "record_id", "field_name", "_from", F.posexplode(elements).alias("_pos", "_e")).select(
        "*", C.as_text(_member(F.col("_e"), "id")).alias("attachment_id")
    ).where("attachment_id is not null")
    newest_first = F.struct(
        -F.unix_micros("_from.extracted_at"), -F.unix_micros("_from.landed_at"), -F.col("_from.extract_id"),
        "table_id", "record_id", "_pos", "field_name",
    )
    text = lambda name: C.as_text(_member(F.col("_e"), name)).alias(name)
    about = F.struct(text("url"), text("filename"), C.as_integer(_member(F.col("_e"), "size")).alias("size"), text("type"))
    return files.groupBy("base_id", "attachment_id").agg(
        F.min_by(about, newest_first).alias("_file"), F.count_distinct("table_id", "record_id").alias("records")
    ).select("base_id", "attachment_id", "_file.*", "records")


def with_earlier_readings(readings: DataFrame, key: str, at: str, value: str, hours: int = 720) -> DataFrame:
    """``readings`` with the number, mean, least and greatest ``value`` of the same
    key's readings in the ``hours`` before (inclusive); readings of the same instant
    don't count as earlier.

    Whole hours between are summed up first, so only the readings of one hour
    of a key are ever sorted together."""
    micros = F.unix_micros(at)
    placed = readings.withColumn("_hour", F.floor(micros / MICROS_PER_HOUR)).withColumn("_in_hour", micros - F.col("_hour") * MICROS_PER_HOUR)
    summary = lambda name, v: [F.count(v).alias(f"_n{name}"), F.sum(v).alias(f"_sum{name}"), F.min(v).alias(f"_min{name}"), F.max(v).alias(f"_max{name}")]
    by_hour = placed.groupBy(key, "_hour").agg(*summary("", F.col(value)))
    between = Window.partitionBy(key).orderBy("_hour").rangeBetween(1 - hours, -1)
    merged = [f(f"_{x}").over(between).alias(f"_{x}_between") for x, f in (("n", F.sum), ("sum", F.sum), ("min", F.min), ("max", F.max))]
    by_hour = by_hour.select(F.col(key).alias("_key"), F.col("_hour").alias("_at_hour"), *merged)
    # The first hour counts from the same minute on, the last one up to it.
    old = placed.withColumn("_hour", F.col("_hour") + hours).withColumn("_old", F.lit(True))
    hour = Window.partitionBy(key, "_hour").orderBy("_in_hour")
    new_value, old_value = F.when(~F.col("_old"), F.col(value)), F.when(F.col("_old"), F.col(value))
    before, since = hour.rangeBetween(Window.unboundedPreceding, -1), hour.rangeBetween(0, Window.unboundedFollowing)
    edges = [
        f(v).over(w).alias(f"_{x}_{part}")
        for part, v, w in (("last", new_value, before), ("first", old_value, since))
        for x, f in (("n", F.count), ("sum", F.sum), ("min", F.min), ("max", F.max))
    ]
    found = placed.withColumn("_old", F.lit(False)).unionByName(old).select("*", *edges).where("not _old")
    parts = lambda x: [F.col(f"_{x}_{part}") for part in ("between", "last", "first")]
    total = lambda x: sum((F.coalesce(c, F.lit(0)) for c in parts(x)), F.lit(0))
    return found.join(by_hour, (F.col(key) == F.col("_key")) & (F.col("_hour") == F.col("_at_hour"))).select(
        *readings.columns, total("n").cast("long").alias("earlier"), F.when(total("n") > 0, total("sum") / total("n")).alias("earlier_mean"),
        F.least(*parts("min")).alias("earlier_min"), F.greatest(*parts("max")).alias("earlier_max"),
    )


def site_reading_history(spark: SparkSession, root: str) -> DataFrame:
    """Each water sample's pH beside its site's readings of the 30 days before, so
    that readings that depart from the site's recent course stand out.

    A sample counts once for each known site it names; samples without a numeric
    pH or a valid time are left out."""
    ld, fields = Landing(spark, root), F.col("_f")
    samples = upsert_state(
        ld.table_versions(ld.tid("Samples")),
        {"ph": C.cell(fields, "pH"), "at": C.cell(fields, "Collected At"), "sites": C.cell(fields, "Site")},
    ).select(
        "record_id", F.explode(F.array_distinct(C.as_string_array(F.col("sites")))).alias("site_id"),
        C.as_instant(F.col("at")).alias("collected_at"), C.as_number(F.col("ph")).alias("ph"),
    ).where("collected_at is not null and ph is not null")
    sites = ld.labels([ld.tid("Sites")]).select(F.col("record_id").alias("site_id"), F.col("label").alias("site"))
    readings = samples.join(sites, "site_id").select("record_id", "site_id", "site", "collected_at", "ph")
    return with_earlier_readings(readings, "site_id", "collected_at", "ph")
