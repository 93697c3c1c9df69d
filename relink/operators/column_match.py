"""Recognise columns by the values they hold, where no stable ids are known.

Each column's distinct values are summed up in a theta sketch of bounded size.
Sketches combine on the map side and are all that is shuffled or joined, so
the cost of comparing two sides doesn't depend on their numbers of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relink.functions.cells import as_text_or_json, kind

SKETCH_BITS = 14  # 16384 values a sketch: similarities are off by about 0.01


def _elements(v: Column) -> Column:
    """An array cell's elements; any other cell as the only element."""
    return F.when(kind(v) == "array", F.try_variant_get(v, "$", "array<variant>")).otherwise(F.array(v))


def cell_values(v: Column) -> Column:
    """The values of a cell, for comparison: a text's pieces between white
    space, those of each element of an array (and of arrays in it), and the JSON
    text of anything else."""
    inner = F.flatten(F.transform(_elements(v), _elements))
    pieces = lambda e: F.when(kind(e) == "string", F.split(as_text_or_json(e), r"[ \t\r\n]+")).otherwise(F.array(F.to_json(e)))
    return F.array_remove(F.flatten(F.transform(inner, pieces)), "")


def column_sketches(cells: DataFrame) -> DataFrame:
    """``table_id, field_name, sketch`` of non-null cells in long form
    (``table_id, field_name, value``).  A column whose cells hold no value, such as
    blank texts, has an empty sketch."""
    values = cells.select("table_id", "field_name", F.explode_outer(cell_values(F.col("value"))).alias("_value"))
    return values.groupBy("table_id", "field_name").agg(F.theta_sketch_agg("_value", SKETCH_BITS).alias("sketch"))


def match_columns(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Every pair of a stored and a fresh column of one table, from the cells of
    both sides in long form.

    ``similarity`` is the share of the values of either column that both have
    (0 if there are none).  ``stored_only`` and ``fresh_only`` tell that the other side
    has no column of that name: with a high similarity, the column was renamed."""
    old, new = (
        column_sketches(cells).select("table_id", F.col("field_name").alias(f"{side}_column"), F.col("sketch").alias(f"_{side}"))
        for cells, side in ((stored, "stored"), (fresh, "fresh"))
    )
    names = lambda side, column: side.groupBy("table_id").agg(F.collect_set(column).alias(f"_{column}s"))
    old, new = old.join(names(new, "fresh_column"), "table_id"), new.join(names(old, "stored_column"), "table_id")
    either = F.theta_sketch_estimate(F.theta_union("_stored", "_fresh", SKETCH_BITS))
    both = F.theta_sketch_estimate(F.theta_intersection("_stored", "_fresh"))
    return old.join(new, "table_id").select(
        "table_id", "stored_column", "fresh_column",
        (~F.array_contains("_fresh_columns", F.col("stored_column"))).alias("stored_only"),
        (~F.array_contains("_stored_columns", F.col("fresh_column"))).alias("fresh_only"),
        F.when(either > 0, F.least(both / either, F.lit(1.0))).otherwise(0.0).alias("similarity"),
    )
