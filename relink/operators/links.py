"""Link fields: labels of linked records, explosion and resolution.

A link cell is an ordered array of record ids of a target table; ids may
repeat and may point at records that never landed.  Resolution replaces
each id by the target record's *label* (its primary-field value) while
keeping order, repeats and array length.

Plan shape: all link fields of a table are exploded into one edge list,
joined once to the labels of every target table and regrouped per record
in a single aggregation.  The edge-to-label join is an equi-join on (table, id); a hot
target id is split across tasks by adaptive skew-join handling, and a small
label table is broadcast by adaptive planning from its measured size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relink.functions.cells import as_text_or_json, cell, parse_fields
from relink.operators.versions import VORDER

NO_TABLE = ""  # target table of rows without a link; no table has this id


def label_cell(fields: Column, primary: Mapping[str, Sequence[str]]) -> Column:
    """Primary-field cell of a version, picked per table from ``primary``
    (table id to the names the primary field has had)."""
    branches = None
    for table_id, names in primary.items():
        value = F.coalesce(*[cell(fields, n) for n in names]) if len(names) > 1 else cell(fields, names[0])
        cond = F.col("table_id") == F.lit(table_id)
        branches = F.when(cond, value) if branches is None else branches.when(cond, value)
    return branches


def labels(v: DataFrame, primary: Mapping[str, Sequence[str]], policy: str = "upsert") -> DataFrame:
    """Id-to-label lookup: ``(table_id, record_id, label)``, one row per
    record with a version.  Under ``upsert`` the label is the last non-null
    primary cell in version order; under ``insert_only`` it is the primary
    cell of the first version.  Text is kept exactly as landed."""
    pre = v.where(F.col("table_id").isin(*primary.keys())).select(
        "table_id", "record_id", VORDER, label_cell(parse_fields("fields_json"), primary).alias("_l")
    )
    if policy == "upsert":
        agg = F.max_by("_l", F.when(F.col("_l").isNotNull(), F.col(VORDER)))
    elif policy == "insert_only":
        agg = F.min_by("_l", F.col(VORDER))
    else:
        raise ValueError(f"unknown policy {policy!r}")
    return pre.groupBy("table_id", "record_id").agg(as_text_or_json(agg).alias("label"))


def explode_links(df: DataFrame, key: str, ids: str, pos: str = "pos", out: str = "id") -> DataFrame:
    """One row per element of the id array with its 0-based position; a
    null or empty array keeps one row with null position and id."""
    return df.select(key, F.posexplode_outer(ids).alias(pos, out))


def link_edges(df: DataFrame, key: str, links: Mapping[str, str]) -> DataFrame:
    """Edge list of several link columns: ``key, field, target_table_id, pos,
    target_id``.  ``links`` maps an ``array<string>`` id column to its target
    table id.  Null and empty arrays give no edge."""
    if not links:
        return df.sparkSession.createDataFrame(
            [], f"{key} string, field string, target_table_id string, pos int, target_id string"
        )
    arr = F.array(
        *[
            F.struct(F.lit(c).alias("field"), F.lit(t).alias("target_table_id"), F.col(c).alias("ids"))
            for c, t in links.items()
        ]
    )
    return (
        df.select(key, F.explode(arr).alias("_e"))
        .select(key, "_e.field", "_e.target_table_id", F.posexplode("_e.ids").alias("pos", "target_id"))
    )


def resolve_links(
    df: DataFrame, key: str, links: Mapping[str, str], lookup: DataFrame
) -> DataFrame:
    """Replace each id of the ``array<string>`` columns in ``links`` (column
    to target table id) by the label from ``lookup`` (``table_id,
    record_id, label``).  Order and repeats are kept; an unknown id or a
    null label gives a null element; a null array becomes ``[]``.
    Other columns of ``df`` pass through unchanged, in place.

    One pass: every record becomes its list of edges (at least one row, so
    records without links survive), the record's other columns ride along
    on its first row only, the edges are left-joined to the labels, and one
    aggregation per record rebuilds the arrays.  ``df`` is evaluated once
    and never joined back.  Rows that link to nothing go by their record's id
    through the join, so they spread over all tasks."""
    if not links:
        return df
    others = [c for c in df.columns if c not in links and c != key]
    def edge_of(c: str, t: str):
        return lambda x, i: F.struct(
            F.lit(c).alias("field"), F.lit(t).alias("target_table_id"), i.alias("pos"), x.alias("target_id")
        )

    pieces = [
        F.transform(F.coalesce(F.col(f"`{c}`"), F.array().cast("array<string>")), edge_of(c, t))
        for c, t in links.items()
    ]
    edges = df.select(
        key,
        F.struct(*[F.col(f"`{c}`") for c in others]).alias("_payload"),
        F.posexplode_outer(F.flatten(F.array(*pieces))).alias("_n", "_e"),
    ).select(
        key,
        F.when(F.coalesce(F.col("_n"), F.lit(0)) == 0, F.col("_payload")).alias("_payload"),
        F.col("_e.field").alias("field"),
        F.when(F.col("_e.target_id").isNotNull(), F.col("_e.target_table_id")).otherwise(NO_TABLE).alias("target_table_id"),
        F.col("_e.pos").alias("pos"),
        F.coalesce(F.col("_e.target_id"), F.col(key).cast("string"), F.lit("")).alias("target_id"),
    )
    lab = lookup.select(
        F.col("table_id").alias("target_table_id"),
        F.col("record_id").alias("target_id"),
        F.col("label"),
    )
    joined = edges.join(lab, ["target_table_id", "target_id"], "left")
    regrouped = joined.groupBy(key).agg(
        F.first("_payload", ignorenulls=True).alias("_payload"),
        *[
            F.array_sort(
                F.collect_list(F.when(F.col("field") == c, F.struct(F.col("pos"), F.col("label"))))
            ).alias(f"_res_{i}")
            for i, c in enumerate(links)
        ],
    )
    cols = []
    for c in df.columns:
        if c == key:
            cols.append(F.col(key))
        elif c in links:
            i = list(links).index(c)
            cols.append(F.transform(F.col(f"_res_{i}"), lambda e: e.getField("label")).alias(c))
        else:
            cols.append(F.col("_payload").getField(c).alias(c))
    return regrouped.select(*cols)
