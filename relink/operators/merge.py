"""Merging a fresh extract into the previous snapshot.

Both sides are keyed tables (one row per key).  Columns are matched by
name; a column only one side has is padded with nulls.

- insert-only: rows of keys already in the snapshot never change; unseen
  keys are appended (a left-anti join, so every row of an appended key is
  kept, which also suits bridges with repeated keys);
- upsert: every key of either side, each column taking the extract's
  value when it is non-null and the snapshot's otherwise (a full outer
  join on the key).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_by_name(snapshot: DataFrame, extract: DataFrame) -> DataFrame:
    """All rows of both sides, columns matched by name, missing ones null."""
    return snapshot.unionByName(extract, allowMissingColumns=True)


def merge_insert_only(snapshot: DataFrame, extract: DataFrame, key: str = "record_id") -> DataFrame:
    """Snapshot rows unchanged, plus the extract's rows of unseen keys."""
    fresh = extract.join(snapshot.select(key).distinct(), key, "left_anti")
    return snapshot.unionByName(fresh, allowMissingColumns=True)


def merge_upsert(snapshot: DataFrame, extract: DataFrame, key: str = "record_id") -> DataFrame:
    """Per key and column, the extract's non-null value, else the snapshot's."""
    s = snapshot.alias("_s")
    e = extract.alias("_e")
    j = s.join(e, F.col(f"_s.{key}") == F.col(f"_e.{key}"), "full")
    cols = [F.coalesce(F.col(f"_e.`{key}`"), F.col(f"_s.`{key}`")).alias(key)]
    e_cols = set(extract.columns)
    s_cols = set(snapshot.columns)
    ordered = [c for c in snapshot.columns if c != key] + [
        c for c in extract.columns if c != key and c not in s_cols
    ]
    for c in ordered:
        if c in e_cols and c in s_cols:
            cols.append(F.coalesce(F.col(f"_e.`{c}`"), F.col(f"_s.`{c}`")).alias(c))
        elif c in e_cols:
            cols.append(F.col(f"_e.`{c}`").alias(c))
        else:
            cols.append(F.col(f"_s.`{c}`").alias(c))
    return j.select(*cols)


def merge(snapshot: DataFrame, extract: DataFrame, policy: str, key: str = "record_id") -> DataFrame:
    if policy == "upsert":
        return merge_upsert(snapshot, extract, key)
    if policy == "insert_only":
        return merge_insert_only(snapshot, extract, key)
    raise ValueError(f"unknown merge policy {policy!r}")


def align_types(a: DataFrame, b: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both frames with one type for each column they share, so that a field
    whose type was changed keeps its old and its new values: a scalar beside
    an array becomes an array of one, other pairs become text."""
    kinds = {n: (dict(a.dtypes)[n], k) for n, k in b.dtypes if n in a.columns and dict(a.dtypes)[n] != k}

    def fitted(df: DataFrame, side: int) -> DataFrame:
        def cell(name: str) -> Column:
            c = F.col(f"`{name}`")
            if name not in kinds:
                return c
            own, other = kinds[name][side], kinds[name][1 - side]
            if other == "array<string>" and not own.startswith(("array", "map", "struct")):
                return F.when(c.isNotNull(), F.array(c.cast("string"))).alias(name)
            if own == "array<string>" and not other.startswith(("array", "map", "struct")):
                return c
            return (F.to_json(c) if own.startswith(("array", "map", "struct")) else c.cast("string")).alias(name)

        return df.select(*[cell(n) for n in df.columns])

    return fitted(a, 0), fitted(b, 1)
