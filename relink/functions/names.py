"""Export column names.

A field's export name turns each space (U+0020) into ``_`` and then lower
cases the result; every other character, punctuation and non-ASCII
included, is kept.  Two names of one table that normalize alike, or a name
that normalizes to the record key, would overwrite each other in the
export, so they are reported instead of written.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

RECORD_KEY = "record_id"


def normalize_name(name: str) -> str:
    """Python form of the rule, used when building plans on the driver."""
    return name.replace(" ", "_").lower()


def normalize_column(c: Column) -> Column:
    """The same rule as a column expression."""
    return F.lower(F.replace(c, F.lit(" "), F.lit("_")))


class NameCollisionError(ValueError):
    """Raised when normalized column names of one table collide."""

    def __init__(self, table: str, collisions: dict[str, list[str]]):
        self.table = table
        self.collisions = collisions
        detail = "; ".join(
            f"{norm}: {', '.join(sorted(names))}" for norm, names in sorted(collisions.items())
        )
        super().__init__(f"table {table!r}: normalized column names collide ({detail})")


def find_collisions(names: Iterable[str], key: str = RECORD_KEY) -> dict[str, list[str]]:
    """Map each normalized name shared by two or more inputs (the key counts
    as an input) to the original names that produce it."""
    groups: dict[str, list[str]] = {}
    for n in [*dict.fromkeys(names), key]:
        groups.setdefault(normalize_name(n), []).append(n)
    return {k: v for k, v in groups.items() if len(v) > 1}


def normalized_names(table: str, names: Iterable[str], key: str = RECORD_KEY) -> dict[str, str]:
    """Original name to export name; raises :class:`NameCollisionError`."""
    names = list(dict.fromkeys(names))
    clashes = find_collisions(names, key)
    if clashes:
        raise NameCollisionError(table, clashes)
    return {n: normalize_name(n) for n in names}
