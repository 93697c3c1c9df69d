"""The declared schema of every base, held on the Spark driver.

The schema document is metadata: one row per declared field and schema
version, independent of how many records are landed.  Plans are built from
it on the driver (which columns to extract, which fields are links and
where they point), so it is collected once, behind a hard size bound.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from relink.functions.cells import ARRAY_TYPES, LINK_TYPE
from relink.sources.tables import read_base_fields, read_export_config

# Upper bound on declared fields (all bases, all versions) and on configured
# tables accepted on the driver; a schema document beyond this is refused
# rather than pulled into driver memory.
MAX_CATALOG_ROWS = 200_000


def collect_bounded(df: DataFrame, limit: int = MAX_CATALOG_ROWS) -> list:
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"metadata table has more than {limit} rows; refusing to collect it")
    return rows


@dataclass(frozen=True)
class Field:
    base_id: str
    base_name: str
    schema_version: int
    captured_at: object
    table_id: str
    table_name: str
    table_pos: int
    field_pos: int
    field_id: str
    name: str
    type: str
    linked_table_id: str | None
    options_json: str | None

    @property
    def is_link(self) -> bool:
        return self.type == LINK_TYPE

    @property
    def is_array(self) -> bool:
        return self.type in ARRAY_TYPES


@dataclass(frozen=True)
class TableConfig:
    base_id: str
    table_id: str
    table_name: str
    is_fact: bool
    policy: str
    destination: str
    cell_format: str
    user_locale: str | None
    time_zone: str | None


class Catalog:
    """Declared fields of all bases and versions, with lookups used to build plans."""

    def __init__(self, fields: list[Field]):
        self.fields = sorted(
            fields, key=lambda f: (f.base_id, f.schema_version, f.table_pos, f.field_pos)
        )

    @classmethod
    def from_frame(cls, df: DataFrame) -> "Catalog":
        rows = collect_bounded(df)
        return cls(
            [
                Field(
                    r.base_id, r.base_name, r.schema_version, r.captured_at, r.table_id,
                    r.table_name,
                    r.table_pos, r.field_pos, r.field_id, r.field_name, r.field_type,
                    r.linked_table_id, r.options_json,
                )
                for r in rows
            ]
        )

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "Catalog":
        return cls.from_frame(read_base_fields(spark, root))

    @cached_property
    def latest_versions(self) -> dict[str, int]:
        """Latest schema version per base: the one with the greatest captured_at."""
        best: dict[str, tuple] = {}
        for f in self.fields:
            key = (f.captured_at, f.schema_version)
            if f.base_id not in best or key > best[f.base_id]:
                best[f.base_id] = key
        return {b: k[1] for b, k in best.items()}

    def tables(self, base_id: str | None = None) -> list[tuple[str, str, str]]:
        """(base_id, table_id, table_name) of the latest version, in base order."""
        out = []
        for f in self.fields:
            if f.schema_version == self.latest_versions[f.base_id] and f.field_pos == 0:
                if base_id is None or f.base_id == base_id:
                    out.append((f.base_id, f.table_id, f.table_name))
        return out

    def table_id(self, table_name: str, base_id: str | None = None) -> str:
        ids = {
            f.table_id
            for f in self.fields
            if f.table_name == table_name and (base_id is None or f.base_id == base_id)
        }
        if len(ids) != 1:
            raise KeyError(f"table name {table_name!r} matches {len(ids)} tables")
        return ids.pop()

    def base_of(self, table_id: str) -> str:
        return next(f.base_id for f in self.fields if f.table_id == table_id)

    def table_name(self, table_id: str) -> str:
        latest = self.latest_versions[self.base_of(table_id)]
        return next(
            f.table_name for f in self.fields
            if f.table_id == table_id and f.schema_version == latest
        )

    def versions(self, table_id: str) -> list[int]:
        return sorted({f.schema_version for f in self.fields if f.table_id == table_id})

    def table_fields(self, table_id: str, version: int | None = None) -> list[Field]:
        """Fields of a table in declared order, for one version (latest by default)."""
        if version is None:
            version = self.latest_versions[self.base_of(table_id)]
        return [
            f for f in self.fields if f.table_id == table_id and f.schema_version == version
        ]

    def all_field_names(self, table_id: str) -> list[str]:
        """Every field name used by any version of the table, first seen first."""
        names: dict[str, None] = {}
        for v in self.versions(table_id):
            for f in self.table_fields(table_id, v):
                names.setdefault(f.name, None)
        return list(names)

    def primary_names(self, table_id: str) -> list[str]:
        """Names the primary field (position 0) has had in any version."""
        names: dict[str, None] = {}
        for v in self.versions(table_id):
            for f in self.table_fields(table_id, v):
                if f.field_pos == 0:
                    names.setdefault(f.name, None)
        return list(names)

    def link_fields(self, table_id: str, version: int | None = None) -> list[Field]:
        return [f for f in self.table_fields(table_id, version) if f.is_link]

    def array_fields(self, table_id: str, version: int | None = None) -> list[Field]:
        return [f for f in self.table_fields(table_id, version) if f.is_array]

    def all_link_fields(self) -> list[Field]:
        """Link fields of every table in its base's latest version."""
        return [
            f for f in self.fields
            if f.is_link and f.schema_version == self.latest_versions[f.base_id]
        ]

    def field_types(self, table_id: str, name: str) -> dict[int, str]:
        """Declared type of a field name per schema version where it exists."""
        return {
            f.schema_version: f.type
            for f in self.fields
            if f.table_id == table_id and f.name == name
        }


def load_export_config(spark: SparkSession, root: str) -> list[TableConfig]:
    rows = collect_bounded(read_export_config(spark, root))
    return [
        TableConfig(
            r.base_id, r.table_id, r.table_name, bool(r.is_fact), r.policy, r.destination,
            r.cell_format, r.user_locale, r.time_zone,
        )
        for r in sorted(rows, key=lambda r: (r.base_id, r.table_id))
    ]
