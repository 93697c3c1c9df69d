"""Lazy handles on one landing directory: tables, catalog and versions."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relink.functions.cells import parse_fields
from relink.operators import links as L
from relink.operators.versions import versions, with_schema_version
from relink.sources.catalog import Catalog, load_export_config
from relink.sources.tables import read_base_fields, read_export_config, read_landed, read_runs


class Landing:
    """Everything a job needs about one landing root (``root`` holds the
    Parquet datasets ``landed_records``, ``extract_runs``, ``base_fields``
    and ``export_config``).  DataFrames are lazy; only the small declared
    schema and export configuration are collected to the driver."""

    def __init__(self, spark: SparkSession, root: str, landed: DataFrame | None = None):
        self.spark = spark
        self.root = root
        self._landed = landed

    @cached_property
    def landed(self) -> DataFrame:
        """Landed rows; a caller may supply them (e.g. rows mirrored by a stream)."""
        return self._landed if self._landed is not None else read_landed(self.spark, self.root)

    @cached_property
    def runs(self) -> DataFrame:
        return read_runs(self.spark, self.root)

    @cached_property
    def base_fields(self) -> DataFrame:
        return read_base_fields(self.spark, self.root)

    @cached_property
    def export_config_frame(self) -> DataFrame:
        return read_export_config(self.spark, self.root)

    @cached_property
    def catalog(self) -> Catalog:
        return Catalog.from_frame(self.base_fields)

    def declared_schema_broadcast(self, *columns: str) -> DataFrame:
        """``base_fields`` columns marked for broadcast.  Loading the catalog
        first enforces its row bound, so the broadcast side has a proven size."""
        self.catalog
        return F.broadcast(self.base_fields.select(*columns))

    @cached_property
    def export_config(self):
        return load_export_config(self.spark, self.root)

    @cached_property
    def versions(self) -> DataFrame:
        """Distinct landed rows of all tables (all nine columns)."""
        return versions(self.landed)

    @cached_property
    def state_versions(self) -> DataFrame:
        """Versions of all tables keeping only the cells beside the version
        key: enough for states, first/last versions and cell changes, and
        the scan reads three columns fewer."""
        return versions(self.landed, ["fields_json"])

    def table_versions(self, table_id: str, with_schema: bool = False, whole_rows: bool = False) -> DataFrame:
        """Versions of one table with the parsed cell map ``_f``.  Unless
        ``whole_rows`` is set, only the cells are kept with the version key,
        which is all a record state needs."""
        payload = None if whole_rows else ["fields_json"]
        v = versions(self.landed.where(F.col("table_id") == table_id), payload)
        if with_schema:
            v = with_schema_version(v, self.runs)
        return v.withColumn("_f", parse_fields("fields_json"))

    def tid(self, table_name: str) -> str:
        return self.catalog.table_id(table_name)

    def primary(self, table_ids=None) -> dict[str, list[str]]:
        ids = table_ids or [t for _, t, _ in self.catalog.tables()]
        return {t: self.catalog.primary_names(t) for t in ids}

    def labels(self, table_ids=None, policy: str = "upsert") -> DataFrame:
        """Label lookup of the given tables (all by default)."""
        primary = self.primary(table_ids)
        v = versions(self.landed.where(F.col("table_id").isin(*primary.keys())), ["fields_json"])
        return L.labels(v, primary, policy)

