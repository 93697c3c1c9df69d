"""relink: export linked-record bases to analytics-ready tables on Spark.

Landed record dumps (one JSON ``fields`` object per record and page) are
flattened against their declared schema, link ids are replaced by the
linked records' labels, tables are reshaped into facts, bridges and
dimensions, and each new extract is merged into the previous snapshot
(insert-only or upsert) before being published as CSV, NDJSON or catalog
tables.  All row work is expressed with built-in DataFrame operations.
"""

__version__ = "0.1.0"
