"""Column expressions over JSON cells held as Spark VARIANT values.

A landed record's ``fields`` object is parsed once into ``map<string,
variant>``.  Every helper here is a built-in expression (no Python UDF), so
it stays inside the JVM and scales with the cluster.

Conventions: a *cell* is the variant stored under a field name; an absent
key and a JSON ``null`` both count as a missing cell (SQL NULL).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, VariantType

# Parsing target for a record's ``fields`` object: keys exactly as landed.
FIELDS_MAP = MapType(StringType(), VariantType())

# Field types whose cells are arrays; they become bridge columns and are
# dropped from dimensions.
ARRAY_TYPES = (
    "multipleRecordLinks",
    "multipleSelects",
    "multipleAttachments",
    "multipleCollaborators",
    "multipleLookupValues",
)
LINK_TYPE = "multipleRecordLinks"
SELECT_TYPES = ("singleSelect", "multipleSelects")

INTEGRAL = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_fields(fields_json: Column | str = "fields_json") -> Column:
    """``fields_json`` text to ``map<string, variant>``; NULL if not a JSON object."""
    return F.from_json(_c(fields_json), FIELDS_MAP)


def cell(fields: Column | str, name: str) -> Column:
    """The cell under ``name`` (exact, case-sensitive); JSON null becomes SQL NULL."""
    v = _c(fields).getItem(name)
    return present(v)


def present(v: Column) -> Column:
    """Turn a JSON null variant into SQL NULL."""
    return F.when(~F.is_variant_null(v), v)


def kind(v: Column) -> Column:
    """JSON kind of a variant: integer, decimal, string, boolean, array, object.

    ``integer`` is a number written without fraction or exponent.  The variant
    parser keeps such numbers integral (BIGINT) unless they exceed 64 bits, in
    which case they appear as DECIMAL(p,0) with p >= 19.
    """
    s = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(s.startswith("OBJECT"), F.lit("object"))
        .when(s.startswith("ARRAY"), F.lit("array"))
        .when(s == "STRING", F.lit("string"))
        .when(s == "BOOLEAN", F.lit("boolean"))
        .when(s == "VOID", F.lit(None).cast("string"))
        .when(s.isin(*INTEGRAL), F.lit("integer"))
        .when(s.rlike(r"^DECIMAL\((19|[2-9][0-9]),0\)$"), F.lit("integer"))
        .otherwise(F.lit("decimal"))
    )


def json_text(v: Column) -> Column:
    """JSON text of a cell.  Object keys come out sorted and decimals in
    shortest form, so equal parsed values give equal text."""
    return F.to_json(v)


def as_text(v: Column) -> Column:
    """String cell as text, exactly as landed; other kinds give NULL."""
    return F.when(kind(v) == "string", F.variant_get(v, "$", "string"))


def as_text_or_json(v: Column) -> Column:
    """String cells as their text, every other kind as its JSON text."""
    return F.when(kind(v) == "string", F.variant_get(v, "$", "string")).otherwise(F.to_json(v))


def as_text_or_number(v: Column) -> Column:
    """Text as is, a number as its JSON text; other kinds give NULL."""
    k = kind(v)
    return (
        F.when(k == "string", F.variant_get(v, "$", "string"))
        .when(k.isin("integer", "decimal"), F.to_json(v))
    )


def as_integer(v: Column) -> Column:
    """JSON integer cell as BIGINT; other kinds give NULL."""
    return F.when(kind(v) == "integer", F.try_variant_get(v, "$", "bigint"))


def as_number(v: Column) -> Column:
    """Any JSON number as DOUBLE; other kinds give NULL."""
    return F.when(kind(v).isin("integer", "decimal"), F.try_variant_get(v, "$", "double"))


def as_boolean(v: Column) -> Column:
    return F.when(kind(v) == "boolean", F.variant_get(v, "$", "boolean"))


def as_checkbox(v: Column) -> Column:
    """Checkbox cells are ``true`` or absent: true, or NULL when absent."""
    return F.when(as_boolean(v), F.lit(True))


def as_string_array(v: Column) -> Column:
    """Array cell as ``array<string>`` (order, repeats and null elements kept);
    a cell of another kind, such as a bare string, gives NULL."""
    return F.when(kind(v) == "array", F.try_variant_get(v, "$", "array<string>"))


def as_json_array(v: Column) -> Column:
    """Array cell as an array of each element's JSON text (objects kept whole)."""
    return F.when(
        kind(v) == "array",
        F.transform(F.try_variant_get(v, "$", "array<variant>"), lambda e: F.to_json(e)),
    )


def as_struct_array(v: Column, element_ddl: str) -> Column:
    """Array of objects cast to a declared struct element type."""
    return F.when(kind(v) == "array", F.try_variant_get(v, "$", f"array<{element_ddl}>"))


ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?Z$"
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"


def as_instant(v: Column) -> Column:
    """ISO-8601 text ending in ``Z`` as a TIMESTAMP (a UTC instant)."""
    t = as_text(v)
    return F.when(t.rlike(ISO_INSTANT), F.try_to_timestamp(t))


def as_date(v: Column) -> Column:
    """``YYYY-MM-DD`` text of a valid calendar date as a DATE."""
    t = as_text(v)
    return F.when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))


def array_len_or_zero(v: Column) -> Column:
    """Length of an array cell; an absent or non-array cell counts as 0."""
    return F.coalesce(F.size(as_json_array(v)), F.lit(0))
