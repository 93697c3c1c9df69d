"""Display text of cells for a locale and time zone.

The ``en-ie`` profile: dates as ``d/M/yyyy`` and times as ``d/M/yyyy
HH:mm`` (no leading zero in day or month), numbers as plain decimals
without exponent or trailing fraction zeros, a ticked checkbox as
``checked``, list elements joined by ``", "``.  Link elements are rendered
by the caller from the targets' labels.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from relink.functions import cells as C


@dataclass(frozen=True)
class Locale:
    date_pattern: str
    datetime_pattern: str
    list_separator: str
    checked: str = "checked"
    decimal_mark: str = "."


# Display profiles by locale name.
LOCALES = {
    "en-ie": Locale("d/M/yyyy", "d/M/yyyy HH:mm", ", "),
    "en-us": Locale("M/d/yyyy", "M/d/yyyy HH:mm", ", "),
    "de-de": Locale("dd.MM.yyyy", "dd.MM.yyyy HH:mm", "; ", decimal_mark=","),
    "sv-se": Locale("yyyy-MM-dd", "yyyy-MM-dd HH:mm", "; ", decimal_mark=","),
}


def locale(name: str | None) -> Locale:
    """The profile of a locale; ``en-ie`` where none is configured."""
    name = (name or "en-ie").lower()
    if name not in LOCALES:
        raise ValueError(f"unknown locale {name!r}; known: {', '.join(sorted(LOCALES))}")
    return LOCALES[name]


def plain_number(v: Column, decimal_mark: str = ".") -> Column:
    """A JSON number as plain decimal text: no exponent, no trailing fraction
    zeros or point, ``-0`` as ``0``."""
    s = F.schema_of_variant(v)
    exact = F.when(s.startswith("DECIMAL") | s.isin(*C.INTEGRAL), F.to_json(v))
    # Enough places for the smallest double; its shortest digits, then zeros.
    approx = F.format_string("%.340f", F.try_variant_get(v, "$", "double"))
    text = F.coalesce(exact, approx, F.to_json(v))
    trimmed = F.regexp_replace(F.regexp_replace(text, r"(\.\d*?)0+$", "$1"), r"\.$", "")
    number = F.when(trimmed.rlike(r"^-0(\.0*)?$"), F.lit("0")).otherwise(trimmed)
    return number if decimal_mark == "." else F.replace(number, F.lit("."), F.lit(decimal_mark))


# The tokens of JSON text: strings, numbers and what lies between them.
JSON_TOKENS = r'("[^"\\]*+(?:\\.[^"\\]*+)*+"|-?[0-9][-+.eE0-9]*|[^"0-9-]+)'


def same_text(json: Column) -> Column:
    """JSON text in which equal numbers are written alike, at any depth: without
    exponent and trailing zeros."""
    def token(t: Column) -> Column:
        digits = F.when(t.rlike("[eE]"), F.format_string("%.340f", t.try_cast("double"))).otherwise(t)
        plain = F.regexp_replace(F.regexp_replace(digits, r"(\.\d*?)0+$", "$1"), r"\.$", "")
        return F.when(t.rlike("^-?[0-9].*[.eE]"), F.when(plain == "-0", "0").otherwise(plain)).otherwise(t)

    tokens = F.regexp_extract_all(json, F.lit(JSON_TOKENS), F.lit(1))
    return F.when(json.rlike("[0-9][.eE]"), F.array_join(F.transform(tokens, token), "")).otherwise(json)


def value_text(v: Column) -> Column:
    """Text by which cells are compared: numbers by value however they are
    written (``1e5`` equals ``100000``, also in a list), all else exactly."""
    return same_text(C.json_text(v))


def element_text(e: Column, decimal_mark: str = ".") -> Column:
    """Text of a scalar list element (strings as is, numbers plain)."""
    k = C.kind(e)
    return (
        F.when(k == "string", F.variant_get(e, "$", "string"))
        .when(k.isin("integer", "decimal"), plain_number(e, decimal_mark))
        .when(k == "boolean", F.to_json(e))
        .otherwise(F.to_json(e))
    )


def instant_text(v: Column, time_zone: str, pattern: str) -> Column:
    """ISO ``...Z`` instant shown as wall time in ``time_zone`` (daylight
    time applied); independent of the session time zone."""
    t = C.as_text(v)
    ntz = F.regexp_replace(t, "Z$", "").try_cast("timestamp_ntz")
    local = F.convert_timezone(F.lit("UTC"), F.lit(time_zone), ntz)
    return F.coalesce(F.when(t.rlike(C.ISO_INSTANT), F.date_format(local, pattern)), t)


def date_text(v: Column, pattern: str) -> Column:
    d = C.as_date(v)
    return F.when(d.isNotNull(), F.date_format(d, pattern)).otherwise(C.as_text(v))


def list_text(v: Column, sep: str, element) -> Column:
    """Array cells joined by ``sep``; a bare string renders as itself."""
    k = C.kind(v)
    arr = F.try_variant_get(v, "$", "array<variant>")
    return (
        F.when(k == "array", F.array_join(F.transform(arr, element), sep))
        .when(k == "string", F.variant_get(v, "$", "string"))
        .otherwise(F.to_json(v))
    )


def attachment_text(e: Column) -> Column:
    name = F.try_variant_get(e, "$.filename", "string")
    url = F.try_variant_get(e, "$.url", "string")
    return F.concat(name, F.lit(" ("), url, F.lit(")"))


def collaborator_text(e: Column) -> Column:
    return F.try_variant_get(e, "$.name", "string")


def formula_text(v: Column, decimal_mark: str = ".") -> Column:
    k = C.kind(v)
    err = F.coalesce(
        F.try_variant_get(v, "$.error", "string"), F.try_variant_get(v, "$.specialValue", "string")
    )
    return (
        F.when(k.isin("integer", "decimal"), plain_number(v, decimal_mark))
        .when(k == "string", F.variant_get(v, "$", "string"))
        .when(k == "object", F.coalesce(err, F.to_json(v)))
        .otherwise(F.to_json(v))
    )


def render(field_type: Column, v: Column, loc: Locale, time_zone: str) -> Column:
    """Display text of a non-link cell of the given declared type."""
    sep, mark = loc.list_separator, loc.decimal_mark
    return (
        F.when(field_type == "dateTime", instant_text(v, time_zone, loc.datetime_pattern))
        .when(field_type == "date", date_text(v, loc.date_pattern))
        .when(field_type.isin("number", "currency"),
              F.when(C.kind(v).isin("integer", "decimal"), plain_number(v, mark)).otherwise(C.as_text_or_json(v)))
        .when(field_type == "checkbox", F.when(C.as_boolean(v), F.lit(loc.checked)).otherwise(C.as_text_or_json(v)))
        .when(field_type == "multipleAttachments", list_text(v, sep, attachment_text))
        .when(field_type == "multipleCollaborators", list_text(v, sep, collaborator_text))
        .when(field_type.isin("multipleSelects", "multipleLookupValues"), list_text(v, sep, lambda e: element_text(e, mark)))
        .when(field_type == "formula", formula_text(v, mark))
        .otherwise(C.as_text_or_json(v))
    )
