"""Strict JSON decoding into VARIANT, and JSON value kinds.

Everything here builds Spark column expressions; nothing runs in Python per row.

Strictness. A payload is valid when its bytes are UTF-8 and its text is exactly
one JSON value (RFC 8259): no NaN or Infinity, no trailing text, and empty text
is invalid. Spark's ``try_parse_json`` already refuses NaN, but stops at the end
of the first value and ignores what follows. Wrapping the text as
``[<text>,"<end marker>"]`` makes any trailing text break the wrapper, and the
decoded value is read back as element 0 of the wrapper, so the text is parsed
once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Closing element appended to every payload; a payload cannot end the wrapper early
# without producing a third element or a parse error.
END_MARKER = "tidewater:end-of-payload:5b1f"

# Spark type names that schema_of_variant reports for JSON integers within 64 bits.
INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")

# yyyy-MM-dd[T or space]HH:mm:ss[.fraction][Z or +hh:mm or -hh:mm]
TIMESTAMP_LAYOUT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"
# yyyy-MM-dd
DATE_LAYOUT = r"^\d{4}-\d{2}-\d{2}\z"
# yyyy-MM-dd HH:mm:ss.ffffff, the publish_time stamp written into records
STAMP_LAYOUT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{6}\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def payload_text(data: Column | str) -> Column:
    """Bytes as text, without validation (see :func:`is_utf8`)."""
    return _c(data).cast("string")


def is_utf8(text: Column | str) -> Column:
    return F.is_valid_utf8(_c(text))


def parse_strict(text: Column | str) -> Column:
    """VARIANT of ``text`` if it is exactly one strict JSON value, else SQL NULL."""
    return unwrapped(parse_wrapped(text))


def parse_wrapped(text: Column | str) -> Column:
    """The first step of :func:`parse_strict`: the parsed wrapper around ``text``."""
    return F.try_parse_json(F.concat(F.lit("["), _c(text), F.lit(f',"{END_MARKER}"]')))


def unwrapped(wrapped: Column | str) -> Column:
    """The second step of :func:`parse_strict`: the value in a parsed wrapper that holds exactly one."""
    wrapped = _c(wrapped)
    ok = (
        wrapped.isNotNull()
        & (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(END_MARKER))
        & F.try_variant_get(wrapped, "$[2]", "variant").isNull()
    )
    return F.when(ok, F.try_variant_get(wrapped, "$[0]", "variant"))


def decode_reason(utf8_ok: Column, value: Column) -> Column:
    """bad_utf8, bad_json or NULL for a decoded payload."""
    return F.when(~utf8_ok, F.lit("bad_utf8")).when(value.isNull(), F.lit("bad_json"))


def kind(v: Column | str) -> Column:
    """Top-level JSON type of a VARIANT: object, array, string, number, boolean, null.

    SQL NULL (absent or undecodable) stays NULL.
    """
    s = F.schema_of_variant(_c(v))
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(s.startswith("OBJECT"), F.lit("object"))
        .when(s.startswith("ARRAY"), F.lit("array"))
        .when(s == "STRING", F.lit("string"))
        .when(s == "BOOLEAN", F.lit("boolean"))
        .when(s == "VOID", F.lit("null"))
        .otherwise(F.lit("number"))
    )


def kind_from_schema(s: Column) -> Column:
    """JSON type from a ``schema_of_variant`` text (see :func:`kind`)."""
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(s.startswith("OBJECT"), F.lit("object"))
        .when(s.startswith("ARRAY"), F.lit("array"))
        .when(s == "STRING", F.lit("string"))
        .when(s == "BOOLEAN", F.lit("boolean"))
        .when(s == "VOID", F.lit("null"))
        .otherwise(F.lit("number"))
    )


def kind_from_text(text: Column | str) -> Column:
    """JSON type of a text already known to hold one valid JSON value: its first non-blank character."""
    first = F.regexp_extract(_c(text), r"^[ \t\n\r]*(.)", 1)
    return (
        F.when(first == "{", F.lit("object"))
        .when(first == "[", F.lit("array"))
        .when(first == '"', F.lit("string"))
        .when(first.isin("t", "f"), F.lit("boolean"))
        .when(first == "n", F.lit("null"))
        .otherwise(F.lit("number"))
    )


def key_path(key: str) -> str:
    """VARIANT path for one object key, quoted so dots and brackets are literal."""
    escaped = key.replace("\\", "\\\\").replace("'", "\\'")
    return f"$['{escaped}']"


def field(v: Column | str, key: str) -> Column:
    """Value under ``key`` (exact, case-sensitive) as VARIANT; SQL NULL when absent."""
    return F.try_variant_get(_c(v), key_path(key), "variant")


def string_field(v: Column | str, key: str) -> Column:
    """Value under ``key`` when it is a JSON string, else NULL (numbers are not cast)."""
    x = field(v, key)
    return F.when(F.schema_of_variant(x) == "STRING", F.try_variant_get(x, "$", "string"))


def integer_field(v: Column | str, key: str) -> Column:
    """Value under ``key`` when it is a JSON integer within 64 bits, else NULL."""
    x = field(v, key)
    return F.when(F.schema_of_variant(x).isin(*INTEGER_TYPES), F.try_variant_get(x, "$", "bigint"))


def boolean_field(v: Column | str, key: str) -> Column:
    x = field(v, key)
    return F.when(F.schema_of_variant(x) == "BOOLEAN", F.try_variant_get(x, "$", "boolean"))


def has_key(v: Column | str, key: str) -> Column:
    """True when the object holds ``key`` at all, even with a null value."""
    return field(v, key).isNotNull()


def is_timestamp_text(s: Column | str) -> Column:
    """String shaped yyyy-MM-dd[T ]HH:mm:ss[.f][Z|±hh:mm] that names a real instant."""
    s = _c(s)
    return s.rlike(TIMESTAMP_LAYOUT) & s.try_cast("timestamp").isNotNull()


def is_date_text(s: Column | str) -> Column:
    """String shaped yyyy-MM-dd that names a real date."""
    s = _c(s)
    return s.rlike(DATE_LAYOUT) & s.try_cast("date").isNotNull()


def timestamp_from_text(s: Column | str) -> Column:
    """Timestamp (UTC when no zone is given) of a string passing :func:`is_timestamp_text`."""
    s = _c(s)
    return F.when(is_timestamp_text(s), s.try_cast("timestamp"))


def timestamp_field(v: Column | str, key: str) -> Column:
    return timestamp_from_text(string_field(v, key))


def stamp_to_timestamp(s: Column | str) -> Column:
    """Read a yyyy-MM-dd HH:mm:ss.ffffff stamp as UTC; NULL for any other layout."""
    s = _c(s)
    return F.when(s.rlike(STAMP_LAYOUT), s.try_cast("timestamp"))


def value_kind(v: Column | str) -> Column:
    """Schema kind of a JSON value.

    NULL, BOOLEAN, INTEGER (within 64 bits), FLOAT (other numbers), TIMESTAMP and
    DATE (strings in those layouts naming real values), STRING, RECORD,
    EMPTY_RECORD, ARRAY, EMPTY_ARRAY. SQL NULL (absent) stays NULL.
    """
    v = _c(v)
    s = F.schema_of_variant(v)
    text = F.try_variant_get(v, "$", "string")
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(s == "VOID", F.lit("NULL"))
        .when(s == "BOOLEAN", F.lit("BOOLEAN"))
        .when(s.isin(*INTEGER_TYPES), F.lit("INTEGER"))
        .when(s == "STRING", F.when(is_timestamp_text(text), F.lit("TIMESTAMP")).when(is_date_text(text), F.lit("DATE")).otherwise(F.lit("STRING")))
        .when(s == "OBJECT<>", F.lit("EMPTY_RECORD"))
        .when(s.startswith("OBJECT"), F.lit("RECORD"))
        .when(s.startswith("ARRAY"), F.when(F.size(F.try_variant_get(v, "$", "array<variant>")) == 0, F.lit("EMPTY_ARRAY")).otherwise(F.lit("ARRAY")))
        .otherwise(F.lit("FLOAT"))
    )


def as_object(v: Column | str) -> Column:
    """A JSON object as ``map<string, variant>`` (keys in byte order); NULL otherwise."""
    return F.try_variant_get(_c(v), "$", "map<string,variant>")


def as_array(v: Column | str) -> Column:
    """A JSON array as ``array<variant>``; NULL otherwise."""
    return F.try_variant_get(_c(v), "$", "array<variant>")


def is_empty_value(v: Column | str) -> Column:
    """True for JSON null, [] and {} (values that carry nothing)."""
    s = F.schema_of_variant(_c(v))
    return (s == "VOID") | (s == "OBJECT<>") | ((s == "ARRAY<VOID>") & (F.size(as_array(v)) == 0))
