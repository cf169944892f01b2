"""JSON, time and indicator codecs, all built from native Spark expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType, VariantType

# Wire form of sensor times; the six fraction digits are microseconds.
WIRE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# Epoch milliseconds of the years 1 to 9999.
_FIRST_MILLIS, _LAST_MILLIS = -62_135_596_800_000, 253_402_300_799_999
# Key form of an hour window start.
HOUR_KEY_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_bytes(c: Column | str) -> Column:
    """Record key or value bytes as UTF-8 text."""
    return _col(c).cast("string")


def computed_once(df: DataFrame, **cols: Column) -> DataFrame:
    """Add columns that are computed once a row, however often they are used.

    The optimizer copies the expression of an ordinary column into every place that
    reads it.  It doesn't copy what a generator gives, here one row for each row.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in cols.items()]))))


def _parse(text: Column, schema: StructType) -> Column:
    # Text fields are read as variants: as strings they would take any value.
    wrapped = StructType([StructField("v", _untyped_text(schema))])
    return F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), wrapped, {"allowSingleQuotes": "false"}).getField("v")


def decode_json(c: Column | str, schema: StructType) -> Column:
    """Parse JSON text or bytes against a fixed schema.

    The text must be exactly one JSON object, else the result is null; a field
    of the wrong type or an absent field is null alone; extra fields are
    ignored.  To read several fields, use ``with_json``, which parses once.
    """
    text = decode_bytes(c)
    parsed = _parse(text, schema)
    return F.when(parsed.isNotNull() & _in_brackets(text), _typed_text(parsed, schema))


def with_json(df: DataFrame, name: str, c: Column | str, schema: StructType) -> DataFrame:
    """Add ``name``: what ``decode_json`` gives, parsed once a row."""
    text = decode_bytes(c)
    parsed = computed_once(df, __parsed=_parse(text, schema), __alone=_in_brackets(text))
    value = F.col("__parsed")
    typed = F.when(value.isNotNull() & F.col("__alone"), _typed_text(value, schema))
    return computed_once(parsed, **{name: typed}).drop("__parsed", "__alone")


def _untyped_text(kind: DataType) -> DataType:
    if isinstance(kind, StructType):
        return StructType([StructField(f.name, _untyped_text(f.dataType)) for f in kind.fields])
    return VariantType() if isinstance(kind, StringType) else kind


def _typed_text(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StructType):
        fields = [_typed_text(value.getField(f.name), f.dataType).alias(f.name) for f in kind.fields]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(kind, StringType):
        return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
    return value


def _in_brackets(text: Column) -> Column:
    """True when the text is a list of JSON values.  The parser stops after the
    first complete value, so text that must be one value alone has to parse
    within brackets and as the value of a field: no other text does both."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()


def encode_json(*cols: Column | str, keep_nulls: bool = False) -> Column:
    """Serialise columns, in the given order, as one JSON object.

    By default null fields are left out, as a message producer would; with
    ``keep_nulls`` they are written as JSON null (the capture record form).
    """
    options = {"ignoreNullFields": "false"} if keep_nulls else None
    return F.to_json(F.struct(*[_col(c) for c in cols]), options)


def event_time(millis: Column | str) -> Column:
    """Epoch milliseconds to a timestamp truncated to the whole second; null
    outside the years 1 to 9999."""
    value = _col(millis)
    return F.when(value.between(_FIRST_MILLIS, _LAST_MILLIS), F.timestamp_seconds(F.floor(value / F.lit(1000))))


def millis_time(millis: Column | str) -> Column:
    """Epoch milliseconds to a timestamp; null outside the years 1 to 9999."""
    value = _col(millis)
    return F.when(value.between(_FIRST_MILLIS, _LAST_MILLIS), F.timestamp_millis(value))


def truncate_to_second(ts: Column | str) -> Column:
    """A timestamp truncated to the whole second (event-time precision)."""
    return F.timestamp_seconds(F.unix_seconds(_col(ts)))


def epoch_millis(ts: Column | str) -> Column:
    """Timestamp to epoch milliseconds, rounded down."""
    return F.unix_millis(_col(ts))


def parse_wire_time(text: Column | str, fmt: str = WIRE_TIME_FORMAT) -> Column:
    """Wire text to a timestamp (UTC session), null when the text does not fit.
    All fraction digits of the format must be there."""
    digits = len(fmt) - len(fmt.rstrip("S"))
    parsed = F.try_to_timestamp(_col(text), F.lit(fmt))
    return F.when(_col(text).rlike(f"[.][0-9]{{{digits}}}\\z"), parsed) if digits else parsed


def format_wire_time(ts: Column | str, fmt: str = WIRE_TIME_FORMAT) -> Column:
    """Timestamp to wire text; null stays null."""
    return F.date_format(_col(ts), fmt)


def hour_key(ts: Column | str) -> Column:
    """Record key of an hour window: its start as ``yyyy-MM-dd HH:mm:ss``."""
    return F.date_format(_col(ts), HOUR_KEY_FORMAT)


def indicator(c: Column | str, value) -> Column:
    """1 when the column equals ``value`` exactly, else 0 (also for null)."""
    return F.when(_col(c) == F.lit(value), F.lit(1)).otherwise(F.lit(0))


def count_equal(c: Column | str, value) -> Column:
    """Aggregate: number of rows whose column equals ``value`` exactly."""
    return F.count_if(_col(c) == F.lit(value)).cast("long")


def category_counts(c: Column | str, categories: Iterable[str]) -> list[Column]:
    """One count column per category; a category absent from a group gives 0."""
    return [count_equal(c, name).alias(name) for name in categories]


# JSON type names that ``schema_of_variant`` reports for each declared type.
_VARIANT_TYPES = {
    "string": ("STRING",),
    "bigint": ("BIGINT",),
    "int": ("BIGINT",),
    "boolean": ("BOOLEAN",),
}


def json_object(text: Column | str) -> Column:
    """The text parsed as a variant when it is valid JSON, else null."""
    return F.try_parse_json(decode_bytes(text))


def is_json_document(text: Column | str) -> Column:
    """True when the text is exactly one JSON value."""
    t = decode_bytes(text)
    as_field = F.try_parse_json(F.concat(F.lit('{"v":'), t, F.lit("}"))).isNotNull()
    return F.coalesce(as_field & _in_brackets(t), F.lit(False))


def is_json_object(variant: Column, text: Column | str | None = None) -> Column:
    """True when the parsed variant is a JSON object and, if ``text`` is given,
    nothing else is in the text."""
    ok = F.coalesce(F.schema_of_variant(variant).startswith("OBJECT"), F.lit(False))
    if text is not None:
        ok = ok & is_json_document(text)
    return ok


def field_type(variant: Column, field: str) -> Column:
    """JSON type of a top-level field: STRING, BIGINT, BOOLEAN, VOID for null,
    null when the field is absent."""
    return F.schema_of_variant(F.try_variant_get(variant, f"$.{field}", "variant"))


def field_has_type(variant: Column, field: str, sql_type: str) -> Column:
    """True when the field is present, not null and of the declared type."""
    return F.coalesce(field_type(variant, field).isin(*_VARIANT_TYPES[sql_type]), F.lit(False))


def field_absent_or_null(variant: Column, field: str) -> Column:
    t = field_type(variant, field)
    return t.isNull() | (t == F.lit("VOID"))
