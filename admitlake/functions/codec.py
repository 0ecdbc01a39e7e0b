"""Event encoding to and decoding from log record payloads (UTF-8 JSON)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from admitlake.functions.text import as_col
from admitlake.schemas import EVENT_COLUMNS, EVENT_SCHEMA

# Written into every payload: nulls stay explicit instead of being left out.
_JSON_WRITE_OPTIONS = {"ignoreNullFields": "false"}
# Read strictly: JSON text uses double quotes only, and "NaN" or "Infinity" is no number.
_JSON_READ_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# How numbers, booleans, objects and arrays look when they are read as text.
_OTHER_JSON = r"^(-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?$|true$|false$|[{\[])"
# Text fields that mostly hold digits. Their JSON type is read along with them, as looking it up takes longer.
_CODES = ["municipio_codigo", "cnes", "procedimento_principal"]


def encode_event(columns: list[str] = EVENT_COLUMNS) -> Column:
    """The event as one UTF-8 JSON object text; non-ASCII characters are not escaped."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), _JSON_WRITE_OPTIONS)


def payload_text(value: Column | str) -> Column:
    """The payload bytes as UTF-8 text, with invalid bytes replaced by U+FFFD."""
    return F.make_valid_utf8(as_col(value).cast("string"))


def is_json_object(text: Column) -> Column:
    """True when the text is one well-formed JSON object; false for null, arrays, scalars and junk."""
    # Parsers stop after the first object; as the content of an array the text must be one value.
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.coalesce(F.json_object_keys(text).isNotNull() & alone & _in_braces(text), F.lit(False))


def _in_braces(text: Column) -> Column:
    space = F.lit(" \t\r\n")
    # Trimming goes through the whole text, so it is left to payloads with white space around them.
    return (text.startswith("{") & text.endswith("}")) | (
        F.ltrim(text, space).startswith("{") & F.rtrim(text, space).endswith("}"))


def _text_fields(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if f.dataType == T.StringType()]


def _only_event(text: Column, schema: T.StructType, variants: list[str]) -> Column:
    """An array with the event that the text is, or without any; the fields `variants` keep their JSON type."""
    typed = T.StructType([T.StructField(f.name, T.VariantType() if f.name in variants else f.dataType)
                          for f in schema.fields])
    # As the content of an array, text with anything beside one object is malformed or has several elements.
    content = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(typed), _JSON_READ_OPTIONS)
    # A filter parses once and, unlike a transform, hands the parsed event on without copying it.
    return F.flatten(F.filter(F.array(content), lambda events: (F.size(events) == 1) & events[0].isNotNull() & _in_braces(text)))


def _strict_text(field: Column) -> Column:
    """The text of a variant that is one; null for any other JSON type."""
    return F.when(F.schema_of_variant(field) == "STRING", F.try_variant_get(field, "$", "string"))


def _checked_text(field: Column, name: str, payload: Column) -> Column:
    """A text field's value if it was a text in the payload, too: only what reads like another JSON value is looked up there."""
    typed = F.from_json(payload, T.StructType([T.StructField(name, T.VariantType())]), _JSON_READ_OPTIONS)
    return F.when(field.rlike(_OTHER_JSON), _strict_text(typed[name])).otherwise(field)


def decode_payload(value: Column | str, schema=EVENT_SCHEMA) -> Column:
    """The payload parsed against the event schema as a struct.

    Text that is not a JSON object gives null; a field whose JSON type does not fit
    its declared type is null on its own; unknown fields are ignored.
    """
    # A text field would also take a number or an object; read as a variant it keeps its JSON type.
    texts = _text_fields(schema)

    def strict(event: Column) -> Column:
        fields = {f.name: event.getField(f.name) for f in schema.fields}
        return F.struct(*[(_strict_text(c) if name in texts else c).alias(name) for name, c in fields.items()])

    # As a lambda's argument the text is one value, however often it is used.
    return F.get(F.flatten(F.transform(F.array(payload_text(value)), lambda text: F.transform(_only_event(text, schema, texts), strict))), F.lit(0))


def event_subschema(columns: list[str]) -> T.StructType:
    """The event schema restricted to `columns`, in their order."""
    fields = {f.name: f for f in EVENT_SCHEMA.fields}
    return T.StructType([fields[c] for c in columns])


def decode_records(log: DataFrame, keep: list[Column | str], columns: list[str],
                   extra: list[Column] | None = None) -> DataFrame:
    """`keep` plus the decoded `columns` of each record, as `decode_payload` gives them, parsing every payload once.

    The payload is parsed against only the requested fields, and the fields come out
    of `inline_outer`: a filter on them then stays above the parse. Selecting struct
    fields from a projection instead lets the optimizer push such a filter below it,
    copying the parse into every condition.
    """
    schema = event_subschema(columns)
    records = log.select(*keep, *(extra or []), payload_text("value").alias("_payload"))
    kept = records.columns[:-1]
    # Under names of their own, as a kept column may have the name of an event field.
    event = F.inline_outer(_only_event(F.col("_payload"), schema, _CODES)).alias(*[f"_event_{c}" for c in columns])
    fields = {c: F.col(f"_event_{c}") for c in columns}
    for c in _text_fields(schema):
        fields[c] = _strict_text(fields[c]) if c in _CODES else _checked_text(fields[c], c, F.col("_payload"))
    return records.select("*", event).select(*kept, *[field.alias(c) for c, field in fields.items()])
