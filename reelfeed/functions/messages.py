"""Serialization and parsing of JSON messages.

An envelope is ``{"batch_size": n, "records": [record, ...]}``; a bare message is a single record.
Malformed input yields null instead of raising an error.
"""

import secrets
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelfeed.functions.text import source_name
from reelfeed.schemas import KEY_COLUMN, SOURCE_COLUMN, text_schema

# By default, from_json accepts single quotes and NaN, and returns partial results for bad input.
STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}

# Matches a numeric field that from_json would reformat (7.50, 1e3, -0). In valid JSON, a quote
# after a word character always closes a string, so this never matches inside one.
REFORMATTED_NUMBER_PATTERN = (
    r'("(?<=\w")\s*+:\s*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d+(?:[eE][+-]?\d+)?|[eE][+-]?\d+)|-0)"
)

# Prefilter for the pattern above: it costs half as much and rules out nearly all messages.
REFORMATTED_NUMBER_HINT = r":\s*+(?:-0|-?\d++[.eE])"

# Captures the text up to the next unquoted number, then that number. The hint is its prefilter.
NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)([\d-][\d.eE+-]*+)'
ANY_REFORMATTED_NUMBER_HINT = r"[:,\[]\s*+(?:-0|-?\d++[.eE])"

# Marks text inserted by this module. It is never stored or sent, so no message can contain it.
_SENTINEL = f"s{secrets.token_hex(12)}"

ARCHIVE_SUFFIX = ".json"


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.get(F.transform(F.array(value), func), 0)


def parse_object(text: Column | str, schema: str) -> Column:
    """Parse exactly one valid JSON object matching the schema, or return null.

    ``from_json`` ignores anything after the first value. To detect trailing content, the text is
    parsed as the first of two array elements: the second is reached only if nothing trails the
    first. The array's field name and the end marker use a random sentinel to prevent spoofing.
    """
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL}":['),
        text,
        F.lit(f',{{"end_of_message":"{_SENTINEL}"}}]}}'),
    )
    wrapper_schema = (
        f"{_SENTINEL} array<struct<{schema}, end_of_message string>>, malformed string"
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        elements = parsed[_SENTINEL]
        is_complete = (F.size(elements) == 2) & (
            F.get(elements, 1)["end_of_message"] == _SENTINEL
        )
        return F.when(parsed["malformed"].isNull() & is_complete, F.get(elements, 0))

    return _evaluate_once(
        F.from_json(wrapped, wrapper_schema, STRICT_JSON), unwrap_if_valid
    )


def _quote_number_literals(payload: Column | str) -> Column:
    payload = F.col(payload) if isinstance(payload, str) else payload
    quoted = F.regexp_replace(payload, REFORMATTED_NUMBER_PATTERN, '$1"$2"')
    return F.when(payload.rlike(REFORMATTED_NUMBER_HINT), quoted).otherwise(payload)


def parse_envelope_records(payload: Column | str, fields: Sequence[str]) -> Column:
    """Parse an envelope's records with the given fields as strings; null for other messages.

    The records array is authoritative, so ``batch_size`` is ignored.
    """
    schema = f"records array<struct<{text_schema(fields)}>>"
    return parse_object(_quote_number_literals(payload), schema)["records"]


def extract_records_json(payload: Column | str) -> Column:
    """Extract a valid envelope's records as JSON, preserving all fields and number formatting."""
    payload = F.col(payload) if isinstance(payload, str) else payload
    quoted = F.regexp_replace(payload, NEXT_NUMBER_PATTERN, f'$1"{_SENTINEL}$2"')

    def parse_records(envelope: Column) -> Column:
        return parse_object(envelope, "records array<string>")["records"]

    def unquote_numbers(text: Column) -> Column:
        return F.regexp_replace(text, f'"{_SENTINEL}([^"]*)"', "$1")

    restored = F.transform(parse_records(quoted), unquote_numbers)
    return F.when(payload.rlike(ANY_REFORMATTED_NUMBER_HINT), restored).otherwise(
        parse_records(payload)
    )


def parse_bare_record(payload: Column | str, fields: Sequence[str]) -> Column:
    """Parse the given top-level fields of a JSON object as strings; null for other messages."""
    return parse_object(_quote_number_literals(payload), text_schema(fields))


def is_json_object(payload: Column | str) -> Column:
    """Return whether the payload is exactly one valid JSON object."""
    return parse_object(payload, "batch_size string").isNotNull()


def get_declared_batch_size(payload: Column | str) -> Column:
    """Return an envelope's declared ``batch_size``, or null if it is not a JSON integer."""
    return parse_object(payload, "batch_size int")["batch_size"]


def parse_message_shape(payload: Column | str) -> Column:
    """Return a JSON object's ``record_count``, ``stated_size`` and ``has_key``; otherwise null.

    The count is null if there is no records array. A message matching the schema is parsed once.
    The three fields are parsed separately only if one of them has an unexpected type.
    """

    def build_shape(message: Column, records: Column, declared_size: Column) -> Column:
        shape = F.struct(
            F.array_size(records).alias("record_count"),
            declared_size.alias("stated_size"),
            message[KEY_COLUMN].isNotNull().alias("has_key"),
        )
        return F.when(message.isNotNull(), shape)

    parsed = parse_object(
        payload, f"{KEY_COLUMN} string, records array<struct<>>, batch_size int"
    )
    raw_records = parse_object(payload, "records array<string>")["records"]
    return F.coalesce(
        _evaluate_once(
            parsed,
            lambda message: build_shape(
                message, message["records"], message["batch_size"]
            ),
        ),
        _evaluate_once(
            parse_bare_record(payload, [KEY_COLUMN]),
            lambda message: build_shape(
                message, raw_records, get_declared_batch_size(payload)
            ),
        ),
    )


def parse_record_maps(payload: Column | str) -> Column:
    """Parse the records array into string maps, keeping all fields without a fixed schema.

    Non-object elements become null. The variant fallback runs only if the first parse fails.
    """
    record_maps = parse_object(payload, "records array<map<string, string>>")["records"]
    fallback_maps = F.transform(
        parse_object(payload, "records array<variant>")["records"],
        lambda element: F.try_variant_get(element, "$", "map<string, string>"),
    )
    return F.coalesce(record_maps, fallback_maps)


def get_source_file(record_map: Column) -> Column:
    """Return a record's ``source_file``, using the last duplicate key as struct parsing does."""
    source_entries = F.filter(
        F.map_entries(record_map), lambda entry: entry["key"] == SOURCE_COLUMN
    )
    return F.try_element_at(source_entries, F.lit(-1))["value"]


def get_archive_name(source_file: Column | str) -> Column:
    """Return the archive name for records from the given source path."""
    return F.concat(source_name(source_file), F.lit(ARCHIVE_SUFFIX))


def archive_of_message(payload: Column | str) -> Column:
    """Return the archive name for a message's first record; null if missing or not an object."""
    return _evaluate_once(
        F.get(parse_record_maps(payload), 0),
        lambda record: F.when(
            record.isNotNull(), get_archive_name(get_source_file(record))
        ),
    )


def record_json(record: Column | str) -> Column:
    """Serialize a struct or map as a JSON object, including null fields."""
    return F.to_json(record, {"ignoreNullFields": "false"})


def build_envelope_json(records: Column | str) -> Column:
    """Build an envelope from an array of JSON-serialized records."""
    return F.concat(
        F.lit('{"batch_size":'),
        F.size(records).cast("string"),
        F.lit(',"records":['),
        F.array_join(records, ","),
        F.lit("]}"),
    )
