"""Strict parsing of JSON payloads.

On its own, ``from_json`` partially parses truncated payloads, ignores trailing text and coerces an object to a
one-element array. Each would turn a malformed page into plausible records. To prevent this, the payload is
wrapped in an object with a trailing end marker, which parses without error only if everything before it is valid.
A payload could still inject fields into the wrapper, so it must also parse as a single array element.
Within a valid payload, a type mismatch nulls only the affected field.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_error",
}


def _wrap_with_end_marker(text: Column) -> Column:
    return F.concat(F.lit('{"payload":'), text, F.lit(',"_end":true}'))


def _parses_to_end_marker(text: Column) -> Column:
    return F.isnotnull(
        F.from_json(_wrap_with_end_marker(text), "_end boolean", _OPTIONS)["_end"]
    )


def _is_single_json_value(text: Column) -> Column:
    return F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))).eqNullSafe(2)


def is_json(text: Column) -> Column:
    """Check whether the text is one complete JSON value, without materializing it. Return false for null."""
    return _is_single_json_value(text) & _parses_to_end_marker(text)


def is_json_array(text: Column) -> Column:
    """Check whether the text is one complete JSON array."""
    return text.rlike(r"^\s*\[") & is_json(text)


def is_json_object(text: Column) -> Column:
    """Check whether the text is one complete JSON object."""
    return text.rlike(r"^\s*\{") & is_json(text)


def parse_payload(text: Column, payload_type: str) -> Column:
    """Parse the payload as an array, struct or map type. Return null unless it is valid JSON of that shape."""
    parsed = F.from_json(
        _wrap_with_end_marker(text),
        f"payload {payload_type}, _end boolean, _error string",
        _OPTIONS,
    )

    def is_well_formed(result: Column) -> Column:
        # An error means invalid syntax or a type mismatch. The second parse runs only to distinguish the two.
        return (result["_end"] & F.isnull(result["_error"])) | _parses_to_end_marker(
            text
        )

    return F.when(
        _is_single_json_value(text),
        F.get(F.filter(F.array(parsed), is_well_formed), 0)["payload"],
    )


def _parse_array_elements(text: Column, element_type: str, under: str | None) -> Column:
    if under is None:
        return parse_payload(text, f"array<{element_type}>")
    return parse_payload(text, f"struct<`{under}`: array<{element_type}>>")[under]


def json_objects(text: Column, object_type: str, under: str | None = None) -> Column:
    """Parse the objects in a JSON array, either top-level or in the field ``under``. Return null if malformed."""
    # A single number or string element nulls the typed array; fall back to per-element parsing only in that case.
    parsed_elements = F.transform(
        _parse_array_elements(text, "string", under),
        lambda element: F.when(
            element.startswith("{"), F.from_json(element, object_type, _OPTIONS)
        ),
    )
    return F.array_compact(
        F.coalesce(_parse_array_elements(text, object_type, under), parsed_elements)
    )


def entry_count(text: Column, under: str) -> Column:
    """Return the length of the array in the payload's field ``under``, or null if there is no such array."""
    return F.array_size(_parse_array_elements(text, "string", under))


def record_count(text: Column, under: str | None = None) -> Column:
    """Count a valid payload's records: the length of the ``under`` array, else of the top-level array, else 1."""
    top_level_count = F.coalesce(F.json_array_length(text), F.lit(1))
    return (
        top_level_count
        if under is None
        else F.coalesce(entry_count(text, under), top_level_count)
    )
