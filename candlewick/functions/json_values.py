"""Strict JSON parsing, one level at a time, so that a malformed record does not affect the others.

``from_json`` with a nested schema drops a whole collection if one element does not match. Parsing
into strings avoids that, but makes ``"1"`` and ``1``, or ``"[]"`` and ``[]``, indistinguishable.
To preserve the type, a space is inserted after every double quote before parsing. After a closing
quote it is ignored as whitespace; after an opening quote it acts as a string marker. A *value* in
this module is therefore a string encoded as

* null for JSON null,
* a space followed by the content for a JSON string,
* compact JSON text for anything else.

All functions take and return SQL expression strings.
"""

import json
from collections.abc import Mapping

from candlewick.functions.sql_text import let, literal

# Sentinel that :func:`members` returns for a missing key. It cannot collide with an encoded value.
ABSENT = "absent"

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def parse(text: str) -> str:
    """Parse a document into an encoded value, or null if it is not valid JSON.

    Spark's parser stops after the first value and ignores the rest. To detect trailing content,
    the document is wrapped in an array and followed by a sentinel element. The input cannot spoof
    the sentinel, because all of its strings are marked. A bare ``null`` returns the text "null".
    """
    marked_json = f"""replace({text}, '"', '" ')"""
    return let(
        "if(size(pair) = 2 AND get(pair, 1) = 'end', coalesce(pair[0], 'null'), NULL)",
        pair=f"""from_json(concat('[', {marked_json}, ',"end"]'), 'array<string>', {_STRICT_JSON_OPTIONS})""",
    )


def items(value: str) -> str:
    """Return the elements of a JSON array, or null if the value is not an array."""
    return f"if(startswith({value}, '['), from_json({value}, 'array<string>'), NULL)"


def members(value: str, keys: Mapping[str, str]) -> str:
    """Extract a JSON object's values into a struct; ``keys`` maps field names to JSON keys.

    Returns null if the value is not an object. The last occurrence of a duplicate key is used, so
    prepending a default for each key makes missing keys read as ``ABSENT``.
    """
    defaults = literal(json.dumps({f" {key}": ABSENT for key in keys.values()})[:-1])
    with_defaults = (
        f"concat({defaults}, if({value} = '{{}}', '', ','), substr({value}, 2))"
    )
    schema = literal(", ".join(f"` {key}` string" for key in keys.values()))
    fields = ", ".join(f"{field}: string" for field in keys)
    parsed = f"CAST(from_json({with_defaults}, {schema}) AS struct<{fields}>)"
    return f"if(startswith({value}, '{{'), {parsed}, NULL)"


def get_object_entries(value: str, key: str) -> str:
    """Return the ``name`` and ``value`` entries of the object at ``key``; null if there is none.

    Entries are deduplicated by name, keeping the last occurrence.
    """
    schema = literal(f"` {key}` map<string, string>")
    nested_map = (
        f"if(startswith({value}, '{{'), from_json({value}, {schema}).` {key}`, NULL)"
    )
    to_indexed_entry = (
        "(entry, place) -> struct(entry.key AS name, place, entry.value AS value)"
    )
    return let(
        "filter(entries, (entry, place) -> NOT entry.name <=> get(entries, place + 1).name)",
        entries=f"sort_array(transform(map_entries({nested_map}), {to_indexed_entry}))",
    )


def string_content(value: str) -> str:
    """Decode a JSON string or an entry's name, returning null for any other value."""
    return f"if(startswith({value}, ' '), {_strip_string_markers(f'substr({value}, 2)')}, NULL)"


def null_if_string(value: str) -> str:
    """Return null for a JSON string and the value otherwise. Use this to reject quoted numbers."""
    return f"if(startswith({value}, ' '), NULL, {value})"


def to_json_text(value: str) -> str:
    """Convert an encoded value back to standard JSON text."""
    quoted = f"btrim(to_json(array({string_content(value)})), '[]')"
    return f"coalesce({_strip_string_markers(null_if_string(value))}, {quoted})"


def _strip_string_markers(text: str) -> str:
    return f"""replace({text}, '" ', '"')"""
