"""Strict JSON object parsing: extract fields as strings and detect their JSON types."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    expr,
    from_json,
    lit,
    map_entries,
    map_keys,
    replace,
    size,
    substr,
    substring,
    when,
)

from signalstate.schemas import STRING, schema

_CORRUPT_RECORD_COLUMN = "_unparsed"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

# Matches from_json's string output for an array, an object, an overflowing number, a fraction or
# negative zero. These checks run on every record, so regexes are the last resort. The final one
# excludes strings that only resemble such values: the value must appear unquoted after its key,
# which may contain escape sequences.
_REFORMATTED_SQL = r"""
{value} IS NOT NULL AND (
    startswith({value}, '[') OR startswith({value}, '{{') OR startswith({value}, '"')
    OR (NOT contains({value}, ':') AND contains({value}, '.') AND {value} RLIKE '^[-0-9.E]+$')
    OR ({value} = '0' AND {text} RLIKE r'-0[\s,}}]')
)
AND {text} RLIKE r'(?:"{name}|\\u\p{{XDigit}}{{4}}[^"\\]*+)"\s*+:\s*+[-0-9\[{{]'
"""

# Scans an object's tokens: strings (a key includes its colon), brackets, and the text in between.
# The fixed-size accumulator tracks the span of the last value of each requested field.
_RAW_VALUES_SQL = r"""
aggregate(
    transform(
        regexp_extract_all(
            {text}, r'"(?:[^"\\]++|\\.)*+"(?:\s*+:\s*+)?|[\[\]{{}}]|[^"\[\]{{}}]++', 0
        ),
        token -> struct(
            length(token) AS size,
            int(token IN ('[', '{{')) - int(token IN (']', '}}')) AS step,
            if(
                startswith(token, '"') AND NOT endswith(token, '"'),
                array_position(array({names}), get(json_object_keys('{{' || token || '0}}'), 0)),
                NULL
            ) AS field
        )
    ),
    struct(
        false AS done, 0 AS depth, 1 AS place, 0L AS field, 1 AS start,
        array_repeat(struct(1 AS start, 0 AS size), {count}) AS spans
    ),
    (seen, token) -> if(seen.done, seen, struct(
        token.step < 0 AND seen.depth = 1 AS done,
        seen.depth + token.step AS depth,
        seen.place + token.size AS place,
        if(seen.depth + token.step = 1, coalesce(token.field, 0L), seen.field) AS field,
        if(seen.depth + token.step = 1, seen.place + token.size, seen.start) AS start,
        if(
            seen.field > 0 AND seen.depth + token.step = 1,
            transform(seen.spans, (span, index) -> if(
                index + 1 = seen.field,
                struct(seen.start AS start, seen.place + token.size - seen.start AS size),
                span
            )),
            seen.spans
        ) AS spans
    )),
    seen -> transform(seen.spans, span -> regexp_extract(
        substring({text}, span.start, span.size), r'(?s)^(?:[\[{{].*|[-0-9][-+.\w]*)', 0
    ))
)
"""


def parse_fields(text: Column, names: Sequence[str]) -> Column:
    """Parse the named top-level fields into a struct of strings. Validate with :func:`is_object`.

    Reading every field as a string supports both quoted and unquoted numbers.
    """
    return from_json(
        text,
        schema(**dict.fromkeys([*names, _CORRUPT_RECORD_COLUMN], STRING)),
        _STRICT_JSON_OPTIONS,
    )


def is_object(fields: Column) -> Column:
    """Return whether the result of :func:`parse_fields` came from a strict JSON object."""
    return fields.isNotNull() & fields[_CORRUPT_RECORD_COLUMN].isNull()


def may_be_reformatted(
    text_column: str, parsed_column: str, names: Sequence[str]
) -> Column:
    """Return whether :func:`parse_fields` may have reformatted any of the named fields.

    Parsing turns ``1.50`` into ``1.5`` and ``-0`` into ``0``, and minifies arrays and objects.
    """
    conditions = (
        _REFORMATTED_SQL.format(
            value=f"{parsed_column}.`{name}`", text=text_column, name=re.escape(name)
        )
        for name in names
    )
    return expr(" OR ".join(conditions))


def extract_raw_values(text_column: str, names: Sequence[str]) -> Column:
    """Extract each named field's number, array or object verbatim from a valid JSON object.

    Missing fields and other types yield an empty string. This is linear in the input length but
    much slower than parsing, so use it only on rows flagged by :func:`may_be_reformatted`.
    """
    quoted_names = ", ".join(f"'{name}'" for name in names)
    return expr(
        _RAW_VALUES_SQL.format(text=text_column, names=quoted_names, count=len(names))
    )


def parse_tagged_members(text: Column) -> Column:
    """Parse a strict JSON object's top-level members for :func:`describe_member`; null if invalid.

    A space is inserted after every unescaped quote before parsing. This does not affect validity,
    and it distinguishes ``"7"`` from ``7`` once both are strings.
    """
    for char in ("\\", '"'):
        text = replace(text, lit("\\" + char), lit(f"\\u{ord(char):04x}"))
    return from_json(
        replace(text, lit('"'), lit('" ')), "map<string, string>", _STRICT_JSON_OPTIONS
    )


def deduplicate_members(members: Column) -> Column:
    """Return the entries of a parsed object, keeping only the last occurrence of each key."""
    keys = map_keys(members)
    entries = map_entries(members)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~array_contains(F.slice(keys, index + 2, size(keys)), entry["key"])

    has_unique_keys = size(array_distinct(keys)) == size(keys)
    return when(has_unique_keys, entries).otherwise(
        F.filter(entries, is_last_occurrence)
    )


def describe_member(key: Column, value: Column) -> tuple[Column, Column]:
    """Return the original key and JSON type of an entry from :func:`parse_tagged_members`."""
    first_char = substring(value, 1, 1)
    json_type = (
        when(value.isNull(), "null")
        .when(first_char == " ", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
    return substr(key, lit(2)), json_type
