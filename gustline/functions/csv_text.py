"""Parsing of CSV lines whose number of fields is not known in advance."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# A comma and the next field, quoted or unquoted. A truncated line may lack the closing quote.
_FIELD_PATTERN = r',("(?:[^"]++|"")*+(?:"(?=,|\z)|\z)|[^,]*+)'
_QUOTED_FIELD_PATTERN = r'(?s)\A"((?:[^"]++|"")*+)"?\z'
# The first non-blank line, excluding any byte order mark and the line terminator.
_HEADER_LINE_PATTERN = r"(?s)\A\uFEFF?+(?:\s*\n)?+([^\n]*?\S[^\n]*?)\r?(?:\n|\z)"
_EMPTY_FIELDS = ("", '"', '""')


def split_fields(line: Column) -> Column:
    """Split a CSV line into an array of fields, preserving their quotes."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN)
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape any doubled quotes inside them."""
    unescaped = F.replace(
        F.regexp_extract(field, _QUOTED_FIELD_PATTERN, 1), F.lit('""'), F.lit('"')
    )
    return F.when(
        field.startswith('"') & field.rlike(_QUOTED_FIELD_PATTERN), unescaped
    ).otherwise(field)


def count_non_empty(fields: Column) -> Column:
    """Count the non-empty fields from `split_fields`. Whitespace counts as non-empty."""
    return F.size(reduce(F.array_remove, _EMPTY_FIELDS, fields))


def field_value(fields: Column, index: Column | int) -> Column:
    """Return the unquoted field at a zero-based index of `split_fields`; null if missing or empty."""
    field = F.get(fields, index)
    return F.when(~field.isin(*_EMPTY_FIELDS), unquote(field))


def parse_header(line: Column) -> Column:
    return F.transform(split_fields(line), unquote)


def extract_header(content: Column) -> Column:
    """Apply `parse_header` to a file's first non-blank line; return null if there is none."""
    return parse_header(
        F.nullif(F.regexp_extract(content, _HEADER_LINE_PATTERN, 1), F.lit(""))
    )


def find_column_positions(names: Sequence[str], header: Column) -> Column:
    """Return each name's first index in the trimmed header, ignoring case; -1 if it is missing."""
    normalized_header = F.transform(header, lambda name: F.lower(F.trim(name)))
    return F.array(
        *(
            (F.array_position(normalized_header, name.lower()) - 1).cast("int")
            for name in names
        )
    )


def concat_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Concatenate the labels whose condition is true, in order and comma-separated; '' if none."""
    return F.concat_ws(
        ",",
        *(F.when(condition, F.lit(label)) for label, condition in conditions.items()),
    )
