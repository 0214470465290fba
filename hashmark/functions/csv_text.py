"""Strict parsing of individual CSV lines.

``from_csv`` requires one schema for all rows and silently repairs malformed quoting. Neither suits lines
from many files that each have their own header, so lines are split with a regular expression instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hashmark.functions.values import finite

# Null marker in the play feed. Empty fields are also treated as null.
MISSING = "NA"

# Matches one field and its trailing comma, anchored at the end of the previous match. Possessive
# quantifiers prevent a stack overflow in the regex engine on very long fields.
_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|(?!")[^,]*+),'
_INTEGER_PATTERN = r"\A[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes and stopping before the first field with malformed quoting."""
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN), 1)


def is_fully_parsed(fields: Column, line: Column) -> Column:
    """Return whether ``split_fields`` consumed the whole line, meaning its quoting is valid."""
    return F.array_join(fields, ",") == line


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def field_text(field: Column) -> Column:
    """Return the unquoted field, or null if it is empty or the null marker."""
    return F.when(~field.isin("", '""', MISSING, f'"{MISSING}"'), unquote(field))


def strict_cast(text: Column, data_type: str) -> Column:
    """Cast text to ``int``, ``bigint``, ``double`` or ``string``, returning null for invalid input.

    Unlike a plain cast, this rejects padding, signed or fractional integers, NaN and infinities.
    """
    if data_type == "string":
        return text
    if data_type == "double":
        return F.when(text.rlike(_DECIMAL_PATTERN), finite(text.try_cast(data_type)))
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))
