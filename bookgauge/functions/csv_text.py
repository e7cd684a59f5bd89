"""Strict CSV (RFC 4180) parsing with column expressions.

Spark's CSV reader maps columns by position, repairs malformed quoting and silently accepts numbers
such as `48,000.00`. Quarantining such records requires access to their raw text.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    substring,
    unhex,
    when,
)

from bookgauge.functions.columns import ColumnOrName, as_column

LF = "\n"
CRLF = "\r\n"

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long fields.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?>"{_QUOTED_TEXT}"|[^",\r\n]*+)'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_RECORD_END = {LF: r"\r?(?:\n|\z)", CRLF: r"(?:\r\n|\z)"}

# Prefix of an escaped record. Its quote is mid-field, so no well-formed record can start with it.
_ESCAPE_MARKER = 'sealed"'


def split_records(text: ColumnOrName, line_ending: str) -> Column:
    """Split text that starts at a record boundary into records, without their line endings.

    If a record's quoting is malformed, it ends at the next line ending. However, an unclosed quote
    and a later stray quote can together parse as one quoted field. The file alone cannot resolve
    this ambiguity, so callers that know the record boundaries must apply `escape_malformed_record`.
    """
    terminator = _RECORD_END[line_ending]
    pattern = rf"(?s)\G(?:\A\uFEFF)?+(?!\z)({_RECORD}|.*?){terminator}"
    return regexp_extract_all(text, lit(pattern), 1)


def escape_malformed_record(record: ColumnOrName) -> Column:
    """Hex-encode a record as one line if its quoting is malformed, to protect adjacent records."""
    is_well_formed = as_column(record).rlike(rf"\A{_RECORD}\z")
    return when(is_well_formed, as_column(record)).otherwise(
        concat(lit(_ESCAPE_MARKER), F.hex(record))
    )


def unescape_record(record: Column) -> Column:
    """Reverse `escape_malformed_record`, returning the original record."""
    decoded = unhex(substring(record, len(_ESCAPE_MARKER) + 1, length(record))).cast(
        "string"
    )
    return when(record.startswith(_ESCAPE_MARKER), coalesce(decoded, record)).otherwise(
        record
    )


def split_fields(record: ColumnOrName) -> Column:
    """Split a record into fields, keeping their quotes and stopping before any malformed field."""
    return regexp_extract_all(concat(record, lit(",")), lit(rf"\G({_FIELD}),"), 1)


def is_well_quoted(record: ColumnOrName, fields: ColumnOrName) -> Column:
    """Check whether the result of `split_fields` covers the whole record."""
    return octet_length(array_join(fields, ",")) == octet_length(record)


def opens_quote(line: ColumnOrName) -> Column:
    """Check whether the line, parsed as the start of a record, ends inside a quoted field."""
    return as_column(line).rlike(rf'\A(?:{_FIELD},)*+"{_QUOTED_TEXT}\z')


def closes_quote(line: ColumnOrName) -> Column:
    """Check whether the line, parsed from inside a quoted field, completes a record."""
    return as_column(line).rlike(rf'\A{_QUOTED_TEXT}"(?:,{_FIELD})*+\r?\z')


def stays_quoted(line: ColumnOrName) -> Column:
    """Check whether the line, parsed from inside a quoted field, also ends inside one."""
    return opens_quote(concat(lit('"'), line))


def field_value(field: Column) -> Column:
    """Return the unquoted field value, or null if it is empty."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def parse_exact_number(text: Column, sql_type: str) -> Column:
    """Parse a plain numeric literal that fits `sql_type` exactly, returning null otherwise."""
    decimal_match = re.fullmatch(r"decimal\(\d+,(\d+)\)", sql_type)
    fraction_pattern = rf"(?:\.\d{{1,{decimal_match[1]}}}0*)?" if decimal_match else ""
    return when(text.rlike(rf"\A-?\d+{fraction_pattern}\z"), text.try_cast(sql_type))
