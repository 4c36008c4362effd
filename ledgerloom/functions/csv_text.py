"""Column expressions for parsing raw lines and records in the feeds' CSV dialect.

Fields are comma-delimited. A field that starts with a double quote may contain commas, line breaks and quotes
escaped by doubling. Quotes anywhere else, and all backslashes, are literal characters.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_UNQUOTED_FIELD_PATTERN = r'(?!")[^,]*+'
_FIELD_PATTERN = rf'(?>"{_QUOTED_TEXT_PATTERN}"[^,]*+|{_UNQUOTED_FIELD_PATTERN})'
_WELL_FORMED_FIELD_PATTERN = rf'(?>"{_QUOTED_TEXT_PATTERN}"|{_UNQUOTED_FIELD_PATTERN})'


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces."""
    return F.ltrim(line) == ""


def strip_carriage_return(record: Column) -> Column:
    """Remove the trailing carriage return left by a Windows (CRLF) line ending."""
    return F.when(
        record.endswith("\r"), F.left(record, F.length(record) - 1)
    ).otherwise(record)


def has_unclosed_quote(text: Column) -> Column:
    """Check whether text that starts at a field boundary ends inside a quoted field."""
    return text.contains('"') & text.rlike(
        rf'\A(?:{_FIELD_PATTERN},)*+"{_QUOTED_TEXT_PATTERN}\z'
    )


def has_well_formed_quotes(record: Column) -> Column:
    """Check that every quoted field is closed and immediately followed by a comma or the end of the record."""
    return record.rlike(
        rf"\A(?:{_WELL_FORMED_FIELD_PATTERN},)*+{_WELL_FORMED_FIELD_PATTERN}\z"
    )


def count_fields(record: Column) -> Column:
    """Count the fields in a record."""
    comma_count = F.octet_length(record) - F.octet_length(F.replace(record, F.lit(",")))
    return F.when(record.contains('"'), F.size(_split_raw_fields(record))).otherwise(
        comma_count + 1
    )


def parse_fields(record: Column) -> Column:
    """Split a record into an array of unquoted field values."""
    return F.when(
        record.contains('"'), F.transform(_split_raw_fields(record), _unquote)
    ).otherwise(F.split(record, ","))


def field_at(fields_col: str, index: int) -> Column:
    """Return the field at a zero-based index of a :func:`parse_fields` column, or an empty string if out of range."""
    return F.expr(f"coalesce(get({fields_col}, {index}), '')")


def _split_raw_fields(record: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),")
    )


def _unquote(field: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_TEXT_PATTERN})"(.*)'
    unescaped = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    return F.when(
        field.startswith('"'), F.concat(unescaped, F.regexp_extract(field, pattern, 2))
    ).otherwise(field)
