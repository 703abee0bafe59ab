"""Column expressions for parsing and formatting CSV whose schema varies from file to file."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from skysweep.functions import ColumnOrName, as_column

_FIELD = r'(?:"(?:[^"]++|"")*+"?+)?+[^,\n]*+'
_RECORD = rf"(?!\z)({_FIELD}(?:,{_FIELD})*+)(?:\n|\z)"


def quote_field(field: ColumnOrName) -> Column:
    """Quote and escape a field only if it contains a comma, a quote or a line break."""
    field = as_column(field)
    escaped = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
    return when(field.rlike('[,"\r\n]'), escaped).otherwise(field)


def split_records(content: ColumnOrName) -> Column:
    """Split file content into records on LF or CRLF, preserving line breaks inside quotes."""
    return transform(
        regexp_extract_all(content, lit(_RECORD), 1),
        lambda text: when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(
            text
        ),
    )


def split_fields(record: ColumnOrName) -> Column:
    """Split a record into fields and unquote them."""

    def unquote(field: Column) -> Column:
        unescaped = replace(regexp_replace(field, r'\A"|"\z', ""), lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).otherwise(field)

    record = as_column(record)
    fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    simple_split = split(record, ",")
    return when(record.contains('"'), transform(fields, unquote)).otherwise(
        simple_split
    )
