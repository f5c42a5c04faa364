"""Strict parsing of a single CSV line.

`from_csv` requires one schema for all rows and silently repairs malformed quoting. Upload schemas vary
by file, and malformed lines must be detected. All quantifiers are possessive, so matching takes linear
time and constant stack space regardless of line length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidytill.functions.builders import column_function

_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+'


@column_function
def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes. Return null if the quoting is malformed."""
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(rf"^(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"),
        F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})")),
    )


@column_function
def unquote(field: Column) -> Column:
    """Remove a field's enclosing quotes and unescape doubled inner quotes."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
