"""Parse CSV files into records and fields using built-in Spark functions.

Spark's CSV reader applies one column order to all files in a read and does not expose per-record field counts.
Delivered files have varying columns and malformed records must be tracked, so they are parsed here instead.

The same parsing rules apply regardless of file size. As with Spark's reader in `multiLine` mode, each file is read
by a single task, so parallelism is across files. If a file is too large to load, Spark raises an error naming it.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    col,
    concat,
    explode,
    explode_outer,
    get,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    substr,
    transform,
    when,
)

# An opening quote only counts at the start of a field. Possessive quantifiers avoid stack overflows on long fields.
FIELD_PATTERN = r'(?:"[^"]*+")*+(?:[^,\r\n]++|\r(?!\n))*+'
RECORD_PATTERN = rf"(?!\r?\n|\z){FIELD_PATTERN}(?:,{FIELD_PATTERN})*+"
FIELD_AFTER_COMMA_PATTERN = r',"?+((?<=")(?:[^"]++|"")*+|[^,]*+)'
# Matches a possible opening quote that is not closed on the same line. If there is none, every line is a record.
UNCLOSED_QUOTE_PATTERN = r'"(?<![^,\n"]")[^"\n]*+\n'

# Derives named columns from a file's array of header names, which is null for an empty file.
HeaderReader = Callable[[Column], Sequence[Column]]


def parse_csv_records(files_df: DataFrame, read_header: HeaderReader) -> DataFrame:
    """Parse (file_name, content) rows into one row per data `record`, with its `fields` and `n_fields`.

    The output also includes the columns derived by `read_header`. Empty lines are skipped. A file with no data
    records produces a single row with a null record.
    """
    text = col("text")
    lines = array_remove(split(replace(text, lit("\r\n"), lit("\n")), "\n"), "")
    records = when(
        text.rlike(UNCLOSED_QUOTE_PATTERN),
        regexp_extract_all(text, lit(RECORD_PATTERN), 0),
    ).otherwise(lines)

    text_df = files_df.select(
        "file_name", _strip_bom(col("content").cast("string")).alias("text")
    )
    records_df = text_df.select(
        "file_name", _prevent_inlining(records).alias("records")
    )
    with_header_df = records_df.withColumn(
        "names", transform(_split_fields(get("records", 0)), text_of)
    ).select(
        "file_name",
        *read_header(col("names")),
        F.slice("records", 2, size("records")).alias("record"),
    )
    parsed_df = with_header_df.withColumn("record", explode_outer("record")).withColumn(
        "fields", _split_fields(col("record"))
    )
    return parsed_df.withColumn("n_fields", array_size("fields"))


def text_of(field: Column) -> Column:
    """Unescape doubled quotes in a CSV field."""
    return replace(field, lit('""'), lit('"'))


def _strip_bom(text: Column) -> Column:
    return when(text.startswith("\N{BYTE ORDER MARK}"), substr(text, lit(2))).otherwise(
        text
    )


def _prevent_inlining(expr: Column) -> Column:
    """Explode a one-element array so the optimizer cannot inline an expensive expression into pushed-down filters."""
    return explode(array(expr))


def _split_fields(record: Column) -> Column:
    """Split a record into fields and strip enclosing quotes. Most records have no quotes and take the fast path."""
    regex_fields = regexp_extract_all(
        concat(lit(","), record), lit(FIELD_AFTER_COMMA_PATTERN)
    )
    return when(record.contains('"'), regex_fields).otherwise(split(record, ","))
