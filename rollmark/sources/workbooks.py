"""Parse enrollment workbooks into typed rows.

Workbooks are not splittable, so parsing is parallelized across files. XLSX limits a sheet to about a million rows.
"""

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, to_json
from pyspark.sql.pandas.types import from_arrow_schema

from rollmark.functions.labels import first_match
from rollmark.functions.numbers import plain_decimal
from rollmark.sources import xlsx
from rollmark.sources.delivery import Delivery
from rollmark.sources.layout import (
    BAD_HEADER,
    MISSING_SHEET,
    UNREADABLE,
    Decoded,
    Layout,
)
from rollmark.sources.tables import HEAD_COUNTS

# Serialize the xlsx module with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

# The source sheet name and the header of each raw enrollment column. "AS GR 11" is spelled that way in the files.
ENROLLMENT_SHEET = "School Totals by Grade"
ENROLLMENT_LAYOUT = Layout(
    headers={
        "district_code": "District Code",
        "site_code": "School Code",
        "gr_03": "GR 03",
        "gr_04": "GR 04",
        "gr_05": "GR 05",
        "gr_06": "GR 06",
        "gr_07": "GR 07",
        "gr_08": "GR 08",
        "gr_09": "GR 09",
        "gr_10": "GR 10",
        "as_gr_11": "AS GR 11",
        "gr_12": "GR 12",
    },
    optional=("gr_09", "gr_10", "as_gr_11", "gr_12"),
)


def read_sheet_rows(files_df: DataFrame, sheet: str, strict: bool = False) -> DataFrame:
    """Read the given sheet of every workbook as untyped rows; see `xlsx.decode_batches`."""
    return files_df.mapInArrow(
        partial(xlsx.decode_batches, sheet=sheet, strict=strict),
        from_arrow_schema(xlsx.SHEET_ROWS_SCHEMA),
    )


def parse_numeric_cell(cell: Column) -> Column:
    """Parse the value of a numeric cell, or of a text cell that contains a plain decimal."""
    kind, text = cell["kind"], cell["text"]
    return first_match(
        [
            (kind == xlsx.NUMBER, text.try_cast("double")),
            (kind == xlsx.TEXT, plain_decimal(text)),
        ]
    )


def decode_enrollment(
    delivery: Delivery, sheet: str = ENROLLMENT_SHEET, strict: bool = False
) -> Decoded:
    """Parse the enrollment sheet into typed rows, including the totals rows.

    A workbook without the sheet is rejected. With `strict`, the job instead fails with the file and sheet names.
    """
    header = col("header")
    rejection_reason = first_match(
        [
            (~col("is_readable"), UNREADABLE),
            (header.isNull(), MISSING_SHEET),
            (~ENROLLMENT_LAYOUT.accepts(header), BAD_HEADER),
        ]
    )
    cells_df = read_sheet_rows(delivery.files, sheet, strict).select(
        "file_name",
        "sheet_row",
        rejection_reason.alias("reason"),
        to_json("cells.text").alias("record"),
        *(
            get("cells", index).alias(column)
            for column, index in ENROLLMENT_LAYOUT.indexes(header).items()
        ),
    )
    numeric_columns = {
        column: parse_numeric_cell(col(column))
        for column in ("site_code", *HEAD_COUNTS)
    }
    records_df = cells_df.withColumns(
        {"district_code": col("district_code.text"), **numeric_columns}
    )
    return Decoded(
        "workbook", records_df, ["file_name", "sheet_row", *ENROLLMENT_LAYOUT.headers]
    ).noting_hidden(delivery)
