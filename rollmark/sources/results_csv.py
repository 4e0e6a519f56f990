"""Parse result CSV files with an explicit schema, since inference would read `03` and `01E001105` as numbers."""

from pyspark.sql import Column
from pyspark.sql.functions import array_size, coalesce, col, get, lit, nullif, when

from rollmark.functions.labels import first_match
from rollmark.functions.numbers import plain_decimal
from rollmark.sources.csv_text import parse_csv_records, text_of
from rollmark.sources.delivery import Delivery
from rollmark.sources.layout import BAD_HEADER, BAD_RECORDS, UNREADABLE, Decoded, Layout
from rollmark.sources.tables import RESULT_LABELS, RESULT_SCORES

# Maps each raw result column to the publisher's header name.
RESULTS_LAYOUT = Layout(
    headers={
        "full_code": "FullCode",
        "school_name": "SchoolName",
        "district_name": "DistrictName",
        "education_agency_type": "EducationAgencyType",
        "indicator_subtype": "IndicatorSubtype",
        "grade_level": "GradeLevel",
        "report_subgroup": "ReportSubgroup",
        "below_basic": "BelowBasic",
        "basic": "Basic",
        "proficient": "Proficient",
        "advanced": "Advanced",
        "indicator_value": "IndicatorValue",
    },
    optional=("below_basic", "basic"),
)


def _read_header(header: Column) -> list[Column]:
    """Return the file-level rejection reason, the header's field count, and each column's index aliased to its name."""
    reason = first_match(
        [(header.isNull(), UNREADABLE), (~RESULTS_LAYOUT.accepts(header), BAD_HEADER)]
    )
    index_cols = [
        index.alias(column) for column, index in RESULTS_LAYOUT.indexes(header).items()
    ]
    return [reason.alias("reason"), array_size(header).alias("width"), *index_cols]


def decode_results(delivery: Delivery) -> Decoded:
    """Parse result files into typed records. Empty fields and scores that are not plain decimals become null.

    A record is rejected if its field count differs from the header's.
    """
    records_df = parse_csv_records(delivery.files, _read_header).select(
        "file_name",
        "record",
        coalesce("reason", when(col("n_fields") != col("width"), BAD_RECORDS)).alias(
            "reason"
        ),
        *(
            nullif(text_of(get("fields", col(label))), lit("")).alias(label)
            for label in RESULT_LABELS
        ),
        *(
            plain_decimal(get("fields", col(score))).alias(score)
            for score in RESULT_SCORES
        ),
    )
    return Decoded(
        "csv", records_df, ["file_name", *RESULT_LABELS, *RESULT_SCORES]
    ).noting_hidden(delivery)
