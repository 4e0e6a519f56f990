"""Map file headers to declared columns and track rejected files and records."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, lit, sort_array, when

from rollmark.operators.reshape import union_all
from rollmark.sources.delivery import Delivery
from rollmark.sources.scratch import materialize

HIDDEN_NAME = "hidden_name"
UNREADABLE = "unreadable"
MISSING_SHEET = "missing_sheet"
BAD_HEADER = "bad_header"
BAD_RECORDS = "bad_records"


@dataclass(frozen=True)
class Layout:
    """Mapping of table columns to source headers. Headers match exactly, in any order; extra ones are ignored."""

    headers: Mapping[str, str]
    optional: Sequence[str]

    def accepts(self, header: Column) -> Column:
        """Check that a file's header contains each required name exactly once."""
        required = [
            name for column, name in self.headers.items() if column not in self.optional
        ]
        return sort_array(F.filter(header, lambda name: name.isin(required))) == lit(
            sorted(required)
        )

    def indexes(self, header: Column) -> dict[str, Column]:
        """Return each column's zero-based index in the header, or -1 if it is missing."""
        return {
            column: (array_position(header, name) - 1).cast("int")
            for column, name in self.headers.items()
        }


@dataclass(frozen=True, eq=False)
class Decoded:
    """Valid and rejected records decoded from delivered files of one type.

    In addition to `columns`, each row has its rejection `reason`, if any, and its raw text in `record`.
    A file without records is represented by a row whose `record` is null.
    """

    file_kind: str
    records: DataFrame
    columns: Sequence[str]

    def rows(self) -> DataFrame:
        """Return the valid records as typed rows."""
        return self.records.filter(
            col("reason").isNull() & col("record").isNotNull()
        ).select(*self.columns)

    def rejects(self) -> DataFrame:
        """Return the rejected records with their source file and rejection reason."""
        rejected_df = self.records.filter(col("reason").isNotNull())
        return rejected_df.select(
            lit(self.file_kind).alias("file_kind"), "file_name", "reason", "record"
        )

    def file_names(self) -> DataFrame:
        """Return the distinct `file_name` values, including rejected files."""
        return self.records.select("file_name").distinct()

    def noting_hidden(self, delivery: Delivery) -> "Decoded":
        """Return the records plus a rejection row for each hidden file in the delivery."""
        if not delivery.hidden_names:
            return self
        hidden_df = delivery.hidden().withColumn("reason", lit(HIDDEN_NAME))
        return replace(self, records=union_all([self.records, hidden_df]))

    def once(self) -> "Decoded":
        """Materialize the records so they are decoded only once. Raw text is retained only for rejected records."""
        record = col("record")
        retained_text = when(col("reason").isNotNull(), record).when(
            record.isNotNull(), ""
        )
        return replace(
            self, records=materialize(self.records.withColumn("record", retained_text))
        )


def union_rejects(*decoded_sources: Decoded) -> DataFrame:
    """Union the rejected records from multiple file types."""
    return union_all(source.rejects() for source in decoded_sources)


def rejected_files(rejected_df: DataFrame) -> DataFrame:
    """Summarize rejected records by file and reason. `n_records` is null when the whole file is rejected."""
    n_records = when(col("reason") == BAD_RECORDS, count("*"))
    return rejected_df.groupBy("file_kind", "file_name", "reason").agg(
        n_records.alias("n_records")
    )
