"""Read the corpus tables from a data directory and split their labels into training and held-out folds."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit
from pyspark.sql.types import StructType

from rollmark.sources.tables import read_parquet, table_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}
N_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table by name."""
    return read_parquet(
        spark, table_path(data_dir, name), StructType.fromDDL(SCHEMAS[name])
    )


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document's labels are excluded from training. Null ids have no labels and are held out."""
    return coalesce(
        crc32(doc_id.cast("string").cast("binary")) % N_FOLDS == 0, lit(True)
    )


def training_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Return `doc_id` and `label` for the training fold, using `label_col` of the labels table."""
    labels = read_table(spark, data_dir, "labels")
    return labels.filter(~is_held_out(col("doc_id"))).select(
        "doc_id", col(label_col).alias("label")
    )
