"""Test the corpus queries on the provided tables against their SQL definitions or held-out labels."""

from collections import Counter

import duckdb
import pytest

from rollmark.definitions import load_definition
from rollmark.llm import queries
from rollmark.llm.tables import SCHEMAS, read_table
from rollmark.sources.tables import table_path
from tests.comparison import assert_rows, to_tuples


@pytest.mark.parametrize(
    "query", [queries.near_duplicate_groups, queries.benchmark_overlap]
)
def test_query_matches_sql_definition(spark, given_dir, query):
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(given_dir, name)).create_view(name)
        expected = connection.sql(load_definition(query.__name__)).to_arrow_table()
    actual = query(spark, given_dir).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_rows(actual, expected)


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_classifier_meets_min_recall_per_class_on_held_out_fold(
    spark, given_dir, query, label
):
    scored_df = (
        query(spark, given_dir)
        .join(read_table(spark, given_dir, "labels"), "doc_id")
        .filter("held_out")
    )
    confusion_matrix = Counter(to_tuples(scored_df.select(label, "predicted")))
    for y_true in (0, 1):
        assert (
            confusion_matrix[y_true, y_true] >= 4 * confusion_matrix[y_true, 1 - y_true]
            and confusion_matrix[y_true, y_true]
        ), confusion_matrix
