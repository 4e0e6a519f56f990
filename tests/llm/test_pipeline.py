"""Test the pipeline end to end on a corpus with one synthetic case per stage. The credential is fake."""

import random
from collections import Counter

from pyspark.sql.types import StructType

import corpus_pipeline
from rollmark.llm.steps import store
from rollmark.llm.tables import SCHEMAS, read_table
from tests.llm.corpora import (
    apply_random_edits,
    make_edge_case_rows,
    random_text,
    with_clashing_columns,
    words,
)
from tests.samples import write_parquet


def write_data_dir(data_dir, **tables) -> str:
    for name, schema in (
        (name, StructType.fromDDL(ddl)) for name, ddl in SCHEMAS.items()
    ):
        rows = [
            dict(zip(schema.names, row, strict=False)) for row in tables.get(name, [])
        ]
        write_parquet(data_dir / f"{name}.parquet", rows, schema)
    return str(data_dir)


def test_each_stage_affects_only_its_target_rows(spark, tmp_path):
    rng = random.Random(1)
    high_quality_rows = [(doc_id, random_text(rng, 200)) for doc_id in range(40)]
    low_quality_rows = [
        (doc_id, " ".join(words(rng, 1) * 99)) for doc_id in range(40, 60)
    ]
    benchmark_text = random_text(rng, 15)
    injected_rows = [
        (100, high_quality_rows[0][1]),
        (101, " ".join(apply_random_edits(rng, high_quality_rows[1][1].split(), 2))),
        (102, f"{random_text(rng, 150)} {benchmark_text}"),
        (103, f"{random_text(rng, 150)} password=madeup123"),
        (104, None),
    ]
    labels = [(doc_id, int(doc_id < 40), 0) for doc_id in range(60)]
    rows = (
        high_quality_rows + low_quality_rows + injected_rows + make_edge_case_rows()[7:]
    )
    data_dir = write_data_dir(
        tmp_path, documents=rows, labels=labels, benchmark=[(1, benchmark_text)]
    )

    docs, dropped_by_stage = (
        with_clashing_columns(read_table(spark, data_dir, "documents")),
        {},
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = store(stage(spark, docs, data_dir))
        assert output_df.dtypes == docs.dtypes
        dropped_by_stage[name] = Counter(
            row.doc_id for row in docs.collect()
        ) - Counter(row.doc_id for row in output_df.collect())
        docs = output_df
    assert dropped_by_stage == {
        "quality": Counter([*range(40, 60), 104, None]),
        "near_duplicates": Counter([100, 101, 9020, None]),
        "decontamination": Counter([102]),
        "secrets": Counter(),
    }
    redacted = docs.filter("doc_id = 103").first()
    assert redacted.text.endswith(" password=[REDACTED]") and redacted.n_chars == len(
        redacted.text
    )
    first_pieces_df = corpus_pipeline.pack(spark, docs, data_dir).filter("piece = 0")
    assert Counter(first_pieces_df.select("doc_id").collect()) == Counter(
        docs.select("doc_id").collect()
    )


def test_empty_tables_pass_through_every_stage(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_dir(tmp_path)).isEmpty()
