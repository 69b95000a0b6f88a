"""End-to-end tests for the corpus pipeline on synthetic documents."""

from __future__ import annotations

import corpus_pipeline
from cinelake.storage import materialize
from tests.llm.corpus import replace_random_words, make_df, random_text

DOCUMENT_SCHEMA = "doc_id long, text string, source string, n_chars long, kept string, n_words string, row string, size string"


def write_tables(spark, data_dir, docs):
    rows = [
        (doc_id, text, None, len(text or ""), "a", "b", "c", None)
        for doc_id, text in docs
    ]
    make_df(spark, rows, DOCUMENT_SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, [], "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    passage = random_text(0, 60)
    clean = [
        (1, random_text(1, 300)),
        (2, f"  {random_text(2, 30_000)}\n"),
        (None, random_text(3, 40)),
    ]
    overlapping = [
        (4, f"{random_text(4, 70)}\n{passage}"),
        (5, f"{passage} {random_text(5, 70)}"),
        (6, passage),
    ]
    duplicates = [
        clean[0],
        (7, clean[0][1]),
        (8, replace_random_words(clean[0][1], 0, 2)),
    ]
    low_quality = [(9, None), (10, ""), (11, "buy now " * 40)]
    data_dir = write_tables(
        spark, tmp_path, clean + overlapping + duplicates + low_quality
    )

    deduped = [*clean, (4, f"{random_text(4, 70)}\n"), (5, random_text(5, 70))]
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    input_dtypes = docs_df.dtypes
    for (_, stage), expected in zip(
        corpus_pipeline.STAGES,
        [clean + overlapping + duplicates, clean + overlapping, deduped, deduped],
    ):
        docs_df = materialize(stage(spark, docs_df, data_dir), "stage")
        assert docs_df.dtypes == input_dtypes
        expected_rows = [
            (doc_id, text, None, len(text), "a", "b", "c", None)
            for doc_id, text in expected
        ]
        assert sorted(map(tuple, docs_df.collect()), key=repr) == sorted(
            expected_rows, key=repr
        )
    encoded_rows = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).collect()
    assert {row.doc_id for row in encoded_rows if row.round_trips and row.n_tokens} == {
        doc_id for doc_id, _ in deduped
    }


def test_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).isEmpty()
