"""Tests for the corpus pipeline, with synthetic duplicates and a fake credential added to real rows."""

import pytest

import corpus_pipeline
from plimsoll.sources.tables import read_table, write_table
from tests.llm.corpus import with_conflicting_columns


@pytest.fixture(scope="module")
def docs(spark, small_dir):
    return read_table(spark, small_dir, "documents")


def test_each_stage_processes_previous_stage_output(spark, small_dir, docs, tmp_path):
    words = max(docs.collect(), key=lambda row: row.n_chars).text.split()
    first, second, third = (" ".join(words[start::3]) for start in range(3))
    synthetic_rows = [
        (-1, None),
        (-2, "12345 !!!"),
        (-3, first),
        (-3, first),
        (-4, first.encode().upper().decode()),
        (-5, second),
        (-6, f"{second} and a few more words"),
        (-7, f"{third} password = made-up-value"),
    ]
    synthetic_df = spark.createDataFrame(
        [(doc_id, text, None, None, None) for doc_id, text in synthetic_rows],
        docs.schema,
    )
    current_df, ids_by_stage = (
        with_conflicting_columns(docs.unionByName(synthetic_df)),
        [],
    )
    columns = current_df.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        current_df = write_table(
            stage(spark, current_df, small_dir), str(tmp_path / name)
        )
        ids_by_stage.append(
            sorted(-row.doc_id for row in current_df.filter("doc_id < 0").collect())
        )
        assert current_df.columns == columns

    assert ids_by_stage == [[3, 3, 4, 5, 6, 7], [3, 5, 6, 7], [3, 6, 7], [3, 6, 7]]
    redacted = current_df.filter("doc_id = -7").first()
    assert (redacted.text, redacted.n_chars) == (f"{third} [SECRET]", len(third) + 9)
    assert current_df.count() > 0.85 * docs.count()
    pieces_df = corpus_pipeline.pack_sequences(spark, current_df, small_dir).filter(
        "piece = 0"
    )
    assert sorted(pieces_df.select("doc_id").collect()) == sorted(
        current_df.select("doc_id").collect()
    )


def test_pipeline_handles_empty_corpus(spark, docs, tmp_path):
    docs.limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
