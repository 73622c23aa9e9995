"""Tests for the predefined corpus queries on the shared tables."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from plimsoll.llm import queries, queries_sql
from plimsoll.llm.tokens import tokenizer_file
from plimsoll.sources.tables import read_table
from tests.support import assert_same_rows, pairwise_auc, run_sql


def expected_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.mark.parametrize(
    "name",
    ["archived_pages", "embedding_duplicates", "exact_duplicates", "near_duplicates"],
)
def test_query_matches_reference_sql(spark, medium_dir, name):
    expected = run_sql(getattr(queries_sql, name.upper()), medium_dir)
    assert_same_rows(getattr(queries, name)(spark, medium_dir).toArrow(), expected)


def test_packed_pieces_have_correct_checksums_and_high_fill_rate(spark, small_dir):
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.PACKING_VOCABULARY))
    expected = {}
    for doc in read_table(spark, small_dir, "documents").collect():
        ids = np.array(
            tokenizer.encode(doc.text, add_special_tokens=False).ids + [0], "<u4"
        )
        expected |= {
            (doc.doc_id, start): zlib.crc32(ids[start : start + 2048])
            for start in range(0, len(ids), 2048)
        }
    pieces = queries.packed_pieces(spark, small_dir).collect()
    assert {(row.doc_id, row.start): row.ids_crc32 for row in pieces} == expected
    assert sum(row.length for row in pieces) > 0.98 * 2048 * len(
        {row.sequence_id for row in pieces}
    )


def test_toxicity_model_generalises_to_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels_df = read_table(spark, data_dir, "labels")
    scores = (
        queries.toxicity_scores(spark, data_dir).join(labels_df, "doc_id").toPandas()
    )
    assert scores.held_out.tolist() == [
        expected_fold(doc_id, 5) == 0 for doc_id in scores.doc_id
    ]
    assert (scores.predicted == (scores.score >= 0.5)).all()
    held_out = scores[scores.held_out]
    assert pairwise_auc(held_out.toxic, held_out.score) > 0.95
    for predictions in (held_out.predicted, held_out.flagged):
        assert (
            predictions[held_out.toxic == 1].mean() > 0.85
            and predictions[held_out.toxic == 0].mean() < 0.02
        )


def test_sentence_piece_round_trip_restores_all_documents(spark, small_dir):
    restored_df = queries.sentence_piece_round_trip(spark, small_dir).where(
        "round_trip AND n_tokens > 0"
    )
    assert restored_df.count() == read_table(spark, small_dir, "documents").count()


def test_language_detection_is_accurate_on_held_out_documents(spark, medium_dir):
    docs_df = read_table(spark, medium_dir, "documents").select("doc_id", "lang")
    predictions = (
        queries.document_languages(spark, medium_dir).join(docs_df, "doc_id").toPandas()
    )
    assert predictions.held_out.tolist() == [
        expected_fold(doc_id, 4) == 2 for doc_id in predictions.doc_id
    ]
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() > 0.98
    assert predictions.score.between(0, 1).all()


def test_language_model_outperforms_baseline_on_held_out_documents(spark, medium_dir):
    scores = queries.language_model_scores(spark, medium_dir).toPandas()
    assert scores.held_out.tolist() == [
        expected_fold(doc_id, 7) == 2 for doc_id in scores.doc_id
    ]
    assert set(scores.train_tokens) == {scores.n_tokens[~scores.held_out].sum()}
    assert (scores.score > scores.base_score)[scores.held_out].mean() > 0.9
