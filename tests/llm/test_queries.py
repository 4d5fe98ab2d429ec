"""Tests for the predefined queries, run against the sample tables."""

import hashlib

import pytest

from heatledger.llm import queries
from heatledger.llm.sampling import sample_distinct_rows
from heatledger.llm.tables import read_corpus_table
from tests.llm import brute_force
from tests.support import assert_same_rows, run_duckdb_query, to_sorted_tuples


@pytest.mark.parametrize(
    "name", ["near_duplicates", "exact_neighbours", "repeated_passages"]
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    expected = run_duckdb_query(sample_dir, getattr(queries, f"{name.upper()}_SQL"))
    assert_same_rows(getattr(queries, name)(spark, sample_dir), expected)


def test_personal_data_includes_pattern_spans_and_secret_tokens(spark, sample_dir):
    texts = dict(
        to_sorted_tuples(
            run_duckdb_query(sample_dir, "SELECT doc_id, text FROM documents")
        )
    )
    for row in queries.personal_data(spark, sample_dir).collect():
        text = texts.pop(row.doc_id)
        base_spans = [
            ":".join(map(str, span)) for span in brute_force.pattern_spans(text)
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(base_spans)
        assert set(base_spans) <= set(row.spans.split(","))
        assert row.spans.count("secret") == text.lower().count('token = "')
    assert not texts


def test_quality_predictions_are_accurate_on_held_out_documents(spark, data_root):
    scores_df = queries.quality_scores(spark, data_root / "sf0.01").filter("held_out")
    labelled_df = scores_df.join(
        read_corpus_table(spark, data_root / "sf0.01", "labels"), "doc_id"
    )
    assert labelled_df.selectExpr("avg(int(predicted = quality))").first()[0] > 0.95


def test_approximate_neighbours_have_high_recall(spark, sample_dir):
    vectors = dict(
        to_sorted_tuples(
            run_duckdb_query(sample_dir, "SELECT vec_id, embedding FROM embeddings")
        )
    )
    query_ids = [vec_id for vec_id in vectors if vec_id % 50 == 0]
    expected = brute_force.top_k_neighbours(vectors, query_ids, 5, brute_force.cosine)
    actual = to_sorted_tuples(
        queries.approximate_neighbours(spark, sample_dir).select("query_id", "vec_id")
    )
    assert len(
        set(actual) & {(query_id, vec_id) for query_id, _, vec_id, _ in expected}
    ) >= 0.95 * len(expected)


def test_sample_is_bounded_distinct_and_independent_of_partitioning(spark):
    df = spark.range(0, 9000, 1, 7).selectExpr("if(id % 3 = 0, 0, id) AS id")
    sample = to_sorted_tuples(sample_distinct_rows(df, 100, "id"))
    assert len(set(sample)) == 100 and sample == to_sorted_tuples(
        sample_distinct_rows(df.repartition(2), 100, "id")
    )
