"""Every stage's decisions reach the end of the pipeline. The documents are made up for the test."""

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from heatledger.llm import queries
from heatledger.llm.tables import read_corpus_table, stored
from tests.llm.samples import random_prose, table
from tests.llm.test_quality import LABELS_SCHEMA, generate_junk_line
from tests.support import assert_same_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
OTHER_LANGUAGE_TRANSLATION = str.maketrans("aeiou", "äëïöü")


def write_data_dir(spark, data_dir, docs, labels) -> str:
    table(spark, docs, DOCUMENTS_SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    table(spark, labels, LABELS_SCHEMA).write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def corpus():
    rng = Random(1)
    docs = [(i, random_prose(rng), "one", f"s{i % 7}", 0) for i in range(150)]
    docs += [
        (i, random_prose(rng).translate(OTHER_LANGUAGE_TRANSLATION), "two", "s0", 0)
        for i in range(150, 200)
    ]
    docs += [(i, generate_junk_line(rng), "one", "s1", 0) for i in range(200, 260)]
    labels = [(i, int(i < 200)) for i in range(260)]
    docs += [
        (300, *docs[5][1:]),
        (301, docs[6][1] + " More.", *docs[6][2:]),
        docs[7],
        (
            302,
            random_prose(rng).translate(OTHER_LANGUAGE_TRANSLATION)
            + " Ask jo@example.org.",
            None,
            None,
            None,
        ),
        (303, None, None, None, None),
        (304, "", "one", "s1", 0),
        (
            305,
            random_prose(rng, 100).translate(OTHER_LANGUAGE_TRANSLATION),
            "two",
            "s2",
            0,
        ),
        (None, random_prose(rng), "one", "s1", 0),
    ]
    return docs, labels


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, corpus):
    data_dir = write_data_dir(spark, tmp_path, *corpus)
    docs_df = read_corpus_table(spark, data_dir, "documents")
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        result_df = stored(stage(spark, docs_df, data_dir), name)
        assert name == "packing" or result_df.dtypes == docs_df.dtypes
        docs_df, rows_by_stage[name] = result_df, result_df.collect()
    id_counts = {
        name: Counter(row.doc_id for row in rows)
        for name, rows in rows_by_stage.items()
    }

    deduplicated_ids = Counter([*range(200), 302, 305, None])
    assert id_counts["quality"] == deduplicated_ids + Counter([300, 301, 7])
    assert (
        id_counts["near_duplicates"] == id_counts["personal_data"] == deduplicated_ids
    )
    unredacted_texts = {
        row.doc_id: row.text for row in rows_by_stage["near_duplicates"]
    }
    for row in rows_by_stage["personal_data"]:
        assert row.text == unredacted_texts[row.doc_id].replace(
            "jo@example.org", "[EMAIL]"
        )
        assert row.n_chars == len(row.text)
    word_counts = Counter(
        row.lang or "two" for row in rows_by_stage["mixing"] for _ in row.text.split()
    )
    assert word_counts["two"] / word_counts.total() == pytest.approx(0.5, abs=0.08)
    assert (
        Counter(row.doc_id for row in rows_by_stage["packing"] if row.token_start == 0)
        == id_counts["mixing"]
    )
    assert (
        max(
            Counter(
                (row.sequence_id, row.doc_id) for row in rows_by_stage["packing"]
            ).values()
        )
        == 1
    )


def test_standalone_packing_puts_near_duplicates_in_separate_sequences(spark, tmp_path):
    rng = Random(2)
    text = random_prose(rng, 2)
    near_duplicates = [
        (i, f"{text} Copy{n}.", "one", f"s{n}", 0)
        for n, i in enumerate([1, 2, 2, None])
    ]
    data_dir = write_data_dir(
        spark,
        tmp_path,
        [*near_duplicates, (9, random_prose(rng, 2), "one", "s9", 0)],
        [],
    )
    chunks = queries.packed_sequences(spark, data_dir).collect()
    assert len(chunks) == 5 and len({row.sequence_id for row in chunks}) == 4
    assert len({row.sequence_id for row in chunks if row.doc_id != 9}) == 4


def test_empty_input_produces_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [], [])).count() == 0
    )


def test_held_out_labels_do_not_affect_any_score(spark, tmp_path, corpus):
    docs, labels = corpus
    data_dir = write_data_dir(spark, tmp_path / "a", docs, labels)
    scores = queries.quality_scores(spark, data_dir).collect()
    held_out_ids = {row.doc_id for row in scores if row.held_out}
    flipped_labels = [
        (i, 1 - label if i in held_out_ids else label) for i, label in labels
    ]
    assert 30 < len(held_out_ids) < 80
    data_dir = write_data_dir(spark, tmp_path / "b", docs, flipped_labels)
    assert_same_rows(queries.quality_scores(spark, data_dir), scores)
