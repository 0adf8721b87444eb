"""Tests for the pipeline stages from raw documents to token files."""

import pytest

import corpus_pipeline
from tallywire.llm.corpus import DOCUMENT_COLUMNS, read_corpus
from tallywire.llm.token_files import read_token_files
from tallywire.session import overridden
from tests.llm.corpora import (
    to_multiset,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)


@pytest.fixture(scope="module")
def tables(spark, odd, tmp_path_factory) -> list:
    """Run the stages in sequence on the edge-case corpus and return the input followed by each stage's output."""
    stage_dfs = [read_corpus(spark, odd)]
    for name, stage in corpus_pipeline.STAGES:
        path = str(tmp_path_factory.mktemp(name) / "rows")
        stage(spark, with_conflicting_columns(stage_dfs[-1]), odd).write.parquet(path)
        stage_dfs.append(spark.read.parquet(path))
    return stage_dfs


def test_each_filter_stage_drops_only_expected_documents(tables):
    id_counts = [to_multiset(df, 1) for df in tables]
    assert id_counts[0] - id_counts[1] == {(31,): 1}
    duplicate_ids = [(1,), (2,)]
    blank_ids = [(5,), (6,), (None,)]
    repeated_passage_ids = [(2**63 - 2,)]
    assert id_counts[1] - id_counts[2] == dict.fromkeys(
        duplicate_ids + blank_ids + repeated_passage_ids, 1
    )
    single_word_leak_counts = {(1,): 1, (3,): 2, (14,): 1, (-(2**63),): 1, (None,): 1}
    assert id_counts[2] - id_counts[3] == {(21,): 1, **single_word_leak_counts}
    assert all(tuple(df.columns) == DOCUMENT_COLUMNS for df in tables[:-1])


def test_mixing_upsamples_whole_documents_and_all_are_encoded(tables):
    *_, clean_df, mixed_df, encoded_df = tables
    assert to_multiset(mixed_df).keys() <= to_multiset(clean_df).keys()
    assert max(to_multiset(mixed_df).values()) == 3
    assert to_multiset(encoded_df, 1) == to_multiset(mixed_df, 1)


def test_token_files_preserve_curriculum_order(spark, tmp_path, root):
    corpus_dir = write_corpus(
        tmp_path,
        documents=[(n, generate_text(n, 20), "aa", f"s{n % 4}") for n in range(200)],
    )
    expected = [
        row.doc_id
        for row in corpus_pipeline.mixed(
            spark, read_corpus(spark, corpus_dir), corpus_dir
        ).collect()
    ]
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        corpus_pipeline.run(spark, corpus_dir, root)
    actual = [
        row.doc_id for row in read_token_files(spark, root).orderBy("start").collect()
    ]
    assert actual == expected != sorted(expected)


def test_empty_input_returns_no_rows(spark, no_rows):
    assert corpus_pipeline.run(spark, no_rows).count() == 0
