"""Tests for language identification."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallywire.llm.corpus import read_corpus
from tallywire.llm.language import (
    LanguageTrainingConfig,
    identify_language,
    train_language_model,
)
from tallywire.llm.queries import document_languages
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    make_documents,
    generate_text,
    read_stored_documents,
    write_corpus,
)


def test_identifies_language_of_held_out_documents(spark, generated):
    labels = {doc["doc_id"]: doc["lang"] for doc in read_stored_documents(generated)}
    rows = [
        row for row in document_languages(spark, generated).collect() if row.held_out
    ]
    assert len(rows) > 300
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] and row.accepted for row in rows])
        > 0.98
    )


def test_single_word_scores_are_calibrated_and_low_confidence_is_rejected(
    spark, generated
):
    model = train_language_model(read_corpus(spark, generated).where("doc_id < 700"))
    held_out_docs = [doc for doc in read_stored_documents(generated)[700:]]
    labeled_words = [
        (word, doc["lang"])
        for doc in held_out_docs
        for word in doc["text"].split()[20:30]
    ]
    rows = (
        identify_language(
            make_documents(spark, [word for word, _ in labeled_words]), model
        )
        .orderBy("doc_id")
        .collect()
    )
    correct = np.array(
        [row.language == lang for row, (_, lang) in zip(rows, labeled_words)]
    )
    accepted = np.array([row.accepted for row in rows])
    assert np.mean([row.score for row in rows]) == pytest.approx(
        correct.mean(), abs=0.04
    )
    assert correct[accepted].mean() > 0.98 > 0.8 > correct[~accepted].mean()


def test_training_covers_every_section_of_long_documents(spark):
    # Synthetic data: each section uses two unique letters, so its language cannot be learned from another section.
    sections = [
        generate_text(n, 150, f"{chr(0x4E00 + 2 * n)} {chr(0x4E01 + 2 * n)}")
        for n in range(60)
    ]
    rows = [(0, " ".join(sections[:30]), "aa"), (1, " ".join(sections[30:]), "bb")]
    model = train_language_model(
        spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    )
    predictions = (
        identify_language(make_documents(spark, sections), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.language for row in predictions] == ["aa"] * 30 + ["bb"] * 30


def test_only_texts_without_letters_are_undetermined(spark, odd):
    rows = document_languages(spark, odd).collect()
    assert to_multiset(
        [(row.doc_id, row.lang_pred == "und") for row in rows]
    ) == to_multiset(
        [
            (doc_id, not any(map(str.isalpha, text or "")))
            for doc_id, text, _, _ in EDGE_CASE_DOCUMENTS
        ]
    )
    assert all(
        0 <= row.score <= 1 and row.lang_pred in ("aa", "bb", "und") for row in rows
    )


def test_predictions_ignore_sources_and_held_out_labels(spark, tmp_path_factory):
    syllables = {"aa": "ka lo mi", "bb": "zhu qwe yx"}
    docs = [
        (n, generate_text(n, 30, syllables[lang]), lang, "web")
        for n, lang in enumerate(["aa", "bb"] * 20)
    ]
    baseline = document_languages(
        spark, write_corpus(tmp_path_factory.mktemp("true"), documents=docs)
    ).collect()
    held_out_ids = {row.doc_id for row in baseline if row.held_out}
    docs = [
        (n, text, "cc" if n in held_out_ids else lang, None)
        for n, text, lang, _ in docs
    ]
    assert (
        document_languages(
            spark, write_corpus(tmp_path_factory.mktemp("false"), documents=docs)
        ).collect()
        == baseline
    )


@pytest.mark.parametrize(
    "lang, expected", [(None, ("und", 0.0, False)), ("aa", ("aa", 1.0, True))]
)
def test_training_handles_zero_or_one_language(spark, lang, expected):
    docs_df = make_documents(spark, ["some words"]).withColumn(
        "lang", lit(lang).cast("string")
    )
    assert to_multiset(
        identify_language(
            docs_df, train_language_model(docs_df, LanguageTrainingConfig(max_rows=1))
        )
    ) == {(0, *expected): 1}


def test_empty_input_returns_no_rows(spark, no_rows):
    assert document_languages(spark, no_rows).count() == 0
