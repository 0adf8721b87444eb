"""Tests for the abuse grammar and toxicity scoring. The abusive sentences are synthetic test data."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallywire.llm.abuse_grammar import Grammar, Symbol
from tallywire.llm.queries import toxicity_scores
from tallywire.llm.toxicity import (
    SEED_WEIGHT,
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    make_documents,
    generate_text,
)

# Expected sum of automaton path weights for each sentence.
SENTENCE_SCORES = {
    "What an idiot.": 1,
    "You are an IDIOT!": 2,
    "An idiot, that is you": 2,
    "You stupid,pathetic loser": 6,
    "You aren’t an idiot.": 0.2,
    "It is not dull but stupid": 1,
    "The paper said that the plan was stupid": 0.2,
    'The word "moron" is rude': 0.2,
    "I will hurt you": 2,
    "You should die": 2,
    "I will never hurt you": 0.2,
    "We will kill the process": 0,
    "That might hurt you": 0,
    "It is not you. Idiot": 1,
    "": 0,
}


def test_clauses_are_scored_by_target_negation_and_reported_speech(spark):
    rows = (
        score_toxicity(make_documents(spark, list(SENTENCE_SCORES)), ToxicityModel())
        .orderBy("doc_id")
        .collect()
    )
    weights = [
        sum(clause.score for clause in row.clauses) / SEED_WEIGHT for row in rows
    ]
    assert dict(zip(SENTENCE_SCORES, weights)) == pytest.approx(SENTENCE_SCORES)
    assert [tuple(clause) for clause in rows[-2].clauses] == [(1, "idiot", SEED_WEIGHT)]


def test_drop_toxic_preserves_non_toxic_rows(spark):
    docs_df = make_documents(spark, list(SENTENCE_SCORES))
    filtered_df = drop_toxic(docs_df, ToxicityModel())
    assert filtered_df.columns == docs_df.columns
    assert {row.text for row in filtered_df.collect()} == {
        text for text, weight in SENTENCE_SCORES.items() if weight < 2
    }


def test_batched_reading_weights_match_per_path_evaluation():
    automaton = Grammar().compile()
    rng = random.Random(0)
    for _ in range(300):
        base_symbols = rng.choices(
            [Symbol.OTHER] * 4 + list(range(Symbol.INTENT, Symbol.ABUSE)), k=14
        )
        readings = {
            pos: rng.choice([Symbol.INSULT, Symbol.HARM])
            for pos in rng.sample(range(14), 3)
        }
        for position, actual in automaton.reading_weights(
            base_symbols, readings
        ).items():
            state, weight = 0, 1.0
            for symbol in [
                *base_symbols[:position],
                readings[position],
                *base_symbols[position + 1 :],
            ]:
                state, weight = (
                    automaton.successors[symbol, state],
                    weight * automaton.weights[symbol, state],
                )
            assert actual == pytest.approx(weight * automaton.finals[state])


def test_grammar_applies_to_learned_insults(spark):
    texts = [
        f"{generate_text(n, 20)} {f'grobz{generate_text(n, 1)} and grobz{generate_text(n + 1, 1)}' * (n % 4 == 0)}"
        for n in range(160)
    ]
    docs_df = make_documents(spark, texts)
    model = train_toxicity_model(
        docs_df, docs_df.selectExpr("doc_id", "int(doc_id % 4 = 0) AS toxic")
    )
    eval_df = make_documents(
        spark, ["grobzish grobzer", "not grobzish grobzer", generate_text(999, 20)]
    )
    rows = score_toxicity(eval_df, model).orderBy("doc_id").collect()
    assert [row.score > 0.5 for row in rows] == [True, False, False]


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(
    spark, data_folder
):
    corpus_dir = f"{data_folder}/sf0.1"
    labels = {
        row["doc_id"]: row["toxic"]
        for row in pq.read_table(f"{corpus_dir}/labels.parquet").to_pylist()
    }
    rows = [
        row
        for row in toxicity_scores(spark, corpus_dir).collect()
        if row.held_out and row.doc_id in labels
    ]
    assert np.mean([row.predicted for row in rows if labels[row.doc_id]]) > 0.9
    assert np.mean([row.predicted for row in rows if not labels[row.doc_id]]) < 0.01


def test_scores_every_edge_case_document(spark, odd):
    rows = toxicity_scores(spark, odd).collect()
    assert to_multiset([(row.doc_id, row.predicted) for row in rows]) == to_multiset(
        [(d[0], int(d[0] == 31)) for d in EDGE_CASE_DOCUMENTS]
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_empty_input_returns_no_rows(spark, no_rows):
    assert toxicity_scores(spark, no_rows).count() == 0
