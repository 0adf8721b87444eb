"""Score text toxicity by matching clauses against a weighted pattern grammar.

The lexicon maps words and stems to grammar symbols and assigns weights to insults and threats. A clause's
score is the sum over its paths through the grammar, and a text's log-odds are the sum of its clause scores,
adjusted for text length. Training uses the same grammar to extend the lexicon and fit its weights on labelled
documents.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    log,
    lower,
    regexp_replace,
    upper,
    when,
    xxhash64,
)

from tallywire.llm.abuse_grammar import Grammar, Symbol
from tallywire.llm.arrays import (
    TokenizedTexts,
    apply_text_udf,
    concat_ranges,
    find_run_starts,
    segment_sums,
    split_words,
    to_struct_array,
    rebatch_by_text_size,
)
from tallywire.llm.corpus import doc_id, staged, sanitized_text

# A term is either a whole word or a prefix with a length in STEM_SIZES followed by STEM_MARK.
STEM_SIZES = range(3, 9)
STEM_MARK = "*"
CLAUSE_END = "."
SEED_WEIGHT = 2.5
SEED_BIAS = -4.0
_PREDICTION_SCHEMA = (
    "score double, clauses array<struct<clause:bigint,words:string,score:double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A grammar and its term weights. An untrained model uses only the grammar's seed insults and threats."""

    grammar: Grammar = field(default_factory=Grammar)
    learned: Mapping[str, float] = field(default_factory=dict)
    bias: float = SEED_BIAS
    length_weight: float = 0.0

    @property
    def terms(self) -> dict[str, float]:
        """All term weights, with learned weights overriding the seed weights."""
        seeds = " ".join(
            self.grammar.words.get(symbol, "")
            for symbol in (Symbol.INSULT, Symbol.HARM)
        )
        return dict.fromkeys(seeds.split(), SEED_WEIGHT) | dict(self.learned)


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training settings. At most ``max_rows`` labelled documents are sampled, with each class capped at half.

    Up to ``max_terms`` candidate terms with a G statistic of at least ``min_evidence`` are selected.
    ``sparsity`` is the L1 penalty, in log-likelihood per unit of term weight.
    """

    max_rows: int = 12_000
    max_terms: int = 2000
    min_evidence: float = 12.0
    sparsity: float = 0.5
    seed: int = 0


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, toxicity probability ``score`` and matched ``clauses`` (index, words, score).

    Null or empty text has no matches and gets the model's base rate. Scores depend only on the text, so null or
    duplicate ids and duplicate rows pass through. Other columns are ignored, and empty input gives empty output.
    """
    return docs.select(doc_id(), _predict_toxicity(model).alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, preserving all columns."""
    return docs.where(_predict_toxicity(model)["score"] < threshold)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
    grammar: Grammar | None = None,
) -> ToxicityModel:
    """Fit a model on ``docs`` joined by ``doc_id`` to ``labels``, whose ``toxic`` column is 1 or 0.

    Null ids and labels are dropped. Conflicting labels resolve to toxic, and if several texts share an id, the
    first in binary order is used. Returns the untrained model unless both classes are present.
    """
    base_model = ToxicityModel(grammar or Grammar())
    sample, bias_correction = _sample_training_docs(docs, labels, config)
    class_counts = dict(sample.groupBy("toxic").count().collect())
    if len(class_counts) < 2:
        return base_model
    prior = (
        dict.fromkeys(_select_discriminative_terms(sample, class_counts, config), 0.0)
        | base_model.terms
    )
    matcher = _Matcher(base_model.grammar, list(prior))

    def extract_features(texts: pa.Array) -> pa.Array:
        words, matches = matcher(texts)
        flat_indices, inverse = np.unique(
            matches.rows * len(prior) + matches.terms, return_inverse=True
        )
        entries = to_struct_array(
            term=flat_indices % len(prior),
            value=np.bincount(inverse, matches.factors).astype(float),
        )
        row_offsets = np.searchsorted(
            flat_indices, np.arange(len(texts) + 1) * len(prior)
        )
        return to_struct_array(
            length=_length_feature(words),
            entries=pa.ListArray.from_arrays(row_offsets, entries),
        )

    features = apply_text_udf(
        extract_features,
        "length double, entries array<struct<term:bigint,value:double>>",
        col("text"),
    )
    table = (
        sample.select("doc_id", "toxic", features.alias("of"))
        .select("doc_id", "toxic", "of.*")
        .toArrow()
    )
    *weights, bias, length_weight = _fit_logistic_regression(
        table.sort_by("doc_id"), np.array(list(prior.values())), config.sparsity
    )
    learned = {
        term: weight for term, weight in zip(prior, weights) if weight != prior[term]
    }
    return ToxicityModel(
        base_model.grammar, learned, bias + bias_correction, length_weight
    )


class _Matches(NamedTuple):
    """One entry per path and term, in text order: row index, clause index, term index and path weight."""

    rows: np.ndarray
    clauses: np.ndarray
    terms: np.ndarray
    factors: np.ndarray
    clause_offsets: np.ndarray


class _Matcher:
    """Runs the grammar on clauses that contain one of ``terms``, since no other clause can match."""

    def __init__(self, grammar: Grammar, terms: list[str]):
        symbol_by_word = {
            word: int(symbol)
            for symbol, words in grammar.words.items()
            for word in words.split()
        }
        self._automaton = grammar.compile()
        self._terms = pa.array(terms, pa.string())
        self._classed = pa.array(list(symbol_by_word), pa.string())
        self._classes = np.array([*symbol_by_word.values(), Symbol.OTHER])

    def __call__(self, texts: pa.Array) -> tuple[TokenizedTexts, _Matches]:
        words = split_words(texts)
        is_clause_end = pc.equal(words.vocabulary, CLAUSE_END).to_numpy(
            zero_copy_only=False
        )
        offsets = np.union1d(
            words.offsets, np.flatnonzero(is_clause_end[words.codes]) + 1
        )
        forms, word_indices = _expand_word_forms(words.vocabulary)
        terms = pc.index_in(forms, self._terms).fill_null(-1).to_numpy()
        terms, word_indices = terms[terms >= 0], word_indices[terms >= 0]
        term_counts = np.bincount(word_indices, minlength=len(words.vocabulary))
        hits = np.flatnonzero((term_counts > 0)[words.codes])
        clauses = np.searchsorted(offsets, hits, side="right") - 1

        path_weights = self._path_weights(words, hits, clauses, offsets)
        codes = words.codes[hits]
        hit_terms = terms[np.argsort(word_indices)][
            concat_ranges(
                (np.cumsum(term_counts) - term_counts)[codes], term_counts[codes]
            )
        ]
        hit_indices = np.repeat(np.arange(len(hits)), term_counts[codes])
        return words, _Matches(
            words.rows[hits][hit_indices],
            clauses[hit_indices],
            hit_terms,
            path_weights[hit_indices],
            offsets,
        )

    def _path_weights(
        self,
        words: TokenizedTexts,
        hits: np.ndarray,
        clauses: np.ndarray,
        offsets: np.ndarray,
    ) -> np.ndarray:
        """Return, for each hit, the weight of the path that treats that word as its clause's insult or threat."""
        symbols = self._classes[
            pc.index_in(words.vocabulary, self._classed).fill_null(-1).to_numpy()
        ]
        toxic_symbols = np.where(symbols == Symbol.HARM, Symbol.HARM, Symbol.INSULT)
        neutral_symbols = np.where(symbols == toxic_symbols, Symbol.OTHER, symbols)
        weights = []
        starts = find_run_starts(clauses)
        for clause, clause_hits in zip(clauses[starts], np.split(hits, starts[1:])):
            start, end = offsets[clause : clause + 2]
            substitutions = dict(
                zip(
                    (clause_hits - start).tolist(),
                    toxic_symbols[words.codes[clause_hits]].tolist(),
                )
            )
            weight_by_position = self._automaton.reading_weights(
                neutral_symbols[words.codes[start:end]].tolist(), substitutions
            )
            weights += map(weight_by_position.get, substitutions)
        return np.array(weights)


def _tokenize_text() -> Column:
    """Normalize text to space-separated tokens: lowercase words, quotation marks and clause-end markers."""
    text = lower(upper(sanitized_text()))
    for pattern, replacement in (
        (r"[.!?;\n]+", f" {CLAUSE_END} "),
        ('["“”„«»]', ' " '),
        ("’", "'"),
        (r"""[^\p{L}\p{M}\p{N} .'"]+|(?<!\p{L})'|'(?!\p{L})""", " "),
    ):
        text = regexp_replace(text, pattern, replacement)
    return text.alias("text")


def _expand_word_forms(vocabulary: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all whole-word and stem terms for ``vocabulary``, with the index of each term's source word."""
    lengths = pc.utf8_length(vocabulary).to_numpy()
    word_indices = [
        np.flatnonzero(
            pc.match_substring_regex(vocabulary, r"\pL").to_numpy(zero_copy_only=False)
        )
    ]
    forms = [vocabulary.take(word_indices[0])]
    for size in STEM_SIZES:
        word_indices.append(np.flatnonzero(lengths >= size))
        stems = pc.utf8_slice_codeunits(vocabulary.take(word_indices[-1]), 0, size)
        forms.append(pc.binary_join_element_wise(stems, STEM_MARK, ""))
    return pa.concat_arrays(forms), np.concatenate(word_indices)


def _length_feature(words: TokenizedTexts) -> np.ndarray:
    return np.log1p(np.diff(words.offsets) / 500)


def _predict_toxicity(model: ToxicityModel) -> Column:
    terms = {term: weight for term, weight in model.terms.items() if weight > 0}
    matcher = _Matcher(model.grammar, list(terms))
    weights = np.array(list(terms.values()))

    def score_batch(texts: pa.Array) -> pa.Array:
        words, matches = matcher(texts)
        starts = find_run_starts(matches.clauses)
        scores = segment_sums(
            matches.factors * weights[matches.terms],
            np.append(starts, len(matches.clauses)),
        )
        starts = starts[scores > 0]
        scores = scores[scores > 0]
        rows = matches.rows[starts]
        clauses = matches.clauses[starts]
        offsets = matches.clause_offsets
        clause_codes = pa.ListArray.from_arrays(offsets, words.codes).take(clauses)
        matched_clauses = to_struct_array(
            clause=clauses - np.searchsorted(offsets, words.offsets[rows]),
            words=pc.binary_join(
                pa.ListArray.from_arrays(
                    clause_codes.offsets, words.vocabulary.take(clause_codes.values)
                ),
                " ",
            ),
            score=scores,
        )
        row_offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        logits = (
            model.bias
            + model.length_weight * _length_feature(words)
            + segment_sums(scores, row_offsets)
        )
        return to_struct_array(
            score=_sigmoid(logits),
            clauses=pa.ListArray.from_arrays(row_offsets, matched_clauses),
        )

    return apply_text_udf(score_batch, _PREDICTION_SCHEMA, _tokenize_text())


def _sample_training_docs(
    docs: DataFrame, labels: DataFrame, config: ToxicityTrainingConfig
) -> tuple[DataFrame, float]:
    """Return a tokenized stratified sample and the log-odds correction for unequal downsampling of the classes."""
    doc_labels = labels.select(
        doc_id(), (col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    doc_labels = staged(doc_labels.join(docs.select(doc_id()), "doc_id", "left_semi"))
    class_counts = {True: 0, False: 0} | dict(
        doc_labels.groupBy("toxic").count().collect()
    )
    max_per_class = config.max_rows // 2
    sample_key = xxhash64("doc_id", lit(config.seed))
    toxic, clean = (
        doc_labels.where(col("toxic") == label).orderBy(sample_key).limit(max_per_class)
        for label in class_counts
    )
    sampled_docs = docs.select(doc_id(), "text").join(
        broadcast(toxic.union(clean)), "doc_id"
    )
    sample = (
        sampled_docs.groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
        .select("doc_id", "toxic", _tokenize_text())
    )
    return staged(sample), float(
        np.log(
            max(class_counts[True], max_per_class)
            / max(class_counts[False], max_per_class)
        )
    )


def _select_discriminative_terms(
    sample: DataFrame, class_counts: dict[bool, int], config: ToxicityTrainingConfig
) -> list[str]:
    """Return the top terms that are overrepresented in toxic documents, ranked by G statistic."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            words = split_words(batch["text"])
            forms, word_indices = _expand_word_forms(words.vocabulary)
            terms = forms.dictionary_encode()
            occurrences = (
                pa.table({"word": words.codes, "row": words.rows})
                .group_by(["word", "row"])
                .aggregate([])
            )
            occurrences = occurrences.join(
                pa.table({"word": word_indices, "term": terms.indices}),
                "word",
                join_type="inner",
            )
            term_indices, rows = (
                column.to_numpy()
                for column in occurrences.group_by(["term", "row"])
                .aggregate([])
                .columns
            )
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[rows]
            counts = (
                np.bincount(term_indices[mask], minlength=len(terms.dictionary))
                for mask in (is_toxic, ~is_toxic)
            )
            yield pa.record_batch(
                [terms.dictionary, *counts], ["term", "toxic", "clean"]
            )

    def log_likelihood(toxic: Column, clean: Column) -> Column:
        return sum(
            when(count > 0, count * log(count / (toxic + clean))).otherwise(0.0)
            for count in (toxic, clean)
        )

    counts = sample.mapInArrow(
        count_doc_frequencies, "term string, toxic bigint, clean bigint"
    )
    totals = counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic = col("toxic")
    clean = col("clean")
    total_toxic = lit(class_counts[True])
    total_clean = lit(class_counts[False])
    split_log_likelihood = log_likelihood(toxic, clean) + log_likelihood(
        total_toxic - toxic, total_clean - clean
    )
    g_statistic = 2 * (split_log_likelihood - log_likelihood(total_toxic, total_clean))
    candidates = totals.where(
        (toxic / total_toxic > 4 * clean / total_clean)
        & (g_statistic >= config.min_evidence)
    )
    return [
        row.term
        for row in candidates.orderBy(g_statistic.desc(), "term")
        .limit(config.max_terms)
        .collect()
    ]


def _fit_logistic_regression(
    table: pa.Table,
    prior: np.ndarray,
    l1_penalty: float,
    num_epochs: int = 40,
    l2_penalty: float = 0.1,
) -> list[float]:
    """Fit a logistic regression by coordinate descent and return the term weights, bias and length weight.

    Term weights are constrained to be non-negative, and a weak L2 penalty shrinks all weights towards their
    untrained values.
    """
    entries = table["entries"].combine_chunks()
    terms, values = (column.to_numpy() for column in entries.flatten().flatten())
    rows = pc.list_parent_indices(entries).to_numpy()
    all_rows = np.arange(len(table))
    indices_by_term = np.split(
        np.argsort(terms, kind="stable"),
        np.cumsum(np.bincount(terms, minlength=len(prior)))[:-1],
    )
    columns = [(rows[indices], values[indices]) for indices in indices_by_term]
    columns += [(all_rows, np.ones(len(table))), (all_rows, table["length"].to_numpy())]
    labels = table["toxic"].to_numpy()
    initial_weights = np.append(prior, [SEED_BIAS, 0.0])
    weights = initial_weights.copy()
    logits = SEED_BIAS + np.bincount(rows, values * prior[terms], len(table))
    update_order = [
        len(prior),
        len(prior) + 1,
        *(
            term
            for term, indices in enumerate(indices_by_term)
            if values[indices].any()
        ),
    ]
    for index in update_order * num_epochs:
        feature_rows, feature = columns[index]
        probs = _sigmoid(logits[feature_rows])
        is_term = index < len(prior)
        gradient = (
            feature @ (labels[feature_rows] - probs)
            - l2_penalty * (weights[index] - initial_weights[index])
            - l1_penalty * is_term
        )
        step = np.clip(gradient / (feature**2 @ (probs * (1 - probs)) + 1), -0.5, 0.5)
        step = max(step, -weights[index]) if is_term else step
        weights[index] += step
        logits[feature_rows] += step * feature
    return weights.tolist()


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
