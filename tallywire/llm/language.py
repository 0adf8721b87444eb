"""Language identification using averaged hashed subword embeddings (Joulin et al., 2017)."""

from dataclasses import dataclass, replace
from itertools import product
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from tallywire.llm.arrays import (
    HASH_BASE,
    sizes_to_offsets,
    apply_text_udf,
    concat_ranges,
    splitmix64,
    segment_sums,
    split_words,
    to_struct_array,
)
from tallywire.llm.corpus import doc_id, staged, sanitized_text

UNDETERMINED = "und"
MAX_SUBWORD_LENGTH = 4
_BATCH_SIZE = 32


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Training settings for the language classifier.

    At most ``max_rows`` labelled rows are sampled, with an equal quota per language. A fifth of them is held out
    to calibrate the confidence scores and find the lowest threshold that achieves ``precision``.

    Sampled texts are not truncated and must all fit in memory. Each text is split into consecutive chunks of
    ``max(excerpt_sizes)`` characters. A random excerpt of every other size is also taken from each chunk, so the
    model and its calibration work on short texts too. Training runs for at least ``steps`` batches, or more if
    needed to cover every training excerpt.
    """

    max_rows: int = 3000
    bucket_bits: int = 17
    dimensions: int = 16
    steps: int = 1200
    learning_rate: float = 0.8
    precision: float = 0.99
    seed: int = 0
    excerpt_sizes: tuple[int, ...] = (4, 8, 16, 32, 96, 384)


@dataclass(frozen=True)
class LanguageModel:
    """Linear softmax classifier over a text's mean subword embedding.

    Logits are scaled by ``sharpness * n / (n + half_trust)``, where ``n`` is the subword count. A prediction is
    accepted if its probability is at least ``threshold``.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    half_trust: float = 0.0
    threshold: float = 0.5


def train_language_model(
    labelled_df: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageModel:
    """Train a language classifier on the ``text`` and ``lang`` columns.

    Rows with a null language or no letters are skipped. If no rows remain, the model has no languages.
    Training is deterministic for the same input rows.
    """
    excerpts = _extract_excerpts(
        _sample_rows(labelled_df, config), config.excerpt_sizes
    )
    languages, labels = np.unique(excerpts["lang"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(config.seed)
    shape = (1 << config.bucket_bits, config.dimensions)
    embeddings = rng.uniform(-1, 1, shape).astype(np.float32) / config.dimensions
    model = LanguageModel(
        tuple(languages),
        embeddings,
        np.zeros((config.dimensions, len(languages)), np.float32),
    )
    if len(languages) < 2:
        return model
    texts = excerpts["text"].combine_chunks()
    doc_hashes = excerpts["draw"].to_numpy()
    held_out = np.zeros(len(texts), bool)
    for label in range(len(languages)):
        held_out |= (labels == label) & np.isin(
            doc_hashes, np.unique(doc_hashes[labels == label])[4::5]
        )
    _run_sgd(model, texts.filter(~held_out), labels[~held_out], config, rng)
    return _calibrate_model(model, texts.filter(held_out), labels[held_out], config)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, the predicted ``language``, its probability as ``score``, and ``accepted`` for each row.

    Null texts and texts without letters get ``und`` with a score of zero, as do all texts if the model has no
    languages. Ties resolve to the first language in code point order. Predictions depend only on the text, so
    null or duplicate ids and duplicate rows are preserved. Other columns are ignored. Empty input returns an
    empty DataFrame.
    """
    if len(model.languages) < len(model.output):
        # Averaging commutes with the linear layer, so fold the layer into the embeddings when that shrinks the table.
        model = replace(
            model,
            embeddings=model.embeddings @ model.output,
            output=np.eye(len(model.languages)),
        )

    def predict_batch(texts: pa.Array) -> pa.Array:
        logits, counts = _compute_logits(model, texts)
        probs = (
            _softmax(logits * _logit_scale(counts, model.sharpness, model.half_trust))
            * (counts > 0)[:, None]
        )
        probs = np.column_stack((np.zeros(len(texts)), probs))
        languages = pa.array([UNDETERMINED, *model.languages]).take(
            probs.argmax(axis=1)
        )
        scores = probs.max(axis=1)
        return to_struct_array(
            language=languages, score=scores, accepted=scores >= model.threshold
        )

    prediction = apply_text_udf(
        predict_batch,
        "language string, score double, accepted boolean",
        sanitized_text(),
    )
    return docs.select(doc_id(), prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def _sample_rows(labelled_df: DataFrame, config: LanguageTrainingConfig) -> pa.Table:
    valid_df = labelled_df.select(
        "lang",
        sanitized_text(),
        xxhash64("doc_id", "text", lit(config.seed)).alias("draw"),
    )
    valid_df = valid_df.where(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    counts_df = staged(valid_df.groupBy("lang").count())
    n_languages = counts_df.count()
    if n_languages > config.max_rows:
        raise ValueError(
            f"{n_languages} languages cannot be learned from {config.max_rows} rows"
        )
    # Estimate each row's random rank within its language from its hash to avoid a sort.
    approx_rank = (col("draw") / 2.0**64 + 0.5) * col("count")
    candidates_df = valid_df.join(broadcast(counts_df), "lang").where(
        approx_rank <= config.max_rows / max(n_languages, 1)
    )
    sample_df = (
        candidates_df.withColumn("place", approx_rank)
        .orderBy("place", "lang", "draw")
        .limit(config.max_rows)
    )
    return sample_df.select("lang", "draw", "text").toArrow()


def _extract_excerpts(sample: pa.Table, sizes: tuple[int, ...]) -> pa.Table:
    """Return one row per excerpt of each ``text``. Excerpts of the largest size cover the entire text."""
    max_size, row_indices, texts = max(sizes), [], []
    for row_index, (doc_hash, text_scalar) in enumerate(
        zip(sample["draw"].to_pylist(), sample["text"])
    ):
        text = text_scalar.as_py()
        rng = np.random.default_rng(doc_hash % 2**64)
        for offset in range(0, len(text), max_size):
            # A short final chunk is extended to full length by overlapping the previous one.
            chunk = (
                text[offset : offset + max_size]
                if offset + max_size <= len(text)
                else text[-max_size:]
            )
            starts = rng.integers([max(len(chunk) - size, 0) + 1 for size in sizes])
            texts += [chunk[start : start + size] for start, size in zip(starts, sizes)]
            row_indices += [row_index] * len(sizes)
    excerpts = sample.drop_columns("text").take(pa.array(row_indices, pa.int64()))
    excerpts = excerpts.append_column("text", pa.array(texts, pa.string()))
    return excerpts.sort_by([(name, "ascending") for name in excerpts.column_names])


def _hash_subwords(
    vocabulary: pa.Array, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of each word's character n-grams as a flat array, with per-word offsets.

    Non-letter characters are treated as word boundaries.
    """
    padded = pc.binary_join_element_wise(" ", pc.utf8_lower(vocabulary), " ", "")
    code_points = np.frombuffer(
        "".join(padded.to_numpy(zero_copy_only=False)).encode("utf-32-le"), "<u4"
    )
    is_letter = np.zeros(code_points.max(initial=0) + 1, bool)
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    is_letter[unique_code_points] = [
        chr(code_point).isalpha() for code_point in unique_code_points
    ]
    letter_mask = np.append(is_letter[code_points], [False] * MAX_SUBWORD_LENGTH)
    char_hashes = splitmix64(
        np.append(code_points, [0] * MAX_SUBWORD_LENGTH) * letter_mask
    )

    size = len(code_points)
    hashes = np.zeros(size, np.uint64)
    within_word = letter_mask[1 : size + 1]
    buckets = np.empty((size, MAX_SUBWORD_LENGTH), np.int32)
    valid = np.empty((size, MAX_SUBWORD_LENGTH), bool)
    for shift in range(MAX_SUBWORD_LENGTH):
        hashes = (hashes + char_hashes[shift : size + shift]) * np.uint64(HASH_BASE)
        buckets[:, shift] = hashes >> np.uint64(65 - n_buckets.bit_length())
        if shift < 2:
            valid[:, shift] = letter_mask[:size] | letter_mask[shift : size + shift]
        else:
            valid[:, shift] = within_word = (
                within_word & letter_mask[shift - 1 : size + shift - 1]
            )
    word_offsets = MAX_SUBWORD_LENGTH * sizes_to_offsets(
        pc.utf8_length(padded).to_numpy()
    )
    return buckets[valid], sizes_to_offsets(segment_sums(valid.ravel(), word_offsets))


def _compute_logits(
    model: LanguageModel, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the logits and subword count for each text. Each distinct word is embedded only once."""
    words = split_words(texts)
    buckets, offsets = _hash_subwords(words.vocabulary, len(model.embeddings))
    counts = words.sum_by_text(np.diff(offsets)[words.codes])
    sums = np.zeros((len(texts), model.embeddings.shape[1]))
    for dimension, values in enumerate(np.ascontiguousarray(model.embeddings.T)):
        sums[:, dimension] = words.sum_by_text(
            segment_sums(values.take(buckets), offsets)[words.codes]
        )
    return sums / counts.clip(1)[:, None] @ model.output, counts


def _make_balanced_batches(
    labels: np.ndarray, steps: int, rng: np.random.Generator
) -> np.ndarray:
    """Return at least ``steps`` batches of row indices that cover every row, oversampled to balance the labels."""
    counts = np.bincount(labels)
    samples_per_label = _BATCH_SIZE * ceil(
        max(counts.max() / _BATCH_SIZE, steps / len(counts))
    )
    rows = [
        np.resize(rng.permutation(np.flatnonzero(labels == label)), samples_per_label)
        for label in range(len(counts))
    ]
    return rng.permutation(np.concatenate(rows)).reshape(-1, _BATCH_SIZE)


def _run_sgd(
    model: LanguageModel,
    texts: pa.Array,
    labels: np.ndarray,
    config: LanguageTrainingConfig,
    rng: np.random.Generator,
) -> None:
    """Train ``model`` in place with mini-batch SGD on cross-entropy, decaying the learning rate linearly to zero."""
    words = split_words(texts)
    buckets, offsets = _hash_subwords(words.vocabulary, len(model.embeddings))
    word_counts = np.diff(words.offsets)
    subword_counts = np.diff(offsets)
    batches = _make_balanced_batches(labels, config.steps, rng)
    for learning_rate, batch in zip(
        np.linspace(config.learning_rate, 0, len(batches), dtype=np.float32), batches
    ):
        codes = words.codes[concat_ranges(words.offsets[batch], word_counts[batch])]
        bucket_ids, columns = np.unique(
            buckets[concat_ranges(offsets[codes], subword_counts[codes])],
            return_inverse=True,
        )
        rows = np.repeat(
            np.repeat(np.arange(_BATCH_SIZE), word_counts[batch]), subword_counts[codes]
        )
        features = np.bincount(
            rows * len(bucket_ids) + columns, minlength=_BATCH_SIZE * len(bucket_ids)
        ).reshape(_BATCH_SIZE, len(bucket_ids))
        features = (features / features.sum(axis=1, keepdims=True).clip(1)).astype(
            np.float32
        )
        hidden = features @ model.embeddings[bucket_ids]
        grad_logits = _softmax(hidden @ model.output)
        grad_logits[np.arange(_BATCH_SIZE), labels[batch]] -= 1
        model.embeddings[bucket_ids] -= learning_rate * (
            features.T @ (grad_logits @ model.output.T)
        )
        model.output[:] -= (
            learning_rate
            * (hidden.T @ grad_logits)
            / np.sqrt(_BATCH_SIZE, dtype=np.float32)
        )


def _calibrate_model(
    model: LanguageModel,
    texts: pa.Array,
    labels: np.ndarray,
    config: LanguageTrainingConfig,
) -> LanguageModel:
    """Grid-search the logit scaling to minimise held-out loss, then choose a threshold for the target precision."""
    precision = config.precision
    logits, counts = _compute_logits(model, texts)
    logits, labels, counts = logits[counts > 0], labels[counts > 0], counts[counts > 0]
    if not len(labels):
        return model

    def log_loss(scaling: tuple[float, float]) -> float:
        return -np.log(
            _softmax(logits * _logit_scale(counts, *scaling))[
                np.arange(len(labels)), labels
            ]
            + 1e-6
        ).mean()

    sharpness, half_saturation = min(
        product(2 ** np.arange(-3, 6, 0.5), (0, 16, 64, 256)), key=log_loss
    )
    scores = _softmax(logits * _logit_scale(counts, sharpness, half_saturation)).max(
        axis=1
    )
    # Tune the threshold on the shortest excerpts. Long ones are rarely misclassified and would mask the errors.
    shortest = np.argsort(counts, kind="stable")[
        : len(counts) // len(config.excerpt_sizes) + 1
    ]
    order = shortest[np.argsort(-scores[shortest], kind="stable")]
    cumulative_correct = np.cumsum(logits.argmax(axis=1)[order] == labels[order])
    threshold = scores[order][
        cumulative_correct >= precision * np.arange(1, len(order) + 1)
    ].min(initial=1.0)
    return replace(
        model,
        sharpness=sharpness,
        half_trust=half_saturation,
        threshold=np.clip(threshold, 0.5, precision),
    )


def _logit_scale(
    counts: np.ndarray, sharpness: float, half_saturation: float
) -> np.ndarray:
    return (sharpness * counts / (counts + half_saturation).clip(1))[:, None]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True, initial=-np.inf))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
