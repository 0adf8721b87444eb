"""Queries that run each operator on a directory of corpus tables with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    format_string,
    get,
    lit,
    sha2,
    size,
    transform,
)

from tallywire.llm.corpus import read_corpus
from tallywire.llm.credentials import PATTERNS, find_credentials
from tallywire.llm.curriculum import round_robin_recipe, plan_mix
from tallywire.llm.decontamination import find_leaks
from tallywire.llm.language import identify_language, train_language_model
from tallywire.llm.repetition import evaluate_repetition
from tallywire.llm.simhash import find_near_duplicate_groups
from tallywire.llm.suffix_dedup import remove_repeated_strings
from tallywire.llm.token_files import read_token_files, write_token_files
from tallywire.llm.tokenization import TokenizerConfig
from tallywire.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from tallywire.llm.window_dedup import remove_repeated_windows
from tallywire.storage.folders import scratch_folder

# Low-weight sources are sampled mostly early in training, medium-weight ones evenly, and high-weight ones mostly late.
RECIPE = round_robin_recipe([(1, (3, 2, 1)), (2, (1, 1)), (3, (1, 1, 3))])


def default_tokenization(tokenizer_dir: str | None = None) -> TokenizerConfig:
    """Return the config for the lowercasing word tokenizer in ``tokenizer_dir`` or ``$TOKENIZER_DIR`` (EOS id 1)."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return TokenizerConfig(
        os.path.join(directory, "word_bpe_49k.json"), end_id=1, word_by_word=True
    )


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Return each document's start offset, token count and checksum from the token files at ``path``."""
    tokens_df = read_token_files(spark, path)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def packed_token_ids(
    spark: SparkSession, sf_dir: str, path: str | None = None
) -> DataFrame:
    """Write the corpus as token files to ``path`` or a scratch directory and return per-document digests."""
    path = path or scratch_folder(spark, "tokens")
    write_token_files(read_corpus(spark, sf_dir), path, default_tokenization())
    return token_digests(spark, path)


def linked_credentials(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest of the strong pattern matches."""
    strong_kinds = [pattern.kind for pattern in PATTERNS if pattern.strong]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return find_credentials(read_corpus(spark, sf_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        sha2(format_spans(filter_spans(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        size(F.filter("spans", lambda span: size(span["linked"]) > 0))
        .cast("bigint")
        .alias("n_linked"),
    )


def repeated_byte_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 100-byte substrings that occur earlier in the corpus and return per-document removal statistics."""
    return remove_repeated_strings(read_corpus(spark, sf_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's contamination flag, maximum similarity, and matched benchmark items with positions."""
    return find_leaks(
        read_corpus(spark, sf_dir), read_corpus(spark, sf_dir, "benchmark")
    ).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        coalesce(array_max("leaks.similarity"), lit(0.0)).alias("similarity"),
        "leaks",
    )


def curriculum_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampled word count and positions in the training mix, ordered by first position."""
    plan_df = plan_mix(read_corpus(spark, sf_dir), RECIPE, columns=["doc_id"])
    sampled_words = (col("size") * size("positions")).alias("taken")
    report_df = plan_df.select(
        "doc.doc_id", "size", "source_size", "target", sampled_words, "positions"
    )
    return report_df.orderBy(get("positions", 0).asc_nulls_last(), "doc_id")


def repeated_word_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 13-word windows that occur in an earlier document and return per-document removal statistics."""
    deduplicated_df = remove_repeated_windows(read_corpus(spark, sf_dir))
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", sha2("kept", 256).alias("kept_sha256")
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_corpus(spark, sf_dir)
    held_out = _in_fold(1, of=3)
    predictions_df = identify_language(
        docs, train_language_model(docs.where(~held_out))
    )
    return predictions_df.select(
        "doc_id",
        _held_out_flag(held_out),
        col("language").alias("lang_pred"),
        "score",
        "accepted",
    )


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its connected component.

    Fingerprints use three-word shingles and are linked when their Hamming distance is at most 2.
    """
    groups_df = find_near_duplicate_groups(
        read_corpus(spark, sf_dir), shingle_words=3, max_distance=2
    )
    return groups_df.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def fitted_toxicity_model(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> ToxicityModel:
    """Train a toxicity model on ``docs``, holding out a fifth of the labels."""
    return train_toxicity_model(
        docs, read_corpus(spark, sf_dir, "labels").where(~_in_fold(0, of=5))
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability and predicted label at a threshold of 0.5."""
    docs = read_corpus(spark, sf_dir)
    scored_df = score_toxicity(docs, fitted_toxicity_model(spark, docs, sf_dir))
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", _held_out_flag(_in_fold(0, of=5)), "score", predicted
    )


def repetition_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality filters."""
    base_columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    coverage_columns = (
        col("ngram_coverage")[length].alias(f"coverage_{length}_words")
        for length in (3, 5, 10)
    )
    return evaluate_repetition(read_corpus(spark, sf_dir)).select(
        *base_columns, "line_coverage", *coverage_columns
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``, given ``of`` folds in total.

    Returns null for a null id, which excludes the document from both the training and held-out sets.
    """
    return crc32(col("doc_id").cast("string")) % of == fold


def _held_out_flag(held_out: Column) -> Column:
    return coalesce(held_out, lit(False)).alias("held_out")
