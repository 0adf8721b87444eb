"""Corpus pipeline: filter toxic documents, deduplicate, decontaminate, then mix and tokenize into token files.

Each stage takes the previous stage's output, materialized in shared storage, and a directory of corpus tables
from which it may read ``labels`` and ``benchmark``. Columns outside the ``documents`` schema are dropped. Nulls,
empty texts and duplicate rows are handled as documented by each stage's operator. Empty input gives empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    input_file_block_start,
    input_file_name,
    length,
    monotonically_increasing_id,
)

from tallywire.llm.corpus import DOCUMENT_COLUMNS, read_corpus, staged
from tallywire.llm.curriculum import plan_mix, to_training_order
from tallywire.llm.decontamination import drop_leaks
from tallywire.llm.queries import (
    RECIPE,
    default_tokenization,
    fitted_toxicity_model,
    token_digests,
)
from tallywire.llm.simhash import drop_near_duplicates
from tallywire.llm.token_files import write_token_files
from tallywire.llm.toxicity import drop_toxic
from tallywire.storage.folders import scratch_folder


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5. Null and empty texts are kept."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return drop_toxic(docs, fitted_toxicity_model(spark, docs, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of SimHashes within Hamming distance 2. All texts without words form one cluster."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=3, max_distance=2
    )


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_leaks(
        docs.select(*DOCUMENT_COLUMNS), read_corpus(spark, sf_dir, "benchmark")
    )


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training order, sampled according to the data mix. Texts without words are excluded."""
    return to_training_order(plan_mix(docs, RECIPE, columns=DOCUMENT_COLUMNS)).select(
        *DOCUMENT_COLUMNS
    )


def tokenized(
    spark: SparkSession, docs: DataFrame, sf_dir: str, path: str | None = None
) -> DataFrame:
    """Write token files to ``path`` or a scratch directory; return each document's position, length and checksum.

    Token IDs are written in the storage order of ``docs`` to preserve the curriculum order.
    """
    path = path or scratch_folder(spark, "tokens")
    # Part files are numbered, so sort by name length first to get numeric order.
    file_name = input_file_name()
    storage_order = [
        length(file_name),
        file_name,
        input_file_block_start(),
        monotonically_increasing_id(),
    ]
    write_token_files(docs, path, default_tokenization(), storage_order)
    return token_digests(spark, path)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_leaks),
    ("mixing", mixed),
    ("token_ids", tokenized),
]


def run(spark: SparkSession, sf_dir: str, path: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing token files to ``path`` (default: a scratch directory)."""
    docs = read_corpus(spark, sf_dir)
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        docs = staged(stage(spark, docs, sf_dir))
    return (
        final_stage(spark, docs, sf_dir, path)
        if path
        else final_stage(spark, docs, sf_dir)
    )
