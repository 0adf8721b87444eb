"""Near-duplicate document detection using the Hamming distance between SimHash fingerprints."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, min_by, struct

from tallywire.llm.arrays import apply_text_udf
from tallywire.llm.components import find_connected_components
from tallywire.llm.corpus import doc_id, to_keyed_rows, row_key, staged, sanitized_text
from tallywire.llm.pigeonhole import find_hamming_pairs

SEED = 42


def fingerprint(shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash. A bit is set if it is set in more than half of the text's XXH64 shingle hashes.

    ASCII letters are lowercased, words are split on ASCII whitespace, and every occurrence of a shingle counts.
    A text with fewer than ``shingle_words`` words is a single shingle. Null or blank texts hash to zero.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        lowercased = pc.ascii_lower(texts).cast(pa.binary()).to_pylist()
        return pa.array(
            [_simhash(text.split(), shingle_words) for text in lowercased], pa.int64()
        )

    return apply_text_udf(compute_fingerprints, "bigint", sanitized_text())


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``row_key``, ``doc_id``, ``fingerprint``, ``component_id`` and ``keeper`` for each row.

    Fingerprints are linked if they differ in at most ``max_distance`` bits. ``component_id`` is the smallest id
    in the connected component, and ``keeper`` is the row key of that canonical document. Fingerprints are
    deduplicated before the search, so exact duplicates add no search cost.

    Texts without words are grouped together. Rows with a null id are linked like any other, but ``component_id``
    is null only if every id in the group is null. Duplicate rows are preserved. Other columns are ignored. Empty
    input returns an empty DataFrame.
    """
    fingerprints_df = staged(
        docs.select(
            row_key(), doc_id(), fingerprint(shingle_words).alias("fingerprint")
        )
    )
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    distinct_df = staged(
        fingerprints_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components_df = find_connected_components(
        find_hamming_pairs(distinct_df.select("fingerprint"), max_distance)
    )

    def with_root(df: DataFrame) -> DataFrame:
        joined_df = df.join(
            components_df.withColumnRenamed("node", "fingerprint"),
            "fingerprint",
            "left",
        )
        return joined_df.withColumn("root", coalesce("root", "fingerprint"))

    canonical_df = staged(
        with_root(distinct_df).groupBy("root").agg(F.min("first").alias("first"))
    )
    return (
        with_root(fingerprints_df)
        .join(canonical_df, "root")
        .select(
            *fingerprints_df.columns,
            col("first.doc_id").alias("component_id"),
            col("first.row_key").alias("keeper")
        )
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, choosing the smallest id and preserving all columns.

    Ties are broken by hash if the texts differ, and by the remaining columns if they are identical.
    """
    groups_df = find_near_duplicate_groups(docs, shingle_words, max_distance)
    canonical_keys_df = staged(
        groups_df.where(col("row_key") == col("keeper")).select("row_key")
    )
    candidates_df = to_keyed_rows(docs).join(canonical_keys_df, "row_key", "left_semi")
    canonical_doc = min_by("doc", col("doc").dropFields("text").cast("string"))
    return (
        candidates_df.groupBy("row_key").agg(canonical_doc.alias("doc")).select("doc.*")
    )


def _simhash(words: list[bytes], shingle_words: int) -> int:
    shingles = zip(*(words[shift:] for shift in range(min(shingle_words, len(words)))))
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, SEED) for shingle in map(b" ".join, shingles)],
        "<u8",
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])
