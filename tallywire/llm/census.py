"""Distributed counting of 64-bit hashes across a corpus to find the recurring hashes in each text.

With one shuffle row per hash, the row overhead would exceed the hash itself. Tasks therefore pre-aggregate on
the map side, emit one entry per distinct hash, and pack each bucket's entries into one row. This also limits skew:
even a hash found in a third of the corpus adds only one entry per packed batch to its bucket. Entries confirmed
as recurring are flagged ``settled`` and shuffled back in the same packed format, bucketed by owner.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from tallywire.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    find_run_starts,
    splitmix64,
    rebatch_by_text_size,
)
from tallywire.llm.corpus import staged
from tallywire.session import get_shuffle_parallelism

BUCKET_ENTRIES = 1 << 20
PIECE_BYTES = 1 << 19
_PACKED_SCHEMA = "bucket bigint, settled boolean, owners binary, hashes binary"


class HashedParts(NamedTuple):
    """Hashes of text segments. ``routes`` holds the bucketing keys, which must match for identical segments."""

    rows: np.ndarray
    hashes: np.ndarray
    routes: np.ndarray


class HashCounts(NamedTuple):
    """Per-entry statistics: the owner ID, the number of entries sharing its hash, and their minimum owner ID."""

    owners: np.ndarray
    counts: np.ndarray
    first_owners: np.ndarray


def find_recurring_hashes(
    texts: DataFrame,
    hash_parts: Callable[[pa.Array], HashedParts],
    predicate: Callable[[HashCounts], np.ndarray],
    bytes_per_hash: float,
) -> DataFrame:
    """Return the hashes that satisfy ``predicate`` for each ``owner`` in ``texts``, packed into ``recurring``.

    If ``predicate`` is true for an entry within a subset of the entries, it must also be true within the full
    set. It must be true for all but the minimum owner of a hash. The bucket count scales with the corpus, so
    bucket size stays bounded.
    """
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_buckets = max(
        2 * get_shuffle_parallelism(texts.sparkSession),
        int(total_bytes / bytes_per_hash / BUCKET_ENTRIES) + 1,
    )

    def pack_by_owner(owners: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
        return _pack_entries(
            splitmix64(owners) % np.uint64(num_buckets), owners, hashes, settled=True
        )

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for owners, hashes, bucket_keys in _iter_hash_entries(batches, hash_parts):
            hash_counts, unique_indices = _count_hashes(owners, hashes)
            recurring_mask = predicate(hash_counts)
            yield _pack_entries(
                bucket_keys[unique_indices] % np.uint64(num_buckets),
                owners[unique_indices],
                hashes[unique_indices],
                settled=False,
            )
            yield pack_by_owner(owners[recurring_mask], hashes[recurring_mask])

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        owners, hashes = _unpack_entries(bucket.filter(pc.invert(bucket["settled"])))
        recurring_mask = predicate(_count_hashes(owners, hashes)[0])
        recurring_entries = pa.table(
            pack_by_owner(owners[recurring_mask], hashes[recurring_mask])
        )
        return pa.concat_tables(
            [recurring_entries.cast(bucket.schema), bucket.filter(bucket["settled"])]
        )

    def group_by_owner(bucket: pa.Table) -> pa.Table:
        owners, (hashes,) = _group_by_key(*_unpack_entries(bucket))
        return pa.table({"owner": owners, "recurring": hashes})

    packed_df = texts.select("owner", "text").mapInArrow(pre_aggregate, _PACKED_SCHEMA)
    recurring_df = packed_df.groupBy("bucket").applyInArrow(
        aggregate_bucket, _PACKED_SCHEMA
    )
    return staged(
        recurring_df.groupBy("bucket").applyInArrow(
            group_by_owner, "owner bigint, recurring binary"
        )
    )


def is_recurring(
    rows: np.ndarray, hashes: np.ndarray, recurring: pa.Array
) -> np.ndarray:
    """Return a boolean mask of the ``hashes`` that appear in the ``recurring`` column for their row."""
    data, offsets = flatten_bytes(recurring.fill_null(b""))
    recurring_rows = np.repeat(np.arange(len(recurring)), np.diff(offsets) // 8)
    recurring_keys = pa.array(data.view(np.uint64) + splitmix64(recurring_rows))
    return pc.is_in(pa.array(hashes + splitmix64(rows)), recurring_keys).to_numpy(
        zero_copy_only=False
    )


def _iter_hash_entries(
    batches: Iterable[pa.RecordBatch], hash_parts: Callable[[pa.Array], HashedParts]
) -> Iterator[list]:
    """Yield owners, hashes and bucketing keys in batches of about ``BUCKET_ENTRIES`` entries."""
    buffer = []
    for chunk in rebatch_by_text_size(batches, PIECE_BYTES):
        rows, hashes, bucket_keys = hash_parts(chunk["text"])
        buffer.append((chunk["owner"].to_numpy()[rows], hashes, bucket_keys))
        if sum(len(owners) for owners, _, _ in buffer) >= BUCKET_ENTRIES:
            columns, buffer = [np.concatenate(column) for column in zip(*buffer)], []
            yield columns
    if buffer:
        yield [np.concatenate(column) for column in zip(*buffer)]


def _count_hashes(
    owners: np.ndarray, hashes: np.ndarray
) -> tuple[HashCounts, np.ndarray]:
    """Return the hash counts and the sorted indices of one entry per distinct hash, chosen by minimum owner."""
    order = np.argsort(hashes)
    group_starts = find_run_starts(hashes[order])
    group_sizes = np.diff(group_starts, append=len(order))
    group_ids = np.empty(len(order), np.intp)
    group_ids[order] = np.repeat(np.arange(len(group_starts)), group_sizes)
    min_owners = np.minimum.reduceat(owners[order], group_starts)[group_ids]
    candidate_indices = np.flatnonzero(owners == min_owners)
    unique_indices = np.empty(len(group_starts), np.intp)
    unique_indices[group_ids[candidate_indices]] = candidate_indices
    return HashCounts(owners, group_sizes[group_ids], min_owners), np.sort(
        unique_indices
    )


def _group_by_key(
    keys: np.ndarray, *columns: np.ndarray
) -> tuple[np.ndarray, list[pa.Array]]:
    """Return the distinct ``keys`` and each key's values as bytes, preserving value order for better compression."""
    order = np.argsort(keys, kind="stable")
    group_starts = find_run_starts(keys[order])
    offsets = np.append(group_starts, len(order))
    return keys[order[group_starts]].astype(np.int64), [
        to_binary_array(column[order], offsets) for column in columns
    ]


def _pack_entries(
    buckets: np.ndarray, owners: np.ndarray, hashes: np.ndarray, settled: bool
) -> pa.RecordBatch:
    buckets, (owners, hashes) = _group_by_key(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), owners, hashes
    )
    return pa.record_batch(
        {
            "bucket": buckets,
            "settled": np.full(len(buckets), settled),
            "owners": owners,
            "hashes": hashes,
        }
    )


def _unpack_entries(packed: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    owners, hashes = (
        flatten_bytes(packed[name].combine_chunks())[0] for name in ("owners", "hashes")
    )
    return owners.view(np.int64), hashes.view(np.uint64)
