"""Write and read a corpus as Simple-8b encoded token ids.

A token folder holds one ``shards/*.s8b`` file per task and a Parquet ``manifest`` with one row per frame. A
frame stores a few megabytes of whole documents as little-endian 64-bit words: ``MAGIC`` followed by five encoded
sections. These are the document id deltas, null id flags, document lengths, the frame's distinct token ids in
descending frequency order, and each token's rank in that list. Frequent tokens therefore map to small
integers, which pack more densely.

Each task attempt writes a uniquely named file, and Spark commits the manifest last. Readers only open files
listed in the manifest, so they never see orphaned output from a lost executor.
"""

import uuid
import zlib
from collections.abc import Iterator, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, octet_length, struct

from tallywire.llm.arrays import to_binary_array, sizes_to_offsets, rebatch_by_text_size
from tallywire.llm.corpus import doc_id, staged, sanitized_text, with_prefix_sum
from tallywire.llm.simple8b import Packed, decode, encode
from tallywire.llm.tokenization import Encoder, TokenizerConfig
from tallywire.session import get_shuffle_parallelism
from tallywire.storage import folders

MAGIC = b"S8BTOK01"
FRAME_TEXT_BYTES = 1 << 21
SHARD_TEXT_BYTES = 1 << 28
_MANIFEST_SCHEMA = "part int, file string, offset bigint, n_bytes bigint, crc32 bigint, n_docs bigint, n_tokens bigint"


def write_token_files(
    docs: DataFrame,
    path: str,
    config: TokenizerConfig,
    order: Sequence[Column] | None = None,
) -> None:
    """Tokenize each text in full and write the ids to the new folder ``path``, sorted by ``order`` or ``doc_id``.

    Null or empty text encodes to just the end-of-document id. All rows are written, including duplicates. Null
    ids sort last, and ties are broken by the text's CRC-32. Other columns are ignored, and empty input gives an
    empty manifest. Executors must be able to access ``path`` through ``pyarrow.fs``; the tokenizer file is only
    read on the driver.
    """
    spark = docs.sparkSession
    if folders.exists(spark, f"{path}/manifest"):
        raise FileExistsError(f"{path} already holds token files")
    shards_uri = folders.as_uri(spark, folders.create(spark, f"{path}/shards"))
    tokenizer_json = Path(config.tokenizer_file).read_text(encoding="utf-8")

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frame_batches = rebatch_by_text_size(batches, FRAME_TEXT_BYTES)
        if (first_batch := next(frame_batches, None)) is not None:
            yield _write_frames(
                chain([first_batch], frame_batches),
                Encoder(tokenizer_json, config),
                shards_uri,
            )
        pa.default_memory_pool().release_unused()

    order_key = struct(*(order or [col("doc_id").isNull(), doc_id()]))
    texts = docs.select(order_key.alias("place"), doc_id(), sanitized_text())
    # Use a few large shards to improve each task's word cache hit rate.
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_partitions = max(
        spark.sparkContext.defaultParallelism, total_bytes // SHARD_TEXT_BYTES + 1
    )
    sort_keys = ["place", crc32("text")]
    sorted_texts = texts.repartitionByRange(
        num_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys, "text")
    frames = staged(
        sorted_texts.drop("place").mapInArrow(write_shard, _MANIFEST_SCHEMA)
    )
    manifest = with_prefix_sum(
        frames, "start", col("n_tokens"), col("part"), col("offset")
    )
    manifest.write.parquet(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a token folder as one row per document with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the total token count of all preceding documents, and ``ids`` holds little-endian unsigned 32-bit
    integers. The read fails if a frame does not match its checksum.
    """
    shards_uri = folders.as_uri(spark, f"{path}/shards")

    def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, shards_dir = FileSystem.from_uri(shards_uri)
        for frame in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{shards_dir}/{frame['file']}") as shard:
                frame_bytes = shard.read_at(frame["n_bytes"], frame["offset"])
            if (
                not frame_bytes.startswith(MAGIC)
                or zlib.crc32(frame_bytes) != frame["crc32"]
            ):
                raise ValueError(
                    f"{frame['file']} is damaged in the frame at byte {frame['offset']}"
                )
            yield _decode_frame(frame_bytes, frame["start"])

    manifest = spark.read.schema(f"{_MANIFEST_SCHEMA}, start bigint").parquet(
        f"{path}/manifest"
    )
    return manifest.repartitionByRange(
        get_shuffle_parallelism(spark), "start"
    ).mapInArrow(
        read_frames, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _write_frames(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, shards_uri: str
) -> pa.RecordBatch:
    """Write a shard file with one frame per batch and return its manifest rows."""
    partition_id = TaskContext.get().partitionId()
    file_name = f"{partition_id:06d}-{uuid.uuid4().hex}.s8b"
    fs, shards_dir = FileSystem.from_uri(shards_uri)
    manifest_rows = []
    with fs.open_output_stream(f"{shards_dir}/{file_name}") as shard:
        for batch in batches:
            ids, lengths = encoder(batch["text"])
            frame_bytes = _encode_frame(batch["doc_id"], ids, lengths)
            manifest_rows.append(
                {
                    "part": np.int32(partition_id),
                    "file": file_name,
                    "offset": shard.tell(),
                    "n_bytes": len(frame_bytes),
                    "crc32": zlib.crc32(frame_bytes),
                    "n_docs": len(lengths),
                    "n_tokens": len(ids),
                }
            )
            shard.write(frame_bytes)
    return pa.RecordBatch.from_pylist(manifest_rows)


def _encode_frame(doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> bytes:
    token_counts = np.bincount(ids)
    ids_by_frequency = np.argsort(-token_counts, kind="stable")[
        : np.count_nonzero(token_counts)
    ]
    ranks = np.zeros(len(token_counts), np.uint32)
    ranks[ids_by_frequency] = np.arange(len(ids_by_frequency))
    doc_id_deltas = np.diff(doc_ids.fill_null(0).to_numpy(), prepend=0)
    sections = (
        doc_id_deltas,
        doc_ids.is_null().to_numpy(zero_copy_only=False),
        lengths,
        ids_by_frequency,
        ranks[ids],
    )
    return b"".join(
        [MAGIC, *(encode(section).to_words().tobytes() for section in sections)]
    )


def _decode_frame(frame_bytes: bytes, start: int) -> pa.RecordBatch:
    sections = []
    remaining = np.frombuffer(frame_bytes, "<u8", offset=len(MAGIC))
    while len(remaining):
        packed, remaining = Packed.from_words(remaining)
        sections.append(decode(packed).view(np.int64))
    doc_id_deltas, null_flags, lengths, ids_by_frequency, ranks = sections
    offsets = sizes_to_offsets(lengths)
    return pa.record_batch(
        {
            "doc_id": pa.array(np.cumsum(doc_id_deltas), mask=null_flags > 0),
            "start": start + offsets[:-1],
            "n_tokens": lengths,
            "ids": to_binary_array(ids_by_frequency.astype("<u4")[ranks], offsets),
        }
    )
