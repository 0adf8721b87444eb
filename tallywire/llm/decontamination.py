"""Detect benchmark contamination in documents, using only built-in Spark functions.

Documents are split into item-sized sliding windows, each fingerprinted with a SimHash of its words. A multi-index
lookup (Norouzi et al., 2012) finds every item window within a Hamming radius. The candidate passage around each
hit is then scored against the whole item by shingle overlap.

Item lengths are rounded down to a few window sizes, and windows on both sides have a stride of one word. A small
edit can still move all of an item's windows outside the radius, so passages that start with one of its shingles
are scored too. This guarantees that every passage meeting the similarity threshold is found.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations, count
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_intersect,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    log1p,
    max_by,
    md5,
    pmod,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
)

from tallywire.llm.corpus import (
    doc_id,
    to_keyed_rows,
    row_key,
    shingles,
    staged,
    sanitized_text,
)
from tallywire.session import overridden

# Sizes are odd to avoid ties in the per-bit majority vote.
WINDOW_SIZES = (1, 3, 5, 7, 11, 15, 23, 31, 47)
_LEAKS_SCHEMA = "array<struct<item_id:bigint,similarity:double,start:int>>"


@dataclass(frozen=True)
class LeakSearchConfig:
    """Similarity threshold and fingerprint index settings.

    A fingerprint is split into ``blocks`` blocks (a divisor of 64 greater than one). Two fingerprints within
    ``radius`` differ by at most ``radius // blocks`` bits in some block. At most ``index_rows`` rows are
    broadcast; a larger index is split into shards of that size, each requiring one pass over the documents.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 7
    blocks: int = 4
    index_rows: int = 2_000_000


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return ``row_key``, ``doc_id`` and ``leaks`` (structs of ``item_id``, ``similarity``, ``start``) per row.

    Words are case-insensitive runs of letters and digits, and ``start`` is a word offset. ``similarity`` is the
    fraction of the item's shingle weight contained in the best passage, which is up to 1.5 times the item's
    length. Shingles are weighted by inverse item frequency, so a common preamble alone is not a leak.

    An item shorter than a shingle is treated as one shingle and matches wherever its words occur consecutively.
    Documents and items without words never match. Null ids on either side are preserved, items are deduplicated,
    and duplicate document rows each get a result. Other columns are ignored. An empty benchmark produces no
    leaks, and empty ``docs`` produces empty output.
    """
    items = staged(_deduplicate_items(benchmark, config))
    weighted_items = staged(_build_weighted_shingles(items, config))
    # Items shorter than a shingle can only match in full, which the shingle lookup already covers.
    long_items = items.where(col("length") >= config.shingle_words)
    # Constraint propagation through the adder layers would take exponential time and infer nothing useful.
    with overridden(
        docs.sparkSession, {"spark.sql.constraintPropagation.enabled": "false"}
    ):
        hits = staged(_find_shingle_hits(docs, weighted_items, config))
        # A document that shares no shingle with any item has zero similarity, regardless of its fingerprints.
        candidate_docs = docs.select(row_key(), "text").join(
            staged(hits.select("row_key").distinct()), "row_key", "left_semi"
        )
        passages = staged(
            _find_candidate_passages(staged(candidate_docs), long_items, config)
        )
    matched_weight = aggregate(
        "weighted",
        lit(0.0),
        lambda acc, tier: acc
        + tier["weight"] * F.size(array_intersect(tier["shingles"], "shingles")),
    )
    scored = (
        passages.withColumn("shingles", shingles(col("passage"), config.shingle_words))
        .join(weighted_items, "item")
        .unionByName(
            _find_overlapping_passages(hits, weighted_items, config),
            allowMissingColumns=True,
        )
        .withColumn("similarity", F.round(matched_weight / col("total"), 9))
        .select("row_key", "similarity", "start", explode("item_ids").alias("item_id"))
    )
    best_start = max_by("start", struct("similarity", -col("start")))
    best_matches = (
        scored.groupBy("row_key", "item_id")
        .agg(F.max("similarity").alias("similarity"), best_start.alias("start"))
        .where(col("similarity") >= config.min_similarity)
    )
    sorted_leaks = sort_array(collect_list(struct("item_id", "similarity", "start")))
    leaks = best_matches.groupBy("row_key").agg(sorted_leaks.alias("leaks"))
    joined = docs.select(row_key(), doc_id()).join(leaks, "row_key", "left")
    return joined.withColumn("leaks", coalesce("leaks", array().cast(_LEAKS_SCHEMA)))


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop the rows of ``docs`` in which :func:`find_leaks` finds a benchmark item, preserving all columns."""
    contaminated_keys = staged(
        find_leaks(docs, benchmark, config)
        .where(F.size("leaks") > 0)
        .select("row_key")
        .distinct()
    )
    return (
        to_keyed_rows(docs)
        .join(contaminated_keys, "row_key", "left_anti")
        .select("doc.*")
    )


def with_fingerprints(windows: DataFrame, max_size: int) -> DataFrame:
    """Add a SimHash ``fingerprint``: the bitwise majority of ``size`` word ``hashes`` starting at ``offset``.

    All 64 bit positions are counted in parallel by a bit-sliced tree of full adders. Each layer is a separate
    projection, so its results are computed once and the whole tree stays in generated code.
    """
    input_cols = windows.columns
    aliases = (f"sum_{index}" for index in count())
    # Pad shorter windows with equal numbers of all-zero and all-one hashes. Non-nullable votes
    # also keep the generated method small enough for the JVM to compile it.
    votes = [
        coalesce(
            when(col("size") > k, col("hashes")[col("offset") + k]),
            lit(-(k % 2)).cast("bigint"),
        )
        for k in range(max_size)
    ]
    bit_planes = [votes] + [[] for _ in range(1, max_size.bit_length())]
    while any(len(addends) > 1 for addends in bit_planes):
        layer = [
            {next(aliases): addend for addend in addends}
            for addends in _apply_adder_layer(bit_planes)
        ]
        windows = windows.select(
            *input_cols,
            *(addend.alias(name) for plane in layer for name, addend in plane.items()),
        )
        bit_planes = [[col(name) for name in plane] for plane in layer]
    majority = lit(-1).cast("bigint")
    for bit, (plane,) in enumerate(bit_planes):
        majority = (
            plane.bitwiseAND(majority)
            if (max_size + 1) // 2 >> bit & 1
            else plane.bitwiseOR(majority)
        )
    return windows.select(*input_cols, majority.alias("fingerprint"))


def join_within_radius(
    windows: DataFrame, indexed_windows: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Join ``windows`` to ``indexed_windows`` of equal ``size`` whose ``fingerprint`` is within the Hamming radius.

    ``indexed_windows`` is expanded with the bit-flip variants of each block and broadcast, so the caller must
    bound its size. A pair is returned once per matching block.
    """
    block_bits = 64 // config.blocks
    block_keys = (
        shiftrightunsigned("fingerprint", block * block_bits).bitwiseAND(
            (1 << block_bits) - 1
        )
        + shiftleft(col("size").cast("bigint") * config.blocks + block, block_bits)
        for block in range(config.blocks)
    )
    join_key = explode(array(*block_keys))
    index = (
        indexed_windows.withColumn("key", join_key)
        .withColumn(
            "flips", explode(lit(_bit_flip_masks(config)).cast("array<bigint>"))
        )
        .withColumn("key", col("key").bitwiseXOR(col("flips")))
        .withColumnRenamed("fingerprint", "indexed")
        .drop("flips", "size")
    )
    candidates = windows.withColumn("key", join_key).join(broadcast(index), "key")
    return candidates.where(
        bit_count(col("fingerprint").bitwiseXOR(col("indexed"))) <= config.radius
    )


def _apply_adder_layer(bit_planes: list[list[Column]]) -> list[list[Column]]:
    """Apply one layer of carry-save adders. ``bit_planes[k]`` holds addends whose bits each have weight 2**k."""
    next_planes: list[list[Column]] = [[] for _ in range(len(bit_planes) + 1)]
    for bit, addends in enumerate(bit_planes):
        triples_end = len(addends) // 3 * 3
        for a, b, c in zip(
            addends[0:triples_end:3], addends[1:triples_end:3], addends[2:triples_end:3]
        ):
            next_planes[bit].append(a.bitwiseXOR(b).bitwiseXOR(c))
            next_planes[bit + 1].append(
                a.bitwiseAND(b).bitwiseOR(a.bitwiseXOR(b).bitwiseAND(c))
            )
        if len(addends) == 2 and all(
            len(lower_plane) == 1 for lower_plane in bit_planes[:bit]
        ):
            next_planes[bit].append(addends[0].bitwiseXOR(addends[1]))
            next_planes[bit + 1].append(addends[0].bitwiseAND(addends[1]))
        else:
            next_planes[bit] += addends[triples_end:]
    return next_planes[:-1]


def _bit_flip_masks(config: LeakSearchConfig) -> list[int]:
    bits = range(64 // config.blocks)
    max_flips = config.radius // config.blocks
    return [
        sum(1 << bit for bit in flipped)
        for num_flips in range(max_flips + 1)
        for flipped in combinations(bits, num_flips)
    ]


def _passage_margin() -> Column:
    return (col("length") / 4).cast("int")


def _shingle_size(config: LeakSearchConfig) -> Column:
    return least("length", lit(config.shingle_words))


def _explode_windows(df: DataFrame, sizes: list[int]) -> DataFrame:
    """Return one row per sliding window over ``words``, identified by its ``size`` and ``offset``."""
    max_offset = F.size("words") - col("size")
    with_size = df.withColumn("size", explode(lit(sizes).cast("array<int>")))
    return with_size.withColumn(
        "offset", explode(when(max_offset >= 0, sequence(lit(0), max_offset)))
    )


def _extract_words() -> Column:
    return regexp_extract_all(
        upper(sanitized_text()), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    ).alias("words")


def _with_word_hashes(df: DataFrame) -> DataFrame:
    return df.withColumn("hashes", transform("words", lambda word: xxhash64(word)))


def _deduplicate_items(benchmark: DataFrame, config: LeakSearchConfig) -> DataFrame:
    """Deduplicate items by word sequence and assign each the largest window size that fits."""
    tokenized = benchmark.select(
        col("item_id").cast("bigint"), _extract_words()
    ).distinct()
    length = F.size("words")
    size = coalesce(*(when(length >= size, size) for size in reversed(WINDOW_SIZES)))
    items = tokenized.groupBy("words").agg(
        collect_list(struct("item_id"))["item_id"].alias("item_ids")
    )
    return items.where(length > 0).withColumns(
        {"item": unhex(md5(concat_ws(" ", "words"))), "length": length, "size": size}
    )


def _build_weighted_shingles(items: DataFrame, config: LeakSearchConfig) -> DataFrame:
    """Group each item's distinct shingles into tiers by inverse item frequency and compute their ``total`` weight."""
    shingle_array = array_distinct(shingles(col("words"), config.shingle_words))
    shingle_array = when(
        col("length") < config.shingle_words, array(concat_ws(" ", "words"))
    ).otherwise(shingle_array)
    item_shingles = items.select("item", explode(shingle_array).alias("shingle"))
    weights = item_shingles.groupBy("shingle").agg(
        log1p(items.count() / F.count("*")).alias("weight")
    )
    tiers = (
        item_shingles.join(weights, "shingle")
        .groupBy("item", "weight")
        .agg(collect_list("shingle").alias("shingles"))
    )
    weighted_items = tiers.groupBy("item").agg(
        collect_list(struct("weight", "shingles")).alias("weighted"),
        F.sum(col("weight") * F.size("shingles")).alias("total"),
    )
    return weighted_items.join(items.select("item", "item_ids", "length"), "item")


def _find_shingle_hits(
    docs: DataFrame, weighted_items: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Find every ``offset`` at which a document contains a ``shingle`` from any item."""
    shingle_index = staged(
        weighted_items.select(
            explode(flatten("weighted.shingles")).alias("shingle")
        ).distinct()
    )
    shingle = concat_ws(" ", F.slice("words", col("offset") + 1, col("size")))
    sizes = [
        size
        for (size,) in weighted_items.select(_shingle_size(config)).distinct().collect()
    ]
    windows = _explode_windows(docs.select(row_key(), _extract_words()), sizes)
    doc_shingles = windows.select("row_key", "offset", shingle.alias("shingle"))

    num_shards = max(ceil(shingle_index.count() / config.index_rows), 1)
    shard_id = pmod(xxhash64("shingle"), lit(num_shards))
    shard_hits = (
        doc_shingles.join(broadcast(shingle_index.where(shard_id == shard)), "shingle")
        for shard in range(num_shards)
    )
    return reduce(DataFrame.union, shard_hits)


def _find_overlapping_passages(
    hits: DataFrame, weighted_items: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Join each item to the passages that start with one of its shingles, listing the matched ``shingles``.

    Any other passage contains no more of the item than the one starting at its first matching shingle.
    """

    def can_reach_threshold(tier: Column) -> Column:
        eligible_tiers = F.filter(
            "weighted", lambda other: other["weight"] <= tier["weight"]
        )
        upper_bound = aggregate(
            eligible_tiers,
            lit(0.0),
            lambda acc, other: acc + other["weight"] * F.size(other["shingles"]),
        )
        return F.round(upper_bound / col("total"), 9) >= config.min_similarity

    # Prefix filtering: common shingles alone cannot reach the threshold, so a preamble yields no candidate pairs.
    prefix_shingles = explode(
        flatten(F.filter("weighted", can_reach_threshold)["shingles"])
    ).alias("shingle")
    candidate_pairs = (
        hits.join(weighted_items.select("item", prefix_shingles), "shingle")
        .select("row_key", "item")
        .distinct()
    )
    doc_hits = hits.groupBy("row_key").agg(
        sort_array(collect_set(struct("offset", "shingle"))).alias("hits")
    )
    item_hits = F.filter(
        "hits", lambda hit: array_contains(flatten("weighted.shingles"), hit["shingle"])
    )
    passage_length = col("length") + 2 * _passage_margin()

    def build_passage(first_hit: Column, index: Column) -> Column:
        max_offset = first_hit["offset"] + passage_length - _shingle_size(config)
        passage_hits = F.filter(
            F.slice("hits", index + 1, passage_length),
            lambda hit: hit["offset"] <= max_offset,
        )
        return struct(
            first_hit["offset"].alias("start"),
            passage_hits["shingle"].alias("shingles"),
        )

    joined = (
        candidate_pairs.join(doc_hits, "row_key")
        .join(weighted_items, "item")
        .withColumn("hits", item_hits)
    )
    return joined.select(
        "row_key", *weighted_items.columns, inline(transform("hits", build_passage))
    )


def _find_candidate_passages(
    docs: DataFrame, items: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Find candidate passages for each ``item`` by SimHash lookup, with a margin for inserted words."""
    offsets = explode(sequence(lit(0), col("length") - col("size")))
    window_counts = (
        items.groupBy("size")
        .agg(F.sum(col("length") - col("size") + 1).alias("windows"))
        .collect()
    )
    max_size = max((row.size for row in window_counts), default=1)
    item_windows = with_fingerprints(
        _with_word_hashes(items).withColumn("offset", offsets), max_size
    )
    indexed_windows = staged(
        item_windows.select(
            "item", "length", "size", "fingerprint", col("offset").alias("inset")
        )
    )

    windows = _explode_windows(
        _with_word_hashes(docs.select("row_key", _extract_words())),
        [row.size for row in window_counts],
    )
    windows = with_fingerprints(windows, max_size)

    index_rows = (
        sum(row.windows for row in window_counts)
        * config.blocks
        * len(_bit_flip_masks(config))
    )
    num_shards = max(ceil(index_rows / config.index_rows), 1)
    shard_id = pmod(xxhash64("item", "inset"), lit(num_shards))
    start = greatest(col("offset") - col("inset"), lit(0))
    margin = _passage_margin()
    passage = F.slice(
        "words", greatest(start - margin, lit(0)) + 1, col("length") + 2 * margin
    )
    shard_passages = (
        join_within_radius(
            windows, indexed_windows.where(shard_id == shard), config
        ).select("row_key", "item", start.alias("start"), passage.alias("passage"))
        for shard in range(num_shards)
    )
    return reduce(DataFrame.union, shard_passages).distinct()
