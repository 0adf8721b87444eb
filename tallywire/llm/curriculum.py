"""Mix data sources according to target weights that vary during training.

A source's weight sets its share of the whole run, and its schedule sets its sampling rate over time. The
schedule's integral is the source's cumulative demand in words. Its documents are concatenated in seeded random
order, once per epoch, and each is assigned the position at which cumulative demand reaches its midpoint.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    element_at,
    explode,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    shiftright,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tallywire.llm.corpus import WORD_PATTERN, staged, sanitized_text, with_prefix_sum
from tallywire.session import get_shuffle_parallelism

# Adds ``weight`` and ``schedule`` to a DataFrame of ``source`` and ``source_size``. A schedule is an array of two
# or more relative rates, not all zero, evenly spaced over the run and linearly interpolated.
Recipe = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class TrainingBudget:
    """A budget of ``share`` times the corpus word count, with at most ``max_epochs`` passes over any source."""

    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0


def round_robin_recipe(tiers: Sequence[tuple[float, Sequence[float]]]) -> Recipe:
    """Build a recipe assigning ``(weight, schedule)`` tiers round-robin to sources in code point order, nulls last."""

    def assign_tiers(sources: DataFrame) -> DataFrame:
        tier_array = array(
            *(_build_tier(weight, schedule) for weight, schedule in tiers)
        )
        ranked = with_prefix_sum(
            sources, "rank", lit(1), col("source").asc_nulls_last()
        )
        tier = tier_array[(col("rank") % len(tiers)).cast("int")]
        return ranked.withColumns(
            {"weight": tier["weight"], "schedule": tier["schedule"]}
        )

    return assign_tiers


def plan_mix(
    docs: DataFrame,
    recipe: Recipe,
    budget: TrainingBudget = TrainingBudget(),
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Return ``doc`` (a struct of ``columns``), ``size``, ``source_size``, ``target`` and ``positions`` per row.

    Sizes are word counts. ``positions`` holds a value from 0 to 1 for each time the document is sampled, so each
    source meets its target to within half a document. Any shortfall is redistributed among the other sources.

    A null source is treated as a regular source. Sources that the recipe omits or gives zero weight are never
    sampled, nor is null or blank text. Duplicate rows and rows with null or duplicate ids count as separate
    documents. The result is deterministic, and empty input produces empty output.
    """
    sort_key = xxhash64("doc_id", "text", lit(budget.seed))
    sized_docs = docs.select(
        struct(*columns).alias("doc"),
        struct(col("source").alias("source")).alias("origin"),
        regexp_count(sanitized_text(), lit(WORD_PATTERN)).cast("bigint").alias("size"),
        shiftright(
            shiftright(sort_key, 32) * get_shuffle_parallelism(docs.sparkSession), 32
        ).alias("slice"),
        sort_key.alias("turn"),
    )
    # Split each source into one sort key range per task to avoid sorting a large source in a single partition.
    slice_sizes = staged(
        sized_docs.groupBy("origin", "slice").agg(F.sum("size").alias("size"))
    )
    sources = staged(
        slice_sizes.groupBy("origin.source").agg(F.sum("size").alias("source_size"))
    )
    targets = _with_targets(_with_recipe(sources, recipe), budget)
    slice_offsets = slice_sizes.select(
        "origin", "slice", _preceding_word_count(["origin"], "slice").alias("carried")
    )
    with_offsets = sized_docs.withColumn(
        "before", _preceding_word_count(["origin", "slice"], "turn")
    ).join(staged(slice_offsets.join(targets, "origin")), ["origin", "slice"])

    midpoint = col("carried") + col("before") + col("size") / 2
    midpoints = array(
        *(midpoint + epoch * col("source_size") for epoch in range(budget.max_epochs))
    )
    sampled_midpoints = F.filter(
        midpoints, lambda demand: (demand < col("target")) & (col("size") > 0)
    )
    positions = transform(
        sampled_midpoints,
        lambda demand: _invert_cumulative_demand(demand / col("target")),
    )
    return with_offsets.select(
        "doc", "size", "source_size", "target", positions.alias("positions")
    )


def to_training_order(plan: DataFrame) -> DataFrame:
    """Explode a plan to one row per sample, globally sorted by ``position``. Overwrites any column of that name."""
    samples = plan.select("doc", explode("positions").alias("position"))
    with_position = samples.select(
        col("doc").withField("position", col("position")).alias("doc")
    )
    tiebreakers = [
        name
        for name in ("source", "doc_id")
        if name in plan.schema["doc"].dataType.names
    ]
    return with_position.select("doc.*").orderBy("position", *tiebreakers)


def _build_tier(weight: float, schedule: Sequence[float]) -> Column:
    if weight < 0 or len(schedule) < 2 or min(schedule) < 0 or not any(schedule):
        raise ValueError(
            "a tier needs a weight and two or more rates, none negative and not all zero"
        )
    return struct(
        lit(float(weight)).alias("weight"),
        lit([float(rate) for rate in schedule]).alias("schedule"),
    )


def _preceding_word_count(partition_by: list[str], order_by: str) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("size").over(window) - col("size")


def _with_recipe(sources: DataFrame, recipe: Recipe) -> DataFrame:
    """Add each source's weight, its schedule and the schedule's cumulative ``integral`` at each knot."""
    source_key = struct("source").alias("origin")
    rates = col("schedule")
    integral = aggregate(
        sequence(lit(1), size(rates) - 1),
        array(lit(0.0)),
        lambda areas, knot: array_append(
            areas, areas[knot - 1] + (rates[knot - 1] + rates[knot]) / 2
        ),
    )
    schedules = recipe(sources).select(
        source_key, col("weight").cast("double"), "schedule", integral.alias("integral")
    )
    return staged(
        sources.select(source_key, "source_size")
        .join(schedules, "origin", "left")
        .fillna({"weight": 0.0})
    )


def _with_targets(sources: DataFrame, budget: TrainingBudget) -> DataFrame:
    """Add ``target`` word counts by water-filling, so the remaining sources cover the shortfall of exhausted ones."""
    weight = col("weight")
    capacity = col("source_size") * float(budget.max_epochs)
    words_per_weight = 0.0
    while True:
        is_exhausted = weight * words_per_weight >= capacity
        remaining_budget = F.sum("source_size") * budget.share - F.sum(
            when(is_exhausted, capacity).otherwise(0.0)
        )
        next_words_per_weight = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_exhausted, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", least(weight * words_per_weight, capacity)
            )
        words_per_weight = next_words_per_weight


def _invert_cumulative_demand(fraction: Column) -> Column:
    """Solve for the position where a source's piecewise quadratic demand reaches ``fraction`` of its target."""
    rates = col("schedule")
    integral = col("integral")
    area = fraction * element_at(integral, -1)
    segment = size(F.filter(integral, lambda knot_area: knot_area < area)) - 1
    rate = rates[segment]
    slope = rates[segment + 1] - rates[segment]
    remaining_area = area - integral[segment]
    offset = (
        2
        * remaining_area
        / (rate + sqrt(greatest(rate * rate + 2 * slope * remaining_area, lit(0.0))))
    )
    return (segment + offset) / (size(rates) - 1)
