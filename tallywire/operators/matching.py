"""One-to-one FIFO matching of requests and responses, without generating candidate pairs."""

from collections.abc import Sequence
from datetime import timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, greatest, least, lit, when

from tallywire.functions.clock import shift_time
from tallywire.operators.recurrences import prefix_scan
from tallywire.operators.skew import repartition_by_keys
from tallywire.operators.timeline import Timeline, count

# Tie-break order at equal timestamps: enqueue requests, then match responses, then expire requests.
_ASKS, _ANSWERS, _GIVES_UP = range(3)
_UNBOUNDED = 2**62


def match_fifo(df: DataFrame, keys: Sequence[str], timeout: timedelta) -> DataFrame:
    """Deduplicate ``df`` and assign the same ``pair`` ID to each request and its response.

    Requires ``is_answer``, ``event_time`` and ``transaction_id``, which breaks ties. Within ``keys``, each
    request in order matches the first unmatched response from its own time to ``timeout`` later. Every
    unmatched row gets its own ID. Output that spans several tasks is repartitioned by ``keys`` and ``pair``,
    so that grouping by those columns scales by adding tasks rather than enlarging them.

    Matching is modeled as a queue. Let *done* be the number of dequeued requests. A response increments
    *done*, capped at the request count; expiry of the k-th request raises it to at least k. Relative to the
    running response count, both steps just clamp a number to a range, and clamps compose, so the queue can
    be evaluated as a prefix scan.
    """
    is_response = col("is_answer")
    step = col("step")
    event_time = col("event_time")
    steps = when(is_response, array(lit(_ANSWERS))).otherwise(
        array(lit(_ASKS), lit(_GIVES_UP))
    )
    queue_events = df.withColumn("step", explode(steps)).withColumn(
        "event_time",
        when(step == _GIVES_UP, shift_time(event_time, timeout)).otherwise(event_time),
    )
    timeline = Timeline.of(
        queue_events, keys, ["event_time", "step", "transaction_id"], distinct=True
    ).through(
        asked=count(when(step == _ASKS, 1)),
        answered=count(when(step == _ANSWERS, 1)),
        given_up=count(when(step == _GIVES_UP, 1)),
    )
    request_count = col("asked")
    response_count = col("answered")
    queue_state = prefix_scan(
        timeline.with_columns(
            move=request_count + response_count + col("given_up")
        ).refined_by("move"),
        lambda left, right: np.clip(left, right[0], right[1]),
        floor=when(step == _GIVES_UP, col("given_up") - response_count).otherwise(
            -_UNBOUNDED
        ),
        ceiling=when(is_response, request_count - response_count).otherwise(_UNBOUNDED),
    )
    queue_head = response_count + least(
        greatest(lit(0), "floor_before"), "ceiling_before"
    )
    pair_id = (
        when(~is_response, request_count)
        .when(queue_head <= request_count, queue_head)
        .otherwise(-response_count)
    )
    paired = queue_state.where(step != _GIVES_UP).select(
        *df.columns, pair_id.alias("pair")
    )
    return (
        repartition_by_keys(paired, [*keys, "pair"], timeline.tasks)
        if timeline.tasks > 1
        else paired
    )
