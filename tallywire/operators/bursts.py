"""Gap-based sessionization of rows into bursts."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from tallywire.functions.clock import elapsed_micros, to_micros
from tallywire.operators.timeline import Timeline, count, running_max

CONTINUES_BURST = "_continues_burst"


def with_burst_start(
    timeline: Timeline,
    time_col: str,
    max_gap: timedelta,
    output_col: str,
    start_value: Column | None = None,
) -> Timeline:
    """Add ``output_col``, the start time of each row's burst. A gap longer than ``max_gap`` starts a new burst.

    The timeline must be ordered by ``time_col``. Pass ``start_value`` to forward-fill a different value from
    each burst's first row; it must increase from burst to burst. ``CONTINUES_BURST`` marks the other rows.
    """
    continues_burst = elapsed_micros("_previous_time", time_col) <= to_micros(max_gap)
    burst_start = when(continues_burst, None).otherwise(
        col(time_col) if start_value is None else start_value
    )
    # Only one of several tied rows starts the burst, so add a tiebreaker to keep it first in later steps.
    ordered_timeline = timeline.before(
        _previous_time=running_max(time_col), _burst_place=count()
    ).refined_by("_burst_place")
    return ordered_timeline.with_columns(**{CONTINUES_BURST: continues_burst}).through(
        **{output_col: running_max(burst_start)}
    )
