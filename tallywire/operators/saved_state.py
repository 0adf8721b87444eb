"""Parse account baselines saved by earlier runs as JSON arrays: ``[count, mean]`` or ``[account, count, mean]``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, rint, size, struct, try_element_at, when

from tallywire.functions.amounts import finite_or_null
from tallywire.functions.payloads import expand_struct, json_number, parse_json_payload

# In both layouts the count and the mean are the last two elements.
_FIELD_POSITIONS = {"count": -2, "mean": -1}
_MAX_COUNT = 10**15


def parse_saved_state(state_df: DataFrame) -> DataFrame:
    """Add ``running_count``, ``running_mean`` and a rejection ``reason``, which is null for valid rows."""
    items, count = col("items"), col("count")
    numeric_fields = [
        json_number(try_element_at(items, lit(index))).alias(name)
        for name, index in _FIELD_POSITIONS.items()
    ]
    valid_count = when(
        count.between(1, _MAX_COUNT) & (count == rint(count)), count.try_cast("long")
    )
    reason = (
        when(items.isNull() | ~size(items).isin(2, 3), "bad_layout")
        .when(col("running_count").isNull(), "bad_count")
        .when(col("running_mean").isNull(), "bad_mean")
    )
    return (
        state_df.select(
            "*",
            expand_struct(
                struct(
                    parse_json_payload("state_tuple", "array<variant>").alias("items")
                )
            ),
        )
        .select("*", expand_struct(struct(*numeric_fields)))
        .withColumns(
            {"running_count": valid_count, "running_mean": finite_or_null("mean")}
        )
        .select(
            *state_df.columns, "running_count", "running_mean", reason.alias("reason")
        )
    )


def get_latest_baselines(parsed_df: DataFrame) -> DataFrame:
    """Return the latest valid state for each account, ignoring any newer invalid records."""
    latest_state = F.max(struct("saved_at", "running_count", "running_mean"))
    return (
        parsed_df.where(col("reason").isNull())
        .groupBy("account_id")
        .agg(
            *(
                latest_state[name].alias(name)
                for name in ("running_count", "running_mean", "saved_at")
            )
        )
    )
