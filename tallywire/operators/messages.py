"""Convert between log messages and typed transactions, validate records and repair dead letters."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    is_valid_utf8,
    length,
    lit,
    schema_of_variant,
    struct,
    timestamp_millis,
    try_variant_get,
    when,
)

from tallywire.functions.amounts import finite_or_null, is_finite
from tallywire.functions.clock import parse_iso_timestamp
from tallywire.functions.payloads import (
    event_json,
    expand_struct,
    json_type,
    parse_json_payload,
)
from tallywire.schemas import EVENT_FIELDS, RAW_EVENT_SCHEMA

_PLAIN_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
_EPOCH_MILLIS_PATTERN = r"\A[0-9]{13}\z"


def _parse_raw_payload() -> Column:
    return parse_json_payload("msg_value", "map<string, variant>")


def _cast_event_fields() -> list[Column]:
    converted = {
        "amount": finite_or_null(),
        "event_time": parse_iso_timestamp(col("event_time")),
    }
    return [converted.get(name, col(name)).alias(name) for name in EVENT_FIELDS]


def decode(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Deserialize each log record into a transaction, passing through the columns in ``keep``.

    Parsing never fails: an invalid field becomes null, and a payload that is not a JSON object gives six nulls.
    """
    parsed = records.select(
        *keep, expand_struct(parse_json_payload("msg_value", RAW_EVENT_SCHEMA))
    )
    return parsed.select(*keep, expand_struct(struct(*_cast_event_fields())))


def encode(transactions: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Serialize each transaction as a message with an account ID key and a JSON value, both in UTF-8."""
    return transactions.select(
        *keep,
        col("account_id").cast("binary").alias("msg_key"),
        event_json().cast("binary").alias("msg_value"),
    )


def validate_records(records: DataFrame) -> DataFrame:
    """Decode log records and add ``reason``: the first failed validation check, or null for a valid record."""
    parsed = records.select(
        "*",
        expand_struct(
            parse_json_payload("msg_value", f"{RAW_EVENT_SCHEMA}, unparsed string")
        ),
    )
    # Reparse only potentially invalid payloads, to inspect the JSON types of their values.
    needs_reparse = (
        col("unparsed").isNotNull() | col("transaction_id").isNull() | ~is_finite()
    )
    validation_fields = struct(
        *_cast_event_fields(),
        needs_reparse.alias("doubtful"),
        when(needs_reparse, _parse_raw_payload()).alias("sent"),
    )
    reason = (
        when(coalesce(length("msg_value"), lit(0)) == 0, "empty_payload")
        .when(col("doubtful") & col("sent").isNull(), "malformed_json")
        .when(~json_type(col("amount_kind")).isin("number", "null"), "bad_amount")
        .otherwise(_missing_field_reason())
    )
    return (
        parsed.select(*records.columns, expand_struct(validation_fields))
        .withColumn("amount_kind", schema_of_variant("sent.amount"))
        .select(
            *records.columns,
            *EVENT_FIELDS,
            expand_struct(struct(reason.alias("reason"))),
        )
    )


def _missing_field_reason() -> Column:
    return (
        when(col("transaction_id").isNull(), "missing_transaction_id")
        .when(col("account_id").isNull(), "missing_account_id")
        .when(col("event_time").isNull(), "bad_event_time")
    )


def repair_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """Return the rejected records that are valid after repair, listing the fixes applied in ``repairs``.

    The "amount" repair casts a quoted plain decimal, "account" fills a missing account ID from the message
    key, and "time" parses a 13-digit integer as epoch milliseconds.
    """
    records = validate_records(dead_letters.drop("reason"))
    records = records.where(~col("reason").isin("empty_payload", "malformed_json"))
    records = records.withColumn("sent", _parse_raw_payload())
    amount_text = try_variant_get("sent.amount", "$", "string")
    time_text = try_variant_get("sent.event_time", "$", "string")
    key_text = col("msg_key").cast("string")
    has_bad_amount = col("reason").eqNullSafe("bad_amount")
    repair_conditions = {
        "amount": has_bad_amount & amount_text.rlike(_PLAIN_DECIMAL_PATTERN),
        "account": col("account_id").isNull() & is_valid_utf8(key_text),
        "time": (schema_of_variant("sent.event_time") == "BIGINT")
        & time_text.rlike(_EPOCH_MILLIS_PATTERN),
    }
    repaired = records.withColumns(
        {
            "repairs": concat_ws(
                ",",
                *(
                    when(condition, name)
                    for name, condition in repair_conditions.items()
                ),
            ),
            "amount": coalesce(
                when(
                    repair_conditions["amount"],
                    finite_or_null(amount_text.try_cast("double")),
                ),
                "amount",
            ),
            "account_id": coalesce(
                when(repair_conditions["account"], key_text), "account_id"
            ),
            "event_time": coalesce(
                when(
                    repair_conditions["time"],
                    timestamp_millis(time_text.try_cast("bigint")),
                ),
                "event_time",
            ),
        }
    )
    return repaired.where(
        (~has_bad_amount | repair_conditions["amount"])
        & _missing_field_reason().isNull()
    ).drop("sent", "reason")


def profile_payload_fields(records: DataFrame) -> DataFrame:
    """Report the record count and first and last occurrence of each top-level field and JSON type."""
    fields = records.select(
        "log_time", explode(_parse_raw_payload()).alias("field_name", "value")
    )
    fields = fields.select(
        "log_time", "field_name", schema_of_variant("value").alias("kind")
    )
    field_name = col("field_name")
    actual_type = col("json_type")
    expected_type = when(field_name == "amount", "number").otherwise("string")
    schema_status = (
        when(~field_name.isin(*EVENT_FIELDS), "unknown_field")
        .when((actual_type == expected_type) | (actual_type == "null"), "expected")
        .otherwise("wrong_type")
    )
    return (
        fields.groupBy(field_name, json_type(col("kind")).alias("json_type"))
        .agg(
            count("*").alias("record_count"),
            F.min("log_time").alias("first_seen"),
            F.max("log_time").alias("last_seen"),
        )
        .withColumn("verdict", schema_status)
    )
