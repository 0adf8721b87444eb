"""Schemas and constants for the transaction feed."""

# The transactions topic and the source systems that produce to it.
TOPIC = "revenue_transactions"
SOURCE_SYSTEMS = ("billing_sys", "gl_sys", "pos_sys", "subscriptions_sys")
LEDGER_SYSTEM = "gl_sys"
SELLING_SYSTEMS = tuple(system for system in SOURCE_SYSTEMS if system != LEDGER_SYSTEM)

# Transaction fields, in the order producers write them.
EVENT_FIELDS = (
    "transaction_id",
    "account_id",
    "source_system",
    "amount",
    "currency",
    "event_time",
)

RAW_EVENT_SCHEMA = (
    "transaction_id string, account_id string, source_system string, "
    "amount double, currency string, event_time string"
)
TRANSACTION_SCHEMA = (
    "transaction_id string, account_id string, source_system string, "
    "amount double, currency string, event_time timestamp"
)
POSTED_TRANSACTION_SCHEMA = f"{TRANSACTION_SCHEMA}, arrived_at timestamp"
LOG_RECORD_SCHEMA = (
    "log_offset bigint, log_partition bigint, log_time timestamp, "
    "topic string, msg_key binary, msg_value binary"
)

# Unique key of a log record.
LOG_POSITION_COLUMNS = ("log_partition", "log_offset")

# Sort keys for evaluating an account's transactions. Strings sort bytewise and nulls come first.
LOG_ORDER = ("log_time", "log_partition", "log_offset")
EVENT_ORDER = ("event_time", "transaction_id", "amount")
ARRIVAL_ORDER = ("arrived_at", *EVENT_ORDER)
