"""Jobs that reconcile the selling systems with the ledger and detect duplicate charges and unmatched refunds."""

from pyspark.sql import DataFrame, SparkSession

from tallywire.operators import charges, reconciliation
from tallywire.operators.batched_postings import explain_batches
from tallywire.plans.replay import target
from tallywire.sources.tables import read_table, stream_table
from tallywire.streaming.ledger import report_missing_echoes


def reconcile_ledger_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each account's daily totals in the selling systems with those in the ledger."""
    return reconciliation.reconcile_daily_balances(
        read_table(spark, data_dir, "posted_txns")
    )


def reconcile_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match sales postings one-to-one with ledger postings and list the unmatched postings on either side."""
    return reconciliation.match_postings(
        read_table(spark, data_dir, "posted_txns")
    ).drop("source_system")


def reconcile_batched_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile unmatched ledger postings against sums of several unmatched sales postings for the same account."""
    return explain_batches(read_table(spark, data_dir, "posted_txns"))


def stream_missing_ledger_postings(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stream an exception record for each sales posting with no matching ledger posting within 10 minutes."""
    postings_df = stream_table(spark, data_dir, "posted_txns")
    return report_missing_echoes(
        postings_df, target(spark, root, "missing_echoes")
    ).result()


def ledger_break_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the accounts whose ledger is still out of balance, with the size and age of the break."""
    return reconciliation.find_open_breaks(read_table(spark, data_dir, "posted_txns"))


def duplicate_charge_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate charges posted within a minute of each other under different transaction ids."""
    return charges.find_duplicate_charges(read_table(spark, data_dir, "posted_txns"))


def unexpected_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find refunds that do not match an earlier, unrefunded charge of the same amount."""
    return charges.find_unmatched_refunds(read_table(spark, data_dir, "posted_txns"))
