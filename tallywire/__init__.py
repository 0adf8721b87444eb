"""Revenue rollups, anomaly alerts and ledger reconciliation for transaction streams, on Spark."""

__version__ = "0.1.0"
