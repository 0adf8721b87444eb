"""Folder layout for the revenue job's checkpoints and tables.

    <root>/<checkpoint version>/run-000001/checkpoints/<sink>
    <root>/<checkpoint version>/run-000001/output-000001/<table>

The highest-numbered folders are active. A fresh start creates the next run folder and clearing the output
creates the next output folder, so both resets are atomic, delete nothing and can be undone.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from tallywire.storage import folders


class IncompatibleCheckpointError(RuntimeError):
    """Raised when a checkpoint was written by a query with different state semantics."""


@dataclass(frozen=True)
class Layout:
    """The active ``checkpoints`` and ``output`` folders of one checkpoint version."""

    checkpoints: str
    output: str

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        root: str,
        version: str,
        fresh_start: bool = False,
        clear_output: bool = False,
    ) -> "Layout":
        """Resolve the active folders, creating new ones if none exist or a reset is requested."""
        run_path = _resolve_versioned_folder(
            spark, f"{root}/{version}", "run", advance=fresh_start
        )
        return cls(
            f"{run_path}/checkpoints",
            _resolve_versioned_folder(spark, run_path, "output", advance=clear_output),
        )

    def first_value(self, spark: SparkSession, name: str, value: str) -> str:
        """Return the setting ``name`` stored with these checkpoints, initialising it to ``value`` on first use."""
        return folders.read_or_create_text(
            spark, f"{self.checkpoints}/{name}.txt", value
        )

    @property
    def generation(self) -> str:
        """An identifier that changes with the checkpoint version and with every reset."""
        return "-".join(self.output.split("/")[-3:])


def _resolve_versioned_folder(
    spark: SparkSession, parent: str, prefix: str, advance: bool
) -> str:
    names = [
        name
        for name in folders.list_children(spark, parent)
        if name.startswith(f"{prefix}-")
    ]
    latest_number = int(names[-1].removeprefix(f"{prefix}-")) if names else 0
    return folders.create(
        spark,
        f"{parent}/{prefix}-{latest_number + 1 if advance or not names else latest_number:06d}",
    )
