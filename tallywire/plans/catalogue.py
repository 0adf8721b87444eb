"""The ready-made jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallywire.plans import (
    anomalies,
    baselines,
    ingest,
    live,
    models,
    offsets,
    reconciliation,
    recovery,
    reports,
    rollups,
)

_JOB_MODULES = (
    live,
    recovery,
    ingest,
    offsets,
    rollups,
    anomalies,
    baselines,
    reconciliation,
    reports,
    models,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every function of this package that needs only a session and the folder of input tables."""

    def required(function: Callable) -> list[str]:
        parameters = inspect.signature(function).parameters.values()
        return [
            parameter.name
            for parameter in parameters
            if parameter.default is parameter.empty
        ]

    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and required(job) == ["spark", "data_dir"]
    }
