"""Registry of jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from subtide.plans import (
    ingest,
    marts,
    product,
    quality,
    reporting,
    restatement,
    revenue,
    streams,
    success,
    tickets,
    warehouse,
)

_JOB_MODULES = (
    warehouse,
    reporting,
    restatement,
    marts,
    revenue,
    success,
    product,
    quality,
    tickets,
    ingest,
    streams,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions whose first parameters are ``spark`` and ``source``, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }
