"""Registry of the built-in plans, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tallyhouse.plans import (
    catalog,
    checks,
    forecasts,
    history,
    lineage,
    models,
    projects,
    refresh,
    snapshots,
    streams,
)


def discover_plans(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``module``, excluding imported ones."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return all plans keyed by qualified name, e.g. ``history.damaged_cohorts``."""
    return {
        f"{module.__name__.rpartition('.')[2]}.{name}": plan
        for module in (
            catalog,
            checks,
            forecasts,
            history,
            lineage,
            models,
            projects,
            refresh,
            snapshots,
            streams,
        )
        for name, plan in discover_plans(module).items()
    }
