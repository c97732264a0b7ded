"""Look up predefined queries by name."""

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction

from pyspark.sql import DataFrame

_MODULES = (
    "jobs.queries",
    "jobs.drills",
    "messages.queries",
    "delivery.queries",
    "alerts.queries",
    "live.queries",
    "archive.queries",
    "lake.queries",
    "signals.queries",
    "learning.queries",
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    modules = [import_module(f"wardbeat.plans.{name}") for name in _MODULES]
    return {
        name: value
        for module in modules
        for name, value in vars(module).items()
        if isfunction(value)
        and value.__module__ == module.__name__
        and not name.startswith("_")
    }
