"""Look up the built-in reports and jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from passerby.plans import audience, campaigns, feeds, kpis, quality, sites, validation


def get_plans_by_name() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the plan modules, keyed by name."""
    return {
        name: function
        for module in (sites, feeds, kpis, audience, campaigns, validation, quality)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
