"""Registry of queries and dashboard visuals by name, used by the CLI and tests."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from dormer.analytics import queries as analytics
from dormer.bronze import queries as bronze
from dormer.dashboard import features, market, prices
from dormer.dashboard import queries as dashboard
from dormer.gold import queries as gold
from dormer.models import queries as models
from dormer.plans import queries as plans
from dormer.quality import queries as quality
from dormer.silver import queries as silver
from dormer.streaming import queries as streaming


def _collect_public_functions(
    *modules: ModuleType,
) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


# Each query takes a SparkSession and an export folder, plus any options as keyword arguments.
QUERIES = _collect_public_functions(
    bronze, silver, gold, plans, dashboard, quality, streaming, analytics, models
)

# Each visual takes a `Star`, with or without filters.
VISUALS = _collect_public_functions(market, prices, features)
