"""Registry of all queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quarterlens.plans.analytics import queries as analytics
from quarterlens.plans.intake import queries as intake
from quarterlens.plans.ledger import queries as ledger
from quarterlens.plans.loading import queries as loading
from quarterlens.plans.modelling import queries as modelling
from quarterlens.plans.quality import queries as quality
from quarterlens.plans.serving import queries as serving
from quarterlens.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        intake,
        ledger,
        quality,
        loading,
        analytics,
        serving,
        modelling,
        streaming,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}
