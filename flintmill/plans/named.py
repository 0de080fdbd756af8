"""Registry of queries from all subject areas, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from flintmill.plans.auctions import queries as auctions
from flintmill.plans.documents import queries as documents
from flintmill.plans.funds import queries as funds
from flintmill.plans.headlines import queries as headlines
from flintmill.plans.heart import queries as heart
from flintmill.plans.passengers import queries as passengers
from flintmill.plans.products import queries as products
from flintmill.plans.travel import queries as travel

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the ``queries`` modules' public functions. Each takes a SparkSession and a directory of Parquet tables."""
    return {
        name: function
        for module in (
            auctions,
            documents,
            funds,
            headlines,
            heart,
            passengers,
            products,
            travel,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
