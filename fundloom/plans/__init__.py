"""Named queries: each runs one job or report on a directory of raw tables, as `query(spark, data_dir)`.

Queries that write output also accept an `out_dir`. It defaults to shared scratch space, which
lasts until the application ends.

Where a query can be expressed in SQL, a `<QUERY>_SQL` constant follows the function. It is an
independent DuckDB reference query over the same raw tables, and the tests assert that the results match.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions in this package, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__, f"{__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            is_query = list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]
            if (
                is_query
                and function.__module__ == module_info.name
                and not name.startswith("_")
            ):
                queries[name] = function
    return queries
