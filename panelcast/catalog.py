"""Discovery of the named queries exposed by the CLI."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import walk_packages

from pyspark.sql import DataFrame, SparkSession

from panelcast import plans, streaming


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the functions in `plans` and `streaming` whose required parameters are exactly `spark` and `data_dir`."""
    queries = {}
    for package in (plans, streaming):
        for module in walk_packages(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                parameters = inspect.signature(function).parameters.values()
                if [
                    param.name for param in parameters if param.default is param.empty
                ] == ["spark", "data_dir"]:
                    queries[name] = function
    return dict(sorted(queries.items()))
