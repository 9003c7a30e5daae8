"""Discovery of named queries by function signature."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return all public ``(spark, data_dir)`` functions in the ``queries`` modules, keyed by name."""
    subpackages = sorted(
        path.parent.name for path in Path(__file__).parent.glob("*/queries.py")
    )
    return {
        name: function
        for subpackage in subpackages
        for name, function in inspect.getmembers(
            import_module(f"{__package__}.{subpackage}.queries"), inspect.isfunction
        )
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
