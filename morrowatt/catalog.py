"""Every ready-made query, by name. Each takes a session and a snapshot or lake folder, and never changes the folder."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

PACKAGES = (
    "ingest",
    "warehouse",
    "features",
    "quality",
    "forecasts",
    "models",
    "reporting",
    "streaming",
    "plans",
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """The public functions of each package's ``queries`` module."""
    modules = [
        importlib.import_module(f"morrowatt.{package}.queries") for package in PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def run_query(name: str, *arguments: object, **settings: object) -> DataFrame:
    """Run a query with those of ``settings``, such as ``now`` or ``spec``, that it takes."""
    query = all_queries()[name]
    accepted = inspect.signature(query).parameters
    return query(
        *arguments,
        **{
            setting: value for setting, value in settings.items() if setting in accepted
        },
    )
