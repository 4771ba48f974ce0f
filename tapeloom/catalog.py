"""Discover batch and streaming jobs by signature, so they need no manual registration."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator

from tapeloom import models, plans, streaming
from tapeloom.sources.tables import SCHEMAS


def discover_batch_jobs() -> dict[str, Callable]:
    """Return the functions that require exactly ``(spark, data_dir)``, keyed by name."""
    return {
        f.__name__: f
        for f in _iter_functions()
        if get_required_params(f) == ["spark", "data_dir"]
    }


def discover_streaming_jobs() -> dict[str, Callable]:
    """Return the functions that require a stream (named after its input table) and ``out_dir``."""
    signatures = [[table, "out_dir"] for table in SCHEMAS]
    return {
        f.__name__: f for f in _iter_functions() if get_required_params(f) in signatures
    }


def get_required_params(function: Callable) -> list[str]:
    """Return the names of the parameters that have no default."""
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]


def _iter_functions() -> Iterator[Callable]:
    for package in (plans, models, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module_info.name and not name.startswith("_"):
                    yield function
