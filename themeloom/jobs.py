"""Registry of all jobs exposed by the CLI."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from themeloom.plans import (
    answers,
    cleaning,
    clustering,
    dictionary,
    embeddings,
    phrases,
    phrasing,
    quality,
    scoring,
    themes,
    training,
    updating,
    wording,
)
from themeloom.streaming import documents, intake

_MODULES = (
    cleaning,
    answers,
    wording,
    phrases,
    phrasing,
    dictionary,
    training,
    updating,
    quality,
    scoring,
    embeddings,
    clustering,
    themes,
    intake,
    documents,
)


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the modules' public ``(spark, data_dir, ...) -> DataFrame`` functions by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and inspect.signature(function).return_annotation is DataFrame
    }


JOBS = discover_jobs(*_MODULES)
