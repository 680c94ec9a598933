"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tablewright.queries import (
    cleaning,
    evaluation,
    features,
    files,
    imputation,
    profiling,
    quality,
    scoring,
    streams,
    text,
    training,
)

PREPARATION_MODULES = (files, profiling, cleaning, imputation, quality, features, text)
MODELLING_MODULES = (scoring, training, evaluation)
QUERY_MODULES = (*PREPARATION_MODULES, *MODELLING_MODULES, streams)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``QUERY_MODULES`` whose first parameters are ``(spark, data_dir)``."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }
