"""Per-worker caching of loaded models across tasks."""

import uuid
from collections.abc import Callable
from typing import Any

from pyspark.ml.model_cache import ModelCache


def cache_per_worker(load: Callable[[], Any]) -> Callable[[], Any]:
    """Wrap ``load`` so that each Python worker caches its result and reuses it across tasks and jobs.

    Uses the same LRU cache as ``predict_batch_udf``, which holds a few models per worker.
    Each call to this function generates a new cache key, so a changed file is never served from a stale
    entry.
    """
    key = uuid.uuid4()

    def load_once() -> Any:
        if (loaded := ModelCache.get(key)) is None:
            ModelCache.add(key, loaded := load())
        return loaded

    return load_once
