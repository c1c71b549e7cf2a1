"""Large artifacts that are broadcast once per executor and loaded once per Python worker."""

import hashlib
import sys
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import SparkSession

# Maximum loaded artifacts per worker. The least recently used entry is evicted first.
MAX_CACHE_ENTRIES = 2


class WorkerCachedResource[Opened]:
    """A resource lazily loaded from bytes by ``loader``, for use inside tasks.

    The bytes are broadcast to keep task closures small. A worker that has cached the same bytes
    with the same loader, in any task or job, does not read the broadcast again.
    """

    def __init__(
        self, spark: SparkSession, content: bytes, loader: Callable[[bytes], Opened]
    ):
        digest = hashlib.sha256(content).hexdigest()
        self._key = loader.__module__, loader.__qualname__, digest
        self._content = spark.sparkContext.broadcast(content)
        self._open = loader

    def get(self) -> Opened:
        """Return this process's cached resource, loading it on a cache miss."""
        cache = _get_process_cache()
        if self._key not in cache:
            for lru_key in list(cache)[: max(len(cache) + 1 - MAX_CACHE_ENTRIES, 0)]:
                del cache[lru_key]
            cache[self._key] = self._open(self._content.value)
        cache[self._key] = cache.pop(self._key)
        return cache[self._key]


def _get_process_cache() -> dict:
    """Return the cache, stored in its own module because each task gets fresh globals."""
    module_name = "_photomill_opened"
    return vars(
        sys.modules.setdefault(module_name, ModuleType(module_name))
    ).setdefault("kept", {})
