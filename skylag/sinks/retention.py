"""Clean up files that a running job has written and no longer needs."""

import time
from collections.abc import Collection

from pyspark.sql import SparkSession

from skylag.files import SharedPath

# How long superseded files are retained so that in-flight reads can finish.
GRACE_SETTING = "spark.skylag.graceSeconds"
DEFAULT_GRACE_SECONDS = 3600


class OwnedFileTracker:
    """Tracks the paths created by one writer during this run, and only ever deletes those."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._in_use: set[str] = set()
        self._unused_since: dict[str, float] = {}

    def __contains__(self, path: str) -> bool:
        return path in self._in_use

    def claim(self, path: str) -> None:
        """Track a path before creating it. Existing paths are assumed to have another owner."""
        if not SharedPath(self._spark, path).exists():
            self._in_use.add(path)

    def expire(
        self, active_paths: Collection[str], grace_seconds: float | None = None
    ) -> None:
        """Delete owned paths that have been absent from `active_paths` for the grace period."""
        if grace_seconds is None:
            grace_seconds = float(
                self._spark.conf.get(GRACE_SETTING, str(DEFAULT_GRACE_SECONDS))
            )
        now = time.monotonic()
        self._unused_since |= dict.fromkeys(self._in_use.difference(active_paths), now)
        self._in_use.intersection_update(active_paths)
        for path, unused_since in list(self._unused_since.items()):
            if now - unused_since >= grace_seconds:
                SharedPath(self._spark, path).remove()
                del self._unused_since[path]
