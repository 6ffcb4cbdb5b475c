"""Atomic publishing of versioned output.

Spark's overwrite mode deletes the old output before writing the new one, so an interrupted run leaves
nothing to read. Instead, each run writes to a new folder under the output location and commits it by adding
a small manifest to ``_versions``. Readers use the latest manifest. Old versions are never deleted,
so in-flight reads can finish. Each location supports only one writer at a time.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from paytally.sources.files import Location


def _file_name(version_number: int) -> str:
    return f"{version_number:012}.json"


class Versions:
    """The commit log of one output location."""

    def __init__(self, spark: SparkSession, location: str):
        self._log = Location(spark, f"{location}/_versions")

    def latest(self) -> dict:
        """Return the latest version's manifest. Its ``number`` is 0 if nothing is published yet."""
        # Version numbers are contiguous, so exponential search finds the latest quickly even for a long-running stream.
        upper_bound = 1
        while self._log.has(_file_name(upper_bound)):
            upper_bound *= 2
        version_number = bisect_left(
            range(1, upper_bound), True, key=lambda n: not self._log.has(_file_name(n))
        )
        return (
            json.loads(self._log.read(_file_name(version_number)))
            if version_number
            else {"number": 0}
        )

    def publish(self, previous: dict, **changes) -> None:
        """Commit the version after ``previous``. Fails if another run has already committed it."""
        version = previous | changes | {"number": previous["number"] + 1}
        self._log.create(_file_name(version["number"]), json.dumps(version))


def next_folder_name(previous: dict) -> str:
    """Return the next version's folder name, with a random suffix to avoid collisions with interrupted runs."""
    return f"v{previous['number'] + 1}-{uuid.uuid4().hex[:12]}"


@contextmanager
def publishing(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield a new output folder, and publish it as the current version if the context exits without error."""
    versions = Versions(spark, location)
    previous = versions.latest()
    name = next_folder_name(previous)
    yield f"{location}/{name}"
    versions.publish(previous, folder=name)


def current_folder(spark: SparkSession, location: str) -> str:
    """Return the latest published folder, or the location itself if it is unversioned."""
    name = Versions(spark, location).latest().get("folder")
    return f"{location}/{name}" if name else location
