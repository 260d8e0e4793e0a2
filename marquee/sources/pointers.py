"""Commit protocol: written data becomes visible only when the next numbered file in ``versions/`` is created.

Each pointer file is created atomically, and only one writer can create it.
"""

import json
from bisect import bisect_left
from typing import Any

from pyspark.sql import SparkSession

from marquee.sources.files import create_text, exists, read_text


def get_latest_version(spark: SparkSession, folder: str) -> int:
    """Return the latest committed version, or 0 if none exists. Binary search keeps this cheap for long histories."""

    def is_missing(version: int) -> bool:
        return not exists(spark, _pointer_path(folder, version))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return bisect_left(range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing)


def read_pointer(spark: SparkSession, folder: str, version: int) -> Any:
    """Return the pointer content committed for ``version``."""
    return json.loads(read_text(spark, _pointer_path(folder, version)))


def commit_pointer(
    spark: SparkSession, folder: str, version: int, content: Any
) -> None:
    """Create the pointer file for ``version``. Raises ``FileExistsError`` if another writer already created it."""
    create_text(spark, _pointer_path(folder, version), json.dumps(content))


def _pointer_path(folder: str, version: int) -> str:
    return f"{folder}/versions/{version:012d}.json"
