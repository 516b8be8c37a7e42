"""Partition size limits that keep tasks small enough to sort or aggregate in memory.

Spark sizes tasks by compressed bytes. A reading takes about 6 bytes in Parquet and 26 in a shuffle,
but 250 in memory, so a default 128 MB file split would expand to gigabytes.
"""

import re
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

SPLIT_BYTES = 8 * 1024**2

# These limits keep both scan and shuffle tasks to just over a million readings.
_BYTE_SIZE_LIMITS = {
    "spark.sql.files.maxPartitionBytes": SPLIT_BYTES,
    "spark.sql.files.openCostInBytes": SPLIT_BYTES // 32,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 4 * SPLIT_BYTES,
}

_lock = Lock()
_open_blocks: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, dict[str, str | None]] = {}


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap partition sizes so that more input yields more tasks, not larger ones.

    Session settings already within the limits are unchanged. The others are restored when the
    session's last active context exits, across all threads.
    """
    with _lock:
        if not _open_blocks[spark]:
            _original_settings[spark] = _cap_size_settings(spark)
        _open_blocks[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _open_blocks[spark] -= 1
            if not _open_blocks[spark]:
                del _open_blocks[spark]
                for key, value in _original_settings.pop(spark).items():
                    if value is None:
                        spark.conf.unset(key)
                    else:
                        spark.conf.set(key, value)


def _cap_size_settings(spark: SparkSession) -> dict[str, str | None]:
    """Cap size settings that are unset or too large, and return their previous values."""
    previous_settings = {}
    for key, max_bytes in _BYTE_SIZE_LIMITS.items():
        value = spark.conf.get(key, None)
        if value is None or _parse_bytes(value) > max_bytes:
            previous_settings[key] = value
            spark.conf.set(key, str(max_bytes))
    return previous_settings


def _parse_bytes(size: str) -> int:
    number, unit = re.match(r"(\d+)([kmgtp]?)", size.strip().lower()).groups()
    return int(number) * 1024 ** ("", *"kmgtp").index(unit)
