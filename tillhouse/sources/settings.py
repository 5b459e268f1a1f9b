"""Scoped defaults for job-specific settings that Spark only accepts at the session level."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_LOCK = threading.Lock()
_REF_COUNTS: Counter[tuple[str, str]] = Counter()


@contextmanager
def default_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily set `key` to `value`, unless the session already configures it explicitly.

    The default is reference-counted and is unset when the last context using it exits.
    """
    # Key on the session UUID because several Python objects can wrap the same JVM session.
    ref_key = spark._jsparkSession.sessionUUID(), key
    with _LOCK:
        if is_managed := ref_key in _REF_COUNTS or spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
            _REF_COUNTS[ref_key] += 1
    try:
        yield
    finally:
        if is_managed:
            with _LOCK:
                _REF_COUNTS[ref_key] -= 1
                if not _REF_COUNTS[ref_key]:
                    del _REF_COUNTS[ref_key]
                    spark.conf.unset(key)
