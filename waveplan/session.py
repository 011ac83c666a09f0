"""SparkSession creation and configuration tuned for the jobs. The jobs also work with any other session."""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Capturing a Python call site for every column expression accounts for much of the plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let graph job iterations reuse cached generated code, so it is compiled only once.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# Whole-stage codegen processes all columns in a single method. Above this many columns, the method is too large
# for the JVM to JIT-compile and always runs interpreted. Regular projection codegen splits it into smaller methods.
WIDE_TABLE_SETTINGS = {"spark.sql.codegen.maxFields": "15"}

_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_setting_ref_counts_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, the value passed to spark-submit is used."""
    builder = SparkSession.builder.appName("waveplan").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of `settings` that are not already set on the session.

    Applied settings are reference-counted across threads and unset when the last context using them exits.
    """
    with _setting_ref_counts_lock:
        acquired = [
            name
            for name in settings
            if _setting_ref_counts[spark, name] or spark.conf.get(name, None) is None
        ]
        for name in acquired:
            _setting_ref_counts[spark, name] += 1
            spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        with _setting_ref_counts_lock:
            for name in acquired:
                _setting_ref_counts[spark, name] -= 1
                if not _setting_ref_counts[spark, name]:
                    del _setting_ref_counts[spark, name]
                    spark.conf.unset(name)
