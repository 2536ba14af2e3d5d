"""SparkSession setup with defaults tuned for these jobs. The jobs also run on any other session."""

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when all partitions on one side are small at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Let identical stages in different plans reuse cached generated code.
    "spark.sql.codegen.useIdInClassName": "false",
}
# These can only be set before the session starts.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording a Python call site for every column expression slows planning down.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # By default, each sort or aggregation in a task starts by zeroing a page of up to 64 MB.
    "spark.buffer.pageSize": "2m",
}

_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_ref_counts_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, the launcher's setting is used."""
    builder = SparkSession.builder.appName("cartwright")
    builder = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})})
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in get_default_settings(spark).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_default_settings(spark: SparkSession) -> dict[str, str]:
    """Return the default settings, which apply unless the caller or cluster overrides them."""
    if not is_local(spark):
        return dict(_DEFAULT_SETTINGS)
    return _DEFAULT_SETTINGS | {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session with the same config plus ``settings``, leaving the original unchanged."""
    cloned_session = spark.newSession()
    for key, value in {**spark.conf.getAll, **settings}.items():
        if cloned_session.conf.get(key, None) != value:
            cloned_session.conf.set(key, value)
    return cloned_session


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply settings that are not already set, unsetting each when its last context exits."""
    with _ref_counts_lock:
        managed_keys = [
            key
            for key in settings
            if _ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            _ref_counts[spark, key] += 1
            spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        with _ref_counts_lock:
            for key in managed_keys:
                _ref_counts[spark, key] -= 1
                if not _ref_counts[spark, key]:
                    del _ref_counts[spark, key]
                    spark.conf.unset(key)
