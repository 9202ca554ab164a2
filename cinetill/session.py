"""SparkSession setup and the default configuration the jobs are designed for."""

from pyspark.sql import SparkSession

FORCE_SKEW_JOIN_SETTING = "spark.sql.adaptive.forceOptimizeSkewedJoin"

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    FORCE_SKEW_JOIN_SETTING: "true",
    # Jobs that publish many tables exceed the default codegen cache size of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Spark regenerates the plan description after every adaptive stage, even if it is never read.
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Return a session with ``DEFAULTS``, overridden by ``settings``."""
    builder = SparkSession.builder.appName("cinetill").config(
        map=DEFAULTS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def force_skew_join_optimization(spark: SparkSession) -> None:
    """Force Spark to split skewed join partitions, even if that adds a downstream shuffle.

    By default Spark leaves a hot key in one task whenever the next operator could reuse the join's
    partitioning. An explicitly configured value is not overridden.
    """
    if spark.conf.get(FORCE_SKEW_JOIN_SETTING, None) is None:
        spark.conf.set(FORCE_SKEW_JOIN_SETTING, "true")
