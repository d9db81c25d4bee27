"""Spark session setup tuned for these jobs, which also run on any existing session."""

from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.app.name": "cardledger",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site of every column operation triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs share much generated code. These two settings let all jobs and streams reuse it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Precedence: ``overrides``, ``spark-submit``, ``DEFAULT_SETTINGS``."""
    override_conf = SparkConf().setAll(list((overrides or {}).items()))
    # Settings from spark-submit are visible only after the JVM has started.
    SparkContext._ensure_initialized(conf=override_conf)
    conf = SparkConf().setAll(override_conf.getAll())
    for key, value in DEFAULT_SETTINGS.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.config(conf=conf).getOrCreate()
