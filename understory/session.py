"""SparkSession helpers and the recommended configuration for this library."""

from __future__ import annotations

from pyspark.sql import SparkSession

CASE_SENSITIVE_CONFIG_KEY = "spark.sql.caseSensitive"

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording call sites for error messages takes longer than building the expressions.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session. Results do not depend on these settings, so any session works."""
    merged_settings = RECOMMENDED_SETTINGS | (settings or {})
    return (
        SparkSession.builder.appName("understory")
        .config(map=merged_settings)
        .getOrCreate()
    )


def create_case_sensitive_session(spark: SparkSession) -> SparkSession:
    """Return a new session on the same SparkContext with case-sensitive column names."""
    session = spark.newSession()
    session.conf.set(CASE_SENSITIVE_CONFIG_KEY, "true")
    return session
