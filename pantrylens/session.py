"""SparkSession factory with default settings for pantrylens jobs.

The CLI and tests use this session, but the library works with any SparkSession.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Capturing the call site of every column slows down plan construction for wide DataFrames.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "pantrylens",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, the `spark-submit` value applies."""
    builder = SparkSession.builder.appName(app_name).config(
        map=DEFAULT_SETTINGS | dict(settings or {})
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
