"""SparkSession defaults for the CLI and tests. The jobs themselves run on any session."""

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the call site of every Column expression costs more than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf_overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the one passed to ``spark-submit`` applies."""
    builder = SparkSession.builder.appName("coilyard").config(
        map=DEFAULT_SPARK_CONF | (conf_overrides or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
