"""SparkSession setup for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Applied only if not already set by spark-submit or spark-defaults.conf.
DEFAULT_CONFIG = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
}

# Disable the Spark UI and call-site capture for column expressions. These cannot be changed after startup.
STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "kithmark", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session, or create one on the configured cluster.

    ``overrides`` take precedence over all other configuration.
    """
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_CONFIG, **(overrides or {})})
        .getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    for key, value in DEFAULT_CONFIG.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark
