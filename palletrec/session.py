"""Session settings the jobs rely on.

``tune`` makes sure adaptive query execution (runtime re-planning, skew-join
splitting, partition coalescing) is on.  It only fills settings a deployment
has left unset, so cluster-wide choices win, and it never changes settings
that would alter the caller's other work (time zone, overwrite mode).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def tune(spark: SparkSession) -> SparkSession:
    """Apply the recommended settings where the session leaves them unset."""
    for key, value in RECOMMENDED.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session for running the jobs on one machine."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("palletrec")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return tune(spark)
