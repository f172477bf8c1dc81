"""SparkSession setup for standalone jobs. The library also works with any other session."""

from pyspark.sql import SparkSession

# Applied only when not already set by spark-submit or the cluster defaults.
DEFAULT_SPARK_CONF = {
    # Landing timestamps of raw files are read in the session time zone.
    "spark.sql.session.timeZone": "UTC",
    # Optimise skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Writing many partitions and unpivoting sheets are slow relative to their input size.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # The JVM does not JIT-compile methods above this size, which the text exports would exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Tables are partitioned by month; so few directories are faster to list on the driver.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "512",
}


def get_session(job_name: str) -> SparkSession:
    builder = SparkSession.builder.appName(f"milkshed {job_name}")
    spark = builder.config("spark.ui.enabled", "false").getOrCreate()
    submitted_conf = spark.sparkContext.getConf()
    for key, value in DEFAULT_SPARK_CONF.items():
        if not submitted_conf.contains(key):
            spark.conf.set(key, value)
    return spark
