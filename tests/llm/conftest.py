import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def scattered(spark) -> SparkSession:
    """Create a session that splits even small inputs across many partitions and Arrow batches."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 13)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    return session
