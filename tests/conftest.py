import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]").appName("skysentry-tests")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def log_frame(spark, rows):
    """A log table from (seq, kafka_ts text, value) tuples."""
    from pyspark.sql import functions as F
    df = spark.createDataFrame(rows, "seq bigint, kafka_ts string, value string")
    return df.select("seq", F.lit(0).cast("int").alias("kafka_partition"),
                     F.col("seq").alias("kafka_offset"),
                     F.col("kafka_ts").cast("timestamp").alias("kafka_ts"), "value")


def line(request="/", method="GET", content_type="", body="", referrer="", ip="10.0.0.1",
         agent="ua", time="2026-03-02T08:00:00+08:00", server="192.0.2.1", cookie="",
         active="5"):
    return "#CS#".join(["02/Mar/2026:08:00:00 +0800", request, method, content_type, body,
                        referrer, ip, agent, time, server, cookie, active])
