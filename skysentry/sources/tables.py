"""Reading the project's tables.

Each table is one Parquet dataset named ``<name>.parquet`` below a data folder.
The reader passes an explicit schema for the log so that a missing or drifting
file fails loudly instead of silently changing types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

ACCESS_LOG_SCHEMA = ("seq bigint, kafka_partition int, kafka_offset bigint, "
                     "kafka_ts timestamp, value string")
BLACKLIST_ARCHIVE_SCHEMA = ("key_exp_time string, key string, value string, "
                            "dt string, hour string")


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw collector messages: seq, kafka_partition, kafka_offset, kafka_ts, value."""
    return spark.read.schema(ACCESS_LOG_SCHEMA).parquet(table_path(data_dir, "access_log"))


def read_blacklist_archive(spark: SparkSession, path: str) -> DataFrame:
    """The hourly blacklist archive (a table or a dt=/hour= partitioned folder)."""
    return spark.read.schema(BLACKLIST_ARCHIVE_SCHEMA).parquet(path)
