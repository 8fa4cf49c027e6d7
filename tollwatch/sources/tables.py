"""Reading the pipeline's stored tables (one Parquet dataset per name)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollwatch.session import table_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table of a tables folder, e.g. ``call_records``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed call stream as stored (``call_records``)."""
    return read_table(spark, tables_dir, "call_records")


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table read as a stream: its files become micro-batch input.

    A table is a folder of part files or a single file.  Spark streams
    folders only, so a single file is picked by name from the folder around it.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(read_table(spark, tables_dir, name).schema)
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    if place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).isDirectory():
        tables_dir = path
    else:
        reader = reader.option("pathGlobFilter", f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(tables_dir)


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """A database table (e.g. the alert table kept in PostgreSQL) through JDBC.

    With ``partition_column`` and bounds the read is split into
    ``num_partitions`` range queries run in parallel instead of one
    connection pulling the whole table.  Needs the database's JDBC driver on
    the classpath.
    """
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                           upperBound=upper_bound, numPartitions=num_partitions,
                           properties=properties)
