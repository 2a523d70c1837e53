"""Reading the raw tables of a data folder with their declared schemas.

A folder holds one Parquet table per name (``<dir>/<name>.parquet``, a file
or a directory). CSV exports with a header row are read the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailmark.sources.schemas import DDL, schema

TEST_FLAG = "is_test_event"


def read_source(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table at ``path`` with the declared schema of ``name``.

    CSV exports write the test flag as a number or as TRUE and FALSE; both are read.
    """
    reader = spark.read.schema(schema(name)) if name in DDL else spark.read
    if fmt == "csv":
        reader = reader.option("header", True).option("emptyValue", None)
        if name not in DDL or TEST_FLAG not in schema(name).names:
            return reader.csv(path)
        declared = schema(name)
        as_text = T.StructType([T.StructField(f.name, T.StringType()) if f.name == TEST_FLAG else f for f in declared])
        said = F.lower(F.trim(TEST_FLAG))
        flag = F.when(said == "true", 1).when(said == "false", 0).otherwise(said.try_cast("int"))
        return reader.schema(as_text).csv(path).withColumn(TEST_FLAG, flag.cast(declared[TEST_FLAG].dataType))
    return reader.format(fmt).load(path)


def table_path(tables_dir: str, name: str) -> str:
    """Location of one table in a data folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a data folder with its declared schema."""
    return read_source(spark, table_path(tables_dir, name), name)


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, d).accounts``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.dir, name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.dir, name)
