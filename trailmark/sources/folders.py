"""What a data folder holds, asked of the file system that Spark reads it from."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _opened(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``. A store that cannot be reached is an error, not an absence."""
    store, place = _opened(spark, path)
    return store.exists(place)


def table_names(spark: SparkSession, tables_dir: str) -> list[str]:
    """Names of all Parquet tables in a folder."""
    store, place = _opened(spark, tables_dir)
    names = [entry.getPath().getName() for entry in store.listStatus(place)]
    return sorted(name.removesuffix(".parquet") for name in names if name.endswith(".parquet"))


def plain_path(spark: SparkSession, path: str) -> str:
    """The absolute path without its store's name, as it stands in the paths of the files below."""
    store, place = _opened(spark, path)
    return store.makeQualified(place).toUri().getPath()


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Paths, relative to ``folder``, of all data files in it and its subfolders."""
    store, place = _opened(spark, folder)
    start, found, names = plain_path(spark, folder), store.listFiles(place, True), []
    while found.hasNext():
        names.append(found.next().getPath().toUri().getPath()[len(start) + 1 :])
    return sorted(name for name in names if not name.rpartition("/")[2].startswith(("_", ".")))
