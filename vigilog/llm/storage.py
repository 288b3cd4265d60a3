"""Intermediate tables and Arrow files in the shared folder of the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigilog import session


def save(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new shared folder and read it back, so later steps never recompute it."""
    folder = session.run_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new path in the shared folder, for files written by tasks."""
    return session.run_dir(spark, name)


def file_system(location: str):
    """The Arrow file system of a path or URI (local or mounted paths, HDFS, S3, GCS), and the path in it."""
    from pyarrow import fs

    if "://" not in location and not location.startswith("file:"):
        return fs.LocalFileSystem(), location
    if location.startswith("file:"):
        return fs.LocalFileSystem(), "/" + location.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(location)
