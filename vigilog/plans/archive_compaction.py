"""Merging the many small part files of an hourly archive into few large ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigilog import session
from vigilog.sinks import files as K
from vigilog.streaming import runner


def archive_lines(spark: SparkSession, archive: str) -> DataFrame:
    """The lines below ``archive/bucket=.../`` as ``bucket, line, file``."""
    lines = spark.read.schema("value STRING, bucket STRING").text(archive)
    return lines.select("bucket", F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"))


def archive_report(spark: SparkSession, archive: str) -> DataFrame:
    """``bucket, lines, files`` of every bucket that has lines."""
    files = archive_lines(spark, archive).groupBy("bucket", "file").agg(F.count(F.lit(1)).alias("n"))
    return files.groupBy("bucket").agg(F.sum("n").alias("lines"), F.count(F.lit(1)).alias("files"))


def with_output_file(lines: DataFrame, max_bytes: int) -> tuple[DataFrame, int]:
    """Add ``output``, the number of the output file for each line, and give how many numbers there are.

    A bucket's files stand one after the other, and a line belongs to the output file in whose range of ``max_bytes`` it
    begins. So no file exceeds them by more than one line, and a bucket that fits has one file. Only the sizes of files
    are added up over a bucket; each file's lines are placed apart from the others.
    """
    size = F.octet_length("line") + 1
    files = lines.groupBy("bucket", "file").agg(F.sum(size).alias("bytes"))
    earlier = Window.partitionBy("bucket").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("bucket", "file", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("before"))
    buckets = lines.groupBy("bucket").agg(F.ceil(F.sum(size) / max_bytes).alias("outputs"))
    first = F.coalesce(F.sum("outputs").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    buckets = buckets.select("bucket", "outputs", first.alias("first"))
    inside = Window.partitionBy("bucket", "file").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    placed = lines.withColumn("place", F.monotonically_increasing_id()).withColumn("upto", F.sum(size).over(inside))
    begins = F.col("before") + F.col("upto") - size
    numbered = placed.join(files, ["bucket", "file"]).join(buckets.drop("outputs"), "bucket").select(
        "bucket", "line", (F.col("first") + F.floor(begins / max_bytes)).cast("int").alias("output"))
    return numbered, buckets.agg(F.sum("outputs")).head()[0] or 0


def compact_archive(spark: SparkSession, source: str, target: str, max_bytes: int = K.MAX_FILE_BYTES) -> DataFrame:
    """Write all lines of the archive ``source`` to a new archive ``target`` with few files; report its buckets.

    The source stays as it is. The lines go to a folder beside the target, are counted, and take the target's name in one
    step. A run that was cut off leaves no target, so the next one starts afresh; where the target is complete already,
    nothing is written. Raises ``RuntimeError`` if any bucket's number of lines differs from the source's.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    final = path(target.rstrip("/"))
    fs = final.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    written = final.toString()
    if not fs.exists(final):
        written = f"{final.getParent()}/_{final.getName()}-{session.run_dir(spark, 'run').rpartition('-')[2]}"
        lines, outputs = with_output_file(archive_lines(spark, source), max_bytes)
        whole = lines.repartitionById(max(1, outputs), F.col("output"))
        K.write_lines(whole, written, partition_by=["bucket"], mode="errorifexists")
    counts = [archive_report(spark, at).select("bucket", "lines") for at in (source, written)]
    if not counts[0].exceptAll(counts[1]).isEmpty() or not counts[1].exceptAll(counts[0]).isEmpty():
        raise RuntimeError(f"{written} doesn't hold the lines of {source}")
    if written != final.toString():
        runner.ensure_folder(spark, final.getParent().toString())
        if not fs.rename(path(written), final):
            raise RuntimeError(f"{written} can't be renamed to {target}")
    return archive_report(spark, target)
