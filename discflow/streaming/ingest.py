"""Continuous ingest of the throw feed.

The stream only ever adds: each micro-batch's rows go to an event log, a
Parquet table by season whose own list of finished files makes every row count
once, wherever a job stops or restarts. Nothing that is stored is replaced.

The clean throw table is the batch ingest applied to that log. So repeats that
arrive in a later batch, throws that come weeks late, and games that enter the
calendar after their throws all end as if everything had arrived at once. Each
refresh publishes a new version and leaves the one that others still read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from discflow.functions import columns as C
from discflow.session import write_partitions_unsorted
from discflow.sources import ingest as ING
from discflow.sources.feed import THROW_FEED_SCHEMA
from discflow.sources.publish import announce, new_version


def stream_source_path(spark: SparkSession, path: str) -> str:
    """The stream source path of a feed that is a folder of files or one file.

    A folder is read as it is, and files added to it later are picked up.
    The file source treats a plain path as a folder, which fails for a single
    file, so a single file is named by a glob that matches just that file.
    """
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(place) and files.getFileStatus(place).isDirectory():
        return path
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/{{{name}}}"


def start_ingest_stream(spark: SparkSession, feed_path: str, log_path: str, progress_path: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start to add the feed files at ``feed_path`` to the event log.

    ``progress_path`` is the stream's checkpoint (which files are done);
    with ``available_now`` the query processes everything present and stops,
    otherwise it keeps polling for new files.
    """
    write_partitions_unsorted(spark)
    reader = spark.readStream.schema(THROW_FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    feed = reader.parquet(stream_source_path(spark, feed_path)).withColumn("season", C.season_of("gameID"))
    writer = (feed.writeStream.format("parquet").partitionBy("season").option("path", log_path)
              .option("checkpointLocation", progress_path).queryName("throw_ingest"))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def logged_events(spark: SparkSession, log_path: str, seasons: Sequence[int] | None = None) -> DataFrame:
    """The feed rows stored so far, repeats included; of some seasons only, if given."""
    schema = T.StructType([*THROW_FEED_SCHEMA.fields, T.StructField("season", T.IntegerType())])
    events = spark.read.schema(schema).parquet(log_path)
    if seasons is not None:
        events = events.where(F.col("season").isin(list(seasons)))
    return events.drop("season")


def refresh_clean_throws(events: DataFrame, games: DataFrame, clean_place: str,
                         quarantine_place: str) -> tuple[DataFrame, DataFrame]:
    """Publish the clean throws and the quarantine of all events stored so far."""
    spark, paths = events.sparkSession, [new_version(clean_place), new_version(quarantine_place)]
    tables = ING.write_ingest(events, games, *paths)
    announce(spark, clean_place, ING.clean_folder(paths[0]))
    announce(spark, quarantine_place, paths[1])
    return tables
