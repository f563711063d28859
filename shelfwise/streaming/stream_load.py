"""Incremental load of newly landed lake files into the warehouse raw table.

A Structured Streaming file source watches the lake; each micro-batch is de-duplicated
by record_id and anti-joined against the target rows of the same ingest dates before it
is appended. The target table itself is the de-duplication state, so no record_id set
has to be held in streaming state, and a micro-batch replayed after a failure appends
only what is still missing. Late files for old dates are loaded too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfwise.schemas import RAW_COLUMNS, RAW_LISTINGS
from shelfwise.sources.dated import in_dates
from shelfwise.sources.lake import path_exists


def _append_new(target_path: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.dropDuplicates(["record_id"]).select(*RAW_COLUMNS)
        if path_exists(spark, target_path):
            # With the batch's dates as literals, only their partitions of the target are read.
            dates = [row["ingest_date"] for row in rows.select("ingest_date").distinct().collect()]
            existing = (spark.read.schema(RAW_LISTINGS).parquet(target_path)
                        .where(in_dates("ingest_date", dates)).select("record_id"))
            rows = rows.join(existing, "record_id", "left_anti")
        rows.write.mode("append").partitionBy("ingest_date").parquet(target_path)
    return write_batch


def stream_new_listings(spark: SparkSession, lake_path: str, target_path: str,
                        checkpoint_path: str, max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Start the load stream: read the lake with the declared raw schema, append new
    record_ids to `target_path` (partitioned by ingest_date). Progress is kept in
    `checkpoint_path`, outside the output; restarting resumes where it stopped. With
    `available_now` it processes everything available, then stops."""
    reader = spark.readStream.schema(RAW_LISTINGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    source = reader.parquet(lake_path)
    writer = (source.writeStream.foreachBatch(_append_new(target_path))
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


def run_until_caught_up(spark: SparkSession, lake_path: str, target_path: str,
                        checkpoint_path: str, max_files_per_trigger: int | None = None) -> None:
    """Process everything currently in the lake and wait for the stream to finish."""
    q = stream_new_listings(spark, lake_path, target_path, checkpoint_path,
                            max_files_per_trigger, available_now=True)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
