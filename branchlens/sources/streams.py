"""Run checkpointed streaming queries with exactly-once processing of micro-batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from branchlens.sources.files import FileSystem
from branchlens.sources.saved import SavedTable
from branchlens.sources.scratch import scratch_released

# Id of the empty batch that initializes a job's tables when no data has arrived yet.
BEFORE_FIRST_BATCH = -1

# After this many appends, a partition is compacted into one folder together with the next batch.
_MOST_APPENDS = 32


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a reader for new files of any age. By default Spark skips files a week older than the newest seen."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def run_stream(writer: DataStreamWriter, folder: str, every: str | None = None) -> None:
    """Process all available files or, given a trigger interval, run until stopped. Checkpoints go in ``folder``."""
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    query = writer.option("checkpointLocation", f"{folder}/checkpoint").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_foreach_batch(
    stream_df: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
    check: Callable[[], None] | None = None,
) -> None:
    """Call ``process_batch`` with each micro-batch of new or updated rows and its batch id.

    Data staged during a batch is deleted afterwards. ``check`` runs before each batch and can raise to stop the stream.
    """
    spark = stream_df.sparkSession

    def process_and_clean_up(batch_df: DataFrame, batch_id: int) -> None:
        if check:
            check()
        with scratch_released(spark):
            process_batch(batch_df, batch_id)

    run_stream(
        stream_df.writeStream.outputMode("update").foreachBatch(process_and_clean_up),
        folder,
        every,
    )
    if not FileSystem(spark, folder).names(f"{folder}/checkpoint/commits"):
        process_batch(
            spark.createDataFrame([], stream_df.schema).limit(0), BEFORE_FIRST_BATCH
        )


def has_batch(table: SavedTable, batch_id: int) -> bool:
    """Return whether the table already contains the batch. Spark replays an uncommitted last batch on restart."""
    if table.exists and table.notes["batch_id"] > batch_id:
        raise RuntimeError(
            f"{table.location} is ahead of its stream's checkpoint; start again in a new output folder."
        )
    return table.exists and table.notes["batch_id"] == batch_id


def merge_stream(
    stream_df: DataFrame,
    table: SavedTable,
    combine: Callable[[DataFrame], DataFrame],
    prepare: Callable[[DataFrame], DataFrame],
    every: str | None = None,
    check: Callable[[], None] | None = None,
) -> DataFrame:
    """Transform each micro-batch with ``prepare``, merge it into ``table``, and return the table's contents."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not has_batch(table, batch_id):
            table.merge(prepare(batch_df), combine, batch_id=batch_id)

    run_foreach_batch(stream_df, table.location, merge_batch, every, check)
    return table.read()


def append_stream(
    stream_df: DataFrame,
    table: SavedTable,
    prepare: Callable[[DataFrame], DataFrame],
    every: str | None = None,
    check: Callable[[], None] | None = None,
) -> DataFrame:
    """Transform each micro-batch with ``prepare``, append it to ``table``, and return the table's contents."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if has_batch(table, batch_id):
            return
        if partitions_to_compact := [
            partition
            for partition in table.parts
            if len(table.folders([partition])) >= _MOST_APPENDS
        ]:
            table.replace(
                prepare(batch_df).unionByName(table.read(partitions_to_compact)),
                partitions_to_compact,
                batch_id=batch_id,
            )
        else:
            table.append(prepare(batch_df), batch_id=batch_id)

    run_foreach_batch(stream_df, table.location, append_batch, every, check)
    return table.read()
