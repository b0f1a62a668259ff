"""Feeds: landing directories where a source system delivers Parquet files."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from ledgerspark.sources import files
from ledgerspark.sources.scratch import scratch_root


def read_feed(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def run_available_now(writer: DataStreamWriter) -> None:
    """Start a streaming query from its checkpoint, process all available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def _assign_replay_batch(df: DataFrame, arrival_col: str, num_batches: int) -> Column:
    """Return a batch index that splits rows into roughly equal batches by arrival time."""
    seconds = F.expr(f"bigint({arrival_col} - timestamp_ntz'1970-01-01')")
    probabilities = [i / num_batches for i in range(1, num_batches)]
    bounds = df.select(seconds.alias("seconds")).approxQuantile(
        "seconds", probabilities, 0.01
    )
    return sum(
        (F.when(seconds > bound, 1).otherwise(0) for bound in bounds), start=F.lit(0)
    )


def replay(
    df: DataFrame,
    arrival_col: str,
    build_writer: Callable[[DataFrame], DataStreamWriter],
    num_batches: int = 3,
) -> None:
    """Replay all rows of a stored table through a streaming job in arrival order.

    Rows are split into batches by the timestamp column ``arrival_col``. The job is stopped after
    each batch and restarted from its checkpoint for the next.
    """
    spark = df.sparkSession
    with files.own_folder(spark, scratch_root(spark)) as tmp_dir:
        staging_dir = f"{tmp_dir}/waiting"
        feed_dir = f"{tmp_dir}/feed"
        batched_df = df.withColumn(
            "delivery", _assign_replay_batch(df, arrival_col, num_batches)
        )
        batched_df.write.partitionBy("delivery").parquet(staging_dir)
        files.make_directory(spark, feed_dir)
        writer = build_writer(read_feed(spark, feed_dir, df.schema))
        for name in sorted(files.list_directory(spark, staging_dir)):
            if name.startswith("delivery="):
                files.move(spark, f"{staging_dir}/{name}", f"{feed_dir}/{name}")
                run_available_now(writer)
