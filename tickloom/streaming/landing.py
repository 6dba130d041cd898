"""Read a landing directory as a stream, and replay an archived feed into a landing directory."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.functions.values import nan_to_null
from tickloom.sources.absent_columns import fail_on_sentinels, with_sentinel_defaults
from tickloom.sources.folder import StorageDirectory


@dataclass(frozen=True)
class Landing:
    """A directory of incoming Parquet files and the settings used to stream it.

    Attributes:
        path: The landing directory. Files may be in subdirectories and must appear atomically.
        max_bytes_per_increment: Approximate size limit of each micro-batch when processing a backlog.
        poll_interval: Trigger interval for a long-running query, such as ``"5 minutes"``. By default a job
            processes the available files and returns, which suits scheduled runs.
    """

    path: str
    max_bytes_per_increment: int = 256 * 2**30
    poll_interval: str | None = None

    def stream(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read incoming files as a stream. A file with a missing column fails the job until it is replaced."""
        options = {
            "recursiveFileLookup": True,
            "maxBytesPerTrigger": self.max_bytes_per_increment,
        }
        raw_df = (
            spark.readStream.schema(with_sentinel_defaults(schema))
            .options(**options)
            .parquet(self.path)
        )
        return nan_to_null(fail_on_sentinels(raw_df))

    def run(
        self,
        stream_df: DataFrame,
        sink: Callable[[DataFrame], None],
        checkpoint_dir: str,
    ) -> None:
        """Pass each micro-batch to ``sink``, resuming from the checkpoint. One may be redelivered after a crash."""
        trigger = (
            {"processingTime": self.poll_interval}
            if self.poll_interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.foreachBatch(
            lambda batch_df, _: sink(batch_df)
        ).trigger(**trigger)
        query = writer.start(checkpointLocation=checkpoint_dir)
        try:
            query.awaitTermination()
        finally:
            query.stop()


def replay_in_batches(
    df: DataFrame, work_dir: str, num_batches: int = 3
) -> Iterator[Landing]:
    """Publish ``df`` under ``work_dir`` in batches, yielding the landing zone after each one.

    Rows are hash-partitioned, so corrections and cancellations often arrive before the rows they refer to.
    """
    storage = StorageDirectory(df.sparkSession, work_dir)
    batched_df = df.withColumn(
        "increment", F.pmod(F.xxhash64(*df.columns), F.lit(num_batches))
    )
    batched_df.write.partitionBy("increment").parquet(storage.path_of("waiting"))
    for batch_index in range(num_batches):
        staging_path = f"waiting/increment={batch_index}"
        landing_path = f"landing/increment-{batch_index}"
        if storage.exists(staging_path):
            storage.publish(staging_path, landing_path)
        else:
            storage.create_folder(landing_path)
        yield Landing(storage.path_of("landing"))
