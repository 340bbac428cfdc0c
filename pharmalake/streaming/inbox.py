"""Stream Parquet files from a landing directory."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pharmalake.storage.warehouse import Warehouse


@dataclass(frozen=True)
class Inbox:
    """A landing directory used as a streaming file source.

    With an `interval`, such as '10 minutes', the query polls on a processing-time trigger. Without one, it
    processes all available files and stops, which suits scheduled runs.
    """

    folder: str
    files_per_batch: int = 1000
    interval: str | None = None

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        options = {
            "maxFilesPerTrigger": self.files_per_batch,
            "recursiveFileLookup": True,
        }
        return spark.readStream.schema(schema).options(**options).parquet(self.folder)

    def start(
        self,
        stream: DataFrame,
        warehouse: Warehouse,
        table: str,
        write_batch: Callable[[DataFrame], object],
        mode: str = "append",
    ) -> StreamingQuery:
        """Pass each micro-batch to `write_batch`. Restarts resume from a checkpoint in the table's directory."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream.writeStream.outputMode(mode)
            .foreachBatch(lambda batch_df, _: write_batch(batch_df))
            .trigger(**trigger)
            .start(checkpointLocation=f"{warehouse.root}/{table}/_progress")
        )
