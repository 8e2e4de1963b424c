"""Start streaming queries that write their micro-batches to stored tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gustline.operators.dedupe import first_per_key
from gustline.sources.store import RefreshedTable, Table


def start(
    stream: DataFrame,
    table: Table,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
    mode: str = "append",
    **options: str,
) -> StreamingQuery:
    """Call `process_batch` with each micro-batch and its ID, checkpointing by default with `table`.

    After a failure Spark replays the same batch with the same ID. Table writes are idempotent, so
    a batch that is already committed is skipped.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.outputMode(mode)
        .foreachBatch(process_batch)
        .options(**{"checkpointLocation": str(table.progress)} | options)
        .trigger(**trigger)
        .start()
    )


def start_upsert(
    aggregated_df: DataFrame,
    table: RefreshedTable,
    keys: Sequence[str],
    keep_condition: Column,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert a streaming aggregation into `table` by key, keeping rows that meet `keep_condition`."""
    table.create(aggregated_df.schema)

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            # The aggregation commits its state only if the batch is evaluated.
            updates_df.write.format("noop").mode("append").save()
            return
        versions = updates_df.withColumn("_age", F.lit(0)).unionByName(
            table.read().withColumn("_age", F.lit(1))
        )
        table.write(
            first_per_key(versions, keys, ["_age"]).drop("_age").filter(keep_condition),
            batch_id,
        )

    return start(aggregated_df, table, upsert_batch, every, mode="update")
