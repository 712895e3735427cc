"""Landed report snapshots applied to the stores as they arrive.

Each micro-batch of responses is typed and quarantined, merged into the
four stores and followed by a summary refresh for the dates it touched (see
``operators.restate.apply_responses``).  The merge keeps, per key, the row
with the latest fetch time, so the stores end the same whatever order the
files landed in and however the stream was cut; a replayed file, or a
micro-batch redone after a failure, changes nothing but audit times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siteledger.operators.restate import apply_responses


def run_restatements(spark: SparkSession, stream: DataFrame, root: str,
                     checkpoint: str, available_now: bool = True):
    """Start applying the response stream to the stores under ``root``."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        apply_responses(spark, root, batch, f"batch-{batch_id:012d}")

    writer = (stream.writeStream.foreachBatch(each_batch)
              .option("checkpointLocation", checkpoint))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime="1 minute"))
    return writer.start()
