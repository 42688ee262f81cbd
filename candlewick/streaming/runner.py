"""Run a streaming query until all available data has been processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame


def process_available_batches(
    stream: DataFrame,
    state_dir: str,
    batch_handler: Callable[[DataFrame, int], object],
    output_mode: str = "append",
) -> None:
    """Call ``batch_handler`` at least once with each pending micro-batch and its id, then stop."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(batch_handler)
        .option("checkpointLocation", f"{state_dir}/progress")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
