"""The exactly-once sink shared by all streaming jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from dormer.sources.layer import Layer, Release

type Merge = Callable[[Release, DataFrame], object]


def merge_stream(
    stream_df: DataFrame,
    layer: Layer,
    job_name: str,
    merge_fn: Merge,
    *,
    every: str | None = None,
) -> None:
    """Call `merge_fn` for each micro-batch and commit its writes as one release.

    Without `every`, the job processes the data that has arrived since its last run and returns.
    With a trigger interval such as '5 minutes', it keeps polling until its query is stopped.

    Spark replays the last batch after a failure. The batch id is committed atomically with the
    batch's writes, so an already committed batch is detected and skipped. The checkpoint is stored
    inside the layer because the two are only valid together.
    """
    last_batch_key = f"{job_name}.last_batch"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with layer.release() as release:
            if batch_id > release.marks.get(last_batch_key, -1):
                merge_fn(release, batch_df)
                release.marks[last_batch_key] = batch_id

    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        stream_df.writeStream.queryName(f"{job_name} into {layer.root}")
        .option("checkpointLocation", f"{layer.root}/_checkpoints/{job_name}")
        .trigger(**trigger)
        .foreachBatch(commit_batch)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
