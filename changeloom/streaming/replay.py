"""Replay a stored log through a stream using its original batch boundaries.

Merge results depend on batch boundaries. A stream would normally process a backlog
as a single batch; replaying reproduces the batches it would have seen running on schedule.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from changeloom.functions.sql import literal
from changeloom.sources.files import TemporaryFolder
from changeloom.streaming.runner import StreamJob


def batch_id_expr(cutoffs: Sequence[datetime]) -> str:
    """Return SQL for a record's batch ID by load time: 0 before the first cutoff, 1 before the second, and so on."""
    return (
        "("
        + " + ".join(
            [
                "0",
                *(
                    f"IF(dw_created_date < {literal(cutoff)}, 0, 1)"
                    for cutoff in cutoffs
                ),
            ]
        )
        + ")"
    )


def replay_batches(
    job: StreamJob, records_df: DataFrame, cutoffs: Sequence[datetime]
) -> None:
    """Run ``job`` over the batches not yet committed to its checkpoint, restarting the query once at the midpoint.

    Resumes from the checkpoint after a crash, and is a no-op once all batches are committed. Batches are copied
    into the stream's input directory one at a time, and each half's copies are removed once it is committed.
    """
    input_dir = (job.folder / "inbox").create()
    num_batches = len(cutoffs) + 1
    source = (
        job.lake.spark.readStream.schema(records_df.schema)
        .option("recursiveFileLookup", True)
        .parquet(input_dir.path)
    )
    if input_dir.names("*"):
        job.drain(source)
    next_batch_id = job.finished_batches()
    if next_batch_id >= num_batches:
        return
    staging_dir = TemporaryFolder(job.folder)
    try:
        pending_df = records_df.selectExpr(
            "*", f"{batch_id_expr(cutoffs)} AS batch"
        ).where(f"batch >= {next_batch_id}")
        pending_df.write.parquet(staging_dir.path, mode="append", partitionBy="batch")
        midpoint = max(next_batch_id, num_batches // 2)
        for batch_ids in filter(
            None, [range(next_batch_id, midpoint), range(midpoint, num_batches)]
        ):
            run_input_dir = TemporaryFolder(input_dir)
            query = job.start(source, interval="0 seconds")
            try:
                for batch_id in batch_ids:
                    batch_dir = staging_dir / f"batch={batch_id}"
                    if not batch_dir.exists():
                        # An empty file still triggers a micro-batch, which keeps batch IDs aligned.
                        records_df.limit(0).write.parquet(batch_dir.path)
                    batch_dir.move_to(run_input_dir / f"batch-{batch_id}")
                    job.await_batch(query, batch_id)
            finally:
                query.stop()
            run_input_dir.remove()
    finally:
        staging_dir.remove()
