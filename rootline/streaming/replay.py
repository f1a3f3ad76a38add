"""Replay a stored log through a streaming job in micro-batches, for backfills or dry runs."""

from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rootline.functions.clock import utc_month
from rootline.plans.checkpoints import new_scratch_path
from rootline.plans.ordering import compute_range_boundaries, range_index
from rootline.sinks.folders import FileSystem, NumberedDirectories
from rootline.sources.logs import stream_log

StreamingJob = Callable[..., StreamingQuery]


def ordered_batch_number(log: DataFrame, position_col: str, n_batches: int) -> Column:
    """Assign batch numbers by splitting the log into contiguous ranges of similar size."""
    return range_index(
        position_col, compute_range_boundaries(log, position_col, n_batches)
    )


def shuffled_batch_number(position_col: str, n_batches: int) -> Column:
    """Assign batch numbers by hash, so each batch contains rows from across the log."""
    return F.pmod(F.xxhash64(position_col), F.lit(n_batches))


def get_month_start_seqs(edge_log: DataFrame) -> dict[int, int]:
    """Return the first ``seq`` of each UTC month (``yyyymm``) in the log, in order.

    A month that first appears after a later month is skipped.
    """
    first_seqs = (
        edge_log.groupBy(utc_month("sent_at").alias("month"))
        .agg(F.min("seq").alias("seq"))
        .collect()
    )
    month_starts: dict[int, int] = {}
    for month, seq in sorted(first_seqs, key=lambda row: row["seq"]):
        if not month_starts or month > max(month_starts):
            month_starts[month] = seq
    return month_starts


def replay(
    logs: Sequence[tuple[DataFrame, Column]], job: StreamingJob, output: str
) -> None:
    """Feed each log's rows unchanged to a job in batch number order, restarting the job for each batch.

    The job takes one stream per log. A single Spark job stages all of a log's batches. Each batch is then
    moved into the source directory with one rename, so it forms one micro-batch regardless of its file count.
    """
    spark = logs[0][0].sparkSession
    work_dir = new_scratch_path(spark, "replay")
    streams, moves_by_batch = [], defaultdict(list)
    for i, (log, batch_number) in enumerate(logs):
        staging = NumberedDirectories(spark, f"{work_dir}/waiting-{i}", "delivery")
        input_dir = f"{work_dir}/arrived-{i}"
        log.withColumn("delivery", batch_number).write.partitionBy("delivery").parquet(
            staging.root
        )
        staging.files.make_folder(input_dir)
        streams.append(stream_log(spark, input_dir, log.schema))
        for batch_id in staging.numbers():
            moves_by_batch[batch_id].append(
                (staging.path(batch_id), f"{input_dir}/{batch_id}")
            )
    fs = FileSystem(spark, work_dir)
    for batch_id in sorted(moves_by_batch):
        for staged_path, target_path in moves_by_batch[batch_id]:
            fs.move_into_place(staged_path, target_path)
        job(*streams, output, f"{work_dir}/checkpoint").awaitTermination()
