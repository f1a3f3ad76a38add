"""Maintain lineages from a stream of text lines and write the changes as text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rootline.functions.paths import report_line
from rootline.jobs.edges import REJECTED_LINES
from rootline.jobs.maintenance import StoredHierarchy
from rootline.plans.checkpoints import checkpoint
from rootline.plans.joins import lookup_join
from rootline.plans.pruning import fetch
from rootline.sinks.store import Changes, Store, Table
from rootline.sources.lines import lines_to_edge_log, number_text_lines, refused_lines
from rootline.streaming.runner import commit_batches

TEXT_FEED = Table("feed", "line STRING")
PROCESSED_LINES = Table("taken_lines", "line_no BIGINT", sorted_by="line_no")
LATE_LINES = Table("late_lines", "line_no BIGINT, line STRING")
PROCESSED_FILES = Table("taken_files", "file_path STRING", sorted_by="file_path")
PROGRESS = Table("progress", "line_no BIGINT, seq BIGINT")


def maintain_from_lines(
    lines: DataFrame, output: str, checkpoint_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain lineages from lines of edge pairs and write each change to the text files in `feed`.

    The stream contains either numbered lines or plain lines from ``stream_text_lines``. Plain lines are numbered
    in file name order, continuing from the previous batch. Already processed lines and files are ignored. A new
    line numbered below an earlier batch's lines would overwrite newer edges, so it goes to `late_lines` instead.
    """
    store = Store(lines.sparkSession, output)
    hierarchy = StoredHierarchy(store)

    def process_batch(batch_df: DataFrame) -> Changes:
        progress = store.last_changes(PROGRESS).drop("batch_id")
        last_line_no, last_seq = progress.first() or (None, None)
        file_changes = {}
        if "line_no" not in batch_df.columns:
            batch_files = checkpoint(batch_df.select("file_path").distinct())
            processed_files = checkpoint(
                fetch(store.versions(PROCESSED_FILES).rows, batch_files)
            )
            batch_df = number_text_lines(
                batch_df, last_line_no or 0, except_files=processed_files
            )
            file_changes = {
                PROCESSED_FILES: lookup_join(
                    batch_files.df, processed_files, ["file_path"], "left_anti"
                )
            }
        new_lines = checkpoint(
            store.unlogged(PROCESSED_LINES, checkpoint(batch_df), ["line_no"])
        ).df
        is_late = (F.col("line_no") < last_line_no).eqNullSafe(True)
        edge_log = checkpoint(
            lines_to_edge_log(new_lines.where(~is_late), last_seq or 0)
        ).df

        effect, changes = hierarchy.preview(edge_log)
        positions = progress.union(edge_log.select("line_no", "seq")).union(
            new_lines.selectExpr("line_no", "NULL")
        )
        return {
            **changes,
            **file_changes,
            TEXT_FEED: effect.lineage_changes()
            .select(report_line("id", "parents"))
            .write.text,
            REJECTED_LINES: refused_lines(new_lines),
            PROCESSED_LINES: new_lines.select("line_no"),
            LATE_LINES: new_lines.where(is_late),
            PROGRESS: positions.agg(
                F.max("line_no").alias("line_no"), F.max("seq").alias("seq")
            ),
        }

    return commit_batches(lines, store, process_batch, checkpoint_dir, interval)
