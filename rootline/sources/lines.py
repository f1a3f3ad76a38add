"""Read and parse text lines of the form ``child parent child parent ...``."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rootline.functions.paths import array_length
from rootline.plans.checkpoints import SizedDataFrame, checkpoint
from rootline.plans.joins import lookup_join
from rootline.plans.ordering import with_global_running_total
from rootline.sources.logs import file_stream_reader

# Characters trimmed from both ends of a line, and the single-character token delimiters.
_TRIM_CHARS = "".join(map(chr, range(0x21)))
_SEPARATOR = r"[ \t\n\x0B\f\r]"

_FILE_SPLIT_COLUMNS = ("file_path", "file_block_start")


def tokenize_line(line_col: str) -> Column:
    """Split a line into tokens. Consecutive separators yield empty tokens, and an empty line yields one."""
    return F.split(F.btrim(line_col, F.lit(_TRIM_CHARS)), _SEPARATOR)


def refused_lines(lines: DataFrame) -> DataFrame:
    """Return ``(line_no, line, n_tokens)`` for lines whose odd token count leaves a child without a parent."""
    token_counts = lines.select(
        "line_no", "line", array_length(tokenize_line("line")).alias("n_tokens")
    )
    return token_counts.where(F.col("n_tokens") % 2 == 1)


def parse_line_pairs(lines: DataFrame) -> DataFrame:
    """Return ``(line_no, pair_no, child_id, parent_id)`` for each pair in each valid line."""
    return _explode_pairs(_parse_valid_lines(lines)).select(
        "line_no", "pair_no", "child_id", "parent_id"
    )


def lines_to_edge_log(lines: DataFrame, after_seq: int = 0) -> DataFrame:
    """Parse lines into pairs with consecutive ``seq`` values after ``after_seq``, ordered by line and pair.

    Unlike packing both numbers into one value, a running count cannot overflow for any line number or length.
    """
    running_totals = with_global_running_total(
        checkpoint(_parse_valid_lines(lines)).df, "line_no", "through", F.col("n_pairs")
    )
    seq = F.col("through") - F.col("n_pairs") + F.col("pair_no") + after_seq
    return _explode_pairs(running_totals).select(
        "line_no", "pair_no", seq.alias("seq"), "child_id", "parent_id"
    )


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files in parallel as ``(line_no, line)``, numbered from 1 across the files in name order."""
    return number_text_lines(_with_file_split(spark.read.text(path)))


def stream_text_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Stream lines from text files under a directory, recursively, as input for ``number_text_lines``."""
    return _with_file_split(
        file_stream_reader(spark, "value STRING").text(
            directory, recursiveFileLookup=True
        )
    )


def number_text_lines(
    lines: DataFrame, after_line: int = 0, except_files: SizedDataFrame | None = None
) -> DataFrame:
    """Assign line numbers starting after ``after_line``. The input must come directly from a file scan, unshuffled."""
    lines = checkpoint(lines.withColumn("row", F.monotonically_increasing_id())).df
    splits = lines.groupBy(*_FILE_SPLIT_COLUMNS).agg(
        F.count("*").alias("n_lines"), F.max("row").alias("last_row")
    )
    if except_files:
        splits = lookup_join(splits, except_files, ["file_path"], "left_anti")
    # This unpartitioned window has one row per file split, no more than Spark already lists to plan the scan.
    offset = (
        F.sum("n_lines").over(Window.orderBy(*_FILE_SPLIT_COLUMNS))
        - F.col("last_row")
        + after_line
    )
    with_offsets = lookup_join(
        lines,
        checkpoint(splits.select(*_FILE_SPLIT_COLUMNS, offset.alias("shift"))),
        _FILE_SPLIT_COLUMNS,
        "inner",
    )
    return with_offsets.select((F.col("row") + F.col("shift")).alias("line_no"), "line")


def _with_file_split(df: DataFrame) -> DataFrame:
    return df.select(
        *(f"_metadata.{name}" for name in _FILE_SPLIT_COLUMNS),
        F.make_valid_utf8("value").alias("line"),
    )


def _parse_valid_lines(lines: DataFrame) -> DataFrame:
    tokenized = lines.select("line_no", tokenize_line("line").alias("tokens"))
    return tokenized.where("size(tokens) % 2 = 0").withColumn(
        "n_pairs", F.expr("size(tokens) DIV 2")
    )


def _explode_pairs(valid_lines: DataFrame) -> DataFrame:
    exploded = valid_lines.withColumn(
        "pair_no", F.explode(F.sequence(F.lit(1), "n_pairs"))
    )
    parent_index = (2 * F.col("pair_no") - 1).cast("int")
    return exploded.withColumns(
        {
            "child_id": F.get("tokens", parent_index - 1),
            "parent_id": F.get("tokens", parent_index),
        }
    )
