"""Session settings that control query plan selection. None of them affects results."""

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.rootline.broadcastBytes"
HOT_KEY_ROWS = "spark.rootline.hotKeyRows"

_DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
_DEFAULT_HOT_KEY_ROWS = 20_000
_MIN_TASKS = 8
_SPLITS_PER_TASK = 4
_MAX_SPLITS = 4_096


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold in measured, uncompressed bytes. Defaults to -1 if auto-broadcast is disabled."""
    is_disabled = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")
    return int(
        spark.conf.get(
            BROADCAST_BYTES, "-1" if is_disabled else str(_DEFAULT_BROADCAST_BYTES)
        )
    )


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count below which a key is never worth splitting."""
    return int(spark.conf.get(HOT_KEY_ROWS, str(_DEFAULT_HOT_KEY_ROWS)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_max_hot_keys(spark: SparkSession) -> int:
    """Return the maximum number of hot keys: one per task, since each has at least an average task's row count."""
    return max(shuffle_partitions(spark), _MIN_TASKS)


def get_hot_key_split_count(spark: SparkSession) -> int:
    """Return the number of splits per hot key: several per task, to balance the load."""
    return min(_SPLITS_PER_TASK * get_max_hot_keys(spark), _MAX_SPLITS)
