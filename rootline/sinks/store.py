"""State store for incremental jobs: Parquet tables that are updated atomically, one batch at a time.

``<root>/batch_id=N/<table>`` holds only the rows that batch N added or changed, so write cost scales
with the size of the change rather than the table. Batches are merged on read, keeping the latest
version of each key. ``<root>/batch_id=N/<table>.from-M`` holds batches M through N - 1, compacted.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rootline.operators.versions import VersionedRows
from rootline.plans.checkpoints import SizedDataFrame, checkpoint
from rootline.plans.joins import lookup_join, restrict
from rootline.plans.pruning import should_prefilter, build_range_predicate
from rootline.plans.skew import find_hot_keys
from rootline.sinks.folders import NumberedDirectories, Output
from rootline.sources.logs import file_stream_reader

COMPACTION_INTERVAL = 20

_PAGE_ROWS = 2_000
_SIZE_RATIO = 2
_COMPACTED_NAME_PATTERN = re.compile(r"(.+)\.from-(\d+)")


@dataclass(frozen=True)
class Table:
    """Definition of a store table: upserted by ``keys``, or an append-only log if it has no keys.

    A keyed row that fails the SQL predicate ``alive`` is a tombstone for its key. Batches look up rows by
    the ``sorted_by`` column, falling back to the first key. A log without a sort column is write-only.
    """

    name: str
    schema: str
    keys: tuple[str, ...] = ()
    alive: str = "true"
    sorted_by: str | None = None

    @property
    def order(self) -> tuple[str, ...]:
        """The columns by which each file is sorted."""
        return (self.sorted_by, *self.keys) if self.sorted_by else self.keys


Changes = Mapping[Table, Output]


class Store:
    """A directory of tables with a single writer.

    Every ``compact_every`` batches, each sorted table's recent changes are compacted together with any
    previously compacted segments that are not much larger (size-tiered compaction). The number of
    directories a batch reads therefore grows logarithmically with table size, and a large table is
    rewritten only after much of it has changed.
    """

    def __init__(
        self, spark: SparkSession, root: str, compact_every: int = COMPACTION_INTERVAL
    ):
        self.spark = spark
        self.root = root
        self._batches = NumberedDirectories(spark, root, "batch_id")
        self._compact_every = compact_every
        self._n_batches = 0
        # Committed batches are immutable, so their directory listings can be cached.
        self._names_in = cache(
            lambda batch_id: self._batches.files.names_in(self._batches.path(batch_id))
        )

    def batch_ids(self) -> list[int]:
        """Return the committed batch ids in ascending order."""
        return list(range(self.next_batch_id()))

    def next_batch_id(self) -> int:
        """Return the next batch id. Call this before reading the state that the batch depends on."""
        self._n_batches = self._batches.count(self._n_batches)
        return self._n_batches

    def is_replay(self, token: str) -> bool:
        """Return whether the latest batch was committed with this idempotency token."""
        return _token_marker_name(token) in self._names_in(self.next_batch_id() - 1)

    def commit(self, batch_id: int, changes: Changes, token: str | None = None) -> None:
        """Atomically apply changes to all tables. Fails if another writer has already committed the batch id."""
        if batch_id > self.next_batch_id():
            raise ValueError(
                f"Batch {batch_id} cannot come before batch {self._n_batches}"
            )
        outputs = {
            table.name: partial(_write, table, rows) if table.order else rows
            for table, rows in changes.items()
        }
        existing_tables = {
            name
            for name in self._names_in(batch_id - 1)
            if name[0] not in "_." and not _COMPACTED_NAME_PATTERN.fullmatch(name)
        }
        if batch_id and existing_tables != set(outputs):
            # A table that skipped a batch, or was added later, would be silently incorrect from then on.
            raise ValueError(
                f"The store keeps the tables {sorted(existing_tables)}, but this batch writes {sorted(outputs)}"
            )
        if batch_id and batch_id % self._compact_every == 0:
            outputs |= dict(self._compaction(table) for table in changes if table.order)
        if token:
            outputs[_token_marker_name(token)] = self._batches.files.touch
        self._batches.write(batch_id, outputs)

    def log(self, table: Table) -> DataFrame:
        """Return every row written to the table, with its ``batch_id``."""
        return self._read(
            table, [self._folder(table, batch_id) for batch_id in self.batch_ids()]
        )

    def last_changes(self, table: Table) -> DataFrame:
        """Return the rows that the latest batch wrote to the table, with their ``batch_id``."""
        return self._read(
            table,
            [
                self._folder(table, batch_id)
                for batch_id in range(self.next_batch_id())[-1:]
            ],
        )

    def follow(self, table: Table, files_per_batch: int | None = None) -> DataFrame:
        """Stream the table's changelog. Each batch becomes visible once it is committed."""
        reader = file_stream_reader(
            self.spark, _schema_with_batch_id(table), files_per_batch
        )
        return reader.option("basePath", self._batches.root).parquet(
            f"{self._batches.root}/batch_id=*/{table.name}"
        )

    def versions(self, table: Table) -> VersionedRows:
        """Read a sorted table's row versions retained after compaction, from the fewest possible directories."""
        paths = list(self._parts(table).values())
        return VersionedRows(
            self._read(table, paths), table.keys, is_unique=len(paths) == 1
        )

    def current(self, table: Table) -> DataFrame:
        """Return the current snapshot of a keyed table.

        Unchanged rows are not shuffled if few keys changed and those keys are small enough to broadcast.
        """
        paths = list(self._parts(table).values())
        df = self._read(table, paths[-1:])
        if paths[:-1]:
            changes = VersionedRows(self._read(table, paths[:-1]), table.keys)
            changed_keys = checkpoint(changes.rows.select(*table.keys).distinct())
            if should_prefilter(df, changed_keys):
                unchanged_rows = lookup_join(
                    df,
                    changed_keys,
                    table.keys,
                    "left_anti",
                    skewed_like=changed_keys.df,
                )
                df = unchanged_rows.unionByName(changes.latest())
            else:
                df = VersionedRows(self._read(table, paths), table.keys).latest()
        return df.where(table.alive).select(StructType.fromDDL(table.schema).names)

    def unlogged(
        self, table: Table, rows: SizedDataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Return the distinct rows whose keys are not yet in the table's log.

        The table must be sorted by a log position. Only the position ranges covering the input rows are scanned.
        """
        if not rows.rows or not self.next_batch_id():
            return rows.df.distinct()
        stored_rows = self.versions(table).rows
        candidate_keys = stored_rows.select(*keys).where(
            build_range_predicate(rows.df, table.sorted_by)
        )
        if should_prefilter(stored_rows, rows):
            existing_keys = restrict(candidate_keys, rows.select(*keys), may_skew=False)
            return rows.df.distinct().join(existing_keys, list(keys), "left_anti")
        # The join's shuffle co-locates duplicates, so deduplicating first only pays off for hot keys.
        incoming_rows = rows.df.distinct() if find_hot_keys(rows, keys) else rows.df
        return incoming_rows.join(
            candidate_keys.hint("merge"), list(keys), "left_anti"
        ).distinct()

    def _parts(self, table: Table) -> dict[int, str]:
        """Return the table's segment paths, newest first, keyed by the first batch id in each segment."""
        segments, end_id = {}, self.next_batch_id()
        while end_id:
            matches = map(
                _COMPACTED_NAME_PATTERN.fullmatch,
                self._names_in(end_id) if segments else [],
            )
            compacted = next(
                (match for match in matches if match and match[1] == table.name), None
            )
            start_id = int(compacted[2]) if compacted else end_id - 1
            segments[start_id] = (
                f"{self._batches.path(end_id)}/{compacted[0]}"
                if compacted
                else self._folder(table, start_id)
            )
            end_id = start_id
        return segments

    def _compaction(self, table: Table) -> tuple[str, Output]:
        selected, total_bytes = {}, 0
        for start_id, path in self._parts(table).items():
            segment_bytes = self._batches.files.bytes_in(path)
            # The first batch is often a bulk load, so it gets the same size check as a compacted segment.
            if (
                len(selected) > 1
                and (_COMPACTED_NAME_PATTERN.fullmatch(path) or not start_id)
                and segment_bytes > _SIZE_RATIO * total_bytes
            ):
                break
            selected[start_id], total_bytes = path, total_bytes + segment_bytes
        df = self._read(table, list(selected.values()))
        if table.keys:
            # A tombstone must be retained as long as an older segment may contain its key.
            df = (
                VersionedRows(df, table.keys)
                .latest()
                .where("true" if min(selected) else table.alive)
            )
        # The hash acts as a salt, spreading a hot key's rows across several range partitions.
        repartitioned = df.repartitionByRange(*table.order, F.xxhash64(*df.columns))
        return f"{table.name}.from-{min(selected)}", partial(
            _write, table, repartitioned
        )

    def _folder(self, table: Table, batch_id: int) -> str:
        return f"{self._batches.path(batch_id)}/{table.name}"

    def _read(self, table: Table, paths: Sequence[str]) -> DataFrame:
        """Read segments. ``batch_id`` comes from the partition path, or from a stored column if compacted."""
        schema = _schema_with_batch_id(table)
        if not paths:
            return self.spark.createDataFrame([], schema).where("false")
        compacted_paths = [
            path for path in paths if _COMPACTED_NAME_PATTERN.fullmatch(path)
        ]
        if len(compacted_paths) == len(paths):
            return self.spark.read.schema(schema).parquet(*compacted_paths)
        reader = self.spark.read.schema(schema).option("basePath", self._batches.root)
        df = reader.parquet(*(path for path in paths if path not in compacted_paths))
        return (
            df.unionByName(self._read(table, compacted_paths))
            if compacted_paths
            else df
        )


def _write(table: Table, rows: DataFrame, path: str) -> None:
    rows.sortWithinPartitions(*table.order).write.option(
        "parquet.page.row.count.limit", _PAGE_ROWS
    ).parquet(path)


def _schema_with_batch_id(table: Table) -> str:
    return f"{table.schema}, batch_id BIGINT"


def _token_marker_name(token: str) -> str:
    return f"_token-{token}"
