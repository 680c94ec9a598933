"""Upserts and deletes on plain Parquet, at a cost that scales with the changes rather than the table size."""

import json
import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from tablewright.functions.columns import columns
from tablewright.operators.duplicates import latest_per_key
from tablewright.runtime import (
    MAX_SHUFFLE_PARTITIONS,
    STORED_BYTES_PER_SORT_TASK,
    core_count,
    get_size_setting_bytes,
    create_small_dataframe,
)
from tablewright.sources import filesystem

VERSION = "_version"
DELETED = "_deleted"
PART = "_part"
INITIAL_VERSION = -1
# Above this on-disk size, the changes have too many keys to broadcast.
MAX_BROADCAST_CHANGES_BYTES = 16 << 20


class Run(NamedTuple):
    """A directory of rows with unique keys, all in the same partition."""

    folder: str
    n_bytes: int


@dataclass
class KeyedTable:
    """A single-writer, merge-on-read table with one row per key. Keys must not be null.

    ``part_by`` is an integer partition expression that must be constant for each key. A merge appends a
    new run to each affected partition and neither reads nor writes the others. When a partition exceeds
    ``max_runs``, its newest runs are compacted into one. An older run is included only once the newer
    runs together reach its size, so each row is rewritten a logarithmic number of times.

    A merge is atomic: it commits when its entry in ``log`` lists the current runs, so a partial failure has
    no effect. Directories not listed in the latest entry are never read again and can be deleted.
    For each key, the latest merge takes precedence or, if ``newest_by`` is set, the row that sorts last by it.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    newest_by: Sequence[str] = ()
    part_by: Column | None = None
    max_runs: int = 16
    _n_entries: int | None = field(default=None, init=False, repr=False)

    def create_if_absent(self, df: DataFrame) -> None:
        """Initialize the table from rows with unique keys, unless it already exists."""
        self.merge(df, INITIAL_VERSION)

    def merge(
        self,
        changes_df: DataFrame,
        version: int | None = None,
        delete_if: Column | None = None,
    ) -> None:
        """Upsert ``changes_df``, which must have unique keys, and delete the rows that match ``delete_if``.

        ``version`` defaults to the next version. Streaming callers pass the batch ID to make the merge
        idempotent: a replayed batch is skipped.
        """
        latest_version, runs = self._state()
        if version is None:
            version = 0 if latest_version is None else latest_version + 1
        if latest_version is not None and version <= latest_version:
            return
        is_deleted = (
            lit(False) if delete_if is None else coalesce(delete_if, lit(False))
        )
        flagged_df = changes_df.select(
            *columns(self.schema.names), is_deleted.alias(DELETED)
        )
        for part, run in self._write(flagged_df, "changes", version).items():
            runs.setdefault(part, []).append(run)
        self._fold(runs, version)
        log_entry = json.dumps({"version": version, "runs": runs}).encode()
        filesystem.write_bytes(
            self.spark, self._entry(self._n_entries, "runs.json"), log_entry
        )
        filesystem.touch(self.spark, self._entry(self._n_entries, "_SUCCESS"))

    def is_new(self) -> bool:
        return not self.has_version(INITIAL_VERSION)

    def has_version(self, version: int) -> bool:
        latest_version, _ = self._state()
        return latest_version is not None and latest_version >= version

    def read(
        self, partition_filter: Callable[[int], bool] = lambda part: True
    ) -> DataFrame:
        """Return the current snapshot, limited to the partitions that match ``partition_filter``."""
        _, runs = self._state()
        selected_runs = (
            part_runs for part, part_runs in runs.items() if partition_filter(part)
        )
        return (
            self._overlay(selected_runs)
            .filter(~col(DELETED))
            .select(columns(self.schema.names))
        )

    def _fold(self, runs: dict[int, list[Run]], version: int) -> None:
        """Compact the partitions that exceed ``max_runs``, updating ``runs`` in place."""
        starts = {
            part: _find_compaction_start(part_runs)
            for part, part_runs in runs.items()
            if len(part_runs) > self.max_runs
        }
        if not starts:
            return
        merged_df = self._overlay(runs[part][start:] for part, start in starts.items())
        # Retain a tombstone as long as an older run may still contain the deleted row.
        is_full_compaction = self._part().isin(
            [part for part, start in starts.items() if start == 0]
        )
        compacted_runs = self._write(
            merged_df.filter(~(col(DELETED) & is_full_compaction)), "folded", version
        )
        for part, start in starts.items():
            runs[part][start:] = (
                [compacted_runs[part]] if part in compacted_runs else []
            )

    def _overlay(self, runs_by_part: Iterable[list[Run]]) -> DataFrame:
        """Merge the runs and return the latest row for each key.

        Each partition's base (oldest) run is only joined, so it is not shuffled when the changes are small.
        """
        run_lists = [runs for runs in runs_by_part if runs]
        base_df, delta_runs = self._scan([runs[0] for runs in run_lists]), [
            run for runs in run_lists for run in runs[1:]
        ]
        if not delta_runs:
            return base_df
        changes_df = self._scan(delta_runs)
        keys = list(self.keys)
        changed_keys_df = changes_df.select(columns(keys))
        delta_bytes = _total_bytes(delta_runs)
        total_bytes = sum(map(_total_bytes, run_lists))
        broadcast_threshold = get_size_setting_bytes(
            self.spark, "spark.sql.autoBroadcastJoinThreshold"
        )
        if delta_bytes > min(MAX_BROADCAST_CHANGES_BYTES, broadcast_threshold):
            base_df, changed_keys_df = (
                self._dealt_by_key(df, total_bytes) for df in (base_df, changed_keys_df)
            )
            changed_keys_df = changed_keys_df.hint("merge")
        if self.newest_by:
            changes_df = changes_df.unionByName(
                base_df.join(changed_keys_df, keys, "left_semi")
            )
        if self.newest_by or max(map(len, run_lists)) > 2:
            versions_df = self._dealt_by_key(changes_df, delta_bytes)
            changes_df = latest_per_key(versions_df, keys, [*self.newest_by, VERSION])
        return changes_df.unionByName(base_df.join(changed_keys_df, keys, "left_anti"))

    def _dealt_by_key(self, df: DataFrame, n_bytes: int) -> DataFrame:
        """Repartition by key into enough partitions to sort ``n_bytes`` of runs, regardless of session config."""
        n_tasks = min(
            math.ceil(n_bytes / STORED_BYTES_PER_SORT_TASK), MAX_SHUFFLE_PARTITIONS
        )
        if n_tasks <= 1:
            return df
        return df.repartition(max(n_tasks, core_count(self.spark)), *columns(self.keys))

    def _scan(self, runs: list[Run]) -> DataFrame:
        schema = (
            StructType(list(self.schema)).add(DELETED, "boolean").add(VERSION, "long")
        )
        if not runs:
            return create_small_dataframe(self.spark, [], schema)
        run_paths = (filesystem.join(self.path, run.folder) for run in runs)
        return self.spark.read.schema(schema).parquet(*run_paths)

    def _write(self, df: DataFrame, kind: str, version: int) -> dict[int, Run]:
        relative_path = f"{kind}/version={version}"
        output_dir = filesystem.join(self.path, relative_path)
        df = df.withColumns({VERSION: lit(version).cast("long"), PART: self._part()})
        if self.part_by is not None:
            df = df.hint("rebalance", PART)
        df.write.mode("overwrite").partitionBy(PART).parquet(output_dir)
        part_dirs = [
            entry
            for entry in filesystem.list_dir(self.spark, output_dir)
            if entry.startswith(f"{PART}=")
        ]
        sizes = {
            part_dir: filesystem.get_size_bytes(
                self.spark, filesystem.join(output_dir, part_dir)
            )
            for part_dir in part_dirs
        }
        return {
            int(part_dir.partition("=")[2]): Run(f"{relative_path}/{part_dir}", size)
            for part_dir, size in sizes.items()
        }

    def _part(self) -> Column:
        return lit(0) if self.part_by is None else self.part_by

    def _state(self) -> tuple[int | None, dict[int, list[Run]]]:
        """Return the latest version and its runs per partition, oldest first.

        The log directory is listed only on the first call.
        """
        if self._n_entries is None:
            committed_entries = filesystem.list_committed_partitions(
                self.spark, filesystem.join(self.path, "log"), "entry"
            )
            self._n_entries = max(committed_entries, default=-1) + 1
        while filesystem.exists(self.spark, self._entry(self._n_entries, "_SUCCESS")):
            self._n_entries += 1
        if not self._n_entries:
            return None, {}
        log_entry = json.loads(
            filesystem.read_bytes(
                self.spark, self._entry(self._n_entries - 1, "runs.json")
            )
        )
        return log_entry["version"], {
            int(part): list(map(Run._make, runs))
            for part, runs in log_entry["runs"].items()
        }

    def _entry(self, number: int, name: str) -> str:
        return filesystem.join(self.path, "log", f"entry={number}", name)


def _total_bytes(runs: list[Run]) -> int:
    return sum(run.n_bytes for run in runs)


def _find_compaction_start(runs: list[Run]) -> int:
    """Return the index of the first run to compact.

    Start with the two newest runs and add older ones while each is no larger than all newer runs combined.
    """
    start = len(runs) - 2
    while start and runs[start - 1].n_bytes <= sum(run.n_bytes for run in runs[start:]):
        start -= 1
    return start
