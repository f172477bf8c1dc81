"""Partitioned Parquet tables with atomic commits.

Plain Parquet has no transactions: a job that fails during an append or overwrite leaves a partial
write behind. Each change is therefore written to a new folder under ``data/``, and a small commit
file under ``commits/`` then lists the partition folders that make up the table. Only the affected
partitions are rewritten or, for large partitions, only the affected buckets. Files are never
modified or deleted, so a DataFrame created before a change keeps reading the same snapshot.
Concurrent writers are not supported.
"""

import json
import logging
import math
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from milkshed.functions.sql import with_columns
from milkshed.skew import lookup_join, split_by_bloom_filter
from milkshed.sources.folders import Folder
from milkshed.sources.scratch import is_file_scan, materialize, estimate_scan_bytes

# Session config key and default for the target number of rows per bucket in the largest partition.
BUCKET_ROWS = "spark.milkshed.bucketRows", 10_000_000
# Capped because every bucket of every partition adds a line to each commit file.
MOST_BUCKETS = 256
# Unchanged rows are copied without a shuffle until the number of files per bucket exceeds this
# limit. Each task sorts the rows it copies by output folder, so its input split is kept small.
MOST_COPIED_FILES = 16
COPY_SPLIT = "spark.sql.files.maxPartitionBytes", "16m"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableLayout:
    """A table's schema and SQL partition expression.

    If the expression is a plain column, Spark applies partition pruning to filters on it.
    Partitions that are large when the table is created are hash-bucketed on ``bucketed_by``.
    """

    schema: str
    partition: str
    bucketed_by: str | None = None


def hash_bucket_expr(column: str, buckets: int) -> str:
    return f"pmod(hash({column}), {buckets})"


@dataclass(frozen=True)
class Commit:
    """A table snapshot: its data folders, the partitions last written by each label, and notes."""

    layout: dict[str, str | None]
    number: int = 0
    buckets: int = 1
    folders: list[str] = field(default_factory=list)
    labels: dict[str, list[str]] = field(default_factory=dict)
    notes: dict[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class UpsertResult:
    """The folders holding the upserted rows. ``suspects`` is a superset of the replaced rows."""

    folders: list[str]
    suspects: DataFrame


class StoredTable:
    """A table stored in ``folder``. It reads as empty until the first commit creates it."""

    def __init__(self, folder: Folder, layout: TableLayout):
        self.folder = folder
        self.layout = layout
        self.schema = StructType.fromDDL(layout.schema)
        self._last_seen = 0

    @classmethod
    def open(cls, folder: Folder) -> "StoredTable | None":
        """Open the table in ``folder`` with its stored layout, or return None if there is none."""
        commits_dir = folder / "commits"
        commit_names = commits_dir.names()
        if not commit_names:
            return None
        return cls(
            folder,
            TableLayout(
                **json.loads(commits_dir.read_text(commit_names[-1]))["layout"]
            ),
        )

    def state(self) -> Commit:
        state = self._latest_commit()
        if TableLayout(**state.layout) != self.layout:
            raise ValueError(
                f"{self.folder.path} was created with another layout: {state.layout}"
            )
        return state

    def partitions(self) -> set[str]:
        return _get_partitions(self.state().folders)

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to ``partitions``."""
        return self._scan(_filter_by_partitions(self.state().folders, partitions))

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read only the partitions and buckets that ``rows`` map to."""
        return self._scan(self._folders_near(rows, self.state()))

    def read_states(self, *states: Commit) -> list[list[DataFrame]]:
        """Read each snapshot as a list of DataFrames, reusing the same scan for shared folders."""
        states_by_folder = defaultdict(list)
        folders_by_states = defaultdict(list)
        for index, state in enumerate(states):
            for folder in state.folders:
                states_by_folder[folder].append(index)
        for folder, state_indices in states_by_folder.items():
            folders_by_states[tuple(state_indices)].append(folder)
        scans = {
            state_indices: self._scan(folders)
            for state_indices, folders in folders_by_states.items()
        }
        return [
            [df for state_indices, df in scans.items() if index in state_indices]
            or [self._scan([])]
            for index in range(len(states))
        ]

    def partitions_between(self, first: date | None, last: date | None) -> set[str]:
        """Return the date partitions in an inclusive range. Either bound may be None."""
        lower = str(first or date.min)
        upper = str(last or date.max)
        return {
            partition for partition in self.partitions() if lower <= partition <= upper
        }

    def last_written_by(self, label: str) -> set[str]:
        """Return the partitions whose most recent change was a write with this label."""
        return set(self.state().labels.get(label, ()))

    def append(
        self,
        rows: DataFrame,
        label: str | None = None,
        notes: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Append ``rows`` and return them as stored."""
        return self.replace(rows, [], label, notes)

    def replace(
        self,
        rows: DataFrame,
        partitions: Iterable | None = None,
        label: str | None = None,
        notes: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Overwrite the table, or only ``partitions``, with ``rows`` and return them as stored."""
        state, staged_folders = self._stage(rows)
        self._commit(
            state,
            staged_folders,
            _filter_by_partitions(state.folders, partitions),
            label,
            notes,
        )
        return self._scan(staged_folders)

    def drop(self, partitions: Iterable) -> None:
        """Drop whole partitions. This is a metadata-only operation."""
        state = self.state()
        if dropped_folders := _filter_by_partitions(state.folders, partitions):
            self._commit(state, drop=dropped_folders)

    def annotate(self, notes: Mapping[str, str]) -> None:
        self._commit(self.state(), notes=notes)

    def delete(
        self, condition: Column, partitions: Iterable | None = None
    ) -> DataFrame:
        """Delete and return the rows matching ``condition``, searching only ``partitions``."""
        state = self.state()
        matched_df = self._scan(
            _filter_by_partitions(state.folders, partitions)
        ).filter(condition)
        affected_folders = _filter_by_partitions(
            state.folders, self.partitions_of(matched_df)
        )
        if affected_folders:
            retained_df = self._scan(affected_folders).filter(
                ~condition.eqNullSafe(True)
            )
            self._commit(
                state, add=self._write(retained_df, state), drop=affected_folders
            )
        return matched_df

    def merge(
        self, rows: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Rewrite the partitions that ``rows`` map to as ``merge_fn(existing, rows)``.

        ``rows`` is evaluated once. Rows in new partitions are written as is.
        """
        state, staged_folders = self._stage(rows)
        existing_folders = _filter_by_matching_buckets(state.folders, staged_folders)
        overlapping_folders = _filter_by_matching_buckets(staged_folders, state.folders)
        if existing_folders:
            staged_folders += self._write(
                merge_fn(self._scan(existing_folders), self._scan(overlapping_folders)),
                state,
            )
        self._commit(
            state, add=staged_folders, drop=existing_folders + overlapping_folders
        )

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], replaced: DataFrame | None = None
    ) -> UpsertResult:
        """Insert ``rows``, replacing every existing row that matches on ``keys``.

        To also delete keys that have no new rows, pass both those and the upserted keys as
        ``replaced``. The keys must determine the partition and the bucket.
        """
        state, staged_folders = self._stage(rows)
        if replaced is None:
            affected_folders = _filter_by_matching_buckets(
                state.folders, staged_folders
            )
            replaced = self._scan(
                _filter_by_matching_buckets(staged_folders, affected_folders)
            )
        else:
            affected_folders = self._folders_near(replaced, state)
        retained_folders, candidates_df = self._write_without(
            affected_folders, replaced, keys, state
        )
        self._commit(
            state, add=staged_folders + retained_folders, drop=affected_folders
        )
        return UpsertResult(staged_folders, candidates_df)

    def read_apart(self, upsert_result: UpsertResult) -> tuple[DataFrame, DataFrame]:
        """Read the current snapshot as two DataFrames: the upserted rows and all other rows."""
        folders = upsert_result.folders
        return self._scan(folders), self._scan(
            sorted(set(self.state().folders) - set(folders))
        )

    def insert_new(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Insert the rows whose key is not yet in their partition, and return all input rows."""
        state, staged_folders = self._stage(rows)
        existing_folders = _filter_by_matching_buckets(state.folders, staged_folders)
        overlapping_folders = _filter_by_matching_buckets(staged_folders, state.folders)
        inserted_folders, _ = self._write_without(
            overlapping_folders, self._scan(existing_folders), keys, state
        )
        self._commit(
            state, add=staged_folders + inserted_folders, drop=overlapping_folders
        )
        return self._scan(staged_folders)

    def compact(self, most_folders: int = 32) -> None:
        """Compact partitions or buckets that appends have split into over ``most_folders`` folders."""
        state = self.state()
        folder_counts = Counter(map(_get_partition_bucket, state.folders))
        if fragmented_folders := [
            folder
            for folder in state.folders
            if folder_counts[_get_partition_bucket(folder)] > most_folders
        ]:
            self._commit(
                state,
                add=self._write(self._scan(fragmented_folders), state),
                drop=fragmented_folders,
            )

    def lay_out_again(self) -> bool:
        """Rewrite a table that has outgrown its buckets or has another layout; whether it had."""
        old_state = self._latest_commit()
        rows = StoredTable(self.folder, TableLayout(**old_state.layout)).read()
        new_state = replace(
            old_state, layout=asdict(self.layout), buckets=self._buckets_for(rows)
        )
        if new_state != old_state:
            self._commit(
                new_state, add=self._write(rows, new_state), drop=old_state.folders
            )
        return new_state != old_state

    def unused_folders(self) -> list[str]:
        """List folders left by overwrites, staging and failed jobs. A retention job may delete them."""
        active_folders = set(self.state().folders)
        changes = (self.folder / "data").names()
        partition_folders = self._inside(f"data/{change}" for change in changes)
        leaf_folders = (
            folder
            for parent in partition_folders
            for folder in self._inside([parent]) or [parent]
        )
        return [
            (self.folder / folder).path
            for folder in leaf_folders
            if folder not in active_folders
        ]

    def partitions_of(self, rows: DataFrame) -> list:
        """Collect the distinct partition values of ``rows``. Layouts keep the cardinality low."""
        return [
            row[0]
            for row in rows.selectExpr(self.layout.partition).distinct().collect()
        ]

    def _latest_commit(self) -> Commit:
        """Load the latest commit. The commit log is listed only once, as streams keep growing it."""
        commits_dir = self.folder / "commits"
        number = self._last_seen or max(
            map(_parse_commit_number, commits_dir.names()), default=0
        )
        while (commits_dir / _format_commit_name(number + 1)).exists():
            number += 1
        if not number:
            return Commit(asdict(self.layout))
        self._last_seen = number
        return Commit(**json.loads(commits_dir.read_text(_format_commit_name(number))))

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        return self._scan_in(self.folder.spark, folders)

    def _scan_in_small_splits(self, folders: Sequence[str]) -> DataFrame:
        """Scan with small input splits. Split size is a session config, so use a new session."""
        session = self.folder.spark.newSession()
        for name, value in (
            self.folder.spark.conf.getAll.items() - session.conf.getAll.items()
        ):
            if session.conf.isModifiable(name) or not name.startswith("spark."):
                session.conf.set(name, value)
        session.conf.set(*COPY_SPLIT)
        return self._scan_in(session, folders)

    def _scan_in(self, spark: SparkSession, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return spark.range(0).selectExpr(*self._typed("NULL"))
        paths = [(self.folder / folder).path for folder in folders]
        partition_col = self.layout.partition
        if partition_col not in self.schema.names:
            return spark.read.schema(self.schema).parquet(*paths)
        partition_schema = (
            f"change string, part {self.schema[partition_col].dataType.simpleString()}"
        )
        reader = spark.read.schema(f"{self.layout.schema}, {partition_schema}")
        rows = reader.option("basePath", (self.folder / "data").path).parquet(*paths)
        return rows.withColumn(partition_col, rows.part).select(self.schema.names)

    def _typed(self, value: str | None = None) -> list[str]:
        """Build expressions that cast each column, or ``value`` if given, to the declared type."""
        types = {column.name: column.dataType.simpleString() for column in self.schema}
        return [
            f"cast({value or name} AS {data_type}) AS {name}"
            for name, data_type in types.items()
        ]

    def _stage(self, rows: DataFrame) -> tuple[Commit, list[str]]:
        """Stage ``rows`` and return the state and folders. The first write sets the bucket count."""
        state = self.state()
        if state.folders or not self.layout.bucketed_by:
            return state, self._write(rows, state)
        # Write expensive inputs before counting them, and rewrite only if they need bucketing.
        unbucketed_folders = (
            None if is_file_scan(rows) else self._write(rows, replace(state, buckets=1))
        )
        rows = rows if unbucketed_folders is None else self._scan(unbucketed_folders)
        state = replace(state, buckets=self._buckets_for(rows))
        return state, (
            self._write(rows, state)
            if unbucketed_folders is None or state.buckets > 1
            else unbucketed_folders
        )

    def _bucket_rows(self) -> int:
        name, default = BUCKET_ROWS
        return int(self.folder.spark.conf.get(name, str(default)))

    def _buckets_for(self, rows: DataFrame) -> int:
        rows_per_bucket = self._bucket_rows()
        # If even the size in bytes is within the row limit, the data is cheap to rewrite anyway.
        if not self.layout.bucketed_by or estimate_scan_bytes(rows) <= rows_per_bucket:
            return 1
        counts_df = (
            rows.selectExpr(f"{self.layout.partition} AS part").groupBy("part").count()
        )
        max_partition_rows = counts_df.selectExpr("max(count)").first()[0] or 1
        return min(math.ceil(max_partition_rows / rows_per_bucket), MOST_BUCKETS)

    def _levels(self, state: Commit) -> dict[str, str]:
        bucket = {"bucket": hash_bucket_expr(self.layout.bucketed_by, state.buckets)}
        return {"part": self.layout.partition} | (bucket if state.buckets > 1 else {})

    def _folders_near(self, rows: DataFrame, state: Commit) -> list[str]:
        if not state.folders:
            return []
        partition_buckets = (
            rows.selectExpr(*self._levels(state).values()).distinct().collect()
        )
        return _filter_by_matching_buckets(
            state.folders, ("/bucket=".join(map(str, row)) for row in partition_buckets)
        )

    def _write(
        self, rows: DataFrame, state: Commit, copied_df: DataFrame | None = None
    ) -> list[str]:
        """Cast ``rows`` to the schema and write them to uncommitted folders, with few files each.

        ``copied_df`` is read from the table's own files, so it does not need a shuffle.
        """
        change_dir = f"data/change={uuid.uuid4().hex}"
        partition_exprs = self._levels(state)
        output_df = with_columns(rows.selectExpr(*self._typed()), **partition_exprs)
        # The rebalance hint requires AQE, which is disabled in stateful streaming micro-batches.
        aqe_enabled = rows.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
        output_df = (
            output_df.hint("rebalance", *partition_exprs)
            if aqe_enabled
            else output_df.repartition(*partition_exprs)
        )
        if copied_df is not None:
            output_df = output_df.union(with_columns(copied_df, **partition_exprs))
        output_df.write.partitionBy(*partition_exprs).parquet(
            (self.folder / change_dir).path
        )
        partition_folders = self._inside([change_dir])
        return (
            self._inside(partition_folders) if state.buckets > 1 else partition_folders
        )

    def _inside(self, folders: Iterable[str]) -> list[str]:
        entries = (
            (folder, name)
            for folder in folders
            for name in (self.folder / folder).names()
        )
        return [f"{folder}/{name}" for folder, name in entries if "=" in name]

    def _write_without(
        self,
        folders: list[str],
        exclude_df: DataFrame,
        keys: Sequence[str],
        state: Commit,
    ) -> tuple[list[str], DataFrame]:
        """Anti-join ``folders`` with ``exclude_df``; return the new folders and candidate matches."""
        if not folders:
            return [], self._scan([])
        rows = self._scan(folders)
        exclude_keys_df = exclude_df.select(*keys).distinct()
        candidates_df, unmatched_df = split_by_bloom_filter(rows, exclude_df, keys)
        if estimate_scan_bytes(rows) <= self._bucket_rows():
            return (
                self._write(
                    lookup_join(rows, exclude_keys_df, keys, "left_anti"), state
                ),
                candidates_df,
            )
        # Changes often affect many partitions but few rows, so join only the Bloom filter matches.
        candidates_df = materialize(candidates_df)
        retained_df = lookup_join(candidates_df, exclude_keys_df, keys, "left_anti")
        if len(rows.inputFiles()) > MOST_COPIED_FILES * len(
            set(map(_get_partition_bucket, folders))
        ):
            return self._write(retained_df.union(unmatched_df), state), candidates_df
        _, copied_df = split_by_bloom_filter(
            self._scan_in_small_splits(folders), exclude_df, keys
        )
        return self._write(retained_df, state, copied_df), candidates_df

    def _commit(self, state: Commit, add=(), drop=(), label=None, notes=None) -> None:
        changed_partitions = _get_partitions([*add, *drop])
        labels = {
            name: set(partitions) - changed_partitions
            for name, partitions in state.labels.items()
        }
        if label:
            labels[label] = _get_partitions(add).union(labels.get(label, ()))
        next_state = replace(
            state,
            number=state.number + 1,
            folders=sorted({*state.folders, *add} - set(drop)),
            labels={
                name: sorted(partitions)
                for name, partitions in labels.items()
                if partitions
            },
            notes={**state.notes, **(notes or {})},
        )
        commit_json = json.dumps(asdict(next_state), indent=1)
        (self.folder / "commits").publish_text(
            _format_commit_name(next_state.number), commit_json
        )
        log.info("Committed change %d to %s", next_state.number, self.folder.path)


def _format_commit_name(number: int) -> str:
    return f"{number:010d}.json"


def _parse_commit_number(name: str) -> int:
    return int(name.removesuffix(".json"))


def _get_partition_bucket(folder: str) -> str:
    """Return a folder's partition value, followed by its bucket if it has one."""
    return folder.rpartition("/part=")[2]


def _filter_by_matching_buckets(
    folders: Sequence[str], other_folders: Iterable[str]
) -> list[str]:
    other_buckets = set(map(_get_partition_bucket, other_folders))
    return [
        folder for folder in folders if _get_partition_bucket(folder) in other_buckets
    ]


def _get_partition(folder: str) -> str:
    return _get_partition_bucket(folder).partition("/")[0]


def _get_partitions(folders: Iterable[str]) -> set[str]:
    return set(map(_get_partition, folders))


def _filter_by_partitions(
    folders: Sequence[str], partitions: Iterable | None
) -> list[str]:
    selected_partitions = (
        _get_partitions(folders) if partitions is None else set(map(str, partitions))
    )
    return [
        folder for folder in folders if _get_partition(folder) in selected_partitions
    ]
