"""Merge-on-read Parquet tables with atomic appends and merges.

Each write goes to a new versioned folder and is committed once Spark writes its success marker. A
merge writes only the changed rows, which are applied to the base rows at read time. When the
changed keys are too large to broadcast, the writer compacts the table so that readers do not have
to shuffle it. Each table supports one writer at a time.
"""

import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, when
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from riskloom import files
from riskloom.operators.lookups import (
    broadcast_limit,
    fits_broadcast,
    split_by_bloom_filter,
)
from riskloom.operators.picking import last_per_key
from riskloom.session import create_small_dataframe

SNAPSHOT = "snapshot"
APPEND = "append"
CHANGES = "changes"
MOST_LIVE_FOLDERS = 16

# Version, kind, first version that the folder supersedes (optional), label, random suffix.
_FOLDER_NAME = re.compile(
    rf"(\d+)\.({SNAPSHOT}|{APPEND}|{CHANGES})(\d*)\.([\w-]*)\.[0-9a-f]+"
)
_DELETED_FIELD = StructField("_deleted", BooleanType())
_CHANGE_FIELDS = [StructField("_version", LongType()), _DELETED_FIELD]


class _Commit(NamedTuple):
    version: int
    kind: str
    replaces_from: int
    label: str
    path: str


class StoredTable:
    """A versioned Parquet table stored in its own folder.

    ``key`` is required for merges. For each key, the row with the highest ``precedence`` column
    values is kept (nulls sort lowest), with ties resolved in favour of the latest write.

    A ``label`` acts as an idempotency key: a write is skipped if its label is already committed,
    so it is safe to retry after an interruption.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str] = (),
        precedence: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = list(key)
        self.precedence = list(precedence)
        self._known: list[_Commit] = []
        self._known_to_fit: tuple[list[str], int] | None = None

    @property
    def version(self) -> int:
        """The latest committed version, or 0 if the table does not exist yet."""
        return max((commit.version for commit in self._writes()), default=0)

    def exists(self) -> bool:
        """Return whether the table has any commit, even an empty one."""
        return self.version > 0

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return any(commit.label == label for commit in self._writes())

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes.

        Only changed rows are shuffled. If their keys are too large to broadcast, a Bloom filter
        is used instead, and its few false positives are shuffled too.
        """
        base_paths, change_paths = self._live_paths()
        base_df = self._scan(base_paths, self.schema)
        if not change_paths:
            return base_df
        changes_df = self._scan_changes(change_paths)
        if not base_paths:
            return self._winners(base_df, changes_df)
        keys = changes_df.select(*self.key).distinct()
        if self._keys_fit_broadcast(change_paths):
            return self._overlay(base_df, changes_df, broadcast(keys))
        candidates_df, unchanged_df = split_by_bloom_filter(
            base_df, self.key, changes_df
        )
        return self._overlay(candidates_df, changes_df, keys.hint("merge")).unionByName(
            unchanged_df
        )

    def create_if_absent(self, df: DataFrame | None = None) -> "StoredTable":
        """Create the table if it does not exist, either from ``df`` or empty."""
        if not self.exists():
            self.replace(self.read() if df is None else df)
        return self

    def replace(self, df: DataFrame, label: str = "") -> None:
        """Overwrite the table with ``df``."""
        self._write(SNAPSHOT, self._conform(df), label)

    def append(self, df: DataFrame, label: str = "") -> None:
        """Append rows. If the table has a key, the caller must ensure that their keys are new."""
        _, change_paths = self._live_paths()
        if change_paths:
            self.merge(df, label=label)
        else:
            self._write(APPEND, self._conform(df), label)
            self._tidy()

    def merge(
        self, df: DataFrame, deleted: DataFrame | Column | None = None, label: str = ""
    ) -> None:
        """Upsert ``df`` and delete the keys in ``deleted`` in a single commit.

        ``deleted`` may also be a predicate: matching rows are deleted instead of upserted, and
        ``df`` is evaluated only once. A key that is both upserted and deleted is kept.
        """
        if not self.key:
            raise ValueError(f"{self.path} has no key to merge on")
        if deleted is not None and self.precedence:
            raise ValueError(
                "rows cannot be deleted from a table with precedence columns"
            )
        self._write(CHANGES, self._as_changes(df, deleted), label)
        self._tidy()

    def compact(self) -> None:
        """Compact any merged changes into a new snapshot, so that reads are plain scans again."""
        _, change_paths = self._live_paths()
        if change_paths:
            self.replace(self.read())

    def obsolete_folders(self) -> list[str]:
        """List superseded folders, used only by earlier readers. Cleanup is left to the owner."""
        base_paths, change_paths = self._live_paths()
        return sorted(
            {commit.path for commit in self._writes()} - {*base_paths, *change_paths}
        )

    def _writes(self) -> list[_Commit]:
        """Return all commits in order. Listing is incremental, as streams create thousands."""
        while True:
            prefix = f"{self._known[-1].version + 1:010d}." if self._known else ""
            folder_names = files.list_completed_folders(self.spark, self.path, prefix)
            new_commits = [
                _Commit(
                    int(version),
                    kind,
                    int(from_version or version),
                    label,
                    f"{self.path}/{match[0]}",
                )
                for match in filter(None, map(_FOLDER_NAME.fullmatch, folder_names))
                for version, kind, from_version, label in [match.groups()]
            ]
            if not new_commits:
                return self._known
            self._known = self._known + new_commits

    def _live(self) -> list[_Commit]:
        live_commits = []
        for commit in self._writes():
            from_version = 0 if commit.kind == SNAPSHOT else commit.replaces_from
            live_commits = [
                *(prev for prev in live_commits if prev.version < from_version),
                commit,
            ]
        return live_commits

    def _live_paths(self) -> tuple[list[str], list[str]]:
        base_paths, change_paths = [], []
        for commit in self._live():
            (change_paths if commit.kind == CHANGES else base_paths).append(commit.path)
        return base_paths, change_paths

    def _as_changes(
        self, df: DataFrame, deleted: DataFrame | Column | None
    ) -> DataFrame:
        """Build change records with a ``_deleted`` flag. Tombstones contain only the key."""
        if isinstance(deleted, Column):
            flagged_df = df.withColumn("_deleted", deleted.eqNullSafe(True))
            value_columns = [name for name in self.schema.names if name not in self.key]
            return self._conform(flagged_df, _DELETED_FIELD).withColumns(
                {name: when(~col("_deleted"), col(name)) for name in value_columns}
            )
        changes_df = self._conform(df).withColumn("_deleted", lit(False))
        if deleted is not None:
            tombstones = self._conform(deleted.select(*self.key)).withColumn(
                "_deleted", lit(True)
            )
            changes_df = changes_df.unionByName(tombstones)
        return changes_df

    def _keys_fit_broadcast(self, change_paths: list[str]) -> bool:
        """Check if the changed keys fit a broadcast. Success is cached as commits are immutable."""
        cache_key = (change_paths, broadcast_limit(self.spark))
        if cache_key != self._known_to_fit:
            keys = self._scan_changes(change_paths).select(*self.key)
            # Skip the deduplication shuffle if the keys already fit with duplicates included.
            if not (fits_broadcast(keys) or fits_broadcast(keys.distinct())):
                return False
            self._known_to_fit = cache_key
        return True

    def _tidy(self) -> None:
        """Compact if the changed keys exceed the broadcast limit or there are too many folders."""
        base_paths, change_paths = self._live_paths()
        if change_paths and not self._keys_fit_broadcast(change_paths):
            self.compact()
        elif len(base_paths) + len(change_paths) > MOST_LIVE_FOLDERS:
            self._pack(self._live())

    def _pack(self, live_commits: list[_Commit]) -> None:
        """Compact commits, starting at the first that is no larger than all later ones combined.

        A row's folder doubles in size with each rewrite, which limits write amplification.
        """
        sizes = [
            files.size_in_bytes(self.spark, commit.path) for commit in live_commits
        ]
        start_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        to_compact = live_commits[next(start_indices, -2) :]
        kind = to_compact[-1].kind
        paths = [commit.path for commit in to_compact]
        if len(to_compact) == len(live_commits) or to_compact[0].kind != kind:
            self.replace(self.read())
        elif kind == APPEND:
            self._write(
                APPEND, self._scan(paths, self.schema), "", to_compact[0].version
            )
        else:
            self._write(
                CHANGES,
                self._latest(self._scan_changes(paths)),
                "",
                to_compact[0].version,
            )

    def _overlay(
        self, base_df: DataFrame, changes_df: DataFrame, keys: DataFrame
    ) -> DataFrame:
        """Apply changes. Without precedence columns, they always win, so no comparison is needed."""
        matched_df = (
            base_df.join(keys, self.key, "left_semi")
            if self.precedence
            else base_df.limit(0)
        )
        return self._winners(matched_df, changes_df).unionByName(
            base_df.join(keys, self.key, "left_anti")
        )

    def _latest(self, rivals: DataFrame) -> DataFrame:
        return last_per_key(
            rivals, self.key, [*self.precedence, "_version", ~col("_deleted")]
        )

    def _winners(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        latest_df = self._latest(
            changes_df.unionByName(base_df, allowMissingColumns=True)
        )
        return latest_df.filter("_deleted IS NOT TRUE").select(*self.schema.names)

    def _scan_changes(self, paths: list[str]) -> DataFrame:
        return self._scan(paths, StructType([*self.schema, *_CHANGE_FIELDS]))

    def _scan(self, paths: list[str], schema: StructType) -> DataFrame:
        if not paths:
            return create_small_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _conform(self, df: DataFrame, *extra_fields: StructField) -> DataFrame:
        """Align ``df`` with the table schema, filling missing columns with nulls."""
        return df.to(StructType([*self.schema, *extra_fields]).toNullable())

    def _write(
        self, kind: str, df: DataFrame, label: str, replaces_from: int = 0
    ) -> None:
        if label and self.has(label):
            return
        version = self.version + 1
        name = f"{version:010d}.{kind}{replaces_from or ''}.{label}.{uuid.uuid4().hex[:12]}"
        if not _FOLDER_NAME.fullmatch(name):
            raise ValueError(
                f"a label may hold letters, digits, '_' and '-', not {label!r}"
            )
        if kind == CHANGES:
            df = df.withColumn("_version", lit(version).cast("long"))
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(f"{self.path}/{name}")
