"""Versioned tables with atomic commits.

An in-place overwrite loses the table if the job fails, and cannot read the data it replaces.
Instead, each change is a regular Spark write to a new subdirectory, committed by a small numbered
marker file in ``_commits``. Readers ignore uncommitted directories. A failed write removes its own
directory. Nothing else is ever deleted; ``unused_folders`` lists what is safe to delete.
Concurrent writers are not supported.
"""

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Sequence
from functools import lru_cache
from itertools import accumulate, takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit
from pyspark.sql.types import StructType

from tripgrid.runtime import (
    checkpoint,
    checkpoint_and_count,
    can_broadcast,
    apply_join_hint,
    releasing_shuffles,
    get_num_partitions,
)
from tripgrid.sources.locations import Location, escape_glob

# Compact small commits once there are this many and their rows outnumber those they merge into.
_COMMITS_BEFORE_FOLDING = 16
# A lookup that would filter on more files or partitions than this falls back to a full scan.
_MAX_FILTER_VALUES = 20_000
_PARQUET_CODEC_KEY = "spark.sql.parquet.compression.codec"


class Commit(NamedTuple):
    """Metadata for a completed write. Its ``kind`` is replace, append, upsert or compact.

    A compaction replaces all commits after version ``based_on``. If those are upserts, it inherits
    their ``key`` and supersedes earlier rows in the same way.
    """

    kind: str
    name: str
    n_rows: int
    stamp: str | None
    schema: dict
    key: Sequence[str]
    based_on: int = 0

    @property
    def number(self) -> int:
        return int(self.name.partition("-")[0])

    @property
    def earlier_version(self) -> int:
        """The base version this commit applies to, or 0 if it is a full snapshot."""
        return self.based_on if self.kind in ("replace", "compact") else self.number - 1


class Table:
    """A versioned table stored at ``path``.

    Writes take an optional ``stamp`` that records the job's progress in its source, such as a
    batch id. It is committed with the data, so a restarted job can skip completed work.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ):
        self.spark = spark
        self._root = Location(spark, path)
        self._partition_by = list(partition_by)
        self._format = file_format
        self._commits: dict[int, Commit] = {}
        # Committed files are immutable, so recent file listings can be cached.
        self._scan = lru_cache(maxsize=4)(self._open)

    def version(self) -> int:
        """Return the commit count (0 if the table does not exist) without a directory listing."""
        low, step = max(self._commits, default=0), 1
        while self._marker(low + step).exists():
            low, step = low + step, 2 * step
        candidates = range(low + 1, low + step)
        return low + bisect_left(
            candidates, True, key=lambda n: not self._marker(n).exists()
        )

    def last_commit(self) -> Commit | None:
        return self._commit(version) if (version := self.version()) else None

    def stamp(self) -> str | None:
        """Return the latest commit's stamp, or None if there is no commit or it has no stamp."""
        commit = self.last_commit()
        return commit.stamp if commit else None

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, defaulting to the latest."""
        commits = self._live_commits(version)
        return self._current_rows(self._load(commits), commits)

    def read_matching(self, keys_df: DataFrame, key_expr: str) -> DataFrame:
        """Read the rows where ``key_expr`` matches a value in the ``key`` column of ``keys_df``."""
        commits = self._live_commits()
        return self._current_rows(
            self._find(commits, keys_df, key_expr, lit(True)), commits
        )

    def read_matching_at(
        self,
        versions: Sequence[int],
        keys_df: DataFrame,
        key_expr: str,
        predicate: Column,
    ) -> list[DataFrame]:
        """Like ``read_matching`` for several versions, in one lookup filtered by ``predicate``."""
        commits_per_version = [self._live_commits(version) for version in versions]
        by_name = {
            commit.name: commit for commits in commits_per_version for commit in commits
        }
        newest_first = [by_name[name] for name in sorted(by_name, reverse=True)]
        df = checkpoint(self._find(newest_first, keys_df, key_expr, predicate))
        return [
            self._current_rows(
                df.filter(col("commit").isin([c.name for c in commits])), commits
            )
            for commits in commits_per_version
        ]

    def partitions_of(self, df: DataFrame) -> Column:
        """Build a partition pruning filter from the partition values in ``df``."""
        condition = lit(True)
        for name in self._partition_by:
            distinct_rows = (
                df.selectExpr(f"STRING({name})").distinct().take(_MAX_FILTER_VALUES + 1)
            )
            if len(values := [value for value, in distinct_rows]) <= _MAX_FILTER_VALUES:
                in_values = col(name).cast("string").isin(values)
                condition &= in_values | isnull(name) if None in values else in_values
        return condition

    def changes_since(self, version: int) -> list[Commit]:
        """Return the commits after ``version``, newest first, excluding compactions."""
        later_commits = map(self._commit, range(self.version(), version, -1))
        return [commit for commit in later_commits if commit.kind != "compact"]

    def rows_of(self, commits: Sequence[Commit]) -> DataFrame:
        """Return the rows written by ``commits``, including a tombstone for each deleted key."""
        return self._load(commits).drop("commit", "is_removed")

    def replace(self, df: DataFrame, stamp: str | None = None) -> Commit:
        """Overwrite the table's contents with ``df``."""
        return self._write(df, "replace", stamp)

    def append(self, df: DataFrame, stamp: str | None = None) -> Commit:
        """Append ``df``, creating the table if it does not exist."""
        commit = self._write(df, "append", stamp)
        self._fold_recent(commit)
        return commit

    def append_new(self, df: DataFrame, key: Sequence[str]) -> Commit:
        """Idempotently append the rows of ``df`` whose key is not already in the table."""
        return self.append(self.without_stored(df, key))

    def without_stored(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table, using null-safe equality.

        Keys may be broadcast, so they must be small. If they include the partition columns, only
        the partitions present in ``df`` are read.
        """
        if self.version() == 0:
            return df
        key_expr = f"struct({', '.join(key)})"
        (df, n_rows), target_df = checkpoint_and_count(df), self.read()
        if set(self._partition_by) <= set(key):
            target_df = target_df.filter(self.partitions_of(df))
        keys_df = apply_join_hint(df.selectExpr(f"{key_expr} AS key"), n_rows)
        existing_df = target_df.selectExpr(f"{key_expr} AS key").join(
            keys_df, "key", "left_semi"
        )
        existing_df = apply_join_hint(existing_df.distinct(), n_rows)
        return df.join(existing_df, expr(f"{key_expr} = key"), "left_anti")

    def upsert(
        self,
        df: DataFrame,
        key: Sequence[str],
        removed: DataFrame | None = None,
        stamp: str | None = None,
    ) -> Commit:
        """Delete existing rows whose key is in ``df`` or ``removed``, then insert ``df``.

        Only the delta is written. Key comparison is null-safe, and keys need not be unique.
        All upserts to a table must use the same ``key``.
        """
        if removed is not None:
            tombstones_df = removed.selectExpr(*key, "true AS is_removed")
            df = df.unionByName(tombstones_df, allowMissingColumns=True)
        commit = self._write(df, "upsert", stamp, key)
        live_commits = self._live_commits()
        upsert_row_counts = [c.n_rows for c in live_commits if c.key]
        n_base_rows = sum(c.n_rows for c in live_commits) - sum(upsert_row_counts)
        if (
            len(upsert_row_counts) >= _COMMITS_BEFORE_FOLDING
            and sum(upsert_row_counts) > n_base_rows
        ):
            self.compact()
        else:
            self._fold_recent(commit)
        return commit

    def compact(self) -> Commit:
        """Rewrite the current rows as one snapshot, so that reads no longer merge commits."""
        return self._write(self.read(), "compact", self.stamp())

    def unused_folders(self, min_version: int | None = None) -> list[str]:
        """List commit directories not needed by ``min_version`` (default: latest) or later.

        They contain superseded versions or interrupted writes. Writes that may still be in
        progress are excluded.
        """
        version = self.version()
        oldest_version = min(min_version or version, version)
        later_commits = map(self._commit, range(oldest_version + 1, version + 1))
        retained = {
            commit.name
            for commit in (*self._live_commits(oldest_version), *later_commits)
        }
        matches = (
            re.fullmatch(r"commit=((\d{8})-[0-9a-f]{8})", name)
            for name in self._root.names()
        )
        candidates = (
            match[1] for match in matches if match and int(match[2]) <= version
        )
        return [self._folder(name) for name in candidates if name not in retained]

    def _fold_recent(self, latest: Commit) -> None:
        """Compact consecutive small appends, or small upserts, once enough have accumulated.

        This keeps both read amplification (directories per read) and write amplification (rewrites
        per row) logarithmic in the table size.
        """
        recent = list(takewhile(lambda c: c.key == latest.key, self._live_commits()))
        totals = enumerate(accumulate(c.n_rows for c in recent))
        oldest_index = max(
            (i for i, total in totals if 2 * recent[i].n_rows <= total), default=0
        )
        if len(commits := recent[: oldest_index + 1]) >= _COMMITS_BEFORE_FOLDING:
            merged_df = self._latest_rows(self._load(commits), commits).drop("commit")
            self._write(
                merged_df,
                "compact",
                latest.stamp,
                latest.key,
                commits[-1].earlier_version,
            )

    def _commit(self, version: int) -> Commit:
        if version not in self._commits:
            self._commits[version] = Commit(
                **json.loads(self._marker(version).read_text())
            )
        return self._commits[version]

    def _live_commits(self, version: int | None = None) -> list[Commit]:
        """Return the commits that make up a version, newest first."""
        commits = []
        commit_number = self.version() if version is None else version
        while commit_number:
            commits.append(self._commit(commit_number))
            commit_number = commits[-1].earlier_version
        if not commits:
            raise FileNotFoundError(f"no table at {self._root.path}")
        return commits

    def _load(self, commits: Sequence[Commit]) -> DataFrame:
        """Load all rows written by ``commits``, with the commit name in the ``commit`` column."""
        return self._scan(tuple(commit.number for commit in commits))

    def _open(self, versions: Sequence[int]) -> DataFrame:
        commits = list(map(self._commit, versions))
        schema = StructType.fromJson(commits[0].schema)
        schema = schema.add("is_removed", "boolean").add("commit", "string")
        reader = self.spark.read.format(self._format).option(
            "basePath", self._root.path
        )
        paths = [escape_glob(self._folder(commit.name)) for commit in commits]
        return reader.schema(schema).load(paths).select(*schema.names)

    def _find(
        self,
        commits: Sequence[Commit],
        keys_df: DataFrame,
        key_expr: str,
        predicate: Column,
    ) -> DataFrame:
        """Look up rows by key. For large tables, first scan only the key columns to prune files."""
        df = self._load(commits).filter(predicate)
        join_condition = expr(f"{key_expr} = key")
        if get_num_partitions(self.spark, sum(commit.n_rows for commit in commits)) > 1:
            scan_df = df.selectExpr("*", "_metadata.file_path AS file")
            files_df = (
                scan_df.join(keys_df, join_condition, "left_semi")
                .select("file")
                .distinct()
            )
            file_paths = [row.file for row in files_df.take(_MAX_FILTER_VALUES + 1)]
            if len(file_paths) <= _MAX_FILTER_VALUES:
                df = df.filter(col("_metadata.file_path").isin(file_paths))
        return df.join(keys_df, join_condition, "left_semi")

    def _current_rows(self, df: DataFrame, commits: Sequence[Commit]) -> DataFrame:
        """Drop superseded rows, tombstones and internal columns."""
        if any(commit.key for commit in commits):
            df = self._latest_rows(df, commits).filter("is_removed IS NULL")
        return df.drop("commit", "is_removed")

    def _latest_rows(self, df: DataFrame, commits: Sequence[Commit]) -> DataFrame:
        """Drop rows superseded by a later upsert."""
        if len(commits) > 1 and (
            upserts := [commit for commit in commits if commit.key]
        ):
            key_expr = f"struct({', '.join(upserts[0].key)})"
            latest_df = self._load(upserts).groupBy(expr(f"{key_expr} AS upserted_key"))
            latest_df = latest_df.agg(expr("max(commit) AS upserted_in"))
            n_keys = sum(commit.n_rows for commit in upserts)
            # A large upsert may have few enough keys to broadcast, avoiding a table shuffle.
            if can_broadcast(self.spark, 1) and not can_broadcast(self.spark, n_keys):
                latest_df, n_keys = checkpoint_and_count(latest_df)
            latest_df = apply_join_hint(latest_df, n_keys)
            is_stale = expr(f"{key_expr} = upserted_key AND commit < upserted_in")
            df = df.join(latest_df, is_stale, "left_anti")
        return df

    def _write(
        self,
        df: DataFrame,
        kind: str,
        stamp: str | None,
        key: Sequence[str] = (),
        base_version: int = 0,
    ) -> Commit:
        version = self.version() + 1
        observation = Observation()
        name = f"{version:08d}-{uuid.uuid4().hex[:8]}"
        writer = df.observe(observation, expr("count(*) AS n")).write
        if self._format == "parquet":
            writer = writer.option(
                "compression", self.spark.conf.get(_PARQUET_CODEC_KEY, "zstd")
            )
        with Location(self.spark, self._folder(name)).new_folder(), releasing_shuffles(
            self.spark
        ):
            writer.save(
                self._folder(name), self._format, partitionBy=self._partition_by
            )
        schema = df.drop("is_removed").schema.jsonValue()
        commit = Commit(
            kind, name, observation.get["n"], stamp, schema, list(key), base_version
        )
        self._marker(version).create_text(json.dumps(commit._asdict()))
        self._commits[version] = commit
        return commit

    def _folder(self, commit_name: str) -> str:
        return f"{self._root.path}/commit={commit_name}"

    def _marker(self, version: int) -> Location:
        return self._root / f"_commits/{version:08d}.json"
