"""Versioned datasets with atomic, retry-safe writes.

Each write goes to a new directory and is committed by creating an empty marker of the same name::

    activities/_commits/00000001.replace.csv.3f9a1c2e.run
    activities/00000001.replace.csv.3f9a1c2e.run/part-00000-...

Creating a single file is atomic even on object stores, where renaming a directory is not. Files
are never deleted or overwritten, so readers keep a consistent snapshot while a job replaces the
data. A dataset supports only one writer at a time.
"""

import logging
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rigtally.functions import named
from rigtally.schemas import Field, Table
from rigtally.sources import filesystem
from rigtally.sources.csv_files import read_written_csv, write_csv
from rigtally.sources.literals import create_literal_df

logger = logging.getLogger(__name__)

REPLACE = "replace"
APPEND = "append"
UPSERT = "upsert"
CSV, PARQUET = "csv", "parquet"

# A dataset is compacted into one snapshot once it has more than this many active commits.
COMPACT_AFTER = 64

_LABEL = re.compile(r"[A-Za-z0-9_-]+")
_MARKER = re.compile(
    r"\d+\.(?P<mode>\w+)\.(?P<file_format>\w+)\.\w+\.(?P<label>[\w-]+)"
)
_COMPACTION = "compaction"
_DELETED = "_deleted"
_FILE = "_file"


@dataclass(frozen=True)
class Commit:
    """A committed write. ``label`` identifies the delivery or input version that produced it."""

    folder: str
    mode: str
    file_format: str
    label: str


class CommitLog:
    """The log of committed writes at a storage location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        names = filesystem.list_names(self.spark, f"{self.location}/_commits")
        markers = filter(None, map(_MARKER.fullmatch, names))
        return [
            Commit(f"{self.location}/{marker[0]}", **marker.groupdict())
            for marker in markers
        ]

    def latest(self) -> Commit:
        """Return the latest commit."""
        commits = self.commits()
        if not commits:
            raise FileNotFoundError(f"Nothing is stored at {self.location}")
        return commits[-1]

    def columns(self) -> list[str]:
        """Return the column names in the latest commit's data files."""
        commit = self.latest()
        return self.spark.read.load(
            commit.folder, commit.file_format, header=True
        ).columns

    def folder_states(self) -> dict[str, str]:
        """Map each data directory to its state: ``current``, ``superseded`` or ``unfinished``."""
        commits = self.commits()
        names = filter(
            _MARKER.fullmatch, filesystem.list_names(self.spark, self.location)
        )
        states = {commit.folder: "superseded" for commit in commits}
        states |= {commit.folder: "current" for commit in _get_active_commits(commits)}
        folders = [f"{self.location}/{name}" for name in names]
        return {folder: states.get(folder, "unfinished") for folder in folders}

    @contextmanager
    def writing(
        self, file_format: str, mode: str = REPLACE, label: str = "run"
    ) -> Iterator[str]:
        """Yield a new output directory path and commit it if the block exits without an error."""
        if not _LABEL.fullmatch(label):
            raise ValueError(
                f"A label may hold letters, digits, '-' and '_' only: {label!r}"
            )
        version = len(self.commits()) + 1
        name = f"{version:08d}.{mode}.{file_format}.{uuid.uuid4().hex[:8]}.{label}"
        yield f"{self.location}/{name}"
        filesystem.touch(self.spark, f"{self.location}/_commits/{name}")
        logger.info("Stored %s/%s", self.location, name)


class Dataset:
    """A table stored at ``<root>/<table name>`` that supports replace, append and upsert.

    Appends and upserts are idempotent: a write is skipped if its label is already committed.
    """

    def __init__(self, spark: SparkSession, root: str, table: Table):
        self.spark = spark
        self.table = table
        self.log = CommitLog(spark, f"{root}/{table.name}")

    def exists(self) -> bool:
        """Return whether the dataset has any commits."""
        return bool(self.log.commits())

    def labels(self) -> set[str]:
        """Return all commit labels, excluding compactions."""
        return {commit.label for commit in self.log.commits()} - {_COMPACTION}

    def has(self, label: str) -> bool:
        """Return whether a commit with this label exists."""
        return any(commit.label == label for commit in self.log.commits())

    def is_at(self, label: str) -> bool:
        """Return whether the latest commit has this label."""
        return any(commit.label == label for commit in self.log.commits()[-1:])

    def was_rebuilt(self) -> bool:
        """Return whether the dataset was ever replaced, excluding compactions."""
        return any(
            c.mode == REPLACE and c.label != _COMPACTION for c in self.log.commits()
        )

    def replace(
        self, rows: DataFrame, label: str = "run", file_format: str = PARQUET
    ) -> None:
        """Replace the entire dataset with ``rows``."""
        self._write(self._declared(rows), file_format, REPLACE, label)

    def append(self, rows: DataFrame, label: str) -> None:
        """Append rows to a table that has no primary key."""
        if self.table.key:
            raise ValueError(f"{self.table.name} has a key; upsert its rows")
        if not self.has(label):
            self._write(self._declared(rows), PARQUET, APPEND, label)

    def upsert(
        self, rows: DataFrame, label: str, delete_if: Column | None = None
    ) -> None:
        """Upsert rows by their non-null primary key and delete those matching ``delete_if``.

        Only the given rows are written; they are merged with earlier commits on read.
        """
        if not self.table.key:
            raise ValueError(f"{self.table.name} has no key; append its rows")
        if not self.has(label):
            is_deleted = (F.lit(False) if delete_if is None else delete_if).alias(
                _DELETED
            )
            self._write(self._declared(rows, is_deleted), PARQUET, UPSERT, label)

    def compact(
        self, transform: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        """Rewrite the dataset as one snapshot if it exceeds ``COMPACT_AFTER`` active commits.

        If given, ``transform`` is applied to the snapshot before it is written.
        """
        if len(_get_active_commits(self.log.commits())) > COMPACT_AFTER:
            self.replace(
                transform(self.read()) if transform else self.read(), _COMPACTION
            )

    def read(self, as_of: str | None = None, where: Column | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot at the latest commit labelled ``as_of``.

        ``where`` is pushed down before row versions are merged, which allows file skipping. Once
        true for a row, it must hold for all later versions, as any predicate on the key does.
        """
        return self._content(self._history(as_of), where)

    def read_before(self, label: str, where: Column | None = None) -> DataFrame:
        """Read the snapshot before ``label`` was first committed, or the latest if it never was."""
        commits = list(
            takewhile(lambda commit: commit.label != label, self.log.commits())
        )
        if not commits:
            return create_literal_df(self.spark, [], self.table.ddl).limit(0)
        return self._content(commits, where)

    def read_written(self, label: str) -> DataFrame:
        """Read the rows inserted or updated by the latest commit with this label."""
        return self._rows(self._history(label)[-1:])

    def _history(self, as_of: str | None) -> list[Commit]:
        commits = self.log.commits()
        while as_of is not None and commits and commits[-1].label != as_of:
            commits.pop()
        if not commits:
            label_clause = f"under the label {as_of!r} " if as_of else ""
            raise FileNotFoundError(
                f"Nothing is stored {label_clause}at {self.log.location}"
            )
        return commits

    def _content(self, commits: Sequence[Commit], where: Column | None) -> DataFrame:
        active_commits = _get_active_commits(commits)
        if self.table.key and len(active_commits) > 1:
            return self._merge(active_commits[0], active_commits[1:], where)
        return self._rows(active_commits, where)

    def _rows(
        self, commits: Sequence[Commit], where: Column | None = None
    ) -> DataFrame:
        dfs = []
        if csv_folders := [
            commit.folder for commit in commits if commit.file_format == CSV
        ]:
            dfs.append(read_written_csv(self.spark, csv_folders, self.table))
        if parquet_commits := [
            commit for commit in commits if commit.file_format == PARQUET
        ]:
            dfs.append(self._surviving(self._scan(parquet_commits)))
        return _apply_filter(reduce(DataFrame.unionByName, dfs), where)

    def _merge(
        self, base: Commit, upserts: Sequence[Commit], where: Column | None
    ) -> DataFrame:
        key_cols = list(self.table.key)
        latest_df = changes_df = _apply_filter(self._scan(upserts), where)
        if len(upserts) > 1:
            # Directory names start with the commit version, so paths sort in commit order.
            latest_row = F.max_by(
                F.struct(*map(named, self.table.columns), _DELETED), _FILE
            )
            latest_df = (
                changes_df.groupBy(*key_cols)
                .agg(latest_row.alias("row"))
                .select("row.*")
            )
        unchanged_df = self._rows([base], where).join(changes_df, key_cols, "left_anti")
        return self._surviving(latest_df).unionByName(unchanged_df)

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        reader = self.spark.read.schema(f"{self.table.ddl}, {_DELETED} boolean")
        folders = [commit.folder for commit in commits]
        # Spark's partition discovery supports only one root path per read.
        path_groups = (
            [[folder] for folder in folders] if self.table.partition_by else [folders]
        )
        dfs = [reader.parquet(*paths) for paths in path_groups]
        metadata_cols = F.col(_DELETED), F.col("_metadata.file_path").alias(_FILE)
        return reduce(
            DataFrame.union, [self._declared(df, *metadata_cols) for df in dfs]
        )

    def _surviving(self, rows: DataFrame) -> DataFrame:
        return self._declared(rows.filter(~F.col(_DELETED).eqNullSafe(True)))

    def _declared(self, rows: DataFrame, *more: Column) -> DataFrame:
        columns = [named(field.name).cast(field.type) for field in self.table.fields]
        return rows.select(*columns, *more)

    def _write(self, rows: DataFrame, file_format: str, mode: str, label: str) -> None:
        if file_format not in (CSV, PARQUET):
            raise ValueError(f"Unknown file format: {file_format!r}")
        with self.log.writing(file_format, mode, label) as folder:
            if file_format == CSV:
                write_csv(rows, folder)
            else:
                rows.write.partitionBy(*self.table.partition_by).parquet(folder)


def publish(
    rows: DataFrame, root: str, name: str, file_format: str = PARQUET
) -> DataFrame:
    """Write a DataFrame that has no declared schema to ``<root>/<name>`` and read it back."""
    table = Table(
        name, tuple(Field(column, type_name) for column, type_name in rows.dtypes)
    )
    dataset = Dataset(rows.sparkSession, root, table)
    dataset.replace(rows, file_format=file_format)
    return dataset.read()


def _apply_filter(rows: DataFrame, where: Column | None) -> DataFrame:
    return rows if where is None else rows.filter(where)


def _get_active_commits(commits: Sequence[Commit]) -> Sequence[Commit]:
    """Return the commits that form the snapshot: the latest replace and all later commits."""
    replace_indices = [
        index for index, commit in enumerate(commits) if commit.mode == REPLACE
    ]
    return commits[max(replace_indices, default=0) :]
