"""Parquet tables with atomic overwrites and upserts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit

from truecurve.operators.frames import empty_frame
from truecurve.operators.joins import null_safe_anti_join
from truecurve.operators.versions import latest_per_key
from truecurve.sources.folders import Commit, CommitLog
from truecurve.sources.paths import parquet_sql

DELETED_COLUMN = "is_deleted"
MAX_PENDING_UPSERTS = 16

# Compaction rewrites the whole table once pending changes reach this fraction of the base rows.
COMPACTION_THRESHOLD = 0.25

_FULL = "full"
_UPSERT = "upsert"
_FOLDED = "folded"
_ROWS_PART = "rows"
_ROWS_PER_PAGE = 2_000


def read_parts(
    spark: SparkSession, commits: Sequence[Commit], subdir: str, schema: str | None
) -> DataFrame:
    """Read the Parquet files in ``subdir`` of each commit as one DataFrame."""
    if not commits:
        return empty_frame(spark, schema)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(*(f"{commit.path}/{subdir}" for commit in commits))


def parts_sql(spark: SparkSession, commits: Sequence[Commit], subdir: str) -> str:
    """Return a SQL table reference equivalent to :func:`read_parts` for one or more commits."""
    parents, names = zip(*(commit.path.rsplit("/", 1) for commit in commits))
    return parquet_sql(spark, f"{parents[0]}/{{{','.join(names)}}}/{subdir}")


@dataclass(frozen=True)
class Table(CommitLog):
    """A table whose contents are its latest full snapshot.

    A write may include ``notes``: auxiliary DataFrames committed atomically with the rows, such as
    the updates that produced them. If ``schema`` is declared, a table that has never been written
    reads as empty.
    """

    schema: str | None = None

    def replace(
        self, rows: DataFrame, label: str = "", **notes: DataFrame
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return a DataFrame over the written files."""
        commit = self._write(_FULL, rows, label, notes)
        return self.spark.read.schema(rows.schema).parquet(
            f"{commit.path}/{_ROWS_PART}"
        )

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._read(self._current(), _ROWS_PART, self.schema)

    def sql(self) -> str:
        """Return a SQL query over the files, equivalent to :meth:`read`. The table must exist."""
        return f"SELECT * FROM {parts_sql(self.spark, self._written(), _ROWS_PART)}"

    def notes(self, name: str, schema: str) -> DataFrame:
        """Read the auxiliary dataset ``name`` across all commits."""
        return self._read(self.commits_with(name), name, schema)

    def superseded(self) -> list[str]:
        """List directories that new readers no longer use: replaced rows and abandoned writes.

        A replaced commit's notes and label are still in use, so only its rows directory is listed.
        """
        active_commits = self._current()
        replaced = [
            f"{c.path}/{_ROWS_PART}"
            for c in self.commits_with(_ROWS_PART)
            if c not in active_commits
        ]
        return sorted([*replaced, *(commit.path for commit in self.abandoned())])

    def _current(self) -> list[Commit]:
        commits = self.commits()
        last_full = max(
            (i for i, commit in enumerate(commits) if commit.kind == _FULL), default=0
        )
        pending = commits[last_full + 1 :]
        last_compaction = max(
            (i for i, c in enumerate(pending) if c.kind == _FOLDED), default=0
        )
        return commits[last_full : last_full + 1] + pending[last_compaction:]

    def _written(self) -> list[Commit]:
        if not (active_commits := self._current()):
            raise FileNotFoundError(f"no table has been stored at {self.path}")
        return active_commits

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.write

    def _write(
        self, kind: str, rows: DataFrame, label: str, notes: dict[str, DataFrame]
    ) -> Commit:
        with self.commit(kind, label) as commit:
            self._writer(rows).parquet(f"{commit.path}/{_ROWS_PART}")
            for name, df in notes.items():
                df.write.parquet(f"{commit.path}/{name}")
        return commit

    def _read(
        self, commits: Sequence[Commit], name: str, schema: str | None
    ) -> DataFrame:
        if not commits and schema is None:
            raise FileNotFoundError(f"no table has been stored at {self.path}")
        return read_parts(self.spark, commits, name, schema)


@dataclass(frozen=True)
class KeyedTable(Table):
    """A merge-on-read table with one row per key (compared null-safely) that supports upserts.

    An upsert writes only the changed rows, so its cost scales with the change, not the table.
    Readers merge pending changes into the latest full snapshot, and those changes are compacted
    every ``MAX_PENDING_UPSERTS`` upserts. Compaction writes a new full snapshot only once they
    reach ``COMPACTION_THRESHOLD`` of the table. With ``presorted``, each partition is assumed to be
    sorted by key already; the ordering only affects lookup speed.
    """

    keys: tuple[str, ...] = ()
    presorted: bool = False

    def upsert(self, rows: DataFrame, label: str = "", **notes: DataFrame) -> Commit:
        """Upsert ``rows``, one per key. A row whose ``is_deleted`` is true deletes its key."""
        if DELETED_COLUMN not in rows.columns:
            rows = rows.withColumn(DELETED_COLUMN, lit(False))
        active_commits = self._current()
        if not active_commits:
            return self._write(_FULL, _drop_deleted_rows(rows), label, notes)
        new_changes = rows.withColumn(
            "_commit", lit(active_commits[-1].number + 1).cast("bigint")
        )
        if len(active_commits) <= MAX_PENDING_UPSERTS:
            return self._write(_UPSERT, new_changes, label, notes)
        base = self._read(active_commits[:1], _ROWS_PART, self.schema)
        pending = self._pending(active_commits, base)
        compacted = latest_per_key(
            pending.unionByName(new_changes), self.keys, ["_commit"]
        )
        if pending.count() < COMPACTION_THRESHOLD * base.count():
            return self._write(_FOLDED, compacted, label, notes)
        return self._write(
            _FULL, self._overlay(base, compacted.drop("_commit")), label, notes
        )

    def read(self) -> DataFrame:
        active_commits = self._current()
        base = self._read(active_commits[:1], _ROWS_PART, self.schema)
        if len(active_commits) <= 1:
            return base
        changes = self._pending(active_commits, base)
        if len(active_commits) > 2:
            changes = latest_per_key(changes, self.keys, ["_commit"])
        return self._overlay(base, changes.drop("_commit"))

    def sql(self) -> str:
        base_commit, *pending = self._written()
        base = parts_sql(self.spark, [base_commit], _ROWS_PART)
        if not pending:
            return f"SELECT * FROM {base}"
        columns = ", ".join(self._read([base_commit], _ROWS_PART, self.schema).columns)
        join_condition = " AND ".join(
            f"base.{key} <=> changes.{key}" for key in self.keys
        )
        rank_expr = f"row_number() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY _commit DESC)"
        return f"""
            WITH changes AS (SELECT * FROM {parts_sql(self.spark, pending, _ROWS_PART)})
            SELECT {columns} FROM {base} AS base ANTI JOIN changes ON {join_condition}
            UNION ALL
            SELECT {columns} FROM (SELECT *, {rank_expr} AS _recency FROM changes)
            WHERE _recency = 1 AND NOT {DELETED_COLUMN}"""

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        """Return a writer tuned for key lookups: sorted files, small pages and Bloom filters."""
        options = {
            "parquet.page.row.count.limit": _ROWS_PER_PAGE,
            "parquet.bloom.filter.adaptive.enabled": True,
            **{f"parquet.bloom.filter.enabled#{key}": True for key in self.keys},
        }
        sorted_df = rows if self.presorted else rows.sortWithinPartitions(*self.keys)
        return sorted_df.write.options(**options)

    def _pending(self, active_commits: Sequence[Commit], base: DataFrame) -> DataFrame:
        schema = f"{base.schema.toDDL()}, {DELETED_COLUMN} boolean, _commit bigint"
        return self._read(active_commits[1:], _ROWS_PART, schema)

    def _overlay(self, base: DataFrame, changes: DataFrame) -> DataFrame:
        return null_safe_anti_join(base, changes, self.keys).unionByName(
            _drop_deleted_rows(changes)
        )


def _drop_deleted_rows(changes: DataFrame) -> DataFrame:
    return changes.filter(~col(DELETED_COLUMN)).drop(DELETED_COLUMN)
