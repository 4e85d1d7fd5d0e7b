"""The warehouse directory where jobs store their tables."""

import json
from collections.abc import Container, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract

from truecurve.operators.frames import empty_frame, empty_sql, union_all
from truecurve.operators.joins import null_safe_anti_join
from truecurve.schemas import FEEDS, INPUT_SCHEMAS, RAW_SCHEMA, Feed
from truecurve.session import run_concurrently, new_scratch_path
from truecurve.sources import data_folder
from truecurve.sources.folders import Commit, CommitLog
from truecurve.sources.paths import (
    create_file,
    exists,
    qualify_path,
    glob_paths,
    parquet_sql,
    read_file,
)
from truecurve.sources.tables import KeyedTable, Table, parts_sql, read_parts

QUARANTINE = "quarantine"
DESTINATIONS = (*(feed.raw_table for feed in FEEDS), QUARANTINE)
FILE_LOAD, STREAM_LOAD = "files", "stream"
DEFAULT_SCHEMA = "marts"

_METADATA_FILE = "_warehouse.json"
_LOADED_ROWS_SCHEMA = (
    f"{RAW_SCHEMA}, fetch_order bigint, file_name string, line_no bigint"
)


class RawVersion(NamedTuple):
    """A version of the raw tables, identified by the latest load and withdrawal commit numbers."""

    load: int
    withdrawal: int = 0


@dataclass(frozen=True)
class Warehouse:
    """Tables stored under ``root``, layered on an optional ``history_dir``.

    ``history_dir`` is a data directory or another warehouse with earlier raw tables, load history
    and ingest state. It is read in place and never modified; all new data is written under
    ``root``. A table that exists in neither place reads as empty and is created by its first write.
    Builds and refreshes publish the models to the catalog ``schema``, unless it is None.
    """

    spark: SparkSession
    root: str
    history_dir: str | None = None
    schema: str | None = DEFAULT_SCHEMA

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        root: str,
        history_dir: str | None = None,
        schema: str | None = None,
    ) -> Self:
        """Open or create the warehouse at ``root``, persisting ``history_dir`` and ``schema``."""
        history_dir = history_dir and qualify_path(spark, history_dir)
        if existing := cls.find(spark, root):
            if history_dir not in (None, existing.history_dir):
                raise ValueError(
                    f"{root} was created on {existing.history_dir or 'no history'}"
                )
            if schema not in (None, existing.schema):
                raise ValueError(f"{root} was created to publish in {existing.schema}")
            return existing
        if history_dir == qualify_path(spark, root):
            raise ValueError(
                "a warehouse needs a folder other than that of its history"
            )
        if history_dir and not glob_paths(spark, history_dir):
            raise FileNotFoundError(history_dir)
        metadata = {"history_dir": history_dir, "schema": schema or DEFAULT_SCHEMA}
        create_file(spark, f"{root}/{_METADATA_FILE}", json.dumps(metadata))
        return cls(spark, root, **metadata)

    @classmethod
    def find(cls, spark: SparkSession, root: str) -> Self | None:
        """Return the warehouse previously created at ``root`` by :meth:`open`, or None."""
        metadata_json = read_file(spark, f"{root}/{_METADATA_FILE}")
        return (
            None
            if metadata_json is None
            else cls(spark, root, **json.loads(metadata_json))
        )

    @classmethod
    def scratch(cls, spark: SparkSession, history_dir: str | None = None) -> Self:
        """Create a warehouse in the shared scratch directory, for runs without side effects."""
        return cls(
            spark, new_scratch_path(spark, "warehouse"), history_dir, schema=None
        )

    def folders(self, name: str) -> CommitLog:
        """Return the commit log ``name``."""
        return CommitLog(self.spark, f"{self.root}/{name}")

    def table(self, name: str, schema: str | None = None) -> Table:
        """Return the table ``name``, which need not exist yet."""
        return Table(self.spark, f"{self.root}/{name}", schema)

    def keyed_table(self, name: str, key: str, schema: str | None = None) -> KeyedTable:
        """Return the table ``name`` with one row per ``key``, which need not exist yet."""
        return KeyedTable(self.spark, f"{self.root}/{name}", schema, (key,))

    def superseded(self) -> list[str]:
        """List directories that no table needs any more, for cleanup by a retention policy."""
        tables = (
            Table(self.spark, path) for path in glob_paths(self.spark, f"{self.root}/*")
        )
        return [path for table in tables for path in table.superseded()]

    def inherited(self, table: str) -> DataFrame:
        """Read an input table from ``history_dir``."""
        if self.history_dir:
            if data_folder.has_table(self.spark, self.history_dir, table):
                return data_folder.read_table(self.spark, self.history_dir, table)
            if parent_warehouse := self.find(self.spark, self.history_dir):
                return parent_warehouse.current(table)
        return empty_frame(self.spark, INPUT_SCHEMAS[table])

    def current(self, table: str) -> DataFrame:
        """Read an input table, including everything loaded or stored in this warehouse."""
        if feed := next((feed for feed in FEEDS if feed.raw_table == table), None):
            return self.raw(feed)
        if table == "load_history":
            return self.load_history().dropDuplicates(["file_name"])
        stored_table = self.table(table, INPUT_SCHEMAS[table])
        return stored_table.read() if stored_table.commits() else self.inherited(table)

    @property
    def extracts(self) -> CommitLog:
        """Commit log of the gzip JSON Lines files landed by each ingest run."""
        return self.folders("extracts")

    @property
    def loads(self) -> CommitLog:
        """Commit log of the rows appended by each load, with its file manifest."""
        return self.folders("loads")

    @property
    def withdrawals(self) -> CommitLog:
        """Commit log of the ``batches`` withdrawn from the raw tables and their ``documents``."""
        return self.folders("withdrawals")

    @property
    def refreshes(self) -> CommitLog:
        """Commit log with an empty commit per completed refresh, labelled with its raw version."""
        return self.folders("refreshes")

    def raw_state(self) -> RawVersion:
        """Return the current version of the raw tables."""
        commits = self.loads.last(), self.withdrawals.last()
        return RawVersion(*(commit.number if commit else 0 for commit in commits))

    def refreshed_state(self) -> RawVersion | None:
        """Return the version of the raw tables covered by the last refresh, or None."""
        refresh = self.refreshes.last()
        return refresh and RawVersion(*map(int, refresh.label.split(".")))

    def append_load(
        self, rows: DataFrame, files: DataFrame, label: str = "", kind: str = FILE_LOAD
    ) -> Commit:
        """Append ``rows`` to their ``destination`` tables and record ``files`` as loaded.

        Both are committed atomically, so a loaded file is never missing from the load history.
        """
        aligned_df = union_all([empty_frame(self.spark, _LOADED_ROWS_SCHEMA), rows])
        with self.loads.commit(kind, label) as commit:
            run_concurrently(
                self.spark,
                lambda: aligned_df.write.partitionBy("destination").parquet(
                    f"{commit.path}/rows"
                ),
                lambda: files.write.parquet(f"{commit.path}/files"),
            )
        return commit

    def loaded(
        self, destination: str, load_ids: Container[int] | None = None
    ) -> DataFrame:
        """Read the rows appended to a raw table or the quarantine, by all loads or ``load_ids``."""
        subdir = f"rows/destination={destination}"
        loads = [
            c
            for c in self.loads.commits_with(subdir)
            if load_ids is None or c.number in load_ids
        ]
        return read_parts(self.spark, loads, subdir, _LOADED_ROWS_SCHEMA)

    def streamed_lines(
        self, files: DataFrame, loads: Sequence[Commit] | None = None
    ) -> DataFrame:
        """Return ``file_name`` and ``line_no`` from the micro-batches that read any of ``files``.

        Each batch has a file manifest, so the cost scales with ``files``, not with the history.
        Pass ``loads`` if the commits have already been listed.
        """
        loads, load_ids = self.loads.commits() if loads is None else loads, set()
        if batches := [commit for commit in loads if commit.kind == STREAM_LOAD]:
            manifest_df = read_parts(self.spark, batches, "files", "file_name string")
            load_id = regexp_extract(
                "_metadata.file_path", r"/(\d+)-[^/]+/files/[^/]+$", 1
            )
            matched_df = manifest_df.withColumn("number", load_id).join(
                files, "file_name", "left_semi"
            )
            load_ids = {
                int(row.number)
                for row in matched_df.select("number").distinct().collect()
            }
        matched_loads = [commit for commit in batches if commit.number in load_ids]

        def read_lines(destination: str) -> DataFrame:
            subdir = f"rows/destination={destination}"
            commits = [
                commit
                for commit in matched_loads
                if exists(self.spark, f"{commit.path}/{subdir}")
            ]
            return read_parts(
                self.spark, commits, subdir, "file_name string, line_no bigint"
            )

        return union_all(map(read_lines, DESTINATIONS))

    def raw(self, feed: Feed) -> DataFrame:
        """Read a feed's full raw table, excluding withdrawn batches."""
        loaded = self.loaded(feed.raw_table).drop("file_name", "line_no")
        return self.without_withdrawn(
            union_all([self.inherited(feed.raw_table), loaded]), feed
        )

    def raw_sql(self, feed: Feed) -> str:
        """Return a SQL query over the current files, equivalent to :meth:`raw`."""
        spark = self.spark
        columns = "ingested_at, batch_id, raw_json"
        selects = [f"({empty_sql(f'{RAW_SCHEMA}, fetch_order bigint')})"]
        if self.history_dir and data_folder.has_table(
            spark, self.history_dir, feed.raw_table
        ):
            history_table = parquet_sql(
                spark, f"{self.history_dir}/{feed.raw_table}.parquet"
            )
            selects.append(f"SELECT {columns}, null FROM {history_table}")
        elif parent_warehouse := self.history_dir and self.find(
            spark, self.history_dir
        ):
            selects.append(parent_warehouse.raw_sql(feed))
        subdir = f"rows/destination={feed.raw_table}"
        if loads := self.loads.commits_with(subdir):
            selects.append(
                f"SELECT {columns}, fetch_order FROM {parts_sql(spark, loads, subdir)}"
            )
        query = f"SELECT * FROM ({' UNION ALL '.join(selects)}) AS raw"
        if withdrawals := self.withdrawals.commits():
            query += f"""
                ANTI JOIN {parts_sql(spark, withdrawals, "batches")} AS withdrawn
                ON withdrawn.feed = '{feed.name}' AND withdrawn.batch_id = raw.batch_id"""
        return query

    def without_withdrawn(self, raw: DataFrame, feed: Feed) -> DataFrame:
        """Filter out a feed's raw rows that belong to withdrawn batches."""
        if not (withdrawals := self.withdrawals.commits()):
            return raw
        batches = read_parts(
            self.spark, withdrawals, "batches", "feed string, batch_id string"
        )
        return null_safe_anti_join(
            raw, batches.filter(col("feed") == feed.name), ["batch_id"]
        )

    def withdrawn_batches(self) -> DataFrame:
        """Return the ``feed`` and ``batch_id`` of each batch in :meth:`withdrawn_rows`."""
        schema = "feed string, batch_id string"
        return read_parts(self.spark, self.withdrawals.commits(), "batches", schema)

    def withdrawn_rows(self) -> DataFrame:
        """Read the raw rows quarantined by withdrawals, with their ``feed`` and load metadata."""
        schema = f"feed string, {RAW_SCHEMA}, fetch_order bigint"
        return read_parts(self.spark, self.withdrawals.commits(), "documents", schema)

    def load_history(self, loads: Sequence[Commit] | None = None) -> DataFrame:
        """Return the inherited load history plus the files of ``loads`` (default: all loads).

        Streaming loads record files per micro-batch, so a file may appear more than once.
        """
        loads = self.loads.commits() if loads is None else loads
        loaded_files = read_parts(
            self.spark, loads, "files", INPUT_SCHEMAS["load_history"]
        )
        return self.inherited("load_history").unionByName(loaded_files)
