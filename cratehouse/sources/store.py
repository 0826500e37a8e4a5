"""A directory of Parquet tables that become readable only once fully written."""

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cratehouse import filesystem
from cratehouse.errors import TableNotReadyError
from cratehouse.scratch import create_scratch_dir
from cratehouse.session import run_concurrently
from cratehouse.sources.inputs import table_path
from cratehouse.sources.partitioned import write_partitions

Check = Callable[[DataFrame], None]

_READY_MARKER = "_READY"
_DRAFTS_DIR = "_drafts"
_SWITCH = "_SWITCH"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TableStore:
    """A single-writer store of plain Parquet tables under one directory.

    A ready marker holding the schema is written last, after the data is written and validated, so a partially
    written table is never read. A replacement for a ready table is first written and validated as a draft.
    A single manifest file then commits the swap. Tables are unreadable during the swap, and :meth:`recover`
    completes it if interrupted. Readers see either the old tables or the new ones, and a failure loses no data.
    """

    spark: SparkSession
    folder: str

    @classmethod
    def at(cls, spark: SparkSession, folder: str | None) -> "TableStore":
        """Open and recover the store in ``folder``, or create a temporary one in scratch space if none is given."""
        store = cls(spark, folder or create_scratch_dir(spark, "tables"))
        store.recover()
        return store

    def path(self, name: str) -> str:
        """Return the table's directory."""
        return table_path(self.folder, name)

    def has(self, name: str) -> bool:
        """Return whether the table's directory exists, even if the table is incomplete."""
        return filesystem.exists(self.spark, self.path(name))

    def is_ready(self, name: str) -> bool:
        """Return whether the table is complete, validated and not being swapped."""
        return filesystem.exists(
            self.spark, f"{self.path(name)}/{_READY_MARKER}"
        ) and not self._switches([name])

    def label(self, name: str) -> str | None:
        """Return the label a table was written with, or ``None`` if it is not ready."""
        return self._marker(name)["label"] if self.is_ready(name) else None

    def read(self, name: str) -> DataFrame:
        """Read a ready table, preserving the column order it was written with."""
        if self._switches([name]):
            raise TableNotReadyError(
                f"{self.path(name)} is being replaced; if that job has stopped, run it again"
            )
        return self._scan(name, StructType.fromJson(self._marker(name)["schema"]))

    def register(self, *names: str) -> None:
        """Register ready tables as temporary views of the same names for ``spark.sql``."""
        for name in names:
            self.read(name).createOrReplaceTempView(name)

    def write(
        self,
        name: str,
        rows: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        check: Check | None = None,
        label: str = "",
    ) -> DataFrame:
        """Replace a table and read it back. If ``check`` raises on the new rows, the old table is preserved."""
        self.recover([name])
        if not self.is_ready(name):
            return self.overwrite(name, rows, partition_by, check, label)
        with self.replacing(name) as draft:
            draft.overwrite(name, rows, partition_by, check, label)
        return self.read(name)

    def overwrite(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        check: Check | None = None,
        label: str = "",
    ) -> DataFrame:
        """Overwrite a table in place, without a draft. Use only when the existing data is no longer needed."""
        write_partitions(rows, self.path(name), partition_by)
        written_df = self._scan(name, rows.schema)
        if check:
            check(written_df)
        self._mark(name, rows.schema, partition_by, label)
        return written_df

    def replacing(self, *names: str) -> AbstractContextManager["TableStore"]:
        """Open a draft store for the named tables and swap them in together on exit, unless the block raises."""
        return self._switching(dict.fromkeys(names))

    def rewrite(
        self, name: str, predicate: Column, rows: DataFrame, check: Check
    ) -> None:
        """Replace the partitions matching ``predicate`` with ``rows``, unless ``check`` raises on the written draft."""
        with self._switching({name: self._occupied(name, predicate)}) as draft:
            draft.overwrite(name, rows, self._marker(name)["partition_by"], check)

    def recover(self, names: Sequence[str] | None = None) -> None:
        """Complete interrupted swaps, optionally only those involving the named tables."""
        for draft_dir, manifest in self._switches(names).items():
            self._install(TableStore(self.spark, draft_dir), manifest)

    def ensure(
        self, name: str, schema: StructType, partition_by: Sequence[str]
    ) -> None:
        """Create an empty partitioned table unless a ready one already exists."""
        if not self.is_ready(name):
            self._mark(name, schema, partition_by, "")

    def partition_columns(self, name: str) -> list[str]:
        """Return the table's partition columns."""
        return self._marker(name)["partition_by"]

    def partition_values(self, name: str, column: str) -> list[str]:
        """Return the sorted non-null values of a partition column, using only directory names."""
        partition_by = self.partition_columns(name)
        pattern = "/".join(
            f"{level}=*" for level in partition_by[: partition_by.index(column) + 1]
        )
        folders = filesystem.glob_paths(self.spark, f"{self.path(name)}/{pattern}")
        return sorted(
            {folder.rpartition("=")[2] for folder in folders} - {_NULL_PARTITION}
        )

    def partitions_of(
        self, name: str, rows: DataFrame, by: Sequence[str] = ()
    ) -> Column:
        """Build a partition-pruning filter for the table partitions that ``rows`` belong to.

        If ``by`` is given, match only on those partition columns.
        """
        return self._partition_folder(name, by).isin(self._folders_of(name, rows, by))

    def replace_partitions(
        self, name: str, rows: DataFrame, predicate: Column | None = None
    ) -> None:
        """Overwrite the partitions that ``rows`` belong to, and empty any others matching ``predicate``.

        Old files are deleted only on job commit. With a ``predicate``, ``rows`` must not be derived from the table.
        """
        self._replace(
            name, rows, [] if predicate is None else self._occupied(name, predicate)
        )

    def revise(
        self,
        name: str,
        predicate: Column,
        transform: Callable[[DataFrame], DataFrame],
        step: str,
    ) -> DataFrame:
        """Rewrite the partitions matching ``predicate`` using ``transform``, exactly once per ``step``.

        The new rows are staged in a pending table first, and are returned. A retry of the same step copies them
        from there instead of recomputing them from a table that may already be partially updated.
        """
        pending_table = f"{name}_pending"
        if self.label(pending_table) != step:
            self.overwrite(
                pending_table, transform(self.read(name).where(predicate)), label=step
            )
        updated_df = self.read(pending_table)
        self.replace_partitions(name, updated_df, predicate)
        return updated_df

    @contextmanager
    def _switching(
        self, manifest: Mapping[str, list[str] | None]
    ) -> Iterator["TableStore"]:
        """Stage and commit a swap. ``manifest`` maps each table to the partitions to replace, or ``None`` for all."""
        self.recover(list(manifest))
        draft = TableStore(self.spark, f"{self.folder}/{_DRAFTS_DIR}/{uuid4().hex}")
        cleanup = filesystem.create_folder_with_cleanup(self.spark, draft.folder)
        try:
            yield draft
            if missing := [name for name in manifest if not draft.is_ready(name)]:
                raise TableNotReadyError(f"there is no finished draft of {missing}")
        except BaseException:
            cleanup()
            raise
        filesystem.write_text_atomically(
            self.spark, f"{draft.folder}/{_SWITCH}", json.dumps(manifest)
        )
        self._install(draft, manifest)
        cleanup()

    def _switches(self, names: Sequence[str] | None) -> dict[str, dict]:
        """Return the manifests of committed, unfinished swaps involving the tables, keyed by draft directory."""
        paths = filesystem.glob_paths(
            self.spark, f"{self.folder}/{_DRAFTS_DIR}/*/{_SWITCH}"
        )
        swaps = {
            path.rpartition("/")[0]: json.loads(
                filesystem.read_text(self.spark, path) or "{}"
            )
            for path in paths
        }
        return {
            draft_dir: manifest
            for draft_dir, manifest in swaps.items()
            if manifest.keys() & (names or manifest)
        }

    def _install(
        self, draft: "TableStore", manifest: Mapping[str, list[str] | None]
    ) -> None:
        """Apply a committed swap. Every step is idempotent, so an interrupted swap can be retried."""

        def publish_table(name: str, partitions: list[str] | None) -> None:
            if partitions is not None:
                self._replace(name, draft.read(name), partitions)
            elif not self.has(name):
                filesystem.rename(self.spark, draft.path(name), self.path(name))
            elif draft.has(name):
                self.overwrite(
                    name,
                    draft.read(name),
                    draft.partition_columns(name),
                    label=draft.label(name),
                )

        run_concurrently(
            self.spark, [partial(publish_table, *entry) for entry in manifest.items()]
        )
        filesystem.rename(
            self.spark, f"{draft.folder}/{_SWITCH}", f"{draft.folder}/_DONE"
        )

    def _replace(self, name: str, rows: DataFrame, partitions: list[str]) -> None:
        partition_by = self.partition_columns(name)
        write_partitions(rows, self.path(name), partition_by, "dynamic")
        for stale_partition in partitions and set(partitions) - set(
            self._folders_of(name, rows)
        ):
            rows.drop(*partition_by).limit(0).write.parquet(
                f"{self.path(name)}/{stale_partition}", "overwrite"
            )

    def _occupied(self, name: str, predicate: Column) -> list[str]:
        return self._folders_of(name, self.read(name).where(predicate))

    def _folders_of(
        self, name: str, rows: DataFrame, by: Sequence[str] = ()
    ) -> list[str]:
        partitions_df = rows.select(*(by or self.partition_columns(name))).distinct()
        return [
            folder
            for (folder,) in partitions_df.select(
                self._partition_folder(name, by)
            ).collect()
        ]

    def _partition_folder(self, name: str, by: Sequence[str]) -> Column:
        columns = by or self.partition_columns(name)
        segments = [
            f"'{column}=' || coalesce(string({column}), '{_NULL_PARTITION}')"
            for column in columns
        ]
        return F.expr(f"concat_ws('/', {', '.join(segments)})")

    def _scan(self, name: str, schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(name))
            .selectExpr(*schema.names)
        )

    def _marker(self, name: str) -> dict:
        text = filesystem.read_text(self.spark, f"{self.path(name)}/{_READY_MARKER}")
        if text is None:
            raise TableNotReadyError(f"{self.path(name)} is missing or incomplete")
        return json.loads(text)

    def _mark(
        self, name: str, schema: StructType, partition_by: Sequence[str], label: str
    ) -> None:
        marker = {
            "schema": schema.jsonValue(),
            "partition_by": list(partition_by),
            "label": label,
        }
        filesystem.write_text_atomically(
            self.spark, f"{self.path(name)}/{_READY_MARKER}", json.dumps(marker)
        )
