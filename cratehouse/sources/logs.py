"""Append-only log of streaming micro-batches, with tiered compaction to limit the number of directories."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from cratehouse import filesystem
from cratehouse.errors import require_equal
from cratehouse.sources.store import TableStore

FAN_IN = 8


@dataclass(frozen=True)
class BatchLog:
    """A log of batches numbered from 0, stored as compacted tables under the directory ``name``.

    Table counts per level match the base-``FAN_IN`` digits of the batch count. Seven batches get one table each;
    the eighth is compacted with them into one table at the next level, and so on. A million batches need fewer than
    fifty tables, and each row is copied once per level. Appends are atomic because each writes one inactive table.
    """

    store: TableStore
    name: str

    def declare(
        self, schema: StructType, partition_by: Sequence[str] = ()
    ) -> "BatchLog":
        """Initialize the log's schema and partition columns if it does not exist yet."""
        self.store.ensure(self._layout, schema, partition_by)
        return self

    def batches(self) -> int:
        """Return the number of committed batches."""
        paths = filesystem.glob_paths(
            self.store.spark, self.store.path(f"{self.name}/level-*")
        )
        tables = (
            f"{self.name}/{path.rpartition('/')[2].removesuffix('.parquet')}"
            for path in paths
        )
        return max((int(self.store.label(table) or 0) for table in tables), default=0)

    def tables(self) -> list[str]:
        """Return the names of the log's active tables."""
        return self._holding(self.batches())

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return reduce(
            DataFrame.union, map(self.store.read, self.tables() or [self._layout])
        )

    def partitions_of(self, rows: DataFrame) -> Column:
        """Return a filter matching the log partitions that ``rows`` belong to."""
        return self.store.partitions_of(self._layout, rows)

    def retired(self) -> int:
        """Return the number of leading batches that are now stored elsewhere and that readers can skip."""
        return (
            self.store.read(self._retired).first().batches
            if self.store.is_ready(self._retired)
            else 0
        )

    def retire(self, count: int) -> None:
        """Mark the first ``count`` batches as stored elsewhere."""
        self.store.write(
            self._retired,
            self.store.spark.range(count, count + 1, numPartitions=1).toDF("batches"),
        )

    def is_settled(self) -> bool:
        """Return whether all committed batches have been retired."""
        return self.batches() <= self.retired()

    def append(
        self,
        batch_id: int,
        rows: Callable[[], DataFrame],
        fold: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append the result of ``rows``, which may read the log. Replaying the last committed batch is a no-op.

        ``fold`` optionally reduces the row count during compaction, for example by aggregating.
        """
        if (num_committed := self.batches()) == batch_id + 1:
            return
        require_equal(
            f"batches in {self.name} before its stream's next", num_committed, batch_id
        )
        tables_before = self._holding(batch_id)
        tables_after = self._holding(batch_id + 1)
        (target_table,) = set(tables_after) - set(tables_before)
        partition_by = self.store.partition_columns(self._layout)
        df = rows().select(*self.store.read(self._layout).columns)
        if to_compact := [
            self.store.read(table)
            for table in tables_before
            if table not in tables_after
        ]:
            df = reduce(DataFrame.union, to_compact, df)
            df = (fold(df) if fold else df).hint("rebalance", *partition_by)
        self.store.overwrite(target_table, df, partition_by, label=str(batch_id + 1))

    @property
    def _layout(self) -> str:
        return f"{self.name}/layout"

    @property
    def _retired(self) -> str:
        return f"{self.name}/retired"

    def _holding(self, num_batches: int) -> list[str]:
        tables, level = [], 0
        while num_batches:
            num_batches, num_tables = divmod(num_batches, FAN_IN)
            tables += [
                f"{self.name}/level-{level}-{index}" for index in range(num_tables)
            ]
            level += 1
        return tables
