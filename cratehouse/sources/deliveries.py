"""Ingestion and staging helpers shared by the three file sources.

A decoder converts a delivery (one row per file) into one row per record. Unparseable input becomes a row
with the reason in its ``rejected`` struct, so a single pass yields both valid and rejected records.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cratehouse.errors import require_equal
from cratehouse.operators.running import running_totals
from cratehouse.operators.sizes import get_shuffle_partitions, source_bytes
from cratehouse.scratch import cached
from cratehouse.session import run_concurrently
from cratehouse.sources.inputs import Inputs
from cratehouse.sources.store import TableStore

_BYTES_PER_TASK = 64 * 1024
_RECORDS_PER_BATCH = 10_000


def quarantine_table_name(name: str) -> str:
    """Return the name of the quarantine table for records rejected from ``name``."""
    return f"quarantine/{name}"


def read_files(
    spark: SparkSession, path: str, encoding: str | None = None
) -> DataFrame:
    """Read a directory or glob pattern as a delivery with columns ``file_id``, ``file_name`` and ``body``.

    Files are numbered by modification time, oldest first. The body is text if ``encoding`` is set and binary
    otherwise. With UTF-8 encoding, invalid bytes produce a null body. Spark skips empty files.
    """
    files = spark.read.format("binaryFile").load(path)
    listing = files.select("path", "modificationTime", F.lit(1).alias("files"))
    file_ids = running_totals(listing, ["modificationTime", "path"], ["files"])
    body = F.col("content")
    if encoding:
        body = (
            F.try_validate_utf8(body)
            if encoding.upper() == "UTF-8"
            else F.decode(body, encoding)
        )
    file_name = F.url_decode(
        F.regexp_replace(F.substring_index("path", "/", -1), r"\+", "%2B")
    )
    return files.join(file_ids.select("path", "running_files"), "path").select(
        F.col("running_files").alias("file_id"),
        file_name.alias("file_name"),
        body.alias("body"),
    )


def decode_files(
    files: DataFrame,
    parser: Callable[[str | bytes], list[tuple]],
    record_number_col: str,
    fields: Sequence[str],
    damage: tuple[type[Exception], ...],
) -> DataFrame:
    """Apply ``parser`` to each file's body on the executors.

    ``parser`` returns one tuple per record: the record number followed by the ``fields`` as strings. Empty files
    are rejected, as are files that raise an exception listed in ``damage``, with that exception as the reason.
    """
    rejected_type = pa.struct({"file_name": pa.string(), "reason": pa.string()})
    string_fields = dict.fromkeys(fields, pa.string())
    schema = pa.schema(
        {
            "file_id": pa.int64(),
            record_number_col: pa.int32(),
            **string_fields,
            "rejected": rejected_type,
        }
    )

    def parse_file(
        file_id: int, file_name: str, body: str | bytes | None
    ) -> list[tuple]:
        reason = "the file is empty"
        try:
            if body:
                return [(file_id, *record, None) for record in parser(body)]
        except damage as error:
            reason = f"{type(error).__name__}: {error}"
        return [(file_id, None, *[None] * len(fields), (file_name, reason))]

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for file in batch.to_pylist()
            for row in parse_file(**file)
        )
        for chunk in batched(rows, _RECORDS_PER_BATCH):
            yield pa.record_batch(list(zip(*chunk)), schema=schema)

    # Decoding takes about a second per megabyte, far more than Spark assumes when sizing scan tasks.
    num_partitions = min(
        source_bytes(files) // _BYTES_PER_TASK, get_shuffle_partitions(files)
    )
    partitioned = (
        files.repartition(num_partitions, "file_id")
        if num_partitions > _min_scan_tasks(files)
        else files
    )
    return partitioned.select("file_id", "file_name", "body").mapInArrow(
        decode_batches, from_arrow_schema(schema)
    )


def _min_scan_tasks(files: DataFrame) -> int:
    """Estimate the minimum number of tasks Spark uses to scan a delivery."""
    max_partition_bytes = (
        files.sparkSession._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return source_bytes(files) // max_partition_bytes + 1


def split_rejects(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split decoder output into valid records and rejected files or lines."""
    rejects = decoded.where("rejected IS NOT NULL").select("file_id", "rejected.*")
    return decoded.where("rejected IS NULL").drop("rejected"), rejects


def stage_delivery(
    store: TableStore, name: str, decoded: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Write valid records to the table ``name`` and rejected records to quarantine, and return both."""

    def write_and_verify(table: str, df: DataFrame, expected_count: int) -> DataFrame:
        return store.write(
            table,
            df,
            check=lambda written: require_equal(
                f"rows of {table}", written.count(), expected_count
            ),
        )

    with cached(decoded):
        counts = decoded.selectExpr(
            "count_if(rejected IS NULL)", "count(rejected)"
        ).first()
        write_args = zip(
            (name, quarantine_table_name(name)), split_rejects(decoded), counts
        )
        staged, quarantined = run_concurrently(
            store.spark, [partial(write_and_verify, *args) for args in write_args]
        )
    return staged, quarantined


def stage_input(
    inputs: Inputs,
    store: TableStore,
    name: str,
    decoder: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Decode and stage the delivery ``name`` from the input directory."""
    inputs.require_apart_from(store.folder)
    return stage_delivery(store, name, decoder(inputs.read(name)))
