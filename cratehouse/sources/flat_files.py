"""Ingestion of stock movements from delimited text files."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratehouse.sources.deliveries import stage_input
from cratehouse.sources.inputs import Inputs
from cratehouse.sources.store import TableStore

STOCK_COLUMNS = ("product_id", "movement_date", "quantity")


def decode_lines(files: DataFrame, columns: Sequence[str], separator: str) -> DataFrame:
    """Parse delimited files into one row per line, with its ``line_no`` and raw field values.

    Blank lines and an optional header are skipped. Quoting is not supported, so an unbalanced quote
    cannot consume subsequent lines. Lines with the wrong number of fields are rejected.
    """
    line, fields = F.col("line"), F.col("fields")
    is_header = (F.col("index") == 0) & (line == separator.join(columns))
    lines = (
        files.select(
            "file_id",
            "file_name",
            F.posexplode(F.split("body", "\r?\n")).alias("index", "line"),
        )
        .where((F.trim(line) != "") & ~is_header)
        .withColumns(
            {
                "line_no": F.col("index") + 1,
                "fields": F.split(line, re.escape(separator)),
            }
        )
    )
    reason = F.lit(f"not {len(columns)} fields").alias("reason")
    rejected_struct = F.struct(
        "file_name", "line_no", line.alias("corrupt_line"), reason
    )
    return lines.select(
        "file_id",
        "line_no",
        *[
            F.expr(f"nullif(get(fields, {index}), '')").alias(name)
            for index, name in enumerate(columns)
        ],
        F.when(F.size(fields) != len(columns), rejected_struct).alias("rejected"),
    )


def decode_stock(files: DataFrame) -> DataFrame:
    """Parse pipe-delimited stock movements, keeping the fields as strings."""
    return decode_lines(files, STOCK_COLUMNS, "|")


def run_scan_flat_file(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the stock files and return all records, with quarantined lines in ``corrupt_line``."""
    inputs = Inputs(spark, data_dir)
    store = TableStore.at(spark, output_dir)
    staged, quarantined = stage_input(inputs, store, "stock_files", decode_stock)
    malformed = quarantined.select("file_id", "line_no", "corrupt_line")
    return staged.unionByName(malformed, allowMissingColumns=True)
