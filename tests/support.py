"""Helpers for building test inputs and comparing results."""

import io
import math
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr
from zipfile import ZIP_DEFLATED, ZipFile

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from cratehouse import Star
from cratehouse.crosschecks import statement, with_model_ctes
from cratehouse.session import temporary_settings
from cratehouse.sources.inputs import SCHEMAS, table_path


def to_arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Convert rows to an Arrow table with the declared schema of the named input."""
    columns = [
        column.split() for column in SCHEMAS[name].replace("_ntz", "").split(", ")
    ]
    schema = (
        duckdb.sql(
            "SELECT "
            + ", ".join(f'NULL::{dtype} AS "{column}"' for column, dtype in columns)
        )
        .arrow()
        .schema
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_inputs(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), table_path(str(folder), name)
        )
    return str(folder)


def ask(folder: str, query: str) -> list[tuple]:
    """Run a DuckDB query over the input tables and the data model's CTEs, and return its rows."""
    return _connect_duckdb(folder).sql(with_model_ctes(query)).fetchall()


def expected(folder: str, name: str) -> list[tuple]:
    """Run the named reference query in DuckDB and return its rows."""
    return _connect_duckdb(folder).sql(statement(name)).fetchall()


def assert_agrees(result: DataFrame, folder: str, name: str) -> None:
    """Assert that ``result`` has the same columns, types and rows as the named reference query."""
    expected_table = pa.table(_connect_duckdb(folder).sql(statement(name)))
    schema = from_arrow_schema(expected_table.schema, prefer_timestamp_ntz=True)
    expected_dtypes = [(field.name, field.dataType.simpleString()) for field in schema]
    assert (
        result.dtypes == expected_dtypes
    ), f"found {result.dtypes}, expected {expected_dtypes}"
    assert_rows_equal(result, zip(*expected_table.to_pydict().values()))


def assert_rows_equal(result: DataFrame, expected_rows: Iterable[Sequence]) -> None:
    """Assert that ``result`` has exactly the expected rows, ignoring order and comparing doubles to nine digits."""
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_row_sort_key)
        for rows in (result.collect(), expected_rows)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}: {actual_rows[:3]} {expected_rows[:3]}"
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"found {left}, expected {right}"


def get_physical_plan(result: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        result.explain("formatted")
    return buffer.getvalue()


def capture_executed_plans(
    spark: SparkSession, action: Callable[[], object]
) -> list[str]:
    """Run ``action`` and return the physical plans of its queries from the session's SQL status store."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark._jsc.sc().listenerBus()

    def get_recent_executions() -> list:
        listener_bus.waitUntilEmpty()
        count = status_store.executionsCount()
        executions = status_store.executionsList(max(count - 200, 0), 200)
        return [executions.apply(i) for i in range(executions.size())]

    baseline_id = max(
        (execution.executionId() for execution in get_recent_executions()), default=-1
    )
    action()
    return [
        execution.physicalPlanDescription()
        for execution in get_recent_executions()
        if execution.executionId() > baseline_id
    ]


def count_table_scans(
    spark: SparkSession, table_name: str, action: Callable[[], object]
) -> int:
    """Count the Spark queries run by ``action`` whose plans reference the table's files."""
    return sum(
        bool(re.search(rf"Location: .*/{table_name}\.parquet", plan))
        for plan in capture_executed_plans(spark, action)
    )


def measure_sales_shuffle_ratio(
    spark: SparkSession, folder: str, action: Callable[[], object]
) -> float:
    """Return the shuffle bytes written by ``action``, relative to one shuffle of the sales lines in ``folder``."""
    spark_context = spark._jsc.sc()

    def get_shuffle_write_bytes() -> int:
        spark_context.listenerBus().waitUntilEmpty()
        return spark_context.statusStore().executorSummary("driver").totalShuffleWrite()

    initial_bytes = get_shuffle_write_bytes()
    Star.from_staging(spark, folder).lines.repartition("customer_id").write.save(
        format="noop", mode="overwrite"
    )
    bytes_after_baseline = get_shuffle_write_bytes()
    action()
    return (get_shuffle_write_bytes() - bytes_after_baseline) / (
        bytes_after_baseline - initial_bytes
    )


def assert_written_unsorted(
    spark: SparkSession, table_name: str, action: Callable[[], object]
) -> None:
    """Unset the concurrent writer limit, then assert that ``action`` writes the table unsorted and leaves the limit unset."""
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    with temporary_settings(spark, {config_key: "0"}):
        spark.conf.unset(config_key)
        write_plans = [
            plan
            for plan in capture_executed_plans(spark, action)
            if re.search(rf"Arguments: \S*/{table_name}\.parquet,", plan)
        ]
        assert spark.conf.get(config_key, None) is None
    assert write_plans and not any(
        re.search(r"WriteFiles \(\d+\)\s+\+- (\* )?Sort ", plan) for plan in write_plans
    )


def list_data_files(folder: str) -> set[Path]:
    """List the Parquet data files under ``folder``. Rewriting a partition changes its file names."""
    return set(Path(folder).rglob("part-*.parquet"))


def build_customer_xml(records: Iterable[Sequence[str | None]]) -> str:
    """Build a customer XML document from (id, name, type, birth date, district, email, notes) records."""

    def build_element(tag: str, text: str | None) -> str:
        return "" if text is None else f"<{tag}>{escape(text)}</{tag}>"

    def build_customer(
        source_id, name, customer_type, birth_date, geo_id, email, notes
    ) -> str:
        children = (
            build_element("email", email)
            + build_element("name", name)
            + build_element("type", customer_type)
            + build_element("notes", notes)
        )
        children += (
            build_element("birth_date", birth_date)
            + f"<address>{build_element('geo_id', geo_id)}</address>"
        )
        return f"<customer{'' if source_id is None else ' id=' + quoteattr(source_id)}>{children}</customer>"

    return (
        '<?xml version="1.0"?>\n<customers>'
        + "\n".join(build_customer(*record) for record in records)
        + "</customers>"
    )


def build_workbook(
    sheets: Mapping[str, str], shared_strings: str | None = None
) -> bytes:
    """Build an ``.xlsx`` file from each sheet's ``row`` elements and optional shared string (``si``) elements."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    office_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

    def build_relationships(targets: Sequence[tuple[str, str]]) -> str:
        template = '<Relationship Id="r{}" Type="{}/{}" Target="{}"/>'
        entries = "".join(
            template.format(i, office_ns, rel_type, target)
            for i, (rel_type, target) in enumerate(targets)
        )
        return f'<Relationships xmlns="{office_ns.replace("officeDocument", "package")}">{entries}</Relationships>'

    sheets_xml = "".join(
        f'<sheet name="{name}" sheetId="{i + 1}" r:id="r{i}"/>'
        for i, name in enumerate(sheets)
    )
    targets = [("worksheet", f"worksheets/tab{i}.xml") for i in range(len(sheets))]
    parts = {
        f"xl/{target}": f"<worksheet {main_xmlns}><sheetData>{rows}</sheetData></worksheet>"
        for (_, target), rows in zip(targets, sheets.values())
    }
    if shared_strings is not None:
        targets.append(("sharedStrings", "/xl/strings.xml"))
        parts["xl/strings.xml"] = f"<sst {main_xmlns}>{shared_strings}</sst>"
    parts["_rels/.rels"] = build_relationships([("officeDocument", "xl/workbook.xml")])
    parts["xl/_rels/workbook.xml.rels"] = build_relationships(targets)
    parts["xl/workbook.xml"] = (
        f'<workbook {main_xmlns} xmlns:r="{office_ns}"><sheets>{sheets_xml}</sheets></workbook>'
    )

    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def build_sheet_rows(rows: Iterable[Sequence[str | None]]) -> str:
    """Build worksheet rows with inline strings, omitting the optional row numbers and cell references."""

    def build_cell(text: str | None) -> str:
        return (
            "<c/>"
            if text is None
            else f'<c t="inlineStr"><is><t>{escape(text)}</t></is></c>'
        )

    return "".join(f"<row>{''.join(map(build_cell, row))}</row>" for row in rows)


def _connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(table_path(folder, name)).create_view(name)
    return connection


def _row_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return left == right
