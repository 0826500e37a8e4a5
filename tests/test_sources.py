"""Tests for reading databases and delivered files. All personal data and corrupt files are synthetic."""

import os
import random

import pytest
from pyspark.sql import functions as F
from cratehouse.sources.deliveries import quarantine_table_name, read_files
from cratehouse.sources.flat_files import decode_lines, run_scan_flat_file
from cratehouse.sources.inputs import Inputs
from cratehouse.sources.store import TableStore
from cratehouse.sources.workbooks import EMPLOYEE_COLUMNS, run_scan_excel
from cratehouse.sources.xml_files import decode_customers, run_scan_xml
from tests.support import (
    assert_rows_equal,
    build_customer_xml,
    build_sheet_rows,
    build_workbook,
    write_inputs,
)


@pytest.fixture
def scan(spark, tmp_path):
    """Provide a helper that scans the given file contents and returns the parsed rows and quarantined file IDs."""

    def run_scan(job, table_name, bodies):
        input_dir = write_inputs(
            tmp_path / "in",
            **{table_name: [(n, f"año {n}", body) for n, body in enumerate(bodies)]},
        )
        parsed_df = job(spark, input_dir, str(tmp_path / "out"))
        quarantined_rows = (
            TableStore(spark, str(tmp_path / "out"))
            .read(quarantine_table_name(table_name))
            .collect()
        )
        assert all(
            row.file_name == f"año {row.file_id}" and row.reason
            for row in quarantined_rows
        )
        return parsed_df, sorted(row.file_id for row in quarantined_rows)

    return run_scan


def test_xml_text_is_decoded_but_otherwise_preserved(scan):
    document = """<?xml version="1.0" encoding="ISO-8859-1"?>
        <customers><!-- </customers> not yet -->
          <customer id=" 007 "><notes>  </notes><email/><type>r&#32;</type><loyalty><name>no</name></loyalty>
            <address><street>x</street><geo_id><![CDATA[2]]>6</geo_id></address>
            <name> Zo&#xE9; &amp;<!-- gone --> <![CDATA[</customers> co]]></name>
            <birth_date>null</birth_date></customer>
          <archive><customers><customer id="not directly under the root"/></customers></archive>
          <customer/>
        </customers> <!-- end -->"""
    parsed_df, quarantined_ids = scan(
        run_scan_xml, "customer_files", [document, "<customers/>"]
    )
    expected_first_row = (
        0,
        1,
        " 007 ",
        " Zoé & </customers> co",
        "r ",
        "null",
        "26",
        None,
        None,
    )
    assert_rows_equal(parsed_df, [expected_first_row, (0, 2, *[None] * 7)])
    assert quarantined_ids == []


def test_malformed_xml_is_quarantined_and_yields_no_rows(scan):
    valid_xml = '<customers><customer id="1"/></customers>'
    malformed_documents = [
        None,
        "",
        " ",
        valid_xml[:-3],
        valid_xml + "x",
        valid_xml + valid_xml,
        valid_xml + "<!-- cut",
        valid_xml.replace("1", "&nbsp;"),
    ]
    parsed_df, quarantined_ids = scan(
        run_scan_xml, "customer_files", malformed_documents
    )
    assert parsed_df.count() == 0
    assert quarantined_ids == list(range(len(malformed_documents)))


def test_large_xml_document_and_its_duplicate_are_fully_parsed(scan):
    records = [
        (
            str(n),
            f"Zoé {n}",
            "W",
            "x",
            "1",
            "a@x.example",
            "🍋<&>\n" * (n % 3 * 500) or None,
        )
        for n in range(200)
    ]
    parsed_df, _ = scan(
        run_scan_xml, "customer_files", [build_customer_xml(records)] * 2
    )
    assert_rows_equal(
        parsed_df,
        [
            (file_id, n + 1, *record)
            for file_id in (0, 1)
            for n, record in enumerate(records)
        ],
    )


def test_large_delivery_is_decoded_across_multiple_partitions(spark, tmp_path):
    rng = random.Random(8)
    files = [
        (n, "f", f'<customers><customer id="{rng.randbytes(9000).hex()}"/></customers>')
        for n in range(100)
    ]
    decoded_df = decode_customers(
        Inputs(spark, write_inputs(tmp_path, customer_files=files)).read(
            "customer_files"
        )
    )
    partition_sizes = [
        count
        for _, count in decoded_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 100 and max(partition_sizes) < 50


def test_workbook_cells_are_mapped_by_header_regardless_of_cell_type(scan):
    shared_strings = "<si><t>hire_date</t></si><si><r><t>emplo</t></r><r><t>yee_name</t></r></si><si><t>  </t></si>"
    shared_strings += (
        "<si><t> Zoé_x000D__x0085__xD83C__xDF4B_</t><rPh><t>reading aid</t></rPh></si>"
    )
    sheet = """
        <row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="s"><v>1</v></c>
                   <c r="D1" t="inlineStr"><is><t>Gender</t></is></c>
                   <c r="AB1" t="inlineStr"><is><r><t>employee</t></r><r><t>_id</t></r></is></c></row>
        <row r="2"><c r="A2"><v>39034</v></c><c r="C2" t="s"><v>3</v></c><c r="D2" t="str"><v>F</v></c></row>
        <row r="3"><c r="C3" t="s"><v>2</v></c><c r="D3"><v>1</v></c></row>
        <row r="7"><c r="A7"/><c r="AB7"><f>1+1</f><v>2</v></c></row>"""
    workbook = build_workbook(
        {"Notes": build_sheet_rows([["employee_id"], ["9"]]), "Employees": sheet},
        shared_strings,
    )
    parsed_df, quarantined_ids = scan(
        run_scan_excel, "employee_files", [workbook, build_workbook({"Employees": ""})]
    )
    assert_rows_equal(
        parsed_df,
        [
            (0, 2, None, " Zoé\r\x85🍋", None, None, "39034"),
            (0, 7, "2", None, None, None, None),
        ],
    )
    assert quarantined_ids == []


def test_invalid_workbook_is_quarantined_and_yields_no_rows(scan):
    sheet = build_sheet_rows([EMPLOYEE_COLUMNS, ["1", "Ana", "F", None, None]])
    valid_workbook = build_workbook({"Employees": sheet})
    invalid_workbooks = [
        None,
        b"",
        valid_workbook[:200],
        valid_workbook[:70] + b"\xff" * 9 + valid_workbook[79:],
        build_workbook({"Staff": sheet}),
    ]
    invalid_workbooks += [
        build_workbook({"Employees": sheet + "<row>"}),
        build_workbook({"Employees": '<row><c t="s"><v>5</v></c></row>'}),
    ]
    parsed_df, quarantined_ids = scan(
        run_scan_excel, "employee_files", [*invalid_workbooks, valid_workbook]
    )
    assert_rows_equal(
        parsed_df, [(len(invalid_workbooks), 2, "1", "Ana", "F", None, None)]
    )
    assert quarantined_ids == list(range(len(invalid_workbooks)))


def test_flat_file_preserves_line_numbers_and_treats_quotes_as_literals(scan):
    header = "product_id|movement_date|quantity"
    text = f'{header}\r\n"1| a |\r\n  \n1;2;3\n{header}\n||5\r'
    parsed_df, quarantined_ids = scan(run_scan_flat_file, "stock_files", [text])
    well_formed_rows = [
        (0, 2, '"1', " a ", None, None),
        (0, 5, *header.split("|"), None),
        (0, 6, None, None, "5\r", None),
    ]
    assert_rows_equal(parsed_df, [*well_formed_rows, (0, 4, None, None, None, "1;2;3")])
    assert quarantined_ids == [0]


def test_read_files_assigns_ids_in_modification_time_order(spark, tmp_path):
    contents = {"z año+1.txt": b"1;2", "b.txt": b"\xff\xfe", "a.txt": "é;4".encode()}
    for mtime_offset, (name, content) in enumerate(contents.items()):
        (tmp_path / name).write_bytes(content)
        os.utime(tmp_path / name, (1_000_000 + mtime_offset, 1_000_000 + mtime_offset))
    files_df = read_files(spark, str(tmp_path), "UTF-8")
    assert_rows_equal(
        files_df, [(1, "z año+1.txt", "1;2"), (2, "b.txt", None), (3, "a.txt", "é;4")]
    )
    assert_rows_equal(
        decode_lines(files_df, ["a", "b"], ";").drop("rejected"),
        [(1, 1, "1", "2"), (3, 1, "é", "4")],
    )
