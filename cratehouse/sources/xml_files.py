"""Read customer records from XML documents.

Each task parses the documents in its partition with expat. Spark's ``from_xml`` is unsuitable: it accepts malformed
content after the root element, takes time quadratic in the record count, and is half as fast on small documents.
"""

from collections.abc import Mapping
from xml.etree import ElementTree

from pyspark.sql import DataFrame, SparkSession

from cratehouse.functions.text import blank_to_null
from cratehouse.sources.deliveries import decode_files, stage_input
from cratehouse.sources.inputs import Inputs
from cratehouse.sources.store import TableStore

# Path to each staged column, relative to the customer element.
CUSTOMER_FIELDS = {
    "customer_id": "@id",
    "customer_name": "name",
    "customer_type": "type",
    "birth_date": "birth_date",
    "geo_id": "address/geo_id",
    "email": "email",
    "notes": "notes",
}


def decode_xml(files: DataFrame, row_tag: str, fields: Mapping[str, str]) -> DataFrame:
    """Parse each ``row_tag`` child of the document root into a row of ``record_no`` and ``fields``.

    A field is the text at a path or an ``@attribute``. Values are decoded but otherwise unchanged, or null if blank.
    A malformed document produces no records, not even those before the parse error, because
    a partial delivery would be indistinguishable from a complete one.
    """

    def extract_field(record: ElementTree.Element, path: str) -> str | None:
        if path.startswith("@"):
            return record.get(path[1:])
        element = record.find(path)
        return None if element is None else "".join(element.itertext())

    def parse_document(content: str) -> list[tuple]:
        records = enumerate(ElementTree.fromstring(content).findall(row_tag), start=1)
        return [
            (number, *(extract_field(record, path) for path in fields.values()))
            for number, record in records
        ]

    decoded_df = decode_files(
        files,
        parse_document,
        "record_no",
        list(fields),
        damage=(ElementTree.ParseError,),
    )
    return decoded_df.withColumns({name: blank_to_null(name) for name in fields})


def decode_customers(files: DataFrame) -> DataFrame:
    """Parse customer XML documents into records with string fields."""
    return decode_xml(files, "customer", CUSTOMER_FIELDS)


def run_scan_xml(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the delivered customer documents, quarantine the unreadable ones and return the records."""
    inputs = Inputs(spark, data_dir)
    store = TableStore.at(spark, output_dir)
    staged_df, _ = stage_input(inputs, store, "customer_files", decode_customers)
    return staged_df
