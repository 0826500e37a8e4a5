"""A stream ends in the same table whatever the order of arrival, and however it was stopped."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cratehouse.plans.append import append_fact_sales
from cratehouse.plans.refresh import refresh
from cratehouse.plans.repairs import rekey_late_customers
from cratehouse.plans.upserts import upsert_dim_customer
from cratehouse.reports.sales import run_sales_trend
from cratehouse.reports.stock import run_stock_inbound
from cratehouse.sources import logs
from cratehouse.sources.deliveries import quarantine_table_name
from cratehouse.sources.inputs import SCHEMAS, Inputs, table_path
from cratehouse.sources.store import TableStore
from cratehouse.streaming import facts, repeats, spells, totals
from cratehouse.warehouse.lookups import StagedLookups, StoredLookups
from cratehouse.warehouse.star import Star
from tests import awkward
from tests.support import (
    to_arrow_table,
    assert_agrees,
    assert_rows_equal,
    list_data_files,
    write_inputs,
)


class IncrementalInputs:
    """An input folder in which one table grows file by file."""

    def __init__(self, folder: Path, table: str):
        self.folder, self.table = str(folder), table
        self.files = Path(table_path(self.folder, table))
        self.files.mkdir(parents=True)
        for name in SCHEMAS.keys() - {table}:
            pq.write_table(
                to_arrow_table(name, awkward.TABLES[name]),
                table_path(self.folder, name),
            )

    def add(self, rows):
        """Let a file arrive whole, under a name that a running stream ignores until then."""
        pq.write_table(to_arrow_table(self.table, rows), self.files / "_arriving")
        (self.files / "_arriving").rename(
            self.files / f"{len(list(self.files.iterdir()))}.parquet"
        )


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (facts.run_sales_fact, "sales_current", "live_sales"),
        (facts.run_stock_fact, "stock_files", "live_stock"),
        (totals.run_daily_category_sales, "sales_current", "daily_category_sales"),
        (totals.run_seller_leaderboard, "sales_current", "seller_leaderboard"),
        (repeats.run_distinct_lines, "sales_current", "distinct_lines"),
        (spells.run_buying_spells, "sales_current", "buying_spells"),
    ],
)
def test_a_stop_between_writing_a_batch_and_recording_it_loses_and_doubles_nothing(
    spark, awkward_dir, tmp_path, monkeypatch, job, table, statement
):
    rows = random.Random(6).sample(awkward.TABLES[table], len(awkward.TABLES[table]))
    arrivals = IncrementalInputs(tmp_path / "in", table)
    output = str(tmp_path / "out")
    monkeypatch.setattr(logs, "FAN_IN", 2)
    arrivals.add(rows[0::3])
    job(spark, arrivals.folder, output)

    last_write = (
        "replace_partitions" if job.__module__ == totals.__name__ else "overwrite"
    )
    write = getattr(TableStore, last_write)

    def write_and_stop(*arguments, **options):
        write(*arguments, **options)
        raise RuntimeError("stopped for the test")

    arrivals.add(rows[1::3])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr(TableStore, last_write, write_and_stop)
        job(spark, arrivals.folder, output)

    arrivals.add(rows[2::3])
    assert_agrees(
        job(spark, arrivals.folder, output), awkward_dir, f"streaming/{statement}"
    )


def _sale(sold_on, seller=1, units=1, buyer=5):
    return 1, 1, sold_on, buyer, seller, 7, units, None, datetime(2010, 3, 1)


def test_a_late_sale_joins_two_spells_of_different_years(spark, tmp_path):
    arrivals = IncrementalInputs(tmp_path / "in", "sales_current")
    output = str(tmp_path / "out")
    first, middle, last = (
        datetime(2008, 12, 20) + timedelta(14 * step) for step in range(3)
    )
    just_too_late = last + timedelta(14, microseconds=1)
    arrivals.add(map(_sale, [first, last, just_too_late]))
    assert spells.run_buying_spells(spark, arrivals.folder, output).count() == 3
    arrivals.add([_sale(middle, units=None)])
    joined = [(5, first, last, 3, 2), (5, just_too_late, just_too_late, 1, 1)]
    assert_rows_equal(spells.run_buying_spells(spark, arrivals.folder, output), joined)


def test_a_return_pushes_a_seller_off_a_running_leaderboard(spark, tmp_path):
    arrivals = IncrementalInputs(tmp_path / "in", "sales_current")
    store = TableStore(spark, str(tmp_path / "out"))
    inputs = Inputs(spark, arrivals.folder)
    day = datetime(2009, 5, 5)
    sales = inputs.stream("sales_current", files_per_batch=1)
    query = totals.start_seller_leaderboard(
        sales, StagedLookups(inputs), store, every="100 milliseconds", places=1
    )
    try:
        for arriving, leader in [
            ([_sale(day, 1, 5), _sale(day, 2, 3)], 1),
            ([_sale(day, 1, -4)], 2),
        ]:
            arrivals.add(arriving)
            query.processAllAvailable()
            assert_rows_equal(
                store.read(totals.LEADERBOARD_TABLE).drop("amount"),
                [(date(2009, 5, 1), 1, leader)],
            )
    finally:
        query.stop()


def test_a_running_sales_fact_sees_customers_who_were_merged_meanwhile(
    spark, awkward_dir, warehouse, tmp_path
):
    arrivals = IncrementalInputs(tmp_path / "in", "sales_current")
    inputs = Inputs(spark, arrivals.folder)
    late_customer = 70
    lookups = StoredLookups(warehouse, inputs)
    query = facts.start_sales_fact(
        inputs.stream("sales_current"), lookups, warehouse, every="100 milliseconds"
    )
    try:
        arrivals.add([_sale(None, units=1, buyer=late_customer)])
        query.processAllAvailable()
        upsert_dim_customer(spark, awkward_dir, warehouse.folder)
        arrivals.add([_sale(None, units=2, buyer=late_customer)])
        query.processAllAvailable()
    finally:
        query.stop()
    streamed = logs.BatchLog(warehouse, facts.LIVE_SALES_TABLE).read()
    assert_rows_equal(
        streamed.select("quantity", "customer_key"), [(1, -1), (2, late_customer)]
    )


def test_malformed_stock_lines_are_quarantined_with_their_place(
    spark, awkward_dir, tmp_path
):
    facts.run_stock_fact(spark, awkward_dir, str(tmp_path))
    quarantined = logs.BatchLog(
        TableStore(spark, str(tmp_path)), quarantine_table_name(facts.LIVE_STOCK_TABLE)
    ).read()
    assert_rows_equal(
        quarantined.select("file_id", "line_no", "corrupt_line"),
        [(0, 21, "1;2;3"), (0, 22, "1|2|3|4")],
    )


def test_a_streamed_sale_is_reported_once_before_and_after_a_load_and_can_be_rekeyed(
    spark, warehouse, tmp_path
):
    loaded_lines = awkward.TABLES["sales_current"]
    late_customer = 70
    new_lines = [
        *loaded_lines[:5],
        _sale(datetime(2009, 6, 6), units=4_321, buyer=late_customer),
    ]
    everything = write_inputs(
        tmp_path / "all", **awkward.TABLES | {"sales_current": loaded_lines + new_lines}
    )
    arrivals = IncrementalInputs(tmp_path / "in", "sales_current")
    for lines in (loaded_lines, new_lines):
        arrivals.add(lines)
        facts.run_sales_fact(spark, arrivals.folder, warehouse.folder)
    assert_agrees(
        run_sales_trend(spark, warehouse.folder), everything, "reports/sales_trend"
    )

    assert (
        rekey_late_customers(spark, everything, warehouse.folder)
        .where("quantity = 4321")
        .count()
        == 1
    )
    assert_rows_equal(
        Star.open(spark, warehouse.folder)
        .where("quantity = 4321")
        .sales("customer_key"),
        [(late_customer,)],
    )

    append_fact_sales(spark, everything, warehouse.folder)
    assert_agrees(
        run_sales_trend(spark, warehouse.folder), everything, "reports/sales_trend"
    )
    assert all(
        "/fact_sales.parquet/" in file
        for file in Star.open(spark, warehouse.folder).lines.inputFiles()
    )


def test_a_streamed_movement_is_reported_once_even_if_a_refresh_loaded_its_file(
    spark, tmp_path
):
    arrivals = IncrementalInputs(tmp_path / "in", "stock_files")
    arrivals.add([(1, "loaded", "1|2003-03-03|1000")])
    refresh(spark, arrivals.folder, str(tmp_path))
    arrivals.add([(2, "only streamed", "1|2003-03-03|234")])
    facts.run_stock_fact(spark, arrivals.folder, str(tmp_path / "warehouse"))
    march = run_stock_inbound(spark, str(tmp_path / "warehouse")).where(
        "period = '2003-03-01' AND movements > 0"
    )
    assert_rows_equal(march.select("category", "quantity"), [("Cola", 1_234)])


@pytest.mark.parametrize(
    ("job", "rows"),
    [
        (spells.run_buying_spells, 2),
        (totals.run_seller_leaderboard, 11),
        (repeats.run_distinct_lines, 1),
    ],
)
def test_one_new_sale_writes_only_what_it_changes(spark, tmp_path, job, rows):
    arrivals = IncrementalInputs(tmp_path / "in", "sales_current")
    output = str(tmp_path / "out")
    day = datetime(2009, 5, 5)
    arrivals.add([_sale(day, seller=buyer % 14, buyer=buyer) for buyer in range(500)])
    job(spark, arrivals.folder, output)
    before = list_data_files(output)
    arrivals.add([_sale(day + timedelta(1))])
    job(spark, arrivals.folder, output)
    assert (
        sum(
            pq.read_metadata(file).num_rows for file in list_data_files(output) - before
        )
        == rows
    )
