"""Test the command-line interface."""

from pathlib import Path

import pytest

from cratehouse import TableStore
from cratehouse.cli import jobs, main
from tests.support import assert_agrees


def test_list_prints_job_descriptions(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions["reports.region_ranking"] == "The regions ranked by amount."
    assert {
        "plans.refresh",
        "sources.scan_xml",
        "streaming.buying_spells",
    } <= descriptions.keys()


def test_every_job_is_documented():
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert [name for name in jobs() if f"`{name}`" not in job_docs] == []


def test_save_writes_result_to_parquet(spark, small_dir, tmp_path):
    main(
        [
            "run",
            "reports.region_ranking",
            small_dir,
            "--save",
            str(tmp_path / "ranking"),
        ]
    )
    assert_agrees(
        spark.read.parquet(str(tmp_path / "ranking")),
        small_dir,
        "reports/region_ranking",
    )


def test_load_writes_to_output_dir_and_prints_result(
    spark, small_dir, tmp_path, capsys
):
    main(["run", "plans.load_dim_category", small_dir, "--output-dir", str(tmp_path)])
    assert "Energy Drink" in capsys.readouterr().out
    assert TableStore(spark, str(tmp_path)).is_ready("dim_category")


def test_output_dir_is_rejected_for_job_without_output_tables(small_dir, tmp_path):
    with pytest.raises(SystemExit):
        main(
            ["run", "reports.region_ranking", small_dir, "--output-dir", str(tmp_path)]
        )
