import pytest

from tests.support import message, order, send, collect_sorted_rows, write_tables
from tidemart.catalog import get_jobs, get_services
from tidemart.cli import main


@pytest.mark.parametrize(
    ("verb", "names"), [("run", get_jobs()), ("start", get_services())]
)
def test_help_lists_every_command(capsys, verb, names):
    with pytest.raises(SystemExit):
        main([verb, "--help"])
    assert set(names) <= set(capsys.readouterr().out.split())


def test_job_accepts_options_and_saves_result(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", order_info=[order(1, 1)])
    main(
        [
            "run",
            "order_totals",
            data_dir,
            "--last-day",
            "2025-03-01",
            "--days",
            "[1, 2]",
            "--save",
            f"{tmp_path}/out",
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out"), "days", "order_count"
    ) == [(1, 0), (2, 1)]


def test_service_without_interval_processes_available_data_and_exits(
    spark, tmp_path, capsys
):
    source = send(tmp_path / "in", "app_log", message(1, payload="a made-up message"))
    main(["start", "console", source, "--interval", ""])
    assert "a made-up message" in capsys.readouterr().out
