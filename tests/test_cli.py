"""Test running jobs from the CLI with their parameters exposed as options."""

from datetime import date, datetime, timedelta, timezone

import pytest

from martwright.cli import build_parser, main
from martwright.jobs import get_all_jobs
from tests.support import at, column


def parse(*argv):
    arguments = vars(build_parser().parse_args(argv))
    return {
        name: value
        for name, value in arguments.items()
        if name not in ("function", "output", "data_dir")
    }


def test_options_are_parsed_to_parameter_types(tmp_path):
    options_file = tmp_path / "options"
    options_file.write_text(
        '--rules\n{"free": "order_amount = 0"}\n--run-ts\n2024-05-02 02:00\n'
    )
    assert parse("orders_quality_metrics", "--data-dir", "in", f"@{options_file}") == {
        "rules": {"free": "order_amount = 0"},
        "run_ts": at("2024-05-02 02:00"),
    }
    assert parse(
        "orders_daily_snapshot", "--data-dir", "in", "--days", "2024-05-01"
    ) == {"days": [date(2024, 5, 1)]}
    assert parse("migrated_orders_load", "--data-dir", "in", "--strict") == {
        "strict": True
    }
    assert parse("migrated_orders_load", "--data-dir", "in") == {}


def test_timestamps_are_normalized_to_utc():
    def parse_run_ts(text):
        return parse("customer_overview", "--data-dir", "in", "--run-ts", text)[
            "run_ts"
        ]

    assert parse_run_ts("2024-05-31T14:00+02:00") == at("2024-05-31 12:00")
    assert abs(
        parse_run_ts("now").replace(tzinfo=timezone.utc) - datetime.now(timezone.utc)
    ) < timedelta(minutes=1)


def test_parameter_without_default_is_required(capsys):
    with pytest.raises(SystemExit):
        parse("run_daily_orders", "--data-dir", "in", "--target", "out")
    assert "--run-ts" in capsys.readouterr().err


def test_every_job_has_help_text(capsys):
    parser = build_parser()
    for name in get_all_jobs():
        assert name in parser.format_help()
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "--output" in capsys.readouterr().out


def test_job_writes_result_to_output_path(spark, small_dir, target):
    main(
        [
            "top_customers_by_revenue",
            "--data-dir",
            small_dir,
            "--top",
            "3",
            "--output",
            target,
        ]
    )
    assert column(spark.read.parquet(target), "revenue_position") == [1, 2, 3]
