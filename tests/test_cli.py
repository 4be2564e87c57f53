"""Test that the CLI exposes every job and that downstream jobs can read upstream output."""

import pytest

from barcast.cli import JOBS, main
from barcast.queries.history import BAR_GAPS_SQL
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    select_with_duckdb,
    read_table,
)


@pytest.mark.parametrize("job", JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([job, "--help"])
    assert "--target" in capsys.readouterr().out


def test_query_command_writes_result_table(spark, odd_dir, target):
    main(["query", "bar_gaps", "--data-dir", odd_dir, "--target", f"{target}/gaps"])
    assert_matches_sql(read_table(spark, target, "gaps"), BAR_GAPS_SQL, odd_dir)


def test_pipeline_runs_from_downloads_to_live_charts(spark, odd_dir, target):
    locations_option = f"--locations {odd_dir}/symbol_locations.parquet"
    for command in (
        f"assemble-histories --slices {odd_dir}/history_slices.parquet",
        f"train --history {target}/assemble-histories/histories --penalty 0.1,0.5",
        f"publish-posts --payloads {odd_dir}/vendor_payloads.parquet",
        f"relay-posts --posts {target}/publish-posts/posts --replay",
        f"forecast-live --messages {target}/relay-posts/messages --replay --models {target}/train/models {locations_option}",
        f"refresh-charts --documents {target}/forecast-live/documents",
    ):
        job, *options = command.split()
        main([job, *options, "--target", f"{target}/{job}"])

    assert_same_rows(
        read_table(spark, target, "train/models").select("params.reg_param").distinct(),
        [(0.1,)],
    )
    expected_sql = """
        SELECT symbol, date_trunc('minute', bar_time), count(*), arg_max(close_price, bar_time)
        FROM settled_payload_bars JOIN valid_locations USING (symbol) SEMI JOIN chosen_slices USING (symbol)
        GROUP BY ALL"""
    series = read_table(spark, target, "refresh-charts/series").select(
        "symbol", "minute_start", "n_docs", "last_close"
    )
    assert_same_rows(series, select_with_duckdb(odd_dir, expected_sql))
