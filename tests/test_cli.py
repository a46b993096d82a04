"""End-to-end tests that run each job through the CLI."""

import pytest

from listpulse.cli import main
from listpulse.plans import alerts_sql, dumps_sql, scrapes_sql
from tests.compare import assert_matches_sql, assert_rows_equal, read_text


@pytest.fixture
def run(spark, output):
    return lambda *args: main([*args, "--output", output], spark)


def test_copy_then_scrape_csv_files(spark, run, small_dir, output):
    run("copy", "--warehouse", small_dir, "--to", "csv")
    run(
        "scrape",
        "--files",
        output,
        "--format",
        "csv",
        "--as-of",
        "2024-01-16T02:00+02:00",
    )
    samples_df = spark.read.parquet(f"{output}/samples").filter(
        "metric <> 'scrape_duration_seconds'"
    )
    assert_matches_sql(
        samples_df,
        f"FROM ({scrapes_sql.SNAPSHOT}) WHERE metric <> 'filtered_members_total'",
        small_dir,
    )


def test_text_prints_the_written_page(run, small_dir, output, capsys):
    run(
        "text",
        "--warehouse",
        small_dir,
        "--filters",
        '{"all": []}',
        "--prefix",
        "x_",
        "--print",
    )
    page_lines = read_text(f"{output}/metrics")
    assert capsys.readouterr().out == "".join(f"{line}\n" for line in page_lines)
    assert any(
        line.startswith('x_filtered_members_total{filter="all"} ')
        for line in page_lines
    )


def test_ingest_and_monitor(spark, run, small_dir, output, capsys):
    run("ingest", "--input", f"{small_dir}/dump_line.parquet")
    assert "unknown_table" in capsys.readouterr().out
    run("monitor", "--input", f"{small_dir}/dump_line.parquet")
    assert_matches_sql(
        spark.read.parquet(f"{output}/alerts"), dumps_sql.DUMP_TO_ALERTS, small_dir
    )


def test_alerts_from_merged_history(spark, run, small_dir, output):
    run("merge", "--input", f"{small_dir}/scrape_sample.parquet")
    run("alert", "--input", f"{output}/merged")
    assert_matches_sql(
        spark.read.parquet(f"{output}/alerts"), alerts_sql.ALERT_REPORT, small_dir
    )


def test_stream(spark, run, small_dir, tmp_path, output):
    spark.read.parquet(f"{small_dir}/scrape_sample.parquet").repartition(
        2
    ).write.parquet(f"{tmp_path}/inbox")
    run("stream", "alerts", "--input", f"{tmp_path}/inbox", "--files-per-batch", "1")
    assert_matches_sql(
        spark.read.parquet(f"{output}/alerts").drop("hour"),
        alerts_sql.ALERT_REPORT,
        small_dir,
    )


def test_query_by_name(spark, run, small_dir, output):
    run(
        "query",
        "pending_tokens_total",
        "--warehouse",
        small_dir,
        "--as-of",
        "2999-01-01",
    )
    assert_rows_equal(spark.read.parquet(f"{output}/pending_tokens_total"), [(0,)])


@pytest.mark.parametrize(
    "arguments",
    [
        ("text", "--warehouse", "unused", "--filters", "[]"),
        ("text", "--warehouse", "unused", "--prefix", "no spaces"),
        ("alert", "--input", "unused", "--growth-steps", "0"),
    ],
)
def test_invalid_option_exits_with_status_2(run, arguments):
    with pytest.raises(SystemExit) as exc_info:
        run(*arguments)
    assert exc_info.value.code == 2
