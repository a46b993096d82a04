"""Tests for loading saved metrics pages into history and publishing the current page atomically."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from listpulse.functions.times import EPOCH
from listpulse.jobs.pages import PageHistory
from listpulse.sinks.text import AtomicTextSink
from tests.compare import assert_rows_equal, read_text

NOON = datetime(2024, 3, 10, 12, 0, 0, 5)


def mark(site):
    return f'# PAGE site="{site}",snapshot_ts="{NOON}"'


def write_files(directory, *files):
    directory.mkdir()
    for index, lines in enumerate(files):
        (directory / f"part-{index}").write_bytes(
            "".join(f"{line}\n" for line in lines).encode()
        )
    return str(directory)


def test_samples_are_parsed_and_malformed_lines_quarantined(spark, tmp_path, output):
    escaped_labels = r'list_id="a\",role=\"x\" }, \\n\n",role=""'
    valid_lines = [
        f"m_members{{{escaped_labels}}} 1.5e1",
        "m_users 3",
        "m_users 4",
        "m_users -1",
        "other_users 9",
        "",
        "# any",
    ]
    # Synthetic examples of corrupt input.
    malformed_lines = [
        "m_a NaN",
        "m_a 1e999",
        "m_a  1",
        "m_a 1 2",
        'm_a{x="1",x="2"} 1',
        'm_a{x="\\t"} 1',
        "m_é 1",
        "m_a 1\r",
        " ",
    ]
    history = PageHistory(spark, output)
    history.load(
        write_files(
            tmp_path / "pages",
            ["m_early 1", mark('s\\"1'), *valid_lines],
            malformed_lines,
        ),
        prefix="m_",
    )
    assert_rows_equal(
        history.samples().select(
            "site",
            "snapshot_ts",
            "metric",
            "series",
            "value",
            "list_id",
            "role",
            "step",
        ),
        [
            (
                's"1',
                NOON,
                "members",
                escaped_labels,
                15.0,
                'a",role="x" }, \\n\n',
                "",
                None,
            ),
            ('s"1', NOON, "users", "", 4.0, None, None, None),
        ],
    )
    assert_rows_equal(
        history.quarantine(),
        [("", EPOCH, "m_early 1"), *(('s"1', NOON, line) for line in malformed_lines)],
    )


def test_reload_overwrites_page_spanning_many_splits_and_preserves_others(
    spark, configure, tmp_path, output
):
    history = PageHistory(spark, output)
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1k",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    sample_lines = [f'mlist_x{{step="{step}"}} 1' for step in range(300)]
    history.load(
        write_files(
            tmp_path / "first",
            [mark("a"), *sample_lines, "broken", mark("b"), *sample_lines[:200]],
            sample_lines[200:],
        )
    )
    assert_rows_equal(
        history.samples().groupBy("site").count(), [("a", 300), ("b", 300)]
    )
    history.load(write_files(tmp_path / "again", [mark("a"), "mlist_y 2"]))
    assert_rows_equal(
        history.samples().groupBy("site", "metric").count(),
        [("a", "y", 1), ("b", "x", 300)],
    )
    assert history.quarantine().isEmpty()


def test_current_page_survives_failed_publish_and_old_versions_are_pruned(
    spark, output
):
    sink = AtomicTextSink(spark, output)
    with pytest.raises(FileNotFoundError):
        sink.folder()
    for version in range(5):
        sink.publish(spark.range(1).select(F.lit(f"page {version}")))
    with pytest.raises(Exception, match="stopped"):
        sink.publish(
            spark.range(2).select(
                F.when(F.col("id") == 0, "half").otherwise(F.raise_error("stopped"))
            )
        )
    assert read_text(sink.folder()) == ["page 4"]
    AtomicTextSink(spark, output).publish(
        spark.range(1).select(F.lit("after the stop"))
    )
    assert_rows_equal(sink.read(), [("after the stop",)])
    assert len(list(Path(output).glob("page-*"))) == 3
