"""Tests that upserts into history tables replace the right rows without losing data."""

from pathlib import Path

import pytest

from listpulse.frames import create_literal_df
from listpulse.functions.times import HOUR, MINUTE, timestamp_ntz_literal
from listpulse.jobs.history import SampleHistory
from listpulse.operators import history
from listpulse.sources.schemas import RECEIVED_SAMPLES_SCHEMA
from tests.compare import assert_rows_equal, read_text
from tests.warehouses import AS_OF


@pytest.mark.parametrize("hours", [2, 9])
def test_merge_of_interleaved_hours_preserves_nulls_and_deduplicates(
    spark, output, configure, hours
):
    configure({"spark.sql.shuffle.partitions": "1"})
    key_values = [None, "", "a"]
    later_ts = AS_OF + MINUTE
    keys = [
        (site, AS_OF + hour * HOUR, key_value, key_value)
        for site in key_values
        for key_value in key_values
        for hour in range(hours)
    ]
    sample_history = SampleHistory(spark, output)

    def merge_and_read(*deliveries):
        sample_history.merge(
            create_literal_df(
                spark,
                [(*key, *row) for key in keys for row in deliveries],
                RECEIVED_SAMPLES_SCHEMA,
            )
        )
        return sample_history.read()

    assert_rows_equal(merge_and_read(), [])
    assert_rows_equal(
        merge_and_read((None, AS_OF), (None, AS_OF), (9.0, None)),
        [(*key, None, AS_OF, AS_OF) for key in keys],
    )
    assert_rows_equal(
        merge_and_read((2.0, later_ts), (2.0, later_ts), (None, later_ts)),
        [(*key, 2.0, later_ts, AS_OF) for key in keys],
    )
