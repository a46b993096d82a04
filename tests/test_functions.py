"""Tests that compare column expressions with plain Python equivalents."""

import itertools
import re
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from listpulse.frames import create_literal_df
from listpulse.functions import emails, labels, times
from tests.warehouses import EDGE_CASE_TIMESTAMPS


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, values, data_type="string"):
        df = create_literal_df(spark, [(value,) for value in values], f"x {data_type}")
        return [result for (result,) in df.select(column_fn(F.col("x"))).collect()]

    return evaluate


def generate_all_strings(alphabet, max_length):
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in itertools.product(alphabet, repeat=length)
    ]


def test_is_plausible_matches_reference_regex(apply):
    texts = generate_all_strings("@.a\n\U0001f4ec", 5)
    assert apply(emails.is_plausible, texts) == [
        bool(re.search(r"(?s)@.+\.", text)) for text in texts
    ]


def test_fold_only_trims_spaces_and_lowercases_ascii(apply):
    assert apply(emails.fold, ["  A@B.c ", "\tÄ@B.c\n", None]) == [
        "a@b.c",
        "\tÄ@b.c\n",
        None,
    ]


def test_recipient_domain_follows_the_last_at_sign(apply):
    assert apply(emails.recipient_domain, ["a@b@C.Ä ", "a@", "none", None]) == [
        "c.Ä ",
        "",
        "",
        "",
    ]


def test_escape_and_unescape_round_trip(apply):
    texts = generate_all_strings('\\"\nnb', 5)
    assert apply(lambda text: labels.unescape(labels.escape(text)), texts) == texts
    assert all(
        apply(
            lambda text: labels.escape(text).rlike(
                rf"\A{labels.ESCAPED_TEXT_PATTERN}\z"
            ),
            [*texts, 'a"' * 50_000],
        )
    )


def test_format_series_sorts_labels_by_name(apply):
    assert apply(
        lambda text: labels.format_series({"b": text, "a": F.lit("1")}), ['"\\\n']
    ) == [r'a="1",b="\"\\\n"']
    assert apply(lambda _: labels.format_series({}), ["unused"]) == [""]


def test_code_decoder_casts_unknown_codes_to_string(apply):
    assert apply(labels.make_code_decoder({1: "one"}), [1, -7, None], "int") == [
        "one",
        "-7",
        "None",
    ]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_time_arithmetic_ignores_session_time_zone(apply, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    timestamps = EDGE_CASE_TIMESTAMPS[1:]
    step = timedelta(minutes=15)
    seconds = [(ts - times.EPOCH).total_seconds() for ts in timestamps]
    floors = [ts - (ts - times.EPOCH) % step for ts in timestamps]
    ceilings = [ts + (times.EPOCH - ts) % step for ts in timestamps]
    assert apply(times.epoch_seconds, timestamps, "timestamp_ntz") == seconds
    assert (
        apply(lambda col: times.floor_time(col, step), timestamps, "timestamp_ntz")
        == floors
    )
    assert (
        apply(lambda col: times.ceil_time(col, step), timestamps, "timestamp_ntz")
        == ceilings
    )


def test_timestamp_ntz_literal_converts_aware_datetime_to_utc(apply):
    noon_in_helsinki = datetime(2024, 1, 1, 12, tzinfo=timezone(timedelta(hours=2)))
    assert apply(
        lambda _: times.timestamp_ntz_literal(noon_in_helsinki), ["unused"]
    ) == [datetime(2024, 1, 1, 10)]
