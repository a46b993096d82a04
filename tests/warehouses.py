"""Helpers for building small test warehouses. All names, addresses and malformed records are synthetic."""

from __future__ import annotations

import json
import random
from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from listpulse.sources.schemas import SOURCE_TABLES

ID = pa.int64()
INT = pa.int32()
TEXT = pa.string()
FLAG = pa.bool_()
TIME = pa.timestamp("us")

COLUMNS = {
    "mailinglist": dict(
        id=ID,
        list_id=TEXT,
        mail_host=TEXT,
        emergency=FLAG,
        created_at=TIME,
        last_post_at=TIME,
    ),
    "membership": dict(id=ID, list_id=TEXT, role=INT, address_id=ID, bounce_score=INT),
    "address": dict(
        id=ID, email=TEXT, verified_on=TIME, registered_on=TIME, user_id=ID
    ),
    "moderation_request": dict(id=ID, mailing_list_id=ID, request_type=INT),
    "bounceevent": dict(
        id=ID, list_id=TEXT, processed=FLAG, email=TEXT, bounced_at=TIME
    ),
    "pended": dict(id=ID, expiration_date=TIME, token=TEXT),
    "workflowstate": dict(id=ID, step=TEXT, token=TEXT),
    "list_rule": dict(
        source_table=TEXT, id=ID, list_id=TEXT, header=TEXT, rule_text=TEXT
    ),
    "counted_row": dict(source_table=TEXT, id=ID, caption=TEXT),
    "filter_setting": dict(setting_name=TEXT, setting_json=TEXT),
    "scrape_sample": dict(
        site=TEXT,
        snapshot_ts=TIME,
        metric=TEXT,
        series=TEXT,
        value=pa.float64(),
        received_at=TIME,
    ),
    "dump_line": dict(extract_ts=TIME, source_table=TEXT, json_text=TEXT),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "None",
    "null",
    "dev",
    "Dev",
    " dev ",
    'say "hi", all',
    "back\\slash\\n\\",
    "two\nlines",
    "cr\r\nlf\r",
    "#hash\ttab",
    "café",
    "café",
    "～ wide",
    "\U0001f4ec box",
    'a",type="held_message',
    "x" * 300,
]

AS_OF = datetime(2024, 1, 16)
MICROSECOND = timedelta(microseconds=1)

# Start of the DST gap in New York, the test session time zone: clocks skip from 02:00 to 03:00.
DST_GAP_TIME = datetime(2024, 3, 10, 2)

EDGE_CASE_TIMESTAMPS = [
    None,
    datetime(1970, 1, 1),
    datetime(1969, 12, 31, 23, 59, 58, 500000),
    datetime(1901, 6, 1),
    AS_OF - timedelta(days=365),
    AS_OF - timedelta(days=365) + MICROSECOND,
    AS_OF - MICROSECOND,
    AS_OF,
    AS_OF + MICROSECOND,
    DST_GAP_TIME + timedelta(minutes=30),
    datetime(2023, 11, 5, 1, 30),
    datetime(2099, 1, 1, 0, 0, 0, 123456),
]


def write_warehouse(warehouse_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write a Parquet warehouse and return its path. Omitted tables are empty and omitted trailing columns are null."""
    warehouse_dir.mkdir(parents=True, exist_ok=True)
    for name, columns in COLUMNS.items():
        records = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            warehouse_dir / f"{name}.parquet",
        )
    return str(warehouse_dir)


def _generate_emails(rng: random.Random) -> list[str | None]:
    base_emails = [
        f"user{i}@{rng.choice(['a.test', 'B.test', 'b.test', 'c.test'])}"
        for i in range(120)
    ]
    variants = [
        rng.choice([email.upper(), f" {email} ", f"\t{email}", email.title()])
        for email in base_emails[:40]
    ]
    edge_cases = [
        None,
        "",
        "@",
        "@.",
        "@x.",
        "root@localhost",
        "no.at.sign",
        "a@b@c.test",
        "n@b\nc.d",
        "Ä@Ä.test",
    ]
    return [
        *base_emails,
        *variants,
        *edge_cases,
        "ä@ä.test",
        "dot.first@",
        "@\U0001f4ec.",
    ]


def _generate_settings(rng: random.Random, list_ids: list[str]) -> list[tuple]:
    active_filters = {
        "everyone": [],
        "nobody": [*list_ids, "gone"],
        "": [""],
        'a "b"\\\n': ["dev", "dev"],
        "A/b=%": ["None"],
    }
    team_filters = {
        f"team{i}": rng.sample(list_ids, rng.randrange(len(list_ids)))
        for i in range(70)
    }
    drafts = [
        None,
        "",
        " \n",
        "{}",
        "{",
        "[]",
        "null",
        '{"a": [1]}',
        '{"a": "x"}',
        '{"a": [],}',
        '{"a": []} x',
    ]
    duplicate_key_drafts = ['{"a": 5, "b": [], "a": ["dev"]}', '{"a": [], "a": null}']
    draft_rows = [
        (f"draft{i}", text) for i, text in enumerate([*drafts, *duplicate_key_drafts])
    ]
    return [
        ("active", json.dumps(active_filters)),
        ("many", json.dumps(team_filters)),
        *draft_rows,
    ]


def _generate_dump_lines(
    rng: random.Random, list_ids: list[str | None], emails: list[str | None]
) -> Iterator[tuple]:
    iso_timestamps = [ts and ts.isoformat() for ts in EDGE_CASE_TIMESTAMPS]
    values_by_type = {
        "bigint": [None, *range(9)],
        "int": [None, 0, 1, 1, 1, 1, 2],
        "boolean": [None, True, False],
    }
    values_by_type |= {"string": list_ids, "timestamp_ntz": iso_timestamps}
    malformed_lines = [
        None,
        "",
        "{",
        "[{}]",
        "null",
        '{"id": 1} x',
        "{}",
        '{"ID": 1}',
        '{"id": "1"}',
        '{"id": 1.0}',
    ]

    for day in range(9):
        extract_ts = DST_GAP_TIME + timedelta(
            days=day - 4, minutes=30, microseconds=day * 1000
        )
        for table, columns in SOURCE_TABLES.items():
            for _ in range(
                rng.choice([0, 3, 6, 9]) + day * (12 if table == "member" else 2)
            ):
                record = {
                    name: rng.choice(
                        emails if name == "email" else values_by_type[dtype]
                    )
                    for name, dtype in columns.items()
                }
                line = json.dumps(
                    record | rng.choice([{}, {"extra": [1, {"step": 2}]}]),
                    sort_keys=rng.random() < 0.5,
                )
                yield from [(extract_ts, table, line)] * rng.choice([1, 1, 2])
        yield extract_ts, rng.choice(
            ["preferences", "", "Member", "quarantine"]
        ), rng.choice(malformed_lines)
        if day % 4 == 2:
            for table in rng.sample(list(SOURCE_TABLES), 3):
                yield extract_ts, table, rng.choice(malformed_lines)
    yield AS_OF, "preferences", "{}"
