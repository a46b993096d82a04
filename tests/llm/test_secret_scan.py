"""Tests for the secret scanner's combined automaton against Python's re module. All credentials here are fake."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from listpulse.llm.automata import SEPARATOR_BYTE, Automaton, Pattern
from listpulse.llm.secret_scan import RULES, SecretScanner, redact_secrets, scan_secrets
from tests.compare import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_TEXTS, documents

FRAGMENTS = [
    *(
        "password",
        "Passwd",
        "SECRET",
        "token",
        "api_key",
        "ApiKey",
        "toKen",
        "=",
        " = ",
        ":",
        '"',
        "'",
        " ",
        "\n",
    ),
    *(
        "AKIA",
        "EXAMPLE0",
        "0123456789ab",
        "abc",
        "deadbeef",
        "é",
        "漢",
        "🙂",
        "-",
        ".",
        "_",
        "@",
        "://user:",
        "eyJ0",
    ),
    *(
        "ghp_",
        "xoxb-",
        "AIza",
        "sk_live_",
        "Bearer ",
        "-----BEGIN RSA PRIVATE KEY-----",
        "-----END PRIVATE KEY-----",
    ),
]


def expected_spans(text, rules=RULES):
    spans = []
    for rule_index, rule in enumerate(rules):
        flags = re.ASCII | (re.IGNORECASE if rule.ignore_case else 0)
        matches = re.finditer(
            f"{rule.lead}(?P<value>{rule.value}){re.escape(rule.trail)}",
            text or "",
            flags,
        )
        spans += [
            (m.start(), rule_index, rule.kind, m.end())
            for m in matches
            if len(m["value"]) >= rule.min_length
        ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def test_automaton_is_minimal():
    assert len(Automaton.anchored(Pattern("(a|b)*abb")).transitions) == 4 + 1
    assert len(Automaton.anchored(Pattern("ab|ab|a(b)|(?:a)b{1}")).transitions) == 3 + 1


@pytest.mark.parametrize(
    "source", ["a{2,3}b?", "(ab|a){2,}c", "[^a]+a{0}", r"(a*b*)*c|\x61.", "(a|)b{0,2}c"]
)
def test_automata_match_regex_reference(source):
    rng = random.Random(0)
    anchored = Automaton.anchored(Pattern(source))
    start_finder = Automaton.start_finder([Pattern(source)])
    for text in ("".join(rng.choices("abc", k=7)) for _ in range(300)):
        match_ends = [end for end in range(8) if re.fullmatch(source, text[:end])]
        assert anchored.longest_match(text.encode() + SEPARATOR_BYTE, 0) == max(
            match_ends, default=0
        )
    text = "".join(rng.choices(["a", "b", "c", "ab" * 5], k=500))
    is_match_start = start_finder.accepted[
        start_finder.states(np.frombuffer(text.encode(), np.uint8)[::-1])
    ][::-1]
    pattern = re.compile(source.replace("(a*b*)*", "[ab]*"))
    assert is_match_start.tolist() == [
        bool(pattern.match(text, start)) for start in range(len(text))
    ]


@pytest.mark.parametrize(
    "source", ["a*", "(a", "a)", "^a", r"(a)\1", "a+?", "(?=a)b", "é"]
)
def test_rejects_invalid_or_unsupported_patterns(source):
    with pytest.raises(ValueError):
        Automaton.anchored(Pattern(source))


def test_spans_match_regex_reference_on_random_fragments():
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(60))) for _ in range(3000)]
    texts += [
        "secret=token: abcdefgh",
        "a" * 23,
        "é" + "a" * 100_000,
        "token" + " " * 700 + "=abcdef",
        "AKIA" * 900,
    ]
    actual = SecretScanner(RULES).spans(pa.array(texts)).to_pylist()
    assert [[tuple(span.values()) for span in spans] for spans in actual] == list(
        map(expected_spans, texts)
    )


def test_redaction_replaces_entire_secret_and_preserves_surrounding_text():
    pem_header = "-----BEGIN RSA PRIVATE KEY-----"
    pem_footer = "-----END RSA PRIVATE KEY-----"
    base64_line = "MadeUp+/" * 8
    expected_redactions = {
        "see https://ann:made-up@db.test/x": "see https://ann:#@db.test/x",
        f"Authorization: Bearer {base64_line}, sent": "Authorization: Bearer #, sent",
        f"a {pem_header}\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\n{base64_line}\nQQ==\n{pem_footer} b": "a # b",
        f"-----BEGIN PGP PRIVATE KEY BLOCK-----\n\n{base64_line}\n=AAAA\n-----END PGP PRIVATE KEY BLOCK-----": "#",
        rf'{{"key": "{pem_header}\n{base64_line}\n{pem_footer}"}}': '{"key": "#"}',
        f"{pem_header}\n{base64_line}\r\n{base64_line}\nThe rest was lost.": "#\nThe rest was lost.",
        f"It starts with {pem_header} as usual.": "It starts with # as usual.",
    }
    scanner = SecretScanner(RULES)
    texts = pa.array(list(expected_redactions))
    redacted = scanner.redacted(texts, "#", texts.is_null())
    assert redacted.to_pylist() == list(expected_redactions.values())
    assert not any(scanner.spans(redacted).to_pylist())


def test_every_row_is_scanned_and_redacted(spark):
    hex_secret = "0123456789abcdef" * 2
    expected_redactions = {
        f'é token = "{hex_secret}" x': 'é token = "[REDACTED]" x',
        "y " * 10**6 + hex_secret: "y " * 10**6 + "[REDACTED]",
    }
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *expected_redactions]),
        (None, "plain"),
        (0, None),
    ]
    docs_df = documents(spark, rows)
    assert_rows_equal(
        scan_secrets(docs_df).select("doc_id", "secrets"),
        [(doc_id, expected_spans(text)) for doc_id, text in rows],
    )
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert_rows_equal(
        redacted_df.select("doc_id", "text"),
        [(doc_id, expected_redactions.get(text, text)) for doc_id, text in rows],
    )
    assert scan_secrets(documents(spark, [])).isEmpty()
