"""Detect and redact credentials, with all rules compiled into a single automaton.

The automaton makes one reverse pass over the bytes to mark every offset where a match of any rule
starts. Forward matching then runs only from those offsets to find where each match ends. The cost of
the reverse pass is independent of the number of rules, and no input can cause backtracking.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from listpulse.llm.automata import SEPARATOR_BYTE, Automaton, Pattern
from listpulse.llm.batches import chunked_udf, lists, sanitize_text
from listpulse.llm.words import to_code_point_offsets, concat_with_terminator


@dataclass(frozen=True)
class SecretRule:
    """A detection rule: a ``value`` regex with an optional prefix regex (``lead``) and literal ASCII suffix (``trail``).

    Matches are leftmost-longest and non-overlapping, and include the prefix and suffix. Matches whose
    value is shorter than ``min_length`` bytes are filtered out afterwards. This is cheaper than counted
    repetition, because the counters of different rules multiply the number of automaton states.
    """

    kind: str
    value: str
    lead: str = ""
    min_length: int = 1
    ignore_case: bool = False
    trail: str = ""

    def pattern(self) -> Pattern:
        """Return the full pattern, including the prefix and suffix."""
        return Pattern(
            f"({self.lead})({self.value}){re.escape(self.trail)}", self.ignore_case
        )


# Three generic rules, followed by the published formats of widely used credentials.
BASE_RULES = (
    SecretRule(
        "assign",
        lead=r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        value=r"[A-Za-z0-9+/_.=-]+",
        min_length=6,
        ignore_case=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
RULES = (
    *BASE_RULES,
    SecretRule("github", r"(gh[pousr]|github_pat)_[A-Za-z0-9_]+", min_length=40),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]+", min_length=24),
    SecretRule("google", r"AIza[A-Za-z0-9_-]+", min_length=39),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]+", min_length=32),
    SecretRule(
        "jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", min_length=40
    ),
    SecretRule(
        "bearer", lead=r"Bearer\x20+", value=r"[A-Za-z0-9+/_.~=-]+", min_length=24
    ),
    SecretRule(
        "url_password",
        lead=r"://[A-Za-z0-9_.%-]+:",
        value=r"[A-Za-z0-9_.~%!$&*+=-]+",
        trail="@",
        min_length=4,
    ),
    # The BEGIN line is followed by either headers, body and END line, or the Base64 lines of a truncated key.
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY( BLOCK)?-----"
        r"(([A-Za-z0-9+/=:,.\s]|-[A-Za-z0-9]|\\[rn])+-----END [A-Z ]*PRIVATE KEY( BLOCK)?-----"
        r"|(\r?\n[A-Za-z]*[0-9+/=][A-Za-z0-9+/=]*)*)",
    ),
)


def scan_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, text: str = "text"
) -> DataFrame:
    """Add or replace a ``secrets`` column with each match's ``kind``, ``start`` and ``end``, sorted by start and rule.

    Offsets are in code points and end-exclusive. Matches of different rules may overlap. Long texts
    are not truncated, and null or empty text has no matches. All rows, including duplicates, and all
    other columns are preserved. Empty input produces empty output.
    """
    spans_udf = chunked_udf(
        SecretScanner(rules).spans,
        "array<struct<kind: string, start: long, end: long>>",
    )
    return docs.withColumn("secrets", spans_udf(sanitize_text(text)))


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    text: str = "text",
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Replace matched secret values with ``mask``, merging values that overlap.

    Prefixes and suffixes are not redacted, so ``token = "..."`` keeps its name and both quotes. Null text
    stays null, and all rows and other columns are preserved.
    """
    scanner = SecretScanner(rules)
    redact_udf = chunked_udf(
        lambda texts, is_null: scanner.redacted(texts, mask, is_null), "string"
    )
    return docs.withColumn(text, redact_udf(sanitize_text(text), docs[text].isNull()))


class SecretScanner:
    """Compiles secret rules into automata and applies them to Arrow string arrays."""

    def __init__(self, rules: Sequence[SecretRule]):
        self.rules = tuple(rules)
        patterns = [rule.pattern() for rule in rules]
        self.combined = Automaton.start_finder(patterns)
        self._wholes = [Automaton.anchored(pattern) for pattern in patterns]
        self._leads = [
            rule.lead and Automaton.anchored(Pattern(rule.lead, rule.ignore_case))
            for rule in rules
        ]

    def spans(self, texts: pa.Array) -> pa.Array:
        """Return the matches in each text."""
        data, bounds = concat_with_terminator(texts, SEPARATOR_BYTE)
        byte_starts, rule_ids, byte_ends, _, _ = self._matches(data)
        text_byte_starts = bounds[np.searchsorted(bounds, byte_starts, "right") - 1]
        char_starts, char_ends, text_char_starts = to_code_point_offsets(
            data, np.stack([byte_starts, byte_ends, text_byte_starts])
        )
        kinds = pa.array([rule.kind for rule in self.rules], pa.string()).take(rule_ids)
        matches = pa.StructArray.from_arrays(
            [kinds, char_starts - text_char_starts, char_ends - text_char_starts],
            ["kind", "start", "end"],
        )
        return lists(matches, np.searchsorted(byte_starts, bounds))

    def redacted(self, texts: pa.Array, mask: str, is_null: pa.Array) -> pa.Array:
        """Return the texts with their secret values masked, or null where ``is_null`` is true."""
        data, _ = concat_with_terminator(texts, SEPARATOR_BYTE)
        value_spans = self._matches(data)[3:]
        starts, ends = value_spans[:, np.argsort(value_spans[0])]
        gaps = zip(
            [0, *np.maximum.accumulate(ends).tolist()],
            [*starts.tolist(), len(data)],
            strict=True,
        )
        masked = mask.encode().join(
            data[start:end].tobytes() for start, end in gaps if start <= end
        )
        return pa.array(
            masked.split(SEPARATOR_BYTE)[:-1],
            pa.string(),
            mask=is_null.to_numpy(zero_copy_only=False),
        )

    def _matches(self, data: np.ndarray) -> np.ndarray:
        """Return the starts, rule indices, ends, value starts and value ends of all matches, with offsets in bytes."""
        states = self.combined.states(data[::-1])
        starts = (
            len(data)
            - 1
            - np.flatnonzero((self.combined.accepted > 0).take(states))[::-1]
        )
        rule_bitmasks = self.combined.accepted[states[len(data) - 1 - starts]]
        matches, text = [], data.tobytes()
        for rule_id, (rule, full_matcher, prefix_matcher) in enumerate(
            zip(self.rules, self._wholes, self._leads, strict=True)
        ):
            end = 0
            for start in starts[rule_bitmasks >> rule_id & 1 == 1].tolist():
                if start >= end:
                    end = full_matcher.longest_match(text, start)
                    value_start = (
                        prefix_matcher.longest_match(text, start)
                        if prefix_matcher
                        else start
                    )
                    value_end = end - len(rule.trail)
                    if value_end - value_start >= rule.min_length:
                        matches.append((start, rule_id, end, value_start, value_end))
        return np.array(sorted(matches), np.int64).reshape(-1, 5).T
