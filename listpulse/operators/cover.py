"""Greedy maximum coverage: select a few lists that together cover as many subscribers as possible."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, islice

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listpulse.frames import create_literal_df
from listpulse.operators.skew import spread_join
from listpulse.workspace import cleaning_up, materialize

# Subscribers are counted per combination of shortlisted lists, so the driver collects at most 2 ** 16 rows.
_SHORTLIST_SIZE = 16

# A list id and its marginal gain: the number of new subscribers it would cover.
Candidate = tuple[str, int]


@cleaning_up()
def greedy_cover(subscribed: DataFrame, picks: int = 10) -> DataFrame:
    """Select up to ``picks`` lists, at each step choosing the one that adds the most new subscribers.

    ``subscribed`` holds distinct (``list_id``, ``email``) pairs. Ties are broken by ascending list id. The
    result has ``pick``, ``list_id``, ``added`` and the running total ``reached``.

    The result is identical to the standard greedy algorithm's, but one pass over the subscriptions
    usually determines many picks. Marginal gains never increase, so the best shortlisted list is the best
    overall as long as it beats the initial gain of the best list outside the shortlist.
    """
    subscribed = materialize(subscribed, "subscriptions")
    selected: list[Candidate] = []
    while len(selected) < picks:
        covered = subscribed.filter(
            F.col("list_id").isin([list_id for list_id, _ in selected])
        ).select("email")
        uncovered = (
            spread_join(subscribed, covered, "email", "left_anti")
            if selected
            else subscribed
        )
        candidates = (
            uncovered.groupBy("list_id")
            .count()
            .orderBy(F.desc("count"), "list_id")
            .take(_SHORTLIST_SIZE + 1)
        )
        if not candidates:
            break
        selected += islice(
            _iter_greedy_picks(uncovered, candidates), picks - len(selected)
        )

    totals = accumulate(gain for _, gain in selected)
    rows = [
        (pick, *candidate, total)
        for pick, (candidate, total) in enumerate(zip(selected, totals), start=1)
    ]
    return create_literal_df(
        subscribed.sparkSession,
        rows,
        "pick int, list_id string, added bigint, reached bigint",
    )


def _iter_greedy_picks(
    uncovered: DataFrame, candidates: list[Candidate]
) -> Iterator[Candidate]:
    """Yield greedy picks from the top ``candidates`` until a list outside the shortlist could rank higher."""
    shortlist = [list_id for list_id, _ in candidates[:_SHORTLIST_SIZE]]
    list_bit = F.coalesce(
        *[
            F.when(F.col("list_id") == list_id, 1 << i)
            for i, list_id in enumerate(shortlist)
        ]
    )
    combination_counts = (
        uncovered.filter(F.col("list_id").isin(shortlist))
        .groupBy("email")
        .agg(F.bit_or(list_bit).alias("lists"))
        .groupBy("lists")
        .count()
    )
    bitmasks, counts = np.array(combination_counts.collect(), dtype=np.int64).T

    while len(counts):
        list_masks = {
            list_id: (bitmasks >> i & 1).astype(bool)
            for i, list_id in enumerate(shortlist)
        }
        best = min(
            (
                (list_id, int(counts[mask].sum()))
                for list_id, mask in list_masks.items()
            ),
            key=_candidate_sort_key,
        )
        if any(
            _candidate_sort_key(candidate) < _candidate_sort_key(best)
            for candidate in candidates[_SHORTLIST_SIZE:]
        ):
            return
        yield best
        remaining = ~list_masks[best[0]]
        bitmasks, counts = bitmasks[remaining], counts[remaining]


def _candidate_sort_key(offer: Candidate) -> tuple[int, str]:
    list_id, gain = offer
    return -gain, list_id
