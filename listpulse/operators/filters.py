"""Named list exclusion filters, evaluated in a single pass using bitmasks.

Each filter is assigned one bit, which is set in a membership's bitmask if its list passes the filter.
Masks are aggregated with ``bit_or`` before any shuffle, so memberships are scanned once and never
exploded into one row per filter.
"""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listpulse.frames import create_literal_df
from listpulse.operators.skew import spread_join
from listpulse.sources import filter_setting
from listpulse.sources.filter_setting import (
    InvalidSetting,
    judge_setting,
    parse_setting,
)

log = logging.getLogger(__name__)

# Pickle the validator by value with its UDF, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(filter_setting)

# A bitmask is split across as many bigint columns (words) as needed; the sign bits are unused.
_WORD_BITS = 63

MAX_BROADCAST_BYTES = 32 << 20

_SURROGATE_PATTERN = re.compile("[\ud800-\udfff]")


def filter_encodable_ids(list_ids: Iterable[str]) -> list[str]:
    """Return the UTF-8 encodable ids, sorted. JSON allows lone surrogates, which a table cannot store."""
    return sorted(
        list_id for list_id in list_ids if not _SURROGATE_PATTERN.search(list_id)
    )


@dataclass(frozen=True)
class FilterSet:
    """The excluded list ids of each filter, keyed by the filter's ``name_columns`` values."""

    name_columns: tuple[str, ...]
    exclusions: Mapping[tuple[str, ...], frozenset[str]]

    @classmethod
    def parse(cls, setting: str | None) -> FilterSet:
        """Parse the filters of one setting, or raise :class:`InvalidSetting`."""
        return cls(
            ("filter",),
            {(name,): list_ids for name, list_ids in parse_setting(setting).items()},
        )

    @classmethod
    def of_settings(cls, settings_df: DataFrame) -> FilterSet:
        """Build a filter set from the stored settings, logging and skipping invalid ones.

        Settings are hand-written and don't grow with the data, so they are collected to the driver.
        """
        exclusions = {}
        for setting_name, setting_json in settings_df.select(
            "setting_name", "setting_json"
        ).collect():
            try:
                exclusions |= {
                    (setting_name, name): list_ids
                    for name, list_ids in parse_setting(setting_json).items()
                }
            except InvalidSetting as error:
                log.warning("Skipping setting %r: %s", setting_name, error)
        return cls(("setting_name", "filter"), exclusions)

    def __len__(self) -> int:
        return len(self.exclusions)

    def words(self, mask_name: str = "passes") -> list[str]:
        """Return the names of the bigint columns that store a bitmask."""
        return [
            f"{mask_name}_{word_index}"
            for word_index in range(len(self) // _WORD_BITS + 1)
        ]

    def mark(self, df: DataFrame) -> DataFrame:
        """Add the ``passes`` bitmask, with a bit set for each filter that the row's ``list_id`` passes.

        A null ``list_id`` could be any list, so it passes only filters with no exclusions.
        """
        all_filters_mask = (1 << len(self)) - 1
        no_exclusions_mask = 0
        masks: dict[str, int] = {}
        for bit_index, excluded_ids in enumerate(self.exclusions.values()):
            no_exclusions_mask |= (not excluded_ids) << bit_index
            for list_id in filter_encodable_ids(excluded_ids):
                masks[list_id] = masks.get(list_id, all_filters_mask) & ~(
                    1 << bit_index
                )

        defaults = zip(
            self.words(), self._split(no_exclusions_mask), self._split(all_filters_mask)
        )
        return self._join_masks(df, masks).withColumns(
            {
                word: F.coalesce(
                    word,
                    F.when(F.isnull("list_id"), null_default).otherwise(
                        non_null_default
                    ),
                )
                for word, null_default, non_null_default in defaults
            }
        )

    def combine(
        self, agg_func: Callable[[str], Column] = F.bit_or, output_mask: str = "passes"
    ) -> list[Column]:
        """Return aggregate expressions that merge a group's ``passes`` bitmasks into ``output_mask``."""
        return [
            agg_func(word).alias(output_word)
            for word, output_word in zip(self.words(), self.words(output_mask))
        ]

    def per_filter(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per filter, adding the name columns and ``slot`` (the bit index).

        Aggregate first: this is meant for one row per distinct mask, or for final output.
        """
        names_json = json.dumps(
            [dict(zip(self.name_columns, name)) for name in self.exclusions]
        )
        fields_ddl = ", ".join(f"{column}: string" for column in self.name_columns)
        filters = F.from_json(F.lit(names_json), f"array<struct<{fields_ddl}>>")
        return df.select("*", F.posexplode(filters).alias("slot", "names")).select(
            *df.columns, "slot", "names.*"
        )

    def excluded_lists(self, spark: SparkSession) -> DataFrame:
        """Return one row per filter and excluded list, with the name columns and ``list_id``."""
        rows = [
            (*name, list_id.encode(errors="backslashreplace").decode())
            for name, excluded_ids in self.exclusions.items()
            for list_id in sorted(excluded_ids)
        ]
        return create_literal_df(
            spark,
            rows,
            ", ".join(f"{column} string" for column in (*self.name_columns, "list_id")),
        )

    def passes(self, mask_name: str = "passes") -> Column:
        """Return whether a :meth:`per_filter` row has its filter's bit set in the given bitmask."""
        word = F.get(
            F.array(*self.words(mask_name)), (F.col("slot") / _WORD_BITS).cast("int")
        )
        return F.bit_get(word, F.col("slot") % _WORD_BITS) == 1

    def _join_masks(self, df: DataFrame, masks: Mapping[str, int]) -> DataFrame:
        """Left join the bitmasks of excluded lists, using a broadcast join if small and a shuffle join otherwise."""
        schema = ", ".join(
            ["list_id string", *(f"{word} bigint" for word in self.words())]
        )
        masks_df = create_literal_df(
            df.sparkSession,
            [(key, *self._split(mask)) for key, mask in masks.items()],
            schema,
        )
        size_bytes = sum(len(list_id.encode()) for list_id in masks) + 8 * len(
            self.words()
        ) * len(masks)
        if size_bytes <= MAX_BROADCAST_BYTES:
            return df.join(F.broadcast(masks_df), "list_id", "left")
        return spread_join(df, masks_df, "list_id", "left")

    def _split(self, mask: int) -> list[int]:
        return [
            (mask >> (word_index * _WORD_BITS)) & ((1 << _WORD_BITS) - 1)
            for word_index in range(len(self.words()))
        ]


def validate_settings(settings_df: DataFrame) -> DataFrame:
    """Return each stored setting's validation ``status`` and its ``filters`` and ``exclusions`` counts.

    The status is ``ok``, ``no_filters``, ``bad_json``, ``not_object`` or ``bad_filter``. Scrapes
    validate their setting with the same function, so the results are always consistent.
    """
    validate_udf = F.udf(
        judge_setting, "status string, filters bigint, exclusions bigint", useArrow=True
    )
    return settings_df.select(
        "setting_name", validate_udf("setting_json").alias("verdict")
    ).select("setting_name", "verdict.*")
