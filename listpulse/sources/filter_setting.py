"""Parse the filter setting, a JSON object that maps each filter name to the list ids it excludes.

Example: ``{"everyone": [], "readers": ["housekeeping.example.org"]}``.
"""

from __future__ import annotations

import json

Exclusions = dict[str, frozenset[str]]


class InvalidSetting(ValueError):
    """The filter setting is invalid. ``status`` is ``bad_json``, ``not_object`` or ``bad_filter``."""

    def __init__(self, status: str, detail: str):
        super().__init__(f"Invalid filter setting ({status}): {detail}")
        self.status = status


def parse_setting(text: str | None) -> Exclusions:
    """Return the excluded list ids of each filter, or raise :class:`InvalidSetting`.

    A missing or blank setting has no filters. For duplicate filter names, the last entry is used.
    """
    match _parse_strict_json(text) if text and not text.isspace() else {}:
        case dict(filters):
            invalid_names = [
                name for name, value in filters.items() if not _is_string_array(value)
            ]
            if invalid_names:
                raise InvalidSetting(
                    "bad_filter", f"expected an array of list ids for {invalid_names}"
                )
            return {name: frozenset(value) for name, value in filters.items()}
        case _:
            raise InvalidSetting(
                "not_object", "expected an object from filter names to arrays"
            )


def judge_setting(text: str | None) -> tuple[str, int | None, int | None]:
    """Validate a setting and return its status, filter count and exclusion count (counts are None if invalid)."""
    try:
        filters = parse_setting(text)
    except InvalidSetting as error:
        return error.status, None, None
    return (
        "ok" if filters else "no_filters",
        len(filters),
        sum(map(len, filters.values())),
    )


def _parse_strict_json(text: str) -> object:
    try:
        return json.loads(text, parse_int=float, parse_constant=_reject_json_constant)
    except (ValueError, RecursionError) as error:
        raise InvalidSetting("bad_json", str(error)) from error


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not standard JSON")


def _is_string_array(value: object) -> bool:
    return isinstance(value, list) and set(map(type, value)) <= {str}
