"""Registry of predefined queries: every public function in the query modules, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from listpulse.plans import (
    alerts,
    dumps,
    gauges,
    history,
    operations,
    scrapes,
    subscribers,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (gauges, scrapes, dumps, alerts, history, subscribers, operations)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
