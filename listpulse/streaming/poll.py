"""Poll a live database to keep its metric history or its metrics page up to date."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import Future, wait
from contextlib import contextmanager
from datetime import datetime, timedelta
from threading import Event, Thread

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from listpulse.functions.times import utc_now
from listpulse.jobs.history import SnapshotHistory
from listpulse.jobs.scrape import Scrape, scrape
from listpulse.operators.exposition import DEFAULT_PREFIX, check_prefix, page_text
from listpulse.operators.filters import FilterSet
from listpulse.operators.fleet import SCRAPE_INTERVAL, SCRAPE_TIMEOUT
from listpulse.sinks.text import AtomicTextSink
from listpulse.sources.database import Database
from listpulse.streaming.job import with_trigger
from listpulse.workspace import cleaning_up, new_scratch_path

log = logging.getLogger(__name__)


class Poller:
    """Periodically scrapes a live database into ``<output>/history``, a metrics page, or both.

    A scrape that fails or exceeds ``timeout`` is published with ``exporter_up`` 0, and polling
    continues. An invalid filter setting or prefix raises before any scrape.

    Args:
        spark: the Spark session.
        connect: opens a new database connection for each scrape.
        filter_setting: the filters for the subscriber counts.
        output: the directory for the history, or None to disable it.
        timeout: the maximum duration of a scrape, from connecting to computing its last metric family.
        clock: returns the timestamp of a scrape, used as its ``as_of`` and its ``snapshot_ts``.
        page: the path of an :class:`AtomicTextSink` that each scrape overwrites, or None to disable it.
        prefix: prepended to every metric name on the page.
    """

    def __init__(
        self,
        spark: SparkSession,
        connect: Callable[[], Database],
        filter_setting: str | None,
        output: str | None,
        timeout: timedelta = SCRAPE_TIMEOUT,
        clock: Callable[[], datetime] = utc_now,
        page: str | None = None,
        prefix: str = DEFAULT_PREFIX,
    ):
        self._filters = FilterSet.parse(filter_setting)
        self._prefix = check_prefix(prefix)
        self._spark = spark
        self._connect = connect
        self._timeout = timeout
        self._clock = clock
        self.history = SnapshotHistory(spark, output) if output else None
        self.page = AtomicTextSink(spark, page) if page else None

    def poll(self) -> bool:
        """Scrape once, publish the result and return whether the scrape succeeded."""
        as_of = self._clock()
        with self._scrape_in_time(as_of) as result:
            if self.page:
                self.page.publish(page_text(result.lines(self._prefix)))
            if self.history:
                self.history.store_scrape(result, as_of)
            return result.up

    def run(
        self, interval: timedelta = SCRAPE_INTERVAL, max_polls: int | None = None
    ) -> None:
        """Poll immediately and then every ``interval``, until interrupted or ``max_polls`` polls are stored.

        A streaming trigger schedules the polls, so scrapes never overlap and missed ticks are skipped.
        Stopping that query, for example by shutting down the session, also stops the polling.
        """
        done = Event()

        def on_tick(batch: DataFrame, batch_id: int) -> None:
            if not done.is_set():
                self.poll()
            if max_polls is not None and batch_id + 1 >= max_polls:
                done.set()

        ticks = (
            self._spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        writer = ticks.writeStream.option(
            "checkpointLocation", new_scratch_path(self._spark, "ticks")
        )
        query = with_trigger(writer.foreachBatch(on_tick), interval).start()
        try:
            while query.isActive and not done.wait(1):
                pass
        finally:
            query.stop()
        query.awaitTermination()

    @contextmanager
    def _scrape_in_time(self, as_of: datetime) -> Iterator[Scrape]:
        """Scrape in a worker thread with a timeout, so that a hung call cannot block the poller.

        The worker also deletes the materialized samples once both the scrape and the ``with`` block have ended.
        """
        future: Future[Scrape] = Future()
        released = Event()
        tag = f"scrape-{uuid.uuid4().hex}"

        @inheritable_thread_target(self._spark)
        @cleaning_up()
        def run_scrape() -> None:
            self._spark.sparkContext.addJobTag(tag)
            future.set_result(self._scrape(as_of, released))
            released.wait()

        worker = Thread(target=run_scrape, daemon=True)
        worker.start()
        try:
            if wait([future], self._timeout.total_seconds()).done:
                yield future.result()
            else:
                log.error("Scrape at %s was given up after %s", as_of, self._timeout)
                released.set()
                Thread(
                    target=_cancel_jobs, args=(self._spark, tag, worker), daemon=True
                ).start()
                yield Scrape(self._spark)
        finally:
            released.set()
            if future.done():
                worker.join()

    def _scrape(self, as_of: datetime, cancel_event: Event) -> Scrape:
        try:
            return scrape(self._connect(), self._filters, as_of, cancel_event)
        except Exception:
            log.exception("Could not connect for the scrape at %s", as_of)
            return Scrape(self._spark)


def _cancel_jobs(spark: SparkSession, tag: str, worker: Thread) -> None:
    """Cancel the tagged jobs until ``worker`` exits. A query submits jobs sequentially, so once is not enough."""
    while worker.is_alive():
        spark.sparkContext.cancelJobsWithTag(tag)
        worker.join(0.2)
