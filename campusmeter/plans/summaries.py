"""Daily and quarterly summary tables that are refreshed incrementally."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame

from campusmeter.operators.calendars import Calendar, Grain
from campusmeter.session import run_concurrently
from campusmeter.settings import Settings
from campusmeter.sinks.store import Store
from campusmeter.sinks.tables import DatePartitioning, StoredTable

log = logging.getLogger(__name__)

# Computes a report's rows for exactly the periods of a calendar.
Report = Callable[[Calendar, Settings], DataFrame]


@dataclass(frozen=True)
class Summary:
    """A daily or quarterly summary table. Set ``split`` to partition it if its rows per period grow with the data."""

    name: str
    grain: Grain = Grain.DAY
    split: Grain | None = None

    @property
    def date_column(self) -> str:
        return "report_date" if self.grain is Grain.DAY else "quarter_end"

    def table(self, store: Store) -> StoredTable:
        return store.table(
            self.name,
            DatePartitioning(self.date_column, self.split) if self.split else None,
        )

    def pending(self, store: Store, settings: Settings) -> Calendar:
        """Return the complete periods to compute, based on the table's latest stored date.

        A daily table recomputes its last stored day to pick up late-arriving rows.
        A stored quarter has been reported to the committee and is final.
        """
        max_date = self.table(store).greatest(self.date_column)
        if self.grain is not Grain.DAY:
            return Calendar.within(
                self.grain,
                max_date + timedelta(1) if max_date else settings.history_start,
                settings.today,
            )
        if max_date is None:
            return settings.days
        return Calendar.within(
            self.grain,
            min(max_date, settings.today - timedelta(settings.rebuild_days)),
            settings.today,
        )

    def refresh(self, store: Store, settings: Settings, report: Report) -> DataFrame:
        """Compute the pending periods in one plan, overwrite each of them in full, and return the table."""
        table = self.table(store)
        pending = self.pending(store, settings)
        if pending:
            log.info(
                "%s: computing %d periods from %s",
                self.name,
                len(pending),
                pending.start,
            )
            table.replace_periods(report(pending, settings), self.date_column, pending)
        elif not table.version:
            return report(pending, settings)
        return table.read()


def refresh_all(
    store: Store, settings: Settings, reports: Mapping[Summary, Report]
) -> dict[Summary, DataFrame]:
    """Refresh independent tables concurrently, each from its own latest stored period."""
    actions = (
        partial(summary.refresh, store, settings, report)
        for summary, report in reports.items()
    )
    return dict(zip(reports, run_concurrently(store.spark, *actions)))


def get_longest_backlog(
    store: Store, settings: Settings, summaries: Iterable[Summary]
) -> Calendar:
    """Return the longest pending date range among the daily tables, which covers all the other ranges."""
    calendars = run_concurrently(
        store.spark,
        *(partial(summary.pending, store, settings) for summary in summaries),
    )
    return max(calendars, key=len)
