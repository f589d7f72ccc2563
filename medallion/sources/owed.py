"""Dates that a table still owes: touched in the table before it, not yet recomputed.

The list lies in the warehouse, so it outlives a job that stops between the two tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from medallion.schemas import TableSpec
from medallion.sources.notes import Notes
from medallion.sources.tables import Warehouse


class OwedDates:
    """The dates that ``table`` owes; never more than the calendar has."""

    def __init__(self, wh: Warehouse, table: TableSpec):
        self.notes, self.name = Notes(wh.spark, f"{wh.root}/_owed"), table.name

    def get(self) -> list[dt.date]:
        return [dt.date.fromisoformat(day) for day in self.notes.get(self.name)]

    def _put(self, dates: set[dt.date]) -> None:
        self.notes.put(self.name, sorted(day.isoformat() for day in dates))

    def add(self, dates: Iterable[dt.date]) -> None:
        """To be called before the first of ``dates`` changes."""
        self._put({*self.get(), *dates})

    def settle(self, dates: Iterable[dt.date]) -> None:
        """To be called once ``dates`` are recomputed."""
        if owed := self.get():
            self._put(set(owed) - set(dates))
