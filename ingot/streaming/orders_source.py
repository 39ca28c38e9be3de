"""A streaming source over the order table whose offset is the extract's own cursor.

A file stream remembers which files it has read, so rows that a filter held back,
such as those of the unfinished day, never come again.  This source remembers the
largest (creation time, record id) pair it has passed on.  A micro-batch holds the
rows after that pair and before the run's day, wherever they lie in the files; the
rows of the unfinished day follow once their day has closed.
"""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

# Tasks receive the source by value, so executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TIME, KEY = "creation_timestamp", "record_id"
Cursor = tuple[dt.datetime, int]


def offset_of(cursor: Cursor) -> dict:
    return {TIME: cursor[0].isoformat(), KEY: cursor[1]}


def cursor_of(offset: dict) -> Cursor:
    return dt.datetime.fromisoformat(offset[TIME]), int(offset[KEY])


def after(cursor: Cursor) -> pc.Expression:
    """Rows after the cursor: a later time, or the same time and a larger id."""
    at = pa.scalar(cursor[0], pa.timestamp("us"))
    return (ds.field(TIME) > at) | ((ds.field(TIME) == at) & (ds.field(KEY) > cursor[1]))


@dataclass
class RowGroup(InputPartition):
    """One row group of a file, and the cursors between which its rows are due."""

    path: str
    number: int
    start: Cursor
    end: Cursor


class OrderReader(DataSourceStreamReader):
    """Options: ``path`` of the Parquet table, ``cursor`` to start after (time and id), and ``before``, the first time not due."""

    def __init__(self, options: dict[str, str], schema: StructType):
        self.path, self.columns = options["path"], schema.fieldNames()
        self.first = self.newest = cursor_of({TIME: options["cursor_time"], KEY: options["cursor_id"]})
        self.before = dt.datetime.fromisoformat(options["before"])

    def _row_groups(self, start: Cursor) -> list[tuple[dt.datetime, dt.datetime, ds.ParquetFileFragment]]:
        """Row groups that may hold rows from the cursor's time on, with their first and last time, from the files' footers."""
        found = []
        for file in ds.dataset(self.path, format="parquet").get_fragments():
            for part in file.split_by_row_group():
                span = part.row_groups[0].statistics.get(TIME, {"min": dt.datetime.min, "max": dt.datetime.max})
                if span["max"] >= start[0]:
                    found.append((span["min"], span["max"], part))
        return found

    def initialOffset(self) -> dict:
        return offset_of(self.first)

    def latestOffset(self) -> dict:
        """The largest cursor that is due; only row groups that can still exceed it are read, and only two columns."""
        for low, high, part in sorted(self._row_groups(self.newest), key=lambda g: g[1], reverse=True):
            if high >= self.newest[0] and low < self.before:
                due = after(self.newest) & (ds.field(TIME) < pa.scalar(self.before, pa.timestamp("us")))
                rows = part.to_table(columns=[TIME, KEY], filter=due)
                if rows.num_rows:
                    last = pc.max(rows[TIME])
                    key = pc.max(rows.filter(pc.equal(rows[TIME], last))[KEY]).as_py()
                    self.newest = last.as_py(), key
        return offset_of(self.newest)

    def partitions(self, start: dict, end: dict) -> list[RowGroup]:
        first, last = cursor_of(start), cursor_of(end)
        self.newest = max(self.newest, last)
        if last <= first:
            return []
        return [RowGroup(part.path, part.row_groups[0].id, first, last) for low, _, part in self._row_groups(first) if low <= last[0]]

    def read(self, partition: RowGroup) -> Iterator[pa.RecordBatch]:
        """The partition's due rows in cursor order."""
        own = next(f for f in ds.dataset(self.path, format="parquet").get_fragments() if f.path == partition.path)
        rows = own.subset(row_group_ids=[partition.number]).to_table(
            columns=self.columns, filter=after(partition.start) & ~after(partition.end))
        yield from rows.sort_by([(TIME, "ascending"), (KEY, "ascending")]).to_batches()


class OrderSource(DataSource):
    """``spark.readStream.format("orders")``; see ``OrderReader`` for the options."""

    @classmethod
    def name(cls) -> str:
        return "orders"

    def streamReader(self, schema: StructType) -> OrderReader:
        return OrderReader(self.options, schema)
