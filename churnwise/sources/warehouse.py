"""A folder of Parquet tables whose current content one small file names.

A table is a folder of versions, ``<root>/<table>/v00000001``, and a version a
folder of parts. Replacing a table writes a new version, appending adds a part.
Neither is visible by itself: the newest file of ``<root>/_current`` lists the parts
of every table, and readers open nothing else. So tables published together change
together, and what a stopped job left behind is never read. One writing process per
warehouse is assumed; its threads take turns.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections import defaultdict
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnwise.sources import files

_publishing: dict[str, threading.Lock] = defaultdict(threading.Lock)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name and cast them to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass(frozen=True)
class Staged:
    """A part of a table that is written but not yet published. An appended part joins those that are current."""

    table: str
    part: str
    rows: int
    appended: bool = False


@dataclass
class Warehouse:
    """Parquet tables under ``root``."""

    spark: SparkSession
    root: str
    schemas: dict = field(default_factory=dict)

    def __post_init__(self):
        self.root = self.root.rstrip("/")

    def _current(self) -> tuple[int, dict[str, list[str]]]:
        """Number and content of the newest list of parts."""
        numbers = [int(n[:-5]) for n in files.names(self.spark, f"{self.root}/_current") if n.endswith(".json")]
        if not numbers:
            return 0, {}
        return max(numbers), json.loads(files.read_text(self.spark, f"{self.root}/_current/{max(numbers):08d}.json"))

    def parts(self, table: str) -> list[str]:
        """Paths of the table's current parts; none if it was never written."""
        return [f"{self.root}/{table}/{part}" for part in self._current()[1].get(table, [])]

    def current_path(self, table: str) -> str | None:
        """Folder of the table's current version."""
        parts = self.parts(table)
        return parts[0].rsplit("/", 1)[0] if parts else None

    def versions(self, table: str) -> list[str]:
        """The table's version folders that exist, oldest first, published or not."""
        return sorted(n for n in files.names(self.spark, f"{self.root}/{table}") if n[0] == "v" and n[1:].isdigit())

    def exists(self, table: str) -> bool:
        return bool(self.parts(table))

    def read(self, table: str, schema: StructType | None = None) -> DataFrame:
        """The table's current content; an empty frame of ``schema`` if never written."""
        schema = schema or self.schemas.get(table)
        parts = self.parts(table)
        if not parts:
            if schema is None:
                raise FileNotFoundError(f"table {table} has no version under {self.root}")
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.parquet(*parts)
        return conform(df, schema) if schema is not None else df

    def stage(self, table: str, df: DataFrame, append: bool = False, sort_within=None, counted: bool = True) -> Staged:
        """Write ``df`` as a new version of the table, or as another part of the current one, that nobody sees yet.

        Rows are counted from the written footers; ``observe`` would leave a session that Spark ML can't ship.
        """
        schema = self.schemas.get(table)
        if schema is not None:
            df = conform(df, schema)
        current = self.current_path(table) if append else None
        if current:
            version = current.rsplit("/", 1)[1]
        else:
            version = f"v{max([int(v[1:]) for v in self.versions(table)], default=0) + 1:08d}"
            files.note_made(f"{self.root}/{table}/{version}")
        part = f"{version}/{uuid.uuid4().hex[:12]}"
        out = df.sortWithinPartitions(*sort_within) if sort_within else df
        out.write.option("compression", "zstd").parquet(f"{self.root}/{table}/{part}")
        rows = self.spark.read.parquet(f"{self.root}/{table}/{part}").count() if counted else -1
        return Staged(table, part, rows, bool(current))

    def read_staged(self, staged: Staged) -> DataFrame:
        df = self.spark.read.parquet(f"{self.root}/{staged.table}/{staged.part}")
        schema = self.schemas.get(staged.table)
        return conform(df, schema) if schema is not None else df

    def publish(self, *staged: Staged) -> None:
        """Make all of ``staged`` visible at once: a new list is written aside and renamed into place."""
        with _publishing[self.root]:
            number, tables = self._current()
            for s in staged:
                tables[s.table] = (tables.get(s.table, []) if s.appended else []) + [s.part]
            files.write_text(self.spark, f"{self.root}/_current/{number + 1:08d}.json", json.dumps(tables, sort_keys=True))

    def replace(self, table: str, df: DataFrame, sort_within=None) -> int:
        """Publish ``df`` as the table's new content and return its row count."""
        staged = self.stage(table, df, sort_within=sort_within)
        self.publish(staged)
        return staged.rows

    def append(self, table: str, df: DataFrame) -> int:
        """Add ``df``'s rows to the table; returns how many there are."""
        staged = self.stage(table, df, append=True)
        self.publish(staged)
        return staged.rows

    def truncate(self, *tables: str) -> None:
        """Publish an empty version of each table."""
        self.publish(*[self.stage(t, self.read(t).limit(0)) for t in tables])

    def row_count(self, table: str) -> int:
        parts = self.parts(table)
        return self.spark.read.parquet(*parts).count() if parts else 0

    def remove_old_versions(self, table: str, keep: int = 2) -> int:
        """Delete all but the table's newest ``keep`` versions, the current one included; returns how many.

        Only folders written by this process are deleted. Older ones stay, for whoever manages the storage:
        :meth:`versions` names them.
        """
        if keep < 1:
            raise ValueError(f"keep must be 1 or more, not {keep}")
        current = self.current_path(table)
        if current is None:
            return 0
        known = [v for v in self.versions(table) if v <= current.rsplit("/", 1)[1]]  # a later one may be in the making
        paths = [f"{self.root}/{table}/{v}" for v in known[:-keep]]
        return sum(files.remove_made(self.spark, path) for path in paths)
