"""A folder of Parquet warehouse tables with atomic appends and whole-table replacement.

Parquet tables have no MERGE, UPDATE or identity columns, so the warehouse
keeps each table as a small set of folders::

    <root>/<table>/v=<n>/base/                       full snapshot of version n (n >= 1)
    <root>/<table>/v=<n>/folded/                     names of the segments that the snapshot holds
    <root>/<table>/v=<n>/append/<segment>/<attempt>/ rows appended on top of version n

A folder counts only once Spark's job commit wrote its ``_SUCCESS`` marker, so
a write that dies halfway is invisible. Writing a segment again (a retried
micro-batch, a resumed load) writes a new attempt, and readers take the newest
complete attempt of each segment, so a retry replaces the earlier output
without anything being deleted. A segment whose rows a rewritten version
holds is not written again. Version 0 is the optional *seed*: tables as
loaded so far, read from another folder that the warehouse never writes to.
Replacing or updating a table writes the next unused version number, and
readers switch to it once it is complete. Completed folders are found with
one glob per table.

One writer per table at a time is assumed, as with any insert-if-absent load
done without a transactional table format. Old versions and superseded
attempts stay in place until an operator removes them.
"""

from __future__ import annotations

import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart import schemas
from flightmart.sources.feeds import table_path

_VERSION = re.compile(r"^v=(\d+)$")


def _attempt_name() -> str:
    return f"a{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class Warehouse:
    """Warehouse tables below ``root``, optionally on top of a read-only ``seed`` folder."""

    def __init__(self, spark: SparkSession, root: str, seed: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed = seed.rstrip("/") if seed else None
        self._Path = spark._jvm.org.apache.hadoop.fs.Path
        self._conf = spark._jsc.hadoopConfiguration()

    # -- file system helpers (metadata only, on the Spark driver) --
    def _fs(self, path: str):
        p = self._Path(path)
        return p.getFileSystem(self._conf), p

    def _exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))

    def _glob(self, pattern: str) -> list:
        fs, p = self._fs(pattern)
        return list(fs.globStatus(p) or [])

    # -- layout --
    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _versions(self, name: str, complete: bool) -> list[int]:
        pattern = f"{self.table_dir(name)}/v=*/base/_SUCCESS" if complete else f"{self.table_dir(name)}/v=*"
        found = []
        for status in self._glob(pattern):
            path = status.getPath()
            folder = path.getParent().getParent() if complete else path
            m = _VERSION.match(str(folder.getName()))
            if m:
                found.append(int(m.group(1)))
        return found

    def version(self, name: str) -> int:
        """Latest complete version of a table (0 = the seed or nothing)."""
        return max(self._versions(name, complete=True), default=0)

    def _append_dir(self, name: str, version: int) -> str:
        return f"{self.table_dir(name)}/v={version}/append"

    def _attempts(self, name: str, version: int | None = None) -> dict[str, str]:
        """Newest complete attempt folder of each append segment of a version."""
        version = self.version(name) if version is None else version
        best: dict[str, tuple[str, str]] = {}
        for status in self._glob(f"{self._append_dir(name, version)}/*/*/_SUCCESS"):
            attempt = status.getPath().getParent()
            segment, tag = str(attempt.getParent().getName()), str(attempt.getName())
            if segment not in best or tag > best[segment][0]:
                best[segment] = (tag, str(attempt))
        return {segment: path for segment, (_, path) in best.items()}

    def segments(self, name: str) -> list[str]:
        """Complete append segments of the current version."""
        return sorted(self._attempts(name))

    def _folded(self, name: str) -> DataFrame | None:
        path = f"{self.table_dir(name)}/v={self.version(name)}/folded"
        return self.spark.read.schema("segment string").parquet(path) if self._exists(path) else None

    def is_folded(self, name: str, segment: str) -> bool:
        """Whether the current version's snapshot already holds the segment's rows."""
        folded = self._folded(name)
        return folded is not None and not folded.where(F.col("segment") == segment).isEmpty()

    def completed(self, name: str) -> DataFrame:
        """(``segment``): every segment ever completed, also those that later versions took in."""
        current = self.spark.createDataFrame([(s,) for s in self.segments(name)], "segment string")
        folded = self._folded(name)
        return current if folded is None else current.unionByName(folded).distinct()

    def segment_complete(self, name: str, segment: str) -> bool:
        return segment in self._attempts(name) or self.is_folded(name, segment)

    def _seed_path(self, name: str) -> str | None:
        if self.seed is None:
            return None
        path = table_path(self.seed, name)
        return path if self._exists(path) else None

    def exists(self, name: str) -> bool:
        return bool(self._versions(name, complete=True)) or bool(self._attempts(name, 0)) \
            or self._seed_path(name) is not None

    # -- reads --
    def _frame(self, name: str, paths: list[str]) -> DataFrame:
        schema = schemas.TABLES.get(name)
        if not paths:
            if schema is None:
                raise KeyError(f"table {name} does not exist and has no declared schema")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*paths)

    def read(self, name: str, exclude: tuple[str, ...] | list[str] = ()) -> DataFrame:
        """The current content of a table, leaving out the listed append segments."""
        version = self.version(name)
        paths = []
        if version == 0:
            seed = self._seed_path(name)
            if seed:
                paths.append(seed)
        else:
            paths.append(f"{self.table_dir(name)}/v={version}/base")
        attempts = self._attempts(name, version)
        paths += [attempts[s] for s in sorted(attempts) if s not in exclude]
        return self._frame(name, paths)

    def read_appended(self, name: str, prefix: str = "") -> DataFrame:
        """Only the append segments of the current version whose name starts with ``prefix``."""
        attempts = self._attempts(name)
        return self._frame(name, [attempts[s] for s in sorted(attempts) if s.startswith(prefix)])

    # -- writes --
    def conform(self, name: str, df: DataFrame) -> DataFrame:
        """Select the table's declared columns in order; missing ones become typed NULLs."""
        schema = schemas.TABLES.get(name)
        if schema is None:
            return df
        present = set(df.columns)
        return df.select(*[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields])

    def append(self, name: str, df: DataFrame, segment: str | None = None) -> str:
        """Append rows as one atomic segment; writing the same segment again supersedes it.

        Nothing is written if the current version's snapshot already holds the segment.
        """
        if segment and self.is_folded(name, segment):
            return segment
        segment = segment or f"append-{uuid.uuid4().hex}"
        target = f"{self._append_dir(name, self.version(name))}/{segment}/{_attempt_name()}"
        self.conform(name, df).write.mode("errorifexists").parquet(target)
        return segment

    def replace(self, name: str, df: DataFrame) -> int:
        """Give the table new content, ``df`` (which may read the table itself)."""
        return self._switch(name, df)

    def rewrite(self, name: str, df: DataFrame) -> int:
        """Replace the table with the same rows, changed in place: segments it holds are not written again."""
        return self._switch(name, df, self.completed(name))

    def _switch(self, name: str, df: DataFrame, held: DataFrame | None = None) -> int:
        new_version = max(self._versions(name, complete=False), default=0) + 1
        folder = f"{self.table_dir(name)}/v={new_version}"
        if held is not None:
            held.write.mode("errorifexists").parquet(f"{folder}/folded")
        self.conform(name, df).write.mode("errorifexists").parquet(f"{folder}/base")
        return new_version

    def create(self, name: str) -> bool:
        """Create an empty table with its declared schema unless it exists. Returns True if created."""
        if self.exists(name):
            return False
        self.replace(name, self.spark.createDataFrame([], schemas.TABLES[name]))
        return True

    def compact(self, name: str) -> int:
        """Rewrite a table's base and append segments as one new version (fewer, larger files)."""
        return self.rewrite(name, self.read(name))
