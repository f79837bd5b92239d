"""Tables stored in segments by month or key, changed by one small commit at a time.

Every write adds a new folder, a segment, with one sub-folder for each part
(an order month, or a range or bucket of keys) that it holds. What belongs to
the table is said by the newest commit, a short list of segments and their
parts. Appending lists one segment more; replacing parts lists a new segment in
place of those parts of the older ones. Files are never overwritten, so a job
that breaks off leaves the table as it was, and a reader keeps the state it
started with. A load reads and rewrites only the parts that its own rows lie in,
so it costs no more when the table has grown.

A stream's micro-batch is committed together with its number, so a replayed
micro-batch adds nothing.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions import month_text
from ledgerline.operators.joins import fits_broadcast
from ledgerline.plans import fs

MONTH = "order_month"
# The month of rows without a time.
NO_MONTH = "unknown"
ID_RANGE = 1_000_000
HASH_BUCKETS = 64


class SegmentedTable:
    """Rows stored by the text that ``part`` gives for them, under the column name ``part_name``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, part_name: str, part: Column):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.part_name = part_name
        self.part = part
        self.full_schema = T.StructType(schema.fields + [T.StructField(part_name, T.StringType())])
        self.commits = posixpath.join(self.path, "_commits")

    # -- commits -----------------------------------------------------------
    def _current(self) -> tuple[int, dict]:
        names = fs.list_files(self.spark, self.commits)
        numbers = [int(n.removesuffix(".json")) for n in names if n.removesuffix(".json").isdigit()]
        if not numbers:
            return 0, {"segments": {}, "streams": {}}
        return max(numbers), json.loads(fs.read_text(self.spark, self._commit_path(max(numbers))))

    def _commit_path(self, number: int) -> str:
        return posixpath.join(self.commits, f"{number:012d}.json")

    def _commit(self, change: Callable[[dict], dict | None]) -> bool:
        """Store ``change`` of the newest state; start over if another writer was faster.

        False if ``change`` gives None, because the state no longer allows it.
        """
        while True:
            number, state = self._current()
            changed = change(state)
            if changed is None:
                return False
            if fs.write_new(self.spark, self._commit_path(number + 1), json.dumps(changed)):
                return True

    def create_if_absent(self) -> None:
        if not fs.exists(self.spark, self.commits):
            self._commit(lambda state: state)

    def segment_count(self) -> int:
        return len(self._current()[1]["segments"])

    def segments(self) -> list[str]:
        return list(self._current()[1]["segments"])

    def notes(self) -> dict:
        """What the last load noted with its rows."""
        return self._current()[1].get("notes", {})

    # -- reading -----------------------------------------------------------
    def read(self, with_part: bool = False, parts: list[str] | None = None, segments: list[str] | None = None) -> DataFrame:
        """All rows, or those of some ``parts`` or ``segments``."""
        return self._rows(self._current()[1], with_part, parts, segments)

    def _rows(self, state: dict, with_part: bool = True, parts: list[str] | None = None, segments: list[str] | None = None) -> DataFrame:
        paths = [posixpath.join(self.path, f"segment={s}", f"{self.part_name}={p}")
                 for s, held in state["segments"].items() if segments is None or s in segments
                 for p in held if parts is None or p in parts]
        columns = (self.full_schema if with_part else self.schema).fieldNames()
        if not paths:
            return self.spark.createDataFrame([], self.full_schema).select(*columns)
        stored = self.spark.read.schema(self.full_schema).option("basePath", self.path).parquet(*paths)
        return stored.select(*columns)

    def parts_of(self, rows: DataFrame) -> list[str]:
        """The parts that ``rows`` lie in, or would."""
        return [r[0] for r in rows.select(self.part.alias("part")).distinct().collect()]

    # -- writing -----------------------------------------------------------
    def _with_part(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self.schema.fieldNames()).withColumn(self.part_name, self.part)

    def _arranged(self, rows: DataFrame) -> DataFrame:
        """Bring each part's rows together, several tasks for a large part."""
        return rows.hint("rebalance", self.part_name).sortWithinPartitions(self.part_name)

    def _write(self, rows: DataFrame) -> dict[str, list[str]]:
        """Write ``rows`` to a new segment and return its name with its parts."""
        name = f"s-{uuid.uuid4().hex[:12]}"
        path = posixpath.join(self.path, f"segment={name}")
        self._arranged(self._with_part(rows)).write.mode("errorifexists").partitionBy(self.part_name).parquet(path)
        parts = [d.removeprefix(f"{self.part_name}=") for d in fs.list_dirs(self.spark, path) if d.startswith(f"{self.part_name}=")]
        return {name: parts} if parts else {}

    def append(self, rows: DataFrame, stream: str | None = None, epoch: int = 0, notes: dict | None = None) -> None:
        """Add ``rows``; what is stored is not touched.

        ``stream`` and ``epoch`` name a stream's micro-batch. One that was
        committed before is skipped. ``notes`` are stored in the same commit.
        """
        if stream and self._current()[1]["streams"].get(stream, -1) >= epoch:
            return
        added = self._write(rows)
        self._commit(lambda state: state | {
            "segments": state["segments"] | added,
            "streams": state["streams"] | ({stream: epoch} if stream else {}),
            "notes": state.get("notes", {}) | (notes or {})})

    def append_checked(self, rows: Callable[[DataFrame], DataFrame], parts: list[str]) -> None:
        """Add ``rows`` of what is stored in ``parts``.

        If another writer commits meanwhile, they are worked out again, so a
        condition that they meet against the stored rows holds afterwards.
        """
        while True:
            number, state = self._current()
            added = self._write(rows(self._rows(state, with_part=False, parts=parts)))
            changed = state | {"segments": state["segments"] | added}
            if fs.write_new(self.spark, self._commit_path(number + 1), json.dumps(changed)):
                return

    def replace(self, parts: list[str], change: Callable[[DataFrame], DataFrame]) -> None:
        """Put ``change`` of the stored rows of ``parts`` (with their part) in their place.

        The new rows must lie in these parts. Rows that another writer appends
        meanwhile stay. If another one replaces some of the parts meanwhile, the
        change is worked out again from what it left.
        """
        while True:
            _, before = self._current()
            added = self._write(change(self._rows(before, parts=parts)))
            turns = {p: before.get("replaced", {}).get(p, 0) for p in parts}

            def swap(state: dict, before: dict = before, added: dict = added, turns: dict = turns) -> dict | None:
                replaced = state.get("replaced", {})
                if any(replaced.get(p, 0) != turn for p, turn in turns.items()):
                    return None
                left = {s: [p for p in held if s not in before["segments"] or p not in parts]
                        for s, held in state["segments"].items()}
                return state | {"segments": {s: held for s, held in left.items() if held} | added,
                                "replaced": replaced | {p: turn + 1 for p, turn in turns.items()}}

            if self._commit(swap):
                return

    def data_files(self) -> dict[str, int]:
        """How many files a reader of each part opens."""
        count: dict[str, int] = {}
        for segment, held in self._current()[1]["segments"].items():
            for part in held:
                names = fs.list_files(self.spark, posixpath.join(self.path, f"segment={segment}", f"{self.part_name}={part}"))
                count[part] = count.get(part, 0) + sum(n.endswith(".parquet") for n in names)
        return count

    def compact(self, change: Callable[[DataFrame], DataFrame]) -> None:
        """Put ``change`` of all stored rows in their place, as one segment."""
        parts = {p for held in self._current()[1]["segments"].values() for p in held}
        self.replace(sorted(parts), change)

    def upsert(self, rows: DataFrame, key: str = "order_id") -> None:
        """Put ``rows`` (one per key, stored or cheap to compute) in the place of all rows with their keys."""
        ids = rows.select(key)
        ids = F.broadcast(ids) if fits_broadcast(ids) else ids
        old = self.read(with_part=True).join(ids, key, "left_semi").select(self.part_name)
        parts = [r[0] for r in old.union(self._with_part(rows).select(self.part_name)).distinct().collect()]
        self.replace(parts, lambda stored: stored.join(ids, key, "left_anti").drop(self.part_name).unionByName(rows))


class MonthPartitionedTable(SegmentedTable):
    """Rows with an ``order_ts`` column, stored by its month."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        super().__init__(spark, path, schema, MONTH, F.coalesce(month_text("order_ts"), F.lit(NO_MONTH)))

    def _arranged(self, rows: DataFrame) -> DataFrame:
        # Not shuffled by month: a month can be most of a batch. Each task
        # sorts its own rows and writes one file for each month it holds.
        return rows.sortWithinPartitions(MONTH, "order_ts")


def by_id_range(spark: SparkSession, path: str, schema: T.StructType, key: str = "order_id", width: int = ID_RANGE) -> SegmentedTable:
    """A table stored by ranges of a whole-number key. Ids rise with time, so a day's orders lie in few ranges."""
    return SegmentedTable(spark, path, schema, "id_range", F.coalesce(F.expr(f"string({key} div {width})"), F.lit("none")))


def by_key_hash(spark: SparkSession, path: str, schema: T.StructType, key: str, buckets: int = HASH_BUCKETS) -> SegmentedTable:
    """A table stored by a hash of its key."""
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("string")
    return SegmentedTable(spark, path, schema, "bucket", F.when(F.col(key).isNotNull(), bucket).otherwise("none"))
