"""Warehouse tables published all at once, and the load cursor.

A published table is a folder of versions. Each publish writes a complete new
version folder; Spark's job commit writes ``_SUCCESS`` last, and readers take
the newest version that has it. A job that fails midway therefore leaves the
previous version readable, and readers never see a mix. Old versions are kept
for readers still running, until ``remove_old_versions``.

Raw orders are different: they are a log stored by order month, to which loads
and streams append, and of which backfills replace only the months they touch.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline import schemas
from ledgerline.functions import EPOCH, ts_literal
from ledgerline.plans import fs
from ledgerline.plans.partitions import MonthPartitionedTable, SegmentedTable, by_id_range, by_key_hash

SUCCESS = "_SUCCESS"


# Version folders that this process wrote: it removes no others.
WRITTEN: set[str] = set()


def _in_full(time: str) -> str:
    """A time's text with all six digits of its fraction, so that texts sort like times."""
    seconds, _, fraction = time.partition(".")
    return f"{seconds}.{fraction:0<6}"


class TableStore:
    """Versioned tables, the raw orders log and small state under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- versioned tables -------------------------------------------------
    def table_dir(self, name: str) -> str:
        return posixpath.join(self.root, name)

    def current_version(self, name: str) -> str | None:
        """Path of the newest committed version, or None.

        Versions are checked from the newest down, so a read costs one
        listing and usually one existence check, however many versions the
        table has accumulated.
        """
        base = self.table_dir(name)
        for version in sorted((v for v in fs.list_dirs(self.spark, base) if v.startswith("v-")),
                              reverse=True):
            path = posixpath.join(base, version)
            if fs.exists(self.spark, posixpath.join(path, SUCCESS)):
                return path
        return None

    def exists(self, name: str) -> bool:
        return self.current_version(name) is not None

    def publish(self, name: str, df: DataFrame, sort_within: list[str] | None = None) -> str:
        """Write ``df`` as the new version of ``name`` and return its path.

        Versions are numbered one past the highest existing one (committed or
        not), so the newest committed version always sorts last. The store
        assumes one writer per table.
        """
        base = self.table_dir(name)
        numbers = [int(v.split("-")[1]) for v in fs.list_dirs(self.spark, base)
                   if v.startswith("v-") and v.split("-")[1].isdigit()]
        version = f"v-{max(numbers, default=0) + 1:012d}-{uuid.uuid4().hex[:8]}"
        path = posixpath.join(base, version)
        if sort_within:
            df = df.sortWithinPartitions(*sort_within)
        WRITTEN.add(path)
        df.write.mode("errorifexists").parquet(path)
        return path

    def remove_old_versions(self, name: str, keep: int = 2) -> int:
        """Keep the newest ``keep`` published versions of ``name``; returns how many are left.

        Older versions and what broken-off writes left are deleted as far as
        this process wrote them; those of other processes stay. The version
        that readers use is always kept. No load of the table may run meanwhile.
        """
        if keep < 1:
            raise ValueError("keep must be at least 1")
        base = self.table_dir(name)
        paths = [posixpath.join(base, v) for v in fs.list_dirs(self.spark, base) if v.startswith("v-")]
        published = [p for p in paths if fs.exists(self.spark, posixpath.join(p, SUCCESS))]
        removed = {p for p in paths if p not in published[-keep:] and p in WRITTEN}
        for path in removed:
            fs.delete_own(self.spark, path)
            WRITTEN.discard(path)
        return len([p for p in published if p not in removed])

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        path = self.current_version(name)
        if path is None:
            if schema is None:
                raise FileNotFoundError(f"table {name} has no published version under {self.root}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)

    # -- views ---------------------------------------------------------------
    def define_view(self, view: str, table: str) -> None:
        """Store that ``view`` shows ``table``, for every session that works on this warehouse."""
        fs.write_new(self.spark, posixpath.join(self.root, "_views", table, view), "")

    def views_of(self, table: str) -> list[str]:
        return fs.list_files(self.spark, posixpath.join(self.root, "_views", table))

    def create_if_absent(self, name: str, schema: StructType) -> None:
        if not self.exists(name):
            self.publish(name, self.spark.createDataFrame([], schema).coalesce(1))

    # -- raw orders: an append log partitioned by month -------------------
    @property
    def raw_orders_dir(self) -> str:
        return posixpath.join(self.root, "raw_orders")

    @property
    def raw_orders_table(self) -> MonthPartitionedTable:
        return MonthPartitionedTable(self.spark, self.raw_orders_dir, schemas.ORDERS)

    @property
    def merged_versions_table(self) -> SegmentedTable:
        """When each merged order was extracted."""
        return by_id_range(self.spark, posixpath.join(self.root, "merged_versions"), schemas.MERGED_VERSIONS)

    @property
    def unique_customers_table(self) -> SegmentedTable:
        """Customers of which no two share an e-mail, stored by its hash."""
        return by_key_hash(self.spark, posixpath.join(self.root, "unique_customers"), schemas.CUSTOMERS, "email")

    @property
    def raw_order_lines_table(self) -> SegmentedTable:
        """Order lines for loads that add lines instead of copying them all."""
        return by_id_range(self.spark, posixpath.join(self.root, "order_lines_by_id"), schemas.ORDER_ITEMS)

    def create_raw_orders_if_absent(self) -> None:
        self.raw_orders_table.create_if_absent()

    def raw_orders(self) -> DataFrame:
        return self.raw_orders_table.read()

    def append_raw_orders(self, rows: DataFrame) -> None:
        """Append conformed order rows; existing files are never touched."""
        self.raw_orders_table.append(rows)

    def scratch_dir(self, label: str) -> str:
        return posixpath.join(self.root, "_scratch", f"{label}-{uuid.uuid4().hex[:12]}")

    # -- the order load cursor --------------------------------------------
    def read_cursor(self, name: str = "orders_cursor", default: str = EPOCH) -> str:
        """The stored cursor as 'yyyy-MM-dd HH:mm:ss.ffffff' text, or ``default``."""
        if not self.exists(name):
            return default
        row = (self.read(name, schemas.CURSOR)
               .select(F.col("cursor").cast("string").alias("c"))
               .first())
        return _in_full(row["c"]) if row and row["c"] else default

    def advance_cursor(self, value: str, name: str = "orders_cursor") -> None:
        """Store ``value`` unless the cursor is already there or further."""
        if _in_full(value) > self.read_cursor(name):
            self.write_cursor(value, name)

    def write_cursor(self, value: str, name: str = "orders_cursor") -> None:
        df = self.spark.range(1).select(ts_literal(value).alias("cursor"))
        self.publish(name, df.coalesce(1))
