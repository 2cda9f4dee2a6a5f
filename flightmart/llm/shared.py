"""What several operators need: intermediate tables in the shared folder, and ranks and prefix sums in a global order."""

from __future__ import annotations

import gc
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightmart.session import run_folder

ASCII_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MEMBER_BITS, PAGE_BITS = 1 << 24, 32_768
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Workspace:
    """Intermediate tables of one run, in a new folder below the session's shared checkpoint folder.

    A written table cuts the lineage: losing an executor costs the tasks it was
    running, not the steps before. ``discard`` removes the tables this run wrote,
    ``release`` the shuffles of steps that are over.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark, self.root, self._made = spark, run_folder(spark, label), []

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{len(self._made)}-{name}"
        self._made.append(path)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def discard(self) -> None:
        conf = self.spark._jsc.hadoopConfiguration()
        for path in self._made:
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(conf).delete(folder, True)
        self._made = []
        self.release()

    def release(self) -> None:
        """Let Spark delete shuffle files that no plan needs any more; it does so only after the driver's garbage is collected."""
        gc.collect()
        self.spark._jvm.System.gc()


def _slot(value: Column) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(MEMBER_BITS)) + 1  # Spark's bitmaps count from 1


def _member_pages(members: DataFrame, column: str) -> DataFrame:
    """(page, bits): a table of 2^24 bits in which the ids in ``members`` are marked."""
    marked = members.where(F.col(column).isNotNull()).select(_slot(F.col(column)).alias("slot"))
    return marked.groupBy(F.expr("bitmap_bucket_number(slot)").alias("page")).agg(F.expr("bitmap_construct_agg(bitmap_bit_position(slot))").alias("bits"))


def mark_members(df: DataFrame, members: DataFrame, column: str, mark: str) -> DataFrame:
    """Add the column ``mark``, which is true where ``members_only`` holds, without Python on the executors."""
    at = _slot(F.col(column)) - 1
    pages = _member_pages(members, column).select((F.col("page") - 1).alias("_page"), F.col("bits").alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright(at % PAGE_BITS, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    listed = F.col(column).isNotNull() & (F.getbit(byte, (at % 8).cast("int")) == 1)
    return df.join(F.broadcast(pages), F.floor(at / PAGE_BITS) == F.col("_page"), "left").select(
        *df.columns, F.coalesce(listed, F.lit(False)).alias(mark))


def members_only(members: DataFrame, column: str) -> Callable[[Column], Column]:
    """A condition that every id in ``members`` meets and most others don't, to thin out a large table before joining it.

    Ids are marked in a table of 2^24 bits, two megabytes whatever their number;
    the more there are, the more others pass. Null ids never do.
    """
    table = np.zeros((MEMBER_BITS // PAGE_BITS, PAGE_BITS // 8), dtype=np.uint8)
    for page, bits in _member_pages(members, column).collect():
        table[page - 1] = np.frombuffer(bits, dtype=np.uint8)
    table = table.ravel()

    @F.pandas_udf("boolean")
    def listed(slots: pd.Series) -> pd.Series:
        at = slots.to_numpy() - 1
        return pd.Series((table[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1)

    return lambda value: value.isNotNull() & listed(_slot(value))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only. Pure ASCII text takes the faster built-in, which gives the same there."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, _UPPER, _LOWER))


def wide_hash(value: Column) -> list[Column]:
    """Two independent 64-bit hashes, ``h1`` and ``h2``: together wide enough for trillions of distinct values."""
    return [F.xxhash64(F.lit(1), value).alias("h1"), F.xxhash64(F.lit(2), value).alias("h2")]


def ordered_scan(work: Workspace, df: DataFrame, group: list[str], order: list[str],
                 sums: dict[str, str] | None = None) -> DataFrame:
    """Add ``rank`` (from 0) and exclusive prefix sums within each group, in the given order.

    The rows are sorted over the whole cluster, so a group of any size spreads
    over many tasks; each sorted piece is then scanned by itself and shifted by
    the totals of the pieces before it. ``sums`` maps new columns to the columns
    they add up. Rows that tie in the order get one fixed order among themselves.
    """
    sums = sums or {}
    placed = work.save(df.orderBy(*group, *order).withColumn("_at", F.monotonically_increasing_id()), "sorted")
    placed = placed.withColumn("_piece", F.shiftrightunsigned("_at", 33))
    keys = [F.col(c) for c in group]
    totals = placed.groupBy(*keys, "_piece").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(src).alias(f"_t_{new}") for new, src in sums.items()])
    before = Window.partitionBy(*(keys or [F.lit(0)])).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    shifts = totals.select(
        *[F.col(c).alias(f"_g{i}") for i, c in enumerate(group)], F.col("_piece").alias("_p"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_rank0"),
        *[F.coalesce(F.sum(f"_t_{new}").over(before), F.lit(0)).alias(f"_s_{new}") for new in sums])
    within = Window.partitionBy(*keys, "_piece").orderBy("_at")
    upto = within.rowsBetween(Window.unboundedPreceding, -1)
    scanned = placed.withColumns(
        {"_rank": F.row_number().over(within) - 1}
        | {f"_w_{new}": F.coalesce(F.sum(src).over(upto), F.lit(0)) for new, src in sums.items()})
    same = F.col("_piece") == F.col("_p")
    for i, c in enumerate(group):
        same &= F.col(c).eqNullSafe(F.col(f"_g{i}"))
    return scanned.join(shifts, same).select(
        *df.columns, (F.col("_rank") + F.col("_rank0")).alias("rank"),
        *[(F.col(f"_w_{new}") + F.col(f"_s_{new}")).alias(new) for new in sums])
