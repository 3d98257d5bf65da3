"""Ranking helpers.

`top_k` ranks rows inside each key group and keeps the first k. Spark turns
the `row_number() <= k` filter into a partial `WindowGroupLimit` before the
shuffle, so each map task sends at most k rows per key: a huge account costs
no more shuffle than a small one.

`number_rows` gives every row a dense 1..n position inside its key group (or
over the whole table) without gathering a group into one task. The rows are
range-partitioned on (keys, order), which splits even a hot key across
partitions; a row's number is its place among its partition's rows of the key
plus the count of the key's rows in earlier partitions. The partitioned data is
checkpointed first so both passes see the same partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.session import ensure_checkpoint_dir, fresh_output_dir


def top_k(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def global_index(df: DataFrame, order: Sequence[Column], out_col: str = "row_index") -> tuple[DataFrame, int]:
    """`df` with a gapless 0-based row index under `order`, and the number of
    rows. Rows are range-partitioned, sorted and checkpointed once; each
    partition's rows keep their position and add the count of the partitions
    before it, one number per partition."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright("_pos", 33)
    sizes = laid_out.groupBy(part.alias("_part")).count().collect()  # one row per partition
    before, total = {}, 0
    for row in sorted(sizes, key=lambda r: r["_part"]):
        before[row["_part"]] = total
        total += row["count"]
    offsets = F.array(*[F.lit(before.get(i, 0)).cast("bigint") for i in range(max(before, default=0) + 1)])
    position = F.col("_pos").bitwiseAND(F.lit((1 << 33) - 1))
    indexed = laid_out.withColumn(out_col, position + F.get(offsets, part.cast("int")))
    return indexed.drop("_pos"), total


def _join_null_safe(rows: DataFrame, facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """`rows` with the other columns of `facts`; a null key matches a null key."""
    renamed = facts.withColumnsRenamed({k: f"_of_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys]
    return rows.join(renamed, same, "inner").drop(*[f"_of_{k}" for k in keys])


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    out_col: str = "row_no",
    partitions: int | None = None,
) -> DataFrame:
    """Dense 1-based row number per key group under a total `order`.

    Rows are shuffled once. A row's position in its partition is stored with
    it, so its number is that position less where its key starts there, plus
    the key's rows in earlier partitions. These starts (one row per key and
    partition) are written and read back: Spark then knows their size and
    broadcasts them when they are small."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(k).asc() for k in keys] + list(order)
    laid_out = (
        df.repartitionByRange(n, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
        .withColumn("_part", F.shiftright("_pos", 33))
    )
    runs = laid_out.groupBy("_part", *keys).agg(F.min("_pos").alias("_start"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("_n").over(before), F.lit(0)) + 1 - F.col("_start")
    folder = fresh_output_dir(spark, "row-number-starts")
    runs.select("_part", *keys, shift.alias("_shift")).write.parquet(folder)
    starts = spark.read.parquet(folder)
    numbered = _join_null_safe(laid_out, starts, ["_part", *keys])
    return numbered.withColumn(out_col, F.col("_pos") + F.col("_shift")).drop("_pos", "_part", "_shift")


def previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    out_col: str = "previous",
    partitions: int | None = None,
) -> DataFrame:
    """`value` of the previous row inside each key group under the ascending
    `order` columns (NULL for a group's first row), like `lag`, without
    sorting a whole group in one task: rows are range-partitioned on
    (keys, order); inside a partition `lag` is used, and a partition's first
    row of a key takes the last row of that key in the nearest earlier
    partition holding it."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(c).asc() for c in [*keys, *order]]
    laid_out = (
        df.repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols).withColumn("_part", F.spark_partition_id())
    ).checkpoint(eager=True)
    ordering = F.struct(*[F.col(c) for c in order])
    tails = laid_out.groupBy("_part", *keys).agg(F.max_by(F.col(value), ordering).alias("_tail"))
    before = Window.partitionBy(*keys).orderBy("_part")
    carried = tails.withColumn("_carry", F.lag("_tail").over(before)).drop("_tail")
    local = Window.partitionBy("_part", *keys).orderBy(*[F.col(c) for c in order])
    with_lag = laid_out.withColumn("_lag", F.lag(value).over(local)).withColumn(
        "_first", F.row_number().over(local) == 1
    )
    joined = _join_null_safe(with_lag, carried, ["_part", *keys])
    return joined.withColumn(out_col, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_lag"))).drop(
        "_part", "_lag", "_first", "_carry"
    )
