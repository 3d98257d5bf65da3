"""Intermediate tables and the splitting of hot groups.

`saved` writes a DataFrame once to the shared folder and reads it back: the
lineage is cut, a lost executor costs nothing, and Spark knows the table's
real size when it chooses a join.

`pair_cells` lets every two rows of a group meet in one task although no task
holds a whole hot group. A group of more than `limit` rows is dealt into
chunks, and each pair of chunks gets a cell. A small group is one cell.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.session import fresh_output_dir


TEXT_RUN_CHARS = 1_000_000


def text_runs(texts: pa.Array) -> Iterator[list[str]]:
    """The texts of a column in runs of bounded total length, null as empty. A
    longer text is a run of its own."""
    run, size = [], 0
    for text in texts:
        run.append(text.as_py() or "")
        size += len(run[-1])
        if size >= TEXT_RUN_CHARS:
            yield run
            run, size = [], 0
    yield run


def saved(df: DataFrame, name: str) -> DataFrame:
    spark = df.sparkSession
    path = fresh_output_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def pair_cells(df: DataFrame, key: str, spread: str, limit: int, least: int = 2) -> DataFrame:
    """Rows of groups that have at least `least` rows, with a string column `cell`.

    `key` names the group, `spread` a hash that deals a hot group's rows into
    chunks. Rows of a hot group are repeated once per chunk, so the copies
    grow with the group divided by `limit`.
    """
    sizes = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).filter(F.col("_rows") >= least)
    chunks = F.ceil(F.col("_rows") / F.lit(limit)).cast("int")
    own = F.pmod(F.col(spread), chunks).cast("int")
    cells = F.transform(
        F.sequence(F.lit(0), chunks - 1),
        lambda other: F.concat_ws(":", F.least(own, other), F.greatest(own, other)),
    )
    return df.join(sizes, key).withColumn("cell", F.explode(cells)).drop("_rows")


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.Table]:
    """Tables of whole groups from batches sorted by `keys`; each table holds
    the groups that ended in one batch."""
    kept: pa.Table | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        if kept is not None:
            table = pa.concat_tables([kept, table])
        last = [table[k][-1].as_py() for k in keys]
        start = table.num_rows - 1
        while start and [table[k][start - 1].as_py() for k in keys] == last:
            start -= 1
        if start:
            yield table.slice(0, start)
        kept = table.slice(start)
    if kept is not None and kept.num_rows:
        yield kept
