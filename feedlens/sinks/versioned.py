"""A keyed table kept as committed Parquet versions.

A version is either a *base* (the whole table) or a *delta* (only what one
upsert brought). Readers take the highest committed base and every committed
delta after it and merge them; an upsert therefore writes only its batch,
and a compaction writes a new base when deltas pile up.

Each version is written to its own folder and then gets a commit marker. A
version written twice (a retried batch) simply overwrites its own folder,
and a crash before the marker leaves the previous versions current. Only the
DataFrame API is used: markers are tiny JSON datasets, discovered by
partition discovery. Old versions are left in place; readers ignore them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.sources.tables import if_present

COMMITS = "_commits"
BASE, DELTA = "base", "delta"


def committed_versions(spark: SparkSession, folder: str) -> list[tuple[int, str]]:
    """(version, kind) of every committed version, oldest first. One marker
    row per version, so this is small."""
    markers = if_present(lambda: spark.read.json(f"{folder}/{COMMITS}"))
    if markers is None:
        return []
    if "v" not in markers.columns or "kind" not in markers.columns:
        return []
    return sorted((r["v"], r["kind"]) for r in markers.select("v", "kind").distinct().collect())


def live_versions(spark: SparkSession, folder: str) -> tuple[int | None, list[int]]:
    """The highest committed base and the committed deltas after it."""
    versions = committed_versions(spark, folder)
    bases = [v for v, kind in versions if kind == BASE]
    base = bases[-1] if bases else None
    deltas = [v for v, kind in versions if kind == DELTA and (base is None or v > base)]
    return base, deltas


def latest_version(spark: SparkSession, folder: str) -> int | None:
    versions = committed_versions(spark, folder)
    return versions[-1][0] if versions else None


def version_path(folder: str, part: str, version: int) -> str:
    return f"{folder}/v={version}/{part}"


def read_version(spark: SparkSession, folder: str, part: str, version: int) -> DataFrame:
    return spark.read.parquet(version_path(folder, part, version))


def read_versions(spark: SparkSession, folder: str, part: str, versions: list[int]) -> DataFrame:
    """One scan over several versions of a part (they share a schema)."""
    return spark.read.parquet(*[version_path(folder, part, v) for v in versions])


def commit_version(spark: SparkSession, folder: str, parts: dict[str, DataFrame], version: int,
                   kind: str = BASE) -> None:
    """Write every part of `version`, then its commit marker."""
    for part, df in parts.items():
        df.write.mode("overwrite").parquet(version_path(folder, part, version))
    marker = spark.range(1).select(F.lit(version).alias("committed"), F.lit(kind).alias("kind"))
    marker.write.mode("overwrite").json(f"{folder}/{COMMITS}/v={version}")
