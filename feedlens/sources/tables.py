"""Table readers.

Every table is Parquet, stored either as `<dir>/<name>.parquet` (one file or
a folder of files) or as `<dir>/<name>/`. Reading is lazy: Spark prunes
columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COMMENT_TYPE = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("ownerUsername", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("likesCount", T.LongType()),
    ]
)

# Post fields as an export file delivers them.
POST_FIELDS = [
    T.StructField("id", T.StringType()),
    T.StructField("shortCode", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("ownerUsername", T.StringType()),
    T.StructField("ownerFullName", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("caption", T.StringType()),
    T.StructField("likesCount", T.LongType()),
    T.StructField("commentsCount", T.LongType()),
    T.StructField("hashtags", T.ArrayType(T.StringType())),
    T.StructField("childPosts", T.ArrayType(T.StringType())),
    T.StructField("latestComments", T.ArrayType(COMMENT_TYPE)),
    T.StructField("isSponsored", T.BooleanType()),
    T.StructField("isCommentsDisabled", T.BooleanType()),
]

# Stored post records: the export fields plus the scrape that delivered them.
POST_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("export_id", T.LongType()),
        T.StructField("pos", T.LongType()),
        T.StructField("scraped_at", T.TimestampType()),
    ]
    + [f for f in POST_FIELDS if f.name != "id"]
)


def if_present(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What `read` gives, or None if its path does not exist. Any other
    failure is raised: an unreadable table is not an empty one."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def table_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Location of table `name` under `tables_dir`, as Spark's file system
    sees it."""
    base = tables_dir.rstrip("/")
    candidate = f"{base}/{name}.parquet"
    found = if_present(lambda: spark.read.format("binaryFile").load(candidate))
    return candidate if found is not None else f"{base}/{name}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table, from `<name>.parquet` or else from the folder `<name>`."""
    base = tables_dir.rstrip("/")
    found = if_present(lambda: spark.read.parquet(f"{base}/{name}.parquet"))
    return found if found is not None else spark.read.parquet(f"{base}/{name}")


def read_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scraped post records, one row per record (copies and re-scrapes kept)."""
    return read_table(spark, tables_dir, "posts")


def read_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "accounts")


def read_search_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "search_results")


def read_partner_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search hits about the brands' influencers and resellers."""
    return read_table(spark, tables_dir, "partner_results")


def read_brands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "brands")


def read_export_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "export_files")
