"""Builders for small post and search-hit tables used by the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from feedlens.sources.tables import POST_SCHEMA

SEARCH_SCHEMA = T.StructType(
    [
        T.StructField("result_id", T.LongType()),
        T.StructField("query_id", T.LongType()),
        T.StructField("brand", T.StringType()),
        T.StructField("pos", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

BASE_TIME = dt.datetime(2024, 1, 10, 12, 0, tzinfo=dt.timezone.utc)


def post(i: int, **fields) -> dict:
    """A made-up post record; `fields` override the defaults."""
    row = {
        "id": f"p{i}",
        "export_id": 1,
        "pos": i,
        "scraped_at": BASE_TIME,
        "shortCode": f"s{i}",
        "url": f"https://example.com/p/s{i}",
        "ownerUsername": "acme",
        "ownerFullName": "Acme Foods",
        "timestamp": "2024-01-05T07:00:00.000Z",
        "type": "Image",
        "caption": "hello",
        "likesCount": 10,
        "commentsCount": 0,
        "hashtags": [],
        "childPosts": [],
        "latestComments": [],
        "isSponsored": None,
        "isCommentsDisabled": None,
    }
    row.update(fields)
    return row


def posts_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    names = POST_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], POST_SCHEMA)


def comment(cid: str | None, text: str | None, owner: str | None = "reader", likes: int | None = 1) -> dict:
    return {"id": cid, "ownerUsername": owner, "text": text, "timestamp": None, "likesCount": likes}


def hits_df(spark: SparkSession, texts: list[str | None], brand: str = "BrandA") -> DataFrame:
    rows = [(i + 1, 1, brand, i, f"https://example.com/r/{i}", None, t, BASE_TIME) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SEARCH_SCHEMA)
