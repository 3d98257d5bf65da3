"""Handles in web texts that resemble a brand's official handle.

Two handles at most two edits apart share a string that each becomes by deleting at
most two of its characters. So handles are joined on what they are after such
deletions, and the edit distance is computed only for pairs that meet. No pair is
missed and not all pairs are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.operators.current import latest_per_key

EDITS = 2
# A run of handle characters directly after '@' or 'instagram.com/'.
HANDLE_PATTERN = r"(?i)(?<=@|instagram\.com/)[A-Za-z0-9_.]+"


def handles_in(text: Column | str) -> Column:
    """The distinct handles a text mentions, lower-cased, without trailing dots."""
    found = F.regexp_extract_all(text, F.lit(HANDLE_PATTERN), F.lit(0))
    return F.array_distinct(F.filter(F.transform(found, lambda h: F.rtrim(F.lower(h), F.lit("."))), lambda h: h != ""))


def mentioned_handles(hits: DataFrame) -> DataFrame:
    """Every handle with the hits that mention it and when. `hits` has the
    column `source`; texts are reduced to handles before stored copies are dropped."""
    found = hits.select("source", "query_id", "pos", "result_id", "fetched_at", handles_in("text").alias("_handles"))
    once = latest_per_key(found, ["source", "query_id", "pos"], [F.col("result_id").asc()])
    return once.select("fetched_at", F.explode("_handles").alias("handle")).groupBy("handle").agg(
        F.count(F.lit(1)).alias("hits"), F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen")
    )


def deletions(word: Column | str, edits: int = EDITS) -> Column:
    """The word and all it becomes by deleting up to `edits` characters."""
    word = F.col(word) if isinstance(word, str) else word

    def shorter(w: Column) -> Column:
        at = F.sequence(F.lit(0), F.length(w))  # 0 deletes nothing
        return F.transform(at, lambda i: F.concat(F.substring(w, F.lit(1), i - 1), F.substring(w, i + 1, F.length(w))))

    found = F.array(word)
    for _ in range(edits):
        found = F.array_distinct(F.flatten(F.transform(found, shorter)))
    return found


def lookalike_handles(hits: DataFrame, brands: DataFrame, edits: int = EDITS) -> DataFrame:
    """Per brand the mentioned handles that differ from its official one by 1 to
    `edits` characters inserted, deleted or replaced. `official` says that the
    handle is another brand's official one."""
    own = brands.select("brand", F.lower("instagram_handle").alias("_own"))
    longest = own.agg(F.max(F.length("_own"))).first()[0] or 0
    found = mentioned_handles(hits).filter(F.length("handle") <= longest + edits)  # no longer one can be near
    pairs = (
        found.select("handle", F.explode(deletions("handle", edits)).alias("_rest"))
        .join(own.select("brand", "_own", F.explode(deletions("_own", edits)).alias("_rest")), "_rest")
        .withColumn("distance", F.levenshtein("handle", "_own"))
        .filter(F.col("distance").between(1, edits))
        .select("brand", "handle", "distance")
        .distinct()
    )
    official = own.select(F.col("_own").alias("handle"), F.lit(True).alias("_official")).distinct()
    return pairs.join(found, "handle").join(official, "handle", "left").select(
        "brand", "handle", "distance", "hits", "first_seen", "last_seen", F.coalesce("_official", F.lit(False)).alias("official")
    )


LOOKALIKE_HANDLES_SQL = r"""
WITH hits AS (
  SELECT * FROM (SELECT 's' AS source, * FROM search_results UNION ALL SELECT 'p', * FROM partner_results)
  QUALIFY row_number() OVER (PARTITION BY source, query_id, pos ORDER BY result_id) = 1
),
-- A mark before each '@' and 'instagram.com/' lets runs that follow one another directly be found.
found AS (
  SELECT DISTINCT source, result_id, fetched_at, rtrim(lower(unnest(
    regexp_extract_all(regexp_replace(text, '(@|instagram\.com/)', '\1' || chr(1), 'gi'), chr(1) || '([A-Za-z0-9_.]+)', 1)
  )), '.') AS handle
  FROM hits
),
h AS (SELECT handle, count(*) AS hits, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
      FROM found WHERE handle <> '' GROUP BY handle)
SELECT brand, handle, CAST(levenshtein(handle, lower(instagram_handle)) AS INTEGER) AS distance, hits, first_seen, last_seen,
       handle IN (SELECT lower(instagram_handle) FROM brands) AS official
FROM h, brands WHERE levenshtein(handle, lower(instagram_handle)) BETWEEN 1 AND 2"""
