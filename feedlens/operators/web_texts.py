"""Market facts from web texts: audience figures, named influencers, brand
comparison, formula promotion and each brand's own vocabulary.

Search hits about brands and about their partners share one form; `web_hits`
puts them into one frame with a `source` column. Every operator first reduces
a long text to the few values it needs and only then removes stored copies of
a hit, so texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.text import (
    CONTENT_FORMAT_RULES,
    PROMO_RULES,
    contains_any,
    content_format_tags,
    instagram_handle,
    telegram_handle,
    ugc_flag,
)
from feedlens.operators.current import UNIQUE_HITS_SQL, latest_per_key, latest_record_order
from feedlens.operators.ranking import top_k

# A number (with thousands separators or a decimal part), an optional suffix and a follower word.
# Possessive quantifiers keep the scan linear: what they hold never starts the next part.
AUDIENCE_PATTERN = (
    r"(?iU)(?<![0-9.,])([0-9]{1,3}+(?:[,\s][0-9]{3})++|[0-9]++(?:\.[0-9]++)?+)\s*+"
    r"(тыс\.?+|млн\.?+|k|к|m|м)?+\s*+(?:подписчик|follower|subscriber)"
)
# What a suffix multiplies by; Latin and Cyrillic letters, without a trailing dot.
AUDIENCE_MULTIPLIERS = {"k": 1_000, "к": 1_000, "тыс": 1_000, "m": 1_000_000, "м": 1_000_000, "млн": 1_000_000}
FRACTION_DIGITS = 12

ROLE_WORDS = ["блогер", "blogger", "influencer", "амбассадор"]
# A role word, white space, then one or two capitalised words.
NAMED_INFLUENCER_PATTERN = (
    r"(?iU:" + "|".join(ROLE_WORDS) + r")(?U:\s+)(\p{Lu}\p{L}++(?: \p{Lu}\p{L}++)?+)"
)

FORMULA_WORDS = ["formula", "смес"]
PROMOTION_WORDS = [word for _, words in PROMO_RULES for word in words]
# The stage of a formula, named after or before its number.
STAGE_AFTER_PATTERN = r"(?iU)(?:formula|смес[а-яё]*|stage|ступен[а-яё]*)[\s\-]*([1-4])(?![0-9])"
STAGE_BEFORE_PATTERN = r"(?iU)(?<![0-9])([1-4])(?:-?[а-яё]{1,2})?\s+(?:ступен|stage)"
BANNED_STAGES = [1, 2]  # for children under 12 months

KEY_TERMS = 20
WORD_PATTERN = r"\p{L}{4,}"


def web_hits(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Search hits of several tables in one frame; `source` names the table."""
    columns = ["result_id", "query_id", "pos", "brand", "text", "fetched_at"]
    frames = [hits.select(F.lit(name).alias("source"), *columns) for name, hits in tables.items()]
    whole = frames[0]
    for frame in frames[1:]:
        whole = whole.unionByName(frame)
    return whole


def _stored_once(facts: DataFrame) -> DataFrame:
    """Of a hit stored twice in a table the smaller result_id stays."""
    return latest_per_key(facts, ["source", "query_id", "pos"], [F.col("result_id").asc()])


def audience_value(match: Column, pattern: str = AUDIENCE_PATTERN,
                   multipliers: Mapping[str, int] = AUDIENCE_MULTIPLIERS) -> Column:
    """The audience a match of `pattern` states: group 1 times the multiplier
    of group 2, fraction dropped; NULL beyond 64 bits. Whole part and fraction
    are multiplied apart, which keeps the arithmetic exact."""
    number = F.regexp_replace(F.regexp_extract(match, pattern, 1), r"(?U)[,\s]", "")
    suffix = F.rtrim(F.lower(F.regexp_extract(match, pattern, 2)), F.lit("."))
    factor = F.lit(1)
    for name, value in multipliers.items():
        factor = F.when(suffix == name, F.lit(value)).otherwise(factor)
    factor = factor.cast("bigint")
    whole = F.substring_index(number, ".", 1).try_cast("decimal(20,0)")
    digits = F.rpad(F.regexp_extract(number, r"\.([0-9]+)", 1), FRACTION_DIGITS, "0")
    fraction = F.call_function("div", digits.cast("bigint") * factor, F.lit(10**FRACTION_DIGITS))
    return (whole * factor.cast("decimal(17,0)") + fraction).try_cast("bigint")


def audience_figures(hits: DataFrame, pattern: str = AUDIENCE_PATTERN,
                     multipliers: Mapping[str, int] = AUDIENCE_MULTIPLIERS) -> DataFrame:
    """Every audience figure stated in a text, numbered from 1 in each hit."""
    found = _stored_once(
        hits.select("source", "query_id", "pos", "result_id", "brand",
                    F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("_found"))
    )
    figures = found.select("source", "result_id", "brand", F.posexplode("_found").alias("_at", "_match"))
    return figures.select(
        "source", "result_id", (F.col("_at") + 1).alias("figure_no"), "brand",
        audience_value(F.col("_match"), pattern, multipliers).alias("audience"),
    )


def influencer_directory(hits: DataFrame) -> DataFrame:
    """People named after a role word: hits, brands, first and last mention,
    and the content formats of the texts that name them."""
    named = _stored_once(
        hits.select(
            "source", "query_id", "pos", "result_id", "brand", "fetched_at",
            F.array_distinct(F.regexp_extract_all("text", F.lit(NAMED_INFLUENCER_PATTERN), F.lit(1))).alias("_names"),
            content_format_tags("text").alias("_formats"),
        )
    )
    labels = [label for label, _ in CONTENT_FORMAT_RULES]
    people = named.select("brand", "fetched_at", "_formats", F.explode("_names").alias("name")).groupBy("name").agg(
        F.count(F.lit(1)).alias("hits"),
        F.array_sort(F.collect_set("brand")).alias("brand_list"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.array_compact(
            F.array(*[F.when(F.bool_or(F.array_contains("_formats", label)), F.lit(label)) for label in labels])
        ).alias("content_types"),
    )
    return people.select(
        "name", "hits", F.size("brand_list").cast("bigint").alias("brands"), "brand_list", "first_seen", "last_seen",
        "content_types",
    )


def competitor_presence(hits: DataFrame, brands: DataFrame) -> DataFrame:
    """One row per listed brand: its main handles, latest stated audience and
    how often its hits mention user content, promotions and influencers.

    Each hit counts once for the brand and once for each of its handles, so
    one aggregation gives both the brand's figures and its handle counts."""
    text, low = F.col("text"), F.col("_low")
    staged = hits.withColumns({
        "text": F.coalesce(text, F.lit("")),
        "_low": F.lower(F.coalesce(text, F.lit(""))),
        "_figure": F.coalesce(F.regexp_extract(text, AUDIENCE_PATTERN, 0), F.lit("")),
    })
    facts = _stored_once(
        staged.select(
            "source", "query_id", "pos", "result_id", "brand", "fetched_at", "_figure",
            F.rtrim(instagram_handle(text), F.lit(".")).alias("instagram"),
            telegram_handle(text).alias("telegram"),
            ugc_flag(low, lowered=True).cast("int").alias("ugc"),
            contains_any(low, PROMOTION_WORDS, lowered=True).cast("int").alias("promo"),
            contains_any(low, ROLE_WORDS, lowered=True).cast("int").alias("influencer"),
        )
    )
    stated = F.when(
        F.col("_figure") != "", F.struct("fetched_at", (-F.col("result_id")).alias("_first"), audience_value(F.col("_figure")).alias("audience"))
    )
    counted = facts.withColumn("_stated", stated).select(
        "brand", "ugc", "promo", "influencer", "_stated",
        F.inline(F.array(
            F.struct(F.lit("all").alias("kind"), F.lit("").alias("handle")),
            F.struct(F.lit("instagram").alias("kind"), F.col("instagram").alias("handle")),
            F.struct(F.lit("telegram").alias("kind"), F.col("telegram").alias("handle")),
        )),
    ).filter((F.col("kind") == "all") | (F.col("handle") != ""))
    shares = ["ugc", "promo", "influencer"]
    per_handle = counted.groupBy("brand", "kind", "handle").agg(
        F.count(F.lit(1)).alias("n"), F.max("_stated").alias("_stated"), *[F.sum(c).alias(c) for c in shares]
    )

    def of_all(column: str) -> Column:
        return F.max(F.when(F.col("kind") == "all", F.col(column)))

    def main_handle(kind: str) -> Column:
        return F.min(F.when(F.col("kind") == kind, F.struct((-F.col("n")).alias("_n"), "handle")))["handle"]

    found = per_handle.groupBy("brand").agg(
        of_all("n").alias("_hits"), main_handle("instagram").alias("instagram"), main_handle("telegram").alias("telegram"),
        of_all("_stated")["audience"].alias("audience"),
        *[(of_all(c) * 100.0 / of_all("n")).alias(f"{c}_share") for c in shares],
    )
    return brands.select("brand", "country", "instagram_handle").join(found, "brand", "left").select(
        "brand", "country", F.coalesce("_hits", F.lit(0).cast("bigint")).alias("hits"), "instagram", "telegram",
        F.when(F.col("instagram").isNotNull(), F.lower("instagram") == F.lower("instagram_handle")).alias("official"),
        "audience", *[f"{c}_share" for c in shares],
    )


def _formula_stages(text: Column) -> Column:
    """Stages (1 to 4) a text promoting infant formula names; NULL for texts
    that do not promote formula."""
    low = F.lower(text)
    promotes = contains_any(low, FORMULA_WORDS, lowered=True) & contains_any(low, PROMOTION_WORDS, lowered=True)
    found = F.concat(*[F.regexp_extract_all(text, F.lit(p), F.lit(1)) for p in (STAGE_AFTER_PATTERN, STAGE_BEFORE_PATTERN)])
    return F.when(promotes, F.array_sort(F.array_distinct(found)).cast("array<int>"))


def formula_promotion_audit(posts: DataFrame, hits: DataFrame) -> DataFrame:
    """Current posts and web texts that promote infant formula, with the stage
    they name and whether the marketing rules ban promoting it."""
    captions = latest_per_key(
        posts.select("id", "scraped_at", "export_id", "pos", "ownerUsername", _formula_stages(F.col("caption")).alias("stages")),
        ["id"], latest_record_order(),
    ).select(F.lit("posts").alias("source"), F.col("id").alias("item_id"), F.col("ownerUsername").alias("owner"), "stages")
    texts = hits.select(
        "source", F.col("result_id").cast("string").alias("item_id"), F.col("brand").alias("owner"),
        _formula_stages(F.col("text")).alias("stages"),
    )
    status = (
        F.when(F.size("stages") == 0, F.lit("unclear"))
        .when(F.arrays_overlap("stages", F.array(*[F.lit(s) for s in BANNED_STAGES])), F.lit("banned"))
        .otherwise(F.lit("allowed"))
    )
    return captions.unionByName(texts).filter(F.col("stages").isNotNull()).withColumn("status", status)


def brand_key_terms(hits: DataFrame, k: int = KEY_TERMS) -> DataFrame:
    """Per brand the `k` words whose share of its hits is furthest above their
    share of all other brands' hits. A word counts once per hit."""
    words = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(WORD_PATTERN), F.lit(0)), F.lower))
    keys = ["source", "query_id", "pos", "result_id", "brand"]
    used = _stored_once(hits.select(*keys, words.alias("_words"))).select("brand", F.explode("_words").alias("word"))
    per_brand = used.groupBy("brand", "word").agg(F.count(F.lit(1)).alias("hits"))
    everywhere = per_brand.groupBy("word").agg(F.sum("hits").alias("_everywhere"))
    sizes = _stored_once(hits.select(*keys)).groupBy("brand").agg(F.count(F.lit(1)).alias("_size"))
    sizes = sizes.withColumn("_total", F.sum("_size").over(Window.partitionBy()))  # one row per brand
    others = F.col("_total") - F.col("_size")
    share_elsewhere = F.when(others > 0, (F.col("_everywhere") - F.col("hits")) / others).otherwise(F.lit(0.0))
    scored = (
        per_brand.join(everywhere, "word").join(sizes, "brand")
        .select("brand", "word", "hits", (F.col("hits") / F.col("_size") - share_elsewhere).alias("lead"))
    )
    return top_k(scored, ["brand"], [F.col("lead").desc(), F.col("word").asc()], k).select("brand", "rank", "word", "hits", "lead")


# Reference SQL (DuckDB).
_WEB_HITS_SQL = """
WITH hits AS (
  SELECT 's' AS source, * FROM search_results QUALIFY row_number() OVER (PARTITION BY query_id, pos ORDER BY result_id) = 1
  UNION ALL BY NAME
  SELECT 'p' AS source, * FROM partner_results QUALIFY row_number() OVER (PARTITION BY query_id, pos ORDER BY result_id) = 1
)"""

_LABEL_TESTS = ", ".join(
    "CASE WHEN bool_or({}) THEN '{}' END".format(" OR ".join(f"contains(lower(text), '{w}')" for w in words), label)
    for label, words in CONTENT_FORMAT_RULES
)

INFLUENCER_DIRECTORY_SQL = _WEB_HITS_SQL + rf""",
named AS (
  SELECT brand, fetched_at, text, unnest(list_distinct(regexp_extract_all(text,
    '(?i:{"|".join(ROLE_WORDS)})[\s\x{{85}}\x{{a0}}]+(\p{{Lu}}\p{{L}}+(?: \p{{Lu}}\p{{L}}+)?)', 1))) AS name
  FROM hits)
SELECT name, count(*) AS hits, count(DISTINCT brand) AS brands, list_sort(list(DISTINCT brand)) AS brand_list,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       list_filter([{_LABEL_TESTS}], lambda x: x IS NOT NULL) AS content_types
FROM named GROUP BY name"""

BRAND_KEY_TERMS_SQL = "WITH " + UNIQUE_HITS_SQL + r""",
size AS (SELECT brand, count(*) AS size, sum(count(*)) OVER () AS total FROM hits GROUP BY brand),
used AS (SELECT result_id, brand, lower(unnest(regexp_extract_all(text, '\p{L}{4,}'))) AS word FROM hits),
n AS (SELECT brand, word, count(DISTINCT result_id) AS hits FROM used GROUP BY ALL),
scored AS (
  SELECT brand, word, hits,
         hits / size - CASE WHEN total > size THEN (sum(hits) OVER (PARTITION BY word) - hits) / (total - size) ELSE 0 END AS lead
  FROM n JOIN size USING (brand))
SELECT brand, CAST(row_number() OVER (PARTITION BY brand ORDER BY lead DESC, word) AS INTEGER) AS rank, word, hits, lead
FROM scored QUALIFY rank <= 20"""
