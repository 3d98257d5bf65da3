"""Jobs over the search-result table."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedlens.operators import lookalikes, mining, trends, web_texts
from feedlens.operators.current import current_post_measures
from feedlens.sources import read_brands, read_partner_results, read_posts, read_search_results
from feedlens.session import job


def _facts(spark, tables_dir):
    return mining.mined_hits(read_search_results(spark, tables_dir))


def _web_hits(spark, tables_dir):
    """Stored hits about brands and about their partners."""
    return web_texts.web_hits({
        "search_results": read_search_results(spark, tables_dir), "partner_results": read_partner_results(spark, tables_dir)
    })


def _brand_hits(spark, tables_dir):
    return web_texts.web_hits({"search_results": read_search_results(spark, tables_dir)})


@job
def instagram_handles(spark, tables_dir):
    return _facts(spark, tables_dir).select("result_id", "brand", "instagram")


@job
def telegram_handles(spark, tables_dir):
    return _facts(spark, tables_dir).select("result_id", "brand", "telegram")


@job
def follower_counts(spark, tables_dir):
    return _facts(spark, tables_dir).select("result_id", "brand", "followers")


@job
def influencer_mentions(spark, tables_dir):
    return _facts(spark, tables_dir).select("result_id", "brand", "influencers")


@job
def content_format_tags(spark, tables_dir):
    return _facts(spark, tables_dir).select("result_id", "brand", "content_types")


@job
def theme_tags(spark, tables_dir):
    return _facts(spark, tables_dir).select("result_id", "brand", "key_themes")


@job
def ugc_flags(spark, tables_dir):
    return _facts(spark, tables_dir).select("result_id", "brand", "ugc_mentions")


@job
def promo_tags(spark, tables_dir):
    return _facts(spark, tables_dir).select("result_id", "brand", "promo_mechanics")


@job
def source_profiles(spark, tables_dir):
    return mining.source_profiles(_facts(spark, tables_dir))


@job
def brand_handles(spark, tables_dir):
    return mining.brand_handles(_facts(spark, tables_dir))


@job
def brand_content_types(spark, tables_dir):
    return mining.brand_content_types(_facts(spark, tables_dir))


@job
def brand_themes(spark, tables_dir):
    return mining.brand_themes(_facts(spark, tables_dir))


@job
def brand_ugc_count(spark, tables_dir):
    return mining.brand_ugc_count(_facts(spark, tables_dir))


@job
def brand_mention_timeline(spark, tables_dir):
    return mining.brand_mention_timeline(_facts(spark, tables_dir))


@job
def text_chunks(spark, tables_dir):
    """Every stored search result's text in 10,000-character pieces."""
    return mining.text_chunks(read_search_results(spark, tables_dir).select("result_id", F.col("text")))


@job
def brand_share_of_voice(spark, tables_dir):
    return trends.brand_share_of_voice(_facts(spark, tables_dir), read_brands(spark, tables_dir))


@job
def competitor_audience_trend(spark, tables_dir):
    return trends.competitor_audience_trend(_facts(spark, tables_dir))


@job
def brand_source_domains(spark, tables_dir):
    return mining.brand_source_domains(_facts(spark, tables_dir))


@job
def competitor_content_gap(spark, tables_dir):
    """Search hits about each brand against the current posts of all tracked accounts."""
    return trends.competitor_content_gap(_facts(spark, tables_dir), current_post_measures(read_posts(spark, tables_dir)))


@job
def brand_handle_overlap(spark, tables_dir):
    return mining.brand_handle_overlap(_facts(spark, tables_dir))


@job
def brand_follower_rank(spark, tables_dir):
    return trends.brand_follower_rank(_facts(spark, tables_dir), read_brands(spark, tables_dir))


@job
def audience_figures(spark, tables_dir):
    return web_texts.audience_figures(_web_hits(spark, tables_dir))


@job
def influencer_directory(spark, tables_dir):
    return web_texts.influencer_directory(_web_hits(spark, tables_dir))


@job
def competitor_presence(spark, tables_dir):
    return web_texts.competitor_presence(_brand_hits(spark, tables_dir), read_brands(spark, tables_dir))


@job
def formula_promotion_audit(spark, tables_dir):
    return web_texts.formula_promotion_audit(read_posts(spark, tables_dir), _web_hits(spark, tables_dir))


@job
def brand_key_terms(spark, tables_dir):
    return web_texts.brand_key_terms(_brand_hits(spark, tables_dir))


@job
def lookalike_handles(spark, tables_dir):
    return lookalikes.lookalike_handles(_web_hits(spark, tables_dir), read_brands(spark, tables_dir))
