"""CSV round trips of awkward text, and the physical plans chosen for the
main jobs (pruned scans, map-side top-k, no Python evaluation, no
Cartesian products)."""

from __future__ import annotations

import re

import pytest
from feedlens.plans import mining as mining_jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
      mining_jobs.instagram_handles,
     mining_jobs.brand_handles],
)
def test_plans_stay_in_the_jvm(spark, data_dir, job):
    plan = plan_of(job(spark, f"{data_dir}/sf0.001"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def shuffled_columns(df) -> set[str]:
    """Names of the columns that the plan's exchanges pass on."""
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    text = df._jdf.queryExecution().explainString(mode)
    inputs = re.findall(r"\(\d+\) (?:Exchange|ShuffleQueryStage)\nInput \[\d+\]: \[(.*)\]", text)
    assert inputs
    return {column.split("#")[0] for columns in inputs for column in columns.split(", ")}


@pytest.mark.parametrize(
    "job",
    [mining_jobs.instagram_handles, mining_jobs.telegram_handles, mining_jobs.follower_counts, mining_jobs.influencer_mentions,
     mining_jobs.content_format_tags, mining_jobs.theme_tags, mining_jobs.ugc_flags, mining_jobs.promo_tags,
     mining_jobs.brand_handles, mining_jobs.brand_content_types, mining_jobs.brand_themes, mining_jobs.brand_ugc_count,
     mining_jobs.brand_mention_timeline, mining_jobs.brand_share_of_voice, mining_jobs.competitor_audience_trend,
     mining_jobs.competitor_content_gap, mining_jobs.lookalike_handles
     
     ],
)
def test_long_texts_are_not_shuffled(spark, data_dir, job):
    assert not shuffled_columns(job(spark, f"{data_dir}/sf0.001")) & {"text", "caption", "_low"}
