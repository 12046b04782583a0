"""Physical plans: no Python per row, bounded broadcasts, limits before shuffles, pruned scans."""

from __future__ import annotations

import pytest

from tunecast.plans import jobs

READ_ONLY_JOBS = [
    "valid_tracks", "quarantine_summary", "update_changed", "insert_new", "filter_by_tags",
    "filter_by_weather", "filter_by_weather_extended", "recent_tracks", "random_tracks",
    "search_tracks", "query_tracks", "tag_vocabulary_coverage", "slots_to_tags", "tag_summary",
    "chart_rank", "dedupe_chart", "filter_chart", "paginate_chart", "lyrics_chart",
    "dedupe_lyrics_chart", "region_headline", "list_regions", "search_links", "format_chart_metrics",
    "lyrics_page", "classify_weather", "current_weather", "district_weather", "list_districts",
    "condition_hours", "weather_report", "forecast_slot", "ingest_forecast_items",
    "clean_precipitation", "pivot_forecast", "type_forecast", "recommend_by_weather",
    "recommend_with_fallback", "recommendation_service", "recommend_for_district", "search_service",
    "main_page", "ingest_chart_pages", "stage_tracks", "ingest_tag_pages", "tags_to_slots",
    "pick_album_image", "enrich_links", "track_details", "tag_track_details", "stamp_load_time",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(data_dir):
    return str(data_dir / "sf0.001")


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_evaluation(spark, tables, name):
    plan = _plan(getattr(jobs, name)(spark, tables))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert node not in plan, (name, node)


def test_recommendation_limits_before_shuffle_and_broadcasts_bounded_list(spark, tables):
    df = jobs.recommend_by_weather(spark, tables)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "BroadcastHashJoin" in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_chart_is_a_top_k(spark, tables):
    plan = _plan(jobs.chart_rank(spark, tables))
    assert "TakeOrderedAndProject" in plan


def test_scans_read_only_needed_columns(spark, tables):
    df = jobs.search_links(spark, tables)
    plan = _plan(df)
    assert "ReadSchema: struct<region:string,track_name:string,artist_name:string,run_time:timestamp_ntz>" in plan


def test_district_filter_reaches_the_scan(spark, tables):
    plan = _plan(jobs.district_weather(spark, tables))
    assert "PushedFilters: [IsNotNull(level1), IsNotNull(level2), EqualTo(level1," in plan
