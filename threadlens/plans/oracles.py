"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state, keyed by job name.

The statements live beside each job's code; this module only collects them."""

from __future__ import annotations

from threadlens.plans import approximate as _x
from threadlens.plans import discovery as _d
from threadlens.plans import ingest as _i
from threadlens.plans import sentiment_reports as _s

ORACLE_SQL: dict[str, str] = {
    "comment_sentiment_labels": _s.COMMENT_LABELS_SQL,
    "community_sentiment_counts": _s.COMMUNITY_SENTIMENT_COUNTS_SQL,
    "daily_community_sentiment": _s.DAILY_COMMUNITY_SENTIMENT_SQL,
    "post_sentiment_labels": _s.POST_SENTIMENT_LABELS_SQL,
    "post_topic_categories": _s.POST_TOPIC_CATEGORIES_SQL,
    "post_sentiment_summary": _s.POST_SENTIMENT_SUMMARY_SQL,
    "category_sentiment": _s.CATEGORY_SENTIMENT_SQL,
    "submitter_sentiment": _s.SUBMITTER_SENTIMENT_SQL,
    "community_engagement_report": _s.ENGAGEMENT_REPORT_SQL,
    "communities_min_subscribers": _d.MIN_SUBSCRIBERS_SQL,
    "quality_communities": _d.QUALITY_COMMUNITIES_SQL,
    "community_categories": _d.COMMUNITY_CATEGORIES_SQL,
    "name_search_candidates": _d.NAME_SEARCH_SQL,
    "text_search_candidates": _d.TEXT_SEARCH_SQL,
    "search_with_fallback": _d.SEARCH_WITH_FALLBACK_SQL,
    "topic_community_scores": _d.TOPIC_COMMUNITY_SCORES_SQL,
    "category_buckets": _d.CATEGORY_BUCKETS_SQL,
    "discover_topic_communities": _d.DISCOVER_SQL,
    "names_by_category": _d.NAMES_BY_CATEGORY_SQL,
    "write_topic_manifests": _d.TOPIC_MANIFESTS_SQL,
    "community_activity_scores": _d.ACTIVITY_SCORES_SQL,
    "recent_post_gaps": _d.RECENT_POST_GAPS_SQL,
    "active_quality_communities": _d.ACTIVE_QUALITY_SQL,
    "quarantine_bad_thread_docs": _i.QUARANTINE_SQL,
    "community_commenter_overlap": _x.COMMENTER_OVERLAP_SQL,
    "similar_communities": _x.SIMILAR_COMMUNITIES_SQL,
    "export_thread_lines": _i.THREAD_LINES_SQL,
    "export_thread_files": _i.THREAD_FILES_SQL,
    "upsert_posts_by_id": _i.UPSERT_POSTS_SQL,
    "upsert_comments_by_id": _i.UPSERT_COMMENTS_SQL,
    "write_posts_by_day": _i.POSTS_BY_DAY_SQL,
}
