"""Registry of all queries. Each takes `(spark, data_dir)` and returns a DataFrame."""

from tagtide.models.forecasts import forecast_tag_counts, predict_next_board
from tagtide.models.language_routing import route_undetermined_posts
from tagtide.models.manipulators import (
    account_manipulation_scores,
    flag_trend_manipulators,
)
from tagtide.models.personal_boards import personal_tag_boards
from tagtide.models.suggestions import suggest_post_tags
from tagtide.models.synonyms import similar_tags_by_context
from tagtide.models.trend_shapes import cluster_trend_shapes
from tagtide.plans.board_dynamics import (
    board_churn_by_window,
    board_driving_posts,
    board_rank_moves,
    board_stints,
)
from tagtide.plans.board_variants import (
    folded_tag_boards,
    multi_span_boards,
    rising_tag_boards,
    top_tags_by_authors,
    top_tags_by_followers,
    top_tags_with_ties,
)
from tagtide.plans.boards import (
    tag_lang_breakdown,
    top_four_lang_boards,
    top_tags_by_country,
    top_tags_by_lang,
    top_tags_global,
    top_tags_snapshot,
)
from tagtide.plans.campaigns import pasted_tag_campaigns, tag_author_concentration
from tagtide.plans.conversations import reply_thread_tags, tag_adoption_cascades
from tagtide.plans.counts import (
    both_boards,
    hashtag_tokens,
    lang_tag_totals,
    tag_totals,
)
from tagtide.plans.dashboard import (
    board_fixed_rows,
    dashboard_language_coverage,
    lang_display_board,
    latest_global_board,
    replay_sticky_lang_boards,
    sticky_lang_board,
)
from tagtide.plans.feed_health import (
    feed_line_audit,
    feed_notice_report,
    feed_outages,
    idle_stop_point,
    late_post_losses,
    window_activity,
)
from tagtide.plans.history import (
    backfill_board_history,
    board_corrections_after_deletes,
    compact_count_history,
)
from tagtide.plans.languages import (
    distinctive_tags_by_lang,
    language_tag_similarity,
    language_usage_rollup,
    tag_language_spread,
)
from tagtide.plans.merges import merge_hourly_tag_counts, merge_post_archive
from tagtide.plans.messages import (
    report_lines,
    tag_lang_breakdown_json,
    top_tags_by_lang_json,
    top_tags_json,
)
from tagtide.plans.reconciliation import reconcile_board_messages
from tagtide.plans.schema_drift import feed_schema_drift
from tagtide.plans.servers import (
    archive_board_messages,
    dashboard_from_messages,
    relay_job_runs,
    validate_board_messages,
)
from tagtide.plans.sketches import (
    approx_arrival_delay_quantiles,
    approx_tag_audience_overlap,
    approx_tag_reach,
    approx_top_tags_by_lang,
    sampled_hourly_boards,
)
from tagtide.plans.tag_network import (
    frequent_tag_sets,
    related_tags,
    tag_centrality,
    tag_communities,
    tag_topic_groups,
)
from tagtide.plans.trends import tag_bursts, tag_lifecycle
from tagtide.streaming.alerts import stream_leader_changes, stream_quiet_languages
from tagtide.streaming.deletes import stream_quickly_deleted_tags
from tagtide.streaming.deliveries import (
    stream_event_time_boards,
    stream_first_delivery_boards,
)
from tagtide.streaming.life_cycle import (
    idle_stop_cold_restarts,
    stream_boards_through_silence,
    stream_until_idle,
    wall_clock_live_boards,
)
from tagtide.streaming.live_boards import (
    live_dashboard_state,
    live_trend_boards,
    resume_boards_after_stop,
    stream_lang_board_messages,
    stream_lang_report,
    stream_top_tags_messages,
)
from tagtide.streaming.outlets import push_board_messages
from tagtide.streaming.publication_log import stream_publication_log
from tagtide.streaming.raw_feed import ingest_feed_lines, raw_feed_to_boards
from tagtide.streaming.relay import relay_decisions
from tagtide.streaming.stories import stream_evolving_stories
from tagtide.streaming.tag_state import (
    stream_decayed_tag_scores,
    stream_running_tag_totals,
    stream_tag_sessions,
)
from tagtide.streaming.variety import stream_approx_window_variety

__all__ = sorted(name for name, query in globals().items() if callable(query))
