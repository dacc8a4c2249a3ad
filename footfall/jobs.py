"""The jobs that ``footfall run`` offers, by name.

A job takes a session, a folder of tables and optional parameters, and returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from footfall.plans.behaviour import addresses, identity, journeys, products, visits
from footfall.plans.decoding import events, messages
from footfall.plans.estimates import audiences
from footfall.plans.estimates import feed as feed_estimates
from footfall.plans.exports import database, flat, plain_tables
from footfall.plans.loading import dimensions, facts, restating, star
from footfall.plans.models import (
    cart_prediction,
    forecast,
    recommendations,
    robots,
    segments,
)
from footfall.plans.quality import audits, constraints, feed
from footfall.plans.reports import daily_views, dashboard, rankings, traffic
from footfall.streaming import (
    cart_matches,
    clean_events,
    country_windows,
    event_archive,
    ingest_monitor,
    product_hours,
)
from footfall.streaming import star as star_stream
from footfall.streaming import visits as live_visits

Job = Callable[..., DataFrame]

DECODING = (
    messages.parse_events,
    events.dedupe_events,
    events.extract_domain,
    events.country_from_domain,
    events.parse_local_time,
    events.classify_user_agents,
    events.classify_agents_full_catalog,
    events.enrich_events,
)
LOADING = (
    star.initial_star_load,
    star.incremental_star_load,
    star.quarantine_messages,
    dimensions.merge_dim_date,
    dimensions.merge_dim_product,
    dimensions.merge_dim_store,
    dimensions.merge_dim_referrer,
    dimensions.merge_dim_device,
    dimensions.merge_dim_location,
    dimensions.assign_surrogate_keys,
    facts.resolve_fact_keys,
    facts.merge_fact,
    restating.anonymize_old_addresses,
)
BACKFILLS = (
    star_stream.stream_star_load,
    star_stream.stream_live_dashboard,
    star_stream.stream_star_to_database,
    event_archive.stream_event_archive,
    clean_events.stream_dedupe_events,
    product_hours.stream_hourly_product_views,
    country_windows.stream_sliding_country_views,
    live_visits.stream_visit_sessions,
    cart_matches.stream_view_to_cart,
    ingest_monitor.stream_ingest_monitor,
)
REPORTS = (
    dashboard.dashboard_refresh,
    dashboard.dashboard_for_latest_day,
    dashboard.report_total_events,
    dashboard.report_top_products,
    dashboard.report_top_countries,
    dashboard.report_top_referrers,
    dashboard.report_stores_by_country,
    dashboard.report_hourly_views,
    dashboard.report_browser_os,
    rankings.daily_leaderboards,
    rankings.top_stores_every_country,
    rankings.hourly_views_every_product,
    rankings.product_view_ranking,
    rankings.trending_products,
    daily_views.upsert_daily_product_views,
    traffic.calendar_rollup,
    traffic.traffic_cube,
    traffic.hourly_traffic_spikes,
    traffic.traffic_source_mix,
    traffic.country_misattribution,
)
QUALITY = (
    constraints.check_unique,
    constraints.check_not_null,
    constraints.check_foreign_keys,
    audits.check_derived_columns,
    audits.dimension_usage,
    audits.agent_rule_usage,
    feed.reconcile_load,
    feed.offset_gaps,
    feed.redelivery_conflicts,
    feed.payload_schema_drift,
)
EXPORTS = (
    flat.flat_view_export,
    plain_tables.publish_plain_tables,
    database.export_star_to_database,
)
BEHAVIOUR = (
    visits.visit_sessions,
    visits.purchase_funnel,
    visits.abandoned_carts,
    visits.weekly_retention,
    journeys.checkout_attribution,
    journeys.navigation_roots,
    products.option_popularity,
    products.co_viewed_products,
    products.product_centrality,
    identity.visitor_identity_groups,
    addresses.location_history,
    addresses.burst_addresses,
)
ESTIMATES = (
    audiences.approx_product_reach,
    audiences.approx_weekly_visitors,
    audiences.approx_store_overlap,
    feed_estimates.approx_heavy_hitters,
    feed_estimates.approx_arrival_delay,
)
MODELS = (
    recommendations.recommend_products,
    cart_prediction.predict_cart_add,
    forecast.forecast_hourly_views,
    segments.segment_visitors,
    robots.detect_robot_traffic,
)

JOBS: dict[str, Job] = {
    job.__name__: job
    for group in (
        DECODING,
        LOADING,
        BACKFILLS,
        REPORTS,
        QUALITY,
        EXPORTS,
        BEHAVIOUR,
        ESTIMATES,
        MODELS,
    )
    for job in group
}
