"""Registry of the named jobs, used by the command line and the test suite.

Every job takes ``(spark, folder)`` where ``folder`` holds one
``NAME.parquet`` per input table, and returns its result as a DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from doorcount.plans import analytics, fetches, footfall, provider, service, stores
from doorcount.streaming import passages as stream_passages
from doorcount.streaming import service as stream_service

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # in-house counters
    "build_hourly_footfall": footfall.hourly_footfall,
    "clean_passages": footfall.clean_passages,
    "unrouted_passages": footfall.unrouted_passages,
    "filter_opening_hours": footfall.filter_opening_hours,
    "count_hourly_visits": footfall.count_hourly_visits,
    "daily_store_footfall": footfall.daily_store_footfall,
    "door_share_of_store": footfall.door_share_of_store,
    "weekday_hour_profile": footfall.weekday_hour_profile,
    "peak_hour_per_door_day": footfall.peak_hour_per_door_day,
    "top_doors_per_store": footfall.top_doors_per_store,
    "week_over_week_store_visits": footfall.week_over_week_store_visits,
    "rolling_7day_door_visits": footfall.rolling_7day_door_visits,
    "late_passage_restatement": footfall.late_passage_restatement,
    # provider readings, faults and profiles
    "load_provider_readings": provider.load_provider_readings,
    "mark_closed_days": provider.mark_closed_days,
    "round_counts": provider.round_counts,
    "complete_hour_grid": provider.complete_hour_grid,
    "correct_undercounts": provider.correct_undercounts,
    "curate_door_readings": provider.curate_door_readings,
    "nest_day_visits": provider.nest_day_visits,
    "outage_runs": provider.outage_runs,
    "reading_completeness": provider.reading_completeness,
    "apply_sensor_faults": provider.apply_sensor_faults,
    "expected_hourly_visits": provider.expected_hourly_visits,
    "flag_sensor_faults": provider.flag_sensor_faults,
    "fit_sensor_profile": provider.fit_sensor_profile,
    "sensor_fault_rates": provider.sensor_fault_rates,
    "audit_sensor_faults": provider.audit_sensor_faults,
    "unlogged_faults": provider.unlogged_faults,
    "refit_profile_until_stable": provider.refit_profile_until_stable,
    "refresh_sensor_profiles": provider.refresh_sensor_profiles,
    "stale_sensor_profiles": provider.stale_sensor_profiles,
    "score_reading_anomalies": provider.score_reading_anomalies,
    "impute_outage_hours": provider.impute_outage_hours,
    "adjusted_daily_visits": provider.adjusted_daily_visits,
    "sensor_health_report": provider.sensor_health_report,
    "reconcile_counter_vs_provider": provider.reconcile_counter_vs_provider,
    # visits service and envelopes
    "parse_open_dates": service.parse_open_dates,
    "attach_sensor_profile": service.attach_sensor_profile,
    "validate_requests": service.validate_requests,
    "serve_visit_requests": service.serve_visit_requests,
    "restated_request_answers": service.restated_request_answers,
    "to_visit_payloads": service.to_visit_payloads,
    "request_status_daily": service.request_status_daily,
    "door_request_demand": service.door_request_demand,
    "read_visit_payloads": service.read_visit_payloads,
    "quarantine_visit_payloads": service.quarantine_visit_payloads,
    "ingest_visit_payloads": service.ingest_visit_payloads,
    "payload_refetch_changes": service.payload_refetch_changes,
    "merge_provider_feeds": service.merge_provider_feeds,
    "publish_day_envelopes": service.publish_day_envelopes,
    "daily_fetch_all_doors": service.daily_fetch_all_doors,
    "catalog_coverage": service.catalog_coverage,
    "plan_payload_refetches": service.plan_payload_refetches,
    "ingest_daily_fetches": fetches.ingest_daily_fetches,
    # whole stores
    "after_hours_incidents": stores.after_hours_incidents,
    "store_visit_anomalies": stores.store_visit_anomalies,
    "store_conversion_baseline": stores.store_conversion_baseline,
    "provider_store_visits": stores.provider_store_visits,
    "receipts_change_drivers": stores.receipts_change_drivers,
    "match_control_stores": stores.match_control_stores,
    "repair_silent_counters": stores.repair_silent_counters,
    "calibrate_provider_doors": stores.calibrate_provider_doors,
    # approximate summaries and models
    "approx_distinct_passages": analytics.approx_distinct_passages,
    "approx_hourly_visit_quantiles": analytics.approx_hourly_visit_quantiles,
    "approx_busiest_slots": analytics.approx_busiest_slots,
    "forecast_hourly_visits": analytics.forecast_hourly_visits,
    "fault_classifier": analytics.fault_classifier,
    "door_profile_clusters": analytics.door_profile_clusters,
    "day_hour_factor_model": analytics.day_hour_factor_model,
    # added reports
    "store_hour_heatmap": footfall.store_hour_heatmap,
    "passage_arrival_lag": footfall.passage_arrival_lag,
    "sensor_fault_episodes": provider.sensor_fault_episodes,
    "suggest_door_aliases": footfall.suggest_door_aliases,
    "door_visit_trend": footfall.door_visit_trend,
    "provider_delivery_sla": provider.provider_delivery_sla,
    # continuous jobs, run to the end of the landed files
    "stream_dedupe_passages": stream_passages.stream_dedupe_passages,
    "stream_hourly_footfall": stream_passages.stream_hourly_footfall,
    "stream_ingest_visit_payloads": stream_service.stream_ingest_visit_payloads,
    "stream_serve_requests": stream_service.stream_serve_requests,
    "stream_request_status_windows": stream_service.stream_request_status_windows,
    "stream_outage_alerts": stream_service.stream_outage_alerts,
}

#: Jobs that keep a table or landing folder up to date: ``(spark, folder, target)``.
WRITERS: dict[str, Callable[..., DataFrame]] = {
    "build_hourly_footfall": footfall.write_hourly_footfall,
    "daily_store_footfall": footfall.write_daily_store_footfall,
    "curate_door_readings": provider.write_curated_door_readings,
    "refresh_sensor_profiles": provider.run_refresh_sensor_profiles,
    "audit_sensor_faults": provider.write_sensor_fault_audit,
    "serve_visit_requests": service.run_serve_visit_requests,
    "publish_day_envelopes": service.write_day_envelopes,
    "daily_fetch_all_doors": service.run_daily_fetch_all_doors,
    "ingest_daily_fetches": fetches.run_ingest_daily_fetches,
    "provider_store_visits": stores.write_provider_store_visits,
    "repair_silent_counters": stores.write_repaired_footfall,
}
