"""Check that batch jobs match their reference SQL on every dataset."""

import pytest

from skylag.plans import (
    airports,
    airports_sql,
    feeds,
    feeds_sql,
    ingest,
    ingest_sql,
    itineraries,
    itineraries_sql,
    network,
    network_sql,
    put_log,
    put_log_sql,
    quality,
    quality_sql,
    rankings,
    rankings_sql,
    reliability,
    reliability_sql,
    repairs,
    repairs_sql,
    stores,
    stores_sql,
    tokens,
    tokens_sql,
    trends,
    trends_sql,
)
from tests.compare import assert_matches_sql

REFERENCE_SQL = {
    airports.airport_disruption_spells: airports_sql.AIRPORT_DISRUPTION_SPELLS,
    airports.airport_departure_backlog: airports_sql.AIRPORT_DEPARTURE_BACKLOG,
    airports.missed_connection_risk: airports_sql.MISSED_CONNECTION_RISK,
    feeds.export_file_profile: feeds_sql.EXPORT_FILE_PROFILE,
    feeds.message_member_drift: feeds_sql.MESSAGE_MEMBER_DRIFT,
    feeds.correction_impact: feeds_sql.CORRECTION_IMPACT,
    feeds.shard_delivery_health: feeds_sql.SHARD_DELIVERY_HEALTH,
    ingest.typed_flights: ingest_sql.TYPED_FLIGHTS,
    ingest.decode_flight_messages: ingest_sql.DECODE_FLIGHT_MESSAGES,
    ingest.replay_flights_to_topic: ingest_sql.REPLAY_FLIGHTS_TO_TOPIC,
    ingest.merge_flight_history: ingest_sql.MERGE_FLIGHT_HISTORY,
    ingest.unpublished_lines: ingest_sql.UNPUBLISHED_LINES,
    itineraries.leg_candidates: itineraries_sql.LEG_CANDIDATES,
    itineraries.least_delayed_legs: itineraries_sql.LEAST_DELAYED_LEGS,
    itineraries.two_leg_itineraries: itineraries_sql.TWO_LEG_ITINERARIES,
    itineraries.requested_itineraries: itineraries_sql.REQUESTED_ITINERARIES,
    itineraries.itineraries_by_depart_text: itineraries_sql.ITINERARIES_BY_DEPART_TEXT,
    itineraries.best_via_per_trip: itineraries_sql.BEST_VIA_PER_TRIP,
    itineraries.best_day_per_path: itineraries_sql.BEST_DAY_PER_PATH,
    itineraries.best_round_trips: itineraries_sql.BEST_ROUND_TRIPS,
    itineraries.via_itinerary_totals: itineraries_sql.VIA_ITINERARY_TOTALS,
    itineraries.flexible_stay_itineraries: itineraries_sql.FLEXIBLE_STAY_ITINERARIES,
    itineraries.least_delay_journeys: itineraries_sql.LEAST_DELAY_JOURNEYS,
    itineraries.unserved_demand: itineraries_sql.UNSERVED_DEMAND,
    network.fewest_legs_between_airports: network_sql.FEWEST_LEGS_BETWEEN_AIRPORTS,
    put_log.store_item_history: put_log_sql.STORE_ITEM_HISTORY,
    put_log.store_hot_keys: put_log_sql.STORE_HOT_KEYS,
    put_log.store_expire_versions: put_log_sql.STORE_EXPIRE_VERSIONS,
    quality.flight_field_quality: quality_sql.FLIGHT_FIELD_QUALITY,
    quality.flight_consistency_checks: quality_sql.FLIGHT_CONSISTENCY_CHECKS,
    quality.message_lateness_profile: quality_sql.MESSAGE_LATENESS_PROFILE,
    rankings.weekday_ranking: rankings_sql.WEEKDAY_RANKING,
    rankings.carrier_ranking: rankings_sql.CARRIER_RANKING,
    rankings.best_carriers_per_origin: rankings_sql.BEST_CARRIERS_PER_ORIGIN,
    rankings.best_dests_per_origin: rankings_sql.BEST_DESTS_PER_ORIGIN,
    rankings.best_carriers_per_route: rankings_sql.BEST_CARRIERS_PER_ROUTE,
    rankings.watched_route_rankings: rankings_sql.WATCHED_ROUTE_RANKINGS,
    rankings.origin_hour_delay: rankings_sql.ORIGIN_HOUR_DELAY,
    rankings.airport_traffic_ranking: rankings_sql.AIRPORT_TRAFFIC_RANKING,
    rankings.delay_summary_levels: rankings_sql.DELAY_SUMMARY_LEVELS,
    reliability.carrier_reliability: reliability_sql.CARRIER_RELIABILITY,
    reliability.chronically_late_services: reliability_sql.CHRONICALLY_LATE_SERVICES,
    reliability.route_leader_confidence: reliability_sql.ROUTE_LEADER_CONFIDENCE,
    reliability.rebook_cancelled_flights: reliability_sql.REBOOK_CANCELLED_FLIGHTS,
    repairs.clean_flight_history: repairs_sql.CLEAN_FLIGHT_HISTORY,
    repairs.redrive_quarantined_messages: repairs_sql.REDRIVE_QUARANTINED_MESSAGES,
    stores.store_refresh_keep_stale: stores_sql.STORE_REFRESH_KEEP_STALE,
    stores.store_refresh_replace_scope: stores_sql.STORE_REFRESH_REPLACE_SCOPE,
    stores.itinerary_store_backfill: stores_sql.ITINERARY_STORE_BACKFILL,
    stores.store_apply_puts: stores_sql.STORE_APPLY_PUTS,
    tokens.token_totals: tokens_sql.TOKEN_TOTALS,
    trends.monthly_carrier_places: trends_sql.MONTHLY_CARRIER_PLACES,
    trends.route_adjusted_carrier_delay: trends_sql.ROUTE_ADJUSTED_CARRIER_DELAY,
    trends.trailing_route_delay: trends_sql.TRAILING_ROUTE_DELAY,
}


@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), REFERENCE_SQL[job], data_dir)
