"""Test that each streaming job matches its reference SQL on every dataset."""

import pytest

from skylag.streaming import (
    alerts,
    alerts_sql,
    boards,
    boards_sql,
    corrections,
    corrections_sql,
    flights,
    flights_sql,
    itineraries,
    itineraries_sql,
    puts,
    puts_sql,
    rankings,
    rankings_sql,
    records,
    records_sql,
    timely,
    timely_sql,
    tokens,
    tokens_sql,
)
from tests.compare import assert_matches_sql

SQL = {
    alerts.stream_delay_alerts: alerts_sql.STREAM_DELAY_ALERTS,
    boards.stream_route_carrier_means: boards_sql.STREAM_ROUTE_CARRIER_MEANS,
    boards.stream_daily_origin_delay: boards_sql.STREAM_DAILY_ORIGIN_DELAY,
    boards.stream_sliding_carrier_delay: boards_sql.STREAM_SLIDING_CARRIER_DELAY,
    corrections.stream_latest_flight_state: corrections_sql.STREAM_LATEST_FLIGHT_STATE,
    corrections.stream_corrected_carrier_ranking: corrections_sql.STREAM_CORRECTED_CARRIER_RANKING,
    flights.stream_drop_resends: flights_sql.STREAM_DROP_RESENDS,
    itineraries.stream_itinerary_store: itineraries_sql.STREAM_ITINERARY_STORE,
    itineraries.stream_all_itineraries: itineraries_sql.STREAM_ALL_ITINERARIES,
    itineraries.stream_request_answers: itineraries_sql.STREAM_REQUEST_ANSWERS,
    puts.stream_store_puts: puts_sql.STREAM_STORE_PUTS,
    rankings.stream_weekday_ranking: rankings_sql.STREAM_WEEKDAY_RANKING,
    rankings.stream_carrier_ranking: rankings_sql.STREAM_CARRIER_RANKING,
    rankings.stream_origin_carrier_store: rankings_sql.STREAM_ORIGIN_CARRIER_STORE,
    rankings.stream_origin_dest_store: rankings_sql.STREAM_ORIGIN_DEST_STORE,
    rankings.stream_route_carrier_store: rankings_sql.STREAM_ROUTE_CARRIER_STORE,
    rankings.stream_route_store_history: rankings_sql.STREAM_ROUTE_STORE_HISTORY,
    records.stream_raw_archive: records_sql.STREAM_RAW_ARCHIVE,
    timely.stream_timely_itineraries: timely_sql.STREAM_TIMELY_ITINERARIES,
    tokens.stream_token_interval_counts: tokens_sql.STREAM_TOKEN_INTERVAL_COUNTS,
}


@pytest.mark.parametrize("job", SQL)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), SQL[job], data_dir)
