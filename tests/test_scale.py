"""Test query plan properties that affect performance on large or skewed data."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, repeat, spark_partition_id, when

from skylag.catalog import discover_table_jobs
from skylag.operators import extremes
from skylag.operators.extremes import filter_to_group_min
from skylag.operators.itineraries import resolve_trip_requests
from skylag.operators.joins import bloom_prefilter, lookup_join, tiled_join
from skylag.operators.legs import SLOT_KEY, DEFAULT_TRIP_RULES, valid_legs
from skylag.plans.itineraries import leg_candidates, least_delayed_legs
from skylag.plans.rankings import best_carriers_per_route, carrier_ranking
from skylag.scratch import BROADCAST_LIMIT_SETTING, materialize
from skylag.session import overridden
from skylag.sources.tables import read_table, stream_table
from skylag.sources.topics import FolderTopic
from skylag.streaming.flights import DistinctMessages
from skylag.streaming.itineraries import ItineraryStore
from skylag.streaming.rankings import Rankings
from tests.compare import (
    assert_matches_sql,
    assert_same_table,
    collect_sorted_rows,
    get_reference_sql,
)
from tests.made_up import append_table_file, flight, create_df, message, write_tables

NO_BROADCASTS = {
    BROADCAST_LIMIT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def sorted_loads(monkeypatch, plan):
    """Record how many rows each task sorts to find the minimum row per group."""
    partition_sizes = []
    original_agg = GroupedData.agg

    def agg_spy(grouped, *exprs):
        result_df = original_agg(grouped, *exprs)
        if plan(result_df).count("SortAggregate") > plan(grouped._df).count(
            "SortAggregate"
        ):
            counts_df = grouped._df.groupBy(spark_partition_id()).count()
            partition_sizes.extend(count for _, count in collect_sorted_rows(counts_df))
        return result_df

    monkeypatch.setattr(GroupedData, "agg", agg_spy)
    return partition_sizes


@pytest.fixture
def busy_route_dir(tmp_path):
    """Write two days of 400 first legs each (ten by the best carrier) and a request for one day."""
    # Synthetic test data.
    flights = [
        flight(
            flight_date=day,
            unique_carrier=f"C{n % 40}",
            flight_num=str(n),
            arr_delay=delay,
        )
        for day in ("2008-03-31", "2008-04-03")
        for n, delay in enumerate([str(minutes) for minutes in range(40)] * 10)
    ]
    request = (1, datetime(2008, 4, 1), "BOS", "ATL", "LAX", date(2008, 4, 3))
    return write_tables(tmp_path, flights=flights, itinerary_requests=[request])


def test_ranking_prunes_columns_and_avoids_global_sort(spark, dirty_dir, plan):
    plan_text = plan(carrier_ranking(spark, dirty_dir))
    assert "ReadSchema: struct<unique_carrier:string,arr_delay:string>" in plan_text
    assert "partial_avg" in plan_text
    assert "TakeOrderedAndProject" in plan_text


def test_top_n_limit_is_applied_before_shuffle(spark, dirty_dir, plan):
    assert "row_number(), 10, Partial" in plan(
        best_carriers_per_route(spark, dirty_dir)
    )


def test_date_filter_is_pushed_down_to_scan(spark, dirty_dir, plan):
    assert "GreaterThanOrEqual(flight_date,2008-01-01)" in plan(
        leg_candidates(spark, dirty_dir)
    )


def test_least_delayed_legs_avoids_shuffling_flights(spark, dirty_dir, plan):
    assert "hashpartitioning" not in plan(least_delayed_legs(spark, dirty_dir))


def test_filters_do_not_duplicate_parsing(spark, dirty_dir, plan):
    plan_text = plan(
        ItineraryStore(spark).transform(read_table(spark, dirty_dir, "flight_messages"))
    )
    assert (plan_text.count("from_json("), plan_text.count("RLIKE(")) == (1, 3)


def test_lookup_is_broadcast_only_within_size_limit(spark, plan):
    lookup = materialize(spark.range(100).withColumn("text", repeat(lit("x"), 1000)))
    assert 100_000 < lookup.size < 120_000
    for limit, strategy in [
        (lookup.size, "BroadcastHashJoin"),
        (lookup.size - 1, "SortMergeJoin"),
    ]:
        with overridden(spark, NO_BROADCASTS | {BROADCAST_LIMIT_SETTING: str(limit)}):
            assert strategy in plan(spark.range(5).join(lookup.lookup, "id"))


@pytest.mark.parametrize(
    "name",
    [
        "flexible_stay_itineraries",
        "merge_flight_history",
        "requested_itineraries",
        "stream_all_itineraries",
        "stream_request_answers",
        "unpublished_lines",
    ],
)
def test_results_do_not_depend_on_broadcasts(spark, dirty_dir, name):
    job = discover_table_jobs()[name]
    with overridden(spark, NO_BROADCASTS):
        assert_matches_sql(job(spark, dirty_dir), get_reference_sql(job), dirty_dir)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_non_broadcast_lookup_join_avoids_skew_on_hot_and_null_keys(spark, how):
    id_col = col("id")
    join_key = when(id_col % 3 == 0, 0).when(id_col % 3 == 1, id_col)
    df = spark.range(60_000, numPartitions=16).withColumn("key", join_key)
    lookup = materialize(
        spark.range(0, 60_000, 2).selectExpr("id AS key", "-id AS value")
    )
    settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.enabled": "false",
    }
    with overridden(spark, NO_BROADCASTS | settings):
        joined_df = lookup_join(df, lookup, ["key"], how)
        partition_sizes = [
            count
            for _, count in collect_sorted_rows(
                joined_df.groupBy(spark_partition_id()).count()
            )
        ]
        assert_same_table(
            joined_df.toArrow(), df.join(lookup.rows, "key", how).toArrow()
        )
    assert max(partition_sizes) < sum(partition_sizes) / 5


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = bloom_prefilter(
        spark.range(200_000), materialize(spark.range(20_000)), ["id"]
    )
    assert filtered_df.where("id < 20000").count() == 20_000
    assert filtered_df.count() < 23_000


def test_input_is_scanned_twice_when_group_minima_exceed_broadcast_limit(spark):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(batch.num_rows)
            yield batch

    df = (
        spark.range(5000)
        .mapInArrow(count_rows, "id bigint")
        .withColumn("key", col("id") % 50)
    )
    with overridden(spark, NO_BROADCASTS):
        assert collect_sorted_rows(filter_to_group_min(df, ["key"], "id")) == [
            (key, key) for key in range(50)
        ]
    assert rows_scanned.value == 2 * 5000


@pytest.mark.parametrize(
    ("name", "days"), [("learn_itinerary_choice", 1), ("stream_request_answers", 2)]
)
def test_only_top_candidate_flights_are_sorted(
    spark, busy_route_dir, sorted_loads, name, days
):
    assert collect_sorted_rows(
        discover_table_jobs()[name](spark, busy_route_dir), "status"
    ) == [("no_second_leg",)]
    assert sum(sorted_loads) == 10 * days


def test_backtest_prunes_sort_input_but_keeps_full_baseline(
    spark, busy_route_dir, sorted_loads
):
    monthly_df = discover_table_jobs()["itinerary_choice_backtest"](
        spark, busy_route_dir
    )
    assert collect_sorted_rows(
        monthly_df, "choice_count", "recommended_delay", "random_delay"
    ) == [(1, 0.0, 19.5)]
    assert sum(sorted_loads) == 10


def test_flight_selection_uses_one_broadcast_at_a_time(
    spark, busy_route_dir, monkeypatch, plan
):
    broadcast_counts = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        broadcast_counts.append(plan(writer._df).count(") BroadcastExchange"))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    discover_table_jobs()["learn_itinerary_choice"](spark, busy_route_dir)
    assert max(broadcast_counts) == 1


@pytest.mark.parametrize("settings", [{}, NO_BROADCASTS])
def test_sort_of_tied_rows_is_balanced_across_tasks(
    spark, monkeypatch, sorted_loads, settings
):
    df = spark.range(6000, numPartitions=1).selectExpr(
        "if(id < 5000, 0, id % 50) AS key",
        "if(id < 5000, 0, id % 7) AS delay",
        "if(id < 5000, 'copy', nullif(string(id % 11), '3')) AS label",
    )
    args = df, ["key"], ["delay", "label"]
    monkeypatch.setattr(extremes, "SORTED_ROWS_PER_TASK", 500)
    with overridden(spark, settings):
        min_rows = extremes.min_row_per_group_large(
            *args, options=F.count("*")
        ).toArrow()
    assert sum(sorted_loads) > 5000 and max(sorted_loads) < 650
    assert_same_table(min_rows, extremes.least(*args, options=F.count("*")).toArrow())


def test_frequently_requested_trip_is_distributed_across_tasks(spark):
    requests_df = spark.range(60_000, numPartitions=16).selectExpr(
        "id AS request_id",
        "'BOS' AS origin",
        "'ATL' AS via",
        "if(id % 3 = 0, 'LAX', string(id)) AS dest",
        "DATE '2008-04-03' AS travel_date",
    )
    legs = materialize(
        valid_legs(create_df(spark, [flight()], "flights")).select(
            *SLOT_KEY, "arr_delay"
        )
    )
    settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.enabled": "false",
    }
    with overridden(spark, NO_BROADCASTS | settings):
        answers_df = resolve_trip_requests(
            requests_df, legs, ["arr_delay"], DEFAULT_TRIP_RULES
        )
        partition_sizes = [
            count
            for _, count in collect_sorted_rows(
                answers_df.groupBy(spark_partition_id()).count()
            )
        ]
    assert (
        sum(partition_sizes) == 60_000
        and max(partition_sizes) < sum(partition_sizes) / 5
    )


def test_rankings_state_has_one_row_per_group(spark, sample_dir):
    large_sample_dir = str(Path(sample_dir).with_name("sf0.1"))
    query = Rankings(spark).start(
        stream_table(spark, large_sample_dir, "flight_messages")
    )
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsTotal < 1000


def test_messages_are_deduplicated_before_state_store(spark, tmp_path):
    append_table_file(tmp_path, "flight_messages", [message(i) for i in range(30_000)])
    job = DistinctMessages(spark)
    query = job.start(FolderTopic(str(tmp_path)).stream(spark))
    query.awaitTermination()
    assert job.result().count() == 1
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        < 10
    )


def test_tiled_join_matches_plain_join_and_distributes_hot_key(spark):
    def create_skewed_df(name, num_hot_rows):
        key = when(col("id") < num_hot_rows, "hot").when(
            col("id") >= 300, f"only {name}"
        )
        cold_key = (col("id") % 50).cast("string")
        columns = {"key": key.otherwise(cold_key), "row_no": col("id"), name: col("id")}
        return spark.range(450).withColumns(columns).drop("id")

    left_df = create_skewed_df("left", 200)
    right_df = create_skewed_df("right", 100)
    with overridden(spark, {"spark.sql.shuffle.partitions": "8"}):
        joined_df = tiled_join(left_df, right_df, ["key"], tile_rows=10)
        partition_sizes = [
            count
            for _, count in collect_sorted_rows(
                joined_df.groupBy(spark_partition_id()).count()
            )
        ]
    assert collect_sorted_rows(joined_df, "left", "right") == collect_sorted_rows(
        left_df.join(right_df, "key"), "left", "right"
    )
    assert max(partition_sizes) < sum(partition_sizes) / 4
