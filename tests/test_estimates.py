"""Check sketch and sample estimates against exact results."""

import math
import statistics
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit

from skylag.operators.sampling import sample_per_group
from skylag.operators.sketches import quantiles, running_distinct_counts
from skylag.plans.common_sql import FLIGHTS, TOKENS, all_not_null
from skylag.plans.estimates import approx_route_delay_quantiles, sampled_carrier_delay
from skylag.plans.tokens import approx_distinct_tokens
from skylag.sources.shards import ShardFolders
from skylag.streaming.records import subscribe
from skylag.streaming.tokens import FrequentTokens, approx_frequent_tokens
from tests.compare import collect_sorted_rows, fetch_sql_rows
from tests.made_up import append_table_file


def group_delays_by(group_cols, data_dir):
    sql = f"SELECT {group_cols}, list(arr) FROM {FLIGHTS} WHERE {all_not_null(f'{group_cols}, arr')} GROUP BY ALL"
    return {tuple(key): delays for *key, delays in fetch_sql_rows(sql, data_dir)}


def assert_frequent_tokens(result_rows, exact_counts, share):
    total = exact_counts.total()
    assert {
        token for token, count in exact_counts.items() if count >= total * share
    } <= {token for token, _, _ in result_rows}
    for token, estimate, reported_total in result_rows:
        assert exact_counts[token] >= total * share / 2
        assert abs(estimate - exact_counts[token]) <= total * share / 2
        assert reported_total == total


def test_quantiles_are_within_rank_error(spark, data_dir):
    delays_by_group = group_delays_by("origin, dest, unique_carrier", data_dir)
    result_rows = approx_route_delay_quantiles(spark, data_dir).collect()
    assert len(result_rows) == len(delays_by_group)
    for row in result_rows:
        delays = delays_by_group[row[:3]]
        assert row.delay_count == len(delays)
        for probability, estimate in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            assert estimate in delays
            assert sum(delay < estimate for delay in delays) <= (
                probability + 0.005
            ) * len(delays)
            assert sum(delay <= estimate for delay in delays) >= (
                probability - 0.005
            ) * len(delays)


def test_sketches_are_accurate_at_high_cardinality(spark):
    df = spark.range(400_000).withColumn("half", col("id") >= 200_000)
    (_, _, lower_p90), (_, _, upper_p90) = collect_sorted_rows(
        quantiles(df, ["half"], "id", {"p90": 0.9})
    )
    assert (lower_p90, upper_p90) == pytest.approx((180_000, 380_000), abs=1000)
    *_, last_row = collect_sorted_rows(running_distinct_counts(df, "half", "id"))
    assert last_row[1:] == pytest.approx((200_000, 200_000, 400_000), rel=0.05)


def test_distinct_token_counts_are_within_five_percent(spark, data_dir):
    sql = f"SELECT date_trunc('hour', arrived_at), list(token) FROM {TOKENS} GROUP BY 1 ORDER BY 1"
    result_rows = collect_sorted_rows(approx_distinct_tokens(spark, data_dir))
    seen_tokens = set()
    for row, (hour, tokens) in zip(
        result_rows, fetch_sql_rows(sql, data_dir), strict=True
    ):
        seen_tokens.update(tokens)
        assert row[:2] == (hour, len(tokens))
        assert row[2:] == pytest.approx((len(set(tokens)), len(seen_tokens)), rel=0.05)


def test_frequent_tokens_are_within_error_bounds(spark, data_dir):
    exact_counts = Counter(
        token for (token,) in fetch_sql_rows(f"SELECT token FROM {TOKENS}", data_dir)
    )
    assert_frequent_tokens(
        collect_sorted_rows(approx_frequent_tokens(spark, data_dir)),
        exact_counts,
        share=0.001,
    )


def test_summary_size_is_bounded_as_token_cardinality_grows(spark, tmp_path):
    exact_counts = Counter()
    for batch_id in range(4):
        tokens = (
            [f"{batch_id}-{n % 150}" for n in range(400)]
            + ["steady"] * 60
            + [f"{batch_id}"] * 90
        )
        exact_counts.update(tokens)
        record = (batch_id, "s", datetime(2009, 3, 1), ",".join(tokens).encode())
        append_table_file(tmp_path, "shard_records", [record])
    job = FrequentTokens(spark, share=0.1)
    job.drain(subscribe(job, ShardFolders(str(tmp_path), {"maxFilesPerTrigger": "1"})))
    assert job.summary.read().count() <= job.counters + 1
    assert_frequent_tokens(collect_sorted_rows(job.result()), exact_counts, job.share)


def test_sample_estimates_mean_delay_per_carrier(spark, data_dir, tmp_path):
    delays_by_carrier = group_delays_by("unique_carrier", data_dir)
    result_rows = collect_sorted_rows(
        sampled_carrier_delay(spark, data_dir, str(tmp_path))
    )
    assert len(result_rows) == len(delays_by_carrier)
    for carrier, population_size, sample_size, estimate in result_rows:
        delays = delays_by_carrier[carrier,]
        assert (population_size, sample_size) == (len(delays), min(len(delays), 1000))
        tolerance = (
            5 * statistics.pstdev(delays) / math.sqrt(sample_size)
            if sample_size < population_size
            else 1e-9
        )
        assert estimate == pytest.approx(statistics.fmean(delays), abs=tolerance)
    sample_df = spark.read.parquet(str(tmp_path / "flights.parquet"))
    assert sample_df.count() == sum(sample_size for _, _, sample_size, _ in result_rows)


def test_sample_is_uniform_and_without_replacement(spark):
    df = spark.range(200_000).withColumn("group", lit("a"))
    sampled_ids = [
        row_id
        for (row_id,) in collect_sorted_rows(
            sample_per_group(df, "group", 2000, seed=3), "id"
        )
    ]
    assert len(set(sampled_ids)) == 2000
    decile_counts = Counter(row_id // 20_000 for row_id in sampled_ids)
    assert all(140 < decile_counts[decile] < 260 for decile in range(10))
