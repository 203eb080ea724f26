from skylag.llm.positions import with_positions
from skylag.llm.tasks import map_groups
from skylag.session import overridden
from tests.compare import collect_sorted_rows


def test_groups_are_not_split_across_arrow_batches(spark):
    def compute_group_sizes(batch, groups):
        keys = batch["key"].to_pylist()
        yield [keys[group.start] for group in groups], [
            len(keys[group]) for group in groups
        ]

    df = spark.range(400).selectExpr("bigint(sqrt(id)) AS key")
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        actual = collect_sorted_rows(
            map_groups(df, "key", compute_group_sizes, "key bigint, size bigint")
        )
    assert actual == [(key, 2 * key + 1) for key in range(20)]


def test_positions_are_contiguous_and_follow_row_order(spark):
    df = spark.range(100, numPartitions=10).where(
        "id % 3 = 0 AND id NOT BETWEEN 20 AND 59"
    )
    indexed_df, row_count = with_positions(df)
    assert [position for _, position in collect_sorted_rows(indexed_df)] == list(
        range(row_count)
    )
    assert row_count == df.count()
