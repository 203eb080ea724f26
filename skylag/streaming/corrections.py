"""Streaming jobs in which a flight's latest report supersedes its earlier ones."""

import io
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    pmod,
    try_divide,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState

from skylag.functions.parsing import parse_delay
from skylag.functions.times import utc_ntz_to_instant
from skylag.operators.messages import parse_flight_reports
from skylag.operators.ranking import CARRIER, with_ranks
from skylag.schema import FLIGHT_KEY, MESSAGE_ORDER
from skylag.session import add_package_to_worker_path
from skylag.sinks.tables import BatchId, KeyedTable, Table
from skylag.sources.tables import stream_table
from skylag.streaming.job import UpdatingJob

_REPORT_ID_SCHEMA = (
    "flight_date string, unique_carrier string, flight_num string, origin string, "
    "appended_at timestamp_ntz, message_id bigint"
)


class LatestFlightState(UpdatingJob):
    """Maintains the latest report and the report count for each flight.

    The keyed table selects the latest report and sums the counts, so the stream is stateless and
    the cost of a batch does not depend on the number of flights already stored.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.table = KeyedTable(
            spark,
            f"{self.folder}/table",
            f"{_REPORT_ID_SCHEMA}, dest string, dep_delay double, arr_delay double, message_count bigint",
            FLIGHT_KEY,
            newest_by=MESSAGE_ORDER,
            totals=["message_count"],
        )

    def transform(self, source: DataFrame) -> DataFrame:
        delays = {name: parse_delay(col(name)) for name in ("dep_delay", "arr_delay")}
        reports = parse_flight_reports(source, ["dest", *delays])
        return reports.withColumns({**delays, "message_count": lit(1)})

    def write(self, rows: DataFrame, batch: BatchId) -> None:
        self.table.upsert(rows, batch)

    def result(self) -> DataFrame:
        return self.table.read().drop("appended_at")


# Schema of a report in the state store. Omits the flight date, which is part of the state key.
_STATE_ARROW_SCHEMA = pa.schema(
    {
        "unique_carrier": pa.string(),
        "flight_num": pa.string(),
        "origin": pa.string(),
        "appended_at": pa.int64(),
        "message_id": pa.int64(),
        "arr_delay": pa.float64(),
    }
)
_COUNT_KEY = ["unique_carrier", "arr_delay"]
_COUNT_SCHEMA = "unique_carrier string, arr_delay double, flights bigint"


def _get_latest_reports(reports: pa.Table) -> pa.Table:
    """Return the latest report for each flight."""
    sorted_reports = reports.sort_by([(name, "ascending") for name in MESSAGE_ORDER])
    indexed_reports = sorted_reports.append_column(
        "row", pa.array(np.arange(sorted_reports.num_rows))
    )
    key_columns = [name for name in FLIGHT_KEY if name in reports.column_names]
    latest_indices = indexed_reports.group_by(key_columns, use_threads=False).aggregate(
        [("row", "max")]
    )
    return sorted_reports.take(latest_indices["row_max"])


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep each flight's latest report per Arrow batch to avoid shuffling hot-key duplicates."""
    for batch in batches:
        yield from _get_latest_reports(pa.table(batch)).to_batches()


def _revise(
    _: tuple, arrived: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Upsert reports into a bucket's state and yield flight count deltas per carrier and delay."""
    previous_reports = (
        pa.ipc.open_stream(state.get[0]).read_all()
        if state.exists
        else _STATE_ARROW_SCHEMA.empty_table()
    )
    latest_reports = previous_reports
    for reports in arrived:
        columns = [
            pa.array(reports[field.name], field.type) for field in _STATE_ARROW_SCHEMA
        ]
        latest_reports = _get_latest_reports(
            pa.concat_tables(
                [latest_reports, pa.table(columns, schema=_STATE_ARROW_SCHEMA)]
            )
        )
    buffer = io.BytesIO()
    with pa.ipc.new_stream(buffer, _STATE_ARROW_SCHEMA) as writer:
        writer.write_table(latest_reports)
    state.update((buffer.getvalue(),))

    signs = pa.array(
        np.repeat([-1, 1], [previous_reports.num_rows, latest_reports.num_rows])
    )
    signed_reports = pa.concat_tables([previous_reports, latest_reports]).append_column(
        "sign", signs
    )
    deltas = signed_reports.group_by(_COUNT_KEY, use_threads=False).aggregate(
        [("sign", "sum")]
    )
    # Cast to object: Spark pads these frames with untyped rows, which triggers a pandas warning
    # for typed columns.
    yield deltas.rename_columns({"sign_sum": "flights"}).to_pandas().astype(object)


class CorrectedCarrierRanking(UpdatingJob):
    """Ranks carriers using only the latest report for each flight.

    The streaming state hashes these reports into `num_buckets` buckets per flight date. The bucket
    count is fixed on the first run and defaults to one per four cores. A batch updates only the
    buckets that contain its flights. Means are computed from flight counts per carrier and delay,
    so retracting a delay is exact regardless of its magnitude.
    """

    output_mode = "update"
    state = "large"

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        num_buckets: int | None = None,
    ):
        super().__init__(spark, folder)
        self.lots = num_buckets or math.ceil(spark.sparkContext.defaultParallelism / 4)
        self.tallies = Table(spark, f"{self.folder}/tallies", _COUNT_SCHEMA)
        self.board = Table(
            spark,
            f"{self.folder}/board",
            "place int, unique_carrier string, flight_count bigint, avg_delay double",
        )

    def transform(self, source: DataFrame) -> DataFrame:
        add_package_to_worker_path(self.spark)
        reports = parse_flight_reports(source, ["arr_delay"]).withColumns(
            {
                "arr_delay": parse_delay(col("arr_delay")),
                "appended_at": unix_micros(utc_ntz_to_instant(col("appended_at"))),
                "lot": pmod(
                    xxhash64(*FLIGHT_KEY), self.remember("lots", lambda: self.lots)
                ),
            }
        )
        return (
            reports.mapInArrow(_deduplicate_within_batches, reports.schema)
            .groupBy("flight_date", "lot")
            .applyInPandasWithState(
                _revise, _COUNT_SCHEMA, "winners binary", "update", "NoTimeout"
            )
        )

    def write(self, rows: DataFrame, batch: BatchId) -> None:
        flight_count = col("flights")
        delay = col("arr_delay")
        counts_and_deltas = self.tallies.read().union(rows)
        updated_counts = counts_and_deltas.groupBy(*_COUNT_KEY).agg(
            F.sum(flight_count).alias("flights")
        )
        self.tallies.replace(updated_counts.where(flight_count > 0), batch)
        weighted_mean = try_divide(
            F.sum(delay * flight_count), F.sum(when(delay.isNotNull(), flight_count))
        )
        carrier_means = (
            self.tallies.read()
            .groupBy("unique_carrier")
            .agg(
                F.sum(flight_count).alias("flight_count"),
                weighted_mean.alias("avg_delay"),
            )
        )
        self.board.replace(
            with_ranks(carrier_means, [], CARRIER.ranked, CARRIER.places), batch
        )

    def result(self) -> DataFrame:
        return self.board.read()


def stream_latest_flight_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest report for each flight as corrections and duplicates arrive."""
    messages = stream_table(spark, data_dir, "flight_messages")
    return LatestFlightState(spark, output_dir).drain(messages).result()


def stream_corrected_carrier_ranking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the carrier ranking using only the latest report for each flight."""
    messages = stream_table(spark, data_dir, "flight_messages")
    return CorrectedCarrierRanking(spark, output_dir).drain(messages).result()
