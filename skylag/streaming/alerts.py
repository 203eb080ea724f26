"""Daily departure delay alerts per airport, emitted once and never updated."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from skylag.functions.conditions import all_not_null
from skylag.functions.times import calendar_day
from skylag.operators.extremes import get_latest_records
from skylag.schema import FLIGHT_KEY, LATE_THRESHOLD_MINUTES, MESSAGE_ORDER
from skylag.sinks.tables import BatchId, Table
from skylag.sources.topics import Topic
from skylag.streaming.closing import WAIT_DAYS, ClosingJob


class DelayAlerts(ClosingJob):
    """Appends an alert when a daily window closes if at least half an airport's flights left late.

    An alert also requires at least `min_late` late flights. Each flight is deduplicated to its
    latest report within the allowed lateness, and counts only if that has a valid departure delay.
    """

    fields = [*FLIGHT_KEY, "dep_delay"]

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        wait_days: int = WAIT_DAYS,
        min_late: int = 3,
        *,
        topic: Topic | None = None,
    ):
        super().__init__(spark, folder, topic, wait_days)
        self.min_late = min_late
        self.alerts = Table(
            spark,
            f"{self.folder}/alerts",
            "flight_date date, origin string, "
            "flight_count bigint, late_count bigint, max_delay double",
        )
        self.open_reports = Table(
            spark,
            f"{self.folder}/open_reports",
            "flight_date date, unique_carrier string, flight_num string, origin string, "
            "dep_delay double, appended_at timestamp_ntz, message_id bigint",
        )

    def selection(self) -> str:
        return str(self.wait_days)

    def advance(
        self, timely_df: DataFrame, first_open_date: date, batch_id: BatchId
    ) -> None:
        self.open_reports.append(timely_df.where(all_not_null(FLIGHT_KEY)), batch_id)
        reports_df = self.open_reports.read()
        is_closed = col("flight_date") < calendar_day(first_open_date)
        if reports_df.where(is_closed).isEmpty():
            return
        # Write alerts before evicting their reports, so the reports are still there on a replay.
        self.alerts.append(self._bad_days(reports_df.where(is_closed)), batch_id)
        eviction_batch_id = BatchId(f"{batch_id.writer}, closing", batch_id.number)
        self.open_reports.replace(reports_df.where(~is_closed), eviction_batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _bad_days(self, reports_df: DataFrame) -> DataFrame:
        late_count = col("late_count")
        return (
            get_latest_records(reports_df, FLIGHT_KEY, MESSAGE_ORDER)
            .groupBy("flight_date", "origin")
            .agg(
                count("dep_delay").alias("flight_count"),
                count_if(col("dep_delay") >= LATE_THRESHOLD_MINUTES).alias(
                    "late_count"
                ),
                F.max("dep_delay").alias("max_delay"),
            )
            .where(
                (late_count >= self.min_late) & (2 * late_count >= col("flight_count"))
            )
        )


def stream_delay_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, min_late: int = 3
) -> DataFrame:
    """Alert once per airport and date if late departures reach `min_late` and half its flights."""
    return DelayAlerts.over_stored_topic(spark, data_dir, output_dir, min_late=min_late)
