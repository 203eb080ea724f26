"""Daily window jobs that buffer a flight date's messages, finalize it once, and evict its state."""

from abc import abstractmethod
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, when

from skylag.functions.times import calendar_day
from skylag.operators.fields import parse_flights
from skylag.operators.messages import decode_flights
from skylag.scratch import compact_partitions, materialize
from skylag.sinks.retention import OwnedFileTracker
from skylag.sinks.tables import BatchId, Table
from skylag.sources.tables import get_table_path
from skylag.sources.topics import MESSAGE_SCHEMA, FolderTopic, Topic
from skylag.streaming.job import UpdatingJob

WAIT_DAYS = 2

# An idle partition holds back the watermark until the others are this many days ahead.
ALLOWED_LATENESS_DAYS = 1

_END_OF_INPUT = BatchId("end of input", 0)


def _subtract_days(day: date, days: int) -> date:
    return day - min(timedelta(days), day - date.min)


@dataclass(frozen=True)
class _ReadProgress:
    """Read progress of a topic, tracked by append date.

    `frontier` is the watermark: all messages appended before it have been read. From that date on,
    `read` holds the message count per day and `reached` holds the latest date per partition.
    """

    frontier: date = date.min
    read: Counter[date] = field(default_factory=Counter)
    reached: dict[int, date] = field(default_factory=dict)

    def including(self, messages: DataFrame) -> Self:
        """Return the progress after a batch. Collects one row per day and one per partition."""
        append_dates = messages.select(
            "partition_no", col("appended_at").cast("date").alias("day")
        )
        latest_by_partition = dict(self.reached)
        for partition, day in (
            append_dates.groupBy("partition_no").agg(F.max("day")).collect()
        ):
            latest_by_partition[partition] = max(
                day, latest_by_partition.get(partition, day)
            )
        counts = Counter(dict(append_dates.groupBy("day").count().collect()))
        return type(self)(self.frontier, self.read + counts, latest_by_partition)

    def as_json(self, watermark: date) -> dict[str, Any]:
        """Serialize the progress with a new `watermark`, dropping entries before it."""
        return {
            "frontier": str(watermark),
            "read": {
                str(day): count for day, count in self.read.items() if day >= watermark
            },
            "reached": {
                part: str(day) for part, day in self.reached.items() if day >= watermark
            },
        }

    @classmethod
    def from_json(cls, data: dict[str, Any]) -> Self:
        return cls(
            date.fromisoformat(data["frontier"]),
            Counter(
                {date.fromisoformat(day): count for day, count in data["read"].items()}
            ),
            {
                int(part): date.fromisoformat(day)
                for part, day in data["reached"].items()
            },
        )


class ClosingJob(UpdatingJob):
    """Processes messages appended on their flight date or up to `wait_days` later.

    All other messages go to the `set_aside` dead-letter table with a reason. A day closes once the
    partitions have advanced past its window and `topic` has no unread messages in that window, so
    the result is independent of batch size and file order. Without a topic, the job cannot check
    for unread messages, and days close only when `finish` is called.
    """

    # The flight fields required by the job. Must include `flight_date`.
    fields: Sequence[str]

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None,
        topic: Topic | None,
        wait_days: int,
    ):
        super().__init__(spark, folder)
        self.topic = topic
        self.wait_days = wait_days
        self.set_aside = Table(
            spark, f"{self.folder}/aside", f"{MESSAGE_SCHEMA}, reason string"
        )
        self._census: Counter[date] = Counter()
        self._own_notes = OwnedFileTracker(spark)

    @abstractmethod
    def advance(
        self, on_time_messages: DataFrame, first_open_day: date, batch: BatchId
    ) -> None:
        """Process typed messages and close the days before `first_open_day`. Must be idempotent."""

    def transform(self, source: DataFrame) -> DataFrame:
        flights = decode_flights(source, self.fields, keep=source.columns)
        lag_days = datediff(col("appended_at").cast("date"), "flight_date")
        reason = when(lag_days.isNull(), "no_date").when(lag_days < 0, "early")
        return parse_flights(flights, optional=flights.columns).withColumn(
            "reason", reason.when(lag_days > self.wait_days, "late")
        )

    def write(self, rows: DataFrame, batch: BatchId) -> None:
        progress_keys = [
            f"progress/{number}" for number in (batch.number, batch.number + 1)
        ]
        old_progress = _ReadProgress.from_json(
            self.remember(progress_keys[0], lambda: _ReadProgress().as_json(date.min))
        )
        is_day_closed = col("flight_date") < calendar_day(
            self._first_open_day(old_progress)
        )
        reason = coalesce("reason", when(is_day_closed, "day_closed"))
        payload = when(reason.isNotNull(), col("payload"))
        messages = materialize(
            rows.withColumns({"reason": reason, "payload": payload})
        ).rows
        self.set_aside.append(
            compact_partitions(messages.where(col("reason").isNotNull())), batch
        )

        def compute_progress() -> dict[str, Any]:
            progress = old_progress.including(messages)
            return progress.as_json(self._frontier(progress))

        self._own_notes.claim(self._settled_path(progress_keys[1]))
        new_progress = _ReadProgress.from_json(
            self.remember(progress_keys[1], compute_progress)
        )
        self._own_notes.expire([self._settled_path(key) for key in progress_keys])
        self.advance(
            messages.where(col("reason").isNull()),
            self._first_open_day(new_progress),
            batch,
        )

    def finish(self) -> None:
        """Mark the end of input and close all remaining days."""
        empty_df = self.transform(
            self.spark.createDataFrame([], MESSAGE_SCHEMA).limit(0)
        )
        self.set_aside.append(empty_df, _END_OF_INPUT)
        self.advance(empty_df, date.max, _END_OF_INPUT)

    def _first_open_day(self, progress: _ReadProgress) -> date:
        if self.set_aside.holds(_END_OF_INPUT):
            return date.max
        return _subtract_days(progress.frontier, self.wait_days)

    def _frontier(self, progress: _ReadProgress) -> date:
        """Compute the watermark: the earliest append date for which messages may still arrive.

        The topic is recounted only when a day could close and all previously counted messages have
        been read: once for a backlog, and then about once a day.
        """
        latest_dates = progress.reached.values() or [progress.frontier]
        candidate_watermark = max(
            min(latest_dates), _subtract_days(max(latest_dates), ALLOWED_LATENESS_DAYS)
        )
        if self.topic is None or candidate_watermark <= progress.frontier:
            return progress.frontier

        def get_unread_days() -> list[date]:
            return [
                day for day in self._census - progress.read if day >= progress.frontier
            ]

        if not get_unread_days():
            topic_messages = self.topic.read(self.spark, since=progress.frontier)
            counts = topic_messages.groupBy(col("appended_at").cast("date")).count()
            self._census = Counter(dict(counts.collect()))
        return min([candidate_watermark, *get_unread_days()])

    @classmethod
    def over_stored_topic(
        cls, spark: SparkSession, data_dir: str, folder: str | None, **settings: Any
    ) -> DataFrame:
        """Run the job over the entire `flight_messages` table and return the final result."""
        topic = FolderTopic(get_table_path(data_dir, "flight_messages"))
        job = cls(spark, folder, topic=topic, **settings).drain(topic.stream(spark))
        job.finish()
        return job.result()
