"""Build the ranking service from configuration, such as a TOML file."""

import tomllib
from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace
from typing import Any, Self

from pyspark.sql import SparkSession

from skylag.operators.ranking import Ranking
from skylag.sinks.dynamodb import DynamoMirror, DynamoTableConfig
from skylag.sinks.stores import Mirror
from skylag.sources.shards import ShardConnector
from skylag.sources.topics import Topic, open_topic
from skylag.streaming.rankings import STANDING_RANKINGS, Rankings

Settings = Mapping[str, Any]

_DEFAULT_RANKINGS_BY_NAME = {ranking.name: ranking for ranking in STANDING_RANKINGS}


def read_toml(path: str) -> Settings:
    with open(path, "rb") as file:
        return tomllib.load(file)


def _check_keys(
    section_name: str,
    settings: Settings,
    required: Collection[str] = (),
    optional: Collection[str] = (),
) -> None:
    if missing := [key for key in required if key not in settings]:
        raise ValueError(f"{section_name} lacks {', '.join(missing)}")
    if unknown := [key for key in settings if key not in (*required, *optional)]:
        raise ValueError(f"{section_name} has no setting {', '.join(unknown)}")


def _parse_ranking(name: str, settings: Settings) -> Ranking:
    _check_keys(f"ranking {name}", settings, optional=["places", "min_delays", "watch"])
    overrides = {key: value for key, value in settings.items() if key != "watch"}
    ranking = replace(_DEFAULT_RANKINGS_BY_NAME[name], **overrides)
    if settings.get("watch") == "all":
        return replace(ranking, watched=None)
    return ranking.watching(settings["watch"]) if "watch" in settings else ranking


def mirror_from_config(settings: Settings) -> Mirror | None:
    """Build a mirror from the `dynamodb` config section, or return None if it is absent."""
    if "dynamodb" not in settings:
        return None
    section = settings["dynamodb"]
    _check_keys("dynamodb", section, ["tables"], ["options"])
    tables = {
        store: DynamoTableConfig(**table) for store, table in section["tables"].items()
    }
    return DynamoMirror(tables, section.get("options", {}))


def connector_from_config(settings: Settings) -> ShardConnector | None:
    """Build a connector from the `connector` config section, or return None if it is absent."""
    if "connector" not in settings:
        return None
    _check_keys(
        "connector", settings["connector"], ["format", "columns", "start"], ["options"]
    )
    return ShardConnector(**settings["connector"])


@dataclass(frozen=True)
class RankingService:
    """Configures and runs the rankings job: its source topic, rankings and sinks."""

    topic: Topic
    folder: str
    rankings: tuple[Ranking, ...] = STANDING_RANKINGS
    drop_stale: bool = False
    interval: str | None = None
    mirror: Mirror | None = None

    @classmethod
    def from_settings(cls, settings: Settings) -> Self:
        optional = ["topic_options", "rankings", "drop_stale", "interval", "dynamodb"]
        _check_keys("the configuration", settings, ["topic", "folder"], optional)
        ranking_configs = settings.get("rankings") or {
            name: {} for name in _DEFAULT_RANKINGS_BY_NAME
        }
        _check_keys("rankings", ranking_configs, optional=_DEFAULT_RANKINGS_BY_NAME)
        return cls(
            topic=open_topic(settings["topic"], settings.get("topic_options")),
            folder=settings["folder"],
            rankings=tuple(
                _parse_ranking(name, config) for name, config in ranking_configs.items()
            ),
            drop_stale=settings.get("drop_stale", False),
            interval=settings.get("interval"),
            mirror=mirror_from_config(settings),
        )

    def run(self, spark: SparkSession) -> Rankings:
        """Resume the job and process all pending messages. With `interval`, run indefinitely."""
        job = Rankings(
            spark,
            self.folder,
            self.rankings,
            drop_stale=self.drop_stale,
            mirror=self.mirror,
        )
        job.start(self.topic.stream(spark), self.interval).awaitTermination()
        return job
