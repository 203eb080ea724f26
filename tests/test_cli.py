"""Tests for the CLI and its configuration, using synthetic input files."""

from datetime import datetime
from pathlib import Path

import pytest

from skylag.cli import main
from skylag.config import (
    RankingService,
    connector_from_config,
    mirror_from_config,
    read_toml,
)
from skylag.plans.common_sql import ALL_FIELDS
from skylag.plans.ingest import read_published_flights
from skylag.plans.rankings_sql import CARRIER_RANKING
from skylag.sinks.stores import Stores
from skylag.sinks.tables import Table
from skylag.sources.topics import FolderTopic, KafkaTopic
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.made_up import VALID_LINE, append_table_file, message

EXAMPLES_DIR = Path(__file__).parent.parent / "examples"


@pytest.fixture
def skylag(spark, capsys):
    """Provide a function that runs a CLI command and returns its stdout with spaces removed."""

    def run_cli(*args):
        main(list(map(str, args)))
        return capsys.readouterr().out.replace(" ", "")

    return run_cli


@pytest.fixture
def export(tmp_path):
    csv_path = tmp_path / "april.csv"
    csv_path.write_text(f"{VALID_LINE.replace('ATL', 'LGA')}\nshort\n")
    return csv_path


def test_list_prints_job_descriptions(skylag):
    assert "runcarrier_ranking\nTheelevencarriers" in skylag("list")


def test_run_saves_result_as_parquet(spark, skylag, dirty_dir, tmp_path):
    skylag("run", "carrier_ranking", dirty_dir, "--save", tmp_path / "result")
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")), CARRIER_RANKING, dirty_dir
    )


@pytest.mark.parametrize(
    "job",
    [
        "store_refresh_keep_stale",
        "store_refresh_replace_scope",
        "itinerary_store_backfill",
    ],
)
def test_store_jobs_are_idempotent(spark, skylag, dirty_dir, tmp_path, job):
    def run_and_collect_items():
        skylag("run", job, dirty_dir, "--folder", tmp_path)
        return collect_sorted_rows(Stores(spark, str(tmp_path / "stores")).items())

    assert run_and_collect_items() == run_and_collect_items() != []


def test_published_export_populates_configured_store(skylag, export, tmp_path):
    topic_dir = tmp_path / "topic"
    job_dir = tmp_path / "job"
    config_path = tmp_path / "rankings.toml"
    config_path.write_text(
        f"topic = '{topic_dir}'\nfolder = '{job_dir}'\n[rankings.origin_dest]\n"
    )
    assert "sent1messages,quarantined1" in skylag(
        "publish", export, topic_dir, tmp_path / "rejects"
    )
    assert "|origin_dest|BOS|1|LGA|7.0|" in skylag("rankings", config_path)
    assert "|BOS-LGA|7.0|" in skylag("get", job_dir, "origin_dest", "BOS-")
    output = skylag("consume", "route-means", topic_dir, tmp_path / "means", "--show")
    assert "|BOS|LGA|Q0|-3.0|1|1|" in output


def test_final_flag_flushes_open_daily_windows(skylag, tmp_path):
    second_leg = {
        "origin": "ATL",
        "dest": "LAX",
        "flight_date": "2008-04-05",
        "crs_dep_time": "1500",
    }
    append_table_file(
        tmp_path / "topic",
        "flight_messages",
        [message(1), message(2, "2008-04-05", **second_leg)],
    )
    command = [
        "consume",
        "timely-itineraries",
        tmp_path / "topic",
        tmp_path / "job",
        "--show",
    ]
    assert "|BOS|ATL|LAX|" not in skylag(*command)
    assert "|BOS|ATL|LAX|" in skylag(*command, "--final")


def test_chain_and_load_read_exports(skylag, export, tmp_path):
    assert "|BOS-LGA-Q0|-3.0|" in skylag(
        "chain", export, tmp_path / "topic", tmp_path / "job"
    )
    assert "loaded1flights,quarantined1" in skylag("load", export, tmp_path / "flights")


def test_replay_publishes_all_flights_to_topic(spark, skylag, dirty_dir, tmp_path):
    skylag("replay", dirty_dir, tmp_path)
    published_df = read_published_flights(spark, FolderTopic(str(tmp_path))).drop(
        "message"
    )
    assert_matches_sql(published_df, f"SELECT {ALL_FIELDS} FROM flights", dirty_dir)


def test_token_application_resumes_from_named_checkpoint(skylag, tmp_path):
    record = (1, "s", datetime(2009, 3, 1), b"a,a")
    command = ["tokens", "counter", "words", tmp_path, "--target", tmp_path, "--show"]
    append_table_file(tmp_path / "words", "shard_records", [record])
    assert "|a|2|" in skylag(*command)
    append_table_file(tmp_path / "words", "shard_records", [record])
    assert "|a|4|" in skylag(*command)
    assert (tmp_path / "counter" / "checkpoint").is_dir()
    assert "|a,a|" in skylag(
        "shards", "raw-archive", "words", tmp_path, tmp_path / "raw", "--show"
    )


def test_unused_lists_old_table_versions_without_deleting_them(spark, skylag, tmp_path):
    for _ in range(2):
        Table(spark, str(tmp_path), "id bigint").replace(spark.range(1))
    assert skylag("unused", tmp_path) == f"{tmp_path}/table_version=1\n"
    assert (tmp_path / "table_version=1").is_dir()


def test_rejects_missing_arguments(capsys):
    with pytest.raises(SystemExit):
        main(["tokens", "counter", "words"])
    assert "required: location" in capsys.readouterr().err


def test_example_configs_are_valid():
    service = RankingService.from_settings(read_toml(EXAMPLES_DIR / "rankings.toml"))
    watched_scopes = {ranking.name: ranking.watched for ranking in service.rankings}
    assert isinstance(service.topic, KafkaTopic)
    assert watched_scopes["origin_dest"] is None
    assert watched_scopes["route_carrier"] == (("LGA", "BOS"), ("BOS", "LGA"))
    connections = read_toml(EXAMPLES_DIR / "connections.toml")
    assert connector_from_config(connections).columns["payload"] == "data"
    assert mirror_from_config(connections).tables["token"].key == "item_key"


@pytest.mark.parametrize(
    ("settings", "complaint"),
    [
        ({}, "lacks folder"),
        ({"folder": "f", "intervall": "1 hour"}, "no setting intervall"),
        ({"folder": "f", "rankings": {"month": {}}}, "no setting month"),
        (
            {"folder": "f", "rankings": {"route_carrier": {"watch": ["BOS"]}}},
            "scopes of",
        ),
    ],
)
def test_rejects_invalid_config(settings, complaint):
    with pytest.raises(ValueError, match=complaint):
        RankingService.from_settings({"topic": "t"} | settings)
