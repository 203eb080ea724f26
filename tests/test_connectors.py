"""Tests for sources and sinks. All hosts, tables and records are synthetic."""

import json
import os
import uuid
from contextlib import nullcontext
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from skylag.plans.ingest import (
    PublishResult,
    load_csv_lines,
    publish_lines,
    read_published_flights,
)
from skylag.sinks.dynamodb import DynamoMirror, DynamoTableConfig
from skylag.sinks.stores import PutLogStores, Stores, ranking_scope
from skylag.sources.exports import read_lines
from skylag.sources.shards import ShardConnector, ShardFolders, open_stream, union_all
from skylag.sources.topics import FolderTopic, KafkaTopic, open_topic
from skylag.streaming.records import ReaderPositions, TextRecords, subscribe
from skylag.streaming.tokens import start_token_store
from tests.compare import collect_sorted_rows
from tests.made_up import VALID_LINE, create_df

NOON = datetime(2009, 3, 1, 12)


def create_export_df(spark, folder, *lines):
    csv_path = folder / "april 100%+.csv"
    csv_path.write_bytes("".join(f"{line}\r\n" for line in lines).encode())
    return read_lines(spark, str(csv_path))


def append_records(spark, path, shards, arrived_at=NOON):
    records_df = create_df(
        spark, [(1, shard, arrived_at, b"a") for shard in shards], "shard_records"
    )
    records_df.write.partitionBy("shard_name").parquet(str(path), mode="append")


def test_every_line_is_published_or_quarantined(spark, tmp_path):
    lines_df = create_export_df(
        spark, tmp_path, VALID_LINE, "", "4,2008", f"{VALID_LINE},more", "," * 11
    )
    topic = FolderTopic(str(tmp_path / "topic"))
    quarantine_path = str(tmp_path / "quarantine")
    assert publish_lines(lines_df, topic, quarantine_path) == PublishResult(
        sent=3, quarantined=2
    )
    assert collect_sorted_rows(read_published_flights(spark, topic), "arr_delay") == [
        ("",),
        ("-3",),
        ("-3",),
    ]
    assert collect_sorted_rows(spark.read.parquet(quarantine_path)) == [
        ("april 100%+.csv", "", "blank"),
        ("april 100%+.csv", "4,2008", "short"),
    ]
    publish_lines(lines_df, topic, quarantine_path)
    assert topic.read(spark).select("message_id").distinct().count() == 6


def test_retried_publish_quarantines_each_line_once(spark, tmp_path):
    lines_df = create_export_df(spark, tmp_path, VALID_LINE, "short")
    quarantine_path = str(tmp_path / "quarantine")
    with pytest.raises(ConnectionError):
        publish_lines(
            lines_df,
            mock.Mock(**{"publish.side_effect": ConnectionError}),
            quarantine_path,
        )
    assert publish_lines(
        lines_df, FolderTopic(f"{tmp_path}/topic"), quarantine_path
    ) == PublishResult(1, 1)
    assert spark.read.parquet(quarantine_path).count() == 1


def test_csv_handles_quoting_and_skips_headers(spark, tmp_path):
    def make_line(carrier):
        return VALID_LINE.replace("Q0", carrier)

    valid_lines = [make_line(carrier) for carrier in ('"a,""b"""', '""', "", " NA")]
    malformed_lines = [make_line(carrier) for carrier in ('"open', 'a"b', '"a"b')]
    lines_df = create_export_df(
        spark,
        tmp_path,
        *valid_lines,
        '"DayOfWeek"' + VALID_LINE[1:],
        "DayOfWeek",
        *malformed_lines,
    )
    load_result = load_csv_lines(lines_df, str(tmp_path / "flights"))
    assert collect_sorted_rows(load_result.accepted, "unique_carrier") == [
        (None,),
        (None,),
        (" NA",),
        ('a,"b"',),
    ]
    reasons = dict(collect_sorted_rows(load_result.quarantined, "line_text", "reason"))
    assert reasons == dict.fromkeys(malformed_lines, "bad_quoting") | {
        "DayOfWeek": "short"
    }


@pytest.mark.parametrize("max_inputs", [1, 3, 8])
def test_existing_and_new_shards_are_read_exactly_once(spark, tmp_path, max_inputs):
    shards = ["", "007", "a,b}", "c*/ü%41", "shard-1"]
    source = ShardFolders(str(tmp_path), max_inputs=max_inputs)
    job = TextRecords(spark)
    append_records(spark, tmp_path, shards)
    assert len(source.inputs(spark, source.shards(spark))) == min(
        max_inputs, len(shards)
    )
    job.drain(subscribe(job, source))
    append_records(spark, tmp_path, ["new", "007"])
    job.drain(subscribe(job, source))
    consumed_shards = [
        name for (name,) in collect_sorted_rows(job.result(), "shard_name")
    ]
    assert consumed_shards == sorted([*shards, "new", "007"])


def test_latest_start_position_persists_across_restarts(spark, tmp_path):
    source = ShardFolders(str(tmp_path))
    job = TextRecords(spark)
    append_records(spark, tmp_path, ["s"], NOON.replace(hour=11))
    job.drain(subscribe(job, source, "latest", now=NOON))
    append_records(spark, tmp_path, ["s"], NOON.replace(hour=11))
    append_records(spark, tmp_path, ["s"], NOON)
    job.drain(subscribe(job, source, "latest", now=NOON.replace(hour=13)))
    assert collect_sorted_rows(job.result(), "arrived_at") == [(NOON,)]


def test_new_record_is_read_despite_old_file_mtime(spark, tmp_path):
    append_records(spark, tmp_path, ["s"], NOON)
    for path in tmp_path.rglob("*.parquet"):
        os.utime(path, (0, 0))
    job = TextRecords(spark)
    job.drain(subscribe(job, ShardFolders(str(tmp_path)), "latest", now=NOON))
    assert collect_sorted_rows(job.result(), "arrived_at") == [(NOON,)]


def test_source_defaults_to_one_input_per_shard(spark, tmp_path):
    source = ShardFolders(str(tmp_path))
    append_records(spark, tmp_path, [f"shard-{i}" for i in range(12)])
    assert len(source.inputs(spark, source.shards(spark))) == 12


def test_running_job_discovers_first_shard(spark, tmp_path):
    job = TextRecords(spark)
    query = job.start(subscribe(job, ShardFolders(str(tmp_path))), "100 milliseconds")
    try:
        append_records(spark, tmp_path, ["first"])
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(job.result()) == [("first", 1, NOON, "a")]


@pytest.mark.parametrize(("start", "minute"), [("earliest", 0), ("latest", 1)])
def test_connector_uses_start_position_and_preserves_long_sequence_numbers(
    spark, start, minute
):
    column_exprs = {
        "sequence_no": "concat(repeat('9', 55), value)",
        "shard_name": "'only'",
        "arrived_at": "timestamp",
        "payload": "concat('a,', value)",
    }
    start_options = {
        "earliest": {"startTimestamp": "0"},
        "latest": {"startTimestamp": "60000"},
    }
    options = {"rowsPerBatch": "{location}"}
    connector = ShardConnector("rate-micro-batch", column_exprs, options, start_options)
    assert open_stream("ticks", "2", connector).options == {"rowsPerBatch": "2"}
    job = TextRecords(spark)
    job.drain(subscribe(job, open_stream("ticks", "2", connector), start))
    expected_first_row = (
        "only",
        "9" * 55 + "0",
        datetime(1970, 1, 1, 0, minute),
        "a,0",
    )
    assert collect_sorted_rows(job.result())[0] == expected_first_row


def test_long_sequence_numbers_are_ordered_numerically(spark):
    sequence_numbers = ["9" * 55, "1" + "0" * 55, "10", "9"]
    schema = "shard_name string, sequence_no string"
    records_df = create_df(
        spark, [("s", sequence_no) for sequence_no in sequence_numbers], schema
    )
    assert collect_sorted_rows(ReaderPositions(spark).transform(records_df)) == [
        ("s", 4, "9", sequence_numbers[1])
    ]


def test_token_job_requires_persistent_directory():
    with pytest.raises(ValueError, match="lasting folder"):
        start_token_store(SimpleNamespace(conf={}), "counter", "stream", "location")


def test_rejects_invalid_arguments(spark):
    with pytest.raises(ValueError, match="missing arguments: application, location"):
        start_token_store(spark, "", "stream", "")
    with pytest.raises(ValueError, match="start must be"):
        subscribe(TextRecords(spark), ShardFolders("unused"), "yesterday")
    with pytest.raises(ValueError, match="lack start.latest"):
        subscribe(TextRecords(spark), ShardConnector("rate", {}), "latest")
    with pytest.raises(ValueError, match="no input"):
        union_all([])
    with pytest.raises(ValueError, match="kafka://servers/topic"):
        open_topic("kafka://a.invalid:9092")


def test_kafka_topic_is_read_from_earliest_offset(spark):
    topic = open_topic(
        "kafka://a.invalid:1,b.invalid:2/flights", {"minPartitions": "9"}
    )
    mock_spark = mock.Mock()
    mock_spark.sparkContext.defaultParallelism = 2
    mock_spark.readStream.load.return_value = spark.createDataFrame(
        [(1, 5, NOON.replace(tzinfo=UTC), b"{}")],
        "partition int, offset bigint, timestamp timestamp, value binary",
    )
    assert collect_sorted_rows(topic.stream(mock_spark)) == [
        ((1 << KafkaTopic.OFFSET_BITS) + 5, 1, NOON, b"{}")
    ]
    assert mock_spark.readStream.load.call_args.kwargs == {
        "format": "kafka",
        "kafka.bootstrap.servers": "a.invalid:1,b.invalid:2",
        "subscribe": "flights",
        "startingOffsets": "earliest",
        "maxRecordsPerPartition": "5000000",
        "maxOffsetsPerTrigger": "10000000",
        "minPartitions": "9",
    }


def test_kafka_publish_requires_acks_from_all_replicas(spark):
    with mock.patch.object(DataFrameWriter, "save") as mock_save:
        KafkaTopic("a.invalid:1", "flights").publish(
            create_df(spark, [(b"{}",)], "payload binary")
        )
    assert (
        mock_save.call_args.kwargs.items()
        >= {"topic": "flights", "kafka.acks": "all"}.items()
    )


def recording_service(folder):
    """Return a fake DynamoDB resource that writes each request to a JSON file in `folder`."""

    def make_table(name):
        def record_request(**request):
            Path(folder, uuid.uuid4().hex).write_text(json.dumps([name, request]))

        writer = SimpleNamespace(put_item=record_request, delete_item=record_request)
        return SimpleNamespace(batch_writer=lambda: nullcontext(writer))

    return SimpleNamespace(Table=make_table)


def test_mirror_replicates_puts_and_deletes_for_configured_stores(spark, tmp_path):
    requests_dir = tmp_path / "requests"
    requests_dir.mkdir()
    table_configs = {"ranks": DynamoTableConfig("t", "id", "mean")}
    mirror = DynamoMirror(
        table_configs, {"folder": str(requests_dir)}, recording_service
    )
    stores = Stores(spark, str(tmp_path / "stores"), mirror)
    stores.put(
        create_df(spark, [("ranks", "A-1", "x"), ("other", "A-1", "y")], "store_items")
    )
    stores.replace_scopes(
        create_df(spark, [("ranks", "A-2", "z")], "store_items"), ranking_scope
    )
    assert sorted(
        (json.loads(path.read_text()) for path in requests_dir.iterdir()), key=str
    ) == [
        ["t", {"Item": {"id": "A-1", "mean": "x"}}],
        ["t", {"Item": {"id": "A-2", "mean": "z"}}],
        ["t", {"Key": {"id": "A-1"}}],
    ]
    assert collect_sorted_rows(stores.items()) == [
        ("other", "A-1", "y"),
        ("ranks", "A-2", "z"),
    ]


def test_mirror_escapes_empty_key(spark, tmp_path):
    mirror = DynamoMirror(
        {"token": DynamoTableConfig("t")}, {"folder": tmp_path}, recording_service
    )
    items_df = create_df(
        spark, [("token", key, "1") for key in ("", "\\", "a\\")], "store_items"
    )
    mirror(items_df.selectExpr("*", "false AS is_deleted"))
    mirrored_keys = {
        json.loads(path.read_text())[1]["Item"]["item_key"]
        for path in tmp_path.iterdir()
    }
    assert mirrored_keys == {"\\", "\\\\", "a\\"}


def test_puts_with_null_key_are_quarantined(spark, tmp_path):
    stores = PutLogStores(spark, str(tmp_path))
    stores.apply(
        create_df(
            spark, [("s", None, "x", NOON, 1), ("s", "", None, NOON, 2)], "store_puts"
        )
    )
    assert collect_sorted_rows(stores.quarantine.read(), "put_id", "reason") == [
        (1, "no_key")
    ]
    assert collect_sorted_rows(stores.table.read()) == [("s", "", None, NOON, 2)]
