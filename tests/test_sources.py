from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from millrace.sources.files import (
    read_by_header,
    read_delimited,
    materialize_parquet,
    write_delimited,
)
from millrace.sources.folders import Folder
from millrace.sources.logs import KafkaLog, from_kafka_records, replay_as_stream
from millrace.streaming.running import for_each_batch, start
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    make_df,
    make_message,
    collect_rows,
)

SCHEMA = "day int, key string, value int"


def test_delimited_round_trip_preserves_values(spark, tmp_path):
    texts = [
        "",
        None,
        " padded ",
        'say "hi", twice',
        "two\nlines",
        "dos\r\nlines",
        "cr\r",
        "back\\slash\\",
        "#1",
        "\\N",
        '""',
        "é;",
    ]
    rows = [(text, index, text) for index, text in enumerate(texts)]
    schema = "head string, id int, tail string"
    write_delimited(make_df(spark, rows, schema), str(tmp_path / "csv"))
    assert_rows_equal(read_delimited(spark, str(tmp_path / "csv"), schema), rows)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_columns_resolve_by_header_and_missing_ids_default_to_row_numbers(
    spark, tmp_path, line_end
):
    files = {
        "a.csv": ["EXTRA,Rate (%),NAME", "x,1.5,first", "y,n/a,second"],
        "b.csv": ["EXTRA,Rate (%),NAME", ",3,third"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes(line_end.join(lines).encode())
    df = read_by_header(
        spark, str(tmp_path), "id bigint, name string, `rate (%)` double"
    )
    assert_rows_equal(df, [(1, "first", 1.5), (2, "second", None), (3, "third", 3.0)])


def test_writers_do_not_overwrite_existing_directories(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    with pytest.raises(AnalysisException, match="already exists"):
        materialize_parquet(spark.range(1), str(tmp_path))


@pytest.mark.parametrize("can_stamp_files", [True, False])
def test_replay_delivers_all_rows_in_order(
    spark, tmp_path, monkeypatch, can_stamp_files
):
    if not can_stamp_files:
        monkeypatch.setattr(Folder, "set_modified", lambda *_: False)
        monkeypatch.setattr("millrace.sources.logs._CLOCK_TICK_SECONDS", 0.02)
    batches = []
    stream_df = replay_as_stream(
        make_df(spark, [(i * 37 % 100,) for i in range(100)], "id int"),
        ["id"],
        batch_size=9,
    )
    writer = for_each_batch(
        stream_df, lambda batch_df, _: batches.append(sorted(collect_rows(batch_df)))
    )
    start(spark, writer, str(tmp_path), None).awaitTermination()
    assert len(batches) == 12
    assert [row for batch in batches for row in batch] == [(i,) for i in range(100)]


def test_converts_kafka_records_to_log_rows(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    records_df = make_df(
        spark, [(None, "é".encode(), "t", 0, 7, timestamp_at(1))], schema
    )
    assert_rows_equal(
        from_kafka_records(records_df), [make_message(7, 1, "é", topic="t")]
    )
    assert KafkaLog(spark, "broker:9092", {"startingOffsets": "latest"}).reader_options(
        "t", 50
    ) == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "t",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "50",
    }
