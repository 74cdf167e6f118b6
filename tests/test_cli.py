import inspect

import pytest
from pyspark.sql import SparkSession

from millrace.catalog import JOBS
from millrace.cli import build_parser, build_job_arguments, run
from tests.support import assert_rows_equal, make_df


def test_every_required_parameter_has_an_option(capsys):
    parser = build_parser()
    assert "stream-ingest" in parser.format_help()
    for name, job in JOBS.items():
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        usage = capsys.readouterr().out
        for parameter in inspect.signature(job).parameters.values():
            if (
                parameter.default is parameter.empty
                and parameter.annotation is not SparkSession
            ):
                assert f"--{parameter.name.replace('_', '-')}" in usage, name


def test_generate_ingest_and_preview_end_to_end(spark, tmp_path):
    log_path, table_path, result_path = (
        str(tmp_path / name) for name in ("log", "events", "result")
    )
    for command in (
        [
            "events-generate",
            "--output",
            log_path,
            "--count",
            "60",
            "--start",
            "2025-03-01T23:59:58Z",
        ],
        [
            "stream-ingest",
            "--source",
            f"replay:{log_path}",
            "--table",
            table_path,
            "--interval-seconds",
            "none",
        ],
        [
            "warehouse-preview",
            "--sql",
            "SELECT count(*) AS n FROM e GROUP BY event_date ORDER BY n",
            "--tables",
            f"e={table_path}",
            "--result",
            result_path,
        ],
    ):
        run(spark, build_parser().parse_args(command))
    assert_rows_equal(spark.read.parquet(result_path), [(1, 20, 2), (2, 40, 2)])


def test_connector_options_are_passed_to_kafka_reader(spark):
    def parse_source(location):
        options = ["--source-options", "startingOffsets=latest", "kafka.client.id=a=b"]
        command = [
            "stream-sliding-windows",
            "--source",
            location,
            *options,
            "--table",
            "unused",
        ]
        return build_job_arguments(spark, build_parser().parse_args(command))["source"]

    assert parse_source("kafka:broker:9092").reader_options("t", None) == {
        "kafka.bootstrap.servers": "broker:9092",
        "kafka.client.id": "a=b",
        "startingOffsets": "latest",
        "subscribe": "t",
    }
    with pytest.raises(ValueError, match="Only Kafka and JDBC"):
        parse_source("a-folder")


def test_format_prefix_selects_raw_file_reader(spark, tmp_path, capsys):
    (tmp_path / "1.txt").write_text("Chapter I.\nA whale.")
    lexicon_df = make_df(
        spark, [("a", None, "stop")], "form string, lemma string, word_class string"
    )
    lexicon_df.write.parquet(str(tmp_path / "lexicon"))
    input_args = [
        "--books",
        f"books:{tmp_path}/*.txt",
        "--lexicon",
        str(tmp_path / "lexicon"),
    ]
    run(
        spark,
        build_parser().parse_args(
            ["books-tfidf", *input_args, "--outline-length", "0"]
        ),
    )
    assert "whale" in capsys.readouterr().out
