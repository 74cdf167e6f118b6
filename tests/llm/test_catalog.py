import inspect
import math

import pytest
from pyspark.sql import SparkSession

from millrace.cli import build_parser, run
from millrace.llm.catalog import JOBS
from tests.support import assert_rows_equal, make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"


@pytest.fixture
def stored(spark, tmp_path_factory):
    def write_input(rows, schema):
        path = str(tmp_path_factory.mktemp("input") / "rows")
        make_df(spark, rows, schema).write.parquet(path)
        return path

    return write_input


@pytest.fixture
def result_of(spark, tmp_path_factory):
    def run_job(*command):
        path = str(tmp_path_factory.mktemp("result") / "rows")
        run(spark, build_parser(JOBS).parse_args([*command, "--result", path]))
        return path

    return run_job


@pytest.mark.parametrize("name", JOBS)
def test_every_job_parameter_has_cli_option(name, capsys):
    with pytest.raises(SystemExit):
        build_parser(JOBS).parse_args([name, "--help"])
    usage = capsys.readouterr().out
    for parameter in inspect.signature(JOBS[name]).parameters.values():
        assert (
            parameter.annotation is SparkSession
            or f"--{parameter.name.replace('_', '-')}" in usage
        )


def test_tokenize_and_detokenize_round_trip(spark, stored, result_of):
    tokens_path = result_of(
        "tokenize",
        "--documents",
        stored([(1, "Grüße, 世界"), (2, None)], DOCUMENTS_SCHEMA),
    )
    decoded = spark.read.parquet(result_of("detokenize", "--sequences", tokens_path))
    assert_rows_equal(
        decoded.select("doc_id", "decoded"), [(1, "Grüße, 世界".encode()), (2, b"")]
    )


def test_score_backoff_accepts_optional_corpus(spark, stored, result_of):
    command = [
        "score-backoff",
        "--order",
        "1",
        "--documents",
        stored([(1, "a"), (2, "a")], DOCUMENTS_SCHEMA),
    ]
    for corpus_args, probability in (
        ([], 1.0),
        (["--corpus", stored([(3, "a b c d")], DOCUMENTS_SCHEMA)], 0.25),
    ):
        scores = spark.read.parquet(result_of(*command, *corpus_args))
        assert_rows_equal(
            scores.select("log10_score"), [(math.log10(probability),)] * 2
        )


def test_url_rules_accept_host_with_optional_path(spark, stored, result_of):
    urls = ["http://a.example.com", "http://example.com/docs/1", "http://example.org/"]
    pages_path = stored(enumerate(urls), "page_id bigint, url string")
    labels_path = stored([(urls[2], False)], "url string, blocked boolean")
    rule_args = ["--block", "Example.com", "--allow", "example.com/docs/"]
    result = spark.read.parquet(
        result_of(
            "filter-urls", "--pages", pages_path, "--labelled", labels_path, *rule_args
        )
    )
    expected = [
        (0, "example.com", "block"),
        (1, "example.com/docs/", "allow"),
        (2, None, "allow"),
    ]
    assert_rows_equal(result.select("page_id", "rule", "verdict"), expected)
