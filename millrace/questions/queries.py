"""Question-answering jobs that read the `qa_items` dataset from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from millrace.questions.items import evaluation_sample
from millrace.questions.prompts import padded_token_ids, validation_prompts
from millrace.questions.scoring import compare_techniques, score_questions
from millrace.sources.files import read_dataset, read_repartitioned


def qa_technique_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute evaluation metrics for each prompting technique from the recorded responses."""
    return compare_techniques(read_repartitioned(spark, data_dir, "qa_items"))


def qa_scoring_with_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction for each validation item and technique from the recorded responses."""
    return score_questions(read_repartitioned(spark, data_dir, "qa_items")).drop(
        "answer"
    )


def qa_balanced_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a shuffled sample of 50 true and 50 false validation items."""
    return evaluation_sample(read_dataset(spark, data_dir, "qa_items"))


def qa_few_shot_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build plain and few-shot prompts for each labelled validation item."""
    return validation_prompts(read_dataset(spark, data_dir, "qa_items"))


def qa_token_padding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each training item as a fixed-length sequence of token IDs."""
    return padded_token_ids(read_repartitioned(spark, data_dir, "qa_items"))
