"""Filter and sample question-answering items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.hashing import shuffle_key
from millrace.operators.ordering import top_rows

TRAIN, VALIDATION = "train", "validation"


def read_split(spark: SparkSession, path: str, split: str) -> DataFrame:
    """Read one split of a dataset partitioned by `data_split`. Partition pruning skips the other splits' files."""
    schema = "qa_id bigint, question string, passage string, answer boolean, data_split string"
    return spark.read.schema(schema).parquet(path).filter(F.col("data_split") == split)


def labelled_items(items: DataFrame, split: str) -> DataFrame:
    """Return the items in `split` with a non-null question, passage and answer."""
    return items.filter(F.col("data_split") == split).dropna(
        subset=["question", "passage", "answer"]
    )


def balanced_sample(items: DataFrame, split: str, size: int, seed: int) -> DataFrame:
    """Sample `size // 2` items per answer class, or the whole class if it has fewer."""
    order_by = [shuffle_key(F.col("qa_id"), seed), "qa_id"]
    return top_rows(labelled_items(items, split), ["answer"], order_by, size // 2).drop(
        "position"
    )


def evaluation_sample(items: DataFrame, size: int = 100, seed: int = 42) -> DataFrame:
    """Return a balanced sample of validation questions, shuffled to mix the answer classes."""
    order_by = [shuffle_key(F.col("qa_id"), seed + 1), "qa_id"]
    shuffled_df = top_rows(
        balanced_sample(items, VALIDATION, size, seed), [], order_by, size
    )
    return shuffled_df.select("qa_id", "position", "question", "answer")
