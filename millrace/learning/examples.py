"""Train/test splitting and class weighting. Examples have an `id`, a binary (0/1) `label` and a `features` array."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.hashing import hex_value, shuffle_key
from millrace.functions.rules import recode
from millrace.plans.lineage import materialize

# MLlib seeds its RNG per partition, so samples use a fixed partition count for reproducibility.
_SAMPLE_PARTITIONS = 8


def is_held_out(key: Column, fraction: float, seed: int) -> Column:
    """Flag about `fraction` of keys by hash, in increments of 1/256. The assignment is independent of other rows."""
    return hex_value(shuffle_key(key, seed), 0, 2) < round(256 * fraction)


def split_examples(
    examples: DataFrame, test_share: float = 0.25, seed: int = 42
) -> tuple[DataFrame, DataFrame]:
    """Materialize the examples once and return the train and test splits."""
    flagged = materialize(
        examples.withColumn("is_test", is_held_out(F.col("id"), test_share, seed))
    )
    return flagged.filter(~F.col("is_test")).drop("is_test"), flagged.filter(
        "is_test"
    ).drop("is_test")


def bounded_sample(examples: DataFrame, max_rows: int, seed: int = 42) -> DataFrame:
    """Sample and partition up to `max_rows` examples by hash, so training is reproducible on any cluster."""
    sample = examples.orderBy(F.xxhash64(F.lit(seed), "id"), "id").limit(max_rows)
    return materialize(
        sample.repartition(_SAMPLE_PARTITIONS, "id").sortWithinPartitions("id")
    )


def with_class_weights(df: DataFrame, label: Column) -> DataFrame:
    """Add a `class_weight` column that balances the two classes and averages 1 over the labelled rows."""
    class_counts = df.agg(F.count_if(label == 0), F.count_if(label == 1)).first()
    nonzero_counts = {value: count for value, count in enumerate(class_counts) if count}
    weights = {
        value: sum(class_counts) / (len(nonzero_counts) * count)
        for value, count in nonzero_counts.items()
    }
    return df.withColumn("class_weight", recode(label, weights).cast("double"))
