"""Convert question-answering items to prompts, fine-tuning examples and token IDs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.strings import concat_parts, words
from millrace.operators.joins import lookup_join
from millrace.operators.ordering import first_per_key, number_rows
from millrace.plans.lineage import materialize
from millrace.plans.shaping import scalar_aggregate
from millrace.questions.items import TRAIN, VALIDATION, balanced_sample, labelled_items
from millrace.sources.files import materialize_parquet

# Prompt templates. Models fine-tuned or evaluated on them depend on the exact wording.
PLAIN_FORMAT = "text: %s\nquestion: %s\nanswer: "
EXAMPLE_FORMAT = "Example %d:\n%s%s\n\n"
FEW_SHOT_BRIDGE = "\nNow answer this question:\n"
FINETUNE_FORMAT = (
    'You are a helpful assistant. Given a passage and a question, answer only "True" or "False" as a JSON '
    'object.\n\nPassage: %s\nQuestion: %s\n\nRespond with a JSON object containing the field "answer".\n'
)
RESPONSE_FORMAT = '{"answer": %s}'


def plain_prompt() -> Column:
    return F.format_string(PLAIN_FORMAT, "passage", "question")


def few_shot_prompt(items: DataFrame) -> Column:
    """Prefix the plain prompt with few-shot examples: the first false and first true training item in `items`."""
    examples_df = first_per_key(labelled_items(items, TRAIN), ["answer"], ["qa_id"])
    example_texts = F.transform(
        F.sort_array(
            F.collect_list(F.struct("answer", plain_prompt().alias("prompt")))
        ),
        lambda example, index: F.format_string(
            EXAMPLE_FORMAT, index + 1, example["prompt"], example["answer"]
        ),
    )
    return concat_parts(
        scalar_aggregate(examples_df, F.array_join(example_texts, "")),
        FEW_SHOT_BRIDGE,
        plain_prompt(),
    )


def validation_prompts(items: DataFrame) -> DataFrame:
    """Build plain and few-shot prompts for each labelled validation item."""
    return labelled_items(items, VALIDATION).select(
        "qa_id",
        plain_prompt().alias("plain_prompt"),
        few_shot_prompt(items).alias("few_shot_prompt"),
    )


def build_finetune_set(
    items: DataFrame, output: str, size: int = 1000, seed: int = 42
) -> DataFrame:
    """Write and return a balanced sample of training items as `prompt` and `response` pairs."""
    examples_df = balanced_sample(items, TRAIN, size, seed).select(
        "qa_id",
        F.format_string(FINETUNE_FORMAT, "passage", "question").alias("prompt"),
        F.format_string(RESPONSE_FORMAT, "answer").alias("response"),
    )
    return materialize_parquet(examples_df, output)


def padded_token_ids(items: DataFrame, length: int = 2048) -> DataFrame:
    """Encode each training item as token IDs, truncated or zero-padded to `length`, with an attention mask.

    A token's ID is its 1-based alphabetical rank in the training vocabulary.
    """
    tokenized_df = materialize(
        labelled_items(items, TRAIN)
        .select(
            "qa_id",
            F.concat(words(F.col("passage")), words(F.col("question"))).alias("tokens"),
        )
        .withColumn("token_count", F.size("tokens"))
    )
    vocab_df = number_rows(
        tokenized_df.select(F.explode("tokens").alias("token")).distinct(),
        [],
        ["token"],
        "id",
    )
    exploded_df = tokenized_df.select(
        "qa_id",
        "token_count",
        F.posexplode_outer(F.slice("tokens", 1, length)).alias("slot", "token"),
    )
    indexed_token_id = F.when(
        F.col("token").isNotNull(),
        F.struct("slot", F.col("id").cast("int").alias("id")),
    )
    padding = F.array_repeat(F.lit(0), length - F.size("ids"))
    return (
        lookup_join(exploded_df, vocab_df, ["token"])
        .groupBy("qa_id", "token_count")
        .agg(F.sort_array(F.collect_list(indexed_token_id))["id"].alias("ids"))
        .select(
            "qa_id",
            "token_count",
            F.concat("ids", padding).alias("input_ids"),
            F.concat(F.array_repeat(F.lit(1), F.size("ids")), padding).alias(
                "attention_mask"
            ),
        )
    )
