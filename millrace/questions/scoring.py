"""Score questions with an external model using several prompting techniques, with validation and retries."""

import logging
import math
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions import json
from millrace.functions.rules import is_true, recode
from millrace.functions.strings import concat_parts
from millrace.learning.evaluation import with_rates
from millrace.plans.lineage import IncrementalUnion, materialize
from millrace.plans.shaping import with_columns_no_pushdown
from millrace.questions.items import VALIDATION
from millrace.questions.prompts import few_shot_prompt, plain_prompt
from millrace.session import temporary_settings

# A scorer takes a batch of requests and returns one raw reply, or None, per request. A request contains the
# item's columns except `answer`, plus its `technique`, `prompt` and `attempt` number.
Scorer = Callable[[Sequence[dict]], Sequence[str | None]]

# The model instruction for each prompting technique.
INSTRUCTIONS = {
    "naive": 'Reply with a JSON object holding a boolean "answer".',
    "few_shot": 'Reply with a JSON object holding a boolean "answer" and a "confidence" between 0 and 1.',
    "chain_of_thought": 'Work step by step. Reply with a JSON object holding your "reasoning" and a boolean "answer".',
    "role": 'You check facts for a living. Reply with a JSON object holding the "evidence" and a boolean "answer".',
}

# Requests contain full passages and prompts, so use much smaller Arrow batches than Spark's default.
_SCORER_BATCH_SIZE = 256


def replay_recorded_replies(requests: Sequence[dict]) -> list[str | None]:
    """Replay the `replies` stored with each item, so a run can be evaluated without calling the model."""

    def get_recorded_reply(request: dict) -> str | None:
        key = request["technique"], request["attempt"]
        entries = filter(None, request["replies"] or [])
        return next(
            (
                entry["reply"]
                for entry in entries
                if (entry["technique"], entry["attempt"]) == key
            ),
            None,
        )

    return list(map(get_recorded_reply, requests))


def _call_scorer(scorer: Scorer, requests: Sequence[dict]) -> list[str | None]:
    """Call the scorer. If a batch fails, retry each request individually so one bad item cannot fail the rest."""
    try:
        reply_pairs = zip(scorer(requests), requests, strict=True)
        return [reply if isinstance(reply, str) else None for reply, _ in reply_pairs]
    except Exception:
        logging.getLogger(__name__).warning(
            "The scorer failed on %d requests.", len(requests), exc_info=True
        )
        return (
            [None]
            if len(requests) == 1
            else [_call_scorer(scorer, [request])[0] for request in requests]
        )


def _extract_answer(reply: Column) -> Column:
    """Extract the answer from a parsed reply without type coercion, or null if it is invalid for the `technique`."""
    technique = F.col("technique")
    predicted = json.boolean(reply, "answer")
    confidence = F.when(technique == "few_shot", json.number(reply, "confidence"))
    explanation = recode(
        technique,
        {
            "chain_of_thought": json.string(reply, "reasoning"),
            "role": json.string(reply, "evidence"),
        },
    )
    has_required_fields = (
        (technique == "naive") | confidence.between(0, 1) | explanation.isNotNull()
    )
    fields = (
        predicted.alias("predicted"),
        confidence.alias("confidence"),
        explanation.alias("explanation"),
    )
    return F.when(predicted.isNotNull() & has_required_fields, F.struct(*fields))


def _explode_techniques(items: DataFrame) -> DataFrame:
    complete_df = items.filter(F.col("data_split") == VALIDATION).dropna(
        subset=["question", "passage"]
    )
    return complete_df.withColumn("technique", F.explode(F.lit(list(INSTRUCTIONS))))


def _run_scoring_attempt(
    requests: DataFrame, scorer: Scorer, batch_size: int
) -> DataFrame:
    """Score each request and materialize the result, with the extracted answer in `reading`."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unlabelled_batch = batch.drop_columns("answer")
            replies = []
            for start in range(0, len(unlabelled_batch), batch_size):
                replies += _call_scorer(
                    scorer, unlabelled_batch.slice(start, batch_size).to_pylist()
                )
            yield batch.append_column("reply", pa.array(replies, pa.string()))

    replies_df = requests.mapInArrow(
        score_batches, requests.withColumn("reply", F.lit(None).cast("string")).schema
    )
    parsed_df = with_columns_no_pushdown(
        replies_df, reply=json.parse_embedded(F.col("reply"))
    )
    max_records = batch_size * math.ceil(_SCORER_BATCH_SIZE / batch_size)
    with temporary_settings(
        requests.sparkSession,
        {"spark.sql.execution.arrow.maxRecordsPerBatch": str(max_records)},
    ):
        return materialize(
            parsed_df.withColumn("reading", _extract_answer(F.col("reply"))).drop(
                "reply"
            )
        )


def score_questions(
    items: DataFrame,
    scorer: Scorer = replay_recorded_replies,
    max_tries: int = 3,
    batch_size: int = 4,
) -> DataFrame:
    """Return one prediction per validation item and technique: the first valid reply, or false if `defaulted`.

    Each attempt is materialized before the next starts. Only failed requests are retried, and losing executors
    later never repeats the scorer calls of a completed attempt.
    """
    if max_tries < 1:
        raise ValueError("A question needs at least one try.")
    if batch_size < 1:
        raise ValueError("A batch needs at least one request.")
    technique = F.col("technique")
    is_valid = F.col("reading").isNotNull()
    question = F.when(technique == "few_shot", few_shot_prompt(items)).otherwise(
        plain_prompt()
    )
    requests = _explode_techniques(items).withColumn(
        "prompt", concat_parts(recode(technique, INSTRUCTIONS), "\n\n", question)
    )
    results, pending_df = IncrementalUnion(), requests
    for attempt in range(1, max_tries + 1):
        scored_df = _run_scoring_attempt(
            pending_df.withColumn("attempt", F.lit(attempt)), scorer, batch_size
        )
        results.add(scored_df.filter(is_valid) if attempt < max_tries else scored_df)
        pending_df = scored_df.filter(~is_valid).select(*requests.columns)
    return results.rows().select(
        "qa_id",
        "technique",
        F.col("attempt").alias("tries"),
        (~is_valid).alias("defaulted"),
        is_true(F.col("reading.predicted")).alias("predicted"),
        "reading.confidence",
        "reading.explanation",
        "answer",
    )


def compare_techniques(items: DataFrame, max_tries: int = 2) -> DataFrame:
    """Compute accuracy, precision, recall and F1 per technique from the `replies` of labelled validation items."""

    def parse_attempt(attempt: int) -> Column:
        entries = F.filter(
            "replies",
            lambda x: (x.technique == F.col("technique")) & (x.attempt == attempt),
        )
        replies = F.transform(
            F.slice(entries, 1, 1), lambda entry: json.parse_embedded(entry.reply)
        )
        return F.get(F.transform(replies, _extract_answer), 0)

    first_valid = F.coalesce(*map(parse_attempt, range(1, max_tries + 1)))
    predicted = is_true(F.col("said"))
    answer = F.col("answer")
    counts_df = (
        with_columns_no_pushdown(
            _explode_techniques(items.dropna(subset="answer")),
            said=first_valid["predicted"],
        )
        .groupBy("technique")
        .agg(
            F.count("*").alias("item_count"),
            F.count_if(F.col("said").isNull()).alias("defaulted"),
            F.count_if(predicted & answer).alias("tp"),
            F.count_if(predicted & ~answer).alias("fp"),
            F.count_if(~predicted & answer).alias("fn"),
            F.count_if(~predicted & ~answer).alias("tn"),
        )
    )
    techniques_df = items.sparkSession.tvf.explode(F.lit(list(INSTRUCTIONS))).toDF(
        "technique"
    )
    metrics_df = with_rates(
        techniques_df.join(counts_df, "technique", "left").fillna(0)
    )
    return metrics_df.select(
        "technique", "item_count", "defaulted", "accuracy", "precision", "recall", "f1"
    )
