"""Detect duplicate requests within a time to live (TTL) that starts at the first occurrence.

Among equivalent requests, the first is an anchor, those within its TTL are duplicates, and the next one
becomes a new anchor. Each anchor depends on the previous one, so a window function cannot express this.
Instead, the anchor chain is built from a bounded list of candidates: the first N requests in each TTL-length
period. If the next anchor might be missing from that list, the chain is truncated and resumed in another
pass, with periods aligned to the last expiry. The result is exact, and no task collects more than the list.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.audit.trail import STARTED, STATE_CHANGING_TOOLS, parse_timestamps
from millrace.functions.canonical import canonical_json
from millrace.functions.rules import is_true
from millrace.functions.strings import concat_parts
from millrace.functions.times import MICROS_PER_SECOND
from millrace.operators.joins import as_of_join, size_aware_join
from millrace.operators.ordering import top_rows
from millrace.plans.lineage import IncrementalUnion, materialize, materialize_to_parquet

REQUEST_FIELDS = ("ts", "request_id", "tool", "args")
REQUEST_ORDER = ("ts", "request_id", "args")
TTL_SECONDS = 3600

_CANDIDATE_SCHEMA = "struct<micros: bigint, rank: int, request_id: string, spelling: string, unlisted_until: bigint>"


def filter_state_changing_requests(audit: DataFrame) -> DataFrame:
    """Select the STARTED events of state-changing calls from a batch or streaming audit log."""
    started_calls = audit.filter(
        (F.col("status") == STARTED) & F.col("tool").isin(*STATE_CHANGING_TOOLS)
    )
    return parse_timestamps(started_calls).select(*REQUEST_FIELDS)


def _build_anchor_chain(candidates: Column, ttl_micros: int) -> Column:
    """Reduce sorted candidates to `anchors`, the last anchor's `expiry`, and the truncation flag `is_cut`."""

    def build_state(anchors: Column, expiry: Column, is_truncated: Column) -> Column:
        return F.struct(
            anchors.alias("anchors"),
            expiry.alias("expiry"),
            is_truncated.alias("is_cut"),
        )

    def update_state(acc: Column, candidate: Column) -> Column:
        anchors, expiry = acc["anchors"], acc["expiry"]
        return (
            F.when(acc["is_cut"], acc)
            .when(
                candidate["micros"] < expiry,
                build_state(
                    anchors, expiry, is_true(expiry < candidate["unlisted_until"])
                ),
            )
            .otherwise(
                build_state(
                    F.array_append(anchors, candidate),
                    candidate["micros"] + ttl_micros,
                    F.lit(False),
                )
            )
        )

    initial_state = build_state(
        F.array().cast(f"array<{_CANDIDATE_SCHEMA}>"),
        F.lit(None).cast("bigint"),
        F.lit(False),
    )
    return F.aggregate(candidates, initial_state, update_state)


def _find_anchors(
    requests: DataFrame, ttl_micros: int, listed_per_period: int
) -> DataFrame:
    ts_micros = F.unix_micros("ts")
    period_end = (
        ts_micros - F.pmod(ts_micros - F.col("origin"), F.lit(ttl_micros)) + ttl_micros
    )
    unlisted_until = F.when(F.col("rank") == listed_per_period, F.col("period_end"))
    candidate = F.struct(
        ts_micros, "rank", "request_id", F.sha2("args", 256), unlisted_until
    ).cast(_CANDIDATE_SCHEMA)

    anchors = IncrementalUnion()
    pending_requests = requests.select(
        "likeness", *REQUEST_ORDER, F.lit(0).alias("origin")
    )
    while True:
        bucketed_requests = pending_requests.withColumn("period_end", period_end)
        chains = materialize(
            top_rows(
                bucketed_requests,
                ["likeness", "period_end"],
                REQUEST_ORDER,
                listed_per_period,
                "rank",
            )
            .groupBy("likeness")
            .agg(
                _build_anchor_chain(
                    F.sort_array(F.collect_list(candidate)), ttl_micros
                ).alias("chain")
            )
        )
        anchors.add(chains.select("likeness", F.inline("chain.anchors")))
        truncated_chains = chains.filter("chain.is_cut").select(
            "likeness", F.col("chain.expiry").alias("origin")
        )
        if truncated_chains.isEmpty():
            break
        resumed_requests = size_aware_join(
            pending_requests.drop("origin"), truncated_chains, ["likeness"], "inner"
        )
        pending_requests = materialize_to_parquet(
            resumed_requests.filter(ts_micros >= F.col("origin"))
        )

    return anchors.rows().select(
        "likeness",
        F.timestamp_micros("micros").alias("anchor_ts"),
        F.col("request_id").alias("anchor_request_id"),
        F.col("spelling").alias("anchor_spelling"),
    )


def flag_duplicate_requests(
    requests: DataFrame, ttl_seconds: int = TTL_SECONDS, listed_per_period: int = 500
) -> DataFrame:
    """Add `is_repeat`, `anchor_request_id` and `anchor_ts` to distinct requests.

    Two requests are equivalent if they use the same tool and their arguments match after JSON canonicalization.
    `listed_per_period` caps the candidates per period. It trades memory for fewer passes and does not affect the result.
    """
    content = concat_parts(
        F.col("tool"), ":", F.coalesce(canonical_json(F.col("args")), "args")
    )
    hashed_requests = materialize(requests.withColumn("likeness", F.sha2(content, 256)))
    anchors = _find_anchors(
        hashed_requests, ttl_seconds * MICROS_PER_SECOND, listed_per_period
    )
    is_anchor = (
        (F.col("ts") == F.col("anchor_ts"))
        & (F.col("request_id") == F.col("anchor_request_id"))
        & (F.sha2("args", 256) == F.col("anchor_spelling"))
    )
    return as_of_join(
        hashed_requests, anchors, ["likeness"], at="ts", since="anchor_ts"
    ).select(
        *requests.columns,
        (~is_anchor).alias("is_repeat"),
        "anchor_request_id",
        "anchor_ts",
    )
