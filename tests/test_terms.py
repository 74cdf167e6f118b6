import math

import pytest
from pyspark.sql import functions as F

from millrace.operators import joins
from millrace.session import temporary_settings
from millrace.settings import BROADCAST_BYTES, ROWS_PER_TASK
from millrace.text.terms import top_tfidf_terms
from tests.support import assert_rows_equal, make_df


@pytest.mark.parametrize(
    ("room", "broadcast"), [(0, set()), (30, {"the"}), (100, {"the", "odd", "even"})]
)
def test_only_terms_too_rare_to_broadcast_are_shuffled(
    spark, monkeypatch, room, broadcast
):
    shuffled_terms = set()
    original_salted_join = joins.salted_join

    def salted_join_spy(left, *args):
        shuffled_terms.update(left.agg(F.collect_set("term")).first()[0])
        return original_salted_join(left, *args)

    monkeypatch.setattr(joins, "salted_join", salted_join_spy)
    unique_terms = "abcdefgh"
    shared_terms = ["even", "odd"] * 4
    documents = [(i, f"the {shared_terms[i]} {unique_terms[i]} the") for i in range(8)]
    with temporary_settings(
        spark, {BROADCAST_BYTES.name: str(room), ROWS_PER_TASK.name: "5"}
    ):
        top_terms_df = top_tfidf_terms(
            make_df(spark, [*documents, (8, None)], "doc_id bigint, text string"),
            limit=2,
        )
    expected_top_ranked = [
        (i, 1, unique_terms[i], 1, 1, math.log(9) / 4) for i in range(8)
    ]
    assert_rows_equal(
        top_terms_df,
        expected_top_ranked
        + [(i, 2, shared_terms[i], 1, 4, math.log(9 / 4) / 4) for i in range(8)],
    )
    assert shuffled_terms == {"the", *shared_terms, *unique_terms} - broadcast
