"""Helpers for selecting the input columns of document operators and filtering documents by their results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.joins import broadcast_if_small
from millrace.plans.lineage import materialize


def id_and_text(documents: DataFrame) -> DataFrame:
    return documents.select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("string")
    )


def _filter_by_id(documents: DataFrame, filter_ids: DataFrame, how: str) -> DataFrame:
    ids = broadcast_if_small(
        materialize(filter_ids.select(F.col("doc_id").alias("listed_id")).distinct())
    )
    return documents.join(ids, documents["doc_id"] == ids["listed_id"], how)


def exclude_documents(documents: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is not in `excluded_ids`, preserving all columns.

    Rows that share an id are kept or dropped together. Rows with a null id never match, so they are always kept.
    """
    return _filter_by_id(documents, excluded_ids, "left_anti")


def keep_documents(documents: DataFrame, included_ids: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is in `included_ids`, the complement of `exclude_documents`."""
    return _filter_by_id(documents, included_ids, "left_semi")
