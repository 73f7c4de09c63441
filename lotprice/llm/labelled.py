"""Bounded samples of labelled documents to train classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(doc_id: Column | str, divisor: int) -> Column:
    """``crc32`` of the id as text, modulo ``divisor``: splits documents into
    folds that do not depend on their order or place."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary") if isinstance(doc_id, str)
                   else doc_id.cast("string").cast("binary")) % divisor


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """``text`` and ``label`` of at most ``max_rows`` labelled documents.

    The rows are those with the smallest hashes of their ids, so a rerun takes
    the same ones. Rows without an id, a label or a document are left out. Only
    the chosen ids and labels, bounded by ``max_rows``, are broadcast.
    """
    chosen = (labels.select("doc_id", F.col(label).alias("label")).dropna()
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
