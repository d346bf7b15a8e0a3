"""A bounded, stratified sample of labelled documents for fitting a classifier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sample_labelled(docs: DataFrame, labels: DataFrame, label: str, usable: Column, per_class: int) -> DataFrame:
    """(doc_id, text, label) of at most ``per_class`` labelled documents of each class.

    ``usable`` says of a doc_id whether its label may be learned from. Rows
    without a doc_id or a 0/1 label are left out; of repeated labels of a
    document the largest counts. The choice follows a hash of doc_id, so it
    does not depend on the order or partitioning of the rows.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & usable).groupBy("doc_id").agg(F.max(label).alias("label"))
    rank = F.xxhash64("doc_id")
    chosen = [known.where(F.col("label") == c).orderBy(rank, "doc_id").limit(per_class) for c in (0, 1)]
    # At most 2 * per_class rows of two numbers each.
    sample = F.broadcast(chosen[0].union(chosen[1]))
    return docs.select("doc_id", "text").join(sample, "doc_id").dropDuplicates(["doc_id"])


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """Whether crc32 of doc_id as text, modulo ``folds``, is ``fold``; a NULL doc_id counts as empty text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % folds == fold
