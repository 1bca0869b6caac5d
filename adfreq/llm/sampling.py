"""Bounded, repeatable samples of labelled documents for fitting classifiers."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 30


def sample_per_label(docs: DataFrame, labels: DataFrame, label: str, per_label: int) -> pa.Table:
    """About ``per_label`` documents of each label (all, where there are
    fewer), as a local table of label, text and label_rows, the number of rows
    with that label.

    ``labels`` has doc_id and the label column.  A row is drawn when a hash of
    its doc_id falls under its label's rate, so no ranking or shuffle of texts
    is needed, and the drawn keys are few enough to broadcast.  Rows without a
    doc_id or label are left out.
    """
    labels = labels.select("doc_id", F.col(label).alias("label")).dropna()
    totals = labels.groupBy("label").count().collect()
    if not totals:
        return docs.select(F.lit(None).alias("label"), "text", F.lit(0).alias("label_rows")).limit(0).toArrow()
    rows = F.create_map(*[F.lit(x) for r in totals for x in (r["label"], r["count"])])[F.col("label")]
    drawn = labels.withColumn("label_rows", rows).where(
        F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(BUCKETS)) * F.col("label_rows") < F.lit(per_label * BUCKETS)
    )
    return (
        docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("label", "text", "label_rows").toArrow()
    )
