"""Bounded samples of labelled texts to fit models on, and the rule that holds rows out."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MOST_CLASSES = 200
_STEPS = 1 << 20
_LOWEST = -(2**63)


def id_remainder(doc_id: Column, divisor: int) -> Column:
    """crc32 of the id's text, modulo ``divisor``: a stable split into folds."""
    return F.crc32(doc_id.cast("string").cast("binary")) % divisor


def class_sample(
    rows: DataFrame, text: str, label: str, per_class: int, longest: int = 20_000
) -> dict[object, list[str]]:
    """Up to ``per_class`` distinct texts for each of the (at most 200 most frequent) labels.

    The texts are those with the lowest hashes, so the sample is the same in every run.  Null
    labels, null or empty texts and texts over ``longest`` characters are passed over.  The
    result is bounded by these three numbers, whatever the size of the table.
    """
    rows = rows.select(rows[label].alias("label"), rows[text].alias("text")).where("label IS NOT NULL")
    sizes = rows.groupBy("label").count().orderBy(F.desc("count"), "label").limit(MOST_CLASSES).collect()
    if not sizes:
        return {}
    rows = rows.withColumn("pick", F.xxhash64("text"))
    # A share of the hashes that holds some four times the texts wanted, so that little is sorted.
    near = [
        (F.col("label") == size["label"])
        & (F.pmod("pick", F.lit(_STEPS)) < min(_STEPS, 1 + 4 * per_class * _STEPS // size["count"]))
        for size in sizes
    ]
    picked = (
        rows.where(reduce(or_, near))
        .where(F.length("text").between(1, longest))
        .dropDuplicates(["label", "pick"])
        .withColumn("place", F.row_number().over(Window.partitionBy("label").orderBy("pick")))
        .where(F.col("place") <= per_class)
    )
    sample: dict[object, list[str]] = {size["label"]: [] for size in sizes}
    for row in picked.orderBy("label", "place").collect():
        sample[row["label"]].append(row["text"])
    return {name: texts for name, texts in sample.items() if texts}


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label: str, per_class: int, longest: int = 20_000
) -> dict[int, list[str]]:
    """Up to ``per_class`` distinct texts of documents labelled 1, and as many labelled 0.

    The labelled ids are drawn first, by lowest hash and half as many again as wanted, so only
    their texts are moved.  Null labels and null, empty or overlong texts are passed over.
    """
    drawn = labels.select("doc_id", labels[label].alias("label")).where(F.col("label").isin(0, 1))
    sizes = {row["label"]: row["count"] for row in drawn.groupBy("label").count().collect()}
    # A share of the hashes that holds some four times the rows wanted, so that no task sorts a whole class.
    last = [_LOWEST + min(2**64 - 1, 4 * per_class * 2**64 // sizes.get(k, 1)) for k in (0, 1)]
    pick = F.xxhash64("doc_id")
    drawn = drawn.where(pick <= F.when(F.col("label") == 0, F.lit(last[0])).otherwise(F.lit(last[1])))
    order = Window.partitionBy("label").orderBy(pick, "doc_id")
    drawn = drawn.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_class * 3 // 2)
    # The drawn rows are bounded by per_class, so they can be broadcast.
    texts = documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    texts = texts.where(F.length("text").between(1, longest)).dropDuplicates(["label", "text"])
    sample: dict[int, list[str]] = {0: [], 1: []}
    for row in texts.orderBy("label", "place").collect():
        if len(sample[row["label"]]) < per_class:
            sample[row["label"]].append(row["text"])
    return sample
