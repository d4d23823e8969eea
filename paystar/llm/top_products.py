"""Exact search for the vectors with the highest inner products, by buckets of similar length.

Candidates are sorted by length and cut into buckets.  The longest bucket gives each query a first
list of ten, whose last score is a threshold for all others.  In any other bucket that threshold, over the
lengths of the query and of the bucket's longest vector, is a least cosine.  If it exceeds 1 the
bucket is skipped.  If it is high, a candidate's largest-weighted coordinates must be close to
the query's, and those that are not are dropped (coordinate pruning); if it is low, only candidates that
are too short are dropped (length pruning).  What remains is verified by exact integer products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BUCKET = 2_048
QUERY_BLOCK = 256
# From this least cosine on, coordinates tell candidates apart better than lengths do.
COORDINATE_COSINE = 0.6
FOCUS = 4
TOP = 10
# Buckets, and blocks of queries, that one task compares on average.
PER_CELL, MOST_TASKS = 2, 10_000
_BEST = "query_id long, vec_id long, score long"


def whole_vectors(rows: DataFrame, vector: str = "embedding", vec_id: str = "vec_id", scale: int = 1024) -> DataFrame:
    """``vec_id``, the components times ``scale`` rounded down, and the squared length.

    Vectors that are null or empty, or hold a null or non-finite component, are left out.
    """
    values = F.transform(rows[vector], lambda x: x.cast("double"))
    rows = rows.select(rows[vec_id].alias("vec_id"), values.alias("values"))
    sound = F.forall("values", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    rows = rows.where(F.col("values").isNotNull() & (F.size("values") > 0)).where(sound)
    rows = rows.select("vec_id", F.transform("values", lambda x: F.floor(x * scale)).alias("vector"))
    return rows.withColumn("square", F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))


_BLOCK = "dims int, longest double, ids binary, vectors binary"


def _blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """One row for about ``rows`` vectors of similar length, packed from the longest to the shortest."""
    parts = 1 + vectors.count() // rows

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        table = table.sort_by([("dims", "ascending"), ("square", "descending"), ("vec_id", "ascending")])
        ids, dims, squares = (table[name].to_numpy() for name in ("vec_id", "dims", "square"))
        values, first = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False), 0
        for size in np.unique(dims):
            own = np.flatnonzero(dims == size)
            part = values[first : first + len(own) * size]
            first += len(own) * size
            row = ([int(size)], [squares[own[0]] ** 0.5], [ids[own].tobytes()], [part.astype(np.int64).tobytes()])
            types = (pa.int32(), pa.float64(), pa.binary(), pa.binary())
            arrays = [pa.array(x, t) for x, t in zip(row, types, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, names=["dims", "longest", "ids", "vectors"])

    sized = vectors.select("vec_id", "vector", "square", F.size("vector").alias("dims"))
    return sized.repartitionByRange(parts, "dims", F.desc("square"), "vec_id").mapInArrow(pack, _BLOCK)


def _candidates(query: np.ndarray, bucket: np.ndarray, lengths: np.ndarray, threshold: float) -> np.ndarray:
    """The places in a bucket, longest first, whose product with the query may reach the threshold."""
    own = np.sqrt(float(query @ query))
    if threshold <= 0 or own == 0:
        return np.arange(len(bucket)) if threshold <= 0 else np.arange(0)
    long_enough = int(np.searchsorted(-lengths, -threshold / own * (1 - 1e-9), side="right"))
    cosine = threshold / (own * lengths[0]) if lengths[0] else np.inf
    if cosine < COORDINATE_COSINE or not long_enough:
        return np.arange(long_enough)
    # With q and p of length 1: q.p <= q_F.p_F + |q_rest| |p_rest| for any set F of coordinates.
    focus = np.argsort(-np.abs(query))[:FOCUS]
    part, near = query[focus] / own, bucket[:long_enough][:, focus] / lengths[:long_enough, None]
    rest = np.sqrt(np.maximum(0, 1 - part @ part) * np.maximum(0, 1 - (near**2).sum(axis=1)))
    return np.flatnonzero((near @ part + rest) * own * lengths[:long_enough] >= threshold * (1 - 1e-9))


def _scores(row: dict) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each query of a block with the ids and products of the best ten of a bucket that may matter to it."""
    queries, bucket = (np.frombuffer(row[x], np.int64).reshape(-1, row["dims"]) for x in ("query_vectors", "vectors"))
    names, ids = (np.frombuffer(row[x], np.int64) for x in ("query_ids", "ids"))
    least = np.frombuffer(row["thresholds"]) if "thresholds" in row else np.full(len(names), -np.inf)
    lengths = np.sqrt((bucket.astype(float) ** 2).sum(axis=1))
    for name, query, threshold in zip(names.tolist(), queries, least, strict=True):
        places = _candidates(query, bucket, lengths, threshold)
        places = places[ids[places] != name]
        products = bucket[places] @ query
        best = np.lexsort((ids[places], -products))[:TOP]
        yield name, ids[places][best], products[best]


def _first_thresholds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The tenth best product of each query within one bucket; minus infinity if it has fewer."""
    for batch in batches:
        for k, row in enumerate(batch.to_pylist()):
            tenth = np.array([products[-1] if len(products) == TOP else -np.inf for _, _, products in _scores(row)], float)
            own = batch.slice(k, 1).select(["dims", "reach", "query_ids", "query_vectors"])
            columns = [*own.columns, pa.array([tenth.min()]), pa.array([tenth.tobytes()])]
            yield pa.RecordBatch.from_arrays(columns, names=[*own.schema.names, "least", "thresholds"])


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            for name, ids, products in _scores(row):
                columns = (np.full(len(ids), name), ids, products)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["query_id", "vec_id", "score"])


def top_products(vectors: DataFrame, is_query: Column) -> DataFrame:
    """For each query its ten highest inner products with others: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` is what ``whole_vectors`` returns, with distinct ids; ``is_query`` picks the queries.
    Ties go to the smaller id.  A query with fewer than ten others of its dimension gets them all.
    The result is exact: every block of queries meets every bucket that is long enough for it.
    """
    vectors = vectors.checkpoint()
    buckets = _blocks(vectors, BUCKET).checkpoint()
    queries = _blocks(vectors.where(is_query), QUERY_BLOCK)
    queries = queries.toDF("query_dims", "reach", "query_ids", "query_vectors")
    longest = buckets.groupBy("dims").agg(F.max_by(F.struct("ids", "vectors"), "longest").alias("top"))
    queries = queries.join(longest.select("dims", "top.*"), F.col("dims") == F.col("query_dims")).drop("query_dims")
    queries = queries.mapInArrow(
        _first_thresholds,
        "dims int, reach double, query_ids binary, query_vectors binary, least double, thresholds binary",
    ).checkpoint()

    # Buckets and blocks of queries are dealt to the cells of a grid, so that many tasks share the search.
    rows, columns = (-(-frame.count() // PER_CELL) for frame in (buckets, queries))
    cells = ["dims", "row", "column"]
    tasks = max(1, min(rows * columns, MOST_TASKS))

    def dealt(blocks: DataFrame, ids: str, own: str, own_cells: int, other: str, other_cells: int) -> DataFrame:
        placed = blocks.withColumn(own, F.pmod(F.xxhash64(ids), F.lit(max(1, own_cells))))
        return placed.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(max(0, other_cells - 1))).cast("array<long>"))).repartition(tasks, *cells)

    pairs = dealt(buckets, "ids", "row", rows, "column", columns).join(dealt(queries, "query_ids", "column", columns, "row", rows), cells)
    pairs = pairs.where(F.col("longest") * F.col("reach") * (1 + 1e-9) >= F.col("least"))
    found = pairs.select("dims", "ids", "vectors", "query_ids", "query_vectors", "thresholds").mapInArrow(
        _search, "query_id long, vec_id long, score long"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP)
    return found.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten vectors with the highest products for every hundredth embedding."""
    vectors = whole_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return top_products(vectors, F.col("vec_id") % 100 == 0)
