"""Exact nearest neighbours by inner product, for a query set against all vectors.

Vectors are dealt into shards and queries into blocks, both of bounded size.
Each (block, shard) pair is one matrix product, from which the best k per
query are selected at once.  The short lists of a query's shards are then
merged in a tree, so no step holds more than a few of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources.tables import read_table

_BEST = "array<struct<missing: long, vec_id: long>>"


def grid_vectors(vectors: DataFrame, scale: int = 64, *columns: str) -> DataFrame:
    """``vec_id``, ``embedding`` with each component x turned into floor(scale * x), and the other ``columns`` named.

    Vectors that are null or hold a null or non-finite component are left out.
    Of rows that repeat a ``vec_id`` the one with the smallest vector stays.
    """
    embedding = F.col("embedding").cast("array<double>")
    usable = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return (vectors.filter(embedding.isNotNull() & usable)
            .select(F.col("vec_id").cast("long"), F.struct(
                F.transform(embedding, lambda x: F.floor(x * scale).cast("double")).alias("embedding"), *columns).alias("row"))
            .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"))


def tiles(queries: DataFrame, vectors: DataFrame, tile: int) -> tuple[DataFrame, int]:
    """Deal queries into blocks and vectors into shards of about ``tile`` rows; also returns the number of shards.

    Both tables have the same columns.  Each group of ``block``, ``shard`` and
    ``width`` holds what one matrix product needs; ``is_query`` tells the sides apart.
    """
    shards = max(1, -(-vectors.count() // tile))
    blocks = max(1, -(-queries.count() // tile))

    def dealt(rows: DataFrame, own: str, own_n: int, other: str, other_n: int, is_query: bool) -> DataFrame:
        return rows.select(
            F.pmod(F.xxhash64("vec_id"), F.lit(own_n)).alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(other_n - 1))).alias(other),
            F.size("embedding").alias("width"), F.lit(is_query).alias("is_query"), *queries.columns)

    return dealt(queries, "block", blocks, "shard", shards, True).unionByName(
        dealt(vectors, "shard", shards, "block", blocks, False)), shards


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer inner products as 64-bit integers."""
    largest = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * max(1, queries.shape[1])
    if largest < 2**53:
        return (queries @ vectors.T).astype(np.int64)
    exact = np.array([[int(x) for x in row] for row in queries], object) @ \
        np.array([[int(x) for x in row] for row in vectors], object).T
    return np.clip(exact, -(2**63) + 1, 2**63 - 1).astype(np.int64)


def matrix_of(column: pa.ChunkedArray, width: int) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(-1, width) if width else np.zeros((len(column), 0))


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 20, tile: int = 16_384, fan_in: int = 16) -> DataFrame:
    """The k vectors of highest inner product for every query, itself (same ``vec_id``) left out.

    Both tables hold ``vec_id`` and ``embedding`` (whole numbers as doubles).
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; equal
    scores rank by smaller ``vec_id``.  Only vectors of a query's own length
    are compared with it; empty tables give no rows; scores beyond 64 bits are
    cut to their range.  ``vec_id`` must be distinct, as :func:`grid_vectors` leaves it.
    """
    dealt, shards = tiles(queries, vectors, tile)

    def best_of_tile(table: pa.Table) -> pa.Table:
        is_query = table["is_query"]
        asked, held = table.filter(is_query), table.filter(pa.compute.invert(is_query))
        width = table["width"][0].as_py()
        query_ids, ids = asked["vec_id"].to_numpy(), held["vec_id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        ids, matrix = ids[order], matrix_of(held["embedding"], width)[order]
        asked = matrix_of(asked["embedding"], width)
        out = []
        for at in range(0, len(query_ids), 256):
            own = query_ids[at:at + 256]
            missing = -products(asked[at:at + 256], matrix)
            missing[own[:, None] == ids[None]] = 2**63 - 1
            for query_id, row in zip(own, missing):
                if len(row) > k:
                    places = np.flatnonzero(row <= np.partition(row, k - 1)[k - 1])
                else:
                    places = np.arange(len(row))
                places = places[np.argsort(row[places], kind="stable")][:k]
                places = places[row[places] < 2**63 - 1]
                out.append((query_id, [{"missing": m, "vec_id": v} for m, v in zip(row[places].tolist(), ids[places].tolist())]))
        return pa.table({"query_id": pa.array([q for q, _ in out], pa.int64()), "best": pa.array(
            [b for _, b in out], pa.list_(pa.struct([("missing", pa.int64()), ("vec_id", pa.int64())])))})

    lists = (dealt.groupBy("block", "shard", "width").applyInArrow(
        lambda key, table: best_of_tile(table).append_column("shard", pa.array([key[1].as_py()] * table["is_query"].to_numpy().sum(), pa.int32())),
        f"query_id long, best {_BEST}, shard int"))
    while shards > 1:
        shards = -(-shards // fan_in)
        lists = (lists.groupBy("query_id", F.expr(f"shard div {fan_in}").cast("int").alias("shard"))
                 .agg(_merged(F.collect_list("best"), k).alias("best")))
    return (lists.select("query_id", F.posexplode("best").alias("place", "found"))
            .select("query_id", (F.col("place") + 1).alias("rank"), "found.vec_id", (-F.col("found.missing")).alias("score")))


def _merged(lists: Column, k: int) -> Column:
    return F.slice(F.array_sort(F.flatten(lists)), 1, k)


def run_top_k(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding of a folder, among all others."""
    vectors = grid_vectors(read_table(spark, source_dir, "embeddings"))
    return top_k(vectors.filter("vec_id % 20 = 0"), vectors)
