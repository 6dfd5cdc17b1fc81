"""Hard negatives: for an anchor and each of its positives, the nearest rows of other labels that are not too near.

An anchor's rows arrive in one order, by descending score, from a secondary
sort: pairs are partitioned by anchor and sorted within partitions by (anchor,
descending score, id).  Reading them in a stream, each positive opens a window
of scores, and rows of other labels fall into the windows that are open, so no
anchor's rows are ever held together.

Scores come from matrix products of blocks of anchors with shards of rows.  A
shard passes on only pairs that can matter: its best positives of an anchor,
then its best negatives of each window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.topk import matrix_of, products, tiles

_PAIRS = "anchor_id long, missing long, negative boolean, vec_id long"
_PAIR_SCHEMA = pa.schema([("anchor_id", pa.int64()), ("missing", pa.int64()), ("negative", pa.bool_()), ("vec_id", pa.int64())])


def _best(scores: np.ndarray, places: np.ndarray, most: int) -> np.ndarray:
    """The places with the highest scores, ties to the first ones."""
    missing = -scores[places]
    if len(places) > most:
        near = missing <= np.partition(missing, most - 1)[most - 1]
        places, missing = places[near], missing[near]
    return places[np.argsort(missing, kind="stable")][:most]


def _pairs(anchors: DataFrame, vectors: DataFrame, tile: int, negative: bool,
           choose: Callable[[np.ndarray, np.ndarray, list | None], np.ndarray]) -> DataFrame:
    """Pairs of an anchor and a row, chosen in each tile from its scores, from which rows have its label, and the scores of its positives."""
    def scored(table: pa.Table) -> pa.Table:
        is_query = table["is_query"]
        asked, held = table.filter(is_query), table.filter(pa.compute.invert(is_query)).sort_by("vec_id")
        width = table["width"][0].as_py()
        ids, labels, matrix = held["vec_id"].to_numpy(), held["label"].to_numpy(), matrix_of(held["embedding"], width)
        own, own_labels, queries = asked["vec_id"].to_numpy(), asked["label"].to_numpy(), matrix_of(asked["embedding"], width)
        positives = asked["positives"].to_pylist()
        out = []
        for at in range(0, len(own), 256):
            for k, scores in enumerate(products(queries[at:at + 256], matrix), at):
                places = choose(scores, np.where(ids == own[k], -1, labels == own_labels[k]), positives[k])
                out.append((np.full(len(places), own[k]), -scores[places], ids[places]))
        anchor_id, missing, vec_id = (np.concatenate([x[c] for x in out] or [np.zeros(0, np.int64)]) for c in range(3))
        return pa.Table.from_arrays([pa.array(anchor_id), pa.array(missing), pa.array(np.full(len(vec_id), negative)), pa.array(vec_id)],
                                    schema=_PAIR_SCHEMA)

    dealt, _ = tiles(anchors, vectors.withColumn("positives", F.lit(None).cast("array<long>")), tile)
    return dealt.groupBy("block", "shard", "width").applyInArrow(scored, _PAIRS)


def _in_order(pairs: DataFrame) -> DataFrame:
    """The secondary sort; a positive comes before negatives of its own score, so that its window is open for them."""
    return pairs.repartition("anchor_id").sortWithinPartitions("anchor_id", "missing", "negative", "vec_id")


def hard_negatives(vectors: DataFrame, anchors: DataFrame, n_positives: int = 5, n_negatives: int = 3,
                   low: int = 50, high: int = 95, tile: int = 16_384) -> DataFrame:
    """The first ``n_negatives`` rows of other labels for each anchor and each of its first ``n_positives`` rows of its own label.

    Both tables hold ``vec_id`` (distinct), ``label`` and ``embedding`` (whole
    numbers as doubles); anchors are rows of ``vectors``.  Rows go by
    descending inner product with the anchor, ties by ``vec_id``.  A negative's
    score lies between ``low`` and ``high`` percent of the positive's.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``
    and both scores.  Rows without a label take no part; vectors of another
    length than the anchor's are not compared with it; a positive without such
    negatives, and an empty table, give no rows.
    """
    columns = [F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding")]
    vectors, anchors = (t.filter("label is not null").select(*columns) for t in (vectors, anchors))

    def bounds(score: int) -> list[int]:
        return [-(-low * score // 100), high * score // 100]

    def first_positives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, taken = None, 0
        for batch in batches:
            keep = np.zeros(len(batch), bool)
            for i, anchor_id in enumerate(batch.column("anchor_id").to_pylist()):
                taken = taken + 1 if anchor_id == anchor else 1
                anchor, keep[i] = anchor_id, taken <= n_positives
            yield batch.filter(pa.array(keep))

    def open_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, windows = None, []
        for batch in batches:
            out = []
            for anchor_id, missing, negative, vec_id in zip(*(c.to_pylist() for c in batch.columns)):
                if anchor_id != anchor:
                    anchor, windows = anchor_id, []
                if not negative:
                    windows.append([vec_id, -missing, *bounds(-missing), 0])
                    continue
                for window in windows:
                    positive_id, score, least, most, found = window
                    if found < n_negatives and least <= -missing <= most:
                        window[4] += 1
                        out.append((anchor, positive_id, found + 1, vec_id, score, -missing))
                windows = [w for w in windows if w[4] < n_negatives and w[2] <= -missing]
            yield pa.RecordBatch.from_arrays([pa.array([row[k] for row in out], t) for k, t in enumerate(schema.types)], schema=schema)

    def in_windows(scores: np.ndarray, same: np.ndarray, positives: list) -> np.ndarray:
        found = [_best(scores, np.flatnonzero((same == 0) & (scores >= least) & (scores <= most)), n_negatives)
                 for least, most in map(bounds, positives)]
        return np.unique(np.concatenate(found))

    schema = pa.schema([("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("rank", pa.int32()), ("negative_id", pa.int64()),
                        ("positive_score", pa.int64()), ("negative_score", pa.int64())])
    positives = _in_order(_pairs(anchors.withColumn("positives", F.lit(None).cast("array<long>")), vectors, tile, False,
                                 lambda scores, same, _: _best(scores, np.flatnonzero(same == 1), n_positives))
                          ).mapInArrow(first_positives, _PAIRS)
    scores = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(-F.col("missing")).alias("positives"))
    negatives = _pairs(anchors.join(scores, "vec_id"), vectors, tile, True, in_windows)
    return _in_order(positives.union(negatives)).mapInArrow(
        open_windows, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
