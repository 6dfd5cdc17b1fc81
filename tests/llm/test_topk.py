import math
import random

import pytest

from ledgerflow.llm import topk


def plainly(rows, k, step):
    good = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q, a in good:
        if q % step == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in good if i != q and len(b) == len(a))
            out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scores[:k])]
    return sorted(out)


@pytest.mark.parametrize("tile", [7, 1000])
def test_equals_brute_force_with_ties_and_odd_vectors(spark, tile):
    rng = random.Random(5)
    rows = [(i, [rng.choice([-0.5, 0.1, 0.25]) for _ in range(4)]) for i in range(300)]
    rows += [(300, None), (320, [0.1, None, 0.2, 0.3]), (340, [float("nan")] * 4), (360, [float("inf")] * 4),
             (380, [1e9] * 4), (400, [0.1, 0.2]), (401, [0.3, 0.2]), (420, [0.0] * 4)]
    table = spark.createDataFrame([(i, v, 1, 2) for i, v in rows], "vec_id long, embedding array<double>, rank int, score int")
    vectors = topk.grid_vectors(table)
    found = topk.top_k(vectors.filter("vec_id % 20 = 0"), vectors, k=6, tile=tile, fan_in=3)
    assert sorted(map(tuple, found.collect())) == plainly(rows, 6, 20)
    assert topk.top_k(vectors.limit(0), vectors).count() == 0 == topk.top_k(vectors.limit(0), vectors.limit(0)).count()
