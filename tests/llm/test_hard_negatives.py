import random

import pytest

from ledgerflow.llm.hard_negatives import hard_negatives
from ledgerflow.llm.topk import grid_vectors


def plainly(rows, step):
    out = []
    for anchor, label, own in rows:
        if anchor % step:
            continue
        ranked = sorted((-sum(x * y for x, y in zip(own, v)), i, other) for i, other, v in rows if i != anchor and len(v) == len(own))
        for missing, positive, _ in [r for r in ranked if r[2] == label][:5]:
            fits = [(n, i) for n, i, other in ranked if other != label and -50 * missing <= -100 * n <= -95 * missing][:3]
            out += [(anchor, positive, k + 1, i, -missing, -n) for k, (n, i) in enumerate(fits)]
    return sorted(out)


@pytest.mark.parametrize("tile", [40, 10_000])
def test_equals_brute_force_with_ties_and_a_common_label(spark, tile):
    rng = random.Random(4)
    rows = [(i, 0 if i % 3 else rng.randrange(4), [float(rng.randrange(-2, 4)) for _ in range(3)]) for i in range(300)]
    rows += [(i, i % 2, [0.0, 0.0, 0.0]) for i in range(300, 320)] + [(320, 1, [1.0, 2.0]), (321, 2, [1.0, 1.0])]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, label int, embedding array<double>, rank int")
    found = sorted(map(tuple, hard_negatives(table, table.filter("vec_id % 10 = 0"), tile=tile).collect()))
    assert found == plainly(rows, 10)
    assert len(found) > 200
    assert hard_negatives(table.limit(0), table.limit(0)).count() == 0


def test_unusable_and_repeated_rows(spark):
    vector = [0.5, 0.5]
    rows = [(0, 1, vector), (1, 1, vector), (2, 2, [0.4, 0.4]), (2, 2, [0.3, 0.5]), (3, None, [0.4, 0.4]), (4, 2, None), (5, 2, [0.4, None])]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    vectors = grid_vectors(table, 10, "label")
    assert sorted(map(tuple, hard_negatives(vectors, vectors.filter("vec_id = 0")).collect())) == [(0, 1, 1, 2, 50, 40)]
