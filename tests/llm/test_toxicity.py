from itertools import product

import numpy as np

from ledgerflow.llm import toxicity
from tests.helpers import data_dir


def test_marginals_equal_the_sum_over_all_labellings():
    rng = np.random.default_rng(3)
    model = toxicity.SpanModel(links=np.array([[1.5, -2.0], [-1.0, 2.0]]))
    bounds = np.array([0, 0, 5, 6, 6, 14])
    evidence = rng.normal(0, 3, 14)
    found = model.marginals(evidence, bounds)[0]
    for begin, end in zip(bounds[:-1], bounds[1:]):
        total, marked = 0.0, np.zeros(end - begin)
        for labels in product((0, 1), repeat=end - begin):
            weight = np.exp(sum(evidence[begin + i] * y for i, y in enumerate(labels))
                            + sum(model.links[a, b] for a, b in zip(labels, labels[1:])))
            total, marked = total + weight, marked + weight * np.array(labels)
        assert np.allclose(found[begin:end], marked / total)


def test_long_texts_equal_a_plain_forward_backward():
    model = toxicity.SpanModel(links=np.array([[2.0, -2.0], [-2.0, 2.0]]))
    evidence = np.random.default_rng(4).normal(0, 0.05, 3000)
    found = model.marginals(evidence, np.array([0, 3000]))[0]
    x, links = np.exp(evidence), np.exp(model.links)
    ahead, back = np.ones((3000, 2)), np.ones((3000, 2))
    ahead[0] = 1, x[0]
    for t in range(1, 3000):
        ahead[t] = ahead[t - 1] @ links * (1, x[t])
        ahead[t] /= ahead[t].sum()
    for t in range(2998, -1, -1):
        back[t] = links @ (back[t + 1] * (1, x[t + 1]))
        back[t] /= back[t].sum()
    joint = ahead * back
    assert np.allclose(found, joint[:, 1] / joint.sum(1), atol=1e-9)


def test_spans_name_the_offending_bytes_and_odd_rows_are_scored(spark):
    # made-up insults and prose for this test
    texts = [f"é{i} calm words {i} here {'you zorgface blorp' if i % 4 == 0 else 'nice day'} end{i}." for i in range(400)]
    model = toxicity.train(texts, [int(i % 4 == 0) for i in range(400)])
    rows = [(1, "née Zorgface, blorp! calm", 0.5), (2, None, 0.5), (3, "", 0.5), (4, "calm words here", 0.5),
            (4, "calm words here", 0.5), (5, "nice day " * 50_000 + " zorgface you", 0.5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    found = toxicity.score_documents(docs, model).orderBy("doc_id").collect()
    assert [r.doc_id for r in found] == [1, 2, 3, 4, 4, 5]
    assert found[0].score > 0.5 > max(r.score for r in found[1:5])
    marked = b" ".join(rows[0][1].encode()[s.begin:s.end] for s in found[0].spans).decode()
    assert "Zorgface, blorp!" in marked and "calm" not in marked
    kept = toxicity.drop_toxic_documents(docs, model)
    assert kept.columns == docs.columns and 1 not in {r.doc_id for r in kept.collect()} >= {2, 3, 4}
    assert toxicity.score_documents(docs.limit(0), model).count() == 0


def test_without_both_labels_nothing_is_toxic():
    assert not toxicity.train(["a b"], [1]).weights


def test_held_out_documents_are_told_apart(spark):
    folder = data_dir("sf0.1")
    labels = spark.read.parquet(folder + "/labels.parquet").filter("toxic is not null")
    rows = toxicity.run_toxicity(spark, folder).join(labels, "doc_id").filter("held_out").collect()
    hits = sum(r.predicted and r.toxic for r in rows)
    assert hits > 0.9 * sum(r.toxic for r in rows) and hits > 0.95 * sum(r.predicted for r in rows)


def test_training_on_empty_texts_and_in_small_batches(monkeypatch):
    from ledgerflow.llm import toxicity as module

    assert module.train(["", " "], [1, 0]).weights == {}
    # made-up texts for the test; the last one is empty
    texts = [f"plain words number {i} here" if i % 4 else f"plain vile{i % 3}ness number {i} here" for i in range(200)] + [""]
    toxic = [int(i % 4 == 0) for i in range(200)] + [0]
    whole = module.train(texts, toxic)
    monkeypatch.setattr(module, "_BATCH", 64)
    parts = module.train(texts, toxic)
    assert whole.weights and whole.weights.keys() == parts.weights.keys()
    np.testing.assert_allclose(whole.curve, parts.curve, rtol=1e-6)


def test_long_texts_are_learned_from_when_only_they_are_toxic(spark):
    # made-up texts for the test
    rows = [(i, f"plain words number {i} here " * 4 + ("vileness " * 40 if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_on_sample(docs, docs, long_text=200)
    scores = {r.doc_id: r.score for r in toxicity.score_documents(docs, model).collect()}
    assert all((scores[i] >= 0.3) == bool(toxic) for i, _, toxic in rows)
