import hashlib
import random
import re

import numpy as np
import pytest

from ledgerflow.llm import minhash, near_duplicates, repeated_passages
from ledgerflow.llm.fm_index import FMIndex
from tests.helpers import data_dir


def texts_of(folder, spark):
    return {r.doc_id: r.text for r in spark.read.parquet(folder + "/documents.parquet").collect()}


def removed_plainly(texts, window):
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts.items()}
    first, out = {}, {}
    for i in sorted(split):
        for k in range(len(split[i]) - window + 1):
            first.setdefault(tuple(split[i][k:k + window]), i)
    for i, words in split.items():
        gone = {k + j for k in range(len(words) - window + 1) if first[tuple(words[k:k + window])] < i for j in range(window)}
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        out[i] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def linked_plainly(texts, size=5, percent=75):
    sets, group = {}, {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + size]) for k in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
        group[i] = i
    ids = sorted(texts)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


def odd_texts():
    rng = random.Random(7)
    prose = lambda n: [f"{rng.choice('abcdef')}{rng.randrange(40)}" for _ in range(n)]
    passage, long = prose(14), prose(60)
    texts = [None, "", " \n", "one", "one", "ONE", "a b c d", "A b c d", "x " * 90, "x " * 400]
    for i in range(60):
        texts.append(" ".join(prose(rng.randrange(12)) + passage + prose(rng.randrange(12))))
        copy = list(long)
        copy[rng.randrange(60)] = f"new{i}"
        copy[rng.randrange(60)] = f"other{i}"
        texts.append("\t".join(copy[:rng.randrange(52, 61)]))
    return dict(enumerate(rng.sample(texts, len(texts))))


def test_index_finds_windows_of_foreign_texts():
    rng = np.random.default_rng(2)
    held = [rng.integers(0, 3, n).astype(np.uint64) for n in (9, 0, 30, 4, 1, 30)]
    asked = [rng.integers(0, 4, n).astype(np.uint64) for n in (40, 3, 0, 25)]
    index = FMIndex(np.concatenate(held), np.array([len(x) for x in held]), 4)
    flat = np.concatenate(asked)
    places, groups = index.windows(flat, np.array([len(x) for x in asked]))
    found = {p: set(index.owner[index.order[index.wide[g]:index.wide[g + 1]]]) for p, g in zip(places, groups)}
    want, base = {}, 0
    for text in asked:
        for k in range(len(text) - 3):
            owners = {o for o, t in enumerate(held) for j in range(len(t) - 3) if (t[j:j + 4] == text[k:k + 4]).all()}
            if owners:
                want[base + k] = owners
        base += len(text)
    assert found == want


@pytest.mark.parametrize("crowded, shard", [(1000, 400_000), (3, 50)])
def test_removed_words_equal_brute_force(spark, monkeypatch, crowded, shard):
    monkeypatch.setattr(repeated_passages, "CROWDED", crowded)
    monkeypatch.setattr(repeated_passages, "SHARD_WORDS", shard)
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, 0, "s") for i, t in texts.items()], "doc_id long, text string, n long, start string")
    found = repeated_passages.without_repeated_passages(docs, 10).collect()
    want = removed_plainly(texts, 10)
    for r in found:
        kept = " ".join((r.text or "").split())
        assert (r.n_words, r.n_removed, hashlib.sha256(kept.encode()).hexdigest()) == want[r.row.doc_id]
    assert len(found) == len(texts) and sum(r.n_removed for r in found) > 500
    assert repeated_passages.without_repeated_passages(docs.limit(0), 10).count() == 0


def test_signature_groups_equal_brute_force(spark):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, 0, 1) for i, t in texts.items()], "doc_id long, text string, n long, keys int")
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in minhash.minhash_groups(docs).collect()}
    assert found == {i: (n, group, i == group) for i, (n, group) in linked_plainly(texts, 3, 85).items()}
    assert minhash.minhash_groups(docs.limit(0)).count() == 0


def test_signatures_agree_as_often_as_sets_are_similar():
    rng = np.random.default_rng(1)
    common = rng.integers(0, 2**64, 900, dtype=np.uint64)
    sets = [np.unique(np.concatenate([common, rng.integers(0, 2**64, 50, dtype=np.uint64)])) for _ in range(40)]
    values = minhash.signatures(sets)
    agree = np.mean([(a == b).mean() for k, a in enumerate(values) for b in values[:k]])
    assert abs(agree - 0.9) < 0.02


@pytest.mark.parametrize("exact", [False, True])
def test_groups_equal_brute_force(spark, exact):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, 0, 1) for i, t in texts.items()], "doc_id long, text string, n long, shingle int")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(docs, exact=exact).collect()}
    want = linked_plainly(texts)
    assert found == want
    kept = near_duplicates.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {g for _, g in want.values()}
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def test_repeated_rows_leave_one_and_rows_without_id_stay(spark):
    rows = [(1, "one text of six words here"), (1, "one text of six words here"), (2, "one text of six words here"),
            (None, "one text of six words here"), (None, "another"), (3, None), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in near_duplicates.keep_one_of_each_group(docs).collect()]
    assert sorted(kept, key=str) == sorted([rows[0], rows[3], rows[4], rows[5]], key=str)


def test_a_common_phrase_alone_makes_no_candidates(spark, monkeypatch):
    texts = {i: " ".join([f"p{i % 12}y{k}" for k in range(5)] + [f"w{i}x{k}" for k in range(20 + i % 40)]) for i in range(240)}
    texts[500] = texts[7] + " more"
    entries, linked = [], near_duplicates.linked_groups
    monkeypatch.setattr(near_duplicates, "linked_groups", lambda posted, *rest: entries.append(posted) or linked(posted, *rest))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert found == linked_plainly(texts) and found[500][1] == 7
    assert {r.doc_id for r in entries[0].select("doc_id").collect()} == {7, 500}


def test_copies_that_quote_rarer_passages_stay_in_their_group(spark):
    copied = [f"w{k}" for k in range(147)]
    texts = {i: " ".join(copied[:-1] + [f"end{i}"] if i else copied) for i in range(80)}
    chosen = (992, 1232, 1808, 1829, 2646, 3033, 3114, 3751)  # passages with many shingles early in the hash order
    for i in chosen:
        quoted = [f"q{i}x{k}" for k in range(47)]
        texts[i] = " ".join(copied + quoted)
        texts[10_000 + i] = " ".join(quoted + [f"o{i}x{k}" for k in range(140)])
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert found == linked_plainly(texts)
    assert all(found[i][1] == 0 for i in (*range(80), *chosen))


def test_whole_table_equals_brute_force(spark):
    folder = data_dir("sf0.01")
    texts = texts_of(folder, spark)
    found = {r.doc_id: tuple(r)[1:] for r in repeated_passages.run_repeated_passages(spark, folder).collect()}
    assert found == removed_plainly(texts, 50)
