import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa

from ledgerflow.llm import licences, token_counts, unigram
from ledgerflow.llm.encoding import WordEncoder
from ledgerflow.llm.packing import WORD_TOKENIZER
from tests.helpers import data_dir

PATH = os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], unigram.PIECE_MODEL)
ODD_TEXTS = [None, "", " ", "   a", "plain words", "tab\tand\nline\r\n\n end ", "▁literal ▁▁ mark", "\x00 \U0001f9ff日本 ß",
             "word " * 40_000, "plain words"]


def test_best_split_equals_all_splits():
    rng = random.Random(1)
    words = ["".join(p) for n in (1, 2, 3) for p in itertools.product("ab▁", repeat=n)]
    pieces = [(w, -rng.random() * 9) for w in rng.sample(words, 20)]
    byte_ids = {b: len(pieces) + b for b in range(256)}
    model = unigram.UnigramModel(pieces + [("", None)] * 256, byte_ids)
    table = {p.replace("▁", " "): s for p, s in pieces}

    def best(text):
        if not text:
            return 0.0
        return max([table[text[:n]] + best(text[n:]) for n in (1, 2, 3) if text[:n] in table]
                   + [model.unknown + best(text[1:])])

    for _ in range(200):
        text = "".join(rng.choice("ab c") for _ in range(rng.randrange(1, 9)))
        ids = model.split(text.encode())
        score = sum(pieces[i][1] if i < len(pieces) else model.unknown for i in ids)
        assert abs(score - best(text)) < 1e-9
        assert b"".join(model._bytes[i] for i in ids).decode() == text


def test_decoding_restores_every_text(spark):
    model = unigram.unigram_model(PIECES)
    for at in (0, 3):
        texts = pa.array(ODD_TEXTS).slice(at)
        assert model.decode(model.encode(texts)).to_pylist() == [t or "" for t in ODD_TEXTS[at:]]
    rows = unigram.run_pieces(spark, data_dir("sf0.001")).collect()
    assert rows and all(r.restored and r.n_pieces for r in rows)


def test_learned_scores_are_log_probabilities_that_shorten_texts(spark):
    docs = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet")
    scores = unigram.learned_scores(docs, PIECES)
    assert abs(np.exp(np.frombuffer(scores)).sum() - 1) < 1e-9
    texts = pa.array(r.text for r in docs.select("text").collect())
    known = {i: s for i, s in enumerate(np.frombuffer(scores))}
    likelihood = [sum(known[i] for i in model.encode(texts).flatten().to_pylist())
                  for model in (unigram.unigram_model(PIECES), unigram.unigram_model(PIECES, scores))]
    assert likelihood[1] > likelihood[0]
    assert unigram.learned_scores(docs.limit(0), PIECES)


def test_every_document_counts_for_the_scores(spark):
    texts = ["one"] * 2000 + ["two  three", None, ""] * 300
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = unigram.unigram_model(PIECES)
    counts = np.bincount(model.encode(pa.array(texts, pa.string())).flatten().to_numpy(), minlength=len(model.scores)).astype(float)
    want = np.where(counts, counts + 0.5, 0.5)
    assert np.allclose(np.frombuffer(unigram.learned_scores(rows, PIECES)), np.log(want / want.sum()), atol=1e-12)


def test_words_encode_like_whole_texts():
    encoder = WordEncoder(PATH)
    texts = ["The End. the end", "A.B,c;D e!F?? g...h", "IT'S don't. 'Tis", "É É. İI ß.", "x<|ENDOFTEXT|>Y", "a <|endoftext|> B.", "7.5, X9:y", ""]
    for text in texts + [" ".join(texts)]:
        want = encoder._tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(pa.array([text]))[0].tolist() == want
        assert encoder.encode(pa.array([text, "more"]))[0].tolist()[:len(want)] == want


def test_edits_are_applied_a_few_megabytes_at_a_time():
    encoder, texts = WordEncoder(PATH), ["some words " * 500] * 1000
    count = token_counts.counted(pa.array(texts), encoder)
    edits = pa.array([[{"begin": 0, "end": 4, "text": "more"}]] * len(texts))
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts), *count.flatten(), edits], ["doc_id", "text", "leaves", "tree", "edits"])
    parts = list(token_counts.recounted(iter([batch]), encoder))
    assert [i for part in parts for i in part.column("doc_id").to_pylist()] == list(range(len(texts)))
    assert max(len(part) for part in parts) * len(texts[0]) <= 2 << 20


def test_counts_after_edits_equal_a_new_count(spark):
    encoder, rng = WordEncoder(PATH), random.Random(3)
    plain = lambda text: len(encoder.encode(pa.array([text]))[0])
    for text in ["", "a", " x ", *(" ".join(rng.choice(["it's", "Word", "x1.", "b\n"]) for _ in range(n)) for n in (31, 32, 33, 300, 999))]:
        counted = token_counts.counted(pa.array([text]), encoder).to_pylist()[0]
        leaves, tree = np.array(counted["leaves"]), np.array(counted["tree"])
        assert tree[1] == plain(text)
        for _ in range(12):  # each round edits the tree that the one before left
            cuts = sorted(rng.randrange(len(text) + 1) for _ in range(2 * rng.randrange(4)))
            edits = [{"begin": a, "end": b, "text": rng.choice(["", " ", "new", " and more words ", None])}
                     for a, b in zip(cuts[::2], cuts[1::2])]
            new, leaves, tree, touched = token_counts.apply_edits([(text.encode(), leaves, tree, edits)], encoder)[0]
            text = new.decode()
            assert tree[1] == plain(text) and touched <= len(leaves)
            assert all(tree[i] == tree[2 * i] + tree[2 * i + 1] for i in range(1, len(tree) // 2))


def test_masked_addresses_are_recounted(spark):
    rows = [(1, "write to jo.81@example.org, now " * 3, 1), (2, None, 1), (3, "", 1), (4, "@ a@ plain", 1)]  # made-up address
    docs = spark.createDataFrame(rows, "doc_id long, text string, tree int")
    counts = token_counts.count_tokens(docs, PATH).selectExpr("row.doc_id", "row.text", "leaves", "tree")
    edits = token_counts.by_slices(token_counts.address_edits, token_counts._EDITS, counts["text"])
    found = {r.doc_id: r for r in token_counts.recount(counts.withColumn("edits", edits), PATH).collect()}
    encoder = WordEncoder(PATH)
    assert found[1].n_edits == 3 and found[1].tokens_after == len(encoder.encode(pa.array(["write to [address] now " * 3]))[0])
    assert [found[i].tokens_before == found[i].tokens_after for i in (2, 3, 4)] == [True] * 3
    assert found[1].text == "write to [address] now " * 3 and found[1].tree[1] == found[1].tokens_after


def test_two_rounds_of_edits_equal_new_counts_over_a_folder(spark):
    encoder, folder = WordEncoder(PATH), data_dir("sf0.01")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(folder + "/documents.parquet").collect()}
    found = token_counts.run_recount(spark, folder).collect()
    assert len(found) == len(texts) and any(r.addresses for r in found)
    for r in found:
        masked = re.sub("[^ \t-\r]*@[^ \t-\r]*", lambda m: "[address]" if len(m[0].encode()) > 2 else m[0], texts[r.doc_id])
        for text, n in ((texts[r.doc_id], r.tokens), (masked, r.tokens_masked), (masked + token_counts.CLOSING_NOTE, r.tokens_noted)):
            assert len(encoder.encode(pa.array([text]))[0]) == n
        assert r.leaves_noted <= 1


def test_notices_need_their_sentences_in_order(spark):
    first, second = licences.NOTICES[2][1]
    rows = [(1, f"Hello there. {first}:\n\n{second}. Bye."), (2, f"{second}. {first}."), (3, None), (4, ""),
            (5, "x.\nReleased under the\n MIT   license.\nAll rights reserved. z"), (6, "Licensed under the Apache License, Version 2.0."),
            (6, "We reserved a table. " * 20_000)]
    docs = spark.createDataFrame([(*r, "s") for r in rows], "doc_id long, text string, sentences string")
    found = [r.licences for r in licences.licence_notices(docs).orderBy("doc_id").collect()]
    assert found[:5] == [["MIT"], [], [], [], ["MIT", "all-rights-reserved"]]
    assert sorted(found[5:]) == [[], ["Apache-2.0"]]
    assert licences.licence_notices(docs.limit(0)).count() == 0


def test_every_known_notice_finds_its_own_text(spark):
    own = [("BSD", ["Redistribution and use in source and binary forms: are permitted"])]
    for notices in (licences.NOTICES, own):
        docs = spark.createDataFrame([(i, ". ".join(sentences) + ".") for i, (_, sentences) in enumerate(notices)], "doc_id int, text string")
        found = {r.doc_id: r.licences for r in licences.licence_notices(docs, notices).collect()}
        assert all(name in found[i] for i, (name, _) in enumerate(notices))


def test_notices_on_their_own_lines_are_found(spark):
    notice = "Released under the MIT License"
    texts = ["a title\n" + notice, f"one,\r\n * {notice}\r\nmore words", "| x |\nReleased under\n# the MIT\n License\nmore. End",
             f"it is {notice}.", f"{notice} or not.", "Released under. The MIT License."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = [r.licences for r in licences.licence_notices(docs).orderBy("doc_id").collect()]
    assert found == [["MIT"]] * 3 + [[]] * 3


def test_every_planted_notice_is_found(spark):
    folder = data_dir("sf0.1")
    plain = lambda text: " " + " ".join(re.findall("[a-z0-9]+", (text or "").lower())) + " "
    short = [(name, plain(sentences[0])) for name, sentences in licences.NOTICES if len(sentences) == 1]
    want = {(r.doc_id, name) for r in spark.read.parquet(folder + "/documents.parquet").select("doc_id", "text").collect()
            for text in [plain(r.text)] for name, sentence in short if sentence in text}
    found = {(r.doc_id, name) for r in licences.run_licence_notices(spark, folder).collect() for name in r.licences}
    assert found == want and len(want) > 300
