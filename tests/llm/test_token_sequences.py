import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ledgerflow.llm import packing, token_files
from ledgerflow.llm.encoding import WordEncoder
from ledgerflow.llm.words import Words, sequence_hashes
from tests.helpers import data_dir

PATH = os.path.join(os.environ["TOKENIZER_DIR"], packing.WORD_TOKENIZER)
ODD_TEXTS = [
    None, "", "  \n ", "Word", "don't STOP  it's here now", "<|endoftext|> a<|startoftext|>b",
    "Café naıve ǅ İstanbul ΣΑΣ", "́mark at start", "\U0001f600 1234,5.6 \x00\x1f\x1c",
    "one two\tthree\vfour\x0cfive\rsix\n" * 3000, "x" * 30_000, "Word",
]


@pytest.fixture(scope="module")
def reference():
    tokenizer = Tokenizer.from_file(PATH)
    return lambda text, end: [*tokenizer.encode(text or "", add_special_tokens=False).ids, end]


def documents(spark, texts):
    rows = [(i * 7 % 101, text, "clash", 5) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, length int"), {r[0]: r[1] for r in rows}


def test_words_and_hashes_follow_their_definition():
    words = Words(pa.array(["a b\x0bB", None, "", " c d  a", "b"]))
    found = [bytes(words.data[s:e]).decode() for s, e in zip(words.starts, words.ends)]
    assert found == ["a", "b", "B", "c d", "a", "b"]
    assert words.counts.tolist() == [3, 0, 0, 2, 1]
    hashes = words.hashes()
    assert hashes[0] == hashes[4] and hashes[1] == hashes[5] and len(set(hashes)) == 4
    for length in (1, 2, 3, 5, 8, 13):
        runs = sequence_hashes(np.tile(hashes, 4), length)
        assert len(runs) == 24 - length + 1 and runs[0] == runs[6]


def test_encoder_equals_the_tokenizer_on_whole_texts(reference):
    for most in (3, 1000):
        encoder = WordEncoder(PATH, most)
        for _ in range(2):
            ids, begins = encoder.encode(pa.array(ODD_TEXTS), 2)
            for i, text in enumerate(ODD_TEXTS):
                assert ids[begins[i]:begins[i + 1]].tolist() == reference(text, 2)
            words = pa.array((ODD_TEXTS[9] + " it's").split())
            assert encoder.word_counts(words).sum() == len(reference(ODD_TEXTS[9] + " it's", 2)) - 1


def test_sequences_cover_each_document_once_and_are_full(spark, reference):
    docs, texts = documents(spark, ODD_TEXTS)
    pieces = {}
    for row in packing.pack_documents(docs, PATH, longest=256).collect():
        assert row.length == 1 << (row.length.bit_length() - 1) <= 256 and row.offset == 0
        pieces.setdefault(row.doc_id, []).append(row)
    assert len({r.sequence_id for rows in pieces.values() for r in rows}) == sum(map(len, pieces.values()))
    for doc_id, text in texts.items():
        rows = sorted(pieces[doc_id], key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in rows), "<u4").tolist()
        assert ids == reference(text, 1) and {r.doc_tokens for r in rows} == {len(ids)}
        assert [r.start for r in rows] == np.cumsum([0, *(r.length for r in rows)])[:-1].tolist()


def test_empty_table_gives_no_sequences(spark, scratch_dir):
    docs, _ = documents(spark, ODD_TEXTS)
    assert packing.pack_documents(docs.limit(0), PATH).count() == 0
    token_files.write_token_files(docs.limit(0), scratch_dir + "/none", PATH)
    assert token_files.read_token_files(spark, scratch_dir + "/none").count() == 0


def test_buckets_hold_sequences_of_one_length(spark, scratch_dir):
    docs, _ = documents(spark, ODD_TEXTS)
    packing.write_buckets(packing.pack_documents(docs, PATH), scratch_dir + "/buckets")
    stored = spark.read.parquet(scratch_dir + "/buckets")
    assert stored.filter("octet_length(ids) != 4 * bucket").count() == 0 < stored.count()


@pytest.mark.parametrize("top", [1, 2, 200, 40_000, 1 << 20, 2**32 - 1])
@pytest.mark.parametrize("size", [0, 1, 59, 61, 8192, 8193, 30_001])
def test_packed_words_return_the_same_ids(top, size):
    rng = np.random.default_rng(size)
    ids = (rng.random(size) ** 4 * top).astype(np.uint32)
    ids[::97] = top
    words, blocks, escapes = token_files.encode_ids(ids)
    assert (token_files.decode_ids(words, blocks, size, escapes, ids[escapes]) == ids).all()
    assert top > 1 or len(words) <= size // 60 + 6 * (1 + size // 8192)


def test_token_files_return_every_document_in_order(spark, scratch_dir, reference):
    docs, texts = documents(spark, ODD_TEXTS * 5)
    token_files.write_token_files(docs.repartition(7), scratch_dir + "/files", PATH, page_ids=5000)
    start = 0
    for row in token_files.read_token_files(spark, scratch_dir + "/files").orderBy("doc_id").collect():
        ids = reference(texts[row.doc_id], 2)
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)


def test_whole_tables_report_lengths_and_checksums(spark, reference):
    folder = data_dir("sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(folder + "/documents.parquet").collect()}
    read = {r.doc_id: r for r in token_files.run_token_files(spark, folder).collect()}
    packed = {r.doc_id for r in packing.run_pack_documents(spark, folder).collect()}
    assert read.keys() == texts.keys() == packed
    for doc_id, text in texts.items():
        assert read[doc_id].ids_crc32 == zlib.crc32(np.asarray(reference(text, 2), "<u4").tobytes())


def test_documents_without_an_id_are_stored_first(spark, scratch_dir):
    docs = spark.createDataFrame([(2, "b c"), (None, "a"), (1, None), (None, "d e f")], "doc_id long, text string")
    token_files.write_token_files(docs, scratch_dir + "/files", PATH)
    rows = token_files.read_token_files(spark, scratch_dir + "/files").orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, None, 1, 2] and [r.n_tokens for r in rows][2] == 1
