"""SentencePiece encoding and decoding by the likeliest split into pieces.

Pieces lie in a double-array trie: from node n, byte b leads to
``base[n] + b + 1`` if that cell's ``check`` is n.  For each stretch of text the
best split is found position by position (Viterbi).  Characters without a piece
become one piece per byte.  Spaces are part of pieces; one is put before each
text and taken away again on decoding, so decoding returns the text exactly.
"""

from __future__ import annotations

import math
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.encoding import Memo
from ledgerflow.llm.words import by_slices, text_slices
from ledgerflow.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
_MARK = "▁"


class Trie:
    """A double-array trie from byte strings to numbers."""

    def __init__(self, keys: dict[bytes, int]):
        children: list[dict[int, int]] = [{}]
        value = [-1]
        for key, number in keys.items():
            node = 0
            for byte in key:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    value.append(-1)
                node = children[node][byte]
            value[node] = number
        size = 2 * len(children) + 1024
        self.base, self.check, self.value = [0] * size, [-1] * size, [-1] * size
        self.check[0], self.value[0] = 0, value[0]
        queue, free, top = [(0, 0)], 257, 257
        for node, cell in queue:
            own = children[node]
            if not own:
                continue
            while self.check[free] >= 0:
                free += 1
            # one child fills the first gap; more go near the end, where they fit after few tries
            base = (free if len(own) == 1 else max(free, top - 256)) - min(own) - 1
            while any(self.check[base + b + 1] >= 0 for b in own):
                base += 1
            top = max(top, base + max(own) + 1)
            if top + 600 > len(self.check):
                more = len(self.check)
                self.base += [0] * more
                self.check += [-1] * more
                self.value += [-1] * more
            self.base[cell] = base
            for byte, child in own.items():
                self.check[base + byte + 1], self.value[base + byte + 1] = cell, value[child]
                queue.append((child, base + byte + 1))


class UnigramModel:
    """Pieces with log scores, from a SentencePiece model file.

    Files of merge-based models hold each piece's rank instead of a log
    probability (``ranked``); ranks become scores by Zipf's law, with which
    :func:`learned_scores` makes a first split of real text.
    """

    def __init__(self, pieces: list[tuple[str, float]], byte_ids: dict[int, int], ranked: bool = False):
        own = {i for i in byte_ids.values()}
        keys = {p.replace(_MARK, " ").encode(): i for i, (p, s) in enumerate(pieces) if i not in own and s is not None}
        self.trie = Trie(keys)
        self.scores = [0.0 if s is None else -math.log(2 - s) if ranked else s for _, s in pieces]
        self.byte_ids = byte_ids
        self.unknown = min(self.scores) - 10
        # without a piece that runs on past a space, texts can be cut before every space
        self.cut_at_spaces = not any(b" " in key.lstrip(b" ") for key in keys)
        self._bytes = [p.replace(_MARK, " ").encode() if s is not None else b"" for p, s in pieces]
        for byte, i in byte_ids.items():
            self._bytes[i] = bytes([byte])
        self._sizes = np.array([len(b) for b in self._bytes], np.int64)
        self._begins = np.cumsum(self._sizes) - self._sizes
        self._flat = np.frombuffer(b"".join(self._bytes), np.uint8)
        self._memo = Memo(self._split_all, 500_000)

    @classmethod
    def from_file(cls, path: str, ranked: bool = True, scores: bytes | None = None) -> UnigramModel:
        """``scores`` (64-bit floats, one per piece) replace those of the file."""
        from sentencepiece import SentencePieceProcessor

        file = SentencePieceProcessor(model_file=path)
        ids = range(file.get_piece_size())
        byte_ids = {int(file.id_to_piece(i)[3:5], 16): i for i in ids if file.is_byte(i)}
        special = lambda i: file.is_control(i) or file.is_unknown(i) or file.is_unused(i)
        given = file.get_score if scores is None else np.frombuffer(scores).__getitem__
        return cls([(file.id_to_piece(i), None if special(i) else float(given(i))) for i in ids], byte_ids, ranked and scores is None)

    def split(self, text: bytes) -> list[int]:
        """The ids of the best split; of equal ones, that with the longest last piece."""
        base, check, value, scores = self.trie.base, self.trie.check, self.trie.value, self.scores
        best, came = [-math.inf] * (len(text) + 1), [(0, -1)] * (len(text) + 1)
        best[0] = 0.0
        for begin in range(len(text)):
            so_far = best[begin]
            if so_far == -math.inf:
                continue
            node, at = 0, begin
            for byte in text[begin:]:
                next_node = base[node] + byte + 1
                if next_node >= len(check) or check[next_node] != node:
                    break
                node, at = next_node, at + 1
                piece = value[node]
                if piece >= 0 and so_far + scores[piece] > best[at]:
                    best[at], came[at] = so_far + scores[piece], (begin, piece)
            lead = text[begin]
            end = begin + (1 if lead < 192 else 2 if lead < 224 else 3 if lead < 240 else 4)
            if so_far + self.unknown > best[end]:
                best[end], came[end] = so_far + self.unknown, (begin, -1)
        out, end = [], len(text)
        while end:
            begin, piece = came[end]
            out += [piece] if piece >= 0 else [self.byte_ids[b] for b in reversed(text[begin:end])]
            end = begin
        return out[::-1]

    def _split_all(self, units: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        parts = [self.split(u) for u in units]
        return np.array([i for p in parts for i in p], np.uint32), np.array([len(p) for p in parts], np.int64)

    def units(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The stretches of text that are split each for itself, and where each text's begin (one more than texts)."""
        texts = pc.fill_null(texts.cast(pa.binary()), b"")
        filled = pc.greater(pc.binary_length(texts), 0)
        marked = pc.if_else(filled, pc.binary_join_element_wise(b" ", texts, b""), texts)
        offsets = np.frombuffer(marked.buffers()[1], np.int32)[marked.offset:marked.offset + len(marked) + 1].astype(np.int64)
        first, size = int(offsets[0]), int(offsets[-1] - offsets[0])
        data = np.frombuffer(marked.buffers()[2], np.uint8, size, first) if size else np.zeros(0, np.uint8)
        begins = np.zeros(size + 1, bool)
        if self.cut_at_spaces and size:
            space = data == 32
            begins[:size] = space
            begins[1:size] &= ~space[:-1]
        begins[offsets - first] = True
        cuts = np.flatnonzero(begins)
        units = pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(data)])
        return units, np.searchsorted(cuts, offsets - first)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text; null and empty texts have none."""
        units, begins = self.units(texts)
        ids, totals = self._memo.gather(self._memo.slots(units))
        return pa.ListArray.from_arrays(pa.array(totals[begins].astype(np.int32)), pa.array(ids.astype(np.int32)))

    def split_units(self, units: pa.Array) -> pa.ListArray:
        """The ids of each stretch of :meth:`units`, none of which is kept in memory."""
        ids, lengths = self._split_all(units.to_pylist())
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)), pa.array(ids.astype(np.int32)))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts that lists of ids stand for."""
        bounds, flat = ids.offsets.to_numpy(), ids.flatten().to_numpy()
        sizes = self._sizes[flat]
        totals = np.concatenate([[0], np.cumsum(sizes)])
        data = self._flat[np.repeat(self._begins[flat] - totals[:-1], sizes) + np.arange(totals[-1])]
        begins = totals[bounds - bounds[0]]
        kept = np.ones(len(data), bool)
        kept[begins[:-1][np.diff(begins) > 0]] = False  # the space put before each text
        ends = np.concatenate([[0], np.cumsum(kept)])[begins].astype(np.int32)
        return pa.Array.from_buffers(pa.string(), len(ids), [None, pa.py_buffer(ends), pa.py_buffer(data[kept])])


@lru_cache(maxsize=2)
def unigram_model(path: str, scores: bytes | None = None) -> UnigramModel:
    """This worker's model for a file, kept between tasks."""
    return UnigramModel.from_file(path, scores=scores)


def learned_scores(docs: DataFrame, model: str) -> bytes:
    """Log probabilities of the pieces, counted in a first split of all documents.

    Texts repeat their words, so each distinct stretch of text is split once and
    its pieces count as often as it occurs.  Pieces that occur nowhere count as
    half a one.  An empty table gives all pieces the same score.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = unigram_model(model)
        for batch in text_slices(batches, "text"):
            yield pa.RecordBatch.from_arrays(own.units(batch.column("text"))[0].value_counts().flatten(), ["unit", "n"])

    def split(units: pa.Array) -> pa.Array:
        return unigram_model(model).split_units(units)

    split.__annotations__ = {"units": pa.Array, "return": pa.Array}
    units = (docs.select(F.col("text").cast("string")).mapInArrow(count, "unit binary, n long")
             .groupBy("unit").agg(F.sum("n").alias("n")))
    found = (units.select(F.explode(F.arrow_udf(split, "array<int>")("unit")).alias("piece"), "n")
             .groupBy("piece").agg(F.sum("n").alias("n")).collect())
    counts = np.full(len(unigram_model(model).scores), 0.5)
    for row in found:  # one row per piece at most
        counts[row["piece"]] += row["n"]
    return np.log(counts / counts.sum()).tobytes()


def encode(text: Column, model: str, scores: bytes | None = None) -> Column:
    """A text column's ids by the SentencePiece file ``model``; none for null and empty texts."""
    return by_slices(lambda texts: unigram_model(model, scores).encode(texts), "array<int>", text)


def decode(ids: Column, model: str) -> Column:
    """The texts of a column of ids; null counts as no ids."""
    def run(lists):
        return unigram_model(model).decode(pa.concat_arrays([lists.fill_null([]) if lists.null_count else lists]))

    run.__annotations__ = {"lists": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "string")(ids)


def round_trip(text: Column, model: str, scores: bytes | None = None) -> Column:
    """Encode and decode texts without handing ids over in between: ``n_pieces``, the ids' ``ids_crc32``, and whether the text was ``restored``."""
    def run(texts: pa.Array) -> pa.StructArray:
        own = unigram_model(model, scores)
        ids = own.encode(texts)
        restored = pc.equal(own.decode(ids), pc.fill_null(texts, ""))
        bounds, flat = ids.offsets.to_numpy(), memoryview(ids.flatten().to_numpy().astype("<u4")).cast("B")
        sums = [zlib.crc32(flat[4 * (begin - bounds[0]):4 * (end - bounds[0])]) for begin, end in zip(bounds[:-1], bounds[1:])]
        return pa.StructArray.from_arrays([pa.array(np.diff(bounds).astype(np.int64)), pa.array(sums, pa.int64()), restored],
                                          ["n_pieces", "ids_crc32", "restored"])

    return by_slices(run, "n_pieces long, ids_crc32 long, restored boolean", text)


def run_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Learn scores from a folder's documents, encode every one, decode it again, and report both."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return docs.select("doc_id", round_trip(F.col("text"), model, learned_scores(docs, model)).alias("found")).select("doc_id", "found.*")
