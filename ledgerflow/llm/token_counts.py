"""Token counts that follow edits without encoding a document again.

A document's words are grouped into leaves, and a tree of sums over the leaves'
token counts is kept with it.  An edit touches the leaves it overlaps and, where
it reaches a leaf's end, the next one, since words may grow together there.
Only these leaves are encoded again; the sums above them are updated.

Leaves whose texts an edit joins stay in the tree: the last one holds the joined
text, the others become empty.  So a tree serves any number of edits.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.encoding import WordEncoder, word_encoder
from ledgerflow.llm.packing import WORD_TOKENIZER
from ledgerflow.llm.words import Words, by_slices, text_slices
from ledgerflow.sources.tables import read_table

LEAF = 32  # words
CLOSING_NOTE = "\n\nE-mail addresses in this text are masked."
_EDITS = "array<struct<begin: long, end: long, text: string>>"
_RESULTS = {"doc_id": "long", "n_edits": "long", "tokens_before": "long", "tokens_after": "long", "leaves_encoded": "long",
            "text": "string", "leaves": "array<long>", "tree": "array<long>"}


def _tree(leaves: np.ndarray) -> np.ndarray:
    """Sums over leaves: entry 1 holds the total, entry i the sum of entries 2i and 2i + 1."""
    width = 1 << max(0, int(len(leaves) - 1).bit_length())
    levels = [np.pad(leaves, (0, width - len(leaves)))]
    while len(levels[-1]) > 1:
        levels.append(levels[-1].reshape(-1, 2).sum(1))
    return np.concatenate([[0], *levels[::-1]])


def _lists(parts: list[np.ndarray]) -> pa.ListArray:
    ends = np.concatenate([[0], np.cumsum([len(x) for x in parts])]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(np.concatenate([*parts, np.zeros(0, np.int64)]).astype(np.int64)))


def counted(texts: pa.Array, encoder: WordEncoder) -> pa.StructArray:
    """Each text's leaves (their first bytes) and tree of token counts."""
    words = Words(texts)
    ends = np.empty(2 * len(words), np.int64)
    units = pa.array([], pa.string())
    if len(words):
        ends[::2], ends[1::2] = words.starts, words.ends
        offsets = np.append(ends, len(words.data)).astype(np.int32)
        units = pa.Array.from_buffers(pa.string(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(words.data)])[::2]
    sums = np.concatenate([[0], np.cumsum(encoder.word_counts(units))])
    leaves, trees = [], []
    for begin, end, base in zip(words.bounds[:-1], words.bounds[1:], words.offsets):
        cuts = np.arange(begin, max(end, begin + 1), LEAF)
        leaves.append(np.concatenate([[0], words.starts[cuts[1:]] - base]))
        trees.append(_tree(np.diff(sums[np.append(cuts, end)])))
    return pa.StructArray.from_arrays([_lists(leaves), _lists(trees)], ["leaves", "tree"])


def _edited(text: bytes, leaves: np.ndarray, edits: list[dict]) -> tuple[bytes, np.ndarray, list[tuple[int, int, str]]]:
    """The new text, its leaves, and what to encode again: first and last leaf with their joined text."""
    pieces, groups, regions, done = [], [], [], 0
    for edit in sorted(edits, key=lambda e: e["begin"]):
        first = int(np.searchsorted(leaves, edit["begin"], "right")) - 1
        last = int(np.searchsorted(leaves, edit["end"], "right")) - 1
        if groups and first <= groups[-1][1]:
            groups[-1][1] = max(last, groups[-1][1])
            groups[-1][2].append(edit)
        else:
            groups.append([first, last, [edit]])
    bounds, moved = np.append(leaves, len(text)), leaves.copy()
    for first, last, own in groups:
        pieces.append(text[done:bounds[first]])
        at, part = bounds[first], []
        for edit in own:
            part += [text[at:edit["begin"]], (edit["text"] or "").encode()]
            at = edit["end"]
        done = bounds[last + 1]
        region = b"".join([*part, text[at:done]])
        pieces.append(region)
        regions.append((first, last, region.decode()))
        moved[first:last + 1] = moved[first]
        moved[last + 1:] += len(region) - (done - bounds[first])
    return b"".join([*pieces, text[done:]]), moved, regions


def apply_edits(documents: list[tuple[bytes, np.ndarray, np.ndarray, list[dict]]],
                encoder: WordEncoder) -> list[tuple[bytes, np.ndarray, np.ndarray, int]]:
    """Replace byte ranges that don't overlap, for documents of text, leaves, tree and edits.

    Returns each one's new text, leaves and tree, and how many leaves were
    encoded again; those of all documents are encoded in one call.
    """
    edited = [_edited(text, leaves, edits) for text, leaves, _, edits in documents]
    _, begins = encoder.encode(pa.array([region for *_, regions in edited for *_, region in regions], pa.string()))
    counts, out = iter(np.diff(begins).tolist()), []
    for (text, leaves, regions), (_, _, tree, _) in zip(edited, documents):
        tree, width, touched = tree.copy(), len(tree) // 2, 0
        for first, last, _ in regions:
            new = next(counts)
            for leaf in range(first, last + 1):
                change, node = (new if leaf == last else 0) - tree[width + leaf], width + leaf
                while node:
                    tree[node] += change
                    node //= 2
            touched += last + 1 - first
        out.append((text, leaves, tree, touched))
    return out


def count_tokens(docs: DataFrame, tokenizer: str, *others: Column) -> DataFrame:
    """``docs`` (as ``row``) with ``leaves`` and ``tree``; a null text counts as empty and has no tokens.

    ``others`` are more columns to compute from ``docs`` in the same pass.
    """
    count = by_slices(lambda texts: counted(texts, word_encoder(tokenizer)), "leaves array<long>, tree array<long>", F.col("text"))
    return docs.select(F.struct("*").alias("row"), *others, count.alias("count")).select("*", "count.*").drop("count")


def recounted(batches: Iterator[pa.RecordBatch], encoder: WordEncoder) -> Iterator[pa.RecordBatch]:
    """Apply the ``edits`` of batches as :func:`recount` does, a few megabytes of text at a time.

    The columns are ``doc_id``, ``text``, ``leaves``, ``tree``, ``edits`` and others, which are passed on.
    """
    for batch in text_slices(batches, "text"):
        trees, leaves, texts, edits = (batch.column(c) for c in ("tree", "leaves", "text", "edits"))
        before = [trees[i].values[1].as_py() for i in range(len(batch))]
        after, touched, n = list(before), [0] * len(batch), [0] * len(batch)
        results = {}  # of edited rows; the others pass on what they had
        rows = np.flatnonzero(np.asarray(edits.value_lengths().fill_null(0))).tolist()
        documents = [((texts[i].as_py() or "").encode(), leaves[i].values.to_numpy(), trees[i].values.to_numpy(), edits[i].as_py())
                     for i in rows]
        for i, (*_, own), (text, moved, tree, encoded) in zip(rows, documents, apply_edits(documents, encoder) if rows else []):
            after[i], n[i], touched[i], results[i] = int(tree[1]), len(own), encoded, (text.decode(), moved, tree)
        if results:
            rows = range(len(batch))
            texts = pa.array([results[i][0] if i in results else texts[i].as_py() for i in rows], pa.string())
            leaves, trees = (_lists([results[i][k] if i in results else old[i].values.to_numpy() for i in rows])
                             for k, old in ((1, leaves), (2, trees)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in (n, before, after, touched)), texts, leaves, trees,
             *batch.columns[5:]], [*_RESULTS, *batch.schema.names[5:]])


def recount(counts: DataFrame, tokenizer: str) -> DataFrame:
    """Apply ``edits`` (byte ranges and their new texts) to counted documents.

    Takes ``doc_id``, ``text``, ``leaves``, ``tree`` and ``edits``; returns
    ``doc_id``, ``n_edits``, ``tokens_before``, ``tokens_after`` and
    ``leaves_encoded``, and the new ``text``, ``leaves`` and ``tree``, to which
    further edits can be applied.  Null edits count as none, null texts as
    empty; empty tables give no rows.  Other columns are kept, unless they have
    the name of a result.
    """
    taken = {*_RESULTS, "edits"}
    others = [f for f in counts.schema if f.name.lower() not in taken]
    results = T.StructType.fromDDL(", ".join(f"{name} {kind}" for name, kind in _RESULTS.items()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return recounted(batches, word_encoder(tokenizer))

    return (counts.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), "leaves", "tree", F.col("edits").cast(_EDITS),
                          *(counts[f"`{f.name}`"] for f in others)).mapInArrow(run, T.StructType([*results, *others])))


def address_edits(texts: pa.Array) -> pa.ListArray:
    """Edits that put ``[address]`` in place of every word with an at sign inside."""
    words = Words(texts)
    signs = np.flatnonzero(words.data == 64)
    at = np.unique(np.searchsorted(words.starts, signs, "right") - 1)
    at = at[words.ends[at] - words.starts[at] > 2] if len(at) else at
    owner = words.text_of[at]
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.StructArray.from_arrays(
        [pa.array(words.starts[at] - words.offsets[owner]), pa.array(words.ends[at] - words.offsets[owner]),
         pa.array(["[address]"] * len(at), pa.string())], ["begin", "end", "text"]))


def run_recount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts of a folder's documents as their e-mail addresses are masked and then each text gets a closing note.

    The note is counted on the trees that the masking left.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    counts = count_tokens(docs, tokenizer, by_slices(address_edits, _EDITS, F.col("text")).alias("edits"))
    masked = recount(counts.select("row.*", "leaves", "tree", "edits"), tokenizer)
    end = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    note = F.array(F.struct(end.alias("begin"), end.alias("end"), F.lit(CLOSING_NOTE).alias("text")))
    masked = masked.withColumnsRenamed({"n_edits": "addresses", "tokens_before": "tokens", "tokens_after": "tokens_masked",
                                        "leaves_encoded": "leaves_masked"})
    return recount(masked.withColumn("edits", note), tokenizer).select(
        "doc_id", "addresses", "tokens", "tokens_masked", "leaves_masked", F.col("tokens_after").alias("tokens_noted"),
        F.col("leaves_encoded").alias("leaves_noted"))
