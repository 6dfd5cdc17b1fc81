"""Token files: the ids of a whole corpus in document order, packed into 64-bit words.

Each word holds a selector in its top four bits and as many ids of one width as
fit below.  Ids too wide for any selector are escapes: a zero stands in the
packed words and the id itself in a side list.  A page holds whole documents
and is cut into blocks of 8,192 ids; each block's first word is recorded, so
all blocks, and all words of one selector, are decoded together.
Pages are rows of Parquet files and so can lie in any store that Spark writes.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.encoding import word_encoder
from ledgerflow.llm.packing import WORD_TOKENIZER
from ledgerflow.llm.words import text_slices
from ledgerflow.session import fresh_folder
from ledgerflow.sources.tables import read_table

# Ids per word and bits per id, by selector: every width that changes how many ids fit into 60 bits.
COUNTS = (60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3)
WIDTHS = (1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20)
BLOCK = 8192

_PAGE_SCHEMA = ("part int, page int, start_in_part long, n_ids long, doc_ids array<long>, doc_lengths array<long>, "
                "words binary, block_words array<int>, escape_at array<long>, escape_ids array<long>")


def encode_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack ids into words: the words, the first word of each block, and where the escapes are."""
    escapes = np.flatnonzero(ids >> WIDTHS[-1])
    values = ids.astype(np.uint64)
    values[escapes] = 0
    bits = np.zeros(len(ids), np.uint8)
    for width in WIDTHS[:-1]:
        bits += values >= 1 << width
    # bits: the index of the narrowest width that holds the id; widest[i]: the same for n ids from i on
    fits = np.full(len(ids), len(COUNTS) - 1, np.uint8)
    widest, n = bits.copy(), 1
    left = np.minimum(BLOCK - np.arange(len(ids)) % BLOCK, len(ids) - np.arange(len(ids)))
    for selector in range(len(COUNTS) - 1, -1, -1):
        while n < COUNTS[selector]:
            if n < len(widest):
                np.maximum(widest[:-n], bits[n:], out=widest[:-n])
            n += 1
        fits[(widest <= selector) & (left >= n)] = selector
    # near a block's end fewer ids are left than a word holds: the last word is filled up with zeros
    steps = np.asarray(COUNTS, np.uint8)[fits].tobytes()
    begins, at, size = [], 0, len(ids)
    for end in range(BLOCK, size + BLOCK, BLOCK):
        end = min(end, size)
        while at < end:
            begins.append(at)
            at += steps[at]
        at = end
    begins = np.asarray(begins, np.int64)
    selectors = fits[begins]
    words = selectors.astype(np.uint64) << np.uint64(60)
    ends = np.minimum((begins // BLOCK + 1) * BLOCK, size)
    for selector in np.unique(selectors):
        rows = np.flatnonzero(selectors == selector)
        for k in range(COUNTS[selector]):
            there = begins[rows] + k
            inside = there < ends[rows]
            words[rows[inside]] |= values[there[inside]] << np.uint64(k * WIDTHS[selector])
    return words, np.searchsorted(begins, np.arange(0, size, BLOCK)), escapes


def decode_ids(words: np.ndarray, block_words: np.ndarray, n_ids: int,
               escape_at: np.ndarray, escape_ids: np.ndarray) -> np.ndarray:
    """The ids that :func:`encode_ids` packed."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    sizes = np.asarray(COUNTS)[selectors]
    begins = np.cumsum(sizes) - sizes
    lengths = np.diff(np.append(block_words, len(words)))
    begins += np.repeat(np.arange(len(block_words)) * BLOCK - begins[block_words], lengths)
    ids = np.zeros(n_ids + COUNTS[0], np.uint32)
    # last words of blocks carry zeros past the block's end, which the next block's ids must not lose to
    ends = np.repeat(np.minimum(np.arange(1, len(block_words) + 1) * BLOCK, n_ids), lengths)
    for selector in np.unique(selectors):
        rows = np.flatnonzero(selectors == selector)
        shifts = np.arange(COUNTS[selector]) * WIDTHS[selector]
        values = (words[rows, None] >> shifts.astype(np.uint64)) & np.uint64((1 << WIDTHS[selector]) - 1)
        there = begins[rows, None] + np.arange(COUNTS[selector])
        inside = there < ends[rows, None]
        ids[there[inside]] = values[inside]
    ids = ids[:n_ids]
    ids[escape_at] = escape_ids
    return ids


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2,
                      page_ids: int = 16 * BLOCK) -> None:
    """Encode documents, each followed by ``end_id``, and store their ids in ascending ``doc_id`` order.

    A null or empty text is stored as the end id alone; rows with one
    ``doc_id`` are all stored, in any order, those without one first; an empty
    table stores no pages.
    Pages close once they hold ``page_ids`` ids; a longer document fills a page
    of its own.
    """
    def pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = word_encoder(tokenizer), TaskContext.get().partitionId()
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []
        state = {"page": 0, "start": 0}

        def close() -> pa.RecordBatch:
            doc_ids, lengths, ids = zip(*held)
            lengths, ids = np.concatenate(lengths), np.concatenate(ids)
            held.clear()
            words, blocks, escapes = encode_ids(ids)
            row = {"part": part, "page": state["page"], "start_in_part": state["start"], "n_ids": len(ids),
                   "doc_ids": [i for part in doc_ids for i in part.to_pylist()], "doc_lengths": lengths, "words": words.astype("<u8").tobytes(),
                   "block_words": blocks, "escape_at": escapes, "escape_ids": ids[escapes].astype(np.int64)}
            state["page"] += 1
            state["start"] += len(ids)
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in text_slices(batches, "text", 1 << 19):
            ids, begins = encoder.encode(batch.column("text"), end_id)
            held.append((batch.column("doc_id"), np.diff(begins), ids))
            if sum(len(x[2]) for x in held) >= page_ids:
                yield close()
        if held:
            yield close()

    longs = pa.list_(pa.int64())
    schema = pa.schema([("part", pa.int32()), ("page", pa.int32()), ("start_in_part", pa.int64()), ("n_ids", pa.int64()),
                        ("doc_ids", longs), ("doc_lengths", longs), ("words", pa.binary()),
                        ("block_words", pa.list_(pa.int32())), ("escape_at", longs), ("escape_ids", longs)])
    (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(pages, _PAGE_SCHEMA).write.option("compression", "zstd").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit)."""
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                array = lambda name: row[name].values.to_numpy(zero_copy_only=False)
                ids = decode_ids(np.frombuffer(row["words"].as_buffer(), "<u8"), array("block_words"),
                                 row["n_ids"].as_py(), array("escape_at"), array("escape_ids"))
                lengths = array("doc_lengths")
                ends = np.cumsum(lengths)
                offsets = np.concatenate([[0], ends * 4]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    row["doc_ids"].values, pa.array(row["page_start"].as_py() + ends - lengths), pa.array(lengths),
                    pa.Array.from_buffers(pa.binary(), len(lengths), [
                        None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))])],
                    ["doc_id", "start", "n_tokens", "ids"])

    pages = spark.read.schema(_PAGE_SCHEMA).parquet(path)
    # one row per written partition, so this table stays small whatever the corpus holds
    sums = pages.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    earlier = sums.select(F.col("part").alias("earlier"), F.col("part_ids").alias("earlier_ids"))
    begins = (sums.join(earlier, F.col("earlier") < F.col("part"), "left").groupBy("part")
              .agg(F.coalesce(F.sum("earlier_ids"), F.lit(0)).alias("part_start")))
    return (pages.join(F.broadcast(begins), "part")
            .withColumn("page_start", F.col("part_start") + F.col("start_in_part"))
            .select("page_start", "n_ids", "doc_ids", "doc_lengths", "words", "block_words", "escape_at", "escape_ids")
            .mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary"))


def run_token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the token files of a folder's documents and report each document as read back from them."""
    path = fresh_folder(spark, "token-files")
    write_token_files(read_table(spark, source_dir, "documents"), path,
                      os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
