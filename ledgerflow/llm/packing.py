"""Training sequences that never mix documents.

A document of n ids is cut at the binary digits of n: as many sequences of the
full length as fit, then one of each smaller power of two that its remainder
holds.  Every sequence is full, so nothing is padded, and sequences of one
length form a bucket from which batches are drawn.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.encoding import word_encoder
from ledgerflow.llm.words import text_slices
from ledgerflow.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"


def binary_pieces(counts: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut documents of the given lengths: each piece's document, start and length."""
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")
    sizes = longest >> np.arange(longest.bit_length())
    times = (counts[:, None] & sizes) // sizes
    times[:, 0] = counts // longest
    owner = np.repeat(np.arange(len(counts)), times.sum(1))
    length = np.repeat(np.tile(sizes, len(counts)), times.ravel())
    before = np.cumsum(length) - length
    return owner, before - (np.cumsum(counts) - counts)[owner], length


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, longest: int = 2048) -> DataFrame:
    """Encode documents and cut them into sequences of power-of-two lengths.

    Returns one row per sequence: ``doc_id``, ``start`` (ids of the document
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens`` (ids of the document with ``end_id``), ``sequence_id`` and
    ``offset`` (always 0: a sequence holds one piece).  A null or empty text
    has the end id alone, repeated rows are packed each for itself, an empty
    table gives no rows, and other columns are ignored.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in text_slices(batches, "text"):
            ids, begins = encoder.encode(batch.column("text"), end_id)
            counts = np.diff(begins)
            owner, start, length = binary_pieces(counts, longest)
            ends = np.concatenate([[0], np.cumsum(length) * 4]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array(owner)), pa.array(start), pa.array(length),
                pa.Array.from_buffers(pa.binary(), len(length), [
                    None, pa.py_buffer(ends), pa.py_buffer(ids.astype("<u4"))]),
                pa.array(counts[owner])], ["doc_id", "start", "length", "ids", "doc_tokens"])

    pieces = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        pack, "doc_id long, start long, length long, ids binary, doc_tokens long")
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(),
                               "offset": F.lit(0).cast("long")})


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Store sequences in one folder per length, from which a trainer draws batches of equal shape."""
    sequences.withColumnRenamed("length", "bucket").write.partitionBy("bucket").parquet(path)


def with_checksums(sequences: DataFrame) -> DataFrame:
    """Replace the ids by their unsigned CRC-32, as a compact record of what was packed."""
    return sequences.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                            "doc_tokens", "sequence_id", "offset")


def run_pack_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack every document of a folder with the tokenizer in ``TOKENIZER_DIR``."""
    return with_checksums(pack_documents(
        read_table(spark, source_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)))
