"""Removal of passages that an earlier document already holds, word for word.

A window is a run of consecutive words.  Each window is represented by its
anchor, the smallest hash among its shorter runs, so equal windows have equal
anchors and neighbouring windows mostly share one.  Only spans of windows whose
anchor occurs in several documents go on.

A span that an earlier document holds as a whole is covered as a whole.  The
different spans that are left are dealt into shards by anchor; each shard
builds a compressed index of its spans and searches them all in it, and the
smallest document of each match decides.  Spans of an anchor that very many
share are first cut by a second anchor and dealt by both.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.fm_index import FMIndex
from ledgerflow.llm.storage import stored
from ledgerflow.llm.words import Words, by_slices, mix, run_hashes, sequence_hashes, text_slices, within_text
from ledgerflow.sources.tables import read_table

ANCHOR = 8              # words of an anchor
LONGEST = 64            # windows of one span
CROWDED = 1000          # different spans of one anchor beyond which a second anchor cuts them
SHARD_WORDS = 400_000   # words of one index

SPREAD = 64             # parts over which the copies of one span are dealt

_COVERED = "doc_id long, start long, n long"
_SECOND = np.uint64(0xD6E8FEB86659FD93)


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return edges[::2], edges[1::2]


def _least_runs(hashes: np.ndarray, window: int) -> np.ndarray:
    """For each window of words, the smallest hash among its shorter runs."""
    short = min(ANCHOR, window)
    least = sequence_hashes(hashes, short)
    done, width = 1, window - short + 1
    while done < width and len(least):
        step = min(done, width - done)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        done += step
    return least


def _anchors(texts: pa.Array, window: int) -> pa.ListArray:
    """Per text: spans of consecutive windows under one anchor, by first word and number of windows.

    ``mark`` is a hash of all words of the span.
    """
    words = Words(texts)
    hashes = words.hashes()
    least = _least_runs(hashes, window)
    at = np.flatnonzero(within_text(words, window))
    least, owner = least[at], words.text_of[at]
    new = np.ones(len(at), bool)
    new[1:] = (least[1:] != least[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    begins = first[np.cumsum(new) - 1] if len(at) else first
    new |= (np.arange(len(at)) - begins) % LONGEST == 0
    first = np.flatnonzero(new)
    bounds = np.searchsorted(owner[first], np.arange(len(texts) + 1)).astype(np.int32)
    n = np.diff(np.append(first, len(at)))
    marks = run_hashes(hashes, at[first], at[first] + n + window - 1)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.StructArray.from_arrays(
        [pa.array(least[first].view(np.int64)), pa.array(at[first] - words.bounds[owner[first]]), pa.array(n),
         pa.array(marks.view(np.int64))], ["anchor", "start", "n", "mark"]))


def _cut_again(hashes: np.ndarray, begin: np.ndarray, n: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut spans where the second anchor of their windows changes: each piece's span, windows before it, and second anchor."""
    second = _least_runs(mix(hashes ^ _SECOND), window)
    ends = np.cumsum(n)
    span = np.repeat(np.arange(len(n)), n)
    inner = np.arange(len(span)) - np.repeat(ends - n, n)
    of_window = second[begin[span] + inner]
    new = inner == 0
    new[1:] |= of_window[1:] != of_window[:-1]
    return span[new], inner[new], of_window[new]


def _spelled_out(window: int):
    """Turn documents and their spans into the spans' words, crowded ones in pieces under a second anchor."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 1 << 19):
            words = Words(batch.column("text"))
            hashes = words.hashes()
            spans = batch.column("spans")
            owner = np.repeat(np.arange(len(batch)), np.diff(spans.offsets.to_numpy()))
            flat = spans.flatten()
            key, start, n, crowded = (flat.field(f).to_numpy(zero_copy_only=False) for f in ("anchor", "start", "n", "crowded"))
            if crowded.any():
                full = np.flatnonzero(crowded)
                span, inner, second = _cut_again(hashes, words.bounds[owner[full]] + start[full], n[full], window)
                lengths = np.diff(np.append(np.flatnonzero(inner == 0), len(inner)))  # pieces of each span
                last = np.cumsum(lengths) - 1
                pieces = np.diff(np.append(inner, 0))
                pieces[last] = n[full] - inner[last]
                span = full[span]
                rest = ~crowded
                key = np.concatenate([key[rest], mix(key[span].view(np.uint64) ^ second).view(np.int64)])
                start, n = np.concatenate([start[rest], start[span] + inner]), np.concatenate([n[rest], pieces])
                owner = np.concatenate([owner[rest], owner[span]])
            sizes = n + window - 1
            ends = np.concatenate([[0], np.cumsum(sizes)])
            places = np.repeat(words.bounds[owner] + start - ends[:-1], sizes) + np.arange(ends[-1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(key), pa.array(batch.column("doc_id").to_numpy()[owner]), pa.array(start),
                 pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(hashes.view(np.int64)[places]))],
                ["key", "doc_id", "start", "words"])

    return run


def _covered_in_shard(window: int):
    """Index one shard's spans and report the words of windows that a smaller document holds too."""
    def run(table: pa.Table) -> pa.Table:
        words = table["words"].combine_chunks()
        texts = words.flatten().to_numpy().view(np.uint64)
        sizes = np.diff(words.offsets.to_numpy())
        docs, start = table["doc_id"].to_numpy(), table["start"].to_numpy()
        index = FMIndex(texts, sizes, window)
        earliest = np.minimum.reduceat(docs[index.owner[index.order]], index.wide[:-1])
        out = []
        for at in range(0, len(sizes), 20_000):
            part = slice(at, at + 20_000)
            begin = sizes[:at].sum()
            places, groups = index.windows(texts[begin:begin + sizes[part].sum()], sizes[part])
            owner = at + np.searchsorted(np.cumsum(sizes[part]), places, "right")
            hit = earliest[groups] < docs[owner]
            flags = np.zeros(sizes[part].sum() + 1, bool)
            flags[places[hit]] = True
            first, last = _runs(flags)
            owner = at + np.searchsorted(np.cumsum(sizes[part]), first, "right")
            inner = first - (np.cumsum(sizes) - sizes)[owner] + begin
            out.append((docs[owner], start[owner] + inner, last - first + window - 1))
        columns = [np.concatenate([x[k] for x in out]) for k in range(3)]
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "n"])

    return run


def repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Stretches of words that lie in windows a document with a smaller ``doc_id`` holds too.

    Returns ``doc_id``, ``start`` (words before the stretch) and ``n`` words;
    stretches of a document may overlap.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    anchors = by_slices(lambda t: _anchors(t, window), "array<struct<anchor: long, start: long, n: long, mark: long>>", F.col("text"))
    spans = stored(texts.select("doc_id", F.explode(anchors).alias("s")).select("doc_id", "s.*"), "anchors")
    shared = spans.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).filter("low < high")
    spans = stored(spans.join(shared.select("anchor"), "anchor").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD))), "shared-spans")

    kinds = spans.groupBy("anchor", "mark").agg(F.min("doc_id").alias("first"))
    anchors = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), (F.min("first") < F.max("first")).alias("differ"))
    # the facts about a span that very many documents hold are copied to parts, over which these are dealt
    facts = spans.select("anchor", "mark", "part").distinct().join(kinds.join(anchors, "anchor"), ["anchor", "mark"])
    spans = stored(spans.join(facts, ["anchor", "mark", "part"])
                   .select("doc_id", "anchor", "start", "n", "first", "differ", (F.col("kinds") > CROWDED).alias("crowded")), "judged-spans")
    copies = spans.filter("doc_id > first").select("doc_id", "start", (F.col("n") + window - 1).alias("n"))

    wanted = (spans.filter("doc_id = first and differ").groupBy("doc_id")
              .agg(F.collect_list(F.struct("anchor", "start", "n", "crowded")).alias("spans")))
    spelled = stored(texts.join(wanted, "doc_id").select("doc_id", "text", "spans")
                     .mapInArrow(_spelled_out(window), "key long, doc_id long, start long, words array<long>"), "spans")
    total = spelled.agg(F.sum(F.size("words"))).first()[0] or 0
    shards = total // SHARD_WORDS + 1
    found = (spelled.withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(shards))).groupBy("shard")
             .applyInArrow(_covered_in_shard(window), _COVERED))
    return copies.unionByName(found)


def _cut(texts: pa.Array, stretches: pa.Array) -> pa.StructArray:
    words = Words(texts)
    stretches = stretches.fill_null([]) if stretches.null_count else stretches
    owner = np.repeat(np.arange(len(texts)), np.diff(stretches.offsets.to_numpy()))
    flat = stretches.flatten()
    begin = words.bounds[owner] + flat.field("start").to_numpy()
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, begin, 1)
    np.add.at(depth, begin + flat.field("n").to_numpy(), -1)
    gone = np.cumsum(depth)[:-1] > 0
    kept = np.ones(len(words.data), bool)
    edges = np.zeros(len(words.data) + 1, np.int8)
    edges[words.starts[gone]] += 1
    edges[words.ends[gone]] -= 1
    kept = np.cumsum(edges, dtype=np.int8)[:-1] == 0
    sizes = words.per_text(kept) if len(words.data) else np.zeros(len(texts), np.int64)
    left = pa.Array.from_buffers(pa.string(), len(texts), [
        None, pa.py_buffer(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.py_buffer(words.data[kept])])
    return pa.StructArray.from_arrays([pa.array(words.counts, pa.int64()), pa.array(words.per_text(gone), pa.int64()), left],
                                      ["n_words", "n_removed", "text"])


def without_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Cut the words of :func:`repeated_passages` out of every document.

    Returns ``row`` (all columns of ``docs``), ``n_words``, ``n_removed`` and
    ``text``, the text without those words and with all other characters.  Null
    texts count as empty; rows that repeat a ``doc_id`` lose the same stretches;
    an empty table gives no rows.
    """
    stretches = repeated_passages(docs, window).groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("stretches"))

    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, gone in batches:
            parts = [_cut(texts.slice(at, 500), pa.concat_arrays([gone.slice(at, 500)])) for at in range(0, len(texts), 500)]
            yield pa.concat_arrays(parts) if parts else _cut(texts, gone)

    run.__annotations__ = {"batches": Iterator[tuple[pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    cut = F.arrow_udf(run, "n_words long, n_removed long, text string")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.struct("*").alias("row"))
    empty = F.expr("cast(array() as array<struct<start: long, n: long>>)")
    return (rows.join(stretches, "doc_id", "left")
            .select("row", cut(F.col("row.text").cast("string"), F.coalesce("stretches", empty)).alias("cut"))
            .select("row", "cut.*"))


def cut_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and ``n_chars`` counted anew where there is one."""
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return without_repeated_passages(docs, window).select(
        *(new.get(name, F.col("row")[name]).alias(name) for name in docs.columns))


def run_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cut repeated passages of a folder's documents and report counts and a digest of the words left."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    words = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return without_repeated_passages(docs).select("row.doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
