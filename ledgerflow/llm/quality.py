"""Quality rules kept as a ledger: measure every document once, decide later.

A document's measurements and one failure bit per rule are stored together.  A
policy is a named, versioned set of rules, that is, a bit mask: applying
another policy, or asking what a rule alone rejects, reads the stored bits and
no text.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.words import Words, by_slices, mix, sequence_hashes, within_text
from ledgerflow.sources.tables import read_table

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_letters")

# Rule name and failing condition over the measurements; a rule's place is its bit and never changes.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "capitals": "2 * n_capitals > n_letters",
    "repeated_lines": "n_dup_lines >= 5 AND 10 * n_dup_lines > 3 * n_lines",
    "word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
}

POLICIES = {
    "base-1": ("too_few_words", "repeated_words"),
    "corpus-1": tuple(RULES),
}


def measure(texts: pa.Array) -> pa.StructArray:
    """The measurements of each text."""
    words = Words(texts)
    lines = Words(texts, separators=b"\n")
    data = words.data
    table = np.zeros((4, 256), bool)
    table[0, list(b"#*$%&|<>")] = True
    table[1, 65:91] = True
    table[2, 65:91] = table[2, 97:123] = True
    table[3, :128] = table[3, 192:] = True  # first bytes of characters
    spaces = np.isin(np.arange(256), list(b"\t\n\x0b\x0c\r "))

    runs = sequence_hashes(words.hashes(), 3)
    valid = within_text(words, 3)
    repeated = np.zeros(len(words) + 2, bool)
    again = _repeated(runs[valid], words.text_of[:len(runs)][valid])
    at = np.flatnonzero(valid)[again]
    for k in range(3):
        repeated[at + k] = True

    holds_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    line_keys = lines.hashes() ^ mix(lines.text_of.astype(np.uint64))
    _, firsts = np.unique(line_keys, return_index=True)
    later = np.ones(len(lines), bool)
    later[firsts] = False

    values = [words.counts, words.per_text((table[3] & ~spaces)[data]), words.per_text(table[0][data]),
              lines.per_text(later & holds_word), words.per_text(repeated[:len(words)]), lines.per_text(holds_word),
              words.per_text(table[1][data]), words.per_text(table[2][data])]
    return pa.StructArray.from_arrays([pa.array(v, pa.int64()) for v in values], MEASURES)


def _repeated(runs: np.ndarray, text_of: np.ndarray) -> np.ndarray:
    """Which runs occur at least twice in their text."""
    keys = runs ^ mix(text_of.astype(np.uint64))
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(0, np.int64)
    places = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    return np.flatnonzero(twice[places] == keys)


def measurements(text: Column) -> Column:
    """The measurements of a text column as a struct."""
    return by_slices(measure, ", ".join(f"{m} long" for m in MEASURES), text)


def failure_bits(measured: str) -> Column:
    """One bit per failed rule, from the struct column of measurements."""
    bits = F.lit(0).cast("long")
    for place, rule in enumerate(RULES.values()):
        rule = re.sub("|".join(MEASURES), lambda name: f"{measured}.{name[0]}", rule)
        bits = bits.bitwiseOR(F.when(F.expr(rule), F.lit(1 << place)).otherwise(0).cast("long"))
    return bits


def mask(policy: str) -> int:
    """The bits of a policy's rules."""
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def passes(bits: Column, policy: str) -> Column:
    """Whether a document with these failure bits passes a policy."""
    return bits.bitwiseAND(F.lit(mask(policy))) == 0


def quality_ledger(docs: DataFrame) -> DataFrame:
    """Measure every document: ``doc_id``, the measurements and ``failed`` (a bit per rule).

    A null text counts as empty and fails for want of words; repeated rows are
    measured each for itself; an empty table gives an empty ledger; other
    columns are ignored.
    """
    return (docs.select(F.col("doc_id"), measurements(F.col("text")).alias("measured"))
            .select("doc_id", "measured.*", failure_bits("measured").alias("failed")))


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that no other rule rejects."""
    failed = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask(policy))).alias("bits")).count()
    rules = F.explode(F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(1 << list(RULES).index(rule)).alias("bit"))
                                for rule in POLICIES[policy])))
    return (failed.select("bits", "count", rules.alias("r")).groupBy("r.rule")
            .agg(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("rejected"),
                 F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("rejected_alone")))


def keep_good_documents(docs: DataFrame, policy: str = "corpus-1") -> DataFrame:
    """The rows whose text passes a policy, with all their columns."""
    rows = docs.select(F.struct("*").alias("row"), measurements(F.col("text")).alias("measured"))
    return rows.filter(passes(failure_bits("measured"), policy)).select("row.*")


def run_quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure and judge every document of a folder."""
    ledger = quality_ledger(read_table(spark, source_dir, "documents"))
    return ledger.select("doc_id", *MEASURES[:5], (~passes(F.col("failed"), "base-1")).alias("base_failed"),
                         passes(F.col("failed"), "corpus-1").alias("kept"))
