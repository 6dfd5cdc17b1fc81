import re
from collections import Counter

import pyarrow as pa

from ledgerflow.llm import quality
from tests.helpers import data_dir

ODD_TEXTS = [None, "", "\n\n \n", "a b c", "a b c a b c a b", "x\nx\n x\nx \nx\n\n\n", "#*$%&|<> été É\x0bcd\n" * 40,
             "one two three\n" * 200, "LOUD words HERE " * 30, "plain prose, nothing odd about it at all. " * 2]


def plainly(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = (text or "").split("\n")
    again = sum(1 for i, line in enumerate(lines) if re.search(r"[^\x20\x09-\x0D]", line) and line in lines[:i])
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), again, len(covered)]


def test_measurements_follow_their_definition():
    for at in (0, 3):
        found = quality.measure(pa.array(ODD_TEXTS).slice(at)).to_pylist()
        for text, row in zip(ODD_TEXTS[at:], found):
            assert [row[m] for m in quality.MEASURES[:5]] == plainly(text)


def test_whole_table_equals_plain_counts_and_keeps_good_documents(spark):
    folder = data_dir("sf0.01")
    texts = {r.doc_id: r.text for r in spark.read.parquet(folder + "/documents.parquet").collect()}
    good = {r.doc_id: r.quality for r in spark.read.parquet(folder + "/labels.parquet").collect()}
    kept = Counter()
    for row in quality.run_quality_rules(spark, folder).collect():
        plain = plainly(texts[row.doc_id])
        assert list(row)[1:6] == plain
        assert row.base_failed == (plain[0] < 50 or 100 * plain[4] > 50 * plain[0])
        assert not (row.base_failed and row.kept)
        if row.doc_id in good and not row.base_failed:
            kept[good[row.doc_id], row.kept] += 1
    assert kept[1, True] > 0.99 * (kept[1, True] + kept[1, False])
    assert kept[0, False] > 0.5 * (kept[0, True] + kept[0, False])


def test_policies_filter_rows_and_ablation_counts_them(spark):
    docs = spark.createDataFrame([(i, t, "m", i) for i, t in enumerate(ODD_TEXTS)],
                                 "doc_id long, text string, measured string, failed long")
    ledger = quality.quality_ledger(docs)
    bits = {r.doc_id: r.failed for r in ledger.collect()}
    kept = quality.keep_good_documents(docs, "base-1")
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, b in bits.items() if not b & quality.mask("base-1")}
    for row in quality.ablation(ledger, "corpus-1").collect():
        bit = 1 << list(quality.RULES).index(row.rule)
        assert row.rejected == sum(1 for b in bits.values() if b & bit)
        assert row.rejected_alone == sum(1 for b in bits.values() if b == bit)
    assert quality.quality_ledger(docs.limit(0)).count() == 0
