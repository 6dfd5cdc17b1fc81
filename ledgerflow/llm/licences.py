"""Licence notices found by their sentences.

Texts are cut into sentences and normalised.  A sentence that occurs in a known
notice has a number; a notice is a sequence of such numbers, and a document
carries it if its own numbers hold that sequence in order and without a gap.
"""

from __future__ import annotations

import re
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources.tables import read_table

# Licence identifier and the sentences of its notice, for each wording in common use.
NOTICES = [
    ("MIT", ["Released under the MIT License"]),
    ("MIT", ["Licensed under the MIT License"]),
    ("MIT", ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
             "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
             "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
             "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
             "following conditions",
             "The above copyright notice and this permission notice shall be included in all copies or substantial "
             "portions of the Software"]),
    ("Apache-2.0", ["Licensed under the Apache License, Version 2.0"]),
    ("Apache-2.0", ["Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                    "in compliance with the License"]),
    ("GPL-3.0-only", ["This work is licensed under the GNU General Public License, version 3"]),
    ("GPL-2.0-only", ["This work is licensed under the GNU General Public License, version 2"]),
    ("GPL-3.0-or-later", ["This program is free software: you can redistribute it and/or modify it under the terms of "
                          "the GNU General Public License as published by the Free Software Foundation, either version "
                          "3 of the License, or (at your option) any later version",
                          "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; "
                          "without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE"]),
    ("CC-BY-NC-4.0", ["Licensed under CC BY-NC 4.0"]),
    ("CC-BY-4.0", ["Licensed under CC BY 4.0"]),
    ("all-rights-reserved", ["All rights reserved"]),
]

_END = r"[.!?:](?=\s|$)|\n\s*\n"


def _known_sentences(notice: list[str]) -> list[str]:
    """A notice's sentences, cut and normalised as those of texts are."""
    parts = (re.sub("[^a-z0-9]+", " ", part.lower()).strip() for sentence in notice for part in re.split(_END, sentence))
    known = [part for part in parts if part]
    if not known:
        raise ValueError(f"no letters a to z or digits in the notice {notice}")
    return known


def _normalised(sentence: Column) -> Column:
    """Words in lower case with one space, or one line break, between them."""
    words = F.regexp_replace(F.lower(sentence), r"[^a-z0-9\r\n]+", " ")
    return F.trim(F.regexp_replace(words, r" ?[\r\n][ \r\n]*", "\n"), F.lit(" \n"))


def licence_notices(docs: DataFrame, notices: list[tuple[str, list[str]]] = NOTICES) -> DataFrame:
    """``doc_id``, ``sentences`` (numbers of the known sentences, in order) and ``licences`` of every document.

    Sentences end at a stop before white space or at an empty line.  A known
    sentence may also begin or end at a single line break, and run over several
    lines; case and punctuation within it don't matter.  Null and empty texts
    have neither; repeated rows are scanned each for itself; an empty table
    gives no rows; other columns are ignored.
    """
    numbers: dict[str, int] = {}
    paths = [(name, ",".join(str(numbers.setdefault(s, len(numbers) + 1)) for s in _known_sentences(notice))) for name, notice in notices]
    known = F.create_map(*chain.from_iterable((F.lit(s), F.lit(n)) for s, n in numbers.items()))
    # whole lines that hold a known sentence, the longest one if several begin there
    lines = "(?m)^(?:" + "|".join(s.replace(" ", "[ \n]") for s in sorted(numbers, key=len, reverse=True)) + ")$"
    rules = F.array(*(F.struct(F.lit(name).alias("name"), F.lit(f",{path},").alias("path")) for name, path in paths))
    parts = F.split(F.coalesce(F.col("text"), F.lit("")), _END)
    held = F.flatten(F.transform(parts, lambda s: F.regexp_extract_all(_normalised(s), F.lit(lines), F.lit(0))))
    found = F.transform(held, lambda s: F.element_at(known, F.translate(s, "\n", " ")))
    path = F.concat(F.lit(","), F.array_join(F.col("sentences").cast("array<string>"), ","), F.lit(","))
    matched = F.filter(rules, lambda r: F.contains(path, r["path"]))
    return (docs.select("doc_id", found.alias("sentences"))
            .select("doc_id", "sentences", F.array_distinct(F.transform(matched, lambda r: r["name"])).alias("licences")))


def run_licence_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scan every document of a folder for licence notices."""
    return licence_notices(read_table(spark, source_dir, "documents"))
