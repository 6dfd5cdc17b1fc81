"""Groups of linked documents that meet in posting lists, without pairing off the documents of a list.

A list holds the documents posted under one key.  In each round every list
has one centre, and each of its documents is compared with one centre at
most.  Documents that link join one group, and lists whose documents all lie
in one group are skipped from then on.  After a few rounds a large group of
copies has come together, though most of its pairs were never looked at.  What
is left are pairs across groups; each is compared once, under the first key
under which both documents are posted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.components import connected_components
from ledgerflow.llm.storage import stored

ROUNDS = 3


def posted(sets: DataFrame, least_shared: Column) -> DataFrame:
    """Post documents under their ``keys`` and keep the lists of two and more.

    Linked documents have ``least_shared`` (of ``n_keys``) keys in common.  So
    those that share fewer with any others have no partner and are left out,
    and every document leaves out one key less than that: its most widely held
    ones.  Of the keys that two linked documents share, both still have the
    rarest.  ``weight`` is high for documents whose keys many others hold.
    """
    entries = sets.select("doc_id", F.size("keys").alias("n_keys"), F.explode("keys").alias("key"))
    lists = entries.groupBy("key").agg(F.count("*").alias("held_by")).filter("held_by > 1")
    entries = stored(entries.join(lists, "key"), "postings")
    own = Window.partitionBy("doc_id")
    place = F.row_number().over(own.orderBy(F.desc("held_by"), "key"))
    return stored(entries.withColumns({"place": place, "n_shared": F.count("*").over(own),
                                       "weight": F.sum(F.floor(1000 * F.log2("held_by"))).over(own)})
                  .filter((F.col("n_shared") >= least_shared) & (F.col("place") >= least_shared))
                  .join(sets.drop("keys"), "doc_id").drop("n_keys", "held_by", "n_shared", "place"), "shared-postings")


def _sides(entries: DataFrame, *ends: str) -> list[DataFrame]:
    return [entries.select("key", F.col("doc_id").alias(end), *(F.col(c).alias(f"{c}_{end}") for c in entries.columns if c not in ("key", "doc_id")))
            for end in ends]


def _across_groups(entries: DataFrame, groups: DataFrame) -> DataFrame:
    """Entries with the group of their document, without lists that lie in one group; ``low`` is a list's first group."""
    entries = (entries.drop("component", "low").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
               .withColumn("component", F.coalesce("component", "doc_id")))
    lists = entries.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    return stored(entries.join(lists.select("key", "low"), "key"), "open-postings")


def linked_groups(entries: DataFrame, may_link: Column, confirm: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``node`` and ``component`` of all documents that link, as :func:`connected_components` returns them.

    ``entries`` come from :func:`posted`.  ``may_link`` rules pairs out by their
    columns, which end in ``_a`` and ``_b``; ``confirm`` keeps the pairs that link.
    """
    entries, links = entries.withColumns({"component": F.col("doc_id"), "low": F.lit(None).cast("long")}), None
    for turn in range(ROUNDS):
        left, right = _sides(entries, "a", "b")
        order = F.col("weight_b") if turn == 0 else F.xxhash64("b", "key", F.lit(turn))
        centres = right.groupBy("key").agg(F.max(F.struct(order.alias("order"), *(c for c in right.columns if c != "key"))).alias("centre")).select("key", "centre.*")
        pairs = stored(left.join(centres, "key").filter((F.col("component_a") != F.col("component_b")) & may_link)
                       .groupBy("a").agg(F.max_by("b", F.struct("weight_b", "b")).alias("b")), "pairs")
        if pairs.isEmpty():
            break
        found = confirm(pairs)
        links = stored(connected_components(found if links is None else found.union(links)), "groups")
        entries = _across_groups(entries, links)

    own_keys = entries.groupBy("doc_id").agg(F.sort_array(F.collect_list("key")).alias("keys"))
    left, right = _sides(entries.join(own_keys, "doc_id"), "a", "b")
    # a list's first group is mostly its largest: it is compared with the others, not with itself
    others = left.filter(~F.col("component_a").eqNullSafe(F.col("low_a")))
    once = (F.col("a") > F.col("b")) | F.col("component_b").eqNullSafe(F.col("low_b"))
    first_shared = F.array_intersect("keys_a", "keys_b")[0] == F.col("key")
    pairs = others.join(right, "key").filter((F.col("component_a") != F.col("component_b")) & once & may_link & first_shared).select("a", "b")
    found = confirm(stored(pairs, "pairs"))
    return connected_components(found if links is None else found.union(links))
