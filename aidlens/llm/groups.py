"""Joins and connected components that stay even when one group holds a large part of all rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidlens.llm import bloom
from aidlens.session import cut_lineage

LARGE_GROUPS = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """Inner join of ``rows`` with one row per group; ``size`` is the group's row count, ``total`` that of ``rows``.

    Groups with more than a thousandth of all rows number under a thousand, so that part of ``groups`` is broadcast and
    its rows stay where they are. All other rows are shuffled, and no key among them is large.
    """
    limit = total / LARGE_GROUPS
    large, rest = groups.filter(F.col(size) > limit), groups.filter(F.col(size) <= limit)
    spread = rows.join(F.broadcast(large), key)
    shuffled = rows.join(F.broadcast(large.select(key)), key, "left_anti").join(rest, key)
    return spread.unionByName(shuffled)


def without_ids(docs: DataFrame, ids: DataFrame, count: int, id_col: str = "doc_id") -> DataFrame:
    """``docs`` less the rows whose id is in ``ids``. Only rows that a Bloom filter of the ids lets pass are shuffled."""
    words = bloom.word_count(count)
    ids = ids.select(F.col(ids.columns[0]).alias("_gone"))
    held = bloom.filter_of(ids.select(F.xxhash64("_gone").alias("h")), words)
    nested = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"))
    tested = bloom.test(nested, held, words, F.xxhash64("id"), "maybe")
    stay = tested.filter(~F.col("maybe"))
    checked = tested.filter("maybe").join(ids, F.col("id") == F.col("_gone"), "left_anti")
    return stay.select("row.*").unionByName(checked.select("row.*"))


def components(edges: DataFrame) -> DataFrame:
    """Connected components of ``edges`` (a, b): one row (id, label) per node, label being the smallest id in reach.

    Alternates two steps until nothing changes: every node hands its smallest neighbour to its larger neighbours, then to
    its smaller ones. Paths shrink to stars in a logarithmic number of rounds, and each round is a grouped minimum
    and a join, so no neighbourhood is ever gathered in one place.
    """
    links = cut_lineage(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    digest = _digest(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        outward = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        outward = outward.distinct()
        lowest = outward.groupBy("a").agg(F.min("b").alias("low"))
        inward = outward.join(lowest, "a").select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("low").alias("b")),
                                                                    F.struct("a", F.col("low").alias("b")))).alias("link"))
        following = cut_lineage(inward.select("link.*").filter("a <> b").distinct())
        before, digest = digest, _digest(following)
        if digest == before:
            break
        links = following
    return links.select(F.col("a").alias("id"), F.col("b").alias("label")).unionByName(
        links.select(F.col("b").alias("id"), F.col("b").alias("label")).distinct())


def _digest(links: DataFrame) -> tuple:
    """Row count and an order-free sum of row hashes: equal for equal link tables."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def union_all(parts: list[DataFrame]) -> DataFrame:
    """All rows of tables with the same columns."""
    return reduce(DataFrame.unionByName, parts)
