"""Near-duplicate documents from bottom-k sketches of their word shingles.

One hash function maps every shingle to 64 bits, and a document's sketch is its
``k`` smallest values.  The ``k`` smallest values of the union of two documents
lie in both sketches with the probability of their Jaccard similarity, so two
sketches of similar documents share many values, and

1. inverted lists of retained values generate the candidate pairs,
2. the sketch of the union estimates their similarity and drops most of them,
3. the full shingle sets verify the rest exactly.

Documents with equal shingle sets form one class first.  Only values found in
two classes or more are looked at again, and of each sketch only its rarest
values are listed, as many as are needed for two sketches with enough shared
values to meet in one list.  So a passage that many documents quote makes no
candidates unless it is most of their text.

Every member of a list is compared with a few pivots drawn from it, so a large
group of copies costs a few pairs a member and falls into one component.  Pairs
within one component need no comparison.  The pairs left over, between different
components, are compared too, so no link is lost; a bound on their symmetric
difference, from one parity bit per hash residue, drops most of them in the join.

Only members outside a list's largest component are compared with all others.  Where
many are left outside, such as documents that share a template but little else, their
full sets are indexed instead, by the rarest shingles only: so many that two sets
without a common one among them differ too much.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cloudtally.llm.words import encoded, hash_windows, hash_words, map_documents
from cloudtally.session import new_run_dir

SKETCH_SIZE = 64
LEAST_SHARED = 30  # of 64 values; fewer are shared at similarity 0.75 about once in a million pairs
PERCENT = 75
PIVOTS = 6
PIVOT_ROUNDS = 2
MOST_COMPARED = 100  # members outside a list's largest component that are compared with all others
SIZE_STEP = 1.03  # sets are indexed for partners of each size, in steps of this factor
PARITY_BITS = 1024
MEMBER = ("set_id", "n_shingles", "parity")


def shingle_set(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the text's lower-cased word shingles."""
    return np.unique(hash_windows(hash_words(encoded(text).lower().split()), width).view(np.int64))


def _set_id(shingles: np.ndarray) -> int:
    return int(np.array([xxh3_64_intdigest(shingles.tobytes())], np.uint64).view(np.int64)[0])


def _parity(shingles: np.ndarray) -> np.ndarray:
    """For each of ``PARITY_BITS`` residues, whether an odd number of shingles has it."""
    odd = np.bincount(shingles & (PARITY_BITS - 1), minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _small(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The batches in parts of a few hundred rows, as sets take more room than their texts."""
    for batch in batches:
        for at in range(0, len(batch), 500):
            yield batch.iloc[at : at + 500].reset_index(drop=True)


def _sketches(documents: DataFrame, width: int, size: int) -> DataFrame:
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _small(batches):
            sets = [shingle_set(text, width) for text in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"],
                "n_shingles": [len(s) for s in sets],
                "set_id": [_set_id(s) for s in sets],
                "sketch": [s[:size] for s in sets],
                "parity": [_parity(s) for s in sets],
            })

    return map_documents(documents.select("doc_id", "text"),
        sketch, "doc_id long, n_shingles long, set_id long, sketch array<long>, parity array<long>")


def _full_sets(documents: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """Whole shingle sets of the wanted ``(doc_id, set_id)`` rows."""
    def rebuild(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _small(batches):
            sets = [shingle_set(text, width) for text in batch["text"]]
            made = pd.DataFrame({"set_id": [_set_id(s) for s in sets], "shingles": sets})
            yield made[made["set_id"].to_numpy() == batch["set_id"].to_numpy()]

    return (documents.select("doc_id", "text").join(wanted, "doc_id")
            .mapInPandas(rebuild, "set_id long, shingles array<long>"))


class StoredTables:
    """Intermediate tables of one run, written to the cluster's shared folder."""

    def __init__(self, spark: SparkSession):
        self.spark, self.folder, self.count = spark, new_run_dir(spark, "near-duplicates"), 0

    def keep(self, frame: DataFrame) -> DataFrame:
        self.count += 1
        path = f"{self.folder}/{self.count}"
        frame.write.parquet(path)
        return self.spark.read.schema(frame.schema).parquet(path)


def connected_components(edges: DataFrame, tables: StoredTables) -> DataFrame:
    """``(set_id, component)`` for every end of the ``(a, b)`` edges; the component is its smallest end.

    Each round takes the smallest label among the neighbours and then the label
    of that label, so the rounds grow with the logarithm of a chain's length.
    """
    both = tables.keep(edges.select("a", "b").union(edges.select("b", "a")).distinct())
    labels = tables.keep(both.groupBy(F.col("a").alias("set_id")).agg(F.least("set_id", F.min("b")).alias("component")))
    while True:
        nearby = (both.join(labels.withColumnRenamed("set_id", "b"), "b")
                  .groupBy(F.col("a").alias("set_id")).agg(F.min("component").alias("nearby")))
        lowered = labels.join(nearby, "set_id").select(
            "set_id", F.col("component").alias("before"), F.least("component", "nearby").alias("component"))
        onward = labels.select(F.col("set_id").alias("component"), F.col("component").alias("onward"))
        moved = tables.keep(lowered.join(onward, "component").select(
            "set_id", F.col("onward").alias("component"), (F.col("onward") < F.col("before")).alias("moved")))
        labels = moved.select("set_id", "component")
        if moved.filter("moved").isEmpty():
            return labels


def _listed(classes: DataFrame, size: int, least: int, percent: int) -> DataFrame:
    """``(set_id, n_shingles, value)``: the rarest values of each sketch that has enough shared ones."""
    values = classes.select("set_id", "n_shingles", F.explode("sketch").alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("classes")).filter("classes > 1")
    # Where this sketch and that of any possible partner hold whole sets, the exact share is needed.
    share = F.ceil(F.col("n_shingles") * percent / 100)
    needed = F.when(F.col("n_shingles") * 100 <= size * percent, share).otherwise(F.least(share, F.lit(least)))
    return (values.join(shared, "value")
            .groupBy("set_id", "n_shingles").agg(F.sort_array(F.collect_list(F.struct("classes", "value"))).alias("found"))
            .withColumn("room", (F.size("found") - needed + 1).cast("int"))
            .filter("room > 0")
            .select("set_id", "n_shingles", F.explode(F.slice("found", F.lit(1), F.col("room"))).alias("at"))
            .select("set_id", "n_shingles", F.col("at.value").alias("value")))


def _may_be_similar(size_a: str, size_b: str, parity_a: str, parity_b: str, percent: int) -> str:
    """A condition that every pair of similar sets meets.

    Each set bit of the two parities' difference needs an element that only one
    of the sets has, and similar sets have few of those.
    """
    differ = " + ".join(f"bit_count({parity_a}[{i}] ^ {parity_b}[{i}])" for i in range(PARITY_BITS // 64))
    return (f"100 * least({size_a}, {size_b}) >= {percent} * greatest({size_a}, {size_b})"
            f" AND {100 + percent} * ({differ}) <= {100 - percent} * ({size_a} + {size_b})")


def _verified(pairs: DataFrame, classes: DataFrame, sets: DataFrame, size: int, least: int, percent: int) -> DataFrame:
    """The ``(a, b)`` pairs whose union sketch, and then whose full sets, are similar enough."""
    side = lambda frame, end, column: frame.select(F.col("set_id").alias(end), F.col(column).alias(f"{column}_{end}"))
    likely = (pairs.join(side(classes, "a", "sketch"), "a").join(side(classes, "b", "sketch"), "b")
              .withColumn("both", F.array_intersect("sketch_a", "sketch_b"))
              .withColumn("joined", F.array_union("sketch_a", "sketch_b")))
    likely = (likely.withColumn("lowest", F.slice(F.sort_array("joined"), 1, size))
              .filter(F.size(F.array_intersect("both", "lowest")) * size >= least * F.size("lowest"))
              .select("a", "b"))
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return (likely.join(side(sets, "a", "shingles"), "a").join(side(sets, "b", "shingles"), "b")
            .filter(100 * common >= percent * (F.size("shingles_a") + F.size("shingles_b") - common))
            .select("a", "b"))


def _mixed_lists(met: DataFrame, groups: DataFrame | None) -> DataFrame:
    """The inverted lists whose members are not yet all in one component, with each member's component."""
    if groups is None:
        return met.withColumn("component", F.col("set_id"))
    placed = met.join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    mixed = placed.groupBy("value").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return placed.join(mixed.filter("low < high").select("value"), "value")


def _pivot_pairs(lists: DataFrame, seed: int, percent: int) -> DataFrame:
    """Each member of a list paired with a few pivots drawn from it that lie in other components."""
    member = F.struct(*MEMBER, "component")
    drawn = [F.min_by(member, F.xxhash64("set_id", F.lit(seed), F.lit(i))) for i in range(PIVOTS)]
    pivots = lists.groupBy("value").agg(F.array_distinct(F.array(*drawn)).alias("pivots"))
    return (lists.join(pivots, "value").withColumn("pivot", F.explode("pivots"))
            .filter("component != pivot.component")
            .filter(_may_be_similar("n_shingles", "pivot.n_shingles", "parity", "pivot.parity", percent))
            .select(F.least("pivot.set_id", "set_id").alias("a"), F.greatest("pivot.set_id", "set_id").alias("b")))


def _rarest(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``set_id, component, n_shingles, value, own, other``: where all similar ones of the given sets meet.

    For each size that a similar partner may have, the two must share so many shingles
    that one is among the rarest of both, all but that many and one more.  ``value``
    is such a shingle, ``own`` stands for the set's size and ``other`` for its partner's.
    Shingles of one set only are the rarest of all and need no list.
    """
    values = members.select("set_id").join(sets, "set_id").select("set_id", F.explode("shingles").alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("sets")).filter("sets > 1")
    found = values.join(shared, "value").groupBy("set_id").agg(F.sort_array(F.collect_list(F.struct("sets", "value"))).alias("found"))
    step = lambda size: f"CAST(floor(ln({size}) / ln({SIZE_STEP}D)) AS INT)"
    least = f"ceil({percent} * n_shingles / 100)"
    sized = members.join(found, "set_id").selectExpr(
        "*", f"{step('n_shingles')} AS own",
        f"explode(sequence({step(least)}, {step(f'floor(100 * n_shingles / {percent})')})) AS other")
    common = f"ceil({percent} * (n_shingles + greatest({least}, floor(pow({SIZE_STEP}D, other)))) / {100 + percent})"
    return (sized.withColumn("room", F.expr(f"CAST(size(found) - {common} + 1 AS INT)")).filter("room > 0")
            .selectExpr("set_id", "component", "n_shingles", "own", "other", "explode(slice(found, 1, room)) AS at")
            .selectExpr("set_id", "component", "n_shingles", "at.value AS value", "own", "other"))


def _across(lists: DataFrame, members: DataFrame, percent: int, tables: StoredTables) -> DataFrame:
    """Pairs of sets that meet, may be similar and are in different components."""
    lists = lists.selectExpr("*", "least(own, other) AS low", "greatest(own, other) AS high")
    keys = ["value", "low", "high"]
    apart = lists.groupBy(*keys).agg(F.min("component").alias("least"), F.max("component").alias("most")).filter("least < most")
    mixed = tables.keep(lists.join(apart.select(*keys), keys).join(members.select("set_id", "parity"), "set_id"))
    side = lambda end: ["set_id AS " + end, *(f"{c} AS {c}_{end}" for c in ("component", "n_shingles", "parity"))]
    one = _outside(mixed, keys).selectExpr("value", "own", "other", "largest", *side("a"))
    partner = mixed.selectExpr("value", "other AS own", "own AS other", *side("b"))
    return (one.join(partner, ["value", "own", "other"]).filter(_ONCE)
            .filter(_may_be_similar("n_shingles_a", "n_shingles_b", "parity_a", "parity_b", percent))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))


# Of the pairs with a member outside the largest component, each between different components once.
_ONCE = "component_b = largest OR component_a < component_b"


def _outside(lists: DataFrame, keys: list[str]) -> DataFrame:
    """The members outside the ``largest`` component of their list, with its name and their number."""
    sizes = lists.groupBy(*keys, "component").count()
    largest = sizes.groupBy(*keys).agg(F.max_by("component", F.struct("count", "component")).alias("largest"),
                                       (F.sum("count") - F.max("count")).alias("outside"))
    return lists.join(largest, keys).filter("component != largest")


def _remaining_pairs(lists: DataFrame, sets: DataFrame, percent: int, tables: StoredTables) -> DataFrame:
    """Every pair between components that may be similar, from the first list in which it meets."""
    outside = _outside(lists, ["value"])
    crowded = outside.filter(F.col("outside") > MOST_COMPARED).select("value").distinct()
    members = tables.keep(lists.join(crowded, "value", "left_semi").select(*MEMBER, "component").dropDuplicates(["set_id"]))
    rare = _across(_rarest(members, sets, percent), members, percent, tables)

    lists = lists.join(crowded, "value", "left_anti")
    found = lists.groupBy("set_id").agg(F.collect_list("value").alias("values"))
    sides = [part.join(found, "set_id").select(
        "value", *(F.col(c).alias(f"{c}_{end}") for c in (*MEMBER, "component", "values")), *extra)
        for end, part, extra in (("a", outside.filter(F.col("outside") <= MOST_COMPARED), ["largest"]), ("b", lists, []))]
    first = F.array_min(F.array_intersect("values_a", "values_b")) == F.col("value")
    maybe = _may_be_similar("n_shingles_a", "n_shingles_b", "parity_a", "parity_b", percent)
    return (sides[0].join(sides[1], "value").filter(_ONCE).filter(maybe).filter(first)
            .select(F.least("set_id_a", "set_id_b").alias("a"), F.greatest("set_id_a", "set_id_b").alias("b"))).union(rare)


def near_duplicates(documents: DataFrame, width: int = 5, size: int = SKETCH_SIZE,
                    least: int = LEAST_SHARED, percent: int = PERCENT, exact: bool = False) -> DataFrame:
    """Group documents linked, directly or through others, by similar shingle sets.

    Returns ``doc_id, n_shingles, component_id, kept`` for every row.  A text of
    fewer than ``width`` words is one shingle; a NULL or empty text has none and
    is linked with nothing.  ``component_id`` is the smallest ``doc_id`` of the
    group, whose document is the one kept.  Rows that repeat a ``doc_id`` are linked
    by their own texts.  Very long texts are read whole.  Other columns are not read.

    Sketches miss a pair right at ``percent`` about once in 100,000.  With ``exact`` the
    full sets are indexed from the start and none is missed, at several times the cost.
    """
    tables = StoredTables(documents.sparkSession)
    sketches = tables.keep(_sketches(documents, width, size))
    classes = tables.keep(
        sketches.filter("n_shingles > 0").groupBy("set_id")
        .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"), F.first("parity").alias("parity")))
    if exact:
        wanted, least = classes.select("doc_id", "set_id"), 0
    else:
        listed = tables.keep(_listed(classes, size, least, percent))
        met = listed.join(listed.groupBy("value").count().filter("count > 1").select("value"), "value")
        met = tables.keep(met.join(classes.select("set_id", "parity"), "set_id"))
        wanted = met.select("set_id").distinct().join(classes, "set_id").select("doc_id", "set_id")
    sets = tables.keep(_full_sets(documents, wanted, width).dropDuplicates(["set_id"]))
    if exact:
        alone = classes.select("set_id", "n_shingles", "parity", F.col("set_id").alias("component"))
        met = _rarest(alone, sets, percent).selectExpr(
            "set_id", "n_shingles", "xxhash64(value, least(own, other), greatest(own, other)) AS value")
        met = tables.keep(met.join(classes.select("set_id", "parity"), "set_id"))

    check = lambda pairs: tables.keep(_verified(pairs.distinct(), classes, sets, size, least, percent))
    links, groups = [], None
    for turn in range(PIVOT_ROUNDS + 1):
        lists = _mixed_lists(met, groups)
        if groups is not None:
            lists = tables.keep(lists)
        new = check(_pivot_pairs(lists, turn, percent) if turn < PIVOT_ROUNDS else _remaining_pairs(lists, sets, percent, tables))
        if not new.isEmpty():
            links.append(new)
            groups = connected_components(reduce(DataFrame.union, links), tables)
    if groups is None:
        groups = classes.select("set_id", F.col("set_id").alias("component")).limit(0)

    named = classes.select("set_id", "doc_id").join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    first = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = named.join(first, "component").select("set_id", "component_id")
    return (sketches.select("doc_id", "n_shingles", "set_id").join(found, "set_id", "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))
