"""Near-duplicate documents from SimHash fingerprints of 64 bits.

A fingerprint's bits are counted in segments of two, and once more in segments that
begin one bit later.  Either way, the Manhattan distance between the counts of two
fingerprints is never more than the number of bits in which they differ, so the
points of linked fingerprints lie close by.

The coordinates form eight groups, one for each byte.  Four differing bits touch at
most four groups, so linked points share a cell in at least one of the 70 grids that
four of the groups span, and joining the cells finds them all.  Pairs in a cell then
meet the bound on the distance and last the fingerprints themselves.

Equal fingerprints are one point.  In a cell with many similar points, each is first
compared with a few pivots, which joins most of them into one component; then only
points outside the cell's largest component are compared with all others, so a
large group of copies never makes all its pairs and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cloudtally.llm.near_duplicates import connected_components, StoredTables
from cloudtally.llm.words import encoded

WIDTH = 4
SEED = 42
MOST_APART = 4
GROUPS = 8  # of eight bits each, that is, four counts of either kind
PAIRED = 0x5555555555555555  # the low bit of every segment
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None) -> int:
    """The bits that more than half of the text's word shingles have in their hashes, as a signed number."""
    words = encoded(text).lower().split()
    width = min(WIDTH, len(words))
    if not width:
        return 0
    ones, count = np.zeros(64, np.int64), len(words) - width + 1
    for begin in range(0, count, SHINGLES_AT_ONCE):
        some = words[begin : begin + SHINGLES_AT_ONCE + width - 1]
        shingles = map(b" ".join, zip(*(some[i:] for i in range(width))))
        hashes = np.array([xxh64_intdigest(shingle, SEED) for shingle in shingles], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def _fingerprints(documents: DataFrame) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = pa.array([fingerprint(text.as_py()) for text in batch["text"]], pa.int64())
            yield pa.record_batch([batch["doc_id"], made], names=["doc_id", "fingerprint"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        read, "doc_id long, fingerprint long")


def segment_counts(fingerprint: str) -> str:
    """The bits set in each segment, as a SQL expression for a number with a two-bit count in its place."""
    behind = f"shiftrightunsigned({fingerprint}, 1)"
    return f"((({fingerprint} ^ {behind}) & {PAIRED}L) | shiftleft({fingerprint} & {behind} & {PAIRED}L, 1))"


def manhattan(one: str, other: str) -> str:
    """The distance between two points; counts of 1 and 2, whose difference is 1, differ in both bits."""
    low, high = f"(({one}) ^ ({other}))", f"shiftrightunsigned(({one}) ^ ({other}), 1)"
    return f"(bit_count({low} & {PAIRED}L) + 2 * bit_count({high} & ~{low} & {PAIRED}L))"


def turned(fingerprint: str) -> str:
    """The fingerprint with each byte's lowest bit put at its top, as a SQL expression."""
    return f"((shiftrightunsigned({fingerprint}, 1) & {0x7F7F7F7F7F7F7F7F}L) | shiftleft({fingerprint} & {0x0101010101010101}L, 7))"


def _cells(points: DataFrame) -> DataFrame:
    """``grid, cell, fingerprint, counts`` for each point and grid."""
    groups = [0xFF << (64 // GROUPS * i) for i in range(GROUPS)]
    masks = np.array([sum(some) for some in combinations(groups, GROUPS - MOST_APART)], np.uint64).view(np.int64)
    # One small row makes 70, so they are made in many tasks.
    dealt = points.repartition(int(points.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    counts = dealt.selectExpr("fingerprint", f"{segment_counts('fingerprint')} AS counts",
                              f"{segment_counts(turned('fingerprint'))} AS later")
    cells = f"transform(array({', '.join(f'{m}L' for m in masks.tolist())}), m -> xxhash64(counts & m, later & m))"
    return counts.selectExpr("fingerprint", "counts", f"posexplode({cells}) AS (grid, cell)")


def _linked(pairs: DataFrame) -> DataFrame:
    """The distinct pairs of points that are close enough, and whose fingerprints are."""
    return (pairs.filter(f"{manhattan('counts_a', 'counts_b')} <= {MOST_APART}").filter(f"bit_count(a ^ b) <= {MOST_APART}")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def similar_fingerprints(documents: DataFrame) -> DataFrame:
    """``doc_id, fingerprint, component_id``: documents linked, directly or through others, by similar fingerprints.

    ``fingerprint`` is written in 16 hexadecimal digits.  A text of fewer words than
    a shingle is one shingle; without words, or NULL, it has the fingerprint zero and
    is linked like any other.  ``component_id`` is the smallest ``doc_id`` of the
    group.  Rows that repeat a ``doc_id`` are linked one by one.  Other columns are
    not read.
    """
    tables = StoredTables(documents.sparkSession)
    made = tables.keep(_fingerprints(documents))
    points = made.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    cells = _cells(points)

    # A cell's first point and the point before are its pivots.
    order = "OVER (PARTITION BY grid, cell ORDER BY fingerprint)"
    near = cells.selectExpr("*", f"first(struct(fingerprint, counts)) {order} AS first",
                            f"lag(struct(fingerprint, counts)) {order} AS before",
                            "count(*) OVER (PARTITION BY grid, cell) AS members").filter("members > 1")
    near = tables.keep(near)
    pivots = near.selectExpr("fingerprint AS a", "counts AS counts_a", "explode(array(first, before)) AS pivot")
    links = [tables.keep(_linked(pivots.filter("pivot IS NOT NULL AND a != pivot.fingerprint").selectExpr(
        "a", "counts_a", "pivot.fingerprint AS b", "pivot.counts AS counts_b")))]
    groups = connected_components(links[0], tables)

    placed = near.select("grid", "cell", "fingerprint", "counts").join(
        groups.withColumnRenamed("set_id", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    sizes = placed.groupBy("grid", "cell", "component").count()
    largest = sizes.groupBy("grid", "cell").agg(F.max_by("component", F.struct("count", "component")).alias("largest"), F.count("*").alias("components"))
    mixed = tables.keep(placed.join(largest.filter("components > 1"), ["grid", "cell"]))
    one, other = (mixed.select("grid", "cell", F.col("fingerprint").alias(end), F.col("counts").alias(f"counts_{end}"),
                               F.col("component").alias(f"component_{end}"), "largest") for end in "ab")
    # Two points outside the largest component meet once, in the order of their components.
    rest = one.filter("component_a != largest").join(other.drop("largest"), ["grid", "cell"]).filter(
        "component_b = largest OR component_a < component_b")
    links.append(tables.keep(_linked(rest)))
    groups = connected_components(reduce(DataFrame.union, links), tables)

    named = points.join(groups.withColumnRenamed("set_id", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    first = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = named.join(first, "component").select("fingerprint", "component_id")
    return made.join(found, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
