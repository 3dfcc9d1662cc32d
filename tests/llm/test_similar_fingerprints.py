"""Fingerprints and their groups against a comparison of all pairs. All texts are made up for the test."""

import itertools
import os
import random
import re

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cloudtally.llm import queries
from cloudtally.llm.similar_fingerprints import fingerprint, manhattan, segment_counts, similar_fingerprints, turned


def _plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(documents):
    """``doc_id, fingerprint, component_id`` from all pairs of fingerprints."""
    prints = {doc_id: _plain_fingerprint(text) for doc_id, text in documents}
    first = {}
    for doc_id in sorted(prints):
        first.setdefault(prints[doc_id], doc_id)
    group = {p: p for p in first}
    for a, b in itertools.combinations(first, 2):
        if (a ^ b).bit_count() <= 4 and group[a] != group[b]:
            old, new = group[a], group[b]
            group = {p: new if g == old else g for p, g in group.items()}
    least = {}
    for p, g in group.items():
        least[g] = min(least.get(g, first[p]), first[p])
    return sorted((doc_id, f"{p:016x}", least[group[p]]) for doc_id, p in prints.items())


def test_groups_match_brute_force(spark):
    rng = random.Random(2)
    texts = [None, "", " \n", "one", "One", "a b c d", "É é x\x00y", "word " * 3000]
    for size in (12, 60, 200, 600):
        for _ in range(4):
            base = [rng.choice("abcdefghijk") + str(rng.randrange(50)) for _ in range(size)]
            texts.append(" ".join(base))
            for changes in (1, 1, 2, 3, 5, 8):
                words = list(base)
                for _ in range(changes):
                    words[rng.randrange(size)] = "other"
                texts.append(" ".join(words).upper())
    documents = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, cell int")
    got = sorted(tuple(r) for r in similar_fingerprints(documents).collect())
    assert got == groups(list(enumerate(texts)))
    assert len({r[2] for r in got}) < len({r[1] for r in got})


def test_distance_of_counts_is_a_lower_bound(spark):
    rng = random.Random(4)
    rows = [(rng.getrandbits(64) - 2**63, rng.getrandbits(64) - 2**63) for _ in range(300)] + [(-1, 0), (-(2**63), 1)]
    frame = spark.createDataFrame(rows, "a long, b long").select(
        "*", F.expr(manhattan(segment_counts("a"), segment_counts("b"))).alias("apart"), F.expr(turned("a")).alias("turned"))
    for a, b, apart, moved in frame.collect():
        assert (moved % 2**64).to_bytes(8) == bytes(x >> 1 | (x & 1) << 7 for x in (a % 2**64).to_bytes(8))
        counts = [[(n >> i & 3).bit_count() for i in range(0, 64, 2)] for n in (a % 2**64, b % 2**64)]
        assert apart == sum(abs(x - y) for x, y in zip(*counts)) <= ((a ^ b) % 2**64).bit_count()


@pytest.mark.parametrize("words", [65536 + 3, 65536 + 4, 140000])
def test_long_texts_are_read_in_pieces_without_loss(words):
    text = " ".join(map(str, range(words)))
    assert fingerprint(text) % 2**64 == _plain_fingerprint(text)


def test_empty_table(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert similar_fingerprints(documents).count() == 0


def test_query_groups_every_document(spark, data_root):
    folder = os.path.join(data_root, "odd")
    documents = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(tuple(r) for r in queries.document_fingerprints(spark, folder).collect()) == groups(documents)
