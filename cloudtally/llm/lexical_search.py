"""The best documents for each query text, ranked by term weights.

Two passes over the documents: the first gives how many there are, their length
and how many hold each query term, the second ranks.  Each task of the second
inverts a bounded number of its documents at a time and takes the terms of a query
one after another, the rarest first:

1. a term's documents get accumulators, one partial score each;
2. once all terms that remain can't lift a new document to the k-th best partial
   score, no more accumulators are made;
3. the remaining terms still raise the accumulators there are, so the scores of
   the documents that can be among the best are exact.

A task carries its k best over to its next documents, and the best of all tasks
are merged, so a few rows for each task and query are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloudtally.llm.decontamination import alphanumeric_words
from cloudtally.session import new_run_dir

BEST = 10
WORDS_AT_ONCE = 2_000_000  # words of documents inverted together
QUERY_WORDS = 1_000_000  # words of query texts sent to the executors at a time


class Queries:
    """The terms of some query texts as numbers, once in each query."""

    def __init__(self, texts: list[tuple[object, list[str | None]]]):
        self.ids = [item for item, _ in texts]
        self.numbers: dict[bytes, int] = {}
        self.terms = [sorted({self.numbers.setdefault(word, len(self.numbers))
                              for text in some for word in alphanumeric_words(text)}) for _, some in texts]


@dataclass
class Collection:
    """What a document's score needs to know of all documents."""

    documents: int
    words: int
    weights: np.ndarray  # of each query term

    def impacts(self, terms: np.ndarray, times: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """What a term adds to the score of a document of some length that holds it some times."""
        longer = 10 + 90 * lengths * self.documents // self.words
        return self.weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * longer))


class InvertedDocuments:
    """For each query term the documents that hold it, in order, and what it adds to their scores."""

    def __init__(self, texts: list[np.ndarray], lengths: list[int], terms: int, collection: Collection):
        owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        pairs, times = np.unique(np.concatenate(texts) * len(texts) + owner, return_counts=True)
        term, self.owner = np.divmod(pairs, len(texts))
        self.impact = collection.impacts(term, times, np.array(lengths, np.int64)[self.owner])
        self.edges = np.searchsorted(term, np.arange(terms + 1))
        self.size = len(texts)

    def best(self, terms: np.ndarray, most: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that may be among the ``most`` best with at least the score ``least``, and their scores.

        ``terms`` comes with the rarest first.
        """
        found = [slice(self.edges[t], self.edges[t + 1]) for t in terms]
        found = [part for part in found if part.start < part.stop]
        bounds = [int(self.impact[part].max()) for part in found]
        remaining = sum(bounds)
        scores, held = np.zeros(self.size, np.int64), None
        for part, bound in zip(found, bounds):
            owner, impact = self.owner[part], self.impact[part]
            if held is None and remaining < max(least, self._kth(scores, most)):
                held = np.flatnonzero(scores)
            if held is None:
                scores[owner] += impact
            else:
                at = np.minimum(np.searchsorted(owner, held), len(owner) - 1)
                hit = owner[at] == held
                scores[held[hit]] += impact[at[hit]]
            remaining -= bound
        kept = np.flatnonzero(scores >= max(1, least, self._kth(scores, most)))
        return kept, scores[kept]

    @staticmethod
    def _kth(scores: np.ndarray, most: int) -> int:
        return int(np.partition(scores, len(scores) - most)[len(scores) - most]) if len(scores) >= most else 0


def _blocks(queries: DataFrame) -> Iterator[Queries]:
    """The query texts in blocks of bounded size."""
    block, size = [], 0
    grouped = queries.select("item_id", "text").distinct().groupBy("item_id").agg(F.collect_list("text").alias("texts"))
    for item, texts in grouped.toLocalIterator():
        block.append((item, texts))
        size += sum(text.count(" ") + 1 for text in texts)
        if size >= QUERY_WORDS:
            yield Queries(block)
            block, size = [], 0
    if block:
        yield Queries(block)


def _collection(documents: DataFrame, queries: Queries) -> Collection:
    """Counts over all documents; one row for each query term comes to the driver."""
    numbers, terms = queries.numbers, len(queries.numbers)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, documents, words = np.zeros(terms, np.int64), 0, 0
        for batch in batches:
            for text in batch["text"]:
                found = alphanumeric_words(text.as_py())
                documents += bool(found)
                words += len(found)
                holding[[numbers[word] for word in numbers.keys() & set(found)]] += 1
        yield pa.record_batch([pa.array(np.arange(terms + 2)), pa.array([*holding, documents, words], pa.int64())], names=["term", "n"])

    sums = dict(documents.select("text").mapInArrow(tally, "term long, n long").groupBy("term").agg(F.sum("n")).collect())
    holding = np.array([sums.get(term, 0) for term in range(terms)], float)
    total, words = sums.get(terms, 0), sums.get(terms + 1, 0)
    weights = np.floor(1000 * np.log((2 * total + 2) / (2 * holding + 1))).astype(np.int64)
    return Collection(total, max(1, words), weights)


def search(documents: DataFrame, queries: DataFrame, most: int = BEST) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``most`` documents with the highest scores for each query text.

    Terms are runs of letters, digits and characters beyond ASCII, A to Z in lower
    case.  Scores are whole numbers; documents without a score have no row, and of
    equal scores the smallest ``doc_id`` comes first.  ``queries`` has ``item_id``
    and ``text``; rows that repeat an ``item_id`` are one query, and a NULL text has
    no terms.  Documents that repeat a ``doc_id`` are ranked one by one.  Queries go
    to the executors in blocks of bounded size, with both passes for each.  Other
    columns are not read.
    """
    spark, item = documents.sparkSession, queries.schema["item_id"].dataType.simpleString()
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema, folder, parts = f"item_id {item}, rank int, doc_id long, score long", new_run_dir(spark, "lexical-search"), []
    for block in _blocks(queries):
        names = spark.createDataFrame(list(enumerate(block.ids)), f"query long, item_id {item}")
        parts.append(f"{folder}/{len(parts)}")
        _best_of_block(documents, block, most).join(names, "query").select("item_id", "rank", "doc_id", "score").write.parquet(parts[-1])
    return spark.read.schema(schema).parquet(*parts) if parts else spark.createDataFrame([], schema)


def _best_of_block(documents: DataFrame, queries: Queries, most: int) -> DataFrame:
    collection = _collection(documents, queries)
    rarest_first = [np.array(sorted(terms, key=lambda t: (-collection.weights[t], t)), np.int64) for terms in queries.terms]

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, bool, int]]] = [[] for _ in queries.terms]  # (-score, no id, id), sorted

        def take(ids: list[int | None], texts: list[np.ndarray], lengths: list[int]) -> None:
            inverted = InvertedDocuments(texts, lengths, len(queries.numbers), collection)
            for i, terms in enumerate(rarest_first):
                least = -best[i][-1][0] if len(best[i]) == most else 0
                for at, score in zip(*inverted.best(terms, most, least)):
                    best[i].append((-int(score), ids[at] is None, ids[at] or 0))
                best[i] = sorted(best[i])[:most]

        ids, texts, lengths, size = [], [], [], 0
        number = queries.numbers.get
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                words = alphanumeric_words(text.as_py())
                known = [n for n in map(number, words) if n is not None]
                if known:
                    ids.append(doc_id)
                    texts.append(np.array(known, np.int64))
                    lengths.append(len(words))
                    size += len(words)
                if size >= WORDS_AT_ONCE:
                    take(ids, texts, lengths)
                    ids, texts, lengths, size = [], [], [], 0
        if texts:
            take(ids, texts, lengths)
        rows = [(i, None if missing else doc_id, -score) for i, some in enumerate(best) for score, missing, doc_id in some]
        yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 3,
                              names=["query", "doc_id", "score"])

    found = documents.mapInArrow(rank, "query long, doc_id long, score long")
    order = "row_number() OVER (PARTITION BY query ORDER BY score DESC, doc_id ASC NULLS LAST)"
    return found.withColumn("rank", F.expr(order)).filter(F.col("rank") <= most)
