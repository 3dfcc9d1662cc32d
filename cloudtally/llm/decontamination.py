"""Benchmark phrases in the corpus, found through an FM-index of each shard.

A shard is as many whole documents as fit a fixed number of words.  Words that
no benchmark item has can't be part of an occurrence, so they become separators
and only the runs between them that are long enough are indexed.  The index is
the Burrows-Wheeler transform of the runs in a wavelet matrix.  Backward search
takes all phrases through its ranks at once, a sampled suffix array gives the
positions of the occurrences, and overlapping occurrences merge into spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloudtally.llm.words import encoded, map_documents
from cloudtally.session import new_run_dir

WINDOW = 10
SHARD_WORDS = 400_000  # a shard and its index take some 50 MB
BLOCK_WORDS = 2_000_000  # benchmark words sent to the executors at a time
SAMPLED = 8

_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def alphanumeric_words(text: str | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters and digits and of all other characters beyond ASCII."""
    return encoded(text).translate(_LETTERS).split()


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of the sorted suffixes, by prefix doubling."""
    n, step = len(symbols), 1
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    while True:
        after = np.zeros(n, np.int64)
        after[: n - step] = rank[step:] + 1
        key = rank * (n + 1) + after
        order = np.argsort(key, kind="stable")
        changes = np.concatenate([[0], np.cumsum(key[order][1:] != key[order][:-1])])
        rank[order] = changes
        if changes[-1] == n - 1 or step >= n:
            return order
        step *= 2


class FMIndex:
    """Counts and locates phrases in a sequence of positive symbols and 0 as separator.

    ``greatest`` is the greatest symbol that a phrase may have, in the sequence or not.
    """

    def __init__(self, symbols: np.ndarray, greatest: int):
        text = np.append(symbols + 1, 0)  # the end is unlike any separator
        order = suffix_array(text)
        last = text[order - 1]
        self.n = len(text)
        self.width = max(int(text.max()), greatest + 1).bit_length()
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=(1 << self.width) + 1))])
        self.ones, self.bits, self.zeros = [], [], []
        level = last
        for shift in range(self.width - 1, -1, -1):
            bit = (level >> shift & 1).astype(bool)
            self.bits.append(bit)
            self.ones.append(np.concatenate([[0], np.cumsum(bit, dtype=np.int32)]).astype(np.int32))
            self.zeros.append(len(bit) - int(self.ones[-1][-1]))
            level = np.concatenate([level[~bit], level[bit]])
        kept = order % SAMPLED == 0
        self.kept, self.before, self.samples = kept, np.concatenate([[0], np.cumsum(kept)]), order[kept]

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before each row."""
        start = np.zeros(len(row), np.int64)
        for i, ones in enumerate(self.ones):
            one = (symbol >> (self.width - 1 - i) & 1).astype(bool)
            row = np.where(one, self.zeros[i] + ones[row], row - ones[row])
            start = np.where(one, self.zeros[i] + ones[start], start - ones[start])
        return row - start

    def symbol(self, row: np.ndarray) -> np.ndarray:
        """The transform's symbol in each row."""
        out = np.zeros(len(row), np.int64)
        for bits, ones, zeros in zip(self.bits, self.ones, self.zeros):
            one = bits[row]
            out = out * 2 + one
            row = np.where(one, zeros + ones[row], row - ones[row])
        return out

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of rows for each phrase; phrases are padded with 0 on the left."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.n, np.int64)
        for column in phrases.T[::-1]:
            live = np.flatnonzero((column > 0) & (low < high))
            symbol = column[live] + 1
            low[live], high[live] = (self.first[symbol] + self.rank(symbol, side[live]) for side in (low, high))
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of the suffixes in the given rows, walking back to the nearest sampled one."""
        found, rows, steps = np.zeros(len(rows), np.int64), rows.copy(), 0
        waiting = np.arange(len(rows))
        while len(waiting):
            known = self.kept[rows]
            found[waiting[known]] = self.samples[self.before[rows[known]]] + steps
            waiting, rows = waiting[~known], rows[~known]
            symbol = self.symbol(rows)
            rows = self.first[symbol] + self.rank(symbol, rows)
            steps += 1
        return found


class Phrases:
    """The windows of some benchmark items as rows of symbols."""

    def __init__(self, items: list[tuple[str, str | None]], window: int):
        self.words: dict[bytes, int] = {}
        self.names = [name for name, _ in items]
        owners: dict[tuple[int, ...], set[int]] = {}
        for item, (_, text) in enumerate(items):
            ids = [self.words.setdefault(w, len(self.words) + 1) for w in alphanumeric_words(text)]
            for at in range(max(1, len(ids) - window + 1) if ids else 0):
                owners.setdefault(tuple(ids[at : at + window]), set()).add(item)
        self.lengths = np.array([len(p) for p in owners], np.int64)
        self.rows = np.array([(0,) * (window - len(p)) + p for p in owners], np.int64).reshape(-1, window)
        self.items = np.array([i for o in owners.values() for i in sorted(o)], np.int64)
        self.item_starts = np.concatenate([[0], np.cumsum([len(o) for o in owners.values()])]).astype(np.int64)


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers ``start .. start + count - 1`` of every pair, one after another."""
    return np.repeat(starts - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())


def _search_shard(texts: list[np.ndarray], phrases: Phrases) -> tuple[list[list[int]], list[list[str]]]:
    """For each document, the starts and ends of its merged spans and the items found in it."""
    spans, items = [[] for _ in texts], [[] for _ in texts]
    lengths = np.array([len(t) for t in texts], np.int64)
    owner = np.repeat(np.arange(len(texts)), lengths + 1)
    ends = np.cumsum(lengths + 1) - 1
    words = np.zeros(len(owner), np.int64)
    words[np.delete(np.arange(len(owner)), ends)] = np.concatenate(texts)
    gaps = np.concatenate([[-1], np.flatnonzero(words == 0)])
    runs = np.diff(gaps) - 1
    good = runs >= phrases.lengths.min(initial=len(words) + 1)
    if not good.any():
        return spans, items
    place = _spread(gaps[:-1][good] + 1, runs[good] + 1)  # each run with the separator behind it
    index = FMIndex(words[place], len(phrases.words))
    low, high = index.search(phrases.rows)
    found = np.flatnonzero(low < high)
    times = (high - low)[found]
    start = place[index.locate(_spread(low[found], times))]
    phrase = np.repeat(found, times)
    edge = np.zeros(len(words) + 1, np.int64)
    np.add.at(edge, start, 1)
    np.add.at(edge, start + phrases.lengths[phrase], -1)
    inside = np.cumsum(edge) > 0
    turns = np.flatnonzero(np.diff(np.concatenate([[False], inside]).astype(np.int8)))
    first = np.concatenate([[0], ends[:-1] + 1])
    for begin, end in turns.reshape(-1, 2).tolist():
        spans[owner[begin]] += [begin - int(first[owner[begin]]), end - int(first[owner[begin]])]
    shares = np.diff(phrases.item_starts)[phrase]
    pairs = np.unique(np.stack([np.repeat(owner[start], shares), phrases.items[_spread(phrases.item_starts[phrase], shares)]]), axis=1)
    for document, item in pairs.T.tolist():
        items[document].append(phrases.names[item])
    return spans, items


def _merge(spans: list[int]) -> list[int]:
    merged: list[int] = []
    for begin, end in sorted(zip(spans[::2], spans[1::2])):
        if merged and begin <= merged[-1]:
            merged[-1] = max(merged[-1], end)
        else:
            merged += [begin, end]
    return merged


def benchmark_occurrences(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, text, n_words, spans, items`` for every document.

    ``spans`` lists the begin and end, in words, of each stretch covered by
    phrases of the benchmark, and ``items`` the ``item_id`` of those phrases as
    text.  A phrase is ``window`` consecutive words of an item, or the whole of
    a shorter one; items without words are in nothing.  NULL text has no words.
    Items that repeat an id count as one.  The benchmark goes to the executors
    in blocks of bounded size, one pass over the documents for each; what one
    pass found is written before the next, so a plan holds one block only.
    """
    schema = "doc_id long, text string, n_words long, spans array<long>, items array<string>"
    found = documents.selectExpr("doc_id", "text", "0L AS n_words", "array() AS spans", "array() AS items")

    def search(frame: DataFrame, phrases: Phrases) -> DataFrame:
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                at = 0
                for lengths, spans, items in _search_texts(batch["text"], phrases):
                    part = batch.iloc[at : at + len(lengths)].copy()
                    at += len(lengths)
                    part["n_words"] = lengths
                    part["spans"] = [_merge([*old, *new]) for old, new in zip(part["spans"], spans)]
                    part["items"] = [sorted({*old, *new}) for old, new in zip(part["items"], items)]
                    yield part

        return map_documents(frame, run, schema)

    blocks = _blocks(benchmark, window)
    phrases = next(blocks)
    for following in blocks:
        found, phrases = _stored(search(found, phrases)), following
    return search(found, phrases)


def _stored(frame: DataFrame) -> DataFrame:
    """The rows as a table in the cluster's shared folder."""
    folder = new_run_dir(frame.sparkSession, "benchmark-spans")
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def remove_benchmark(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents with every stretch covered by benchmark phrases cut from ``text``.

    Every phrase is looked up in the whole text, and the text is cut once, so the
    result doesn't depend on how the benchmark is split into blocks.  Text outside
    those stretches stays as it is; NULL text stays NULL.
    """
    def all_spans(texts: pd.Series, known: pd.Series, phrases: Phrases) -> Iterator[list[int]]:
        found = (spans for _, part, _ in _search_texts(texts, phrases) for spans in part)
        return (_merge([*old, *new]) for old, new in zip(known, found))

    def mark(phrases: Phrases):
        def run(texts: pd.Series, known: pd.Series) -> pd.Series:
            return pd.Series(list(all_spans(texts, known, phrases)), dtype=object)

        return F.pandas_udf(run, "array<long>")("document.text", "spans")

    def cut(phrases: Phrases):
        def run(texts: pd.Series, known: pd.Series) -> pd.Series:
            spans = all_spans(texts, known, phrases)
            return pd.Series([cut_words(text, s) if s else text for text, s in zip(texts, spans)], dtype=object)

        return F.pandas_udf(run, "string")("document.text", "spans")

    blocks = _blocks(benchmark, window)
    phrases = next(blocks)
    marked = documents.select(F.struct("*").alias("document"), F.expr("cast(array() AS array<bigint>)").alias("spans"))
    for following in blocks:
        marked, phrases = _stored(marked.withColumn("spans", mark(phrases))), following
    return marked.withColumn("clean", cut(phrases)).select(
        *(F.col("clean").alias(c) if c == "text" else F.col(f"document.`{c}`") for c in documents.columns))


def cut_words(text: str, spans: list[int]) -> str:
    """The text without the given stretches of words."""
    raw = encoded(text)
    words = [m.span() for m in re.finditer(rb"[^ ]+", raw.translate(_LETTERS))]
    left, at = [], 0
    for begin, end in zip(spans[::2], spans[1::2]):
        left.append(raw[at : words[begin][0]])
        at = words[end - 1][1]
    return b"".join([*left, raw[at:]]).decode("utf-8", "surrogatepass")


def _search_texts(texts: pd.Series, phrases: Phrases) -> Iterator[tuple[list[int], list[list[int]], list[list[str]]]]:
    """Word counts, spans and items of the texts, one shard after another."""
    number, shard, size = phrases.words.get, [], 0
    for text in texts:
        words = alphanumeric_words(text)
        shard.append(np.fromiter((number(w, 0) for w in words), np.int64, len(words)))
        size += len(words)
        if size >= SHARD_WORDS:
            yield [len(t) for t in shard], *_search_shard(shard, phrases)
            shard, size = [], 0
    if shard:
        yield [len(t) for t in shard], *_search_shard(shard, phrases)


def _blocks(benchmark: DataFrame, window: int) -> Iterator[Phrases]:
    """The benchmark's phrases in blocks of bounded size; one block at least."""
    block: list[tuple[str, str | None]] = []
    size = 0
    for item, text in benchmark.selectExpr("cast(item_id AS string)", "text").filter("text IS NOT NULL").toLocalIterator():
        block.append((str(item), text))
        size += text.count(" ") + 1
        if size >= BLOCK_WORDS:
            yield Phrases(block, window)
            block, size = [], 0
    yield Phrases(block, window)
