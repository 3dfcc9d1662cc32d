"""Quality scores from a byte-level convolutional network.

Learned filters slide over a text's bytes.  The text is cut into overlapping
chunks that cover all of it; in each chunk the filters' activations are averaged
and combined into hidden units, so a unit can react to how dense a pattern is.
Every unit keeps its largest value over all chunks, and these values give one
probability for the document.

Training is plain numpy on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloudtally.llm.words import encoded, map_documents

WIDTH = 6
STRIDE = 2
CHUNK = 128  # bytes; neighbouring chunks share a quarter
STEP = 96
FILTERS = 16
HIDDEN = 24
SAMPLE_DOCUMENTS = 700  # of each label
SAMPLE_LENGTH = 12_000
EPOCHS = 14
AT_ONCE = 8192


def chunks(text: bytes) -> np.ndarray:
    """Overlapping rows of ``CHUNK`` bytes that cover the text, padded with 0; one row at least."""
    rows = 1 + max(0, -(-(len(text) - CHUNK) // STEP))
    data = np.frombuffer(text.ljust((rows - 1) * STEP + CHUNK, b"\0"), np.uint8)
    return np.lib.stride_tricks.sliding_window_view(data, CHUNK)[::STEP]


class ByteConvolution:
    """Filters, hidden units and output weights; bytes enter through fixed random codes."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        normal = lambda scale, *shape: (rng.normal(size=shape) * scale).astype(np.float32)
        self.codes = normal(1.0, 256, 12)
        letters = np.arange(256)
        for i, kind in enumerate((letters > 127, (letters > 64) & (letters < 91), (letters > 96) & (letters < 123), letters == 32)):
            self.codes[:, i] = 2 * kind  # similar bytes have similar codes
        self.filters, self.filter_bias = normal(0.15, WIDTH * 12, FILTERS), normal(0.1, FILTERS)
        self.hidden, self.hidden_bias = normal(0.5, FILTERS, HIDDEN), np.zeros(HIDDEN, np.float32)
        self.out, self.out_bias = normal(0.2, HIDDEN), np.zeros(1, np.float32)

    def _activations(self, rows: np.ndarray) -> np.ndarray:
        """Filter outputs at every position of every chunk, from one table look-up for each byte of the filter."""
        tables = np.einsum("vc,kcf->kvf", self.codes, self.filters.reshape(WIDTH, 12, FILTERS))
        last = CHUNK - WIDTH + 1
        total = tables[0][rows[:, 0:last:STRIDE]]
        for k in range(1, WIDTH):
            total += tables[k][rows[:, k : k + last : STRIDE]]
        total += self.filter_bias
        return np.maximum(total, 0, out=total)

    def units(self, rows: np.ndarray) -> np.ndarray:
        """The hidden units of every chunk."""
        return np.maximum(self._activations(rows).mean(1) @ self.hidden + self.hidden_bias, 0)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """One probability for each text; very long texts are read in parts."""
        best, waiting, owner, held = np.zeros((len(texts), HIDDEN), np.float32), [], [], 0

        def read() -> None:
            rows, owners = np.concatenate(waiting), np.concatenate(owner)
            for at in range(0, len(rows), AT_ONCE // 8):
                np.maximum.at(best, owners[at : at + AT_ONCE // 8], self.units(rows[at : at + AT_ONCE // 8]))
            waiting.clear()
            owner.clear()

        for i, text in enumerate(texts):
            rows = chunks(text)
            waiting.append(rows)
            owner.append(np.full(len(rows), i))
            held += len(rows)
            if held >= AT_ONCE:
                read()
                held = 0
        if waiting:
            read()
        return 1 / (1 + np.exp(-np.clip(best @ self.out + self.out_bias, -30, 30).astype(float)))

    def train(self, texts: list[bytes], labels: np.ndarray, epochs: int = EPOCHS, seed: int = 1) -> None:
        """Adam on the log loss; the gradient of a unit goes to the chunk with its largest value."""
        rng = np.random.default_rng(seed)
        parameters = [self.filters, self.filter_bias, self.hidden, self.hidden_bias, self.out, self.out_bias]
        first, second = ([np.zeros_like(p) for p in parameters] for _ in range(2))
        rows, step, batch = [chunks(t) for t in texts], 0, 32
        for epoch in range(epochs):
            order = rng.permutation(len(texts))
            for at in range(0, len(order), batch):
                some, step = order[at : at + batch], step + 1
                part, sizes = np.concatenate([rows[i] for i in some]), [len(rows[i]) for i in some]
                units = self.units(part)
                edges = np.concatenate([[0], np.cumsum(sizes)])
                top = np.stack([a + units[a:b].argmax(0) for a, b in zip(edges, edges[1:])])
                best = np.take_along_axis(units, top, 0)
                error = ((1 / (1 + np.exp(-(best @ self.out + self.out_bias)))) - labels[some]).astype(np.float32) / len(some)
                used, where = np.unique(top, return_inverse=True)  # only these chunks have a gradient
                to_units = np.zeros((len(used), HIDDEN), np.float32)
                np.add.at(to_units, (where.reshape(top.shape), np.arange(HIDDEN)), error[:, None] * self.out * (best > 0))
                active = self._activations(part[used])
                means = active.mean(1)
                to_filters = (to_units @ self.hidden.T)[:, None] * (active > 0) / active.shape[1]
                last = CHUNK - WIDTH + 1
                seen = np.concatenate([self.codes[part[used][:, k : k + last : STRIDE]] for k in range(WIDTH)], 2)
                found = [np.tensordot(seen, to_filters, ([0, 1], [0, 1])), to_filters.sum((0, 1)), means.T @ to_units,
                         to_units.sum(0), best.T @ error, error.sum(keepdims=True)]
                rate = 0.01 * (1 - epoch / epochs)
                for p, g, a, b in zip(parameters, found, first, second):
                    a += 0.1 * (g - a)
                    b += 0.01 * (g * g - b)
                    p -= rate * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.99**step)) + 1e-8)


def fit(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS, seed: int = 0) -> ByteConvolution | None:
    """Train on about ``sample`` documents of each value of ``quality`` in ``doc_id, quality``.

    Documents longer than ``SAMPLE_LENGTH`` characters are left out of the
    sample.  None if no document has a label.
    """
    known = labels.selectExpr("doc_id", "cast(quality AS int) AS quality").filter("quality IN (0, 1)")
    counts = {row["quality"]: row["count"] for row in known.groupBy("quality").count().collect()}
    if not counts:
        return None
    chosen = known.sampleBy("quality", {k: min(1.0, sample / n) for k, n in counts.items()}, seed).limit(4 * sample)
    some = (documents.select("doc_id", "text").filter(f"length(coalesce(text, '')) <= {SAMPLE_LENGTH}")
            .join(F.broadcast(chosen), "doc_id").select("text", "quality").toPandas())  # the sample is bounded
    if some.empty:
        return None
    network = ByteConvolution(seed)
    network.train([encoded(t) for t in some["text"]], some["quality"].to_numpy(np.float32))
    return network


def score_quality(documents: DataFrame, network: ByteConvolution | None, least: float = 0.3) -> DataFrame:
    """``doc_id, score, predicted`` for every document; ``predicted`` is 1 from ``least`` on.

    Empty and NULL texts are scored like a blank chunk.  Without a network every
    score is 0.5.  Other columns are not read.
    """
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = network.scores([encoded(t) for t in batch["text"]]) if network else np.full(len(batch), 0.5)
            yield pd.DataFrame({"doc_id": batch["doc_id"].array, "score": found, "predicted": (found >= least).astype(np.int32)})

    return map_documents(documents.select("doc_id", "text"), score, "doc_id long, score double, predicted int")
