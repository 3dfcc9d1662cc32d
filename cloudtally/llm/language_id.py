"""Language identification with a bidirectional gated recurrent network over bytes.

A text's UTF-8 bytes are read in segments, forwards and backwards.  At every
byte the two states give a distribution over the languages, and a document's
distribution is the mean over all its bytes.  Segments make the work parallel:
all segments of many texts advance by one byte at a time.

The network is trained in numpy by backpropagation through time on a bounded
sample of segments, drawn from anywhere in documents of known language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloudtally.llm.words import encoded

SEGMENT = 64
UNITS = 8
SAMPLE_DOCUMENTS = 600  # of each language
SEGMENTS_EACH = 6
STEPS = 350
BATCH = 256
AT_ONCE = 4096
UNKNOWN = "und"


def segments(text: bytes) -> np.ndarray:
    """The bytes in rows of ``SEGMENT``; the last row is padded with 0."""
    rows = -(-len(text) // SEGMENT)
    return np.frombuffer(text.ljust(rows * SEGMENT, b"\0"), np.uint8).reshape(rows, SEGMENT)


class RecurrentReader:
    """One direction: update and reset gates that saturate, and a soft-sign candidate."""

    def __init__(self, rng: np.random.Generator, units: int):
        normal = lambda *shape: (rng.normal(size=shape) * 0.3).astype(np.float32)
        self.gate_bytes, self.new_bytes = normal(256, 2 * units), normal(256, units)
        self.gate_state, self.new_state = normal(units, 2 * units), normal(units, units)
        self.units = units

    def parameters(self) -> list[np.ndarray]:
        return [self.gate_bytes, self.new_bytes, self.gate_state, self.new_state]

    def states(self, steps: np.ndarray, trace: list | None = None) -> np.ndarray:
        """The state after each of the byte rows ``steps``; ``trace`` keeps what training needs."""
        n, batch = self.units, steps.shape[1]
        out = np.empty((*steps.shape, n), np.float32)
        state = np.zeros((batch, n), np.float32)
        tables = [np.ascontiguousarray(x) for x in (self.gate_bytes[:, :n] / 4 + 0.5, self.gate_bytes[:, n:] / 4 + 0.5, self.new_bytes)]
        weights = [np.ascontiguousarray(x) for x in (self.gate_state[:, :n] / 4, self.gate_state[:, n:] / 4, self.new_state)]
        for t, now in enumerate(steps):
            keep, reset, total = (table.take(now, 0) for table in tables)
            keep += state @ weights[0]
            reset += state @ weights[1]
            recalled = state @ weights[2]
            for gate in (keep, reset):
                np.minimum(np.maximum(gate, 0, out=gate), 1, out=gate)
            total += reset * recalled
            new = np.abs(total)
            new += 1
            np.divide(total, new, out=new)
            if trace is not None:
                trace.append((now, state, keep, reset, recalled, total, new))
            state = np.subtract(state, new, out=out[t])
            state *= keep
            state += new
        return out

    def gradients(self, trace: list, errors: np.ndarray) -> list[np.ndarray]:
        """Backpropagation through time from the errors at every state."""
        sums = [np.zeros_like(p) for p in self.parameters()]
        carried = np.zeros_like(errors[0])
        for (now, state, keep, reset, recalled, total, new), error in zip(reversed(trace), errors[::-1]):
            error = error + carried
            gates = np.concatenate([keep, reset], 1)
            d_total = error * (1 - keep) / (1 + np.abs(total)) ** 2
            d_gates = np.concatenate([error * (state - new), d_total * recalled], 1) * 0.25
            d_gates *= (gates > 0) & (gates < 1)
            d_recalled = d_total * reset
            carried = error * keep + d_gates @ self.gate_state.T + d_recalled @ self.new_state.T
            np.add.at(sums[0], now, d_gates)
            np.add.at(sums[1], now, d_total)
            sums[2] += state.T @ d_gates
            sums[3] += state.T @ d_recalled
        return sums


class LanguageNetwork:
    """Two readers and a softmax over languages at every byte."""

    def __init__(self, languages: list[str], units: int = UNITS, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.readers = [RecurrentReader(rng, units) for _ in range(2)]
        self.weights = (rng.normal(size=(2 * units, len(languages))) * 0.3).astype(np.float32)
        self.bias = np.zeros(len(languages), np.float32)

    def labels(self, rows: np.ndarray, traces: list[list] | None = None) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray]:
        """Both readers' states and language probabilities at every byte of every segment, byte by byte."""
        steps = np.ascontiguousarray(rows.T)
        forward, backward = (reader.states(s, traces and traces[i])
                             for i, (reader, s) in enumerate(zip(self.readers, (steps, steps[::-1]))))
        backward, units = backward[::-1], forward.shape[2]
        odds = forward @ self.weights[:units] + self.bias
        odds += backward @ self.weights[units:]
        np.exp(np.clip(odds, -80, 80, out=odds), out=odds)
        odds /= (odds @ np.ones(odds.shape[2], np.float32))[:, :, None]
        return (forward, backward), odds

    def train(self, rows: np.ndarray, target: np.ndarray, steps: int = STEPS, seed: int = 1) -> None:
        """Adam on the mean log loss of all bytes."""
        rng, units = np.random.default_rng(seed), self.readers[0].units
        parameters = [*self.readers[0].parameters(), *self.readers[1].parameters(), self.weights, self.bias]
        first, second = ([np.zeros_like(p) for p in parameters] for _ in range(2))
        for step in range(1, steps + 1):
            some = rng.integers(0, len(rows), BATCH)
            traces: list[list] = [[0], [0]]  # a marked start, so that an empty trace counts as given
            states, odds = self.labels(rows[some], traces)
            error = odds.copy()
            error[:, np.arange(BATCH), target[some]] -= 1
            error *= (rows[some].T > 0)[:, :, None] / np.float32(BATCH * SEGMENT)
            back = error @ self.weights.T
            found = [*self.readers[0].gradients(traces[0][1:], back[:, :, :units]),
                     *self.readers[1].gradients(traces[1][1:], back[::-1, :, units:]),
                     np.concatenate([np.tensordot(s, error, ([0, 1], [0, 1])) for s in states]), error.sum((0, 1))]
            rate = 0.02 * min(1.0, 2 * (1 - step / (steps + 1)))
            for p, g, a, b in zip(parameters, found, first, second):
                a += 0.1 * (g - a)
                b += 0.01 * (g * g - b)
                p -= rate * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.99**step)) + 1e-8)

    def documents(self, texts: list[bytes]) -> np.ndarray:
        """The mean distribution over the bytes of each text; all zero for an empty one."""
        sums, waiting, owners, held = np.zeros((len(texts), len(self.languages))), [], [], 0

        def read() -> None:
            nonlocal waiting, owners, held
            rows, owner = np.concatenate(waiting), np.concatenate([np.full(n, i) for i, n in owners])
            for at in range(0, len(rows), AT_ONCE):
                part = rows[at : at + AT_ONCE]
                odds = self.labels(part)[1]
                odds *= (part.T > 0)[:, :, None]
                np.add.at(sums, owner[at : at + AT_ONCE], odds.sum(0))
            waiting, owners, held = [], [], 0

        for i, text in enumerate(texts):
            if text:
                rows = segments(text)
                waiting.append(rows)
                owners.append((i, len(rows)))
                held += len(rows)
                if held >= AT_ONCE:
                    read()
        if held:
            read()
        return sums / np.maximum(sums.sum(1, keepdims=True), 1e-9)


def fit(labelled: DataFrame, sample: int = SAMPLE_DOCUMENTS, seed: int = 0) -> LanguageNetwork | None:
    """Train on about ``sample`` documents of each language of ``text, lang``; None if there are none."""
    known = labelled.select("lang", "text").filter("lang IS NOT NULL AND length(text) > 0")
    counts = {row["lang"]: row["count"] for row in known.groupBy("lang").count().toLocalIterator()}
    if not counts:
        return None

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for lang, text in zip(batch["lang"], batch["text"]):
                parts = segments(encoded(text))
                for at in np.linspace(0, len(parts) - 1, min(SEGMENTS_EACH, len(parts))).astype(int):
                    rows.append((lang, parts[at].tobytes()))
            yield pd.DataFrame(rows, columns=["lang", "segment"])

    drawn = known.sampleBy("lang", {k: min(1.0, sample / n) for k, n in counts.items()}, seed)
    drawn = drawn.mapInPandas(draw, "lang string, segment binary").toPandas()
    languages = sorted(drawn["lang"].unique())
    if not languages:
        return None
    rows = np.frombuffer(b"".join(drawn["segment"]), np.uint8).reshape(-1, SEGMENT)
    target = drawn["lang"].map({k: i for i, k in enumerate(languages)}).to_numpy()
    order = np.random.default_rng(seed).permutation(len(rows))
    shares = 1 / np.bincount(target)[target[order]]
    even = np.random.default_rng(seed + 1).choice(order, 4 * len(order), p=shares / shares.sum())
    network = LanguageNetwork(languages, seed=seed)
    network.train(rows[even], target[even])
    return network


def language_of(network: LanguageNetwork | None):
    """A column function from a text to ``lang_pred, score``."""
    def label(texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame({"lang_pred": UNKNOWN, "score": 0.0}, index=texts.index)
        if network is not None:
            read = [encoded(t) if t and any(map(str.isalpha, t)) else b"" for t in texts]
            chances = network.documents(read)
            found["lang_pred"] = np.where([bool(t) for t in read], np.array(network.languages, object)[chances.argmax(1)], UNKNOWN)
            found["score"] = np.clip(chances.max(1), 0, 1)
        return found

    return F.pandas_udf(label, "lang_pred string, score double").asNondeterministic()  # read each text once


def identify_languages(documents: DataFrame, network: LanguageNetwork | None) -> DataFrame:
    """``doc_id, lang_pred, score`` for every document.

    A text without a letter, empty or NULL is ``und`` with score 0, and so is
    every text if there was nothing to learn from.  Other columns are not read.
    """
    return documents.select("doc_id", language_of(network)("text").alias("found")).select("doc_id", "found.*")


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))
