"""Personal data in texts: fixed patterns, and a skip-chain random field for the rest.

Patterns find well-formed mail addresses, IP addresses, card and phone numbers.
The random field then labels every token with a digit or an at sign.  Besides
its own features, a token shares potentials with its neighbour and, over any
distance, with the last token of the document that repeats it or that has the
same letters and digits.  Loopy message passing over these links gives repeated
tokens of a document the same label, so a number that is recognised in one place
is also found where its surroundings or its punctuation hide it.

The field's potentials are fitted piece by piece on a bounded sample of
documents, with the pattern matches as labels.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloudtally.llm.words import map_documents

KINDS = ("email", "ip", "card", "phone")
OTHER = len(KINDS)
SAMPLE_DOCUMENTS = 4000
SAMPLE_LENGTH = 20_000
CERTAIN = 0.9
ROUNDS = 8

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never starts inside a run of digits, so starts there are not tried.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TOKEN = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*")
_SEPARATORS = re.compile(r"[^0-9A-Za-z]+")
_EDGE = " \t\n.,;:!?\"'()[]<>{}*#$%&|"


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    total = sum(map(int, digits[-1::-2])) + sum((0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)] for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Mail addresses from left to right; each character is looked at a fixed number of times."""
    free, at = 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > free and text[begin - 1] in _LOCAL:
            begin -= 1
        if begin < at and (domain := _DOMAIN.match(text, at + 1)):
            free = domain.end()
            yield begin, free
        at = text.find("@", max(at + 1, free))


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of all well-formed entries, by start and kind."""
    found = [(begin, 0, end) for begin, end in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
              if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "") if m.end() - m.start() >= 12 else ""
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(found)


def _features(token: str) -> list[int]:
    """Indicator features of a token's make-up."""
    core = token.strip(_EDGE)
    digits = sum(c.isdigit() for c in core)
    numeric = digits and not _SEPARATORS.sub("", core).strip("0123456789")
    return [0, 1 + min(digits, 20), 22 + min(core.count("."), 4), 27 + min(core.count("-"), 3), 31 + ("@" in core),
            33 + bool(numeric), 35 + core.startswith("+"), 37 + token.startswith("("),
            39 + bool(12 <= digits <= 19 and numeric and passes_luhn(_SEPARATORS.sub("", core))),
            41 + bool(core.count(".") == 3 and numeric and all(len(x) < 4 and int(x or 256) < 256 for x in core.split(".")))]


FEATURES = 43


class Tokens:
    """The labelled tokens of some documents, with links to neighbours and to earlier like tokens."""

    def __init__(self, texts: list[str]):
        self.places: list[tuple[int, int, int]] = []
        features, chain, skip = [], [], []
        for document, text in enumerate(texts):
            seen: dict[str, int] = {}
            last_end = None
            for m in _TOKEN.finditer(text):
                number, token = len(self.places), m[0]
                core = token.strip(_EDGE)
                begin = m.start() + token.find(core) if core else m.start()
                self.places.append((document, begin, begin + len(core)))
                features.append(_features(token))
                if last_end is not None and m.start() - last_end <= 1:
                    chain.append((number - 1, number))
                last_end = m.end()
                like = _SEPARATORS.sub("", core).lower()
                if len(like) >= 6:
                    if like in seen:
                        skip.append((seen[like], number))
                    seen[like] = number
        self.features = np.array(features, np.int64).reshape(-1, 10)
        self.chain, self.skip = (np.array(x, np.int64).reshape(-1, 2) for x in (chain, skip))


class SkipChainField:
    """Potentials of a token's label, of neighbouring labels, and of the labels of like tokens."""

    def __init__(self, tokens: Tokens, labels: np.ndarray):
        kinds = OTHER + 1
        self.own = np.zeros((FEATURES, kinds))
        self.own[0, OTHER] = 1
        target = np.eye(kinds)[labels]
        for _ in range(300 if len(labels) else 0):
            scores = self.own[tokens.features].sum(1)
            odds = np.exp(scores - scores.max(1, keepdims=True))
            error = target - odds / odds.sum(1, keepdims=True)
            step = np.zeros_like(self.own)
            for column in tokens.features.T:
                np.add.at(step, column, error)
            self.own += 2 * step / len(labels) - 1e-4 * self.own
        self.near, self.like = (self._pairs(labels, links) for links in (tokens.chain, tokens.skip))

    @staticmethod
    def _pairs(labels: np.ndarray, links: np.ndarray) -> np.ndarray:
        """How much more often two linked tokens have a pair of labels than two tokens at random."""
        kinds = OTHER + 1
        counts = np.ones((kinds, kinds)) + 4 * np.eye(kinds)
        np.add.at(counts, (labels[links[:, 0]], labels[links[:, 1]]), 1)
        share = counts / counts.sum()
        return np.clip(np.log(share / np.outer(share.sum(1), share.sum(0))), -3, 3)

    def marginals(self, tokens: Tokens) -> np.ndarray:
        """Label probabilities of every token by loopy sum-product message passing."""
        own = self.own[tokens.features].sum(1)
        links = np.concatenate([tokens.chain, tokens.skip])
        tables = np.concatenate([np.repeat(x[None], len(y), 0) for x, y in ((self.near, tokens.chain), (self.like, tokens.skip))])
        source, target = np.concatenate([links, links[:, ::-1]]).T
        tables = np.exp(np.concatenate([tables, tables.transpose(0, 2, 1)]))
        back = np.roll(np.arange(2 * len(links)), len(links))
        messages = np.zeros((2 * len(links), OTHER + 1))
        for _ in range(ROUNDS if len(links) else 0):
            total = own.copy()
            np.add.at(total, target, messages)
            sent = total[source] - messages[back]
            sent = np.exp(sent - sent.max(1, keepdims=True))
            new = np.log(np.einsum("ei,eij->ej", sent, tables))
            messages = 0.5 * messages + 0.5 * (new - new.max(1, keepdims=True))
        np.add.at(own, target, messages)
        odds = np.exp(own - own.max(1, keepdims=True))
        return odds / odds.sum(1, keepdims=True)


def _labelled(texts: list[str]) -> tuple[Tokens, np.ndarray]:
    tokens, spans = Tokens(texts), [pattern_spans(t) for t in texts]
    return tokens, np.array([next((k for s, k, e in spans[d] if s < end and begin < e), OTHER)
                             for d, begin, end in tokens.places], np.int64)


def fit(documents: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> SkipChainField:
    """Fit the field on at most ``sample`` documents of bounded length that have a digit or an at sign."""
    some = documents.select("text").filter(f"length(text) <= {SAMPLE_LENGTH} AND text RLIKE '[0-9@]'").limit(sample)
    return SkipChainField(*_labelled(some.toPandas()["text"].tolist()))


def _all_spans(texts: list[str], field: SkipChainField) -> tuple[list[list[tuple]], list[list[tuple]]]:
    """For each text the pattern matches, and those with what the field adds."""
    patterns = [pattern_spans(text) for text in texts]
    spans, tokens = [list(p) for p in patterns], Tokens(texts)
    chances = field.marginals(tokens)
    for i in np.flatnonzero(chances[:, :OTHER].max(1) >= CERTAIN).tolist():
        document, begin, end = tokens.places[i]
        if begin < end and not any(s < end and begin < e for s, _, e in patterns[document]):
            spans[document].append((begin, int(chances[i].argmax()), end))
    return patterns, [sorted(s) for s in spans]


def mask_personal_data(documents: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """The documents with each entry in ``text`` replaced by its kind in angle brackets; NULL stays NULL."""
    field = fit(documents, sample)

    def mask(text: str, spans: list[tuple[int, int, int]]) -> str:
        left, at = [], 0
        for begin, kind, end in spans:
            if end > at:  # of overlapping entries the first names the stretch
                left += [text[at:begin], f"<{KINDS[kind]}>"] if begin >= at else []
                at = end
        return "".join([*left, text[at:]])

    def run(texts: pd.Series) -> pd.Series:
        masked = []
        for at in range(0, len(texts), 500):
            some = texts.iloc[at : at + 500]
            spans = _all_spans([text or "" for text in some], field)[1]
            masked += [mask(text, s) if s else text for text, s in zip(some, spans)]
        return pd.Series(masked, dtype=object)

    return documents.withColumn("text", F.pandas_udf(run, "string")("text"))


def find_personal_data(documents: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """``doc_id, text, patterns, spans`` for every document.

    Both columns list ``start, kind, end`` in code points, by start and kind:
    ``patterns`` the pattern matches, ``spans`` those and what the random field
    adds where no pattern matched.  NULL text is empty and has none.  An empty
    table gives no rows.  Other columns are not read.
    """
    field = fit(documents, sample)
    schema = "doc_id long, text string, patterns array<struct<start: long, kind: int, end: long>>, spans array<struct<start: long, kind: int, end: long>>"
    row = lambda spans: [{"start": s, "kind": k, "end": e} for s, k, e in spans]

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                some = batch.iloc[at : at + 500]
                patterns, spans = _all_spans([text or "" for text in some["text"]], field)
                yield pd.DataFrame({"doc_id": some["doc_id"].array, "text": some["text"].array,
                                    "patterns": [row(p) for p in patterns], "spans": [row(s) for s in spans]})

    return map_documents(documents.select("doc_id", "text"), find, schema)
