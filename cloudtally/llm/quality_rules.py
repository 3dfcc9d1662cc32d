"""Quality rules: how far a text's make-up is from that of its language.

References come from all documents that aren't mere repetition: for every language, the share of each
character class and of each common word.  A text is compared with them by the
Jensen-Shannon distance of the two distributions, and its nearest language
counts, so a mix-up of two languages does no harm.  Clean text of a language
without a reference has other words than any that has one, so its words are not
compared, nor are those of a text whose language is not given.  Short texts have
ragged histograms: their words may lie further off, and each comparison has a
least number of words below which it is not made.

Words are counted in a fixed number of hash buckets, which add up over any
number of documents; the buckets with a large share are those of common words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloudtally.llm.words import encoded, hash_windows, hash_words, map_documents

BUCKETS = 4096
COMMON_SHARE = 0.004
LEAST_WORDS = {"classes": 30, "words": 50}
FURTHEST = {"classes": 0.25, "words": 0.3}
SHORT_WORDS = 100
SHORT_ROOM = 0.001  # more word distance allowed for each word that a text has less than SHORT_WORDS
LEAST_REFERENCE_WORDS = 2000

# Character classes by UTF-8 byte: 0 other letters, 1 lower case, 2 upper case, 3 digits,
# 4 white space, 5 sentence punctuation, 6 other ASCII characters, 7 continuation bytes.
CLASSES = np.zeros(256, np.int64)
CLASSES[:128] = 6
CLASSES[ord("a") : ord("z") + 1] = 1
CLASSES[ord("A") : ord("Z") + 1] = 2
CLASSES[ord("0") : ord("9") + 1] = 3
CLASSES[list(b" \t\n\v\f\r")] = 4
CLASSES[list(b".,;:?'\"()-")] = 5
CLASSES[128:192] = 7


def histograms(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Counts of the text's characters by class and of its words by bucket."""
    classes = np.bincount(CLASSES[np.frombuffer(text, np.uint8)], minlength=8)[:7]
    buckets = hash_words(text.lower().split()) % np.uint64(BUCKETS)
    return classes, np.bincount(buckets.astype(np.int64), minlength=BUCKETS)


def divergence(p: np.ndarray, q: np.ndarray) -> float:
    """Jensen-Shannon distance of two histograms, from 0 to 1."""
    p, q = p / max(p.sum(), 1), q / max(q.sum(), 1)
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = [np.where(x > 0, x * np.log2(x / middle), 0).sum() for x in (p, q)]
    return float(np.sqrt(max(0.0, sum(parts) / 2)))


def base_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines, and words in repeated three-word windows."""
    text = text or ""
    raw = encoded(text)
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    repeated = 0
    if len(words) >= 4:
        _, which, times = np.unique(hash_windows(hash_words(words), 3), return_inverse=True, return_counts=True)
        again = np.flatnonzero(times[which] > 1)
        inside = np.zeros(len(words), bool)
        for i in range(3):
            inside[again + i] = True
        repeated = int(inside.sum())
    return (len(words), len(text) - sum(map(text.count, " \t\n\v\f\r")), sum(map(text.count, "#*$%&|<>")),
            len(lines) - len(set(lines)), repeated)


def fails(counts: tuple[int, int, int, int, int]) -> bool:
    """Whether a text is too short or repeats itself for the most part."""
    return counts[0] < 50 or 100 * counts[4] > 50 * counts[0]


def language_references(documents: DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Per language, the class counts and the bucket counts of all its documents that don't fail at once."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                if not fails(base_counts(text)):
                    sums[lang] = sums.get(lang, 0) + np.concatenate(histograms(encoded(text)))
        for lang, total in sums.items():
            at = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "cell": at, "n": total[at]})

    cells = documents.select("lang", "text").filter("lang IS NOT NULL").mapInPandas(count, "lang string, cell int, n long")
    cells = cells.groupBy("lang", "cell").agg(F.sum("n").alias("n"))
    found: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for lang, rows in cells.toPandas().groupby("lang"):  # a fixed number of cells for each language
        total = np.zeros(7 + BUCKETS)
        total[rows["cell"]] = rows["n"]
        if total[7:].sum() >= LEAST_REFERENCE_WORDS:
            found[lang] = total[:7], total[7:]
    return found


def quality_rules(documents: DataFrame) -> DataFrame:
    """Counts and a verdict for every document.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, class_distance, word_distance, kept``.  A
    distance is NULL when the text is too short for it or no language has enough
    text for a reference, and ``word_distance`` also when the text's own language
    is NULL or has none; such a comparison rejects nothing.  NULL and empty texts
    have no words and fail.
    """
    by_language, references = language_references(documents), []
    languages = frozenset(by_language)
    for classes, buckets in by_language.values():
        common = np.flatnonzero(buckets >= COMMON_SHARE * buckets.sum())
        references.append((classes, common, np.append(buckets[common], buckets.sum() - buckets[common].sum())))

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for lang, text in zip(batch["lang"], batch["text"]):
                counts, distances = base_counts(text), [None, None]
                failed = fails(counts)
                if references and not failed:
                    classes, buckets = histograms(encoded(text))
                    if counts[0] >= LEAST_WORDS["classes"]:
                        distances[0] = min(divergence(classes, r[0]) for r in references)
                    if lang in languages and counts[0] >= LEAST_WORDS["words"]:
                        distances[1] = min(
                            divergence(np.append(buckets[common], counts[0] - buckets[common].sum()), shares)
                            for _, common, shares in references)
                limits = FURTHEST["classes"], FURTHEST["words"] + SHORT_ROOM * max(0, SHORT_WORDS - counts[0])
                far = any(d is not None and d > most for d, most in zip(distances, limits))
                rows.append((*counts, failed, *distances, not failed and not far))
            made = pd.DataFrame(rows, columns=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                               "base_failed", "class_distance", "word_distance", "kept"])
            made.insert(0, "doc_id", batch["doc_id"].array)
            yield made

    return map_documents(
        documents.select("doc_id", "lang", "text"), judge, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
               "base_failed boolean, class_distance double, word_distance double, kept boolean")
