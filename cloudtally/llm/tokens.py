"""Token ids of whole texts from a public word-level BPE vocabulary."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

END_OF_TEXT = 2
CACHED_PIECES = 400_000  # about 80 MB
LONGEST_CACHED = 40
BYTES_AT_ONCE = 4_000_000


def vocabulary_file(path: str | None = None) -> str:
    """The given file, or the word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordTokens:
    """Encodes many texts at once, by their distinct pieces between spaces and line feeds.

    The vocabulary drops white space and ignores case, and letters, digits and
    punctuation never share a token, so the ids of a text are those of its
    pieces in order.  Many pieces recur, and their ids are remembered.
    """

    def __init__(self, path: str):
        self.most_known = CACHED_PIECES
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.known = Tokenizer.from_file(path), {}
        # Lower-case ASCII words need no normalising and end at the next space.
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = WhitespaceSplit()
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def documents(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Each text's ids as unsigned 32-bit numbers, then the end-of-text id; NULL counts as empty."""
        if not len(texts):
            return
        group = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(), dtype=np.int64) // BYTES_AT_ONCE
        edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
        for begin, end in zip(edges, edges[1:]):
            yield from self._encode(pc.fill_null(texts[begin:end], ""))

    def _encode(self, texts: pa.Array) -> list[np.ndarray]:
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        pieces = split.flatten().dictionary_encode()
        if len(self.known) > self.most_known:
            self.known = {}
        distinct = _strings(pieces.dictionary)
        found = list(map(self.known.get, distinct))
        new = [i for i, ids in enumerate(found) if ids is None]
        for i, ids in zip(new, self._learn(pieces.dictionary.take(pa.array(new, pa.int32())))):
            found[i] = ids
            if len(distinct[i]) <= LONGEST_CACHED:
                self.known[distinct[i]] = ids

        ids = np.frombuffer(b"".join(found), "<u4")
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        begins, at = np.cumsum(sizes) - sizes, pieces.indices.to_numpy()
        each = sizes[at]
        ends = np.cumsum(each)
        ids = ids[np.repeat(begins[at] - ends + each, each) + np.arange(each.sum())]
        last = np.append(0, ends)[np.cumsum(pc.list_value_length(split).to_numpy())]
        return np.split(np.insert(ids, last, END_OF_TEXT), (last + np.arange(1, len(last) + 1))[:-1])

    def _learn(self, pieces: pa.Array) -> list[bytes]:
        """The pieces' ids: those of a word and of the full stops and commas behind it, or of the whole."""
        word = pc.utf8_rtrim(pieces, ".,")
        is_word = pc.utf8_is_alpha(word)
        words = pc.if_else(is_word, pc.ascii_lower(word), pieces).dictionary_encode()
        distinct = words.dictionary
        letters, ascii = pc.utf8_is_alpha(distinct), pc.string_is_ascii(distinct)
        known = self._joined(self.plain, _strings(distinct.filter(pc.and_(letters, ascii))))
        known |= self._joined(self.tokenizer, _strings(distinct.filter(pc.and_not(letters, ascii))))
        known |= self._single(_strings(distinct.filter(pc.invert(letters))))
        ids = list(map(known.__getitem__, _strings(distinct)))
        behind = np.where(is_word, pc.binary_length(pieces).to_numpy() - pc.binary_length(word).to_numpy(), 0)
        ended = np.flatnonzero(behind)
        tails = [piece[-n:] for piece, n in zip(_strings(pieces.take(pa.array(ended))), behind[ended].tolist())]
        known = self._single(list(set(tails)))
        all_ids = list(map(ids.__getitem__, words.indices.to_numpy().tolist()))
        for i, tail in zip(ended.tolist(), tails):
            all_ids[i] += known[tail]
        return all_ids

    def _single(self, parts: list[str]) -> dict[str, bytes]:
        found = self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)
        return {part: np.array(e.ids, "<u4").tobytes() for part, e in zip(parts, found)}

    def _joined(self, tokenizer: Tokenizer, words: list[str]) -> dict[str, bytes]:
        """The words' ids from one text of them all, where each ends with a word-end token."""
        ids = np.array(tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, "<u4")
        ends = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
        if len(ends) != len(words):  # lower case or composition has split a word
            return self._single(words)
        raw = ids.tobytes()
        return {word: raw[begin:end] for word, begin, end in zip(words, [0, *ends], ends)}


def _strings(texts: pa.Array) -> list[str]:
    return texts.to_numpy(zero_copy_only=False).tolist()


@cache
def _worker_tokens(path: str) -> WordTokens:
    return WordTokens(path)


@contextmanager
def task_tokens(path: str, remember: int = CACHED_PIECES) -> Iterator[WordTokens]:
    """The worker process's encoder, for one task.

    Worker processes outlive their tasks.  Only the vocabulary stays with them;
    what the encoder remembers of the task's texts, at most ``remember`` pieces, is
    dropped with the task.
    """
    tokens = _worker_tokens(path)
    tokens.most_known = remember
    try:
        yield tokens
    finally:
        tokens.known = {}
        pa.default_memory_pool().release_unused()
