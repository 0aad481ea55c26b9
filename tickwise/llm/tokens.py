"""Token ids of texts by a public tokenizer that drops white space.

Such a tokenizer gives a word the same ids wherever it stands, so each task
remembers the ids of words it has met and asks the tokenizer only for new ones,
many at a time. Words and ids are kept as Arrow columns, so finding the ids of a
text's words takes no Python call per word. Where the tokenizer ignores case and
splits words by a pattern, new words in Latin letters are put together from such
pieces in lower case, of which there are far fewer. The ids equal those of encoding
the whole text at once.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words remembered per Python worker (about 40 bytes each), and as many pieces; beyond it the memory starts anew.
REMEMBERED_WORDS = 600_000
#: Signs that may stand between words; the first that the tokenizer gives a single id is taken.
_MARKS = "~^|="
_RUN = 500
#: Latin letters past ASCII that composing leaves alone and that have one lower-case letter each.
_LETTERS = "\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u017f"
_LATIN = rf"\A[\x00-\x7f{_LETTERS}]*\z"


def latin_pieces(definition: str) -> re.Pattern | None:
    """What a tokenizer splits lower-case Latin words into, with the spaces between words; None if it doesn't work that way."""
    parts = json.loads(definition)
    steps = (parts.get("normalizer") or {}).get("normalizers", [])
    splits = (parts.get("pre_tokenizer") or {}).get("pretokenizers", [])
    if not any(step["type"] == "Lowercase" for step in steps) or [x["type"] for x in splits] != ["Split", "ByteLevel"]:
        return None
    pattern = splits[0]["pattern"].get("Regex")
    if not pattern or not splits[0]["invert"] or splits[1]["use_regex"]:
        return None
    return re.compile(pattern.replace(r"\p{L}", "a-z" + _LETTERS).replace(r"\p{N}", "0-9") + "| ", re.ASCII)


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer's definition, read where the job is planned and sent to the tasks as text.

    ``path`` defaults to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).read_text()


def _strings(texts: pa.Array) -> list[str]:
    """The column's strings; several times as fast as ``to_pylist``."""
    return texts.to_numpy(zero_copy_only=False).tolist()


class Memory:
    """Strings met so far, each with its ids."""

    def __init__(self):
        self.clear()

    def __len__(self) -> int:
        return len(self.texts)

    def clear(self) -> None:
        self.texts = pa.array([], pa.large_string())
        self.starts, self.ids = np.zeros(1, np.int64), np.zeros(0, "<u4")

    def add(self, texts: pa.Array, ids: np.ndarray, ends: np.ndarray) -> None:
        """Remember new strings; the ids of each end where those of the next begin."""
        self.texts = pa.concat_arrays([self.texts, texts])
        self.starts = np.append(self.starts, ends + len(self.ids))
        self.ids = np.append(self.ids, ids)

    def look_up(self, texts: pa.Array, learn: Callable[[pa.Array], None]) -> tuple[np.ndarray, np.ndarray]:
        """The strings' ids one after another, and where each string's begin (one more entry for the end).

        ``learn`` adds those not met before.
        """
        coded, known = texts.dictionary_encode(), len(self)
        at = pc.index_in(coded.dictionary, value_set=self.texts)
        new = coded.dictionary.filter(at.is_null())
        at = np.array(at.fill_null(-1))
        if len(new):
            learn(new)
            at[at < 0] = known + pc.index_in(new, value_set=self.texts[known:]).to_numpy()
        at = at[coded.indices.to_numpy()]
        first = self.starts[at]
        bounds = np.append(0, np.cumsum(self.starts[at + 1] - first))
        return self.ids[np.repeat(first - bounds[:-1], np.diff(bounds)) + np.arange(bounds[-1])], bounds


class Encoder:
    """Encodes texts to little-endian 32-bit ids, remembering words between calls."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.words, self.pieces = Memory(), Memory()
        ids = {mark: self._ids(mark) for mark in _MARKS}
        self.mark, self.mark_id = next((mark, own[0]) for mark, own in ids.items() if len(own) == 1)
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.closes = np.zeros(self.tokenizer.get_vocab_size(), bool)
        if suffix:
            self.closes[[i for piece, i in self.tokenizer.get_vocab().items() if piece.endswith(suffix)]] = True
        self.pattern = latin_pieces(definition) if suffix else None

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, words: pa.Array) -> None:
        if self.pattern:
            latin = pc.and_not(pc.match_substring_regex(words, _LATIN), pc.match_substring(words, "<|"))
            self._join_pieces(words.filter(latin))
            words = words.filter(pc.invert(latin))
        self._learn_whole(_strings(words))

    def _join_pieces(self, words: pa.Array) -> None:
        """Put Latin words together from pieces."""
        if not len(words):
            return
        found = pa.array(self.pattern.findall(" ".join(_strings(words)).lower()), pa.large_string())
        gaps = pc.equal(found, " ")
        if len(self.pieces) > REMEMBERED_WORDS:
            self.pieces.clear()
        ids, bounds = self.pieces.look_up(found.filter(pc.invert(gaps)), self._learn_pieces)
        spaces = np.flatnonzero(gaps)
        self.words.add(words, ids, bounds[np.append(spaces - np.arange(len(spaces)), len(bounds) - 1)])

    def _learn_pieces(self, pieces: pa.Array) -> None:
        texts, parts, lengths = _strings(pieces), [], []
        for at in range(0, len(texts), _RUN):
            own = texts[at:at + _RUN]
            ids = self._ids(" ".join(own))
            ends = np.flatnonzero(self.closes[ids]) + 1
            if len(ends) == len(own):
                parts.append(ids)
                lengths.append(np.diff(ends, prepend=0))
            else:
                each = [self._ids(text) for text in own]
                parts += each
                lengths.append([len(x) for x in each])
        self.pieces.add(pieces, np.concatenate(parts), np.cumsum(np.concatenate(lengths)))

    def _learn_whole(self, words: list[str]) -> None:
        """Encode new words in long runs.

        Words of letters alone end where an id closes a word. Others are told apart
        by a mark between them, and those that hold a mark go one by one.
        """
        letters, mixed, single = [], [], []
        for word in words:
            (letters if word.isalpha() else single if self.mark in word or "<|" in word else mixed).append(word)
        for at in range(0, len(letters), _RUN):
            own = letters[at:at + _RUN]
            ids = self._ids(" ".join(own))
            ends = np.flatnonzero(self.closes[ids]) + 1
            if len(ends) == len(own):
                self._remember(own, ids, ends)
            else:
                mixed += own
        for at in range(0, len(mixed), _RUN):
            own = mixed[at:at + _RUN]
            ids = self._ids(f" {self.mark} ".join(own))
            marks = np.flatnonzero(ids == self.mark_id)
            self._remember(own, np.delete(ids, marks), np.append(marks - np.arange(len(marks)), len(ids) - len(marks)))
        for word in single:
            ids = self._ids(word)
            self._remember([word], ids, np.array([len(ids)]))

    def _remember(self, words: list[str], ids: np.ndarray, ends: np.ndarray) -> None:
        self.words.add(pa.array(words, pa.large_string()), ids, ends)

    def encode_column(self, texts: pa.Array, end_id: int | None = None) -> list[np.ndarray]:
        """Ids of every text, with ``end_id`` after them; a null text is empty."""
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        split = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
        ids, bounds = self.words.look_up(split.flatten(), self._learn)
        at = bounds[np.append(0, np.cumsum(pc.list_value_length(split)))]
        if end_id is not None:
            ids, at = np.insert(ids, at[1:], end_id), at + np.arange(len(at))
        return [ids[a:b] for a, b in zip(at.tolist(), at[1:].tolist())]


@lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """One encoder per Python worker and tokenizer."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(definition)


@contextmanager
def encoding(definition: str) -> Iterator[Encoder]:
    """The worker's encoder for one task; the words it has met are given up at the end, so later jobs find the memory free."""
    own = encoder(definition)
    try:
        yield own
    finally:
        own.words.clear()
        own.pieces.clear()
        # Arrow keeps freed memory for itself unless told otherwise.
        pa.default_memory_pool().release_unused()
