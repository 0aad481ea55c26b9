"""Rearranges texts so that a model learns to fill in their middle.

A text is cut at two token boundaries into prefix, middle and suffix, and the
middle moves to the end. A token here is a word with the white space before it, so
cuts fall between words. Each text's boundaries are held in a compressed set that
returns the k-th boundary, which turns two drawn token counts into two offsets.

Draws come from a hash of the seed and the document's id, so a rerun or a retried
task gives the same result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.boundary_set import BoundarySet
from tickwise.llm.words import slices, text_bytes

#: Signs before prefix, suffix and middle. Texts that hold one of them stay as they are.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_SPACES = np.zeros(256, bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True


def token_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where tokens end in texts laid end to end: after each word, and after white space that ends a text."""
    ends = np.ones(len(data), bool)
    ends[:-1] = _SPACES[data[1:]]
    ends &= ~_SPACES[data]
    ends[offsets[1:][np.diff(offsets) > 0] - 1] = True
    return np.flatnonzero(ends) + 1


def draws(seed: int, doc_id: object) -> list[int]:
    """Four numbers below 2^32 for a document."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[at:at + 4], "big") for at in range(0, 16, 4)]


def _rearrange(seed: int, percent: int, suffix_first_percent: int):
    marks = [mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE)]

    def one(doc_id, raw: bytes, ends: np.ndarray) -> tuple[str, int | None, int | None, bytes]:
        first, second, chosen, order = draws(seed, doc_id)
        if not raw or chosen % 100 >= percent or any(mark in raw for mark in marks):
            return "plain", None, None, raw
        bounds = BoundarySet(ends)
        low, high = (bounds.select(k - 1) if k else 0 for k in sorted((first % (len(ends) + 1), second % (len(ends) + 1))))
        prefix, middle, suffix = raw[:low], raw[low:high], raw[high:]
        p, s, m = marks
        form, out = (("spm", s + suffix + p + prefix + m + middle) if order % 100 < suffix_first_percent
                     else ("psm", p + prefix + s + suffix + m + middle))
        return form, len(prefix.decode()), len(middle.decode()), out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                data, offsets = text_bytes(part.column("text"))
                ends = token_ends(data, offsets)
                firsts = np.searchsorted(ends, offsets, "right")
                raw, at, own = data.tobytes(), offsets.tolist(), firsts.tolist()
                rows = [one(doc_id, raw[a:b], ends[i:j] - a)
                        for doc_id, a, b, i, j in zip(part.column("doc_id").to_pylist(), at, at[1:], own, own[1:])]
                form, prefix, middle, out = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(firsts), pa.int64()), pa.array(form), pa.array(prefix, pa.int64()),
                     pa.array(middle, pa.int64()), pa.array(out, pa.binary()).cast(pa.string())],
                    names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return run


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first_percent: int = 80, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Per document ``doc_id, n, form, prefix_chars, middle_chars, output``.

    ``percent`` of the texts are rearranged, of those ``suffix_first_percent`` with
    the suffix first (form ``spm``), the others with the prefix first (``psm``).
    ``n`` counts tokens; ``prefix_chars`` and ``middle_chars`` are lengths in
    characters. Form ``plain`` is the text unchanged, with null lengths: texts not
    drawn, empty ones and those that hold a sign already. A null text is empty.
    Rows with equal ids are cut by the same draws; a null id draws like any other.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_rearrange(seed, percent, suffix_first_percent),
                           f"doc_id {kind}, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string")


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` rearranged to ``output``."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    ordered = F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).otherwise(F.concat(parts[2], parts[3], parts[1]))
    return F.when(form == "plain", output).otherwise(ordered)
