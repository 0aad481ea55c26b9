"""Quality rules judged per document and per host.

Every document is measured against a few text rules. Rule failures are then
counted per host, each host's failure rate is shrunk towards the rate of all
hosts with a beta prior fitted to them, and a host whose shrunk rate is still
above the limit takes all its documents with it. A host with few documents thus
needs a worse record than a host with many.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.skew import salted_lookup
from tickwise.llm.words import line_hashes, mix, shingle_hashes, slices, split_words
from tickwise.session import checkpoint_root

_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_ODD = np.uint64(0x9E3779B97F4A7C15)
SIGNALS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class Limits:
    """Bounds of the document rules and the share of failing documents a host may have."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.5
    max_dup_line_share: float = 0.5
    max_host_failure_rate: float = 0.8


#: Text measured at once; the arrays over its bytes take about 60 times as much.
_SLICE_BYTES = 1 << 20


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", _SLICE_BYTES):
            words = split_words(part.column("text"))
            n = part.num_rows
            of_text = np.repeat(np.arange(n, dtype=np.uint64), words.counts)
            char = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
            chars = np.bincount(of_text.astype(np.int64), char[words.ends] - char[words.starts], n)
            symbols = np.concatenate([[0], np.cumsum(_SYMBOL[words.data])])[words.offsets]

            starts, lines = line_hashes(words.data, words.offsets)
            filled = np.diff(np.searchsorted(words.starts, np.append(starts, len(words.data)))) > 0
            line_text = (np.searchsorted(words.offsets, starts, "right") - 1)[filled]
            _, first = np.unique(mix(lines[filled] + line_text.astype(np.uint64) * _ODD), return_index=True)
            repeated_lines = np.bincount(line_text, minlength=n) - np.bincount(line_text[first], minlength=n)

            windows, whole = shingle_hashes(words, 3)
            at = np.flatnonzero(whole)
            _, which, count = np.unique(mix(windows[at] + of_text[at] * _ODD), return_inverse=True, return_counts=True)
            at = at[count[which] > 1]
            again = np.zeros(len(of_text), bool)
            for step in range(3):
                again[at + step] = True
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("host"),
                 *(pa.array(np.asarray(x).astype(np.int64)) for x in (
                     words.counts, chars, np.diff(symbols), repeated_lines,
                     np.bincount(of_text[again].astype(np.int64), minlength=n), np.bincount(line_text, minlength=n)))],
                names=["doc_id", "host", *SIGNALS, "n_lines"])


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Text signals of every document: ``doc_id, host``, the columns in ``SIGNALS`` and ``n_lines``.

    ``n_words`` counts runs of characters other than ASCII white space and
    ``word_chars`` their code points; ``n_symbols`` counts ``#*$%&|<>``;
    ``n_dup_lines`` counts lines with a word that equal an earlier line of the
    text, ``n_lines`` all lines with a word; ``n_repeat_words`` counts words inside three-word windows found at
    least twice in the text. A null text has no words; repeated rows are
    measured one by one.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(host_col).cast("string").alias("host"),
                       F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_measure, f"doc_id {kind}, host string, " + ", ".join(f"{x} bigint" for x in [*SIGNALS, "n_lines"]))


def base_failed(limits: Limits = Limits()) -> Column:
    """Too few words, or too many of them repeated."""
    return ((F.col("n_words") < limits.min_words)
            | (100 * F.col("n_repeat_words") > limits.max_repeat_percent * F.col("n_words")))


def host_rates(signals: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Per host: documents, failing documents and the failure rate shrunk by an empirical beta prior.

    The prior's mean is the failure rate of all documents, and its weight comes
    from how far host rates spread beyond what their sizes explain. Documents
    without a host belong to none.
    """
    fails = (base_failed(limits) | (F.col("n_symbols") > limits.max_symbols_per_word * F.col("n_words"))
             | (F.col("n_dup_lines") > limits.max_dup_line_share * F.col("n_lines")))
    hosts = (signals.filter("host is not null").groupBy("host")
             .agg(F.count("*").alias("docs"), F.sum(fails.cast("long")).alias("failed")))
    rate = F.col("failed") / F.col("docs")
    total = hosts.agg(F.count("*").alias("hosts"), F.sum("docs").alias("docs"), F.sum("failed").alias("failed"),
                      F.sum(F.col("docs") * rate * rate).alias("squares"),
                      F.sum(F.col("docs") * F.col("docs")).cast("double").alias("doc_squares")).first()
    mean, weight = beta_prior(total["hosts"], total["docs"] or 0, total["failed"] or 0,
                              total["squares"] or 0.0, total["doc_squares"] or 0.0)
    return hosts.withColumn("failure_rate", (F.col("failed") + mean * weight) / (F.col("docs") + weight))


def beta_prior(groups: int, rows: int, hits: int, squares: float, row_squares: float) -> tuple[float, float]:
    """Mean and weight (in rows) of a beta prior, by moments, from sums over the groups.

    ``squares`` is the sum of rows x rate^2, ``row_squares`` that of rows^2.
    Groups that differ no more than chance would have them get a heavy prior.
    """
    if not rows:
        return 0.0, 1.0
    mean = hits / rows
    noise = mean * (1 - mean)
    spread = squares - rows * mean * mean - (groups - 1) * noise
    room = rows - row_squares / rows - (groups - 1)
    between = spread / room if room > 0 else 0.0
    if noise <= 0 or between <= 0:
        return mean, 1000.0
    return mean, min(1000.0, max(1.0, noise / between - 1))


def judge(docs: DataFrame, limits: Limits = Limits(), id_col: str = "doc_id", text_col: str = "text",
          host_col: str = "source") -> DataFrame:
    """One row per document: its signals, ``base_failed``, ``host_failed`` and ``kept``.

    Hosts are few compared with documents, and only failing ones are joined
    back, dealt over several tasks so that a host with a third of all documents
    does not fill one. An empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    signals = measure(docs, id_col, text_col, host_col).checkpoint()
    bad = (host_rates(signals, limits).filter(F.col("failure_rate") > limits.max_host_failure_rate)
           .select("host", F.lit(True).alias("host_failed")))
    return (salted_lookup(signals, bad, "host", "doc_id")
            .withColumn("host_failed", F.coalesce("host_failed", F.lit(False)))
            .withColumn("base_failed", base_failed(limits))
            .withColumn("kept", ~F.col("base_failed") & ~F.col("host_failed")))
