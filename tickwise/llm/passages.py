"""Finds passages that documents share, word for word or nearly so.

Two passages of 50 words hold 46 shingles of five words each. With a Jaccard
similarity of 0.8 or more at most five of those are missing on either side: there is
room for one changed word between two equal runs, and the longer run has 25 words or
more. Every 25 words have a smallest group of eight words under a hash function, and
neighbouring ones mostly share it: they form one compact window. So similar passages
always meet in a window's smallest group, whatever else their documents hold.

Each such group that several documents have is sent with the shingles around it, as
far as a passage with the group can reach. All that have it are lined up there and
compared in one place. One of them at a time is held against all others, until every
word that may lie in a shared passage is known to, or has been held against all
itself. Equal surroundings count as one, and what no other has is left out before, so
copies and phrases that many documents use take few turns. Turns also go on until all
that share a passage there are connected by the pairs found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.words import mix, shingle_hashes, slices, split_words
from tickwise.session import new_work_dir, stored

#: Words in a shingle, shingles in the shortest passage (50 words), and how many of them must agree for a similarity of 0.8.
WORDS, SHINGLES, AGREEING = 5, 46, 41
#: Words in a row that similar passages have in common at least, and words in the group by which they meet.
RUN, GROUP = 25, 8
#: Shingles of a passage before its group, and all shingles that passages with the group can have.
BEFORE = SHINGLES - (GROUP - WORDS + 1)
REACH = BEFORE + SHINGLES
#: Bytes kept of a shingle's hash, and rows compared at once.
_BYTES, _ROWS = 3, 20_000


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` consecutive values."""
    low, reach = values, 1
    while 2 * reach <= width:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    return np.minimum(low[:len(values) - width + 1], low[width - reach:])


def _telling(groups: np.ndarray, text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Which of the chosen groups to keep where a text repeats a word or a short phrase over and over.

    The same group comes back with each repetition. The first, the last and one about every
    ``RUN`` words stand for the rest, so every passage still holds one of them.
    """
    steps, between = np.diff(at), np.diff(np.append(np.uint64(0), np.cumsum(groups))[at])
    again = (groups[at[1:]] == groups[at[:-1]]) & (text[at[1:]] == text[at[:-1]])
    inner = np.zeros(len(at), bool)
    # The words before it up to the last such group are those that follow up to the next.
    inner[1:-1] = again[1:] & again[:-1] & (steps[1:] == steps[:-1]) & (between[1:] == between[:-1])
    since = at - np.maximum.accumulate(np.where(inner, 0, at))
    return ~inner | (since // RUN != (since - np.append(0, steps)[:len(at)]) // RUN)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The smallest group of words of every ``RUN`` words, with its place."""
    width = RUN - GROUP + 1
    for batch in batches:
        for part in slices(batch, "text"):
            words = split_words(part.column("text"), lower=True)
            groups, _ = shingle_hashes(words, GROUP)
            total = len(groups) - RUN + 1
            if total <= 0:
                continue
            text = np.repeat(np.arange(part.num_rows), words.counts)
            inside = (np.arange(total) + RUN <= words.firsts[text[:total] + 1]) & (words.counts[text[:total]] >= SHINGLES + WORDS - 1)
            least = np.zeros(len(groups) + width - 1, np.uint64)
            least[width - 1:][:total] = np.where(inside, sliding_minimum(groups, width)[:total], 0)
            # A group is the smallest of some run if the largest minimum of all runs around it is its own.
            at = np.flatnonzero(~sliding_minimum(~least, width) == groups)
            at = at[_telling(groups, text, at)]
            yield pa.RecordBatch.from_arrays([pa.array(groups[at].view(np.int64)), part.column("doc_id").take(pa.array(text[at])),
                                              pa.array(at - words.firsts[text[at]])], names=["key", "doc", "place"])


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each group's row with the shingles around it, and one more at both ends; 0 where the text has none."""
    for batch in batches:
        for part in slices(batch, "text"):
            words = split_words(part.column("text"), lower=True)
            shingles = (shingle_hashes(words, WORDS)[0] >> np.uint64(64 - 8 * _BYTES)).astype("<u4")
            met = part.column("met")
            text = np.repeat(np.arange(part.num_rows), np.diff(met.offsets.to_numpy()))
            keys, places = met.flatten().flatten()
            for first in range(0, len(text), _ROWS):
                own, place = text[first:first + _ROWS], places.slice(first, _ROWS)
                at = (words.firsts[own] + place.to_numpy())[:, None] + np.arange(-BEFORE - 1, SHINGLES + 1)
                there = (at >= words.firsts[own][:, None]) & (at <= words.firsts[own + 1][:, None] - WORDS)
                around = np.where(there, shingles[np.where(there, at, 0)], 0).astype("<u4")
                data = np.ascontiguousarray(around.view(np.uint8).reshape(*around.shape, 4)[:, :, :_BYTES])
                ends = np.arange(len(own) + 1, dtype=np.int32) * (around.shape[1] * _BYTES)
                yield pa.RecordBatch.from_arrays(
                    [keys.slice(first, _ROWS), part.column("doc").take(pa.array(own)), place,
                     pa.Array.from_buffers(pa.binary(), len(own), [None, pa.py_buffer(ends), pa.py_buffer(data)])],
                    names=["key", "doc", "place", "around"])


def _in_windows(marks: np.ndarray) -> np.ndarray:
    """How many of each passage's shingles are marked."""
    sums = np.zeros((len(marks), marks.shape[1] + 1), np.int16)
    np.cumsum(marks, axis=1, out=sums[:, 1:])
    return sums[:, SHINGLES:] - sums[:, :-SHINGLES]


def _covered(passages: np.ndarray) -> np.ndarray:
    """Which shingles lie in a passage that is marked by its first one."""
    padded = np.zeros((len(passages), REACH + SHINGLES - 1), bool)
    padded[:, SHINGLES - 1:][:, :passages.shape[1]] = passages
    return _in_windows(padded) > 0


def _agreeing(own: np.ndarray, other: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Which shingles of ``own`` lie in a passage that ``other`` has too, and agree with it.

    Past a word put in or left out, the other text is one place off.
    """
    mine = own[:, 1:-1]
    same = (mine == other[:, 1:-1]) | (mine == other[:, :-2]) | (mine == other[:, 2:])
    return same & _covered(whole & (_in_windows(same) >= AGREEING))


def shared_around(groups: np.ndarray, docs: np.ndarray, around: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """What texts lined up at a common group of words share, as (row, document that has it too, first shingle, last one).

    ``groups`` is sorted and numbered from 0; shingles count from the first of ``around`` but one.
    """
    prints = mix((around * np.random.default_rng(1).integers(1, 1 << 62, around.shape[1], dtype=np.uint64)).sum(1, dtype=np.uint64))
    order = np.lexsort((docs, prints, groups))
    starts = np.flatnonzero(np.append(True, (np.diff(groups[order]) != 0) | (prints[order][1:] != prints[order][:-1])))
    sizes = np.diff(np.append(starts, len(order)))
    # From here on, one row for all equal surroundings; they may have several documents. Small ids come first.
    by_id = np.lexsort((docs[order[starts]], groups[order[starts]]))
    starts, sizes = starts[by_id], sizes[by_id]
    changes = np.append(np.flatnonzero(np.diff(docs[order])) + 1, len(order))
    second = changes[np.searchsorted(changes, starts, "right")]
    low, high = docs[order[starts]], docs[order[np.where(second < starts + sizes, second, starts)]]
    group, around = groups[order[starts]], around[order[starts]]
    whole = _in_windows(around[:, 1:-1] != 0) == SHINGLES
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    several = np.flatnonzero(low != high)
    found.append((several, several, _covered(whole[several])))
    # What no other document of the group has can't be shared. Others may fall on the same slot, which only costs time.
    slots = (mix(around[:, 1:-1] + (group.astype(np.uint64) << np.uint64(32))[:, None]) >> np.uint64(64 - max(10, (4 * around.size).bit_length()))).astype(np.int64)
    holder, again = np.zeros((2, 1 << max(10, (4 * around.size).bit_length())), np.int32)
    holder[slots] = low[:, None]
    again[slots[(holder[slots] != low[:, None]) | (low != high)[:, None]]] = 1
    again = again[slots] > 0
    open_ = again & _covered(whole & (_in_windows(again) >= AGREEING))
    able = open_.any(1)
    open_ &= (low == high)[:, None]
    # Rows that pairs found so far connect have the same number.
    linked, had_turn = np.arange(len(group)), ~able
    # The equal run around the group holds one of two shingles that are as far apart as it is long.
    left, right = around[:, BEFORE + 1 - 9], around[:, BEFORE + 1 - 9 + RUN - WORDS + 1]
    firsts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    lengths = np.diff(np.append(firsts, len(group)))
    able = np.flatnonzero(able)
    while True:
        known, parted = np.zeros((2, group[-1] + 1), np.int64)
        known[group[able]] = linked[able]
        parted[group[able[linked[able] != known[group[able]]]]] = 1
        unfinished = open_.any(1)
        waiting = ~had_turn & (unfinished | (parted[group] > 0))
        next_ = np.flatnonzero(waiting)
        if not len(next_):
            break
        turns = next_[np.append(True, group[next_[1:]] != group[next_[:-1]])]
        had_turn[turns] = True
        size = lengths[np.searchsorted(firsts, turns, "right") - 1]
        begin = firsts[np.searchsorted(firsts, turns, "right") - 1]
        hubs = np.repeat(turns, size)
        rows = np.arange(size.sum()) + np.repeat(begin - np.cumsum(size) + size, size)
        # Those that had their turn were held against this one then.
        rows, hubs = rows[~had_turn[rows]], hubs[~had_turn[rows]]
        near = ((left[rows] == left[hubs]) | (right[rows] == right[hubs])) & ((low[rows] != low[hubs]) | (high[rows] != high[hubs]))
        rows, hubs = rows[near], hubs[near]
        # The one whose turn it is needs only the first that has each of its shingles.
        turn, missing = np.nonzero(open_[turns])
        begin = np.searchsorted(turn, np.arange(len(turns) + 1))
        turn = np.searchsorted(turns, hubs)
        size = np.diff(begin)[turn]
        pair = np.repeat(np.arange(len(rows)), size)
        shingle = missing[np.arange(len(pair)) + np.repeat(begin[turn] - np.cumsum(size) + size, size)]
        sought = around[hubs[pair], shingle + 1]
        has = np.zeros(len(rows), bool)
        for off in range(3):
            has[pair[around[rows[pair], shingle + off] == sought]] = True
        holders, seekers = rows[has], hubs[has]
        theirs = _agreeing(around[seekers], around[holders], whole[seekers])
        pair, shingle = np.nonzero(theirs & open_[seekers])
        needed = np.unique(pair[np.unique(seekers[pair] * REACH + shingle, return_index=True)[1]])
        found.append((seekers[needed], holders[needed], theirs[needed]))
        # Those known whole and connected already have nothing to learn from it.
        more = unfinished[rows] | (linked[rows] != linked[hubs])
        rows, hubs = rows[more], hubs[more]
        mine = _agreeing(around[rows], around[hubs], whole[rows])
        alike = mine.any(1)
        new = (mine & open_[rows]).any(1) | (alike & (linked[rows] != linked[hubs]))
        found.append((rows[new], hubs[new], mine[new]))
        open_[rows] &= ~mine
        joined = np.arange(len(group))
        joined[linked[rows[alike]]] = linked[hubs[alike]]
        linked = joined[linked]

    own, other, marks = (np.concatenate(x) for x in zip(*found))
    some = marks.any(1)
    own, other, marks = own[some], other[some], marks[some]
    first, last = marks.argmax(1), REACH - 1 - marks[:, ::-1].argmax(1)
    member = np.repeat(starts[own], sizes[own]) + np.arange(sizes[own].sum()) - np.repeat(np.cumsum(sizes[own]) - sizes[own], sizes[own])
    row, pair = order[member], np.repeat(np.arange(len(own)), sizes[own])
    partner = np.where(low[other[pair]] != docs[row], low[other[pair]], high[other[pair]])
    return row, partner, first[pair], last[pair]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by ``key``: the passages that each shares with another document."""
    def shared(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        keys, places = rows.column("key").to_numpy(), rows.column("place").to_numpy()
        docs = rows.column("doc").combine_chunks().dictionary_encode()
        ids = docs.dictionary.take(pc.array_sort_indices(docs.dictionary))
        numbers = pc.index_in(docs.dictionary, ids).to_numpy()[docs.indices.to_numpy()]
        data = np.frombuffer(b"".join(rows.column("around").to_pylist()), np.uint8).reshape(len(keys), -1, _BYTES)
        around = np.zeros((*data.shape[:2], 4), np.uint8)
        around[:, :, :_BYTES] = data
        groups = np.cumsum(np.append(False, keys[1:] != keys[:-1]))
        row, other, first, last = shared_around(groups, numbers, around.view("<u4")[:, :, 0])
        start = places[row] - BEFORE
        return pa.RecordBatch.from_arrays([ids.take(pa.array(numbers[row])), ids.take(pa.array(other)), pa.array(start + first), pa.array(start + last + WORDS)], names=["doc_id", "other", "start", "end"])

    held, count = [], 0
    for batch in batches:
        held.append(batch)
        count += batch.num_rows
        if count >= _ROWS and batch.num_rows:
            rows = pa.Table.from_batches(held)
            keys = rows.column("key").to_numpy()
            # The last key may go on in the next batch.
            tail = len(keys) - int(np.argmax(keys[::-1] != keys[-1])) if keys[0] != keys[-1] else 0
            if tail:
                yield shared(rows.slice(0, tail))
                held = rows.slice(tail).to_batches()
                count = len(keys) - tail
    if count:
        yield shared(pa.Table.from_batches(held))


def shared_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document ``doc_id, passages``: what it shares with other documents.

    A passage has 50 words or more, each 50 of them with a similarity of 0.8 or more
    to words of another document. It gives its first word, the word after its last, and
    a document that has it too. Every word of a shared passage is in one of those
    returned. Where many documents have it not all pairs are named, but those that are
    connect them all. Texts that are null or shorter share none. Ids must be unique and not null.
    """
    work = new_work_dir(docs.sparkSession, "passages")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    same = Window.partitionBy("key")
    met = (rows.mapInArrow(_groups, f"key bigint, doc {kind}, place bigint")
           .withColumns({"low": F.min("doc").over(same), "high": F.max("doc").over(same)}).filter("low != high")
           .groupBy("doc").agg(F.collect_list(F.struct("key", "place")).alias("met")))
    around = (rows.withColumnRenamed("doc_id", "doc").join(stored(met, f"{work}/met").hint("shuffle_hash"), "doc")
              .mapInArrow(_surroundings, f"key bigint, doc {kind}, place bigint, around binary"))
    found = around.repartition("key").sortWithinPartitions("key").mapInArrow(_compare, f"doc_id {kind}, other {kind}, start bigint, `end` bigint")

    # Neighbouring groups of words find overlapping parts of the same passage.
    line = Window.partitionBy("doc_id", "other").orderBy("start", "end")
    before = F.max("end").over(line.rowsBetween(Window.unboundedPreceding, -1))
    parts = found.distinct().withColumn("opens", F.coalesce(F.col("start") > before, F.lit(True)).cast("int"))
    spans = (parts.withColumn("n", F.sum("opens").over(line)).groupBy("doc_id", "other", "n").agg(F.min("start").alias("start"), F.max("end").alias("end"))
             .groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "end", "other"))).alias("passages")))
    return rows.select("doc_id").join(spans, "doc_id", "left").withColumn(
        "passages", F.coalesce("passages", F.array().cast(spans.schema["passages"].dataType)))
