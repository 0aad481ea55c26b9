"""Fill-in-the-middle texts against plain Python, on small texts made up for the tests."""

import hashlib
import re

import numpy as np
import pytest

from tickwise.llm import infill, queries
from tickwise.llm.boundary_set import ArrayContainer, BitmapContainer, BoundarySet, RunContainer

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
TEXTS = [None, "", " ", "one", " one  two\n", "é 漢字 x 🙂 end", "has a <M> sign", "a b " * 40_000, "\n\n\nlines\n of\ttext \r\n",
         "\x00 nul \x7f", "<P", "tail space "]


def expected(doc_id, text):
    """Form, lengths and output by slicing the token list."""
    text = text or ""
    tokens = TOKEN.findall(text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[at:at + 8], 16) for at in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(tokens), "plain", None, None, text
    low, high = sorted((h[0] % (len(tokens) + 1), h[1] % (len(tokens) + 1)))
    prefix, middle, suffix = "".join(tokens[:low]), "".join(tokens[low:high]), "".join(tokens[high:])
    form, out = ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}") if h[3] % 100 < 80 else ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}")
    return len(tokens), form, len(prefix), len(middle), out


def table(spark, rows):
    return spark.createDataFrame([(i, text, "x") for i, text in rows], "doc_id long, text string, form string")


def test_texts_are_cut_as_by_slicing_tokens(spark):
    rows = [(i, TEXTS[i % len(TEXTS)]) for i in range(20 * len(TEXTS))]
    found = infill.fill_in_middle(table(spark, rows).repartition(3))
    found = found.withColumn("restored", infill.restored(found.output, found.form)).collect()
    assert len(found) == len(rows)
    for row in found:
        text = rows[row.doc_id][1]
        assert tuple(row)[1:6] == expected(row.doc_id, text)
        assert row.restored == (text or "")
    assert {row.form for row in found} == {"plain", "psm", "spm"}


def test_empty_table_repeated_rows_and_null_ids(spark):
    assert infill.fill_in_middle(table(spark, [])).count() == 0
    rows = infill.fill_in_middle(table(spark, [(7, "some words here")] * 3 + [(None, "some words here")] * 2)).collect()
    assert len(rows) == 5 and len(set(rows)) == 2


def test_digests_hold_the_text_and_its_restored_form(spark, sf001):
    for row in queries.fill_in_middle_documents(spark, sf001).filter("form = 'plain'").collect():
        assert row.output_sha256 == row.restored_sha256


@pytest.mark.parametrize("positions, kinds", [
    (np.arange(0, 3 << 16, 2), {BitmapContainer}),
    (np.arange(10, 70_000), {RunContainer}),
    (np.arange(5, 1_000_000, 997), {ArrayContainer}),
    (np.append(np.arange(0, 60_000, 3), np.arange(200_000, 200_900)), {BitmapContainer, RunContainer}),
    (np.array([3]), {ArrayContainer}),
])
def test_boundary_set_selects_by_rank(positions, kinds):
    bounds = BoundarySet(positions)
    assert {type(x) for x in bounds.containers} == kinds and len(bounds) == len(positions)
    ranks = np.unique(np.append(np.random.default_rng(1).integers(0, len(positions), 300), [0, len(positions) - 1]))
    assert [bounds.select(int(k)) for k in ranks] == positions[ranks].tolist()
    with pytest.raises(IndexError):
        bounds.select(len(positions))


def test_empty_boundary_set():
    assert len(BoundarySet(np.zeros(0, np.int64))) == 0
