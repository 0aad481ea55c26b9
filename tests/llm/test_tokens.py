"""Ids put together from remembered words and pieces equal those of encoding whole texts."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pytest

from tickwise.llm import tokens

# Made-up fragments: contractions, digits, special marks, letters that change when composed or lower-cased.
PARTS = ["a", "B", "'S", "'", "'ll", "9", "12", "%", "<|", "|>", "<|endoftext|>", "é", "É", "H̱", "İ", "ß", "漢", "\x1c", "\x85",
         "\xa0", " ", "\n", "\t", "Σ", "~", "^", "-", ".", "\x00", "don't", "'Re"]


@pytest.mark.parametrize("remembered", [600_000, 3])
def test_ids_equal_those_of_whole_texts(monkeypatch, remembered):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", remembered)
    draw = random.Random(7)
    with tokens.encoding(tokens.tokenizer_json()) as encode:
        for _ in range(300):
            texts = ["".join(draw.choices(PARTS, k=draw.randrange(15))) for _ in range(4)]
            whole = [encode.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
            assert [ids.tolist() for ids in encode.encode_column(pa.array(texts))] == whole
        assert encode.words
    assert not encode.words and not encode.pieces


def test_accented_words_are_put_together_from_few_pieces():
    with tokens.encoding(tokens.tokenizer_json()) as encode:
        ids, = encode.encode_column(pa.array(["Ñandú, ñandú! ÑANDÚ, (ñandú) 7ñandú"]))
        assert ids.tolist() == encode.tokenizer.encode("ñandú, ñandú! ñandú, (ñandú) 7ñandú", add_special_tokens=False).ids
        assert sorted(encode.pieces.texts.to_pylist()) == ["!", "(", ")", ",", "7", "ñandú"]


def test_memory_is_given_back_to_the_system_at_the_end():
    def taken() -> int:
        return int(Path("/proc/self/statm").read_text().split()[1]) * os.sysconf("SC_PAGE_SIZE") >> 20

    draw = random.Random(8)
    texts = pa.array([" ".join("".join(draw.choices("abcdefgh", k=7)) for _ in range(300)) for _ in range(1200)])
    with tokens.encoding(tokens.tokenizer_json()) as encode:
        encode.encode_column(texts.slice(0, 1))
        before = taken()
        for at in range(0, len(texts), 100):
            encode.encode_column(texts.slice(at, 100))
        during = taken()
    assert taken() - before < (during - before) / 2
