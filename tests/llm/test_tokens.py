"""Token ids of word pieces against the tokenizer's own call on each whole text."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cyclestar.llm.tokens import WordEncoder, tokenizer_json

#: Parts of invented texts: white space of all kinds, letters, marks and a special token's string.
PARTS = [*" \n\t\r\x0b\x1f\x85  　", *",.;'-<|“aAbs1éßΣ日́", "<|endoftext|>", "  ", "\n\n",
         "'s ", "ll", " the ", "word, "]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_same_ids_as_whole_texts(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer, encoder = Tokenizer.from_file(path), WordEncoder(tokenizer_json(path), cache_size=500)
    rng = random.Random(5)
    texts = [None, "", "", *("".join(rng.choices(PARTS, k=rng.randrange(40))) for _ in range(20_000)), ""]
    for part in (texts, texts[:1], texts[:3], texts[3:5000], []):
        whole = tokenizer.encode_batch([text or "" for text in part], add_special_tokens=False)
        assert encoder.encode(pa.array(part, pa.string())) == [np.array(text.ids, "<u4").tobytes() for text in whole]


def test_many_new_words_are_encoded_as_few_texts(monkeypatch):
    encode = WordEncoder(tokenizer_json(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
    words, seen = " ".join(f"w{n}x" for n in range(1000)), []
    one_by_one = encode._ids
    monkeypatch.setattr(encode, "_ids", lambda texts: seen.extend(texts) or one_by_one(texts))
    assert encode.encode(pa.array([words, None])) == [*one_by_one([words]), b""]
    assert len(seen) < 20
