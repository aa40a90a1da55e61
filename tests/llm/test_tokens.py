"""Token ids from the words' own entries equal those of whole texts."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from marketlake.llm import tokens

PARTS = ["a", "The", "É", "é", "ß", "İ", "Σ", "1", "42", "½", "'", "'s", "'LL", "’", "-", "_", "<", "|>", "<|endoftext|>", ".", "(",
         '"', "=", "̸", "e", "́", "×", "÷", " ", " ", "\n", "\x1c", "\x85", " ", "あ", "🙂", "д", "\x00"]


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_ids_equal_those_of_whole_texts(definition, monkeypatch):
    monkeypatch.setattr(tokens, "BYTES_AT_ONCE", 1000)
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 500)
    made = random.Random(7)
    texts = [None, "", " ", *("".join(made.choices(PARTS, k=made.randrange(30))) for _ in range(3000)), None]
    column = pa.array([None, *texts], pa.string()).cast(pa.binary())[1:]
    tokenizer = Tokenizer.from_str(definition)
    found = [np.frombuffer(ids, "<u4").tolist() for ids in tokens.TextEncoder(definition).encode_column(column)]
    assert found == [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]


def test_a_word_is_encoded_once_whatever_stands_beside_it(definition, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 3)
    encoder, learned = tokens.TextEncoder(definition), []
    learn = encoder._learn
    monkeypatch.setattr(encoder, "_learn", lambda words: (learned.extend(words), learn(words)))
    for _ in range(2):
        encoder.encode([b'"Well-known" words, 24', b"(well) known words24"])
    assert sorted(learned) == sorted([b'"', b"well", b"-", b"known", b"words", b",", b"24", b"(", b")"])
