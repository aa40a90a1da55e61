"""Token ids of whole texts, made inside Arrow batches with a public tokenizer file."""

from __future__ import annotations

import os
import string
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

# Distinct words whose ids a Python worker remembers (up to about 60 MB).
REMEMBERED_WORDS = 250_000
WORDS_AT_ONCE = 256
# Texts are split and looked up together up to this size.
BYTES_AT_ONCE = 2_000_000

OTHER, SPACE, LETTER, DIGIT, SIGN = range(5)
# Apostrophes and the signs of special tokens such as <|endoftext|> belong to the word around them.
_MEMBERS = {SPACE: string.whitespace, LETTER: string.ascii_letters, DIGIT: string.digits,
            SIGN: "!\"#$%&()*+,-./:;=?@[\\]^`{}~"}
_KINDS = bytes(next((kind for kind, members in _MEMBERS.items() if chr(code) in members), OTHER) for code in range(256))


def split_words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in one array, and where each text's words begin and end there.

    Words end at white space and between ASCII letters, digits and signs, so that a word has
    one entry whatever stands beside it. Latin-1 letters end words like ASCII ones.
    """
    joined = b"\n".join([b"", *texts, b""])
    data, kinds = np.frombuffer(joined, np.uint8), np.frombuffer(bytearray(joined.translate(_KINDS)), np.uint8)
    latin = np.flatnonzero(data == 0xC3) + 1
    kinds[latin[(data[latin] != 0x97) & (data[latin] != 0xB7)]] = LETTER  # all but the signs × and ÷
    before, kinds = kinds[:-1], kinds[1:]
    solid = kinds != SPACE
    starts = (before == SPACE) & solid | (np.minimum(before, kinds) > SPACE) & (before != kinds)
    offsets = np.append(np.flatnonzero(starts[solid]), np.count_nonzero(solid))
    words = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1,
                                  [None, pa.py_buffer(offsets), pa.py_buffer(data[1:][solid])])
    bounds = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return words, np.searchsorted(np.flatnonzero(starts), bounds)


class TextEncoder:
    """Encodes texts for tokenizers that drop white space and ignore letter case.

    Such a tokenizer never joins two words, so each distinct word is encoded once and its ids
    are looked up from then on. Ids equal those of encoding the whole text.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        if self._ids("A b,c1d") != sum(map(self._ids, "ab,c1d"), []):
            raise ValueError("the tokenizer keeps white space or letter case, or joins letters, digits and signs")
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_word[[number for piece, number in self.tokenizer.get_vocab().items()
                        if piece.endswith("</w>")]] = True
        # The same model without normalising: enough for words of lower-case ASCII letters.
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = WhitespaceSplit()
        self.known: dict[bytes, bytes] = {}

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _learn(self, words: list[bytes]) -> None:
        """Remember the ids of new words. Words of letters only are one run of pieces each, so
        several are encoded at once and told apart by the pieces that end a word."""
        plain, letters, others = [], [], []
        for word in words:
            if word.isalpha() and word.islower():  # of ASCII letters only
                plain.append(word)
            else:
                (letters if word.decode().isalpha() else others).append(word)
        for tokenizer, some in ((self.plain, plain), (self.tokenizer, letters)):
            for first in range(0, len(some), WORDS_AT_ONCE):
                self._learn_joined(tokenizer, some[first:first + WORDS_AT_ONCE])
        self._learn_each(others)

    def _learn_joined(self, tokenizer: Tokenizer, words: list[bytes]) -> None:
        encoding, = tokenizer.encode_batch_fast([b" ".join(words).decode()], add_special_tokens=False)
        ids = np.array(encoding.ids, "<u4")
        ends = (4 * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist()
        if len(ends) == len(words):
            joined = ids.tobytes()
            self.known.update(zip(words, map(joined.__getitem__, map(slice, [0, *ends], ends))))
        else:
            self._learn_each(words)

    def _learn_each(self, words: list[bytes]) -> None:
        found = self.tokenizer.encode_batch_fast([word.decode() for word in words], add_special_tokens=False)
        self.known.update((word, np.array(encoding.ids, "<u4").tobytes()) for word, encoding in zip(words, found))

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """The ids of UTF-8 texts as little-endian 32-bit numbers; none for a missing text."""
        # Special tokens keep their case.
        words, bounds = split_words([text if b"<|" in text else text.lower() for text in (text or b"" for text in texts)])
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        found = list(map(self.known.get, distinct))
        if len(self.known) > REMEMBERED_WORDS:  # go on with the words of these texts
            self.known = {word: ids for word, ids in zip(distinct, found) if ids is not None}
        self._learn([word for word, ids in zip(distinct, found) if ids is None])
        found = [self.known[word] if ids is None else ids for word, ids in zip(distinct, found)]
        _, offsets, values = pa.array(found, pa.large_binary()).take(coded.indices).buffers()
        joined, ends = bytes(values or b""), np.frombuffer(offsets, np.int64)[bounds].tolist()
        return [joined[start:end] for start, end in pairwise(ends)]

    def encode_column(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text of an Arrow column, some texts at a time."""
        some, size = [], 0
        for text in texts:
            some.append(text.as_py())
            size += len(some[-1] or b"")
            if size >= BYTES_AT_ONCE:
                yield from self.encode(some)
                some, size = [], 0
        yield from self.encode(some)


@cache
def encoder(definition: str) -> TextEncoder:
    """One encoder for each tokenizer in a Python worker, kept from task to task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on each core
    return TextEncoder(definition)
