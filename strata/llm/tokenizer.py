"""Tokenizer files on executors.

The driver reads a tokenizer file once and broadcasts its text (a vocabulary
has a fixed size of a few MB), so executors need no copy of the file.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: Characters that ``str.split()`` takes for white space and tokenizers do not.
_SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")
_WHITE = re.compile(r"[^\S\x1c-\x1f]+")

#: Latin letters, then ASCII marks other than the apostrophe, as most words of a text are.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")

#: Entries a word memo may hold before it starts anew.
MEMO_WORDS = 400_000


def read_tokenizer(path: str) -> str:
    """The text of a ``tokenizers`` JSON file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def pieces(tokenizer: Tokenizer, text: str) -> list[str]:
    """The parts of ``text`` that the tokenizer's model encodes one by one, as the model reads them."""
    plain = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
    if not tokenizer.pre_tokenizer:
        return [plain]
    return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(plain) if piece]


def letter_symbols(tokenizer: Tokenizer) -> dict[int, str]:
    """How the model reads small Latin letters with accents, for ``str.translate``."""
    letters = [chr(c) for c in range(0xC0, 0x100) if chr(c).islower()]
    return str.maketrans({c: "".join(pieces(tokenizer, c)) for c in letters})


def split_words(text: str) -> list[str]:
    """The pieces of ``text`` between white space, as a tokenizer sees white space."""
    if any(c in text for c in _SEPARATORS):
        return [w for w in _WHITE.split(text) if w]
    return text.split()


class TokenIds(dict):
    """Token ids of whole texts, as bytes of little-endian integers.

    Tokenizers that drop white space encode each word on its own.  For them
    the ids of a word are looked up in this memo, which costs a fraction of
    running the tokenizer; other tokenizers encode the whole text."""

    def __init__(self, definition: str, dtype: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.dtype = np.dtype(dtype)
        probe = ("one", "two.", "3x")
        apart = [i for w in probe for i in self._ids(w)]
        self.by_word = all(self._ids(gap.join(probe)) == apart for gap in (" ", "\n", "\t  "))
        self.plain = all(self._ids("Éa" + marks) == self._ids("éa") + self._ids(marks) for marks in (".", ",***"))
        self.symbols = letter_symbols(self.tokenizer)
        #: Whether a word of small letters can go straight to the model, which takes a third of the time.
        self.direct = self.plain and all(self._model_ids(w) == self._ids(w) for w in ("one", "straße", "éa"))

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _model_ids(self, word: str) -> list[int]:
        return [token.id for token in self.tokenizer.model.tokenize(word.translate(self.symbols))]

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MEMO_WORDS:
            self.clear()
        plain = self.plain and PLAIN_WORD.fullmatch(word)
        if plain and (base := plain[1].lower()) != word:
            ids = self[base] + (self[plain[2]] if plain[2] else b"")
        elif plain and self.direct:
            ids = np.array(self._model_ids(word), dtype=self.dtype).tobytes()
        else:
            ids = np.array(self._ids(word), dtype=self.dtype).tobytes()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if self.by_word:
            return b"".join(map(self.__getitem__, split_words(text)))
        return np.array(self._ids(text), dtype=self.dtype).tobytes()


def id_type(definition: str) -> str:
    """The narrowest little-endian type that holds every id of the vocabulary."""
    return "<u2" if Tokenizer.from_str(definition).get_vocab_size(with_added_tokens=True) <= 1 << 16 else "<u4"


@lru_cache(maxsize=1)
def token_ids(definition: str, dtype: str) -> TokenIds:
    """One memo for each Python worker, which runs many tasks in turn."""
    return TokenIds(definition, dtype)
