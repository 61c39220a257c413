"""Token ids of whole texts with a tokenizer file, one distinct word at a time.

Texts repeat their words, and the vocabularies meant here drop white space, so
a text's ids are its words' ids in order. Each word is encoded once for each
Python worker and then looked up, several times faster than encoding texts.
"""

from __future__ import annotations

from tokenizers import Tokenizer

import numpy as np

_MARKS = ",.!?;:|#*$%&"


class WordIds(dict):
    """Maps a word's bytes to its ids as little-endian 32-bit integers.

    At most ``2 * max_words`` words are held: once full, the table becomes the
    older one, from which words still in use move back at their next lookup.
    """

    def __init__(self, tokenizer_json: str, max_words: int = 250_000):
        super().__init__()
        self.older: dict[bytes, bytes] = {}
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.max_words = max_words
        whole = self.library_ids
        #: Words stand alone, and so do letters and the marks after them.
        self.by_word = whole(b" ab  Cd, \n") == whole(b"ab") + whole(b"Cd") + whole(b",")
        self.letters: dict[str, str] = {}
        self.by_model = self.by_word and all(whole(w.encode()) == self.model_ids(w) for w in ("Abcd", "\u00c9l\u00e8ve"))

    def library_ids(self, text: bytes) -> bytes:
        ids = self.tokenizer.encode(text.decode("utf-8", "replace"), add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def model_ids(self, word: str) -> bytes:
        """Ids of a run of letters, which the tokenizer never splits before its merges."""
        if self.tokenizer.normalizer is not None:
            word = self.tokenizer.normalizer.normalize_str(word)
        if not word.isascii():
            word = "".join(map(self._letter, word))
        return np.array([t.id for t in self.tokenizer.model.tokenize(word)], "<u4").tobytes()

    def _letter(self, letter: str) -> str:
        """A letter as the tokenizer's merges know it."""
        if letter not in self.letters:
            split = self.tokenizer.pre_tokenizer.pre_tokenize_str(letter) if self.tokenizer.pre_tokenizer else []
            self.letters[letter] = "".join(part for part, _ in split) or letter
        return self.letters[letter]

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= self.max_words:
            self.older = dict(self)
            self.clear()
        if (known := self.older.get(word)) is not None:
            self[word] = known
            return known
        text = word.decode("utf-8", "replace")
        letters = text.rstrip(_MARKS)
        if self.by_model and letters.isalpha() and letters.lower().isalpha():
            marks = text[len(letters) :].encode()
            ids = self[letters.encode()] + self[marks] if marks else self.model_ids(letters)
        else:
            ids = self.library_ids(word)
        if len(word) <= 64:
            self[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        """Ids of a whole text, as the library gives them without special tokens."""
        if not self.by_word:
            return self.library_ids(text)
        return b"".join(map(self.__getitem__, text.split()))


_LOADED: dict[int, WordIds] = {}


def word_ids(tokenizer_json: str) -> WordIds:
    """The worker's table for this tokenizer, kept from task to task."""
    key = hash(tokenizer_json)
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = WordIds(tokenizer_json)
    return _LOADED[key]


def read_tokenizer(path: str) -> str:
    """The tokenizer file's text, read once by the caller and sent along with the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()
