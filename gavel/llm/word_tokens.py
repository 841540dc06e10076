"""Token ids of whole texts, encoding each distinct word once.

For a vocabulary whose tokens never span white space, a text's ids are those of
its white-space separated words in order. Words repeat far more often than
texts, so their ids are kept as bytes and joined.
"""

from __future__ import annotations

import string
import struct
from collections.abc import Sequence
from functools import lru_cache

from tokenizers import Tokenizer

WORDS_HELD = 800_000
PUNCTUATION = string.punctuation.encode()
#: Special tokens start with this; they are told apart by case.
SPECIAL = b"<|"
#: First bytes of combining marks. Some capitals form one letter with a mark only in lower case, so they stay as they are.
MARKS = (b"\xcc", b"\xcd")


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _WordIds(dict):
    """Ids of words, encoded when they are first asked for."""

    def __init__(self, path: str):
        self._encoder = Tokenizer.from_file(path)
        self._merge = self._encoder.model.tokenize

    def __missing__(self, word: bytes) -> bytes:
        if word.isalpha() and word.islower():  # the letters a to z need no normalising or splitting
            ids = _packed([token.id for token in self._merge(word.decode())])
        else:
            stem = word.rstrip(PUNCTUATION)
            if stem and len(stem) < len(word) and SPECIAL not in word and stem.decode()[-1].lower().isalpha():
                ids = self[stem] + self[word[len(stem) :]]  # no token holds a letter and the punctuation behind it
            else:
                ids = _packed(self._encoder.encode(word.decode(), add_special_tokens=False).ids)
        self[word] = ids
        return ids


class WordTokenizer:
    """Encodes texts with a ``tokenizers`` file that drops white space and ignores case.

    Special strings inside a text become special tokens, as is the library's
    default; none is added. Ids are little-endian unsigned 32-bit integers.
    """

    def __init__(self, path: str):
        self._ids = _WordIds(path)
        whole = Tokenizer.from_file(path).encode("Words! apart", add_special_tokens=False).ids
        if self.encode([b"Words! apart"]) != [_packed(whole)]:
            raise ValueError(f"{path} has tokens that depend on white space or case")

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Ids of each whole text (UTF-8); none for a white text."""
        if len(self._ids) > WORDS_HELD:
            self._ids.clear()
        find = self._ids.__getitem__
        return [b"".join(map(find, (text if self._as_it_is(text) else text.lower()).split())) for text in texts]

    def forget(self) -> None:
        """Free the memory of all words."""
        self._ids.clear()

    @staticmethod
    def _as_it_is(text: bytes) -> bool:
        return SPECIAL in text or (not text.isascii() and any(mark in text for mark in MARKS))


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of ``path``, loaded once in each worker process."""
    return WordTokenizer(path)
