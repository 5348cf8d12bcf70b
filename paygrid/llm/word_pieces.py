"""Token ids of whole texts, word by word.

A byte-pair tokenizer splits a text into words before it merges anything, so
a text's tokens are those of its words in order.  Words repeat far more often
than texts, so each task keeps the words it has met.
"""

from __future__ import annotations

import re
import struct
import unicodedata

from tokenizers import Tokenizer

# White space as the tokenizers' patterns see it: Python also counts the four
# separators 1C to 1F, which are ordinary characters there.
_SPACED_WORD = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
TAIL = ".,;:!?%&$#*|"


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level
    vocabularies: visible Latin-1 characters stand for themselves, the other
    bytes for the characters from U+0100 on, in order."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(0x100 + i) for i, b in enumerate(hidden)}


class WordPieces(dict):
    """Token ids (little-endian unsigned 32-bit) by word.

    ``spaced``: words carry the white space before them, as byte-level
    vocabularies want it; otherwise white space is dropped and letters are
    lower-cased, as in vocabularies with word ends.

    Holds at most about ``most_words``.  When half of them are new, the older half
    goes, except for words that were met again meanwhile.
    """

    def __init__(self, tokenizer_json: str, spaced: bool, most_words: int = 600_000):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.letters = byte_letters()
        self.spaced, self.most_words = spaced, most_words
        self.older: dict[str, bytes] = {}

    def words(self, text: str) -> list[str]:
        if self.spaced or any(c in text for c in "\x1c\x1d\x1e\x1f"):
            return _SPACED_WORD.findall(text)
        return text.split()

    def of(self, text: str) -> list[bytes]:
        """The ids of each word of ``text``."""
        if 2 * len(self) > self.most_words:
            self.older = dict(self)
            self.clear()
        return list(map(self.__getitem__, self.words(text)))

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self._tokenised(word)
        self[word] = ids
        return ids

    def _tokenised(self, word: str) -> bytes:
        if self.is_plain(word):
            return self._ids([t.id for t in self.model.tokenize(self.as_bytes(word))])
        core = word.rstrip(TAIL)
        if core and core != word and self.is_plain(core):
            return self[core] + self[word[len(core):]]
        return self._ids(self.tokenizer.encode(word, add_special_tokens=False).ids)

    def is_plain(self, word: str) -> bool:
        """Letters only (after at most one blank), which no normalisation
        changes except lower-casing: one word for the tokenizer."""
        letters = word[1:] if self.spaced and word[0] == " " else word
        if letters.isascii():
            return letters.isalpha()
        return (letters.isalpha() and letters.lower().isalpha() and "Σ" not in letters
                and unicodedata.is_normalized("NFC", letters))

    def as_bytes(self, word: str) -> str:
        if not self.spaced:
            word = word.lower()
            if word.isascii():
                return word
        if word.isascii():  # letters stand for themselves
            return word.replace(" ", self.letters[0x20])
        return word.encode("utf-8").decode("latin-1").translate(self.letters)

    @staticmethod
    def _ids(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)
