"""Fast encoding of whole texts with a byte-level BPE tokenizer file.

The tokenizer splits a text into pieces before it merges bytes, and a piece
never reaches over the space before a word. So a text is cut there, each
different word is encoded once per worker, and its ids are reused. The result
equals encoding the whole text in one call.
"""

from __future__ import annotations

import re
from functools import lru_cache
from struct import pack

from tokenizers import Tokenizer, pre_tokenizers

# White space, then a space that white space or the end follows: here a cut before the space would split a piece.
_LONG_GAP = re.compile(r"\s (?=\s|\Z)")


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level BPE writes for each byte: itself if printable, else one from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    other = iter(range(0x100, 0x200))
    return {b: chr(b) if b in plain else chr(next(other)) for b in range(256)}


class WordEncoder(dict):
    """Ids of words in little-endian bytes; a word that is new is encoded when it is asked for.

    ``width`` is the number of bytes of an id: 2 if all ids fit, else 4.
    """

    def __init__(self, path: str, most_words: int = 800_000):
        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        self.width = 2 if self._tokenizer.get_vocab_size() <= 1 << 16 else 4
        self._most, self._letters = most_words, _byte_letters()
        self._added = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        # The short cuts hold only for this kind of tokenizer.
        self._by_word = self._tokenizer.normalizer is None and isinstance(
            self._tokenizer.pre_tokenizer, pre_tokenizers.ByteLevel
        )
        self._by_word &= not getattr(self._tokenizer.pre_tokenizer, "add_prefix_space", True)

    def stored(self, ids: list[int]) -> bytes:
        return pack(f"<{len(ids)}{'H' if self.width == 2 else 'I'}", *ids)

    def _whole(self, text: str) -> bytes:
        return self.stored(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _piece(self, piece: str) -> bytes:
        """A piece that the tokenizer doesn't split further: a word with the space before it, or one mark."""
        if piece.isascii():  # only the space has another letter
            letters = piece.replace(" ", self._letters[0x20])
        else:
            letters = piece.encode().decode("latin-1").translate(self._letters)
        return self.stored([t.id for t in self._tokenizer.model.tokenize(letters)])

    def __missing__(self, word: str) -> bytes:
        bare = word[1:] if word[:1] == " " else word
        if bare.isalpha():
            ids = self._piece(word)
        elif word[-1:] in (".", ",") and bare[:-1].isalpha():
            return self[word[:-1]] + self[word[-1]]  # not kept, since both parts are
        else:
            ids = self._whole(word)
        if len(word) <= 64:
            if len(self) >= self._most:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a whole text."""
        if not self._by_word or _LONG_GAP.search(text) or any(t in text for t in self._added):
            return self._whole(text)
        return b"".join(map(self.__getitem__, text.replace(" ", "\0 ").split("\0"))) if "\0" not in text else self._whole(text)


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, which all tasks of a worker process share."""
    return WordEncoder(path)
