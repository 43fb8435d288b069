"""Token ids of whole texts with a public byte-level BPE vocabulary.

The vocabulary file is read with the ``tokenizers`` library; its path is an
argument.  Texts repeat their words, so each Python worker remembers the ids of
the words it has met, and only new words go through the library.  A text is cut
before a space that leads a word and between a word and the signs after it, which
is also where the vocabulary's own splitting rule cuts, so the ids equal those of
the whole text.  That rule never cuts a run of letters, so plain words go straight
to the merges.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np

VOCABULARY = "byte_bpe_50k.json"

# Bytes for remembered words in each Python worker: the first ones met, as frequent words come early.
REMEMBERED = 96 << 20
# What a remembered word takes besides its letters and ids: two objects and their place in the table.
ENTRY = 130
# Longer pieces are rare and large, and are not remembered.
LONGEST = 64

# Characters with the Unicode property White_Space.
_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PIECES = re.compile(rf" ?[^\W\d_]+(?!\w)| ?[^{_WHITE}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+")


def vocabulary_path(path: str | None = None) -> str:
    """The given vocabulary file, or the default one in the folder ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _byte_letters() -> str:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves, the others for the characters after them, in order.
    """
    from tokenizers import pre_tokenizers

    letters = set(pre_tokenizers.ByteLevel.alphabet())
    others = iter(sorted(c for c in letters if ord(c) > 255))
    return "".join(chr(b) if chr(b) in letters else next(others) for b in range(256))


class Encoder(dict):
    """Maps a piece of text to its ids as bytes, two or four per id."""

    def __init__(self, path: str, remembered: int = REMEMBERED):
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_file(path)
        added = self._tokenizer.get_added_tokens_decoder()
        self._added = {token.content: number for number, token in added.items()}
        # Such tokens stand for themselves inside a text, and the text is cut around them.
        self._cuts = re.compile(f"({'|'.join(map(re.escape, sorted(self._added, key=len, reverse=True)))})") if added else None
        plain = not any(t.lstrip or t.rstrip or t.single_word or t.normalized for t in added.values())
        rule = self._tokenizer.pre_tokenizer
        byte_level = isinstance(rule, pre_tokenizers.ByteLevel) and rule.use_regex and not rule.add_prefix_space
        self._whole = not (byte_level and plain) or self._tokenizer.normalizer is not None
        self._model = self._tokenizer.model
        self._letters = _byte_letters()
        self._code = "H" if self._tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.dtype = np.dtype(self._code)
        self._room = remembered

    def __missing__(self, piece: str) -> bytes:
        if not self._whole and piece[piece[0] == " " :].isalpha():
            merged = self._model.tokenize(piece.encode().decode("latin-1").translate(self._letters))
            found = array(self._code, [token.id for token in merged]).tobytes()
        else:
            ids = self._tokenizer.encode(piece, add_special_tokens=False).ids
            found = array(self._code, ids).tobytes()
        if len(piece) <= LONGEST and self._room > 0:
            self[piece] = found
            self._room -= ENTRY + len(piece) + len(found)
        return found

    def ids(self, text: str | None) -> np.ndarray:
        """Ids of a whole text, with no special tokens but those that it holds; none for a null text."""
        if not text:
            return np.zeros(0, self.dtype)
        if self._whole:  # another splitting rule: no safe places to cut
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, self.dtype)
        if self._cuts and self._cuts.search(text):
            parts = [self.ids(p) if p not in self._added else np.array([self._added[p]], self.dtype) for p in self._cuts.split(text)]
            return np.concatenate(parts)
        return np.frombuffer(b"".join(map(self.__getitem__, _PIECES.findall(text))), self.dtype)


@lru_cache(maxsize=2)
def encoder(path: str, remembered: int = REMEMBERED) -> Encoder:
    """The encoder of this Python worker; ``remembered`` bounds the bytes of the words it keeps."""
    return Encoder(path, remembered)
