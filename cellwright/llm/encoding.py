"""Token ids of whole texts, remembering the ids of words already seen."""

from __future__ import annotations

import os
import re
import struct
from functools import lru_cache

from tokenizers import Tokenizer, pre_tokenizers

#: Printable ASCII and Latin-1 letters, which no normalisation changes but for their case; without the
#: apostrophe, which starts contractions, and without "<", which starts special tokens.
_PLAIN = re.compile(r"[!-&(-;=-~À-ÖØ-öø-ÿ]+").fullmatch
_PIECES = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+").findall
#: A word that tells whether a vocabulary splits words as ``_PIECES`` does.
_PROBE = "abß12,;é"


def tokenizer_path(name: str) -> str:
    """Path of a vocabulary file below the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_ids(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class _Remembered(dict):
    """A dictionary that computes missing entries and keeps them while there is room."""

    def __init__(self, compute, limit: int) -> None:
        self.compute, self.limit = compute, limit

    def __missing__(self, key: str) -> bytes:
        value = self.compute(key)
        if len(self) < self.limit:
            self[key] = value
        return value


class TextEncoder:
    """Encodes texts as the tokenizers library does, without added special tokens.

    Vocabularies that mark word ends drop white space and never merge across it, so each
    word between blanks is encoded once and its ids are reused.  Other vocabularies get
    every text whole.  At most ``limit`` words stay in memory.
    """

    def __init__(self, path: str, limit: int = 800_000) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = bool(getattr(self.tokenizer.model, "end_of_word_suffix", None))
        self._model = self.tokenizer.model
        self._alphabet = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        splitter = self.tokenizer.pre_tokenizer
        self.by_piece = self.by_word and splitter is not None and (
            [p for p, _ in splitter.pre_tokenize_str(_PROBE)] == [self._letters(p) for p in _PIECES(_PROBE)])
        self._pieces = _Remembered(self._piece, limit)
        self._words = _Remembered(self._word, limit)
        self._words[""] = b""

    def _whole(self, text: str) -> bytes:
        return pack_ids(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _letters(self, piece: str) -> str:
        """The piece's bytes in the letters that the vocabulary writes for them."""
        return piece if piece.isascii() else self._alphabet.pre_tokenize_str(piece)[0][0]

    def _piece(self, piece: str) -> bytes:
        return pack_ids([t.id for t in self._model.tokenize(self._letters(piece))])

    def _word(self, word: str) -> bytes:
        if self.by_piece and _PLAIN(word):
            return b"".join(map(self._pieces.__getitem__, _PIECES(word.lower())))
        return self._whole(word)

    def encode(self, text: str | None) -> bytes:
        """Ids of the whole text as little-endian unsigned 32-bit integers; null is empty."""
        if not text:
            return b""
        if not self.by_word:
            return self._whole(text)
        return b"".join(map(self._words.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """One encoder per worker process and vocabulary."""
    return TextEncoder(path)
