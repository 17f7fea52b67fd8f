"""Fast token ids from a word-level BPE vocabulary file of the ``tokenizers`` library.

The vocabulary this module reads lower-cases text, drops white space and marks
the end of every word with ``</w>``, so a text's ids are the ids of its
white-space separated chunks, one after the other. Text repeats its words, so
each worker keeps the ids of the chunks it has seen and most text costs one
dictionary look-up per word. Chunks of plain Latin text are merged by
``tiktoken`` over the same vocabulary; anything else goes to ``tokenizers``
itself. The tests compare both with the library's own encoding.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array

import numpy as np

# The word pattern of the vocabulary file: contractions, runs of letters, single digits, runs of symbols.
_PIECE = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|[0-9]|(?:[^\w\s]|_)+")
# Latin letters, ASCII digits and ASCII punctuation: on these, Python's character classes and the library's agree.
_PLAIN = re.compile(r"[!-~À-ÖØ-öø-įı-ňŊ-ž]+")
_WORD_END = b"\xff"

MAX_CACHED_CHUNKS = 1_000_000
MAX_CACHED_BYTES = 64


def byte_of_symbol() -> dict[str, int]:
    """Byte-level BPE writes printable bytes as themselves and the others as code points from 256."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


def _fast_merger(vocab: dict[str, int], special: set[str]):
    """``tiktoken``'s merge function over the vocabulary; a word's bytes end with :data:`_WORD_END`."""
    import tiktoken

    symbols = byte_of_symbol()
    ranks = {}
    for token, rank in vocab.items():
        if token not in special:
            end = token.endswith("</w>")
            raw = bytes(symbols[c] for c in (token[:-4] if end else token))
            ranks[raw + _WORD_END if end else raw] = rank
    free = max(vocab.values()) + 1
    for byte in (bytes([b]) for b in range(256)):  # the merger wants a rank for each single byte
        if byte not in ranks:
            ranks[byte] = free
            free += 1
    return tiktoken.Encoding("words", pat_str=r"\S+", mergeable_ranks=ranks,
                             special_tokens={})._core_bpe.encode_single_piece


class WordTokenizer:
    """Token ids of texts as packed integers, one dictionary look-up per known chunk."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        if model.get("end_of_word_suffix") != "</w>":
            raise ValueError(f"{path} does not mark word ends with </w>")
        self.size = len(model["vocab"])
        self.dtype = np.dtype(np.uint16 if self.size <= 1 << 16 else np.uint32)
        if not all(t["content"].startswith("<|") for t in spec["added_tokens"]):
            raise ValueError(f"{path} has special tokens that do not start with <|")
        self._merge = _fast_merger(model["vocab"], {t["content"] for t in spec["added_tokens"]})
        self._cache: dict[bytes, bytes] = {}
        self._marks = {m: array(self.dtype.char, self._merge(m.encode() + _WORD_END)).tobytes() for m in ".,"}

    def _encode_chunk(self, chunk: bytes) -> bytes:
        text = chunk.decode("utf-8")
        if text[-1] in ".," and text[:-1].isalpha():
            word = chunk[:-1]
            return (self._cache.get(word) or self._encode_chunk(word)) + self._marks[text[-1]]
        if _PLAIN.fullmatch(text) and b"<|" not in chunk:
            if text.isalpha():
                ids = self._merge(text.lower().encode() + _WORD_END)
            else:
                ids = [i for piece in _PIECE.findall(unicodedata.normalize("NFC", text).lower())
                       for i in self._merge(piece.encode() + _WORD_END)]
        else:
            ids = self._library.encode(text, add_special_tokens=False).ids
        return array(self.dtype.char, ids).tobytes()

    def encode(self, text: str | bytes | None) -> bytes:
        """Ids of a whole text (or its UTF-8 bytes) as packed integers of :attr:`dtype`; null is empty."""
        if not text:
            return b""
        raw = text if isinstance(text, bytes) else text.encode("utf-8")
        # Special tokens are the only strings whose case matters.
        chunks = (raw if b"<|" in raw else raw.lower()).split()
        cache = self._cache
        found = list(map(cache.get, chunks))
        if None in found:
            if len(cache) > MAX_CACHED_CHUNKS:
                cache.clear()
            for k, ids in enumerate(found):
                if ids is None:
                    chunk = chunks[k]
                    ids = found[k] = cache.get(chunk) or self._encode_chunk(chunk)
                    if len(chunk) <= MAX_CACHED_BYTES:
                        cache[chunk] = ids
        return b"".join(found)
