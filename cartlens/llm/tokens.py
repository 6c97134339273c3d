"""Token ids of texts from a byte-level BPE vocabulary file."""

from __future__ import annotations

import base64

import numpy as np
import tiktoken

# How the vocabulary's training split texts before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_KEEP = 1 << 18
_SPACES = [chr(c) for c in range(0x3001) if chr(c).isspace()]


class Tokenizer(dict):
    """Maps pieces of text to their token ids as 16- or 32-bit little-endian bytes.

    Texts are cut before each space that follows another character than white
    space.  The split pattern always cuts there too, so the pieces' ids joined
    are the text's ids, and a word that comes up again is looked up rather than
    encoded.  Texts with a space after white space are encoded as a whole.
    """

    def __init__(self, ranks: bytes):
        super().__init__()
        pairs = (line.split() for line in ranks.splitlines() if line)
        merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.encoding = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})
        self.dtype = np.dtype("<u2" if max(merges.values()) + 1 < 1 << 16 else "<u4")

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.encoding.encode_ordinary(piece), dtype=self.dtype).tobytes()
        if len(piece) <= 64:
            if len(self) >= _KEEP:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """All token ids of ``text`` as little-endian bytes of ``dtype``."""
        if not text:
            return b""
        if any(c in text and c + " " in text for c in _SPACES):
            return np.array(self.encoding.encode_ordinary(text), dtype=self.dtype).tobytes()
        first, *rest = text.split(" ")
        return b"".join(map(self.__getitem__, [first, *(" " + piece for piece in rest)]))
