"""Token ids of many texts at once, with byte-level BPE.

A text is cut before each space and line break.  No token spans such a cut, so
the ids of a text are those of its chunks in a row; each distinct chunk is
encoded once and kept.  Texts with runs of white space, where this does not
hold, are encoded whole.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_END_OF_TEXT = "<|endoftext|>"
_SPACE = r"[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_WHOLE = rf"{_SPACE}[ \n]|[ \n]{_SPACE}|\x00|<\|endoftext\|>"
_KEPT_CHUNKS = 600_000


class Encoder:
    """Encodes Arrow string arrays with the rank file ``byte_bpe_50k.tiktoken`` of ``folder``."""

    def __init__(self, folder: str):
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._bpe = tiktoken.Encoding("byte_bpe_50k", pat_str=_PATTERN, mergeable_ranks=ranks,
                                      special_tokens={_END_OF_TEXT: len(ranks)})
        self._chunks: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        return np.array(self._bpe.encode(text, allowed_special="all"), dtype="<u4").tobytes()

    def _chunk(self, chunk: str) -> bytes:
        found = self._chunks.get(chunk)
        if found is None:
            # NUL marks the first chunk of a text; the others follow a space unless they start with a line break.
            text = chunk[1:] if chunk[:1] == "\0" else chunk if chunk[:1] == "\n" else " " + chunk
            found = self._chunks[chunk] = np.array(self._bpe.encode_ordinary(text), dtype="<u4").tobytes()
        return found

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit numbers; none for a null."""
        if len(self._chunks) > _KEPT_CHUNKS:
            self._chunks.clear()
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        whole = pc.match_substring_regex(texts, _WHOLE)
        plain = texts.filter(pc.invert(whole))
        out = np.empty(len(texts), dtype=object)
        is_whole = whole.to_numpy(zero_copy_only=False)
        out[is_whole] = [self._ids(t) for t in texts.filter(whole).to_pylist()]
        if len(plain):
            nul, end = pa.scalar("\0", pa.large_string()), pa.scalar("", pa.large_string())
            marked = pc.replace_substring(pc.binary_join_element_wise(nul, plain, end), "\n", " \n")
            lists = pc.split_pattern(marked, " ")
            coded = lists.flatten().dictionary_encode()
            known = [self._chunk(c) for c in coded.dictionary.to_pylist()]
            sizes = np.fromiter(map(len, known), dtype=np.int64, count=len(known)) // 4
            vocabulary = np.frombuffer(b"".join(known), dtype="<u4")
            starts = np.cumsum(sizes) - sizes
            codes = coded.indices.to_numpy()
            counts = sizes[codes]
            ends = np.cumsum(counts)
            ids = vocabulary[np.arange(ends[-1]) + np.repeat(starts[codes] - (ends - counts), counts)]
            bounds = np.append(0, ends)[lists.offsets.to_numpy() - lists.offsets[0].as_py()]
            out[~is_whole] = [ids[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
        return list(out)


@lru_cache(maxsize=1)
def encoder(folder: str) -> Encoder:
    """One encoder for each Python worker."""
    return Encoder(folder)
