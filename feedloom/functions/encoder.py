"""Text encoders for post embeddings.

The default encoder is deterministic feature hashing: lower-cased word tokens and UTF-8 byte
trigrams of the whole text are hashed into ``dim`` signed buckets and the sum is scaled to unit
length. Equal texts give equal vectors on every run and machine. It is not a trained language
model; any object with ``dim`` and ``encode(list[str]) -> ndarray`` can replace it.
"""

from __future__ import annotations

import re
import zlib

import numpy as np

_WORD = re.compile(r"\w+", re.UNICODE)


class HashingEncoder:
    """Signed feature hashing of words and byte trigrams, L2-normalised."""

    name = "hashing-words-trigrams-v1"

    def __init__(self, dim: int = 384):
        self.dim = dim

    def _one(self, text: str) -> np.ndarray:
        vec = np.zeros(self.dim, dtype=np.float64)
        all_buckets = [np.zeros(0, dtype=np.int64)]
        raw = np.frombuffer(b"\x02" + text.encode("utf-8") + b"\x03", dtype=np.uint8).astype(np.uint64)
        if len(raw) >= 3:
            h = (raw[:-2] * np.uint64(16777619) ^ raw[1:-1]) * np.uint64(16777619) ^ raw[2:]
            h = (h * np.uint64(2654435761)) & np.uint64(0xFFFFFFFF)
            buckets = (h % np.uint64(self.dim)).astype(np.int64)
            signs = np.where((h >> np.uint64(31)) & np.uint64(1), -1.0, 1.0)
            vec += np.bincount(buckets, weights=signs, minlength=self.dim)
            all_buckets.append(buckets)
        words = _WORD.findall(text.lower())
        if words:
            hw = np.fromiter((zlib.crc32(w.encode("utf-8")) for w in words), dtype=np.uint64, count=len(words))
            buckets = (hw % np.uint64(self.dim)).astype(np.int64)
            signs = np.where((hw >> np.uint64(31)) & np.uint64(1), -1.0, 1.0)
            vec += 2.0 * np.bincount(buckets, weights=signs, minlength=self.dim)
            all_buckets.append(buckets)
        norm = np.linalg.norm(vec)
        if norm == 0.0:
            # Signed features cancelled out exactly; unsigned counts cannot cancel.
            vec = np.bincount(np.concatenate(all_buckets), minlength=self.dim).astype(np.float64)
            norm = np.linalg.norm(vec)
        if norm == 0.0:
            raise ValueError("encoder produced an all-zero vector")
        return vec / norm

    def encode(self, texts) -> np.ndarray:
        out = np.empty((len(texts), self.dim), dtype=np.float32)
        for i, t in enumerate(texts):
            if t is None:
                raise ValueError("cannot encode a null text")
            out[i] = self._one(t)
        return out


DEFAULT_ENCODER = HashingEncoder(384)
