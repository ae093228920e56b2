"""Exact word, line and n-gram statistics of one text, vectorised per text.

Words are maximal runs of bytes other than ASCII white space
(``[^\\x20\\x09-\\x0D]+``), which is how ``bytes.split`` cuts UTF-8 text.
"""

from __future__ import annotations

from collections import Counter
from zlib import crc32

import numpy as np

SPACES = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
WINDOW = 5
HASH_BITS = 11


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A stable 32-bit hash of each word, widened to 64 bits."""
    return np.fromiter(map(crc32, words), np.uint64, len(words))


def repeated_window_words(words: list[bytes], hashes: np.ndarray) -> int:
    """Words lying in a window of five words that occurs twice or more."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    mixed = np.zeros(n, np.uint64)
    for k in range(WINDOW):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + n]
    order = np.argsort(mixed, kind="stable")
    same = mixed[order[1:]] == mixed[order[:-1]]
    if not same.any():
        return 0
    hit = np.zeros(n, bool)
    hit[order[1:][same]] = hit[order[:-1][same]] = True
    starts = np.flatnonzero(hit)
    # Equal hashes are only candidates: the words themselves decide.
    windows = [tuple(words[i : i + WINDOW]) for i in starts.tolist()]
    seen = Counter(windows)
    covered = np.zeros(len(words) + 1, np.int64)
    for i, window in zip(starts.tolist(), windows):
        if seen[window] > 1:
            covered[i] += 1
            covered[i + WINDOW] -= 1
    return int((np.cumsum(covered)[:-1] > 0).sum())


def repeated_lines(data: bytes) -> int:
    """Lines holding a word that equal an earlier line of the text."""
    lines = [line for line in data.split(b"\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def word_chars(text: str, data: bytes) -> int:
    """Code points outside ASCII white space."""
    return len(text) - (len(data) - len(data.translate(None, SPACES)))


def symbol_count(data: bytes) -> int:
    return len(data) - len(data.translate(None, SYMBOLS))


def _profile(codes: np.ndarray) -> np.ndarray:
    """Square roots of the shares of hashed codes: a vector of length one."""
    mixed = (codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - HASH_BITS)
    counts = np.bincount(mixed.astype(np.int64), minlength=1 << HASH_BITS)
    return np.sqrt(counts / max(1, len(codes))).astype(np.float32)


def ngram_features(data: bytes, hashes: np.ndarray) -> np.ndarray:
    """Hashed profile of word unigrams and bigrams, then of 1 to 3 bytes."""
    pairs = hashes[:-1] * np.uint64(0x100000001B3) + hashes[1:]
    pairs[hashes[:-1] == hashes[1:]] = 1  # any word said twice in a row
    b = np.frombuffer(data, np.uint8).astype(np.uint64)
    chars = [b + np.uint64(1), b[:-1] + (b[1:] << np.uint64(8)) + np.uint64(1 << 20)]
    chars.append(b[:-2] + (b[1:-1] << np.uint64(8)) + (b[2:] << np.uint64(16)) + np.uint64(1 << 30))
    return np.concatenate([_profile(np.concatenate([hashes, pairs])), _profile(np.concatenate(chars))])


def shape_features(data: bytes, words: list[bytes]) -> np.ndarray:
    """Byte shares and measures of repetition, word length and line length."""
    n, k = max(1, len(data)), max(1, len(words))
    shares = np.sqrt(np.bincount(np.frombuffer(data, np.uint8), minlength=256) / n)
    lines = data.count(b"\n") + 1
    lengths = np.fromiter(map(len, words), np.float64, len(words)) if words else np.zeros(1)
    measures = [
        len(set(words)) / k,
        len(set(words)) / k ** 0.5 / 10,
        min(lengths.mean(), 40) / 10,
        min(lengths.std(), 40) / 10,
        np.log1p(len(words)) / 10,
        np.log1p(len(words) / lines) / 5,
        repeated_lines(data) / lines,
        symbol_count(data) / n * 5,
    ]
    return np.concatenate([shares, measures]).astype(np.float32)
