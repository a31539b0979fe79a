"""Feature hashing of word and word-shape n-grams for batches of texts."""

from collections.abc import Sequence
from itertools import chain

import numpy as np
from xxhash import xxh3_64_intdigest

FEATURE_BITS = 22

_WORD_ORDER = 2
_SHAPE_ORDER = 4

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Byte classes: "A" for A-Z, "0" for digits, "a" for a-z and non-ASCII, otherwise the byte itself.
_BYTE_CLASSES = np.arange(256, dtype=np.uint64)
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_CLASSES[ord("0") : ord("9") + 1] = ord("0")
_BYTE_CLASSES[ord("a") : ord("z") + 1] = _BYTE_CLASSES[0x80:] = ord("a")


def hashed_ngrams(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and feature index of every n-gram, including duplicates.

    Features are unigrams and bigrams of ASCII-lowercased words, plus 1- to 4-grams of word shapes.
    A shape encodes the class of a word's first and last byte, and whether it repeats the previous
    word. Shapes let a model detect all-caps text, lists and repetition even in unseen words.
    """
    tokenized = [text.lower().split() for text in texts]
    rows = np.repeat(
        np.arange(len(texts), dtype=np.int32), [len(words) for words in tokenized]
    )
    words = np.fromiter(
        map(xxh3_64_intdigest, chain.from_iterable(tokenized)), np.uint64, len(rows)
    )
    data = np.frombuffer(b" ".join(texts), np.uint8)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    offsets = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    shapes = (
        _BYTE_CLASSES[data[offsets[::2]]] * 512
        + _BYTE_CLASSES[data[offsets[1::2] - 1]] * 2
    )
    shapes[1:] += (words[1:] == words[:-1]) & (rows[1:] == rows[:-1])

    ngram_rows, features = [], []
    for tokens, order in ((words, _WORD_ORDER), (shapes, _SHAPE_ORDER)):
        hashes = np.zeros(len(tokens) + 1, np.uint64)
        for shift in range(order):
            hashes = (hashes[:-1] + tokens[shift:]) * _MULTIPLIER
            same_row = rows[shift:] == rows[: len(hashes)]
            ngram_rows.append(rows[shift:][same_row])
            features.append(
                (hashes[same_row] >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)
            )
    return np.concatenate(ngram_rows), np.concatenate(features)


def deduplicate_features(
    rows: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row, feature) pairs in sorted order."""
    pairs = np.sort(rows.astype(np.int64) << FEATURE_BITS | features)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> FEATURE_BITS, (pairs & (1 << FEATURE_BITS) - 1).astype(np.int32)
