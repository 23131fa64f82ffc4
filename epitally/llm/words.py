"""Vectorised word tokenisation and hashing for batches of texts."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from epitally.llm.arrays import GOLDEN, ranges, mix_hash64, window_hashes

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
# Spans up to this many bytes use vectorised hashing; longer ones are hashed individually.
_SHORT_SPAN = 64


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts as flat arrays. `counts` holds the word count per text."""

    hashes: np.ndarray
    n_bytes: np.ndarray
    counts: np.ndarray

    @property
    def firsts(self) -> np.ndarray:
        """The index of each text's first word."""
        return np.cumsum(self.counts) - self.counts

    @property
    def rows(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each `width`-word window within a text."""
        n_windows = np.maximum(self.counts - width + 1, 0)
        return np.repeat(np.arange(len(n_windows)), n_windows), ranges(
            self.firsts, n_windows
        )

    def window_hashes(self, width: int, starts: np.ndarray) -> np.ndarray:
        """Hash the `width`-word window beginning at each index in `starts`."""
        return mix_hash64(window_hashes(self.hashes, width)[starts])


def find_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace and hash the resulting words."""
    data, offsets = text_bytes(texts)
    word_mask = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    return hash_runs(data, word_mask, offsets)


def hash_runs(symbols: np.ndarray, word_mask: np.ndarray, offsets: np.ndarray) -> Words:
    """Hash each run of symbols selected by `word_mask` as a word, splitting at text `offsets`."""
    continues_word = np.zeros(len(symbols) + 1, bool)
    continues_word[1:-1] = word_mask[:-1] & word_mask[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    ends = np.flatnonzero(word_mask & ~continues_word[1:])
    n_bytes = (ends + 1 - starts) * symbols.itemsize
    hashes = hash_spans(symbols.view(np.uint8), starts * symbols.itemsize, n_bytes)
    return Words(hashes, n_bytes, np.diff(np.searchsorted(starts, offsets)))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null `texts` and their boundary offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' code points, with a newline after each text, and their boundary offsets."""
    codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), np.uint32)
    return codes, np.cumsum([0, *(len(text) + 1 for text in texts)])


def to_python_strings(texts: pa.Array) -> list:
    """Convert an Arrow string or binary array to a list of Python objects."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each offset as a little-endian uint64, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span. Spans must be non-empty."""
    blocks = uint64_windows(data)
    seeds = lengths.astype(np.uint64) * np.uint64(GOLDEN)
    hashes = mix_hash64(
        seeds ^ (blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    )
    pending, offset = np.flatnonzero(lengths > 8), 8
    while len(pending) and offset < _SHORT_SPAN:
        remaining = lengths[pending] - offset
        next_blocks = (
            blocks[starts[pending] + offset] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix_hash64(hashes[pending] ^ next_blocks)
        pending = pending[remaining > 8]
        offset = offset + 8
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + lengths[span]]
        )
    return hashes
