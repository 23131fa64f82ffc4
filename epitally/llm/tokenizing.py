"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import re
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from epitally.llm.corpus import VOCABULARY_CHUNK_BYTES, split_batches, select_texts
from epitally.llm.words import to_python_strings
from epitally.session import Batches, map_batches

# Token ids are stored as little-endian unsigned 32-bit integers, ready to be memory-mapped.
ID_TYPE = np.dtype("<u4")

_MAX_CACHED_WORDS = 600_000
_WORDS_PER_CALL = 256
# A letter followed by a period or comma. Splitting them avoids re-encoding a word for each variant.
_TRAILING_PUNCTUATION_PATTERN = r"([A-Za-zÀ-ÖØ-öø-ÿ])([.,])"

_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)


def token_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int = 0
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split into pieces of at most `capacity` tokens.

    Returns `(doc_id, piece, start, length, ids)`. `tokenizer_file` is a `tokenizers` JSON file on
    the driver. A null or empty text yields one piece containing only `end_id`, and long texts are
    not truncated. Every row is encoded, even if its id is null or duplicated. Empty input produces
    empty output.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder_type = (
        _WordEncoder if _encodes_words_independently(tokenizer_json) else _TextEncoder
    )
    eos_bytes = np.array([end_id], ID_TYPE).tobytes()
    itemsize = ID_TYPE.itemsize

    def tokenize_batches(batches: Batches) -> Batches:
        encoder = None
        for chunk in split_batches(batches, VOCABULARY_CHUNK_BYTES):
            encoder = encoder or encoder_type(tokenizer_json)
            pieces = []
            for doc_id, ids in zip(
                chunk["doc_id"].to_pylist(), encoder.encode(chunk["text"])
            ):
                ids += eos_bytes
                for piece, start in enumerate(range(0, len(ids) // itemsize, capacity)):
                    piece_bytes = ids[start * itemsize : (start + capacity) * itemsize]
                    pieces.append(
                        (
                            doc_id,
                            piece,
                            start,
                            len(piece_bytes) // itemsize,
                            piece_bytes,
                        )
                    )
            yield pa.record_batch(list(zip(*pieces)), _PIECES_SCHEMA)

    return map_batches(
        select_texts(docs), tokenize_batches, from_arrow_schema(_PIECES_SCHEMA)
    )


class _TextEncoder:
    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> list[bytes]:
        return [self.ids_of(text).tobytes() for text in to_python_strings(texts)]

    def ids_of(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE)


class _WordEncoder(_TextEncoder):
    """Caches token ids per word, for tokenizers that encode words independently of context."""

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        self._known: dict[str, bytes] = {}
        vocabulary = self._tokenizer.get_vocab()
        suffix = self._tokenizer.model.end_of_word_suffix
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [n for token, n in vocabulary.items() if token.endswith(suffix)]
        ] = True

    def encode(self, texts: pa.Array) -> list[bytes]:
        if len(self._known) > _MAX_CACHED_WORDS:
            self._known.clear()
        spaced_texts = pc.replace_substring_regex(
            texts, _TRAILING_PUNCTUATION_PATTERN, r"\1 \2"
        )
        word_lists = pc.ascii_split_whitespace(spaced_texts)
        words = word_lists.flatten().dictionary_encode()
        distinct = to_python_strings(words.dictionary)
        self._learn([word for word in distinct if word not in self._known])
        ids = pa.array(list(map(self._known.get, distinct)), pa.binary()).take(
            words.indices
        )
        return to_python_strings(
            pc.binary_join(pa.ListArray.from_arrays(word_lists.offsets, ids), b"")
        )

    def _learn(self, words: list[str]) -> None:
        """Encode and cache `words`. Alphabetic words are batched and split at end-of-word ids."""
        unbatched = [word for word in words if not word.isalpha()]
        for batch in batched(filter(str.isalpha, words), _WORDS_PER_CALL):
            ids = self.ids_of(" ".join(batch))
            ends = (np.flatnonzero(self._ends_word[ids]) + 1) * ids.itemsize
            if len(ends) == len(batch):
                data = ids.tobytes()
                self._known.update(
                    zip(batch, [data[a:b] for a, b in pairwise([0, *ends.tolist()])])
                )
            else:
                unbatched += batch
        self._known.update((word, self.ids_of(word).tobytes()) for word in unbatched)


def _encodes_words_independently(tokenizer_json: str) -> bool:
    """Return whether a tokenizer ignores whitespace and marks word ends, even before `.` or `,`."""
    config = json.loads(tokenizer_json)
    added_tokens = "".join(token["content"] for token in config["added_tokens"])
    if not config["model"].get("end_of_word_suffix") or re.search(
        r"[\s.,]", added_tokens
    ):
        return False
    encoder = _TextEncoder(tokenizer_json)
    return np.array_equal(
        encoder.ids_of("ab.é, c"), encoder.ids_of(" ab\t.é\n, \v\f\rc ")
    )
