"""Tokenization: split on ASCII whitespace, lowercase A-Z, and append an end token to each text."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from flintmill.llm.batches import Words, iter_text_batches

# This byte never occurs in valid UTF-8.
END_TOKEN = b"\xff"
NUM_SUFFIXES = 1 << 16
# Words are deduplicated by their bytes in batches of this size, so a frequent word is processed once per batch.
_COUNT_BATCH_BYTES = 4 << 20


def tokenize(texts: Sequence[bytes]) -> Words:
    return Words.of([text.lower() + b" " + END_TOKEN for text in texts])


def encode_suffixes(words: Words) -> np.ndarray:
    """Encode the last two bytes of each word as an integer. Single-byte words are always left-padded with a space."""
    suffixes = np.ndarray(len(words.data) - 1, ">u2", words.data, strides=1)[
        words.stops - 2
    ].astype(np.int32)
    single_byte_idx = np.flatnonzero(words.stops - words.starts == 1)
    suffixes[single_byte_idx] = ord(" ") << 8 | suffixes[single_byte_idx] & 0xFF
    return suffixes


def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts for each ``word`` in the ``text`` column."""
    for batch in batches:
        for _, texts in iter_text_batches(batch["text"], _COUNT_BATCH_BYTES):
            tokens = tokenize(texts)
            encoded = tokens.to_arrow().dictionary_encode()
            codes = encoded.indices.to_numpy()
            suffixes = np.zeros(len(encoded.dictionary), np.int32)
            suffixes[codes] = encode_suffixes(tokens)
            yield pa.record_batch(
                {
                    "word": encoded.dictionary,
                    "ending": suffixes,
                    "count": np.bincount(codes),
                }
            )
