"""Text tokenization. A DataFrame stores each text's token ids as one binary value of little-endian unsigned integers."""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfcast.llm.workers import iter_utf8_bytes, ship_package, slices

WORD_CACHE_BYTES = 160 << 20
"""Memory budget per Python worker for caching the token ids of words."""

_ENTRY_OVERHEAD = 120
_LATIN_WORD = re.compile("[a-zÀ-ÖØ-öø-ÿ]+")
_PUNCTUATION = b'!"#$%&)*,.:;?]'
_SAMPLE = (
    b" One  two's,\n\nTHREE\t4 5.\r\n(six)\x0b-\x0c- Unheardof. seven%b caf\xc3\xa9, "
    % _PUNCTUATION
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"give the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


class _WordTokenCache(dict):
    """A cache from words to their 32-bit token ids.

    Many tokenizers lower-case a text, split it on whitespace and punctuation, and encode each word independently, so
    most words in a corpus are cache hits. If word-by-word encoding of a sample text differs from the tokenizer's own
    output, the cache is bypassed and texts are encoded whole.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model, self._size = self._tokenizer.model, 0
        self.by_word = self._encode(_SAMPLE) == b"".join(
            map(self.__getitem__, _SAMPLE.split())
        )

    def _encode(self, text: bytes) -> bytes:
        # Unlike ``encode``, the batch call can skip tracking offsets.
        ids = self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )[0].ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: bytes) -> bytes:
        normalized = word.rstrip(_PUNCTUATION).lower()
        if normalized != word and _LATIN_WORD.fullmatch(
            normalized.decode(errors="replace")
        ):
            ids = self[normalized] + self[word[len(normalized) :]]
        elif word.isalpha():
            ids = b"".join(
                [
                    token.id.to_bytes(4, "little")
                    for token in self._model.tokenize(word.decode())
                ]
            )
        else:
            ids = self._encode(word)
        if self._size > WORD_CACHE_BYTES:
            self.clear()
            self._size = 0
        self[word] = ids
        self._size += len(word) + len(ids) + _ENTRY_OVERHEAD
        return ids

    def ids(self, text: bytes) -> bytes:
        """Return the token ids of a whole text."""
        return (
            b"".join(map(self.__getitem__, text.split()))
            if self.by_word
            else self._encode(text)
        )


@lru_cache(maxsize=1)
def _get_worker_cache(definition: str) -> _WordTokenCache:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _WordTokenCache(definition)


@dataclass(frozen=True)
class Encoding:
    """Tokenization settings: a ``tokenizers`` file, the end-of-document token id, and the bytes per id (2 or 4)."""

    tokenizer_path: str
    end_id: int
    id_bytes: int = 4

    def __post_init__(self) -> None:
        if self.id_bytes not in (2, 4):
            raise ValueError(f"id_bytes must be 2 or 4, not {self.id_bytes}")

    def encoder(
        self, spark: SparkSession
    ) -> Callable[[Iterable[bytes]], Iterator[bytes]]:
        """Return an executor-side function that encodes texts as 4-byte ids, adding no special tokens but the end id.

        The tokenizer file is read on the driver and broadcast, so executors do not need a local copy.
        """
        ship_package(spark)
        definition = spark.sparkContext.broadcast(
            Path(self.tokenizer_path).read_text(encoding="utf-8")
        )
        end_token = struct.pack("<I", self.end_id)

        def encode_texts(texts: Iterable[bytes]) -> Iterator[bytes]:
            cache = _get_worker_cache(definition.value)
            return (cache.ids(text) + end_token for text in texts)

        return encode_texts

    def encode(self, spark: SparkSession, text: Column) -> Column:
        """Encode a text as token ids of ``id_bytes`` bytes each, followed by the end id. Null is treated as empty."""
        encoder = self.encoder(spark)

        @F.arrow_udf("binary")
        def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for chunk in slices(texts):
                    encoded = encoder(iter_utf8_bytes(texts[chunk]))
                    yield pa.array(
                        [resize_ids(ids, 4, self.id_bytes) for ids in encoded],
                        pa.binary(),
                    )

        return token_ids(text)

    def as_array(self, ids: Column) -> Column:
        """Unpack binary token ids into an array of integers."""

        @F.arrow_udf("array<int>")
        def unpacked_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for values in batches:
                for chunk in slices(values):
                    arrays = [
                        np.frombuffer(packed, f"<u{self.id_bytes}").astype(np.int32)
                        for packed in iter_utf8_bytes(values[chunk])
                    ]
                    yield pa.array(arrays, pa.list_(pa.int32()))

        return unpacked_ids(ids)


def resize_ids(ids: bytes, id_bytes: int, new_id_bytes: int) -> bytes:
    """Convert packed token ids to another byte width. Raise ``ValueError`` if an id does not fit."""
    values = np.frombuffer(ids, f"<u{id_bytes}")
    if new_id_bytes < id_bytes and values.max(initial=0) >> 8 * new_id_bytes:
        raise ValueError(
            f"token id {values.max()} does not fit into {new_id_bytes} bytes"
        )
    return values.astype(f"<u{new_id_bytes}", copy=False).tobytes()
