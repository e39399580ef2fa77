"""Encode texts as token ids with a pretrained tokenizer."""

import itertools
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, concat, lit
from tokenizers import Tokenizer

from barrilake.llm.arrays import (
    to_flat_bytes,
    from_flat_bytes,
    sizes_to_offsets,
    iter_chunk_slices,
    split_words,
)
from barrilake.llm.documents import sanitize_text

# Token ids are stored as binary, which Spark transfers and slices much faster than arrays.
ID_TYPE = np.dtype("<u4")

_CHUNK_BYTES = 2**23
_TEXTS_PER_CALL = 256
_MAX_CACHE_BYTES = 2**25
# Matches the common case: Latin letters, optionally followed by a suffix that starts with a digit or punctuation.
_PLAIN_WORD_PATTERN = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<rest>[!-@].*)?$"
_PROBE_TEXT = " One\tÉTÉ's two.\n 3 (x4) "


def get_vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], filename))


class _EncodingCache:
    """Caches the encoding of each distinct text. The cache is cleared once it exceeds ``_MAX_CACHE_BYTES``."""

    def __init__(self, encode: Callable[[pa.Array], pa.Array]) -> None:
        self._encode = encode
        self._forget()

    def _forget(self) -> None:
        self._texts, self._ids = pa.array([""]), pa.array([b""])

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self._texts.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        # Dictionary encoding assigns indices in order of first appearance, so cached texts keep their indices.
        n_cached = len(self._texts)
        dict_encoded = pa.concat_arrays([self._texts, texts]).dictionary_encode()
        self._texts = dict_encoded.dictionary
        self._ids = pa.concat_arrays([self._ids, self._encode(self._texts[n_cached:])])
        return self._ids.take(dict_encoded.indices[n_cached:])


class Encoder:
    """Encodes texts as token ids, with a fast path that caches encodings per word.

    The fast path applies to tokenizers that lowercase, drop whitespace and mark word ends. These encode each word
    independently, so each distinct word only needs to be tokenized once.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._letters, self._rests = _EncodingCache(self._run_together), _EncodingCache(
            self._each
        )
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        probe = pa.array([_PROBE_TEXT])
        vocabulary = self._tokenizer.get_vocab() if suffix else {}
        self._word_ends = [
            token_id for token, token_id in vocabulary.items() if token.endswith(suffix)
        ]
        self._is_by_word = self._by_word(probe) == self._each(probe)

    def encode(self, texts: pa.Array) -> pa.Array:
        return self._by_word(texts) if self._is_by_word else self._each(texts)

    def _each(self, texts: pa.Array) -> pa.Array:
        encoded = [pa.array([], pa.binary())]
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts[start : start + _TEXTS_PER_CALL].to_pylist()
            id_lists = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            data = np.fromiter(itertools.chain.from_iterable(id_lists), ID_TYPE)
            encoded.append(
                from_flat_bytes(
                    data,
                    ID_TYPE.itemsize * sizes_to_offsets(list(map(len, id_lists))),
                    pa.binary(),
                )
            )
        return pa.concat_arrays(encoded)

    def _run_together(self, words: pa.Array) -> pa.Array:
        """Encode batches of words as single texts to reduce overhead, then split the ids at end-of-word tokens."""
        word_batches = pa.ListArray.from_arrays(
            [*range(0, len(words), _TEXTS_PER_CALL), len(words)], words
        )
        data = to_flat_bytes(self._each(pc.binary_join(word_batches, " ")))[0]
        end_offsets = np.flatnonzero(np.isin(data.view(ID_TYPE), self._word_ends)) + 1
        if len(end_offsets) != len(words):
            return self._each(words)
        return from_flat_bytes(
            data, ID_TYPE.itemsize * np.append(0, end_offsets), pa.binary()
        )

    def _by_word(self, texts: pa.Array) -> pa.Array:
        words, text_indices = split_words(texts.cast(pa.string()))
        words = words.dictionary_encode()
        letters, suffixes = pc.extract_regex(
            words.dictionary, _PLAIN_WORD_PATTERN
        ).flatten()
        encoded_parts = self._letters(
            pc.utf8_lower(letters.fill_null(""))
        ), self._rests(pc.coalesce(suffixes, words.dictionary))
        data, offsets = to_flat_bytes(
            pc.binary_join_element_wise(*encoded_parts, b"").take(words.indices)
        )
        return from_flat_bytes(
            data,
            offsets[np.searchsorted(text_indices, np.arange(len(texts) + 1))],
            pa.binary(),
        )


def with_token_ids(
    docs_df: DataFrame, tokenizer_file: str, eos_token_id: int
) -> DataFrame:
    """Add or replace ``ids``: the full text's token ids followed by ``eos_token_id``, packed as little-endian uint32.

    A null text is treated as empty and yields only ``eos_token_id``. The tokenizer file is read on the driver and
    shipped with the UDF, so executors do not need access to it.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Disable tokenizer parallelism, since Spark allocates one core to this task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = Encoder(tokenizer_json)
        for texts in batches:
            for chunk_slice in iter_chunk_slices(texts, _CHUNK_BYTES):
                yield encoder.encode(texts[chunk_slice])

    token_ids = arrow_udf(encode, "binary").asNondeterministic()(sanitize_text())
    return docs_df.withColumn(
        "ids", concat(token_ids, lit(np.array(eos_token_id, ID_TYPE).tobytes()))
    )
