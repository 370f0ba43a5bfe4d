"""Encode whole documents as token IDs using a vocabulary file from the `tokenizers` library."""

import json
import os
from contextlib import AbstractContextManager
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quillmeter.llm.arrays import to_binary_array, slice_texts
from quillmeter.llm.columns import sanitized_text
from quillmeter.session import add_package_to_worker_path, tuned

BYTES_BY_WORD = 6 << 20
BYTES_AT_ONCE = 8 << 10
MAX_REMEMBERED_BYTES = 64 << 20

# Tokenizer steps that process each word independently of its position.
_WORDWISE_NORMALIZERS = {"NFC", "NFD", "NFKC", "NFKD", "Lowercase", "StripAccents"}
_SQUEEZE_SPACES = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_KEEP_WORD_PIECES = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def use_small_batches(spark: SparkSession) -> AbstractContextManager:
    """Temporarily limit the Arrow batch size so that workers have memory left for an `Encoder`."""
    return tuned(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": BYTES_BY_WORD * 9 // 10}
    )


class Encoder:
    """Encodes texts as token IDs followed by `end_id`. A null or empty text yields only `end_id`.

    The vocabulary is read once and broadcast, so executors do not need the file. If the tokenizer
    discards whitespace and encodes words independently, each worker caches the IDs per word.
    """

    def __init__(self, path: str, end_id: int):
        self.definition = Path(path).read_text(encoding="utf-8")
        self.end_id = end_id
        self.id_count = (
            max(end_id, *Tokenizer.from_str(self.definition).get_vocab().values()) + 1
        )
        self.id_type = np.dtype("<u2" if self.id_count <= 1 << 16 else "<u4")
        self.is_wordwise = _supports_per_word_encoding(json.loads(self.definition))
        self._forget_words()

    def packed_ids(self, spark: SparkSession) -> Column:
        """Return a binary column with the token IDs of `text`, packed as an `id_type` array."""
        add_package_to_worker_path(spark)
        broadcast_encoder = spark.sparkContext.broadcast(self)

        def encode_and_pack(texts: pa.Array) -> pa.Array:
            ids = broadcast_encoder.value.encode(texts)
            pa.default_memory_pool().release_unused()
            return to_binary_array(ids.values.to_numpy(), ids.offsets.to_numpy())

        @F.arrow_udf("binary")
        def tokenize(texts: pa.Array) -> pa.Array:
            spans = slice_texts(texts, BYTES_BY_WORD)
            return pa.concat_arrays([encode_and_pack(texts[span]) for span in spans])

        return tokenize(sanitized_text())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text. `texts` must not contain nulls."""
        if self.is_wordwise:
            words = pc.ascii_split_whitespace(texts)
            encoded = pc.dictionary_encode(words.values)
            word_ids = self._of_words(encoded.dictionary.cast(pa.string())).take(
                encoded.indices
            )
            values = word_ids.values
            offsets = word_ids.offsets.take(words.offsets)
        else:
            ids = self._encode_each(texts)
            values, offsets = ids.values, ids.offsets
        offsets = offsets.to_numpy()
        with_eos = np.insert(values.to_numpy(), offsets[1:], self.end_id)
        return pa.ListArray.from_arrays(
            offsets + np.arange(len(offsets), dtype=np.int32), with_eos
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        chunks = [self._ids_of_words[:0]]
        for span in slice_texts(texts, BYTES_AT_ONCE):
            batch = texts[span].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            chunks.append(
                pa.array([enc.ids for enc in encodings], self._ids_of_words.type)
            )
        return pa.concat_arrays(chunks)

    def _of_words(self, distinct_words: pa.Array) -> pa.ListArray:
        """Return the token IDs of each distinct word, running the tokenizer on cache misses."""
        if self._words.nbytes + self._ids_of_words.nbytes > MAX_REMEMBERED_BYTES:
            self._forget_words()
        input_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = distinct_words.take(misses)
        self._words, self._ids_of_words = (
            pa.concat_arrays([self._words, new_words]),
            pa.concat_arrays([self._ids_of_words, self._encode_each(new_words)]),
        )
        return self._ids_of_words.take(cache_indices)

    def _forget_words(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids_of_words = pa.array([], pa.list_(pa.from_numpy_dtype(self.id_type)))


def _supports_per_word_encoding(config: dict) -> bool:
    """Return whether encoding word by word is guaranteed to match encoding the whole text."""

    def get_steps(stage: dict | None, key: str) -> list[dict]:
        return stage.get(key, [stage]) if stage else []

    normalizers = get_steps(config.get("normalizer"), "normalizers")
    added_tokens = [token["content"] for token in config["added_tokens"]]
    splitter, *remaining_steps = get_steps(
        config.get("pre_tokenizer"), "pretokenizers"
    ) or [None]
    return (
        {step["type"] for step in normalizers if step != _SQUEEZE_SPACES}
        <= _WORDWISE_NORMALIZERS
        and splitter
        in ({"type": "Whitespace"}, {"type": "WhitespaceSplit"}, _KEEP_WORD_PIECES)
        and all(
            step["type"] in ("ByteLevel", "Digits", "Punctuation")
            for step in remaining_steps
        )
        and all(token.split() == [token] for token in added_tokens)
        and not config["model"].get("dropout")
    )
