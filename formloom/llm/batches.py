"""Run vectorised Python functions over texts inside Spark tasks, in batches of a few megabytes."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

import formloom
from formloom.llm import columns, worker_memory
from formloom.storage import allocate_folder

BATCH_BYTES = 2 << 20

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
# The multipliers of the SplitMix64 finaliser.
_HASH_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship this library to the executors so they can import it even if it is only installed on the driver."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        root = Path(formloom.__file__).parent
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in root.rglob("*.py"):
                archive.writestr(
                    module.relative_to(root.parent).as_posix(), module.read_bytes()
                )
        folder = allocate_folder(spark, "code")
        package = folder / f"{folder.name}.zip"
        package.write_bytes(buffer.getvalue())
        folder.discard_at_exit()
        spark.sparkContext.addPyFile(package.uri)
        _shipped_contexts.add(spark.sparkContext)


def sanitized_text() -> Column:
    """Return the text in a form Python can decode: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(columns.text())


def apply_text_udf(
    spark: SparkSession, batch_fn: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``batch_fn`` to batches of texts as an Arrow UDF. It must return one value per text.

    Spark's default Arrow batches are up to 64 MB, and the JVM and Python would each hold several off-heap copies.
    The session's batch size is therefore set to ``BATCH_BYTES`` unless it is already configured.
    """
    ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, BATCH_BYTES)

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        values = pa.concat_arrays(
            [batch_fn(texts[batch_slice]) for batch_slice in iter_batch_slices(texts)]
        )
        worker_memory.evict_stale_entries()
        return values

    # Mark the UDF nondeterministic so Spark doesn't evaluate it again for a filter on its result.
    return arrow_udf(apply_in_batches, result_type).asNondeterministic()(
        sanitized_text()
    )


def iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of about ``BATCH_BYTES`` each. A single text is never split, even if it is larger."""
    lengths = pc.binary_length(texts).to_numpy()
    boundaries = (
        np.flatnonzero(np.diff(lengths_to_offsets(lengths)[:-1] // BATCH_BYTES)) + 1
    )
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values.ravel()
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings.cast(pa.binary()).to_pylist()),
        np.uint64,
        len(strings),
    )


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to 64-bit values."""
    for multiplier in _HASH_MULTIPLIERS:
        values = (values ^ (values >> np.uint64(30))) * np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


@dataclass(frozen=True)
class TokenizedBatch:
    """The words of a batch of texts, flattened and dictionary-encoded as indices into ``vocabulary``.

    Features that depend only on the word itself are computed once per vocabulary entry, then looked up with ``codes``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    text_no: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedBatch:
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.not_equal(tokens, "")
        encoded = tokens.filter(is_word).dictionary_encode()
        text_no = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy().astype(np.intp),
            text_no,
            len(texts),
        )

    @cached_property
    def counts(self) -> np.ndarray:
        return np.bincount(self.text_no, minlength=self.n_texts)

    def sum_by_text(self, word_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.text_no, word_values, minlength=self.n_texts)

    def ngrams(self, word_hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and text index of each word n-gram, excluding n-grams that cross a text boundary."""
        count = max(len(word_hashes) - n + 1, 0)
        ngram_hashes = np.full(count, n, np.uint64)
        for offset in range(n):
            ngram_hashes = mix_hash(ngram_hashes + word_hashes[offset : offset + count])
        in_same_text = self.text_no[:count] == self.text_no[n - 1 :]
        return ngram_hashes[in_same_text], self.text_no[:count][in_same_text]
