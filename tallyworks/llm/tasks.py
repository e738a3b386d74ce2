"""Helpers for running NumPy and Arrow code on size-bounded slices in Spark tasks."""

import ctypes
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tallyworks.shipping import ship_library

SLICE_BYTES = 4 << 20


def clean_text(text: Column | str) -> Column:
    """Sanitize text for Python UDFs: null becomes an empty string, and invalid UTF-8 the replacement character."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF with one result per text, passing about ``slice_bytes`` of whole texts per call."""
    ship_library(SparkSession.active())

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch, slice_bytes):
                yield func(batch[row_slice])
                release_memory()

    return F.arrow_udf(process_batches, return_type)(clean_text(text))


def release_memory() -> None:
    """Return this process's freed memory to the operating system.

    The Arrow and libc allocators each retain freed memory that the other cannot use. Spark reuses Python workers, so
    without this every later job would inherit the peak usage of both.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def slice_by_bytes(values: pa.Array, target_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split a string or binary array into slices of about ``target_bytes``. Individual values are never split."""
    starts = lengths_to_offsets(pc.binary_length(values).to_numpy())[:-1]
    return slice_by_key(starts // target_bytes)


def slice_by_key(keys: np.ndarray) -> list[slice]:
    """Return one slice per run of consecutive equal keys."""
    bounds = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
    return [slice(start, stop) for start, stop in pairwise(bounds) if stop > start]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's data buffer, and the value offsets into it."""
    values = values.cast(pa.binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting ``data`` at ``offsets``, which are in elements rather than bytes."""
    byte_offsets = pa.array(offsets * data.itemsize).cast(pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(data)],
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: ``codes[offsets[i]:offsets[i + 1]]`` are the ``vocabulary`` indices for text i."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace. The vocabulary may contain an unreferenced empty string."""
        return cls.from_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def from_lists(cls, word_lists: pa.ListArray) -> "Words":
        """Dictionary-encode lists of words, dropping empty strings."""
        encoded = word_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        offsets = word_lists.offsets.to_numpy()
        empty_indices = np.flatnonzero(
            codes == pc.index(encoded.dictionary, "").as_py()
        )
        return cls(
            encoded.dictionary,
            np.delete(codes, empty_indices),
            offsets - np.searchsorted(empty_indices, offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, which has one value per word occurrence, for each text."""
        totals = np.zeros(len(self.offsets) - 1)
        has_words = self.counts > 0
        totals[has_words] = np.add.reduceat(
            word_values, self.offsets[:-1][has_words], dtype=np.float64
        )
        return totals
