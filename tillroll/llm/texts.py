"""Utilities for tokenising texts and applying NumPy kernels to them in blocks of a few megabytes."""

import string
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TextKernel = Callable[[pa.Array], Mapping[str, Any]]

# A kernel's peak memory can reach about 30 times its block size. Large blocks suit kernels that
# process each distinct word once, since that cost is amortised over more texts.
BLOCK_BYTES, LARGE_BLOCK_BYTES = 1 << 20, 1 << 22

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_WHITESPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
_PUNCTUATION = string.punctuation.encode()

# Lookup tables from byte value to class. A token is a maximal run of the same non-zero class.
WORD_BYTE_CLASSES = bytes(0 if byte in _WHITESPACE else 1 for byte in range(256))
WORD_NO_PUNCT_BYTE_CLASSES = bytes(
    0 if byte in _WHITESPACE + _PUNCTUATION else 1 for byte in range(256)
)
WORD_AND_PUNCT_BYTE_CLASSES = bytes(
    2 if byte in _PUNCTUATION else WORD_BYTE_CLASSES[byte] for byte in range(256)
)


def sanitised_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce("text", lit(""))).alias("text")


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size at ``LARGE_BLOCK_BYTES`` unless a limit is already set.

    Spark defaults to 64 MB, and each task holds several times that amount off-heap.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, str(LARGE_BLOCK_BYTES))
    return df


def map_texts(
    documents: DataFrame,
    kernel: TextKernel,
    result_ddl: str,
    keep: Sequence[str] = ("doc_id",),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the ``keep`` columns plus the ``result_ddl`` columns computed per text by ``kernel``."""
    result_schema = StructType.fromDDL(result_ddl)
    passthrough_cols = [name for name in keep if name not in result_schema.names]
    inputs = documents.select(
        *(name for name in passthrough_cols if name != "text"), sanitised_text()
    )
    arrow_schema = to_arrow_schema(result_schema)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, block_bytes):
            result = pa.RecordBatch.from_pydict(kernel(block["text"]), arrow_schema)
            yield pa.record_batch(
                block.select(passthrough_cols).columns + result.columns,
                passthrough_cols + result_schema.names,
            )

    output_schema = StructType(
        [*(inputs.schema[name] for name in passthrough_cols), *result_schema]
    )
    return limit_arrow_batch_size(inputs).mapInArrow(apply_kernel, output_schema)


def map_text_partitions(
    documents: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    result_ddl: str,
    beside: Sequence[str] = (),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``kernel`` to each partition, passing blocks of ``text`` and the ``beside`` columns."""
    inputs = limit_arrow_batch_size(documents.select(sanitised_text(), *beside))
    return inputs.mapInArrow(
        lambda batches: kernel(_blocks(batches, block_bytes)), result_ddl
    )


def _blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks of about ``block_bytes`` of text, exceeded by at most one row."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), block_bytes
        ):
            yield batch[row_slice]
        # Workers are reused across tasks, so Arrow would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices whose total size, excluding the last item, is below ``limit``."""
    starts = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // limit, prepend=-1))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def unpack_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array."""
    binary_values = values.cast(pa.large_binary())
    _, offsets, data = binary_values.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(binary_values) + 1, 8 * binary_values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array as a zero-copy view of ``data``. Inverse of :func:`unpack_binary`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, so each output bit depends on all 64 input bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Tokens:
    """The dictionary-encoded tokens of a block of texts, in order.

    Token ``i`` is ``vocabulary[codes[i]]`` and begins at byte ``starts[i]`` of the block. Text
    ``j`` spans the token range ``offsets[j]:offsets[j + 1]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, byte_classes: bytes) -> "Tokens":
        """Tokenise texts by splitting wherever the byte class changes."""
        data, text_offsets = unpack_binary(texts)
        class_ids = np.frombuffer(data.tobytes().translate(byte_classes), np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = class_ids[1:] != class_ids[:-1]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        token_indices = np.flatnonzero(class_ids[boundaries[:-1]] != 0)
        encoded = pack_binary(data, boundaries).take(token_indices).dictionary_encode()
        starts = boundaries[token_indices]
        offsets = np.searchsorted(starts, text_offsets)
        return cls(encoded.dictionary, encoded.indices.to_numpy(), starts, offsets)

    def counts(self) -> np.ndarray:
        """Return the number of tokens in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each token."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token that is stable across blocks."""
        words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))[
            self.codes
        ]

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-token ``values`` for each text."""
        return np.bincount(self.owners(), values, len(self.offsets) - 1).astype(
            np.float64
        )
