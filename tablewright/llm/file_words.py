"""Random access to 64-bit words in a file via range reads, to minimize I/O for lookups on remote storage."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WORD_DTYPE = np.dtype("<u8")
# Coalesce reads up to this many words apart: reading the gap is cheaper than issuing another request.
MAX_GAP_WORDS = 1 << 12


@dataclass(frozen=True)
class FileWords:
    """A lazy view of the little-endian 64-bit words of an open file at the indices in ``span``.

    Slicing returns another view without any I/O. Indexing with an array reads the requested words, with one
    range read per group of nearby indices. ``np.asarray`` reads the entire view.
    """

    file: pa.NativeFile
    span: range

    @classmethod
    def of(cls, file: pa.NativeFile) -> "FileWords":
        return cls(file, range(file.size() // WORD_DTYPE.itemsize))

    def __len__(self) -> int:
        return len(self.span)

    def __getitem__(self, index: slice | np.ndarray) -> "FileWords | np.ndarray":
        if isinstance(index, slice):
            return FileWords(self.file, self.span[index])
        if not index.size:
            return np.empty(index.shape, WORD_DTYPE)
        unique_indices, inverse = np.unique(index.astype(np.int64), return_inverse=True)
        groups = np.split(
            unique_indices, np.flatnonzero(np.diff(unique_indices) > MAX_GAP_WORDS) + 1
        )
        chunks = [
            np.asarray(self[group[0] : group[-1] + 1])[group - group[0]]
            for group in groups
        ]
        return np.concatenate(chunks)[inverse].reshape(index.shape)

    def __array__(self, dtype=None, copy=None) -> np.ndarray:
        content = self.file.read_at(
            len(self) * WORD_DTYPE.itemsize, self.span.start * WORD_DTYPE.itemsize
        )
        return np.asarray(np.frombuffer(content, WORD_DTYPE), dtype, copy=copy)


Words = np.ndarray | FileWords
