"""Words, hashes and packed integers shared by the corpus operators.

A *word* is a run of characters other than space and U+0009 to U+000D.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relink.session import fresh_work_dir

WORD = r"[^\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWERED = np.arange(256, dtype=np.uint8)
_LOWERED[65:91] += 32
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)  # masks for 0 to 8 bytes


def lower_ascii(text: Column) -> Column:
    """``text`` with A to Z lower-cased and every other character kept.

    Text that is all ASCII takes Spark's faster ``lower``, which gives the
    same result there."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, LOWER)
    )


def fold(key: Column, folds: int) -> Column:
    """CRC-32 of the key's text, modulo ``folds``: a stable split of rows."""
    return F.pmod(F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")), F.lit(folds)).cast("int")


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """A string column's UTF-8 bytes end to end, and the rows' offsets into
    them (one more than rows).  A null row is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, at, data = column.buffers()
    offsets = np.frombuffer(at, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def row_slices(offsets: np.ndarray, most: int = 4 << 20) -> Iterator[slice]:
    """Ranges of rows that hold about ``most`` bytes each (one row at least),
    so that temporary arrays stay small however large the batch is."""
    at, rows = 0, len(offsets) - 1
    while at < rows:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1)
        yield slice(at, to)
        at = to


def lowered(data: np.ndarray) -> np.ndarray:
    """Bytes with A to Z lower-cased."""
    return _LOWERED[data]


def is_space(data: np.ndarray) -> np.ndarray:
    """Whether each byte stands between words."""
    return _SPACE[data]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the first word of every row (one more
    than rows).  Words never run across rows."""
    inside = ~is_space(data)
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = edge[:-1].copy(), edge[1:].copy()
    before[1:] |= ~inside[:-1]
    after[:-1] |= ~inside[1:]
    starts = np.flatnonzero(inside & before)
    return starts, np.flatnonzero(inside & after) + 1, np.searchsorted(starts, offsets)


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class WordHasher:
    """64-bit hashes of words and of runs of words.

    A word is hashed in pieces of eight bytes, each scrambled together with its
    place, so that regular words of any length stay apart.  Hashes with
    different ``seed`` are independent; equal words give equal hashes in every
    task."""

    def __init__(self, seed: int):
        rng = np.random.default_rng(seed)
        self.key = rng.integers(1, 2**63, dtype=np.uint64)
        self.place, self.step = (rng.integers(1, 2**62, 2, dtype=np.uint64) * np.uint64(2) + np.uint64(1))

    def words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash for each word of ``data``."""
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))  # the eight bytes from each place on
        size = ends - starts
        total = mix64((eight[starts] & _FIRST_BYTES[np.minimum(size, 8)]) ^ self.key)
        long = np.flatnonzero(size > 8)
        if len(long):
            more = (size[long] - 1) // 8
            begin, word = np.cumsum(more) - more, np.repeat(long, more)
            piece = np.arange(len(word)) - np.repeat(begin, more) + 1
            value = eight[starts[word] + 8 * piece] & _FIRST_BYTES[np.minimum(size[word] - 8 * piece, 8)]
            total[long] += np.add.reduceat(mix64((value ^ self.key) + piece.astype(np.uint64) * self.place), begin)
        return mix64(total + size.astype(np.uint64))

    def runs(self, words: np.ndarray, length: int) -> np.ndarray:
        """One hash for each run of ``length`` consecutive words; run i starts
        at word i.  Runs across rows are the caller's to leave out."""
        n = max(0, len(words) - length + 1)
        total = np.zeros(n, np.uint64)
        for k in range(length):
            total *= self.step
            total += words[k : k + n]
        return mix64(total)


def run_starts(first: np.ndarray, length: int) -> np.ndarray:
    """For each word, whether a run of ``length`` words of its row starts there."""
    left = np.repeat(first[1:], np.diff(first)) - np.arange(first[0], first[-1])
    return left >= length


def pack(values: np.ndarray) -> bytes:
    """Integers as compressed bytes.  Low and high bytes are kept apart, so
    small values of a wide type take little room."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.dtype.itemsize).T
    return zstandard.ZstdCompressor(level=3).compress(np.ascontiguousarray(planes).tobytes())


def unpack(packed: bytes, kind: type) -> np.ndarray:
    """The integers that :func:`pack` was given, of type ``kind``."""
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def pack_sorted(values: np.ndarray) -> bytes:
    """Ascending unsigned integers, kept as differences."""
    return pack(np.diff(values, prepend=values.dtype.type(0)))


def unpack_sorted(packed: bytes, kind: type) -> np.ndarray:
    return np.cumsum(unpack(packed, kind), dtype=kind)


def with_keys(docs: DataFrame, key: str, keys: DataFrame, how: str) -> DataFrame:
    """Rows of ``docs`` whose key is (``left_semi``) or isn't (``left_anti``) in
    the single column of ``keys``; null equals null, and other columns may have
    any name."""
    name = "_" + "".join(docs.columns)
    return docs.join(keys.toDF(name), F.col(f"`{key}`").eqNullSafe(F.col(f"`{name}`")), how)


def numbered(docs: DataFrame, label: str) -> tuple[DataFrame, str]:
    """``docs`` with an id that no two rows share, and that column's name.

    Keys can be null or repeat, so decisions about single rows go by this id,
    which every read gives again.  Rows read from Parquet files have one
    already: their file and place in it.  Others are stored with a number."""
    name = "_row"
    while name in map(str.lower, docs.columns):
        name = f"_{name}"
    try:
        place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at"))
        return docs.withColumn(name, place), name
    except AnalysisException:
        path = f"{fresh_work_dir(docs.sparkSession, label)}/rows"
        docs.withColumn(name, F.monotonically_increasing_id()).write.parquet(path)
        return docs.sparkSession.read.parquet(path), name


def total_bytes(docs: DataFrame, text: str) -> int:
    """Bytes of all texts, by which jobs choose how finely to deal the work."""
    return docs.agg(F.sum(F.octet_length(docs[text]))).first()[0] or 0
