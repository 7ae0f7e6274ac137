"""Token ids of a corpus in binary files, with document boundaries in near-minimal space.

A file holds the ids of consecutive documents as one array. Where each document
ends, and the documents' own ids, are rising numbers and stored as Elias-Fano
codes: a few bits a document, and any one of them is found without decoding the
others. A training job can map a file into memory and open it with
:class:`TokenFile`; Spark reads a folder of them with :func:`read_token_files`.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelake.llm.packing import WordIds
from tradelake.llm.text import text_batches

MAGIC = b"TOKENS01"
#: After the magic: part and block (the file's place among others), documents, those without an id, token ids, bytes of each.
HEADER = "<8s6q"
#: An Elias-Fano code starts with its count, low bits of each number, bytes of high bits and smallest number.
CODE = "<4q"
#: Every so many numbers, the place of the high bit is noted.
SAMPLE = 256


def _pack(numbers: np.ndarray, bits: int) -> bytes:
    """The lowest ``bits`` of each number, one after the other."""
    return np.packbits((numbers[:, None] >> np.arange(bits, dtype=np.uint64) & np.uint64(1)).astype(np.uint8),
                       bitorder="little").tobytes()


def encode_rising(numbers: np.ndarray) -> bytes:
    """The Elias-Fano code of whole numbers that never fall.

    Each number, less the smallest, is cut in two. The low bits stand packed;
    the high ones are a row of bits in which the number at place ``i`` sets bit
    ``high + i``. That takes about ``2 + log2(range / count)`` bits a number.
    """
    n, least = len(numbers), int(numbers[0]) if len(numbers) else 0
    above = numbers.astype(np.int64).view(np.uint64) - np.array([least], np.int64).view(np.uint64)
    low = max((int(above[-1]) // n).bit_length() - 1, 0) if n else 0
    ones = (above >> np.uint64(low)).astype(np.int64) + np.arange(n)
    high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
    high[ones] = 1
    high = np.packbits(high, bitorder="little").tobytes()
    return struct.pack(CODE, n, low, len(high), least) + ones[::SAMPLE].astype("<u4").tobytes() + _pack(above, low) + high


class Rising:
    """Numbers read from an Elias-Fano code, one at a time or all at once."""

    def __init__(self, data: np.ndarray, at: int = 0):
        self.count, self.low, high, self.least = struct.unpack(CODE, data[at:at + struct.calcsize(CODE)].tobytes())
        places = at + struct.calcsize(CODE)
        packed = places + 4 * -(-self.count // SAMPLE)
        start = packed + -(-self.count * self.low // 8)
        self.end = start + high
        self.samples, self.packed, self.high = data[places:packed].view("<u4"), data[packed:start], data[start:self.end]

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, i: int) -> int:
        """The number at place ``i``: its high bit is searched from the last noted place."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        before, at = i % SAMPLE, int(self.samples[i // SAMPLE])
        byte, skip = divmod(at, 8)
        while True:
            ones = np.flatnonzero(np.unpackbits(self.high[byte:byte + SAMPLE // 2], bitorder="little")[skip:])
            if before < len(ones):
                high = 8 * byte + skip + int(ones[before]) - i
                break
            before, byte, skip = before - len(ones), byte + SAMPLE // 2, 0
        first, last = i * self.low, (i + 1) * self.low
        own = int.from_bytes(self.packed[first // 8:-(-last // 8)].tobytes(), "little") >> first % 8
        return self.least + (high << self.low | own & (1 << self.low) - 1)

    def all(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        value = (ones - np.arange(self.count)).astype(np.uint64) << np.uint64(self.low)
        bits = np.unpackbits(self.packed, bitorder="little", count=self.count * self.low).reshape(self.count, self.low)
        for k in range(self.low):
            value |= bits[:, k].astype(np.uint64) << np.uint64(k)
        return (value + np.array([self.least], np.int64).view(np.uint64)).view(np.int64)


def encode_file(part: int, block: int, documents: list[int | None], sizes: list[int], ids: bytes, width: int) -> bytes:
    """A file of documents in order, those without an id first; ``ids`` are unsigned 32-bit numbers, kept in ``width`` bytes."""
    known = np.array([d for d in documents if d is not None], np.int64)
    head = struct.pack(HEADER, MAGIC, part, block, len(documents), len(documents) - len(known), len(ids) // 4, width)
    tokens = np.frombuffer(ids, "<u4").astype(f"<u{width}").tobytes()
    return b"".join([head, encode_rising(np.cumsum(sizes, dtype=np.int64)), encode_rising(known), tokens])


class TokenFile:
    """One file of token ids, given as bytes or as a memory map of unsigned bytes."""

    def __init__(self, data: bytes | np.ndarray):
        data = np.frombuffer(data, np.uint8) if isinstance(data, bytes) else data
        magic, self.part, self.block, self.count, self.nameless, size, width = struct.unpack(HEADER, data[:struct.calcsize(HEADER)].tobytes())
        if magic != MAGIC:
            raise ValueError("not a file of token ids")
        self.ends = Rising(data, struct.calcsize(HEADER))
        self.documents = Rising(data, self.ends.end)
        start = self.documents.end
        self.ids = data[start:start + size * width].view(f"<u{width}")

    def __len__(self) -> int:
        return self.count

    def document(self, i: int) -> int | None:
        """The id of the document at place ``i``."""
        return self.documents[i - self.nameless] if i >= self.nameless else None

    def tokens(self, i: int) -> np.ndarray:
        """The token ids of the document at place ``i``."""
        return self.ids[self.ends[i - 1] if i else 0:self.ends[i]]


class ChunkIds(dict):
    """Token ids of the runs of text between white space, for tokenizers that drop white space, as little-endian bytes.

    Runs and the words in them share one memory. When it holds ``most`` entries
    it becomes the older one, from which those that are met again return.
    """

    #: White space to Python, but text to the tokenizer.
    ODD = ("\x1c", "\x1d", "\x1e", "\x1f")

    def __init__(self, tokenizer_json: str, most: int = 400_000):
        super().__init__()
        self.words, self.most, self.older = WordIds(tokenizer_json, 1), most, {}

    def __missing__(self, chunk: str) -> bytes:
        ids = self.older.get(chunk)
        if ids is None:
            words = [chunk] if chunk.isascii() and chunk.isalpha() else self.words.split(chunk)
            ids = self.words[chunk] if words == [chunk] else b"".join(map(self.__getitem__, words))
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        if len(chunk) <= 64:
            self[chunk] = ids
        return ids

    def ids(self, text: str) -> bytes:
        if any(s in text for s in (*self.words.special, *self.ODD)):
            return self.words.ids(text)
        plain = text.lower() if text.isascii() else self.words.normalize(text)
        return b"".join(map(self.__getitem__, plain.split()))


@lru_cache(maxsize=1)
def _chunk_ids(tokenizer_json: str) -> ChunkIds:
    """One memory for each worker process, kept from task to task."""
    return ChunkIds(tokenizer_json)


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = 1, file_ids: int = 16_000_000,
                      id_column: str = "doc_id", text: str = "text") -> None:
    """Write the token ids of every document, each followed by ``end_id``, to files in the new folder ``path``.

    Documents stand in the order of their whole-number ids, over all files;
    those without an id come first, and rows that share an id are documents of
    their own, in the order of their texts. Null and empty texts are one
    ``end_id``. A file is closed at ``file_ids`` ids, so only a longer document
    makes a larger one. Other columns are not read; an empty table gives no
    files with data. Ids take two bytes each if the vocabulary allows it.
    Spark's text writer commits the files, so a repeated task leaves no second
    copy; it adds a line break to each, which readers skip.
    """
    model = Path(tokenizer).read_text(encoding="utf-8")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    width = 2 if max(WordIds(model).tokenizer.get_vocab_size() - 1, end_id) < 2**16 else 4

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end, part, block = _chunk_ids(shared.value), end_id.to_bytes(4, "little"), TaskContext.get().partitionId(), 0
        documents: list[int | None] = []
        sizes: list[int] = []
        parts: list[bytes] = []
        size = 0

        def file() -> pa.RecordBatch:
            whole = encode_file(part, block, documents, sizes, b"".join(parts), width)
            return pa.RecordBatch.from_arrays([pa.array([whole], pa.binary())], names=["file"])

        for batch in text_batches(batches, "text"):
            for document, t in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                ids = words.ids(t or "") + end
                documents.append(document), sizes.append(len(ids) // 4), parts.append(ids)
                size += len(ids) // 4
                if size >= file_ids:
                    yield file()
                    block, size = block + 1, 0
                    documents.clear(), sizes.clear(), parts.clear()
        if documents:
            yield file()

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))
    rows.repartitionByRange("id").sortWithinPartitions("id", "text").mapInArrow(run, "file binary").select(
        F.col("file").cast("string")).write.option("maxRecordsPerFile", 1).text(path)


def read_token_files(spark: SparkSession, path: str, id_column: str = "doc_id") -> DataFrame:
    """``id, start`` (token ids of all documents before it) and ``ids`` (unsigned 32-bit, little-endian) of every document.

    Every file counts its own ids; one sum for each file, taken from its head,
    gives the documents their place in the corpus.
    """
    files = spark.read.format("binaryFile").load(path).filter("length > 0")

    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [struct.unpack(HEADER, h) for h in batch.column("head").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([h[k] for h in found], pa.int64()) for k in (1, 2, 5)],
                                             names=["part", "block", "size"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                file = TokenFile(batch.column("content")[i].as_py())
                ends = file.ends.all()
                names = pa.array([None] * file.nameless + file.documents.all().tolist(), pa.int64())
                first, before = 0, 0
                while first < len(file):
                    last = max(first + 1, int(np.searchsorted(ends, before + 1_000_000, side="right")))
                    bounds = np.append(before, ends[first:last])
                    data = file.ids[before:ends[last - 1]].astype("<u4").tobytes()
                    ids = pa.LargeBinaryArray.from_buffers(pa.large_binary(), last - first, [
                        None, pa.py_buffer((4 * (bounds - before)).astype(np.int64)), pa.py_buffer(data)]).cast(pa.binary())
                    same = [pa.array(np.full(last - first, v, np.int64)) for v in (file.part, file.block)]
                    yield pa.RecordBatch.from_arrays([*same, names.slice(first, last - first), pa.array(bounds[:-1]), ids],
                                                     names=["part", "block", id_column, "start", "ids"])
                    first, before = last, int(ends[last - 1])

    sizes = files.select(F.substring("content", 1, struct.calcsize(HEADER)).alias("head")).mapInArrow(heads, "part long, block long, size long")
    # One row for each file, however many documents it holds: small enough for one task and for every task.
    earlier = Window.orderBy("part", "block").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("part", "block", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    found = files.select("content").mapInArrow(run, f"part long, block long, `{id_column}` long, start long, ids binary")
    return found.join(F.broadcast(before), ["part", "block"]).select(
        id_column, (F.col("start") + F.col("before")).alias("start"), "ids")
