"""Token files: one wavelet matrix a shard, which reads, counts and finds tokens without unpacking.

A shard holds whole documents in id order.  Bit plane k has the k-th highest
bit of every token, in an order that puts tokens with a 0 first at each
plane; counts of ones before every 512th bit make rank and select quick.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vatio.llm import text as T
from vatio.llm.tokens import encoder, shared_tokenizer, tokenizer_path, with_end
from vatio.session import scratch_dir

MAGIC = b"WAVE1\0\0\0"
BLOCK = 512
SHARD_TOKENS = 1_000_000
SHARD_SCHEMA = "part int, shard int, n_tokens long, data binary"


class WaveletMatrix:
    """Tokens below ``2**bits`` as bit planes with rank support."""

    def __init__(self, n: int, planes: list[np.ndarray]):
        self.n, self.planes = n, planes
        self.ones, self.zeros = [], []
        for plane in planes:
            per = np.bitwise_count(np.resize(np.append(plane, np.zeros(-len(plane) % (BLOCK // 8), np.uint8)),
                                             (-(-len(plane) // (BLOCK // 8)), BLOCK // 8))).sum(1, dtype=np.int64)
            self.ones.append(np.concatenate([[0], np.cumsum(per)]))
            self.zeros.append(n - int(self.ones[-1][-1]))

    @classmethod
    def of(cls, tokens: np.ndarray, bits: int) -> WaveletMatrix:
        planes = []
        for k in range(bits - 1, -1, -1):
            bit = (tokens >> k & 1).astype(bool)
            planes.append(np.packbits(bit))
            tokens = np.concatenate([tokens[~bit], tokens[bit]])
        return cls(len(tokens), planes)

    def tokens(self) -> np.ndarray:
        """All tokens in order: the planes' reorderings undone from the lowest plane up."""
        values = np.zeros(self.n, np.int32)
        for k, plane in enumerate(reversed(self.planes)):
            bit = np.unpackbits(plane, count=self.n).view(bool)
            zeros = self.n - int(np.count_nonzero(bit))
            out = np.empty_like(values)
            out[~bit] = values[:zeros]
            out[bit] = values[zeros:] | (1 << k)
            values = out
        return values

    def _rank(self, level: int, i: int) -> int:
        """Ones before position i of a plane."""
        block = i // BLOCK
        part = np.unpackbits(self.planes[level][block * BLOCK // 8:-(-i // 8)], count=i - block * BLOCK)
        return int(self.ones[level][block]) + int(part.sum())

    def access(self, i: int) -> int:
        """Token at position i."""
        value = 0
        for level, plane in enumerate(self.planes):
            bit = int(plane[i // 8]) >> (7 - i % 8) & 1
            value = value << 1 | bit
            i = self.zeros[level] + self._rank(level, i) if bit else i - self._rank(level, i)
        return value

    def rank(self, token: int, i: int) -> int:
        """How often the token occurs before position i."""
        start = 0
        for level in range(len(self.planes)):
            a, b = self._rank(level, start), self._rank(level, i)
            if token >> (len(self.planes) - 1 - level) & 1:
                start, i = self.zeros[level] + a, self.zeros[level] + b
            else:
                start, i = start - a, i - b
        return i - start

    def select(self, token: int, k: int) -> int:
        """Position of the token's k-th occurrence, from 0; -1 if there are fewer."""
        if k >= self.rank(token, self.n):
            return -1
        low, high = 0, self.n
        while low < high:
            middle = (low + high) // 2
            low, high = (middle + 1, high) if self.rank(token, middle + 1) <= k else (low, middle)
        return low


def write_shard(doc_ids: np.ndarray, offsets: np.ndarray, tokens: np.ndarray) -> bytes:
    """A shard file's bytes: header, document ids, their token offsets, bit planes."""
    bits = max(1, int(tokens.max(initial=0)).bit_length())
    matrix = WaveletMatrix.of(tokens, bits)
    head = struct.pack("<8sqqq", MAGIC, len(doc_ids), len(tokens), bits)
    return b"".join([head, doc_ids.astype("<i8").tobytes(), offsets.astype("<i8").tobytes(),
                     *(p.tobytes() for p in matrix.planes)])


def read_shard(data: bytes) -> tuple[np.ndarray, np.ndarray, WaveletMatrix]:
    """(document ids, token offsets, wavelet matrix) of a shard file."""
    magic, n_docs, n_tokens, bits = struct.unpack_from("<8sqqq", data)
    if magic != MAGIC:
        raise ValueError("not a token shard")
    at = struct.calcsize("<8sqqq")
    ids, offsets = (np.frombuffer(data, "<i8", n, at + skip) for n, skip in ((n_docs, 0), (n_docs + 1, 8 * n_docs)))
    at, width = at + 8 * (2 * n_docs + 1), -(-n_tokens // 8)
    return ids, offsets, WaveletMatrix(n_tokens, [np.frombuffer(data, np.uint8, width, at + k * width) for k in range(bits)])


def write_token_shards(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                       shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode every whole text and write the shards, in ascending document order, as a Parquet table.

    Null texts are empty and give the end id alone; a null doc_id comes first
    and is stored as the least long.  Rows that repeat a doc_id follow each
    other.  A shard takes whole documents until it has ``shard_tokens``.
    """
    vocabulary = shared_tokenizer(docs.sparkSession.sparkContext, tokenizer)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, held, size = TaskContext.get().partitionId(), 0, [], 0

        def packed():
            ids = np.concatenate([h[0] for h in held])
            lengths = np.concatenate([np.diff(h[2]) for h in held])
            tokens = np.concatenate([h[1] for h in held])
            data = write_shard(ids, np.concatenate([[0], np.cumsum(lengths)]), tokens)
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([len(tokens)], pa.int64()),
                 pa.array([data], pa.binary())], ["part", "shard", "n_tokens", "data"])

        for batch in batches:
            doc_ids = batch.column("doc_id").fill_null(-2**63).to_numpy()
            for row, data, offsets in T.text_slices(batch.column("text"), shard_tokens):
                ids, at = with_end(*encoder(vocabulary).encode(data, offsets), end_id)
                held.append((doc_ids[row:row + len(offsets) - 1], ids, at))
                size += len(ids)
                if size >= shard_tokens:
                    yield packed()
                    number, held, size = number + 1, [], 0
        if held:
            yield packed()

    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (docs.select("doc_id", "text").repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(shards, SHARD_SCHEMA).write.parquet(path))


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """The shards with ``first_token``: how many tokens all shards before have."""
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier(Window.orderBy("part"))), F.lit(0)).alias("_part_start"))
    places = shards.select("part", "shard", "n_tokens").join(parts, "part").select(
        "part", "shard", (F.col("_part_start") + F.coalesce(
            F.sum("n_tokens").over(earlier(Window.partitionBy("part").orderBy("shard"))), F.lit(0))).alias("first_token"))
    return shards.join(places, ["part", "shard"])


def document_digests(shards: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, from the tokens that the shards hold."""
    def digests(batches):
        for batch in batches:
            for data, first in zip(batch.column("data"), batch.column("first_token").to_pylist()):
                ids, offsets, matrix = read_shard(data.as_buffer())
                raw, at = memoryview(matrix.tokens().astype("<u4").tobytes()), (offsets * 4).tolist()
                crc = [zlib.crc32(raw[a:b]) for a, b in zip(at, at[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), pa.array(first + offsets[:-1]), pa.array(np.diff(offsets)), pa.array(crc, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    return shards.select("first_token", "data").mapInArrow(digests, "doc_id long, start long, n_tokens long, ids_crc32 long")


def documents_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token shards and list each document as read back from them."""
    path = scratch_dir(spark, "token-shards")
    write_token_shards(spark.read.parquet(f"{sf_dir}/documents.parquet"), path, tokenizer_path("word_bpe_49k.json"), end_id=1)
    return document_digests(read_token_shards(spark, path))
