"""Writes documents as token ids in seekable compressed files, and reads them back.

A file is a row of independent zstandard frames, one per document, so a reader
decompresses only the documents asked for. After them come two skippable frames,
which every zstandard decoder passes over: the document ids with the number of
tokens of each, and the seek table of the public seekable format (compressed
size, plain size and checksum of every frame), which ends the file.

Files are written by tasks under names of their own and count only if the table
that ``write_token_files`` returns lists them, so a task that is lost or runs
twice leaves nothing that a reader would see.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobtrail.llm.hashing import find_words, split_closing_marks, text_bytes, text_slices, word_hashes
from jobtrail.llm.tables import id_order, read_table
from jobtrail.session import materialize, new_run_dir

SKIPPABLE, SEEK_TABLE = 0x184D2A50, 0x184D2A5E
SEEK_MAGIC = 0x8F92EAB1
CHECKSUMS = 0x80
DOCUMENT = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
FRAME = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("check", "<u4")])
_TOKENIZERS: dict[str, WordIds] = {}


def load_tokenizer(path: str) -> WordIds:
    """The tokenizer of a file, loaded once per process with the words it has met."""
    if path not in _TOKENIZERS:
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _TOKENIZERS[path] = WordIds(Tokenizer.from_file(path))
    return _TOKENIZERS[path]


class WordIds:
    """Token ids of the words met so far by this process, found by hash.

    For tokenizers that never join text across white space, nor a closing mark
    with the ASCII letter before it. A full memory is emptied, so it stays bounded.
    """

    def __init__(self, tokenizer, max_words: int = 2_000_000):
        self.tokenizer, self.max_words = tokenizer, max_words
        upper, lower = (self.encode([text])[0] for text in ("ABC XYZ", "abc xyz"))
        self.fold_case = bool(np.array_equal(upper, lower))
        self.forget()

    def forget(self) -> None:
        self.hashes, self.starts, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.uint32)

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # An encoding is far larger than its ids, so few are held at a time.
        parts = (self.tokenizer.encode_batch_fast(words[k:k + 5_000], add_special_tokens=False) for k in range(0, len(words), 5_000))
        ids = [encoding.ids for part in parts for encoding in part]
        sizes = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
        return np.fromiter(chain.from_iterable(ids), dtype=np.uint32, count=int(sizes.sum())), sizes

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Adds words whose hashes are new and sorted."""
        ids, sizes = self.encode(words)
        at = np.searchsorted(self.hashes, hashes)
        self.starts = np.insert(self.starts, at, len(self.pool) + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, at, sizes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.pool = np.concatenate([self.pool, ids])

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of many texts in a row, and the number of ids of each."""
        data, offsets = text_bytes(texts)
        starts, ends, _ = find_words(data, offsets)
        starts, ends = split_closing_marks(data, starts, ends)
        counts = np.diff(np.searchsorted(starts, offsets))
        distinct, first, word = np.unique(
            word_hashes(data, starts, ends, self.fold_case), return_index=True, return_inverse=True)
        if len(self.hashes) + len(distinct) > self.max_words:
            self.forget()
        new = np.ones(len(distinct), dtype=bool)
        if len(self.hashes):
            at = np.minimum(np.searchsorted(self.hashes, distinct), len(self.hashes) - 1)
            new = self.hashes[at] != distinct
        plain, unseen = data.tobytes(), first[new]
        self.learn(distinct[new], [
            plain[s:e].decode() for s, e in zip(starts[unseen].tolist(), ends[unseen].tolist(), strict=True)])
        known = np.searchsorted(self.hashes, distinct)[word]
        n_ids = self.sizes[known]
        ends_at = np.concatenate([[0], np.cumsum(n_ids)])
        places = np.arange(ends_at[-1]) + np.repeat(self.starts[known] - ends_at[:-1], n_ids)
        last = np.cumsum(counts)
        return self.pool[places], ends_at[last] - ends_at[last - counts]


def tokenize(
    docs: DataFrame, tokenizer_path: str, end_id: int, by_word: bool, width: int = 4,
    id_col: str = "doc_id", text_col: str = "text", order: Column | None = None,
) -> DataFrame:
    """Rows (doc_id, n_tokens, tokens) by ascending ``order``; without one, by doc_id, null last.

    The ids are little-endian integers of ``width`` bytes. Special tokens are not
    added; ``end_id`` closes every document. A null text is an empty one.
    ``by_word`` is quicker and right for tokenizers that drop white space. Texts are
    sorted before they are encoded, as finding the ranges reads the rows once more.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = load_tokenizer(tokenizer_path)
        for batch in batches:
            for low, high in text_slices(batch.column(1)):
                texts = batch.column(1)[low:high]
                ids, counts = words.encode_texts(texts) if by_word else words.encode(pc.fill_null(texts, "").to_pylist())
                closed = np.insert(ids, np.cumsum(counts), end_id).astype(f"<u{width}")
                cuts = np.cumsum(counts + 1)
                offsets = np.concatenate([[0], cuts]) * width
                packed = pa.Array.from_buffers(
                    pa.binary(), high - low, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(closed)])
                yield pa.record_batch(
                    [batch.column(0)[low:high], pa.array(counts + 1, pa.int64()), packed], names=["doc_id", "n_tokens", "tokens"])

    order = id_order(id_col) if order is None else order
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"), order.alias("order"))
    ordered = rows.repartitionByRange("order").sortWithinPartitions("order", "text").select("doc_id", "text")
    return ordered.mapInArrow(encode, "doc_id bigint, n_tokens bigint, tokens binary")


def open_folder(url: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a shared folder, given as a URL or an absolute path."""
    return fs.FileSystem.from_uri(url if "://" in url or url.startswith("file:") else f"file://{url}")


def skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


class TokenFileWriter:
    """Writes one file, frame by frame; ``close`` adds the index and the seek table."""

    def __init__(self, stream, width: int):
        self.stream, self.width = stream, width
        self.packer = zstandard.ZstdCompressor(level=1, write_content_size=True)
        self.frames: list[tuple[int, int, int]] = []
        self.documents: list[tuple[int, bool, int]] = []

    def add(self, doc_id: int | None, tokens: bytes) -> None:
        packed = self.packer.compress(tokens)
        self.stream.write(packed)
        self.frames.append((len(packed), len(tokens), xxhash.xxh64_intdigest(tokens) & 0xFFFFFFFF))
        self.documents.append((doc_id or 0, doc_id is not None, len(tokens) // self.width))

    def close(self) -> None:
        index = struct.pack("<I", self.width) + np.array(self.documents, dtype=DOCUMENT).tobytes()
        index = skippable_frame(SKIPPABLE, index)
        frames = np.array([*self.frames, (len(index), 0, 0)], dtype=FRAME).tobytes()
        footer = struct.pack("<IBI", len(self.frames) + 1, CHECKSUMS, SEEK_MAGIC)
        self.stream.write(index + skippable_frame(SEEK_TABLE, frames + footer))


class TokenFile:
    """Random access to the documents of one file, which needs only its end and their frames."""

    def __init__(self, stream):
        self.stream, size = stream, stream.size()
        n_frames, flags, magic = struct.unpack("<IBI", stream.read_at(9, size - 9))
        if magic != SEEK_MAGIC or not flags & CHECKSUMS:
            raise ValueError("not a seekable file with checksums")
        table = stream.read_at(n_frames * FRAME.itemsize, size - 9 - n_frames * FRAME.itemsize)
        self.frames = np.frombuffer(table, dtype=FRAME)
        self.starts = np.cumsum(self.frames["packed"], dtype=np.int64) - self.frames["packed"]
        index = stream.read_at(int(self.frames["packed"][-1]), int(self.starts[-1]))
        (self.width,) = struct.unpack("<I", index[8:12])
        self.documents = np.frombuffer(index[12:], dtype=DOCUMENT)
        self.unpacker = zstandard.ZstdDecompressor()

    def __len__(self) -> int:
        return len(self.documents)

    def unpack(self, at: int, packed: bytes) -> np.ndarray:
        """The ids of document ``at`` from the bytes of its frame."""
        tokens = self.unpacker.decompress(packed)
        if xxhash.xxh64_intdigest(tokens) & 0xFFFFFFFF != self.frames["check"][at]:
            raise ValueError(f"checksum of document {at} differs")
        return np.frombuffer(tokens, dtype=f"<u{self.width}")

    def read(self, at: int) -> np.ndarray:
        return self.unpack(at, self.stream.read_at(int(self.frames["packed"][at]), int(self.starts[at])))

    def read_all(self, block_bytes: int = 8 << 20) -> Iterator[np.ndarray]:
        """All documents in order, from reads of about ``block_bytes``."""
        at = 0
        while at < len(self):
            upto = max(at + 1, int(np.searchsorted(self.starts[:len(self)], self.starts[at] + block_bytes)))
            end = int(self.starts[upto])
            block = self.stream.read_at(end - int(self.starts[at]), int(self.starts[at]))
            for k in range(at, upto):
                low = int(self.starts[k] - self.starts[at])
                yield self.unpack(k, block[low:low + int(self.frames["packed"][k])])
            at = upto


def write_token_files(tokens: DataFrame, folder: str, width: int = 4) -> DataFrame:
    """Writes the rows of ``tokenize``, a file for each partition; one row per file.

    The result is (path, place, n_documents, n_tokens, start), where place is the
    number of the partition, so that files keep the order of the rows, and start is
    the number of tokens in the files before it. It is written to the shared
    folder, and a file that it doesn't list isn't part of the output.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        name = f"{path}/{uuid.uuid4().hex}.zst"
        stream = writer = None
        for batch in batches:
            for doc_id, packed in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if writer is None:
                    system.create_dir(path, recursive=True)
                    stream = system.open_output_stream(name, compression=None)
                    writer = TokenFileWriter(stream, width)
                writer.add(doc_id, packed.as_py())
        if writer is not None:
            writer.close()
            stream.close()
            totals = [sum(d[2] for d in writer.documents)]
            yield pa.record_batch(
                [[name], pa.array([TaskContext.get().partitionId()]), pa.array([len(writer.documents)]), pa.array(totals)],
                names=["path", "place", "n_documents", "n_tokens"])

    written = materialize(tokens.select("doc_id", "tokens").mapInArrow(
        write, "path string, place bigint, n_documents bigint, n_tokens bigint"), "token-files")
    # One row per file, so this window stays small.
    earlier = Window.partitionBy(F.lit(0)).orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return written.withColumn("start", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """The documents of the listed files: doc_id, start, n_tokens and the ids' checksum.

    ``start`` counts the tokens of all documents before this one, and
    ``ids_crc32`` is the CRC-32 of the ids as little-endian 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = open_folder(folder)
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                with system.open_input_file(path) as stream:
                    file = TokenFile(stream)
                    checks = [zlib.crc32(ids.astype("<u4")) for ids in file.read_all()]
                sizes = file.documents["n_tokens"].astype(np.int64)
                yield pa.record_batch([
                    pa.array(file.documents["doc_id"], mask=~file.documents["has_id"]),
                    pa.array(start + np.cumsum(sizes) - sizes), pa.array(sizes), pa.array(checks, pa.int64()),
                ], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    # The list is short but its files are large: a task for each.
    spread = files.select("path", "start").repartition(max(1, files.count()), "path")
    return spread.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def export_tokens(
    docs: DataFrame, tokenizer_path: str, end_id: int, by_word: bool = False, width: int = 4, folder: str | None = None,
    order: Column | None = None,
) -> DataFrame:
    """Tokenizes documents, writes their files to ``folder`` and reads them back.

    Documents are written by ascending ``order``, or else by doc_id. Without a
    folder, a new one below the session's shared folder is used.
    """
    folder = folder or new_run_dir(docs.sparkSession, "tokens")
    files = write_token_files(tokenize(docs, tokenizer_path, end_id, by_word, width, order=order), folder, width)
    return read_token_files(files, folder)


def token_output(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """All documents as files of token ids, read back.

    The default tokenizer drops white space, and its ids fit in two bytes.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return export_tokens(read_table(spark, data_dir, "documents"), path, end_id=1, by_word=True, width=2)
