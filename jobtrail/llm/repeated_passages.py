"""Removes passages that an earlier document has already, found with suffix arrays.

A passage is any 50 bytes in a row. Equal passages must meet in one place without
sending every suffix there. So each passage is assigned to its anchor, the 16 bytes
in it with the least hash, and neighbouring passages of one anchor travel as one
segment. Segments are dealt out by anchor. Where segments of an anchor differ, the
suffix array of their different texts brings equal passages together; segments that
are all alike need no order. The smallest document of each passage keeps it.

An anchor may stand in a large part of all documents, for example in a common line.
No task holds all of its segments: their passages are compared a few at a time, which
settles all but the smallest document of each, and what is left is dealt out by passage.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter, methodcaller

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobtrail.llm.hashing import mix64, prefix_hashes, range_hashes, text_bytes, text_slices
from jobtrail.llm.suffix_array import suffix_array
from jobtrail.llm.tables import id_order, read_table, row_key
from jobtrail.session import materialize

ANCHOR = 16
BUCKET_BYTES = 8 << 20
# Segments of so much text are packed at a time. Larger packs compress better.
DEALT_BYTES = 2 << 20
# An ordinary bucket has about half as many segments.
MAX_SEGMENTS = 1 << 20
SEGMENTS_AT_ONCE = 20_000
# So many places of an anchor in a passage are looked at together.
OFFSETS = 8
FOUND = ["row", "range", "passage", "id", "start"]
SEGMENT = np.dtype([("id", "<i8"), ("row", "<i8"), ("start", "<u4"), ("before", "u1"), ("passages", "u1")])


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` values in a row, from minima over powers of two."""
    reach = 1
    while reach * 2 <= width:
        values, reach = np.minimum(values[:-reach], values[reach:]), reach * 2
    rest = width - reach
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def find_segments(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Segments of texts: row, first passage, number of passages, anchor and its hash.

    The place of an anchor fills the lower bits, so that of equal hashes the first counts.
    """
    none = np.zeros(0, np.int64)
    if len(data) < size:
        return none, none, none, none, none
    at = np.arange(len(data) - ANCHOR + 1)
    hashes = range_hashes(prefix_hashes(data, False), at, at + ANCHOR)
    low = np.uint64(max(1, int(len(data)).bit_length()))
    keys = hashes >> low << low | at.astype(np.uint64)
    anchors = (sliding_minimum(keys, size - ANCHOR + 1) & ((np.uint64(1) << low) - np.uint64(1))).astype(np.int64)
    lengths = np.diff(offsets)
    passages = np.maximum(lengths - size + 1, 0)
    row = np.repeat(np.arange(len(lengths)), passages)
    start = np.arange(len(row)) + np.repeat(offsets[:-1] - (np.cumsum(passages) - passages), passages)
    if not len(start):
        return none, none, none, none, none
    anchor = anchors[start]
    new = np.append(True, (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1]))
    first = np.flatnonzero(new)
    return row[first], start[first], np.diff(np.append(first, len(start))), anchor[first], hashes[anchor[first]]


def gather(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The bytes of many ranges, one after the other."""
    ends = np.cumsum(sizes)
    return data[np.arange(int(sizes.sum())) + np.repeat(starts - (ends - sizes), sizes)]


def deal_segments(rows: DataFrame, n_buckets: int, size: int) -> DataFrame:
    """Segments of documents (id, row, text), packed as (bucket, segments, bytes)."""

    def pack(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        data, buckets, starts, segments = map(np.concatenate, zip(*held, strict=True))
        order = np.argsort(buckets, kind="stable")
        bounds = np.searchsorted(buckets[order], np.arange(n_buckets + 1))
        compress, out = zstandard.ZstdCompressor(level=3).compress, []
        for bucket in np.flatnonzero(np.diff(bounds)):
            own = order[bounds[bucket]:bounds[bucket + 1]]
            # Columns one after the other compress better than rows.
            columns = b"".join(np.ascontiguousarray(segments[name][own]).tobytes() for name in SEGMENT.names)
            text = gather(data, starts[own], segments["passages"][own].astype(np.int64) + size - 1)
            out.append((int(bucket), len(own), compress(columns), compress(text.tobytes())))
        return pa.record_batch([list(c) for c in zip(*out, strict=True)] if out else [[], [], [], []], schema=pa.schema(
            [("bucket", pa.int64()), ("n", pa.int64()), ("segments", pa.binary()), ("text", pa.binary())]))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_held = [], 0
        for batch in batches:
            ids, keys = (batch.column(k).to_numpy() for k in range(2))
            for low, high in text_slices(batch.column(2)):
                data, offsets = text_bytes(batch.column(2)[low:high])
                row, start, passages, anchor, hashes = find_segments(data, offsets, size)
                segments = np.zeros(len(row), SEGMENT)
                segments["id"], segments["row"] = ids[low + row], keys[low + row]
                segments["start"], segments["passages"] = start - offsets[row], passages
                segments["before"] = anchor - start
                held.append((data.copy(), (hashes.astype(np.uint64) % np.uint64(n_buckets)).astype(np.int64), start + n_held, segments))
                n_held += len(data)
                if n_held >= DEALT_BYTES:
                    yield pack(held)
                    held, n_held = [], 0
        if held:
            yield pack(held)

    return rows.select("id", "row", "text").mapInArrow(deal, "bucket bigint, n bigint, segments binary, text binary")


def repeats(keys: np.ndarray) -> np.ndarray:
    """Which values occur more than once."""
    _, group, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[group] > 1


def earliest_documents(texts: list[bytes], first_ids: list[int], size: int) -> list[np.ndarray]:
    """For every passage of different texts: the smallest id among the texts that have it."""
    whole, starts = [], []
    for text in texts:
        starts.append(len(whole))
        whole += [byte + 2 for byte in text]
        whole.append(1)
    whole.append(0)
    owner = {start + k: (n, k) for n, (start, text) in enumerate(zip(starts, texts, strict=True)) for k in range(len(text) - size + 1)}
    least = [np.full(len(text) - size + 1, first, np.int64) for text, first in zip(texts, first_ids, strict=True)]
    run, before = [], None
    for suffix in [*suffix_array(whole), -1]:
        place = owner.get(suffix)
        if place is None and suffix >= 0:
            continue
        passage = texts[place[0]][place[1]:place[1] + size] if place else None
        if passage != before:
            if len(run) > 1:
                smallest = min(first_ids[n] for n, _ in run)
                for n, k in run:
                    least[n][k] = smallest
            run, before = [], passage
        run.append(place)
    return least


def digests(texts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of bytes."""
    n = -(-texts.shape[1] // 8)
    padded = np.zeros((len(texts), n * 8), np.uint8)
    padded[:, :texts.shape[1]] = texts
    return mix64((padded.view("<u8") * mix64(np.arange(1, n + 1, dtype=np.uint64))).sum(axis=1))


def windows(data: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` bytes from each start, one row each."""
    return np.lib.stride_tricks.sliding_window_view(data, n)[starts] if len(starts) else np.zeros((0, n), np.uint8)


def places(segments: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the text of each segment starts, and its length."""
    sizes = segments["passages"].astype(np.int64) + size - 1
    return np.cumsum(sizes) - sizes, sizes


def anchor_digests(segments: np.ndarray, data: np.ndarray, size: int) -> np.ndarray:
    return digests(windows(data, places(segments, size)[0] + segments["before"], ANCHOR))


def pick(segments: np.ndarray, data: np.ndarray, size: int, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Some of the segments, with their text."""
    starts, sizes = places(segments, size)
    return segments[which], gather(data, starts[which], sizes[which])


def range_rows(rows: np.ndarray, ranges: np.ndarray) -> pa.RecordBatch:
    """Removed ranges, one row each. Those of a document stand together, which takes less space."""
    order = np.argsort(rows, kind="stable")
    none = pa.nulls(len(rows), pa.int64())
    return pa.record_batch([pa.array(rows[order]), pa.array(ranges[order]), pa.nulls(len(rows), pa.binary()), none, none], names=FOUND)


def settle_passages(segments: np.ndarray, data: np.ndarray, size: int) -> Iterator[pa.RecordBatch]:
    """Ranges of passages that a smaller document has among some segments, and all other passages as open."""
    all_starts, _ = places(segments, size)
    for low in range(0, len(segments), SEGMENTS_AT_ONCE):
        own, starts = segments[low:low + SEGMENTS_AT_ONCE], all_starts[low:low + SEGMENTS_AT_ONCE]
        counts = own["passages"].astype(np.int64)
        segment = np.repeat(np.arange(len(own)), counts)
        k = np.arange(len(segment)) - np.repeat(np.cumsum(counts) - counts, counts)
        texts, ids = windows(data, starts[segment] + k, size), own["id"][segment]
        rows, start = own["row"][segment], own["start"][segment].astype(np.int64) + k
        hashes = digests(texts)
        order = np.lexsort((ids, hashes))
        new = np.append(True, np.diff(hashes[order]) != 0)
        first = np.empty(len(order), np.int64)
        first[order] = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
        lost = (ids > ids[first]) & (texts == texts[first]).all(axis=1)
        # Neighbouring passages of a segment go as one range.
        joined = lost[1:] & lost[:-1] & (segment[1:] == segment[:-1])
        begins, ends = lost & ~np.append(False, joined), lost & ~np.append(joined, False)
        yield range_rows(rows[begins], start[begins] << 32 | start[ends] + size)
        left = ~lost
        n = int(left.sum())
        passages = pa.Array.from_buffers(pa.binary(), n, [
            None, pa.py_buffer((np.arange(n + 1) * size).astype(np.int32)), pa.py_buffer(texts[left].tobytes())])
        yield pa.record_batch(
            [pa.array(rows[left]), pa.nulls(n, pa.int64()), passages, pa.array(ids[left]), pa.array(start[left])], names=FOUND)


def frequent_anchors(anchors: np.ndarray, most: int) -> np.ndarray:
    """The most frequent anchors, as many as must go so that at most ``most`` segments stay."""
    distinct, counts = np.unique(anchors, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    left = len(anchors) - (np.cumsum(counts[order]) - counts[order])
    return distinct[order[left > most]]


def removed_in_bucket(
    segments: np.ndarray, data: np.ndarray, size: int, max_texts: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows and ranges (start and end packed in one integer) of passages that a smaller document has.

    Also the numbers of the segments that aren't judged, as their anchor has over ``max_texts`` different ones.
    """
    starts, sizes = places(segments, size)
    at = starts + segments["before"]
    digest = lambda first, n: digests(windows(data, first, n))
    kept = np.flatnonzero(repeats(digest(at, ANCHOR)))
    # A shared passage shares its anchor and all that is beside it, at least what is common to a few neighbouring offsets.
    shared = np.zeros(len(kept), bool)
    for before in range(0, size - ANCHOR + 1, OFFSETS):
        n = max(size - OFFSETS + 1, before + ANCHOR)
        first = at[kept] - before
        fits = (first >= starts[kept]) & (first + n <= starts[kept] + sizes[kept])
        shared[fits] |= repeats(digest(first[fits], n))
    kept = kept[shared]
    segments, starts, sizes, at = segments[kept], starts[kept], sizes[kept], at[kept]
    open_segments = [np.zeros(0, np.int64)]
    anchors = digest(at, ANCHOR)
    texts = [data[s:s + n].tobytes() for s, n in zip(starts.tolist(), sizes.tolist(), strict=True)]
    variants: dict[tuple[int, bytes], list[int]] = {}
    for k, key in enumerate(zip(anchors.tolist(), texts, strict=True)):
        variants.setdefault(key, []).append(k)
    groups: dict[int, list[tuple[bytes, np.ndarray]]] = {}
    for (anchor, text), members in variants.items():
        groups.setdefault(anchor, []).append((text, np.array(members)))
    rows, ranges = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for group in groups.values():
        if len(group) > max(1, max_texts):
            open_segments += [kept[members] for _, members in group]
            continue
        first_ids = [int(segments["id"][members].min()) for _, members in group]
        if len(group) == 1:
            least = [np.full(len(group[0][0]) - size + 1, first_ids[0])]
        else:
            least = earliest_documents([text for text, _ in group], first_ids, size)
        for (_, members), ids in zip(group, least, strict=True):
            cuts = [0, *(np.flatnonzero(np.diff(ids)) + 1).tolist(), len(ids)]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                later = members[segments["id"][members] > ids[a]]
                start = segments["start"][later].astype(np.int64)
                rows.append(segments["row"][later])
                ranges.append(start + a << 32 | start + b - 1 + size)
    return np.concatenate(rows), np.concatenate(ranges), np.concatenate(open_segments)


def find_repeated(packed: DataFrame, size: int, max_segments: int) -> DataFrame:
    """Removed ranges (row, range) from the segments of each bucket, which must stand together.

    A task holds about ``max_segments``. If a bucket has more, its most frequent anchors are
    settled in parts, and passages that may have a smaller document elsewhere come out as
    (row, passage, id, start).
    """

    def unpack(n: int, columns: bytes, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        unpacker = zstandard.ZstdDecompressor()
        columns, at, own = unpacker.decompress(columns), 0, np.zeros(n, SEGMENT)
        for name in SEGMENT.names:
            own[name] = np.frombuffer(columns, SEGMENT[name], n, at)
            at += n * SEGMENT[name].itemsize
        return own, np.frombuffer(unpacker.decompress(text), np.uint8)

    def solve(parts: Iterator[tuple[int, bytes, bytes]]) -> Iterator[pa.RecordBatch]:
        held, n_held, frequent = [], 0, np.zeros(0, np.uint64)
        for part in parts:
            held.append(unpack(*part))
            n_held += part[0]
            if n_held > max_segments:
                segments, data = map(np.concatenate, zip(*held, strict=True))
                anchors = anchor_digests(segments, data, size)
                others = anchors[~np.isin(anchors, frequent)]
                frequent = np.union1d(frequent, frequent_anchors(others, max_segments // 2))
                go = np.isin(anchors, frequent)
                yield from settle_passages(*pick(segments, data, size, go), size)
                held, n_held = [pick(segments, data, size, ~go)], int((~go).sum())
        segments, data = map(np.concatenate, zip(*held, strict=True))
        held.clear()
        if len(frequent):
            go = np.isin(anchor_digests(segments, data, size), frequent)
            yield from settle_passages(*pick(segments, data, size, go), size)
            segments, data = pick(segments, data, size, ~go)
        rows, ranges, unjudged = removed_in_bucket(segments, data, size, max_segments // 64)
        yield range_rows(rows, ranges)
        yield from settle_passages(*pick(segments, data, size, unjudged), size)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A batch may hold all of a task's segments, so its rows are copied one at a time.
        rows = (row for batch in batches for row in zip(*(map(methodcaller("as_py"), column) for column in batch.columns), strict=True))
        for _, bucket in groupby(rows, key=itemgetter(0)):
            yield from solve(part for _, *part in bucket)

    return packed.mapInArrow(find, "row bigint, range bigint, passage binary, id bigint, start bigint")


def cut_ranges(text: bytes, ranges: np.ndarray | None) -> tuple[bytes, int]:
    """The text without the given ranges, and the number of gaps."""
    if ranges is None or not len(ranges):
        return text, 0
    ranges = np.sort(ranges)
    starts, ends = ranges >> 32, np.maximum.accumulate(ranges & 0xFFFFFFFF)
    first = np.flatnonzero(np.append(True, starts[1:] > ends[:-1]))
    gaps = list(zip(starts[first].tolist(), ends[np.append(first[1:], len(ranges)) - 1].tolist(), strict=True))
    kept, at = [], 0
    for start, end in gaps:
        kept.append(text[at:start])
        at = end
    return b"".join([*kept, text[at:]]), len(gaps)


def remove_repeated_passages(
    docs: DataFrame, size: int = 50, id_col: str = "doc_id", text_col: str = "text", max_segments: int = MAX_SEGMENTS
) -> DataFrame:
    """One row per document: doc_id, ``kept`` (binary), n_bytes and n_spans, the number of removed ranges.

    A byte goes if it is in ``size`` bytes that also stand in a document with a
    smaller id. Texts are judged as they came, so what is removed elsewhere still
    counts. Null and short texts lose nothing. Documents without an id come after
    all others and don't take from each other, nor do rows that share an id.
    ``max_segments`` bounds what a task holds at a time and doesn't change the result.
    """
    rows = docs.select(
        F.col(id_col).alias("doc_id"), id_order(id_col).alias("id"), row_key(id_col, text_col).alias("row"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    packed = deal_segments(rows, math.ceil(total / BUCKET_BYTES) or 1, size)
    found = materialize(
        find_repeated(packed.repartition("bucket").sortWithinPartitions("bucket"), size, max_segments), "repeated-passages")
    # Each part of a frequent anchor's segments left one document per passage, so these groups are small.
    least = F.min("id").over(Window.partitionBy("passage"))
    later = found.where("passage is not null").withColumn("least", least).where("id > least").select(
        "row", (F.shiftleft("start", 32) + F.col("start") + size).alias("range"))
    removed = found.where("passage is null").select("row", "range").union(later).groupBy("row").agg(F.collect_list("range").alias("ranges"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, ranges = batch.column(1), batch.column(2)
            out = [cut_ranges(t.as_py().encode(), r.values.to_numpy() if r.is_valid else None) for t, r in zip(texts, ranges, strict=True)]
            yield pa.record_batch([
                batch.column(0), pa.array([kept for kept, _ in out], pa.binary()),
                pa.array([len(t.as_py().encode()) for t in texts], pa.int64()), pa.array([n for _, n in out], pa.int64()),
            ], names=["doc_id", "kept", "n_bytes", "n_spans"])

    return rows.join(removed, "row", "left").select(F.col("doc_id").cast("bigint"), "text", "ranges").mapInArrow(
        cut, "doc_id bigint, kept binary, n_bytes bigint, n_spans bigint")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What all documents keep when passages of 50 bytes stay only in the smallest document."""
    out = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return out.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("bigint").alias("n_removed"), "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))
