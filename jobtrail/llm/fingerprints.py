"""Fingerprints that keep every shingle hash below a fixed fraction of the hash range.

Every document is sampled at the same rate, by the same hashes. So fingerprints
can be united, and how much of a short document stands in a very long one can be
estimated from their fingerprints alone.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtrail.llm.hashing import find_words, shingle_hashes, text_bytes, text_slices, word_hashes
from jobtrail.llm.tables import id_order, read_table

WIDTH = 5
FRACTION = 1 / 2


def sketch_texts(texts: pa.Array, width: int = WIDTH, fraction: float = FRACTION) -> list[np.ndarray]:
    """Sorted 32-bit hashes of the shingles that each text's fingerprint keeps.

    A text with words always keeps its smallest hash, so only a text without words
    keeps nothing. Estimates are rough for texts of a few words, as they keep few
    hashes: a longer text need not keep the only hash of a short one that it holds.
    """
    limit, out = np.uint64(int(fraction * 2.0**64)), []
    for low, high in text_slices(texts):
        data, offsets = text_bytes(texts[low:high])
        starts, ends, counts = find_words(data, offsets)
        hashes, sizes = shingle_hashes(word_hashes(data, starts, ends), counts, width)
        firsts = np.cumsum(sizes) - sizes
        kept = hashes < limit
        filled = sizes > 0
        if filled.any():
            smallest = np.minimum.reduceat(hashes, firsts[filled])
            kept |= hashes == np.repeat(smallest, sizes[filled])
        passed = np.concatenate([[0], np.cumsum(kept)])
        values = hashes[kept].astype(np.uint32)
        out += [np.unique(values[passed[a]:passed[a + n]]) for a, n in zip(firsts, sizes, strict=True)]
    return out


def to_text(sketch: np.ndarray) -> str:
    return base64.b64encode(sketch.astype("<u4").tobytes()).decode()


def from_text(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), dtype="<u4")


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Estimated share of the smaller text's shingles that the other text has.

    Two texts without words are alike (1); one without words is unlike any other (0).
    """
    if not len(one) or not len(other):
        return float(len(one) == len(other))
    return len(np.intersect1d(one, other, assume_unique=True)) / min(len(one), len(other))


def fingerprint_documents(docs: DataFrame, width: int = WIDTH, fraction: float = FRACTION, text_col: str = "text") -> DataFrame:
    """Adds the column ``fingerprint`` to the documents. Null and empty texts have an empty one."""

    @F.pandas_udf("string")
    def sketch(texts: pd.Series) -> pd.Series:
        return pd.Series([to_text(s) for s in sketch_texts(pa.array(texts, pa.large_string()), width, fraction)], dtype=object)

    return docs.withColumn("fingerprint", sketch(F.coalesce(F.col(text_col), F.lit(""))))


def with_next_document(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents (doc_id, text) in runs of ascending doc_id, each followed by its successor.

    Rows of a run stand together and in order, and the last row of a run, marked
    ``ahead``, only repeats the first document of the next run (of the first run,
    after the last). Run bounds are ids that exist, so the successor of every run
    is known before the shuffle, and the texts are shuffled once.
    """
    n_runs = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), id_order(id_col).alias("order"))
    at = [k / n_runs for k in range(n_runs)]
    first, bounds = rows.select(F.min("order"), F.percentile_approx("order", at, 100 * n_runs)).first()
    bounds = np.unique(np.array([first, *bounds] if first is not None else [0], dtype=np.int64))

    @F.pandas_udf("array<int>")
    def runs_of(orders: pd.Series) -> pd.Series:
        """The run of a row, and after it the previous run if the row begins this one."""
        run = np.searchsorted(bounds, orders, side="right") - 1
        begins = bounds[run] == orders
        return pd.Series([[r, (r - 1) % len(bounds)] if b else [r] for r, b in zip(run, begins, strict=True)])

    return (
        rows.select("*", F.posexplode(runs_of("order")).alias("copy", "run"))
        .withColumn("ahead", F.col("copy") == 1).drop("copy")
        .repartition("run").sortWithinPartitions("run", "ahead", "order", "text")
    )


def edited(text: str, following: str) -> str:
    """The text with its last quarter replaced by as much of the beginning of another."""
    n = len(text) // 4
    return text[:len(text) - n] + following[:n]


def compare_edited(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How fingerprints react to an edit: every document against an edited copy and the next document.

    The copy's last quarter is replaced by the beginning of the next document in
    ascending doc_id; the first follows the last. Documents without an id come
    last, and documents of one id stand in order of their text.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            for low, high in text_slices(batch.column("text")):
                rows = pa.Table.from_batches([batch.slice(low, high - low)])
                if waiting is not None:
                    rows = pa.concat_tables([waiting, rows])
                waiting = rows.slice(len(rows) - 1).combine_chunks()
                if out := compared(rows):
                    yield out

    def compared(rows: pa.Table) -> pa.RecordBatch | None:
        """Results for all rows that have their successor here: all but the last one."""
        own = np.flatnonzero(~rows["ahead"].to_numpy()[:-1])
        # The first "ahead" row ends a run; further ones repeat ids of the next run's beginning.
        if not len(own):
            return None
        texts = rows["text"].to_pylist()
        copies = [edited(texts[i], texts[i + 1]) for i in own]
        sketches = sketch_texts(rows["text"].combine_chunks())
        others = sketch_texts(pa.array(copies, pa.large_string()))
        return pa.record_batch({
            "doc_id": rows["doc_id"].take(pa.array(own)).combine_chunks(),
            "n_chars": pa.array([len(texts[i]) for i in own], pa.int64()),
            "edited_sha256": [hashlib.sha256(copy.encode()).hexdigest() for copy in copies],
            "fingerprint": [to_text(sketches[i]) for i in own],
            "edited_fingerprint": [to_text(other) for other in others],
            "near_edited": [likeness(sketches[i], other) for i, other in zip(own, others, strict=True)],
            "near_next": [likeness(sketches[i], sketches[i + 1]) for i in own],
        })

    return with_next_document(docs, id_col, text_col).select("doc_id", "text", "ahead").mapInArrow(
        compare,
        "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double")


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited copy and with the next document."""
    return compare_edited(read_table(spark, data_dir, "documents"))
