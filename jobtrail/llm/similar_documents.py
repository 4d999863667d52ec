"""Groups documents whose sets of word shingles are alike, by an exact similarity join.

The range of shingle hashes is cut into more parts than two sets that are alike can
differ in. So at least one part is the same in both, and the content of a part is the
key under which sets meet. A part holds a few shingles, which hardly any unrelated
sets have in common, even if both hold a passage that a third of all documents have.

Equal sets are one class from the start. Within a key, each class is first compared
with one partner. Only classes that this leaves in different groups are then compared
with one another. Short sketches rule out nearly all of these pairs within the join,
so a large group of near copies makes few rows. The join still looks at each pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtrail.llm.components import connected_components
from jobtrail.llm.hashing import SMALL_SLICE_BYTES, find_words, mix64, shingle_hashes, text_bytes, text_slices, word_hashes
from jobtrail.llm.tables import NO_ID, id_order, read_table, row_key
from jobtrail.session import materialize

MAX_SEEN = 200_000
PROFILE = 128
PROFILE_SHIFT = np.uint64(57)
SKETCH_LONGS = 8
SKETCH_SHIFT = np.uint64(55)
MAX_BITS = 1 << 27


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text."""
    for low, high in text_slices(texts):
        data, offsets = text_bytes(texts[low:high])
        starts, ends, counts = find_words(data, offsets)
        hashes, sizes = shingle_hashes(word_hashes(data, starts, ends), counts, width)
        cuts = np.cumsum(sizes)
        for a, b in zip(cuts - sizes, cuts, strict=True):
            yield np.unique(hashes[a:b])


def small_batches(batches: Iterator[pa.RecordBatch], text: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about a quarter megabyte of text (column ``text``), so that a task holds few keys and sets at a time."""
    for batch in batches:
        for low, high in text_slices(batch.column(text), SMALL_SLICE_BYTES):
            yield batch.slice(low, high - low)


@cache
def hash_parts(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each of ``n`` equal parts of the 64-bit range starts, and a code for each."""
    return np.array([(k << 64) // n for k in range(n)], np.uint64), mix64(np.arange(1, n + 1, dtype=np.uint64) + np.uint64(n << 32))


def keys_of(shingles: np.ndarray, percent: int) -> np.ndarray:
    """The keys under which a sorted set is looked up; sets that are alike share at least one.

    The bit length of the smaller set's size gives the number of parts, so a set has
    keys for each length that the smaller of it and a set like it can have. If at most
    d of m parts differ, m - d are equal, and one of these is among the first d + 1 of
    both sets in any common order. Parts with many shingles come first, as they tell most.
    """
    n = len(shingles)
    if not n:
        return shingles
    keys, sums = [], np.append(np.uint64(0), np.cumsum(mix64(shingles)))
    for length in range((-(-n * percent // 100)).bit_length(), n.bit_length() + 1):
        largest = (1 << length) - 1
        other = n * 100 // percent if n <= largest else largest
        differ = (n + other) * (100 - percent) // (100 + percent)
        # A few more parts than can differ, so that empty ones aren't needed.
        starts, codes = hash_parts(largest * (100 - percent) * 6 // (percent * 5) + 4)
        cuts = np.append(np.searchsorted(shingles, starts), n)
        parts = mix64(sums[cuts[1:]] - sums[cuts[:-1]] + codes)
        keys.append(parts[np.lexsort((parts, -np.diff(cuts)))[:differ + 1]])
    return np.concatenate(keys)


def describe_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Rows (row, id, n_shingles, class, profile, sketch, keys) of documents (row, id, text); equal sets have one class.

    A profile counts a set's shingles by their first bits. A sketch has a bit for
    each of 512 such counts, by more bits, that is odd. Of the copies that a task
    sees, one has the keys, so a large group of copies isn't looked up whole.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in small_batches(batches, 2):
            sizes, classes, keys, profiles, sketches = [], [], [], [], []
            for shingles in shingle_sets(batch.column(2), width):
                sizes.append(len(shingles))
                places = np.arange(1, len(shingles) + 1, dtype=np.uint64)
                classes.append(int(mix64(np.array([(shingles * mix64(places)).sum()], np.uint64)).view(np.int64)[0]) if len(shingles) else None)
                profiles.append(np.minimum(np.bincount(shingles >> PROFILE_SHIFT, minlength=PROFILE), 65535).astype(np.uint16).tobytes())
                odd = np.bincount(shingles >> SKETCH_SHIFT, minlength=64 * SKETCH_LONGS) & 1
                sketches.append(np.packbits(odd.astype(bool)).view(np.int64))
                new = classes[-1] not in seen
                keys.append(keys_of(shingles, percent).view(np.int64) if new else np.zeros(0, np.int64))
                if len(seen) < MAX_SEEN:
                    seen.add(classes[-1])
            cuts = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32)
            values = np.concatenate([np.zeros(0, np.int64), *keys])
            yield pa.record_batch([
                batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(classes, pa.int64()),
                pa.array(profiles, pa.binary()),
                pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * SKETCH_LONGS), pa.array(np.concatenate(sketches))),
                pa.ListArray.from_arrays(pa.array(cuts), pa.array(values)),
            ], names=["row", "id", "n_shingles", "class", "profile", "sketch", "keys"])

    return docs.mapInArrow(
        describe, "row bigint, id bigint, n_shingles bigint, class bigint, profile binary, sketch array<bigint>, keys array<bigint>")


def shared_keys(sets: DataFrame) -> DataFrame:
    """Rows (key, class, n) for all keys that several classes have, each class once for a key."""

    def keep_repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come sorted by key and class. The last row of a batch waits for the next batch to tell if it's repeated.
        held, before = None, None
        for batch in batches:
            table = pa.Table.from_batches([batch] if held is None else [held, batch])
            keys, classes = table["key"].to_numpy(), table["class"].to_numpy()
            distinct = np.append((keys[1:] != keys[:-1]) | (classes[1:] != classes[:-1]), True)
            table, keys = table.filter(pa.array(distinct)), keys[distinct]
            same = keys[1:] == keys[:-1]
            repeated = np.append(same, False) | np.insert(same, 0, before is not None and keys[0] == before)
            if len(keys) > 1:
                before = keys[-2]
                yield from table.slice(0, len(keys) - 1).filter(pa.array(repeated[:-1])).combine_chunks().to_batches()
            held = table.slice(len(keys) - 1).combine_chunks().to_batches()[0]
        if held is not None and before is not None and held["key"][0].as_py() == before:
            yield held

    rows = sets.select(F.explode("keys").alias("key"), "class", F.col("n_shingles").cast("int").alias("n"))
    return rows.repartition("key").sortWithinPartitions("key", "class").mapInArrow(keep_repeated, rows.schema)


def alike(common: int | np.ndarray, one: int, other: int, percent: int) -> bool | np.ndarray:
    """Whether ``common`` shingles are at least ``percent`` of all that two sets have."""
    return 100 * common >= percent * (one + other - common)


def mostly_wanted(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The documents whose ``row`` is in ``wanted``, and a few others.

    A bitmap of the wanted rows tells them, so that hardly any other text is shuffled
    to find them. It takes two to four bytes a wanted row, and 16 MB at most.
    """
    bits = min(max(1 << 15, 1 << (16 * wanted.count()).bit_length()), MAX_BITS)
    place = F.expr(f"pmod(row, {bits})")
    bucket, bit = F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place)
    maps = wanted.groupBy(bucket).agg(F.bitmap_construct_agg(bit).alias("bitmap"))
    held = F.expr("getbit(cast(conv(hex(substring(bitmap, cast(bit div 8 as int) + 1, 1)), 16, 10) as bigint), cast(bit % 8 as int)) = 1")
    return docs.select("*", bucket, bit.alias("bit")).join(F.broadcast(maps), "bucket").where(held).select(docs.columns)


def pairs_apart(member: DataFrame, groups: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of classes that share a key (key, a, n_a), are in different groups, and may be alike.

    Each bit in which two sketches differ stands for a shingle that only one of the sets has.
    """
    labelled = member.join(groups.select(F.col("node").alias("a"), F.col("component").alias("group_a")), "a", "left").withColumn(
        "group_a", F.coalesce("group_a", "a"))
    several = labelled.groupBy("key").agg(F.min("group_a").alias("low"), F.max("group_a").alias("high")).where("low < high").select("key")
    sketches = classes.select(F.col("class").alias("a"), *(F.col("sketch")[k].alias(f"s{k}_a") for k in range(SKETCH_LONGS)))
    one = materialize(labelled.join(several, "key", "left_semi").join(sketches, "a"), "apart")
    other = one.select("key", *(F.col(c).alias(c[:-1] + "b") for c in one.columns if c != "key" and c != "a"), F.col("a").alias("b"))
    differ = sum((F.bit_count(F.col(f"s{k}_a").bitwiseXOR(F.col(f"s{k}_b"))) for k in range(SKETCH_LONGS)), F.lit(0))
    fits = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent
    near = differ * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent)
    return one.join(other, "key").where((F.col("group_a") < F.col("group_b")) & fits & near).select("a", "b").distinct()


def verify(pairs: DataFrame, docs: DataFrame, classes: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of classes whose sets are alike.

    Profiles bound what two sets can share, which rules out most pairs that only
    have a passage in common. The texts of the others are read for their sets.
    """

    @F.arrow_udf("boolean")
    def possible(one: pa.Array, other: pa.Array) -> pa.Array:
        one, other = (np.frombuffer(b"".join(side.to_pylist()), np.uint16).reshape(-1, PROFILE) for side in (one, other))
        full = (one.max(axis=1, initial=0) == 65535) | (other.max(axis=1, initial=0) == 65535)
        common, n_one, n_other = (side.sum(axis=1, dtype=np.int64) for side in (np.minimum(one, other), one, other))
        return pa.array(alike(common, n_one, n_other, percent) | full)

    @F.arrow_udf("boolean")
    def confirmed(one: pa.Array, other: pa.Array) -> pa.Array:
        sets = ((np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)) for x, y in zip(one, other, strict=True))
        return pa.array([alike(len(np.intersect1d(x, y, assume_unique=True)), len(x), len(y), percent) for x, y in sets], pa.bool_())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            packed = [shingles.tobytes() for shingles in shingle_sets(batch.column(1), width)]
            yield pa.record_batch([batch.column(0), pa.array(packed, pa.binary())], names=["class", "packed"])

    side = lambda rows, value, name: rows.select(F.col("class").alias(name), F.col(value).alias(f"{value}_{name}"))
    pairs = materialize(
        pairs.join(side(classes, "profile", "a"), "a").join(side(classes, "profile", "b"), "b")
        .where(possible("profile_a", "profile_b")).select("a", "b"), "pairs")
    wanted = materialize(
        pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct().join(classes.select("class", "row"), "class"), "wanted")
    sets = materialize(
        mostly_wanted(docs, wanted).join(wanted, "row").dropDuplicates(["row", "class"]).select("class", "text").mapInArrow(pack, "class bigint, packed binary"), "sets")
    return pairs.join(side(sets, "packed", "a"), "a").join(side(sets, "packed", "b"), "b").where(
        confirmed("packed_a", "packed_b")).select("a", "b")


def link_classes(docs: DataFrame, sets: DataFrame, classes: DataFrame, width: int, percent: int) -> DataFrame:
    """Rows (node, component) for the classes that are linked with others."""
    shared = materialize(shared_keys(sets), "shared-keys")
    fits = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent
    member = shared.select("key", F.col("class").alias("a"), F.col("n").alias("n_a"))

    # Each key proposes one of its classes to the others: the one whose keys are shared most. In a group of near
    # copies that is the text they come from. A class takes the partner that most keys propose.
    popular = shared.join(shared.groupBy("key").agg(F.count("*").alias("held")), "key").groupBy("class").agg(F.sum("held").alias("weight"))
    chosen = shared.join(popular, "class").groupBy("key").agg(F.max_by(F.struct("class", "n"), F.struct("weight", "class")).alias("to"))
    proposed = member.join(chosen.select("key", F.col("to.class").alias("b"), F.col("to.n").alias("n_b")), "key").where((F.col("a") != F.col("b")) & fits)
    best = proposed.groupBy("a", "b").count().groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b"))
    links = materialize(verify(best, docs, classes, width, percent), "links")
    groups = connected_components(links)

    # What is still apart is compared in full.
    apart = pairs_apart(member, groups, classes, percent)
    more = materialize(verify(apart, docs, classes, width, percent), "links")
    return groups if more.isEmpty() else connected_components(links.union(more))


def group_similar_documents(
    docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: doc_id, ``row`` (its key), n_shingles and component_id.

    A document's set holds its distinct runs of ``width`` words, in lower case for
    A-Z; a shorter text is one run. Two documents are linked if the shingles they
    share are at least ``percent`` of all that either has, and a component is named
    by the smallest doc_id that links reach. A document without words is linked
    with nothing. Repeated rows are linked; documents without an id come after all
    others, and a component of only such has no name.
    """
    rows = docs.select(
        row_key(id_col, text_col).alias("row"), id_order(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    sets = materialize(describe_sets(rows, width, percent), "document-sets")
    classes = sets.where("class is not null").groupBy("class").agg(
        F.min("id").alias("first_id"), F.min("row").alias("row"), F.first("profile").alias("profile"), F.first("sketch").alias("sketch"))
    classes = materialize(classes, "classes")
    groups = link_classes(rows.select("row", "text"), sets, classes, width, percent)
    named = classes.select("class", "first_id").join(groups.withColumnRenamed("node", "class"), "class")
    names = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = named.join(names, "component").select("class", "component_id")
    members = classes.select("class", "first_id").join(linked, "class", "left").select("class", F.coalesce("component_id", "first_id").alias("component_id"))
    no_id = lambda c: F.when(F.col(c) != NO_ID, F.col(c))
    return sets.select("row", "id", "n_shingles", "class").join(members, "class", "left").select(
        no_id("id").alias("doc_id"), "row", "n_shingles", F.coalesce(no_id("component_id"), no_id("id")).alias("component_id"))


def keep_one_of_each_group(
    docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The documents without near duplicates: of each group the one with the smallest id stays.

    Documents without words are in no group and stay, once for each id.
    """
    groups = group_similar_documents(docs, width, percent, id_col, text_col)
    kept = groups.groupBy(F.coalesce("component_id", "row").alias("group"), F.col("component_id").isNull().alias("nameless")).agg(
        F.min_by("row", F.struct(F.coalesce("doc_id", F.lit(NO_ID)), "row")).alias("__row"))
    return (
        docs.withColumn("__row", row_key(id_col, text_col))
        .join(kept.select("__row"), "__row", "left_semi").dropDuplicates(["__row"]).drop("__row")
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of all documents that share 85 % of their runs of four words."""
    groups = group_similar_documents(read_table(spark, data_dir, "documents"), width=4, percent=85)
    return groups.select("doc_id", "n_shingles", "component_id")
