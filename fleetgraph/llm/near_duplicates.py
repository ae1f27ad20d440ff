"""Near duplicates: an exact n-gram Jaccard join by parity sketches.

A document is the set of its distinct word shingles.  Every shingle flips one bit of a sketch,
so the Hamming distance of two sketches never exceeds the number of shingles the sets don't
share.  A Jaccard limit bounds that number by a share of the sizes: cutting the sketch into more
segments than the bound leaves at least one segment equal in both, and documents of one size
band are joined on (band, segment, content).  Each candidate pair is then verified on the sets.

Segments have 2**32 bits, of which a document sets a handful; a segment is carried as the XOR of
a 64-bit code per bit, which is equal for equal segments.

Documents with equal sets are one class and enter the join once.  Classes already connected are
not paired again, so a large group of near copies costs a few verified pairs per member.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetgraph.llm.components import connected_components
from fleetgraph.llm.words import find_words, mix, powers, text_slices, windows
from fleetgraph.session import fresh_path

#: Longs in the small sketch of a whole set, with which most pairs are ruled out before their sets meet.
SKETCH_LONGS = 16
#: Sets with more shingles have a sketch that grows with them, too.
WIDE_FROM = 512
#: Sets of buckets with more members that the first round left open meet about PARTNERS others before all pairs are taken.
LARGE_BUCKET = 16
PARTNERS = 24


@dataclass(frozen=True)
class Band:
    """Set sizes up to ``largest``, compared over ``segments`` sketch segments.

    A document whose segments with at most ``thin`` shingles number at most ``spare`` leaves
    those out: more than ``spare`` segments are equal in a linked pair, so another one remains.
    What is left of ``spare`` then goes to the keys that most documents have.
    """

    largest: int
    segments: int
    thin: int
    spare: int


@functools.lru_cache
def bands(percent: int, up_to: int) -> tuple[Band, ...]:
    """Bands for a Jaccard limit in percent, from sets of one shingle to at least ``up_to``.

    Partners of a linked pair are at most one band apart.
    """
    found: list[Band] = []
    smallest = 1
    while not found or found[-1].largest < up_to:
        largest = max(smallest, math.floor(smallest * (100 / percent) ** 2))
        differing = 2 * largest * (100 - percent) // (100 + percent)
        least = max(1, smallest * percent // 100)
        for thin in (2, 1, 0):
            segments, spare = differing + 1, 0
            for _ in range(20):
                mean = least / segments
                rare = segments * sum(math.exp(-mean) * mean**k / math.factorial(k) for k in range(thin + 1))
                spare = math.ceil(rare + 3 * math.sqrt(rare))
                segments = differing + 1 + spare
            if segments <= 1.3 * (differing + 1) + 1:
                break
        found.append(Band(largest, segments if differing else 0, thin, spare))
        smallest = largest + 1
    return tuple(found)


def _sets(offsets: np.ndarray, data: np.ndarray, size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    words = find_words(offsets, data, fold_case=True)
    hashes, first = windows(words, size)
    cuts = np.searchsorted(first, words.bounds)
    sets = []
    for i, count in enumerate(np.diff(words.bounds)):
        if 0 < count < size:
            own = words.hashes[words.bounds[i]:words.bounds[i + 1]] * powers(size)[1:count + 1]
            sets.append(mix(np.add.reduce(own, keepdims=True) + np.uint64(count)))
        else:
            sets.append(np.unique(hashes[cuts[i]:cuts[i + 1]]))
    return sets


def _segment_keys(shingles: np.ndarray, level: int, band: Band) -> np.ndarray:
    """Join keys of one set in one band, odd for thin segments."""
    if not band.segments:
        return np.zeros(0, np.uint64)
    segment = ((shingles >> np.uint64(32)) * np.uint64(band.segments)) >> np.uint64(32)
    opens = np.flatnonzero(np.append(True, segment[1:] != segment[:-1]))
    content = np.bitwise_xor.reduceat(mix(shingles & np.uint64(0xFFFFFFFF)), opens)
    filled = segment[opens]
    strong = np.diff(np.append(opens, len(shingles))) > band.thin
    if band.segments - int(strong.sum()) <= band.spare:
        filled, content, strong = filled[strong], content[strong], strong[strong]
    else:
        empty = np.setdiff1d(np.arange(band.segments, dtype=np.uint64), filled)
        filled, content = np.append(filled, empty), np.append(content, np.zeros(len(empty), np.uint64))
        strong = np.append(strong, np.zeros(len(empty), bool))
    keys = mix(content + mix(filled * np.uint64(4096) + np.uint64(level)))
    return keys & ~np.uint64(1) | (~strong).astype(np.uint64)


def _fingerprint(shingles: np.ndarray) -> int:
    """64-bit name of a set, as a signed long."""
    both = np.array([np.bitwise_xor.reduce(mix(shingles)), np.add.reduce(mix(shingles + np.uint64(1)))], np.uint64)
    return int(mix(mix(both[:1]) + both[1:]).view(np.int64)[0])


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(arrays).view(np.int64)))


def _profiles(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Set size, name, small sketch and join keys of each document.

    Equal sets of one task have their sketch and keys once.
    """
    seen: set[int] = set()
    for batch in batches:
        for first, offsets, data in text_slices(batch["text"]):
            sets = _sets(offsets, data, size)
            names, sketches, wide, keys, spares = [_fingerprint(x) if len(x) else None for x in sets], [], [], [], []
            for name, shingles in zip(names, sets):
                n = len(shingles)
                if name in seen or not n:
                    sketches.append(shingles[:0])
                    wide.append(shingles[:0])
                    keys.append(shingles[:0])
                    spares.append(shingles[:0])
                    continue
                seen.add(name)
                sketches.append(_sketch(shingles))
                wide.append(_wide_sketch(shingles))
                levels = bands(percent, n * 100 // percent + 1)
                tops = [band.largest for band in levels]
                near = {int(np.searchsorted(tops, n)), int(np.searchsorted(tops, n * 100 // percent))}
                found = {k: _segment_keys(shingles, k, levels[k]) for k in sorted(near)}
                keys.append(np.concatenate(list(found.values())))
                # How many more keys of the band may be left out, and in the last bit which of the two bands it is.
                spares.append(np.concatenate([
                    np.full(len(own), 2 * max(0, levels[k].spare - levels[k].segments + len(own)) + k % 2, np.uint64)
                    for k, own in found.items()]))
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"].slice(first, len(sets)), pa.array(list(map(len, sets)), pa.int64()),
                pa.array(names, pa.int64()), _lists(sketches), _lists(wide), _lists(keys), _lists(spares),
            ], ["doc_id", "n_shingles", "set_id", "sketch", "wide", "keys", "spares"])


def _sketch(shingles: np.ndarray, longs: int = SKETCH_LONGS) -> np.ndarray:
    """Parity of the shingles on each bit of a sketch of the whole set."""
    bits = mix(shingles ^ np.uint64(1)) % np.uint64(64 * longs)
    odd = np.bincount(bits.astype(np.int64), minlength=64 * longs).astype(np.uint8) & 1
    return np.packbits(odd, bitorder="little").view(np.uint64)


def _wide_sketch(shingles: np.ndarray) -> np.ndarray:
    """A sketch with about a bit for each shingle, for sets that fill the small one; else none.

    Its length is a power of two, so one of twice the length folds to it by XOR.
    """
    n = len(shingles)
    return shingles[:0] if n <= WIDE_FROM else _sketch(shingles, 1 << (n // 64).bit_length())


def _shingle_rows(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, offsets, data in text_slices(batch["text"]):
            sets = [x for x in _sets(offsets, data, size) if len(x)]
            if sets:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(map(_fingerprint, sets)), pa.int64()), _lists(sets)], ["set_id", "shingles"])


def _store(df: DataFrame, name: str) -> DataFrame:
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _verified(pairs: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose sets reach the Jaccard limit."""
    left = shingles.select(F.col("set_id").alias("a"), F.col("shingles").alias("of_a"))
    right = shingles.select(F.col("set_id").alias("b"), F.col("shingles").alias("of_b"))
    n_a, n_b = F.size("of_a"), F.size("of_b")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(left, "a").join(right, "b")
            .filter(F.least(n_a, n_b) * 100 >= F.greatest(n_a, n_b) * percent)
            .filter(shared * 100 >= (n_a + n_b - shared) * percent)
            .select("a", "b"))


def _near_by_wide_sketch(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) without those that their wide sketches rule out.

    Long texts that share a passage fill the small sketch; without this, whole sets would be fetched
    for every two of them.
    """
    def side(name: str) -> DataFrame:
        return sketches.select(F.col("set_id").alias(name), F.col("n").alias(f"n_{name}"), F.col("wide").alias(f"of_{name}"))

    def folded(own: str, other: str) -> Column:
        half = F.expr(f"size(of_{own}) div 2")
        twice = F.zip_with(F.slice(f"of_{own}", 1, half), F.slice(f"of_{own}", half + 1, half), lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(f"of_{own}") > F.size(f"of_{other}"), twice).otherwise(F.col(f"of_{own}"))

    apart = F.aggregate(F.zip_with(folded("a", "b"), folded("b", "a"), lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                        F.lit(0), lambda total, n: total + n)
    near = apart * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent)
    comparable = F.expr("size(of_a) > 0 and size(of_b) > 0")
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .filter(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
            .filter(F.when(comparable, near).otherwise(True)).select("a", "b"))


def _may_link(one: str, two: str, percent: int) -> str:
    """Whether the sketches of two rows leave room for a link: they differ in no more bits than linked sets do."""
    apart = " + ".join(f"bit_count({one}.bits_{i} ^ {two}.bits_{i})" for i in range(SKETCH_LONGS))
    return f"({apart}) * {100 + percent} <= ({one}.n + {two}.n) * {100 - percent}"


def _star_pairs(buckets: DataFrame) -> DataFrame:
    """Each set with one member of each of its buckets, the same for all sets of a bucket."""
    first = F.min(F.struct(F.xxhash64("set_id").alias("rank"), "set_id")).over(Window.partitionBy("key"))
    return buckets.select(F.col("set_id").alias("one"), first["set_id"].alias("two")).filter("one <> two").distinct()


def _neighbour_pairs(buckets: DataFrame) -> DataFrame:
    """Each set with the next members, in random order, of its smallest buckets, about PARTNERS in all.

    Members of a set's smallest buckets are the likest to it, and so many random partners connect a
    dense group even where many of its pairs aren't linked.
    """
    following = F.collect_list("set_id").over(
        Window.partitionBy("key").orderBy(F.xxhash64("set_id", "key"), "set_id").rowsBetween(1, PARTNERS))
    own = Window.partitionBy("set_id")
    each = F.ceil(PARTNERS / F.count("*").over(own)).cast("int")
    return (buckets.withColumn("following", following).withColumn("each", each)
            .withColumn("place", F.row_number().over(own.orderBy("members", "key"))).filter(F.col("place") <= PARTNERS)
            .select("set_id", F.explode(F.slice("following", F.lit(1), F.col("each"))).alias("two"))
            .select(F.least("set_id", "two").alias("one"), F.greatest("set_id", "two").alias("two")).distinct())


def _likely(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs (one, two) whose small sketches allow a link."""
    small = sketches.drop("wide")
    return (pairs.join(small.alias("a"), F.expr("one = a.set_id")).join(small.alias("b"), F.expr("two = b.set_id"))
            .filter(_may_link("a", "b", percent)).select("one", "two"))


def _all_pairs(open_buckets: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Every pair of a bucket that is not connected yet and whose sketches allow a link."""
    sketched = open_buckets.select("key", "component_id", "set_id").join(sketches.drop("wide"), "set_id")
    return (sketched.alias("one").join(sketched.alias("two"), F.expr(
        f"one.key = two.key and one.component_id < two.component_id and {_may_link('one', 'two', percent)}"))
            .select(F.col("one.set_id").alias("one"), F.col("two.set_id").alias("two")))


def _set_components(buckets: DataFrame, sketches: DataFrame, shingles_of: Callable[[DataFrame], DataFrame],
                    percent: int) -> DataFrame:
    """Components of the sets that share a bucket.

    A first round verifies each set against one member of its buckets, which connects most of a
    dense group; sets of large buckets that are still open meet several more members, so that the
    last round, which takes every pair that is still open, doesn't pair the rest of a dense group
    with all of it.  Whole sets are fetched with ``shingles_of`` only for pairs that their sketches
    allow.
    """
    def links(pairs: DataFrame) -> DataFrame:
        pairs = pairs.select(F.least("one", "two").alias("a"), F.greatest("one", "two").alias("b")).distinct()
        pairs = _store(_near_by_wide_sketch(pairs, sketches, percent), "near-duplicate-pairs")
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
        return _store(_verified(pairs, shingles_of(wanted), percent), "near-duplicate-links")

    def still_open(groups: DataFrame) -> DataFrame:
        members = Window.partitionBy("key")
        return (buckets.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
                .withColumn("component_id", F.coalesce("component_id", "set_id"))
                .withColumn("low", F.min("component_id").over(members))
                .withColumn("high", F.max("component_id").over(members)).filter("low < high"))

    stars = links(_likely(_star_pairs(buckets), sketches, percent))
    groups = connected_components(stars)
    open_buckets = still_open(groups)
    large = _store(open_buckets.withColumn("members", F.count("*").over(Window.partitionBy("key")))
                   .filter(F.col("members") > LARGE_BUCKET).select("key", "set_id", "members"), "near-duplicate-large-buckets")
    if not large.isEmpty():
        stars = stars.unionByName(links(_likely(_neighbour_pairs(large), sketches, percent)))
        groups = connected_components(stars)
        open_buckets = still_open(groups)
    rest = links(_all_pairs(open_buckets, sketches, percent))
    return groups if rest.isEmpty() else connected_components(stars.unionByName(rest))


def _in_company(keyed: DataFrame) -> DataFrame:
    """Rows whose key several sets have, with their number as ``members``."""
    return keyed.withColumn("members", F.count("*").over(Window.partitionBy("key"))).filter("members > 1")


def _without_commonest(keyed: DataFrame) -> DataFrame:
    """Keys without those that each set may leave out in each band: thin segments first, then the commonest.

    Linked sets share more keys than either leaves out.  All sets leave out keys in the same order,
    so the last shared key in that order stays in both.  A passage that many unlike texts hold
    thus brings few of them together.
    """
    order = Window.partitionBy("set_id", F.col("spare") % 2).orderBy(F.expr("key & 1").desc(), F.desc("members"), "key")
    return keyed.withColumn("place", F.row_number().over(order)).filter("place > spare div 2").drop("place", "members")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, jaccard_percent: int = 80) -> DataFrame:
    """Group documents whose word shingles overlap by at least ``jaccard_percent``.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.  Words are compared
    with A-Z lower-cased.  A text with fewer words than a shingle is one shingle; a NULL, empty
    or blank text has none and is linked with nothing.

    Returns one row per input row: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    doc_id reachable over links.  Rows that repeat a doc_id are grouped each by its own text.  A
    row without a doc_id joins the component of equal texts; if there is none, it stays NULL.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    profiles = _store(docs.mapInArrow(
        functools.partial(_profiles, size=shingle_words, percent=jaccard_percent),
        "doc_id long, n_shingles long, set_id long, sketch array<long>, wide array<long>, keys array<long>, spares array<long>"), "near-duplicate-profiles")

    named = profiles.filter("set_id is not null and doc_id is not null")
    # Sets that several tasks have met become one after the shuffle that counts members anyway.
    keyed = (named.select("set_id", F.explode(F.arrays_zip("keys", "spares")).alias("of"))
             .select("set_id", F.col("of.keys").alias("key"), F.col("of.spares").alias("spare")).repartition("key").distinct())
    # Near copies share many keys: buckets with the same members become one, named by its members.
    members = F.bit_xor(F.xxhash64("set_id")).over(Window.partitionBy("key"))
    buckets = _store(_in_company(_without_commonest(_in_company(keyed))).select(members.alias("key"), "set_id").distinct(),
                     "near-duplicate-buckets")
    bits = [F.col("sketch")[i].alias(f"bits_{i}") for i in range(SKETCH_LONGS)]
    sketches = _store(named.filter(F.size("sketch") > 0).join(buckets.select("set_id").distinct(), "set_id", "left_semi")
                      .select("set_id", F.col("n_shingles").alias("n"), "wide", *bits).dropDuplicates(["set_id"]), "near-duplicate-sketches")

    def shingles_of(wanted: DataFrame) -> DataFrame:
        carriers = named.join(wanted, "set_id", "left_semi").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
        return _store(docs.join(carriers.select("doc_id"), "doc_id", "left_semi")
                      .mapInArrow(functools.partial(_shingle_rows, size=shingle_words), "set_id long, shingles array<long>")
                      .dropDuplicates(["set_id"]), "near-duplicate-shingles")

    groups = _set_components(buckets, sketches, shingles_of, jaccard_percent).withColumnRenamed("node", "set_id")

    own = F.coalesce("component_id", "set_id")
    first = (named.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
             .join(groups, "set_id", "left").select("set_id", "doc_id", own.alias("root")))
    smallest = first.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named_sets = first.join(smallest, "root").select("set_id", F.col("component_id").alias("of_set"))
    return (profiles.drop("keys", "spares", "sketch", "wide").join(named_sets, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("of_set", "doc_id").alias("component_id")))
