"""Groups of near-equal documents: an exact Jaccard join on word n-grams.

Two documents link when their sets of shingles (four words in a row, unless told
otherwise) have a Jaccard similarity of at least 85 %, or another given
percentage. Candidates come from PartEnum signatures:
sets of similar size fall into one band; a band bounds the number ``k`` of
elements in which a linked pair can differ; shingles are dealt by hash into
pairs of partitions, more than ``k`` in all. Differences spoil at most ``k``
partitions, so linked sets agree on at least one, and its content, hashed, is
a signature both have. No link is lost.

There are some more partitions than ``k``, so linked sets agree on several. A
document that shares fewer signatures than that with all others together has no
link, however common the passages are that it does share.

Candidates are then checked in full, without comparing all pairs of a large
group. A document with too many shingles that no other candidate has differs
too much from all of them and is set aside. Each of the rest is compared with
the most typical member of its signature groups, then with one picked by hash.

What is not connected by then is mostly a large group's members that differ a little
too much. A link to another component needs shingles that are found there, too.
Counts of those shingles, by bucket, bound what two documents can have in common, and
only pairs whose bound allows a link are compared.

Texts with fewer words than a shingle are one shingle; NULL and wordless texts have
an empty set and are linked with nothing. Documents with equal sets are one node.
``doc_id`` should identify a row; rows without one are not linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.storage import stored

SHINGLE_WORDS = 4
SIMILAR_PERCENT = 85

BAND_RATIO = 1.6  # largest to smallest set size in a band
SPARE = 6  # one partition more for so many possible differences
BUCKETS = 64  # counts of shingles that bound what two documents have in common

_ODD = tuple(np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93))


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers, one to one."""
    values = (values ^ (values >> np.uint64(32))) * _ODD[3]
    values = (values ^ (values >> np.uint64(29))) * _ODD[0]
    return values ^ (values >> np.uint64(32))


def shingles(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all ``size`` words in a row; A-Z are lower-cased."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    count = max(len(words) - size + 1, 1)
    total = np.full(count, len(words) if len(words) < size else 0, np.uint64)
    for place in range(min(size, len(words))):
        total = mixed(total + hashes[place : place + count])
    return np.unique(total)


def similar(a: np.ndarray, b: np.ndarray, percent: int = SIMILAR_PERCENT) -> bool:
    """Whether two sorted arrays of distinct values reach the similarity."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    common = len(a) + len(b) - len(np.union1d(a, b))
    return 100 * common >= percent * (len(a) + len(b) - common)


def band_of(size: int) -> int:
    """Number of the band that ``size`` falls into."""
    return int(np.floor(np.log(size) / np.log(BAND_RATIO) + 1e-9))


def signatures(values: np.ndarray, percent: int = SIMILAR_PERCENT) -> tuple[np.ndarray, int]:
    """PartEnum signatures of a set in its own band and, if a linked set can be there, the next.

    In a pair of partitions the subsets of one are enumerated. An empty
    partition says little, so its signature is left out unless the set has so
    many that a linked one might agree on nothing else. Also gives the least number
    of signatures that the set shares with any linked one.
    """
    size, out, least = len(values), [], []
    if not size:
        return values, 0
    scrambled = mixed(values + _ODD[1])
    for band in range(band_of(size), band_of(int(size * 100 // percent)) + 1):
        largest = int(np.ceil(BAND_RATIO ** (band + 1)))
        differences = 2 * largest * (100 - percent) // (100 + percent)
        pairs = (differences + 2 + differences // SPARE) // 2 if differences else 1
        partitions = 2 * pairs if differences else 1
        part = (scrambled % np.uint64(partitions)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        filled, starts = np.unique(part[order], return_index=True)
        sums = np.zeros(partitions, np.uint64)
        sums[filled] = np.add.reduceat(values[order], starts)
        names = np.arange(partitions, dtype=np.uint64) * _ODD[2] + np.uint64(band)
        found = mixed(mixed(sums) + names)
        agree = len(filled) - differences  # filled partitions that no difference can spoil
        out.append(found if agree <= 0 else found[filled])
        least.append(max(agree, 1))
    return np.concatenate(out), min(least)


def _sets(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            sets = [shingles(t, size) for t in part["text"].to_pylist()]
            signed = [signatures(s, percent) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    part["doc_id"],
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                    pa.array([found.view(np.int64) for found, _ in signed], pa.list_(pa.int64())),
                    pa.array([least for _, least in signed], pa.int32()),
                ],
                ["doc_id", "n_shingles", "content", "signatures", "least"],
            )


def _linked(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Keep the pairs that are similar; remembers the sets of recent documents."""
    known: dict[int, np.ndarray] = {}
    held = 0
    for batch in batches:
        keep = []
        for a, a_text, b, b_text in zip(*(batch[c] for c in ("a", "a_text", "b", "b_text"))):
            pair = []
            for name, text in ((a.as_py(), a_text), (b.as_py(), b_text)):
                if name not in known:
                    if held > 4_000_000:
                        known.clear()
                        held = 0
                    known[name] = shingles(text.as_py(), size)
                    held += len(known[name])
                pair.append(known[name])
            keep.append(similar(*pair, percent))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _shingle_rows(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """One row per shingle of each text, with the text's other columns."""
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            sets = [shingles(t, size).view(np.int64) for t in part["text"].to_pylist()]
            owners = pa.array(np.repeat(np.arange(len(sets)), [len(x) for x in sets]))
            others = [name for name in part.schema.names if name != "text"]
            columns = [pa.array(np.concatenate(sets)), *(part[name].take(owners) for name in others)]
            yield pa.RecordBatch.from_arrays(columns, ["shingle", *others])


def _sharing_enough(groups: DataFrame, least: DataFrame) -> DataFrame:
    """``groups`` with ``least``, without documents that share fewer signatures than that.

    Some others then share fewer, too, so there is a second pass.
    """
    for name in ("sharing_enough", "still_sharing"):
        counts = groups.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).join(least, "doc_id")
        enough = groups.select("signature", "doc_id").join(counts.where("n >= least").drop("n"), "doc_id")
        shared = enough.groupBy("signature").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("signature")
        groups = stored(enough.join(shared, "signature"), name)
    return groups


def _too_different(texts: DataFrame, sizes: DataFrame, size: int, percent: int) -> DataFrame:
    """Ids of candidates whose own shingles alone rule out every link.

    Linked sets of ``n`` and at most ``100 n / percent`` elements differ in a bounded
    number of elements, and those that no other candidate has are among them.
    """
    texts = texts.select("doc_id", "text")
    rows = texts.mapInArrow(lambda batches: _shingle_rows(batches, size), "shingle long, doc_id long")
    owners = rows.groupBy("shingle").agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("n"))
    own = owners.where("n = 1").groupBy("doc_id").agg(F.count(F.lit(1)).alias("own"))
    both = F.col("n_shingles") + F.floor(F.col("n_shingles") * 100 / percent)
    return own.join(sizes, "doc_id").where(
        F.col("own") * (100 + percent) > both * (100 - percent)
    ).select("doc_id")


def _compare(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose texts are similar."""
    b = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("b_text"))
    a = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("a_text"))
    both = pairs.join(b, "b").join(a, "a").select("a", "b", "a_text", "b_text")
    return stored(both.mapInArrow(lambda batches: _linked(batches, size, percent), pairs.schema), "links")


def _leaders(groups: DataFrame, order: str) -> DataFrame:
    """For each document the leader (greatest by ``order``) it shares most signatures with."""
    leader = F.max(F.struct(order, "doc_id")).alias("leader")
    first = groups.groupBy("signature").agg(leader).select("signature", F.col("leader.doc_id").alias("a"))
    shared = groups.join(first, "signature").where("a != doc_id").groupBy("doc_id", "a").count()
    return shared.groupBy("doc_id").agg(F.max(F.struct("count", "a")).alias("m")).select(
        F.col("m.a").alias("a"), F.col("doc_id").alias("b")
    )


def _typical(groups: DataFrame) -> DataFrame:
    """``groups`` with ``typical``: in how many places a document agrees with others."""
    sizes = groups.groupBy("signature").agg(F.count(F.lit(1)).alias("n"))
    typical = groups.join(sizes, "signature").groupBy("doc_id").agg(F.sum("n").alias("typical"))
    return groups.join(typical, "doc_id")


def _unconnected(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` with each document's ``component``, without those of one component only."""
    components = connected_components(links).withColumnRenamed("node", "doc_id")
    known = groups.join(components, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    known = stored(known.select("signature", "doc_id", "least", "component"), "group_components")
    mixed_groups = known.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return known.join(mixed_groups.where("low != high").select("signature"), "signature")


def _within_reach(groups: DataFrame, texts: DataFrame, sizes: DataFrame, size: int, percent: int) -> DataFrame:
    """``groups`` without documents that cannot have a link to another component there.

    Adds each document's ``n_shingles``, the ``counts`` by bucket of those that
    another component has, too, its ``reach`` (size of the largest set it can be
    linked with) and ``low``, the group's smallest component.
    """
    groups = groups.select("signature", "doc_id", "least", "component")
    members = texts.join(groups.select("doc_id", "component").distinct(), "doc_id").select("doc_id", "component", "text")
    rows = members.mapInArrow(lambda batches: _shingle_rows(batches, size), "shingle long, doc_id long, component long")
    owners = rows.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    shared = rows.join(stored(owners.where("low != high").select("shingle"), "shared_shingles"), "shingle")
    filled = shared.groupBy("doc_id", F.pmod("shingle", F.lit(BUCKETS)).cast("int").alias("bucket")).agg(
        F.count(F.lit(1)).cast("int").alias("n")
    )
    by_bucket = filled.groupBy("doc_id").agg(
        F.sum("n").alias("shared"), F.map_from_entries(F.collect_list(F.struct("bucket", "n"))).alias("filled")
    )
    counts = F.transform(F.sequence(F.lit(0), F.lit(BUCKETS - 1)), lambda i: F.coalesce(F.col("filled")[i], F.lit(0)))
    reach = F.floor(F.col("shared") * (100 + percent) / percent) - F.col("n_shingles")
    known = by_bucket.join(sizes, "doc_id").select("doc_id", "n_shingles", counts.alias("counts"), reach.alias("reach"))
    known = stored(groups.join(known.where(F.col("reach") * 100 >= F.col("n_shingles") * percent), "doc_id"), "shared_counts")
    others = known.groupBy("signature").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.min("n_shingles").alias("smallest")
    )
    near = known.join(others.where("low != high"), "signature").where("reach >= smallest")
    return stored(near.drop("high", "smallest"), "within_reach")


def _possible_pairs(groups: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different components that share enough signatures and, by their counts, shingles."""
    other = groups.select(
        "signature",
        F.col("doc_id").alias("b"),
        F.col("component").alias("other"),
        F.col("n_shingles").alias("b_shingles"),
        F.col("counts").alias("b_counts"),
        F.col("reach").alias("b_reach"),
    )
    common = F.aggregate(F.zip_with("counts", "b_counts", lambda a, b: F.least(a, b)), F.lit(0), lambda total, n: total + n)
    pairs = groups.where("component != low").join(other, "signature").where(
        (F.col("other") < F.col("component"))
        & (F.col("reach") >= F.col("b_shingles"))
        & (F.col("b_reach") >= F.col("n_shingles"))
        & (common * (100 + percent) >= (F.col("n_shingles") + F.col("b_shingles")) * percent)
    )
    return pairs.groupBy("doc_id", "b", "least").count().where("count >= least").select(F.col("doc_id").alias("a"), "b")


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest document id that can be reached by links:
    pairs whose shingles of ``size`` words are similar by ``percent`` or more.
    """
    docs = docs.select("doc_id", "text")
    sets = stored(
        docs.mapInArrow(
            lambda batches: _sets(batches, size, percent),
            "doc_id long, n_shingles long, content binary, signatures array<long>, least int",
        ),
        "shingle_sets",
    )
    filled = sets.where("n_shingles > 0 AND doc_id IS NOT NULL")
    equal = stored(filled.groupBy("content").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")), "equal_sets")
    repeats = filled.select("doc_id", "content").join(equal.where("n > 1"), "content").where("doc_id != first")
    repeats = stored(repeats.select("doc_id").distinct(), "equal_repeats")

    rows = filled.select("doc_id", F.explode("signatures").alias("signature")).join(repeats, "doc_id", "left_anti")
    by_signature = Window.partitionBy("signature").orderBy("doc_id")
    near = rows.withColumn("before", F.lag("doc_id").over(by_signature)).withColumn(
        "after", F.lead("doc_id").over(by_signature)
    )
    groups = stored(near.where("before != doc_id OR after != doc_id").select("signature", "doc_id"), "shared_signatures")
    groups = _sharing_enough(groups, filled.select("doc_id", "least"))
    texts = stored(docs.join(groups.select("doc_id").distinct(), "doc_id", "left_semi"), "candidate_texts")

    sizes = filled.select("doc_id", "n_shingles")
    apart = stored(_too_different(texts, sizes, size, percent), "unlinked")
    groups = stored(groups.join(apart, "doc_id", "left_anti"), "possible_links")

    links = _compare(_leaders(_typical(groups), "typical"), texts, size, percent)
    rest = _unconnected(groups, links).withColumn("lot", F.xxhash64("doc_id", "signature"))
    links = links.union(_compare(_leaders(rest, "lot"), texts, size, percent))
    rest = stored(_unconnected(groups, links), "unconnected")
    for _ in range(2):  # without those out of reach, others have fewer shingles in common with the rest
        rest = _within_reach(rest, texts, sizes, size, percent)
    links = links.union(_compare(_possible_pairs(rest, percent), texts, size, percent))

    components = connected_components(links).withColumnRenamed("node", "first")
    return (
        sets.select("doc_id", "n_shingles", "content")
        .join(equal.select("content", "first"), "content", "left")
        .join(components, "first", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id"))
    )
