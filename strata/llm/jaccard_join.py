"""Documents whose sets of word n-grams are alike, found without comparing all pairs.

Two sets are linked when 100 * |intersection| >= percent * |union|. Linked sets differ in
few members, which bounds how many parts of one set can differ from the other's:

* Small sets list all their subsets of the size that a linked partner must share. Two
  linked sets share such a subset.
* Large sets are dealt into parts by the hash of each member. There are more parts than
  members in which linked sets can differ, so some part is the same in both. The inverted
  lists hold the documents of each part's content.

The boundary between both is the size up to which listing subsets writes fewer rows than
listing parts. Every pair that meets in a list is then checked exactly. To keep a list of
n alike documents from giving n * n pairs, its members are first checked against one of
them, and only members still in different components against each other. Near copies share
many parts, so many lists hold the same documents; one of these is kept.

NULL, empty and blank texts have an empty set, which is linked with nothing. Equal sets
are one node. Document ids must be unique and not NULL. Columns beside ``doc_id`` and
``text`` are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import combinations
from math import comb, exp, factorial
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.components import components
from strata.llm.staging import staged
from strata.llm.text_arrays import mixed, shingles, text_slices

# A part is full, and listed, if it has this many members. Common phrases fill parts easily
# and so make long lists of unlike texts; at first they do not count.
LEAST_MEMBERS = 2
# A set with too few full parts is dealt anew, each time by the next of these rules: whether
# common members count, and how many members a full part has.
DEALS = ((False, 2), (False, 2), (False, 1), (False, 1), (True, 2), (True, 1), (True, 1))
# A member is common if this share of all documents has it. That decides which lists are
# written, never which links are found.
COMMON_SHARE = 0.001
# A task counts the members of its documents in blocks of about so many.
COUNTED_MEMBERS = 1 << 21
SKETCH_LONGS = 16
BITS = [f"bits_{i}" for i in range(SKETCH_LONGS)]
# How often each list's members are compared with one drawn for it before all pairs are.
HEAD_ROUNDS = 2
# So many of a set's other lists are known in each of its lists, to compare a pair that shares
# many lists in few of them.
EARLIER_LISTS = 4
# Sizes of one family of lists lie within this factor of each other.
FAMILY_RATIO = 1.5


def _shared(a: int, b: int, percent: int) -> int:
    """Members that linked sets of these sizes share at least."""
    return -(-percent * (a + b) // (100 + percent))


@lru_cache(maxsize=100_000)
def _subset_sizes(size: int, boundary: int, percent: int) -> tuple[int, ...]:
    """Sizes of the subsets that a set lists for its small partners."""
    partners = range(-(-percent * size // 100), 100 * size // percent + 1)
    return tuple(sorted({_shared(size, other, percent) for other in partners if min(size, other) <= boundary}))


@lru_cache(maxsize=16)
def _boundary(percent: int) -> int:
    """The largest size up to which subsets are fewer than the parts of a list."""
    size = 1
    while sum(comb(size + 1, c) for c in _subset_sizes(size + 1, size + 1, percent)) <= 4 * LEAST_MEMBERS + size:
        size += 1
    return size


def _parts(low: int, differ: int) -> int:
    """Parts into which a set of ``low`` members is dealt, so that as a rule more than
    ``differ`` of them get at least ``LEAST_MEMBERS``."""
    best, parts = (0.0, differ + 1), differ + 1
    while parts <= low:
        mean = low / parts
        thin = sum(exp(-mean) * mean**k / factorial(k) for k in range(LEAST_MEMBERS))
        full = parts * (1 - thin) - (parts * thin * (1 - thin)) ** 0.5
        if full > differ + 1:
            return parts
        best = max(best, (full, parts))
        parts += 1 + parts // 50
    return best[1]


@lru_cache(maxsize=100_000)
def _families(size: int, percent: int) -> tuple[tuple[int, int, int], ...]:
    """``number, parts, differ`` of the families of lists for a set: by its own size, and by
    the sizes of smaller partners. Linked sets have at most ``differ`` unlike parts."""
    found, low, number = [], _boundary(percent) + 1, 0
    while low <= size:
        high = max(low, int(low * FAMILY_RATIO))
        widest = 100 * high // percent
        if size <= widest:
            differ = (100 - percent) * (high + widest) // (100 + percent)
            found.append((number, _parts(low, differ), differ))
        low, number = high + 1, number + 1
    return tuple(found)


def _keys(members: np.ndarray, percent: int, common: np.ndarray) -> np.ndarray:
    """The keys of all lists that hold this set; ``common`` members are sorted and not none."""
    size, boundary = len(members), _boundary(percent)
    rare = common[np.minimum(np.searchsorted(common, members), len(common) - 1)] != members
    found = []
    total = members.sum(dtype=np.uint64)
    for shared in _subset_sizes(size, boundary, percent):
        dropped = np.array([sum(map(int, gone)) % (1 << 64) for gone in combinations(members, size - shared)], np.uint64)
        found.append(mixed(total - dropped + np.uint64(shared)))
    for number, parts, differ in _families(size, percent):
        # If too few parts are full, the set is dealt again. Of two linked sets both write
        # every deal up to the first in which one of them has enough full parts. A set
        # that never has enough also writes the thin parts of its last deal.
        for deal, (any_member, least) in enumerate(DEALS):
            seed = np.uint64((number * len(DEALS) + deal + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
            value = mixed(members + seed)
            part = ((value >> np.uint64(40)) * np.uint64(parts) >> np.uint64(24)).astype(np.int64)
            order = np.argsort(part)
            edges = np.searchsorted(part[order], np.arange(parts + 1))
            sums = np.diff(np.concatenate([[np.uint64(0)], np.cumsum(value[order], dtype=np.uint64)])[edges])
            counted = np.diff(edges) if any_member else np.bincount(part[rare], minlength=parts)
            full = counted >= least
            enough = full.sum() > differ
            if not enough and deal == len(DEALS) - 1:
                full[:] = True
            found.append(mixed(sums[full] + np.flatnonzero(full).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93) + seed))
            if enough:
                break
    return np.unique(np.concatenate(found))


def _name(members: np.ndarray) -> int:
    """One number for a whole set, the same for equal sets."""
    return int(mixed(members + np.uint64(len(members))).sum(dtype=np.uint64))


def _parities(members: np.ndarray) -> np.ndarray:
    """Whether each of so many buckets holds an odd number of members. Two sets differ in at
    least as many members as bits."""
    counts = np.bincount((members & np.uint64(64 * SKETCH_LONGS - 1)).astype(np.int64), minlength=64 * SKETCH_LONGS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def _signed(values) -> pa.Array:
    return pa.array(np.array(values, np.uint64).view(np.int64))


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Document ids and their sets, as sorted hashes."""
    for batch in batches:
        for first, data, offsets in text_slices(batch.column("text")):
            found = [np.unique(hashes) for hashes in shingles(data, offsets, size)]
            yield batch.column("doc_id").slice(first, len(found)), found


def named_sets(docs: DataFrame, size: int, members: bool = False) -> DataFrame:
    """``doc_id, n_shingles, node`` and on demand ``members`` and their parity ``bits``. Equal
    sets have one node."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, found in _sets(batches, size):
            columns = [ids, pa.array([len(s) for s in found], pa.int64()), _signed([_name(s) for s in found])]
            if members:
                ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(ends, np.concatenate(found).view(np.int64)))
                bits = np.concatenate([_parities(s) for s in found])
                columns.append(pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * SKETCH_LONGS, bits))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "node", "members", "bits"][:len(columns)])

    schema = "doc_id long, n_shingles long, node long" + (", members array<long>, bits array<long>" if members else "")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(rows, schema)


def _frequent(sets: list[np.ndarray]) -> pa.RecordBatch:
    """The members that half of ``COMMON_SHARE`` of these sets have, with their counts."""
    values, counts = np.unique(np.concatenate(sets), return_counts=True)
    often = 2 * counts >= COMMON_SHARE * len(sets)
    return pa.RecordBatch.from_arrays([_signed(values[often]), pa.array(counts[often])], ["member", "n"])


def common_members(docs: DataFrame, size: int) -> np.ndarray:
    """Hashes of the n-grams that occur in many documents, counted over all of them.

    Blocks of documents in which an n-gram is rare leave it out. Together they hide less than
    half of ``COMMON_SHARE``, so everything that common is found, and nothing half as rare.
    The number found is bounded by the length of a text over that share, whatever the size of
    the corpus.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held = [], 0
        for _, found in _sets(batches, size):
            block += found
            held += sum(map(len, found))
            if held >= COUNTED_MEMBERS:
                yield _frequent(block)
                block, held = [], 0
        if block:
            yield _frequent(block)

    least = max(3.0, COMMON_SHARE / 2 * docs.count())
    counts = docs.select("doc_id", "text").mapInArrow(rows, "member long, n long").groupBy("member").agg(F.sum("n").alias("n"))
    found = counts.where(F.col("n") >= least).select("member").toArrow()["member"].to_numpy()
    return np.append(np.sort(found.view(np.uint64)), np.uint64(0))[:max(1, len(found))]


def list_entries(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``key, node`` for every list that a set is in. Copies that one task meets together
    write their entries once."""
    common = common_members(docs, size)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found in _sets(batches, size):
            named = {_name(s): s for s in found if len(s)}
            keys = [_keys(s, percent, common) for s in named.values()]
            if keys:
                nodes = np.repeat(np.array(list(named), np.uint64), [len(k) for k in keys])
                yield pa.RecordBatch.from_arrays([_signed(np.concatenate(keys)), _signed(nodes)], ["key", "node"])

    return docs.select("doc_id", "text").mapInArrow(rows, "key long, node long")


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by ``key, node``: those of keys with several nodes, each with the
    key's first node as ``head``. Holds one batch, however long a list is."""
    last = head = None
    alone = False
    for batch in batches:
        keys, nodes = (np.asarray(batch.column(i)) for i in (0, 1))
        if last is not None:
            keys, nodes = np.append(last[0], keys), np.append(last[1], nodes)
        fresh = np.append(True, (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1]))
        keys, nodes = keys[fresh], nodes[fresh]
        if not len(keys):
            continue
        new = np.append(True, keys[1:] != keys[:-1])
        heads = nodes[np.flatnonzero(new)]
        if last is not None:
            heads[0] = head
        heads = heads[np.cumsum(new) - 1]
        follows = ~new
        # A list's first node is written when its second one comes.
        second = follows & np.append(False, new[:-1])
        if last is not None and not alone and len(second) > 1:
            second[1] = False
        out = [np.concatenate(pair) for pair in (
            (keys[follows], keys[second]), (nodes[follows], heads[second]), (heads[follows], heads[second]))]
        alone = bool(new[-1]) and (last is None or len(keys) > 1 or alone)
        last, head = (keys[-1], nodes[-1]), heads[-1]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in out], ["key", "node", "head"])


def _distinct_lists(lists: DataFrame) -> DataFrame:
    """Of lists that hold the same nodes, and so give the same pairs, the one with the least key."""
    contents = lists.groupBy("key").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("x"), F.bit_xor(F.xxhash64("node", F.lit(1))).alias("y"))
    kept = contents.groupBy("n", "x", "y").agg(F.min("key").alias("key")).select("key")
    return lists.join(kept, "key", "left_semi")


def _with_earlier(lists: DataFrame) -> DataFrame:
    """``lists`` with the keys just before each one among the lists of its node."""
    before = Window.partitionBy("node").orderBy("key").rowsBetween(-EARLIER_LISTS, -1)
    return lists.withColumn("earlier", F.collect_list("key").over(before))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose sets are linked."""
    left = sets.select(F.col("node").alias("a"), F.col("members").alias("_a"))
    right = sets.select(F.col("node").alias("b"), F.col("members").alias("_b"))
    common = F.size(F.array_intersect("_a", "_b"))
    union = F.size("_a") + F.size("_b") - common
    return pairs.join(left, "a").join(right, "b").where(100 * common >= percent * union).select("a", "b")


def _compared_sets(docs: DataFrame, light: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """The members of the sets that share a list with another."""
    chosen = light.join(nodes, "node", "left_semi").groupBy("node").agg(F.min("doc_id").alias("_chosen"))
    rows = docs.join(chosen, docs["doc_id"] == chosen["_chosen"], "left_semi")
    return named_sets(rows, size, members=True).select("node", "n_shingles", "members", "bits")


def _parted(lists: DataFrame, joined: DataFrame, sets: DataFrame) -> DataFrame:
    """Members of lists that still hold several components, with component and sketch."""
    sizes = sets.select(F.col("node").alias("_sized"), "n_shingles", *(F.col("bits")[i].alias(b) for i, b in enumerate(BITS)))
    placed = lists.join(joined, lists["node"] == joined["id"], "left").join(sizes, lists["node"] == sizes["_sized"])
    placed = placed.select("key", "node", "earlier", "n_shingles", *BITS, F.coalesce("component", "node").alias("component"))
    parted = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return staged(placed.join(parted.where("low <> high").select("key"), "key"), "parted-lists")


def _near(percent: int) -> Column:
    """Whether ``a`` and ``b`` of a join can be linked: linked sets share so much that they
    differ in few members, and so in few bits."""
    differ = reduce(add, (F.bit_count(F.col(f"a.{b}").bitwiseXOR(F.col(f"b.{b}"))) for b in BITS))
    return (100 + percent) * differ <= (100 - percent) * (F.col("a.n_shingles") + F.col("b.n_shingles"))


def _with_random_heads(parted: DataFrame, percent: int, seed: int) -> DataFrame:
    """Pairs of each member of a list with one that is drawn for the list, unless both are in
    one component. Members of a large group meet another of it in each of their lists."""
    rows = F.struct(F.xxhash64(F.lit(seed), "key", "node").alias("_drawn"), *parted.columns)
    heads = parted.groupBy("key").agg(F.min(rows).alias("_head")).select("_head.*")
    a, b = parted.alias("a"), heads.alias("b")
    pairs = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.component") != F.col("b.component")) & _near(percent))
    return pairs.select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b")).distinct()


def _across(parted: DataFrame, percent: int) -> DataFrame:
    """All pairs that share a list but no component, some of them repeated. A pair is left to an
    earlier list that it is known to share; the first list it shares always gives it."""
    a, b = parted.alias("a"), parted.alias("b")
    pairs = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.component") < F.col("b.component")) & _near(percent)
                   & ~F.arrays_overlap("a.earlier", "b.earlier"))
    return pairs.select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))


def _edges(joined: DataFrame) -> DataFrame:
    """Links that give the components of ``joined``."""
    return joined.select(F.col("id").alias("a"), F.col("component").alias("b"))


def alike_groups(docs: DataFrame, size: int = 4, percent: int = 85) -> DataFrame:
    """``doc_id, n_shingles, component_id``: the component is the smallest id reachable by
    links."""
    light = staged(named_sets(docs, size), "named-sets")
    entries = list_entries(docs, size, percent)
    lists = staged(entries.repartition("key").sortWithinPartitions("key", "node").mapInArrow(
        _listed, "key long, node long, head long"), "shared-lists")
    lists = staged(_with_earlier(_distinct_lists(lists)), "distinct-lists")
    sets = staged(_compared_sets(docs, light, lists.select("node").distinct(), size), "compared-sets")
    heads = lists.where("node <> head").select(F.col("head").alias("a"), F.col("node").alias("b")).distinct()
    joined = components(_verified(heads, sets, percent))
    parted = _parted(lists, joined, sets)
    for seed in range(HEAD_ROUNDS):
        more = staged(_verified(_with_random_heads(parted, percent, seed), sets, percent), "links")
        if more.isEmpty():
            break
        joined = components(_edges(joined).union(more))
        parted = _parted(lists, joined, sets)
    joined = components(_edges(joined).union(_verified(_across(parted, percent).distinct(), sets, percent)))
    placed = light.join(joined, light["node"] == joined["id"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "node").alias("_component"))
    least = placed.where("n_shingles > 0").groupBy("_component").agg(F.min("doc_id").alias("_least"))
    return placed.join(least, "_component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("_least")).otherwise(F.col("doc_id")).alias("component_id"))


def keep_one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each component left, the one with the smallest id."""
    others = alike_groups(docs, size, percent).where("doc_id <> component_id").select(F.col("doc_id").alias("_other"))
    return docs.join(others, docs["doc_id"] == others["_other"], "left_anti")


def alike_groups_query(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near copies among the documents under ``root``."""
    return alike_groups(spark.read.parquet(f"{root}/documents.parquet"))
