"""The best documents for each query by the words they share, from trees of documents.

Only words of queries can add to a score. A document becomes the list of those it holds,
the most common first, and documents whose lists begin alike share a path in a tree. Each
subtree knows how often its documents hold a word at most, and how short the shortest is,
which bounds the score of all of them. A query goes through the tree depth first, the most
promising branch first, and leaves out branches that cannot reach its best documents so
far. The bounds are exact, so no document is lost.

Every task builds trees over its own documents, in blocks of bounded size, and keeps the
best documents of each query. Only those meet in the end.

A term is a longest run of letters, digits and non-ASCII characters, letters A-Z in lower
case. NULL and empty texts have none: such queries give no rows, such documents are never
found. Rows that repeat an ``item_id`` are one query with the terms of all; repeated
documents are ranked each by itself, equal scores by ascending ``doc_id``. Other columns are
not read, so their names cannot clash. Without documents or queries the result is empty.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.staging import staged
from strata.llm.text_arrays import LOWER, PUNCTUATION, running_hash, stretch_hash, text_slices, words

# Terms of queries that are sought in one pass over the documents, beyond the first query.
PASS_TERMS = 2_000_000
# A tree is built over documents that hold about this many terms of queries.
TREE_TERMS = 1_000_000
# Paths are told apart by their first terms; smaller subtrees are searched as a whole.
PATH_TERMS = 48
LEAF_DOCS = 32

VECTORS = "doc_id long, n long, terms array<int>, times array<int>"
FOUND = "item long, doc_id long, score long"


def _terms(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, term hashes and text bounds of runs of texts."""
    for first, data, offsets in text_slices(column):
        data = LOWER[data]
        starts, ends, bounds = words(data, offsets, PUNCTUATION)
        yield first, stretch_hash(running_hash(data), starts, ends), bounds


def query_passes(items: DataFrame) -> Iterator[dict[int | None, np.ndarray]]:
    """The distinct terms of each query, as many queries at a time as one pass seeks."""
    held, size = {}, 0
    rows = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).orderBy("item_id")
    for row in rows.toLocalIterator():
        if size >= PASS_TERMS and row["item_id"] not in held:
            yield held
            held, size = {}, 0
        for _, hashes, _ in _terms(pa.array([row["text"]], pa.string())):
            held[row["item_id"]] = np.union1d(held.get(row["item_id"], hashes[:0]), hashes)
            size += len(hashes)
    if size:
        yield held


def restricted_vectors(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``doc_id``, the document's number of terms ``n``, and the places in ``vocabulary`` of
    those it names, with how often each occurs."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, bounds in _terms(batch.column("text")):
                at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = np.flatnonzero(vocabulary[at] == hashes)
                text = np.searchsorted(bounds, known, "right") - 1
                keys, times = np.unique(text * len(vocabulary) + at[known], return_counts=True)
                offsets = pa.array(np.searchsorted(keys, np.arange(len(bounds)) * len(vocabulary)), pa.int32())
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, len(bounds) - 1), pa.array(np.diff(bounds), pa.int64()),
                    pa.ListArray.from_arrays(offsets, pa.array(keys % len(vocabulary), pa.int32())),
                    pa.ListArray.from_arrays(offsets, pa.array(times, pa.int32()))], ["doc_id", "n", "terms", "times"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(rows, VECTORS)


def gain(weight: np.ndarray, times: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What a term adds to a score: more for each occurrence, less for a greater ``m``."""
    return weight * (1_000_000_000 * times // (1000 * times + 8 * m))


@dataclass(frozen=True)
class Postings:
    """Which owners (documents or subtrees) hold a term, and how often at most."""

    owners: np.ndarray
    terms: np.ndarray
    times: np.ndarray

    def most(self, owners: np.ndarray) -> Postings:
        """The same for greater owners, each holding all that ``owners`` maps to it."""
        order = np.lexsort((self.terms, owners))
        owners, terms, times = owners[order], self.terms[order], self.times[order]
        new = np.flatnonzero(np.append(True, (owners[1:] != owners[:-1]) | (terms[1:] != terms[:-1])))
        return Postings(owners[new], terms[new], np.maximum.reduceat(times, new))


class DocumentTree:
    """Documents in the order of their paths; each subtree is a range of them.

    ``terms`` are numbers in the order of frequency, ascending within each document, and
    ``bounds`` the first of each document. ``m`` is the length factor of each document.
    """

    def __init__(self, doc_ids: np.ndarray, m: np.ndarray, bounds: np.ndarray, terms: np.ndarray, times: np.ndarray):
        size = np.diff(bounds)
        paths = np.zeros((len(size), PATH_TERMS), ">i4")
        row = np.repeat(np.arange(len(size)), size)
        depth = np.arange(len(terms)) - np.repeat(bounds[:-1], size)
        on_path = depth < PATH_TERMS
        paths[row[on_path], depth[on_path]] = terms[on_path] + 1
        keys = [path.tobytes() for path in paths]
        order = np.array(sorted(range(len(keys)), key=keys.__getitem__))
        paths = paths[order]
        self.doc_ids, self.m, size = doc_ids[order], m[order], size[order]
        self.bounds = np.concatenate([[0], np.cumsum(size)])
        source = np.repeat(bounds[:-1][order] - self.bounds[:-1], size) + np.arange(len(terms))
        self.terms, self.times = terms[source], times[source]
        differ = paths[1:] != paths[:-1]
        shared = np.where(differ.any(1), differ.argmax(1), PATH_TERMS)
        self._split(shared)
        self._bound()

    def _split(self, shared: np.ndarray) -> None:
        """Cut ranges of documents where their paths part; ``shared`` is how many terms each
        path has in common with the one before."""
        self.ranges, self.parents, self.levels, self.children = [(0, len(self.doc_ids))], [-1], [0], [[]]
        pending = [0]
        while pending:
            node = pending.pop()
            low, high = self.ranges[node]
            common = shared[low:high - 1]
            if high - low <= LEAF_DOCS or common.min() == PATH_TERMS:
                continue
            cuts = [low, *(np.flatnonzero(common == common.min()) + low + 1).tolist(), high]
            start = low
            for cut, following in zip(cuts[1:], [*cuts[2:], None], strict=True):
                # Neighbours that are small are searched together.
                if following is None or following - start > LEAF_DOCS:
                    if (start, cut) == (low, high):
                        break
                    self.children[node].append(len(self.ranges))
                    pending.append(len(self.ranges))
                    self.ranges.append((start, cut))
                    self.parents.append(node)
                    self.levels.append(self.levels[node] + 1)
                    self.children.append([])
                    start = cut

    def _bound(self) -> None:
        """How often the documents of each subtree hold a term at most, by term."""
        parents, levels = np.array(self.parents), np.array(self.levels)
        leaves = [n for n, below in enumerate(self.children) if not below]
        leaf_of = np.zeros(len(self.doc_ids), np.int64)
        for leaf in leaves:
            low, high = self.ranges[leaf]
            leaf_of[low:high] = leaf
        held = Postings(np.repeat(leaf_of, np.diff(self.bounds)), self.terms, self.times).most(
            np.repeat(leaf_of, np.diff(self.bounds)))
        done = []
        for level in range(int(levels.max()), 0, -1):
            deep = levels[held.owners] == level
            done.append(Postings(held.owners[deep], held.terms[deep], held.times[deep]))
            held = Postings(held.owners, held.terms, held.times).most(np.where(deep, parents[held.owners], held.owners))
        done.append(held)
        owners, terms, times = (np.concatenate([getattr(p, name) for p in done]) for name in ("owners", "terms", "times"))
        order = np.argsort(terms, kind="stable")
        self.subtrees = Postings(owners[order], terms[order], times[order])
        self.least_m = np.array([self.m[low:high].min() for low, high in self.ranges])

    def search(self, terms: np.ndarray, weights: np.ndarray, all_weights: np.ndarray, best: Best) -> None:
        """Add the documents to ``best`` that belong there. ``all_weights`` has the query's
        weight of each term, zero for others."""
        firsts, lasts = (np.searchsorted(self.subtrees.terms, terms, side) for side in ("left", "right"))
        many = lasts - firsts
        at = np.arange(many.sum()) + np.repeat(firsts - np.cumsum(many) + many, many)
        owners = self.subtrees.owners[at]
        added = gain(np.repeat(weights, many), self.subtrees.times[at], self.least_m[owners])
        bounds = np.zeros(len(self.ranges), np.int64)
        np.add.at(bounds, owners, added)
        bounds = bounds.tolist()
        pending = [0]
        while pending:
            node = pending.pop()
            if bounds[node] < best.least:
                continue
            if self.children[node]:
                pending.extend(sorted(self.children[node], key=bounds.__getitem__))
                continue
            low, high = self.ranges[node]
            first, last = self.bounds[low], self.bounds[high]
            of_doc = np.repeat(np.arange(high - low), np.diff(self.bounds[low:high + 1]))
            added = gain(all_weights[self.terms[first:last]], self.times[first:last], self.m[low:high][of_doc])
            scores = np.zeros(high - low, np.int64)
            np.add.at(scores, of_doc, added)
            best.add(scores, self.doc_ids[low:high])


class Best:
    """The documents of the highest scores above 0, equal ones by ascending id."""

    def __init__(self, size: int):
        self.size, self.held, self.least = size, [], 1

    def add(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        good = np.flatnonzero(scores >= self.least)
        if len(good):
            good = good[np.lexsort((doc_ids[good], -scores[good]))[:self.size]]
            self.held = sorted([*self.held, *zip((-scores[good]).tolist(), doc_ids[good].tolist(), strict=True)])[:self.size]
            if len(self.held) == self.size:
                self.least = -self.held[-1][0]


def _trees(batches: Iterator[pa.RecordBatch], numbers: np.ndarray, docs: int, total: int) -> Iterator[DocumentTree]:
    """Trees over the vectors, with terms renamed by ``numbers``."""
    def tree() -> DocumentTree:
        table = pa.Table.from_batches(held).combine_chunks()
        terms, times = table.column("terms").combine_chunks(), table.column("times").combine_chunks()
        bounds = terms.offsets.to_numpy().astype(np.int64)
        found = numbers[terms.values.to_numpy()[bounds[0]:bounds[-1]]]
        often = times.values.to_numpy()[bounds[0]:bounds[-1]].astype(np.int64)
        bounds = bounds - bounds[0]
        order = np.lexsort((found, np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))))
        m = 10 + 90 * table.column("n").to_numpy() * docs // total
        return DocumentTree(table.column("doc_id").to_numpy(), m, bounds, found[order], often[order])

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch.column("terms").flatten())
        if size >= TREE_TERMS:
            yield tree()
            held, size = [], 0
    if size:
        yield tree()


def _search_pass(docs: DataFrame, queries: dict[int | None, np.ndarray], top: int) -> DataFrame:
    ids, vocabulary = list(queries), np.unique(np.concatenate(list(queries.values())))
    vectors = staged(restricted_vectors(docs, vocabulary), "term-vectors")
    count, total = vectors.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    df = np.zeros(len(vocabulary), np.int64)
    # One row for each term of the queries of this pass.
    for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        df[row["term"]] = row["count"]
    by_frequency = np.argsort(-df, kind="stable")
    numbers = np.empty(len(df), np.int64)
    numbers[by_frequency] = np.arange(len(df))
    weights = np.array([math.floor(1000 * math.log((2 * count + 2) / (2 * n + 1))) for n in df[by_frequency].tolist()], np.int64)
    sought = [np.sort(numbers[np.searchsorted(vocabulary, terms)]) for terms in queries.values()]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(top) for _ in sought]
        all_weights = np.zeros(len(weights), np.int64)
        for tree in _trees(batches, numbers, count, total):
            for terms, found in zip(sought, best, strict=True):
                all_weights[terms] = weights[terms]
                tree.search(terms, weights[terms], all_weights, found)
                all_weights[terms] = 0
        out = [(item, doc_id, -score) for item, found in enumerate(best) for score, doc_id in found.held]
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out, strict=True)], ["item", "doc_id", "score"])

    found = vectors.where(F.size("terms") > 0).mapInArrow(rows, FOUND)
    named = docs.sparkSession.createDataFrame(list(enumerate(ids)), "item long, item_id long")
    return found.join(F.broadcast(named), "item").select("item_id", "doc_id", "score")


def best_documents(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score`` of each query's ``top`` documents with a score above 0.

    A term that few documents hold weighs more; further occurrences in one document add less
    and less, and less in long documents.
    """
    passes = [_search_pass(docs, queries, top) for queries in query_passes(items)]
    if not passes:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.union, passes).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def best_documents_query(spark: SparkSession, root: str) -> DataFrame:
    """The ten best rows of ``documents`` for each row of ``benchmark`` under ``root``."""
    return best_documents(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
