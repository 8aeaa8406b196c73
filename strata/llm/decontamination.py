"""Find test items that leaked into training texts, also edited or paraphrased ones.

Three successive words of an item are a seed, and so are three of four with the third left
out. Both kinds are also taken from the texts, so a copy has seeds even where every third
word was replaced, dropped or put in. Where a text holds seeds of an item close together,
the words around them are aligned with the item (Smith-Waterman on words, letters A-Z in
lower case, punctuation ignored). No seed is left out for being frequent: a stretch that
has too few of the item's words to reach the score is passed over before the alignment.
A copy with a strange word after each single word has no seeds and is not found.

Items are held in blocks of bounded size, and each block reads the texts once, so the
memory of a task does not grow with the number of items. NULL and empty texts and items
match nothing. Repeated items are reported under each of their ids. An item shorter than
three words is sought as one run. Columns beside ``doc_id``, ``item_id`` and ``text`` are
not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text_arrays import PUNCTUATION, chain, chain_of, running_hash, stretch_hash, text_slices, words

SEED_WORDS = 3
MATCH, MISMATCH, GAP = 2, -1, -1
# Words of test items that one block holds at most, beyond its first item.
BLOCK_WORDS = 500_000


@dataclass(frozen=True)
class Block:
    """Items as word hashes; ``seeds`` is sorted, ``owners`` names the item of each seed."""

    ids: np.ndarray
    items: list[np.ndarray]
    seeds: np.ndarray
    owners: np.ndarray


def _tokens(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    for first, data, offsets in text_slices(column):
        starts, ends, bounds = words(data, offsets, PUNCTUATION)
        yield first, stretch_hash(running_hash(data), starts, ends), bounds, starts, offsets


def item_blocks(items: DataFrame) -> Iterator[Block]:
    """The items in blocks; the driver holds one block at a time."""
    ids: list[int] = []
    held: list[np.ndarray] = []

    def block() -> Block:
        runs = [np.unique(_runs(item, min(SEED_WORDS, len(item)))[0]) for item in held]
        seeds = np.concatenate(runs)
        owners = np.repeat(np.arange(len(held)), [len(r) for r in runs])
        order = np.argsort(seeds, kind="stable")
        return Block(np.array(ids), list(held), seeds[order], owners[order])

    for row in items.select("item_id", F.lower("text").alias("text")).where("item_id IS NOT NULL").toLocalIterator(prefetchPartitions=False):
        for _, tokens, _, _, _ in _tokens(pa.array([row["text"]], pa.string())):
            if len(tokens):
                ids.append(row["item_id"])
                held.append(tokens)
        if sum(map(len, held)) >= BLOCK_WORDS:
            yield block()
            ids, held = [], []
    if held:
        yield block()


def _runs(tokens: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of each run of ``size`` words, for seeds also of those with a gap."""
    runs = [chain(tokens, size)]
    if size == SEED_WORDS and len(tokens) > size:
        runs.append(chain_of([tokens[:-3], tokens[1:-2], tokens[3:]]))
    return np.concatenate(runs), np.concatenate([np.arange(len(r)) for r in runs])


def align(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """The best local alignment's score and the end of its stretch of ``text``."""
    steps = np.arange(len(text) + 1) * -GAP
    above = np.zeros(len(text) + 1, np.int64)
    best, end = 0, 0
    for word in item:
        row = np.maximum(above + GAP, 0)
        row[1:] = np.maximum(row[1:], above[:-1] + np.where(text == word, MATCH, MISMATCH))
        # A gap in the text costs by its length, so a running maximum covers them all.
        above = np.maximum.accumulate(row + steps) - steps
        top = int(above.argmax())
        if above[top] > best:
            best, end = int(above[top]), top
    return best, end


def _candidates(tokens: np.ndarray, bounds: np.ndarray, block: Block, sizes: list[int]) -> Iterator[tuple[int, int, np.ndarray]]:
    """``text, item, places`` of seeds that lie close together, for texts that begin at ``bounds``."""
    lengths = np.array([len(item) for item in block.items])
    found = []
    for size in sizes:
        runs, at = _runs(tokens, size)
        low = np.searchsorted(block.seeds, runs)
        hit = np.flatnonzero(block.seeds[np.minimum(low, len(block.seeds) - 1)] == runs)
        low, at = low[hit], at[hit]
        many = np.searchsorted(block.seeds, runs[hit], "right") - low
        within = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        found.append((block.owners[np.repeat(low, many) + within], np.repeat(at, many)))
    owners, places = (np.concatenate(part) for part in zip(*found, strict=True))
    texts = np.searchsorted(bounds, places, "right") - 1
    order = np.lexsort((places, owners, texts))
    owners, places, texts = owners[order], places[order], texts[order]
    new = np.append(True, (np.diff(texts) > 0) | (np.diff(owners) > 0) | (np.diff(places) > 0))[:len(places)]
    owners, places, texts = owners[new], places[new], texts[new]
    near = (np.diff(texts) == 0) & (np.diff(owners) == 0) & (np.diff(places) <= lengths[owners[1:]])
    # One shared seed is chance, except for items that hardly have more.
    kept = (np.append(near, False) | np.append(False, near))[:len(places)] | (lengths[owners] <= 2 * SEED_WORDS)
    owners, places, texts = owners[kept], places[kept], texts[kept]
    cuts = np.flatnonzero((np.diff(texts) > 0) | (np.diff(owners) > 0)) + 1
    for first, last in zip([0, *cuts], [*cuts, len(places)], strict=True):
        if last > first:
            yield int(texts[first]), int(owners[first]), places[first:last] - bounds[texts[first]]


def _best_match(tokens: np.ndarray, item: np.ndarray, at: np.ndarray, share: float) -> tuple[float, int, int] | None:
    """``score, first word, end word`` of the item's best match near the places ``at``."""
    best = (0.0, 0, 0)
    for group in np.split(at, np.flatnonzero(np.diff(at) > 2 * len(item)) + 1):
        first = max(0, int(group[0]) - 2 * len(item))
        stretch = tokens[first:int(group[-1]) + 2 * len(item) + SEED_WORDS]
        if np.isin(item, stretch).sum() < share * len(item):
            continue
        score, end = align(item, stretch)
        if score > best[0]:
            _, length = align(item[::-1], stretch[:end][::-1])
            best = (score, first + end - length, first + end)
    score = best[0] / (MATCH * len(item))
    return (score, *best[1:]) if best[0] and score >= share else None


def find_leaks(docs: DataFrame, items: DataFrame, share: float = 0.5) -> DataFrame:
    """``doc_id, item_id, score, first_word, end_word`` for each text and item that match.

    ``score`` is the alignment's share of what the whole item would reach, at least ``share``.
    """
    schema = "doc_id long, item_id long, score double, first_word long, end_word long"
    found = docs.sparkSession.createDataFrame([], schema)
    for block in item_blocks(items):
        sizes = sorted({min(SEED_WORDS, len(item)) for item in block.items})

        def rows(batches: Iterator[pa.RecordBatch], block=block, sizes=sizes) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                out = []
                ids = batch.column("doc_id")
                for first, tokens, bounds, _, _ in _tokens(batch.column("text")):
                    for row, owner, at in _candidates(tokens, bounds, block, sizes):
                        match = _best_match(tokens[bounds[row]:bounds[row + 1]], block.items[owner], at, share)
                        if match:
                            out.append((ids[first + row].as_py(), int(block.ids[owner]), *match))
                yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in out], pa_schema)

        names = ["doc_id", "item_id", "score", "first_word", "end_word"]
        pa_schema = pa.schema([(n, pa.float64() if n == "score" else pa.int64()) for n in names])
        found = found.union(docs.select(F.col("doc_id").cast("long"), F.lower("text").alias("text")).mapInArrow(rows, schema))
    return found


def without_leaks(docs: DataFrame, items: DataFrame, share: float = 0.5) -> DataFrame:
    """``docs`` without the documents that hold a test item."""
    leaked = find_leaks(docs, items, share).select(F.col("doc_id").alias("_leaked")).distinct()
    return docs.join(leaked, docs["doc_id"] == leaked["_leaked"], "left_anti")


def leaked_items_query(spark: SparkSession, root: str) -> DataFrame:
    """Test items of ``benchmark`` found in ``documents`` under ``root``."""
    return find_leaks(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
