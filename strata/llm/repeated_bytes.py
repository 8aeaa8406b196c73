"""Find every stretch of at least 200 bytes that occurs more than once in a corpus.

This refines buckets of equal strings, as suffix sorting by bucket pointers does, but only
at chosen places, since a row per byte would be many times the corpus:

1. In every window of 200 bytes the 73-byte string with the least hash is its anchor. Equal
   windows have equal anchors at the same place. Anchors are put into buckets by their own
   73 bytes; one that is alone in its bucket belongs to no repeated window and is dropped.
2. Each bucket is refined by the text around its members. Members that agree on all windows
   around them are settled, and one of them stands for the rest.
3. The windows of members that differ are taken in blocks of 16 neighbours. A block that
   recurs as a whole is settled, again with one standing for the rest; one whose common
   middle does not recur has no repeated window.
4. Every window of the blocks that are left is looked up by its own hash.

Texts are UTF-8 bytes; NULL and empty texts have none. Matches never cross documents, but
may lie in one document and may overlap. Document ids must be unique and not NULL. Equal
strings are brought together by Spark's sort, which can spill to disk, so no bucket has to
fit into memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.staging import staged
from strata.llm.text_arrays import running_hash, stretch_hash, text_slices

LEAST = 200
SPAN = 128  # windows that hold one anchor; a power of two
ANCHOR = LEAST - SPAN + 1
BLOCK = 16  # neighbouring windows that are first compared together; divides SPAN


def _extreme(values: np.ndarray, best: np.ufunc) -> np.ndarray:
    """``best`` of each ``SPAN`` neighbours."""
    step = 1
    while step < SPAN:
        values = best(values[:-step], values[step:])
        step *= 2
    return values


def anchors(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the anchors, given the hash at every place, and each window's least hash."""
    least = _extreme(hashes, np.minimum)
    edge = np.zeros(SPAN - 1, np.uint64)
    return np.flatnonzero(_extreme(np.concatenate([edge, least, edge]), np.maximum) == hashes), least


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, int, int, np.ndarray]]:
    """``batch, row, bytes, sums`` of every text that has a window."""
    for batch in batches:
        for first, data, offsets in text_slices(batch.column("text")):
            for row in np.flatnonzero(np.diff(offsets) >= LEAST):
                own = data[offsets[row]:offsets[row + 1]]
                yield batch, first + int(row), len(own), running_hash(own)


def _hashes(sums: np.ndarray) -> np.ndarray:
    """Hash of the anchor-sized string at every place."""
    places = np.arange(len(sums) - ANCHOR)
    return stretch_hash(sums, places, places + ANCHOR)


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _gathered(rows: Iterator[tuple[np.ndarray, ...]], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Columns of single texts put together to batches; unsigned columns are hashes."""
    held: list[tuple[np.ndarray, ...]] = []
    size = 0

    def out() -> pa.RecordBatch:
        parts = [np.concatenate(column) for column in zip(*held, strict=True)]
        return pa.RecordBatch.from_arrays([_signed(part) if part.dtype == np.uint64 else pa.array(part) for part in parts], names)

    for columns in rows:
        held.append(columns)
        size += len(columns[0])
        if size > 50_000:
            yield out()
            held, size = [], 0
    if held:
        yield out()


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple[np.ndarray, ...]]:
        for batch, row, size, sums in _texts(batches):
            hashes = _hashes(sums)
            places, _ = anchors(hashes)
            low, high = np.maximum(places - SPAN + 1, 0), np.minimum(places + LEAST, size)
            around = stretch_hash(sums, low, high) + (places - low).astype(np.uint64)
            yield hashes[places], around, np.full(len(places), batch.column("doc_id")[row].as_py()), places.astype(np.int32)

    return _gathered(rows(), ["anchor", "around", "doc_id", "place"])


def _own_windows(hashes: np.ndarray, least: np.ndarray, place: int) -> np.ndarray:
    """The windows whose anchor is at ``place``, which are neighbours."""
    low, high = max(0, place - SPAN + 1), min(place, len(least) - 1)
    theirs = np.flatnonzero(least[low:high + 1] == hashes[place]) + low
    # A window belongs to the first of equal anchors in it.
    before = np.flatnonzero(hashes[low:place] == hashes[place])
    return theirs[theirs > low + before[-1]] if len(before) else theirs


def _ranges(firsts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.arange(sizes.sum()) + np.repeat(firsts - np.cumsum(sizes) + sizes, sizes)


def _block_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Two rows for each block of windows of the anchors listed in ``places``: one keyed by
    all bytes of its windows (``whole``), one by the bytes that any window there has."""

    def rows() -> Iterator[tuple[np.ndarray, ...]]:
        for batch, row, _, sums in _texts(batches):
            hashes = _hashes(sums)
            _, least = anchors(hashes)
            places = np.array(batch.column("places")[row].as_py(), np.int64)
            own = [_own_windows(hashes, least, place) for place in places.tolist()]
            windows, place = np.concatenate(own), np.repeat(places, [len(w) for w in own])
            if not len(windows):
                continue
            # Blocks are counted from the anchor, so that equal windows lie in equal blocks.
            block = (place - windows) // BLOCK
            new = np.append(True, (np.diff(place) != 0) | (np.diff(block) != 0))
            first, last = windows[new], windows[np.append(new[1:], True)]
            middle = (place - block * BLOCK)[new]
            keys = stretch_hash(sums, first, last + LEAST), stretch_hash(sums, middle, middle - BLOCK + 1 + LEAST)
            yield (np.concatenate(keys), np.full(2 * len(first), batch.column("doc_id")[row].as_py()),
                   np.tile(first * BLOCK + last - first, 2), np.repeat([True, False], len(first)))

    return _gathered(rows(), ["key", "doc_id", "block", "whole"])


def _window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each window of the listed ``blocks``."""

    def rows() -> Iterator[tuple[np.ndarray, ...]]:
        for batch, row, _, sums in _texts(batches):
            blocks = np.array(batch.column("blocks")[row].as_py(), np.int64)
            windows = _ranges(blocks // BLOCK, blocks % BLOCK + 1)
            yield stretch_hash(sums, windows, windows + LEAST), np.full(len(windows), batch.column("doc_id")[row].as_py()), windows.astype(np.int32)

    return _gathered(rows(), ["key", "doc_id", "start"])


def _recurring(rows: DataFrame, place: str) -> DataFrame:
    """The rows whose ``key`` occurs more than once; ``later`` is false for one row of each key."""
    order = Window.partitionBy("key").orderBy("doc_id", place)
    looked = rows.withColumns({"later": F.lag("doc_id").over(order).isNotNull(), "followed": F.lead("doc_id").over(order).isNotNull()})
    return looked.where("later OR followed").drop("key", "followed")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, start, end``: stretches of bytes covered by repeated windows. They may
    overlap; documents without any are missing."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    bucket = Window.partitionBy("anchor")
    order = bucket.orderBy("around")
    rows = texts.mapInArrow(_anchor_rows, "anchor long, around long, doc_id long, place int")
    looked = rows.withColumns({
        "before": F.lag("around").over(order), "after": F.lead("around").over(order),
        "low": F.min("around").over(bucket), "high": F.max("around").over(bucket)})
    settled = F.coalesce(F.col("before") == F.col("around"), F.lit(False)) | F.coalesce(F.col("after") == F.col("around"), F.lit(False))
    differs = (F.col("low") != F.col("high")) & ~F.coalesce(F.col("before") == F.col("around"), F.lit(False))
    marked = staged(looked.select("doc_id", "place", settled.alias("settled"), differs.alias("differs")).where("settled OR differs"), "anchors")
    places = marked.where("differs").groupBy("doc_id").agg(F.collect_list("place").alias("places"))
    blocks = staged(_recurring(texts.join(places, "doc_id").mapInArrow(
        _block_rows, "key long, doc_id long, block long, whole boolean"), "block"), "blocks")
    left = blocks.groupBy("doc_id").agg(F.array_except(
        F.collect_list(F.when(~F.col("whole"), F.col("block"))),
        F.collect_list(F.when(F.col("whole") & F.col("later"), F.col("block")))).alias("blocks")).where("size(blocks) > 0")
    windows = _recurring(texts.join(left, "doc_id").mapInArrow(_window_rows, "key long, doc_id long, start int"), "start")
    first = F.floor(F.col("block") / BLOCK).cast("int")
    whole = blocks.where("whole").select("doc_id", first.alias("start"), (first + F.col("block") % BLOCK + LEAST).cast("int").alias("end"))
    refined = whole.union(windows.select("doc_id", "start", (F.col("start") + LEAST).alias("end")))
    around = marked.where("settled").select(
        "doc_id", F.greatest(F.col("place") - SPAN + 1, F.lit(0)).alias("start"), (F.col("place") + LEAST).alias("end"))
    return around.union(refined)


def _kept(data: bytes, spans: list[dict]) -> tuple[list[bytes], int]:
    """What lies outside the spans, and how many separate spans there are."""
    kept, at, count = [], 0, 0
    reached = -1
    for start, end in sorted((s["start"], min(s["end"], len(data))) for s in spans):
        if start > reached:
            kept.append(data[at:start])
            count += 1
        reached = max(reached, end)
        at = max(at, reached)
    kept.append(data[at:])
    return kept, count


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every document; ``kept`` is binary,
    since a removed stretch may start inside a character."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 500):
                out = []
                for doc, text, spans in zip(*(c.slice(first, 500) for c in batch.columns), strict=True):
                    data = (text.as_py() or "").encode()
                    kept, count = _kept(data, spans.as_py() or [])
                    rest = b"".join(kept)
                    out.append((doc.as_py(), len(data), len(data) - len(rest), count, rest))
                kinds = [*[pa.int64()] * 4, pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], k) for i, k in enumerate(kinds)],
                                                 ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    spans = repeated_spans(docs).groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(spans, "doc_id", "left")
    return texts.select("doc_id", "text", "spans").mapInArrow(rows, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def without_repeats_query(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document under ``root`` is repeated, and a digest of the rest."""
    found = without_repeats(spark.read.parquet(f"{root}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
