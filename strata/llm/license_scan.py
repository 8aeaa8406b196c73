"""Find license wording in texts by matching templates.

All templates become one automaton over words. An optional region can be stepped over, and
a replaceable region takes any words within its length; all other words must be met exactly
and in order. The automaton starts wherever two successive words can begin a template and
runs until no template can go on, so a place costs at most the length of the longest
template. Its states are built when they are first met.

Words are the longest runs of letters, digits and non-ASCII characters, letters A-Z in
lower case; whole texts are read. NULL and empty texts have no words and no matches.
Templates that overlap, and repeats of one in a text, are all reported. Documents may
repeat, and each row is answered by itself. Columns beside ``doc_id`` and ``text`` are not
read, so their names cannot clash. An empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.license_templates import PHRASES, TEMPLATES, Template
from strata.llm.text_arrays import LOWER, PUNCTUATION, running_hash, stretch_hash, text_slices, words

MARKUP = re.compile(r"<<(beginOptional|endOptional|var)([^>]*)>>")
LENGTHS = re.compile(r'words="(\d+)-(\d+)"')
ANY = -1
# Every word that no template names.
OTHER = 0

SCHEMA = ("doc_id long, n_words long, covered_words long, "
          "matches array<struct<template: string, label: string, first_word: long, end_word: long>>")


def word_hashes(text: str) -> np.ndarray:
    """The words of one text as 64-bit hashes."""
    data = LOWER[np.frombuffer(text.encode(), np.uint8)]
    starts, ends, _ = words(data, np.array([0, len(data)]), PUNCTUATION)
    return stretch_hash(running_hash(data), starts, ends)


class TokenAutomaton:
    """Templates as numbered places: each place takes one word, or any, and leads to the next.

    ``skips`` holds the places that can be reached from a place without a word.
    """

    def __init__(self, templates: list[Template]):
        self.templates = templates
        self.takes: list[int] = []
        self.skips: dict[int, list[int]] = {}
        self.ends: dict[int, int] = {}
        texts = [MARKUP.sub(" ", t.text) for t in templates]
        self.vocabulary = np.unique(np.concatenate([word_hashes(text) for text in texts]))
        starts = [self._add(number, template.text) for number, template in enumerate(templates)]
        self.start = self._closure(starts)
        self.steps: dict[tuple[frozenset, int], tuple[frozenset, tuple[int, ...]]] = {}
        size = len(self.vocabulary) + 1
        # Which two successive words can begin a template.
        self.opens = np.zeros((size, size), bool)
        for first in range(size):
            after, ended = self.step(self.start, first)
            if ended:
                self.opens[first] = True
            elif after:
                self.opens[first] = [any(self.step(after, second)) for second in range(size)]

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Words as places in the vocabulary, from 1; words of no template are ``OTHER``."""
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, OTHER)

    def _add(self, number: int, text: str) -> int:
        """Append a template's places and return the first."""
        start, opened, cursor = len(self.takes), [], 0
        for mark in [*MARKUP.finditer(text), None]:
            self.takes.extend(self.numbers(word_hashes(text[cursor:mark.start() if mark else len(text)])).tolist())
            if mark is None:
                break
            cursor, kind = mark.end(), mark[1]
            if kind == "beginOptional":
                opened.append(len(self.takes))
            elif kind == "endOptional":
                self.skips.setdefault(opened.pop(), []).append(len(self.takes))
            else:
                least, most = map(int, LENGTHS.search(mark[2]).groups())
                first = len(self.takes)
                self.takes.extend([ANY] * most)
                for place in range(first + least, first + most):
                    self.skips.setdefault(place, []).append(first + most)
        if opened:
            raise ValueError(f"an optional region of {self.templates[number].name!r} is not closed")
        self.ends[len(self.takes)] = number
        self.takes.append(None)
        if len(self.takes) - 1 in self._closure([start]):
            raise ValueError(f"{self.templates[number].name!r} has no mandatory word")
        return start

    def _closure(self, places) -> frozenset:
        reached, pending = set(), list(places)
        while pending:
            place = pending.pop()
            if place not in reached:
                reached.add(place)
                pending.extend(self.skips.get(place, ()))
        return frozenset(reached)

    def step(self, state: frozenset, word: int) -> tuple[frozenset, tuple[int, ...]]:
        """The state after a word, and the templates that are complete with it."""
        key = (state, word)
        if key not in self.steps:
            after = self._closure(p + 1 for p in state if self.takes[p] == ANY or (word and self.takes[p] == word))
            ended = tuple(sorted(self.ends[p] for p in after if p in self.ends))
            self.steps[key] = (after.difference(self.ends), ended)
        return self.steps[key]

    def matches(self, numbers: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """``text, template, first word, end word`` for texts that begin at ``bounds``; where
        a template can end in several places, the longest match counts."""
        after = np.append(numbers[1:], OTHER)[:len(numbers)]
        ends = bounds[1:]
        # The last word of a text has no successor, whatever the next text begins with.
        after[ends[ends > bounds[:-1]] - 1] = OTHER
        for start in np.flatnonzero(self.opens[numbers, after]).tolist():
            text = int(np.searchsorted(bounds, start, "right")) - 1
            state, longest = self.start, {}
            for place in range(start, int(bounds[text + 1])):
                state, ended = self.step(state, int(numbers[place]))
                for template in ended:
                    longest[template] = place + 1
                if not state:
                    break
            for template, end in sorted(longest.items()):
                yield text, template, start - int(bounds[text]), end - int(bounds[text])


def _covered(spans: list[tuple[int, int]]) -> int:
    total, reached = 0, 0
    for start, end in sorted(spans):
        total += max(0, end - max(start, reached))
        reached = max(reached, end)
    return total


def find_licenses(docs: DataFrame, templates: list[Template] = TEMPLATES) -> DataFrame:
    """``doc_id, n_words, covered_words, matches`` per row of ``docs``.

    A match names its template and label, its first word (from 0) and the word after its
    last. ``covered_words`` counts the words that stand in any match.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = TokenAutomaton(templates)
        for batch in batches:
            for first, data, offsets in text_slices(batch.column("text")):
                data = LOWER[data]
                starts, ends, bounds = words(data, offsets, PUNCTUATION)
                found: list[list[dict]] = [[] for _ in bounds[1:]]
                numbers = automaton.numbers(stretch_hash(running_hash(data), starts, ends))
                for text, template, start, end in automaton.matches(numbers, bounds):
                    named = templates[template]
                    found[text].append({"template": named.name, "label": named.label, "first_word": start, "end_word": end})
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, len(found)),
                    pa.array(np.diff(bounds), pa.int64()),
                    pa.array([_covered([(m["first_word"], m["end_word"]) for m in hits]) for hits in found], pa.int64()),
                    pa.array(found, MATCHES),
                ], ["doc_id", "n_words", "covered_words", "matches"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(rows, SCHEMA)


MATCHES = pa.list_(pa.struct([("template", pa.string()), ("label", pa.string()), ("first_word", pa.int64()), ("end_word", pa.int64())]))


def license_report(docs: DataFrame) -> DataFrame:
    """Per document the licenses its wording shows.

    ``n_base`` counts the places of short phrases, which begin at ``first_word`` to
    ``last_word`` (NULL without one); ``base_labels`` are theirs, ``labels`` those of all
    templates. ``score`` is the share of the words that stand in license wording.
    """
    def joined(matches):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    names = [phrase.name for phrase in PHRASES]
    found = find_licenses(docs).withColumn("base", F.filter("matches", lambda m: m["template"].isin(names)))
    starts = F.transform("base", lambda m: m["first_word"])
    return found.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        joined(F.col("base")).alias("base_labels"), joined(F.col("matches")).alias("labels"),
        F.when(F.col("n_words") > 0, F.col("covered_words") / F.col("n_words")).otherwise(F.lit(0.0)).alias("score"),
    )


def license_report_query(spark: SparkSession, root: str) -> DataFrame:
    """The licenses of every row of ``documents`` under ``root``."""
    return license_report(spark.read.parquet(f"{root}/documents.parquet"))
