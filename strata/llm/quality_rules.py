"""Quality rules as a short-circuit cascade.

A rule rejects a text by one of its counts. All rules decide alike in any order, so the
order only sets the cost: each rule is timed and counted on a small sample, and the rules
run by rejections per second, the best first. A text that a rule rejects never reaches
the dearer rules behind it.

NULL and blank texts have no words and are rejected. Repeated rows are judged alike. An
empty table gives an empty result.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.expressions import SPACES, bind, word_count, words

Measure = Callable[[str], Column]


@dataclass(frozen=True)
class Rule:
    """``rejects`` gets a function from a count's name to its column."""

    name: str
    rejects: Callable[[Measure], Column]


def _word_chars(tokens: Column) -> Column:
    return F.length(F.array_join(tokens, ""))


def _duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    return bind(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))


def _covered(starts: Column) -> Column:
    """Words covered by three-word windows at these ascending positions."""
    zero = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n"))
    return F.aggregate(
        starts, zero,
        lambda seen, at: F.struct(at.alias("last"), (seen["n"] + F.least(F.lit(3), at - seen["last"])).alias("n")),
        lambda seen: seen["n"],
    )


def _repeated_windows(keys: Column) -> Column:
    """Positions of the keys that occur more than once, ascending."""
    ranked = F.array_sort(F.transform(keys, lambda key, at: F.struct(key.alias("key"), at.alias("at"))))

    def same(found: Column, entry: Column, at: Column) -> Column:
        return F.coalesce(F.get(found, at)["key"] == entry["key"], F.lit(False))

    repeated = bind(ranked, lambda found: F.filter(
        found, lambda entry, at: same(found, entry, at - 1) | same(found, entry, at + 1)))
    return F.array_sort(F.transform(repeated, lambda entry: entry["at"]))


def _repeated_words(tokens: Column) -> Column:
    """Words inside three-word windows that the text holds at least twice."""

    def of(found: Column) -> Column:
        keys = F.transform(
            F.sequence(F.lit(0), F.size(found) - 3),
            lambda at: F.xxhash64(F.get(found, at), F.get(found, at + 1), F.get(found, at + 2)),
        )
        counted = bind(keys, lambda k: F.when(F.size(F.array_distinct(k)) == F.size(k), 0).otherwise(
            _covered(_repeated_windows(k))))
        return F.when(F.size(found) < 3, 0).otherwise(counted)

    return bind(tokens, of)


def measures(text: Column, tokens: Column | None = None) -> dict[str, Column]:
    """Every count of a text by name; ``tokens`` may hold its words if they exist already."""
    split = words(text) if tokens is None else tokens
    return {
        "n_words": (word_count(text) if tokens is None else F.size(split)).cast("long"),
        "word_chars": _word_chars(split).cast("long"),
        "n_symbols": F.regexp_count(F.coalesce(text, F.lit("")), F.lit("[#*$%&|<>]")).cast("long"),
        "n_dup_lines": _duplicate_lines(text).cast("long"),
        "n_repeat_words": _repeated_words(split).cast("long"),
        "n_upper_words": F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"\b\p{Lu}{2,}\b")).cast("long"),
    }


BASE_RULES = (
    Rule("too_short", lambda m: m("n_words") < 50),
    Rule("repeats_itself", lambda m: 100 * m("n_repeat_words") > 50 * m("n_words")),
)
RULES = (
    *BASE_RULES,
    Rule("symbols", lambda m: 10 * m("n_symbols") > 2 * m("n_words")),
    Rule("shouting", lambda m: 10 * m("n_upper_words") > 4 * m("n_words")),
    Rule("repeated_lines", lambda m: 10 * m("n_dup_lines") > m("n_words")),
    Rule("word_length", lambda m: (m("word_chars") < 2 * m("n_words")) | (m("word_chars") > 20 * m("n_words"))),
)


def cascade_order(docs: DataFrame, rules: tuple[Rule, ...], sample_rows: int = 2000) -> list[Rule]:
    """The rules by rejections per second of work on up to ``sample_rows`` rows.

    The sample sets nothing but the order, so its bound leaves every verdict as it is. It
    is taken from as few partitions as hold it, however many there are.
    """
    texts = docs.select("text")
    rows = texts.take(sample_rows)
    if not rows:
        return list(rules)
    sample = docs.sparkSession.createDataFrame(rows, texts.schema)
    measure = measures(F.col("text")).__getitem__
    timed = []
    for rule in rules:
        began = time.monotonic()
        rejected = sample.select(F.count_if(rule.rejects(measure))).first()[0]
        timed.append((rejected / max(time.monotonic() - began, 1e-3), rule))
    return [rule for _, rule in sorted(timed, key=lambda pair: -pair[0])]


def passes(rules: list[Rule], measure: Measure) -> Column:
    """True where no rule rejects; evaluation stops at the first that does."""
    verdict = reduce(lambda chain, rule: chain.when(rule.rejects(measure), False), rules[1:],
                     F.when(rules[0].rejects(measure), False))
    return verdict.otherwise(True)


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` whose text no rule rejects, columns unchanged."""
    counts = measures(docs["text"])
    order = cascade_order(docs, rules)
    return docs.where(passes(order, counts.__getitem__))


def quality_report(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Counts and verdict of every document: ``base_failed`` by the basic rules alone,
    ``kept`` by all of them."""
    base = docs.select("doc_id", "text")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    order = cascade_order(base, rules)
    split = base.withColumn("_words", words(F.col("text")))
    counts = measures(F.col("text"), F.col("_words"))
    counted = split.select("doc_id", "text", *(counts[name].alias(name) for name in names))

    def measure(name: str) -> Column:
        """Counts outside the report are taken only for texts that reach their rule."""
        return F.col(name) if name in names else measures(F.col("text"))[name]

    failed = reduce(lambda a, b: a | b, (rule.rejects(F.col) for rule in BASE_RULES))
    return counted.select("doc_id", *names, failed.alias("base_failed"), passes(order, measure).alias("kept"))


def quality_report_query(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of every document under ``root``."""
    return quality_report(spark.read.parquet(f"{root}/documents.parquet"))
