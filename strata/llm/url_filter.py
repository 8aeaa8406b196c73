"""Allow or block pages by URL: by the longest fitting rule, else by the words in the URL.

Host names are often words run together. Each label of a host is split into the most
likely sequence of words (Viterbi over word frequencies). Words are counted in the pages'
visible text without addresses and without the names of the page's own host, since a name
that is known as a word would not be split.
A multinomial naive Bayes model of those words and the path's words learns which words go
with hosts named after unwanted topics, and judges the URLs that no rule fits. Rules are
decisions on single sites and teach it nothing.

NULL URLs and URLs without ``://`` have an empty host and path; they are judged by the
classes' shares alone. Repeated rows are each judged. If no host has an unwanted topic,
every URL without a rule is allowed.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.page_text import page_lines
from strata.llm.staging import staged

# host, path, verdict; a rule also fits the host's subdomains.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
# Words in a host's name that mark an unwanted topic.
TOPICS = ("adult", "bet", "bets", "betting", "casino", "poker", "porn", "sex", "spam", "viagra", "xxx")
# Words are counted by hash in a table of this size, which bounds the model.
BUCKETS = 1 << 16
LONGEST_WORD = 20
UNKNOWN_PER_LETTER = math.log(30)
WORD = re.compile(r"[a-z]+")
# Anything with a scheme or with a dot between letters or digits, such as a host or a mail address.
ADDRESS = re.compile(r"\S*(?:://|[a-z0-9]\.[a-z0-9])\S*")


def host_and_path(url: Column) -> tuple[Column, Column]:
    full = F.coalesce(url, F.lit(""))
    host = F.regexp_extract(full, r"(?s)^.*?://([^/?#]*)", 1)
    ascii_upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, ascii_upper, ascii_upper.lower()), F.regexp_extract(full, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def by_rule(host: Column, path: Column, rules=RULES) -> Column:
    """``rule, verdict`` of the longest rule that fits, else NULL."""
    chain = F.lit(None).cast("struct<rule:string,verdict:string>")
    for own, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == own) | host.endswith(f".{own}")) & path.startswith(start)
        chain = F.when(fits, F.struct(F.lit(own + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(chain)
    return chain


def word_counts(texts: DataFrame) -> DataFrame:
    """``word, n`` over all rows of ``texts`` (``text``)."""
    found = F.regexp_extract_all(F.lower("text"), F.lit(rf"\b[a-z]{{2,{LONGEST_WORD}}}\b"), F.lit(0))
    return texts.select(F.explode(found).alias("word")).groupBy("word").agg(F.count("*").alias("n"))


def visible_words(pages: DataFrame) -> DataFrame:
    """``text`` of every row of ``pages`` (``url, html``) as readers see it, without addresses
    and the labels of the page's own host."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                texts = []
                for host, html in zip(part.column("host").to_pylist(), part.column("html").to_pylist(), strict=True):
                    own = set(re.split(r"[.-]", host))
                    text = ADDRESS.sub(" ", "\n".join(line for line, _ in page_lines(html or "")).lower())
                    texts.append(WORD.sub(lambda word, own=own: " " if word[0] in own else word[0], text))
                yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])

    return pages.select(host_and_path(F.col("url"))[0].alias("host"), "html").mapInArrow(rows, "text string")


def best_split(label: str, starts: np.ndarray, ends: np.ndarray, costs: np.ndarray) -> list[str]:
    """The cheapest way to cover ``label`` with known words; other letters stand alone at a
    higher cost and are joined again."""
    reaching: dict[int, list[tuple[int, float]]] = {}
    for start, end, cost in zip(starts, ends, costs, strict=True):
        reaching.setdefault(int(end), []).append((int(start), float(cost)))
    best, back = [0.0] + [math.inf] * len(label), [0] * (len(label) + 1)
    single = max([0.0, *map(float, costs)]) + UNKNOWN_PER_LETTER
    for end in range(1, len(label) + 1):
        for start, cost in [*reaching.get(end, ()), (end - 1, single)]:
            if best[start] + cost < best[end]:
                best[end], back[end] = best[start] + cost, start
    parts, end = [], len(label)
    while end:
        parts.append(label[back[end]:end])
        end = back[end]
    words: list[str] = []
    alone = False
    for part in reversed(parts):
        if len(part) == 1 and alone:
            words[-1] += part
        else:
            words.append(part)
        alone = len(part) == 1
    return words


def split_labels(labels: DataFrame, counts: DataFrame) -> DataFrame:
    """``label, words`` for distinct labels. Only words that occur in a label are looked up."""
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(1))).first()[0]
    spans = labels.select("label", F.explode(F.sequence(F.lit(0), F.length("label") - 2)).alias("start"))
    spans = spans.select("label", "start", F.explode(F.sequence(F.lit(2), F.least(F.lit(LONGEST_WORD), F.length("label") - F.col("start")))).alias("size"))
    spans = spans.withColumn("word", F.substring(F.col("label"), F.col("start") + 1, F.col("size")))
    cost = F.log(F.lit(float(total))) - F.log(F.col("n"))
    known = spans.join(counts, "word").groupBy("label").agg(F.collect_list(F.struct("start", (F.col("start") + F.col("size")).alias("end"), cost.alias("cost"))).alias("spans"))

    @F.pandas_udf("array<string>")
    def split(label: pd.Series, found: pd.Series) -> pd.Series:
        out = []
        for name, pieces in zip(label, found, strict=True):
            rows = sorted((p["start"], p["end"], p["cost"]) for p in (pieces if pieces is not None else ()))
            columns = np.array(rows, float).reshape(-1, 3).T
            out.append(best_split(name, *columns))
        return pd.Series(out)

    return labels.join(known, "label", "left").select("label", split("label", "spans").alias("words"))


def _tokens(judged: DataFrame, counts: DataFrame, topics: tuple[str, ...]) -> DataFrame:
    """``judged`` with ``tokens``, the buckets of the host's and the path's words, and
    ``unwanted``, whether the host's words name one of ``topics``."""
    names = judged.select("host").distinct().select("host", F.explode(F.split("host", "[.-]")).alias("label"))
    # A label that is a topic stays whole, also where no text has the word.
    parts = split_labels(names.select("label").where((F.length("label") > 2) & ~F.col("label").isin(*topics)).distinct(), counts)
    words = names.join(parts, "label", "left").select("host", F.explode(F.coalesce("words", F.array("label"))).alias("word"))
    hosts = words.groupBy("host").agg(F.collect_list("word").alias("host_words"))
    path = F.filter(F.split(F.regexp_replace(F.lower("path"), "[0-9]+", "0"), "[^a-z0-9]+"), lambda word: word != "")
    marked = F.concat(F.coalesce("host_words", F.array().cast("array<string>")), F.transform(path, lambda word: F.concat(F.lit("/"), word)))
    unwanted = F.arrays_overlap(F.coalesce("host_words", F.array().cast("array<string>")), F.array(*(F.lit(t) for t in topics)))
    bucket = F.transform(marked, lambda word: F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int"))
    return judged.join(hosts, "host", "left").withColumns({"tokens": bucket, "unwanted": unwanted})


def _weights(tokens: DataFrame) -> tuple[np.ndarray, float]:
    """Log odds of ``block`` for each bucket, and of the classes."""
    known = tokens.withColumn("block", F.col("unwanted"))
    classes = {row["block"]: row["n"] for row in known.groupBy("block").agg(F.count("*").alias("n")).collect()}
    if len(classes) < 2:
        return np.zeros(BUCKETS), -1.0 if False in classes or not classes else 1.0
    seen = known.select("block", F.explode("tokens").alias("bucket")).groupBy("bucket").agg(
        F.count_if(F.col("block")).alias("blocked"), F.count_if(~F.col("block")).alias("allowed")).toArrow()
    table = np.full((2, BUCKETS), 1e-3)
    for row, name in enumerate(("blocked", "allowed")):
        table[row, seen["bucket"].to_numpy()] += seen[name].to_numpy()
    odds = np.log(table[0] / table[0].sum()) - np.log(table[1] / table[1].sum())
    return odds, math.log(classes[True] / classes[False])


def judge_urls(pages: DataFrame, counts: DataFrame, rules=RULES, topics: tuple[str, ...] = TOPICS) -> DataFrame:
    """``page_id, host, path, rule, verdict, block_odds`` for every row of ``pages``."""
    host, path = host_and_path(F.col("url"))
    placed = pages.select(F.col("page_id").cast("long").alias("page_id"), host.alias("host"), path.alias("path"))
    ruled = placed.withColumn("found", by_rule(F.col("host"), F.col("path"), rules))
    ruled = ruled.select("page_id", "host", "path", F.col("found.rule").alias("rule"), F.col("found.verdict").alias("verdict"))
    tokens = staged(_tokens(ruled, counts, topics), "url-words")
    odds, prior = _weights(tokens)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("tokens")
            sums = np.concatenate([[0.0], np.cumsum(odds[lists.flatten().to_numpy()])])
            edges = np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy())])
            value = sums[edges[1:]] - sums[edges[:-1]] + prior
            verdict = pa.array(np.where(value > 0, "block", "allow"))
            columns = [batch.column(c) for c in ("page_id", "host", "path", "rule")]
            yield pa.RecordBatch.from_arrays([*columns, pc.coalesce(batch.column("verdict"), verdict), pa.array(value)],
                                             ["page_id", "host", "path", "rule", "verdict", "block_odds"])

    return tokens.select("page_id", "host", "path", "rule", "verdict", "tokens").mapInArrow(
        score, "page_id long, host string, path string, rule string, verdict string, block_odds double")


def judge_urls_query(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on every page's URL under ``root``."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    return judge_urls(pages, staged(word_counts(visible_words(pages)), "word-counts"))
