"""Search texts for credentials through an inverted index of trigrams.

Each rule's pattern yields a Boolean query: any of some sets of three-letter strings that
every match contains. The index lists the documents of each trigram that some rule asks
for. Intersecting those lists gives the documents that can match, and only they are
searched with the pattern. A pattern without mandatory trigrams searches every document.

Texts that are NULL or empty hold no secret. Repeated ids and rows are each searched.
Spans count code points, the end is exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _parser as pattern_parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.expressions import bind, set_aside

MAX_ALTERNATIVES = 64


@dataclass(frozen=True)
class SecretRule:
    """``group`` of a match needs ``least`` characters, else the match is dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    SecretRule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
RULES = (
    *BASE_RULES,
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35,}"),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
)


def _strings(op, value) -> set[str] | None:
    """All texts that one part of a pattern can match, if they are few; else None."""
    name = str(op)
    if name == "LITERAL":
        return {chr(value).lower()}
    if name == "IN" and all(str(kind) == "LITERAL" for kind, _ in value) and len(value) <= 8:
        return {chr(code).lower() for _, code in value}
    if name == "SUBPATTERN":
        return _joined(value[3])
    if name == "BRANCH":
        parts = [_joined(branch) for branch in value[1]]
        return None if None in parts else set().union(*parts)
    if name == "MAX_REPEAT" and value[1] == 1:
        inner = _joined(value[2])
        return None if inner is None else inner | ({""} if value[0] == 0 else set())
    return None


def _joined(parts) -> set[str] | None:
    found = {""}
    for op, value in parts:
        more = _strings(op, value)
        if more is None or len(found) * len(more) > MAX_ALTERNATIVES:
            return None
        found = {a + b for a in found for b in more}
    return found


def trigram_query(pattern: str) -> list[set[str]]:
    """Sets of trigrams of which every match, in lower case, contains at least one set.

    Taken from the run of fixed text in the pattern whose shortest form is longest. Empty
    if no such run has three characters.
    """
    best: set[str] = set()
    run = {""}
    for op, value in [*pattern_parser.parse(pattern), (None, None)]:
        more = None if op is None else _strings(op, value)
        if more is not None and len(run) * len(more) <= MAX_ALTERNATIVES:
            run = {a + b for a in run for b in more}
            continue
        if min(map(len, run)) > (min(map(len, best)) if best else 2):
            best = run
        run = more or {""}
    sets = {frozenset(text[i:i + 3] for i in range(len(text) - 2)) for text in best}
    # A set that holds a smaller one asks for nothing that the smaller one does not find.
    return [set(s) for s in sorted(sets, key=sorted) if not any(other < s for other in sets)]


def postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index: one row ``trigram, doc_id`` per document that holds it."""
    text = F.lower(F.coalesce(F.col("text"), F.lit("")))
    wanted = F.array(*(F.lit(t) for t in trigrams))
    held = bind(text, lambda body: F.filter(wanted, lambda t: F.contains(body, t)))
    return docs.select("doc_id", F.explode(held).alias("trigram"))


def candidates(docs: DataFrame, rules: tuple[SecretRule, ...]) -> DataFrame:
    """``doc_id, kinds``: the indexed rules whose trigram query each document fulfils."""
    queries = [(rule.kind, number, t, len(s)) for rule in rules
               for number, s in enumerate(trigram_query(rule.pattern)) for t in sorted(s)]
    asked = docs.sparkSession.createDataFrame(queries, "kind string, part int, trigram string, needed int")
    index = postings(docs, sorted({q[2] for q in queries}))
    # One row per trigram of the rules: its size does not depend on the documents.
    met = (index.join(F.broadcast(asked), "trigram").groupBy("doc_id", "kind", "part")
           .agg(F.count_distinct("trigram").alias("found"), F.first("needed").alias("needed"))
           .where("found = needed"))
    return met.groupBy("doc_id").agg(F.collect_set("kind").alias("kinds"))


def spans(text: Column, rule: SecretRule) -> Column:
    """``start, end`` of each match in order, from the lengths of the matches and of the
    text between them."""
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    kept = F.regexp_extract_all(text, pattern, F.lit(rule.group))
    pieces = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(matches, F.length).alias("size"),
        F.transform(kept, F.length).alias("held"),
    )
    none = F.array().cast("array<struct<start:int,end:int>>")
    start = F.struct(F.lit(0).alias("at"), none.alias("found"))

    def step(seen: Column, piece: Column) -> Column:
        begin = seen["at"] + piece["gap"]
        end = begin + F.coalesce(piece["size"], F.lit(0))
        found = F.when(piece["held"] >= rule.least, F.concat(
            seen["found"], F.array(F.struct(begin.alias("start"), end.alias("end"))))).otherwise(seen["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    return F.aggregate(pieces, start, step, lambda seen: seen["found"])


def _labelled(found: Column, rank: int, kind: str) -> Column:
    return F.transform(found, lambda s: F.struct(
        s["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), s["end"].alias("end")))


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """``docs`` with ``secrets``: an array of ``start, rank, kind, end`` in text order, where
    ``rank`` is the rule's place in ``rules``. It takes the place of a column of that name."""
    indexed = tuple(rule for rule in rules if trigram_query(rule.pattern))
    listed = candidates(docs, indexed).select(F.col("doc_id").alias("_listed"), F.col("kinds").alias("_kinds"))
    joined = docs.join(listed, docs["doc_id"].eqNullSafe(listed["_listed"]), "left")
    text = F.coalesce(F.col("text"), F.lit(""))
    none = F.array().cast("array<struct<start:int,end:int>>")
    found = []
    for rank, rule in enumerate(rules):
        searched = spans(text, rule)
        if rule in indexed:
            searched = F.when(F.array_contains(F.col("_kinds"), rule.kind), searched).otherwise(none)
        else:
            searched = F.when(text.rlike(rule.pattern), searched).otherwise(none)
        found.append(_labelled(searched, rank, rule.kind))
    return joined.select(*(docs[f"`{c}`"] for c in docs.columns if c != "secrets"), F.array_sort(F.concat(*found)).alias("secrets"))


def redact(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; overlapping ones become
    one mark. NULL and empty texts stay, rows may repeat, and no column name can clash."""
    packed, columns = set_aside(docs, ["doc_id", "text"])
    found = find_secrets(packed, rules)
    text = F.col("text")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(seen: Column, s: Column) -> Column:
        out = F.when(s["start"] >= seen["at"], F.concat(
            seen["out"], F.substring(text, seen["at"] + 1, s["start"] - seen["at"]), F.lit(mark))).otherwise(seen["out"])
        return F.struct(F.greatest(seen["at"], s["end"]).alias("at"), out.alias("out"))

    cleaned = F.aggregate(F.col("secrets"), start, step, lambda seen: F.concat(
        seen["out"], F.substring(text, seen["at"] + 1, F.length(text))))
    replaced = F.when(F.size("secrets") > 0, cleaned).otherwise(text)
    return found.withColumn("text", replaced).select(*columns)


def secret_spans_query(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document under ``root``: counts of the base kinds, a digest of
    their spans, and all spans as text."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    secrets = F.col("secrets")

    def listed(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(secrets, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter(secrets, lambda s: s["rank"] < len(BASE_RULES))
    counts = [count(rule.kind) for rule in BASE_RULES]
    return find_secrets(docs).select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"),
                                     listed(secrets).alias("spans"))
