"""Quality rules, secret search and source mix on small rows with odd ones among them."""

import re
from collections import Counter

import pytest

from strata.llm import quality_rules, secret_scan, source_mix

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
PROSE = " ".join(f"word{i} and another{i}" for i in range(40))
# Credentials below are made up for the test.
KEY = "AKIA" + "ABCDEFGH12345678"


def docs(spark, rows):
    return spark.createDataFrame([(i, text, None, source, None) for i, text, source in rows], DOCS)


def test_counts_match_a_plain_count(spark):
    texts = [None, "", " \t\n", "a b c a b c", "x\nx\n\nx y\nx", PROSE, "é é é é", "#tag <b> a|b", "one", "a b a b a b a b"]
    found = {r.doc_id: r for r in quality_rules.quality_report(docs(spark, [(i, t, "s") for i, t in enumerate(texts)])).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        covered = {k + d for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for d in range(3)}
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\x0b\x0c\r")]
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered)), text
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert row.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
    assert found[5].kept and not found[0].kept


def test_order_of_rules_changes_no_verdict(spark):
    rows = docs(spark, [(1, PROSE, "s"), (2, "A!! " * 60, "s"), (3, PROSE.replace("and", "***"), "s"), (1, PROSE, "s"), (4, None, None)])
    ways = [quality_rules.keep_good(rows, rules) for rules in (quality_rules.RULES, quality_rules.RULES[::-1])]
    assert [sorted(r.doc_id for r in way.collect()) for way in ways] == [[1, 1], [1, 1]]
    assert quality_rules.keep_good(rows.limit(0)).columns == rows.columns


def test_secrets_are_found_by_place(spark):
    texts = [None, "", f"é key {KEY} end", "token=token:abcdefghij", 'PassWord: "hunter2-long"', "api_key = short",
             "ab" * 16 + " " + "0f" * 15, "secret=aaaaaaaa secret=bbbbbbbb", "ghp_" + "Z1" * 18]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in
             secret_scan.find_secrets(docs(spark, [(i, t, "s") for i, t in enumerate(texts)])).collect()}
    assert found == {0: [], 1: [], 2: [("access", 6, 26)], 3: [], 4: [("assign", 0, 23)], 5: [], 6: [("hex", 0, 32)],
                     7: [("assign", 0, 15), ("assign", 16, 31)], 8: [("github", 0, 40)]}


def test_redaction_leaves_the_rest(spark):
    rows = docs(spark, [(1, f"a {KEY} b", "s"), (None, f"{KEY}", "s"), (2, "plain", "s"), (3, None, "s")])
    assert {r.doc_id: r.text for r in secret_scan.redact(rows).collect()} == {1: "a [SECRET] b", None: "[SECRET]", 2: "plain", 3: None}


@pytest.mark.parametrize(("pattern", "expected"), [
    ("api_?key", [{"api", "pi_", "i_k", "_ke", "key"}, {"api", "pik", "ike", "key"}]), ("[0-9a-f]{32,}", []), ("(?:ab|cd)x", [{"abx"}, {"cdx"}])])
def test_mandatory_trigrams(pattern, expected):
    assert sorted(map(sorted, secret_scan.trigram_query(pattern))) == sorted(map(sorted, expected))


def test_mix_meets_capped_targets(spark):
    rows = [(i, "w " * (1 + i % 7), "abc"[i % 3] if i % 10 else None) for i in range(600)] + [(900, None, "empty"), (901, "", "a")]
    table = docs(spark, rows)
    mixed = source_mix.mix(table, source_mix.cyclic_weights(table)).collect()
    again = source_mix.mix(table, source_mix.cyclic_weights(table)).collect()
    assert sorted((r.doc_id, r.copies) for r in mixed) == sorted((r.doc_id, r.copies) for r in again)
    assert len(mixed) == len(rows) and max(r.copies for r in mixed) <= 3
    total = sum(r.size for r in mixed)
    for source in {r.source for r in mixed}:
        own = [r for r in mixed if r.source == source]
        assert own[0].target <= 3 * own[0].source_size + 1e-6
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 4
    assert abs(sum({r.source: r.target for r in mixed}.values()) - total) < 1e-6 * total
    assert source_mix.mix(table.limit(0), source_mix.cyclic_weights(table)).count() == 0
