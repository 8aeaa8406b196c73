"""License templates, against a plain matcher and on rows made up for the tests."""

import random
import re

from strata.llm.license_scan import TokenAutomaton, find_licenses, license_report, word_hashes
from strata.llm.license_templates import LICENSES, Template

import numpy as np

DOCS = "doc_id long, text string, label string, matches string"


def wording(template, optional=True, filler="Jane Q Doe"):
    """A text that a template accepts, with or without its optional words."""
    text = template.text
    inner = re.compile(r"<<beginOptional>>((?:(?!<<beginOptional>>).)*?)<<endOptional>>", re.S)
    while inner.search(text):
        text = inner.sub(r" \1 " if optional else " ", text)
    return re.sub(r'<<var[^>]*words="(\d+)-\d+"[^>]*>>', lambda m: " ".join(["Doe"] * max(int(m[1]), 1)), text)


def matches(spark, text):
    row = find_licenses(spark.createDataFrame([(1, text, None, None)], DOCS)).first()
    return {(m.template, m.first_word, m.end_word) for m in row.matches}


def test_whole_licenses(spark):
    for template in LICENSES:
        for optional in (True, False):
            text = wording(template, optional)
            size = len(re.findall(r"[a-z0-9]+", text.lower()))
            assert (template.name, 2, 2 + size) in matches(spark, f"Some words, {text} and more")


def test_one_changed_mandatory_word(spark):
    text = wording(LICENSES[0])
    assert any(name == "mit license" for name, _, _ in matches(spark, text))
    assert not matches(spark, text.replace("sublicense", "rent"))
    assert not matches(spark, text.replace("free of charge", "of charge"))


def test_report_rows(spark):
    rows = [
        (1, None, "x", "y"), (2, "", None, None), (3, " .;\n", None, None),
        (4, "Released UNDER the\nMIT-License, under the mit license", "x", "y"),
        (4, "Released UNDER the\nMIT-License, under the mit license", "x", "y"),
        (5, "This work is licensed under the GNU General Public License, version 3.", None, None),
        (6, "under the mit licenses; ünder the mit license", None, None),
        (7, "cc by", None, None), (8, "nc apache license version 2", None, None),
        (9, "word " * 300_000 + "CC BY-NC 4.0", None, None),
    ]
    got = {r.doc_id: tuple(r)[1:7] for r in license_report(spark.createDataFrame(rows, DOCS)).collect()}
    nothing = (0, 0, None, None, "", "")
    assert got[1] == got[2] == got[3] == nothing
    assert got[4] == (9, 2, 1, 5, "mit", "mit")
    assert got[5] == (12, 0, None, None, "", "gpl-3")
    assert got[6] == (8, 0, None, None, "", "")
    assert got[7] == (2, 0, None, None, "", "")
    assert got[8] == (5, 1, 1, 1, "apache-2", "apache-2")
    assert got[9] == (300_005, 1, 300_000, 300_000, "cc-by-nc", "cc-by-nc")
    scores = [r.score for r in license_report(spark.createDataFrame(rows, DOCS)).collect()]
    assert min(scores) == 0 and max(scores) == 8 / 9
    assert license_report(spark.createDataFrame([], DOCS)).count() == 0


def test_against_regular_expressions():
    """Random templates and texts over three words, against the same template as a pattern."""
    rng = random.Random(5)
    for _ in range(150):
        markup, pattern = ["a"], "a "
        for _ in range(rng.randint(1, 5)):
            kind, word = rng.randint(0, 3), rng.choice("abc")
            if kind == 0:
                least = rng.randint(0, 2)
                most = least + rng.randint(0, 2)
                markup.append(f'<<var;name="v";words="{least}-{most}">>')
                pattern += f"(?:[abcd] ){{{least},{most}}}"
            elif kind == 1:
                markup.append(f"<<beginOptional>>{word} b<<endOptional>>")
                pattern += f"(?:{word} b )?"
            else:
                markup.append(word)
                pattern += f"{word} "
        automaton = TokenAutomaton([Template("t", "t", " ".join(markup))])
        text = [rng.choice("aabbcd") for _ in range(40)]
        want = set()
        for start in range(40):
            for end in range(40, start, -1):
                if re.fullmatch(pattern, " ".join(text[start:end]) + " "):
                    want.add((0, 0, start, end))
                    break
        numbers = automaton.numbers(word_hashes(" ".join(text)))
        assert set(automaton.matches(numbers, np.array([0, 40]))) == want
