"""Near copies, leaked test items and repeated bytes against plain comparisons."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from strata.llm import components, decontamination, jaccard_join, repeated_bytes

DOCS = "doc_id long, text string"


def word_lists(seed, count):
    pick = random.Random(seed)
    return [[f"w{pick.randrange(5000)}" for _ in range(pick.randrange(1, 120))] for _ in range(count)]


def test_components_have_their_least_node(spark):
    edges = [(i, i + 1) for i in range(10, 40)] + [(7, 7), (3, 100), (100, 3), (100, 5)] + [(200, i) for i in range(201, 260)]
    found = dict(components.components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert all(found[i] == 10 for i in range(10, 41)) and found[5] == found[100] == 3 and all(found[i] == 200 for i in range(200, 260))


def test_alike_groups_match_all_pairs(spark):
    texts = [" ".join(words) for words in word_lists(1, 40)]
    pick = random.Random(2)
    for words in word_lists(1, 40)[:30]:
        for _ in range(4):
            copy = list(words)
            for _ in range(pick.randrange(0, 3)):
                copy[pick.randrange(len(copy))] = f"new{pick.randrange(9999)}"
            texts.append(" ".join(copy).upper())
    texts += [None, "", " \n", "one", "ONE", "one two three", texts[0]]
    found = {r.doc_id: r for r in jaccard_join.alike_groups(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()}
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert [found[i].component_id for i in range(len(texts))] == group


def test_lists_are_read_across_batches():
    pick = random.Random(3)
    rows = sorted((pick.randrange(60), pick.randrange(9)) for _ in range(300))
    cuts = sorted(pick.sample(range(300), 90))
    batches = [pa.RecordBatch.from_arrays([pa.array([r[i] for r in part], pa.int64()) for i in (0, 1)], ["key", "node"])
               for part in (rows[a:b] for a, b in zip([0, *cuts], [*cuts, 300], strict=True))]
    found = sorted(tuple(r.values()) for b in jaccard_join._listed(iter(batches)) for r in b.to_pylist())
    nodes = {key: sorted({n for k, n in rows if k == key}) for key, _ in rows}
    assert found == sorted((key, n, own[0]) for key, own in nodes.items() if len(own) > 1 for n in own)


def test_leaks_are_found_whole_and_edited(spark):
    items = [" ".join(words[:30]) for words in word_lists(4, 12) if len(words) >= 30]
    clean = [" ".join(words) for words in word_lists(5, 20)]
    edited = items[1].split()
    edited[5], edited[17] = "changed", "replaced"
    del edited[11]
    texts = [*clean, f"{clean[0]} {items[0].upper()}! {clean[1]}", f"{clean[2]}\n{' '.join(edited)}", None, "", items[2]]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS + ", item_id string")
    tests = spark.createDataFrame([*enumerate(items), (90, None), (91, ""), (92, items[2])], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(table, tests).collect()}
    n = len(clean)
    assert found == {(n, 0), (n + 1, 1), (n + 4, 2), (n + 4, 92)}
    assert decontamination.without_leaks(table, tests).count() == len(texts) - 3
    assert decontamination.without_leaks(table, tests.limit(0)).count() == len(texts)


def test_heavily_edited_items_are_found(spark):
    items = [" ".join(words[:30]) for words in word_lists(7, 40) if len(words) >= 30]
    texts = []
    for every in (3, 4, 5):
        for item in items:
            words = [f"new{i}" if i % every == every - 1 else word for i, word in enumerate(item.split())]
            texts.append(" ".join(["before"] * 9 + words + ["after"] * 9))
    for common in (0, 50):  # the items' words may also be frequent in the corpus
        docs = spark.createDataFrame(list(enumerate(texts + items * common)), DOCS)
        tests = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
        found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, tests).collect()}
        assert found == {(i, i % len(items)) for i in range(len(texts) + common * len(items))}


def test_short_items_are_found_in_long_texts(spark):
    text = [f"w{i}" for i in range(60)]
    docs = spark.createDataFrame([(1, " ".join(text)), (2, "other words")], DOCS)
    tests = spark.createDataFrame([(1, "w40"), (2, "w7 w8"), (3, "w20 w21 w22"), (4, "w99")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.first_word, r.end_word) for r in decontamination.find_leaks(docs, tests).collect()}
    assert found == {(1, 1, 40, 41), (1, 2, 7, 9), (1, 3, 20, 23)}


def test_repeated_bytes_match_all_windows(spark):
    pick = random.Random(6)
    base = ["".join(pick.choice("abcdé ") for _ in range(pick.randrange(150, 900))) for _ in range(12)]
    texts = [*base, base[0], base[1][:300] + "X" + base[1][300:], base[2][50:260], base[3] * 2, "z" * 700, "ab" * 300, None, "", "short",
             base[4][:199], base[5][100:400] + base[6][:350] + base[5][:250]]
    found = {r.doc_id: r for r in repeated_bytes.without_repeats(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()}
    raw = [(t or "").encode() for t in texts]
    seen: dict[bytes, int] = {}
    for data in raw:
        for i in range(len(data) - 199):
            seen[data[i:i + 200]] = seen.get(data[i:i + 200], 0) + 1
    for i, data in enumerate(raw):
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 199):
            if seen[data[k:k + 200]] > 1:
                gone[k:k + 200] = True
        assert found[i].kept == bytes(b for b, g in zip(data, gone, strict=True) if not g), i
        assert found[i].n_removed == gone.sum() and found[i].n_spans == np.count_nonzero(np.diff(np.append(0, gone.astype(int))) == 1)


def test_common_passages_are_never_gathered_in_python(spark, monkeypatch):
    pick = random.Random(8)
    passages = ["".join(pick.choice("abcdefgh ") for _ in range(size)) for size in (100, 190, 230)]
    texts = ["".join(pick.choice("abcdefgh ") for _ in range(300)) + passages[i % 3] + "".join(pick.choice("abcdefgh ") for _ in range(300)) for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    read, step = [], type(docs).mapInArrow
    monkeypatch.setattr(type(docs), "mapInArrow", lambda self, *a, **b: read.append(self.columns) or step(self, *a, **b))
    found = {r.doc_id: r for r in repeated_bytes.without_repeats(docs).collect()}
    assert all("text" in columns for columns in read)  # one text at a time, not all holders of a passage
    assert all((found[i].n_removed >= 230) == (i % 3 == 2) and (i % 3 == 2 or not found[i].n_removed) for i in range(300))


def test_one_of_the_lists_with_equal_content_is_kept(spark):
    # Lists 1, 2 and 4 hold the same nodes; 3 holds one more, 5 one less.
    held = {1: [10, 20, 30], 2: [10, 20, 30], 3: [10, 20, 30, 40], 4: [10, 20, 30], 5: [10, 20]}
    lists = spark.createDataFrame([(key, node, 10) for key, nodes in held.items() for node in nodes], "key long, node long, head long")
    found = sorted(tuple(r) for r in jaccard_join._distinct_lists(lists).collect())
    assert found == [(key, node, 10) for key in (1, 3, 5) for node in held[key]]


def test_pairs_that_share_many_lists_meet_in_few(spark):
    # Made-up lists: 12 nodes, each in about half of 200 lists.
    pick = random.Random(9)
    held = [(key, node) for key in range(200) for node in range(12) if pick.random() < 0.5] + [(500, 50), (500, 51)]
    lists = jaccard_join._with_earlier(spark.createDataFrame(held, "key long, node long"))
    bits = [F.lit(0).cast("long").alias(name) for name in jaccard_join.BITS]
    parted = lists.select("*", F.lit(100).alias("n_shingles"), F.col("node").alias("component"), *bits)
    met = [tuple(r) for r in jaccard_join._across(parted, 80).collect()]
    assert set(met) == {(a, b) for b in range(12) for a in range(b)} | {(50, 51)}
    assert len(met) < 67 * 50 / 2  # each of the 66 pairs shares about 50 lists


def test_no_links_give_no_components(spark):
    assert components.components(spark.createDataFrame([(4, 4)], "a long, b long")).collect() == []
    assert components.components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_common_phrases_are_counted_in_all_documents(spark):
    # Made-up texts: phrase i stands in 12 of 12,000 documents, phrase 100 + i in only 5.
    texts = [f"own{i} words{i}" for i in range(12_000)]
    for i in range(40):
        for k in range(12):
            texts[(i * 12 + k) * 7] += f" phrase{i} again"
        for k in range(5):
            texts[(i * 5 + k) * 7 + 1] += f" phrase{100 + i} again"
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    phrases = spark.createDataFrame([(i, f"phrase{i} again") for i in [*range(40), *range(100, 140)]], DOCS)
    hashes = {r.doc_id: r.members[0] for r in jaccard_join.named_sets(phrases, 2, members=True).collect()}
    assert set(jaccard_join.common_members(docs, 2).view("int64")) == {hashes[i] for i in range(40)}
