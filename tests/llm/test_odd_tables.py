"""Every stage of the corpus pipeline on clashing column names, odd texts and no rows."""

import pytest

import corpus_pipeline

CLASHING = ["secrets", "held", "before", "whole", "rest", "target", "source_size", "size", "copies", "component_id", "n_shingles", "_aside"]
COLUMNS = ["doc_id long", "text string", "source string", "n_chars long", *(f"{name} string" for name in CLASHING)]


@pytest.mark.parametrize("filled", [True, False])
def test_stages_keep_rows_and_columns(spark, small_root, filled):
    # Made-up prose; the credential is invented.
    plain = " ".join(f"word{i} stands beside its neighbour number {i * 7}," for i in range(40))
    texts = [None, "", plain, plain, plain.replace("word", "term") + " password=abcdefgh12345", " ".join(f"w{i}" for i in range(150_000))]
    rows = [(n, text, None if n % 2 else "web", None, *CLASHING) for n, text in enumerate(texts)] if filled else []
    docs = spark.createDataFrame(rows, ", ".join(COLUMNS))
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, docs, small_root)
        kept = after.collect()
        assert set(after.columns) == set(docs.columns)
        assert len(after.columns) == len(docs.columns)
        for row in kept:
            assert [row[c] for c in CLASHING if c != "copies"] == [c for c in CLASHING if c != "copies"]
        if name == "near copies" and filled:
            assert [r.doc_id for r in kept if r.text == plain] == [2]
        if name == "secrets" and filled:
            assert not any("abcdefgh12345" in (r.text or "") for r in kept)
        if name != "quality rules":
            docs = after
    assert filled or not kept
