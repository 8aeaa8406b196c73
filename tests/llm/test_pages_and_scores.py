"""Page text, URL verdicts, WARC derivatives, quality scores and the pipeline."""

import os

import numpy as np
from pyspark.sql import functions as F

from strata.llm import page_text, quality_classifier, url_filter, warc

PAGES = "page_id long, url string, html string"


def test_markup_decides_inside_marked_pages():
    html = ("<html><head><title>t</title></head><body><nav><a>Menu</a></nav><div class='cookie-notice'>Agree</div><article><h1>A &amp; B</h1>"
            "<p>One\n two<p>Three<br>four<div class=\"ad\">Buy</div><script>x='</p>'</script><section id=comments><p>Nice</p></section></article>"
            "<footer>End</footer>")
    assert page_text.main_text(page_text.page_lines(html), []) == "A & B\nOne two\nThree four"


def test_head_may_be_left_open():
    head = "<!doctype html><head><meta charset=utf-8><title>t</title><style>p{}</style><link rel=x href=y>"
    for start in ("</head><body>", "<body>", ""):
        assert page_text.page_lines(f"{head}{start}<p>One<p>Two") == [("One", ""), ("Two", "")]


def test_neighbours_decide_on_other_pages(spark):
    frame = "<p>Top</p><p>{}</p><p>Subscribe now</p>"
    rows = [(1, "http://a.org/x/1", frame.format("first story")), (2, "http://a.org/x/2", frame.format("second story")), (3, None, None),
            (4, "http://b.org/", ""), (1, "http://d.org/", "<article>Copy</article>"), (5, "http://c.org/", "<p>alone</p>")]
    found = page_text.page_texts(spark.createDataFrame(rows, PAGES).coalesce(1)).collect()
    assert sorted((r.page_id, r.text) for r in found if r.page_id != 1) == [(2, "second story"), (3, ""), (4, ""), (5, "alone")]


def test_pages_at_partition_edges_have_both_neighbours(spark):
    # Only the two pages of a section share its heading, so the wrong neighbour leaves it in.
    rows = [(i, f"http://a.org/{i // 2:02}/{i % 2}", f"<p>Section {i // 2}</p><p>story {i}</p><p>Subscribe now</p>") for i in range(40)]
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "13"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = page_text.page_texts(spark.createDataFrame(rows, PAGES)).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sorted((r.page_id, r.text) for r in found) == [(i, f"story {i}") for i in range(40)]


def test_shared_lines_are_a_longest_common_subsequence():
    assert len(page_text.shared_lines(list("abcbdab"), list("bdcaba"))) == 4
    assert page_text.shared_lines([], ["a"]) == set()


def test_rules_come_before_words(spark):
    rows = [(1, "https://WWW.example.com/en/1?x"), (2, "http://example.com/en/"), (3, "http://a.net/fr/x"), (4, "http://freecasino.org/a"),
            (5, "http://gardennews.org/a"), (6, None), (7, "no scheme"), (8, "http://casino.org/b"), (9, "http://news.org/c")]
    counts = spark.createDataFrame([("free", 50), ("casino", 20), ("garden", 40), ("news", 60)], "word string, n long")
    found = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), counts).collect()}
    assert found == {1: ("www.example.com/en/", "allow"), 2: ("example.com/en/", "block"), 3: ("net/fr/", "block"), 4: (None, "block"),
                     5: (None, "allow"), 6: (None, "allow"), 7: (None, "allow"), 8: (None, "block"), 9: (None, "allow")}


def test_large_hosts_with_joined_names_are_split(spark, scratch):
    # The pages are made up for this test.
    story = "<p>A garden is free to visit. The casino is closed, and freedom has its price for everyone in town.</p>"
    own = "<p>Welcome to Freecasino, see www.freecasino.org</p><a href='http://freecasino.org/a'>more</a>"
    rows = [(i, f"http://freecasino.org/p{i}", own) for i in range(200)] + [(1000 + i, f"http://town{i}.org/a", story + "<a href='http://freecasino.org/'>x</a>") for i in range(300)]
    spark.createDataFrame(rows, PAGES).write.parquet(f"{scratch}/pages.parquet")
    found = {r.page_id: r.verdict for r in url_filter.judge_urls_query(spark, scratch).collect()}
    assert all(verdict == ("block" if page < 1000 else "allow") for page, verdict in found.items()) and len(found) == 500


def test_derivatives_refer_to_their_response(spark):
    http = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\nX-Own: 1\r\n\r\n".encode() + "<p>caf\xe9</p>".encode("latin-1")
    record = warc.write_record([("WARC-Type", "response"), ("WARC-Record-ID", "<urn:uuid:1>"), ("WARC-Target-URI", "http://a/")], http)
    rows = spark.createDataFrame([(1, bytearray(record)), (2, None), (3, bytearray(record[:60]))], "page_id long, record binary")
    found = {(r.page_id, r.record_type): r for r in warc.derive_records(rows, "page_id").collect()}
    assert set(found) == {(1, "metadata"), (1, "conversion"), (2, "error"), (3, "error")}
    headers, block = warc.read_record(bytes(found[1, "conversion"].record))
    assert block.decode() == "café" and headers["warc-refers-to"] == "<urn:uuid:1>" and headers["warc-block-digest"] == warc.digest(block)
    headers, block = warc.read_record(bytes(found[1, "metadata"].record))
    assert b"http-header-x-own: 1" in block and headers["warc-refers-to-payload-digest"] in block.decode()


def test_scores_hold_on_unseen_labels(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    seen = F.pmod(F.col("doc_id"), F.lit(2)) == 0
    docs = spark.read.parquet(f"{root}/documents.parquet")
    scores = quality_classifier.quality_scores(docs, labels.where(seen))
    right = scores.join(labels.where(~seen), "doc_id").select(F.avg(((F.col("score") >= 0.5) == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.95
    assert {r.score for r in quality_classifier.quality_scores(docs.limit(3), labels.limit(0)).collect()} == {0.5}


def test_bad_examples_are_not_needed(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    with_bad, without = (
        sorted(tuple(r) for r in quality_classifier.quality_scores(docs, some).collect()) for some in (labels, labels.where("quality = 1")))
    assert with_bad == without


def test_share_of_good_texts_is_estimated():
    rng = np.random.default_rng(4)
    for share in (0.1, 0.3, 0.5, 0.8):
        good, bad = (lambda n: rng.normal(1, 1, (n, 6))), (lambda n: rng.normal(-1, 1, (n, 6)))
        trusted, free = good(3000), np.concatenate([good(int(4000 * share)), bad(int(4000 * (1 - share)))])
        rng.shuffle(free)
        assert abs(quality_classifier.good_share(trusted.sum(1), free.sum(1)) - share) < 0.06
        centre, scale, weights = quality_classifier.fit_unknown_share(trusted, free)
        right = [np.mean(((x - centre) / scale @ weights[:-1] + weights[-1] > 0) == is_good) for x, is_good in ((good(2000), True), (bad(2000), False))]
        assert share * right[0] + (1 - share) * right[1] > 0.97


def test_pipeline_keeps_clean_documents_once(spark, small_root):
    import corpus_pipeline

    docs = spark.read.parquet(f"{small_root}/documents.parquet")
    mixed = corpus_pipeline.run(spark, small_root)
    assert mixed.columns == [*docs.columns, "copies"]
    assert 0 < mixed.count() == mixed.select("doc_id").distinct().count() < docs.count()
