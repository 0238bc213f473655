"""Archives, languages, licences, URLs, benchmark leaks and mixing on small made-up rows."""

from __future__ import annotations

import io
import math

import pytest
import zstandard
from pyspark.sql import functions as F

from prepflow.llm import decontamination, language, licences, line_dups, mixing, url_filter, warc


def test_archive_round_trip(spark, tmp_path):
    pages = [(i, f"http://a.example/{i}?q=é", f"<p>page {i % 60} " + "text " * (i % 7)) for i in range(90)]
    pages += [(90, None, None), (91, "http://b.example/", ""), (92, "x", "long " * 300_000)]
    records = warc.pages_to_records(spark.createDataFrame(pages, "page_id long, url string, html string"), "page_id", "url", "html")
    dictionary = warc.train_dictionary(records)
    assert dictionary
    warc.write_archives(records, f"{tmp_path}/a", "2024-01-01T00:00:00Z", dictionary, archive_bytes=2000)
    got = {r.record_id: r for r in warc.read_archives(spark, f"{tmp_path}/a").collect()}
    latest = {html or "": i for i, _, html in pages}
    assert len(got) == len(pages)
    for i, _, html in pages:
        r, data = got[f"urn:page:{i}"], (html or "").encode()
        assert r.error is None and r.payload_bytes == len(data) and r.payload_digest == warc.payload_digest(data)
        first = latest[html or ""]
        assert (r.record_type, r.refers_to) == (("response", None) if first == i else ("revisit", f"urn:page:{first}"))
        assert bytes(r.payload) == (data if first == i else b"")


def test_broken_records_are_refused():
    good = warc.record_bytes("urn:x", "http://x/", b"payload", warc.payload_digest(b"payload"), None, "2024-01-01T00:00:00Z")
    assert warc.parse_record(good)["payload"] == b"payload"
    for bad in (good[:-1], good.replace(b"payload\r\n", b"changed\r\n"), good.replace(b"WARC/1.1", b"HTTP/1.1"), good.replace(b"WARC-Date", b"X"), b""):
        with pytest.raises(ValueError):
            warc.parse_record(bad)
    frame = zstandard.ZstdCompressor().compress(good)
    assert list(warc.read_records(io.BytesIO(frame + frame))) == [good, good]
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(frame + frame[:-5])))


def test_languages_are_told_apart_on_held_out_texts(spark, sf001):
    got = language.document_languages(spark, sf001)
    known = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang", "text")
    both = got.where("held_out").join(known, "doc_id").where("lang IS NOT NULL AND lang_pred <> 'und'")
    assert both.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = spark.createDataFrame([(None, 1), ("", 2), ("12 ?! ²", 3), ("the house", 4)], "text string, score int")
    labelled = spark.createDataFrame([("the house is the best house", "en"), ("das haus ist das beste haus", "de"), ("x", None)], "text string, lang string")
    model = language.train_language_model(labelled, "text", "lang")
    assert [r.lang_pred for r in language.predict_languages(odd.coalesce(1), "text", model).collect()] == ["und", "und", "und", "en"]


def test_rare_languages_are_learned_beside_common_ones(spark):
    common = [(f"the house number {i} is the best house", "en") for i in range(5000)]
    rare = [(f"das haus nummer {i} ist das beste haus", "de") for i in range(20)]
    model = language.train_language_model(spark.createDataFrame(common + rare, "text string, lang string"), "text", "lang", documents=100)
    assert model.languages == ["de", "en"] and model.predict("das beste haus")[0] == "de"
    assert language.equal_share([5000, 20, 5000], 100) == 40 and language.equal_share([3, 4], 100) == 4


def test_licences():
    bsd = "\n".join(f"{w}:" if w.endswith("met") else f"{w}." for n in ("bsd-grant", "bsd-source", "bsd-binary") for w in licences.SENTENCES[n])
    assert licences.find_licences(f"Code\n{bsd}\nmore") == ["BSD-2-Clause"]
    assert licences.find_licences("no stop\nReleased under the\n MIT License.\nLicensed under CC BY-NC 4.0.") == ["MIT", "CC-BY-NC-4.0"]
    assert licences.find_licences("the licence was lost") == licences.find_licences(None) == []


def test_url_rules_and_held_out_urls(spark):
    rows = [
        ("http://A.Example.NET/en/1", "example.net/en/", "allow"), ("http://x.net/", "net/", "block"), ("http://x.net", None, None),
        ("https://example.com/de/?a=1", "example.com/de/", "block"), ("https://org/fr/#x", "org/fr/", "allow"), ("http://notexample.com/de/", None, None),
        (None, None, None), ("no scheme", None, None),
    ]
    urls = spark.createDataFrame(rows, "url string, wanted string, expected string")
    url = lambda i: (f"http://buy-{i}-now-{i * 7}.shop.example/{i}/{i}?a={i}&b=2", 1) if i % 2 else (f"http://news.example/story-{i % 9}", 0)
    training = spark.createDataFrame([url(i) for i in range(200)], "url string, label int")
    for r in url_filter.judge_urls(urls, url_filter.PAGE_RULES, training).collect():
        assert r.rule == r.wanted and r.verdict == (r.expected or r.verdict)
    model = url_filter.UrlClassifier().fit(training)
    held_out = spark.createDataFrame([url(i) for i in range(1001, 1101)], "url string, label int")
    assert model.predict(held_out).where((F.col("unwanted") >= 0.5).cast("int") == F.col("label")).count() >= 95


def test_suffix_rates_come_from_all_labelled_urls(spark):
    rows = [(f"http://a{i}.shop{i % 500}.example/{i}", i % 500 % 2) for i in range(5000)]
    model = url_filter.UrlClassifier(trees=2).fit(spark.createDataFrame(rows, "url string, label int"), training_urls=200)
    rates = {r["_suffix"]: r.suffix_rate for r in model.suffixes.collect()}
    assert rates == {f"shop{i}.example": pytest.approx((10 * (i % 2) + 5) / 20) for i in range(500)}


def test_leak_scores_do_not_depend_on_passes(spark, monkeypatch):
    words = [f"word{i % 17 * i % 40}" for i in range(900)]
    items = [(i, " ".join(words[i * 20 : i * 20 + 12 + i % 9]), " ".join(words[i * 20 + 21 : i * 20 + 26])) for i in range(40)]
    items = spark.createDataFrame(items, "item_id long, question string, answer string")
    docs = spark.createDataFrame([(i, " ".join(words[i * 45 : i * 45 + 70])) for i in range(18)], "doc_id long, text string")

    def scores():
        return {(r.doc_id, x.item_id): x.score for r in decontamination.mark_leaks(docs, items).collect() for x in r.leaks}

    whole = scores()
    monkeypatch.setattr(decontamination, "ITEMS_PER_PASS", 7)
    assert len(whole) > 10 and scores() == pytest.approx(whole)


def test_benchmark_leaks(spark):
    question, answer = "Which of the seven old bridges over the river was closed first", "the northern stone bridge near the mill"
    items = spark.createDataFrame([(1, question, answer), (2, "a question that nobody copied into any text", None), (None, "x", "y")], "item_id long, question string, answer string")
    filler = " ".join(f"filler{i}" for i in range(5000))
    texts = [None, "", question, f"{filler} {question.upper()}? {answer}! {filler}", filler, f"{answer} {question}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [x.item_id for x in r.leaks] for r in decontamination.mark_leaks(docs, items).collect()}
    assert got == {0: [], 1: [], 2: [], 3: [1], 4: [], 5: [1]}


def test_mixture_follows_weights(spark):
    rows = [(i, "web" if i % 3 else "books", "en" if i % 2 else None, 10.0) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, domain string, lang string, size double")
    mix = lambda share, epochs: mixing.mix_to_weights(docs, ["domain", "lang"], {("web",): 1.0, ("books",): 3.0}, F.col("size"), share, epochs)
    got = {(r.domain, r.lang): r.n for r in mix(0.4, 2).groupBy("domain", "lang").agg(F.sum("size").alias("n")).collect()}
    # 24,000 tokens: 18,000 from books (20,000 each time through), 6,000 from the web.
    assert got == {("books", None): 9000.0, ("books", "en"): 9000.0, ("web", None): 3000.0, ("web", "en"): 3000.0}
    twice = mix(1.0, 2)
    # 60,000 tokens: books give 40,000 at most, so the web makes up the shortage.
    assert {r.domain: r.n for r in twice.groupBy("domain").agg(F.sum("size").alias("n")).collect()} == {"books": 40_000.0, "web": 20_000.0}
    assert twice.groupBy("doc_id", "epoch").count().where("count > 1").isEmpty()
    assert mixing.mix_to_weights(docs.limit(0), ["domain"], {}, F.col("size")).count() == 0


def test_leaks_equal_an_exhaustive_search(spark):
    """Scores follow BM25 over item parts; here every item is one part and every text one passage."""
    words = [f"w{i * i % 53}" for i in range(1500)]
    items = [" ".join(words[i * 23 : i * 23 + 15 + i % 30]) for i in range(45)]
    texts = [" ".join(words[i * 31 : i * 31 + 90]) for i in range(40)]
    table = lambda rows, schema: spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], schema)
    marked = decontamination.mark_leaks(
        table([(t,) for t in texts], "doc_id long, text string"),
        table([(t, None) for t in items], "item_id long, question string, answer string"), threshold=0.7, question_overlap=0.0,
    )
    got = {(r.doc_id, x.item_id): x.score for r in marked.collect() for x in r.leaks}
    split = [t.split() for t in items]
    mean = sum(map(len, split)) / len(split)
    rarity = lambda w: math.log1p((len(split) - sum(w in s for s in split) + 0.5) / (sum(w in s for s in split) + 0.5))
    want = {}
    for item, own in enumerate(split):
        norm = 1.2 * (0.25 + 0.75 * len(own) / mean)
        impact = {w: rarity(w) * own.count(w) * 2.2 / (own.count(w) + norm) for w in set(own)}
        for doc, text in enumerate(texts):
            score = sum(v for w, v in impact.items() if w in text.split()) / sum(impact.values())
            if score >= 0.7:
                want[doc, item] = score
    assert len(want) > 20 and got == pytest.approx(want)


def test_boilerplate_equals_a_plain_count_and_any_column_name_is_kept(spark):
    pages = [(i, "a" if i % 3 else None, f"menu\n line {i}\n\n{'often' if i % 2 else 'x' + str(i)}", "own", i) for i in range(60)]
    pages += [(60, "a", None, "own", 1), (61, "b", "menu", "own", 2), (62, "b", "", None, None)]
    df = spark.createDataFrame(pages, "doc_id long, source string, text string, _site string, boilerplate long")
    got = {r.doc_id: r for r in line_dups.drop_boilerplate_lines(df, ratio=0.3).collect()}
    assert len(got) == 63
    for i, source, text, site, number in pages:
        on_site = {t for _, s, t, _, _ in pages if s == source}
        share = lambda line: sum(line.strip() in [x.strip() for x in (t or "").split("\n")] for t in on_site)
        lines = text.split("\n") if text is not None else []
        left = [x for x in lines if not x.strip() or share(x) < 3 or share(x) <= 0.3 * len(on_site)]
        assert got[i].text == (None if text is None else "\n".join(left))
        assert (got[i].n_removed, got[i]._site, got[i].boilerplate) == (len(lines) - len(left), site, number)


def test_mixture_keeps_columns_of_any_name(spark):
    df = spark.range(100).selectExpr("id AS doc_id", "'web' AS domain", "id AS _epoch", "id AS _turn", "1 AS _l0")
    got = mixing.mix_to_weights(df, ["domain"], {}, F.lit(2), share=1.0, epochs=1)
    assert got.columns == ["doc_id", "domain", "_epoch", "_turn", "_l0", "epoch"]
    assert got.where("_epoch = doc_id AND _turn = doc_id").count() == 100
