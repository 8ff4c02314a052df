"""Language, quality and URL classifiers: held-out accuracy and odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from bundleforge.llm.dictionaries import class_snippets, text_hash
from bundleforge.llm.language import identify_languages, learn_languages
from bundleforge.llm.queries import document_languages, document_quality
from bundleforge.llm.quality import QualityModel, learn_quality, score_quality
from bundleforge.llm.urls import WordSplitter, host_words, judge_urls, learn_urls, url_parts


def test_languages_of_held_out_documents(spark, mid_dir):
    found = document_languages(spark, mid_dir).join(spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "lang"), "doc_id")
    held_out = found.filter("held_out AND lang IS NOT NULL").toPandas()
    assert (held_out["lang"] == held_out["lang_pred"]).mean() > 0.95
    assert held_out["score"].between(0, 1).all()
    assert held_out["accepted"].mean() > 0.97


# Made-up paragraphs in languages that the documents don't have.
UNLEARNED = [
    "Suomen kesä on lyhyt mutta valoisa, ja monet perheet viettävät lomansa järven rannalla pienessä mökissä. Aamulla lämmitetään sauna, päivällä soudetaan ja kalastetaan.",
    "Kasabanın en eski fırınında her sabah taze ekmek pişer ve insanlar kapının önünde sıraya girer. Yaşlı fırıncı herkesi adıyla tanır ve akşam olunca dükkânını kapatır.",
    "Każdego ranka stary rybak wypływał na jezioro, zanim wzeszło słońce. Wracał dopiero w południe z koszem pełnym ryb, które jego żona sprzedawała na targu.",
    "Az öreg halász minden reggel napkelte előtt kihajózott a tóra. Csak délben tért vissza egy kosár hallal, amelyet a felesége a piacon adott el.",
]


def test_unlearned_languages_are_rejected(spark, mid_dir):
    languages = learn_languages(spark.read.parquet(f"{mid_dir}/documents.parquet"))
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(UNLEARNED + [4 * t for t in UNLEARNED])], "doc_id long, text string")
    assert not any(r["accepted"] for r in identify_languages(docs, languages).collect())


def test_texts_without_a_language(spark):
    # Made-up texts in two made-up languages.
    rows = [(1, "alpha beta gamma delta " * 5, "x"), (2, "uno duo tres quattuor " * 5, "y"), (3, "... 12 !", "x"), (4, None, None), (5, "", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r["doc_id"]: r for r in identify_languages(docs, learn_languages(docs)).collect()}
    assert [found[i]["lang_pred"] for i in range(1, 6)] == ["x", "y", "und", "und", "und"]
    assert not found[3]["accepted"] and found[4]["score"] == 0
    none = identify_languages(docs, learn_languages(docs.filter("false")))
    assert {r["lang_pred"] for r in none.collect()} == {"und"}


def test_quality_of_held_out_documents(spark, mid_dir):
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet").select("doc_id", "quality")
    found = document_quality(spark, mid_dir).join(labels, "doc_id").filter("held_out AND quality IS NOT NULL").toPandas()
    assert (found["predicted"] == found["quality"]).mean() > 0.85
    assert found["score"].between(0, 1).all()


def test_quality_without_texts_or_labels(spark):
    # Made-up texts.
    rows = [(1, "a fine text about trees and rivers " * 4, 1), (2, "$$$ %%% $$$ ### " * 9, 0), (3, None, 1), (4, "", None), (5, "x", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scores = {r["doc_id"]: r["score"] for r in score_quality(docs, learn_quality(docs, docs)).collect()}
    assert scores[1] > scores[2] and all(0 <= s <= 1 for s in scores.values()) and scores[3] == scores[4]
    assert score_quality(docs, learn_quality(docs, docs.filter("false"))).count() == 5
    assert score_quality(docs.filter("false"), QualityModel(b"", b"")).count() == 0


def test_names_split_into_words():
    split = WordSplitter({"casino": 5, "win": 9, "wins": 2, "in": 50, "a": 90}).split
    assert split("casinowin") == ("casino", "win")
    assert split("casinowins") == ("casino", "wins")
    assert split("zqkwin") == ("zqk", "win")
    assert split("") == ()
    long = "donaudampfschifffahrtsgesellschaft"
    assert WordSplitter({long: 3, "win": 9}).split(f"win{long}win") == ("win", long, "win")


def test_urls(spark):
    # Made-up pages.
    html = "<p>poker cheap news garden cheap garden news</p>"
    urls = ["https://cheappoker.net/a", "http://News.garden.net/en/7?x=/b", "https://www.poker.net/", "ftp://x.example.org/es/1", None, "no scheme",
            "https://example.org", "https://a.example.org/en/12#e", "https://garden.com/de/", "https://notexample.org.net/es/", "https://garden.net/en/8"]
    pages = spark.createDataFrame([(i, u, html, "x") for i, u in enumerate(urls)], "page_id long, url string, html string, host string")
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/de/": "block"}
    found = {r["page_id"]: r for r in judge_urls(pages, learn_urls(pages), rules).collect()}
    assert [found[i]["host"] for i in (0, 1, 3, 4, 5, 6)] == ["cheappoker.net", "news.garden.net", "x.example.org", "", "", "example.org"]
    assert [found[i]["path"] for i in (1, 6, 7)] == ["/en/7", "", "/en/12"]
    assert [found[i]["rule"] for i in (0, 3, 6, 7, 8, 9)] == [None, "example.org/es/", None, "example.org/en/1", "com/de/", None]
    assert [found[i]["verdict"] for i in (0, 1, 2, 3, 4, 7, 8, 10)] == ["block", "allow", "block", "block", "allow", "block", "block", "allow"]
    assert judge_urls(pages.filter("false"), learn_urls(pages.filter("false")), rules).count() == 0
    assert pages.filter(F.col("url").isNull()).count() == 1


def test_rare_words_of_pages_and_urls_count(spark):
    # Made-up pages: more than 50,000 words are more frequent than those of the hosts.
    letters = "abcdefghijklmnop"
    common = ["q" + "".join(letters[i >> s & 15] for s in (0, 4, 8, 12)) for i in range(60_000)]
    rows = [(i, f"https://qaaaa.org/{'/'.join(common)}", " ".join(common)) for i in range(2)]
    rows += [(2, "https://warez.org/", "zebra"), (3, "https://zebra.casino.net/", "farm"), (4, "https://zebrafarm.info/", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: r["verdict"] for r in judge_urls(pages, learn_urls(pages), {}).collect()}
    assert found == {0: "allow", 1: "allow", 2: "block", 3: "block", 4: "block"}


def test_long_words_split_too(spark):
    # Made-up pages.  A host name of more than 24 letters starts with a word of that kind.
    long = "hottentottententoonstelling"
    rows = [(1, f"https://{long}casino.net/", f"{long} tent {long}x"), (2, f"https://{long[:-1]}z.net/", "casino")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    model = learn_urls(pages)
    words = {r["host"]: r["words"] for r in host_words(pages.select(url_parts(F.col("url"))[0].alias("host")), model.counts, model.total, model.marks).collect()}
    assert words[f"{long}casino.net"][:2] == [long, "casino"]
    assert long not in words[f"{long[:-1]}z.net"]


def test_copies_leave_room_for_other_texts(spark):
    # Made-up rows: 400 different texts beside 200,000 copies of one.
    number = F.greatest(F.col("id") - 200_000, F.lit(0))
    rows = spark.range(200_400).select(F.lit("x").alias("class"), F.pmod(F.xxhash64(number), F.lit(1 << 40)).alias("hash"),
                                       number.cast("string").alias("snippet"))
    assert len(set(class_snippets(rows, 50)["x"])) == 50


def test_copies_leave_the_curve_to_other_texts(spark):
    # Made-up texts: 5,000 copies of the one whose hash is the largest.
    rows = [(i, " ".join(f"{'river' if i % 2 else '$$$ win'} {i * k % 97}" for k in range(1, 30)), i % 2) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    last = docs.orderBy(text_hash(F.col("text")).desc()).limit(1)
    copies = last.crossJoin(spark.range(1000, 6000)).select(F.col("id").alias("doc_id"), "text", "quality")
    alone, beside = (learn_quality(d, d) for d in (docs, docs.unionByName(copies)))
    assert beside == alone and len(alone.differences) > 3
