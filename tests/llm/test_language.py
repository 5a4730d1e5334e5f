"""Language ID on texts with known languages and on odd rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from basketlab.llm.language import identify_languages, keep_identified

WORDS = {
    "en": "the and of with that this which from have people water house through night great".split(),
    "de": "der und nicht mit dass dieser welche von haben menschen wasser haus durch nacht große".split(),
    "fr": "les et dans avec que cette quelle depuis avoir gens eau maison pendant nuit grandes".split(),
}


def texts(language, n, rng):
    return [" ".join(rng.choices(WORDS[language], k=rng.randint(8, 40))) for _ in range(n)]


def test_text_outweighs_wrong_declarations_and_hosts_settle_short_texts(spark):
    rng = random.Random(9)
    rows, truth = [], {}
    for language in WORDS:
        for text in texts(language, 150, rng):
            declared = language if rng.random() < 0.8 else rng.choice([None, "en", "de-AT", "xx"])
            truth[len(rows)] = language
            rows.append((len(rows), text, declared, f"http://Host{len(rows) % 3}.example.{language}/page"))
    odd = {
        1000: ("12 34", None, "http://host0.example.de/", None),
        1001: (None, "de", "http://host0.example.de/", None),
        1002: ("", None, None, None),
        1003: ("a", None, "http://host0.example.de/", "de"),
        1004: ("a", None, "http://new.example.fr/", "fr"),
        1005: ("great night " * 100_000, "de", "http://host0.example.de/", "en"),
    }
    rows += [(i, *x[:3]) for i, x in odd.items()]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, lang string, source string, host string")
    found = {r.doc_id: r for r in identify_languages(docs.repartition(3), ["en", "de", "fr"]).collect()}
    assert len(found) == len(rows)
    assert sum(found[i].language == x for i, x in truth.items()) >= 0.98 * len(truth)
    assert {i: found[i].language for i in odd} == {i: x[3] for i, x in odd.items()}
    assert all(r.kept == (r.probability >= 0.5) for r in found.values())
    kept = keep_identified(docs, ["en", "de", "fr"])
    assert kept.columns == docs.columns and kept.count() == sum(r.kept for r in found.values())
    assert identify_languages(docs.limit(0), ["en", "de"]).count() == 0


# Ordinary sentences, made up for the test.
FOREIGN = {
    "ru": "Город находится рядом с рекой, и многие люди приезжают сюда каждый день работать.",
    "zh": "这座城市靠近河流。",
    "fi": "Kaupunki sijaitsee lähellä jokea ja monet ihmiset tulevat tänne joka päivä töihin.",
    "pl": "Miasto leży blisko rzeki i wielu ludzi przyjeżdża tu codziennie, aby pracować.",
}


def test_texts_in_other_languages_are_rejected_whatever_they_declare(spark):
    rng = random.Random(10)
    rows = [(text, language) for language, n in (("en", 300), ("de", 100), ("fr", 40)) for text in texts(language, n, rng)]
    known = len(rows)
    rows += [(text, declared) for language, text in FOREIGN.items() for declared in (None, language, "fr")]
    docs = spark.createDataFrame([(i, *r, "src1") for i, r in enumerate(rows)], "doc_id long, text string, lang string, source string")
    found = {r.doc_id: r for r in identify_languages(docs, ["en", "de", "fr"]).collect()}
    assert all(found[i].kept and found[i].language == rows[i][1] for i in range(known))
    assert [rows[i] for i in range(known, len(rows)) if found[i].kept or found[i].language] == []


def test_pages_are_judged_by_their_markup_and_address_suffix_where_text_says_little(spark):
    rng = random.Random(11)
    rows = [(text, x, f"http://host{i}.example.{x}/") for x in WORDS for i, text in enumerate(texts(x, 60, rng))]
    rows += [("a", "fr", "http://new.example.org/"), ("a", "", "http://new.example.de/")]
    pages = [(i, text, f'<html lang="{lang}"><body>{text}</body></html>', url) for i, (text, lang, url) in enumerate(rows)]
    docs = spark.createDataFrame(pages, "doc_id long, text string, html string, url string")
    docs = docs.withColumn("markup", F.regexp_extract("html", '<html[^>]* lang="([^"]*)"', 1))
    found = {r.doc_id: r.language for r in identify_languages(docs, list(WORDS), declared="markup", address="url").collect()}
    assert [found[len(rows) - 2], found[len(rows) - 1]] == ["fr", "de"]
