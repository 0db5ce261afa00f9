import math

import pytest

from scoopline.llm import language, url_filter
from scoopline.llm.queries import language_predictions
from tests.llm.tables import documents


def test_held_out_languages_are_told_apart(spark, sf001):
    from pyspark.sql import functions as F
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang").distinct()
    judged = language_predictions(spark, sf001).where("held_out").join(truth, "doc_id").where("lang IS NOT NULL")
    right, least, most = judged.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double")), F.min("score"),
                                    F.max("score")).first()
    assert right > 0.9
    assert 0 <= least <= most <= 1


def test_texts_without_letters_have_no_language(spark):
    table = documents(spark, [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, "x", None),
                              (4, None, "de"), (5, "", "en"), (6, "12 :-) 34", "en"), (1, "the cat and the dog", "en")])
    model = language.fit_languages(table)
    found = language.identify_languages(table, model)
    assert set(found.columns) == set(table.columns)
    got = sorted((r.doc_id, r.lang_pred) for r in found.collect())
    assert got[:3] == [(1, "en"), (1, "en"), (2, "de")]
    assert got[4:] == [(4, "und"), (5, "und"), (6, "und")]
    assert language.identify_languages(table.limit(0), model).count() == 0


def test_rare_languages_among_many_are_learned(spark):
    """600 languages, made up for the test, of which each has a letter sequence of its own."""
    def text(n, i):
        return " ".join(f"{chr(0x4E00 + n)}{chr(0x4E00 + (n * 7 + k) % 900)}" for k in range(i, i + 12))

    rows = [(n * 10 + i, text(n, i), f"l{n:03}") for n in range(600) for i in range(3 if n < 300 else 1)]
    model = language.fit_languages(documents(spark, rows))
    assert len(model.languages) == 600
    found = language.identify_languages(documents(spark, [(n, text(n, 5)) for n in (3, 299, 300, 599)]), model)
    assert {r.doc_id: r.lang_pred for r in found.collect()} == {3: "l003", 299: "l299", 300: "l300", 599: "l599"}


def test_without_labels_every_language_is_unknown(spark):
    table = documents(spark, [(1, "some text"), (2, None)])
    found = language.identify_languages(table, language.fit_languages(table))
    assert {r.lang_pred for r in found.collect()} == {"und"}


RULES = {"org/": "allow", "example.org/en/": "block", "net/bad": "block"}


def pages(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr(
        "*", "'x' AS host", "'x' AS path", "'x' AS score", "'x' AS allowed")


@pytest.mark.parametrize(("url", "host", "path", "rule"), [
    ("https://Sub.Example.ORG/en/x?y=/z", "sub.example.org", "/en/x", "example.org/en/"),
    ("http://notexample.org/en/x", "notexample.org", "/en/x", "org/"),
    ("http://example.org/EN/x#part", "example.org", "/EN/x", "org/"),
    ("http://a.net/badly", "a.net", "/badly", "net/bad"),
    ("http://a.net?q=http://b.org/", "a.net", "", None),
    ("http://org", "org", "", None),
    ("no scheme", "", "", None), ("", "", "", None), (None, "", "", None)])
def test_rules_by_host_and_path(spark, url, host, path, rule):
    row = url_filter.judge_urls(pages(spark, [url]), RULES).first()
    assert (row.host, row.path, row.rule) == (host, path, rule)
    assert row.verdict == (RULES[rule] if rule else "allow" if host else "block")


def test_the_character_model_generalises_from_ruled_urls(spark):
    good = [f"http://lib{i}.org/articles/history-{i}" for i in range(60)]
    bad = [f"http://win{i}.net/bad/casino-bonus-{i}" for i in range(60)]
    new = ["http://lib.com/articles/history-of-art", "http://win.com/casino-bonus-now"]
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(pages(spark, good + bad + new), RULES).collect()}
    assert len(got) == 122
    assert (got[120], got[121]) == ("allow", "block")


def test_scores_match_a_plain_model_and_read_the_whole_url(spark):
    # Made-up addresses; the two unruled ones differ only after the question mark.
    ruled = [(f"shop.org/view?good={i}", True) for i in range(12)] + [(f"shop.org/view?spam={i}", False) for i in range(12)]
    asked = ["shop.org/view?good=99", "shop.org/view?spam=99", "\u00e9"]
    ratios = url_filter.learn_ratios(spark.createDataFrame(ruled, "address string, allowed boolean"))
    got = {r.address: r.score for r in url_filter.score_urls(spark.createDataFrame([(a,) for a in asked], "address string"), ratios).collect()}

    counts = {True: {}, False: {}}
    for address, allowed in ruled:
        text = f"\n{address}\n"
        for at in range(2, len(text) + 1):
            for n in range(1, min(url_filter.ORDER, at) + 1):
                context = counts[allowed].setdefault(text[at - n:at - 1], {})
                context[text[at - 1]] = context.get(text[at - 1], 0) + 1

    def probability(sequence, allowed):
        shorter = probability(sequence[1:], allowed) if len(sequence) > 1 else 1 / 256
        followed = counts[allowed].get(sequence[:-1], {})
        kinds = max(1, len(followed))
        return (followed.get(sequence[-1], 0) + kinds * shorter) / (sum(followed.values()) + kinds)

    def plain(address):
        text, ratio = f"\n{address}\n", []
        for at in range(2, len(text) + 1):
            seen = [text[at - n:at] for n in range(min(url_filter.ORDER, at), 0, -1)
                    if any(text[at - 1] in c.get(text[at - n:at - 1], {}) for c in counts.values())]
            ratio.append(math.log(probability(seen[0], True) / probability(seen[0], False)) if seen else 0.0)
        return sum(ratio) / len(ratio)

    assert got == {a: pytest.approx(plain(a)) for a in asked}
    assert got[asked[0]] > 0 > got[asked[1]]


def test_no_urls(spark):
    assert url_filter.judge_urls(pages(spark, ["http://a.org/"]).limit(0), RULES).count() == 0
