import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from scoopline.llm import queries
from scoopline.llm.resampling import drawn_documents, resample
from tests.llm.tables import documents

# Made-up texts: mixed case, other scripts, digits, signs between words, long words, repeats and nothing at all.
TEXTS = ["The cat SAT on the mat.", "Über-straße ÉTÉ été 12 12 12", None, "", " \t\n-- ", "one", "one two", "A" * 5000 + " b " + "c" * 70000,
         "naïve space and 漢字 かな", "x\x00y\x7fz", "the cat sat " * 400, "line\nfeed\r\nword"]


def features(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % 10000 for run in runs]


def expected(rows, target, percent, min_words):
    found = [(doc_id, *features(text)) for doc_id, text in rows]
    s, t = Counter(b for _, _, f in found for b in f), Counter(b for text in target for b in features(text)[1])
    total, wanted = sum(s.values()), sum(t.values())
    scored = []
    for doc_id, words, own in found:
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (total + 10000) / ((s[b] + 1) * (wanted + 10000)))) for b in own)
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        scored.append((doc_id, words, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((row for row in scored if row[1] >= min_words), key=lambda row: (-row[4], row[0]))
    ranks = {row[0]: i + 1 for i, row in enumerate(able[:len(able) * percent // 100])}
    return {(*row, ranks.get(row[0])) for row in scored}


@pytest.mark.parametrize("percent", [5, 60, 100])
def test_equals_a_plain_version(spark, percent):
    rows = [(i, text) for i, text in enumerate(TEXTS * 4)]
    target = ["the cat sat on a mat", "été 12", None]
    got = resample(documents(spark, rows), spark.createDataFrame([(t,) for t in target], "text string"), percent, 2)
    assert {tuple(r) for r in got.select("doc_id", "n_words", "n_features", "weight", "score", "rank").collect()} == expected(
        rows, target, percent, 2)


def test_empty_tables_and_rows_without_id(spark):
    target = spark.createDataFrame([], "text string")
    assert resample(documents(spark, []), target).count() == 0
    rows = [(None, "a b c"), (None, "a b c"), (1, "a b c")]
    got = resample(documents(spark, rows), target, percent=100, min_words=1).collect()
    assert sorted(r["rank"] for r in got) == [1, 2, 3]


def test_draws_texts_like_the_target(spark):
    table = documents(spark, [(i, ("ice cream with fruit " if i % 10 == 0 else "rules of the road ") * 8) for i in range(200)])
    ranked = resample(table, spark.createDataFrame([("fruit ice cream with fruit",)], "text string"), percent=10)
    drawn = drawn_documents(table, ranked)
    assert drawn.columns == table.columns
    assert {r.doc_id for r in drawn.collect()} == set(range(0, 200, 10))


def test_query_over_stored_tables(spark, scratch):
    rows = [(i, f"word{i % 7} and more words {'again ' * (i % 30)}") for i in range(300)]
    documents(spark, rows).write.parquet(f"{scratch}/documents.parquet")
    target = ["word3 and more", "again again"]
    spark.createDataFrame([(t,) for t in target], "text string").write.parquet(f"{scratch}/benchmark.parquet")
    got = {tuple(r) for r in queries.resampled_documents(spark, scratch).collect()}
    assert got == {(i, *rest) for i, _, *rest in expected(rows, target, 5, 20)}
