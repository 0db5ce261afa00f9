import base64
import os
import random

import corpus_pipeline
from scoopline.llm.packing import END_OF_DOCUMENT
from scoopline.llm.tokens import tokenizer, tokenizer_dir


def test_each_stage_takes_effect(spark, scratch):
    rng = random.Random(9)
    words = "the and of house river winter morning garden letter window people small green story music water".split()

    def prose(n):
        return " ".join(rng.choice(words) for _ in range(n))

    item, copied = prose(30), prose(80)
    # The address is made up for the test.
    texts = [prose(60), copied, copied + " end", prose(40) + " " + item, "12345 !!", None, prose(40) + " a.b@c.de", ""]
    spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(
        os.path.join(scratch, "benchmark.parquet"))
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    columns, kept = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, scratch)
        kept.append(sorted({r.doc_id for r in docs.collect()}))
        if name != "packing":
            assert docs.columns == columns
        if name == "personal-data":
            assert docs.where("doc_id = 6").first().text.endswith(" [email]")
    assert kept == [[0, 1, 2, 3, 6], [0, 1, 3, 6], [0, 1, 6], [0, 1, 6], [0, 1, 6]]
    # The tokens of every sequence, read in order, are the redacted texts.
    read = {}
    for r in sorted(corpus_pipeline.run(spark, scratch).collect(), key=lambda r: (r.sequence_id, r.offset)):
        sequence = read.setdefault(r.sequence_id, [])
        assert len(sequence) == r.offset and len(r.ids) == r.length
        sequence += r.ids
    codec = tokenizer(tokenizer_dir())
    end = codec.decode([END_OF_DOCUMENT])
    got = "".join(codec.decode(ids) for ids in read.values()).split(end)
    assert sorted(got) == sorted(["", texts[0], copied, texts[6].replace("a.b@c.de", "[email]")])


def test_no_documents(spark, sf001, scratch):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf001)
        assert docs.count() == 0


def test_documents_without_language_labels_are_kept(spark, scratch):
    docs = spark.createDataFrame([(1, "some clean text", None), (2, "12 !!", None), (3, None, None), (4, "", None)],
                                 "doc_id long, text string, lang string")
    assert [r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, scratch).collect()] == [1]


def test_only_texts_that_read_like_a_labelled_language_are_kept(spark, sf001):
    rng = random.Random(4)
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    clean = [r.text for r in docs.where("doc_id < 40 AND text IS NOT NULL").collect()]
    # Encoded data and random letters, made up for the test, and a language without labels.
    junk = [base64.b64encode(rng.randbytes(600)).decode(), rng.randbytes(600).hex(),
            "".join(rng.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(600)), "Это обычный текст о погоде и море. " * 3]
    short = [" ".join(text.split()[:n]) for text in clean for n in (1, 3, 10, 30)]
    short = [text for text in short if any(c.isalpha() for c in text)]
    added = spark.createDataFrame([(-1 - i, t, None) for i, t in enumerate(junk)] + [
        (10**9 + i, t, None) for i, t in enumerate(short)], docs.schema)
    kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs.unionByName(added), "").select(
        "doc_id").collect()}
    assert not {i for i in kept if i < 0}
    assert {10**9 + i for i in range(len(short))} <= kept
    assert {r.doc_id for r in docs.where("text RLIKE '[a-z]'").select("doc_id").collect()} <= kept
