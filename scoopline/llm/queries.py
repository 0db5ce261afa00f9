"""Ready-to-run queries of (session, folder of tables) over the operators of this package."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoopline.llm import chat, decontamination, language, lengths, nearest, packing, resampling, secrets, sharding, url_filter
from scoopline.llm import near_duplicates as duplicates
from scoopline.llm import personal_data as pii
from scoopline.session import new_run_dir


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def token_lengths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents, tokens and losses for every possible context limit."""
    documents = _table(spark, source_dir, "documents")
    return lengths.context_limits(lengths.length_histogram(documents))


def language_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the ids is held out of training."""
    documents = _table(spark, source_dir, "documents").select("doc_id", "text", "lang").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    model = language.fit_languages(documents.where(~F.col("held_out")))
    return language.identify_languages(documents.drop("lang"), model).select(
        "doc_id", "held_out", "lang_pred", "score")


def _joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _of_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: counts per kind, a digest of the checked spans, and all spans."""
    found = pii.find_personal_data(_table(spark, source_dir, "documents"))
    checked = F.filter("spans", lambda s: s["checked"])
    return found.select("doc_id", *[_of_kind(checked, kind).alias(f"n_{kind}") for kind in pii.KINDS], F.sha2(_joined(checked), 256).alias("base_sha256"),
                        _joined(F.col("spans")).alias("spans"))


URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow",
             "com/de/": "block"}


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict on every page's URL, by rule or by the character model."""
    return url_filter.judge_urls(_table(spark, source_dir, "pages"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "score")


def secrets_found(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every document: counts per fixed format, a digest of these spans, and all spans."""
    found = secrets.find_secrets(_table(spark, source_dir, "documents"))
    fixed = F.filter("spans", lambda s: s["kind"] != "novel")
    return found.select("doc_id", *[_of_kind(fixed, kind).alias(f"n_{kind}") for kind in secrets.KINDS[:3]],
                        F.sha2(_joined(fixed), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five vectors closest by inner product to every fiftieth vector."""
    vectors = _table(spark, source_dir, "embeddings").select(
        "vec_id", nearest.integer_components(F.col("embedding")).alias("components"))
    return nearest.top_k(vectors.where(F.col("vec_id") % 50 == 0), vectors)


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's pieces with their places in sequences of 1,024 tokens."""
    return packing.pack_documents(_table(spark, source_dir, "documents"), 1024).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, whole and within a tenth of its characters in edits."""
    return decontamination.find_leaks(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def chat_turns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every conversation turn with its repair and its share of the chat text."""
    return chat.repair_conversations(_table(spark, source_dir, "conversations"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate component of every document: three-word shingles, 85 per cent in common."""
    found = duplicates.find_near_duplicates(_table(spark, source_dir, "documents"), size=3, percent=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def resampled_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's weight towards the benchmark's distribution, and the ranks of the five per cent drawn."""
    return resampling.resample(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark")).select(
        "doc_id", "n_features", "weight", "score", "rank")


def sharded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place in 16 shards, read from the shards' files, and its shard if there were one more."""
    documents, path = _table(spark, source_dir, "documents"), new_run_dir(spark, "shards")
    sharding.write_shards(documents, path, 16)
    text = F.coalesce("text", F.lit("")).cast("binary")
    figures = ["doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")]
    return sharding.read_shards(spark, path, documents.schema, figures).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
        sharding.jump_hash(F.col("doc_id"), 17).alias("grown_shard"))
