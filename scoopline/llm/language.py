"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts hashed one- to three-character sequences per language and turns
them into a matrix of log probabilities, languages by buckets. The matrix is broadcast; it takes
128 KB per label, whatever the corpus, so less than 1 GB for all living languages.
Every text is scored by summing the columns of its own sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS
UNKNOWN = "und"
# Expected number of training documents per language; more make no measurable difference.
TRAINING_DOCUMENTS = 5000
# Languages whose counts a task holds at once.
COUNTED_LANGUAGES = 200
# How far the mean log probability of a text may lie below its language's, in standard deviations of a single
# sequence: for any text, and for chance, which shrinks with the root of the number of characters.
SLACK, CHANCE = 0.8, 4.0

_LETTER = regex.compile(r"\p{L}")
_SPACE = 32
_MIX = np.uint64(0x9E3779B97F4A7C15)
# Lower-cased letters of the first 65,536 code points; everything else separates words.
_FOLDED = np.array([ord(c.lower()[0]) if c.isalpha() else _SPACE for c in map(chr, range(1 << 16))], dtype=np.uint64)


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their log priors and the (bucket, language) matrix of log probabilities."""

    languages: list[str]
    priors: np.ndarray
    weights: np.ndarray


def ngram_buckets(text: str) -> np.ndarray:
    """Hash buckets of the one- to three-character sequences of ``text``, with repeats."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)
    codes = np.where(codes < 1 << 16, _FOLDED[np.minimum(codes, (1 << 16) - 1)], codes.astype(np.uint64))
    blank = codes == _SPACE
    codes = codes[~(blank & np.concatenate(([False], blank[:-1])))]
    pairs = (codes[:-1] << np.uint64(21)) | codes[1:]
    triples = (pairs[:-1] << np.uint64(21)) | codes[2:]
    hashed = np.concatenate((codes, pairs + np.uint64(1), triples + np.uint64(2))) * _MIX
    return (hashed >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _training_rows(labelled: DataFrame, per_language: int) -> tuple[DataFrame, dict[str, int]]:
    """A part of each language's rows, chosen by hash, with ``per_language`` rows expected at most."""
    counts = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("_documents")).collect()
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    known = labelled.sparkSession.createDataFrame(counts, "lang string, _documents long")
    return labelled.join(F.broadcast(known), "lang").where(draw * F.col("_documents") < per_language), dict(counts)


def fit_languages(labelled: DataFrame, per_language: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Learn from the rows of ``labelled`` (``doc_id``, ``text``, ``lang``) whose text and language aren't null.

    About ``per_language`` documents of each language are read, chosen by a hash
    of their id; priors count all of them. Without any labelled row the model
    knows no language.
    """
    rows, counts = _training_rows(labelled.where("text IS NOT NULL AND lang IS NOT NULL"), per_language)
    languages = sorted(counts)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}

        def counted() -> Iterator[pd.DataFrame]:
            while totals:
                lang, own = totals.popitem()
                used = np.flatnonzero(own)
                yield pd.DataFrame({"lang": lang, "bucket": used, "n": own[used]})

        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"], strict=True):
                if lang not in totals and len(totals) == COUNTED_LANGUAGES:
                    yield from counted()
                own = totals.setdefault(lang, np.zeros(BUCKETS, dtype=np.int64))
                own += np.bincount(ngram_buckets(text), minlength=BUCKETS)
        yield from counted()

    table = (rows.select("text", "lang").mapInPandas(count, "lang string, bucket int, n long")
             .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()) if languages else pd.DataFrame()
    seen = np.full((BUCKETS, len(languages)), 0.5)
    if len(table):
        seen[table["bucket"], np.searchsorted(languages, table["lang"])] += table["n"]
    documents = np.array([counts[lang] for lang in languages], dtype=float)
    return LanguageModel(languages, np.log(documents / max(documents.sum(), 1)),
                         np.log(seen / seen.sum(axis=0)).astype(np.float32))


def _evidence(buckets: np.ndarray, model: LanguageModel) -> np.ndarray:
    """Log probability of all sequences of a text under each language."""
    evidence = np.zeros(len(model.languages))
    step = (1 << 22) // max(4, len(model.languages))
    for start in range(0, buckets.size, step):
        evidence += model.weights[buckets[start:start + step]].sum(axis=0, dtype=np.float64)
    return evidence


def score_text(text: str | None, model: LanguageModel) -> tuple[str, float]:
    """The most probable language and a confidence from 0 to 1.

    The confidence is the posterior with the evidence divided by the square root
    of its amount, as neighbouring sequences overlap and aren't independent.
    """
    if not model.languages or not text or not _LETTER.search(text):
        return UNKNOWN, 0.0
    buckets = ngram_buckets(text)
    evidence = _evidence(buckets, model)
    best = int(np.argmax(evidence + model.priors))
    tempered = evidence / np.sqrt(buckets.size) + model.priors
    odds = np.exp(tempered - tempered.max())
    return model.languages[best], float(odds[best] / odds.sum())


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score``, predicted from ``text`` alone.

    A text that is null, empty or has no letter gets ``und`` and 0. Columns of
    these two names are replaced, all others stay as they are.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([score_text(t, shared.value) for t in texts], columns=["lang", "score"])

    found = documents.withColumn("lang_pred", predict("text"))
    return found.withColumns({"score": F.col("lang_pred.score"), "lang_pred": F.col("lang_pred.lang")})


def usual_evidence(model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Mean and standard deviation of a sequence's log probability in texts of each language, by the learned counts."""
    weights = model.weights.astype(np.float64)
    chances = np.exp(weights)
    mean = (chances * weights).sum(axis=0)
    return mean, np.sqrt(np.maximum((chances * weights**2).sum(axis=0) - mean**2, 0))


def is_readable(text: str | None, model: LanguageModel, usual: tuple[np.ndarray, np.ndarray]) -> bool:
    """Whether ``text`` has a letter and is about as probable as texts of one of the languages usually are.

    Encoded data, random characters and unknown languages are far less probable.
    Short texts vary more and get a wider bound. ``usual`` is the model's
    ``usual_evidence``; a model without languages rejects no text with a letter.
    """
    if not text or not _LETTER.search(text):
        return False
    buckets = ngram_buckets(text)
    mean, deviation = usual
    bound = mean - deviation * (SLACK + CHANCE * np.sqrt(3 / buckets.size))
    return not model.languages or bool((_evidence(buckets, model) / buckets.size >= bound).any())


def drop_unreadable(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``documents`` whose ``text`` is readable; see ``is_readable``."""
    shared = documents.sparkSession.sparkContext.broadcast((model, usual_evidence(model)))

    @F.pandas_udf("boolean")
    def readable(texts: pd.Series) -> pd.Series:
        return pd.Series([is_readable(t, *shared.value) for t in texts], dtype=bool)

    return documents.where(readable("text"))
