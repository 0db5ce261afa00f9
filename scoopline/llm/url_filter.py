"""URL filtering: rules first, then a character model learned from what the rules decided.

URLs that a rule allows or blocks train two variable-order Markov models of their
characters after ``://``, one for each verdict. A URL without a rule gets the
length-normalised difference of its log likelihoods under the two, and is allowed
where this reaches a threshold calibrated on URLs held out of training.

All steps are DataFrame expressions and joins. A distinct URL is scored once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoopline.llm.storage import stored

ORDER = 4
HELD_OUT = 5
# Sequences that may be broadcast, shortest first; the rest of a larger model is joined by shuffle.
BROADCAST_SEQUENCES = 500_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Start and end of a URL in its character sequence.
_EDGE = "\n"


def split_url(url: Column) -> tuple[Column, Column, Column]:
    """Lower-cased host, path, and the rest of a URL; all empty where it is null or has no ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)\z", 1), F.lit(""))
    return (F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1),
            F.regexp_extract(rest, r"(?s)^[^?#]*(.*)\z", 1))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null.

    A rule such as ``example.org/en/`` fits its host and every subdomain where
    the path starts with the rule's path.
    """
    def fits(rule: str) -> Column:
        name, slash, start = rule.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)

    return reduce(lambda rest, rule: F.when(fits(rule), F.lit(rule)).otherwise(rest),
                  sorted(rules, key=lambda r: (len(r), r)), F.lit(None).cast("string"))


def _characters(urls: DataFrame) -> DataFrame:
    """One row per character of ``address``: the sequence of up to ``ORDER`` characters that ends there.

    URLs are dealt out first: a small file of them makes very many characters.
    """
    tasks = int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    text = F.concat(F.lit(_EDGE), "address", F.lit(_EDGE))
    return urls.repartition(tasks, "address").withColumn("_text", text).withColumn("_at", F.explode(
        F.sequence(F.lit(2), F.length("_text")))).withColumn("longest", F.substring(
            F.col("_text"), F.greatest(F.col("_at") - ORDER + 1, F.lit(1)), F.least(F.col("_at"), F.lit(ORDER)))).drop(
                "_text", "_at")


def _suffixes(longest: Column) -> Column:
    """The sequence and its shorter endings, longest first."""
    return F.transform(F.sequence(F.length(longest), F.lit(1), F.lit(-1)), lambda n: F.right(longest, n))


def learn_ratios(urls: DataFrame) -> DataFrame:
    """Log-likelihood ratio of every character sequence seen in ``urls`` (``address``, ``allowed``).

    For each verdict the probability of a sequence's last character after the
    ones before it is smoothed with the next shorter sequence, in proportion to
    how many different characters followed (Witten-Bell). Returns ``sequence``
    and ``ratio``.
    """
    counts = stored(_characters(urls).groupBy("longest").agg(
        F.sum(F.col("allowed").cast("long")).alias("a"), F.sum((~F.col("allowed")).cast("long")).alias("b"))
        .select(F.explode(_suffixes(F.col("longest"))).alias("sequence"), "a", "b")
        .groupBy("sequence").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
        .withColumn("context", F.expr("left(sequence, length(sequence) - 1)")), "url-sequences")
    totals = counts.groupBy("context").agg(*[
        e for c in "ab" for e in (F.sum(c).alias(f"n{c}"), F.count_if(F.col(c) > 0).alias(f"t{c}"))])
    joined = counts.join(totals, "context")

    def smoothed(c: str, shorter: Column) -> Column:
        return (F.col(c) + F.greatest(f"t{c}", F.lit(1)) * shorter) / (F.col(f"n{c}") + F.greatest(f"t{c}", F.lit(1)))

    level = joined.where(F.length("sequence") == 1).select(
        "sequence", smoothed("a", F.lit(1 / 256)).alias("pa"), smoothed("b", F.lit(1 / 256)).alias("pb"))
    levels = [level]
    for n in range(2, ORDER + 1):
        shorter = levels[-1].select(F.col("sequence").alias("ending"), F.col("pa").alias("qa"), F.col("pb").alias("qb"))
        level = (joined.where(F.length("sequence") == n).withColumn("ending", F.expr("substring(sequence, 2)"))
                 .join(shorter, "ending").select("sequence", smoothed("a", F.col("qa")).alias("pa"),
                                                 smoothed("b", F.col("qb")).alias("pb")))
        levels.append(level)
    return reduce(DataFrame.union, levels).select("sequence", F.log(F.col("pa") / F.col("pb")).alias("ratio"))


def score_urls(urls: DataFrame, ratios: DataFrame) -> DataFrame:
    """``address`` and ``score`` of distinct ``urls``: the mean log ratio of their characters.

    Each character is judged by the longest sequence ending there that training
    has seen; a character never seen counts 0. Sequences of each length are joined
    on their own, so a character stays one row and a URL's characters are averaged
    within its task. The short sequences, which are few and frequent, are broadcast.
    """
    sizes = {r["n"]: r["count"] for r in ratios.groupBy(F.length("sequence").alias("n")).count().collect()}
    characters, known, held = _characters(urls.select("address")), [F.lit(0.0)], 0
    for n in range(1, ORDER + 1):
        level = ratios.where(F.length("sequence") == n).select(F.col("sequence").alias(f"s{n}"), F.col("ratio").alias(f"r{n}"))
        held += sizes.get(n, 0)
        characters = characters.join(F.broadcast(level) if held <= BROADCAST_SEQUENCES else level,
                                     F.right("longest", F.lit(n)) == F.col(f"s{n}"), "left")
        known.insert(0, F.col(f"r{n}"))
    return characters.groupBy("address").agg(F.avg(F.coalesce(*known)).alias("score"))


def calibrated_threshold(scored: DataFrame) -> float:
    """The score, in hundredths, that separates ``allowed`` rows of ``scored`` from others with the fewest errors.

    Only the counts per hundredth reach the driver. Without rows of both kinds the threshold is 0.
    """
    steps = scored.groupBy(F.round(F.greatest(F.least("score", F.lit(20.0)), F.lit(-20.0)), 2).alias("s")).agg(
        F.count_if("allowed").alias("good"), F.count_if(~F.col("allowed")).alias("bad")).orderBy("s").collect()
    good, bad = sum(r["good"] for r in steps), sum(r["bad"] for r in steps)
    if not good or not bad:
        return 0.0
    best, lost, passed = (bad / bad, steps[0]["s"]), 0, bad
    for row, after in zip(steps, [*steps[1:], None], strict=True):
        lost, passed = lost + row["good"], passed - row["bad"]
        cut = (row["s"] + after["s"]) / 2 if after else row["s"] + 0.01
        best = min(best, (lost / good + passed / bad, cut))
    return best[1]


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``score`` and ``verdict`` of every row of ``pages``.

    ``rules`` maps a rule to ``allow`` or ``block``; see ``matching_rule``. Rows
    without a rule are judged by the model and have a ``score``. A URL that is
    null or has no host and path is blocked, as there is nothing to fetch.
    Without URLs of both verdicts to learn from, scores are 0 and pass.
    Repeated rows are judged each; other columns aren't read.
    """
    host, path, rest = split_url(F.col("url"))
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else F.create_map()
    rows = pages.select("page_id", host.alias("host"), path.alias("path"), rest.alias("_rest")).select(
        "page_id", "host", "path", matching_rule(F.col("host"), F.col("path"), rules).alias("rule"),
        F.when((F.col("host") != "") | (F.col("path") != ""), F.concat("host", "path", "_rest")).alias("address"))
    # No address starts with a question mark, so rows without one match nothing and spread over all tasks.
    keyed = rows.withColumn("address", F.coalesce("address", F.concat(F.lit("?"), F.coalesce(F.col("page_id").cast("string"), F.lit("")))))
    named = stored(rows.where("address IS NOT NULL").groupBy("address").agg(F.first("rule").alias("rule")), "urls")
    ruled = named.where("rule IS NOT NULL").withColumn("allowed", verdicts[F.col("rule")] == "allow")
    held_out = F.pmod(F.xxhash64("address"), F.lit(HELD_OUT)) == 0
    ratios = stored(learn_ratios(ruled.where(~held_out)), "url-model")
    scored = stored(score_urls(named.where(F.col("rule").isNull() | held_out), ratios), "url-scores")
    threshold = calibrated_threshold(scored.join(ruled.where(held_out), "address"))
    return keyed.join(scored, "address", "left").select(
        "page_id", "host", "path", "rule", F.when(F.col("rule").isNull(), F.col("score")).alias("score"),
        F.when(F.col("rule").isNotNull(), verdicts[F.col("rule")])
        .when(F.col("score") >= threshold, "allow").otherwise("block").alias("verdict"))
