"""Personal data in texts: patterns with checks, and boosted trees for what the patterns can't check.

Four kinds are searched: e-mail addresses, IPv4 addresses, payment cards and
international phone numbers. A match whose form can be checked (address parts,
Luhn digit, number of digits) is kept or dropped by that check. Two wider
generators propose further candidates: any separated run of digits that could be a
national phone number, and spelled-out e-mail addresses. Their form alone can't tell
a phone number from an order number, so gradient-boosted trees learn from labelled
example phrases, together with the checked matches of the texts themselves, how form
and the words before a match decide. A threshold per kind, set on held-out matches,
selects among the unchecked candidates.

Everything is built of DataFrame expressions. The trees see one weighted row
per distinct combination of features, of which there are a few thousand at most
whatever the number of texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoopline.llm.storage import stored

KINDS = ["email", "ip", "card", "phone"]
# Marks the ends of matches; the same character in a text is first replaced by its neighbour.
_MARK, _OTHER = "\ue000", "\ue001"
_NAME = "A-Za-z0-9._%+-"

# (kind, pattern, whether a check decides). Loops are possessive and a match starts where its run
# of characters starts (or the last match ended), so long runs take linear time.
GENERATORS = [
    ("email", rf"(?:(?<![{_NAME}])|\G)[{_NAME}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", True),
    ("ip", r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", True),
    ("card", r"[0-9](?:[ -]?[0-9])++", True),
    ("phone", r"\+[0-9][ ().0-9-]+[0-9]", True),
    ("phone", r"(?<![0-9+.,/-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{2,8}+(?:[ ./-][0-9]{2,8}+){0,5}+(?![0-9])", False),
    ("email", rf"(?<![{_NAME}])[{_NAME}]{{1,64}}+ ?[(\[]at[)\]] ?[A-Za-z0-9-]{{1,63}}+"
              r"(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z]{2,20}+){1,4}", False),
]
# What a text must hold for a pattern to be worth trying.
_DIGITS = "[0-9]"
_HINTS = [["@"], _DIGITS, _DIGITS, ["+"], _DIGITS, ["at)", "at]"]]
_OCTET = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])?"

# Words shortly before a match, by what they announce.
CONTEXT = [
    r"(?iu)\b(?:(?:tele|mobil|smart)?(?:ph|f)[oó]n[eo]?|t[eé]l(?:[eé]phone)?|call|fax|mobile?|cell|handy|anruf|m[oó]vil|portable)\b",
    r"(?i)\b(?:e-?mail|mail|contact|write|reach)\b",
    r"(?i)\b(?:card|visa|mastercard|amex|payment|account)\b",
    r"(?i)\b(?:ip|server|host|address|client)\b",
    r"(?i)\b(?:version|order|invoice|isbn|serial|part|ticket|no)\b",
]

# Made-up phrases to learn from: what stands before a number that is a phone number, or before the same number when
# it isn't one, and spelled-out addresses, which are personal data anywhere.
CALLED = ["call ", "phone: ", "Tel. ", "Telefon ", "teléfono ", "téléphone : ", "fax ", "mobile ", "cell "]
NOT_CALLED = ["order number ", "invoice ", "serial no. ", "version ", "ticket ", "", "in the years ", "rooms ", "account ", "card ",
              "server ", "about "]
NUMBERS = ["555-123-4567", "(555) 123-4567", "01 23 45 67 89", "030 1234567", "0171 234 56 78", "93 123 45 67", "089/1234567"]
ADDRESSES = ["john [at] example [dot] org", "info(at)example.com", "jane.roe (at) example.org", "a_b [at] mail.example.com"]
FEATURES = ["kind", "digits", "separators", "plus", "bracket", "context", "glued"]
# Share of held-out matches above a threshold that must be personal data.
PRECISION = 0.95
HELD_OUT = 4


def _luhn(digits: Column) -> Column:
    """Whether the digit string passes the Luhn check."""
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == 1, F.get(F.array(*map(F.lit, [0, 2, 4, 6, 8, 1, 3, 5, 7, 9])), d.cast("int"))).otherwise(d.cast("int")))
    return F.aggregate(doubled, F.lit(0), lambda a, x: a + x) % 10 == 0


def _passes(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}$")
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _matches(text: Column, number: int) -> Column:
    """Matches of one generator with their place in code points, text before and after, and check result."""
    kind, pattern, checked = GENERATORS[number]
    hint = _HINTS[number]
    likely = text.rlike(hint) if isinstance(hint, str) else reduce(Column.__or__, map(text.contains, hint))
    plain = F.when(text.contains(_MARK), F.translate(text, _MARK, _OTHER)).otherwise(text)
    marked = F.when(likely, F.regexp_replace(plain, F.lit(pattern), F.lit(f"{_MARK}$0{_MARK}"))).otherwise("")
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<long>").alias("ends"))

    def ends(parts: Column) -> Column:
        return F.aggregate(
            parts, start,
            lambda a, part: F.struct((a["at"] + F.length(part)).alias("at"),
                                     F.concat(a["ends"], F.array(a["at"] + F.length(part))).alias("ends")),
            lambda a: a["ends"])

    def found(both: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(both["parts"]) - 2, F.lit(2)), lambda i: F.struct(
            F.lit(kind).alias("kind"), F.get(both["ends"], i - 1).alias("start"), F.get(both["ends"], i).alias("end"),
            F.get(both["parts"], i).alias("value"),
            F.right(F.get(both["parts"], i - 1), F.lit(24)).alias("before"),
            F.left(F.get(both["parts"], i + 1), F.lit(1)).alias("after")))

    # One-element arrays bind the parts, then their ends, so that each is computed once.
    held = F.transform(F.array(F.split(marked, _MARK)), lambda parts: F.struct(
        parts.alias("parts"), F.when(F.size(parts) > 2, ends(parts)).alias("ends")))
    spans = F.flatten(F.transform(held, lambda both: F.when(
        F.size(both["parts"]) > 2, found(both)).otherwise(F.array().cast(
            "array<struct<kind:string,start:bigint,end:bigint,value:string,before:string,after:string>>"))))
    if not checked:
        plausible = spans if kind == "email" else F.filter(
            spans, lambda s: F.length(F.regexp_replace(s["value"], "[^0-9]", "")).between(7, 15))
        return F.transform(plausible, lambda s: s.withField("valid", F.lit(None).cast("boolean")))
    return F.transform(spans, lambda s: s.withField("valid", _passes(kind, s["value"])))


def candidates(text: Column) -> Column:
    """All matches of all generators in a text, as an array; ``valid`` is null where no check exists."""
    whole = F.coalesce(text, F.lit(""))
    return F.concat(*[_matches(whole, n) for n in range(len(GENERATORS))])


def _features(c: Column) -> list[Column]:
    context = reduce(lambda rest, n: F.when(c["before"].rlike(CONTEXT[n]), n + 1).otherwise(rest),
                     reversed(range(len(CONTEXT))), F.lit(0))
    return [
        F.array_position(F.array(*map(F.lit, KINDS)), c["kind"]).cast("int"),
        F.least(F.length(F.regexp_replace(c["value"], "[^0-9]", "")), F.lit(20)),
        F.least(F.length(F.regexp_replace(c["value"], "[^ .-]", "")), F.lit(6)),
        c["value"].startswith("+").cast("int"), c["value"].contains("(").cast("int"), context,
        (c["before"].rlike("[A-Za-z0-9]$") | c["after"].rlike("[A-Za-z0-9]")).cast("int"),
    ]


def _key(c: Column) -> Column:
    return F.concat_ws(",", *[f.cast("string") for f in _features(c)])


def _examples(spark: SparkSession) -> DataFrame:
    """The unchecked candidates of the example phrases, with their label as ``valid``."""
    phrases = [(f"{before}{number}", label) for label, words in ((True, CALLED), (False, NOT_CALLED))
               for before in words for number in NUMBERS]
    phrases += [(f"{before}{address}", True) for before in ["write to ", "contact ", "", "or "] for address in ADDRESSES]
    told = spark.createDataFrame(phrases, "text string, label boolean")
    return told.select(F.transform(F.filter(candidates(F.col("text")), lambda c: c["valid"].isNull()),
                                   lambda c: c.withField("valid", F.col("label"))).alias("candidates"))


def learn_accepted(found: DataFrame) -> list[str]:
    """Feature combinations whose unchecked candidates count as personal data.

    ``found`` has one array ``candidates`` per text. The texts' checked matches and
    the example phrases have equal weight, for each kind and label.
    """
    def counted(source: DataFrame, example: bool) -> DataFrame:
        rows = source.select(F.explode("candidates").alias("c")).select(
            *[f.alias(n) for f, n in zip(_features(F.col("c")), FEATURES, strict=True)], _key(F.col("c")).alias("key"),
            F.col("c.valid").alias("valid"), F.lit(example).alias("example"),
            (F.pmod(F.xxhash64("c.value", "c.before", "c.start"), F.lit(HELD_OUT)) == 0).alias("held_out"))
        return rows.groupBy("key", *FEATURES, "valid", "example", "held_out").agg(F.count(F.lit(1)).alias("_count"))

    own = stored(counted(found, False), "personal-data-features")
    if own.where("valid IS NULL").isEmpty():
        return []
    share = F.col("_count") / F.sum("_count").over(Window.partitionBy("example", "kind", "valid", "held_out"))
    table = stored(own.unionByName(counted(_examples(found.sparkSession), True)).withColumn("n", share).coalesce(1),
                   "personal-data-features")
    training = table.where("valid IS NOT NULL AND NOT held_out").withColumn("label", F.col("valid").cast("double"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = GBTClassifier(maxIter=10, maxDepth=5, weightCol="n", seed=1, cacheNodeIds=False).fit(
        vectors.transform(training))
    scored = (model.transform(vectors.transform(table))
              .select("key", "kind", "valid", "held_out", "n", vector_to_array("probability")[1].alias("p")).collect())
    accepted = []
    for kind in range(1, len(KINDS) + 1):
        own = [r for r in scored if r["kind"] == kind]
        tested = [r for r in own if r["held_out"] and r["valid"] is not None]

        def precise(cut: float, tested=tested) -> bool:
            above = [r for r in tested if r["p"] >= cut]
            return sum(r["n"] * r["valid"] for r in above) >= PRECISION * sum(r["n"] for r in above)

        cut = min((r["p"] for r in tested if r["p"] >= 0.5 and precise(r["p"])), default=None)
        accepted += [r["key"] for r in own if r["valid"] is None and cut is not None and r["p"] >= cut]
    return sorted(set(accepted))


def select_spans(found: Column, accepted: list[str]) -> Column:
    """Valid matches and accepted candidates beside them, by start and then kind."""
    valid = F.filter(found, lambda c: F.coalesce(c["valid"], F.lit(False)))
    chosen = F.array(*map(F.lit, accepted)).cast("array<string>")
    more = F.filter(found, lambda c: F.when(c["valid"].isNull(), F.array_contains(chosen, _key(c)) & ~F.exists(
        valid, lambda v: (v["start"] < c["end"]) & (c["start"] < v["end"]))).otherwise(False))
    ordered = F.array_sort(F.transform(F.concat(valid, more), lambda c: F.struct(
        c["start"].alias("start"), F.array_position(F.array(*map(F.lit, KINDS)), c["kind"]).alias("order"),
        c["end"].alias("end"), c["kind"].alias("kind"), F.coalesce(c["valid"], F.lit(False)).alias("checked"))))
    return ordered


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every row of ``documents`` (``doc_id``, ``text``).

    A span has ``start``, ``end`` (code points, end exclusive), ``kind`` and
    ``checked``. Null and empty texts have no spans; repeated rows are answered
    each; other columns aren't read.
    """
    found = stored(documents.select("doc_id", candidates(F.col("text")).alias("candidates")), "personal-data")
    return found.select("doc_id", select_spans(F.col("candidates"), learn_accepted(found)).alias("spans"))


def redact(documents: DataFrame) -> DataFrame:
    """``documents`` with personal data in ``text`` replaced by its kind in brackets, such as ``[email]``.

    Overlapping spans become one replacement. Null texts stay null.
    """
    accepted = learn_accepted(stored(
        documents.select(candidates(F.col("text")).alias("candidates")).where(F.size("candidates") > 0),
        "personal-data"))

    def merge(merged: Column, s: Column) -> Column:
        last = F.element_at(merged, -1)
        joined = F.concat(F.slice(merged, 1, F.size(merged) - 1), F.array(
            last.withField("end", F.greatest(last["end"], s["end"]))))
        own = F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))
        return F.when(F.size(merged) == 0, F.array(own)).when(s["start"] < last["end"], joined).otherwise(
            F.concat(merged, F.array(own)))

    def rebuilt(text: Column, spans: Column) -> Column:
        merged = F.aggregate(spans, F.array().cast("array<struct<start:bigint,end:bigint,kind:string>>"), merge)
        return F.flatten(F.transform(F.array(merged), lambda m: F.array(F.concat(
            F.array_join(F.transform(m, lambda s, i: F.concat(
                F.substring(text, _after(m, i) + 1, s["start"] - _after(m, i)), F.lit("["), s["kind"], F.lit("]"))), ""),
            F.substring(text, F.element_at(m, -1)["end"].cast("int") + 1, F.length(text))))))[0]

    def _after(merged: Column, i: Column) -> Column:
        return F.coalesce(F.get(merged, i - 1)["end"], F.lit(0)).cast("int")

    columns = documents.columns
    spans = select_spans(candidates(F.col("text")), accepted)
    return (documents.withColumn("_spans", spans)
            .withColumn("text", F.when(F.size("_spans") > 0, rebuilt(F.col("text"), F.col("_spans")))
                        .otherwise(F.col("text"))).select(*columns))
