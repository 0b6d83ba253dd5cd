"""Personal data in texts: strict rules, and looser candidates judged by boosted trees.

Rules find e-mail and IP addresses, payment card and phone numbers that are valid as such. Generators with high recall
propose more spans, which may overlap. Gradient-boosted trees learn how real ones look in form and surroundings from
candidates with evidence for or against them. That the rules miss a candidate is no evidence, and the marks by which the
rules know theirs, such as a leading "+", are hidden from the trees. A threshold set on held-out candidates, so that
those above it are right often enough, selects the spans that are added.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telcolake.llm.common import let, stored
from telcolake.llm.spans import described, digits, in_order, matches
from telcolake.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone"]
# Candidates that the trees are fitted on, at most; taken by a hash of text and position.
MAX_FITTED = 20_000
# Words before a span that tell what it is, in the languages of the texts.
CUES = {
    "email": r"mail|\b(?:contact|adresse|correo)", "ip": r"\bip\b", "card": r"\b(?:card|visa|carte|karte|tarjeta)",
    "phone": r"phone|\b(?:call|fax|mobile|contact|tel\b|tel[eé]f)"}
_CONTEXT = 24
# The local part of an address. No character can follow that would make a shorter one match, so a match begins where the
# run of these characters does, or where the last match ended. Loops are possessive: they never go back, which takes the
# same time for each character of a long run and no memory.
_LOCAL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++"


def _luhn(number: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    ones = F.transform(F.split(F.reverse(number), ""), lambda d, i: let(
        F.coalesce(d.try_cast("int"), F.lit(0)) * (1 + i % 2), lambda x: x - F.when(x > 9, 9).otherwise(0)))
    return F.aggregate(ones, F.lit(0), lambda a, x: a + x) % 10 == 0


def _bytes(address: Column) -> Column:
    """Whether the numbers between dots are at most 255."""
    return F.forall(F.split(address, r"\."), lambda part: F.regexp_replace(part, "^0+", "").rlike("^([0-9]{0,2}|1[0-9][0-9]|2[0-4][0-9]|25[0-5])$"))


def rule_spans(text: Column) -> Column:
    """What the rules find; matches that fail a check are dropped, not searched again."""
    email = matches(text, _LOCAL + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "email")
    ip = F.filter(matches(text, r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", "ip"), lambda s: _bytes(s["value"]))
    card = F.filter(matches(text, r"[0-9](?:[\x20-]?[0-9])++", "card"),
                    lambda s: let(digits(s["value"]), lambda d: F.length(d).between(13, 19) & _luhn(d)))
    phone = F.filter(matches(text, r"\+[0-9][\x20().0-9-]+[0-9]", "phone"), lambda s: F.length(digits(s["value"])).between(9, 15))
    return F.concat(email, ip, card, phone)


def candidate_spans(text: Column) -> Column:
    """Spans that might be personal data: spelt-out e-mail addresses, and numbers with or without separators."""
    return F.concat(
        matches(text, _LOCAL + r"\s?(?:@|\(at\)|\[at\])\s?[A-Za-z0-9-]++(?:\s?(?:\.|\(dot\)|\[dot\])\s?[A-Za-z0-9-]++)++", "email"),
        matches(text, r"(?<![0-9])[0-9]{1,3}(?:[.:][0-9]{1,3}){3}(?![0-9])", "ip"),
        matches(text, r"(?<![0-9])[0-9]{4}(?:[\x20.-]?[0-9]{2,6}){2,4}(?![0-9])", "card"),
        matches(text, r"[+(]?[0-9][\x20().0-9/-]{6,}[0-9]", "phone"))


def _unmarked(s: Column) -> Column:
    """A candidate's value without what only the rules' findings have: spelt-out signs as signs, no country code."""
    address = F.regexp_replace(F.regexp_replace(s["value"], r"\s?(?:@|\(at\)|\[at\])\s?", "@"), r"\s?(?:\.|\(dot\)|\[dot\])\s?", ".")
    number = F.regexp_replace(s["value"], r"^\+(?:[0-9]{1,3}(?=[\x20(.-])[\x20.-]*)?", "")
    return F.when(s["kind"] == "email", address).when(s["kind"] == "phone", number).otherwise(s["value"])


def _before(text: Column, s: Column) -> Column:
    return F.substring(text, F.greatest(F.lit(1), s["start"] + 1 - _CONTEXT), F.least(F.lit(_CONTEXT), s["start"]))


def _cued(text: Column, s: Column) -> Column:
    """Whether a word before the candidate names its kind."""
    before = F.lower(_before(text, s))
    return F.exists(F.array(*[(s["kind"] == kind) & before.rlike(words) for kind, words in CUES.items()]), lambda x: x)


def _figures(text: Column, s: Column) -> Column:
    """What the trees see of a candidate: its kind and form, and the characters around it."""
    before, after, value = _before(text, s), F.substring(text, s["end"] + 1, F.lit(1)), _unmarked(s)
    number = lambda c: c.cast("double")
    return F.array(
        *[number(s["kind"] == k) for k in KINDS], number(F.length(value)), number(F.length(digits(value))),
        number(F.length(F.regexp_replace(value, r"[^\x20().-]", ""))), number(_cued(text, s)),
        number(before.rlike(r"(^|\s)$")), number((after == "") | after.rlike(r"[\s.,;!]")))


def _valid(text: Column, s: Column) -> Column:
    """Whether a candidate can be what its kind says; plain numbers and thousands are phone numbers only after a cue."""
    value, count = s["value"], F.length(digits(s["value"]))
    date = value.rlike(r"^[0-9]{4}([-/.])[0-9]{1,2}\1[0-9]{1,2}\b|^[0-9]{1,2}([-/.])[0-9]{1,2}\2[0-9]{4}\b")
    plain = value.rlike(r"^[0-9]++$|^[0-9]{1,3}(?:[\x20.][0-9]{3})++$")
    return (
        F.when(s["kind"] == "email", _unmarked(s).rlike(r"^[A-Za-z0-9._%+-]++@(?:[A-Za-z0-9-]++\.)++[A-Za-z]{2,}$"))
        .when(s["kind"] == "ip", _bytes(value))
        .when(s["kind"] == "card", count.between(13, 19) & _luhn(digits(value)))
        .otherwise(count.between(7, 15) & ~date & (~plain | _cued(text, s))))


def _evidence(text: Column, s: Column, taken: Column) -> Column:
    """True for what the rules find and for valid forms after a cue; false for invalid forms and for parts of findings
    of another kind or extent; NULL where nothing speaks for or against the candidate."""
    same = F.exists("rule_spans", lambda r: (r["kind"] == s["kind"]) & (r["start"] == s["start"]) & (r["end"] == s["end"]))
    return F.when(same, True).when(taken | ~_valid(text, s), False).when(_cued(text, s), True)


def fitted_trees(candidates: DataFrame, precision: float = 0.95, most: int = MAX_FITTED):
    """Trees fitted on ``figures`` and ``label``, and the least probability that keeps ``precision``.

    Half of the texts provide at most ``most`` candidates for the trees; all those of the other half set the
    threshold, which is never below one half. Candidates without a label are left out. None if there is nothing to learn.
    """
    known = candidates.filter("label IS NOT NULL").select(
        array_to_vector("figures").alias("features"), F.col("label").cast("double").alias("label"), "text_hash", "span")
    fits = F.pmod("text_hash", F.lit(2)) == 0
    sample = stored(known.filter(fits).orderBy(F.xxhash64("text_hash", "span.start", "span.kind")).limit(most).select(
        "features", "label"), "pii-sample").coalesce(1)
    if sample.select("label").distinct().count() < 2:
        return None, 1.0
    model = GBTClassifier(maxIter=8, maxDepth=3, maxBins=32, seed=1, cacheNodeIds=False).fit(sample)
    # In hundredths of probability: candidates and right ones, from the top down.
    bins = model.transform(known.filter(~fits)).groupBy(
        F.floor(vector_to_array("probability")[1] * 100).alias("bin")).agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("right"))
    least, n, right = 1.01, 0, 0.0
    for row in sorted(bins.filter("bin >= 50").collect(), key=lambda r: -r["bin"]):
        n, right = n + row["n"], right + row["right"]
        if right >= precision * n:
            least = row["bin"] / 100
    return model, least


def personal_data(docs: DataFrame, precision: float = 0.95) -> DataFrame:
    """``doc_id, rule_spans, spans`` for each row of ``docs``: the rules' findings, and those with added spans.

    An added span overlaps no finding of the rules, and nothing speaks against it. Where there is nothing to learn
    from, only candidates with evidence for them are added. NULL and empty texts have no spans.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    spans = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", text.alias("text"),
                        rule_spans(text).alias("rule_spans"), candidate_spans(text).alias("candidates"))
    overlaps = lambda s: F.exists("rule_spans", lambda r: (r["start"] < s["end"]) & (s["start"] < r["end"]))
    found = stored(spans.select(
        "row", "doc_id", "rule_spans", F.xxhash64("text").alias("text_hash"),
        F.transform("candidates", lambda s: F.struct(
            s.alias("span"), _figures(F.col("text"), s).alias("figures"), overlaps(s).alias("taken"),
            _evidence(F.col("text"), s, overlaps(s)).alias("label"))).alias("candidates")),
        "pii-spans")
    candidates = found.select("row", "text_hash", F.explode("candidates").alias("c")).select("row", "text_hash", "c.*")
    model, least = fitted_trees(candidates, precision)
    new = candidates.filter("NOT taken AND coalesce(label, true)")
    if model is None:
        new = new.filter("label")
    else:
        new = model.transform(new.withColumn("features", array_to_vector("figures"))).filter(
            vector_to_array("probability")[1] >= least)
    added = new.groupBy("row").agg(F.collect_set("span").alias("added"))
    ordered = lambda column: in_order(column, KINDS, by_kind=True)
    nothing = F.filter("rule_spans", lambda s: F.lit(False))
    return found.join(added, "row", "left").select(
        "doc_id", ordered(F.col("rule_spans")).alias("rule_spans"),
        ordered(F.concat("rule_spans", F.coalesce("added", nothing))).alias("spans"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in the folder's ``documents``."""
    found = personal_data(read_table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("rule_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(described(F.col("rule_spans")), 256).alias("base_sha256"),
                        described(F.col("spans")).alias("spans"))
