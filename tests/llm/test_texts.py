"""Fingerprints, quality, mixing, secrets, personal data and WARC derivatives on small made-up rows."""

from __future__ import annotations

import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import ODD_ROWS
from telcolake.llm.mixing import domain_posteriors, drawn, mixed_documents, mixing_rates, reviewed_domain
from telcolake.llm.exact_dedup import row_key
from telcolake.llm.personal_data import personal_data
from telcolake.llm.quality import good_documents, quality_scores
from telcolake.llm.secrets import secrets
from telcolake.llm.simhash import without_near_duplicates
from telcolake.llm.warc import derivatives, plain_text
from telcolake.llm.winnowing import fingerprinted, gram_hashes, likeness, winnow


def test_winnowing_keeps_the_rightmost_least_hash_of_each_window():
    rng = random.Random(2)
    for n in (1, 5, 30, 400):
        text = "".join(rng.choice("ab") for _ in range(n))
        hashes = gram_hashes(text, 4).tolist()
        window = min(8, len(hashes))
        kept = sorted({max(range(i, i + window), key=lambda j: (-hashes[j], j)) for i in range(len(hashes) - window + 1)})
        found = winnow(text, 4, 8)
        assert (found[1].tolist(), found[0].tolist()) == (kept, [hashes[j] for j in kept])


def test_a_shared_passage_is_always_found(odd_docs):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    passage = " ".join(word() for _ in range(14))[:83]
    for _ in range(20):
        a, b = (" ".join(word() for _ in range(rng.randint(5, 60))) + passage + word() for _ in "12")
        assert set(winnow(a)[0]) & set(winnow(b)[0])
    assert likeness(winnow("")[0], winnow(None)[0]) == 1.0
    assert fingerprinted(odd_docs).count() == len(ODD_ROWS)


@pytest.fixture(scope="module")
def reviewed(spark):
    """Plain texts are good, repeated words poor and insults toxic; every second document is labelled."""
    rng = random.Random(6)
    words = ["".join(rng.choice("abcdefghijklm") for _ in range(rng.randint(2, 8))) for _ in range(500)]
    docs, labels = [], []
    for i in range(600):
        kind = i % 10
        text = [rng.choice(words) for _ in range(rng.randint(30, 90))]
        if kind < 2:
            text = [text[0] + "###"] * len(text)
        elif kind == 2:
            text[5] = text[20] = "idiot"
        docs.append((i, " ".join(text), f"s{i % 7}", "en"))
        labels.append((i, int(kind >= 2), int(kind == 2)))
    docs = spark.createDataFrame(docs, "doc_id long, text string, source string, lang string")
    return docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_quality_of_held_out_documents(reviewed):
    docs, labels = reviewed
    scores = quality_scores(docs, labels.filter("doc_id % 20 < 10"))
    wrong = scores.select("doc_id", "kept").join(labels.filter("doc_id % 20 >= 10"), "doc_id").filter("kept != (quality = 1)")
    assert wrong.count() <= 6


def test_quality_of_odd_rows(spark, odd_docs, no_docs, reviewed):
    labels = reviewed[1]
    assert quality_scores(odd_docs, labels.filter("false")).filter("kept").count() == len(ODD_ROWS)
    assert quality_scores(odd_docs, labels).count() == len(ODD_ROWS)
    assert quality_scores(no_docs, labels).count() == 0
    assert good_documents(odd_docs, labels.filter("false")).columns == odd_docs.columns


def test_mixture_reaches_its_targets(spark, reviewed, odd_docs, no_docs, tokenizer_dir):
    docs, labels = reviewed
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    rated = mixing_rates(domain_posteriors(docs, labels.filter("doc_id % 20 < 10"), reviewed_domain(), 3, path), [0.8, 0.15, 0.05])
    assert rated.filter("on_target").count() == docs.count()
    tokens = rated.agg(*[F.sum(F.col("tokens") * F.col("rate") * F.col("posterior")[i]) for i in range(3)]).first()
    assert np.allclose(np.array(tokens) / sum(tokens), [0.8, 0.15, 0.05], atol=0.01)
    assert rated.filter("rate < 0").count() == 0
    right = rated.join(labels.filter("doc_id % 20 >= 10"), "doc_id").filter(
        F.array_position("posterior", F.array_max("posterior")) == reviewed_domain() + 1)
    assert right.count() >= 285
    assert mixed_documents(odd_docs, labels.filter("false"), path).columns == odd_docs.columns
    assert mixed_documents(no_docs, labels, path).count() == 0
    # Long texts without spaces weigh by their tokens; what no rates can reach is said.
    texts = spark.createDataFrame([(i, "漢字仮名" * 50 if i % 2 else "a b", i % 2) for i in range(40)], "doc_id long, text string, kind int")
    own = domain_posteriors(texts, texts, F.col("kind"), 2, path)
    assert own.filter("doc_id % 2 = 1").agg(F.min("tokens")).first()[0] > 200 and own.filter("doc_id % 2 = 0").agg(F.max("tokens")).first()[0] == 3
    assert mixing_rates(own.filter("doc_id % 2 = 1").withColumn("posterior", F.array(F.lit(1.0), F.lit(0.0))), [0.5, 0.5]).filter("on_target").count() == 0


def test_documents_with_missing_or_repeated_ids_stay(spark, reviewed):
    texts = ["one two three four", "quite another text here", "a third one of them", "and the last of all"]
    docs = spark.createDataFrame([(i, t, "a", "en") for i, t in zip((None, None, 1, 1), texts)],
                                 "doc_id long, text string, source string, lang string")
    rated = docs.select(row_key().alias("key"), F.lit(1.0).alias("rate"))
    for left in (good_documents(docs, reviewed[1].filter("false")), without_near_duplicates(docs), drawn(docs, rated)):
        assert sorted(r["text"] for r in left.collect()) == sorted(texts)


def test_rates_above_one_give_copies(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    found = drawn(docs, docs.select(row_key().alias("key"), F.lit(2.3).alias("rate"))).groupBy("doc_id").count()
    counts = {r[0]: r[1] for r in found.groupBy("count").count().collect()}
    assert set(counts) == {2, 3} and abs(counts[3] - 900) < 120


def test_only_widely_copied_secrets_are_left_out(spark):
    # Made-up credentials, each with the owners and repositories of its texts.
    key = {name: name + "9" + "aB3" * 8 for name in ("Mirrored", "Shared", "Own", "Example")}
    rows = [("Mirrored", "the same  text", f"o{i}", "r") for i in range(8)]
    rows += [("Shared", f"text {i}", f"o{i}", "r") for i in range(2)]
    rows += [("Own", f"text {i}", "o0", f"r{i}") for i in range(6)] + [("Own", f"fork {i}", f"o{i}", "r") for i in range(1, 5)]
    rows += [("Example", f"text {i}", f"o{i // 2}", f"r{i}") for i in range(12)]
    docs = spark.createDataFrame([(i, f"{t} {key[n]}", n, o, f"{o}/{r}") for i, (n, t, o, r) in enumerate(rows)],
                                 "doc_id long, text string, name string, owner string, repository string")
    found = secrets(docs, F.col("owner"), F.col("repository")).join(docs, "doc_id").groupBy("name").agg(
        F.sum(F.size("spans")), F.sum("live"), F.sum("copied")).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == {
        "Mirrored": (8, 8, 0), "Shared": (2, 2, 0), "Own": (10, 10, 0), "Example": (0, 0, 12)}


def test_secrets_after_a_name_and_equals_sign(spark):
    # Made-up credentials.
    value = "wJ4lrXUt/" + "nF3MIk7+" * 3 + "bPxRfiCY"
    texts = [f"AWS_SECRET_ACCESS_KEY={value}", f"get /blob?sig={value}== now", f"Service1AccountAuthName={value}", f"token={value}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = secrets(docs, F.lit("a"), F.lit("a")).orderBy("doc_id").collect()
    found = [[t[s["start"]:s["end"]] for s in r["spans"]] for t, r in zip(texts, rows)]
    assert found == [[value], [value + "=="], ["Service1AccountAuthName", value], [f"token={value}"]]
    assert [r["live"] for r in rows] == [1, 1, 2, 1]


def test_personal_data_rules_and_added_spans(spark, odd_docs, no_docs):
    # Made-up addresses and numbers; the second card number fails its check.
    text = "é write to a.b@mail.example.org or 10.0.0.256 and 192.168.1.20, card 4111 1111 1111 1111, 4111111111111112, +1 (555) 010-9999 x"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row = personal_data(docs).first()
    found = [(s["kind"], text[s["start"]:s["end"]]) for s in row["rule_spans"]]
    assert found == [("email", "a.b@mail.example.org"), ("ip", "192.168.1.20"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert personal_data(odd_docs).count() == len(ODD_ROWS)
    assert personal_data(no_docs).count() == 0


# The rules' plain patterns, which take too long or too much memory on long runs.
PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
         "card": r"[0-9](?:[\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def test_rules_equal_their_plain_patterns_on_random_texts(spark):
    """Made-up texts of the characters that matter to the rules."""
    def luhn(d):
        return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0

    rng, rows = random.Random(12), []
    for i in range(3000):
        rows.append((i, "".join(rng.choice(("ab1@.._%+-x ", "0123456789-. +", "4 1-", "1.2@a")[i % 4]) for _ in range(rng.randint(0, 60)))))
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["rule_spans"]]
             for r in personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    some = 0
    for i, text in rows:
        expected = []
        for kind, pattern in PLAIN.items():
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                if (kind == "email" or kind == "ip" and all(int(x) <= 255 for x in m[0].split("."))
                        or kind == "card" and 13 <= len(digits) <= 19 and luhn(digits) or kind == "phone" and 9 <= len(digits) <= 15):
                    expected.append((kind, m.start(), m.end()))
        assert found[i] == expected, text
        some += len(expected)
    assert some > 500


def test_boosted_trees_add_look_alikes_only(spark):
    """Made-up numbers: those after a cue look like the rules' findings, bare ones in brackets do not."""
    rng = random.Random(9)
    rows = []
    for i in range(400):
        number = f"{rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
        rows.append((i, f"please call +1 ({number} today" if i % 2 else f"see item <{rng.randint(10**9, 10**10)}> there"))
    found = personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.filter("doc_id % 2 = 0 AND size(spans) > 0").count() == 0
    assert found.filter("doc_id % 2 = 1 AND size(rule_spans) = 1").count() == 200


def test_data_that_the_rules_miss_are_added(spark):
    """Made-up numbers and addresses: most have the rules' marks, some lack them; dates and item numbers are neither."""
    rng = random.Random(10)
    phone = lambda: f"({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
    rows = [f"word {i} +1 {phone()} more" if i % 2 else f"item {rng.randint(10**9, 10**10)} of 2024-01-{10 + i % 20}" for i in range(400)]
    missed = {"please call (555) 010-9999 today": "(555) 010-9999", "ours is (555) 010-8888 now": "(555) 010-8888",
              "mail to jo.doe (at) host.example.org please": "jo.doe (at) host.example.org"}
    for parts in (1, 5):
        docs = spark.createDataFrame(list(enumerate(rows + list(missed))), "doc_id long, text string").repartition(parts)
        found = personal_data(docs).filter("size(spans) > size(rule_spans)").join(docs, "doc_id").collect()
        assert {r["text"]: r["text"][r["spans"][0]["start"]:r["spans"][0]["end"]] for r in found} == missed


def test_derivatives_refer_to_their_response(spark):
    header = "WARC/1.1\r\nWARC-Type: {}\r\nWARC-Record-ID: <urn:uuid:{}>\r\nWARC-Target-URI: http://x.test/\r\nWARC-Payload-Digest: sha1:ABC\r\n\r\n"
    page = "HTTP/1.1 200 OK\r\nServer: s\r\nX-A: 1: 2\r\n\r\n<html><head><title>t</title></head><p>A &amp; b<br>c<script>x='</p>'</script></html>"
    rows = [(1, header.format("response", "1") + page), (2, header.format("request", "2") + page), (3, None), (4, ""),
            (5, header.format("response", "5"))]
    found = derivatives(spark.createDataFrame(rows, "page long, record string")).orderBy("page", "record_type").collect()
    assert [(r["page"], r["record_type"], r["refers_to"]) for r in found] == [
        (p, t, f"<urn:uuid:{p}>") for p in (1, 5) for t in ("conversion", "metadata")]
    assert found[0]["block"] == "A & b\nc" and found[1]["block"] == "Server: s\r\nX-A: 1: 2\r\n"
    assert found[0]["source_digest"] == "sha1:ABC" and "WARC-Refers-To: <urn:uuid:1>\r\n" in found[0]["derived"]
    assert plain_text(None) == ""
