"""Languages of documents, texts in several languages included.

A text is a mixture: each of its n-grams comes from one of its languages. Expectation-maximisation estimates the
languages' proportions from how likely each makes the n-grams. A language joins the mixture only if the likelihood
grows by more than a penalty, so the set of languages stays as small as the text allows.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telcolake.sources.tables import read_table

BUCKETS = 1 << 16  # of n-grams, by their hash
PENALTY = 4.0  # of another language, times the logarithm of the number of n-grams
PIECE = 1 << 20  # characters whose n-grams are made at once
UNDETERMINED = "und"

_LETTER = re.compile(r"[^\W\d_]")
# Small ASCII letters and the bytes of all other characters stand for themselves, the rest for a border of words.
_FOLDED = np.array([b if b >= 128 or 97 <= b <= 122 else 0 for b in range(256)], np.uint32)


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a whole text's n-grams of three bytes, borders of words included, and how often each occurs.

    Long texts are taken in pieces; an n-gram across the border of two pieces does not count.
    """
    whole = None
    for at in range(0, max(1, len(text)), PIECE):
        folded = _FOLDED[np.frombuffer(f" {text[at:at + PIECE].lower()} ".encode("utf-8", "replace"), np.uint8)]
        folded = folded[np.concatenate([[True], (folded[1:] | folded[:-1]) != 0])]  # one border between words
        grams = folded[:-2] << 16 | folded[1:-1] << 8 | folded[2:]
        grams = (grams * np.uint32(2654435761)) >> np.uint32(16)
        if whole is None and len(text) <= PIECE and len(grams) < BUCKETS // 8:
            return grams, np.ones(len(grams))
        own = np.bincount(grams, minlength=BUCKETS)
        whole = own if whole is None else whole + own
    seen = np.flatnonzero(whole)
    return seen, whole[seen].astype(float)


class MixtureModel:
    """How likely each n-gram is in each language, from their counts by language."""

    def __init__(self, languages: list, counts: np.ndarray):
        everywhere = (counts.sum(axis=0) + 1) / (counts.sum() + BUCKETS)
        self.languages = languages
        # As many n-grams as there are buckets, spread as in all languages, smooth each language's own.
        self._likely = ((counts + BUCKETS * everywhere) / (counts.sum(axis=1, keepdims=True) + BUCKETS)).T.copy()

    @staticmethod
    def proportions(likely: np.ndarray, times: np.ndarray, start: np.ndarray, steps: int = 60) -> tuple[np.ndarray, float]:
        """The proportions that make the n-grams likeliest, by expectation-maximisation, and their log-likelihood."""
        share, n = start, times.sum()
        for _ in range(steps):
            mixed = likely @ share
            new = share * ((times / mixed) @ likely) / n
            near = np.abs(new - share).max() < 1e-3
            share = new
            if near:
                break
        return share, float(times @ np.log(likely @ share))

    def languages_of(self, text: str | None, penalty: float = PENALTY) -> dict:
        """The text's languages with their proportions, largest first; empty for texts without letters."""
        if not text or not self.languages or not _LETTER.search(text):
            return {}
        grams, times = ngram_counts(text)
        likely, n = self._likely[grams], times.sum()
        cost = penalty * np.log(n + 1)
        alone = times @ np.log(likely)
        chosen = [int(np.argmax(alone))]
        share, value = np.ones(1), float(alone[chosen[0]])
        while len(chosen) < len(self.languages):
            # The likelihood is concave, so its slope towards a language bounds what that language can add.
            slope = (times / (likely[:, chosen] @ share)) @ likely - n
            slope[chosen] = -np.inf
            new = int(np.argmax(slope))
            if slope[new] <= cost:
                break
            trial, better = self.proportions(likely[:, [*chosen, new]], times, np.append(share * 0.8, 0.2))
            if better - value <= cost:
                break
            chosen, share, value = [*chosen, new], trial, better
        order = np.argsort(-share, kind="stable")
        return {self.languages[chosen[i]]: float(share[i]) for i in order}


def fitted_model(labelled: DataFrame) -> MixtureModel:
    """A model from all rows ``text, lang`` with both set; tasks count their own rows' n-grams before the shuffle."""
    def count(frames):
        total: dict = {}
        for frame in frames:
            for lang, text in zip(frame["lang"], frame["text"]):
                grams, times = ngram_counts(text)
                np.add.at(total.setdefault(lang, np.zeros(BUCKETS)), grams, times)
        for lang, own in total.items():
            seen = np.flatnonzero(own)
            yield pd.DataFrame({"lang": lang, "bucket": seen, "n": own[seen].astype("int64")})

    rows = labelled.select("lang", "text").dropna().mapInPandas(count, "lang string, bucket int, n long")
    # Languages times buckets at most, whatever the number of documents.
    found = rows.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    languages = sorted(found["lang"].unique())
    counts = np.zeros((len(languages), BUCKETS))
    counts[np.searchsorted(languages, found["lang"]), found["bucket"]] = found["n"]
    return MixtureModel(languages, counts)


def with_languages(docs: DataFrame, model: MixtureModel) -> DataFrame:
    """``docs`` without ``text``, with ``lang_pred``, its proportion as ``score``, and all ``languages`` found.

    ``languages`` joins ``name:proportion`` by commas, largest first. NULL texts and texts without a letter, or any text
    where nothing was learned, are ``und`` with score 0.
    """
    @F.pandas_udf("lang_pred string, score double, languages string")
    def identified(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found = model.languages_of(text)
            first = next(iter(found), UNDETERMINED)
            rows.append((first, min(1.0, found.get(first, 0.0)), ",".join(f"{k}:{v:.3f}" for k, v in found.items())))
        return pd.DataFrame(rows, columns=["lang_pred", "score", "languages"])

    rest = [c for c in docs.columns if c not in ("text", "lang_pred", "score", "languages")]
    return docs.select(*rest, identified("text").alias("_found")).select(*rest, "_found.*")


def held_out(doc_id: Column, parts: int = 5) -> Column:
    """Whether a document belongs to the one part of ``parts`` that nothing is learned from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % parts == 0


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of the folder's ``documents``, learned from the ``lang`` of all but the held-out ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", held_out(F.col("doc_id")).alias("held_out"))
    model = fitted_model(docs.filter("NOT held_out"))
    return with_languages(docs.select("doc_id", "held_out", "text"), model)
