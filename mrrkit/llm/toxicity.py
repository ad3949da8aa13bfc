"""Toxicity scores for whole texts.

A lexicon is learned from labelled documents: words, and beginnings of words,
that stand in toxic documents far more often than in others.  Gradient-boosted
trees then look at a few dense features of a text: how densely lexicon words
stand, how near they are to someone being addressed, and how much is written in
capitals, punctuation and disguised spelling.  Isotonic regression turns the
trees' output into probabilities.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mrrkit.llm.texts import column, fold, map_texts

#: Labelled documents that a model learns from, at most about.
SAMPLE_DOCUMENTS = 20_000
#: Terms in a learned lexicon, at most; those with the strongest evidence stay.
LEXICON_TERMS = 5_000
#: Evidence that a term needs: its toxic documents times the log of how much likelier they hold it.
MIN_EVIDENCE = 12.0
#: Lengths of word beginnings that can be terms too, which covers inflected and compound words.
BEGINNINGS = (4, 5)
TREES, DEPTH, STEP = 20, 3, 0.3
#: One in so many sampled documents calibrates the trees instead of growing them.
CALIBRATION_FOLDS = 4

#: Insults that count before anything is learned.
INSULTS = (
    "idiot", "stupid", "moron", "loser", "scum", "trash", "worthless", "pathetic", "disgusting",
    "dummkopf", "abschaum", "imbécile", "connard", "estúpido", "imbécil",
)
#: How a reader is addressed in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself du dich dir dein deine euch tu te toi ton vous votre tú usted ustedes vosotros".split()
)
#: Letters with digits or signs between them, as in disguised swearing.
DISGUISED = re.compile(rb"[A-Za-z][0-9@$*!]+[A-Za-z]")
WORD = re.compile(r"\w+")
FEATURES = (
    "lexicon_count", "lexicon_density", "strongest_term", "evidence_density", "second_person_nearness",
    "second_person_rate", "capitals", "exclamations", "questions", "other_punctuation", "disguised_words",
)


def terms_of(word: str) -> list[str]:
    """The word and its beginnings, which end in ``*``."""
    return [word, *(word[:n] + "*" for n in BEGINNINGS if len(word) > n)]


class Lexicon:
    def __init__(self, weights: dict[str, float]):
        self.words = {t: w for t, w in weights.items() if t[-1] != "*"}
        self.beginnings = [{t[:-1]: w for t, w in weights.items() if t[-1] == "*" and len(t) == n + 1} for n in BEGINNINGS]

    def hits(self, words: list[str]) -> dict[int, float]:
        """The weight of each word that is in the lexicon, by its place."""
        found = {i: self.words[w] for i, w in enumerate(words) if w in self.words}
        for length, weights in zip(BEGINNINGS, self.beginnings, strict=True):
            if weights:
                more = {i: weights[w[:length]] for i, w in enumerate(words) if w[:length] in weights and len(w) > length}
                found |= {i: max(weight, found.get(i, 0.0)) for i, weight in more.items()}
        return found


def smallest_gap(some: list[int], others: list[int]) -> float:
    """The smallest distance between two sorted lists of places; infinite if one is empty."""
    gap, j = math.inf, 0
    for i in some:
        while j < len(others) and others[j] < i:
            j += 1
        gap = min([gap, *(abs(i - k) for k in others[max(0, j - 1) : j + 1])])
    return gap


def features(text: bytes | None, lexicon: Lexicon) -> list[float]:
    """The dense features of a text, in the order of FEATURES; all 0 for a null or an empty one."""
    text = text or b""
    words = WORD.findall(text.decode().lower())
    hits = lexicon.hits(words)
    addressed = [i for i, w in enumerate(words) if w in SECOND_PERSON]
    smallest = smallest_gap(sorted(hits), addressed)
    n, size = max(1, len(words)), max(1, len(text))
    punctuation = len(text) - len(text.translate(None, b"#$%&*+<=>@^_|~"))
    return [
        math.log1p(len(hits)), len(hits) / n, max(hits.values(), default=0.0), sum(hits.values()) / n,
        1 / (1 + smallest), len(addressed) / n,
        (len(text) - len(text.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))) / size,
        text.count(b"!") / n, text.count(b"?") / n, punctuation / n, len(DISGUISED.findall(text)) / n,
    ]


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other documents of a batch each term stands; the term "" counts them all."""
    for batch in batches:
        counts = Counter(), Counter()
        for text, toxic in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            words = set(WORD.findall((text or "").lower()))
            counts[toxic].update({t for w in words for t in terms_of(w)} | {""})
        terms = list(counts[0] | counts[1])
        columns = [terms, [counts[1][t] for t in terms], [counts[0][t] for t in terms]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["term", "toxic", "other"])


def learn_lexicon(labelled: DataFrame) -> tuple[Lexicon, int, int]:
    """Terms that mark toxic documents, and the numbers of toxic and other documents (text, toxic)."""
    counts = (
        labelled.select("text", "toxic").mapInArrow(_term_counts, "term string, toxic long, other long")
        .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    )
    totals = counts.where("term = ''").first()
    toxic, other = (totals["toxic"], totals["other"]) if totals else (0, 0)
    weights = {word: 1.0 for word in INSULTS}
    if toxic and other:
        weight = F.log((F.col("toxic") / toxic) / ((F.col("other") + 0.5) / other))
        strongest = (
            counts.where("term != '' AND toxic > 1").withColumn("weight", weight)
            .where(F.col("toxic") * F.col("weight") >= MIN_EVIDENCE)
            .where(F.col("weight") > 1)
            .orderBy(F.desc(F.col("toxic") * F.col("weight")), "term").limit(LEXICON_TERMS)
        )
        weights |= {r["term"]: r["weight"] for r in strongest.collect()}
    return Lexicon(weights), toxic, other


def with_features(docs: DataFrame, lexicon: Lexicon, text: str = "text") -> DataFrame:
    """Replace each text by ``features``."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)  # LEXICON_TERMS terms at most
    return map_texts(
        docs, text, lambda: lambda texts: [[features(t, shared.value) for t in texts]], "features array<double>"
    )


class ToxicityModel:
    """A lexicon, boosted trees and their calibration; without both classes to learn from, a constant."""

    def __init__(self, labelled: DataFrame):
        """``labelled`` has ``text`` and ``toxic`` (0 or 1) and is read several times."""
        self.lexicon, toxic, other = learn_lexicon(labelled)
        self.trees = self.calibration = None
        self.rate = toxic / max(1, toxic + other)
        if not toxic or not other:
            return
        rows = with_features(labelled.withColumn("part", F.pmod(F.xxhash64("text"), F.lit(CALIBRATION_FOLDS))), self.lexicon)
        rows = rows.select(array_to_vector("features").alias("features"), F.col("toxic").cast("double").alias("toxic"), "part")
        rows = rows.cache()
        self.trees = GBTClassifier(
            featuresCol="features", labelCol="toxic", maxIter=TREES, maxDepth=DEPTH, stepSize=STEP, seed=7
        ).fit(rows.where("part > 0") if rows.where("part > 0").select("toxic").distinct().count() > 1 else rows)
        apart = rows.where("part = 0")
        # A part with one class only would calibrate every score to it.
        apart = apart if apart.select("toxic").distinct().count() > 1 else rows
        self.calibration = IsotonicRegression(featuresCol="raw", labelCol="toxic").fit(self._raw(apart))
        rows.unpersist()

    def _raw(self, rows: DataFrame) -> DataFrame:
        scored = self.trees.transform(rows).withColumn("raw", vector_to_array("probability")[1])
        return scored.drop("rawPrediction", "probability", "prediction")

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Replace each text by its ``score``, the probability of being toxic.

        Null and empty texts are scored like any other, by features that are all 0.
        """
        if self.trees is None:
            return docs.withColumn("score", F.lit(float(self.rate))).drop(text)
        clashing = {"features", "raw", "rawprediction", "probability", "prediction", "score", text.lower()}
        kept = [c for c in docs.columns if c.lower() not in clashing]
        found = with_features(docs.select(*map(column, kept), column(text)), self.lexicon, text)
        scored = self.calibration.transform(self._raw(found.withColumn("features", array_to_vector("features"))))
        return scored.select(*map(column, kept), F.col("prediction").alias("score"))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, usable: Column, limit: int = SAMPLE_DOCUMENTS
) -> DataFrame:
    """(text, toxic) of about ``limit`` labelled documents at most, chosen by a hash of their ids.

    Labels without an id or a value are left out; an id that is labelled twice counts as toxic if one label is.
    """
    known = labels.where(usable & F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic")
    )
    share = limit / max(limit, known.count())
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    # Some hundred KB whatever the input: ``limit`` ids at most, so no text is shuffled.
    return docs.select("doc_id", "text").join(F.broadcast(known.where(draw < share)), "doc_id").select("text", "toxic")


def toxicity_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of every document, and whether its label was held out of training."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    held_out = fold("doc_id", 5) == 0
    return ToxicityModel(labelled_sample(docs, labels, ~held_out)).score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
