"""Language identification by a small convolutional network over bytes.

Filters of several widths slide over fixed-length windows of a text's bytes; the
highest response of each filter goes through a softmax over the languages.  The
network is trained with numpy on a bounded sample of labelled windows.  A text's
language is the one with the highest mean probability over all its windows.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mrrkit.llm.texts import column, fold, map_texts

UNDETERMINED = "und"
WINDOW_BYTES = 256
WIDTHS, FILTERS = (2, 3, 4), 16
#: Labelled documents per language that a model is trained on, at most, each with one window.
SAMPLE_PER_LANGUAGE = 1500
EPOCHS, BATCH, RATE = 8, 64, 0.02
#: Windows that go through the network at once.
BLOCK = 64
#: A document whose best language has a lower mean probability is rejected.
MIN_SCORE = 0.4

#: Letters share a symbol in both cases, other ASCII bytes are 0, and each further byte has its own.
_SYMBOLS = np.zeros(256, np.int64)
_SYMBOLS[ord("a") : ord("z") + 1] = _SYMBOLS[ord("A") : ord("Z") + 1] = np.arange(1, 27)
_SYMBOLS[128:] = np.arange(27, 155)
N_SYMBOLS = 155


def windows(text: bytes) -> np.ndarray:
    """All bytes of a text as symbols, in rows of WINDOW_BYTES; the last row is filled up with 0."""
    rows = max(1, -(-len(text) // WINDOW_BYTES))
    padded = np.zeros(rows * WINDOW_BYTES, np.int64)
    padded[: len(text)] = _SYMBOLS[np.frombuffer(text, np.uint8)]
    return padded.reshape(rows, WINDOW_BYTES)


class ByteNetwork:
    def __init__(self, languages: list[str], seed: int = 7):
        random = np.random.default_rng(seed)
        self.languages = languages
        self.filters = [random.normal(0, 0.3, (w, N_SYMBOLS, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.weights = random.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), np.float32)

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        scores = pooled @ self.weights + self.bias
        scores = np.exp(scores - scores.max(1, keepdims=True))
        return scores / scores.sum(1, keepdims=True)

    def train(self, rows: np.ndarray, labels: np.ndarray, seed: int = 7) -> None:
        random = np.random.default_rng(seed)
        parameters = [*self.filters, self.weights, self.bias]
        means, squares = ([np.zeros_like(p) for p in parameters] for _ in range(2))
        step = 0
        for _ in range(EPOCHS):
            order = random.permutation(len(rows))
            for i in range(0, len(order), BATCH):
                x, y = rows[order[i : i + BATCH]], labels[order[i : i + BATCH]]
                pooled, best = [], []
                for width, f in zip(WIDTHS, self.filters, strict=True):
                    n = WINDOW_BYTES - width + 1
                    response = sum(f[j][x[:, j : j + n]] for j in range(width))
                    best.append(response.argmax(1))
                    pooled.append(response.max(1))
                pooled = np.concatenate(pooled, 1)
                error = self._softmax(pooled)
                error[np.arange(len(y)), y] -= 1
                error /= len(y)
                back = error @ self.weights.T
                slopes = []
                for k, width in enumerate(WIDTHS):
                    slope = np.zeros_like(self.filters[k])
                    part = back[:, k * FILTERS : (k + 1) * FILTERS]
                    for j in range(width):
                        symbols = np.take_along_axis(x, best[k] + j, 1)
                        np.add.at(slope[j], (symbols, np.arange(FILTERS)), part)
                    slopes.append(slope)
                slopes += [pooled.T @ error, error.sum(0)]
                step += 1
                for p, g, m, s in zip(parameters, slopes, means, squares, strict=True):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    p -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)

    def prepare(self) -> None:
        """Sum up each filter's weights for two neighbouring symbols, to look them up at once."""
        self.pairs = []
        for f in self.filters:
            weights = [*f, *[np.zeros_like(f[0])] * (len(f) % 2)]
            self.pairs.append([
                (a[:, None] + b[None]).reshape(-1, FILTERS) for a, b in zip(weights[::2], weights[1::2], strict=True)
            ])

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        found = []
        for i in range(0, len(rows), BLOCK):
            x = rows[i : i + BLOCK]
            # A symbol 0 after the window lets filters of odd width look at a last pair.
            pair = x * N_SYMBOLS
            pair[:, :-1] += x[:, 1:]
            pooled = []
            for width, tables in zip(WIDTHS, self.pairs, strict=True):
                n = WINDOW_BYTES - width + 1
                response = tables[0].take(pair[:, :n], 0)
                for j, table in enumerate(tables[1:], 1):
                    response += table.take(pair[:, 2 * j : 2 * j + n], 0)
                pooled.append(response.max(1))
            found.append(self._softmax(np.concatenate(pooled, 1)))
        return np.concatenate(found)


def _has_letter(text: bytes | None) -> bool:
    return bool(text) and (re.search(rb"[A-Za-z]", text) is not None or any(c.isalpha() for c in text.decode()))


def train_languages(
    labelled: DataFrame, text: str = "text", lang: str = "lang", per_language: int = SAMPLE_PER_LANGUAGE
) -> ByteNetwork | None:
    """A network trained on at most about ``per_language`` rows of each language; None without any.

    Rows without a language or a text teach nothing.
    """
    known = labelled.select(column(text).alias("text"), column(lang).alias("lang")).where(
        "text IS NOT NULL AND lang IS NOT NULL"
    )
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return None
    # Rows are chosen by a hash of their text, and so is the place of the window in it.
    draw = F.pmod(F.xxhash64("text", F.lit("row")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    share = F.create_map(*[F.lit(v) for k, n in counts.items() for v in (k, per_language / n)])
    start = F.pmod(F.xxhash64("text", F.lit("place")), F.greatest(F.length("text") - WINDOW_BYTES, F.lit(1)))
    rows = (
        known.where(draw < share[F.col("lang")])
        .select("lang", F.substring("text", start.cast("int") + 1, F.lit(WINDOW_BYTES)).alias("text")).distinct()
        .limit(2 * per_language * len(counts)).collect()
    )
    languages = sorted({r["lang"] for r in rows})
    if not languages:
        return None
    rows = sorted((r["lang"], r["text"].encode()[:WINDOW_BYTES]) for r in rows)
    network = ByteNetwork(languages)
    network.train(np.concatenate([windows(t) for _, t in rows]), np.array([languages.index(k) for k, _ in rows]))
    return network


def predict_languages(
    docs: DataFrame, network: ByteNetwork | None, text: str = "text", keep_text: bool = False
) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the mean probability of that language over the whole text.

    Texts that are null or have no letter are undetermined, with score 0, and so are all texts
    without a network.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)  # some 100 KB, whatever it was trained on

    def make():
        network = shared.value
        if network:
            network.prepare()

        def work(texts: list[bytes]) -> list[list]:
            lettered = [i for i, t in enumerate(texts) if network and _has_letter(t)]
            names, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
            for i in lettered:
                mean = network.probabilities(windows(texts[i])).mean(0)
                best = int(mean.argmax())
                names[i], scores[i] = network.languages[best], min(1.0, float(mean[best]))
            return [names, scores]

        return work

    return map_texts(docs, text, make, "lang_pred string, score double", keep_text=keep_text)


def teaches(doc_id: str = "doc_id") -> Column:
    """Whether a document's language may be learned from; a quarter of all is held out."""
    return fold(doc_id, 4) != 2


def language_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document, and whether the document was held out of training."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    network = train_languages(docs.where(teaches()))
    return predict_languages(docs.select("doc_id", "text"), network).select(
        "doc_id", (~teaches()).alias("held_out"), "lang_pred", "score"
    )
