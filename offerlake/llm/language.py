"""Language identification by multinomial logistic regression on character n-grams.

A text becomes the TF-IDF weights of its one- to three-character runs, hashed into a fixed
number of features. Document frequencies cover all training texts; the weights are fitted on a
bounded sample of each language with follow-the-regularised-leader, whose L1 penalty keeps
most of them at zero, and a temperature set on held-back samples makes the
probabilities honest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FEATURES = 1 << 15
UNKNOWN = "und"
# Odd multipliers that mix character codes into feature numbers.
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)


def _ngram_counts(text: str) -> np.ndarray:
    """How often each feature occurs in the lower-cased text; runs of other characters than
    letters count as one space."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    other = (codes < 128) & ((codes < 97) | (codes > 122))
    codes = np.where(other, np.uint64(32), codes)
    codes = codes[~(other & np.concatenate([[False], other[:-1]]))]
    counts = np.zeros(FEATURES)
    run = np.zeros(len(codes), np.uint64)
    for n in range(min(3, len(codes))):
        run = (run[: len(codes) - n] if n else run) * _MIX[0] + codes[n:] * _MIX[1]
        counts += np.bincount(((run ^ (run >> np.uint64(29))) * _MIX[2] >> np.uint64(49)).astype(np.int64), minlength=FEATURES)
    return counts


def _weigh(counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and their weights, of length one."""
    at = np.flatnonzero(counts)
    x = np.log1p(counts[at]) * idf[at]
    return at, x / max(np.linalg.norm(x), 1e-12)


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray  # features x languages
    temperature: float

    def predict(self, text: Column) -> Column:
        """Struct of ``lang`` and ``score``, its probability. A text that is null or has no letter is
        ``und`` with score 0, as is any text if nothing was learned."""

        def classify(texts: pd.Series) -> pd.DataFrame:
            out = []
            for t in texts:
                if not self.languages or not isinstance(t, str) or not any(map(str.isalpha, t)):
                    out.append((UNKNOWN, 0.0))
                    continue
                at, x = _weigh(_ngram_counts(t), self.idf)
                p = _softmax(x @ self.weights[at] / self.temperature)
                out.append((self.languages[int(p.argmax())], float(p.max())))
            return pd.DataFrame(out, columns=["lang", "score"])

        return F.pandas_udf(classify, "lang string, score double")(text)


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen, n = np.zeros(FEATURES, np.int64), 0
    for batch in batches:
        for text in batch["text"]:
            seen += _ngram_counts(text.as_py()) > 0
            n += 1
    at = np.flatnonzero(seen)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(at, -1)), pa.array(np.append(seen[at], n))], ["feature", "n"])


def _fit(samples: list, classes: int, rounds: int, l1: float, l2: float, rate: float) -> np.ndarray:
    """Follow-the-regularised-leader with a learning rate per weight."""
    z, n = np.zeros((FEATURES, classes)), np.zeros((FEATURES, classes))

    def weights(at):
        shrunk = np.sign(z[at]) * l1 - z[at]
        return np.where(np.abs(z[at]) > l1, shrunk / ((1 + np.sqrt(n[at])) / rate + l2), 0.0)

    rng = np.random.default_rng(0)
    for _ in range(rounds):
        for i in rng.permutation(len(samples)):
            at, x, y = samples[i]
            w = weights(at)
            error = _softmax(x @ w)
            error[y] -= 1
            g = x[:, None] * error
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / rate * w
            n[at] += g * g
    return weights(slice(None))


def _temperature(logits: np.ndarray, truth: np.ndarray) -> float:
    """The divisor of the logits that makes the true languages likeliest."""
    def loss(t):
        return -np.log(np.maximum(_softmax(logits / t)[np.arange(len(truth)), truth], 1e-12)).mean()

    return float(min(np.geomspace(0.02, 20, 200), key=loss))


def train_language_model(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", sample: int = 1000,
                         rounds: int = 4, l1: float = 0.02, l2: float = 0.1, rate: float = 2.0) -> LanguageModel:
    """Learns from all rows with a text and a language.

    Document frequencies come from every text. The weights are fitted on at most ``sample`` whole
    different texts of each language, chosen by hash, a fifth of which set the temperature; this is all
    that reaches the driver. Ties and repeated rows are harmless, and other columns are ignored.
    """
    labelled = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    counted = labelled.select("text").mapInArrow(_document_frequencies, "feature long, n long").groupBy("feature").agg(
        F.sum("n").alias("n")).toArrow().to_pandas().set_index("feature")["n"]
    total = int(counted.get(-1, 0))
    seen = counted.drop(-1, errors="ignore")
    idf = np.zeros(FEATURES)
    idf[seen.index.to_numpy(int)] = np.log((1 + total) / (1 + seen.to_numpy())) + 1

    drawn = labelled.withColumn("draw", F.xxhash64("text"))
    # Drawing twice the sample by hash first leaves few rows to rank, however many there are.
    sizes = drawn.groupBy("lang").agg(F.approx_count_distinct("draw").alias("texts")).collect()
    share = F.coalesce(*[F.when(F.col("lang") == r["lang"], 2 * sample / r["texts"]) for r in sizes], F.lit(0.0))
    few = drawn.where(F.shiftrightunsigned("draw", 11) / F.lit(float(1 << 53)) < share).dropDuplicates(["lang", "draw"])
    nth = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    drawn = few.withColumn("nth", nth).where(F.col("nth") <= sample)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                at, x = _weigh(_ngram_counts(batch["text"][i].as_py()), idf)
                yield pa.RecordBatch.from_arrays(
                    [batch["lang"].slice(i, 1), batch["nth"].slice(i, 1), pa.array([at.astype(np.int32)]),
                     pa.array([x.astype(np.float32)])], ["lang", "nth", "at", "x"])

    rows = drawn.select("text", "lang", "nth").mapInArrow(
        encode, "lang string, nth int, at array<int>, x array<float>").toArrow().to_pandas().sort_values(["lang", "nth"])
    languages = sorted(rows["lang"].unique())
    samples = [(r.at, r.x.astype(float), languages.index(r.lang)) for r in rows.itertuples(index=False)]
    held = (rows["nth"] % 5 == 0).to_numpy()
    weights = _fit([s for s, h in zip(samples, held) if not h], len(languages), rounds, l1, l2, rate)
    checks = [s for s, h in zip(samples, held) if h]
    temperature = _temperature(
        np.array([x @ weights[at] for at, x, _ in checks]), np.array([y for *_, y in checks])) if checks else 1.0
    return LanguageModel(languages, idf, weights, temperature)
