"""Language identification with error-correcting output codes.

Every language has a codeword of +1/-1 bits.  One binary classifier over character n-grams
predicts each bit; the language whose codeword has the least weighted loss wins, and a
small lead over the second marks the text as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.common import fold
from shelfcast.sources.tables import read_table

#: Different labelled texts per language that the classifiers are fitted on at most.
SAMPLE_PER_LANGUAGE = 1_000
DIMENSIONS = 4096
BITS = 15
FOLDS = 4
HELD_OUT = 2
_STEPS = 150


def ngram_profile(text: str) -> np.ndarray:
    """Unit vector of hashed character 1-, 2- and 3-gram counts (square roots)."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    out, h = np.zeros(DIMENSIONS, np.float32), np.zeros(len(points), np.uint64)
    for n in range(3):
        h = h[:len(points) - n] * np.uint64(0x9E3779B1) + points[n:] + np.uint64(1)
        slot = ((h * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(52)).astype(np.int64)
        out += np.bincount(slot, minlength=DIMENSIONS)
    out = np.sqrt(out)
    return out / np.linalg.norm(out)


def codewords(languages: int) -> np.ndarray:
    """One row of bits per language: every split for few languages, else random far-apart ones."""
    if languages <= 5:
        splits = np.arange(1, 2 ** (languages - 1)) if languages > 1 else np.array([0])
        return np.array([[1 if (s >> i) & 1 else -1 for s in splits] for i in range(languages)])
    rng = np.random.default_rng(3)
    bits = max(BITS, int(np.ceil(10 * np.log2(languages))))
    drawn = [rng.choice([-1, 1], (languages, bits)) for _ in range(200)]
    return max(drawn, key=lambda c: ((bits - c @ c.T) / 2 + bits * np.eye(languages)).min())


def fit_bits(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Logistic weights (last row: intercept) and training accuracy of every bit."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    w = np.zeros((x.shape[1], y.shape[1]), np.float32)
    last = w
    for step in range(_STEPS):
        ahead = w + step / (step + 3) * (w - last)
        pull = -y / (1 + np.exp(np.clip(y * (x @ ahead), -30, 30)))
        last, w = w, ahead - 2.0 * (x.T @ pull / len(x) + 1e-5 * ahead)
    return w, np.maximum((np.sign(x @ w) == y).mean(0) - 0.5, 0.01)


def labelled_sample(labelled: DataFrame) -> DataFrame:
    """``lang, text``: up to ``SAMPLE_PER_LANGUAGE`` different texts of every language.

    Only hashes are shuffled to choose them, and each task keeps no more than the limit.
    """
    usable = labelled.where("lang is not null and text is not null").select(
        "lang", "text", F.xxhash64("text").alias("_hash"))
    order = Window.partitionBy("lang").orderBy("_hash")
    chosen = (usable.select("lang", "_hash").distinct().withColumn("_rank", F.row_number().over(order))
              .where(F.col("_rank") <= SAMPLE_PER_LANGUAGE).drop("_rank"))
    return usable.join(chosen, ["lang", "_hash"], "left_semi").dropDuplicates(["lang", "_hash"]).drop("_hash")


def _profiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        yield pd.DataFrame({"lang": pdf["lang"], "profile": [ngram_profile(t).tobytes() for t in pdf["text"]]})


def _fit(sample: pd.DataFrame) -> pd.DataFrame:
    """Classifiers of the whole sample as one row."""
    sample = sample.sort_values(["lang", "profile"])
    languages = sorted(sample["lang"].unique())
    at = sample["lang"].map({g: i for i, g in enumerate(languages)}).to_numpy()
    x = np.frombuffer(b"".join(sample["profile"]), np.float32).reshape(-1, DIMENSIONS)
    weights, trust = fit_bits(x, codewords(len(languages))[at].astype(np.float32))
    return pd.DataFrame({"languages": [languages], "weights": [weights.astype(np.float32).tobytes()],
                         "trust": [trust.astype(np.float64).tobytes()]})


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add ``lang_pred, score, ambiguous`` to ``doc_id`` of every row of ``docs``.

    Texts that are null or have no letter, and all texts when nothing is labelled, get
    ``und`` with score 0.  ``labelled`` has ``text`` and ``lang``.  The classifiers are
    fitted in one task on the bounded sample; only their weights reach the driver.
    """
    model = (labelled_sample(labelled).mapInPandas(_profiles, "lang string, profile binary")
             .groupBy().applyInPandas(_fit, "languages array<string>, weights binary, trust binary").first())
    languages = model.languages if model else []
    code, weights, trust = codewords(max(len(languages), 1)), None, None
    if model:
        trust = np.frombuffer(model.trust)
        weights = np.frombuffer(model.weights, np.float32).reshape(-1, len(trust))

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for text in pdf["text"]:
                if not languages or not text or not any(map(str.isalpha, text)):
                    out.append(("und", 0.0, True))
                    continue
                margins = ngram_profile(text) @ weights[:-1] + weights[-1]
                loss = np.log1p(np.exp(np.clip(-code * margins, -30, 30))) @ trust / trust.sum()
                chance = np.exp(-len(trust) * (loss - loss.min()))
                chance = np.sort(chance / chance.sum())
                out.append((languages[int(loss.argmin())], float(chance[-1]),
                            len(chance) > 1 and bool(chance[-1] - chance[-2] < 0.2)))
            yield pd.DataFrame({"doc_id": pdf["doc_id"].astype("Int64"), "lang_pred": [o[0] for o in out],
                                "score": [o[1] for o in out], "ambiguous": [o[2] for o in out]})

    return docs.select("doc_id", "text").mapInPandas(
        decode, "doc_id long, lang_pred string, score double, ambiguous boolean")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the rows outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold("doc_id", FOLDS) == HELD_OUT
    return (identify_languages(docs, docs.where(~held_out)).withColumn("held_out", held_out)
            .select("doc_id", "held_out", "lang_pred", "score", "ambiguous"))
