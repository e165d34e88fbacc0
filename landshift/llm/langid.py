"""Language identification with error-correcting output codes.

Every language gets a binary codeword. One classifier per code bit, over
hashed byte n-grams, says on which side of that bit a text lies; the language
whose codeword disagrees least, each bit weighted by how well its classifier
did in training, is the answer. A few wrong bits leave the nearest codeword
unchanged, and a text that lies between two codewords is flagged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landshift.llm.frames import unused

UNKNOWN = "und"
TABLE_BITS = 16
SLICE = 1 << 18


@dataclass(frozen=True)
class LanguageModel:
    """``codes`` (languages x bits, of +1 and -1), ``weights`` (n-gram x bit) and the trust in each bit."""

    languages: tuple[str, ...]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray


def ngram_slots(text: bytes) -> Iterator[np.ndarray]:
    """Table slots of all byte bigrams and trigrams of a text, in slices of bounded size."""
    data = np.frombuffer(b" " + text + b" ", np.uint8)
    for start in range(0, len(data) - 2, SLICE):
        x = data[start:start + SLICE + 2].astype(np.uint32)
        pairs = x[:-2] * 251 + x[1:-1]
        yield ((pairs * 40503 + 7) & 0xFFFF).astype(np.intp)
        yield (((pairs * 257 + x[2:]) * np.uint32(2654435761)) >> np.uint32(32 - TABLE_BITS)).astype(np.intp)


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def evidence(text: str, weights: np.ndarray) -> np.ndarray:
    """Mean weight of the text's n-grams for every code bit, over the whole text."""
    total, count = np.zeros(weights.shape[1]), 0
    for slots in ngram_slots(text.lower().encode("utf-8", "replace")):
        total += weights[slots].sum(axis=0, dtype=np.float64)
        count += len(slots)
    return total / max(count, 1)


def codewords(languages: int, seed: int = 0) -> np.ndarray:
    """Codewords of +1 and -1, one row per language, every column a different split.

    Up to five languages use every possible split. More use the random code,
    out of many drawn, whose closest two codewords are furthest apart.
    """
    if languages < 2:
        return np.ones((languages, 1))
    if languages <= 5:
        numbers = np.arange(1, 1 << (languages - 1))
        return np.vstack([np.ones(len(numbers)), *(1 - 2 * ((numbers >> i) & 1) for i in range(languages - 1))])
    rng, best, width = np.random.default_rng(seed), (-1, None), int(np.ceil(10 * np.log2(languages)))
    for _ in range(200):
        code = rng.choice([-1.0, 1.0], (languages, width))
        code[0, np.abs(code.sum(axis=0)) == languages] *= -1
        apart = min(int((code[a] != code[b]).sum()) for a, b in combinations(range(languages), 2))
        best = max(best, (apart, code), key=lambda x: x[0])
    return best[1]


def fit(texts: list[str], labels: list[str]) -> LanguageModel:
    """Fit the bit classifiers on labelled texts (naive Bayes over n-grams, languages counting alike)."""
    languages = tuple(sorted(set(labels)))
    codes = codewords(len(languages))
    counts = np.zeros((len(languages), 1 << TABLE_BITS))
    for text, label in zip(texts, labels):
        for slots in ngram_slots(text.lower().encode("utf-8", "replace")):
            counts[languages.index(label)] += np.bincount(slots, minlength=1 << TABLE_BITS)
    share = (counts + 0.05) / (counts + 0.05).sum(axis=1, keepdims=True) if languages else counts
    weights = np.zeros((1 << TABLE_BITS, codes.shape[1] if languages else 1), np.float32)
    for bit in range(codes.shape[1] if len(languages) > 1 else 0):
        ones = codes[:, bit] > 0
        weights[:, bit] = np.log(share[ones].mean(axis=0)) - np.log(share[~ones].mean(axis=0))
    right = np.full(weights.shape[1], 1.0)
    if len(languages) > 1:
        truth = codes[[languages.index(x) for x in labels]]
        right = (np.sign([evidence(t, weights) for t in texts]) == truth).mean(axis=0)
    odds = np.clip(right, 0.5, 1 - 1 / (len(texts) + 2))
    return LanguageModel(languages, codes, weights, np.log(odds / (1 - odds)) + 1e-3)


def decode(model: LanguageModel, found: np.ndarray, sharpness: float = 8.0) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of all languages (texts x languages) and the margin between the nearest two codewords.

    The loss of a codeword is the logistic loss of each bit's evidence,
    weighted by the trust in that bit; the weights sum to 1.
    """
    loss = np.logaddexp(0, -sharpness * found[:, None, :] * model.codes[None]) @ (model.trust / model.trust.sum())
    chance = np.exp(sharpness * (loss.min(axis=1, keepdims=True) - loss))
    chance /= chance.sum(axis=1, keepdims=True)
    order = np.sort(loss, axis=1)
    return chance, order[:, 1] - order[:, 0] if loss.shape[1] > 1 else np.full(len(loss), np.inf)


def sample_labelled(labelled: DataFrame, per_language: int, id_column: str, text_column: str,
                    lang_column: str) -> tuple[list[str], list[str]]:
    """At most ``per_language`` whole texts of each language, those with the lowest hashed ids."""
    rank = Window.partitionBy("lang").orderBy("order", "id")
    chosen = labelled.where(F.col(lang_column).isNotNull() & F.col(text_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.col(lang_column).alias("lang"), F.xxhash64(id_column).alias("order")).withColumn(
        "rank", F.row_number().over(rank)).where(F.col("rank") <= per_language).select("id").distinct()
    rows = labelled.where(F.col(lang_column).isNotNull() & F.col(text_column).isNotNull()).join(
        F.broadcast(chosen), F.col(id_column) == F.col("id"), "left_semi").select(text_column, lang_column).collect()
    rows.sort(key=lambda r: (r[1], r[0]))
    return [r[0] for r in rows], [r[1] for r in rows]


def fit_languages(labelled: DataFrame, per_language: int = 500, id_column: str = "doc_id",
                  text_column: str = "text", lang_column: str = "lang") -> LanguageModel:
    """Fit a model on labelled documents.

    Training uses a bounded sample of ``per_language`` documents per language,
    chosen by hashed id. Rows with a null text or language are left out; with
    no labelled row at all the model knows no language.
    """
    return fit(*sample_labelled(labelled, per_language, id_column, text_column, lang_column))


def identify_languages(docs: DataFrame, model: LanguageModel, min_margin: float = 0.02,
                       text_column: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` to every document, from its whole text.

    A null text, or one without a letter, is ``und`` with score 0. So is every
    text when the model knows no language. ``ambiguous`` is true where the
    nearest two codewords are less than ``min_margin`` apart, and for ``und``.
    All input columns are kept; columns of the three names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    answer = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
                           T.StructField("ambiguous", T.BooleanType())])

    @F.arrow_udf(answer)
    def predict(texts: pa.Array) -> pa.Array:
        known = shared.value
        names, scores, unsure = [UNKNOWN] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
        readable, found = [], []
        for i, text in enumerate(texts):
            text = text.as_py()
            if text and known.languages and has_letter(text):
                readable.append(i)
                found.append(evidence(text, known.weights))
        if readable:
            chance, margin = decode(known, np.array(found))
            for i, best in zip(readable, chance.argmax(axis=1)):
                names[i] = known.languages[best]
            scores[readable] = chance.max(axis=1)
            unsure[readable] = margin < min_margin
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores), pa.array(unsure)],
                                          ["lang_pred", "score", "ambiguous"])

    own = {"lang_pred", "score", "ambiguous"}
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in own]
    answer_column = unused(docs, "answer")
    return docs.select(*kept, predict(F.col(text_column)).alias(answer_column)).select(
        *kept, f"{answer_column}.lang_pred", f"{answer_column}.score", f"{answer_column}.ambiguous")
