"""Tell the language of a text with a string kernel.

The kernel of two texts is the number of character n-grams, of all lengths from
1 to 5, that both contain (a blended spectrum of presence bits), divided by the
geometric mean of the numbers that each contains. Some labelled texts serve as
landmarks: by the Nyström method, the kernel values of a text with them stand
for the text, and kernel ridge regression fits one output per language against
the rest. Only n-grams of the landmarks count.

Scoring a batch of texts is two matrix products: presence bits by landmarks
gives the kernel values, those by the fitted weights the outputs. Since
both are linear, the second is multiplied in beforehand.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Labelled texts per language that are landmarks, and that the regression sees; both bound the fit.
LANDMARKS = 60
FITTED = 600
UNKNOWN = "und"
LONGEST_GRAM = 5
RIDGE = 1e-3
_TABLE_BITS = 20
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_CHARS_AT_ONCE = 1 << 18
#: How fast the score nears 1 as an output stands out from the others.
_SHARPNESS = 6.0


def gram_hashes(text: str) -> Iterator[np.ndarray]:
    """For each n, the hashes (20 bits) of the text's n-grams; case, digits and white space are levelled."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    codes = np.where(codes < 65, np.uint64(32), codes)
    rolling = np.zeros(len(codes), np.uint64)
    for n in range(1, LONGEST_GRAM + 1):
        if len(codes) < n:
            return
        rolling = (rolling[: len(codes) - n + 1] + codes[n - 1 :]) * _STEP
        rolling ^= rolling >> np.uint64(29)
        yield (rolling * _MIX >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


@dataclass
class LanguageModel:
    """Languages, the column of each known n-gram hash (else -1), and weights by column and language."""

    languages: list[str]
    columns: np.ndarray
    weights: np.ndarray

    def presence(self, texts: Sequence[str]) -> np.ndarray:
        """One row per text with 1 for each known n-gram that it contains."""
        return presence(self.columns, self.weights.shape[0], texts)

    def outputs(self, texts: Sequence[str]) -> np.ndarray:
        bits = self.presence(texts)
        return bits @ self.weights / np.sqrt(np.maximum(bits.sum(1, keepdims=True), 1))

    def predict(self, texts: Sequence[str | None]) -> tuple[list[str], np.ndarray]:
        """The language of each text and a score from 0 to 1; "und" with score 0 for null or no letter."""
        found, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        told = [k for k, t in enumerate(texts) if has_letter(t)] if self.languages else []
        for k in range(0, len(told), 64):
            rows = told[k : k + 64]
            out = self.outputs([texts[r] for r in rows])
            chance = np.exp(_SHARPNESS * (out - out.max(1, keepdims=True)))
            scores[rows] = 1 / chance.sum(1)
            for r, best in zip(rows, out.argmax(1)):
                found[r] = self.languages[best]
        return found, scores


def presence(columns: np.ndarray, width: int, texts: Sequence[str]) -> np.ndarray:
    bits = np.zeros((len(texts), width + 1), np.float32)  # the last column takes n-grams that no landmark has
    for row, text in zip(bits, texts):
        for start in range(0, max(len(text), 1), _CHARS_AT_ONCE):
            for hashes in gram_hashes(text[max(0, start - LONGEST_GRAM + 1) : start + _CHARS_AT_ONCE]):
                row[columns[hashes]] = 1
    return bits[:, :-1]


def fit(texts: Sequence[str], languages: Sequence[str], landmarks: int = LANDMARKS, ridge: float = RIDGE) -> LanguageModel:
    """Fit a model to labelled texts; the first ``landmarks`` of each language are the landmarks.

    Without any text the model knows no language and answers "und".
    """
    known = sorted(set(languages))
    if not known:
        return LanguageModel([], np.full(1 << _TABLE_BITS, -1), np.zeros((0, 0), np.float32))
    labels = np.array([known.index(x) for x in languages])
    marks = np.concatenate([np.flatnonzero(labels == k)[:landmarks] for k in range(len(known))])
    grams = np.unique(np.concatenate([h for m in marks for h in gram_hashes(texts[m])]))
    columns = np.full(1 << _TABLE_BITS, -1, np.int32)
    columns[grams] = np.arange(len(grams))

    def normed(rows: Sequence[int]) -> np.ndarray:
        bits = presence(columns, len(grams), [texts[r] for r in rows])
        return bits / np.sqrt(np.maximum(bits.sum(1, keepdims=True), 1))

    at_marks = normed(marks)
    kernel = np.concatenate([normed(range(k, min(k + 256, len(texts)))) @ at_marks.T for k in range(0, len(texts), 256)]).astype(float)
    between = (at_marks @ at_marks.T).astype(float)
    share = 1 / np.bincount(labels)[labels]  # each language counts the same, however many texts it has
    targets = np.where(labels[:, None] == np.arange(len(known)), 1.0, -1.0)
    weighted = kernel * share[:, None]
    fitted = np.linalg.solve(weighted.T @ kernel + ridge * (between + np.eye(len(marks))), weighted.T @ targets)
    return LanguageModel(known, columns, (at_marks.T @ fitted).astype(np.float32))


def learn(labelled: DataFrame, texts_per_language: int = FITTED, landmarks: int = LANDMARKS) -> LanguageModel:
    """Fit a model to a sample of labelled, the rows of each lang with the smallest hash of their doc_id.

    labelled needs doc_id, text and lang. Rows without a lang, or whose text
    has no letter, are left out. Of rows with the same doc_id and lang, the one
    with the smallest text counts. At most texts_per_language texts of each
    language come to the driver.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    chosen = usable.select("doc_id", "lang").distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= texts_per_language)
    texts = usable.join(F.broadcast(chosen), ["doc_id", "lang"]).groupBy("lang", "rank").agg(F.min("text").alias("text"))
    rows = texts.toPandas().sort_values(["rank", "lang"])
    return fit(rows["text"].tolist(), rows["lang"].tolist(), landmarks)




def language_of(model: LanguageModel) -> Callable[[Column], Column]:
    """A function from a text column to a struct of language and score, never null."""
    packed = model.languages, model.columns, model.weights

    @F.arrow_udf("struct<language: string, score: double>")
    def languages(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = LanguageModel(*packed)
        for part in texts:
            found, scores = own.predict(part.to_pylist())
            yield pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(scores)], ["language", "score"])

    return languages


def in_known_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents whose text is in some language: null texts and texts without a letter go. All columns stay."""
    return docs.where(language_of(model)(F.col("text"))["language"] != UNKNOWN)
