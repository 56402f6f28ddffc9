"""Language of a text from a string kernel: how many byte n-grams two texts have in common.

The kernel of two texts is the number of n-grams (lengths 1 to 4, hashed into fixed slots) that are
present in both, over the geometric mean of their own numbers. A sample of labelled texts serves as
landmarks (Nyström), and one ridge regression per language is fitted in the space they span. As the
kernel is a product of presence vectors, landmarks and regressions fold into one weight per slot and
language, and a batch of texts is scored by one matrix product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from complaintlake.llm.frames import whole_text
from complaintlake.llm.shingles import text_bytes

LENGTHS = (1, 2, 3, 4)
SLOTS = 1 << 14
SAMPLE = 1200
LANDMARKS = 200
RIDGE = 1e-2
UNDETERMINED = "und"
PREDICTION = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())])
_PART = 1 << 20
_SMALL_LETTERS = np.arange(256, dtype=np.uint32)
_SMALL_LETTERS[ord("A") : ord("Z") + 1] += 32


def presence(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which slots each text's n-grams fall into: a row of SLOTS booleans per text."""
    out = np.zeros((len(offsets) - 1, SLOTS), bool)
    longest = max(LENGTHS)
    for row, (begin, end) in enumerate(zip(offsets[:-1], offsets[1:])):
        for at in range(begin, end, _PART):
            part = _SMALL_LETTERS[data[at : min(end, at + _PART + longest - 1)]]
            gram = np.zeros(len(part), np.uint32)
            for n in range(1, longest + 1):
                if len(part) < n:
                    break
                gram = gram[: len(part) - n + 1] * np.uint32(257) + part[n - 1 :] + np.uint32(1)
                if n in LENGTHS:
                    out[row, (gram * np.uint32(2654435761)) >> np.uint32(32 - SLOTS.bit_length() + 1)] = True
    return out


@dataclass(frozen=True)
class LanguageModel:
    """Weights per slot (rows) and language (columns)."""

    languages: tuple[str, ...]
    weights: np.ndarray

    def scores(self, present: np.ndarray) -> np.ndarray:
        """One value per text and language, near 1 for the text's own language and near 0 for others."""
        own = np.sqrt(np.maximum(present.sum(1), 1))
        return present.astype(np.float32) @ self.weights / own[:, None]


def fit(present: np.ndarray, labels: list[str]) -> LanguageModel:
    """The model for labelled presence vectors; every k-th text is a landmark."""
    languages = tuple(sorted(set(labels)))
    unit = present.astype(np.float32) / np.sqrt(np.maximum(present.sum(1), 1))[:, None].astype(np.float32)
    landmarks = unit[:: max(1, len(unit) // LANDMARKS)]
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    kept = values > 1e-6 * values.max()
    basis = vectors[:, kept] / np.sqrt(values[kept])
    mapped = (unit @ landmarks.T).astype(np.float64) @ basis
    target = np.array(labels)[:, None] == np.array(languages)
    ridge = RIDGE * len(unit) / len(landmarks) * np.eye(mapped.shape[1])
    solved = np.linalg.solve(mapped.T @ mapped + ridge, mapped.T @ target)
    return LanguageModel(languages, (landmarks.T @ (basis @ solved)).astype(np.float32))


@F.arrow_udf(T.BinaryType())
def _presence_bits(texts: pa.Array) -> pa.Array:
    data, offsets = text_bytes(texts)
    return pa.array([np.packbits(presence(data, offsets[i : i + 2])[0]).tobytes() for i in range(len(texts))], pa.binary())


def train(labelled: DataFrame, text: str = "text", label: str = "lang", sample: int = SAMPLE) -> LanguageModel | None:
    """A model from about ``sample`` rows of ``labelled``, as many of each language; None without any.

    Rows are chosen by a hash of their text, so neither their order nor their number of copies matters. What
    reaches the driver is a fixed number of bits for each. Null labels and null texts are left out.
    """
    rows = labelled.select(F.col(text).alias("_text"), F.col(label).alias("_label")).filter("_text is not null and _label is not null")
    texts = rows.groupBy("_label").agg(F.count_distinct(F.xxhash64("_text")).alias("count"))
    sizes = {r["_label"]: r["count"] for r in texts.collect()}
    if not sizes:
        return None
    each = max(1, sample // len(sizes))
    share = F.create_map(*[x for k, n in sorted(sizes.items()) for x in (F.lit(k), F.lit(min(1.0, each / n)))])
    drawn = F.pmod(F.xxhash64("_text"), F.lit(1_000_003)) < share[F.col("_label")] * 1_000_003
    chosen = rows.filter(drawn).dropDuplicates(["_text", "_label"]).select("_label", _presence_bits("_text").alias("_bits")).collect()
    if not chosen:
        return None
    chosen.sort(key=lambda r: bytes(r["_bits"]))
    present = np.unpackbits(np.frombuffer(b"".join(r["_bits"] for r in chosen), np.uint8)).reshape(len(chosen), SLOTS).astype(bool)
    return fit(present, [r["_label"] for r in chosen])


def predict(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), from whole texts alone.

    A text that is null or has no letter is 'und' with score 0, and so is every text without a model.
    """

    def score(texts: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        best, value = [], []
        for i in range(0, len(texts), 256):
            scores = model.scores(presence(data, offsets[i : i + 257]))
            best += [model.languages[k] for k in scores.argmax(1)]
            value.append(np.clip(scores.max(1), 0, 1).astype(np.float64))
        return pa.StructArray.from_arrays([pa.array(best, pa.string()), pa.array(np.concatenate(value or [np.zeros(0)]))], ["lang", "score"])

    score.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    has_letter = whole_text(text).rlike(r"\p{L}")
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    # Not to be worked out again for a filter on its result.
    guess = F.arrow_udf(score, PREDICTION).asNondeterministic()(F.col(text))
    return (
        docs.withColumn("_guess", guess)
        .withColumn("lang_pred", F.when(has_letter, F.col("_guess.lang")).otherwise(UNDETERMINED))
        .withColumn("score", F.when(has_letter, F.col("_guess.score")).otherwise(0.0))
        .drop("_guess")
    )
