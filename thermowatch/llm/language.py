"""Language identification by error-correcting output codes.

Every language has a codeword of +1 and -1 bits.  One linear classifier per
bit, over hashed byte n-grams, predicts the bits of a text; the language whose
codeword costs the least hinge loss wins.  A few wrong bits are thereby
corrected, and a small lead over the second language marks a text as ambiguous.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermowatch.llm.batches import add_text_columns, utf8
from thermowatch.llm.samples import labelled_sample

UNDETERMINED = "und"
#: Buckets that byte bigrams and trigrams are hashed to, as a power of two.
BUCKET_BITS = 12
#: Lead in probability below which a prediction counts as ambiguous.
LEAST_LEAD = 0.1


def codewords(classes: int, seed: int = 7) -> np.ndarray:
    """Matrix of +1 and -1, a row per class: all splits of few classes, random balanced ones of many."""
    if classes <= 5:
        splits = np.arange(1, 2 ** max(classes - 1, 0))
        return np.where(splits[None, :] >> np.arange(classes)[:, None] & 1, 1.0, -1.0)
    bits = 10 * int(np.ceil(np.log2(classes)))
    half = np.where(np.arange(classes) % 2, 1.0, -1.0)
    random = np.random.default_rng(seed)
    return np.stack([random.permutation(half) for _ in range(bits)], axis=1)


def byte_profile(texts: pa.Array) -> np.ndarray:
    """Square roots of the frequencies of hashed byte bigrams and trigrams, a row of length 1 per text.

    A-Z count as a-z; other ASCII characters count as spaces, and spaces in a row once.
    """
    table = np.arange(256, dtype=np.uint8)
    table[ord("A"):ord("Z") + 1] += 32
    table[[c for c in range(128) if not chr(c).isalpha()]] = ord(" ")
    data, offsets = utf8(texts)
    data = table[data]
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    keep = np.append(True, (data[1:] != 32) | (data[:-1] != 32) | (owner[1:] != owner[:-1]))[:len(data)]
    data, owner = data[keep].astype(np.uint32), owner[keep]
    counts = np.zeros(len(texts) << BUCKET_BITS)
    for size in (2, 3):
        grams = np.full(max(len(data) - size + 1, 0), size, np.uint32)
        for i in range(size):
            grams = grams << np.uint32(8) | data[i:len(data) - size + 1 + i]
        within = owner[size - 1:] == owner[:len(owner) - size + 1]
        buckets = grams * np.uint32(2654435761) >> np.uint32(32 - BUCKET_BITS)
        counts += np.bincount((owner[:len(grams)] << BUCKET_BITS | buckets)[within], minlength=len(counts))
    profile = np.sqrt(counts.reshape(len(texts), -1))
    return profile / np.maximum(np.linalg.norm(profile, axis=1, keepdims=True), 1e-9)


class LanguageModel:
    """Languages, their codewords and the weights of the bit classifiers."""

    def __init__(self, languages: list[str], profiles: np.ndarray, labels: np.ndarray, penalty: float = 0.1):
        """Fit each bit by ridge regression; ``labels`` index ``languages``."""
        self.languages = languages
        self.codes = codewords(len(languages))
        rows, buckets = len(profiles), 1 << BUCKET_BITS
        if not rows:
            self.weights = np.zeros((buckets, self.codes.shape[1]))
        elif rows <= buckets:  # both forms have the same solution; the smaller system is solved
            self.weights = profiles.T @ np.linalg.solve(profiles @ profiles.T + penalty * np.eye(rows), self.codes[labels])
        else:
            self.weights = np.linalg.solve(profiles.T @ profiles + penalty * np.eye(buckets), profiles.T @ self.codes[labels])

    def probabilities(self, profiles: np.ndarray) -> np.ndarray:
        bits = profiles @ self.weights
        loss = np.stack([np.maximum(0, 1 - bits * code).sum(axis=1) for code in self.codes], axis=1)
        weight = np.exp(4 * (loss.min(axis=1, keepdims=True) - loss) / max(1, self.codes.shape[1] / 4))
        return weight / weight.sum(axis=1, keepdims=True)


def has_letter(texts: pa.Array) -> np.ndarray:
    """Whether each text holds a letter of any script."""
    data, offsets = utf8(texts)
    letter = np.zeros(256, bool)
    letter[[c for c in range(128) if chr(c).isalpha()]] = True
    found = np.append(0, np.cumsum(letter[data]))[offsets]
    result = found[1:] > found[:-1]
    for i in np.flatnonzero(~result & (np.diff(offsets) > 0)).tolist():
        result[i] = any(map(str.isalpha, texts[i].as_py() or ""))
    return result


def _predict(model: LanguageModel, texts: pa.Array) -> list[pa.Array]:
    known = has_letter(texts) & bool(model.languages)
    if not known.any():
        return [pa.array([UNDETERMINED] * len(texts)), pa.array(np.zeros(len(texts))),
                pa.array(np.ones(len(texts), bool))]
    chances = model.probabilities(byte_profile(texts))
    order = np.sort(np.append(chances, np.zeros((len(chances), 1)), axis=1), axis=1)
    names = [model.languages[i] if k else UNDETERMINED for i, k in zip(chances.argmax(axis=1), known)]
    return [pa.array(names), pa.array(np.where(known, order[:, -1], 0.0)),
            pa.array(~known | (order[:, -1] - order[:, -2] < LEAST_LEAD))]


def fit_languages(docs: DataFrame, per_language: int = 400, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang") -> LanguageModel:
    """Learn from up to ``per_language`` whole texts of each value of ``lang_col``."""
    sample = labelled_sample(docs, per_language, id_col, lang_col)
    rows = docs.select(id_col, text_col).join(F.broadcast(sample), id_col)
    profiles = add_text_columns(rows, text_col, "profile binary", lambda: lambda texts: [
        pa.array([p.tobytes() for p in byte_profile(texts).astype(np.float32)], pa.binary())])
    found = profiles.select(id_col, lang_col, "profile").orderBy(id_col).collect()
    languages = sorted({r[lang_col] for r in found})
    data = np.frombuffer(b"".join(r["profile"] for r in found), np.float32).reshape(-1, 1 << BUCKET_BITS).astype(float)
    return LanguageModel(languages, data, np.array([languages.index(r[lang_col]) for r in found], int))


def predict_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (its probability, 0 to 1) and ``ambiguous`` to each row.

    A text that is null or has no letter is ``und`` with score 0 and counts as
    ambiguous, as does every text under a model without languages.  Input
    columns with these names are replaced.
    """
    return add_text_columns(docs, text_col, "lang_pred string, score double, ambiguous boolean",
                            lambda: partial(_predict, model))
