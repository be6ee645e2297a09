"""Quality of texts by attention-based multiple-instance learning.

A text is a bag of passages and only the bag has a label.  Every passage is encoded,
gated attention gives each a weight, and the weighted sum of the codes is scored.
Encoder, attention and score are learned together.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.llm.samples import labelled_texts

PASSAGE_BYTES = 1000
SHAPES = 512  # hashed triples of character classes
REPEATS = 1024  # hashed byte strings, of which a passage's share of different ones counts
REPEAT_BYTES = 5
HIDDEN = 32
SAMPLE_ROWS = 2000  # labelled texts of each class that a model is fitted on
SAMPLE_CHARS = 20_000
EPOCHS = 20
BATCH_TEXTS = 128
RATE = 0.01

Weights = dict[str, np.ndarray]


def character_classes() -> np.ndarray:
    """Class per byte: lower-case or non-ASCII letters, capitals and digits are one each;
    signs and white space stand for themselves."""
    classes = np.arange(256, dtype="u4")
    classes[0x80:] = ord("a")
    for first, last in ("az", "AZ", "09"):
        classes[ord(first):ord(last) + 1] = ord(first)
    return classes


CLASSES = character_classes()


def spread(codes: np.ndarray, width: int, buckets: int) -> np.ndarray:
    """A bucket for every run of `width` codes, by multiplicative hashing."""
    mixed = np.zeros(len(codes) - width + 1, "u4")
    for i in range(width):
        mixed = mixed * np.uint32(0x01000193) ^ codes[i:i + len(mixed)]
    return (mixed * np.uint32(0x9E3779B1)) >> np.uint32(32 - buckets.bit_length() + 1)


def encode_passages(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages, and where each text's first passage is.

    Texts are cut into passages of about equal length; an empty one has one passage.
    """
    texts = [(t or "").encode("utf-8", "replace") for t in texts]
    parts = np.array([max(1, round(len(t) / PASSAGE_BYTES)) for t in texts])
    firsts = np.cumsum(parts) - parts
    features = np.zeros((parts.sum(), SHAPES + 1), "f4")
    for text, first, count in zip(texts, firsts, parts):
        if len(text) < REPEAT_BYTES:
            continue
        data = np.frombuffer(text, "u1")
        size = -(-len(data) // count)
        shape = spread(CLASSES[data], 3, SHAPES)
        owner = np.arange(len(shape)) // size
        counts = np.bincount(owner * SHAPES + shape, minlength=count * SHAPES)
        counts = counts[:count * SHAPES].reshape(count, SHAPES)
        total = np.maximum(counts.sum(axis=1, keepdims=True), 1)
        features[first:first + count, :-1] = np.sqrt(counts / total)
        repeat = spread(data.astype("u4"), REPEAT_BYTES, REPEATS)
        seen = np.zeros(count * REPEATS, bool)
        seen[np.arange(len(repeat)) // size * REPEATS + repeat] = True
        # Of n random strings in b buckets, b (1 - exp(-n / b)) buckets are hit.
        expected = REPEATS * -np.expm1(-total[:, 0] / REPEATS)
        features[first:first + count, -1] = seen.reshape(count, -1).sum(axis=1) / expected
    return features, firsts


def forward(weights: Weights, features: np.ndarray, firsts: np.ndarray) -> dict[str, np.ndarray]:
    """Codes, attention and scores of bags of passages, and what `gradients` needs."""
    code = np.tanh(features @ weights["encode"] + weights["shift"])
    signal = np.tanh(code @ weights["signal"])
    gate = 1 / (1 + np.exp(-code @ weights["gate"]))
    energy = (signal * gate) @ weights["attend"]
    owner = np.repeat(np.arange(len(firsts)), np.diff(np.r_[firsts, len(features)]))
    raised = np.exp(energy - np.maximum.reduceat(energy, firsts)[owner])
    attention = raised / np.add.reduceat(raised, firsts)[owner]
    bag = np.add.reduceat(attention[:, None] * code, firsts)
    score = 1 / (1 + np.exp(-np.clip(bag @ weights["score"] + weights["bias"], -50, 50)))
    return {"code": code, "signal": signal, "gate": gate, "owner": owner,
            "attention": attention, "bag": bag, "score": score}


def gradients(weights: Weights, features: np.ndarray, firsts: np.ndarray,
              labels: np.ndarray) -> Weights:
    """Derivatives of the mean log loss."""
    at = forward(weights, features, firsts)
    code, signal, gate, attention, owner = (
        at[k] for k in ("code", "signal", "gate", "attention", "owner"))
    error = (at["score"] - labels) / len(labels)
    to_bag = np.outer(error, weights["score"])[owner]
    pull = (to_bag * code).sum(axis=1)
    energy = attention * (pull - np.add.reduceat(attention * pull, firsts)[owner])
    gated = np.outer(energy, weights["attend"])
    to_signal = gated * gate * (1 - signal**2)
    to_gate = gated * signal * gate * (1 - gate)
    to_code = (attention[:, None] * to_bag + to_signal @ weights["signal"].T
               + to_gate @ weights["gate"].T) * (1 - code**2)
    return {"encode": features.T @ to_code, "shift": to_code.sum(axis=0),
            "signal": code.T @ to_signal, "gate": code.T @ to_gate,
            "attend": (signal * gate).T @ energy,
            "score": at["bag"].T @ error, "bias": error.sum(keepdims=True)}


def fit(texts: list[str], labels: list[int]) -> Weights | None:
    """Weights learned from labelled texts, or None without texts of both labels."""
    if len(set(labels)) < 2:
        return None
    random = np.random.default_rng(0)
    shapes = {"encode": (SHAPES + 1, HIDDEN), "shift": (HIDDEN,), "signal": (HIDDEN, HIDDEN),
              "gate": (HIDDEN, HIDDEN), "attend": (HIDDEN,), "score": (HIDDEN,), "bias": (1,)}
    weights = {k: random.normal(0, s[0] ** -0.5, s) if k not in ("shift", "bias") else np.zeros(s)
               for k, s in shapes.items()}
    mean, square = ({k: np.zeros(s) for k, s in shapes.items()} for _ in range(2))
    truth, step = np.array(labels, float), 0
    batches = [encode_passages(texts[i:i + BATCH_TEXTS]) for i in range(0, len(texts), BATCH_TEXTS)]
    for _ in range(EPOCHS):
        for b in random.permutation(len(batches)):
            step += 1
            slopes = gradients(weights, *batches[b], truth[b * BATCH_TEXTS:(b + 1) * BATCH_TEXTS])
            for k, slope in slopes.items():  # Adam
                mean[k] += 0.1 * (slope - mean[k])
                square[k] += 0.001 * (slope**2 - square[k])
                weights[k] = weights[k] * (1 - 1e-4) - RATE * (mean[k] / (1 - 0.9**step)) / (
                    np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
    return weights


def learn_quality(documents: DataFrame, labels: DataFrame, label: str = "quality",
                  per_class: int = SAMPLE_ROWS, chars: int = SAMPLE_CHARS) -> Weights | None:
    """A model from at most `per_class` labelled texts of each label."""
    texts, truth = labelled_texts(documents, labels, label, per_class, chars)
    order = np.random.default_rng(0).permutation(len(texts))
    return fit([texts[i] for i in order], [truth[i] for i in order])


def quality(text: Column, model: Weights | None) -> Column:
    """How likely each text has label 1 (0 to 1); 0.5 without a model."""
    if model is None:
        return F.lit(0.5)
    weights = {k: w.astype("f4") for k, w in model.items()}

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        blocks = [forward(weights, *encode_passages(texts.iloc[i:i + BATCH_TEXTS].tolist()))["score"]
                  for i in range(0, len(texts), BATCH_TEXTS)]
        return pd.Series(np.concatenate([*blocks, np.zeros(0)]).astype("f8"))

    return score.asNondeterministic()(text)
