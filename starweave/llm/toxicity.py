"""Toxicity of texts by a subsequence string kernel and a support vector machine.

The kernel of two words counts the letter subsequences they share and weighs each
by how far it is spread out in either word, so an insult keeps most of its likeness
when letters are put in or left out.  The Nystrom method stands for a word by its
kernel with a few landmarks, and a linear SVM separates those.  Three words with the
highest values, wherever in the text they stand, decide on the text.  Insults of three
letters share all their subsequences with longer words, so they are known as they are.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache
from heapq import nlargest

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.llm.samples import labelled_texts

SUBSEQUENCE = 4
DECAY = 0.6
LANDMARK_LETTERS = (5, 6, 7)  # the sign that begins a word counts as one
SAMPLE_ROWS = 1500  # labelled texts of each class that a model is fitted on
SAMPLE_CHARS = 20_000
MIN_SENTENCES = 4  # of toxic texts by which an insult must stand out at least
COMMONER = 3  # times more often than in clean sentences an insult stands in toxic ones
WORST_WORDS = 3
CLEAN_TEXTS = 5
START = "^"  # begins every word that is compared
STRETCH = 32  # letters of a word that are compared at a time
BLOCK_WORDS = 256  # compared at a time, so that the work stays in a processor's cache
CACHED_WORDS = 400_000

_SENTENCE = re.compile(r"[.!?]\s|\n")
_SPELLED = re.compile(r"(?<!\S)(?:\w[^\w\s]*\s){2,}\w(?!\w)")


def words_of(text: str) -> list[str]:
    """Lower-case words; letters that are spelled out with spaces make one word."""
    text = text.lower()
    if " " in text[1:3] or _SPELLED.search(text):
        text = _SPELLED.sub(lambda m: "".join(m[0].split()), text)
    return text.split()


def letters_of(word: str) -> str:
    return START + "".join(filter(str.isalnum, word))


def stretches(word: str) -> list[str]:
    """The word, or overlapping parts of a very long one."""
    if len(word) <= STRETCH:
        return [word]
    return [word[i:i + STRETCH] for i in range(0, len(word) - STRETCH // 2, STRETCH // 2)]


def codes(words: list[str], width: int) -> np.ndarray:
    """Code points, padded with zeros to `width`."""
    text = "".join(w.ljust(width, "\0") for w in words)
    return np.frombuffer(text.encode("utf-32-le", "replace"), "<u4").reshape(len(words), width)


def shared_subsequences(words: list[str], others: list[str], size: int = SUBSEQUENCE,
                        decay: float = DECAY) -> np.ndarray:
    """Kernel of each word with each other: decay to the power of both spans, summed
    over all pairs of equal subsequences of `size` letters."""
    left, right = (codes(w, max(map(len, w), default=1) or 1) for w in (words, others))
    # Axes: letter of the word, letter of the other, other, word.
    same = left.T[:, None, None] == right.T[None, :, :, None]
    match = (same & (right.T[:, :, None] != 0)).astype("f4") * np.float32(decay**2)
    ending = match
    for _ in range(size - 1):
        ending = match * faded(faded(ending, decay).swapaxes(0, 1), decay).swapaxes(0, 1)
    return ending.sum(axis=(0, 1)).T


def faded(values: np.ndarray, decay: float) -> np.ndarray:
    """Sum of all earlier entries along the first axis, faded by decay for each one between."""
    found = np.zeros_like(values)
    for at in range(1, len(values)):
        np.multiply(found[at - 1], np.float32(decay), out=found[at])
        found[at] += values[at - 1]
    return found


def fit_svm(features: np.ndarray, labels: np.ndarray, weights: np.ndarray,
            penalty: float = 1e-4, steps: int = 400) -> np.ndarray:
    """Weights (the last is the bias) of a linear SVM with squared hinge loss."""
    x = np.hstack([features, np.ones((len(features), 1))])
    sign, weights = 2 * labels - 1, weights / weights.sum()
    step = 1 / (2 * np.linalg.norm(x * np.sqrt(weights)[:, None], 2) ** 2 + penalty)
    at = ahead = np.zeros(x.shape[1])
    for k in range(steps):
        slack = np.maximum(0, 1 - sign * (x @ ahead))
        moved = ahead - step * (penalty * ahead - 2 * x.T @ (weights * sign * slack))
        at, ahead = moved, moved + k / (k + 3) * (moved - at)
    return at


@dataclass(frozen=True)
class ToxicityModel:
    landmarks: tuple[str, ...]
    weights: tuple[float, ...]  # per landmark, then the bias
    curve: tuple[float, ...]  # weights of the worst words' values, then the bias
    short: tuple[str, ...]  # insults of three letters


def word_values(words: list[str], landmarks: list[str], weights: np.ndarray) -> np.ndarray:
    """The SVM's value of each word; a very long word has that of its worst part."""
    parts = [(i, p) for i, w in enumerate(words) for p in stretches(letters_of(w))]
    parts.sort(key=lambda p: len(p[1]))
    values = np.full(len(words), -np.inf)
    for at in range(0, len(parts), BLOCK_WORDS):
        block = parts[at:at + BLOCK_WORDS]
        found = shared_subsequences([p for _, p in block], landmarks) @ weights[:-1] + weights[-1]
        np.maximum.at(values, [i for i, _ in block], found)
    return values


def parts_of(word: str) -> set[str]:
    """The word's beginnings of the lengths that landmarks have."""
    return {word[:n] for n in LANDMARK_LETTERS if len(word) >= n}


def choose_landmarks(excess: dict[str, float], least: float) -> list[str]:
    """Beginnings of words that stand out in toxic sentences.

    `excess` says how many more toxic sentences have a word than clean ones let
    expect.  One is taken after the other, each counted over the words that
    have none of the earlier ones; none counts less than `least`.  A word that
    stands out by itself gets a landmark of its own if it has none.
    """
    counts: dict[str, float] = defaultdict(float)
    for word, more in excess.items():
        if more > 0:
            for part in parts_of(word):
                counts[part] += more
    counts = {part: n for part, n in counts.items() if n >= least}
    words: dict[str, list[str]] = defaultdict(list)
    for word, more in excess.items():
        for part in parts_of(word).intersection(counts):
            words[part].append(word)
            if more < 0:
                counts[part] += more
    left, chosen = set(excess), []
    while counts:
        best = max(counts, key=lambda p: (counts[p], len(p), p))
        if counts[best] < least:
            break
        chosen.append(best)
        for word in left.intersection(words[best]):
            left.discard(word)
            for part in parts_of(word).intersection(counts):
                counts[part] -= excess[word]
    alone = {word[:max(LANDMARK_LETTERS)] for word in left
             if excess[word] >= least and len(word) > SUBSEQUENCE}
    return chosen + sorted(alone.difference(chosen))


def chance_sentences(words: int, share: float) -> float:
    """Sentences that one of `words` words may have by chance in toxic texts only.

    `share` is that of toxic sentences among all.
    """
    return max(MIN_SENTENCES, np.log(max(1, words)) / -np.log(min(max(share, 1e-9), 0.9)))


def fit(texts: list[str], labels: list[int]) -> ToxicityModel | None:
    """A model from labelled texts, or None if no word tells the classes apart.

    Every sentence has its text's label.  Landmarks are beginnings of words that
    stand out in toxic sentences beyond chance, however many there are, and words with
    one of them that do so the insults.
    They are told from words of clean sentences, first from a spread of those, then
    also from the ones nearest to insults.
    """
    sentences = {s: label for text, label in zip(texts, labels) for s in _SENTENCE.split(text)}
    seen: dict[str, list[int]] = defaultdict(lambda: [0, 0])
    for sentence, label in sentences.items():
        for word in set(words_of(sentence)):
            seen[letters_of(word)][label] += 1
    toxic = sum(sentences.values())
    usual = COMMONER * toxic / max(1, len(sentences) - toxic)
    excess = {w: n[1] - usual * n[0] for w, n in seen.items() if SUBSEQUENCE <= len(w) <= STRETCH}
    least = chance_sentences(len(excess), toxic / max(1, len(sentences)))
    short = sorted(w for w, more in excess.items() if more >= least and len(w) <= SUBSEQUENCE)
    landmarks = choose_landmarks(excess, least) or short
    bad = sorted(w for w, more in excess.items() if more > 0 and w.startswith(tuple(landmarks)))
    good = sorted({w for w in excess if seen[w][0]}.difference(bad, short))
    if not bad or not good:
        return None
    values, vectors = np.linalg.eigh(shared_subsequences(landmarks, landmarks).astype("f8"))
    whiten = vectors / np.sqrt(np.maximum(values, 1e-6 * values.max())) @ vectors.T
    common = good[:: max(1, len(good) // 4000)]
    for last in (False, True):
        words = bad + common
        label = np.r_[np.ones(len(bad)), np.zeros(len(common))]
        weight = np.r_[np.sqrt([seen[w][1] for w in bad]), np.ones(len(common))]
        weight[:len(bad)] *= len(common) / weight[:len(bad)].sum()
        model = fit_svm(shared_subsequences(words, landmarks) @ whiten, label, weight)
        weights = np.r_[whiten @ model[:-1], model[-1]]
        if not last:
            nearest = np.argsort(-word_values(good, landmarks, weights), kind="stable")[:4000]
            common = sorted({*common, *(good[i] for i in nearest)})
    worst = WordValues(landmarks, weights, short).worst(texts)
    return ToxicityModel(tuple(landmarks), tuple(weights.tolist()),
                         tuple(fit_curve(worst, np.array(labels)).tolist()), tuple(short))


def fit_curve(values: np.ndarray, labels: np.ndarray, steps: int = 50) -> np.ndarray:
    """Logistic regression of labels on values by Newton's method; the last weight is the bias.

    Clean texts together count at least CLEAN_TEXTS times as much as toxic ones, as a
    sample has fewer of them than a corpus.
    """
    x = np.hstack([values, np.ones((len(values), 1))])
    weights, count = np.zeros(x.shape[1]), np.ones(len(labels))
    count[labels == 0] = max(1, CLEAN_TEXTS * labels.sum() / max(1, (labels == 0).sum()))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (count * (p - labels)) + 0.1 * weights
        curve = (x * (count * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(weights))
        weights -= np.linalg.solve(curve, slope)
    return weights


class WordValues:
    """Values of the worst words of texts, with a bounded cache of values by word."""

    def __init__(self, landmarks: Iterable[str], weights: Iterable[float], short: Iterable[str]):
        self.landmarks, self.weights = list(landmarks), np.array(list(weights))
        self.short = set(short)
        self.known: dict[str, float] = {}

    def worst(self, texts: list[str | None]) -> np.ndarray:
        """The highest values of each text's different words, from -2 to 2; -2 where it has none."""
        found = np.full((len(texts), WORST_WORDS), -2.0)
        for at in range(0, len(texts), 256):
            words = [set(words_of(t)) if t else set() for t in texts[at:at + 256]]
            new = list(set().union(*words).difference(self.known))
            if len(self.known) + len(new) > CACHED_WORDS:
                self.known.clear()
                new = list(set().union(*words))
            self.known.update(zip(new, word_values(new, self.landmarks, self.weights).tolist()))
            self.known.update((w, 1.0) for w in new if letters_of(w) in self.short)
            for row, own in enumerate(words, at):
                top = nlargest(WORST_WORDS, map(self.known.__getitem__, own))
                found[row, :len(top)] = top
        return np.clip(found, -2, 2)


@lru_cache(maxsize=1)
def _values(model: ToxicityModel) -> WordValues:
    return WordValues(model.landmarks, model.weights, model.short)


def learn_toxicity(documents: DataFrame, labels: DataFrame, label: str = "toxic",
                   per_class: int = SAMPLE_ROWS, chars: int = SAMPLE_CHARS) -> ToxicityModel | None:
    """A model from at most `per_class` toxic and as many clean labelled texts."""
    return fit(*labelled_texts(documents, labels, label, per_class, chars))


def toxicity(text: Column, model: ToxicityModel | None) -> Column:
    """Each text's toxicity from 0 to 1; 0 for texts without words or without a model."""
    if model is None:
        return F.lit(0.0)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        worst = _values(model).worst(texts.tolist())
        return pd.Series(1 / (1 + np.exp(-worst @ np.array(model.curve[:-1]) - model.curve[-1])))

    return score.asNondeterministic()(text)
