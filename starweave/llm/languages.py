"""Language identification by cross-parsing entropy.

For each language some labelled text is kept as a reference.  A text is cut, from
left to right, into the longest phrases that occur somewhere in the reference; the
fewer phrases it takes, the more alike the two are.  A suffix automaton of the
reference finds each phrase in one step per letter.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
SAMPLE_PASSAGES = 48  # of labelled texts per language
PASSAGE_CHARS = 600
LONG_ENOUGH = 100  # characters; shorter passages are used where a language lacks longer ones
STRETCH = 2048  # letters that are parsed on their own, so that long texts run in parallel
BLOCK_CHARS = 4_000_000  # of texts that are parsed together


def learn_references(documents: DataFrame, text: str = "text", lang: str = "lang",
                     passages: int = SAMPLE_PASSAGES, chars: int = PASSAGE_CHARS) -> dict[str, str]:
    """Reference text per language, from rows whose language is known.

    Texts are cut into passages of `chars` characters, and `passages` different ones of a
    language are used, wherever they stand: long ones first, then those with the lowest hash.
    """
    cut = F.explode(F.regexp_extract_all(F.col(text), F.lit(f"(?s).{{1,{chars}}}"), F.lit(0)))
    labelled = (documents.where(F.col(lang).isNotNull()).select(F.col(lang).alias("lang"), cut.alias("text"))
                .where(F.col("text").rlike(r"\p{L}")))
    order = F.struct(F.length("text") < LONG_ENOUGH, F.xxhash64("text"))
    hashes = labelled.select("lang", order.alias("h")).distinct()
    by_hash = Window.partitionBy("lang").orderBy("h")
    last = (hashes.withColumn("n", F.row_number().over(by_hash)).where(F.col("n") <= passages)
            .groupBy("lang").agg(F.max("h").alias("h")).select("lang", "h.*").collect())
    if not last:
        return {}
    limits = F.create_map(*[x for name, short, h in last
                            for x in (F.lit(name), F.struct(F.lit(short), F.lit(h)))])
    chosen = (labelled.where(order <= limits[F.col("lang")]).groupBy("lang", order.alias("h"))
              .agg(F.min("text").alias("text")).collect())
    references: dict[str, list[str]] = {}
    for row in sorted(chosen, key=lambda r: (r.lang, r.h)):
        references.setdefault(row.lang, []).append(row.text)
    return {language: "\n".join(parts) for language, parts in references.items()}


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the automaton that accepts every substring of symbols; state 0 starts."""
    edges: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in symbols:
        state = len(edges)
        edges.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in edges[at]:
            edges[at][symbol] = state
            at = link[at]
        if at >= 0:
            onward = edges[at][symbol]
            if length[onward] == length[at] + 1:
                link[state] = onward
            else:
                copy = len(edges)
                edges.append(dict(edges[onward]))
                length.append(length[at] + 1)
                link.append(link[onward])
                while at >= 0 and edges[at].get(symbol) == onward:
                    edges[at][symbol] = copy
                    at = link[at]
                link[onward] = link[state] = copy
        last = state
    return edges


class CrossParser:
    """Counts a text's phrases against every language's reference at once."""

    def __init__(self, references: dict[str, str]):
        self.languages = sorted(references)
        letters = sorted({c for t in references.values() for c in t.lower() if c.isalpha()})
        # Symbol 0: a letter no reference has; 1: anything between words; then the letters.
        symbol = {c: i for i, c in enumerate(letters, 2)}
        self.width = len(letters) + 2
        self.symbols = np.zeros(0x110000, np.min_scalar_type(self.width))
        for code in range(0x110000):
            char = chr(code)
            self.symbols[code] = symbol.get(char.lower(), 0) if char.isalpha() else 1
        encoded = [self.encode(references[k]) for k in self.languages]
        self.log_sizes = np.log2([len(e) + 2 for e in encoded])
        automata = [suffix_automaton(e.tolist()) for e in encoded]
        sizes = [len(edges) * self.width for edges in automata]
        self.roots = [sum(sizes[:k]) for k in range(len(sizes))]
        # An entry is twice the next state's place in the table, plus 1 if a phrase begins.
        self.table = np.empty(sum(sizes), "i4" if sum(sizes) < 2**30 else "i8")
        for root, size, edges in zip(self.roots, sizes, automata):
            table = self.table[root:root + size].reshape(-1, self.width)
            table[:] = root * 2 + 1
            for s, to in edges[0].items():
                table[:, s] = (root + to * self.width) * 2 + 1
            for state, onward in enumerate(edges[1:], 1):
                for s, to in onward.items():
                    table[state, s] = (root + to * self.width) * 2

    def encode(self, text: str) -> np.ndarray:
        """Symbols of a text, with one separator between words and none at the ends."""
        codes = self.symbols[np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")]
        gap = codes == 1
        keep = ~gap
        keep[1:] |= ~gap[:-1]
        codes = codes[keep]
        return codes[int(codes[:1].tolist() == [1]):len(codes) - int(codes[-1:].tolist() == [1])]

    def phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """Phrases of each text (rows) under each language (columns)."""
        counts = np.zeros((len(texts), len(self.languages)), "i8")
        joined = np.concatenate([*texts, np.zeros(0, self.symbols.dtype)])
        sizes = np.array([len(t) for t in texts], "i8")
        parts = -(-sizes // STRETCH)
        owner = np.repeat(np.arange(len(texts)), parts)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
        start = np.repeat(np.cumsum(sizes) - sizes, parts) + within * STRETCH
        length = np.minimum(sizes[owner] - within * STRETCH, STRETCH)
        order = np.argsort(-length, kind="stable")
        owner, start, length = owner[order], start[order], length[order]
        active = np.searchsorted(-length, -np.arange(1, STRETCH + 1), side="right")
        for k, root in enumerate(self.roots):
            state = np.full(len(owner), root, self.table.dtype)
            found = np.zeros(len(owner), "i4")
            for step in range(int(length[0]) if len(length) else 0):
                n = active[step]
                entry = self.table[state[:n] + joined[start[:n] + step]]
                found[:n] += entry & 1
                state[:n] = entry >> 1
            np.add.at(counts[:, k], owner, found)
        return counts

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and score of each text."""
        names: list[str] = []
        scores = [np.zeros(0)]
        blocks = np.cumsum([len(t or "") for t in texts]) // BLOCK_CHARS
        for rows in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(blocks)) + 1):
            found, score = self.predict_block([texts[i] for i in rows])
            names += found
            scores.append(score)
        return names, np.concatenate(scores)

    def predict_block(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        encoded = [self.encode(t or "") for t in texts]
        lettered = np.array([bool((e != 1).any()) for e in encoded], bool)
        entropy = self.phrases(encoded) * self.log_sizes
        best = entropy.argmin(axis=1)
        ordered = np.sort(entropy, axis=1)
        rest = ordered[:, 1] if len(self.languages) > 1 else np.full(len(texts), np.inf)
        with np.errstate(invalid="ignore", divide="ignore"):
            score = np.where(np.isinf(rest), 1.0, rest / (ordered[:, 0] + rest))
        return ([self.languages[b] if has else UNDETERMINED for b, has in zip(best, lettered)],
                np.where(lettered, np.nan_to_num(score), 0.0))


@lru_cache(maxsize=2)
def _parser(references: tuple[tuple[str, str], ...]) -> CrossParser:
    return CrossParser(dict(references))


def language(text: Column, references: dict[str, str]) -> Column:
    """A struct of each text's language and a score from 0 to 1.

    The score is the runner-up's share of the two lowest entropies: 0.5 for a tie,
    near 1 for a clear case.  Texts that are NULL or have no letter are `und`
    with score 0, as is every text when there are no references.
    """
    if not references:
        return F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    known = tuple(sorted(references.items()))

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, scores = _parser(known).predict(texts.tolist())
        return pd.DataFrame({"lang_pred": names, "score": scores})

    return predict(text)
