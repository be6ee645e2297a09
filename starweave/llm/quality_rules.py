"""Rule-based quality of texts: word repetition and compression bands."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = b"#*$%&|<>"
ASCII_SPACE = " \t\n\x0b\x0c\r"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Bytes of a text up to which a band holds, and the ratios of compressed to plain size
# between which text is accepted.  Short texts compress less, so their bands lie higher.
# These hold for any corpus; learn_bands narrows them to the ratios of one.
BANDS = [(256, 0.45, 1.30), (512, 0.42, 0.95), (1024, 0.38, 0.85), (2048, 0.33, 0.75),
         (float("inf"), 0.28, 0.70)]
CHUNK_BYTES = 4096
MAX_BAD_CHUNKS = 0.25

CLASSES_PER_DOUBLING = 4  # of the length, each with a band of its own
CLASS_TEXTS = 100  # different texts that a band is learned from at least
# How far a band reaches beyond the middle half of the ratios, in widths of that half.
# Junk made of few signs lies close below prose, noise far above.
MARGIN_BELOW, MARGIN_ABOVE = 2, 3
LEAST_WIDTH = 0.025  # of the middle half, as a share of its lower end

PROFILE = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "base_failed boolean, kept boolean")


def repeated_window_words(words: list[bytes], size: int = WINDOW_WORDS) -> int:
    """Words that stand in a window of `size` words found at least twice.

    Windows get numbers by joining the numbers of their halves, so equal numbers
    mean equal words.  `size` is a power of two.
    """
    if len(words) <= size:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), "i8", len(words))
    if len(numbers) == len(words):
        return 0
    width = 1
    while width < size:
        pairs = ids[:-width] * (int(ids.max()) + 1) + ids[width:]
        _, ids, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        if counts.max() == 1:
            return 0
        width *= 2
    starts = np.flatnonzero(counts[ids] > 1)
    edges = np.zeros(len(words) + 1, "i8")
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + size, -1)
    return int(np.count_nonzero(np.cumsum(edges)))


def duplicate_lines(data: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def band_of(size: int, bands: list[tuple[float, float, float]]) -> tuple[float, float]:
    """The lowest and highest ratio accepted for a text of `size` bytes."""
    return next((low, high) for most, low, high in bands if size <= most)


def in_band(data: bytes, compressor: zstandard.ZstdCompressor,
            bands: list[tuple[float, float, float]]) -> bool:
    """Whether the text as a whole and most of its chunks compress as prose does.

    A low ratio means repetition, a high one noise.  The last, shorter chunk is
    judged with the whole text only.
    """
    ratio = len(compressor.compress(data)) / len(data)
    low, high = band_of(len(data), bands)
    if not low <= ratio <= high:
        return False
    chunks = [data[i:i + CHUNK_BYTES] for i in range(0, len(data) - CHUNK_BYTES + 1, CHUNK_BYTES)]
    low, high = band_of(CHUNK_BYTES, bands)
    bad = sum(not low <= len(compressor.compress(c)) / CHUNK_BYTES <= high for c in chunks)
    return bad <= MAX_BAD_CHUNKS * len(chunks)


def bands_of(ratios: dict[int, dict[float, int]]) -> list[tuple[float, float, float]]:
    """Bands from the number of texts by length class and ratio.

    A class with few texts shares its quartiles with the next longer ones, the
    longest with shorter ones.  No band is wider than BANDS.
    """
    groups: list[tuple[list[int], dict[float, int]]] = []
    for number in sorted(ratios):
        if not groups or sum(groups[-1][1].values()) >= CLASS_TEXTS:
            groups.append(([], defaultdict(int)))
        groups[-1][0].append(number)
        for ratio, n in ratios[number].items():
            groups[-1][1][ratio] += n
    if len(groups) > 1 and sum(groups[-1][1].values()) < CLASS_TEXTS:
        numbers, counts = groups.pop()
        groups[-1][0].extend(numbers)
        for ratio, n in counts.items():
            groups[-1][1][ratio] += n
    if not groups or sum(groups[0][1].values()) < CLASS_TEXTS:
        return BANDS
    bands = []
    for numbers, counts in groups:
        values = sorted(counts)
        upto = np.cumsum([counts[v] for v in values])
        first, third = (values[int(np.searchsorted(upto, q * upto[-1]))] for q in (0.25, 0.75))
        width = max(third - first, LEAST_WIDTH * first)
        for number in numbers:
            most = 2 ** (number / CLASSES_PER_DOUBLING)
            low, high = band_of(int(most), BANDS)
            bands.append((most, max(low, first - MARGIN_BELOW * width),
                          min(high, third + MARGIN_ABOVE * width)))
    return [*bands, (float("inf"), *bands[-1][1:])]


def learn_bands(documents: DataFrame, text: str = "text") -> list[tuple[float, float, float]]:
    """Bands around the usual ratios of a corpus, in the form of BANDS.

    Every different text counts once, so copies do not decide what is usual; texts
    outside BANDS do not count.
    """
    @F.pandas_udf("length_class int, ratio double")
    def measured(texts: pd.Series) -> pd.DataFrame:
        compressor = zstandard.ZstdCompressor(level=3)
        rows = []
        for data in (t.encode("utf-8", "replace") for t in texts):
            ratio = len(compressor.compress(data)) / len(data)
            low, high = band_of(len(data), BANDS)
            number = int(np.ceil(CLASSES_PER_DOUBLING * np.log2(len(data))))
            rows.append((number, round(ratio, 3)) if low <= ratio <= high else (None, None))
        return pd.DataFrame(rows, columns=["length_class", "ratio"])

    found = (documents.where(F.length(text) > 0)
             .select(F.xxhash64(text).alias("hash"), measured(F.col(text)).alias("m"))
             .select("hash", "m.*").where("ratio IS NOT NULL").distinct()
             .groupBy("length_class", "ratio").count().collect())
    ratios: dict[int, dict[float, int]] = defaultdict(dict)
    for number, ratio, n in found:
        ratios[number][ratio] = n
    return bands_of(ratios)


def profile(text: str | None, compressor: zstandard.ZstdCompressor,
            bands: list[tuple[float, float, float]] = BANDS) -> tuple:
    """The values of PROFILE for one text; NULL counts as an empty text, which fails."""
    text = text or ""
    data = text.encode("utf-8", "replace")
    words = data.split()
    repeats = repeated_window_words(words)
    failed = (len(words) < MIN_WORDS
              or 100 * repeats > MAX_REPEAT_PERCENT * len(words))
    return (len(words), len(text) - sum(map(text.count, ASCII_SPACE)),
            sum(data.count(s) for s in SYMBOLS), duplicate_lines(data), repeats, failed,
            not failed and in_band(data, compressor, bands))


def quality_profile(text: Column, bands: list[tuple[float, float, float]] = BANDS) -> Column:
    """A struct of counts and verdicts per text (see PROFILE).

    Words are runs of characters other than ASCII white space.  `base_failed`
    marks texts of fewer than 20 words or with over 30 percent of their words in
    repeated windows of eight; `kept` also asks for a compression
    ratio within `bands`.
    """
    @F.pandas_udf(PROFILE)
    def profiles(texts: pd.Series) -> pd.DataFrame:
        compressor = zstandard.ZstdCompressor(level=3)
        names = [field.split()[0] for field in PROFILE.split(", ")]
        return pd.DataFrame([profile(t, compressor, bands) for t in texts], columns=names)

    return profiles(text)
