"""Document fingerprints by winnowing: few hashes per text that any shared passage of some length must share.

Every run of ``gram`` characters is hashed. From each window of ``window`` successive hashes the smallest is kept,
the rightmost of equal ones, with its position. Two texts that share a passage of ``gram + window - 1`` characters
or more therefore share a fingerprint hash, and its positions tell where.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAM, WINDOW = 20, 64
_BASE = 0x9E3779B97F4A7C15  # odd, so that its powers can be divided out again
_INVERSE = pow(_BASE, -1, 1 << 64)


def gram_hashes(text: str, gram: int = GRAM) -> np.ndarray:
    """A 32-bit hash of each run of ``gram`` characters, by position; of the whole text if it is shorter."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    n = len(codes)
    if not n:
        return np.empty(0, np.uint64)
    gram = min(gram, n)
    power = np.full(n, _BASE, np.uint64)
    power[0] = 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((codes + np.uint64(1)) * np.cumprod(power))])
    back = np.full(n - gram + 1, _INVERSE, np.uint64)
    back[0] = 1
    rolled = (sums[gram:] - sums[:-gram]) * np.cumprod(back)
    rolled ^= rolled >> np.uint64(33)
    rolled *= np.uint64(0xFF51AFD7ED558CCD)
    return rolled >> np.uint64(32)


def winnow(text: str | None, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """The kept hashes and their positions, in order of position. A NULL or empty text has none."""
    hashes = gram_hashes(text or "", gram)
    n = len(hashes)
    if not n:
        return hashes, np.empty(0, np.int64)
    # The position is stored from the right below the hash, so of equal hashes the rightmost is the smallest.
    least = hashes << np.uint64(32) | np.arange(n - 1, -1, -1, dtype=np.uint64)
    window, width = min(window, n), 1
    while width < window:
        step = min(width, window - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    kept = least[np.concatenate([[True], least[1:] != least[:-1]])]
    return kept >> np.uint64(32), n - 1 - (kept & np.uint64(0xFFFFFFFF)).astype(np.int64)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of two texts' distinct hashes that both have; 1 if neither has any."""
    a, b = np.unique(a), np.unique(b)
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both) if len(a) + len(b) else 1.0


def written(hashes: np.ndarray, positions: np.ndarray) -> str:
    """A fingerprint as text: ``hash:position`` in order, hashes in hexadecimal."""
    return " ".join([f"{h:08x}:{p}" for h, p in zip(hashes.tolist(), positions.tolist())])


def fingerprinted(docs: DataFrame, text: str = "text", gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """``docs`` with the ``fingerprint`` of its ``text`` column. Equal texts have equal fingerprints."""
    @F.pandas_udf("string")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([written(*winnow(t, gram, window)) for t in texts])

    return docs.withColumn("fingerprint", fingerprint(text))


def compared(docs: DataFrame, text: str, other: str, third: str) -> DataFrame:
    """``docs`` with the fingerprints of ``text`` and ``other``, and how like ``text`` is to ``other`` and ``third``.

    Adds ``fingerprint, other_fingerprint, near_other, near_third``; NULL texts count as empty.
    """
    @F.pandas_udf("fingerprint string, other_fingerprint string, near_other double, near_third double")
    def compare(a: pd.Series, b: pd.Series, c: pd.Series) -> pd.DataFrame:
        rows = []
        for x, y, z in zip(a, b, c):
            x, y = winnow(x), winnow(y)
            rows.append((written(*x), written(*y), likeness(x[0], y[0]), likeness(x[0], winnow(z)[0])))
        return pd.DataFrame(rows, columns=["fingerprint", "other_fingerprint", "near_other", "near_third"])

    return docs.withColumn("_found", compare(text, other, third)).select("*", "_found.*").drop("_found")
