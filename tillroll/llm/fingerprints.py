"""Document fingerprints by consistent weighted sampling.

A text is a set of weighted terms: its runs of five words with their counts.
Each of the fingerprint's samples draws, for every term, two gamma variables
and a uniform one from the term's hash alone, and keeps the term with the
smallest resulting value together with its quantised weight. Two texts agree
in a sample with a probability equal to their generalised Jaccard similarity,
the sum of smaller weights over the sum of larger ones.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.common import byte_slices
from tillroll.llm.text_bytes import BASE, joined, mixed, shingle_hashes

SAMPLES = 128
TERMS_AT_ONCE = 1024


@lru_cache(maxsize=1)
def _factors() -> np.ndarray:
    return mixed(np.arange(1, 3 * SAMPLES + 1, dtype=np.uint64)).reshape(3, -1, 1) | np.uint64(1)


def _shares(terms: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Uniform numbers between 0 and 1 for each sample and term."""
    return ((factors * terms >> np.uint64(11)) + 0.5) / (1 << 53)


def _heavy_values(terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values and quantised weights of terms, for each sample.

    With rate r and c from the gamma distribution of shape 2 and a uniform
    shift b, a weight w gives t = floor(ln w / r + b) and the value
    c / exp(r (t - b + 1)). The three are derived from the value at weight 1,
    which is exponential: given that value v, exp(r (1 - b)) is 1 + e / v for
    an exponential e, and r b is another one. So terms of weight 1, nearly all,
    need v alone.
    """
    first, second, third = _factors()
    value = -np.log1p(-_shares(terms, first))
    ahead = np.log1p(-np.log(_shares(terms, second)) / value)
    behind = -np.log(_shares(terms, third))
    rate = ahead + behind
    steps = np.floor((np.log(weights) + behind) / rate)
    return value * np.exp(-rate * steps), steps


def _samples(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The fingerprint of one set of weighted terms: a 16-bit number per sample."""
    first, every = _factors()[0], np.arange(SAMPLES)
    best, found = np.full(SAMPLES, np.inf), np.zeros(SAMPLES, np.uint64)
    light, heavy = terms[weights == 1], weights > 1
    for start in range(0, len(light), TERMS_AT_ONCE):
        part = light[start:start + TERMS_AT_ONCE]
        place = (first * part).argmin(axis=1)
        value = -np.log1p(-_shares(part[place], first[:, 0]))
        found = np.where(value < best, mixed(part[place]), found)
        best = np.minimum(value, best)
    for start in range(0, heavy.sum(), TERMS_AT_ONCE):
        part = terms[heavy][start:start + TERMS_AT_ONCE]
        values, steps = _heavy_values(part, weights[heavy][start:start + TERMS_AT_ONCE])
        place = values.argmin(axis=1)
        value, step = values[every, place], steps[every, place].astype(np.uint64)
        found = np.where(value < best, mixed(part[place] + step * np.uint64(BASE)), found)
        best = np.minimum(value, best)
    return (found >> np.uint64(48)).astype(">u2")


def text_fingerprints(texts: pa.Array) -> list[str]:
    """The fingerprints of some texts as hexadecimal strings."""
    hashes, bounds = shingle_hashes(*joined(texts))
    found = []
    for start, end in zip(bounds, bounds[1:]):
        terms, counts = np.unique(hashes[start:end], return_counts=True)
        found.append(_samples(terms, counts).tobytes().hex() if len(terms) else "")
    return found


@F.pandas_udf(T.StringType())
def fingerprint(text: pd.Series) -> pd.Series:
    """Column function: the fingerprint of a text.

    Equal texts have equal fingerprints. A null text, or one without words, has
    the empty fingerprint.
    """
    texts = pa.RecordBatch.from_arrays([pa.array(text.fillna(""), pa.string())], names=["text"])
    found = [one for part in byte_slices([texts], "text") for one in text_fingerprints(part.column("text"))]
    return pd.Series(found, dtype=object)


@F.pandas_udf(T.DoubleType())
def likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    """Column function: the share of samples in which two fingerprints agree, from 0 to 1.

    Two empty fingerprints agree fully, an empty and another one not at all;
    with a null fingerprint the result is null.
    """
    def agree(a: str | None, b: str | None) -> float | None:
        if a is None or b is None:
            return None
        if len(a) != len(b) or a == b:
            return float(a == b)
        one, other = (np.frombuffer(bytes.fromhex(x), np.uint16) for x in (a, b))
        return float((one == other).mean())

    return pd.Series([agree(a, b) for a, b in zip(left, right)], dtype=float)
