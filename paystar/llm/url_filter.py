"""URL filtering by rules and, where no rule fits, by a logistic regression on character n-grams.

The n-grams of three to five characters of host and path are hashed to weights, which are
learned from a small table of labelled URLs.  A rule names a host, which stands for all its subdomains too,
and the start of a path; the longest rule that fits decides.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paystar.llm.text_arrays import map_texts, mix, text_buffers

ALLOW, BLOCK = "allow", "block"
BITS = 16
MOST_LABELLED = 20_000
_SCORE = T.StructType([T.StructField("score", T.DoubleType())])
_PLACES = np.random.default_rng(17).integers(1, 2**63, 5, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _ngrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all n-grams, and the text of each."""
    data, offsets = text_buffers(pc.binary_join_element_wise("^", column, "$", ""))
    owner = np.repeat(np.arange(len(column)), np.diff(offsets))
    features, owners = [], []
    sums = np.zeros(len(data), np.uint64)
    for n in range(len(_PLACES)):
        sums = sums[: len(data) - n] + data[n:] * _PLACES[n] if n < len(data) else sums[:0]
        if n >= 2:
            inside = owner[: len(sums)] == owner[n:] if len(sums) else np.zeros(0, bool)
            features.append(mix(sums[inside] + np.uint64(n)) >> np.uint64(64 - BITS))
            owners.append(owner[: len(sums)][inside])
    return np.concatenate(features).astype(np.int64), np.concatenate(owners)


def _logits(features: np.ndarray, owners: np.ndarray, texts: int, weights: np.ndarray) -> np.ndarray:
    return np.bincount(owners, weights[features], texts) / np.sqrt(np.maximum(np.bincount(owners, minlength=texts), 1))


def train(places: list[str], blocked: list[bool], steps: int = 300, rate: float = 0.3) -> tuple[np.ndarray, float]:
    """Weights and bias by gradient steps over all labelled URLs, with a rate of its own for each weight."""
    weights, bias = np.zeros(1 << BITS), 0.0
    if not any(blocked) or all(blocked):
        return weights, 5.0 if any(blocked) else -5.0
    features, owners = _ngrams(pa.array(places, pa.string()))
    marks = np.array(blocked, float)
    worth = np.where(marks == 1, 0.5 / marks.mean(), 0.5 / (1 - marks.mean())) / len(marks)
    root = np.sqrt(np.maximum(np.bincount(owners, minlength=len(marks)), 1))
    squares = np.full(1 << BITS, 1e-8)
    for _ in range(steps):
        error = (1 / (1 + np.exp(-_logits(features, owners, len(marks), weights) - bias)) - marks) * worth
        slope = np.bincount(features, (error / root)[owners], 1 << BITS) + 1e-5 * weights
        squares += slope**2
        weights -= rate * slope / np.sqrt(squares)
        bias -= rate * error.sum()
    return weights, bias


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: list[Rule], page_id: str = "page_id", url: str = "url") -> DataFrame:
    """For each page ``page_id``, ``host``, ``path``, the deciding ``rule`` or null, ``verdict`` and ``score``.

    ``labelled`` has a ``url`` and whether it is ``blocked``; at most 20,000 rows of it are used.  ``score`` is the
    model's probability that the URL should be blocked, and decides from 0.5 on where no rule fits.
    A null URL, or one without ``://``, has an empty host and path.  Repeated rows are judged alike.
    """
    known = labelled.where("url IS NOT NULL AND blocked IS NOT NULL")
    known = known.select(F.concat(host_of(F.col("url")), path_of(F.col("url"))).alias("place"), "blocked")
    known = known.distinct().orderBy("place", "blocked").limit(MOST_LABELLED).collect()
    weights, bias = train([row["place"] for row in known], [bool(row["blocked"]) for row in known])

    def score(places: pa.Array) -> dict[str, np.ndarray]:
        features, owners = _ngrams(places)
        return {"score": 1 / (1 + np.exp(-np.clip(_logits(features, owners, len(places), weights) + bias, -30, 30)))}

    split = pages.select(
        pages[page_id].alias("page_id"), host_of(pages[url]).alias("host"), path_of(pages[url]).alias("path")
    ).withColumn("place", F.concat("host", "path"))
    judged = map_texts(split, "place", ["page_id", "host", "path"], _SCORE, score)

    rule, verdict = F.lit(None).cast("string"), F.when(F.col("score") >= 0.5, BLOCK).otherwise(ALLOW)
    for one in sorted(rules, key=lambda rule: len(rule.host + rule.path)):  # the longest is asked first
        fits = (F.col("host") == one.host) | F.col("host").endswith(f".{one.host}")
        fits = fits & F.col("path").startswith(one.path)
        rule, verdict = F.when(fits, one.host + one.path).otherwise(rule), F.when(fits, one.verdict).otherwise(verdict)
    return judged.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("verdict"), "score")
