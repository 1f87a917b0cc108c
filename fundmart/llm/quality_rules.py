"""Quality filtering by weak supervision.

Each rule looks at one property of a text and votes *good*, *bad* or abstains.
No rule decides alone. Expectation-maximisation over the vote patterns of all
documents estimates how often each rule votes each way on good and on bad
documents, without labels; a document's posterior probability of being good
then follows from its votes.

Spark counts the vote patterns. There are at most 3 ** len(RULES) of them,
whatever the corpus, so the estimation itself runs on a table of bounded size,
and its outcome is a short sum of weights that Spark evaluates per row. The
texts are never shuffled.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundmart.llm.common import column, raw_bytes, shingle_hashes, with_columns, word_hashes

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\v\f\r"

MEASURES = (
    "n_words",  # runs of anything but ASCII white space
    "word_chars",  # code points in words
    "n_symbols",
    "n_dup_lines",  # lines with a word that equal an earlier line
    "n_repeat_words",  # words in three-word windows found twice or more in the text
    "n_lines",  # lines with a word
    "n_distinct",  # distinct words
    "n_letters",  # letters and digits
    "n_upper",  # ASCII capitals
    "n_shouts",  # exclamation and question marks
)

# name, numerator, denominator, least value that is good, most that is good, least and most that are not bad.
RULES = (
    ("symbols", "n_symbols", "n_words", 0.0, 0.05, 0.0, 0.2),
    ("letters", "n_letters", "word_chars", 0.93, 1.0, 0.88, 1.0),
    ("capitals", "n_upper", "n_letters", 0.0, 0.15, 0.0, 0.3),
    ("shouts", "n_shouts", "n_words", 0.0, 0.05, 0.0, 0.2),
    ("repeats", "n_repeat_words", "n_words", 0.0, 0.15, 0.0, 0.3),
    ("variety", "n_distinct", "n_words", 0.2, 1.0, 0.1, 1.0),
    ("lines", "n_dup_lines", "n_lines", 0.0, 0.2, 0.0, 0.5),
    ("word_length", "word_chars", "n_words", 3.0, 10.0, 2.0, 15.0),
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def _measure(texts: pa.Array) -> pa.Array:
    rows = np.zeros((len(texts), len(MEASURES)), np.int64)
    for row, text in zip(rows, raw_bytes(texts), strict=True):
        words = text.split()
        if not words:
            continue
        lines = [x for x in text.split(b"\n") if x.strip()]
        count = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        windows = shingle_hashes(word_hashes(words), 3)
        _, which, often = np.unique(windows, return_inverse=True, return_counts=True)
        repeated = np.zeros(len(words), bool)
        at = np.flatnonzero(often[which] > 1)
        for i in range(3):
            repeated[at + i] = True
        upper = count[65:91].sum()
        row[:] = (
            len(words),
            len(text) - count[128:192].sum() - count[list(WHITE_SPACE)].sum(),
            count[list(SYMBOLS)].sum(),
            len(lines) - len(set(lines)),
            repeated.sum(),
            len(lines),
            len(set(words)),
            upper + count[97:123].sum() + count[48:58].sum() + count[192:].sum(),
            upper,
            count[33] + count[63],
        )
    return pa.StructArray.from_arrays([pa.array(c) for c in rows.T], list(MEASURES))


def measures(text: Column) -> Column:
    """Struct of the MEASURES of a whole text; a text that is null or has no word counts 0 in all."""
    # Marked non-deterministic so that a later filter does not make Spark measure each text twice.
    measure = F.arrow_udf(_measure, ", ".join(f"{m} long" for m in MEASURES)).asNondeterministic()
    return measure(text)


def _vote(m: Column, rule: tuple) -> Column:
    """2 for good, 0 for bad, 1 for no vote."""
    _, top, base, good_from, good_to, from_, to = rule
    share = F.try_divide(m[top], m[base])
    vote = F.when(share.isNull(), 1).when((share < from_) | (share > to), 0)
    return vote.when((share >= good_from) & (share <= good_to), 2).otherwise(1)


def fit(patterns: np.ndarray, counts: np.ndarray, tolerance: float = 1e-6) -> tuple[float, np.ndarray]:
    """Log-odds of a good document, and what each vote of each rule adds to them.

    ``patterns`` holds a row of votes (0, 1 or 2) for each pattern, ``counts``
    how many documents have it. Two classes with independent votes are fitted;
    the start, where any bad vote makes a bad document likely, ties the
    classes to their meaning. Without documents all weights are 0.
    """
    rules = patterns.shape[1]
    if not counts.sum():
        return 0.0, np.zeros((rules, 3))
    good = np.where((patterns == 0).any(axis=1), 0.1, 0.95)
    while True:
        share = np.stack([counts * (1 - good), counts * good])
        # One imagined vote of each kind per rule and class keeps unseen votes possible.
        votes = np.stack([[np.bincount(patterns[:, j], w, 3) + 1 for j in range(rules)] for w in share])
        rate = np.log(votes / votes.sum(axis=2, keepdims=True))
        weight = rate[1] - rate[0]
        prior = float(np.log(share[1].sum() + 1) - np.log(share[0].sum() + 1))
        new = 1 / (1 + np.exp(-np.clip(prior + weight[np.arange(rules), patterns].sum(axis=1), -500, 500)))
        if np.abs(new - good).max() < tolerance:
            return prior, weight
        good = new


def _scored(docs: DataFrame, text_col: str, threshold: float) -> DataFrame:
    """(row, m, quality, failed, kept): the input row with its measures and verdict."""
    m = F.col("m")
    votes = [_vote(m, r) for r in RULES]
    seen = docs.select(measures(column(text_col)).alias("m")).groupBy(*[v.alias(r[0]) for v, r in zip(votes, RULES, strict=True)]).count()
    table = np.array(seen.collect(), np.int64).reshape(-1, len(RULES) + 1)
    prior, weight = fit(table[:, :-1], table[:, -1])

    def added(vote: Column, w: np.ndarray) -> Column:
        return F.when(vote == 0, float(w[0])).when(vote == 1, float(w[1])).otherwise(float(w[2]))

    odds = reduce(lambda a, b: a + b, (added(v, w) for v, w in zip(votes, weight, strict=True)), F.lit(prior))
    scored = docs.select(F.struct(*[column(c) for c in docs.columns]).alias("row"), measures(column(text_col)).alias("m"))
    failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])
    scored = scored.withColumn("quality", 1 / (1 + F.exp(-odds))).withColumn("failed", failed)
    return scored.withColumn("kept", ~F.col("failed") & (F.col("quality") >= threshold))


def score_quality(docs: DataFrame, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """Add measures, base_failed, quality (posterior probability of a good document) and kept.

    base_failed marks texts of under 50 words and those with more than half of
    their words in repeated windows; they are never kept. Null and empty texts
    have no words and fail. Repeated rows each count and get equal results. An
    empty table stays empty. Columns of the same names are replaced.
    """
    new = {name: F.col("m")[name] for name in MEASURES}
    return with_columns(_scored(docs, text_col, threshold), **new, base_failed=F.col("failed"), quality=F.col("quality"), kept=F.col("kept"))


def drop_poor(docs: DataFrame, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """Only the rows that :func:`score_quality` keeps, with their own columns."""
    return with_columns(_scored(docs, text_col, threshold).where("kept"))
