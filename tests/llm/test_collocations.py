"""Collocations against a plain count of all phrases. The texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from fundmart.llm import collocations
from fundmart.llm.collocations import merged, mine_collocations

NAMES = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def counted(rows: list[tuple[str | None, str | None]], threshold: int, kept: int) -> list[tuple]:
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 6):
                for i in range(len(words) - size + 1):
                    counts[lang or "und", tuple(words[i : i + size])] += 1
    phrases = {p: a for p, a in counts.items() if len(p[1]) > 1 and a >= threshold}
    covered = set()
    for (lang, words), a in phrases.items():
        for i in range(len(words)):
            for j in range(i + 2, len(words) + 1):
                if j - i < len(words) and a >= counts[lang, words[i:j]]:
                    covered.add((lang, words[i:j]))
    best: dict[str, list] = {}
    for (lang, words), a in phrases.items():
        if (lang, words) not in covered:
            cuts = [(1000 * a * totals[lang] // (counts[lang, words[:k]] * counts[lang, words[k:]]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            row = (-score, -a, " ".join(words).encode(), counts[lang, words[:k]], counts[lang, words[k:]])
            best.setdefault(lang, []).append(row)
    return sorted(
        (lang, rank, p.decode(), -a, left, right, totals[lang], -s)
        for lang, rows in best.items()
        for rank, (s, a, p, left, right) in enumerate(sorted(rows)[:kept], 1)
    )


def test_phrases_equal_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(collocations, "PART_BYTES", 2000)
    draw = random.Random(5)
    vocabulary = ["New", "york", "the", "Big", "apple", "é", "ß", "in", "of", "x" * 60, *[f"w{i}" for i in range(300)]]
    phrases = ["new york city", "The big\tapple", "a b c d e f", "tie one", "tie  two"]
    rows: list[tuple[str | None, str | None]] = [(None, None), ("en", ""), ("en", " \n.,"), ("en", "w1 " * 3000), ("en", "w1 " * 3000)]
    for _ in range(400):
        words = [draw.choice(phrases) if draw.random() < 0.2 else draw.choice(vocabulary) for _ in range(draw.randint(1, 40))]
        rows.append((draw.choice(["en", "de", None]), "".join(w + draw.choice([" ", " ", " ", "  ", ". ", "\n"]) for w in words)))
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "lang string, text string, phrase string, `a.b` int").repartition(5)
    found = [tuple(r[c] for c in NAMES) for r in mine_collocations(docs, threshold=12, kept=25).collect()]
    assert sorted(found) == counted(rows, 12, 25)
    assert mine_collocations(docs.limit(0)).count() == 0


def test_summaries_keep_every_frequent_key():
    draw = np.random.default_rng(2)
    parts = [np.append(draw.integers(0, 5000, 4000), np.repeat([9001, 9002], 30)).astype(np.uint32) for _ in range(20)]
    threshold, mass = 500, sum(map(len, parts))
    keys, counts, lost = np.zeros(0, np.uint32), np.zeros(0, np.int64), 0
    for part in parts:
        both = np.concatenate([keys, part]), np.concatenate([counts, np.ones(len(part), np.int64)])
        keys, counts, loss = merged(*both, capacity=mass // threshold + 1)
        lost += loss
    assert lost < threshold and len(keys) <= mass // threshold + 1
    assert {9001, 9002} <= set(keys[counts + lost >= threshold].tolist())
