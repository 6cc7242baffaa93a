"""Periodic runs against a plain search that shifts each text by every period."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopledger.llm import periodic_runs, queries

from .conftest import TEXTS


def plain_runs(words):
    """(start, length, period) of every run, by walking the text once per period."""
    found = {}
    for p in range(1, len(words) // 4 + 1):
        i = 0
        while i + p < len(words):
            start = i
            while i + p < len(words) and words[i] == words[i + p]:
                i += 1
            if i > start and i + p - start >= max(6, 4 * p):
                found.setdefault((start, i + p), p)
            i += i == start
    return sorted((s, e - s, p) for (s, e), p in found.items())


def collapsed(words, runs):
    dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def split(text):
    for blank in "\t\n\x0b\x0c\r":
        text = (text or "").replace(blank, " ")
    return [w for w in text.split(" ") if w]


def repetitive_texts(n):
    """Made-up texts over few words, some with stretches that repeat."""
    pick = random.Random(3)
    for _ in range(n):
        words = [str(pick.randrange(pick.choice([1, 2, 2, 3, 5]))) for _ in range(pick.choice([0, 1, 5, 6, 7, 20, 60, 200]))]
        for _ in range(pick.randrange(3) if len(words) > 8 else 0):
            at = pick.randrange(len(words))
            part = words[at : at + pick.randint(1, max(1, (len(words) - at) // 4))]
            times = pick.randint(1, 8)
            words[at : at + len(part) * times] = (part * times)[: len(words) - at]
        yield " ".join(words)


@pytest.mark.parametrize("places_at_once", [1 << 20, 7])
def test_runs_match_a_plain_search(monkeypatch, places_at_once):
    monkeypatch.setattr(periodic_runs, "PLACES_AT_ONCE", places_at_once)
    texts = list(repetitive_texts(300 if places_at_once > 7 else 60))
    for some in (texts, [], [""], ["", "a " * 50, ""]):
        n_words, runs, kept = periodic_runs._kernel([t.encode() for t in some])
        for text, n, found, rest in zip(some, n_words.to_pylist(), runs.to_pylist(), kept.to_pylist(), strict=True):
            wanted = plain_runs(split(text))
            assert (n, [tuple(r.values()) for r in found]) == (len(split(text)), wanted)
            assert rest == collapsed(split(text), wanted)


def test_grammar_extensions_match_plain_comparison():
    pick = np.random.default_rng(4)
    for size in (2, 30, 500):
        words = np.concatenate([[0], np.tile(pick.integers(1, 4, size // 3 + 1), 3), pick.integers(1, 3, size), [0]])
        i, j = np.sort(pick.integers(1, len(words) - 1, (2, 300)), axis=0)
        i, j = i[i < j], j[i < j]
        levels = periodic_runs.grammar(words)
        for step in (1, -1):
            for a, b, n in zip(i, j, periodic_runs.equal_words(levels, i, j, step)):
                if step > 0:
                    stop = next(k for k in range(len(words)) if b + k == len(words) - 1 or words[a + k] != words[b + k])
                else:
                    stop = next(k for k in range(len(words)) if a == k or words[a - k] != words[b - k])
                assert n == stop


def test_digests_of_odd_and_long_texts(spark, odd_texts):
    long = "word " * 3 + "and so on " * 100_000 + "x " * 100_000
    rows = odd_texts.unionByName(spark.createDataFrame([(100, long, "", 0.0)], odd_texts.schema)).withColumn("repeats", F.lit(1))
    kept = periodic_runs.add_runs(rows, "repeats_")
    assert kept.columns == [*rows.columns, "repeats_"]
    found = {r.doc_id: r for r in queries.repeated_stretches(rows).collect()}
    for i, text in enumerate(TEXTS):
        words, r = split(text), found[i]
        runs = plain_runs(words)
        assert r.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
        assert r.collapsed_sha256 == hashlib.sha256(collapsed(words, runs).encode()).hexdigest()
        best = max(runs, key=lambda x: (x[1] / x[2], -x[0], -x[2]), default=(None, None, None))
        assert (r.n_runs, r.start, r.length, r.period) == (len(runs), *best)
        assert r.exponent_milli == (1000 * best[1] // best[2] if runs else None)
    assert tuple(found[100])[1:6] == (2, 3, 300_000, 3, 100_000_000)
    assert found[100].collapsed_sha256 == hashlib.sha256(b"word word word and so on x").hexdigest()
    assert queries.repeated_stretches(rows.limit(0)).count() == 0
