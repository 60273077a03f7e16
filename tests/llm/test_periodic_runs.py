"""Periodic runs against a plain search over all periods."""

import hashlib

import numpy as np
import pytest

from shelfcast.llm import periodic_runs


def plain_runs(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            k = i
            while k + q < len(words) and words[k] == words[k + q]:
                k += 1
            if k + q - i >= max(6, 4 * q):
                found.setdefault((i, k + q - i), q)
            i = k + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def collapsed(words, runs):
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts():
    rng, texts = np.random.default_rng(3), []
    for i in range(300):
        words = rng.choice(list("abcdefgh")[:2 + i % 7], rng.integers(1, 60)).tolist()
        for _ in range(i % 4):
            unit = rng.choice(list("abcxyz"), rng.integers(1, 12)).tolist()
            words += (unit * 9)[:rng.integers(len(unit), 8 * len(unit) + 1)] + ["q"] * (i % 3)
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("tile", [periodic_runs.TILE_WORDS, 8])
def test_runs_and_collapsed_texts_equal_a_plain_search(spark, monkeypatch, tile):
    monkeypatch.setattr(periodic_runs, "TILE_WORDS", tile)
    texts = made_up_texts() + ["x " * 30_000, " ".join(map(str, range(900))) * 7 + " end"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    for r in periodic_runs.collapse_periodic_runs(docs).collect():
        words = texts[r.doc_id].split()
        runs = [tuple(x) for x in r.runs]
        assert runs == (plain_runs(words) if len(words) < 9000 else [(0, 30_000, 1)])
        assert r.text == collapsed(words, runs)


def test_odd_rows(spark):
    """Made-up rows: no text, blanks, repeated rows, no id, clashing column names."""
    rows = [(1, None, 1), (2, " \t\n", 1), (3, "a b " * 4, 2), (3, "a b " * 4, 2), (None, "é é " * 6, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = sorted((r.doc_id or 0, r.n_runs, r.start, r.length, r.period, r.exponent_milli, r.collapsed_sha256)
                 for r in periodic_runs.run_digests(docs).collect())
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got == [(0, 1, 0, 6, 1, 6000, sha("é é")), (1, 0, None, None, None, None, sha("")),
                   (2, 0, None, None, None, None, sha("")), (3, 1, 0, 8, 2, 4000, sha("a b")),
                   (3, 1, 0, 8, 2, 4000, sha("a b"))]
    assert periodic_runs.run_digests(docs.limit(0)).count() == 0
