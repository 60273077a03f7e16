"""Spelling variants against a comparison of all words."""

import re
from collections import Counter

import numpy as np
import pytest

from shelfcast.llm import spelling_variants as variants


def distance_one(a, b):
    """Plain edit distance, whether it is one."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1] == 1


def expected(texts):
    words = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in
                    re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in words.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in words if distance_one(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 5 * words[w] else None
    out = set()
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, words[w], len(near[w]), words.get(form[w])))
    return out


@pytest.mark.parametrize("block", [variants.BLOCK_WORDS, 7])
def test_variants_equal_a_comparison_of_all_words(spark, monkeypatch, block):
    """Made-up words of few letters, so that many are one edit apart, with counts up to 700."""
    monkeypatch.setattr(variants, "BLOCK_WORDS", block)
    rng = np.random.default_rng(5)
    words = ["".join(rng.choice(list("abezÀéß"), rng.integers(5, 8))) for _ in range(250)]
    words += ["kitchen", "kitchens", "kitchxns"]
    counts = [int(5 ** rng.uniform(0, 4)) for _ in words[:-3]] + [700, 100, 6]
    texts = [f"{w} 7{w.upper() if w.isascii() else w}-" * (n // 2) + w * (n % 2) for w, n in zip(words, counts)]
    texts += [None, "", "short", "日本語テキストです" * 9]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int").repartition(3)
    got = {tuple(r) for r in variants.spelling_variants(docs).select(
        "word", "form", "root", "n", "n_near", "form_n").collect()}
    assert got == expected(texts)
    assert any(r[1] != r[2] and r[1] for r in got)


def test_no_words(spark):
    assert variants.spelling_variants(spark.createDataFrame([(None,), ("one",)], "text string")).count() == 0
