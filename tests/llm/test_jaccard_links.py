"""Jaccard components against a comparison of all documents."""

import numpy as np
import pytest

from shelfcast.llm import jaccard_links, text_classes


def shingle_set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def expected(texts):
    sets, root = [shingle_set(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if root[i] != root[j] and a and sets[j] and 100 * len(a & sets[j]) >= 90 * len(a | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return {(i, len(s), root[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("block", [text_classes.BLOCK_BYTES, 3_000])
def test_components_equal_a_comparison_of_all_documents(spark, monkeypatch, block):
    """Made-up texts: groups of copies with words replaced, added and cut at the ends."""
    monkeypatch.setattr(text_classes, "BLOCK_BYTES", block)
    rng = np.random.default_rng(2)
    texts = [None, "", " \n", "one", "ONE", "one two", "é É", "É é"]
    for size in (4, 12, 30, 31, 80, 200, 900):
        base = [f"w{x}" for x in rng.integers(0, 500, size)]
        for i in range(16):
            copy = list(base)
            for place in rng.integers(0, size, rng.integers(0, 2 + size // 25)):
                copy[place] = f"x{i}"
            texts.append(" ".join(copy[:size - rng.integers(0, 1 + size // 9)]))
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, root int")
    got = {tuple(r) for r in jaccard_links.jaccard_components(docs.repartition(3)).collect()}
    assert got == expected(texts)
    assert 20 < len({r[2] for r in got}) < 110


def test_rows_without_id_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c"), (5, "A b c"), (5, "other"), (None, None)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0)
                 for r in jaccard_links.jaccard_components(docs).collect())
    assert got == [(0, 0, 0), (0, 1, 5), (5, 1, 5), (5, 1, 5)]
    assert jaccard_links.jaccard_components(docs.limit(0)).count() == 0


def test_blocks_screened_together_keep_every_possible_link():
    """Made-up shingles: blocks of one to 90 sets, some of them near copies, in a few classes."""
    rng = np.random.default_rng(4)
    sets, ends = [], [0]
    for n in (1, 2, 2, 5, 5, 30, 90):
        base = rng.integers(0, 1 << 63, (4, 150)).astype(np.uint64)
        for _ in range(n):
            copy = base[rng.integers(4)][:rng.integers(120, 150)].copy()
            copy[:rng.integers(0, 12)] = rng.integers(0, 1 << 63)
            sets.append(np.unique(copy))
        ends.append(len(sets))
    roots, ends = rng.integers(0, 5, len(sets)), np.array(ends)
    keep = jaccard_links.may_link_across([jaccard_links.bit_sketch(s).tobytes() for s in sets], roots, ends)
    needed = [any(jaccard_links.linked(sets[i], sets[j]) and roots[i] != roots[j] for j in range(a, b))
              for a, b in zip(ends, ends[1:]) for i in range(a, b)]
    assert keep[needed].all() and 10 < keep.sum() < len(sets)
