"""Spelling variants: frequent words, their neighbours at one edit, and the form they stand for.

Every word becomes a vector that counts its letters by letter group.  The vectors form a trie,
one level per group.  One edit adds a letter, removes one, or does both, so a search goes down
the trie depth first with a budget of one surplus and one missing letter, and compares the
words only at the leaves that it reaches.

The trie is cut below its first levels: every subtree is searched by a task of its own, with the
words that can reach it.  Large subtrees are dealt into blocks, and their visitors see every block.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.common import written

LEAST_LETTERS = 6
LEAST_COUNT = 5
#: A word stands for a neighbour that is this many times as frequent.
DOMINANCE = 5
#: Levels of the trie; letters that stand in none, such as accented ones, share a last level.
LETTER_GROUPS = ("e", "a", "i", "o", "n", "r", "s", "t", "l", "u", "d", "c", "mp", "gh", "bfy", "kvw", "jqxz")
#: Levels above the cut.
TOP_LEVELS = 3
BLOCK_WORDS = 20_000
#: Distinct words that a task holds before it passes their counts on.
HELD_WORDS = 300_000
_LEVEL = {c: i for i, group in enumerate(LETTER_GROUPS) for c in group}
# Letters of Latin-1 in lower-cased Latin-1 bytes; only A to Z have been lower-cased.
_WORDS = re.compile(rb"[a-z\xC0-\xFF]{%d,}" % LEAST_LETTERS)


def letter_vector(word: str) -> tuple[int, ...]:
    counts = [0] * (len(LETTER_GROUPS) + 1)
    for c in word:
        counts[_LEVEL.get(c, -1)] += 1
    return tuple(counts)


def one_edit(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter makes ``a`` from ``b``."""
    if len(a) < len(b):
        a, b = b, a
    if a == b or len(a) - len(b) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(b))
    return a[i + 1:] == b[i + (len(a) == len(b)):]


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def counted():
        return pd.DataFrame({"word": [w.decode("latin-1") for w in held], "n": list(held.values())})
    held: Counter[bytes] = Counter()
    for pdf in batches:
        for text in pdf["text"]:
            held.update(_WORDS.findall(text.encode("latin-1", "replace").lower()))
            if len(held) > HELD_WORDS:
                yield counted()
                held.clear()
    if held:
        yield counted()


def frequent_words(docs: DataFrame) -> DataFrame:
    """``word, n`` for every word of at least six letters that occurs five times or more."""
    return (docs.where("text is not null").select("text").mapInPandas(_count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT))


def _visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every word with the subtrees that it can reach: its own and, as each pair of words needs
    one meeting only, those behind it."""
    steps = [s for s in product((-1, 0, 1), repeat=TOP_LEVELS) if s.count(1) <= 1 and s.count(-1) <= 1]
    for pdf in batches:
        rows = []
        for word, n in zip(pdf["word"], pdf["n"]):
            own = letter_vector(word)[:TOP_LEVELS]
            rows += [(",".join(map(str, there)), word, n, there == own) for s in steps
                     if min(there := tuple(x + y for x, y in zip(own, s))) >= 0 and there >= own]
        yield pd.DataFrame(rows, columns=["subtree", "word", "n", "own"])


def _leaves(stored: np.ndarray, sought: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """Ranges of equal rows of ``stored`` (sorted), and the rows of ``sought`` that reach them."""
    everyone = np.arange(len(sought))
    stack = [(0, len(stored), 0, everyone, np.zeros(len(sought), int), np.zeros(len(sought), int))]
    while stack:
        low, high, level, who, surplus, missing = stack.pop()
        if np.array_equal(stored[low], stored[high - 1]):
            change = stored[low, level:] - sought[who, level:]
            within = ((surplus + np.maximum(change, 0).sum(axis=1) <= 1)
                      & (missing + np.maximum(-change, 0).sum(axis=1) <= 1))
            if within.any():
                yield low, high, who[within]
            continue
        column = stored[low:high, level]
        cuts = [low, *(low + 1 + np.flatnonzero(column[1:] != column[:-1])), high]
        for first, end in zip(cuts, cuts[1:]):
            change = stored[first, level] - sought[who, level]
            more, less = surplus + np.maximum(change, 0), missing + np.maximum(-change, 0)
            within = (more <= 1) & (less <= 1)
            if within.any():
                stack.append((first, end, level + 1, who[within], more[within], less[within]))


def _search(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.assign(vector=[letter_vector(w) for w in pdf["word"]])
    own = pdf[pdf["own"] & pdf["stored"]].sort_values("vector")
    rows = []
    if len(own):
        words, counts = own["word"].tolist(), own["n"].tolist()
        seekers, n, at_home = pdf["word"].tolist(), pdf["n"].tolist(), pdf["own"].tolist()
        # One edit leaves the first or the last letters of a word as they are.
        half = LEAST_LETTERS // 2
        heads, tails = [w[:half] for w in words], [w[-half:] for w in words]
        for low, high, who in _leaves(np.array(own["vector"].tolist()), np.array(pdf["vector"].tolist())):
            for i in who.tolist():
                word, first, last = seekers[i], seekers[i][:half], seekers[i][-half:]
                rows += [(word, n[i], words[j], counts[j]) for j in range(low, high)
                         if (heads[j] == first or tails[j] == last) and (not at_home[i] or word < words[j])
                         and one_edit(word, words[j])]
    return pd.DataFrame(rows, columns=["word", "n", "near", "near_n"])


def neighbours(words: DataFrame) -> DataFrame:
    """``word, n, near, near_n`` for every two words of ``word, n`` at one edit, both ways."""
    visits = words.mapInPandas(_visits, "subtree string, word string, n long, own boolean")
    more = (visits.where("own").groupBy("subtree").agg((F.count("*") / BLOCK_WORDS).cast("int").alias("more")))
    home = F.pmod(F.xxhash64("word"), F.col("more") + 1).cast("int")
    blocks = (visits.join(more, "subtree").withColumn("home", home)
              .withColumn("block", F.explode(F.sequence(F.lit(0), "more")))
              .withColumn("stored", F.col("own") & (F.col("home") == F.col("block"))))
    pairs = written(blocks.groupBy("subtree", "block").applyInPandas(
        _search, "word string, n long, near string, near_n long"), "near-words")
    return pairs.union(pairs.select("near", "near_n", "word", "n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` for every ``word, form``: the last word on its chain of forms.  Every pass
    doubles the length of the chains that have been followed."""
    links = written(forms.toDF("word", "root"), "forms")
    while True:
        further = links.toDF("root", "next")
        if links.join(further, "root", "left_semi").isEmpty():
            return links
        links = written(links.join(further, "root", "left")
                        .select("word", F.coalesce("next", "root").alias("root")), "forms")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every frequent word of ``docs``.

    A word is a run of Latin letters (A to Z in either case, and U+00C0 to U+00FF).  ``n_near``
    counts the words at one edit.  ``form`` is the most frequent of them, ties going to the
    least, if it is at least five times as frequent as the word, and else null.  ``root`` is the
    last word on the chain of forms, which is the word itself if it has no form.

    Null and empty texts have no words, repeated rows count each, an empty table gives an empty
    result, and further columns are ignored.
    """
    words = written(frequent_words(docs), "words")
    best = neighbours(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    known = words.join(best, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                                    F.col("best.near").alias("near"), (-F.col("best.order")).alias("form_n"))
    stands = F.col("form_n") >= DOMINANCE * F.col("n")
    known = written(known.select("word", F.when(stands, F.col("near")).alias("form"), "n", "n_near",
                                 F.when(stands, F.col("form_n")).alias("form_n")), "word-forms")
    roots = last_forms(known.where("form is not null").select("word", "form"))
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
