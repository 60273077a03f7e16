"""Benchmark questions are found with other names and numbers, also where a name opens a sentence."""

import numpy as np

from shelfcast.llm import decontamination

# Made-up questions.
LONG = ("{0} buys {1} eggs. {0} breaks {2} of them. {0} sells the rest for {3} dollars each. "
        "How much does {0} earn?")
SHORT = "{0} has {1} red pens and loses {2} at school."


def test_changed_sentence_openers_are_found(spark):
    docs = spark.createDataFrame([
        (1, LONG.format("Ann", 15, 4, 3)), (2, "Homework: " + SHORT.format("Leo", 9, 3)),
        (3, LONG.format("Tom", 12, 3, 2)), (4, "Paris is the capital city of France."),
        (5, LONG.format("Ann", 15, 4, 3).replace("Ann breaks", "Bob breaks").replace("Ann sells", "Eve sells")),
    ], "doc_id long, text string")
    bench = spark.createDataFrame([(7, LONG.format("Tom", 12, 3, 2)), (8, SHORT.format("Mia", 5, 2)),
                                   (9, "What is the capital city of Spain?")], "item_id long, text string")
    found = decontamination.contaminated_documents(docs, bench).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 7), (2, 8), (3, 7)]


def test_copied_items_without_a_template_are_found(spark):
    """Made-up items of numbers, names or very few words."""
    items = ["12 + 7 - 3 = 16 and 5 * 4 = 20 but 9 - 1 = 8", "Oslo Rome Paris Anna Bern Peter Lima Quito Cairo",
             "Who wrote Hamlet?"]
    docs = [f"some words before {i} and some after" for i in items]
    docs += ["he asked who wrote hamlet and left", "13 + 7 - 3 = 17 and 5 * 4 = 20 but 9 - 1 = 8", "  \n"]
    found = decontamination.contaminated_documents(
        spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"),
        spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 0), (1, 1), (2, 2)]


def test_passages_of_long_items_are_found_at_every_place(spark):
    rng = np.random.default_rng(1)
    words = ["".join(rng.choice(list("abcdefgh"), 6)) for _ in range(400)]
    item = words[:40]
    docs = {(start, size): " ".join(words[50 + start:80] + item[start:start + size] + words[100:120])
            for start in range(0, 28, 3) for size in (12, 13)}
    match = decontamination._matcher([(7, " ".join(item))])
    assert [size for (_, size), text in docs.items() if match([text])] == [13] * 10
    together = match(list(docs.values()))
    assert [(at, n) for at, _, n in together] == [(i, 13) for i, (_, size) in enumerate(docs) if size == 13]
