"""Many copies of one text do not crowd the others out of a language's sample."""

import numpy as np
from pyspark.sql import functions as F

from shelfcast.llm import language


def test_copies_count_once_in_the_sample(spark, monkeypatch):
    monkeypatch.setattr(language, "SAMPLE_PER_LANGUAGE", 20)
    words, rng = {"xx": "the and with from that", "yy": "der und mit von dass"}, np.random.default_rng(0)
    rows = [(i, " ".join(rng.choice(words[g].split(), 12)), g) for i, g in enumerate(sorted(words) * 40)]
    # The copied text is the one of many that comes first in the order of the sample.
    first = spark.range(5000).select(F.concat(F.lit("qqqq "), "id").alias("text")).orderBy(F.xxhash64("text")).first()
    labelled = spark.createDataFrame(rows + [(100 + i, first.text, "xx") for i in range(30)],
                                     "doc_id long, text string, lang string")
    docs = spark.createDataFrame(rows, labelled.schema)
    got = language.identify_languages(docs, labelled).join(docs, "doc_id")
    assert got.where("lang = lang_pred").count() == len(rows)
