"""National phone and identity numbers are redacted where words or formats show them; plain figures stay."""

from shelfcast.llm import personal_data


def test_numbers_with_a_cue_go_and_plain_figures_stay(spark):
    # Made-up numbers.
    texts = {"Call me at 555-123-4567. 12 eggs": "Call me at <number>. 12 eggs", "SSN: 123-45-6789": "SSN: <number>",
             "order number 555-123-4567": None, "version 10.20.3000.1": None, "a price of 1 250 000 dollars": None,
             "contact us on 2024-05-17": None, "about 12 500 000 people": None}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in personal_data.redact(docs).collect()}
    assert got == {i: clean or text for i, (text, clean) in enumerate(texts.items())}


def test_formats_learned_from_cues_are_found_without_one(spark):
    # Made-up numbers.
    rows = [f"phone {200 + i}-{300 + i}-{4000 + i} and order {10_000_000 + i}" for i in range(200)]
    rows += ["reach Ann: 555-123-4567", "seen 12345678 times"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = [r.text for r in personal_data.redact(docs).where("doc_id >= 200").orderBy("doc_id").collect()]
    assert got == ["reach Ann: <number>", "seen 12345678 times"]


def test_every_settled_span_counts(spark):
    """Made-up figures: 24,000 orders, and one phone number among them."""
    docs = spark.range(24_000).selectExpr("concat('order ', 1000000 + id) as text").union(
        spark.createDataFrame([("phone 030 1234567",)], "text string"))
    found = personal_data.span_formats(docs).groupBy("label").sum("n").collect()
    assert {r[0]: r[1] for r in found} == {0.0: 24_000, 1.0: 1}
