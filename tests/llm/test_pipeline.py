"""All pipeline stages on made-up documents."""

import os
import random

import corpus_pipeline

WORDS = "amber basin cedar delta ember fjord grove haven islet joker knoll ledge".split()


def lines(rng, n=12):
    return [" ".join(rng.choice(WORDS) + str(rng.randrange(90)) for _ in range(14)) for _ in range(n)]


def test_copies_leave_one_document_and_no_empty_text_reaches_the_mix(spark, scratch):
    rng = random.Random(6)
    original, item = lines(rng), " ".join(lines(rng, 2))
    rewrapped = " ".join(original)  # no line in common with the original
    texts = {1: "\n".join(original), 2: "\n".join(original), 3: "\n".join(original[::-1]), 4: None, 5: " \n", 6: "12 34",
             7: "\n".join([*lines(rng), item]), 8: rewrapped}
    texts |= {i: "\n".join(lines(rng)) for i in range(10, 60)}
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))

    mixed = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in mixed} == {1, *range(10, 60)}
    assert all(r.text.strip() for r in mixed)
