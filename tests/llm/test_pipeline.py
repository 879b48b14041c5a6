"""The whole pipeline on small made-up tables."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, COPIES string"


def _tables(spark, folder, texts, items):
    rows = [(k, text, "en" if k % 3 else None, f"s{k % 2}" if k % 5 else None, len(text or ""), "old") for k, text in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_takes_effect_and_clean_texts_stay(spark, scratch):
    dice = random.Random(1)
    prose = lambda n: " ".join("".join(dice.choices("etaoinshrd", k=dice.randint(2, 7))) for _ in range(n))
    clean = [prose(80) for _ in range(30)]
    passage, item = prose(60), prose(12)
    near = clean[0].split()
    near[40] = "other"
    texts = [*clean, None, "", "+++ --- 123", "жук " * 30, clean[1], " ".join(near), f"{prose(30)} {item}", f"{prose(40)}\n{passage}", f"{passage}\n{prose(40)}"]
    _tables(spark, scratch, texts, [(1, item), (2, None)])
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    stay = {*range(30), 37, 38}
    # The mix may take a document not at all, but never one that an earlier stage dropped.
    assert set(found) <= stay and len(found) > len(stay) / 2
    assert all(r.COPIES == "old" and 1 <= r.copies_ <= 3 and r.lang == "en" for r in found.values())
    assert all(r.text == texts[k] for k, r in found.items() if k < 30)
    assert 38 not in found or passage not in found[38].text


def test_empty_tables_and_repeated_rows(spark, scratch):
    _tables(spark, f"{scratch}/none", [], [])
    assert corpus_pipeline.run(spark, f"{scratch}/none").count() == 0
    text = "one two three four five six " * 3
    _tables(spark, f"{scratch}/odd", [text, None, text, text], [])
    assert {r.doc_id for r in corpus_pipeline.run(spark, f"{scratch}/odd").collect()} <= {0}
