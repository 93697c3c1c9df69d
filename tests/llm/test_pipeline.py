"""The corpus pipeline over small made-up tables with odd rows."""

import random

import pytest

import corpus_pipeline


@pytest.mark.parametrize("empty", [False, True])
def test_pipeline_judges_each_row_by_its_own_text(spark, scratch, empty):
    rng = random.Random(2)
    syllable = lambda: rng.choice(["ka", "lo", "mi", "ru", "te", "na", "so", "pi"])
    good = [" ".join("".join(syllable() for _ in range(rng.randint(1, 4))) for _ in range(60)) for _ in range(300)]
    bad = [" ".join(f"$$ JUNK!! {rng.randint(0, 999)}%" for _ in range(20)) for _ in range(300)]
    leak = " ".join(a + b for a in ("kalo", "miru", "tena", "sopi") for b in ("ka", "mi", "te", "so", "lo"))
    docs = [(i, t, f"s{i % 3}") for i, t in enumerate(good + bad)]
    labels = [(i, int(i < 300), 0) for i in range(600)]
    odd = [(None, good[0] + " kalo", "s1"), (None, f"{good[1]} {leak}", None), (5, good[2], "s2"), (5, good[2], "s2"), (900, None, None), (901, "", "s0")]
    tables = {
        "documents": (docs + odd, "doc_id long, text string, source string"), "labels": (labels, "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, leak)], "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame([] if empty else rows, schema).write.parquet(f"{scratch}/{name}.parquet")
    texts = [r["text"] for r in corpus_pipeline.run(spark, scratch).where("copy = 0").collect()]
    assert len(texts) == len(set(texts)) and not any(leak in t or "JUNK" in t for t in texts)
    assert empty or sum(t in good for t in texts) > 250
    assert not empty or not texts
