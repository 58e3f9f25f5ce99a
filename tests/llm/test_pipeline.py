"""The corpus pipeline from documents to packed sequences, on a small table built here."""

from __future__ import annotations

import random

import corpus_pipeline

WORDS = "river stone cloud market window garden letter engine bridge planet number silver forest history music".split()


def test_stages_take_effect_and_keep_clean_documents(spark, tmp_path):
    """All texts, insults and keys are made up for the test."""
    rng = random.Random(8)
    text = lambda n: " ".join(rng.choice(WORDS) + str(rng.randrange(90)) for _ in range(n))
    texts = {i: text(80) for i in range(60)}
    toxic = {i: f"{text(20)} you pathetic idiot {text(20)} worthless scum" for i in range(100, 130)}
    address = "https://example.org/2023/05/how-to-grow-tomatoes-quickly-in-pots"
    texts |= toxic | {200: texts[3], 201: f"{address} password = hunter22 {text(40)}", 202: f"{text(40)} {texts[5]}", 203: None, 204: ""}
    rows = [(i, t, "web", "en", len(t or "")) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.createDataFrame([(i, int(i in toxic)) for i in texts], "doc_id long, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))

    kept, current = {}, docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        current = stage(spark, current, str(tmp_path)).checkpoint()
        assert current.columns == docs.columns
        kept[name] = {r["doc_id"]: r["text"] for r in current.collect()}
    assert set(texts) - set(kept["toxicity"]) == set(toxic)
    assert len({3, 200} & set(kept["near_duplicates"])) == 1 and set(range(60)) - {3} <= set(kept["near_duplicates"])
    assert kept["repeated_passages"][5] == texts[5] and texts[5] not in kept["repeated_passages"][202]
    assert address in kept["secrets"][201] and "hunter22" not in kept["secrets"][201]

    packed = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    assert set(packed.doc_id) == set(kept["secrets"])
    assert (packed.groupby("sequence_id")["length"].sum() <= 2048).all()
