"""The corpus pipeline from raw documents to training sequences, all texts made up for the test."""

import random

import corpus_pipeline


def test_documents_become_sequences(spark, workdir):
    chance = random.Random(6)
    good, bad = [f"word{i}" for i in range(400)], [f"junk{i}" for i in range(40)]
    text = lambda words, *more, n=80: " ".join(chance.sample([*chance.choices(words, k=n), *more], n + len(more))) + "."
    passage = " ".join(chance.choices(good, k=30))
    rows, labels = [], []
    for i in range(400):
        poor, toxic = i % 4 == 0, i % 10 == 1
        rows.append((i, text(bad if poor else good, *["grumblewort", "snarkle"] * toxic)))
        labels.append((i, int(not poor), int(toxic)))
    clean = text(good)
    rows += [(1000, clean), (1001, clean), (1002, f"{text(good)} {passage} {text(good)}"), (1003, text(good, "grumblewort", "snarkle")),
             (1004, text(bad)), (None, text(good)), (1005, None)]
    docs = [(i, t, "en", "made up", len(t or "")) for i, t in rows]
    for name, data, kind in (("documents", docs, "doc_id long, text string, lang string, source string, n_chars long"),
                             ("labels", labels, "doc_id long, quality int, toxic int"), ("benchmark", [("one", passage)], "item_id string, text string")):
        spark.createDataFrame(data, kind).write.parquet(f"{workdir}/{name}.parquet")

    kept = {}
    docs = spark.read.parquet(f"{workdir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, workdir)
        assert after.columns == docs.columns
        docs = spark.createDataFrame(after.collect(), docs.schema)
        kept[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert 1003 not in kept["toxicity"] and 1000 in kept["toxicity"]
    assert 1004 not in kept["quality"] and {1000, 1001, 1002} <= set(kept["quality"])
    assert len({1000, 1001} & set(kept["near_duplicates"])) == 1 and None in kept["near_duplicates"]
    assert passage in kept["near_duplicates"][1002] and passage not in kept["decontamination"][1002]

    places = corpus_pipeline.run(spark, workdir).collect()
    assert {p["doc_id"] for p in places} == set(kept["decontamination"])
    assert all(p["offset"] + p["length"] <= 2048 for p in places)
