import random

import corpus_pipeline


def test_every_stage_takes_effect(spark, scratch):
    draw = random.Random(8)
    text = lambda n: " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(n))
    clean = [text(150) for _ in range(40)]
    passage, item, near = text(120), text(40), clean[3].split(" ")
    near[40] = "changed"
    # An invented word stands for an insult.
    toxic = [f"{text(60)} gruzzo {text(20)} gruzzo" for _ in range(30)]
    special = {100: clean[0], 101: " ".join(near), 102: f"{text(100)} {passage} {text(90)}", 103: f"{text(110)} {passage} {text(80)}", 104: f"{text(200)} {item} {text(100)}", 105: None, 106: ""}
    rows = [*enumerate(clean), *enumerate(toxic, 200), *special.items()]
    docs = spark.createDataFrame([(i, t, "en", None, len(t or "")) for i, t in rows], "doc_id long, text string, lang string, toxicity string, n_chars int")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i >= 200)) for i, _ in rows if i < 40 or i >= 204], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    ids, left = [], docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, scratch)
        assert left.dtypes == docs.dtypes
        ids.append({r.doc_id for r in left.select("doc_id").collect()})
    everything = {i for i, _ in rows}
    assert everything - ids[0] == set(range(200, 230))
    assert ids[0] - ids[1] == {100, 101}
    assert ids[1] == ids[2] and ids[2] - ids[3] == {104}
    kept = {r.doc_id: r for r in left.collect()}
    assert all(kept[i].text == t for i, t in enumerate(clean))
    for i in (102, 103):
        assert passage[20:-20] not in kept[i].text and kept[i].n_chars == len(kept[i].text) > 600
    packed = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in packed} == set(kept)
    empty = docs.limit(0)
    assert [stage(spark, empty, scratch).count() for _, stage in corpus_pipeline.STAGES] == [0] * 5
