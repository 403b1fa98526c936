import os
import random

import corpus_pipeline


def test_stages_keep_the_columns_and_rerun(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder).checkpoint()
        assert kept.columns == docs.columns, name
        assert 0 < kept.count() <= docs.count(), name
        docs = kept
    assert docs.count() == docs.distinct().count()
    tokens = corpus_pipeline.to_tokens(spark, docs, folder)
    assert tokens.count() == docs.count()
    assert corpus_pipeline.keep_one_of_each_group(spark, docs, folder).count() == docs.count()


def prose(rng, size):
    """Invented words, too many for two texts to share a passage by chance."""
    return " ".join(rng.choice("bcdfgklmnprst") + rng.choice("aeiou") + str(rng.randrange(10**4)) for _ in range(size))


def test_each_stage_removes_its_own_documents(spark, tmp_path):
    rng, folder = random.Random(2), str(tmp_path)
    texts = {k: prose(rng, rng.randrange(30, 320)) for k in range(900)}
    toxic = {k for k in texts if k % 3 == 0}
    for k in toxic:  # a made-up swear word
        texts[k] = " grumbledork ".join(texts[k][i:i + 90] for i in range(0, len(texts[k]), 90))
    benchmark = prose(rng, 40)
    texts |= {1001: prose(rng, 300), 1003: f"{benchmark} {prose(rng, 60)}"}
    texts[1002] = f"{texts[1001]} {prose(rng, 1)}"  # a near copy
    passage = "\n".join(prose(rng, 9) for _ in range(3))
    texts[1006], texts[1007] = (f"{prose(rng, 50)}\n{passage}\n{prose(rng, 50)}" for _ in range(2))
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame([(k, t, "en", "s", len(t or "")) for k, t in texts.items()], schema).repartition(4)
    spark.createDataFrame([(k, 1, int(k in toxic)) for k in range(900)], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    spark.createDataFrame([("b", benchmark)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")

    removed, kept = {}, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, folder).checkpoint()
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
        removed[name] = {r.doc_id for r in before.select("doc_id").collect()} - set(kept[name])
    assert len(removed["toxicity"] & toxic) >= 0.97 * len(toxic) and len(removed["toxicity"] - toxic) <= 9
    assert removed["toxicity"] & set(range(1001, 1008)) == set()
    assert removed["line_dedup"] == set()
    assert kept["line_dedup"][1006] == texts[1006]
    assert kept["line_dedup"][1007] == texts[1007].replace(f"{passage}\n", "")
    assert removed["near_dedup"] == {1002}
    assert removed["decontamination"] == {1003}
