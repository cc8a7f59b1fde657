import random

import corpus_pipeline


def test_pipeline_drops_junk_copies_and_benchmark_text(spark, tmp_path):
    rng = random.Random(6)
    words = lambda n: [f"{rng.choice(['lo', 'ra', 'mi'])}{rng.choice(['ven', 'tal', 'sor'])}{rng.randrange(300)}" for _ in range(n)]
    item = " ".join(words(20))
    good = [" ".join(words(80)) for _ in range(60)]
    junk = ["%$# ".join(words(80)) for _ in range(20)]
    near = [good[0], good[0] + " end", " ".join(good[1].split()[1:])]
    leaked = [f"{' '.join(words(60))} {item}"]
    texts = good + junk + near + leaked
    rows = [(i, t, "en", f"s{i % 2}", len(t), "old") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, slot string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60)) for i in range(80)], "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("q", item), ("short", good[2].split()[0])], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert result[0].asDict().keys() == {"doc_id", "text", "lang", "source", "n_chars", "shard", "slot"}
    ids = {r.doc_id for r in result}
    assert ids <= set(range(60)) and all(r.text == texts[r.doc_id] for r in result)
    assert {i for i in range(60) if i % 2 == 0} <= ids  # the heavier source is taken whole


def test_odd_and_empty_tables(spark, tmp_path):
    documents = "doc_id bigint, text string, lang string, source string, size bigint"
    odd = [(i, t, None, s, None) for i, (t, s) in enumerate([(None, None), ("", "a"), ("lone words here", None), ("lone words here", "a")] * 3)]
    for name, rows in (("odd", odd), ("empty", [])):
        spark.createDataFrame(rows, documents).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        spark.createDataFrame([(2, 1), (0, 0)][:len(rows)], "doc_id bigint, quality int").write.parquet(f"{tmp_path}/{name}/labels.parquet")
        spark.createDataFrame([(None, None)], "item_id string, text string").write.parquet(f"{tmp_path}/{name}/benchmark.parquet")
        result = corpus_pipeline.run(spark, f"{tmp_path}/{name}").collect()
        assert {r.doc_id for r in result} <= {r[0] for r in rows}
        assert len({r.text for r in result if r.text}) == len({r.doc_id for r in result if r.text})
