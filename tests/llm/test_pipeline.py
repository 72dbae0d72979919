"""The corpus pipeline, stage by stage, on the small tables with made-up rows added."""

import corpus_pipeline
from bazaar.llm.shingle_join import similar_texts
from bazaar.session import cut_lineage


def test_each_stage_drops_what_it_should(spark, small_root):
    documents = spark.read.parquet(f"{small_root}/documents.parquet")
    item = next(r["text"] for r in spark.read.parquet(f"{small_root}/benchmark.parquet").collect() if len(r["text"].split()) >= 15)
    labels = {r["doc_id"]: r for r in spark.read.parquet(f"{small_root}/labels.parquet").collect()}
    good = [r for r in documents.orderBy("doc_id").collect() if r["doc_id"] in labels and labels[r["doc_id"]]["quality"] == 1 and not labels[r["doc_id"]]["toxic"]]
    model, other, third = sorted(good, key=lambda r: -len(r["text"]))[:3]
    copy, leak, empty = (model["text"] + " end", f"{other['text']}\n{item}\n{third['text']}", None)
    made_up = [(10**9 + k, text, "en", None, 0) for k, text in enumerate([copy, leak, empty])]
    docs = documents.unionByName(spark.createDataFrame(made_up, documents.schema))

    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        before = docs
        docs = cut_lineage(stage(spark, before, small_root))
        kept[name] = {r["doc_id"] for r in docs.select("doc_id").collect()}
        assert kept[name] <= {r["doc_id"] for r in before.select("doc_id").collect()}
        if name == "near copies":
            assert similar_texts(docs, 5, 0.8).where("doc_id != component_id").count() == 0
        if name != "packing":
            assert docs.columns == documents.columns
    toxic = {k for k, r in labels.items() if r["toxic"] == 1}
    assert len(toxic & kept["toxicity"]) <= len(toxic) / 4
    assert len({r["doc_id"] for r in good} & kept["quality"]) >= 0.9 * len(good)
    assert {model["doc_id"], 10**9} & kept["near copies"] != {model["doc_id"], 10**9}
    assert 10**9 + 1 in kept["near copies"] and 10**9 + 1 not in kept["benchmark leaks"]
    assert kept["packing"] == kept["benchmark leaks"]
