"""All stages on made-up documents, and odd inputs of the operators they call."""

import random

import corpus_pipeline
from pyspark.sql import functions as F

from flightlens.llm import line_templates, nearest_vectors, toxicity, warc_archive, weighted_fingerprints
from flightlens.plans import workspace

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int, _gone int, _left string"


def landed(spark, documents, labels):
    folder = workspace.fresh(spark, "pipeline-test")
    spark.createDataFrame(documents, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_every_stage_takes_effect_and_keeps_the_rest(spark, monkeypatch):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(7))
    words = lambda n: " ".join(word() for _ in range(n))
    notice, passage = "Read more", words(60)
    # Made up: rows 0 to 59 are clean, 60 to 99 toxic, 100 to 104 near copies of 0, and 105 and 106 share a passage.
    texts = [f"{notice}\n{words(80)}" for _ in range(60)] + [f"{words(40)} vileword {words(40)}" for _ in range(40)]
    texts += [f"{texts[0]} {word()}" for _ in range(5)] + [f"{words(50)}\n{passage}\n{words(50)}" for _ in range(2)] + [None, ""]
    folder = landed(spark, [(i, t, "en", "web", len(t or ""), 1, "x") for i, t in enumerate(texts)], [(i, 1, int(60 <= i < 100)) for i in range(20, 90)])
    kept = {}

    def noted(name, stage):
        def run(spark, docs, folder):
            kept[name] = stage(spark, docs, folder).cache()
            assert name == "packing" or kept[name].columns == docs.columns
            return kept[name]
        return name, run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [noted(*s) for s in corpus_pipeline.STAGES])
    batches = corpus_pipeline.run(spark, folder)
    clean = [i for i in range(len(texts)) if not 60 <= i < 100]
    ids = lambda df: sorted(r.doc_id for r in df.select("doc_id").collect())
    assert ids(kept["toxicity"]) == clean
    lines = {r.doc_id: r.text for r in kept["line dedup"].collect()}
    assert lines == {i: t and t.replace(notice + "\n", "") for i, t in enumerate(texts) if i in clean}
    once = [i for i in clean if not 100 <= i < 105]
    assert ids(kept["n-gram Jaccard join"]) == once == ids(kept["suffix-array dedup"]) == ids(batches)
    cut = {r.doc_id: r.text for r in kept["suffix-array dedup"].collect()}
    assert all(cut[i] == lines[i] for i in once if i not in (105, 106))
    assert all(passage not in cut[i] and len(cut[i]) <= len(texts[i]) - len(passage) for i in (105, 106))


def test_nothing_to_do(spark):
    none = landed(spark, [], [])
    assert corpus_pipeline.run(spark, none).isEmpty()
    documents = spark.read.parquet(f"{none}/documents.parquet")
    assert line_templates.drop_recurring(documents).isEmpty() and weighted_fingerprints.compare_edited(documents).isEmpty()
    unlabelled = spark.createDataFrame([(1, "a text"), (2, None)], "doc_id long, text string")
    models = toxicity.train(unlabelled, spark.createDataFrame([(1, None, 1), (9, 1, 1)], "doc_id long, quality int, toxic int"))
    assert [tuple(r) for r in toxicity.score(unlabelled, models).orderBy("doc_id").collect()] == [(1, "a text", None, None), (2, None, None, None)]


def test_no_pages(spark):
    folder = workspace.fresh(spark, "no-archives")
    warc_archive.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert warc_archive.read_archives(spark, folder).isEmpty()


def test_vectors_without_components_take_no_part(spark):
    rows = [(0, [0.5, 1.0]), (1, []), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (50, [1.0, 0.25])]
    vectors = nearest_vectors.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = nearest_vectors.top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0))
    assert sorted(map(tuple, found.collect())) == [(0, 1, 50, 128 * 256 + 256 * 64), (50, 1, 0, 128 * 256 + 256 * 64)]
