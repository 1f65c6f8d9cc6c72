"""Scores, mixing, packing and the pipeline."""

import os

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lendwise.llm.jobs import mix_sources_job, quality_job, read_documents, read_labels, tokenizer_file, toxicity_job
from lendwise.llm.labels import training_labels, training_texts
from lendwise.llm.mixing import mix_sources
from lendwise.llm.packing import first_fit_decreasing, pack_documents
from lendwise.llm.quality import fit_quality, quality_score, quality_statistics
from lendwise.llm.toxicity import ToxicityModel, fit_toxicity, toxicity_score

SCHEMA = "doc_id long, text string, source string, size string"


def held_out_accuracy(spark, folder, job, label):
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = job(spark, folder).filter("held_out").join(labels, "doc_id")
    return scored.agg(F.avg((F.col("predicted") == F.col(label)).cast("double"))).first()[0]


def test_classifiers_on_the_held_out_fold(spark, sf001):
    assert held_out_accuracy(spark, sf001, quality_job, "quality") > 0.95
    assert held_out_accuracy(spark, sf001, toxicity_job, "toxic") > 0.9


def test_classifiers_score_odd_texts(spark, sf0001):
    labels = read_labels(spark, sf0001)
    docs = read_documents(spark, sf0001)
    model = fit_toxicity(training_texts(docs, labels, "toxic"))
    rows = docs.select("doc_id", quality_statistics("text").alias("statistics"))
    good = fit_quality(rows.join(training_labels(labels, "quality"), "doc_id"))
    odd = spark.createDataFrame([(None,), ("",), ("same",), ("same",), ("word " * 100_000,)], "text string")
    scored = odd.select(toxicity_score(F.col("text"), model).alias("t"), quality_score(quality_statistics("text"), good).alias("q")).collect()
    assert all(0 <= r.t <= 1 and 0 <= r.q <= 1 for r in scored)
    assert np.allclose(scored[0], scored[1]) and np.allclose(scored[2], scored[3])
    empty = training_texts(docs.limit(0), labels.limit(0), "toxic")
    assert fit_toxicity(empty).insults and odd.limit(0).select(toxicity_score(F.col("text"), model)).count() == 0
    assert fit_quality(rows.withColumn("label", F.lit(1)).limit(0)).classes


def test_a_sample_of_labels_has_about_the_size_asked_for(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"), F.lit(1).alias("label"))
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic"))
    assert 850 < training_texts(docs, labels, "toxic", most=1000).count() < 1150


def test_what_leads_to_an_insult_changes_its_weight():
    # Sentences made up for the test.
    model = ToxicityModel({"idiot": 3.0})
    weight = {t: model.clause(t) for t in ("the idiot left", "you are an idiot", "you are not an idiot", "she said the idiot left", "the sun rose")}
    assert weight["you are an idiot"] > weight["the idiot left"] > weight["she said the idiot left"] > weight["the sun rose"] == 0
    assert weight["you are not an idiot"] < weight["you are an idiot"]
    assert model.clause("i will hurt you") > 0 == model.clause("shoes that hurt")


def test_pages_under_one_header_all_teach_their_words(spark):
    # Pages and insults made up for the test.
    header = "Welcome to the message board of the town. Please read the rules before you post. " * 2
    toxic = [f"{header}what a zorblat, number {'abcdef'[i] * 3}" for i in range(6)]
    copies = ["such a quimpet again", "Such a  quimpet again", "such a quimpet\nagain ", "SUCH A QUIMPET AGAIN"]
    rows = [(t, 1) for t in toxic + copies] + [(f"{header}a fine day in {'abcdefghijklmnopqrst'[i] * 3}", 0) for i in range(20)]
    insults = fit_toxicity(spark.createDataFrame(rows, "text string, label int")).insults
    assert any("zorblat".startswith(w.rstrip("*")) for w in insults)
    assert not any("quimpet".startswith(w.rstrip("*")) for w in insults)


def test_mix_meets_targets(spark, sf001):
    rows = mix_sources_job(spark, sf001).toPandas()
    sources = rows.groupby("source").agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert np.isclose(sources.target.sum(), 1.5 * sources["size"].sum())
    assert (sources.target <= 2 * sources["size"] + 1e-6).all() and (rows.taken <= 2 * rows["size"]).all()
    assert (abs(sources.taken - sources.target) <= 0.1 * sources.target).all()


def test_mix_of_odd_rows(spark):
    rows = [(1, "a b c", "s", "x"), (1, "a b c", "s", "x"), (None, None, None, None), (2, "", "t", None), (3, "d e", None, None)]
    mixed = mix_sources(spark.createDataFrame(rows, SCHEMA))
    assert mixed.columns == ["doc_id", "text", "source", "size"] and mixed.filter("trim(text) = ''").count() == 0
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_first_fit_decreasing_takes_the_first_bin_with_room():
    lengths = np.random.default_rng(1).integers(1, 100, 200)
    room, want = [], np.zeros(200, int)
    for i in np.argsort(-lengths, kind="stable"):
        at = next((b for b, r in enumerate(room) if r >= lengths[i]), len(room))
        room += [100] * (at == len(room))
        room[at] -= lengths[i]
        want[i] = at
    assert first_fit_decreasing(lengths, 100).tolist() == want.tolist()


def test_packing_round_trip(spark):
    texts = ["one two three", "", None, "word " * 9000, "one two three", "é\n\n  x", "a <|endoftext|> b", "\x00\xad ½ª"]
    first = 2**62 + 1  # a double can't tell these ids apart
    docs = spark.createDataFrame([(first + i, t) for i, t in enumerate(texts)] + [(None, "no id")], "doc_id long, text string")
    packed = pack_documents(docs, tokenizer_file()).persist()
    assert packed.filter("doc_id is null").count() == 1 and pack_documents(docs.limit(0), tokenizer_file()).count() == 0
    pieces = packed.fillna(0, "doc_id").toPandas()
    tokenizer = Tokenizer.from_file(tokenizer_file())
    for i, text in enumerate(texts):
        own = pieces[pieces.doc_id == first + i].sort_values("start")
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1] and (own.doc_tokens == len(ids)).all()
    for _, sequence in pieces.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 2048


def test_pipeline_stages_keep_columns_with_the_names_of_results(spark):
    import corpus_pipeline

    # Texts made up for the test; ids repeat and are null.
    rows = [(1, "a quiet day by the sea", "s", "x"), (1, "a quiet  day by the sea", "s", "y"), (None, None, None, None), (2, "", "t", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, kept string")
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies):
        left = stage(spark, docs, "").collect()
        assert {r.kept for r in left} in ({"x", None}, {"y", None}) and len(left) == 2 and left[0].__fields__ == docs.columns
        assert stage(spark, docs.limit(0), "").count() == 0
    assert {r.kept for r in corpus_pipeline.mix(spark, docs, "").collect()} == {"x", "y"}


def test_pipeline(spark, sf0001):
    import corpus_pipeline

    pieces = corpus_pipeline.run(spark, sf0001)
    known = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).select("doc_id")
    assert 0 < pieces.select("doc_id").distinct().count() <= known.count()
    assert pieces.join(known, "doc_id", "left_anti").count() == 0
