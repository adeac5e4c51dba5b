"""Topic tagging of reviews made up for the test."""

from __future__ import annotations

from pyspark.ml import PipelineModel

from rankwise.plans import topic_tagging as TT

PHRASES = {"billing": "they sent a wrong invoice", "staff.care": "nurse was friendly", "wait_time": "waited two hours"}


def _reviews():
    rows = []
    for i in range(160):
        topics = [t for k, t in enumerate(sorted(PHRASES)) if i >> k & 1]
        rows.append((str(i), " and ".join([f"visit number{i % 7} downtown", *(PHRASES[t] for t in topics)]), topics))
    return rows


def test_saved_model_tags_new_reviews(spark, tmp_path):
    rows = _reviews()
    labelled = spark.createDataFrame([r for r in rows[:120] if r[2]], "id string, comment string, topics_list array<string>")
    TT.fit_topic_tagger(labelled).write().overwrite().save(str(tmp_path / "model"))
    new = [(i, c) for i, c, _ in rows[120:]] + [(f"upper{i}", c.upper()) for i, c, _ in rows[120:]] + [("none", None), ("none", None)]
    tagger = PipelineModel.load(str(tmp_path / "model"))
    found = [(r["id"], r["topics"]) for r in TT.tag_reviews(spark.createDataFrame(new, "id string, comment string"), tagger).collect()]
    assert len(found) == len(new) and found.count(("none", [])) == 2
    tags = dict(found)
    assert all(tags[f"upper{i}"] == tags[i] for i, _, _ in rows[120:])
    assert all(tags[i] == topics for i, _, topics in rows[120:] if topics)


def test_words_of_every_review_keep_a_weight(spark):
    labelled = spark.createDataFrame([("a", "visit invoice", ["billing"]), ("b", "visit nurse", ["care"])], "id string, comment string, topics_list array<string>")
    tagger = TT.fit_topic_tagger(labelled)
    counter, weights = tagger.stages[0], tagger.stages[1].getScalingVec()
    assert len(counter.vocabulary) == 5
    assert weights[counter.vocabulary.index("visit")] == 1.0
