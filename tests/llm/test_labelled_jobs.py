"""Jobs that learn from labels: folds, columns, and held-out labels that must not matter; and the stages built on them."""

import zlib

import numpy as np
import pytest

import corpus_pipeline
from dealloom.llm import jobs, language, quality

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"
WORDS = {"en": "the and with from over river garden morning letter window story under light", "fr": "le la avec pour dans maison jardin matin lettre histoire sous soleil"}


def remainder(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up documents: every third is noise or an insult in invented words; some rows are odd or repeated."""
    rng, rows, labels = np.random.default_rng(1), [], []
    for i in range(240):
        lang = ("en", "fr")[i % 2]
        words = list(rng.choice(WORDS[lang].split(), 40))
        bad = i % 3 == 0
        if bad:
            words[10:10] = ["grubnak", "vorpil", "grubnak"]
            words += ["#$%", "@@@", "$$$"] * 10
        rows.append((i, " ".join(words) + ".", lang, "s", 1))
        labels.append((i, int(not bad), int(bad)))
    odd = [(1000, None, None, None, None), (1001, "", "en", "s", 0), (1002, "12 34 !!", "fr", None, 8), rows[1]]
    root = str(tmp_path_factory.mktemp("labelled"))

    def write(name, flipped):
        spark.createDataFrame(rows + odd, DOCUMENTS).write.parquet(f"{root}/{name}/documents.parquet")
        changed = [(i, 1 - q if remainder(i, 5) == 0 else q, 1 - t if remainder(i, 3) == 1 else t) for i, q, t in labels]
        spark.createDataFrame(changed if flipped else labels, LABELS).write.parquet(f"{root}/{name}/labels.parquet")
        return f"{root}/{name}"

    return write("plain", False), write("flipped", True), rows + odd


@pytest.mark.parametrize("job,folds,held,cut", [(jobs.toxic_documents, 3, 1, 0.7), (jobs.document_quality, 5, 0, 0.3)])
def test_held_out_labels_take_no_part(spark, tables, job, folds, held, cut):
    plain, flipped, rows = tables
    got = sorted(map(tuple, job(spark, plain).select("doc_id", "held_out", "score", "predicted").collect()))
    assert [r[0] for r in got] == sorted(r[0] for r in rows)
    assert all(h == (remainder(i, folds) == held) and 0 <= s <= 1 and p == int(s >= cut) for i, h, s, p in got)
    assert got == sorted(map(tuple, job(spark, flipped).select("doc_id", "held_out", "score", "predicted").collect()))
    unseen = [p == int((i % 3 == 0) == (job is jobs.toxic_documents)) for i, h, _, p in got if h and i < 1000]
    assert np.mean(unseen) > 0.9


def test_quality_learns_from_every_label(spark, tmp_path):
    """Made-up texts whose noise and quality overlap, more of each label than any sample would need."""
    rng = np.random.default_rng(2)
    good = rng.integers(0, 2, 6_000)
    texts = [" ".join([*rng.choice(WORDS["en"].split(), 8), *["#$%"] * rng.binomial(6, 0.3 if g else 0.6)]) for g in good]
    spark.createDataFrame([(i, t, "en", "s", 1) for i, t in enumerate(texts)], DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(g), 0) for i, g in enumerate(good)], LABELS).write.parquet(f"{tmp_path}/labels.parquet")
    learnt = [i for i in range(len(texts)) if remainder(i, 5)]
    model = quality.train([texts[i] for i in learnt], good[learnt], poor_share=float((good[learnt] == 0).mean()))
    want = model.scores(np.array([quality.measures(t) for t in texts]))
    got = [r.score for r in jobs.document_quality(spark, str(tmp_path)).orderBy("doc_id").collect()]
    assert np.allclose(got, want, rtol=0, atol=1e-9)


def test_pair_loss_is_that_of_listed_pairs():
    rng = np.random.default_rng(3)
    good = rng.integers(0, 2, 400)
    table = rng.normal(size=(400, len(quality.MEASURES))) + 0.5 * good[:, None] * rng.normal(size=len(quality.MEASURES))
    model = quality.QualityModel(lambda function, combine: function(table, good))
    x = model.standard(table)
    apart = (x[good == 1][:, None] - x[good == 0][None]).reshape(-1, len(quality.MEASURES))
    slope = -apart.T @ (1 / (1 + np.exp(apart @ model.weights))) / len(apart) + quality.PENALTY * model.weights
    assert np.abs(model.weights).max() > 0.1 and np.abs(slope).max() < 1e-3
    poor = (good == 0).sum()
    assert (x @ model.weights <= model.cut).sum() == poor


def test_languages_of_held_out_documents(spark, tables):
    plain, _, rows = tables
    lang = {r[0]: r[2] for r in rows}
    got = jobs.document_languages(spark, plain).collect()
    assert len(got) == len(rows) and all(r.held_out == (remainder(r.doc_id, 4) == 2) for r in got)
    assert all(r.lang_pred == (lang[r.doc_id] if r.doc_id < 1000 else language.UNDETERMINED) for r in got)


def test_stages_keep_clean_documents(spark, tables):
    plain, _, rows = tables
    docs = spark.read.parquet(f"{plain}/documents.parquet")
    clean = corpus_pipeline.drop_toxic(spark, docs, plain)
    assert clean.schema == docs.schema
    assert sorted(r.doc_id for r in clean.collect()) == sorted(r[0] for r in rows if r[0] >= 1000 or r[0] % 3)
    readable = corpus_pipeline.drop_unreadable(spark, docs, plain)
    assert readable.schema == docs.schema
    assert sorted(r.doc_id for r in readable.collect()) == sorted(r[0] for r in rows if r[0] < 1000)
    # The person is made up.
    named = spark.createDataFrame([(1, "Mr Smith came", "en", "s", 13), (2, None, None, None, None), (3, "plain", "en", "s", 5)], DOCUMENTS)
    replaced = corpus_pipeline.replace_personal_data(spark, named, plain)
    got = {r.doc_id: r for r in replaced.collect()}
    assert replaced.columns == docs.columns and "Smith" not in got[1].text and got[1].n_chars == len(got[1].text)
    assert got[2].text is None and got[3].text == "plain"
    pieces = corpus_pipeline.pack_sequences(spark, named, plain).collect()
    assert {r.doc_id for r in pieces} == {1, 2, 3}
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.drop_unreadable, corpus_pipeline.drop_near_copies,
                  corpus_pipeline.replace_personal_data, corpus_pipeline.pack_sequences):
        assert stage(spark, docs.where("false"), plain).count() == 0
