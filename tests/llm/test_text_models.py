import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from staffline.llm import language_id, toxicity
from staffline.llm.samples import with_shortest
from tests.llm.rows import ODD, documents


@pytest.fixture(scope="module")
def languages(spark, sf01):
    return language_id.learn(spark.read.parquet(f"{sf01}/documents.parquet"))


def test_held_out_languages(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang")
    found = language_id.document_languages(spark, sf01).join(docs, "doc_id").filter("held_out AND lang IS NOT NULL")
    right, total = found.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count(F.lit(1))).first()
    assert right >= 0.97 * total > 100


def test_passages_in_two_languages_become_spans(languages):
    english, german = "the thing is that of the and with from", "der die und nicht einer ist von auf das"
    spans = language_id.Labeller(languages).spans(f"{english}. {german}!")
    assert [(a, b, name) for a, b, name in spans] == [(0, len(english), "en"), (len(english) + 2, len(english) + 2 + len(german), "de")]


def test_viterbi_equals_search_over_all_labellings():
    rng = np.random.default_rng(3)
    lengths = np.array([3, 0, 5, 1])
    scores = rng.normal(0, 3, (lengths.sum(), 3)).astype(np.float32)
    labels, start = language_id.label_words(scores, lengths, 2.0), 0
    for n in lengths:
        own = scores[start : start + n]

        def value(path, own=own):
            return sum(own[i, k] for i, k in enumerate(path)) - 2.0 * sum(a != b for a, b in zip(path, path[1:], strict=False))

        paths = [tuple(np.unravel_index(i, (3,) * n)) for i in range(3**n)] if n else [()]
        assert value(tuple(labels[start : start + n])) == pytest.approx(max(map(value, paths)), abs=1e-4)
        start += n


@pytest.mark.parametrize("width", [1, 2, 5])
def test_long_texts_are_labelled_as_if_whole(width):
    rng = np.random.default_rng(width)
    lengths = np.array([40, 0, 7, 301, 8, 1, 64])
    scores = rng.normal(0, 3, (lengths.sum(), width)).astype(np.float32)
    scores[rng.random(scores.shape) < 0.05] = -1e4
    whole = language_id.label_words(scores, lengths, 4.0, most_words=1000)
    for most_words in (1, 7, 8, 50):
        assert (language_id.label_words(scores, lengths, 4.0, most_words) == whole).all()


def test_odd_texts_have_a_language_or_none(spark, languages):
    found = {(r["doc_id"], r["lang_pred"], r["score"]) for r in language_id.identify(documents(spark, ODD), languages).collect()}
    assert {i for i, name, _ in found if name == "und"} == {1, 2, 3}
    assert all(0 <= score <= 1 for *_, score in found)
    docs = documents(spark, ODD)
    kept = language_id.keep_identified(docs, languages)
    assert kept.columns == docs.columns and kept.count() == len(ODD) - 3
    assert language_id.identify(documents(spark, []), languages).count() == 0


def test_texts_in_unlearned_languages_are_left_out(spark, languages):
    texts = [
        "The cat sleeps on the sofa while the rain falls slowly on the city and the men return home after a long day of work",
        "Кошка спит на диване, пока дождь медленно падает на город, и люди возвращаются домой",
        "Η γάτα κοιμάται στον καναπέ ενώ η βροχή πέφτει αργά στην πόλη",
        "Kot śpi na kanapie, podczas gdy deszcz powoli pada na miasto, a mężczyźni wracają do domu po długim dniu pracy",
        "Kissa nukkuu sohvalla, kun sade putoaa hitaasti kaupungin ylle ja miehet palaavat kotiin pitkän työpäivän jälkeen",
    ]
    kept = language_id.keep_identified(documents(spark, list(enumerate(texts))), languages)
    assert [r["doc_id"] for r in kept.collect()] == [0]


def test_script_narrows_languages():
    model = language_id.train(["один два три", "one two three"], ["ru", "en"])
    assert language_id.Labeller(model).classify(["четыре", "four", "12"])[0] == ["ru", "en", "und"]


# Invented sentences with an invented insult, made up for the test.
def _sentences(n, insult, seed):
    rng = random.Random(seed)
    words = [a + b for a in "bdfgklmnprst" for b in ("an", "el", "im", "or", "ush")]
    texts = []
    for _ in range(n):
        text = rng.choices(words, k=rng.randint(20, 150))
        if insult:
            text[rng.randrange(len(text))] = "zoxquat" + rng.choice(["", "o", "en", "ily", "s"])
        texts.append(" ".join(text))
    return texts


def test_one_insult_in_a_long_text_is_found():
    model = toxicity.train(_sentences(150, True, 1) + _sentences(250, False, 2), [1] * 150 + [0] * 250)
    bad, good = model.score(_sentences(60, True, 3)), model.score(_sentences(60, False, 4))
    assert (bad >= toxicity.THRESHOLD).mean() > 0.9 and (good < toxicity.THRESHOLD).mean() > 0.9
    far = " ".join(_sentences(60, False, 5)) + " zoxquaten " + " ".join(_sentences(5, False, 6))
    assert model.score([far])[0] >= toxicity.THRESHOLD


def test_network_gradient():
    from staffline.llm import gru

    words = ["alpha", "beta", "gamma"]
    features, windows, labels = gru.word_features(words), np.array([[1, 2], [3, 0], [2, 0]]), np.array([1.0, 0.0])
    net = gru.GatedNetwork(1)
    taken = {}
    net._step = lambda gradients, rate: taken.update(gradients)
    net.learn(features, windows, labels, 0.1)
    net.p = {k: v.astype(np.float64) for k, v in net.p.items()}

    def loss():
        table = np.concatenate([net.padding(), net.word_inputs(features)[1]])
        p = 1 / (1 + np.exp(-net.logits(table, windows)))
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    for name, gradient in taken.items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        before = net.p[name][at]
        net.p[name][at] = before + 1e-2
        up = loss()
        net.p[name][at] = before - 1e-2
        down = loss()
        net.p[name][at] = before
        assert gradient[at] == pytest.approx((up - down) / 2e-2, rel=0.05, abs=2e-4), name


def test_every_word_is_in_a_window():
    lengths = np.array([0, 1, 40, 41, 200])
    text, windows = toxicity.windows_of(lengths)
    assert set(text) == set(range(5)) and set(windows.ravel()) == set(range(lengths.sum() + 1))


def test_odd_texts_are_scored(spark):
    model = toxicity.train(["good day", "zoxquat day"] * 5, [0, 1] * 5)
    docs = documents(spark, ODD)
    scores = [r["score"] for r in toxicity.score_texts(docs, model).collect()]
    assert len(scores) == len(ODD) and all(0 <= s <= 1 for s in scores)
    assert toxicity.keep_clean(docs, model, 1.1).columns == docs.columns
    assert toxicity.score_texts(documents(spark, []), model).count() == 0
    assert toxicity.train([], []).score(["x"]).tolist() == [0.0]
    assert toxicity.train(["x"], [1]).score(["x"]).tolist() == [1.0]


def test_held_out_toxicity(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    found = toxicity.document_toxicity(spark, folder).join(labels, "doc_id").filter("held_out")
    both, predicted, toxic = found.agg(F.sum(F.col("toxic") * F.col("predicted")), F.sum("predicted"), F.sum("toxic")).first()
    assert both >= 0.8 * predicted and both >= 0.8 * toxic


def test_kinds_with_long_texts_only_are_still_learned(spark, sf01, monkeypatch):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").withColumn("text", F.when(F.col("lang") == "fr", F.repeat("text", 8)).otherwise(F.col("text")))
    shortest = docs.filter("lang = 'fr'").agg(F.min(F.length("text"))).first()[0]
    monkeypatch.setattr(language_id, "SAMPLE_CHARS", min(shortest - 1, 1500))
    model = language_id.learn(docs)
    french = docs.filter("lang = 'fr' AND crc32(string(doc_id)) % 5 = 0")
    found = language_id.identify(french, model)
    assert found.filter("lang_pred = 'fr'").count() >= 0.9 * french.count() > 10


def test_shortest_texts_of_a_scarce_label(spark):
    rows = [(i, "x" * (i + 1), int(i > 10)) for i in range(40)] + [(50, None, 1), (51, "y", None)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = with_shortest(texts.filter("toxic = 0").collect(), texts, texts, "toxic")
    assert sorted(r["doc_id"] for r in found) == [*range(11), *range(11, 19)]
