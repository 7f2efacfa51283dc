"""The two text classifiers: gradients, held-out accuracy, odd texts."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from covisit.llm.common import labelled_sample
from covisit.llm.quality import QualityModel, _chunks
from covisit.llm.toxicity import ToxicityModel, Words

ODD = [None, "", " \n", "a", "b " * 20_000, "x" * 100_000, "漢字 ünï"]


def _made_texts(count, seed):
    """Made-up texts: with a rude stem or not, and noisy or not."""
    draw = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ter", "sun", "vo", "ne", "ri", "da", "po"]
    word = lambda: "".join(draw.choices(syllables, k=draw.randint(1, 4)))
    texts, rude, noisy = [], [], []
    for _ in range(count):
        words = [word() for _ in range(draw.randint(20, 300))]
        rude.append(draw.randint(0, 1))
        noisy.append(draw.randint(0, 1))
        for _ in range(3 * rude[-1]):
            words[draw.randrange(len(words))] = "grubb" + word()
        texts.append(" ".join(w + draw.choice(["$$$", "%%%", "#"]) if noisy[-1] else w for w in words))
    return texts, rude, noisy


@pytest.mark.parametrize("kind", ["toxicity", "quality"])
def test_gradient(kind):
    texts, labels = ["one bad word", "some good words and more " * 9, ""], np.array([1.0, 0.0, 1.0])
    model = ToxicityModel(1) if kind == "toxicity" else QualityModel(1)
    model.params = {k: v.astype(np.float64) for k, v in model.params.items()}
    if kind == "toxicity":
        words = Words.of(texts)
        read = lambda: model._forward(words.windows, model._vectors(words).astype(float))
        grad = model._gradient(words.only(words.windows), labels)
    else:
        chunks, left, first = _chunks(texts)
        read = lambda: model._combined(model._pooled(chunks)[0], left, first)[0]
        grad = model._gradient(chunks, left, first, labels)
    loss = lambda: np.mean(np.log1p(np.exp(read())) - labels * read())
    for name, values in model.params.items():
        place = np.unravel_index(np.abs(grad[name]).argmax(), values.shape)
        before, step = values[place], 1e-3
        values[place] = before + step
        high = loss()
        values[place] = before - step
        slope = (high - loss()) / (2 * step)
        values[place] = before
        assert slope == pytest.approx(float(grad[name][place]), rel=0.05, abs=1e-4), name


def test_held_out_accuracy():
    texts, rude, noisy = _made_texts(500, 5)
    held, held_rude, held_noisy = _made_texts(200, 6)
    toxic = ToxicityModel().fit(texts, rude, steps=60)
    assert np.mean((toxic.scores(held) >= 0.5) == held_rude) > 0.95
    clean = QualityModel().fit(texts, [1 - n for n in noisy], steps=80)
    assert np.mean((clean.scores(held) >= 0.5) != held_noisy) > 0.95
    # A rude word at the very end of a long text counts.
    assert toxic.scores(["ka lo mi " * 3_000 + "grubbkalo grubbmi grubbvo"])[0] > toxic.scores(["ka lo mi " * 3_000])[0]


def test_odd_texts_get_scores(spark, odd_docs):
    for model in (ToxicityModel().fit(["a"], [1]), QualityModel().fit([], [])):
        scores = model.scores(ODD)
        assert len(scores) == len(ODD) and ((0 <= scores) & (scores <= 1)).all()
        assert scores[0] == scores[1] and len(model.scores([])) == 0
        rows = odd_docs.select("doc_id", model.score("text").alias("score")).collect()
        assert len(rows) == odd_docs.count() and all(0 <= r.score <= 1 for r in rows)
        assert odd_docs.limit(0).select(model.score("text")).count() == 0


def test_labelled_sample_is_bounded(spark):
    docs = spark.range(100).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.lit(9).alias("label"))
    labels = spark.range(90).select(F.col("id").alias("doc_id"), (F.col("id") % 2).alias("toxic"))
    texts, found = labelled_sample(docs, labels, "toxic", per_class=7)
    assert len(texts) == 14 and sum(found) == 7
    assert labelled_sample(docs, labels.limit(0), "toxic", 7) == ([], [])
