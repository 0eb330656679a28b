import random

import pytest
from pyspark.sql import functions as F

from tests.llm.support import random_text, table
from wattledger.llm import recipe, toxicity

LABEL_SCHEMA = "doc_id long, toxic int"
# Synthetic toxic terms: a whole word, and a stem that takes any suffix.
WORD, STEM = "xqorn", "jäck"


def random_sentences(rng, count):
    return [random_text(rng, rng.randint(3, 12)) + "." for _ in range(count)]


@pytest.fixture(scope="module")
def corpus():
    """Return synthetic (doc_id, text, toxic_sentence) tuples. The sentence is None for clean documents."""
    rng, documents = random.Random(1), []
    for doc_id in range(800):
        sentences = random_sentences(rng, rng.randint(1, 12))
        toxic_sentence = None
        if doc_id % 6 == 0:
            toxic_sentence = f"{random_text(rng, 3)} {rng.choice([WORD, STEM + random_text(rng, 1)])} {random_text(rng, 3)}!"
            sentences.insert(rng.randint(0, len(sentences)), toxic_sentence)
        documents.append((doc_id, rng.choice(" \n").join(sentences), toxic_sentence))
    return documents


@pytest.fixture(scope="module")
def model(spark, corpus):
    """Train a model with the held-out labels flipped, to expose any leakage into training."""
    rows = [(doc_id, int(bool(toxic_sentence))) for doc_id, _, toxic_sentence in corpus]
    labels = table(
        spark, [*rows, (1, None), (None, 1), rows[6], (9999, 1)], LABEL_SCHEMA
    )
    flipped_label = F.when(
        toxicity.is_held_out(F.col("doc_id")), 1 - F.col("toxic")
    ).otherwise(F.col("toxic"))
    documents = table(
        spark,
        [*[row[:2] for row in corpus], corpus[6][:2], (None, None)],
        clash="toxic",
    )
    return recipe.train_toxicity_model(
        documents, labels.withColumn("toxic", flipped_label)
    )


def test_identifies_toxic_sentences_from_document_labels(spark, corpus, model):
    scored = model.score(table(spark, [row[:2] for row in corpus])).collect()
    expected = {
        doc_id: (1, [toxic_sentence]) if toxic_sentence else (0, [])
        for doc_id, _, toxic_sentence in corpus
    }
    assert {row.doc_id: (row.predicted, row.offending) for row in scored} == expected


def test_long_texts_are_scored_in_full_and_not_flagged_for_length(spark, model):
    long_text = " ".join(random_sentences(random.Random(2), 8000))
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, f"{long_text} {STEM.upper()}S"),
        (None, WORD),
        (None, WORD),
    ]
    scored = model.score(
        table(spark, rows, clash="score predicted offending")
    ).collect()

    predictions = sorted((row.doc_id or 0, row.predicted) for row in scored)
    assert predictions == [(0, 1), (0, 1), (1, 0), (2, 0), (3, 0), (4, 1)]
    assert all(0 <= row.score <= 1 for row in scored)


def test_sentence_scores_combine_by_noisy_or(spark, model):
    weak_model = toxicity.ToxicityModel(model.cues, model.weights / 2, model.leak)
    scored = weak_model.score(
        table(spark, [(n, f"{WORD}. " * n) for n in range(3)])
    ).orderBy("doc_id")
    p_clean_0, p_clean_1, p_clean_2 = [1 - row.score for row in scored.collect()]
    assert p_clean_2 < p_clean_1 < p_clean_0
    assert p_clean_2 / p_clean_0 == pytest.approx((p_clean_1 / p_clean_0) ** 2)


def test_learns_repeated_toxic_term_from_few_labels(spark):
    """Three of twelve toxic documents repeat the word, and two of sixty clean ones mention it once."""
    rng = random.Random(3)
    mentions = {0: 4, 1: 4, 2: 4, 20: 1, 21: 1}
    texts = [
        " ".join(
            random_sentences(rng, 30)
            + [f"{random_text(rng, 2)} {WORD}."] * mentions.get(n, 0)
        )
        for n in range(72)
    ]
    labels = table(spark, [(n, int(n < 12)) for n in range(72)], LABEL_SCHEMA)
    model = toxicity.train(table(spark, list(enumerate(texts))), labels)

    scored = model.score(
        table(spark, [(0, f"Once {WORD}."), (1, f"Again {WORD}. " * 5)])
    ).orderBy("doc_id")
    assert [row.predicted for row in scored.collect()] == [0, 1]


@pytest.mark.parametrize("labels", [[], [(n, 1) for n in range(9)]])
def test_predicts_non_toxic_when_labels_are_empty_or_single_class(spark, labels):
    documents = table(spark, [(n, f"some words {n}") for n in range(9)])
    model = toxicity.train(documents, table(spark, labels, LABEL_SCHEMA))
    assert model.score(documents).where("predicted = 0").count() == 9
    assert model.score(table(spark, [])).count() == 0
