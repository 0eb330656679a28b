"""Toxicity classification by multiple-instance learning: labels are per document, scores are per sentence.

A sentence's toxicity probability is a logistic function of its cues, which are words and word
prefixes. A document is toxic if any sentence is, so its score is the noisy-OR of the sentence scores.
A leak term models toxicity that no sentence explains; without it, length itself would look toxic.
Maximizing the label likelihood attributes each toxic label to the document's most likely toxic
sentences, so the same sentence scores can locate toxic content in any text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.llm.arrays import HASH_MULTIPLIER, chunk_texts
from wattledger.llm.corpus import to_utf8_bytes
from wattledger.llm.cues import (
    MIN_EVIDENCE,
    SentenceBags,
    CueFinder,
    select_cues,
    extract_sentences,
)
from wattledger.llm.words import WordSpans
from wattledger.operators.checkpoints import pin_columnar

THRESHOLD = 0.5

_STEPS, _STEP_SIZE, _FIRST_WEIGHT = 400, 0.3, 10.0
_PREDICTION_TYPE = pa.struct(
    [("score", pa.float64()), ("offending", pa.list_(pa.string()))]
)


@dataclass(frozen=True)
class ToxicityModel:
    """Cue hashes in ascending order, their weights, and the leak as a rate: -ln(1 - probability)."""

    cues: np.ndarray
    weights: np.ndarray
    leak: float

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``score`` (0 to 1), ``predicted`` (0 or 1) and ``offending``, the sentences that score 0.5 or more.

        Each row's full text is scored independently, without a shuffle. Null or empty text gets the leak
        probability, which is below 0.5. Existing columns with these names are replaced and all others are preserved.
        """

        @F.arrow_udf("struct<score:double,offending:array<string>>")
        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            finder = CueFinder(self.cues)
            for texts in batches:
                yield pa.array(
                    [
                        row
                        for chunk in chunk_texts(texts)
                        for row in self._judge(chunk, finder)
                    ],
                    _PREDICTION_TYPE,
                )

        prediction = F.col("score")
        return documents.withColumn(
            "score", predict.asNondeterministic()(to_utf8_bytes())
        ).withColumns(
            {
                "score": prediction["score"],
                "predicted": (prediction["score"] >= THRESHOLD).cast("int"),
                "offending": prediction["offending"],
            }
        )

    def _judge(
        self, texts: Sequence[bytes], finder: CueFinder
    ) -> Iterator[tuple[float, list[str]]]:
        bags = finder.bags(texts)
        logits = bags.logits(self.weights)
        scores = -np.expm1(-bags.rates(logits, len(texts)) - self.leak)
        toxic_doc_indices = bags.document[logits >= 0]
        toxic_sentence_indices = bags.number[logits >= 0]
        offsets = np.searchsorted(toxic_doc_indices, np.arange(len(texts) + 1))
        for text, score, start, end in zip(
            texts, scores, offsets[:-1], offsets[1:], strict=True
        ):
            yield score, (
                extract_sentences(text, toxic_sentence_indices[start:end])
                if start < end
                else []
            )


def is_held_out(doc_id: Column) -> Column:
    """Return whether an id is in the 20% held-out test split. Null ids are always held out."""
    return F.coalesce(
        F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True)
    )


def train(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 100_000,
    max_features: int = 2**20,
    max_cues: int = 4096,
) -> ToxicityModel:
    """Train a model on the ``documents`` (doc_id, text) that have a row in ``labels`` (doc_id, toxic).

    At most ``max_documents`` labels are used, sampled by a hash of the id. From the ``max_features`` most
    frequent words and stems in toxic documents, Spark selects the ``max_cues`` most informative; only
    their occurrences are collected for fitting. Null labels and ids are ignored, an id is toxic if any
    of its labels is, and exact duplicates and most near-duplicates count once. Unless both classes
    are present, the model has no cues and flags nothing.
    """

    @F.arrow_udf("long")
    def compute_min_hash(texts: pa.Array) -> pa.Array:
        return pa.array([_min_hash(text.as_py()) for text in texts], pa.int64())

    valid_labels = labels.where("doc_id is not null and toxic is not null")
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.expr("int(max(toxic)) > 0 as toxic")
    )
    sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id")).limit(max_documents)
    labelled_docs = pin_columnar(
        documents.select("doc_id", to_utf8_bytes().alias("text")).join(
            F.broadcast(sampled_labels), "doc_id"
        )
    )
    duplicate_groups = labelled_docs.withColumn(
        "min_hash", compute_min_hash("text")
    ).groupBy("min_hash", "toxic")
    training_docs = labelled_docs.join(
        F.broadcast(
            pin_columnar(duplicate_groups.agg(F.min("doc_id").alias("doc_id")))
        ),
        "doc_id",
        "semi",
    )
    cues, evidence = select_cues(training_docs, max_features, max_cues)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = CueFinder(cues)
        for batch in batches:
            doc_bags = [
                bag
                for texts in chunk_texts(batch["text"])
                for bag in finder.bags(texts).per_document(len(texts))
            ]
            yield batch.drop_columns("text").append_column(
                "found", pa.array(doc_bags, pa.list_(pa.int64()))
            )

    features = (
        training_docs.mapInArrow(
            extract_features, "doc_id long, toxic boolean, found array<long>"
        )
        .toArrow()
        .sort_by("doc_id")
    )
    weights, leak = _fit(
        SentenceBags.gathered(features["found"].combine_chunks()),
        features["toxic"].to_numpy(),
        evidence,
    )
    return ToxicityModel(cues[weights != 0], weights[weights != 0], leak)


def _fit(
    bags: SentenceBags, is_toxic: np.ndarray, evidence: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit the weights and leak by gradient descent (RMSProp) on the log loss, with an L1 penalty.

    A document's rate is the leak plus the sum of -ln(1 - p) over its sentences, and it is non-toxic with
    probability exp(-rate). All cue weights start high; those of redundant cues shrink to 0, and
    shrink faster when the evidence for the cue is weaker.
    """
    num_cues = len(evidence)
    l1_penalty = MIN_EVIDENCE / evidence
    params = np.append(np.full(num_cues, _FIRST_WEIGHT), np.log(0.01))
    mean_square = 0.0
    for step in range(_STEPS):
        logits = bags.logits(params[:-1])
        leak = np.exp(params[-1])
        rates = np.minimum(bags.rates(logits, len(is_toxic)) + leak, 50)
        rate_grad = np.where(is_toxic, -1 / np.expm1(rates), 1.0)
        logit_grad = rate_grad[bags.document] * np.exp(-np.logaddexp(0, -logits))
        gradient = np.append(
            np.bincount(bags.cue, logit_grad[bags.sentence], num_cues) + l1_penalty,
            leak * rate_grad.sum(),
        )
        mean_square = 0.9 * mean_square + 0.1 * gradient**2
        params -= (
            _STEP_SIZE * (1 - step / _STEPS) * gradient / np.sqrt(mean_square + 0.01)
        )
        params[:-1], params[-1] = np.maximum(params[:-1], 0), np.clip(
            params[-1], np.log(1e-4), np.log(0.5)
        )
    return params[:-1], float(np.exp(params[-1]))


def _min_hash(text: bytes) -> int:
    """Return the MinHash of the text's word trigrams, which near-duplicates are likely to share."""
    hashes = np.append(WordSpans.of([text]).hashes(), np.zeros(2, np.uint64))
    return int(
        ((hashes[:-2] * HASH_MULTIPLIER + hashes[1:-1]) * HASH_MULTIPLIER + hashes[2:])
        .view(np.int64)
        .min(initial=2**63 - 1)
    )
