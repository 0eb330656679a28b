"""Select toxicity cues (words and word prefixes) and find the sentences that contain them."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.llm.arrays import run_starts, aggregate_counts, iter_text_chunks
from wattledger.llm.words import WordSpans

# Minimum log-likelihood ratio of association with toxic documents for a feature to be selected as a cue.
MIN_EVIDENCE = 8.0

_MIN_TOXIC_DOCUMENTS = 3
# Offensive terms tend to recur within a document, while incidental words do not. Each sentence containing
# a feature therefore counts as one vote, capped at this many per document.
_VOTES_PER_DOCUMENT = 3
_STEM_LENGTHS = range(3, 13)
# A sentence's log-odds before cue weights are added. A sentence with no cues scores 0.
_BIAS = -8.0


def select_cues(
    sample: DataFrame, max_features: int, max_cues: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features strongly associated with toxic documents, and the log-likelihood ratio of each."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in iter_text_chunks(batches):
            words = _tokenize_casefolded(texts)
            word_idx, hashes = map(
                np.concatenate, zip(*_extract_features(words), strict=True)
            )
            features, feature_idx = np.unique(hashes, return_inverse=True)
            doc_counts, votes = _count_documents_and_votes(
                words, word_idx, feature_idx, len(features)
            )
            yield pa.record_batch(
                {
                    "feature": features.view(np.int64),
                    "holders": doc_counts,
                    "votes": votes,
                }
            )

    partial_counts = sample.where("toxic").mapInArrow(
        count_features, "feature long, holders long, votes long"
    )
    totals = partial_counts.groupBy("feature").agg(
        F.sum("holders").alias("holders"), F.sum("votes").alias("votes")
    )
    frequent = totals.where(F.col("holders") >= _MIN_TOXIC_DOCUMENTS)
    table = (
        frequent.orderBy(F.desc("holders"), "feature")
        .limit(max_features)
        .drop("holders")
        .toArrow()
    )
    candidates, order = np.unique(
        table["feature"].to_numpy().view(np.uint64), return_index=True
    )
    finder_args_bc = sample.sparkSession.sparkContext.broadcast(
        (candidates, CueFinder.sieve_of(candidates))
    )

    def accumulate_votes(counters: np.ndarray, texts: list[bytes]) -> None:
        words = _tokenize_casefolded(texts)
        word_idx, cue_idx = CueFinder(*finder_args_bc.value).find(words)
        counters += _count_documents_and_votes(words, word_idx, cue_idx, len(counters))[
            1
        ]

    toxic_votes = table["votes"].to_numpy()[order]
    clean_votes = aggregate_counts(
        sample.where("not toxic"), len(candidates), accumulate_votes
    )
    class_counts = dict(sample.groupBy("toxic").count().collect())
    prior = (class_counts.get(True, 0) + 1) / (sum(class_counts.values()) + 2)
    precision = toxic_votes / (toxic_votes + clean_votes)
    llr = toxic_votes * np.log(precision / prior) + clean_votes * np.log(
        np.maximum(1 - precision, 1e-12) / (1 - prior)
    )
    # Precision must be more than a third of the way from the toxic class prior to 1.
    eligible = np.flatnonzero((precision > (1 + 2 * prior) / 3) & (llr >= MIN_EVIDENCE))
    selected = np.sort(eligible[np.argsort(-llr[eligible], kind="stable")[:max_cues]])
    return candidates[selected], llr[selected]


@dataclass(frozen=True)
class SentenceBags:
    """Sparse bag-of-cues features for sentences that contain at least one cue.

    ``document`` and ``number`` give each sentence's document and its position in that document.
    ``sentence`` and ``cue`` list the distinct (sentence, cue) pairs.
    """

    document: np.ndarray
    number: np.ndarray
    sentence: np.ndarray
    cue: np.ndarray

    @staticmethod
    def of(
        doc_idx: np.ndarray, sentence_numbers: np.ndarray, cue_idx: np.ndarray
    ) -> SentenceBags:
        sentence_keys, sentence_idx = np.unique(
            doc_idx << 32 | sentence_numbers, return_inverse=True
        )
        return SentenceBags(
            *np.divmod(sentence_keys, 2**32),
            *np.divmod(np.unique(sentence_idx << 32 | cue_idx), 2**32),
        )

    @staticmethod
    def gathered(matches: pa.ListArray) -> SentenceBags:
        """Rebuild the bags from the output of ``per_document``."""
        return SentenceBags.of(
            matches.value_parent_indices().to_numpy(),
            *np.divmod(matches.flatten().to_numpy(), 2**32),
        )

    def per_document(self, num_documents: int) -> list[np.ndarray]:
        ends = np.searchsorted(
            self.document[self.sentence], np.arange(1, num_documents)
        )
        return np.split(self.number[self.sentence] << 32 | self.cue, ends)

    def logits(self, weights: np.ndarray) -> np.ndarray:
        return _BIAS + np.bincount(self.sentence, weights[self.cue], len(self.document))

    def rates(self, logits: np.ndarray, num_documents: int) -> np.ndarray:
        return np.bincount(self.document, np.logaddexp(0, logits), num_documents)


class CueFinder:
    """Matches word features against sorted cues, using a bitmap prefilter to reject most non-matches cheaply."""

    def __init__(self, cues: np.ndarray, prefilter: np.ndarray | None = None) -> None:
        self._cues, self._sieve = cues, (
            self.sieve_of(cues) if prefilter is None else prefilter
        )

    @staticmethod
    def sieve_of(cues: np.ndarray) -> np.ndarray:
        prefilter = np.zeros(2**20, bool)
        prefilter[cues.view(np.int64) & (len(prefilter) - 1)] = True
        return prefilter

    def find(self, words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and cue index of every match."""
        candidates = []
        for word_idx, hashes in _extract_features(words):
            hits = np.flatnonzero(
                self._sieve[hashes.view(np.int64) & (len(self._sieve) - 1)]
            )
            candidates.append((word_idx[hits], hashes[hits]))
        word_idx, hashes = map(np.concatenate, zip(*candidates, strict=True))
        order = np.argsort(hashes)
        cue_idx = np.minimum(
            np.searchsorted(self._cues, hashes[order]), len(self._cues) - 1
        )
        is_cue = self._cues[cue_idx] == hashes[order]
        return word_idx[order[is_cue]], cue_idx[is_cue]

    def bags(self, texts: Sequence[bytes]) -> SentenceBags:
        words = _tokenize_casefolded(texts)
        word_idx, cue_idx = self.find(words)
        sentence_ends = _find_sentence_ends(words.joined)
        sentences_before_word = np.searchsorted(
            sentence_ends, words.starts[word_idx], side="right"
        )
        sentences_before_text = np.searchsorted(
            sentence_ends, words.text_starts[words.text[word_idx]], side="right"
        )
        return SentenceBags.of(
            words.text[word_idx], sentences_before_word - sentences_before_text, cue_idx
        )


def extract_sentences(text: bytes, sentence_numbers: np.ndarray) -> list[str]:
    """Return the original text of the sentences at the given positions."""
    bounds = [0, *_find_sentence_ends(text).tolist(), len(text)]
    return [
        text[bounds[n] : bounds[n + 1]].decode(errors="replace").strip()
        for n in sentence_numbers
    ]


def _tokenize_casefolded(texts: Sequence[bytes]) -> WordSpans:
    return WordSpans.of(
        [
            (
                text
                if text.isascii()
                else text.decode(errors="replace").casefold().encode()
            )
            for text in texts
        ]
    )


def _extract_features(words: WordSpans) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    yield np.arange(len(words.starts)), words.hashes()
    yield from map(words.stem_hashes, _STEM_LENGTHS)


def _count_documents_and_votes(
    words: WordSpans, word_idx: np.ndarray, feature_idx: np.ndarray, num_features: int
) -> list[np.ndarray]:
    """Compute each feature's document frequency and vote count from (word, feature) occurrences."""
    feature_idx, word_idx = np.divmod(np.sort(feature_idx << 32 | word_idx), 2**32)
    sentence_idx = np.searchsorted(
        _find_sentence_ends(words.joined), words.starts, side="right"
    )
    distinct = run_starts(feature_idx << 32 | sentence_idx[word_idx])
    feature_idx, doc_idx = feature_idx[distinct], words.text[word_idx[distinct]]
    starts = run_starts(feature_idx << 32 | doc_idx)
    votes = np.minimum(np.diff(starts, append=len(feature_idx)), _VOTES_PER_DOCUMENT)
    return [
        np.bincount(idx, minlength=num_features)
        for idx in (feature_idx[starts], feature_idx[starts].repeat(votes))
    ]


def _find_sentence_ends(text: bytes) -> np.ndarray:
    """Return sentence end offsets: after each newline, and after each space that follows ".", "?" or "!"."""
    data = np.frombuffer(text, np.uint8)
    is_end = data == ord("\n")
    is_end[1:] |= (data[1:] == ord(" ")) & (
        (data[:-1] == ord(".")) | (data[:-1] == ord("?")) | (data[:-1] == ord("!"))
    )
    return np.flatnonzero(is_end) + 1
