import math
import os
import random
from collections import Counter, defaultdict
from functools import cache
from itertools import pairwise
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import random_text, table
from wattledger.llm import chains, corpus_index
from wattledger.llm.packing import assemble_sequences, pack_documents
from wattledger.llm.retrieval import CorpusStatistics, IndexShard
from wattledger.llm.tokens import DEFAULT_VOCABULARY, Vocabulary, WordEncoder

FRAGMENTS = [*" \n\t\r\x1c\x85\xa0  　\0a1.é😀", "  ", "'s", "the", "<|endoftext|>"]


@cache
def plain_tokenizer():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    )


@cache
def forgetful_encoder():
    return WordEncoder(plain_tokenizer().to_str(), capacity=40)


def reference_token_ids(text):
    return plain_tokenizer().encode(text or "", add_special_tokens=False).ids


@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
@settings(deadline=None, max_examples=400)
def test_word_encoder_matches_reference_tokenizer(texts):
    encoded = forgetful_encoder().encode([text.encode() for text in texts])
    assert [ids.tolist() for ids in encoded] == [
        reference_token_ids(text) for text in texts
    ]


def test_rejects_tokenizer_with_incompatible_word_boundaries(spark):
    with pytest.raises(ValueError):
        Vocabulary(spark, str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


def test_pieces_reconstruct_documents_and_fill_sequences(spark):
    rng = random.Random(1)
    rows = [(1, None), (2, ""), (None, "no id"), (3, random_text(rng, 5000))] + [
        (n, "a copy") for n in range(10, 60)
    ]
    rows += [(n, random_text(rng, rng.randint(1, 60))) for n in range(100, 200)]
    documents = table(spark, rows, clash="shard ids start")
    packed_df = pack_documents(
        documents, Vocabulary(spark), window=64, shard_bytes=20_000
    ).cache()
    pieces = packed_df.collect()
    sequences = assemble_sequences(packed_df, 64, pad_id=7).collect()

    tokens_by_doc = defaultdict(list)
    tokens_by_sequence = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(tokens_by_doc[piece.doc_id])
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert tokens_by_doc == {
        doc_id: [*reference_token_ids(text), 0] for doc_id, text in rows
    }
    assert all(
        (p.length * 4, p.doc_tokens) == (len(p.ids), len(tokens_by_doc[p.doc_id]))
        for p in pieces
    )

    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == len(tokens_by_sequence[piece.sequence_id])
        tokens_by_sequence[piece.sequence_id] += np.frombuffer(
            piece.ids, "<u4"
        ).tolist()
    padded = {
        sequence_id: ids + [7] * (64 - len(ids))
        for sequence_id, ids in tokens_by_sequence.items()
    }
    assert {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in sequences
    } == padded
    assert (
        sum(len(ids) < 64 for ids in tokens_by_sequence.values())
        <= len({sequence_id >> 32 for sequence_id in tokens_by_sequence})
        > 1
    )


def test_packing_preserves_duplicates_and_handles_empty_input(spark):
    assert (
        pack_documents(table(spark, [(1, "twice")] * 2), Vocabulary(spark)).count() == 2
    )
    assert pack_documents(table(spark, []), Vocabulary(spark)).count() == 0


def test_packs_same_topic_documents_together(spark):
    rng = random.Random(2)
    rows = [
        (n, " ".join(f"t{n % 4}w{rng.randrange(12)}" for _ in range(20)))
        for n in range(80)
    ]
    packed_df = pack_documents(
        table(spark, rows), Vocabulary(spark), window=256
    ).orderBy("sequence_id", "offset")
    assert (
        sum(a.doc_id % 4 != b.doc_id % 4 for a, b in pairwise(packed_df.collect())) == 3
    )


def test_neighbours_match_reference_bm25_ranking_with_full_recall(spark):
    rng = random.Random(3)
    term_counts = [
        Counter(f"w{int(rng.expovariate(0.03))}" for _ in range(rng.randint(3, 25)))
        for _ in range(60)
    ]
    texts = [" ".join(tf.elements()) for tf in term_counts]
    statistics = CorpusStatistics.of(
        table(spark, list(enumerate(texts))).selectExpr("binary(text) as text")
    )
    index = IndexShard(pa.array(texts).cast("binary"), statistics)
    unused = np.arange(60) % 5 > 0

    def bm25_score(tf):
        length_norm = 1.2 * (
            0.25 + 0.75 * tf.total() / np.mean([other.total() for other in term_counts])
        )
        doc_freqs = {
            term: sum(term in other for other in term_counts) for term in term_counts[0]
        }
        return sum(
            math.log1p((60.5 - n) / (n + 0.5)) * tf[t] * 2.2 / (tf[t] + length_norm)
            for t, n in doc_freqs.items()
        )

    expected = sorted(
        (n for n in range(60) if unused[n] and bm25_score(term_counts[n])),
        key=lambda n: -round(bm25_score(term_counts[n]), 5),
    )
    assert list(index.neighbours(0, unused, query_terms=100)) == expected
    assert sorted(index.neighbours(0, unused, query_terms=1)) == sorted(expected)


def reference_bm25_weights(texts):
    """Return a mapping of terms to BM25 weights for each text."""
    term_counts = [Counter(text.split()) for text in texts]
    doc_freqs = Counter(term for tf in term_counts for term in tf)
    avg_doc_length = np.mean([tf.total() for tf in term_counts])
    idf = {
        term: math.log1p((len(term_counts) - n + 0.5) / (n + 0.5))
        for term, n in doc_freqs.items()
    }
    return [
        {
            t: idf[t] * n * 2.2 / (n + 0.3 + 0.9 * tf.total() / avg_doc_length)
            for t, n in tf.items()
        }
        for tf in term_counts
    ]


def reference_bm25_scores(texts):
    weights = reference_bm25_weights(texts)
    return np.array(
        [
            [sum(candidate.get(term, 0) for term in query) for candidate in weights]
            for query in weights
        ]
    )


def test_seeds_retrieve_top_neighbours_across_shards(spark):
    rng = random.Random(4)
    texts = [" ".join(f"w{rng.randrange(300)}" for _ in range(20)) for _ in range(128)]
    documents = table(spark, list(enumerate(texts)))
    pieces_by_chain = defaultdict(list)
    packed_df = pack_documents(
        documents, Vocabulary(spark), window=256, shard_bytes=3000
    )
    for piece in packed_df.orderBy("sequence_id", "offset").collect():
        pieces_by_chain[piece.sequence_id >> 32].append(piece)

    # Each chain's first window is filled first, so documents starting in later windows were still candidates.
    later_doc_ids = [
        p.doc_id
        for chain in pieces_by_chain.values()
        for p in chain
        if p.start == 0 and p.sequence_id % 2**32
    ]
    scores, hits = reference_bm25_scores(texts), []
    for chain_id, (seed, *other_pieces) in pieces_by_chain.items():
        if chain_id < max(pieces_by_chain):
            neighbour_ids = [
                piece.doc_id
                for piece in other_pieces
                if piece.sequence_id == seed.sequence_id
            ]
            hits += list(
                scores[seed.doc_id, neighbour_ids]
                > scores[seed.doc_id, later_doc_ids].max() - 1e-4
            )
    assert len(hits) > 10 and np.mean(hits) == 1


def test_competing_seeds_get_top_unused_document_across_shards(spark, monkeypatch):
    rng = random.Random(5)
    texts = [
        " ".join(f"w{int(rng.expovariate(0.02))}" for _ in range(rng.randint(3, 25)))
        for _ in range(200)
    ]
    texts += ["w1 w2 one of very many copies"] * 120 + ["", "alone"]
    rng.shuffle(texts)
    placements = []
    original_place = chains.Chains._place
    monkeypatch.setattr(chains, "_BLOCK_QUERIES", 8)
    monkeypatch.setattr(
        chains.Chains,
        "_place",
        lambda self, chain, doc_index: placements.append(
            (chain.number, chain.seed, doc_index)
        )
        or original_place(self, chain, doc_index),
    )
    packed_df = pack_documents(
        table(spark, list(enumerate(texts))),
        Vocabulary(spark),
        window=128,
        shard_bytes=4000,
    )

    scores = reference_bm25_scores(texts)
    unused = np.ones(len(texts), bool)
    seeds = {}
    for chain_id, seed, doc_index in placements:
        if seed == doc_index:
            assert doc_index == unused.argmax() and (
                chain_id not in seeds or not scores[seeds[chain_id], unused].any()
            )
        else:
            assert (
                doc_index
                == np.flatnonzero(
                    unused & (scores[seed] > scores[seed, unused].max() - 1e-5)
                )[0]
            )
        unused[doc_index], seeds[chain_id] = False, seed
    assert len(placements) == len(texts) and not unused.any()
    assert (
        packed_df.groupBy("sequence_id")
        .sum("length")
        .where("`sum(length)` != 128")
        .count()
        <= 1
    )


def test_single_chain_order_is_independent_of_sharding(spark):
    rng = random.Random(6)
    documents = table(
        spark, [(n, random_text(rng, rng.randint(0, 30))) for n in range(12)]
    )

    def collect_ordered_pieces(**kwargs):
        packed_df = pack_documents(
            documents, Vocabulary(spark), window=256, query_terms=2, **kwargs
        )
        return packed_df.orderBy("sequence_id", "offset").drop("sequence_id").collect()

    assert collect_ordered_pieces(shard_bytes=500) == collect_ordered_pieces()


def test_search_loads_one_large_shard_at_a_time(spark, monkeypatch):
    rng = random.Random(7)
    original_read_shards = corpus_index.read_shards
    rows = [
        (n, " ".join(f"w{word}" for word in rng.sample(range(1000), 500)))
        for n in range(1500)
    ]
    texts_df = (
        table(spark, rows).selectExpr("doc_id", "binary(text) as text").coalesce(1)
    )
    statistics = spark.sparkContext.broadcast(vars(CorpusStatistics.of(texts_df)))
    index = corpus_index.CorpusIndex(
        texts_df, statistics, Vocabulary(spark), query_terms=32, shard_bytes=1_500_000
    )

    def read_single_shard_batches(batches, numbers):
        for batch in batches:
            if len(batch) > 1:
                raise MemoryError(f"{len(batch)} shards at once")
            yield from original_read_shards([batch], numbers)

    monkeypatch.setattr(corpus_index, "read_shards", read_single_shard_batches)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    results = index.search(
        np.array([5, 1400]), np.array([0, 0]), np.array([1, 1]), np.ones(1500, bool)
    )
    assert [matches.tolist() for matches in results] == [[5], [1400]]


def test_plain_words_skip_pre_tokenization_regardless_of_trailing_punctuation(
    monkeypatch,
):
    encoder = WordEncoder(plain_tokenizer().to_str())
    text = " kettle kettle kettle, kettle.\nGröße"
    monkeypatch.setattr(encoder, "_tokenizer", Mock(wraps=plain_tokenizer()))
    assert encoder.encode([text.encode()])[0].tolist() == reference_token_ids(text)
    tokenizer_inputs = [
        string
        for call in encoder._tokenizer.encode_batch_fast.call_args_list
        for string in call.args[0]
    ]
    assert tokenizer_inputs == [",", "."]


@pytest.mark.parametrize("added", [[], ["ettl"], ["<a.b>"]])
def test_encodes_added_tokens_and_words_with_shared_prefix_and_suffix(added):
    tokenizer = Tokenizer.from_str(plain_tokenizer().to_str())
    tokenizer.add_tokens(added)
    encoder = WordEncoder(tokenizer.to_str())
    unicode_text = " ".join(f"a{chr(code_point)}s" for code_point in range(0x500))
    for text in (
        " kettle <a.b>",
        " abcdefghXstuvwxyz",
        " abcdefghYstuvwxyz",
        " abcdefghXstuvwxyz",
        unicode_text,
    ):
        assert (
            encoder.encode([text.encode()])[0].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )
