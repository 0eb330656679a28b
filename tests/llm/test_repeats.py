import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import random_text, table
from tests.support.plans import get_query_plan
from wattledger.llm.repeats import remove_repeats
from wattledger.llm.run_index import RunIndex
from wattledger.settings import create_session_with_overrides

PASSAGES = st.lists(
    st.text("ab\0", min_size=1, max_size=30).map(str.encode), min_size=1, max_size=6
)


def brute_force_remove_repeats(texts, min_bytes):
    """Map each doc_id to its original size in bytes, removed spans and retained bytes."""
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        removed_mask = np.zeros(len(data) + 2, bool)
        for start in range(len(data) - min_bytes + 1):
            if data[start : start + min_bytes] in seen:
                removed_mask[start + 1 : start + 1 + min_bytes] = True
            seen.add(data[start : start + min_bytes])
        boundaries = np.flatnonzero(np.diff(removed_mask)).tolist()
        retained_bytes = np.frombuffer(data, np.uint8)[~removed_mask[1:-1]].tobytes()
        results[doc_id] = (
            len(data),
            list(zip(boundaries[::2], boundaries[1::2], strict=True)),
            retained_bytes,
        )
    return results


def collect_results(df):
    return {
        row.doc_id: (
            row.n_bytes,
            [tuple(span) for span in row.removed],
            bytes(row.kept),
        )
        for row in df.collect()
    }


@given(PASSAGES)
@settings(deadline=None)
def test_matching_statistics_return_suffix_array_predecessor(passages):
    symbols = [
        symbol
        for n, passage in enumerate(passages)
        for symbol in (*passage, n - len(passages))
    ]
    suffix_array = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    predecessors = dict(zip(suffix_array[1:], suffix_array[:-1], strict=True))

    steps = RunIndex.of(passages).matching_statistics()
    statistics = [entry for step in steps for entry in zip(*step, strict=True)]
    assert len(statistics) == sum(map(len, passages))
    for position, source, length in statistics:
        assert source == predecessors[position]
        assert length == len(
            os.path.commonprefix([symbols[position:], symbols[source:]])
        )


def test_duplicates_add_minimal_index_overhead():
    passage = random_text(random.Random(1), 150).encode()
    assert (
        len(RunIndex.of([passage] * 100).heads)
        < len(RunIndex.of([passage]).heads) + 110
    )


def test_removes_injected_repeats_and_handles_edge_cases(spark):
    rng = random.Random(2)
    shared_text = random_text(rng, 60)
    long_text = random_text(rng, 30_000)
    texts = {
        -5: None,
        0: "",
        1: random_text(rng, 40) + shared_text,
        2: shared_text + random_text(rng, 40),
        3: "a" * 5000,
        4: "é" * 50,
        5: "é" * 50,
        6: "q" * 99,
        7: "q" * 101,
        8: long_text,
        9: long_text[:70_000] + "!" + long_text[70_000:],
        10: shared_text[:60],
        11: shared_text[60:120],
    }
    rows = [*texts.items(), (1, texts[1]), (2, ""), (None, shared_text)]
    result_df = remove_repeats(table(spark, rows, clash="removed kept origin start"))
    assert collect_results(result_df) == brute_force_remove_repeats(texts, 100)


def test_frequent_passage_is_deduplicated_across_shards(spark):
    rng = random.Random(3)
    shared_text = random_text(rng, 8)
    texts = {
        n: "".join(rng.choices("ab", k=12))
        + shared_text
        + "".join(rng.choices("ab", k=12))
        for n in range(150)
    }
    result_df = remove_repeats(
        table(spark, list(texts.items())), min_bytes=20, shard_bytes=1500
    )
    assert collect_results(result_df) == brute_force_remove_repeats(texts, 20)


def test_handles_empty_input_and_rejects_invalid_min_bytes(spark):
    assert remove_repeats(table(spark, [])).count() == 0
    with pytest.raises(ValueError):
        remove_repeats(table(spark, []), min_bytes=0)


def test_avoids_shuffling_texts_when_few_spans_are_removed(spark):
    session = create_session_with_overrides(
        spark, {"spark.sql.autoBroadcastJoinThreshold": 1}
    )
    texts = {1: "ab" * 80, 2: "ab" * 70 + "c", 3: "short"}
    result_df = remove_repeats(table(session, list(texts.items())))
    assert "hashpartitioning" not in get_query_plan(result_df)
    assert collect_results(result_df) == brute_force_remove_repeats(texts, 100)


def test_removes_repeats_when_spans_exceed_broadcast_limit(spark, as_if_huge):
    texts = {1: "ab" * 80, 2: "ab" * 70 + "c", 3: "short", 4: None}
    assert collect_results(
        remove_repeats(table(spark, list(texts.items())))
    ) == brute_force_remove_repeats(texts, 100)
