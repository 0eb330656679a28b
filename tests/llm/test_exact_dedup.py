import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from tests.llm.support import table
from wattledger.llm.exact_dedup import DedupStore, find_exact_copies


def brute_force_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[ \t-\r]", "", text or "")].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    return Counter(
        (
            member[2],
            min(members)[2],
            len(members),
            rank == 0,
            sha256(content.encode()).hexdigest(),
        )
        for content, members in groups.items()
        for rank, member in enumerate(sorted(members))
    )


def test_dedup_handles_edge_cases_ties_and_large_groups(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n\v\f\r"),
        (4, "a b"),
        (5, "ab "),
        (6, "a b"),
        (None, " ab"),
        (7, "A b"),
    ]
    rows += [
        (8, "😀" * 100_000),
        (9, "😀" * 100_000 + "\n"),
        (10, "twice"),
        (10, "twice"),
    ]
    rows += [(n, "the same") for n in range(100, 400)]
    result_df = find_exact_copies(
        table(spark, rows, clash="content digest locator n_chars kept")
    )
    assert Counter(map(tuple, result_df.collect())) == brute_force_dedup(rows)


def test_stream_recovers_state_after_crash_and_handles_hash_collisions(
    spark, tmp_path, monkeypatch
):
    first_batch = [(n, f"text {n}") for n in range(300)]
    second_batch = [(1000 + n, f"text {n}" + " " * (n % 2)) for n in range(250, 400)]
    store = DedupStore(spark, str(tmp_path), digest_bytes=1)
    store.deliver(table(spark, first_batch))
    store.start().awaitTermination()
    store.deliver(table(spark, second_batch))

    def record_and_crash(self, changes, original_record=DedupStore._record):
        original_record(self, changes)
        raise OSError("stopped before the commit")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped before the commit"
    ):
        patch.setattr(DedupStore, "_record", record_and_crash)
        store.start().awaitTermination()
    query = store.start()
    query.awaitTermination()

    assert Counter(map(tuple, store.verdicts().collect())) == brute_force_dedup(
        first_batch + second_batch
    )
    (state_operator,) = query.lastProgress["stateOperators"]
    assert state_operator["numRowsTotal"] <= 256
    assert any(name.startswith("rocksdb") for name in state_operator["customMetrics"])
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_running_stream_reads_only_files_with_matching_digests(spark, tmp_path):
    store = DedupStore(spark, str(tmp_path))
    store.deliver(table(spark, [(1, "never hit again")]))
    query = store.start(every="1 second")
    try:
        query.processAllAvailable()
        for file in tmp_path.glob("content/*.parquet"):
            file.write_text("made-up damage, which any read would trip over")
        store.deliver(table(spark, [(2, "new"), (3, "n e w")]).coalesce(1))
        query.processAllAvailable()
    finally:
        query.stop()
    groups_df = spark.read.parquet(f"{tmp_path}/groups").select(
        "keeper.doc_id", "group_size"
    )
    assert sorted(groups_df.collect()) == [(1, 1), (3, 2)]


def test_empty_input_returns_no_rows(spark):
    assert find_exact_copies(table(spark, [])).count() == 0
