import random

import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import random_text, table
from wattledger.llm import simhash
from wattledger.llm.components import connected_components


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [words[n : n + 4] for n in range(max(len(words) - 3, bool(words)))]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(fingerprints, max_distance):
    labels = {}
    for root in sorted(fingerprints):
        stack = [] if root in labels else [root]
        while stack:
            labels[node := stack.pop()] = root
            neighbours = [
                other
                for other in fingerprints
                if (fingerprints[node] ^ fingerprints[other]).bit_count()
                <= max_distance
            ]
            stack += [
                other
                for other in neighbours
                if other not in labels and other not in stack
            ]
    return labels


def test_groups_match_all_pairs_comparison(spark):
    rng = random.Random(1)
    texts = {
        -1: None,
        0: "",
        1: " \v\n",
        2: "ONE Été",
        3: "one\tÉté",
        4: "one été",
        5: random_text(rng, 40_000),
    }
    for cluster in range(5):
        words = random_text(rng, 400).split()
        for edit in range(12):
            words[rng.randrange(400)] = "changed"
            texts[100 * cluster + 99 - edit] = " ".join(words)
    rows = [*texts.items(), (2, texts[2]), (None, "no id")]

    actual = simhash.find_near_duplicate_groups(
        table(spark, rows, clash="fingerprint node component_id")
    ).collect()
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    assert sorted((row.doc_id, row.fingerprint % 2**64) for row in actual) == sorted(
        fingerprints.items()
    )
    assert {
        row.doc_id: row.component_id for row in actual
    } == reference_connected_components(fingerprints, 4)
    assert 5 < len({row.component_id for row in actual}) < 50


@pytest.mark.parametrize(
    ("distance", "cell_variants"), [(4, 2**21), (3, 12_000), (0, 100)]
)
def test_connects_pairs_within_hamming_distance_even_when_cells_are_split(
    spark, distance, cell_variants
):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(4)]
    values = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 4)))
        for centre in centres * 60
    }
    fingerprints = dict(enumerate(values))
    signed_rows = [
        (node, (value + 2**63) % 2**64 - 2**63) for node, value in fingerprints.items()
    ]
    nodes_df = table(spark, signed_rows, "node long, fingerprint long")

    components = dict(
        connected_components(
            simhash.link_fingerprints(nodes_df, distance, cell_variants)
        ).collect()
    )
    assert {
        node: components.get(node, node) for node in fingerprints
    } == reference_connected_components(fingerprints, distance)


def test_long_path_forms_single_component(spark):
    path = random.Random(5).sample(range(40), 40)
    edges_df = table(
        spark,
        [*zip(path, path[1:], strict=False), (70, 70), (90, 80)],
        "a long, b long",
    )
    assert dict(connected_components(edges_df).collect()) == {
        **dict.fromkeys(range(1, 40), 0),
        90: 80,
    }


def test_empty_input_returns_no_groups(spark):
    assert simhash.find_near_duplicate_groups(table(spark, [])).count() == 0
