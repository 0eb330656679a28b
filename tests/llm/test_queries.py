"""Test the named queries and the pipeline on sample tables. The longest jobs run with simulated shuffle output loss."""

import html
import re
import zlib
from collections import Counter
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import table
from tests.llm.test_packing import reference_token_ids
from tests.llm.test_repeats import brute_force_remove_repeats
from tests.llm.test_simhash import reference_connected_components, reference_simhash
from tests.support.sql_comparison import assert_same_rows, run_sql
from wattledger.llm import duckdb_sql, queries, recipe
from wattledger.llm.extraction import main_text
from wattledger.operators.checkpoints import pin_columnar


def read_column_mapping(data_dir, name, key_column, value_column):
    columns = pq.read_table(f"{data_dir}/{name}.parquet").to_pydict()
    return dict(zip(columns[key_column], columns[value_column], strict=True))


@pytest.fixture(scope="module")
def texts(sample_dir):
    return read_column_mapping(sample_dir, "documents", "doc_id", "text")


@pytest.mark.parametrize("name", ["search_embeddings", "find_exact_copies"])
def test_query_matches_reference_sql(spark, sample_dir, name):
    expected = run_sql(getattr(duckdb_sql, name.upper()), sample_dir)
    assert_same_rows(getattr(queries, name)(spark, sample_dir).toArrow(), expected)


def test_toxicity_accuracy_on_holdout_set(spark, sample_dir, texts):
    rows = queries.score_toxicity(spark, sample_dir).collect()
    labels = read_column_mapping(sample_dir, "labels", "doc_id", "toxic")
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in texts
    }
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    )
    assert (
        confusion_matrix[0, 0] + confusion_matrix[1, 1]
        > 0.95 * confusion_matrix.total()
        > confusion_matrix[0, 0] + confusion_matrix[0, 1]
    )


def test_repeated_string_removal_matches_brute_force(
    spark, sample_dir, texts, losing_shuffle_output
):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(removed_spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (size, removed_spans, retained_bytes) in brute_force_remove_repeats(
            texts, 100
        ).items()
    ]
    assert (
        sorted(map(tuple, queries.remove_repeated_strings(spark, sample_dir).collect()))
        == expected
    )


def test_near_duplicate_groups_match_brute_force(
    spark, sample_dir, texts, losing_shuffle_output
):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in reference_connected_components(
            fingerprints, 4
        ).items()
    ]
    assert sorted(
        map(tuple, queries.group_near_duplicates(spark, sample_dir).collect())
    ) == sorted(expected)


def test_mix_matches_domain_weights(spark, sample_dir):
    tokens_by_domain = dict(
        queries.mix_documents(spark, sample_dir)
        .groupBy("domain")
        .sum("tokens_taken")
        .collect()
    )
    shares = {
        domain: tokens / sum(tokens_by_domain.values())
        for domain, tokens in tokens_by_domain.items()
    }
    assert shares == pytest.approx(recipe.DOMAIN_WEIGHTS, abs=1e-5)


def test_packed_piece_checksums_match_token_ids(spark, sample_dir, texts):
    token_bytes = {
        doc_id: b"".join(
            token_id.to_bytes(4, "little")
            for token_id in [*reference_token_ids(text), 0]
        )
        for doc_id, text in texts.items()
    }
    pieces = queries.pack_documents(spark, sample_dir).collect()
    assert all(
        p.ids_crc32
        == zlib.crc32(token_bytes[p.doc_id][4 * p.start : 4 * (p.start + p.length)])
        for p in pieces
    )
    assert 4 * sum(piece.length for piece in pieces) == sum(
        map(len, token_bytes.values())
    )
    assert (
        1024 * len({piece.sequence_id for piece in pieces})
        < sum(piece.length for piece in pieces) + 1024
    )


def test_extracted_text_matches_article_blocks(spark, sample_dir):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<br?>", "", b)).split())
                    for b in blocks
                ),
            )
        )

    expected = {
        page_id: extract_article(page)
        for page_id, page in read_column_mapping(
            sample_dir, "pages", "page_id", "html"
        ).items()
    }
    assert (
        dict(
            queries.extract_page_texts(spark, sample_dir)
            .select("page_id", "text")
            .collect()
        )
        == expected
    )


def test_block_heuristics_extract_articles_without_semantic_markup(sample_dir):
    actual, expected = Counter(), Counter()
    for page_id, page in read_column_mapping(
        sample_dir, "pages", "page_id", "html"
    ).items():
        generic_html = re.sub(
            r"(</?)(?:article|nav|footer|div [^>]*)>", r"\1div>", page
        )
        actual.update((page_id, word) for word in main_text(generic_html).split())
        expected.update((page_id, word) for word in main_text(page).split())
    assert (actual & expected).total() > 0.9 * max(actual.total(), expected.total())


def test_sharding_produces_eight_balanced_shards(spark, sample_dir, texts):
    sizes = dict(
        queries.shard_documents(spark, sample_dir)
        .groupBy("shard")
        .sum("size")
        .collect()
    )
    assert sorted(sizes) == list(range(8)) and sum(sizes.values()) == sum(
        len(t.encode()) + 1 for t in texts.values()
    )
    assert max(sizes.values()) < 1.1 * min(sizes.values())


def test_sizes_and_checksums_are_computed_after_sharding(
    spark, sample_dir, texts, monkeypatch
):
    original_assign_shards = queries.sharding.assign_shards

    def assign_shards_with_suffix(*args, **kwargs):
        return original_assign_shards(*args, **kwargs).selectExpr(
            "doc_id", "text || '!' as text", "shard", "slot"
        )

    monkeypatch.setattr(queries.sharding, "assign_shards", assign_shards_with_suffix)
    suffixed_texts = {doc_id: text.encode() + b"!" for doc_id, text in texts.items()}
    actual = {
        row.doc_id: (row.size, row.text_crc32)
        for row in queries.shard_documents(spark, sample_dir).collect()
    }
    assert actual == {
        doc_id: (len(text) + 1, zlib.crc32(text))
        for doc_id, text in suffixed_texts.items()
    }


def test_pipeline_applies_every_stage(
    spark, sample_dir, texts, monkeypatch, losing_shuffle_output
):
    stage_outputs = []
    monkeypatch.setattr(
        corpus_pipeline,
        "pin_columnar",
        lambda df: stage_outputs.append(pin_columnar(df)) or stage_outputs[-1],
    )
    packed_df = corpus_pipeline.run(spark, sample_dir)
    non_toxic, exact_deduped, near_deduped, mixed = (
        dict(docs.select("doc_id", "text").collect()) for docs in stage_outputs[:4]
    )

    assert all(
        docs.columns == pq.read_schema(f"{sample_dir}/documents.parquet").names
        for docs in stage_outputs[:4]
    )
    assert (
        texts.items()
        > non_toxic.items()
        > exact_deduped.items()
        > near_deduped.items()
        > mixed.items()
    )
    labelled_non_toxic_ids = {
        doc_id
        for doc_id, toxic in read_column_mapping(
            sample_dir, "labels", "doc_id", "toxic"
        ).items()
        if not toxic
    }
    assert len(labelled_non_toxic_ids & non_toxic.keys()) > 0.99 * len(
        labelled_non_toxic_ids
    )
    assert len(exact_deduped) == len(
        {"".join(text.split()) for text in non_toxic.values()}
    )
    components = reference_connected_components(
        {doc_id: reference_simhash(text) for doc_id, text in exact_deduped.items()}, 4
    )
    assert near_deduped.keys() == set(components.values())
    assert {row.doc_id for row in packed_df.select("doc_id").collect()} == mixed.keys()


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_edge_cases_and_empty_input(spark, tmp_path, stage):
    rows = [
        (1, None, None, None),
        (2, "", "en", "a"),
        (None, "no id", "en", "a"),
        (4, "long " * 50_000, "xx", "b"),
    ]
    schema = "doc_id long, text string, lang string, source string"
    conflicting_columns = "score kept chosen document domain n_tokens"
    table(spark, [(3, None), (4, 0)], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs = table(
        spark, rows + [(3, "twice", "en", None)] * 2, schema, conflicting_columns
    )

    result_df = stage(spark, docs, str(tmp_path))
    per_doc_df = (
        result_df.where("start = 0")
        if stage is corpus_pipeline.pack
        else result_df.where("score = 'other'")
    )
    is_dedup_stage = stage in (
        corpus_pipeline.drop_exact_copies,
        corpus_pipeline.drop_near_copies,
    )
    assert sorted(row.doc_id for row in per_doc_df.collect()) == (
        [1, 3, 4] if is_dedup_stage else [1, 2, 3, 4]
    )
    assert (
        stage(
            spark, table(spark, [], schema, conflicting_columns), str(tmp_path)
        ).count()
        == 0
    )
