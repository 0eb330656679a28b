from collections import Counter

from pyspark.sql import functions as F

from tests.llm.support import table
from wattledger.llm.mixing import mix_sources, plan_budgets, weights_by

SCHEMA = "doc_id long, domain string, source string, n_tokens long"


def mixture_weights():
    return {
        "domain": weights_by("domain", {"web": 1, "books": 1}),
        "source": weights_by("source", {"a": 3}, 1),
    }


def collect_budgets(spark, total_tokens, max_epochs=1):
    rows = [
        (1, "web", "a", 100),
        (2, "web", "b", 500),
        (3, "books", "a", 5000),
        (4, "books", None, 5000),
    ]
    budgets_df = plan_budgets(
        table(spark, [*rows, (5, "spam", "a", 900)], SCHEMA),
        mixture_weights(),
        total_tokens,
        max_epochs,
    )
    return [
        row.budget
        for row in budgets_df.orderBy(
            F.desc("domain"), F.asc_nulls_last("source")
        ).collect()
    ]


def test_redistributes_shortfall_to_sibling_sources_before_other_domains(spark):
    assert collect_budgets(spark, 200) == [75, 25, 75, 25]
    assert collect_budgets(spark, 800) == [100, 300, 300, 100]
    assert collect_budgets(spark, 2000) == [100, 500, 1050, 350]
    assert collect_budgets(spark, 2000, max_epochs=2) == [200, 800, 750, 250]
    assert collect_budgets(spark, 10**12) == [100, 500, 5000, 5000]


def test_each_source_fills_exact_budget_in_epoch_and_hash_order(spark, any_size):
    rows = [(n, "web", "hot", 1 + n % 7) for n in range(600)] + [
        (n, "books", None, 30) for n in range(600, 610)
    ]
    edge_cases = [
        rows[0],
        (None, "web", "hot", 9),
        (700, "web", "hot", None),
        (701, "web", "hot", 0),
        (702, None, "a", 9),
    ]
    documents = table(spark, rows + edge_cases, SCHEMA, clash="epoch order rest budget")
    sampled_rows = mix_sources(
        documents, mixture_weights(), 1501, max_epochs=3, seed=7
    ).collect()

    token_counts = Counter()
    for row in sampled_rows:
        token_counts[row.domain, row.epoch] += row.tokens_taken
    assert token_counts == {
        ("books", 0): 300,
        ("books", 1): 300,
        ("books", 2): 151,
        ("web", 0): 750,
    }
    assert len({(row.doc_id, row.epoch) for row in sampled_rows}) == len(sampled_rows)

    web_rows = sorted(
        (row for row in sampled_rows if row.domain == "web"), key=lambda row: row.order
    )
    expected_df = (
        spark.range(600).orderBy(F.expr("xxhash64(7, 0L, id)")).limit(len(web_rows))
    )
    assert [row.doc_id for row in web_rows] == [row.id for row in expected_df.collect()]
    assert all(row.tokens_taken == row.n_tokens for row in web_rows[:-1])


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(table(spark, [], SCHEMA), mixture_weights(), 100).count() == 0
