"""Mix sources to target weights using hierarchical token budgets.

Documents are grouped into a hierarchy, such as domain, language and source. Available tokens are
aggregated bottom-up and the token budget is allocated top-down. A child that cannot fill its share
contributes all its tokens, and the shortfall is redistributed among its siblings by weight. It reaches
other branches only once all siblings are exhausted. Each leaf then samples its documents epoch by
epoch, in a seeded order per epoch, until its budget is met.

The hierarchy is a table with one row per node, so it scales to any number of leaves. Each leaf's
running total is computed in slices, which handles skew when one source holds most of the corpus.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.llm.corpus import deduplicate_by_id
from wattledger.operators.checkpoints import pin_columnar
from wattledger.operators.joins import join_lookup, null_safe_join
from wattledger.operators.ordered import with_running_totals


def weights_by(
    column: str, weights: Mapping[str, float], default: float = 0.0
) -> Column:
    """Map the values of ``column`` to weights, using ``default`` for nulls and unlisted values."""
    weight_map = F.create_map(
        *[
            F.lit(item)
            for value, weight in weights.items()
            for item in (value, float(weight))
        ]
    )
    return F.coalesce(
        F.try_element_at(weight_map, F.col(column)), F.lit(float(default))
    )


def mix_sources(
    documents: DataFrame,
    levels: Mapping[str, Column],
    total_tokens: int,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Sample ``total_tokens`` from ``documents`` (doc_id, n_tokens and the level columns), or all available if fewer.

    ``levels`` maps each hierarchy column, top level first, to a node's weight relative to its siblings:
    an expression over the columns at or above that level. Returns one row per sampled document and
    epoch: doc_id, the level columns, epoch, order (the seeded sort key within that epoch), n_tokens and
    tokens_taken, which is less than n_tokens only for the document truncated by a leaf's budget.

    Null is treated as a regular value in level columns. Nodes with a null, non-finite or non-positive
    weight are excluded, and documents with no tokens are never sampled. Ids are handled as in
    ``deduplicate_by_id``. Other columns are ignored, and empty input returns no rows.
    """
    level_cols = list(levels)
    deduplicated = deduplicate_by_id(
        documents.select("doc_id", *level_cols, "n_tokens").where("n_tokens > 0"),
        content="n_tokens",
    )
    budgets = plan_budgets(deduplicated, levels, total_tokens, max_epochs).where(
        "budget > 0"
    )
    quotas = budgets.selectExpr(
        *level_cols, "budget div tokens as whole_epochs", "budget % tokens as rest"
    )
    candidates = pin_columnar(
        join_lookup(deduplicated, quotas, level_cols, "inner").withColumn(
            "order", _sampling_key(seed, "whole_epochs")
        )
    )
    with_totals = with_running_totals(
        candidates, level_cols, ["order", "doc_id"], {"read": F.col("n_tokens")}
    )
    last_epoch_tokens = F.expr("least(n_tokens, rest - (read - n_tokens))")
    return (
        with_totals.withColumn("epoch", F.expr("explode(sequence(0L, whole_epochs))"))
        .withColumn(
            "tokens_taken",
            F.when(F.expr("epoch < whole_epochs"), F.col("n_tokens")).otherwise(
                last_epoch_tokens
            ),
        )
        .where("tokens_taken > 0")
        .select(
            "doc_id",
            *level_cols,
            "epoch",
            _sampling_key(seed, "epoch").alias("order"),
            "n_tokens",
            "tokens_taken",
        )
    )


def plan_budgets(
    documents: DataFrame,
    levels: Mapping[str, Column],
    total_tokens: int,
    max_epochs: int,
) -> DataFrame:
    """Return each weighted leaf's token count and integer budget, capped at ``max_epochs`` times that count."""
    if not levels or total_tokens < 0 or max_epochs < 1:
        raise ValueError(
            "A mix needs a level, a budget that is not negative, and at least one epoch."
        )
    level_cols = list(levels)
    leaves = documents.groupBy(*level_cols).agg(F.sum("n_tokens").alias("tokens"))
    for weight in levels.values():
        leaves = leaves.where((weight > 0) & (weight < float("inf")))
    leaves = pin_columnar(leaves)

    budgets = None
    for depth, weight in enumerate(levels.values()):
        parent_cols = level_cols[:depth]
        node_cols = level_cols[: depth + 1]
        children = leaves.groupBy(*node_cols).agg(F.sum("tokens").alias("tokens"))
        children = children.withColumns(
            {"weight": weight.cast("double"), "supply": F.col("tokens") * max_epochs}
        )
        if budgets is None:
            with_budget = children.withColumn("budget", F.lit(total_tokens))
        else:
            with_budget = null_safe_join(children, budgets.drop("tokens"), parent_cols)
        budgets = _allocate_child_budgets(
            with_budget, parent_cols, level_cols[depth]
        ).select(*node_cols, "tokens", "budget")
    return budgets


def _allocate_child_budgets(
    children: DataFrame, parent_cols: Sequence[str], name: str
) -> DataFrame:
    """Replace the parent's budget with each child's: min(supply, rate * weight), at the rate that allocates it all.

    This is weighted water-filling: children are exhausted in ascending order of supply / weight. Each
    child gives a candidate rate, assuming all earlier children are exhausted, and the actual rate is
    the maximum candidate.
    """
    sibling_window = Window.partitionBy(*parent_cols).orderBy(
        F.col("supply") / F.col("weight"), name
    )
    running_window = sibling_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    reverse_window = sibling_window.orderBy(
        (F.col("supply") / F.col("weight")).desc(), F.desc(name)
    )
    full_window = sibling_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_budget = F.col("budget") - (
        F.sum("supply").over(running_window) - F.col("supply")
    )
    return (
        children.withColumn(
            "rate", remaining_budget / F.sum("weight").over(reverse_window)
        )
        .withColumn(
            "share",
            F.least(F.col("supply"), F.max("rate").over(full_window) * F.col("weight")),
        )
        # Round the running total so that the integer budgets preserve the overall sum.
        .withColumn("spent", F.floor(F.sum("share").over(running_window) + 0.5))
        .withColumn(
            "budget",
            F.least(
                F.col("supply"),
                F.col("spent") - F.lag("spent", 1, 0).over(sibling_window),
            ),
        )
    )


def _sampling_key(seed: int, epoch_col: str) -> Column:
    return F.xxhash64(F.lit(seed), F.col(epoch_col), F.col("doc_id"))
