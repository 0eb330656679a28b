"""Training label selection and target weights shared by the named queries and the corpus pipeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.llm import mixing, toxicity
from wattledger.llm.tokens import Vocabulary
from wattledger.operators.checkpoints import pin_columnar

# Curated sources for each domain. Any other source defaults to the "web" domain.
DOMAIN_SOURCES = {
    "books": ("src1", "src2", "src3", "src4"),
    "news": ("src5", "src6", "src7", "src8", "src9"),
    "science": ("src10", "src11"),
}
DOMAIN_WEIGHTS = {"web": 0.45, "books": 0.25, "news": 0.15, "science": 0.15}
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.15}
OTHER_LANGUAGE_WEIGHT = 0.01


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame
) -> toxicity.ToxicityModel:
    return toxicity.train(
        documents, labels.where(~toxicity.is_held_out(F.col("doc_id")))
    )


def sample_target_mix(documents: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Sample ``share`` times the total token count at the target weights. Counts include end-of-document tokens."""
    token_count = (Vocabulary(documents.sparkSession).count() + 1).alias("n_tokens")
    doc_sizes = pin_columnar(
        documents.select(
            "doc_id", _domain().alias("domain"), "lang", "source", token_count
        )
    )
    weights_by_level = {
        "domain": mixing.weights_by("domain", DOMAIN_WEIGHTS),
        "lang": mixing.weights_by("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        "source": F.lit(1.0),
    }
    total_tokens = doc_sizes.agg(F.sum("n_tokens")).first()[0] or 0
    return mixing.mix_sources(
        doc_sizes, weights_by_level, round(share * total_tokens), max_epochs
    )


def _domain() -> Column:
    domain_cases = [
        F.when(F.col("source").isin(*sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    ]
    return F.coalesce(*domain_cases, F.lit("web"))
