"""Predict product categories from names using association rules and weighted token voting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.tokens import normalized_tokens
from shelfrank.models.holdout import held_out
from shelfrank.operators.joins import lookup_join
from shelfrank.storage.scratch import materialize

# Votes are integers so that identical names get identical totals regardless of summation order.
_VOTES_FOR_CERTAINTY = 1_000_000


def fit_token_rules(examples: DataFrame) -> DataFrame:
    """Fit (`token`, `category_id`, `votes`) rules on examples with `name_tokens` and `category_id`.

    Each token gets one rule, which votes for its most frequent category, weighted by the share of
    its examples in that category. Every rule has at least one vote, however low its confidence.
    """
    token = F.explode(normalized_tokens("name_tokens")).alias("token")
    counts = (
        examples.select(token, "category_id").groupBy("token", "category_id").count()
    )
    return counts.groupBy("token").agg(
        F.expr("min_by(category_id, struct(-count, category_id)) AS category_id"),
        F.expr(
            f"ceil({_VOTES_FOR_CERTAINTY} * max(count) / (sum(count) + 1)) AS votes"
        ),
    )


def predict_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Return `held_out` and `predicted_category_id` for every product with a name.

    Held-out items are excluded from training. Names that match no rule fall back to the most
    frequent category.
    """
    item_categories = categories.distinct()
    categorized = (
        item_categories.select("item_id")
        .distinct()
        .withColumn("categorized", F.lit(True))
    )
    items = materialize(
        products.filter("name_tokens IS NOT NULL")
        .join(categorized, "item_id", "left")
        .select(
            "item_id",
            "name_tokens",
            held_out("item_id", "categorized").alias("held_out"),
        )
    )
    examples = lookup_join(
        item_categories, items.filter("NOT held_out"), ["item_id"], "inner"
    )

    top_category = F.expr("min_by(category_id, struct(-votes, category_id))")
    category_counts = examples.groupBy("category_id").agg(F.count("*").alias("votes"))
    fallback_category = category_counts.agg(top_category).scalar()

    item_tokens = items.select(
        "item_id", F.explode(normalized_tokens("name_tokens")).alias("token")
    )
    predictions = (
        lookup_join(item_tokens, fit_token_rules(examples), ["token"], "inner")
        .groupBy("item_id", "category_id")
        .agg(F.sum("votes").alias("votes"))
        .groupBy("item_id")
        .agg(top_category.alias("winner"))
    )
    return items.join(predictions, "item_id", "left").select(
        "item_id",
        "held_out",
        F.coalesce("winner", fallback_category).alias("predicted_category_id"),
    )
