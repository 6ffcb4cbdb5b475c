"""Extract complaint themes from the reviews of flagged orders."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.functions import money
from paytally.learning.review_text import tokenize
from paytally.models.reconciliation import FLAGGED, order_balances
from paytally.models.staging import stg_order_reviews
from paytally.operators.components import connected_components
from paytally.operators.joins import join_dimension
from paytally.operators.rows import top_n_per_group
from paytally.sources.scratch import materialize

LANGUAGE = "portuguese"
NO_THEME = "(other)"
GENERAL_COMPLAINT_THEME = "(general discontent)"
# Words below this odds ratio indicate general dissatisfaction rather than a specific payment issue.
_SPECIFICITY_THRESHOLD = 4
# Critical value of the log-likelihood ratio test at p = 0.001.
_SIGNIFICANCE_THRESHOLD = 10.83
# Minimum cosine similarity between two words' order sets to link them into one theme.
_ASSOCIATION_THRESHOLD = 0.25


def _tokenize_sentences(balances: DataFrame, reviews: DataFrame) -> DataFrame:
    """Split review titles and messages into tokenized sentences, joined to the order's reconciliation outcome."""
    outcomes = balances.selectExpr(
        "order_id", "recon_status", "paid_minus_value", f"{FLAGGED} AS is_flagged"
    )
    text = "concat_ws('.', comment_title, comment_message)"
    sentences = reviews.selectExpr(
        "order_id", rf"explode(split({text}, r'[.!?;\r\n]+')) AS sentence"
    )
    tokenized = sentences.select(
        "order_id", F.array_join(tokenize("sentence"), " ").alias("sentence")
    )
    return materialize(join_dimension(tokenized, outcomes, "order_id", "inner")).where(
        "sentence != ''"
    )


def _find_significant_words(
    order_words: DataFrame, flagged_total: int, other_total: int
) -> DataFrame:
    """Find words significantly more frequent in flagged orders than in reconciled ones, with their ``strength``.

    Uses the likelihood-ratio test, which is robust for rare words. See Dunning, "Accurate Methods for the
    Statistics of Surprise and Coincidence" (1993). Strength is the log odds ratio minus its standard error.
    """
    counts = order_words.groupBy("word").agg(
        F.expr("count_if(is_flagged) AS flagged"),
        F.expr("count_if(NOT is_flagged) AS other"),
    )
    flagged, other = F.col("flagged"), F.col("other")
    pooled_rate = (flagged + other) / max(flagged_total + other_total, 1)
    likelihood_ratio = 2 * sum(
        F.when(
            observed > 0, observed * F.log(F.try_divide(observed, pooled_rate * total))
        ).otherwise(0)
        for observed, total in ((flagged, flagged_total), (other, other_total))
    )
    cells = [
        count + 0.5
        for count in (flagged, flagged_total - flagged, other, other_total - other)
    ]
    odds_ratio = cells[0] * cells[3] / (cells[1] * cells[2])
    strength = F.log(odds_ratio) - F.sqrt(sum(1 / cell for cell in cells))
    significant = counts.where(
        (flagged > 1) & (likelihood_ratio >= _SIGNIFICANCE_THRESHOLD) & (strength > 0)
    )
    return significant.select(
        "word", odds_ratio.alias("odds_ratio"), strength.alias("strength")
    )


def _top_values_per_theme(
    df: DataFrame, value_col: str, n: int, output_col: str
) -> DataFrame:
    """Return the ``n`` most frequent values per theme as a comma-separated string."""
    counts = df.groupBy("theme", value_col).agg(F.expr("count(*) AS uses"))
    top_values = top_n_per_group(
        counts, ["theme"], [F.desc("uses"), F.length(value_col), value_col], n, "place"
    )
    sorted_values = f"sort_array(collect_list(struct(place, {value_col}))).{value_col}"
    return top_values.groupBy("theme").agg(
        F.expr(f"array_join({sorted_values}, ', ') AS {output_col}")
    )


def _cluster_words(keywords: DataFrame) -> DataFrame:
    """Assign a cluster id (``family``) to significant words that co-occur and share a dominant reconciliation status.

    Within an order, words are linked only to its strongest and its most frequent word, rather than pairwise.
    """
    by_status = keywords.groupBy("word", "recon_status").count()
    word_stats = by_status.groupBy("word").agg(
        F.expr("sum(count) AS uses"),
        F.expr("max(struct(count, recon_status)).recon_status AS main_status"),
    )
    with_stats = join_dimension(keywords, word_stats, "word").withColumn(
        "own", F.struct("uses", "word", "main_status")
    )
    hubs = with_stats.groupBy("order_id").agg(
        F.expr("array(max_by(own, struct(strength, word)), max(own)) AS hubs")
    )
    pairs = with_stats.join(hubs, "order_id").selectExpr(
        "own", "explode(array_distinct(hubs)) AS hub"
    )
    pair_counts = (
        pairs.where("own.word != hub.word AND own.main_status = hub.main_status")
        .groupBy("own", "hub")
        .count()
    )
    edges = pair_counts.where(
        f"count >= {_ASSOCIATION_THRESHOLD} * sqrt(own.uses) * sqrt(hub.uses)"
    )
    return connected_components(
        edges.selectExpr("own.word AS a", "hub.word AS b")
    ).toDF("word", "family")


def complaint_themes(balances: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return one row per recurring theme in the review titles and messages of flagged orders.

    Reviews are mostly about the product, so a plain topic model would find product topics. Instead, reviews
    of reconciled orders serve as a background corpus. Significant words that co-occur form a theme, labelled
    with its most frequent sentence. Significant words with a low odds ratio fall under ``(general discontent)``.
    Each flagged order is assigned the theme of its strongest significant word, or ``(other)`` if it has none.
    """
    sentences = _tokenize_sentences(balances, reviews)
    tokens = sentences.selectExpr(
        "*", "explode(array_distinct(split(sentence, ' '))) AS word"
    )
    is_stop_word = F.col("word").isin(StopWordsRemover.loadDefaultStopWords(LANGUAGE))
    order_words = (
        tokens.where(~is_stop_word)
        .select("order_id", "is_flagged", "recon_status", "word")
        .distinct()
    )
    orders = sentences.drop("sentence").distinct()
    flagged_total, other_total = orders.selectExpr(
        "count_if(is_flagged)", "count_if(NOT is_flagged)"
    ).first()
    significant_words = _find_significant_words(order_words, flagged_total, other_total)
    keywords = materialize(
        join_dimension(
            order_words.where("is_flagged"), significant_words, "word", "inner"
        )
    )
    is_specific = F.col("odds_ratio") >= _SPECIFICITY_THRESHOLD
    theme = F.when(is_specific, F.coalesce("family", "word")).otherwise(
        GENERAL_COMPLAINT_THEME
    )
    keywords = materialize(
        join_dimension(
            keywords, _cluster_words(keywords.where(is_specific)), "word"
        ).withColumn("theme", theme)
    )

    anchors = keywords.groupBy("order_id").agg(
        F.expr("max(struct(strength, word, theme, odds_ratio)) AS anchor")
    )
    order_themes = materialize(
        orders.where("is_flagged")
        .join(anchors, "order_id", "left")
        .selectExpr(
            "* EXCEPT (anchor)",
            f"coalesce(anchor.theme, '{NO_THEME}') AS theme",
            "anchor.odds_ratio",
        )
    )
    theme_words = keywords.join(order_themes, ["order_id", "theme"], "semi").select(
        "order_id", "word", "theme"
    )
    label_words = theme_words.where(F.col("theme") != GENERAL_COMPLAINT_THEME)
    label_sentences = join_dimension(
        tokens.where("is_flagged"), label_words, ["order_id", "word"], "inner"
    )
    summary = order_themes.groupBy("theme").agg(
        F.expr("count(*) AS order_count"),
        money.total("abs(paid_minus_value)").alias("abs_gap"),
        F.expr("max(odds_ratio) AS odds_ratio"),
    )
    return (
        summary.join(
            _top_values_per_theme(order_themes, "recon_status", 1, "main_status"),
            "theme",
        )
        .join(
            _top_values_per_theme(theme_words, "word", 5, "top_words"), "theme", "left"
        )
        .join(
            _top_values_per_theme(label_sentences.distinct(), "sentence", 1, "phrase"),
            "theme",
            "left",
        )
        .withColumn("theme", F.coalesce("phrase", "theme"))
        .drop("phrase")
    )


def billing_complaint_topics(spark: SparkSession, root: str) -> DataFrame:
    """Report customer review themes associated with reconciliation breaks."""
    return complaint_themes(order_balances(spark, root), stg_order_reviews(spark, root))
