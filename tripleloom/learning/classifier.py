"""Predict a page's top-level class from the classes of pages that share its features."""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count_if,
    element_at,
    exp,
    expr,
    get,
    lit,
    max_by,
    size,
    try_divide,
    when,
)

from tripleloom.functions.shares import meets_min_share
from tripleloom.graph import KnowledgeGraph
from tripleloom.learning import traits
from tripleloom.learning.holdout import Evaluation, is_held_out
from tripleloom.learning.traits import FEATURE_KEY, fixed_point_sum
from tripleloom.operators.skew import Tiling, salted_join, salted_joins
from tripleloom.sources.scratch import Staged, stage

TOP_CLASSES = ("Person", "Place", "Work", "Organisation", "Species", "Event")


def predict_class_probabilities(
    labels: DataFrame, kinds: Sequence[DataFrame], classes: int
) -> DataFrame:
    """Return (page, probabilities) for every page in `labels`.

    `label` must be a class index below `classes`, or null for an unlabelled page.

    Labelled pages vote for their class on each of their features, and a multinomial logistic
    regression weights the votes by feature kind. A page's own label is excluded from its votes
    (leave-one-out encoding), so training rows resemble unlabelled rows and a labelled page's
    probabilities can be used to cross-check its label.
    """
    label = col("label")
    examples = Staged(
        _build_vote_features(labels, traits.union_features(kinds), len(kinds), classes),
        **{f"class_{c}": count_if(label == c) for c in range(classes)},
    )
    class_counts = [examples.measured[f"class_{c}"] for c in range(classes)]
    observed_classes = [c for c in range(classes) if class_counts[c]]
    if len(observed_classes) < 2:
        prior = [(count + 1) / (sum(class_counts) + classes) for count in class_counts]
        return examples.rows.select("page", lit(prior).alias("probabilities"))

    feature_cols = [
        column for column in examples.rows.columns if column not in labels.columns
    ]
    label_index = array_position(lit(observed_classes), label) - 1
    labelled_df = examples.rows.filter(label.isNotNull()).withColumn(
        "label", label_index
    )
    train_df = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        labelled_df
    )
    # Regularization makes the loss strictly convex, so tolerance is the only stopping criterion.
    estimator = LogisticRegression(
        family="multinomial", regParam=0.01, tol=1e-6, maxIter=2**31 - 1
    )
    model = estimator.fit(train_df)
    # Round the coefficients so that task completion order does not affect the predictions.
    weights = np.round(model.coefficientMatrix.toArray(), 4).tolist()
    intercepts = np.round(model.interceptVector.toArray(), 4).tolist()
    logits = [lit(float("-inf"))] * classes
    for c, row, intercept in zip(observed_classes, weights, intercepts, strict=True):
        terms = (
            f"{weight}D * {name}"
            for name, weight in zip(feature_cols, row, strict=True)
        )
        logits[c] = expr(" + ".join(terms)) + intercept
    return _softmax(
        examples.rows.select("page", array(logits).alias("logits")), classes
    )


def _build_vote_features(
    labels: DataFrame, page_features: DataFrame, kinds: int, classes: int
) -> DataFrame:
    """Add one column to `labels` per feature kind and class, holding the mean vote share."""
    label = col("label")
    feature_labels = stage(
        salted_join(page_features, labels.filter(label.isNotNull()), "page", "left")
    )
    class_count_cols = (count_if(label == c).alias(f"for_{c}") for c in range(classes))
    labelled_df = feature_labels.filter(label.isNotNull())
    vote_counts = labelled_df.groupBy(FEATURE_KEY).agg(
        F.count("*").alias("votes"), *class_count_cols
    )
    other_votes = col("votes") - label.isNotNull().cast("int")
    shares = {
        f"share_{c}": (col(f"for_{c}") - label.eqNullSafe(c).cast("int"))
        / (other_votes + 1)
        for c in range(classes)
    }
    page_votes = (
        salted_join(feature_labels, vote_counts, FEATURE_KEY)
        .filter(other_votes > 0)
        .drop("trait")
    )
    # The join spreads a page's features across partitions. Colocate them first, or partial
    # aggregation would turn each one into a wide row.
    page_votes = (
        Tiling.for_lookup(feature_labels, "page").gather(page_votes).withColumns(shares)
    )
    mean_cols = []
    for kind in range(kinds):
        is_kind = col("kind") == kind
        for share in shares:
            mean = try_divide(
                fixed_point_sum(when(is_kind, col(share))), count_if(is_kind)
            )
            mean_cols.append(mean.alias(f"kind_{kind}_{share}"))
    features = page_votes.groupBy("page").agg(*mean_cols)
    return labels.join(features, "page", "left").fillna(0.0, features.columns[1:])


def _softmax(logits_df: DataFrame, classes: int) -> DataFrame:
    exp_logits = (exp(col("logits")[c] - array_max("logits")) for c in range(classes))
    total = sum(col("odds")[c] for c in range(classes))
    return logits_df.select("page", array(*exp_logits).alias("odds")).select(
        "page",
        array(*(col("odds")[c] / total for c in range(classes))).alias("probabilities"),
    )


def _get_known_labels(graph: KnowledgeGraph, class_uris: list[str]) -> DataFrame:
    """Return (page, uri, known), where `known` is the index of the page's class in `class_uris`.

    `known` is null unless the page has exactly one of these classes.
    """
    single_class = when(size("classes") == 1, col("classes")[0])
    known_label = (array_position(lit(class_uris), single_class) - 1).cast("int")
    pages = graph.pages.annotated(graph.pages_of_classes(*class_uris))
    return pages.select(col("id").alias("page"), "uri", known_label.alias("known"))


def _build_link_and_category_features(graph: KnowledgeGraph) -> list[DataFrame]:
    return [
        graph.memberships.select("page", "category"),
        graph.links.select("src", "dst"),
        traits.build_neighbourhood_features(graph.pages.rows, graph.neighbours),
    ]


def _get_most_likely_class(class_uris: list[str]) -> Column:
    argmax_position = array_position("probabilities", array_max("probabilities"))
    return element_at(lit(class_uris), argmax_position.cast("int"))


def predict_classes(
    graph: KnowledgeGraph, class_names: Sequence[str] = TOP_CLASSES
) -> tuple[DataFrame, Evaluation]:
    """Predict every page's class from titles, links and categories, and test on held-out pages."""
    graph.prepare("neighbours", "memberships", "hierarchy")
    class_uris = [graph.vocabulary.class_uri(name) for name in class_names]
    known_label = col("known")
    split = col("split")
    split_expr = when(known_label.isNull(), "unlabelled").when(
        is_held_out("uri", sixteenths=3), "test"
    )
    pages = stage(
        _get_known_labels(graph, class_uris).withColumn(
            "split", split_expr.otherwise("train")
        )
    )
    feature_dfs = [
        *_build_link_and_category_features(graph),
        traits.build_parent_category_features(graph.memberships, graph.hierarchy),
        traits.build_title_word_features(graph.pages.rows),
    ]
    labels = pages.select("page", when(split == "train", known_label).alias("label"))
    scored_pages = pages.join(
        predict_class_probabilities(labels, feature_dfs, len(class_uris)), "page"
    ).select(
        "uri",
        "split",
        get(lit(class_uris), known_label).alias("known_class"),
        _get_most_likely_class(class_uris).alias("predicted_class"),
        array_max("probabilities").alias("confidence"),
    )
    class_conditions = [col("known_class") == uri for uri in class_uris]

    def count_by_class(split_name: str) -> Column:
        return array(
            *(
                count_if((split == split_name) & is_class)
                for is_class in class_conditions
            )
        )

    is_hit = (split == "test") & (col("known_class") == col("predicted_class"))
    predictions = stage(scored_pages)
    counts = predictions.agg(
        count_by_class("train"), count_by_class("test"), count_if(is_hit)
    )
    train_counts, test_counts, hits = counts.first()
    return predictions, Evaluation(
        sum(test_counts), hits, test_counts[train_counts.index(max(train_counts))]
    )


def flag_wrong_types(
    graph: KnowledgeGraph,
    class_names: Sequence[str] = TOP_CLASSES,
    max_support: float = 0.05,
) -> DataFrame:
    """Return type assignments that are inconsistent with a page's links and categories.

    Each class maps to the top-level class shared by at least 90% of its labelled pages. An
    assignment is flagged if the page's probability for that top-level class (`support`) is below
    `max_support` and another top-level class has a probability above 0.5.
    """
    graph.prepare("neighbours", "memberships", "typings")
    class_uris = [graph.vocabulary.class_uri(name) for name in class_names]
    labels = stage(
        _get_known_labels(graph, class_uris).select("page", col("known").alias("label"))
    )
    probabilities = stage(
        predict_class_probabilities(
            labels, _build_link_and_category_features(graph), len(class_uris)
        )
    )
    top_class_lookup = (
        salted_join(graph.typings, labels.dropna(), "page")
        .groupBy("class", "label")
        .count()
        .groupBy("class")
        .agg(
            max_by("label", "count").alias("top"),
            F.max("count").alias("most"),
            F.sum("count").alias("all"),
        )
        .filter(meets_min_share(col("most"), Fraction(9, 10), col("all")))
    )
    flagged = (
        salted_joins(
            graph.typings, {"class": stage(top_class_lookup), "page": probabilities}
        )
        .withColumn("support", get("probabilities", "top"))
        .withColumn("confidence", array_max("probabilities"))
        .filter((col("support") < max_support) & (col("confidence") > 0.5))
    )
    flagged_with_uris = graph.classes.with_uris(
        stage(flagged), **{"class": "class_uri"}
    )
    return graph.pages.with_uris(flagged_with_uris, page="uri").select(
        "uri",
        "class_uri",
        get(lit(class_uris), "top").alias("top_class"),
        "support",
        _get_most_likely_class(class_uris).alias("likely_class"),
        "confidence",
    )
