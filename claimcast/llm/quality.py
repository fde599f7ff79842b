"""Classify document quality with a sparse ensemble of interpretable rules over text statistics.

Candidate rules come from shallow trees: every path from a root is a conjunction of thresholds. A
lasso logistic regression weights them and discards most. The remaining rules are compiled to one
column expression, so scoring is a scan with no shuffle or Python UDF.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    exp,
    expr,
    xxhash64,
)

from claimcast.functions.sqltext import sum_of
from claimcast.llm.columns import isolate_passthrough_columns
from claimcast.llm.staging import materialise
from claimcast.operators.frames import cached, compute_once

_BASE_EXPRESSIONS = {
    "n_chars": "greatest(length(text), 1)",
    "words": r"regexp_extract_all(coalesce(text, ''), r'\S+', 0)",
    "lines": r"split(coalesce(text, ''), '\n')",
    # Prose is mostly lowercase letters and spaces, so strip those before counting other characters.
    "marks": r"regexp_replace(coalesce(text, ''), r'[\p{Ll} ]+', '')",
}


def _count_chars_sql(character_class: str) -> str:
    return (
        f"(length(marks) - length(regexp_replace(marks, r'[{character_class}]+', '')))"
    )


STATISTICS = {
    "n_words": "size(words)",
    "chars_per_word": "n_chars / greatest(size(words), 1)",
    "words_per_line": "size(words) / size(lines)",
    "distinct_word_share": "size(array_distinct(words)) / greatest(size(words), 1)",
    "distinct_line_share": "size(array_distinct(lines)) / size(lines)",
    "capital_share": _count_chars_sql(r"\p{Lu}") + " / n_chars",
    "digit_share": _count_chars_sql(r"\p{N}") + " / n_chars",
    "symbol_share": _count_chars_sql(r"^\p{L}\p{M}\p{N}\s.,") + " / n_chars",
    "stops_per_word": _count_chars_sql(".,") + " / greatest(size(words), 1)",
    "shouts_per_word": _count_chars_sql("!") + " / greatest(size(words), 1)",
    "separators_per_word": _count_chars_sql("|•·»") + " / greatest(size(words), 1)",
}


def _with_statistics(docs: DataFrame, names: Iterable[str]) -> DataFrame:
    statistics = {name: f"double({STATISTICS[name]})" for name in names}
    return (
        compute_once(compute_once(docs, **_BASE_EXPRESSIONS), **statistics)
        if statistics
        else docs
    )


@dataclass(frozen=True, order=True)
class Condition:
    statistic: str
    comparison: str
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {self.comparison} {self.threshold!r}D"


@dataclass(frozen=True, order=True)
class Rule:
    """A conjunction of conditions whose string form is a SQL predicate."""

    conditions: tuple[Condition, ...]

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def _to_training_examples(sample: DataFrame, features: Iterable[Column]) -> DataFrame:
    return sample.select("label", array_to_vector(array(*features)).alias("features"))


def _generate_candidate_rules(
    sample: DataFrame, n_trees: int, depth: int
) -> list[Rule]:
    """Fit a random forest and parse each root-to-node path in its debug string into a rule."""
    classifier = RandomForestClassifier(
        numTrees=n_trees, maxDepth=depth, maxBins=512, minInstancesPerNode=2, seed=1
    )
    debug_string = classifier.fit(
        _to_training_examples(sample, map(col, STATISTICS))
    ).toDebugString
    branches = re.findall(
        r"( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", debug_string
    )
    rules, path = set(), {}
    for indent, feature, comparison, threshold in branches:
        path = {
            level: condition for level, condition in path.items() if level < len(indent)
        }
        path[len(indent)] = Condition(
            list(STATISTICS)[int(feature)], comparison, float(threshold)
        )
        rules.add(Rule(tuple(sorted(path.values()))))
    return sorted(rules)


def _labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample labelled documents by lowest id hash; return statistics and labels in fixed order."""
    id_hash = xxhash64("doc_id")
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
    valid_labels = valid_labels.select("doc_id", col("label").cast("double")).distinct()
    sampled_labels = valid_labels.orderBy(id_hash, "label").limit(max_rows)
    labelled = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    features = _with_statistics(labelled, STATISTICS).select(
        "doc_id", "label", *STATISTICS
    )
    return features.orderBy(id_hash, "label", *STATISTICS).limit(max_rows)


@dataclass(frozen=True)
class RuleEnsemble:
    intercept: float
    weights: dict[Rule, float]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = 30_000,
        n_trees: int = 20,
        depth: int = 4,
        penalty: float = 3e-4,
    ) -> RuleEnsemble:
        """Fit on at most ``max_rows`` documents that appear in ``labels`` (``doc_id``, ``label``).

        Features come from the text only. Labels other than 0 and 1, null ids and duplicate labels
        are ignored, and a document with both labels counts for both classes. If a class is missing
        or no split separates them, the model predicts the smoothed positive rate for every text.
        """
        sample = materialise(_labelled_sample(docs, labels, max_rows))
        n_rows, n_positive = sample.agg(count("*"), count_if(col("label") == 1)).first()
        rules = (
            _generate_candidate_rules(sample, n_trees, depth)
            if 0 < n_positive < n_rows
            else []
        )
        if not rules:
            return cls(math.log((n_positive + 1) / (n_rows - n_positive + 1)), {})
        lasso = LogisticRegression(
            regParam=penalty, elasticNetParam=1.0, standardization=False, tol=1e-4
        )
        with cached(
            _to_training_examples(sample, (expr(f"double({rule})") for rule in rules))
        ) as examples:
            model = lasso.fit(examples)
        weights = zip(rules, model.coefficients.toArray().tolist())
        return cls(
            model.intercept, {rule: weight for rule, weight in weights if weight}
        )

    def log_odds(self) -> Column:
        """Return the model's log-odds as an expression over the columns named in ``STATISTICS``."""
        terms = [
            f"IF({rule}, {weight!r}D, 0D)" for rule, weight in self.weights.items()
        ]
        return expr(sum_of([f"{self.intercept!r}D", *terms]))

    def score(self, docs: DataFrame) -> DataFrame:
        """Append ``score`` (the probability of label 1) and ``predicted`` (1 if score >= 0.5).

        A null text is scored as an empty string.
        """
        docs, restore = isolate_passthrough_columns(docs, "text")
        used_stats = {
            condition.statistic
            for rule in self.weights
            for condition in rule.conditions
        }
        scored = _with_statistics(docs, sorted(used_stats))
        scored = scored.withColumn("score", 1 / (1 + exp(-self.log_odds())))
        scored = scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))
        return restore(scored, "score", "predicted")
