"""Quality classifier: a sparse ensemble of rules over text statistics, applied as plain Spark column expressions.

Small trees find which conditions on the statistics go with good or bad labels.
Every path from a tree's root is a rule ("many capitals and few line ends").
A logistic regression with an L1 penalty weighs the rules and drops most. What
is left is a short sum that Spark evaluates without any model library.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.llm.shared import Workspace
from flightmart.sources.feeds import read_table

PREFIX = "_stat_"
KEEP_FROM = 0.7
_CONDITION = re.compile(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$")

Rule = tuple[tuple[str, str, float], ...]


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a text, all independent of its language: sizes, and shares of characters, words and lines."""
    text = F.coalesce(text, F.lit(""))
    chars = F.greatest(F.char_length(text), F.lit(1))
    words = F.greatest(F.regexp_count(text, F.lit(r"\S+")), F.lit(1))

    def share(pattern: str, of: Column) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / of

    lines = F.split(text, "\n", -1)
    return {
        "log_chars": F.log1p(F.char_length(text).cast("double")),
        "word_chars": chars / words,
        "capitals": share(r"\p{Lu}", chars),
        "digits": share("[0-9]", chars),
        "symbols": share(r"[^\p{L}\p{N}\s.,;:'\"()?-]", chars),
        "sentence_ends": share(r"[.?!](?=\s|$)", words),
        "lone_symbols": share(r"(?<!\S)[^\p{L}\p{N}\s]+(?!\S)", words),
        "doubled_words": share(r"(?<!\S)(\S++)\s(?=\1(?!\S))", words),
        "line_chars": chars / F.size(lines),
        "repeated_lines": 1 - F.size(F.array_distinct(lines)) / F.size(lines),
    }


def statistic_column(name: str) -> Column:
    return F.col(f"{PREFIX}{name}")


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; ``score`` is the expression that applies them to statistics, by default columns."""

    base: float
    weights: dict[Rule, float]

    def score(self, statistic: Callable[[str], Column] = statistic_column) -> Column:
        total = F.lit(self.base)
        for rule, weight in self.weights.items():
            total = total + F.when(rule_column(rule, statistic), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))

    def score_text(self, text: Column) -> Column:
        """The score of a text, whose statistics are taken once and not again in every rule.

        Spark would copy their expressions into each rule of a filter; as the
        element of an array they are a value by the time the rules see them.
        """
        taken = F.array(F.struct(*[value.alias(name) for name, value in text_statistics(text).items()]))
        return F.transform(taken, lambda one: self.score(one.getField))[0]


def rule_column(rule: Rule, statistic: Callable[[str], Column] = statistic_column) -> Column:
    """A rule as a condition on statistics."""
    holds = F.lit(True)
    for name, side, bound in rule:
        value = statistic(name)
        holds &= value <= bound if side == "<=" else value > bound
    return holds


def tree_rules(description: str, names: list[str]) -> set[Rule]:
    """Every path from the root in a printed tree, as a rule; conditions on one statistic are joined into one a side."""
    rules: set[Rule] = set()
    path: list[tuple[int, str, str, float]] = []
    for line in description.splitlines():
        found = _CONDITION.match(line)
        if not found:
            continue
        depth = len(found[1])
        path = [step for step in path if step[0] < depth] + [(depth, names[int(found[2])], found[3], float(found[4]))]
        tightest: dict[tuple[str, str], float] = {}
        for _, name, side, bound in path:
            pick = min if side == "<=" else max
            tightest[name, side] = pick(bound, tightest.get((name, side), bound))
        rules.add(tuple(sorted((name, side, bound) for (name, side), bound in tightest.items())))
    return rules


def learn_rules(labelled: DataFrame, label_col: str = "label", trees: int = 20, depth: int = 3, penalty: float = 2e-4,
                seed: int = 7) -> RuleEnsemble:
    """Fit a rule ensemble to rows with statistics columns and a label of 0 or 1.

    Rows whose label is neither take no part. With labels of one kind only, or
    none at all, the ensemble has no rules and scores every text by the share
    of ones, smoothed by one row of each kind.
    """
    names = [c[len(PREFIX):] for c in labelled.columns if c.startswith(PREFIX)]
    data = labelled.where(F.col(label_col).isin(0, 1)).select(
        F.col(label_col).cast("double").alias("label"), *[F.col(f"{PREFIX}{n}").cast("double") for n in names])
    seen = {r["label"]: r["count"] for r in data.groupBy("label").count().collect()}
    ones, zeros = seen.get(1.0, 0), seen.get(0.0, 0)
    if not ones or not zeros:
        return RuleEnsemble(math.log((ones + 1) / (zeros + 1)), {})
    vectors = VectorAssembler(inputCols=[f"{PREFIX}{n}" for n in names], outputCol="features").transform(data)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="sqrt", subsamplingRate=0.5,
                                    seed=seed).fit(vectors)
    rules = sorted(set().union(*(tree_rules(tree.toDebugString, names) for tree in forest.trees)))
    if not rules:
        return RuleEnsemble(math.log(ones / zeros), {})
    held = data.select("label", *[rule_column(r).cast("double").alias(f"r{i}") for i, r in enumerate(rules)])
    held = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="features").transform(held)
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60).fit(
        held.select("label", "features"))
    return RuleEnsemble(float(fitted.intercept), {
        r: float(w) for r, w in zip(rules, fitted.coefficients.toArray()) if abs(w) > 1e-6})


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    return docs.withColumns({f"{PREFIX}{name}": value for name, value in text_statistics(F.col(text_col)).items()})


def held_out(id_col: str = "doc_id") -> Column:
    """A fixed quarter of the documents that no classifier here learns from."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality") -> DataFrame:
    """Learn quality from labelled documents that are not held out, and score all documents.

    Returns id, ``held_out``, ``score`` (0 to 1, higher is better) and
    ``predicted`` (1 from a score of 0.7). Only the text's statistics count. A
    null text is scored as an empty one. Repeated rows each get a row. An empty
    table gives an empty result.
    """
    work = Workspace(docs.sparkSession, "quality")
    measured = work.save(with_statistics(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))).drop("text"), "statistics")
    known = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).alias("label"))
    train = work.save(measured.where(~held_out()).join(known, "doc_id").drop("doc_id"), "labelled")
    scored = measured.select("doc_id", held_out().alias("held_out"), learn_rules(train).score().alias("score"))
    return scored.select(F.col("doc_id").alias(id_col), "held_out", "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              label_col: str = "quality") -> DataFrame:
    """The documents, with all their columns, that score at least 0.7 after learning as ``score_quality`` does.

    All documents are kept if nothing can be learned, as without labels of both kinds.
    """
    known = labels.select(F.col(id_col).alias("known_id"), F.col(label_col).alias("label"))
    measured = with_statistics(docs.where(~held_out(id_col)).select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")))
    train = Workspace(docs.sparkSession, "quality").save(
        measured.drop("text").join(known, F.col("doc_id") == F.col("known_id")).drop("doc_id", "known_id"), "labelled")
    rules = learn_rules(train)
    return docs.where(rules.score_text(F.col(text_col)) >= KEEP_FROM) if rules.weights else docs


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents are worth training on, learned from the labelled ones."""
    return score_quality(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))
