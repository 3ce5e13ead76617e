"""Quality classifier: a sparse ensemble of rules, compiled to a Spark column.

Small decision trees over text statistics supply candidate rules, each a conjunction of
thresholds along one path.  A logistic regression with an L1 penalty weighs the rules and
drops most of them.  What is left is a sum of conditions that Spark evaluates itself.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm.text_stats import stat_ratios, with_text_stats
from agora.sources import read_table

SAMPLE_ROWS = 8_000

#: A rule's conditions: (feature, whether its value must be above the threshold, threshold).
Rule = tuple[tuple[str, bool, float], ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; the score is the logistic function of the weights that apply."""

    intercept: float
    weights: dict[Rule, float]

    def score(self, features: dict[str, Column]) -> Column:
        """The ensemble as a Spark column over columns of the same features."""
        total = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            holds = F.lit(True)
            for name, above, limit in rule:
                holds &= features[name] > limit if above else features[name] <= limit
            total += F.when(holds, weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def _paths(x: np.ndarray, y: np.ndarray, names: list[str], depth: int, rng: np.random.Generator) -> list[Rule]:
    """All paths of one tree that splits by Gini impurity on random halves of the features."""
    if not depth or len(y) < 20 or y.min() == y.max():
        return []
    best = (np.inf, 0, 0.0)
    for j in rng.choice(len(names), (len(names) + 1) // 2, replace=False):
        for limit in np.unique(np.quantile(x[:, j], np.linspace(0.02, 0.98, 25))):
            left = x[:, j] <= limit
            n = left.sum()
            if 5 <= n <= len(y) - 5:
                p, q = y[left].mean(), y[~left].mean()
                best = min(best, (n * p * (1 - p) + (len(y) - n) * q * (1 - q), int(j), float(limit)))
    if best[0] == np.inf:
        return []
    _, j, limit = best
    found: list[Rule] = []
    for above in (False, True):
        step = (names[j], above, limit)
        side = (x[:, j] > limit) == above
        found += [(step,), *((step, *rest) for rest in _paths(x[side], y[side], names, depth - 1, rng))]
    return found


def _lasso_logistic(x: np.ndarray, y: np.ndarray, penalty: float, rounds: int = 500) -> tuple[float, np.ndarray]:
    """Logistic regression with an L1 penalty, by accelerated proximal gradient steps."""
    x = np.column_stack([np.ones(len(y)), x])
    step = 4 * len(y) / np.linalg.norm(x, 2) ** 2
    w = ahead = np.zeros(x.shape[1])
    for k in range(rounds):
        moved = ahead - step * x.T @ (1 / (1 + np.exp(-x @ ahead)) - y) / len(y)
        moved[1:] = np.sign(moved[1:]) * np.maximum(np.abs(moved[1:]) - step * penalty, 0)
        w, ahead = moved, moved + k / (k + 3) * (moved - w)
    return float(w[0]), w[1:]


def fit_rule_ensemble(
    x: np.ndarray, y: np.ndarray, names: list[str], trees: int = 20, depth: int = 3, penalty: float = 2e-3, seed: int = 7
) -> RuleEnsemble:
    """Fit to rows ``x`` of features called ``names`` and labels ``y`` of 0 and 1.

    Without rows, or with rows of one label only, the score is the same for all texts:
    one half, or close to that label.  So it is where no rule is found, as with fewer than
    20 rows or constant features: then it is the share of rows labelled 1.
    """
    share = (y.sum() + 0.5) / (len(y) + 1)
    constant = RuleEnsemble(float(np.log(share / (1 - share))), {})
    if not len(y) or y.min() == y.max():
        return constant
    rng = np.random.default_rng(seed)
    rules: dict[Rule, None] = {}
    for _ in range(trees):
        rows = rng.integers(0, len(y), min(len(y), 2_000))
        rules |= dict.fromkeys(_paths(x[rows], y[rows], names, depth, rng))
    columns = {}
    for rule in rules:
        holds = np.ones(len(y), bool)
        for name, above, limit in rule:
            holds &= (x[:, names.index(name)] > limit) == above
        if 0 < holds.sum() < len(y):
            columns.setdefault(holds.tobytes(), (rule, holds))  # one of several rules that agree on all rows
    if not columns:
        return constant
    intercept, weights = _lasso_logistic(np.column_stack([h for _, h in columns.values()]).astype(float), y, penalty)
    kept = {rule: float(w) for (rule, _), w in zip(columns.values(), weights, strict=True) if w}
    return RuleEnsemble(intercept, kept)


def train_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = SAMPLE_ROWS) -> RuleEnsemble:
    """Fit on at most ``max_rows`` labelled texts, drawn by a hash of ``doc_id``.

    Texts and labels meet on ``doc_id``; rows with a null in ``doc_id`` or ``quality`` are
    left out.  The drawn labels are few enough to send to every task.
    """
    usable = labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
    drawn = usable.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_rows)
    texts, stats = with_text_stats(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id"))
    features = stat_ratios(stats)
    rows = texts.select("doc_id", "quality", *[c.alias(n) for n, c in features.items()]).toPandas()
    rows = rows.sort_values(list(rows.columns), ignore_index=True)
    return fit_rule_ensemble(rows[list(features)].to_numpy(), rows["quality"].to_numpy(float), list(features))


def is_held_out(key: str, parts: int, held: int) -> Column:
    """Whether a row is kept out of training: one remainder of the crc32 of its key's text.

    A row without a key is not held out."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % parts == held, F.lit(False))


def classified_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; one row for each of the table.

    Returns ``doc_id``, ``held_out`` (a third of the ids, whose labels are not learned
    from), ``score`` (0 to 1, higher for good texts) and ``predicted`` (1 from a score of
    one half).  Null and empty texts are scored like others, by counts of 0.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = is_held_out("doc_id", 3, 1)
    model = train_quality_model(docs, read_table(spark, data_dir, "labels").where(~held_out))
    scored, stats = with_text_stats(docs)
    return scored.select("doc_id", held_out.alias("held_out"), model.score(stat_ratios(stats)).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def drop_low_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """The rows of ``docs`` that the model scores one half or more, columns unchanged."""
    scored, stats = with_text_stats(docs)
    return scored.where(model.score(stat_ratios(stats)) >= 0.5).select(*docs.columns)
