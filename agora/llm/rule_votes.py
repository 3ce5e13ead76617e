"""Quality filtering by weak supervision: rules vote, and their accuracies are learned.

Each rule looks at one trait of a text and votes that it is good, that it is bad, or
abstains.  No rule decides alone.  Expectation-maximisation over the whole table's votes
estimates how often each rule votes each way on good and on bad texts, without labels; a
text's votes then give the posterior probability that it is good.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm.text_stats import stat_ratios, with_text_stats
from agora.runtime import materialize
from agora.sources import read_table

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

GOOD, ABSTAIN, BAD = 1, 0, -1


def votes(stats: str) -> dict[str, Column]:
    """The rules: a vote on each text, from its struct of counts."""
    r = stat_ratios(stats)
    vote = lambda bad, good=F.lit(False): F.when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN)
    calm = (r["symbols"] < 0.1) & (r["shouts"] < 0.1) & (r["capitals"] < 0.2)
    return {
        "symbols": vote(r["symbols"] > 0.2),
        "shouting": vote((r["capitals"] > 0.3) | (r["shouts"] > 0.2)),
        "repeated_words": vote(r["repeated_words"] > 0.15, r["repeated_words"] < 0.02),
        "repeated_lines": vote(r["repeated_lines"] > 0.3),
        "variety": vote(r["distinct_words"] < 0.1),
        "word_length": vote((r["word_length"] < 2.5) | (r["word_length"] > 15)),
        "prose": vote(r["marks"] == 0, calm & r["marks"].between(0.02, 0.5)),
    }


@dataclass(frozen=True)
class VoteModel:
    """Share of good texts, and for good and bad texts the share of each vote per rule."""

    good_share: float
    rules: tuple[str, ...]
    shares: np.ndarray  # [rule, text is good, vote + 1]

    def posterior(self, cast: dict[str, Column]) -> Column:
        """Probability that a text with these votes is good."""
        odds = F.lit(float(np.log(self.good_share / (1 - self.good_share))))
        for name, ratio in zip(self.rules, np.log(self.shares[:, 1] / self.shares[:, 0]), strict=True):
            odds += F.element_at(F.array(*map(F.lit, ratio.tolist())), cast[name] + 2)
        return 1 / (1 + F.exp(-odds))


def fit_vote_model(patterns: np.ndarray, counts: np.ndarray, rules: tuple[str, ...], rounds: int = 50) -> VoteModel:
    """Expectation-maximisation over the vote patterns and how many texts show each.

    The first guess trusts every vote alike, and a bad vote more than a good one, since
    junk usually shows in a single trait.  Each share is smoothed by one text.
    """
    chosen = patterns[:, :, None] == np.array([BAD, ABSTAIN, GOOD])
    good = 1 / (1 + np.exp(-(1 + (patterns == GOOD).sum(axis=1) - 4.0 * (patterns == BAD).sum(axis=1))))
    for _ in range(rounds):
        weight = np.stack([(1 - good) * counts, good * counts])
        held = np.einsum("yp,prv->ryv", weight, chosen) + 1 / 3
        shares = held / held.sum(axis=2, keepdims=True)
        prior = (weight.sum(axis=1) + 1) / (counts.sum() + 2)
        likely = np.log(prior)[:, None] + np.einsum("prv,ryv->yp", chosen, np.log(shares))
        good = 1 / (1 + np.exp(np.clip(likely[0] - likely[1], -500, 500)))
    return VoteModel(float(prior[1]), rules, shares)


def with_quality_posterior(docs: DataFrame, stats: str, name: str = "quality") -> DataFrame:
    """Append the posterior probability that each text is good, in column ``name``.

    ``docs`` needs the counts of `with_text_stats` in ``stats`` and is read twice.  The
    vote patterns number at most 3 to the number of rules, whatever the table's size, so
    they are summed up on the driver.  An empty table stays empty.
    """
    cast = votes(stats)
    rules = tuple(cast)
    seen = docs.groupBy(*[v.cast("int").alias(n) for n, v in cast.items()]).count().toPandas()
    if seen.empty:
        return docs.withColumn(name, F.lit(None).cast("double"))
    model = fit_vote_model(seen[list(rules)].to_numpy(), seen["count"].to_numpy(float), rules)
    return docs.withColumn(name, model.posterior(cast))


def voted_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents to keep: base limits first, then the posterior of the votes.

    Returns ``doc_id``, the counts behind the base limits, ``base_failed`` (fewer than 20
    words, or over 30% of the words in repeated 8-word windows), ``kept`` and ``quality``,
    the posterior.  Every row of the table gives one row; a null text counts as empty.
    """
    docs, stats = with_text_stats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    scored = with_quality_posterior(materialize(docs.drop("text"), "text-stats"), stats)
    s = F.col(stats)
    failed = (s["n_words"] < MIN_WORDS) | (100 * s["n_repeat_words"] > MAX_REPEATED_PERCENT * s["n_words"])
    return scored.select(
        "doc_id",
        *[s[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        failed.alias("base_failed"),
        (~failed & (F.col("quality") >= 0.5)).alias("kept"),
        "quality",
    )
