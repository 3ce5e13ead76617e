"""Lexicon-based sentiment scoring as one stateless column expression.

The score follows the published VADER heuristics (Hutto and Gilbert, ICWSM 2014) in a
reduced form: a word scores its lexicon valence, boosted for capitals and degree
words, flipped by a nearby negation and weighted around a contrastive "but".  Only the
sign of the sum is used for the label.

The expression uses array higher-order functions, so it needs no shuffle and works the
same on a table and on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.functions.text import whitespace_words
from agora.runtime import row_count_at_most

# Words that strengthen the next word's sentiment by 0.3.
BOOSTERS = ("very", "extremely", "so", "really")
# Words that weaken the next word's sentiment by 0.3.
DAMPENERS = ("slightly",)
# Words that flip a sentiment word within the three words after them.
NEGATORS = ("not", "never", "no", "isn't", "don't")

CAPS_BOOST = 0.7
DEGREE_STEP = 0.3
NEGATION_FACTOR = -0.75
BEFORE_BUT = 0.5
AFTER_BUT = 1.5
NEGATION_SPAN = 3

# Lexicons of up to this many entries are shipped to every task as one map.
MAX_LEXICON_ENTRIES = 1_000_000


def lexicon_map(lexicon: DataFrame, max_entries: int = MAX_LEXICON_ENTRIES) -> Column:
    """A ``map<string, double>`` column holding a ``(token, valence)`` table.

    The map is a scalar subquery: Spark builds it once per query from the table and
    ships it to every task, like a broadcast variable, so scoring stays a row-local
    expression on tables and streams.  The lexicon is a parameter table whose size is
    checked against ``max_entries`` first.
    """
    if not row_count_at_most(lexicon, max_entries):
        raise ValueError(f"lexicon has more than {max_entries} entries")
    return lexicon.select(F.map_from_entries(F.collect_list(F.struct("token", "valence")))).scalar()


def word_key(word: Column) -> Column:
    """A word lower-cased, without leading and trailing characters other than ASCII
    letters, digits and apostrophes."""
    return F.lower(F.regexp_replace(word, r"^[^A-Za-z0-9']+|[^A-Za-z0-9']+$", ""))


def sentiment_score(words: Column, keys: Column, message: Column, lexicon: Column) -> Column:
    """Sum of the context-adjusted valences of ``words``, rounded to four decimals; 0.0
    when no word scores.

    ``words`` are the white-space-separated words of ``message`` and ``keys`` their
    ``word_key`` forms.  Pass both as columns projected beforehand (see
    ``with_sentiment``), so each message is split and normalised once.
    """
    mixed_case = message.rlike("[a-z]")
    but_at = F.array_position(keys, "but")  # 1-based, 0 when absent
    negators = F.array(*[F.lit(n) for n in NEGATORS])

    def word_value(word: Column, i: Column) -> Column:
        key = F.element_at(keys, i + 1)
        v = F.try_element_at(lexicon, key)
        letters = F.regexp_replace(word, "[^A-Za-z]", "")
        shouting = (F.length(letters) >= 2) & (letters == F.upper(letters)) & mixed_case
        v = F.when(shouting, F.signum(v) * (F.abs(v) + CAPS_BOOST)).otherwise(v)
        prev = F.when(i >= 1, F.element_at(keys, F.greatest(i, F.lit(1))))
        v = (
            F.when(prev.isin(*BOOSTERS), F.signum(v) * (F.abs(v) + DEGREE_STEP))
            .when(prev.isin(*DAMPENERS), F.signum(v) * F.greatest(F.abs(v) - DEGREE_STEP, F.lit(0.0)))
            .otherwise(v)
        )
        window = F.slice(keys, F.greatest(i - NEGATION_SPAN + 1, F.lit(1)), F.least(i, F.lit(NEGATION_SPAN)))
        negated = (i >= 1) & F.arrays_overlap(window, negators)
        v = F.when(negated, v * NEGATION_FACTOR).otherwise(v)
        v = (
            F.when((but_at > 0) & (i + 1 < but_at), v * BEFORE_BUT)
            .when((but_at > 0) & (i + 1 > but_at), v * AFTER_BUT)
            .otherwise(v)
        )
        return F.coalesce(v, F.lit(0.0))

    values = F.transform(words, word_value)
    total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
    return F.round(total, 4)


def with_sentiment(df: DataFrame, message: str, lexicon: Column, name: str = "sentiment") -> DataFrame:
    """``df`` with a ``name`` column labelling ``message`` positive, negative or neutral.

    Words and keys are projected once per row and the score is computed over them, so
    the work per message is linear in its length.  Works on a table and on a stream.
    """
    scored = (
        df.withColumn("_lexicon", lexicon)
        .withColumn("_words", whitespace_words(F.col(message)))
        .withColumn("_keys", F.transform(F.col("_words"), word_key))
        .withColumn("_score", sentiment_score(F.col("_words"), F.col("_keys"), F.col(message), F.col("_lexicon")))
    )
    return scored.withColumn(name, sentiment_label(F.col("_score"))).drop("_lexicon", "_words", "_keys", "_score")


def sentiment_label(score: Column) -> Column:
    """``positive`` above zero, ``negative`` below, else ``neutral``."""
    return F.when(score > 0, "positive").when(score < 0, "negative").otherwise("neutral")
