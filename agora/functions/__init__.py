"""Column expressions used by the operators.  All are built-in Spark SQL expressions,
so they run inside the JVM and need no Python workers."""

from agora.functions.dates import completed_years, parse_mdy_date
from agora.functions.format import bracket_list, shortest_double_text
from agora.functions.hashing import md5_bucket
from agora.functions.ids import parse_id
from agora.functions.sentiment import (
    lexicon_map,
    sentiment_label,
    sentiment_score,
    with_sentiment,
)
from agora.functions.text import (
    hashtags,
    select_text,
    strip_non_ascii,
    whitespace_words,
)

__all__ = [
    "bracket_list",
    "completed_years",
    "hashtags",
    "lexicon_map",
    "md5_bucket",
    "parse_id",
    "parse_mdy_date",
    "select_text",
    "sentiment_label",
    "sentiment_score",
    "shortest_double_text",
    "strip_non_ascii",
    "whitespace_words",
    "with_sentiment",
]
