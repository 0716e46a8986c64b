"""Word shingles of texts as DataFrame expressions, one row per shingle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
_OTHER_SPACES = "\t\n\x0b\f\r"


def word_array(text: Column | str) -> Column:
    """Lower-cased words between ASCII white space; null, empty and blank texts have none."""
    text = F.lower(F.col(text) if isinstance(text, str) else text)
    for space in _OTHER_SPACES:  # plain replacement and a one-character split need no regular expressions
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), " "), "")


def explode_shingles(texts: DataFrame, words: Column, width: int = SHINGLE_WORDS) -> DataFrame:
    """One row per run of ``width`` consecutive words: the columns of ``texts``, ``at`` and ``shingle``.

    ``at`` is the run's first word, from 0, and ``shingle`` a 64-bit hash.
    Texts with fewer words give no rows.  The word array stays a reference
    inside one generated stage, so a row costs a hash and no copy.
    """
    names = texts.columns
    starts = F.when(F.size("_words") >= width, F.sequence(F.lit(0), F.size("_words") - width))
    runs = texts.withColumn("_words", words).select(*names, "_words", F.explode(starts).alias("at"))
    return runs.select(*names, "at", F.xxhash64(*[F.get("_words", F.col("at") + k) for k in range(width)]).alias("shingle"))
