"""Passages of lines that occur more than once in a corpus.

Texts are cut into chunks of whole lines where the content says so: a rolling
hash over the hashes of neighbouring lines picks the cuts, so lines added or
removed elsewhere in a text don't move them, and a shared passage falls into
the same chunks in every document.  A short passage may lie inside larger
chunks, so the shortest runs of whole lines with over fifty words are compared
as well, from every line on and up to every line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnlake.llm.decontamination import send_if_small
from learnlake.llm.tables import saved

# A line this long, about fifty words, is a passage of its own.
LONG_LINE = 250
# Any run of lines with more words than this is a passage, wherever chunks are cut.
RUN_WORDS = 50


def _cuts(long_line: int) -> Column:
    """Numbers of the lines that begin a chunk, from the columns ``lines`` and ``rolling``.

    A cut lies where the rolling hash is smaller than at the lines beside it.
    That is one line in three, never two in a row, and depends on four lines.
    """
    long_at = lambda i: F.length(F.get("lines", i)) >= long_line
    least = lambda i: ((F.get("rolling", i) < F.get("rolling", i - 1))
                       & F.coalesce(F.get("rolling", i) < F.get("rolling", i + 1), F.lit(True)))
    return F.filter(F.sequence(F.lit(0), F.size("lines") - 1), lambda i: (i == 0) | long_at(i) | long_at(i - 1) | least(i))


def _runs(run_words: int) -> Column:
    """The shortest runs with over ``run_words`` words that begin or end with each line, as first line * 2**32 + last line.

    The column ``owners`` holds the line of each word.  Together the runs
    inside a passage cover all its lines that have words.
    """
    line = lambda w: F.get("owners", w)
    begins = lambda w: F.coalesce(line(w) != line(w - 1), F.lit(True))
    ends = lambda w: F.coalesce(line(w) != line(w + 1), F.lit(True))
    starts = F.when(F.size("owners") > run_words, F.sequence(F.lit(0), F.size("owners") - run_words - 1))
    at = F.filter(starts, lambda w: begins(w) | ends(w + run_words))
    return F.array_distinct(F.transform(at, lambda w: F.shiftleft(line(w).cast("long"), 32) + line(w + run_words)))


def with_passages(docs: DataFrame, text: str, long_line: int = LONG_LINE, run_words: int = RUN_WORDS) -> DataFrame:
    """One row per chunk or run of ``text`` that counts as a passage: the columns of ``docs``, ``start``, ``stop`` and ``chunk``.

    ``start`` and ``stop`` are the passage's first and last line, from 0.
    """
    keep = [c for c in docs.columns if c != text]
    lines = docs.select(*keep, F.split(F.coalesce(text, F.lit("")), "\n", -1).alias("lines"))
    hashed = lines.select("*", F.transform("lines", lambda x: F.xxhash64(x)).alias("hashes"))
    n_words = lambda x: F.size(F.array_remove(F.split(F.translate(x, "\t\x0b\f\r", "    "), " "), ""))
    rolled = hashed.select(*keep, "lines", F.transform("hashes", lambda h, i: F.xxhash64(F.get("hashes", i - 1), h)).alias("rolling"),
                           F.flatten(F.transform("lines", lambda x, i: F.array_repeat(i, n_words(x)))).alias("owners"))
    cut = rolled.select(*keep, "lines", _cuts(long_line).alias("cuts"), _runs(run_words).alias("runs"))
    chunks = F.transform("cuts", lambda a, k: F.struct(
        a.alias("start"), (F.coalesce(F.get("cuts", k + 1), F.size("lines")) - 1).alias("stop"), F.lit(False).alias("run")))
    runs = F.transform("runs", lambda r: F.struct(
        F.shiftright(r, 32).cast("int").alias("start"), (r % 2**32).cast("int").alias("stop"), F.lit(True).alias("run")))
    spans = cut.select(*keep, "lines", F.concat(chunks, F.coalesce(runs, F.array())).alias("spans"))
    # The outer form keeps Spark from testing the array's size below, which would cut every text again and again.
    each = spans.select(*keep, "lines", F.explode_outer("spans").alias("span")).select(
        *keep, "span.*", F.array_join(F.slice("lines", F.col("span.start") + 1, F.col("span.stop") - F.col("span.start") + 1), "\n").alias("chunk"))
    return each.filter(F.col("run") | (F.length("chunk") >= long_line)
                       | (F.instr(F.btrim("chunk", F.lit(" \t\n\r")), "\n") > 0)).drop("run")


def remove_repeated_chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           long_line: int = LONG_LINE, run_words: int = RUN_WORDS) -> DataFrame:
    """Documents without the passages that an earlier document, or the same one further up, already has.

    A passage is a run of whole lines with over ``run_words`` words, a chunk
    with two or more lines that aren't blank, or one line of ``long_line``
    characters.  Its first occurrence by document id and position stays; the
    lines of all others go, each after its bytes were compared with the first
    one's.  Returns the columns of ``docs`` with the shortened text, and
    ``n_chunks_removed``, the number of separate places where lines went; a
    column of that name in ``docs`` is replaced.

    * Null texts stay null, empty ones empty; a text that is all repeats becomes empty.
    * A null id sorts before all others.  Rows equal in id and text are one document and come out alike.
    * Where a passage overlaps its own first occurrence, only the lines after that one go.
    """
    columns = [c for c in docs.columns if c != "n_chunks_removed"]
    body = docs.select(F.struct(*columns).alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    keyed = body.select("*", F.xxhash64("text").alias("version"))
    passages = with_passages(keyed.select("id", "version", "text"), "text", long_line, run_words).withColumn("hash", F.xxhash64("chunk"))

    spots = passages.select("hash", F.xxhash64("id", "version", "start").alias("spot"))
    repeated = saved(spots.groupBy("hash").agg(F.min("spot").alias("a"), F.max("spot").alias("b")).filter("a <> b").select("hash"),
                     "repeated-chunks")
    seen = saved(passages.select("hash", F.struct("id", "version", "start", "stop").alias("place"), "chunk")
                 .join(send_if_small(repeated), "hash"), "repeated-passages")
    first = seen.groupBy("hash").agg(F.min(F.struct("place", "chunk")).alias("first"))
    again = seen.join(first, "hash").filter("place <> first.place and chunk = first.chunk")
    same = F.col("place.id").eqNullSafe(F.col("first.place.id")) & (F.col("place.version") == F.col("first.place.version"))
    start = F.when(same, F.greatest("place.start", F.col("first.place.stop") + 1)).otherwise(F.col("place.start"))
    drop = again.select("place.id", "place.version", F.struct(start.alias("start"), "place.stop").alias("span")).groupBy(
        "id", "version").agg(F.collect_set("span").alias("spans"))

    # The text is in the row already and is not moved twice.
    marked = keyed.drop("text").alias("d").join(drop.alias("r"), F.col("d.id").eqNullSafe(F.col("r.id"))
                                   & (F.col("d.version") == F.col("r.version")), "left").select(
                                       "row", F.col("row").getField(text_col).alias("text"), "spans")
    gone = marked.select("row", "text", F.array_sort(F.array_distinct(F.flatten(F.transform(
        "spans", lambda s: F.sequence(s["start"], s["stop"]))))).alias("gone"), F.split("text", "\n", -1).alias("lines"))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    short = F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(F.transform(left, lambda i: F.get("lines", i)), "\n"))
    places = F.size(F.filter("gone", lambda x, i: F.coalesce(F.get("gone", i - 1) < x - 1, F.lit(True))))
    return gone.select(*[short.alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in columns],
                       F.when(F.col("gone").isNull(), 0).otherwise(places).alias("n_chunks_removed"))
