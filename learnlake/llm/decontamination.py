"""Documents that contain benchmark items.

A test item of a few dozen words disappears in the similarity of whole texts,
so the search is for containment: an item counts as leaked when at least three
quarters of its five-word shingles occur in one document, wherever they stand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlake.llm.shingles import explode_shingles, word_array
from learnlake.llm.tables import saved

# Sketches are sent to every executor up to this many rows (16 bytes each);
# more of them are joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def send_if_small(df: DataFrame) -> DataFrame:
    """Mark a lookup table for broadcast when its counted rows fit."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def item_sketches(shingles: DataFrame, threshold: float) -> DataFrame:
    """The MinHash sketch of each item: its smallest shingles, as many as its size class needs.

    ``shingles`` holds distinct (item_id, shingle).  Items are partitioned by
    size into classes that double.  A document that contains ``threshold`` of
    an item may miss ``(1 - threshold) * size`` of its shingles, so a sketch of
    one more than the class's largest item may miss meets every such document.
    """
    ranked = shingles.groupBy("item_id").agg(F.sort_array(F.collect_set("shingle")).alias("all"))
    top = F.pow(F.lit(2.0), F.ceil(F.log2(F.size("all").cast("double"))))
    need = (F.floor(top * (1 - threshold) + 1e-9) + 1).cast("int")
    return ranked.select("item_id", F.explode(F.slice("all", F.lit(1), F.least(need, F.size("all")))).alias("shingle"))


def leaked_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text", threshold: float = 0.75) -> DataFrame:
    """Pairs of documents and the items they contain.

    Returns (id_col, item_col, n_shared, n_item, containment), one row per
    pair with ``n_shared >= threshold * n_item`` distinct five-word shingles.

    * Documents and items that are null, empty or shorter than five words, and
      rows with a null id, match nothing.
    * Rows that repeat an id count as one document or one item.
    * Other columns are ignored, whatever their names.

    The documents' shingles are looked up in the items' sketches first; whole
    texts are compared only for the documents found there.
    """
    docs = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).filter("doc is not null")
    items = items.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text")).filter("item_id is not null")

    words = word_array("text")
    own = saved(explode_shingles(items.select("item_id", "text"), words).select("item_id", "shingle").distinct(),
                "item-shingles")
    sketch = send_if_small(saved(item_sketches(own, threshold), "item-sketches"))
    near = saved(explode_shingles(docs.select("doc", "text"), words).select("doc", "shingle")
                 .join(sketch, "shingle").select("doc", "item_id").distinct(), "leak-candidates")

    found = docs.join(near.select("doc").distinct(), "doc", "left_semi")
    shared = (explode_shingles(found, words).select("doc", "shingle").join(send_if_small(own), "shingle")
              .select("doc", "item_id", "shingle").distinct().groupBy("doc", "item_id").agg(F.count("*").alias("n_shared")))
    sizes = own.groupBy("item_id").agg(F.count("*").alias("n_item"))
    return (shared.join(near, ["doc", "item_id"], "left_semi").join(sizes, "item_id")
            .filter(F.col("n_shared") >= F.lit(threshold) * F.col("n_item"))
            .select(F.col("doc").alias(id_col), F.col("item_id").alias(item_col), "n_shared", "n_item",
                    (F.col("n_shared") / F.col("n_item")).alias("containment")))
