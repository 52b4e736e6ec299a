"""Documents that contain passages of benchmark items.

An item is cut into windows of consecutive words, and a document is searched for
whole windows. As a window must be there completely, one of its words is enough
to find it: the rarest in the corpus. Only occurrences of these words are looked
at further; a window must then fit between the document's first and last word
and match word by word. All of it is built-in functions, so nothing leaves the JVM.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.sizes import counted_side
from courtside.sources.storage import cut_lineage

# ASCII characters that separate words once A-Z are lower-cased: all but digits and a-z.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Windows that are searched for in one pass, broadcast to every task.
WINDOWS_AT_ONCE = 200_000


def words(text: Column) -> Column:
    """The words of a text: A-Z lower-cased, other letters as they are. None for null."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(F.array_remove(F.split(lower, BETWEEN_WORDS), ""), F.array().cast("array<string>"))


def windows(items: DataFrame, size: int) -> DataFrame:
    """item_id and ``window``, ``size`` consecutive words; all words of a shorter item."""
    own = items.select("item_id", words(F.col("text")).alias("own")).where(F.size("own") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("own") - size + 1))
    return own.select("item_id", F.explode(F.transform(starts, lambda s: F.slice("own", s, size))).alias("window")).distinct()


def _by_rarest_word(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Each window with its rarest word in ``docs`` and that word's place in it."""
    placed = wanted.select("item_id", "window", F.posexplode("window").alias("place", "word"))
    vocabulary, _ = counted_side(placed.select("word").distinct())
    seen = docs.select(F.explode(words(F.col("text"))).alias("word")).join(vocabulary, "word").groupBy("word").count()
    rarity = F.struct(F.coalesce("count", F.lit(0)).alias("count"), "word", "place")
    return placed.join(seen, "word", "left").groupBy("item_id", "window").agg(F.min(rarity).alias("rarest"))


def contamination(docs: DataFrame, items: DataFrame, size: int = 13, least_share: float = 0.05) -> DataFrame:
    """Per row of ``docs``: doc_id, text_key (a 64-bit hash of the text), n_words,
    n_hit (words inside any occurrence of a window), ``items`` (sorted ids of the
    items found, as text) and contaminated (``least_share`` of the words are hit).

    Null and empty texts have no words and are never contaminated. Repeated rows
    are reported alike. Items without words are never found; an item without an
    id counts for hits but isn't listed.
    """
    rare = cut_lineage(_by_rarest_word(docs, windows(items, size)))
    parts = math.ceil(rare.count() / WINDOWS_AT_ONCE)
    key = [F.col("doc_id"), F.xxhash64("text").alias("text_key")]
    spans = None
    for part in range(parts):
        lists = (
            rare.where(F.pmod(F.xxhash64("rarest.word"), F.lit(parts)) == part)
            .groupBy(F.col("rarest.word").alias("word"))
            .agg(F.collect_list(F.struct("item_id", "window", "rarest.place")).alias("wanted"))
        )
        spoken = docs.select(*key, words(F.col("text")).alias("own"))
        at = spoken.select("*", F.posexplode("own").alias("at", "word")).join(F.broadcast(lists), "word")
        fits = F.filter(
            "wanted",
            lambda w: (F.col("at") >= w["place"])
            & (F.col("at") - w["place"] + F.size(w["window"]) <= F.size("own"))
            & (F.slice("own", F.greatest(F.lit(1), F.col("at") - w["place"] + 1), F.size(w["window"])) == w["window"]),
        )
        hits = F.transform(
            fits,
            lambda w: F.struct(
                w["item_id"].alias("item_id"), (F.col("at") - w["place"]).alias("start"), F.size(w["window"]).alias("length")
            ),
        )
        found = at.select("doc_id", "text_key", F.inline(hits))
        spans = found if spans is None else spans.unionByName(found)
    lengths = docs.select(*key, F.size(words(F.col("text"))).cast("long").alias("n_words"))
    if spans is None:
        hit = lengths.withColumns({"n_hit": F.lit(0).cast("long"), "items": F.array().cast("array<string>")})
    else:
        covered = F.flatten(
            F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1))
        )
        found = (
            spans.groupBy("doc_id", "text_key")
            .agg(F.collect_set(F.struct("start", "length")).alias("spans"), F.collect_set(F.col("item_id").cast("string")).alias("items"))
            .select(
                F.col("doc_id").alias("_id"),
                F.col("text_key").alias("_key"),
                F.size(F.array_distinct(covered)).cast("long").alias("n_hit"),
                F.array_sort("items").alias("items"),
            )
        )
        same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))
        hit = lengths.join(found, same, "left").select(
            "doc_id",
            "text_key",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        )
    over = (F.col("n_hit") > 0) & (F.try_divide("n_hit", "n_words") >= least_share)
    return hit.withColumn("contaminated", F.coalesce(over, F.lit(False)))


def without_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs``, whole, that aren't contaminated by ``items``."""
    bad = contamination(docs, items).where("contaminated").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
    bad, _ = counted_side(bad.distinct())
    same = docs["doc_id"].eqNullSafe(bad["_id"]) & (F.xxhash64(docs["text"]) == bad["_key"])
    return docs.join(bad, same, "left_anti")
