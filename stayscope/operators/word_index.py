"""A stored word index over texts, and ranked search in it (BM25).

The index is three tables: ``postings`` says how often each word occurs in each
document, ``documents`` holds the texts, ``totals`` their number and mean length.
Postings are sorted by word within each file, so a search reads only the parts of
the files that can hold its words, and only the winners' texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope.functions.text import letter_words
from stayscope.sources.storage import read_written, write_table

#: How soon further occurrences of a word stop counting, and how far long documents are held back.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def counted(words: str) -> Column:
    """``word, times`` of each different word of a sorted array, found where one word follows another."""
    last = F.filter(F.transform(words, lambda w, i: F.struct(w.alias("word"), (i + 1).alias("end"), F.get(words, i + 1).alias("next"))),
                    lambda x: x["next"].isNull() | (x["next"] != x["word"]))
    return F.zip_with(last, F.slice(F.concat(F.array(F.lit(0)), last["end"]), 1, F.size(last)),
                      lambda x, before: F.struct(x["word"].alias("word"), (x["end"] - before).cast("long").alias("times")))


def build_word_index(texts: DataFrame, folder: str, id_col: str, text_col: str) -> None:
    """Store the word index of the distinct texts of each id; texts without a word are no documents."""
    documents = (texts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).distinct()
                 .withColumns({"mark": F.xxhash64("text"), "words": F.array_sort(letter_words("text"))}).where(F.size("words") > 0))
    write_table(documents.select("id", "mark", "text", F.size("words").cast("long").alias("length"), "words"),
                f"{folder}/documents")
    documents = read_written(texts.sparkSession, f"{folder}/documents")
    # All words of a document are in its row, so they are counted there and need no shuffle.
    counts = documents.select("id", "mark", "length", F.inline(counted("words"))).select("word", "id", "mark", "length", "times")
    write_table(counts.sortWithinPartitions("word"), f"{folder}/postings")
    write_table(documents.agg(F.count(F.lit(1)).alias("documents"), F.avg("length").alias("mean_length")), f"{folder}/totals")


def search_word_index(spark: SparkSession, folder: str, phrase: str, k: int = 20) -> DataFrame:
    """``rank, id, score, text`` of the ``k`` documents that best match any of the phrase's words.

    Equal scores are ordered by id, then by text.
    """
    words = set(spark.range(1).select(letter_words(F.lit(phrase))).first()[0])
    postings = read_written(spark, f"{folder}/postings").where(F.col("word").isin(*words))
    holding = postings.groupBy("word").agg(F.count(F.lit(1)).alias("holding"))
    total = read_written(spark, f"{folder}/totals").first()
    rarity = F.log(1 + (total["documents"] - F.col("holding") + 0.5) / (F.col("holding") + 0.5))
    length = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / (total["mean_length"] or 1.0)
    weight = rarity * (SATURATION + 1) * F.col("times") / (F.col("times") + SATURATION * length)
    scored = (postings.join(F.broadcast(holding), "word").groupBy("id", "mark")
              .agg(F.round(F.sum(weight), 6).alias("score")))
    best = scored.select("score", "id").distinct().orderBy(F.desc("score"), "id").limit(k)
    texts = read_written(spark, f"{folder}/documents").select("id", "mark", "text")
    found = (scored.join(F.broadcast(best), ["score", "id"]).join(texts, ["id", "mark"])
             .orderBy(F.desc("score"), "id", "text").limit(k).select("id", "score", "text"))
    rows = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("order"), "id", "text", "score")))
    return (found.agg(rows.alias("rows")).select(F.posexplode("rows").alias("place", "row"))
            .select((F.col("place") + 1).alias("rank"), "row.id", "row.score", "row.text"))
