"""Ranked full-text search: BM25 scores through an index of the searched words."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orgregistry.session import cut_lineage

# How fast repeated words stop to count, and how much long texts are discounted.
SATURATION, LENGTH_SHARE = 1.2, 0.75
SCORE_DIGITS = 6


def best_texts(texts: DataFrame, requests: DataFrame, count: int) -> DataFrame:
    """The ``count`` texts with the highest score above 0 for every request.

    ``texts`` has id and words (in order, with repeats), ``requests`` request_id and distinct
    words. Only texts with a searched word enter the index, and requests for the same words
    are answered once. Ranks go by the score rounded to six digits, ties to the higher id.
    Columns: request_id, pos from 1, id, score.
    """
    texts = cut_lineage(texts.select("id", "words", F.size("words").alias("length")))
    total, mean = texts.agg(F.count(F.lit(1)), F.avg("length")).first()
    asked = cut_lineage(requests.select("request_id", F.array_sort("words").alias("words")))
    distinct = asked.select("words").distinct().select("words", F.explode("words").alias("word"))
    index = cut_lineage(texts.select("id", "length", F.explode("words").alias("word"))
                        .join(distinct.select("word").distinct(), "word", "left_semi")
                        .groupBy("word", "id", "length").agg(F.count(F.lit(1)).alias("times")))
    holding = index.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    rarity = F.log(1 + (F.lit(total) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    damped = F.col("times") + SATURATION * (1 - LENGTH_SHARE) + SATURATION * LENGTH_SHARE * F.col("length") / F.lit(mean or 1.0)
    weighed = index.join(holding, "word").select("word", "id", (rarity * (SATURATION + 1) * F.col("times") / damped).alias("part"))
    scored = distinct.join(weighed, "word").groupBy("words", "id").agg(F.sum("part").alias("score")).where("score > 0")
    ranks = Window.partitionBy("words").orderBy(F.round("score", SCORE_DIGITS).desc(), F.col("id").desc())
    best = scored.withColumn("pos", F.row_number().over(ranks)).where(F.col("pos") <= count)
    return asked.join(best, "words").select("request_id", "pos", "id", "score")
