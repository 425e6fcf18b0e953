"""Removal of boilerplate lines that many sites share.

A line is judged by the number of different sites that carry it, and by its share of
documents: in a large corpus any common sentence reaches many sites by chance. Each line hash gets a HyperLogLog sketch of its sites; sketches merge while they
are aggregated, so a line on a third of all pages costs no more than any other. Lines
whose estimate is near the threshold are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lines on at least this many sites are boilerplate if they stand in at least this share of
# all documents, or of the documents of the sites that carry them.
MIN_SITES, MIN_SHARE = 10, 0.005
SKETCH_BITS = 12
# Estimates within this share of the threshold, or one site, are checked exactly: three
# standard errors of a sketch of 2**12 registers.
MARGIN = 3 * 1.04 / 2 ** (SKETCH_BITS / 2)


def _lines(docs: DataFrame, text_column: str, site_column: str) -> DataFrame:
    """Line hashes with the hash of their site; blank lines are not counted."""
    lines = docs.select(F.xxhash64(site_column).alias("site"), F.explode(F.split(text_column, "\n")).alias("line"))
    return lines.where(F.trim("line") != "").select(F.xxhash64(F.trim("line")).alias("line"), "site")


def widespread_lines(docs: DataFrame, text_column: str = "text", site_column: str = "source",
                     min_sites: int = MIN_SITES) -> DataFrame:
    """Hashes of the trimmed lines that stand on at least ``min_sites`` different sites.

    A null site counts as one site of its own.
    """
    lines = _lines(docs, text_column, site_column)
    spread = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"))
    margin = max(1.0, MARGIN * min_sites)
    clear = spread.where(F.col("sites") > min_sites + margin).select("line")
    near = spread.where(F.col("sites").between(min_sites - margin, min_sites + margin)).select("line")
    exact = (lines.join(near, "line", "left_semi").distinct()
             .groupBy("line").count().where(F.col("count") >= min_sites).select("line"))
    return clear.unionByName(exact)


def boilerplate_lines(docs: DataFrame, text_column: str = "text", site_column: str = "source",
                      min_sites: int = MIN_SITES, min_share: float = MIN_SHARE) -> DataFrame:
    """Hashes of the widespread lines that are too frequent for common sentences.

    One document of each carrying site is left out of the share on those sites: a site
    carries a line by having one such document, however rare the line is.
    """
    site = F.xxhash64(site_column).alias("site")
    sizes = docs.where(F.col(text_column).isNotNull()).groupBy(site).agg(F.count(F.lit(1)).alias("size"))
    trimmed = F.transform(F.split(text_column, "\n"), lambda line: F.xxhash64(F.trim(line)))
    standing = (docs.select(site, F.explode(F.array_distinct(trimmed)).alias("line"))
                .join(widespread_lines(docs, text_column, site_column, min_sites), "line", "left_semi")
                .groupBy("line", "site").agg(F.count(F.lit(1)).alias("n")))
    spread = standing.join(sizes, "site").groupBy("line").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("sites"), F.sum("size").alias("size"))
    frequent = F.col("n") >= min_share * F.col("total")
    repeated = (F.col("n") > F.col("sites")) & (F.col("n") - F.col("sites") >= min_share * (F.col("size") - F.col("sites")))
    return spread.crossJoin(F.broadcast(sizes.agg(F.sum("size").alias("total")))).where(frequent | repeated).select("line")


def remove_boilerplate(docs: DataFrame, text_column: str = "text", site_column: str = "source",
                       min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` without the lines that many sites share.

    Adds ``removed_lines``, the number of lines taken out, in place of a column of this
    name. A document without any line of its own keeps its text: it is a copy of other
    documents, which document-level deduplication decides on.
    Null and empty texts stay as they are, and repeated rows are each returned.
    """
    kept = [c for c in docs.columns if c != "removed_lines"]
    keys = docs.select(F.xxhash64(text_column).alias("_text"), F.explode(F.split(text_column, "\n")).alias("line"))
    flagged = (keys.select("_text", F.xxhash64(F.trim("line")).alias("line"))
               .join(boilerplate_lines(docs, text_column, site_column, min_sites), "line", "left_semi")
               .groupBy("_text").agg(F.collect_set("line").alias("_flagged")))
    joined = docs.select(*kept, F.xxhash64(text_column).alias("_text")).join(flagged, "_text", "left")
    split = joined.withColumn("_lines", F.when(F.col("_flagged").isNotNull(), F.split(text_column, "\n")))
    rest = F.filter("_lines", lambda line: ~F.array_contains("_flagged", F.xxhash64(F.trim(line))))
    cleaned = split.withColumn("_rest", rest).withColumn("_clean", F.array_join("_rest", "\n"))
    changed = F.coalesce(F.exists("_rest", lambda line: F.trim(line) != ""), F.lit(False))
    return cleaned.select(
        *[F.when(changed, F.col("_clean")).otherwise(F.col(c)).alias(c) if c == text_column else c for c in kept],
        F.when(changed, F.size("_lines") - F.size("_rest")).otherwise(0).alias("removed_lines"))
