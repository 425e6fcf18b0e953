"""The release catalog: stored pages of the archive's release listing as one table.

The listing is a small dimension (one row per published dump), so the global
windows here run over a few dozen rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def noon_utc(date_col: Column) -> Column:
    """Noon UTC on a DATE, independent of the session time zone."""
    return F.make_timestamp(F.year(date_col), F.month(date_col), F.dayofmonth(date_col),
                            F.lit(12), F.lit(0), F.lit(0), F.lit("UTC"))


def release_catalog(pages: DataFrame) -> DataFrame:
    """One row per distinct release hit that has a ``.zip`` file.

    The first ``.zip`` file in stored order gives ``file_name`` and ``url``. A hit
    repeated on a later page counts once. ``release_seq`` numbers releases from 1
    by publication date, then version as text, then id.
    """
    hits = pages.select("page", F.posexplode("hits.hits").alias("hit_pos", "h"))
    zips = F.filter(F.coalesce(F.col("h.files"), F.array()),
                    lambda f: F.coalesce(f["key"].endswith(".zip"), F.lit(False)))
    first_zip = F.get(zips, 0)
    rows = (hits
            .select("page", "hit_pos",
                    F.col("h.id").alias("release_id"),
                    F.col("h.metadata.version").alias("version"),
                    F.col("h.doi").alias("doi"),
                    F.col("h.created").alias("created"),
                    F.try_to_date(F.col("h.metadata.publication_date")).alias("publication_date"),
                    first_zip["key"].alias("file_name"),
                    first_zip["links"]["self"].alias("url"))
            .where(F.col("release_id").isNotNull() & F.col("file_name").isNotNull()))
    first_seen = Window.partitionBy("release_id").orderBy("page", "hit_pos")
    distinct = (rows.withColumn("_n", F.row_number().over(first_seen))
                .where(F.col("_n") == 1).drop("_n", "page", "hit_pos"))
    order = Window.orderBy("publication_date", "version", "release_id")
    return distinct.select(
        "release_id", F.row_number().over(order).cast("int").alias("release_seq"),
        "version", "doi", "created", "publication_date", "file_name", "url")


def created_or_noon(catalog: DataFrame) -> Column:
    """``created`` as a timestamp, else noon UTC on the publication date."""
    return F.coalesce(F.try_to_timestamp(catalog["created"]), noon_utc(catalog["publication_date"]))


def latest_release(catalog: DataFrame) -> DataFrame:
    """The single newest release: by publication date, then created, then id."""
    return (catalog
            .orderBy(F.col("publication_date").desc(), created_or_noon(catalog).desc(),
                     F.col("release_id").desc())
            .limit(1)
            .drop("release_seq"))


def release_order(catalog: DataFrame, limit: int = 0) -> DataFrame:
    """Releases oldest first with a 1-based ``pos``; the first ``limit`` when above 0."""
    order = Window.orderBy("publication_date", "version", "release_id")
    ordered = catalog.select(F.row_number().over(order).cast("int").alias("pos"),
                             "release_id", "version", "publication_date")
    if limit and limit > 0:
        ordered = ordered.where(F.col("pos") <= limit)
    return ordered


def latest_release_id(catalog: DataFrame) -> int | None:
    """The newest release's id, as a scalar for partition and row-group pruning."""
    row = latest_release(catalog).select("release_id").first()
    return None if row is None else int(row[0])


def previous_release_id(catalog: DataFrame, release_id: int) -> int | None:
    """The id of the release just before ``release_id`` in release order."""
    before = F.lag("release_id").over(Window.orderBy("release_seq"))
    row = (catalog.select("release_id", before.alias("previous"))
           .where(F.col("release_id") == release_id).first())
    return None if row is None or row[1] is None else int(row[1])
