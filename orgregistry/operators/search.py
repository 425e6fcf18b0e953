"""The browse table and its search: facets, filters and substring name search.

Substring search cannot be an equi-join by itself. Requests are matched through the
grams of terms instead: every term contributes all its substrings
of length 1 to 3, and a request probes them with the rarest gram of its
folded text (looked up in the gram frequencies). The probe is an equi-join; the exact ``contains``
test then runs on the candidate pairs only. Requests without text probe on a
facet value (status, city or type) instead, and only requests without any filter
match every record, which is then the size of the answer itself.

Many requests ask for the same. Each different wish is answered once, and its answer is
given to all of its requests at the end. No record meets a wish twice, so pairs need not
be gathered to drop repeats, and a task holds none of them however many there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orgregistry import config
from orgregistry.functions import fields
from orgregistry.functions.lists import or_empty
from orgregistry.functions.text import fold, fold_all
from orgregistry.operators.ordering import with_global_position
from orgregistry.session import cut_lineage

GRAM = 3
# Rows that one task sorts at most, about; answers grow faster than requests and records.
SORTED_ROWS = 1_000_000
MATCH_ALL = "\u0000all"


def browse_order_key() -> list[Column]:
    """Display name at primary strength of the root collation, then key."""
    return [F.collate(F.col("display_name"), "UNICODE_CI_AI"), F.col("key")]


def name_values() -> Column:
    """Every name text of a record in stored order (v1: name, labels, aliases, acronyms)."""
    v2 = F.transform(fields.names(), lambda n: F.coalesce(n["value"], F.lit("")))
    v1_labels = F.transform(F.coalesce(F.col("r1.labels"), F.array().cast("array<variant>")),
                            lambda v: F.coalesce(
                                F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))
                                .otherwise(F.try_variant_get(v, "$.label", "string")), F.lit("")))
    v1 = F.concat(F.array(F.coalesce(F.col("r1.name"), F.lit(""))), v1_labels,
                  F.coalesce(F.col("r1.aliases"), F.array().cast("array<string>")),
                  F.coalesce(F.col("r1.acronyms"), F.array().cast("array<string>")))
    return F.when(F.col("schema_version") == "v2", v2).otherwise(v1)


def browse_table(subset_records: DataFrame) -> DataFrame:
    """One browse row per distinct key of a subset (the lowest row_pos wins).

    Columns: key, display_name, primary_city, types, status, terms, browse_pos,
    plus id and row_pos. ``terms`` are every name, then the id, then the key,
    folded by the default rule, repeats kept. The lowest row per key is chosen by
    a ``min_by`` aggregation, which combines map-side, so a key repeated very
    often never gathers its copies in one task.
    """
    raw_terms = F.concat(name_values(), F.array(F.coalesce(F.col("id"), F.lit("")), F.col("key")))
    rows = subset_records.select(
        "key", "row_pos", F.struct(
            F.col("id"),
            F.col("row_pos"),
            fields.display_name().alias("display_name"),
            fields.primary_city().alias("primary_city"),
            fields.types().alias("types"),
            fields.raw_status().alias("status"),
            raw_terms.alias("raw_terms")).alias("b"))
    firsts = rows.groupBy("key").agg(F.min_by("b", "row_pos").alias("b"))
    browse = firsts.select("key", "b.id", "b.row_pos", "b.display_name", "b.primary_city", "b.types",
                           "b.status", fold_all(F.col("b.raw_terms")).alias("terms"))
    return with_global_position(browse, browse_order_key(), "browse_pos")


# --- facet filters ------------------------------------------------------------


def status_filter(browse: DataFrame, statuses: Sequence[str] = ("active",)) -> DataFrame:
    """Rows whose status is one of ``statuses`` exactly; an empty set keeps all."""
    if not statuses:
        return browse
    return browse.where(F.col("status").isin(list(statuses)))


def type_filter(browse: DataFrame, kinds: Sequence[str] = ("education", "funder")) -> DataFrame:
    """Rows having any of ``kinds``; an empty set keeps all."""
    if not kinds:
        return browse
    wanted = F.array(*[F.lit(k) for k in kinds])
    return browse.where(F.coalesce(F.arrays_overlap(or_empty(F.col("types")), wanted), F.lit(False)))


def city_filter(browse: DataFrame, city: str | None) -> DataFrame:
    """Rows whose primary city equals ``city`` exactly; empty keeps all."""
    if not city:
        return browse
    return browse.where(F.col("primary_city") == F.lit(city))


# --- facets ---------------------------------------------------------------------


def type_facet(browse: DataFrame) -> DataFrame:
    """Known types present in the browse table, in vocabulary order (at most nine rows)."""
    vocab = F.array(*[F.lit(t) for t in config.TYPE_VOCABULARY])
    present = (browse.select(F.explode(or_empty(F.col("types"))).alias("type")).distinct()
               .withColumn("_rank", F.array_position(vocab, F.col("type")))
               .where(F.col("_rank") > 0))
    return present.select(F.row_number().over(Window.orderBy("_rank")).cast("int").alias("pos"), "type")


def city_facet(browse: DataFrame) -> DataFrame:
    """Distinct non-empty primary cities ranked in root-collation order, ties by code point."""
    cities = browse.select(F.col("primary_city").alias("city")).where(F.col("city") != "").distinct()
    ranked = with_global_position(cities, [F.collate(F.col("city"), "UNICODE"), F.col("city")])
    return ranked.select("pos", "city")


# --- requests -------------------------------------------------------------------


def prepared_requests(requests: DataFrame) -> DataFrame:
    """Requests with the folded text and normalized facet parameters.

    ``statuses``: null means only active records, empty means all. ``types`` and
    ``city``: null or empty means all.
    """
    statuses = F.when(F.col("statuses").isNull(), F.array(F.lit("active"))).otherwise(F.col("statuses"))
    q = F.col("q")
    return requests.select(
        "request_id",
        F.nullif(fold(q), F.lit("")).alias("fq"),  # text that folds to nothing asks for nothing
        statuses.alias("want_statuses"),
        F.when(F.size(or_empty(F.col("types"))) > 0, F.col("types")).alias("want_types"),
        F.when(F.col("city") != "", F.col("city")).alias("want_city"))


def _wishes(reqs: DataFrame, *columns: str) -> tuple[DataFrame, DataFrame]:
    """Every different combination of ``columns`` as a wish, and the requests with their wish."""
    same = F.struct(*columns).alias("same")
    wishes = cut_lineage(reqs.groupBy(same).agg(F.min("request_id").alias("wish")))
    asked = reqs.select("request_id", same).join(wishes, "same").select("request_id", "wish")
    return wishes.select("wish", "same.*"), cut_lineage(asked)


def _grams() -> Column:
    """A record's text probes: the distinct substrings of length 1..GRAM of its terms."""
    def of_term(term: Column) -> Column:
        return F.flatten(F.transform(
            F.sequence(F.lit(1), F.length(term)),
            lambda i: F.transform(F.sequence(F.lit(1), F.least(F.lit(GRAM), F.length(term) - i + 1)),
                                  lambda n: F.concat(F.lit("g:"), F.substring(term, i, n)))))

    terms = F.filter(F.array_distinct("terms"), lambda term: F.length(term) > 0)
    return F.array_distinct(F.flatten(F.transform(terms, of_term)))


def _facet_probes() -> Column:
    """A record's facet probes: status, city and each type."""
    return F.array_compact(F.concat(
        F.array(F.concat(F.lit("s:"), F.col("status")), F.concat(F.lit("c:"), F.col("primary_city"))),
        F.transform(F.array_distinct(or_empty(F.col("types"))), lambda t: F.concat(F.lit("t:"), t))))


def _rarest_grams(wishes: DataFrame, browse: DataFrame) -> DataFrame:
    """Per wish with text, the gram of its folded text held by the fewest keys.

    Every substring of the text of length ``min(GRAM, len)`` is looked up in the
    gram frequencies; probing with the rarest one keeps the candidate set as small
    as the grams allow. A gram no key holds has frequency 0 and finds nothing,
    which is right: no term can then contain the text.
    """
    g = F.least(F.lit(GRAM), F.length("fq"))
    grams = F.transform(F.sequence(F.lit(1), F.greatest(F.length("fq") - g + 1, F.lit(1))),
                        lambda i: F.concat(F.lit("g:"), F.substring(F.col("fq"), i, g)))
    wanted = wishes.where(F.col("fq").isNotNull()).select("wish", F.explode(F.array_distinct(grams)).alias("probe"))
    freq = browse.select(F.explode(_grams()).alias("probe")).groupBy("probe").agg(F.count(F.lit(1)).alias("df"))
    scored = wanted.join(freq, "probe", "left").select("wish", "probe", F.coalesce("df", F.lit(0)).alias("df"))
    return scored.groupBy("wish").agg(F.min_by(F.col("probe"), F.struct("df", "probe")).alias("text_probe"))


def _request_probes(reqs: DataFrame, text_only: bool) -> DataFrame:
    """Each request's probes: its rarest text gram, else its facet values, else match-all."""
    if text_only:
        return reqs.withColumn("probe", F.coalesce("text_probe", F.lit(MATCH_ALL)))
    by_status = F.transform(F.col("want_statuses"), lambda s: F.concat(F.lit("s:"), s))
    by_type = F.transform(F.col("want_types"), lambda t: F.concat(F.lit("t:"), t))
    probes = (F.when(F.col("fq").isNotNull(), F.array("text_probe"))
              .when(F.col("want_city").isNotNull(), F.array(F.concat(F.lit("c:"), F.col("want_city"))))
              .when(F.col("want_types").isNotNull(), by_type)
              .when(F.size(F.col("want_statuses")) > 0, by_status)
              .otherwise(F.array(F.lit(MATCH_ALL))))
    return reqs.select("*", F.explode(F.array_distinct(probes)).alias("probe"))


def _text_ok() -> Column:
    return F.col("fq").isNull() | F.exists(F.col("terms"), lambda t: F.contains(t, F.col("fq")))


def _facets_ok() -> Column:
    status_ok = (F.size(F.col("want_statuses")) == 0) | F.coalesce(
        F.array_contains(F.col("want_statuses"), F.col("status")), F.lit(False))
    types_ok = F.col("want_types").isNull() | F.coalesce(
        F.arrays_overlap(or_empty(F.col("types")), F.col("want_types")), F.lit(False))
    city_ok = F.col("want_city").isNull() | (F.col("primary_city") == F.col("want_city"))
    return status_ok & types_ok & city_ok


def _first_meeting() -> Column:
    """False where a record has met the wish by an earlier one of several wanted types."""
    shared = F.array_compact(F.array_intersect("want_types", or_empty(F.col("types"))))
    return ~F.startswith("probe", F.lit("t:")) | (F.col("probe") == F.concat(F.lit("t:"), F.get(shared, F.lit(0))))


def _matches(browse: DataFrame, wishes: DataFrame, facets: bool = True) -> DataFrame:
    """Every record that passes all tests of a wish (without ``facets`` the text alone), once
    each: the columns of both."""
    probes = cut_lineage(_request_probes(wishes.join(_rarest_grams(wishes, browse), "wish", "left"), not facets))
    # Few records can have many matches, so they are spread over all tasks.
    spread = browse.repartition(int(browse.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    own = [_grams(), F.array(F.lit(MATCH_ALL)), *([_facet_probes()] if facets else [])]
    met = spread.select("*", F.explode(F.concat(*own)).alias("probe")).join(probes, "probe").where(_text_ok())
    return met.where(_first_meeting() & _facets_ok()) if facets else met


def name_search(browse: DataFrame, requests: DataFrame) -> DataFrame:
    """(request_id, key) for every record whose folded terms contain the folded text."""
    texts = prepared_requests(requests).select("request_id", "fq")
    wishes = cut_lineage(texts.groupBy("fq").agg(F.min("request_id").alias("wish")))
    found = _matches(browse, wishes, facets=False).select(F.col("fq").alias("text"), "key")
    return found.join(texts, F.col("text").eqNullSafe(F.col("fq"))).select("request_id", "key")


def _faceted_wishes(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    return _wishes(cut_lineage(prepared_requests(requests)), "fq", "want_statuses", "want_types", "want_city")


def faceted_search(browse: DataFrame, requests: DataFrame) -> DataFrame:
    """(request_id, key, pos) of every request's results with all four tests, ranked by browse position."""
    wishes, asked = _faceted_wishes(requests)
    ranked = with_group_position(_matches(browse, wishes).select("wish", "key", "browse_pos"), "wish", "browse_pos")
    return ranked.join(asked, "wish").select("request_id", "key", "pos")


def with_group_position(df: DataFrame, group: str, order: str, name: str = "pos") -> DataFrame:
    """1-based rank of ``order`` within ``group`` without gathering a group in one task.

    A global position over (group, order) minus the group's first global position;
    a group as large as a third of all rows is spread over many tasks. The more rows
    there are, the more tasks sort them, so that none needs more memory.
    """
    rows = cut_lineage(df)
    ranked = with_global_position(rows, [F.col(group), F.col(order)], "_g", cast="long",
                                  tasks=rows.count() // SORTED_ROWS + 1)
    starts = cut_lineage(ranked.groupBy(group).agg(F.min("_g").alias("_start")))
    return (ranked.join(starts, group)
            .withColumn(name, (F.col("_g") - F.col("_start") + 1).cast("int"))
            .drop("_g", "_start"))


def result_counts(browse: DataFrame, requests: DataFrame) -> DataFrame:
    """Matching and total record counts per request (0 when nothing matched)."""
    wishes, asked = _faceted_wishes(requests)
    matched = _matches(browse, wishes).groupBy("wish").agg(F.count(F.lit(1)).alias("matched"))
    return (asked.join(matched, "wish", "left")
            .select("request_id", F.coalesce("matched", F.lit(0)).cast("long").alias("matched"),
                    F.lit(browse.count()).cast("long").alias("total")))


def lookup_by_key(browse: DataFrame, keys: DataFrame) -> DataFrame:
    """Browse rows for a table of keys; unknown keys give nothing, repeats once."""
    return browse.join(keys.select("key"), "key", "left_semi").select("key", "display_name", "status")


def locale_order(browse: DataFrame, locales: Sequence[str]) -> DataFrame:
    """Browse positions under each visitor locale's collation (case and accents ignored)."""
    parts = []
    for loc in locales:
        ranked = with_global_position(
            browse.select("key", "display_name"),
            [F.collate(F.col("display_name"), f"{loc}_CI_AI"), F.col("key")])
        parts.append(ranked.select(F.lit(loc).alias("locale"), "pos", "key", "display_name"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
