"""Linking entities to records by their names, with weights learned from the tables.

An entity belongs to one record or to none. If it belongs to a record, its main name is one of
that record's names with one probability, and some further name is with another. These shares
are learned by expectation maximisation: each round weighs what every entity may belong to, and
counts the agreements anew by these weights. Names also hit other records by chance; how likely
they hit how many is seen from the records themselves, each compared with all others. No known
link is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgregistry.session import cut_lineage

# A name that more records bear singles none of them out, so it does not propose candidates;
# it still counts as an agreement of candidates that other names propose.
MOST_BEARERS = 20
ROUNDS = 12
# Share of entities with a record, and of matched ones, those whose main name and whose further
# names agree.
START = {"matched": 0.5, "main": 0.8, "further": 0.5}


def _kept(part: float | None, whole: float | None) -> float:
    """A share that is never quite 0 or 1."""
    return ((part or 0) + 1) / ((whole or 0) + 2)


def _agreements(entities: DataFrame, records: DataFrame) -> tuple[DataFrame, DataFrame, list[float]]:
    """Candidates with their agreements and the other records that the names hit, entities
    with all records that their names hit, and the share of names that hit 0, 1, 2, ... others."""
    bearers = records.select("key", F.explode("names").alias("name"))
    known = cut_lineage(bearers.groupBy("name").agg(F.count(F.lit(1)).alias("n")))
    bearing = dict(known.groupBy(F.least("n", F.lit(MOST_BEARERS + 1)).alias("n")).agg(F.sum("n")).collect())
    chances = [_kept(bearing.get(others + 1), sum(bearing.values())) for others in range(MOST_BEARERS + 1)]
    named = entities.select("entity", F.explode(F.array_union(F.array("main"), "further")).alias("name"), "main").where("name <> ''")
    hits = cut_lineage(named.join(known, "name").select("entity", "name", "n", (F.col("name") == F.col("main")).alias("is_main")))
    sums = [F.coalesce(F.sum(F.when(F.col("is_main") == main, F.col("n"))), F.lit(0)).alias(name)
            for name, main in (("main_hits", True), ("further_hits", False))]
    summed = cut_lineage(hits.groupBy("entity").agg(*sums, F.min("n").alias("fewest")))
    met = hits.where(F.col("n") <= MOST_BEARERS).join(bearers, "name").select("entity", "key").distinct()
    names = F.array_intersect(F.array_except("further", F.array("main")), "names")
    compared = met.join(entities, "entity").join(records, "key").select(
        "entity", "key", F.array_contains("names", F.col("main")).cast("int").alias("main_own"), F.size(names).alias("further_own"))
    candidates = compared.join(summed, "entity").select(
        "entity", "key", (F.col("main_own") > 0).alias("main"), (F.col("further_own") > 0).alias("further"),
        _few(F.col("main_hits") - F.col("main_own")).alias("main_others"),
        _few(F.col("further_hits") - F.col("further_own")).alias("further_others"))
    return cut_lineage(candidates), summed, chances


def _few(hits: Column) -> Column:
    return F.least(hits, F.lit(MOST_BEARERS)).cast("int")


def _share(agrees: Column, share: float) -> Column:
    return F.when(agrees, F.lit(share)).otherwise(F.lit(1 - share))


def _by_chance(others: Column, shares: dict) -> Column:
    return F.get(F.array(*map(F.lit, shares["chances"])), others)


def _of_record(c: Column, s: dict) -> Column:
    """How likely an entity is to belong to a candidate and to show these agreements."""
    further = _share(c["further"], s["further"]) * _by_chance(c["further_others"], s)
    return (F.lit(s["matched"]) * _share(c["main"], s["main"]) * _by_chance(c["main_others"], s)
            * F.when(F.col("listed"), further).otherwise(F.lit(1.0)))


def _of_none(s: dict) -> Column:
    further = F.when(F.col("listed"), _by_chance(F.col("further_hits"), s)).otherwise(F.lit(1.0))
    return F.lit(1 - s["matched"]) * _by_chance(F.col("main_hits"), s) * further


def _learn(patterns: DataFrame, chances: list[float]) -> dict:
    """The shares, from entities counted (n) by what their names hit and their candidates."""
    shares = START | {"chances": chances}
    for _ in range(ROUNDS):
        weighed = patterns.select("*", F.transform("candidates", lambda c: _of_record(c, shares)).alias("each"), _of_none(shares).alias("none"))
        weighed = weighed.withColumn("whole", F.col("none") + F.aggregate("each", F.lit(0.0), lambda a, x: a + x))
        matched = F.col("n") * (1 - F.col("none") / F.col("whole"))

        def agreeing(name: str) -> Column:
            pairs = F.zip_with("candidates", "each", lambda c, x: F.when(c[name], x).otherwise(F.lit(0.0)))
            return F.col("n") * F.aggregate(pairs, F.lit(0.0), lambda a, x: a + x) / F.col("whole")

        found = weighed.agg(F.sum("n").alias("n"), F.sum(matched).alias("matched"), F.sum(F.when(F.col("listed"), matched)).alias("listed"),
                            F.sum(agreeing("main")).alias("main"),
                            F.sum(F.when(F.col("listed"), agreeing("further"))).alias("further")).first()
        shares |= {"matched": _kept(found.matched, found.n), "main": _kept(found.main, found.matched),
                   "further": _kept(found.further, found.listed)}
    return shares


def link_by_names(entities: DataFrame, records: DataFrame, least: float = 0.9) -> DataFrame:
    """The record that each entity most probably is: (entity, key, probability).

    ``entities`` has entity, main (a name) and further (names), ``records`` key and names;
    names compare as they are. ``key`` is null below the probability ``least``, as when
    several records bear the same names; ``probability`` is null when no name is shared.
    """
    candidates, hits, chances = _agreements(entities, records)
    flags = ("main", "further", "main_others", "further_others")
    grouped = candidates.groupBy("entity").agg(F.array_sort(F.collect_list(F.struct(*flags, "key"))).alias("candidates"))
    listed = F.exists("further", lambda name: name != F.col("main")).alias("listed")
    whole = cut_lineage(entities.select("entity", listed).join(hits, "entity", "left").join(grouped, "entity", "left").select(
        "entity", "listed", "fewest", *[_few(F.coalesce(name, F.lit(0))).alias(name) for name in ("main_hits", "further_hits")], F.coalesce("candidates", F.array()).alias("candidates")))
    alike = F.transform("candidates", lambda c: F.struct(*[c[name].alias(name) for name in flags]))
    patterns = whole.groupBy("listed", "main_hits", "further_hits", alike.alias("candidates")).agg(F.count(F.lit(1)).alias("n"))
    shares = _learn(cut_lineage(patterns), chances)
    weighed = F.transform("candidates", lambda c: F.struct(_of_record(c, shares).alias("weight"), c["key"].alias("key")))
    best = F.array_max("w")
    total = F.aggregate("w", _of_none(shares), lambda a, c: a + c["weight"])
    found = whole.select("*", weighed.alias("w")).select(
        "entity", best["key"].alias("key"), F.coalesce(best["weight"] / total, 1 / F.col("fewest")).alias("probability"))
    return found.select("entity", F.when(F.col("probability") >= least, F.col("key")).alias("key"), "probability")
