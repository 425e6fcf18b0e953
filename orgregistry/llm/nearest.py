"""Approximate nearest neighbours by inner product over balanced posting lists.

Inner products become distances by one more component that gives all vectors one length,
so clustering and pruning work for vectors of any length. Centroids are fitted on a
bounded sample; every vector is listed under its nearest centroid and, near a border,
under others about as close, found by a walk over a small neighbour graph of the centroids.
A search reads the lists of the nearest centroids. How many depends on the vectors: sample
queries are compared with the whole table, and as many lists are read as bring back the
wanted share of their true neighbours.

Equal vectors are one entry of the lists, with the smallest ids that an answer can hold,
so a vector that fills a third of the table costs no more than any other. Long lists are
read in blocks by several tasks.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orgregistry.session import cut_lineage

# Vectors per list aimed at, most centroids, and sample vectors per centroid.
LIST_SIZE, MOST_LISTS, SAMPLE_PER_LIST = 256, 8192, 16
# A vector is also listed under up to this many centroids within this ratio of the nearest.
COPIES, COPY_RATIO = 4, 1.1
# A search reads at least this many lists, and as many more as sample queries need to find
# this share of their neighbours.
LEAST_PROBES, RECALL, SAMPLE_QUERIES = 48, 0.96, 200
GRAPH_DEGREE, BEAM = 24, 96
BLOCK = 4096


@dataclass
class CentroidGraph:
    """Centroids in the lengthened space with links to their nearest centroids."""

    centroids: np.ndarray
    links: np.ndarray
    entries: np.ndarray
    longest: float

    def lengthen(self, vectors: np.ndarray, stored: bool) -> np.ndarray:
        """Stored vectors get the component that gives them the longest length; queries
        get zero, so the nearest point is the one with the largest inner product."""
        rest = np.maximum(self.longest ** 2 - (vectors ** 2).sum(axis=1), 0) ** 0.5 if stored else np.zeros(len(vectors))
        return np.column_stack([vectors, rest])

    def order(self, queries: np.ndarray) -> np.ndarray:
        """All centroids for each query, the nearest first."""
        squares = (self.centroids ** 2).sum(axis=1)
        return np.argsort(squares - 2 * self.lengthen(queries, stored=False) @ self.centroids.T, axis=1, kind="stable")

    def search(self, point: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroids found by a best-first walk, with their distances."""
        seen = np.zeros(len(self.centroids), bool)
        seen[self.entries] = True
        distance = ((self.centroids[self.entries] - point) ** 2).sum(axis=1)
        open_ = list(zip(distance.tolist(), self.entries.tolist()))
        heapq.heapify(open_)
        best = [(-d, i) for d, i in open_]
        heapq.heapify(best)
        width = max(BEAM, count)
        while len(best) > width:
            heapq.heappop(best)
        while open_:
            d, node = heapq.heappop(open_)
            if len(best) == width and d > -best[0][0]:
                break
            near = self.links[node][~seen[self.links[node]]]
            seen[near] = True
            for e, i in zip(((self.centroids[near] - point) ** 2).sum(axis=1).tolist(), near.tolist()):
                if len(best) < width:
                    heapq.heappush(best, (-e, i))
                elif e < -best[0][0]:
                    heapq.heapreplace(best, (-e, i))
                else:
                    continue
                heapq.heappush(open_, (e, i))
        found = sorted((-d, i) for d, i in best)[:count]
        return np.array([i for _, i in found]), np.sqrt([max(d, 0) for d, _ in found])


def _balanced_split(points: np.ndarray, lists: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Halve the points along the line between two means until there are ``lists`` parts
    of about equal size; returns the members of each part."""
    parts = [(np.arange(len(points)), lists)]
    done = []
    while parts:
        members, share = parts.pop()
        if share <= 1 or len(members) < 2:
            done.append(members)
            continue
        own = points[members]
        a, b = own[rng.choice(len(own), 2, replace=False)]
        left = share // 2
        cut = len(own) * left // share
        for _ in range(6):
            order = np.argsort(own @ (b - a), kind="stable")
            a, b = own[order[:cut]].mean(axis=0), own[order[cut:]].mean(axis=0)
        parts += [(members[order[:cut]], left), (members[order[cut:]], share - left)]
    return [m for m in done if len(m)]


def fit_centroids(sample: np.ndarray, longest: float, lists: int, seed: int = 0) -> CentroidGraph:
    """Balanced clusters of a sample of vectors and the graph that searches them."""
    rng = np.random.default_rng(seed)
    graph = CentroidGraph(np.zeros((0, sample.shape[1] + 1)), np.zeros((0, 0), int), np.zeros(0, int), longest)
    points = graph.lengthen(sample, stored=True)
    graph.centroids = np.stack([points[m].mean(axis=0) for m in _balanced_split(points, lists, rng)])
    count = len(graph.centroids)
    squares = (graph.centroids ** 2).sum(axis=1)
    links = []
    for at in range(0, count, 512):
        part = squares - 2 * graph.centroids[at:at + 512] @ graph.centroids.T
        links.append(np.argsort(part, axis=1)[:, :GRAPH_DEGREE + 1])
    # A few far links keep the graph connected.
    graph.links = np.column_stack([np.concatenate(links), rng.integers(0, count, (count, 4))])
    graph.entries = rng.choice(count, min(count, 32), replace=False)
    return graph


def _lists_of(graph: CentroidGraph) -> Column:
    """The lists that a stored vector stands in."""
    def choose(vectors: pd.Series) -> pd.Series:
        points = graph.lengthen(np.stack(vectors.to_numpy()).astype(np.float64), stored=True)
        chosen = []
        for point in points:
            lists, distances = graph.search(point, COPIES)
            chosen.append(lists[distances <= COPY_RATIO * distances[0] + 1e-12].tolist())
        return pd.Series(chosen)

    return F.pandas_udf(choose, "array<int>")("vector")


def _reads_of(graph: CentroidGraph, probes: int, sample: np.ndarray, count: int) -> Column:
    """The lists that a query reads, and the score that its ``count`` best entries reach.

    The ``count`` best of a sample of the entries are a lower limit for the best of all.
    """
    def choose(vectors: pd.Series) -> pd.DataFrame:
        lists, least = [], []
        for at in range(0, len(vectors), 256):
            queries = np.stack(vectors.iloc[at:at + 256].to_numpy()).astype(np.float64)
            lists += graph.order(queries)[:, :probes].tolist()
            if len(sample) < count:
                least += [float("-inf")] * len(queries)
            else:
                least += np.partition(queries @ sample.T, len(sample) - count, axis=1)[:, len(sample) - count].tolist()
        return pd.DataFrame({"lists": lists, "least": least})

    return F.pandas_udf(choose, "lists array<int>, least double")("vector")


def probes_needed(placed: DataFrame, queries: pd.DataFrame, graph: CentroidGraph, count: int) -> int:
    """How many lists the ``queries`` must read to find ``RECALL`` of their neighbours.

    ``placed`` has every entry with its vector and lists; all of it is compared.
    """
    if queries.empty:
        return LEAST_PROBES
    asked, names = np.stack(queries["vector"]).astype(np.float64), queries["entry"].to_numpy()
    places = np.argsort(graph.order(asked), axis=1)

    def compare(parts):
        for part in parts:
            scores, entries = asked @ np.stack(part["vector"]).T, part["entry"].to_numpy()
            scores[names[:, None] == entries] = -np.inf
            top = min(count, len(entries))
            best = np.argpartition(scores, len(entries) - top, axis=1)[:, len(entries) - top:]
            lists = part["lists"].to_numpy()
            yield pd.DataFrame([(q, scores[q, e], places[q, lists[e]].min()) for q in range(len(asked)) for e in best[q]
                                if scores[q, e] > -np.inf], columns=["query", "score", "place"])

    nearest = Window.partitionBy("query").orderBy(F.col("score").desc(), "place")
    found = (placed.mapInPandas(compare, "query int, score double, place int")
             .withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= count))
    found = found.groupBy("place").count().orderBy("place").toPandas()
    if found.empty:
        return LEAST_PROBES
    reached = found["count"].cumsum() >= RECALL * found["count"].sum()
    return max(LEAST_PROBES, int(found["place"][reached].iloc[0]) + 1)


def usable_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Ids and vectors as doubles, without null, empty, zero or non-finite ones."""
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def _best_in_block(count: int):
    def search(queries: pd.DataFrame, listed: pd.DataFrame) -> pd.DataFrame:
        """The best entries of one block for each query that reads it."""
        if queries.empty or listed.empty:
            return pd.DataFrame({"query": [], "entry": [], "score": []})
        stored, entries, found = np.stack(listed["vector"]), listed["entry"].to_numpy(), []
        for at in range(0, len(queries), 1024):
            part = queries.iloc[at:at + 1024]
            scores = np.stack(part["vector"]) @ stored.T
            top = min(count, len(entries))
            # Ties at the edge stay in: everything from the last place's score up.
            edge = np.maximum(np.partition(scores, len(entries) - top, axis=1)[:, len(entries) - top], part["least"])
            edge = edge.to_numpy()
            row, column = np.nonzero(scores >= edge[:, None] - 1e-12 * np.abs(edge[:, None]))
            found.append(pd.DataFrame({"query": part["query"].to_numpy()[row], "entry": entries[column], "score": scores[row, column]}))
        return pd.concat(found)

    return search


def nearest_neighbours(vectors: DataFrame, queries: Column, count: int = 20, id_column: str = "vec_id",
                       vector_column: str = "embedding") -> DataFrame:
    """The ``count`` rows with the largest inner product for every row where ``queries`` holds.

    ``queries`` is a condition on the column ``id``. Columns: query_id, rank from 1, the
    neighbour's id under its own name, and score, the inner product of the original
    vectors in double precision. Ties go to the smaller id, a row is no neighbour of
    itself, and with fewer candidates all that were found are returned. Null, empty, zero
    and non-finite vectors and null ids take no part; of rows that share an id the one
    with the smallest vector counts.
    """
    spark = vectors.sparkSession
    usable = usable_vectors(vectors, id_column, vector_column).groupBy("id").agg(F.min("vector").alias("vector"))
    rows = cut_lineage(usable.withColumn("key", F.xxhash64("vector")))
    # Of equal vectors, only this many of the smallest ids can be among the nearest.
    place = Window.partitionBy("key", "vector").orderBy("id")
    entries = cut_lineage(rows.withColumn("place", F.row_number().over(place)).where(F.col("place") <= count + 1)
                          .groupBy("key", "vector").agg(F.array_sort(F.collect_list("id")).alias("ids"))
                          .withColumn("entry", F.col("ids")[0]))
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    total, longest = entries.agg(F.count(F.lit(1)), F.max(F.sqrt(square))).first()
    kind = rows.schema["id"].dataType.simpleString()
    if not total:
        return spark.createDataFrame([], f"query_id {kind}, rank int, `{id_column}` {kind}, score double")
    lists = int(min(MOST_LISTS, max(1, total // LIST_SIZE)))
    sample = entries.orderBy(F.xxhash64("key"), "entry").limit(lists * SAMPLE_PER_LIST).select("vector").toPandas()
    graph = fit_centroids(np.stack(sample["vector"]), longest, lists)

    placed = cut_lineage(entries.select("entry", "vector", _lists_of(graph).alias("lists")))
    listed = placed.select("entry", "vector", F.explode("lists").alias("list"))
    blocks = cut_lineage(listed.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks")))
    in_blocks = listed.join(F.broadcast(blocks), "list").select(
        "list", F.pmod(F.hash("entry"), "blocks").alias("block"), "entry", "vector")
    asked = cut_lineage(rows.where(queries).join(entries.select("key", "vector", "entry"), ["key", "vector"])
                        .select("id", "entry"))
    searched = cut_lineage(entries.join(asked, "entry", "left_semi").select("entry", "vector"))
    tried = searched.orderBy(F.xxhash64("vector"), "entry").limit(SAMPLE_QUERIES).toPandas()
    reads = _reads_of(graph, probes_needed(placed, tried, graph, count), np.stack(sample["vector"]), count + 1)
    probes = (searched.select(F.col("entry").alias("query"), "vector", reads.alias("reads"))
              .select("query", "vector", "reads.least", F.explode("reads.lists").alias("list"))
              .join(F.broadcast(blocks), "list")
              .select("list", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "query", "vector", "least"))
    scored = (probes.groupBy("list", "block").cogroup(in_blocks.groupBy("list", "block"))
              .applyInPandas(_best_in_block(count + 1), f"query {kind}, entry {kind}, score double"))

    order = [F.col("score").desc(), F.col("entry")]
    best = (scored.groupBy("query", "entry").agg(F.max("score").alias("score"))
            .withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy(*order)))
            .where(F.col("place") <= count + 1).join(entries.select("entry", "ids"), "entry")
            .select("query", "score", F.explode("ids").alias("found")))
    ranked = best.groupBy("query").agg(F.array_sort(F.collect_list(
        F.struct((-F.col("score")).alias("minus"), F.col("found")))).alias("found"))
    own = asked.join(ranked, asked["entry"] == ranked["query"]).select("id", "found")
    others = F.slice(F.filter("found", lambda f: f["found"] != F.col("id")), 1, count)
    return own.select(F.col("id").alias("query_id"), F.posexplode(others).alias("rank", "f")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), F.col("f.found").alias(id_column), (-F.col("f.minus")).alias("score"))
