"""Near-duplicate documents by weighted MinHash from thrown darts.

Every run of five words (a shingle) has an endless, fixed stream of darts, each with an
arrival time, a height and one of ``COORDINATES`` coordinates. A document's weight for a
shingle is the height of its region: darts below it hit. The earliest hit per coordinate
is the signature; two documents agree on a coordinate with the probability of their
weighted Jaccard similarity. Every shingle weighs the same however often a text repeats
it, so candidates follow the similarity of shingle sets that decides. Bands of coordinates group candidates, and candidates are
accepted by the exact Jaccard similarity of their shingle sets.

Copies are folded into one text first. In each band group, texts are compared with the
group's first text; where parts stay apart, every member is compared with the firsts of
the two parts beside its own. What is still apart then is compared in full in small groups.
In large ones, such as pages of one template, texts meet on their rarest shingles, which
two similar texts must share unless nearly all they have in common is widespread.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType

from orgregistry.llm.memory import release_unused
from orgregistry.session import cut_lineage

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 32, 4
COORDINATES = BANDS * ROWS
# Darts expected per signature: enough to fill all coordinates at the first try mostly.
DARTS = COORDINATES * (np.log(COORDINATES) + 4)
# Texts that share a key all meet if each has at most this many partners in other parts.
FEW = 32
# Bytes and words handled at once inside a task.
SLICE = 1 << 20

_RNG = np.random.default_rng(20)
_BYTE = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _unit(x: np.ndarray) -> np.ndarray:
    """Uniform numbers in (0, 1] from mixed integers."""
    return ((x >> np.uint64(11)).astype(np.float64) + 1) * 2.0 ** -53


def _powers(count: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(max(count - 1, 0), _BASE)]))[:count]


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word of all texts, and the index of the text it stands in.

    Words are runs of letters, digits and bytes beyond ASCII, in lower case.
    """
    lower = pc.utf8_lower(pc.fill_null(texts, "")).cast(pa.large_string())
    offsets = np.frombuffer(lower.buffers()[1], np.int64)[lower.offset:lower.offset + len(lower) + 1]
    data = np.frombuffer(lower.buffers()[2] or b"", np.uint8)[:offsets[-1]]
    inside = ((data >= 48) & (data < 58)) | ((data >= 97) & (data < 123)) | (data >= 128)
    fresh = np.zeros(len(data) + 1, bool)
    fresh[offsets] = True
    before, after = np.append(False, inside[:-1]), np.append(inside[1:], False)
    starts = np.flatnonzero(inside & (~before | fresh[:-1]))
    ends = np.flatnonzero(inside & (~after | fresh[1:])) + 1
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        stop = max(at + 1, int(np.searchsorted(ends, starts[at] + SLICE)))
        first, lengths = starts[at:stop], ends[at:stop] - starts[at:stop]
        local = np.append(0, np.cumsum(lengths)[:-1])
        within = np.arange(lengths.sum()) - np.repeat(local, lengths)
        values = _BYTE[data[np.repeat(first, lengths) + within]] * _powers(int(lengths.max()))[within]
        hashes[at:stop] = _mix(np.add.reduceat(values, local))
        at = stop
    return hashes, np.searchsorted(offsets, starts, "right") - 1


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of every text: text index, shingle hash and count, sorted.

    A text of one to four words is one shingle.
    """
    words, text = _words(texts)
    joined, whole = np.zeros(len(words), np.uint64), np.zeros(len(words), bool)
    first = np.append(True, text[1:] != text[:-1]) if len(text) else whole
    for step, power in enumerate(_powers(SHINGLE_WORDS)):
        same = np.zeros(len(words), bool)
        same[:len(words) - step] = text[step:] == text[:len(words) - step]
        joined[:len(words) - step] += np.where(same[:len(words) - step], words[step:] * power, np.uint64(0))
        whole = same
    keep = whole | first
    text, joined = text[keep], _mix(joined[keep])
    order = np.lexsort((joined, text))
    text, joined = text[order], joined[order]
    new = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (joined[1:] != joined[:-1]))) if len(text) else order
    return text[new], joined[new], np.diff(np.append(new, len(text)))


def _throw(text: np.ndarray, element: np.ndarray, weight: np.ndarray, count: int,
           darts: float = DARTS) -> np.ndarray:
    """The signatures of ``count`` texts, each with at least one element."""
    until = darts / np.bincount(text, weight, count)
    earliest = np.full(count * COORDINATES, np.inf)
    winner = np.zeros(count * COORDINATES, np.uint64)
    # One row of unit height per element and height step, with its own stream of darts.
    rows = np.ceil(weight).astype(np.int64)
    level = np.arange(rows.sum()) - np.repeat(np.cumsum(rows) - rows, rows)
    state = _mix(np.repeat(element, rows) + level.astype(np.uint64) * _BASE)
    time, owner, height = np.zeros(len(state)), np.repeat(text, rows), np.repeat(weight, rows) - level
    while len(state):
        state = _mix(state + _BASE)
        time = time - np.log(_unit(state))
        live = time < until[owner]
        state, time, owner, height = state[live], time[live], owner[live], height[live]
        place = _mix(state ^ _BASE)
        hit = _unit(_mix(place)) <= height
        slot = owner[hit] * COORDINATES + (place[hit] % np.uint64(COORDINATES)).astype(np.int64)
        np.minimum.at(earliest, slot, time[hit])
        won = time[hit] == earliest[slot]
        winner[slot[won]] = state[hit][won]
    winner = winner.reshape(count, COORDINATES)
    missing = np.isinf(earliest).reshape(count, COORDINATES).any(axis=1)
    if missing.any():  # throw for longer where a coordinate stayed empty
        again, index = missing[text], np.cumsum(missing) - 1
        winner[missing] = _throw(index[text[again]], element[again], weight[again], int(missing.sum()), 2 * darts)
    return winner


def _slices(texts: pa.Array) -> list[pa.Array]:
    """Runs of texts of about ``SLICE`` bytes, one long text alone."""
    ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(texts), 0)))
    cuts = np.flatnonzero(np.diff(ends // SLICE, prepend=0))
    return [texts.slice(a, b - a) for a, b in zip([0, *cuts], [*cuts, len(texts)]) if b > a]


def signatures(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the texts that have words, and their signatures."""
    text, element, _ = shingles(texts)
    present, index = np.unique(text, return_inverse=True)
    if not len(present):
        return present, np.zeros((0, COORDINATES), np.uint64)
    return present, _throw(index, element, np.ones(len(element)), len(present))


def _lists(owner: np.ndarray, values: pa.Array, count: int) -> pa.Array:
    ends = np.searchsorted(owner, np.arange(count + 1))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)


def _per_slice(make: Callable[[pa.Array], pa.Array], kind: pa.DataType) -> Callable[[pa.Array], pa.Array]:
    def whole(texts: pa.Array) -> pa.Array:
        made = pa.concat_arrays([make(s) for s in _slices(texts)] or [pa.array([], kind)])
        release_unused()
        return made

    return whole


def _band_hashes(texts: pa.Array) -> pa.Array:
    present, signature = signatures(texts)
    grouped = signature.reshape(-1, BANDS, ROWS)
    bands = _mix((grouped * _powers(ROWS)).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
    return _lists(np.repeat(present, BANDS), pa.array(bands.reshape(-1).view(np.int64)), len(texts))


def _shingle_sets(texts: pa.Array) -> pa.Array:
    text, element, _ = shingles(texts)
    return _lists(text, pa.array((element >> np.uint64(32)).astype(np.uint32).view(np.int32)), len(texts))


@F.arrow_udf(ArrayType(LongType()))
def band_hashes(texts: pa.Array) -> pa.Array:
    """The band hashes of each text; none for texts without words."""
    return _per_slice(_band_hashes, pa.list_(pa.int64()))(texts)


@F.arrow_udf(ArrayType(IntegerType()))
def shingle_set(texts: pa.Array) -> pa.Array:
    """The hashes of each text's distinct shingles."""
    return _per_slice(_shingle_sets, pa.list_(pa.int32()))(texts)


def _sets(docs: DataFrame) -> DataFrame:
    """The shingle set of each id; of several texts the smallest one counts."""
    return cut_lineage(docs.groupBy("id").agg(F.min("text").alias("text")).select("id", shingle_set("text").alias("set")))


def similar_pairs(pairs: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) of document ids whose shingle sets have at least ``similarity``.

    Only the texts named in pairs are read into sets; ``docs`` has id and text.
    """
    # Written first, so that its size is known and a small one spares the texts a shuffle.
    named = cut_lineage(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    sets = _sets(docs.join(named, "id", "left_semi"))
    with_b = pairs.join(sets.select(F.col("id").alias("b"), F.col("set").alias("set_b")), "b")
    both = with_b.join(sets.select(F.col("id").alias("a"), F.col("set").alias("set_a")), "a")
    common = F.size(F.array_intersect("set_a", "set_b"))
    return both.where(common >= similarity * (F.size("set_a") + F.size("set_b") - common)).select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every linked id: columns id and root.

    Each round every node takes the smallest label among its neighbours and then its
    label's own label, so distances halve; rounds are written to the shared folder.
    """
    edges = cut_lineage(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = cut_lineage(edges.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("root")))
    while True:
        near = (edges.join(labels.select(F.col("id").alias("b"), "root"), "b")
                .groupBy(F.col("a").alias("id")).agg(F.min("root").alias("near")))
        met = labels.join(near, "id").select("id", "root", F.least("root", "near").alias("low"))
        jump = labels.select(F.col("id").alias("low"), F.col("root").alias("far"))
        moved = cut_lineage(met.join(jump, "low", "left").select(
            "id", F.least("low", F.coalesce("far", "low")).alias("root"),
            (F.least("low", F.coalesce("far", "low")) != F.col("root")).alias("moved")))
        labels = moved.select("id", "root")
        if moved.where("moved").isEmpty():
            return labels


def _with_partners(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` (id, root, key) with ``partners``, the mean number of texts of other parts
    that a text meets under its key, and ``main``, the largest part there."""
    parts = rows.groupBy(key, "root").agg(F.count(F.lit(1)).cast("double").alias("n"))
    met = parts.groupBy(key).agg((F.sum("n") - F.sum(F.col("n") * F.col("n")) / F.sum("n")).alias("partners"),
                                 F.max_by("root", F.struct("n", "root")).alias("main"))
    return rows.join(met.where("partners > 0"), key)


def _across_parts(rows: DataFrame, key: str, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) under one key whose parts differ and that can be similar.

    One of the two is outside the main part. It meets the members of small parts one by one,
    but a large part only as a whole: the members of a part are near copies, so most texts
    beside it are ruled out by the shingles they share with any of them.
    """
    parts = rows.groupBy(key, "root").agg(F.count(F.lit(1)).alias("n"))
    outside = rows.where("root != main").select(key, F.col("id").alias("one"), F.col("root").alias("root_one"))
    few = rows.select(key, "id", "root").join(parts.where(F.col("n") <= FEW), [key, "root"], "left_semi")
    met = outside.join(few, key).where("root != root_one").select("one", "id")
    large = cut_lineage(outside.join(parts.where(F.col("n") > FEW), key).where("root != root_one")
                        .select("one", "root").distinct())
    if not large.isEmpty():
        met = met.union(_members_in_reach(large, rows.select("id", "root").distinct(), texts, similarity))
    return met.select(F.least("id", "one").alias("a"), F.greatest("id", "one").alias("b")).distinct()


def _members_in_reach(beside: DataFrame, members: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Pairs (one, id) of texts and the members of parts (root) that they can be similar to.

    A text shares no more shingles with a member than with all of them together, and needs
    ``similarity`` of its own. Each text meets the distinct shingles of a part, and of its members
    only those of a fitting length.
    """
    members = cut_lineage(members.join(beside.select("root").distinct(), "root", "left_semi"))
    named = members.select("id").union(beside.select("one")).distinct()
    sets = _sets(texts.join(named, "id", "left_semi"))
    whole = members.join(sets, "id").select("root", F.explode("set").alias("shingle")).distinct()
    own = beside.join(sets.withColumnRenamed("id", "one"), "one").select(
        "one", "root", F.size("set").alias("size"), F.explode("set").alias("shingle"))
    shared = own.join(whole, ["root", "shingle"]).groupBy("one", "root", "size").agg(F.count(F.lit(1)).alias("common"))
    near = cut_lineage(shared.where(F.col("common") >= similarity * F.col("size") - 1e-6))
    sized = cut_lineage(members.join(sets.select("id", F.size("set").alias("size_id")), "id"))
    common = F.least("common", "size_id")
    alike = common >= similarity * (F.col("size") + F.col("size_id") - common) - 1e-6
    return near.join(sized, (near["root"] == sized["root"]) & alike).select("one", "id")


def _pairs_of_large_groups(grouped: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) that link all parts of large band groups that can be linked.

    Two similar texts share one of their rarest shingles. If that one is rare, they meet
    there. If not, all they share is widespread, and at least one of them consists of
    widespread shingles to 2 s / (1 + s) for the similarity s. Such texts are all similar
    if their widespread shingles are the same, so the shortest of them stands for the rest.
    """
    members = cut_lineage(grouped.select("id", "root").distinct())
    sets = _sets(texts.join(members, "id", "left_semi")).join(members, "id")
    each = sets.select("id", "root", F.size("set").alias("size"), F.explode("set").alias("shingle"))
    # Shingles of one part link nothing, but they have places in the order of their texts.
    alone = F.col("size") - F.count(F.lit(1)).over(Window.partitionBy("id"))
    place = F.row_number().over(Window.partitionBy("id").orderBy("partners", "shingle")) + alone
    placed = cut_lineage(_with_partners(each, "shingle").withColumn("place", place))
    first = F.col("place") <= F.col("size") - F.ceil(similarity * F.col("size") - 1e-6) + 1
    rare = _across_parts(placed.where(first & (F.col("partners") <= FEW)), "shingle", texts, similarity)

    common = cut_lineage(placed.where(F.col("partners") > FEW).groupBy("id", "size").agg(
        F.count(F.lit(1)).alias("common"), F.xxhash64(F.array_sort(F.collect_list("shingle"))).alias("same")))
    full = common.where(F.col("common") >= 2 * similarity / (1 + similarity) * F.col("size") - 1e-6)
    shortest = full.groupBy("same").agg(F.min(F.struct("size", "id", "common")).alias("m"))
    alike = full.join(shortest, "same").where("id != m.id").select(
        F.least("id", "m.id").alias("a"), F.greatest("id", "m.id").alias("b"))
    standing = grouped.join(shortest.select("m.*"), "id").select(
        "band", F.col("id").alias("one"), F.col("root").alias("root_one"), F.col("size").alias("size_one"), F.col("common").alias("common_one"))
    enough = F.least("common", "common_one") >= similarity / (1 + similarity) * (F.col("size") + F.col("size_one")) - 1e-6
    widespread = (grouped.join(common, "id").join(standing, "band").where((F.col("root") != F.col("root_one")) & enough)
                  .select(F.least("id", "one").alias("a"), F.greatest("id", "one").alias("b")))
    return rare.union(alike).union(widespread).distinct()


def near_duplicate_classes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                           similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: its id and ``class_id``, the smallest id of its class.

    A class holds equal texts and texts linked, directly or through others, by a shingle
    similarity of at least ``similarity``. Rows that share an id are one document, compared by
    the smallest of their texts. A null
    text, or a null id, makes a class of its own; texts without words are joined only
    when equal. Other columns are not read.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    same_text = [F.xxhash64("text").alias("h1"), F.crc32(F.col("text").cast("binary")).alias("h2")]
    signed = cut_lineage(rows.select("id", *same_text, band_hashes("text").alias("bands"))
                         .where("id is not null and h2 is not null"))
    firsts = cut_lineage(signed.groupBy("h1", "h2").agg(F.min("id").alias("first")))
    copies = signed.select("id", "h1", "h2").join(firsts, ["h1", "h2"]).select(F.col("first").alias("a"), F.col("id").alias("b"))
    grouped = cut_lineage(signed.join(firsts.select(F.col("first").alias("id"), "h1", "h2"), ["id", "h1", "h2"], "left_semi")
                          .select("id", F.explode("bands").alias("band")).distinct())

    leaders = grouped.groupBy("band").agg(F.min("id").alias("a"), F.max("id").alias("_last")).where("a != _last")
    shared = cut_lineage(grouped.join(leaders, "band").select("band", "id", "a"))
    led = cut_lineage(shared.where("id != a").select("a", F.col("id").alias("b")).distinct())
    texts = rows.where("id is not null and text is not null")
    links = cut_lineage(similar_pairs(led, texts, similarity))

    # Groups that still hold several parts: each member meets the firsts of the parts beside its own.
    rooted = cut_lineage(shared.join(components(links), "id", "left")
                         .select("band", "id", F.coalesce("root", "id").alias("root")))
    in_order = Window.partitionBy("band").orderBy("root")
    beside = (rooted.groupBy("band", "root").agg(F.min("id").alias("first"))
              .select("band", "root", F.array(F.lag("first").over(in_order), F.lead("first").over(in_order)).alias("near"))
              .where("near[0] is not null or near[1] is not null"))
    met = rooted.join(beside, ["band", "root"]).select("id", F.explode("near").alias("other")).where("other is not null")
    untried = cut_lineage(met.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()
                          .join(led, ["a", "b"], "left_anti"))
    links = cut_lineage(links.union(similar_pairs(untried, texts, similarity)))

    # What is still apart: all pairs of small groups, and those of large ones that can be similar.
    apart = cut_lineage(_with_partners(shared.select("band", "id").join(components(links), "id", "left")
                                       .select("band", "id", F.coalesce("root", "id").alias("root")), "band"))
    rest = _across_parts(apart.where(F.col("partners") <= FEW), "band", texts, similarity)
    large = apart.where(F.col("partners") > FEW)
    if not large.isEmpty():
        rest = rest.union(_pairs_of_large_groups(large, texts, similarity)).distinct()
    rest = cut_lineage(rest.join(led.union(untried), ["a", "b"], "left_anti"))
    more = similar_pairs(rest, texts, similarity)

    roots = components(copies.where("a != b").union(links).union(more))
    return (docs.select(F.col(id_column).alias("id")).join(roots, "id", "left")
            .select(F.col("id").alias(id_column), F.coalesce("root", "id").alias("class_id")))
