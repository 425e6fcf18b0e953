"""Benchmark decontamination through a distributed positional inverted index.

The test items are cut into phrases of consecutive words. Corpus-wide frequencies order
the words of each phrase from rare to common. The index stores, for the rarest words
only, where they stand in the corpus and the words around them. Two lists per phrase,
shifted by the words' offsets in the phrase, are intersected; what remains is compared
word for word, so common words never need a list of their own.

Equal texts share one entry of the index, so a text copied many times is searched once.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgregistry.session import cut_lineage

# Words are runs of digits, ASCII letters and anything beyond ASCII; A-Z count as a-z.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PHRASE_WORDS = 10
# Phrase tables of up to this many rows are broadcast; larger ones are joined by shuffle.
BROADCAST_ROWS = 200_000

_TEXT_KEY = ["text_hash", "text_check"]


def words_of(text: Column | str) -> Column:
    """The lower-case words of a text, in order; none for null."""
    text = F.col(text) if isinstance(text, str) else text
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(F.regexp_extract_all(lower, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def _text_key(text: str) -> list[Column]:
    return [F.xxhash64(text).alias(_TEXT_KEY[0]), F.crc32(F.col(text).cast("binary")).alias(_TEXT_KEY[1])]


def _small(table: DataFrame) -> DataFrame:
    """``table`` with a broadcast hint if it is a small one; it must be stored."""
    return F.broadcast(table) if table.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else table


def phrases_of(items: DataFrame, item_column: str, text_column: str, length: int = PHRASE_WORDS) -> DataFrame:
    """Every run of ``length`` words of each item; an item of fewer words is one phrase.

    Columns: item_id, phrase_id (equal phrases of several items share it), phrase.
    """
    words = items.select(F.col(item_column).alias("item_id"), words_of(text_column).alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - length + 1, F.lit(1)))
    runs = words.select("item_id", F.explode(F.transform(starts, lambda s: F.slice("w", s, length))).alias("phrase"))
    return runs.select("item_id", F.xxhash64("phrase").alias("phrase_id"), "phrase").distinct()


def read_texts(docs: DataFrame, text_column: str) -> DataFrame:
    """The words of every text, stored once for the steps that follow.

    Columns: text_hash, text_check, words. Null texts are left out.
    """
    return cut_lineage(docs.where(F.col(text_column).isNotNull())
                       .select(*_text_key(text_column), words_of(text_column).alias("words")))


def rarest_words(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """The rarest and second rarest word of each phrase by their count in the corpus.

    Columns: phrase_id, phrase, ``first`` and ``second`` as (frequency, offset, term). A
    one-word phrase has its word in both. Phrases with a word that the corpus lacks
    cannot occur and are left out.
    """
    terms = phrases.select("phrase_id", "phrase", F.posexplode("phrase").alias("offset", "term")).distinct()
    wanted = _small(cut_lineage(terms.select("term").distinct()))
    counts = (texts.select(F.explode("words").alias("term")).join(wanted, "term")
              .groupBy("term").agg(F.count(F.lit(1)).alias("frequency")))
    order = F.array_sort(F.collect_list(F.struct("frequency", "offset", "term")))
    ranked = terms.join(counts, "term").groupBy("phrase_id", "phrase").agg(order.alias("order"))
    return (ranked.where(F.size("order") == F.size("phrase"))
            .select("phrase_id", "phrase", F.col("order")[0].alias("first"),
                    F.get("order", F.least(F.size("order") - 1, F.lit(1))).alias("second")))


def build_index(texts: DataFrame, anchors: DataFrame, reach: int = PHRASE_WORDS) -> DataFrame:
    """The stored posting lists of the anchors' words: one row per text, term and position.

    For words that are the rarest of a phrase, ``around`` holds the words up to
    ``reach - 1`` places away and ``around_start`` the position of its first word.
    """
    ranked = anchors.select(F.explode(F.array(
        F.struct("first.term", F.lit(True).alias("rarest")), F.struct("second.term", F.lit(False).alias("rarest")))).alias("t"))
    terms = _small(cut_lineage(ranked.groupBy("t.term").agg(F.max("t.rarest").alias("rarest"))))
    postings = texts.select(*_TEXT_KEY, "words", F.posexplode("words").alias("position", "term")).join(terms, "term")
    start = F.greatest(F.col("position") - (reach - 1), F.lit(0))
    around = F.when(F.col("rarest"), F.slice("words", start + 1, F.col("position") - start + reach))
    rows = postings.select(*_TEXT_KEY, "term", "position", start.alias("around_start"), around.alias("around"))
    return cut_lineage(rows.dropDuplicates([*_TEXT_KEY, "term", "position"]))


def find_phrases(index: DataFrame, anchors: DataFrame, near_share: float | None = None) -> DataFrame:
    """Occurrences of phrases in indexed texts.

    The lists of each phrase's two rarest words are shifted to the phrase's start and
    intersected; a hit is exact when the text has the phrase there word for word. With
    ``near_share``, texts that hold at least this share of the phrase's different words
    around its rarest word are returned too, with ``exact`` false and the place of that
    word less its offset as ``start``.

    Columns: text_hash, text_check, phrase_id, start, length, exact.
    """
    def shifted(which: str, *more: str) -> DataFrame:
        lists = anchors.select("phrase_id", "phrase", F.col(f"{which}.term").alias("term"),
                               F.col(f"{which}.offset").alias("offset"))
        return index.join(_small(lists), "term").select(
            *_TEXT_KEY, "phrase_id", (F.col("position") - F.col("offset")).alias("start"), *more)

    found = [*_TEXT_KEY, "phrase_id", "start", F.size("phrase").alias("length")]
    rare = shifted("first", "phrase", "around", "around_start").where("start >= 0")
    here = F.slice("around", F.col("start") - F.col("around_start") + 1, F.size("phrase"))
    exact = (rare.join(shifted("second"), [*_TEXT_KEY, "phrase_id", "start"])
             .where(here == F.col("phrase")).select(*found, F.lit(True).alias("exact")))
    if near_share is None:
        return exact
    shared = F.size(F.array_intersect("around", "phrase"))
    near = (shifted("first", "phrase", "around", "around_start")
            .where(shared >= near_share * F.size(F.array_distinct("phrase"))).select(*found, F.lit(False).alias("exact")))
    return exact.unionByName(near.join(exact.select(*_TEXT_KEY, "phrase_id", "start"),
                                       [*_TEXT_KEY, "phrase_id", "start"], "left_anti"))


def contamination(docs: DataFrame, items: DataFrame, text_column: str = "text", item_column: str = "item_id",
                  item_text_column: str = "text", length: int = PHRASE_WORDS) -> DataFrame:
    """``docs`` with the test items they contain.

    Adds ``n_words``, ``n_hit`` (words inside any occurrence of a phrase), ``items`` (ids
    of the items with an occurring phrase, as sorted strings) in place of columns of
    these names. Null and empty texts have no words and no items; items without words
    never occur; without items nothing is hit. Repeated rows are each returned.
    """
    texts = read_texts(docs, text_column)
    phrases = cut_lineage(phrases_of(items, item_column, item_text_column, length))
    anchors = cut_lineage(rarest_words(texts, phrases.select("phrase_id", "phrase").distinct()))
    hits = cut_lineage(find_phrases(build_index(texts, anchors, length), anchors))

    places = hits.groupBy(*_TEXT_KEY).agg(F.collect_set(F.struct("start", "length")).alias("places"))
    covered = F.array_distinct(F.flatten(F.transform(
        "places", lambda p: F.sequence(p["start"], p["start"] + p["length"] - 1))))
    named = (hits.select(*_TEXT_KEY, "phrase_id").distinct()
             .join(_small(phrases.select("phrase_id", "item_id")), "phrase_id")
             .groupBy(*_TEXT_KEY).agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("_items")))
    sizes = texts.groupBy(*_TEXT_KEY).agg(F.max(F.size("words")).cast("long").alias("_words"))
    found = (places.select(*_TEXT_KEY, F.size(covered).cast("long").alias("_hit")).join(named, _TEXT_KEY)
             .join(sizes, _TEXT_KEY, "right").select(F.struct(*_TEXT_KEY).alias("_text_key"), "_words", "_hit", "_items"))

    kept = [c for c in docs.columns if c not in ("n_words", "n_hit", "items")]
    keyed = docs.select(*kept, F.struct(*_text_key(text_column)).alias("_text_key"))
    zero = F.lit(0).cast("long")
    return keyed.join(found, "_text_key", "left").select(
        *kept, F.coalesce("_words", zero).alias("n_words"), F.coalesce("_hit", zero).alias("n_hit"),
        F.coalesce("_items", F.array().cast("array<string>")).alias("items"))
