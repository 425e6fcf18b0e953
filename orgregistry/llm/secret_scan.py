"""Credentials in texts: fixed formats, and random strings told apart by character models.

Two first-order Markov models over characters, one of random strings and one of ordinary
identifiers, are counted from labelled samples. A long run of identifier characters is
reported when its log-likelihood ratio per character says random.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Format:
    """A credential format: matches whose ``group`` has fewer than ``shortest`` characters
    do not count."""

    kind: str
    pattern: str
    group: int
    shortest: int


FORMATS = (
    # The lookahead rules most characters out before the alternatives are tried.
    Format("assign", r"""(?=[pPsStTaA])((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Format("access", r"AKIA[A-Z0-9]+", 0, 16),
    # Whole runs only: the lookbehind keeps the search from starting again inside a run.
    Format("hex", r"(?<![0-9a-f])[0-9a-f]{32,}", 0, 32),
)
# Candidates for the character models.
RANDOM_KIND = "random"
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
# Mean log-likelihood ratio per character from which a candidate counts as random.
THRESHOLD = 0.7

_ALPHABET = 128
_BLOCK = 256


def _running_sum(lengths: Column) -> Column:
    """The sum of all elements before each one, by blocks, so long arrays stay cheap."""
    zero = F.lit(0).cast("long")

    def total(values: Column) -> Column:
        return F.aggregate(values, zero, lambda a, x: a + x)

    blocks = F.sequence(F.lit(0), F.call_function("div", F.size(lengths), F.lit(_BLOCK)).cast("int"))
    starts = F.aggregate(blocks, F.array(zero), lambda sums, b: F.concat(
        sums, F.array(F.element_at(sums, -1) + total(F.slice(lengths, b * _BLOCK + 1, F.lit(_BLOCK))))))
    # The outer one-element array binds the block sums once for all elements.
    return F.flatten(F.transform(F.array(starts), lambda sums: F.transform(lengths, lambda _, i: (
        F.get(sums, F.call_function("div", i, F.lit(_BLOCK)).cast("int"))
        + total(F.slice(lengths, i - i % _BLOCK + 1, i % _BLOCK))))))


def _spans(rows: DataFrame, text: str, form: Format, out: str, keep=None) -> DataFrame:
    """Add ``out``: the counting matches of a format in ``text`` as (start, end, kind order).

    Positions count code points, ends are exclusive. The text between matches comes from
    splitting at the same pattern, so the running lengths of both give each place.
    """
    pattern = F.lit(form.pattern)
    found = rows.withColumn("_found", F.regexp_extract_all(text, pattern, F.lit(0)))
    has = F.size("_found") > 0
    parts = found.withColumn("_before", F.when(has, F.transform(
        F.split(text, form.pattern, -1), lambda g: F.length(g).cast("long"))))
    parts = parts.withColumn("_counted", F.when(has, (
        F.regexp_extract_all(text, pattern, F.lit(form.group)) if form.group else F.col("_found"))))
    steps = F.zip_with(F.slice("_before", 1, F.size("_found")), "_found", lambda g, m: g + F.length(m))
    parts = parts.withColumn("_steps", F.when(has, steps)).withColumn("_sums", F.when(has, _running_sum(F.col("_steps"))))
    good = keep or (lambda value: F.length(value) >= form.shortest)
    spans = F.transform("_found", lambda m, i: F.struct(
        (F.get("_sums", i) + F.get("_before", i)).alias("start"),
        (F.get("_sums", i) + F.get("_steps", i)).alias("end"),
        good(F.get("_counted", i)).alias("good")))
    chosen = F.transform(F.filter(spans, lambda s: s["good"]), lambda s: F.struct(s["start"], s["end"]))
    empty = F.array().cast("array<struct<start:bigint,end:bigint>>")
    return (parts.withColumn(out, F.when(has, chosen).otherwise(empty))
            .drop("_found", "_before", "_counted", "_steps", "_sums"))


def train_character_models(samples: DataFrame, text_column: str, random_column: str) -> list[float]:
    """The log-likelihood ratio of every character pair, random against ordinary.

    ``samples`` are short strings with a boolean label. Each string counts from a start
    sign; pairs are smoothed by one. The result has ``128 * 128`` numbers, whatever the
    number of samples: index ``128 * previous + next``, other characters as 0. Without
    samples of both kinds nothing looks random.
    """
    codes = F.transform(F.filter(F.split(text_column, ""), lambda c: c != ""), _code)
    chained = samples.where(F.col(random_column).isNotNull()).select(
        F.col(random_column).alias("random"), F.concat(F.array(F.lit(0)), codes).alias("codes"))
    pairs = chained.select("random", F.explode(F.arrays_zip(
        F.slice("codes", 1, F.size("codes") - 1).alias("a"), F.slice("codes", 2, F.size("codes")).alias("b"))).alias("p"))
    counts = {(r["random"], r["a"], r["b"]): r["n"] for r in
              pairs.groupBy("random", "p.a", "p.b").agg(F.count(F.lit(1)).alias("n")).collect()}
    if {label for label, _, _ in counts} != {True, False}:
        return [0.0] * _ALPHABET ** 2
    after = {(label, a): 0 for label in (True, False) for a in range(_ALPHABET)}
    for (label, a, _), n in counts.items():
        after[label, a] += n

    def log_share(label: bool, a: int, b: int) -> float:
        return math.log((counts.get((label, a, b), 0) + 1) / (after[label, a] + _ALPHABET))

    return [log_share(True, a, b) - log_share(False, a, b) for a in range(_ALPHABET) for b in range(_ALPHABET)]


def _code(character: Column) -> Column:
    code = F.ascii(character)
    return F.when(code < _ALPHABET, code).otherwise(0)


def randomness(value: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio per character of a non-empty string."""
    table = F.split(F.lit(",".join(map(repr, ratios))), ",").cast("array<double>")  # folded to one literal
    start = F.struct(F.lit(0).alias("last"), F.lit(0.0).alias("sum"))
    return F.aggregate(F.split(value, ""), start, lambda s, c: F.when(c == "", s).otherwise(F.struct(
        _code(c).alias("last"), (s["sum"] + F.get(table, s["last"] * _ALPHABET + _code(c))).alias("sum"))),
        lambda s: s["sum"] / F.greatest(F.length(value), F.lit(1)))


def labelled_samples(docs: DataFrame, text_column: str, documents: int = 200) -> DataFrame:
    """Samples for the character models from at most ``documents`` texts of a corpus.

    Ordinary identifiers are neighbouring words joined by an underscore or by capitals;
    random strings are digests of the same words in the usual printed forms.
    """
    some = docs.select(F.col(text_column).alias("t")).where("t is not null").orderBy(F.xxhash64("t"), "t").limit(documents)
    words = some.select(F.explode(F.regexp_extract_all("t", F.lit(r"([A-Za-z]{3,}) ([A-Za-z]{3,})"), F.lit(0))).alias("w"))
    digest = F.unhex(F.sha2("w", 256))
    ordinary = [F.translate(F.lower("w"), " ", "_"), F.translate(F.initcap("w"), " ", ""), F.translate("w", " ", "")]
    random = [F.base64(digest), F.rpad(F.md5("w"), 32, ""), F.translate(F.base64(digest), "+/=", "-_")]
    return words.select(F.explode(F.array(
        *[F.struct(s.alias("value"), F.lit(False).alias("random")) for s in ordinary],
        *[F.struct(s.alias("value"), F.lit(True).alias("random")) for s in random])).alias("s")).select("s.*")


def find_secrets(docs: DataFrame, ratios: list[float], text_column: str = "text",
                 threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with ``secrets``: an array of (start, kind, end) in the order of the text.

    Kinds are ``assign``, ``access``, ``hex`` and ``random``; spans of different kinds may
    overlap. Positions count code points and ends are exclusive. Null and empty texts
    have no spans. A column named ``secrets`` is replaced.
    """
    kept = [c for c in docs.columns if c != "secrets"]
    rows = docs.select(*kept, F.coalesce(text_column, F.lit("")).alias("_text"))
    for form in FORMATS:
        rows = _spans(rows, "_text", form, f"_{form.kind}")
    rows = _spans(rows, "_text", Format(RANDOM_KIND, CANDIDATE, 0, 0), f"_{RANDOM_KIND}",
                  keep=lambda value: randomness(value, ratios) >= threshold)
    kinds = [f.kind for f in FORMATS] + [RANDOM_KIND]

    def ordered(kind: str) -> Column:
        return F.transform(f"_{kind}", lambda s: F.struct(
            s["start"].alias("start"), F.lit(kinds.index(kind)).alias("order"), s["end"].alias("end")))

    every = F.concat(*map(ordered, kinds))
    named = F.transform(F.array_sort(every), lambda s: F.struct(
        s["start"].alias("start"), F.get(F.lit(kinds), s["order"]).alias("kind"), s["end"].alias("end")))
    return rows.select(*kept, named.alias("secrets"))
