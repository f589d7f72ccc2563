"""Finding credentials in texts, named ones and those that only look random.

Assignments to words such as ``password``, access keys and long hexadecimal
strings stand by themselves. Other long strings are tested for randomness in the
encoding that their characters suggest: how evenly they use its alphabet, how often
letters and digits take turns, and whether neighbouring symbols are related. Ordinary
names and paths fail these tests. How clearly a string must fail to be left out
is decided over all texts, for each encoding and length, by controlling the rate
of false discoveries. All of it runs as built-in Spark functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medallion.sources.tables import stage

ASSIGNMENT = (
    r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
)
# Kind, a cheap test that texts without the kind fail, and the pattern.
NAMED = {
    "assign": (r"(?i)password|passwd|secret|token|api_?key", ASSIGNMENT),
    "access": (r"AKIA", r"AKIA[A-Z0-9]+"),
    "hex": (r"[0-9a-f]{24}", r"(?<![0-9a-f])[0-9a-f]{24,}+"),
}
SHORTEST = 20  # characters; shorter strings are too short to tell random from ordinary ones
RANDOM = (
    rf"[A-Za-z0-9+/_-]{{{SHORTEST}}}",
    rf"(?<![A-Za-z0-9+/_-])(?=[+/_-]*+[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{{{SHORTEST},}}+",
)
# Encodings: size, pattern, alphabet, and the chance that two random neighbours are of one class
# (letters of one case, digits, signs).
ENCODINGS = {
    "hex": (16, r"^(?:[0-9a-f]+|[0-9A-F]+)$", "0123456789abcdef", (10**2 + 6**2) / 16**2),
    "base32": (32, r"^[A-Z2-7]+$", "abcdefghijklmnopqrstuvwxyz234567", (26**2 + 6**2) / 32**2),
    "base36": (36, r"^(?:[0-9a-z]+|[0-9A-Z]+)$", "0123456789abcdefghijklmnopqrstuvwxyz", (26**2 + 10**2) / 36**2),
    "base64": (64, r"", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", (2 * 26**2 + 10**2 + 2**2) / 64**2),
}
CLASS_RUNS = r"[a-z]+|[A-Z]+|[0-9]+|[+/]+"
PIECE = 256
STEPS = 20  # levels of improbability for each power of ten


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def running(items: Column, start: int, step: Callable[[Column, Column], Column]) -> Column:
    """For each item, the number that ``step`` makes of the number before it and the item.

    Arrays are copied when they grow, so the numbers are gathered in pieces.
    """

    def add(done: Column, item: Column) -> Column:
        return let(step(done["last"], item), lambda n: F.struct(n.alias("last"), F.array_append(done["all"], n).alias("all")))

    def add_piece(done: Column, piece: Column) -> Column:
        begin = F.struct(done["last"].alias("last"), F.array().cast("array<long>").alias("all"))
        return let(
            F.aggregate(piece, begin, add),
            lambda new: F.struct(new["last"].alias("last"), F.array_append(done["all"], new["all"]).alias("all")),
        )

    begin = F.struct(F.lit(start).cast("long").alias("last"), F.array().cast("array<array<long>>").alias("all"))
    firsts = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(PIECE))
    return F.flatten(F.aggregate(F.transform(firsts, lambda first: F.slice(items, first, PIECE)), begin, add_piece)["all"])


def matches(text: Column, kind: str, test: str, pattern: str) -> Column:
    """All matches of a pattern as ``kind``, ``start``, ``end`` and ``found``, in code points."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.filter(F.arrays_zip(found.alias("found"), F.split(text, pattern, -1).alias("gap")), lambda pair: pair["found"].isNotNull())

    def place(pairs: Column) -> Column:
        ends = running(pairs, 0, lambda end, pair: end + F.length(pair["gap"]) + F.length(pair["found"]))
        return F.transform(
            F.arrays_zip(pairs.alias("pair"), ends.alias("end")),
            lambda one: F.struct(
                F.lit(kind).alias("kind"),
                (one["end"] - F.length(one["pair"]["found"])).alias("start"),
                one["end"].alias("end"),
                one["pair"]["found"].alias("found"),
            ),
        )

    return F.when(text.rlike(test), let(pairs, place)).otherwise(F.array())


def named_secrets(text: Column) -> Column:
    """Assignments of 6 or more characters, access keys of 20 or more, and hexadecimal strings of 24 or more."""
    spans = {kind: matches(text, kind, *patterns) for kind, patterns in NAMED.items()}
    spans["assign"] = F.filter(spans["assign"], lambda span: F.length(F.regexp_extract(span["found"], ASSIGNMENT, 2)) >= 6)
    spans["access"] = F.filter(spans["access"], lambda span: F.length(span["found"]) >= 20)
    return F.concat(*spans.values())


def improbability(symbols: Column, size: int, alphabet: str, same_class: float) -> Column:
    """How improbable random ``symbols`` of this alphabet make results as far off as these, as a power of ten.

    Three tests are taken together: chi-squared for uniform use of the alphabet, runs
    of one class of characters, and serial correlation. Each gives a standard score; the sum
    of their squares has a chi-squared distribution with three degrees of freedom.
    """
    length = F.length(symbols).cast("double")
    letters = F.filter(F.split(symbols, ""), lambda letter: letter != "")
    squares = F.aggregate(
        F.array_distinct(letters), F.lit(0.0), lambda total, letter: total + F.pow(length - F.length(F.replace(symbols, letter, F.lit(""))), F.lit(2))
    )
    uneven = (squares * size / length - length - (size - 1)) / F.sqrt(2.0 * (size - 1) * (length - 1) / length)
    turns = F.regexp_count(symbols, F.lit(CLASS_RUNS)) - 1
    regular = (turns - (length - 1) * (1 - same_class)) / F.sqrt((length - 1) * same_class * (1 - same_class))
    middle, spread = (size - 1) / 2, (size**2 - 1) / 12
    related = F.aggregate(
        letters,
        F.struct(F.lit(0.0).alias("last"), F.lit(0.0).alias("sum")),
        lambda done, letter: let(
            F.instr(F.lit(alphabet), letter) - 1.0 - middle, lambda value: F.struct(value.alias("last"), (done["sum"] + done["last"] * value).alias("sum"))
        ),
        lambda done: done["sum"] / spread / F.sqrt(length - 1),
    )
    return let(F.pow(uneven, F.lit(2)) + F.pow(regular, F.lit(2)) + F.pow(related, F.lit(2)), _tail)


def _tail(x: Column) -> Column:
    """Minus the decimal logarithm of the chance that chi-squared with three degrees of freedom exceeds ``x``."""
    t = 1 / (1 + 0.3275911 * F.sqrt(x / 2))  # the usual rational approximation of the error function
    error = t * (0.254829592 + t * (-0.284496736 + t * (1.421413741 + t * (-1.453152027 + t * 1.061405429))))
    return F.greatest(F.lit(0.0), (x / 2 - F.log(error + F.sqrt(2 * x / math.pi))) / math.log(10))


def judge_randomness(found: Column) -> Column:
    """The encoding, length class and improbability of a string, as ``class`` and ``level``."""
    result = F.lit(None)
    for name, (size, pattern, alphabet, same_class) in reversed(ENCODINGS.items()):
        symbols = F.lower(found) if size < 64 else F.translate(found, "-_", "+/")
        group = F.concat(F.lit(f"{name}:"), F.floor(F.log2(F.length(found).cast("double"))).cast("string"))
        level = let(symbols, lambda s: improbability(s, size, alphabet, same_class))
        judged = F.struct(group.alias("class"), F.least(F.lit(400 * STEPS), F.floor(level * STEPS)).cast("int").alias("level"))
        result = F.when(found.rlike(pattern), judged).otherwise(result)
    return result


def ordinary_from(levels: Iterable[tuple[int, int]], wrong: float) -> int | None:
    """The level of improbability from which on strings count as ordinary.

    ``levels`` has for each level the number of strings. At most a share of ``wrong`` of the
    strings that are set aside is expected to be random (Benjamini and Hochberg's rule).
    """
    levels = sorted(levels, reverse=True)
    total, passed, found = sum(count for _, count in levels), 0, None
    for level, count in levels:
        passed += count
        if 10 ** (-level / STEPS) <= wrong * passed / total:
            found = level
    return found


def wrong_share(group: str) -> float:
    """The share of random strings accepted among those set aside: larger for short ones, which tell less."""
    return min(0.2, 3.2 / 2 ** int(group.split(":")[1]))


def without_overlaps(spans: Column) -> Column:
    """Leaves out random strings that overlap a named secret.

    One does if any secret that starts before its end reaches past its start. So secrets are
    sorted by their start, random strings by their end.
    """

    def mark(sorted_spans: Column) -> Column:
        reach = running(sorted_spans, 0, lambda far, one: F.when(one["span"]["base"], F.greatest(far, one["span"]["end"])).otherwise(far))
        free = F.filter(
            F.arrays_zip(sorted_spans.alias("one"), reach.alias("reach")),
            lambda pair: pair["one"]["span"]["base"] | (pair["reach"] <= pair["one"]["span"]["start"]),
        )
        return F.transform(free, lambda pair: pair["one"]["span"])

    placed = F.transform(
        spans, lambda span: F.struct(F.when(span["base"], span["start"]).otherwise(span["end"]).alias("place"), span["base"].alias("base"), span.alias("span"))
    )
    return let(F.array_sort(placed), mark)


def find_secrets(documents: DataFrame, text: str = "text") -> DataFrame:
    """Replaces ``text`` by ``spans``: the credentials in it, by ``start`` and then by kind.

    Spans have ``start``, ``end`` (exclusive, in code points), ``kind`` (``assign``, ``access``,
    ``hex`` or ``random``) and ``base``. Named kinds are base and may overlap each other; random strings
    that overlap them are left out. Null and empty texts have no spans. Each row is handled by itself,
    so repeated rows stay, and other columns pass through; one called ``spans`` is refused.
    """
    others = [name for name in documents.columns if name != text]
    if "spans" in others:
        raise ValueError("a column spans exists already")
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    order = F.array(*(F.lit(kind) for kind in [*NAMED, "random"]))

    def span(base: bool) -> Callable[[Column], Column]:
        test = F.lit(None).cast("struct<class: string, level: int>")
        return lambda one: F.struct(
            one["start"].alias("start"),
            F.array_position(order, one["kind"]).alias("order"),
            one["end"].alias("end"),
            one["kind"].alias("kind"),
            F.lit(base).alias("base"),
            (test if base else judge_randomness(one["found"])).alias("test"),
        )

    possible = F.concat(F.transform(named_secrets(body), span(True)), F.transform(matches(body, "random", *RANDOM), span(False)))
    found = stage(documents.select(*(f"`{name}`" for name in others), possible.alias("spans")), "possible-secrets")

    tests = found.select(F.explode("spans.test").alias("test")).where("test is not null")
    levels: dict[str, list[tuple[int, int]]] = {}
    for row in tests.groupBy("test.class", "test.level").count().collect():  # no more rows than classes and levels
        levels.setdefault(row["class"], []).append((row["level"], row["count"]))
    limits = {group: ordinary_from(counts, wrong_share(group)) for group, counts in levels.items()}

    def is_secret(one: Column) -> Column:
        kept = one["base"]
        for group, limit in limits.items():
            kept |= (one["test"]["class"] == group) & (F.lit(limit is None) | (one["test"]["level"] < F.lit(limit)))
        return kept

    chosen = F.array_sort(without_overlaps(F.filter("spans", is_secret)))
    parts = F.transform(chosen, lambda one: F.struct(*(one[name].alias(name) for name in ("start", "end", "kind", "base"))))
    return found.withColumn("spans", parts)
