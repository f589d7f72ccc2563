"""Finding and redacting personal data and credentials.

Patterns with high recall propose spans of text. Well-formed addresses and
numbers stand by themselves, and so do proposals in a national format or after a
word that names them. Boosted trees judge the others by how much they look like
those; only scores above a calibrated threshold count. The trees learn from a
bounded sample of the proposals. All of it runs as built-in Spark functions.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medallion.llm.scratch import small
from medallion.sources.tables import stage

# Kind, a cheap test that texts without the kind fail, and the pattern. Possessive repeats and
# look-behinds keep the time linear in the text; they do not change what is found.
WELL_FORMED = {
    "email": ("@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++"),
    "ip": (r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": (r"[0-9]", r"[0-9](?:[\x20-]?[0-9])++"),
    "phone": (r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]"),
}
# Written forms of phone numbers without a country code, and of national ids.
NATIONAL = (
    r"(?:(?:1[\x20.-])?(?:\([0-9]{3}\)[\x20.-]?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}"  # 212-555-0101
    r"|0[1-9](?:[\x20.-][0-9]{2}){4}"  # 01 23 45 67 89
    r"|(?:\(0[1-9][0-9]{1,3}\)|0[1-9][0-9]{1,3})[\x20-]?[0-9]{3,4}[\x20-][0-9]{3,4}"  # 020 7946 0958
    r"|(?:\(0[1-9][0-9]{1,3}\)|0[1-9][0-9]{1,3})[\x20-][0-9]{6,8}"  # 030 12345678
    r"|(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}"  # 123-45-6789
    r"|[12]\x20[0-9]{2}\x20[0-9]{2}\x20[0-9]{2}\x20[0-9]{3}\x20[0-9]{3}(?:\x20[0-9]{2})?"  # 1 84 12 76 451 089 46
    r"|[0-9]{8}-?[A-HJ-NP-TV-Z])"  # 12345678Z
)
PROPOSED = {
    "number": (
        r"[0-9]",
        rf"(?<![A-Za-z0-9+])(?:{NATIONAL}(?![A-Za-z0-9]|[.-][0-9])|\(?[0-9](?:[\x20().-]{{0,2}}[0-9]){{6,}}+(?![A-Za-z0-9]))",
    ),
    "secret": (r"[0-9]", r"(?<![A-Za-z0-9_])(?=[A-Za-z_]*+[0-9])[A-Za-z0-9_]{10,}+"),
}
IP_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
NAMED = r"(?i)(?:pass(?:word|wd|phrase)?|pwd|secret|token|key|credential)[\x20\"']*[=:][\x20\"']*$"
# Words before phone numbers and ids, in the languages of the texts.
CONTACT = (
    r"(?i)(?<!\p{L})(?:tel|telephone|phone|mobile|cell|fax|call|text|whatsapp|telefon|handy|mobil|t[ée]l[ée]phone|tel[ée]fono|m[óo]vil"
    r"|ssn|social\x20security|passport|(?:national|tax|personal)\x20id|steuer-?id|ausweis|reisepass|passeport|pasaporte|dni|nif|nie)"
    r"(?:\x20?(?:no|nr|number|nummer|num[ée]ro|n[úu]mero))?[\x20.:#=\"']*$"
)
ACCESS_KEY = r"^AKIA[0-9A-Z]{16}$"
CONTEXT = 24  # characters before a span
BLOCK = 1024
SAMPLE_SPANS = 5_000  # of each kind, evident or not
PRECISION = 0.95
FEATURES = ["length", "digits", "upper", "switches", "separators", "groups", "assigned", "quoted", "after_word", "number"]


def _spans_in(text: Column, kind: str, test: str, pattern: str) -> Column:
    """All matches of a pattern, with the length and the end of the text before each."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(found.alias("found"), F.split(text, pattern, -1).alias("gap"))  # the last gap has no match
    spans = F.transform(
        pairs,
        lambda pair, place: F.struct(
            F.lit(kind).alias("kind"),
            place.alias("place"),
            pair["found"].alias("found"),
            F.length(pair["gap"]).alias("gap"),
            F.right(pair["gap"], F.lit(CONTEXT)).alias("before"),
        ),
    )
    return F.when(text.rlike(test), F.filter(spans, lambda span: span["found"].isNotNull())).otherwise(F.array())


def _well_formed(kind: Column, found: Column) -> Column:
    digits = F.regexp_replace(found, r"[^0-9]", "")
    return (
        F.when(kind == "email", True)
        .when(kind == "ip", found.rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$"))
        .when(kind == "card", F.length(digits).between(12, 19) & F.call_function("luhn_check", digits))
        .when(kind == "phone", F.length(digits).between(9, 15))
        .otherwise(False)
    )


def propose_spans(documents: DataFrame, text: str = "text") -> DataFrame:
    """All proposed spans of each distinct text: ``text_id``, ``kind``, ``start``, ``end``, ``found``, ``before``, ``base``.

    Places count code points from 0, the end exclusive. ``base`` tells well-formed data;
    proposals that overlap it are left out.
    """
    body = F.col(text)
    kinds = [_spans_in(body, kind, *patterns) for kind, patterns in (WELL_FORMED | PROPOSED).items()]
    spans = documents.where(body.rlike("[0-9@]")).select(F.xxhash64(text).alias("text_id"), F.explode(F.concat(*kinds)).alias("span"))
    spans = spans.select("text_id", "span.*").dropDuplicates(["text_id", "kind", "place"])
    upto = Window.partitionBy("text_id", "kind").orderBy("place")
    spans = spans.withColumn("end", F.sum(F.col("gap") + F.length("found")).over(upto))
    spans = spans.withColumn("start", F.col("end") - F.length("found"))
    spans = spans.withColumn("base", _well_formed(F.col("kind"), F.col("found")))
    spans = spans.where(F.col("base") | F.col("kind").isin(*PROPOSED))  # malformed data is only proposed as other kinds
    # A proposal overlaps well-formed data if any that starts before its end reaches past its start.
    place = F.when(F.col("base"), F.col("start")).otherwise(F.col("end"))
    earlier = Window.partitionBy("text_id").orderBy(place).rangeBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("reach", F.coalesce(F.max(F.when(F.col("base"), F.col("end"))).over(earlier), F.lit(0)))
    spans = spans.where(F.col("base") | (F.col("reach") <= F.col("start")))
    return spans.select("text_id", "kind", "start", "end", "found", "before", "base")


def _evident(kind: Column, found: Column, before: Column) -> Column:
    """Whether the written form or a word before a proposal tells that it is personal data or a credential."""
    return F.when(kind == "number", found.rlike(f"^{NATIONAL}$") | before.rlike(CONTACT)).otherwise(
        before.rlike(NAMED) | found.rlike(ACCESS_KEY)
    )


def _features(spans: DataFrame) -> DataFrame:
    """The format of each span and its context, as numbers."""
    found, before = F.col("found"), F.col("before")
    size = F.length(found)

    def share(pattern: str) -> Column:
        return F.regexp_count(found, F.lit(pattern)) / size

    numbered = spans.withColumns(
        {
            "length": size.cast("double"),
            "digits": share("[0-9]"),
            "upper": share("[A-Z]"),
            "switches": share("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])"),
            "separators": share(r"[\x20().-]"),
            "groups": F.regexp_count(found, F.lit(r"[0-9]+")).cast("double"),
            "assigned": before.rlike(r"[=:][\x20\"']*$").cast("double"),
            "quoted": before.rlike("[\"']$").cast("double"),
            "after_word": before.rlike(r"[A-Za-z][\x20]$").cast("double"),
            "number": (F.col("kind") == "number").cast("double"),
        }
    )
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(numbered).drop(*FEATURES)


def _threshold(levels: list[tuple[float, int, int]], precision: float) -> float | None:
    """The lowest score from which on ``precision`` of the proposals are evident; none if there is no such score.

    ``levels`` has for each score how many proposals are evident, and how many there are.
    Neighbouring scores are merged until the share rises with the score (isotonic regression),
    so many evident proposals with high scores do not make up for others with low ones.
    """
    merged: list[tuple[float, int, int]] = []
    for score, hits, count in sorted(levels):
        while merged and merged[-1][1] * count >= hits * merged[-1][2]:
            score, more, others = merged.pop()
            hits, count = hits + more, count + others
        merged.append((score, hits, count))
    return min((score for score, hits, count in merged if hits >= precision * count), default=None)


def judge_spans(spans: DataFrame, sample: int = SAMPLE_SPANS, precision: float = PRECISION) -> DataFrame:
    """Keeps well-formed spans, evident proposals, and others that the trees accept.

    The trees learn how evident proposals look from about ``sample`` of each kind, and as many
    others. The threshold of each kind comes from the scores of all its proposals. Where
    evident or other cases are lacking, no others are accepted.
    """
    columns = spans.columns
    spans = spans.withColumn("evident", ~F.col("base") & _evident(F.col("kind"), F.col("found"), F.col("before")))
    proposed = spans.where(~F.col("base"))
    groups = proposed.groupBy("kind", "evident").count().collect()
    if len({group.evident for group in groups}) < 2:
        return spans.where(F.col("base") | F.col("evident")).select(*columns)
    draw = F.pmod(F.xxhash64("text_id", "kind", "start"), F.lit(1 << 30))
    drawn = [
        (F.col("kind") == group.kind) & (F.col("evident") == group.evident) & (draw < int((1 << 30) * min(1, sample / group["count"])))
        for group in groups
    ]
    known = _features(proposed.where(reduce(or_, drawn))).select("features", F.col("evident").cast("double").alias("label"))
    model = GBTClassifier(maxIter=8, maxDepth=3, seed=1).fit(stage(known.repartition(len(groups)), "known-spans"))
    score = F.round(vector_to_array("probability")[1], 3)
    scored = stage(model.transform(_features(proposed)).select(*columns, "evident", score.alias("score")), "scored-spans")
    levels: dict[str, list] = {}
    for row in scored.groupBy("kind", "score").agg(F.count_if("evident").alias("hits"), F.count("*").alias("n")).collect():
        levels.setdefault(row.kind, []).append((row.score, row.hits, row.n))
    accepted = F.col("evident")
    for kind, found in levels.items():
        if (threshold := _threshold(found, precision)) is not None:
            accepted |= (F.col("kind") == kind) & (F.col("score") >= threshold)
    return spans.where("base").select(*columns).unionByName(scored.where(accepted).select(*columns))


def _judged(documents: DataFrame, text: str) -> DataFrame:
    """The accepted spans of each distinct text, one row each. ``order`` ranks the kinds."""
    order = F.array_position(F.array(*(F.lit(kind) for kind in WELL_FORMED | PROPOSED)), F.col("kind"))
    return judge_spans(stage(propose_spans(documents, text), "proposed-spans")).withColumn("order", order)


def find_personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """The personal data of each distinct text that has any: ``text_id`` and the array ``spans``.

    ``text_id`` is ``xxhash64`` of the text. Spans have ``start``, ``end``, ``kind`` and
    ``base`` and stand in the order of their start; proposals that overlap a well-formed span are left out.
    """
    parts = F.struct("start", "order", "end", "kind", "base")
    return _judged(documents, text).groupBy("text_id").agg(F.array_sort(F.collect_list(parts)).alias("spans"))


def _between(blocks: Column, start: Column, end: Column) -> Column:
    """The characters from ``start`` to ``end`` of a text given in blocks of ``BLOCK`` characters; reads only theirs."""
    first = F.floor(start / BLOCK)
    held = F.slice(blocks, (first + 1).cast("int"), (F.ceil(end / BLOCK) - first).cast("int"))
    piece = F.substring(F.array_join(held, ""), (start - first * BLOCK + 1).cast("int"), (end - start).cast("int"))
    return F.when(end > start, piece).otherwise("")


def redact(documents: DataFrame, text: str = "text") -> DataFrame:
    """Replaces personal data in whole texts by its kind, as in ``[EMAIL]``. Rows and other columns stay.

    Spans that overlap are replaced as one, by the kind of the first. The time grows with the length of
    a text, however many spans it has. Only texts that have any are shuffled.
    """
    if clash := set(documents.columns) & {"text_id", "cuts", "done"}:
        raise ValueError(f"columns {sorted(clash)} exist already")
    earlier = Window.partitionBy("text_id").orderBy("start", "order", "end").rowsBetween(Window.unboundedPreceding, -1)
    spans = _judged(documents, text).withColumn("after", F.coalesce(F.max("end").over(earlier), F.lit(0)))
    cut = F.when(F.col("start") >= F.col("after"), F.struct("start", "after", "kind"))
    found = stage(spans.groupBy("text_id").agg(F.array_sort(F.collect_list(cut)).alias("cuts"), F.max("end").alias("done")), "cuts")

    def without_spans(blocks: Column) -> Column:
        marked = F.transform("cuts", lambda cut: F.concat(_between(blocks, cut["after"], cut["start"]), F.lit("["), F.upper(cut["kind"]), F.lit("]")))
        return F.concat(F.array_join(marked, ""), _between(blocks, F.col("done"), F.length(text)))

    marked, ids = documents.withColumn("text_id", F.xxhash64(text)), small(found.select("text_id"))
    clean = marked.join(ids, "text_id", "left_anti").select(*documents.columns)
    blocks = F.regexp_extract_all(F.col(text), F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    redacted = marked.join(ids, "text_id", "left_semi").join(found, "text_id").withColumn(text, F.transform(F.array(blocks), without_spans)[0])
    return clean.unionByName(redacted.select(*documents.columns))
