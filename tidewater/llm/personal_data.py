"""Personal data in texts: fixed patterns, and identifiers learned from their contexts.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
their form.  These entities then are seeds: the words in front of them and
their shape make lexical patterns.  Patterns and the values they occur with
form a graph; a value is as credible as its best pattern, a pattern as
credible as the values it occurs with, and both are scored in turns.  Patterns
that keep a high score with enough different seeds mark further values of the
same shape that no fixed pattern covers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.staging import stage

_ADDRESS = "[A-Za-z0-9._%+-]"
#: Leftmost longest matches of each kind; the guards in front only spare useless starts within a run.
FORMS = {
    "email": rf"(?:\G|(?<!{_ADDRESS})){_ADDRESS}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A cheap test that any text with the kind passes.
HINTS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
_BYTE = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"
_NAME = r"[^\s@<>()\[\]\"',;:]"
#: What may be an identifier: an IP address, a name with an at sign, or neighbouring groups of digits up to the next IP address.
MENTION = (
    rf"{FORMS['ip']}|(?:\G|(?<!{_NAME})){_NAME}++@{_NAME}*+"
    r"|(?<![\p{L}0-9])(?:\+\x20?)?+\(?+[0-9]++(?:[\x20()./-]{1,3}+(?![0-9]++\.[0-9]++\.[0-9]++\.[0-9])[0-9]++)*+(?!\p{L})")

TURNS = 4
#: A pattern counts with this many different seeds and this score.
SEEDS = 5
CREDIBLE = 0.8
CONTEXT_CHARS = 60


def _located(text: Column, form: str) -> Column:
    """All matches with their place: ``start``, ``end`` (exclusive, in characters), ``value`` and ``left``, the text in front."""
    parts = F.zip_with(F.split(text, form, -1), F.regexp_extract_all(text, F.lit(form), F.lit(0)),
                       lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    span = "struct<start:bigint,end:bigint,value:string,left:string>"
    first = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("before"), F.array().cast(f"array<{span}>").alias("spans"))

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.length(part["value"])
        left = F.right(F.concat(done["before"], part["gap"]), F.lit(CONTEXT_CHARS))
        found = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"), left.alias("left"))
        before = F.right(F.concat(left, part["value"]), F.lit(CONTEXT_CHARS))
        return F.struct(end.alias("at"), before.alias("before"), F.concat(done["spans"], F.array(found)).alias("spans"))

    return F.aggregate(F.filter(parts, lambda p: p["value"].isNotNull()), first, add, lambda done: done["spans"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit is right: every second digit from the right is doubled."""
    def weighed(k: Column) -> Column:
        digit = F.substring(F.reverse(digits), k, F.lit(1)).cast("int")
        twice = digit * 2
        return F.when(k % 2 == 1, digit).otherwise(F.when(twice > 9, twice - 9).otherwise(twice))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, k: total + weighed(k)) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return _luhn(_digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    return F.lit(True)


def _spans(text: Column, kind: str) -> Column:
    hint = text.contains(HINTS[kind]) if HINTS[kind] else F.lit(True)
    located = F.filter(_located(text, FORMS[kind]), lambda s: _valid(kind, s["value"]))
    return F.when(hint & text.rlike("[0-9@]"), located)


def _named(spans: Column, kind: str) -> Column:
    return F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _learned(mentions: DataFrame) -> DataFrame:
    """Mentions without a seed that credible patterns mark: ``row``, ``kind``, ``start``, ``end``."""
    plain = F.regexp_replace(F.regexp_replace(F.lower("left"), r"(?<!\S)[^\s@]*+@\S*+", "@"), "[0-9]+", "9")
    words = F.regexp_replace(F.regexp_extract(plain, r"(\S+\s+\S+)\s*$", 1), r"\s+", " ")
    shape = F.regexp_replace(F.regexp_replace(F.regexp_replace("value", "[0-9]+", "9"), r"\p{L}+", "a"), r"[,;.!?]+$", "")
    mentions = stage(mentions.withColumn("pattern", F.struct(words.alias("words"), shape.alias("shape"))).filter(
        F.length("pattern.words") > 0), "mentions")
    seeded = mentions.filter("kind is not null").groupBy("pattern").agg(
        F.countDistinct("value").alias("seeds"), F.mode("kind", True).alias("pattern_kind")).filter(F.col("seeds") >= SEEDS)
    edges = stage(
        mentions.join(seeded, "pattern").groupBy("pattern", "pattern_kind", "value").agg(
            F.count("*").alias("times"), F.max(F.col("kind").isNotNull()).alias("seed")),
        "pattern-values")
    if edges.isEmpty():
        return mentions.limit(0).select("row", "kind", "start", "end")
    values = edges.groupBy("value").agg(F.max(F.col("seed").cast("double")).alias("credit"))
    for _ in range(TURNS):
        patterns = edges.join(values, "value").groupBy("pattern", "pattern_kind").agg(F.avg("credit").alias("score"))
        values = stage(
            edges.join(patterns, ["pattern", "pattern_kind"]).groupBy("value").agg(
                F.greatest(F.max(F.col("seed").cast("double")), F.max(F.col("score")) * CREDIBLE).alias("credit")),
            "value-credit")
    sure = edges.join(values, "value").groupBy("pattern", "pattern_kind").agg(F.avg("credit").alias("score")).filter(
        F.col("score") >= CREDIBLE)
    return mentions.filter("kind is null").join(sure, "pattern").select(
        "row", F.col("pattern_kind").alias("kind"), "start", "end")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find personal data in each whole text.

    Returns one row per input row: the id, ``n_email``, ``n_ip``, ``n_card`` and
    ``n_phone`` (matches of the fixed forms), ``base_sha256`` (of their list
    ``kind:start:end``, by kind, then place) and ``spans`` (the same list with
    what contexts added).  Places count characters from 0, ends are exclusive.
    A null or empty text has no spans.  Repeated rows are searched one by one.
    """
    kinds = list(FORMS)
    text = F.coalesce(F.col(text_col), F.lit(""))
    long_enough = F.filter(
        F.when(text.rlike("[0-9@]"), _located(text, MENTION)),
        lambda m: (F.length(_digits(m["value"])) >= 6) | m["value"].contains("@"))
    found = stage(
        docs.select(F.col(id_col).alias("id"), *[_spans(text, k).alias(k) for k in kinds], long_enough.alias("mentions"))
        .withColumn("row", F.monotonically_increasing_id()),
        "personal-data")
    named = [_named(F.coalesce(k, F.array().cast(found.schema[k].dataType)), k) for k in kinds]
    based = found.withColumn("base", F.concat(*named))

    def mentioned(spans: Column, kind: str | None) -> Column:
        return F.transform(F.coalesce(spans, F.array().cast(found.schema["mentions"].dataType)), lambda s: F.struct(
            F.lit(kind).cast("string").alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
            s["value"].alias("value"), s["left"].alias("left")))

    unknown = F.filter("mentions", lambda m: ~F.exists("base", lambda s: (s["start"] < m["end"]) & (s["end"] > m["start"])))
    mentions = based.select("row", F.explode(F.concat(
        *[mentioned(F.col(k), k) for k in kinds], mentioned(unknown, None))).alias("mention")).select("row", "mention.*")
    more = _learned(mentions).groupBy("row").agg(F.collect_set(F.struct("kind", "start", "end")).alias("more"))
    order = F.create_map(*[x for n, k in enumerate(kinds) for x in (F.lit(k), F.lit(n))])
    every = F.array_sort(F.transform(
        F.concat("base", F.coalesce("more", F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>"))),
        lambda s: F.struct(order[s["kind"]].alias("n"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return based.join(more, "row", "left").select(
        F.col("id").alias(id_col),
        *[F.coalesce(F.size(k), F.lit(0)).cast("long").alias(f"n_{k}") for k in kinds],
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), _listed(every).alias("spans"))
