"""Personal data: spans of e-mail addresses, IP addresses, card and phone numbers.

Fixed patterns find the plain cases. These are seeds: the words before them are contexts, and a
context whose identifiers are mostly known vouches for the unknown ones that it also introduces.
Scores pass between contexts and identifiers for a few turns, so that numbers in unusual notation
are found by the company they keep. All of it is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.frames import stored, table

#: Kinds in the order that spans at one place are listed in. Each pattern starts only where a run of its
#: characters starts or the last match ended, so a long run is read once.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = list(PATTERNS)
#: What may stand between two groups of digits of one number, or nothing.
_JOINT = r"\)?(?:[ \u00a0]?[-\u2013][ \u00a0]?|[ \u00a0./])?\(?"
_AT = r"(?:\s?[(\[{<]\s?(?:at|@)\s?[)\]}>]\s?|\s@\s?|@\s)"
_DOT = r"(?:\.|\s?[(\[{<]\s?(?:dot|\.)\s?[)\]}>]\s?|\sdot\s)"
#: What may be an identifier that no pattern knows: an address with its signs rewritten, where a bare
#: "at" needs a dot after it; digit groups with at least four digits; or a word with as many.
UNKNOWN = (
    r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]++"
    rf"(?:{_AT}[a-z0-9-]++(?:{_DOT}[a-z0-9-]++)*+|\sat\s[a-z0-9-]++(?:{_DOT}[a-z0-9-]++)++)"
    rf"|(?<!\S)(?=[^\s0-9]*+(?<![a-z])[0-9](?:{_JOINT}[0-9]){{3}})[^\s0-9]*+[0-9]++(?:{_JOINT}[0-9]++)*+\S*+"
    r"|(?<!\S)(?=(?:[^\s0-9]*+[0-9]){4})\S++")
CONTEXT_CHARS = 40
#: Turns of scoring; known identifiers that a context needs; and the score from which one counts as found.
TURNS = 3
LEAST_KNOWN = 3
LEAST_SCORE = 0.6


def matches(text: Column, pattern: str) -> Column:
    """All matches of a pattern with start, end, value and the characters before each."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    nothing = F.array().cast("array<struct<start:int,end:int,value:string,before:string>>")
    start = F.struct(F.lit(0).alias("at"), nothing.alias("found"))

    def add(state: Column, pair: Column) -> Column:
        begin = state.at + F.length(pair["between"])
        end = begin + F.length(pair["value"])
        match = F.struct(begin.alias("start"), end.alias("end"), pair["value"].alias("value"),
                         F.right(pair["between"], F.lit(CONTEXT_CHARS)).alias("before"))
        return F.struct(end.alias("at"), F.concat(state.found, F.array(match)).alias("found"))

    pairs = F.filter(F.arrays_zip(values.alias("value"), between.alias("between")), lambda p: p["value"].isNotNull())
    return F.when(text.rlike(pattern), F.aggregate(pairs, start, add, lambda s: s.found)).otherwise(nothing)


def _luhn(value: Column) -> Column:
    digits = F.reverse(F.translate(value, " -", ""))
    places = F.transform(F.sequence(F.lit(1), F.length(digits)), lambda i: F.struct(
        i.alias("i"), F.substring(digits, i, F.lit(1)).cast("int").alias("d")))
    total = F.aggregate(places, F.lit(0), lambda a, p: a + F.when(p.i % 2 == 1, p.d).otherwise(
        2 * p.d - F.when(p.d > 4, 9).otherwise(0)))
    return total % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: p.rlike("^0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])$"))
    if kind == "card":
        return _luhn(value)
    if kind == "phone":
        return F.length(F.regexp_replace(value, "[^0-9]", "")).between(9, 15)
    return F.lit(True)


def plain_spans(text: Column) -> Column:
    """Spans that the fixed patterns find, as structs with kind, start, end, value and before."""
    def of_kind(order: int, kind: str) -> Column:
        valid = F.filter(matches(text, PATTERNS[kind]), lambda m: _valid(kind, m["value"]))
        return F.transform(valid, lambda m: F.struct(
            m.start.alias("start"), F.lit(order).alias("kind"), m.end.alias("end"), m["value"].alias("value"),
            m.before.alias("before")))

    return F.concat(*[of_kind(order, kind) for order, kind in enumerate(KINDS)])


def _blanked(text: Column, spans: Column) -> Column:
    """The text with a sign that is no part of an identifier for every character of the spans."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))
    blank = F.aggregate(F.array_sort(spans), start, lambda a, s: F.struct(F.greatest(a.at, s.end).alias("at"), F.concat(
        a.done, F.substring(text, a.at + 1, F.greatest(s.start - a.at, F.lit(0))),
        F.repeat(F.lit("\ufffc"), F.greatest(s.end - F.greatest(a.at, s.start), F.lit(0)))).alias("done")),
        lambda a: F.concat(a.done, F.substring(text, a.at + 1, F.length(text))))
    return F.when(F.size(spans) > 0, blank).otherwise(text)


def unknown_spans(text: Column, rest: Column, plain: Column) -> Column:
    """Matches of UNKNOWN outside the plain spans; ``rest`` is the text with these blanked."""
    apart = F.filter(matches(rest, UNKNOWN), lambda o: ~F.exists(plain, lambda p: (p.start < o.end) & (p.end > o.start)))
    return F.transform(apart, lambda o: F.struct(
        o.start.alias("start"), F.lit(None).cast("int").alias("kind"), o.end.alias("end"), o["value"].alias("value"),
        F.substring(text, o.start - F.length(o.before) + 1, F.length(o.before)).alias("before")))


def _context(before: Column) -> Column:
    """The last two words before an identifier, without case and digits; null if there are none."""
    words = F.regexp_extract(F.lower(before), r"(?<!\S)(\S+\s+\S+)\s+$", 1)
    return F.nullif(F.regexp_replace(F.regexp_replace(words, "[0-9]+", "0"), r"\s+", " "), F.lit(""))


def vouched_identifiers(links: DataFrame) -> DataFrame:
    """Unknown identifiers that contexts vouch for, with their kind.

    ``links`` has a row per ``context`` and ``value``, and ``kind`` where the value is known. In each
    turn a context's confidence in a kind is the share of its distinct values known as that kind,
    and a value's score is the chance that at least one of its contexts is right.
    """
    pairs = links.groupBy("context", "value").agg(F.min("kind").alias("kind"))
    seeds = pairs.filter("kind is not null").select("value", "kind").distinct()
    known, found = seeds, None
    for _ in range(TURNS):
        sizes = pairs.groupBy("context").agg(F.count("*").alias("size"))
        sure = pairs.select("context", "value").join(known, "value").groupBy("context", "kind").agg(F.count("*").alias("n"))
        sure = sure.filter(F.col("n") >= LEAST_KNOWN).join(sizes, "context").select(
            "context", "kind", F.least(F.col("n") / F.col("size"), F.lit(0.99)).alias("confidence"))
        scored = pairs.join(seeds, "value", "left_anti").select("context", "value").join(sure, "context")
        scored = scored.groupBy("value", "kind").agg((1 - F.exp(F.sum(F.log(1 - F.col("confidence"))))).alias("score"))
        best = scored.groupBy("value").agg(F.max(F.struct("score", -F.col("kind"))).alias("best"))
        found = stored(best.filter(F.col("best.score") >= LEAST_SCORE).select("value", (-F.col("best.col2")).alias("kind")))
        known = seeds.unionAll(found)
    return found


def personal_data(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Find the personal data of every document: its columns in ``row``, then ``plain_spans`` and ``vouched_spans``.

    Spans are structs of start, kind (a position in KINDS) and end, in characters, end exclusive. A null
    text is empty. Documents without an id get plain spans only.
    """
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    places = documents.select(F.col(f"`{doc_id}`").alias("_id"), F.xxhash64(whole).alias("_digest"), whole.alias("text"))
    places = places.filter(F.col("text").rlike(f"[0-9@]|{UNKNOWN}")).select(
        "_id", "_digest", "text", plain_spans(F.col("text")).alias("plain"))
    places = places.withColumn("rest", _blanked(F.col("text"), F.col("plain")))
    other = unknown_spans(F.col("text"), F.col("rest"), F.col("plain"))
    places = stored(places.select("_id", "_digest", F.explode(F.concat("plain", other)).alias("x")).select(
        "_id", "_digest", "x.start", "x.end", "x.kind", "x.value", _context(F.col("x.before")).alias("context")))
    found = vouched_identifiers(places.filter("context is not null"))
    added = places.filter("kind is null").drop("kind").join(found, "value").groupBy("_id", "_digest").agg(
        F.array_sort(F.collect_set(F.struct("start", "kind", "end"))).alias("vouched_spans"))

    plain = F.transform(plain_spans(whole), lambda m: F.struct(m.start.alias("start"), m.kind.alias("kind"), m.end.alias("end")))
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns])
    out = documents.select(row.alias("row"), F.array_sort(plain).alias("plain_spans"), F.col(f"`{doc_id}`").alias("_id"),
                           F.xxhash64(whole).alias("_digest")).join(stored(added), ["_id", "_digest"], "left")
    nothing = F.array().cast(out.schema["plain_spans"].dataType)
    return out.select("row", "plain_spans", F.coalesce("vouched_spans", nothing).alias("vouched_spans"))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s.kind + 1), s.start.cast("string"), s.end.cast("string"))), ",")


def mask(text: Column, spans: Column) -> Column:
    """The text with every stretch covered by spans (in order) replaced by its first span's kind in brackets."""
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))
    masked = F.aggregate(spans, start, lambda a, s: F.struct(F.greatest(a.at, s.end).alias("at"), F.when(
        s.start < a.at, a.done).otherwise(F.concat(a.done, F.substring(text, a.at + 1, s.start - a.at), F.element_at(
            names, s.kind + 1))).alias("done")), lambda a: F.concat(a.done, F.substring(text, a.at + 1, F.length(text))))
    return F.when(F.size(spans) > 0, masked).otherwise(text)


def personal_spans(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per document: counts and a hash of the plain spans, and all spans."""
    out = personal_data(table(spark, table_dir, "documents").select("doc_id", "text"))
    counts = [F.size(F.array_remove(F.transform("plain_spans", lambda s: s.kind == F.lit(k)), False)).cast("long").alias(
        f"n_{name}") for k, name in enumerate(KINDS)]
    both = F.array_sort(F.concat("plain_spans", "vouched_spans"))
    return out.select("row.doc_id", *counts, F.sha2(spans_text(F.col("plain_spans")), 256).alias("base_sha256"),
                      spans_text(both).alias("spans"))
