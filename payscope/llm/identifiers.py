"""Personal data in texts: fixed patterns, and identifiers found by the wording around them.

Everything here is built from Spark's own functions, so texts never leave the
JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payscope.llm.common import stored

#: Where a match may begin: where the last one ended, or where no run of such characters goes on.
#: Starts inside a run cannot match if its start did not, so they are not tried one by one.
NAME = "A-Za-z0-9._%+-"
PATTERNS = {
    "email": rf"(?:\G|(?<![{NAME}]))[{NAME}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = list(PATTERNS)
LEARNED = "learned"
#: Long hexadecimal keys: beside valid matches of the patterns above, the seeds from which contexts are learned.
KEY_SEED = r"^[0-9A-Fa-f]{32,64}$"
ALNUM = r"\p{L}\p{N}"
#: Tokens that could identify somebody: names with an @, groups of digits written like phone and card
#: numbers, and runs of letters and digits, the first with a digit, joined by single marks.
CANDIDATE = (rf"(?<![{ALNUM}._%+-])[{ALNUM}._%+-]++@[{ALNUM}]++(?:[.-][{ALNUM}]++)*+"
             rf"|(?<![{ALNUM}])(?:[+(]{{0,2}}+[0-9]++(?:\)?+[ .-]?+\(?+[0-9]++)*+(?![{ALNUM}])"
             rf"|(?=\p{{L}}*+[0-9])[{ALNUM}]++(?:(?:[_%+-]|\.(?=\p{{L}}*+[0-9]))[{ALNUM}]++)*+)")
#: Letters and digits that a candidate has at least.
LEAST_LENGTH = 6
#: The wording before an identifier: one or two words and the marks after them, without what may open a number.
MARKS = rf"(?:[\s+(]*+[^{ALNUM}\s+(]++)*+"
CONTEXTS = [rf"\p{{L}}++{MARKS}", rf"\p{{L}}++[^{ALNUM}]++\p{{L}}++{MARKS}"]
#: Texts are searched in sections of about this many characters, so that the work grows with their length.
SECTION = 5000
#: A section ends after a character that no match of any pattern holds, or between two words.
SECTIONS = rf"(?s).{{1,{SECTION}}}+(?:.*?(?:[^{ALNUM}._%+@() -]|(?<=\p{{L}}) (?=\p{{L}}))|.*+)"
#: Characters before an identifier in which its context is looked for.
REACH = 79
SPAN = "array<struct<start: bigint, kind: int, end: bigint, value: string>>"


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d: d.try_cast("int"))
    doubled = F.transform(values, lambda d, i: F.when(i % 2 == 0, d).otherwise(
        2 * d - F.when(d > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$")
    if kind == "card":
        return F.length(digits).between(12, 19) & luhn_valid(digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def spans_of(text: Column, pattern: str, kind: int) -> Column:
    """All matches of ``pattern`` with their code-point positions (end exclusive).

    Spark returns matches and the pieces between them, not positions; adding
    up the lengths of both gives them.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("value"))
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(SPAN).alias("spans"))

    def add(a: Column, piece: Column) -> Column:
        begin = a["at"] + F.length(piece["gap"])
        end = begin + F.coalesce(F.length(piece["value"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"),
                        piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(piece["value"].isNull(), a["spans"]).otherwise(
            F.concat(a["spans"], F.array(span))).alias("spans"))

    return F.when(text.rlike(pattern), F.aggregate(pieces, start, add, lambda a: a["spans"])) \
        .otherwise(F.array().cast(SPAN))


def base_spans(text: Column) -> Column:
    """Valid matches of every fixed pattern, by start and then kind."""
    def valid(kind: str, number: int) -> Column:
        return F.filter(spans_of(text, PATTERNS[kind], number), lambda s: is_valid(kind, s["value"]))

    return F.array_sort(F.concat(*[valid(kind, i) for i, kind in enumerate(KINDS)]))


def sections(text: Column) -> Column:
    """``text`` in sections that no match crosses: where each starts ``at``, its ``text``, and the text ``before``."""
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("before"),
                     F.array().cast("array<struct<at: bigint, text: string, before: string>>").alias("done"))

    def add(a: Column, part: Column) -> Column:
        return F.struct((a["at"] + F.length(part)).alias("at"), F.right(part, F.lit(REACH)).alias("before"),
                        F.concat(a["done"], F.array(F.struct(a["at"].alias("at"), part.alias("text"),
                                                             a["before"].alias("before")))).alias("done"))

    whole = F.array(F.struct(F.lit(0).cast("bigint").alias("at"), text.alias("text"), F.lit("").alias("before")))
    return F.when(F.length(text) <= SECTION, whole).otherwise(F.aggregate(
        F.regexp_extract_all(text, F.lit(SECTIONS), F.lit(0)), start, add, lambda a: a["done"]))


def contexts_before(text: Column, start: Column) -> Column:
    """The contexts of one and of two words that end at ``start``, in lower case."""
    before = F.lower(F.substring(text, F.greatest(start - REACH + 1, F.lit(1)).cast("int"),
                                 F.least(start, F.lit(REACH)).cast("int")))
    return F.array_remove(F.array(*[
        F.regexp_extract(before, rf"({context})[\s+(]*+$", 1) for context in CONTEXTS]), "")


def count_contexts(docs: DataFrame, contexts: DataFrame) -> DataFrame:
    """How often each of ``contexts`` stands in the texts, whatever follows it."""
    text = F.lower("text")
    every = F.concat(*[F.regexp_extract_all(text, F.lit(rf"(?<!\p{{L}})(?=({context}))"), F.lit(1))
                       for context in CONTEXTS])
    return docs.where("text is not null").select(F.explode(every).alias("context")) \
        .join(contexts.select("context"), "context").groupBy("context").agg(F.count("*").alias("n_all"))


def learn_contexts(docs: DataFrame, candidates: DataFrame, rounds: int = 3, min_support: int = 5,
                   min_confidence: float = 0.9) -> DataFrame:
    """Contexts that nearly always stand before an identifier.

    ``candidates`` has ``value``, ``context``, ``seed`` (whether the value is
    a known identifier) and ``fresh`` (whether no fixed pattern finds it).
    Contexts and values form a graph: a context is as good as the mean of its
    distinct values, times the share of its places in ``docs`` that precede a
    candidate at all, and a value as its best context, starting from the
    seeds. The scores are passed back and forth ``rounds`` times; contexts
    with under ``min_support`` distinct values score nothing. Contexts
    without fresh values can find nothing and change no score, so they are
    left out at the start.
    """
    edges = stored(candidates.groupBy("context", "value").agg(
        F.max("seed").alias("seed"), F.max("fresh").alias("fresh"), F.count("*").alias("n")), "contexts")
    useful = stored(edges.groupBy("context").agg(
        F.max("fresh").alias("fresh"), F.count("*").alias("support"), F.sum("n").alias("n"))
        .where(F.col("fresh") & (F.col("support") >= min_support)), "useful-contexts")
    shares = stored(useful.join(count_contexts(docs, useful), "context").select(
        "context", F.least(F.col("n") / F.col("n_all"), F.lit(1.0)).alias("share")), "context-shares")
    edges = stored(edges.join(shares, "context"), "useful-edges")
    values = edges.groupBy("value").agg(F.max(F.col("seed").cast("double")).alias("score"))
    for _ in range(rounds):
        contexts = edges.join(values, "value").groupBy("context").agg(
            (F.avg("score") * F.max("share")).alias("confidence"))
        values = edges.join(contexts, "context").groupBy("value").agg(F.greatest(
            F.max(F.col("seed").cast("double")), F.max("confidence")).alias("score"))
        values = stored(values, "value-scores")
    return contexts.where(F.col("confidence") >= min_confidence).select("context", "confidence")


def find_identifiers(docs: DataFrame, **learning) -> DataFrame:
    """Personal data of every whole text, one row per document.

    Returns ``doc_id``, the ``found`` spans (``start, kind, end, value``; kinds
    number ``KINDS`` and then ``learned``) sorted by start and kind, and
    ``n_base``, how many of them come from the fixed patterns. Learned spans
    are tokens with a digit or an @ that stand in a context learned from the
    whole table and overlap no other span. A null or empty text has none; repeated
    ids share the learned spans.
    """
    def search(part: Column) -> Column:
        return F.struct(part["at"].alias("at"), F.concat(part["before"], part["text"]).alias("text"),
                        F.length(part["before"]).alias("lead"), base_spans(part["text"]).alias("base"),
                        spans_of(part["text"], CANDIDATE, len(KINDS)).alias("tokens"))

    def free(part: Column) -> Column:
        return F.filter(part["tokens"], lambda t: (
            F.length(F.regexp_replace(t["value"], f"[^{ALNUM}]", "")) >= LEAST_LENGTH) & ~F.exists(
            part["base"], lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"])))

    def placed(part: Column) -> Column:
        return F.transform(F.concat(part["base"], free(part)), lambda s: F.struct(
            (part["at"] + s["start"]).alias("start"), s["kind"].alias("kind"), (part["at"] + s["end"]).alias("end"),
            s["value"].alias("value"), contexts_before(part["text"], part["lead"] + s["start"]).alias("contexts")))

    parts = docs.select("doc_id", F.transform(sections(F.coalesce("text", F.lit(""))), search).alias("parts"))
    found = stored(parts.select("doc_id", F.flatten(F.transform("parts", placed)).alias("tokens")), "identifiers")
    base = F.transform(F.filter("tokens", lambda s: s["kind"] < len(KINDS)), lambda s: F.struct(
        s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"), s["value"].alias("value")))
    tokens = found.select("doc_id", F.explode("tokens").alias("t")).select("doc_id", "t.*") \
        .withColumn("context", F.explode("contexts")).withColumn("fresh", F.col("kind") == len(KINDS))
    contexts = learn_contexts(docs, tokens.select(
        "value", "context", "fresh", (~F.col("fresh") | F.col("value").rlike(KEY_SEED)).alias("seed")), **learning)
    tokens = tokens.where("fresh")
    learned = tokens.join(contexts, "context").groupBy("doc_id").agg(F.array_distinct(F.collect_list(
        F.struct("start", "kind", "end", "value"))).alias("learned"))
    return found.withColumn("base", base).join(learned, "doc_id", "left").select(
        "doc_id", F.size("base").alias("n_base"), "base",
        F.array_sort(F.concat("base", F.coalesce("learned", F.array().cast(SPAN)))).alias("found"))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*[F.lit(k) for k in [*KINDS, LEARNED]])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each of its sorted ``spans`` replaced by the name of its kind in brackets."""
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in [*KINDS, LEARNED]])
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out"))

    def step(a: Column, s: Column) -> Column:
        fresh = s["start"] >= a["at"]
        gap = F.substring(text, (a["at"] + 1).cast("int"), (s["start"] - a["at"]).cast("int"))
        return F.struct(F.greatest(a["at"], s["end"]).alias("at"), F.when(fresh, F.concat(
            a["out"], gap, F.element_at(names, s["kind"] + 1))).otherwise(a["out"]).alias("out"))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(spans, start, step, lambda a: F.concat(
        a["out"], F.substring(text, (a["at"] + 1).cast("int"), F.length(text)))))
