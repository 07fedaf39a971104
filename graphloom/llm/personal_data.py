"""Find personal data by fixed patterns, and by contexts that those reveal.

E-mail addresses, IP addresses, card and phone numbers have a form of their own.
Other identifiers do not, but they stand in the same places. The spans found by
form are seeds: the words just before and the signs just after them are lexical
patterns. Patterns and the identifiers they surround form a graph of two sides,
and scores pass over it some times: a pattern is worth as much as the share of
its identifiers that are trusted, an identifier as much as its patterns
together. What stands in a pattern of high worth is then personal data too.

The graph is a table of distinct (pattern, identifier) pairs and every pass two
joins and two aggregations. All work is on Spark's own functions. A pattern that
surrounds a large share of all identifiers is one key of the edges; the scores
are written tables, so adaptive execution can split its join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.llm.matches import match_places
from graphloom.llm.store import saved

# Possessive repeats and the look-behind change no match: they keep the work
# linear where a long run of such characters is no match.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
_CARD = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Whole words of eight signs or more with a digit.
_IDENTIFIER = r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]{0,60}[0-9])[A-Za-z0-9_-]{8,}+"

KINDS = ["email", "ip", "card", "phone"]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    n = F.length(_digits(value))
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))) <= 3) & F.forall(
            F.split(value, r"\."), lambda part: F.right(part, F.lit(9)).cast("int") <= 255
        )
    if kind == "card":
        return n.between(13, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return n.between(9, 15)
    return F.lit(True)


def _found(kind: str, text: Column, pattern: str, context: int) -> Column:
    places = F.filter(match_places(text, pattern, context), lambda m: _valid(kind, m["value"]))
    return F.transform(places, lambda m: F.struct(F.lit(kind).alias("kind"), *[m[c].alias(c) for c in ("value", "start", "end", "left", "right")]))


def form_spans(text: Column, context: int = 0) -> Column:
    """Spans found by form, in the order of ``KINDS`` and then of their start."""
    return F.concat(
        _found("email", text, _EMAIL, context),
        _found("ip", text, _IP, context),
        _found("card", text, _CARD, context),
        _found("phone", text, _PHONE, context),
    )


def _pattern(span: Column) -> Column:
    """The last word before the span and all signs around it up to the next words."""
    before = F.regexp_extract(span["left"], r"[^\s\p{Punct}]*[\s\p{Punct}]*$", 0)
    after = F.regexp_extract(span["right"], r"^[\s\p{Punct}]{0,3}", 0)
    return F.concat(before, F.lit("□"), after)


def personal_spans(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", passes: int = 3, trust: float = 0.6, least: int = 3
) -> DataFrame:
    """Return ``id, text_key, base, spans`` for every row of ``docs``.

    Both are arrays of ``kind, start, end``: ``base`` the spans found by form, and
    ``spans`` those and the ones found by context, of kind ``id``, that overlap
    none of them. ``text_key`` is a hash of the text, which tells rows of one id
    apart. A pattern counts from a worth of ``trust`` on, if it surrounds ``least``
    different identifiers. Null and empty texts have no spans; repeated rows have
    the same ones.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    scanned = rows.select(
        "id",
        F.xxhash64("text").alias("text_key"),
        form_spans(F.col("text"), 40).alias("base"),
        match_places(F.col("text"), _IDENTIFIER, 40).alias("candidates"),
    )
    scanned = saved(scanned, "identifiers")
    base = scanned.select("id", "text_key", F.explode("base").alias("span"), F.lit(1.0).alias("seed"))
    free = F.filter(
        "candidates", lambda c: ~F.exists("base", lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"]))
    )
    others = saved(
        scanned.where(F.size("candidates") > 0)
        .select("id", "text_key", F.explode(free).alias("span"))
        .select("id", "text_key", "span.start", "span.end", F.xxhash64("span.value").alias("value"), _pattern(F.col("span")).alias("pattern")),
        "candidates",
    )
    seeds = base.select(_pattern(F.col("span")).alias("pattern"), F.xxhash64("span.value").alias("value"), "seed")
    edges = saved(
        seeds.union(others.select("pattern", "value", F.lit(0.0))).groupBy("pattern", "value").agg(F.max("seed").alias("seed")),
        "edges",
    )
    worth = None
    for _ in range(passes):
        if worth is None:
            trusted = edges.select("pattern", F.col("seed").alias("score"))
        else:
            # An identifier is wrong only if all its patterns are.
            doubt = edges.join(worth, "pattern").groupBy("value").agg(
                F.max("seed").alias("known"), F.exp(F.sum(F.log(F.lit(1.0001) - F.col("worth")))).alias("doubt")
            )
            scores = saved(doubt.select("value", F.greatest("known", 1 - F.col("doubt")).alias("score")), "scores")
            trusted = edges.join(scores, "value").select("pattern", "score")
        # One more identifier, of no trust, keeps the worth of rare patterns low.
        worth = saved(
            trusted.groupBy("pattern").agg((F.sum("score") / (F.count("*") + 1)).alias("worth"), F.count("*").alias("n")), "worth"
        ).select("pattern", "worth", "n")
        keep, worth = worth, worth.select("pattern", "worth")
    good = keep.where((F.col("worth") >= trust) & (F.col("n") >= least)).select("pattern")
    more = (
        others.join(good, "pattern")
        .groupBy("id", "text_key")
        .agg(F.sort_array(F.collect_set(F.struct(F.lit("id").alias("kind"), "start", "end"))).alias("more"))
        .withColumnsRenamed({"id": "_id", "text_key": "_key"})
    )
    short = F.transform("base", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    met = scanned.join(more, scanned["id"].eqNullSafe(more["_id"]) & scanned["text_key"].eqNullSafe(more["_key"]), "left")
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    return met.select("id", "text_key", short.alias("base"), F.concat(short, F.coalesce("more", none)).alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in square brackets."""
    ordered = F.array_sort(spans, lambda a, b: F.when(a["start"] < b["start"], -1).when(a["start"] > b["start"], 1).otherwise(b["end"] - a["end"]))
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def step(acc: Column, span: Column) -> Column:
        between = F.substr(text, acc["at"] + 1, F.greatest(span["start"] - acc["at"], F.lit(0)))
        return F.when(span["end"] <= acc["at"], acc).otherwise(
            F.struct(F.concat(acc["done"], between, F.lit("["), span["kind"], F.lit("]")).alias("done"), span["end"].alias("at"))
        )

    return F.aggregate(ordered, start, step, lambda acc: F.concat(acc["done"], F.substr(text, acc["at"] + 1)))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document.

    Returns ``doc_id``, the number of spans of each kind found by form,
    ``base_sha256`` of their list, and ``spans``, the list of all spans.
    """
    found = personal_spans(spark.read.parquet(f"{data_dir}/documents.parquet"))
    kinds = F.transform("base", lambda span: span["kind"])
    counts = [(F.size("base") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def redacted_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind.

    Rows that share an id, or have none, are each masked by their own text.
    """
    found = personal_spans(docs).where(F.size("spans") > 0)
    found = found.groupBy(F.col("id").alias("_id"), F.col("text_key").alias("_key")).agg(F.first("spans").alias("_spans"))
    met = docs.join(found, docs["doc_id"].eqNullSafe(found["_id"]) & (F.xxhash64(docs["text"]) == found["_key"]), "left")
    text = F.when(F.col("_spans").isNull(), docs["text"]).otherwise(redact(docs["text"], F.col("_spans")))
    length = F.length(text).cast("long")
    changed = {"text": text, "n_chars": F.when(F.col("_spans").isNull(), docs["n_chars"]).otherwise(length) if "n_chars" in docs.columns else None}
    return met.select(*[changed[c].alias(c) if changed.get(c) is not None else docs[c] for c in docs.columns])
