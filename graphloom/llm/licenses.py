"""Find licence notices: by fixed phrases, and by likeness to known notices.

Windows of words are held against templates, the sentences in which licences are
usually named. They run over the whole text, twice as long as the longest
template and overlapping, so it does not matter where a notice is wrapped. A
window matches a template if it holds at least a given share of the template's
different words. This is an exact set-similarity join. The words of the templates
are ordered by how many windows have them, rarest first. A window can only reach
the share if it has one of the template's first words in that order, so only
windows that share such a word meet the template; and from the place of that word
in both, and the number of words, follows how many can still agree.

Everything is a join, an aggregation or a function of Spark. The templates are a
short list that the caller gives, so their side is broadcast, and no window meets
another one.
"""

from __future__ import annotations

import functools
import math
import operator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.llm.store import saved

# Words are ASCII letters and digits and all characters beyond ASCII.
_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"

#: Phrases that name a licence wherever their words stand together, and its label.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Sentences that announce a licence, and its label.
TEMPLATES = {
    "this work is licensed under the gnu general public license version 3": "gpl-3",
    "licensed under the apache license version 2 0": "apache-2.0",
    "licensed under cc by 4 0": "cc-by-4.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "licensed under cc by sa 4 0": "cc-by-sa-4.0",
    "released under the mit license": "mit",
    "released under the bsd 3 clause license": "bsd-3-clause",
    "subject to the terms of the mozilla public license v 2 0": "mpl-2.0",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "copyright all rights reserved": "all-rights-reserved",
}


def _words_in(text: Column) -> Column:
    return F.regexp_count(text, F.lit(_WORD + "++"))


def phrase_places(text: Column, phrases: dict[str, str]) -> Column:
    """Where the phrases stand: ``struct<n_words, n, first_word, last_word, labels>``.

    Words count from 0. No phrase may begin with the end of another, so that
    places never overlap. A null text has no words.
    """
    text = F.coalesce(text, F.lit(""))
    spelled = "|".join(phrase.replace(" ", _GAP + "++") for phrase in phrases)
    pattern = f"(?i)(?<!{_WORD})(?:{spelled})(?!{_WORD})"
    found = F.when(text.rlike(pattern), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).otherwise(F.array().cast("array<string>"))
    plain = F.transform(found, lambda m: F.lower(F.regexp_replace(m, _GAP + "++", " ")))
    labels = F.create_map(*[F.lit(x) for pair in phrases.items() for x in pair])
    gaps = F.split(text, pattern, -1)
    some, n_words = F.size(found) > 0, _words_in(text)
    return F.struct(
        n_words.cast("long").alias("n_words"),
        F.size(found).cast("long").alias("n"),
        F.when(some, _words_in(gaps[0])).cast("long").alias("first_word"),
        F.when(some, n_words - _words_in(F.element_at(gaps, -1)) - _words_in(F.element_at(found, -1))).cast("long").alias("last_word"),
        F.array_sort(F.array_distinct(F.transform(plain, lambda m: labels[m]))).alias("labels"),
    )


def matching_blocks(blocks: DataFrame, templates: dict[str, str], share: float) -> DataFrame:
    """All pairs of a block and a template of which it has ``share`` of the words or more.

    ``blocks`` has ``words``, an array of different lower-case words that may
    leave out those of no template. Returns its columns with ``label`` and
    ``containment``.
    """
    spark = blocks.sparkSession
    # One row for each word of the templates.
    counts = dict(blocks.select(F.explode("words").alias("word")).groupBy("word").count().collect())
    rows = []
    for text, label in templates.items():
        words = sorted(set(text.split()), key=lambda w: (counts.get(w, 0), w))
        need = math.ceil(share * len(words) - 1e-9)
        rows += [(w, k, need, words, label) for k, w in enumerate(words[: len(words) - need + 1])]
    index = spark.createDataFrame(rows, "word string, place int, need int, template array<string>, label string")
    order = F.array(*[F.lit(w) for w in sorted({w for t in templates for w in t.split()}, key=lambda w: (counts.get(w, 0), w))])
    ordered = blocks.withColumn("_ordered", F.array_intersect(order, "words"))
    probes = ordered.select("*", F.posexplode("_ordered").alias("_at", "word"))
    met = probes.join(F.broadcast(index), "word").where(
        (F.size("_ordered") >= F.col("need"))
        # This word and all later ones of both sides are what can still agree,
        # and only the first word that both have needs to be looked at.
        & (F.least(F.size("template") - F.col("place"), F.size("_ordered") - F.col("_at")) >= F.col("need"))
    )
    shared = F.array_intersect("_ordered", "template")
    common = F.size(shared)
    # A pair that meets by several words counts at the first of them.
    return met.where((common >= F.col("need")) & (shared[0] == F.col("word"))).select(*blocks.columns, "label", (common / F.size("template")).alias("containment"))


def template_windows(text: Column, templates: dict[str, str], share: float) -> Column:
    """The words of templates in each window of ``text``, for windows that could match one.

    A notice is whole in some window if it and the words in between are at most
    one and a half times as long as the longest template.
    """
    longest = max(len(t.split()) for t in templates)
    step = math.ceil(longest / 2)
    sets = [sorted(set(t.split())) for t in templates]
    needs = [math.ceil(share * len(words) - 1e-9) for words in sets]
    vocabulary = F.array(*[F.lit(w) for w in sorted({w for words in sets for w in words})])

    def windows(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - 2 * longest + step, F.lit(1)), F.lit(step))
        found = F.transform(starts, lambda at: F.array_intersect(vocabulary, F.slice(words, at, 2 * longest)))
        return F.array_distinct(F.filter(found, lambda known: F.size(known) >= min(needs)))

    def could_match(known: Column) -> Column:
        enough = [F.size(F.array_intersect(F.array(*[F.lit(w) for w in words]), known)) >= need for words, need in zip(sets, needs)]
        return functools.reduce(operator.or_, enough)

    # Most texts do not have enough words of any template, and need no windows.
    none = F.array().cast("array<array<string>>")
    split = F.array(F.split(F.lower(text), _GAP + "++"))
    return F.transform(
        split,
        lambda words: F.when(F.exists(F.array(F.array_intersect(vocabulary, words)), could_match), windows(words)).otherwise(none),
    )[0]


def license_notices(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", share: float = 0.85, templates: dict[str, str] = TEMPLATES
) -> DataFrame:
    """Return ``id, phrases, labels, score`` for every row of ``docs``.

    ``phrases`` is the result of :func:`phrase_places`. ``labels`` are those of
    phrases and of templates that a window of the text contains to ``share`` or
    more, and ``score`` the greatest such containment, else 0. Null and empty
    texts have neither. Repeated rows have the same result.
    """
    scanned = saved(
        docs.select(
            F.col(id_col).alias("id"),
            F.xxhash64(text_col).alias("text_key"),
            phrase_places(F.col(text_col), PHRASES).alias("phrases"),
            template_windows(F.coalesce(F.col(text_col), F.lit("")), templates, share).alias("blocks"),
        ),
        "notices",
    )
    # Windows that have the same words of templates are one block.
    blocks = scanned.select(F.explode("blocks").alias("words")).distinct()
    matched = matching_blocks(saved(blocks, "blocks"), templates, share)
    matched = saved(
        matched.groupBy("words").agg(F.collect_set("label").alias("found"), F.max("containment").alias("containment")), "matched"
    )
    hits = scanned.select("id", "text_key", F.explode("blocks").alias("words")).join(matched, "words")
    hits = hits.groupBy(F.col("id").alias("_id"), F.col("text_key").alias("_key")).agg(
        F.flatten(F.collect_set("found")).alias("found"), F.max("containment").alias("containment")
    )
    met = scanned.join(hits, scanned["id"].eqNullSafe(hits["_id"]) & scanned["text_key"].eqNullSafe(hits["_key"]), "left")
    labels = F.array_union("phrases.labels", F.coalesce("found", F.array().cast("array<string>")))
    return met.select("id", "phrases", F.array_sort(labels).alias("labels"), F.coalesce("containment", F.lit(0.0)).alias("score"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and labels of every document.

    Returns ``doc_id, n_words``, the number of places of licence phrases
    (``n_base``), the first and last word at which one starts, their labels
    (``base_labels``), all ``labels`` and the ``score`` of the best template.
    """
    found = license_notices(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select(
        F.col("id").alias("doc_id"), "phrases.n_words", F.col("phrases.n").alias("n_base"), "phrases.first_word", "phrases.last_word",
        F.array_join("phrases.labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score",
    )
