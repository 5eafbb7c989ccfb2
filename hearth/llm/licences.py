"""Licence notices in text: fixed phrases, and an exact containment join with notice templates.

Templates and text blocks are word sets. A block is a line with as many words after it as the
longest template has, so that it holds any notice that begins in the line, however it is
wrapped. Template words have a global order, rarest in the corpus first. A block can only hold enough of a template if it has one of the template's
first words (prefix filter), has enough template words at all (length filter), and enough of
both are left from the first common word on (positional filter); what passes is counted in
full. Only SQL expressions; the templates are a short fixed list, so they travel in the plan.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Phrases that name a licence, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Sentences of common licence notices.
TEMPLATES = {
    "apache-2.0": "licensed under the apache license version 2 0",
    "gpl-2.0": "under the gnu general public license version 2",
    "gpl-3.0": "under the gnu general public license version 3",
    "mit-notice": "released under the mit license",
    "mit-text": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "bsd-text": "redistribution and use in source and binary forms with or without modification are permitted",
    "cc-by-4.0": "licensed under cc by 4 0",
    "cc-by-sa-4.0": "licensed under cc by sa 4 0",
    "cc-by-nc-4.0": "licensed under cc by nc 4 0",
    "mpl-2.0": "subject to the terms of the mozilla public license v 2 0",
}
# Share of a template's words, in per cent, that a block must hold.
CONTAINMENT = 90
# A notice's words stand within this many times its length, or within so many words where the usual
# notice has others in between ("as published by the Free Software Foundation; either").
SPAN = 1.5
WIDE = {"gpl-2.0": 20, "gpl-3.0": 20}

# Stands in for a line that isn't joined with its neighbours.
_CLOSED = "\uffff"

_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def spaced_words(text: Column) -> Column:
    """The words of a text with a space on either side of each; A-Z counts as a-z. Other
    letters may change case too, which no phrase or template can tell: the Kelvin sign, the only
    one whose small letter is in a-z, is replaced before."""
    lowered = F.lower(F.replace(text, F.lit("\u212a"), F.lit("\u0138")))
    words = F.trim(F.regexp_replace(lowered, _BETWEEN_WORDS, "  "))
    return F.when(words == "", "").otherwise(F.concat(F.lit(" "), words, F.lit(" ")))


def _spaced(phrase: str) -> str:
    return "".join(f" {word} " for word in phrase.split())


def word_count(spaced: Column) -> Column:
    return ((F.length(spaced) - F.length(F.replace(spaced, F.lit(" "), F.lit("")))) / 2).cast("bigint")


def _phrase_places(spaced: Column, phrase: str) -> Column:
    """Number of places of a phrase, and the word positions of its first and last."""
    mark = _spaced(phrase)
    places = ((F.length(spaced) - F.length(F.replace(spaced, F.lit(mark), F.lit("")))) / len(mark)).cast("bigint")
    first = word_count(F.substring_index(spaced, mark, 1))
    last = word_count(spaced) - word_count(F.substring_index(spaced, mark, -1)) - len(phrase.split())
    return F.when(spaced.contains(mark), F.struct(places.alias("n"), first.alias("first"), last.alias("last")))


def _word_order(texts: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """Place of every template word in the global order: by how often the corpus has it."""
    words = texts.select(F.explode(F.split("spaced", " ")).alias("word")).where(F.col("word").isin(vocabulary))
    counts = {r["word"]: r["count"] for r in words.groupBy("word").count().collect()}
    return {w: place for place, w in enumerate(sorted(vocabulary, key=lambda w: (counts.get(w, 0), w)))}


def _ordered(template: str, order: Mapping[str, int], percent: int) -> tuple[list[str], int]:
    """A template's distinct words in global order, and how many of them a block must hold."""
    words = sorted(set(template.split()), key=order.get)
    return words, -(-len(words) * percent // 100)


def _joined_lines(text: Column, n_words: int) -> Column:
    """Each line of a text with the ``n_words`` words after it."""
    between = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
    pattern = rf"(?dm)^(?=([^\n]*+(?:[{between}]++[^{between}{_CLOSED}]++){{0,{n_words}}}+))"
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(1))


def _families(templates: Mapping[str, str]) -> list[list[str]]:
    """Labels of the templates; those that one word turns into each other are together."""
    words, families = {label: set(t.split()) for label, t in templates.items()}, []
    for label in templates:
        near = [f for f in families if any(max(len(words[label] - words[o]), len(words[o] - words[label])) <= 1 for o in f)]
        families = [f for f in families if f not in near] + [[*(o for f in near for o in f), label]]
    return families


def _containments(text: Column, spaced: Column, templates: Mapping[str, str], order: Mapping[str, int], percent: int) -> Column:
    """Label and largest containment of each template that some block holds enough of. Of two
    such templates, one within the other, only the larger counts."""
    array_of = lambda words: F.split(F.lit(" ".join(words)), " ")
    vocabulary = array_of(sorted(order, key=order.get))
    longest = max(len(t.split()) for t in templates.values())
    none = F.array().cast("array<struct<label:string,share:double>>")
    ordered = {label: _ordered(template, order, percent) for label, template in templates.items()}
    prefixes = {label: words[: len(words) - need + 1] for label, (words, need) in ordered.items()}

    def template_words(line: Column) -> Column:
        """A block and its template words in global order."""
        known = F.array_intersect(vocabulary, F.split(F.trim(spaced_words(line)), " +"))
        return F.struct(known.alias("known"), line.alias("line"))

    def together(line: Column, label: str) -> Column:
        """Most of a template's words that stand close together in a line."""
        words, width = F.split(F.trim(spaced_words(line)), " +"), WIDE.get(label, int(SPAN * len(templates[label].split())))
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - width + 1, F.lit(1)))
        whole = array_of(ordered[label][0])
        return F.transform(F.array(words), lambda all_: F.array_max(F.transform(
            starts, lambda i: F.size(F.array_intersect(F.slice(all_, i, F.lit(width)), whole))
        )))[0]

    def shared(part: Column, label: str) -> Column:
        """Number of a template's words that a block has close together, or null if they aren't
        enough."""
        block, (words, need) = part["known"], ordered[label]
        whole, prefix = array_of(words), array_of(prefixes[label])
        common = F.get(F.array_intersect(prefix, block), 0)
        left = F.least(len(words) - F.array_position(whole, common), F.size(block) - F.array_position(block, common)) + 1
        n = F.size(F.array_intersect(block, whole))
        close = F.when((F.size(block) >= need) & common.isNotNull() & (left >= need) & (n >= need), together(part["line"], label))
        return F.transform(F.array(close), lambda n: F.when(n >= need, n))[0]

    def notices(blocks: Column, labels: list[str]) -> Column:
        found = []
        for label in labels:
            share = F.array_max(F.transform(blocks, lambda block: shared(block, label))) / len(ordered[label][0])
            found.append(F.when(share.isNotNull(), F.struct(F.lit(label).alias("label"), share.alias("share"))))
        return F.array_compact(F.array(*found))

    def found_in_text(labels: list[str], alike: bool) -> Column:
        open_text, alone = text, F.array().cast("array<struct<known:array<string>,line:string>>")
        if alike:
            # A word of a neighbouring line must not turn one notice into another, so lines that
            # hold a whole notice of the family count by themselves.
            lines = F.split(text, "\n")
            holds = lambda block: reduce(or_, (shared(block, label).isNotNull() for label in labels))
            closed = F.transform(lines, lambda line: F.when(F.exists(F.array(template_words(line)), holds), _CLOSED).otherwise(line))
            open_text, alone = F.array_join(closed, "\n"), F.transform(lines, template_words)
        blocks = F.concat(alone, F.transform(_joined_lines(open_text, longest), template_words))
        first_words = sorted({w for label in labels for w in prefixes[label]}, key=order.get)
        may_hold = reduce(or_, (spaced.contains(f" {w} ") for w in first_words))
        return F.when(may_hold, F.transform(F.array(blocks), lambda all_: notices(all_, labels))[0]).otherwise(none)

    families = _families(templates)
    single = [f[0] for f in families if len(f) == 1]
    parts = [found_in_text(f, True) for f in families if len(f) > 1] + ([found_in_text(single, False)] if single else [])
    within = {a: [b for b in templates if set(templates[a].split()) < set(templates[b].split())] for a in templates}
    larger = F.create_map(*(x for a, bs in within.items() for x in (F.lit(a), F.array(*map(F.lit, bs)).cast("array<string>"))))
    return F.transform(
        F.array(F.concat(*parts)),
        lambda all_: F.filter(all_, lambda n: ~F.arrays_overlap(F.element_at(larger, n["label"]), F.transform(all_, lambda m: m["label"]))),
    )[0]


def scan_licences(
    docs: DataFrame, phrases: Mapping[str, str] = PHRASES, templates: Mapping[str, str] = TEMPLATES,
    percent: int = CONTAINMENT, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Find licence phrases and notices in every whole text.

    Returns one row per row of ``docs``: the id column, ``n_words``, ``places`` (for each phrase
    found its label, ``n`` places and the word positions ``first`` and ``last``, from 0) and
    ``notices`` (for each template found its label and ``share``, the largest share of its words
    in one block). A null or empty text has no words and empty lists; other columns aren't read.
    """
    vocabulary = sorted({w for t in templates.values() for w in t.split()})
    texts = docs.select(F.col(id_col), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")).withColumn(
        "spaced", spaced_words(F.col("text"))
    )
    order = _word_order(texts, vocabulary)
    spaced = F.col("spaced")
    places = F.array_compact(F.array(*(
        F.when(spaced.contains(_spaced(p)), F.struct(F.lit(label).alias("label"), _phrase_places(spaced, p).alias("at")))
        for p, label in phrases.items()
    )))
    notices = _containments(F.col("text"), spaced, templates, order, percent)
    return texts.select(
        id_col, word_count(spaced).alias("n_words"),
        F.transform(places, lambda p: F.struct(p["label"].alias("label"), p["at"]["n"].alias("n"), p["at"]["first"].alias("first"), p["at"]["last"].alias("last"))).alias("places"),
        notices.alias("notices"),
    )


def total(places: Column) -> Column:
    """Number of places of all phrases."""
    return F.aggregate(places, F.lit(0).cast("bigint"), lambda n, p: n + p["n"])


def joined_labels(*labels: Column) -> Column:
    """Distinct labels of several lists, sorted and comma-joined."""
    return F.array_join(F.array_sort(F.array_distinct(F.concat(*labels))), ",")
