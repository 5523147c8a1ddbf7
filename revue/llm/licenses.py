"""License notices in texts, found by an ordered list of signatures.

A signature is a regular expression over normalized words, with the keyword
that any match must hold.  Texts without a license word skip all of them, and
a signature runs only where its keyword occurs.  Of overlapping detections, one
that lies inside another of the same or higher priority is dropped.  All of
it is one projection of SQL functions: no row leaves its task.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revue.llm.shared import set_aside

_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Exact phrases, as words, and the label each one proves.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Families: label, keyword, and how their name reads.
_FAMILIES = [
    ("mit", "mit", "mit"),
    ("mit", "expat", "expat"),
    ("isc", "isc", "isc"),
    ("zlib", "zlib", "zlib(?: libpng)?"),
    ("bsd-2-clause", "bsd", "(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)"),
    ("bsd-3-clause", "bsd", "(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)"),
    ("bsd-4-clause", "bsd", "(?:bsd 4 clause|4 clause bsd|original bsd)"),
    ("bsd", "bsd", "bsd"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("unlicense", "unlicense", "unlicense"),
    ("bsl-1", "boost", "boost software"),
    ("bsl-1", "bsl", "bsl 1(?: 0)?"),
    ("postgresql", "postgresql", "postgresql"),
    ("artistic", "artistic", "(?:perl )?artistic"),
    ("ofl", "open font", "(?:sil )?open font"),
    ("ofl", "ofl", "ofl(?: 1 1)?"),
    ("psf", "python", "python software foundation"),
]
#: Families with versions: label, which is also their short name, keyword, name, versions.
_VERSIONED = [
    ("apache", "apache", "apache(?: software)?", ("1", "1 1", "2")),
    ("gpl", "general public", "(?:gnu )?general public", ("1", "2", "3")),
    ("lgpl", "general public", "(?:gnu )?(?:lesser|library) general public", ("2", "2 1", "3")),
    ("agpl", "general public", "(?:gnu )?affero general public", ("1", "3")),
    ("mpl", "mozilla", "mozilla public", ("1", "1 1", "2")),
    ("epl", "eclipse", "eclipse public", ("1", "2")),
    ("cddl", "common development", "common development and distribution", ("1", "1 1")),
    ("eupl", "european union", "european union public", ("1 1", "1 2")),
]
_CREATIVE = {
    "by": "attribution", "by-sa": "attribution sharealike", "by-nd": "attribution noderivatives",
    "by-nc": "attribution noncommercial", "by-nc-sa": "attribution noncommercial sharealike",
    "by-nc-nd": "attribution noncommercial noderivatives",
}
#: Sentences of the licenses themselves: label, keyword, words.
_BODIES = [
    ("mit", "hereby granted", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("isc", "hereby granted", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "binary forms", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "neither the name", r"neither the name of (?:[^ ]+ ){1,15}may be used to endorse or promote products"),
    ("bsd-4-clause", "advertising materials", "all advertising materials mentioning features or use of this software must display"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("zlib", "as is without", "this software is provided as is without any express or implied warranty in no event will the authors be held liable"),
]
#: What follows a version when later ones are allowed too.
_LATER = "(?: or later| or newer| or any later version| or at your option any later version)"
#: How notices name a license, from the surest wording to the loosest, with the trust in each.
_WORDINGS = [
    ("spdx license identifier {0}", 1.0),
    ("(?:licensed|released|distributed|available|provided) under (?:the )?(?:terms of )?(?:the )?{0} licen[cs]e", 0.9),
    ("under (?:the )?(?:terms of )?(?:the )?{0} licen[cs]e", 0.8),
    ("{0} licen[cs]e", 0.5),
]


def signatures() -> list[tuple[str, str, str, int, float]]:
    """(keyword, expression, label, priority, trust); a higher priority wins.

    Families and versions are combined with every wording, and versions beat
    the same wording without one.
    """
    out = []
    steps = len(_WORDINGS)
    for (label, keyword, name), (k, (wording, trust)) in product(_FAMILIES, enumerate(_WORDINGS)):
        out.append((keyword, wording.format(f"(?:{name})"), label, 10 * (steps - k), trust))
    for (label, keyword, name, versions), (k, (wording, trust)) in product(_VERSIONED, enumerate(_WORDINGS)):
        plain = wording.format(name)
        out.append((keyword, plain, label, 10 * (steps - k), trust))
        for version in versions:
            exact = rf"{plain} (?:version |v)?{version}(?: 0)?(?! \d)"
            number = f"{label}-{version.replace(' ', '.')}"
            out.append((keyword, exact, number, 10 * (steps - k) + 5, trust))
            out.append((keyword, exact.removesuffix(r"(?! \d)") + _LATER, f"{number}-or-later", 10 * (steps - k) + 6, trust))
    for label, keyword, name, versions in _VERSIONED:
        # "apache 2" alone may be anything, the other short names are licenses
        before = "spdx license identifier " if label == "apache" else "(?:spdx license identifier )?"
        for version in versions:
            number, short = f"{label}-{version.replace(' ', '.')}", f"{before}{label} ?(?:version |v)?{version}(?: 0)?"
            own = f"{name} licen[cs]e as published by the free software foundation (?:either )?version {version}(?: 0)? of the licen[cs]e"
            out.append((label, rf"{short}(?: only)?(?! \d)", number, 50, 0.9))
            out.append((label, short + _LATER, f"{number}-or-later", 51, 0.9))
            if keyword == "general public":
                out.append(("free software foundation", own, number, 50, 1.0))
                out.append(("free software foundation", own + _LATER, f"{number}-or-later", 51, 1.0))
    out += [(keyword, body, label, 50, 1.0) for label, keyword, body in _BODIES]
    for (code, name), version in product(_CREATIVE.items(), ("", "1", "2", "2 5", "3", "4")):
        number = rf" {version}(?: 0)?(?! \d)" if version else ""
        label = f"cc-{code}" + (f"-{version.replace(' ', '.')}" if version else "")
        rank = 5 * bool(version) + 50
        out.append(("cc by", f"cc {code.replace('-', ' ')}{number}", label, rank, 0.9))
        out.append(("creative commons", f"creative commons {name}{number}", label, rank, 0.9))
    out.append(("public domain", "(?:dedicated to|released into|in) the public domain", "public-domain", 20, 0.6))
    return out


#: Texts without any of these hold no signature.
_GATE = (
    rf"(?i)licen[cs]e|spdx|gpl|hereby{_SEPARATORS}+granted|binary{_SEPARATORS}+forms|unencumbered|public{_SEPARATORS}+domain|creative{_SEPARATORS}+commons"
    rf"|(?<!{_WORD[:-1]})cc{_SEPARATORS}+by(?!{_WORD[:-1]})"
)
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _blanks(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def places(words: Column, expression: Column) -> Column:
    """(start, end) in words of each match; ``words`` are joined by single blanks, with one at either end."""
    whole = F.concat(F.lit("(?<= )(?:"), expression, F.lit(")(?= )"))
    between = F.transform(F.split(words, whole), _blanks)
    inside = F.transform(F.regexp_extract_all(words, whole, F.lit(0)), _blanks)
    start = F.struct(F.lit(-1).alias("at"), F.expr("cast(array() as array<struct<start: int, end: int>>)").alias("found"))

    def step(state, pair):
        begin = state["at"] + pair["before"]
        found = F.struct(begin.alias("start"), (begin + pair["size"] + 1).alias("end"))
        return F.struct((begin + pair["size"]).alias("at"), F.concat(state["found"], F.array(found)).alias("found"))

    pairs = F.zip_with(between, inside, lambda b, i: F.struct(b.alias("before"), i.alias("size")))
    return F.aggregate(F.filter(pairs, lambda p: p["size"].isNotNull()), start, step)["found"]


def scan(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_words``, ``phrases`` and ``detections``.

    ``phrases`` are all places of the exact ``PHRASES``; ``detections`` are
    those of the signatures that no other one covers.  Both are arrays of ``start``, ``end`` (in
    words), ``label``, ``priority`` and ``trust``.  Words are runs of ASCII letters, digits and
    non-ASCII characters, A-Z read as a-z.  Null, empty and wordless texts have no words and no
    detections.  Columns of these names are replaced.
    """
    docs, named = set_aside(docs.drop("n_words", "phrases", "detections"), "_words", "_all")
    text = F.coalesce("text", F.lit(""))
    lower = F.translate(text, _UPPER, _LOWER)
    words = F.concat(F.lit(" "), F.trim(F.regexp_replace(lower, f"{_SEPARATORS}+", " ")), F.lit(" "))
    read = docs.withColumn("n_words", F.regexp_count(text, F.lit(_WORD)).cast("long")).withColumn(
        "_words", F.when(text.rlike(_GATE), words)
    )

    def found(rules, keyword_of, make):
        due = F.filter(rules, lambda r: F.contains(F.col("_words"), keyword_of(r)))
        return F.flatten(
            F.transform(due, lambda r: F.transform(places(F.col("_words"), r["expression"]), lambda p: make(r, p)))
        )

    def detection(rule, place):
        return F.struct(place["start"].alias("start"), place["end"].alias("end"), rule["label"], rule["priority"], rule["trust"])

    def table(rows):
        names = ("keyword", "expression", "label", "priority", "trust")
        return F.array(*(F.struct(*(F.lit(v).alias(n) for n, v in zip(names, row))) for row in rows))

    phrases = table([(phrase, phrase, label, 100, 1.0) for phrase, label in PHRASES.items()])
    none = F.expr("cast(array() as array<struct<start: int, end: int, label: string, priority: int, trust: double>>)")
    read = read.withColumn("phrases", F.coalesce(found(phrases, lambda r: r["keyword"], detection), none))
    read = read.withColumn("_all", F.coalesce(found(table(signatures()), lambda r: r["keyword"], detection), none))

    def covered(d, other):
        inside = (other["start"] <= d["start"]) & (other["end"] >= d["end"])
        wider = (other["end"] - other["start"]) > (d["end"] - d["start"])
        return inside & ((other["priority"] > d["priority"]) | ((other["priority"] == d["priority"]) & wider))

    kept = F.filter("_all", lambda d: ~F.exists("_all", lambda other: covered(d, other)))
    return named(read.withColumn("detections", kept).select(*docs.columns, "n_words", "phrases", "detections"))
