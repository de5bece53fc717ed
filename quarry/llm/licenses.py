"""Licence notices in documents, found by ordered signature rules.

A signature is a regular expression over the words of a text.  Each has a keyword that must
occur before the expression is tried, a level (lower wins) and a confidence.  A notice found
inside the span of another of the same or a better level is suppressed, so that a full grant
("licensed under the terms of the GNU General Public License version 3") counts once and not
again as the title inside it.

Documents without any trace of a licence pass one cheap expression and skip all the rest.
All of it is column expressions on one row: no shuffle, whatever the size of the corpus.
"""

from __future__ import annotations

import re
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.columns import ascii_lower, let, read_documents

# What separates words: ASCII characters other than letters and digits.
BREAK = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"

# Fixed phrases that always count, with their labels.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

# Label, SPDX identifier and title, the latter two as lower-case words; a keyword of the title.
FAMILIES = [
    ("mit", "mit", "mit license", "mit"),
    ("apache-2", "apache 2 0", "apache license version 2", "apache"),
    ("apache-2", "apache 2", "apache license 2", "apache"),
    ("apache-1", "apache 1 1", "apache software license version 1", "apache"),
    ("gpl-3", "gpl 3 0", "gnu general public license version 3", "gnu"),
    ("gpl-3", "gpl 3", "gnu gpl (?:v3|version3)", "gnu"),
    ("gpl-2", "gpl 2 0", "gnu general public license version 2", "gnu"),
    ("gpl-2", "gpl 2", "gnu gpl (?:v2|version2)", "gnu"),
    ("gpl", "gpl", "gnu general public license", "gnu"),
    ("lgpl-3", "lgpl 3 0", "gnu lesser general public license version 3", "lesser"),
    ("lgpl-2.1", "lgpl 2 1", "gnu lesser general public license version 2", "lesser"),
    ("lgpl", "lgpl", "gnu (?:lesser|library) general public license", "gnu"),
    ("agpl-3", "agpl 3 0", "gnu affero general public license version 3", "affero"),
    ("agpl", "agpl", "gnu affero general public license", "affero"),
    ("gfdl", "gfdl 1 3", "gnu free documentation license", "gnu"),
    ("bsd-2", "bsd 2 clause", "bsd 2 clause license", "bsd"),
    ("bsd-3", "bsd 3 clause", "bsd 3 clause license", "bsd"),
    ("bsd", "bsd", "bsd license", "bsd"),
    ("isc", "isc", "isc license", "isc"),
    ("mpl-2", "mpl 2 0", "mozilla public license version 2", "mozilla"),
    ("mpl", "mpl 1 1", "mozilla public license", "mozilla"),
    ("epl-2", "epl 2 0", "eclipse public license version 2", "eclipse"),
    ("epl", "epl 1 0", "eclipse public license", "eclipse"),
    ("boost-1", "bsl 1 0", "boost software license", "boost"),
    ("artistic-2", "artistic 2 0", "artistic license", "artistic"),
    ("zlib", "zlib", "zlib license", "zlib"),
    ("unlicense", "unlicense", "the unlicense", "unlicense"),
    ("cc0", "cc0 1 0", "cc0 1 0", "cc0"),
    ("cc-by-nc-nd", "cc by nc nd 4 0", "cc by nc nd", "cc"),
    ("cc-by-nc-sa", "cc by nc sa 4 0", "cc by nc sa", "cc"),
    ("cc-by-nc", "cc by nc 4 0", "cc by nc", "cc"),
    ("cc-by-nd", "cc by nd 4 0", "cc by nd", "cc"),
    ("cc-by-sa", "cc by sa 4 0", "cc by sa", "cc"),
    ("cc-by", "cc by 4 0", "cc by [1-4]", "cc"),
    ("cc-by-nc", "cc by nc", "creative commons attribution noncommercial", "commons"),
    ("cc-by-sa", "cc by sa", "creative commons attribution sharealike", "commons"),
    ("cc-by", "cc by", "creative commons attribution", "commons"),
]



def other_names() -> list[tuple[str, str, str]]:
    """Label, name and keyword of the families' short names and other spellings."""
    names = [
        ("mit", "license mit", "mit"), ("mit", "mit x11 license", "mit"), ("mit", "expat license", "expat"),
        ("apache-2", "apache license v 2", "apache"), ("apache-2", "apache license (?:v2|version2)", "apache"),
        ("apache-2", "apache 2 license", "apache"), ("apache-2", "apache 2 0 license", "apache"), ("apache-2", "license apache 2", "apache"),
        ("apache-2", "apache software license version 2", "apache"), ("apache", "apache license", "apache"),
        ("bsd-2", "(?:2|two) clause bsd", "bsd"), ("bsd-2", "(?:simplified|freebsd) bsd license", "bsd"), ("bsd-2", "bsd (?:2|two) clause", "bsd"),
        ("bsd-3", "(?:3|three) clause bsd", "bsd"), ("bsd-3", "(?:new|modified|revised) bsd license", "bsd"), ("bsd-3", "bsd (?:3|three) clause", "bsd"),
        ("bsd", "license bsd", "bsd"), ("isc", "license isc", "isc"), ("zlib", "license zlib", "zlib"), ("zlib", "zlib libpng license", "zlib"),
        ("gfdl", "gfdl", "gfdl"), ("mpl-2", "mozilla public license v 2", "mozilla"), ("mpl-2", "mozilla public license (?:v2|2)", "mozilla"),
        ("mpl-2", "mpl (?:v2|2)", "mpl"), ("mpl-2", "mplv2", "mplv2"), ("epl-2", "eclipse public license v 2", "eclipse"),
        ("epl-2", "eclipse public license (?:v2|2)", "eclipse"), ("boost-1", "boost license", "boost"),
        ("cc0", "creativecommons org publicdomain zero", "creativecommons"), ("cc0", "creative commons zero", "commons"), ("cc-by", "cc by license", "cc"),
    ]
    gnu = [("gpl", "gnu general public license", {"3": "gpl-3", "2": "gpl-2"}), ("agpl", "gnu affero general public license", {"3": "agpl-3"}),
           ("lgpl", "gnu (?:lesser|library) general public license", {"3": "lgpl-3", "2": "lgpl-2.1"})]
    for short, title, versions in gnu:
        for n, label in versions.items():
            one_word = f"(?:v{n}|version{n}|{n})"
            names += [(label, f"{title} {one_word}", "gnu"), (label, f"{title} v {n}", "gnu"), (label, f"version {n} of the {title}", "gnu"),
                      (label, f"{title} as published by the free software foundation version {n}", "gnu"),
                      (label, f"{title} as published by the free software foundation either version {n}", "gnu")]
            for name in (short, f"gnu {short}"):
                names += [(label, f"{name} (?:version|v) {n}", short), (label, f"{name} {one_word}", short), (label, f"{name}(?:v{n}|{n})", short)]
        names += [(short, f"gnu {short}", short), (short, short, short)]
    nc, sa, nd = ("noncommercial", "non commercial"), ("sharealike", "share alike"), ("(?:noderivs|noderivatives)", "no (?:derivs|derivatives|derivative)")
    for label, parts in [("cc-by-nc-sa", (nc, sa)), ("cc-by-nc-nd", (nc, nd)), ("cc-by-nc", (nc,)), ("cc-by-sa", (sa,)), ("cc-by-nd", (nd,)), ("cc-by", ())]:
        names.append((label, "creativecommons org licenses " + label[3:].replace("-", " "), "creativecommons"))
        names += [(label, " ".join(["creative commons attribution", *spelling]), "commons") for spelling in product(*parts)]
    return names


# Label, keyword and a passage of licences whose texts need not name them.
BODIES = [
    ("mit", "hereby", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("boost-1", "hereby", "permission is hereby granted free of charge to any person or organization obtaining a copy"),
    ("isc", "hereby", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("isc", "hereby", "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms"),
    ("bsd-3", "endorse", "may be used to endorse or promote products derived from this software"),
    ("bsd-3", "endorse", "may not be used to endorse or promote products derived from this software"),
    ("zlib", "liable", "in no event will the authors be held liable for any damages arising from the use of this software"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("cc0", "affirmer", "affirmer hereby overtly fully permanently irrevocably and unconditionally waives"),
    ("artistic-1", "semblance", "the copyright holder maintains some semblance of artistic control"),
    ("apache-2", "contributor", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license"),
]

# Level, confidence and wording around a family's SPDX identifier or title.
GRANT = "(?:licensed|released|distributed|published|available)"
WORDINGS = [
    (0, 1.0, "spdx license identifier {spdx}"),
    (1, 0.95, GRANT + " under the terms of the {title}"),
    (1, 0.95, GRANT + " under the {title}"),
    (1, 0.95, GRANT + " under {title}"),
    (1, 0.9, "subject to the terms of the {title}"),
    (1, 0.9, "governed by the {title}"),
    (2, 0.8, "under the {title}"),
    (3, 0.6, "{title}"),
]


def signatures() -> list[dict]:
    """Every wording of every name, and the bodies; each alternative of a pattern lies within one word."""
    rules = []

    def add(label: str, level: int, confidence: float, keyword: str, pattern: str) -> None:
        pattern = re.sub(r"\blicense\b", "licen[sc]e", pattern)
        width = pattern.count(" ") + 1
        rules.append({"label": label, "level": level, "confidence": confidence, "keyword": keyword, "pattern": f"(?= {pattern} )", "width": width})

    for label, spdx, title, keyword in [*FAMILIES, *((label, None, name, keyword) for label, name, keyword in other_names())]:
        for level, confidence, wording in WORDINGS:
            if spdx or "{title}" in wording:
                add(label, level, confidence, keyword if "{title}" in wording else "spdx", wording.format(spdx=spdx, title=title))
    for label, keyword, passage in BODIES:
        add(label, 1, 0.95, keyword, passage)
    return rules


SIGNATURES = signatures()
WIDEST = max(rule["width"] for rule in SIGNATURES)
# True wherever a phrase or signature can match: each holds one of these.  The short name MPL
# is only looked for as it is mostly written, since many words hold these letters.
TRACE = (rf"(?i)licen[sc]e|spdx|cc0|cc[{BREAK}]+by|gpl|gfdl|mpl[ -]v?2|mplv2|creative[{BREAK}]*commons|clause[{BREAK}]+bsd|bsd[{BREAK}]+(?:[23]|two|three)"
         rf"|is[{BREAK}]+hereby[{BREAK}]+granted|redistribution[{BREAK}]+and[{BREAK}]+use|endorse[{BREAK}]+or[{BREAK}]+promote"
         rf"|held[{BREAK}]+liable|unencumbered|affirmer|semblance[{BREAK}]+of[{BREAK}]+artistic")

# Each match of TRACE holds one of these, which are cheaper to look for.
HINTS = ["licen", "spdx", "cc", "gpl", "gfdl", "mpl 2", "mpl-2", "mpl v2", "mpl-v2", "mplv2", "creative", "bsd",
         "hereby", "redistribution", "endorse", "liable", "unencumbered", "affirmer", "semblance"]


def places(words: Column, pattern: Column) -> Column:
    """Word numbers, from 0, where ``pattern`` (a lookahead) matches in `` w0 w1 ... ``."""
    # A mark set before each match ends the element in front of it.
    marked = F.split(F.regexp_replace(F.concat(F.lit("\x01"), words), pattern, F.lit("\x02")), " ")
    return let(marked, lambda m: F.filter(F.sequence(F.lit(0), F.size(m) - 1), lambda i: F.endswith(F.get(m, i), F.lit("\x02"))))


def notices(words: Column) -> Column:
    """All signatures found in `` w0 w1 ... ``, without those suppressed, ordered by start."""
    rules = F.array(*(F.struct(*(F.lit(v).alias(k) for k, v in rule.items()), F.lit(i).alias("rule"))
                      for i, rule in enumerate(SIGNATURES)))

    def found(rule: Column) -> Column:
        return F.transform(places(words, rule["pattern"]), lambda start: F.struct(
            start.alias("start"), (start + rule["width"]).alias("end"), rule["level"].alias("level"),
            rule["rule"].alias("rule"), rule["label"].alias("label"), rule["confidence"].alias("confidence")))

    def hides(y: Column, x: Column) -> Column:
        wider = (y["end"] - y["start"]) > (x["end"] - x["start"])
        better = (y["level"] < x["level"]) | ((y["level"] == x["level"]) & (wider | (y["rule"] < x["rule"])))
        return (y["start"] <= x["start"]) & (y["end"] >= x["end"]) & better

    def clear(by_rule: Column) -> Column:
        # A notice that hides x starts at most WIDEST words earlier, and each rule starts once
        # per word: with the notices in order of start, these neighbours hold all such notices.
        reach = F.size(F.filter(by_rule, lambda one: F.size(one) > 0)) * WIDEST
        return let(F.sort_array(F.flatten(by_rule)), lambda all_: F.filter(all_, lambda x, i: ~F.exists(
            F.slice(all_, F.greatest(i - reach, F.lit(0)) + 1, 2 * reach + 1), lambda y: hides(y, x))))

    gated = F.filter(rules, lambda rule: F.contains(words, rule["keyword"]))
    return let(F.transform(gated, found), clear)


def scan(docs: DataFrame, keep: list[str]) -> DataFrame:
    """``docs``' columns ``keep`` and the licence notices of each row's ``text``.

    ``labels`` joins the distinct labels, ``score`` is the best confidence (0 without notice)
    and ``notices`` holds the spans in words.  A null or empty text has no words and no
    notice.  Rows are scanned one by one, so repeated rows get equal results.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    hint = let(F.lower(text), lambda low: F.exists(F.array(*map(F.lit, HINTS)), lambda x: F.contains(low, x)))
    kept = [F.col(name).alias(f"kept_{i}") for i, name in enumerate(keep)]
    rows = docs.select(*kept, F.size(
        F.array_remove(F.split(text, f"[{BREAK}]+"), "")).cast("long").alias("n_words"), F.when(
        hint & text.rlike(TRACE), F.concat(F.lit(" "), F.btrim(F.regexp_replace(ascii_lower(text), f"[{BREAK}]+", " ")), F.lit(" "))
    ).alias("words"))

    def summary(words: Column) -> Column:
        phrases = F.array(*(F.struct(places(words, F.lit(f"(?= {phrase} )")).alias("at"), F.lit(label).alias("label"))
                            for phrase, label in PHRASES.items()))
        return let(phrases, lambda fixed: let(notices(words), lambda found: let(
            F.flatten(F.transform(fixed, lambda x: x["at"])), lambda starts: F.struct(
                F.size(starts).cast("long").alias("n_base"),
                F.array_min(starts).cast("long").alias("first_word"),
                F.array_max(starts).cast("long").alias("last_word"),
                F.transform(F.filter(fixed, lambda x: F.size(x["at"]) > 0), lambda x: x["label"]).alias("base"),
                found.alias("notices")))))

    rows = rows.select("*", F.when(F.col("words").isNotNull(), summary(F.col("words"))).alias("s"))
    base = F.coalesce("s.base", F.array().cast("array<string>"))
    found = F.coalesce(F.transform("s.notices", lambda x: x["label"]), F.array().cast("array<string>"))
    joined = lambda labels: F.array_join(F.sort_array(F.array_distinct(labels)), ",")
    return rows.select(
        *(F.col(f"kept_{i}").alias(name) for i, name in enumerate(keep)), "n_words",
        F.coalesce("s.n_base", F.lit(0).cast("long")).alias("n_base"),
        F.col("s.first_word").alias("first_word"), F.col("s.last_word").alias("last_word"),
        joined(base).alias("base_labels"), joined(F.concat(base, found)).alias("labels"),
        F.coalesce(F.array_max(F.transform("s.notices", lambda x: x["confidence"])), F.lit(0.0)).alias("score"),
        F.col("s.notices").alias("notices"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices of every document."""
    return scan(read_documents(spark, folder), ["doc_id"]).drop("notices")
