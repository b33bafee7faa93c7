"""Licences of a text, recognised sentence by sentence.

A text is cut into sentences, without the marks of comments. Each is brought to a normal
form and replaced by the identifiers of what is known in it: the whole sentence, a licence's
wording within it, or the names of licences that it grants. The sequence of identifiers is then matched against
rules in their order: a rule names the identifiers that a licence or notice
consists of. What a rule has matched is taken out of the sequence, so that a
longer licence isn't also reported as the shorter one that it contains.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NOT_LETTERS = "[^a-z0-9]+"

#: Known sentences of licences, by identifier. Their case, punctuation and spacing don't count.
SENTENCES = {
    "mit-name": ["Released under the MIT License", "Licensed under the MIT License",
                 "This project is licensed under the MIT License", "The MIT License (MIT)", "MIT License"],
    "mit-grant": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this "
                  "software and associated documentation files (the \"Software\"), to deal in the Software "
                  "without restriction, including without limitation the rights to use, copy, modify, merge, "
                  "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons "
                  "to whom the Software is furnished to do so, subject to the following conditions"],
    "mit-notice": ["The above copyright notice and this permission notice shall be included in all copies or "
                   "substantial portions of the Software"],
    "apache2-name": ["Licensed under the Apache License, Version 2.0",
                     "Licensed under the Apache License, Version 2.0 (the \"License\")"],
    "apache2-terms": ["you may not use this file except in compliance with the License"],
    "bsd-grant": ["Redistribution and use in source and binary forms, with or without modification, are "
                  "permitted provided that the following conditions are met"],
    "bsd-names": ["Neither the name of the copyright holder nor the names of its contributors may be used to "
                  "endorse or promote products derived from this software without specific prior written permission"],
    "gpl3-name": ["This work is licensed under the GNU General Public License, version 3",
                  "Licensed under the GNU General Public License, version 3"],
    "gpl3-grant": ["you can redistribute it and/or modify it under the terms of the GNU General Public License "
                   "as published by the Free Software Foundation, either version 3 of the License, or (at your "
                   "option) any later version"],
    "cc-by4-name": ["Licensed under CC BY 4.0",
                    "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-sa4-name": ["Licensed under CC BY-SA 4.0", "This work is licensed under a Creative Commons "
                       "Attribution-ShareAlike 4.0 International License"],
    "cc-by-nc4-name": ["Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons "
                       "Attribution-NonCommercial 4.0 International License"],
    "isc-name": ["ISC License", "The ISC License"],
    "bsd2-name": ["BSD 2-Clause License", "The 2-Clause BSD License"],
    "bsd3-name": ["BSD 3-Clause License", "The 3-Clause BSD License"],
    "reserved": ["All rights reserved"],
}


def normal_form(sentence: str) -> str:
    """Lower case, with one space for all that isn't a letter or digit."""
    return re.sub(_NOT_LETTERS, " ", sentence.lower()).strip()


_GPL = r"(?<!lesser )(?<!library )(?<!affero )general public licen[sc]e"
_LGPL = r"(?:lesser|library) general public licen[sc]e"
_AGPL = r"affero general public licen[sc]e"
_VERSION = r"(?: [al]?gpl)?(?: as published by the free software foundation)?(?: either)? (?:version |v ?)?"

#: Names of licences in normal form, as regular expressions, by identifier. They count where a
#: sentence puts something under them, and in SPDX lines.
NAMES = {
    "mit-name": r"(?:mit|expat)(?: x11| expat)?(?: licen[sc]e| or| and|$)",
    "apache2-name": r"apache(?: software)?(?: licen[sc]e)? (?:version |v ?)?2(?: 0)?",
    "bsd3-name": r"(?:(?:3|three) clause|new|modified|revised) bsd|bsd (?:3|three) clause",
    "bsd2-name": r"(?:(?:2|two) clause|simplified) bsd|bsd (?:2|two) clause",
    "isc-name": r"isc(?: licen[sc]e| or| and|$)",
    "mpl2-name": r"(?:mozilla public licen[sc]e|mpl)(?: mpl)? (?:version |v ?)?2(?: 0)?",
    "gpl2-name": rf"(?:{_GPL}{_VERSION}|gpl ?(?:version |v ?)?)2(?: 0)?",
    "gpl3-name": rf"(?:{_GPL}{_VERSION}|gpl ?(?:version |v ?)?)3(?: 0)?",
    "lgpl2-name": rf"(?:{_LGPL}{_VERSION}|lgpl ?(?:version |v ?)?)2(?: 0)?(?! 1)",
    "lgpl21-name": rf"(?:{_LGPL}{_VERSION}|lgpl ?(?:version |v ?)?)2 1",
    "lgpl3-name": rf"(?:{_LGPL}{_VERSION}|lgpl ?(?:version |v ?)?)3(?: 0)?",
    "agpl3-name": rf"(?:{_AGPL}{_VERSION}|agpl ?(?:version |v ?)?)3(?: 0)?",
    "cc-by4-name": r"(?:cc by|creative commons attribution) 4 0",
    "cc-by-sa4-name": r"(?:cc by sa|creative commons attribution sharealike) 4 0",
    "cc-by-nc4-name": r"(?:cc by nc|creative commons attribution noncommercial) 4 0",
    "cc0-name": r"(?:cc0|creative commons zero)(?: 1 0)?",
    "unlicense-name": r"unlicense",
}
#: Sentences that put something under a licence, up to its name. Other names may come before it.
_GRANTS = (
    r"(?:spdx license identifier|(?<!not )\b(?:licen[sc]ed|released|distributed?|redistributed?|available|provided|"
    r"published|offered|covered|subject|modify)(?: [a-z0-9]+){0,4}? (?:under|to)) "
    r"(?:(?:an?|the|its|either|both|terms|conditions|and|or|of|with|later|only|any|version|licen[sc]e|public|general|"
    r"gnu|lesser|library|affero|mozilla|software|creative|commons|attribution|sharealike|noncommercial|international|"
    r"mit|expat|x11|apache|bsd|clause|new|modified|revised|simplified|isc|[al]?gpl|mpl|cc0?|by|sa|nc|unlicense|"
    r"v?[0-9]+) ){0,30}?")

#: Wording of licences that is known wherever it stands in a sentence, like ``NAMES``.
WORDING = {
    "mit-grant": normal_form(SENTENCES["mit-grant"][0]),
    "mit-notice": normal_form(SENTENCES["mit-notice"][0]),
    "bsd-grant": normal_form(SENTENCES["bsd-grant"][0]),
    "bsd-names": r"(?:neither the names? of|the names? of) .{1,200} may (?:not )?be used to endorse or promote products "
                 r"derived from this software without specific prior written permission",
    "isc-grant": r"permission to use copy modify and or distribute this software for any purpose with or without fee "
                 r"is hereby granted|permission to use copy modify and distribute this software for any purpose with "
                 r"or without fee is hereby granted",
    "mpl2-grant": r"subject to the terms of the mozilla public licen[sc]e v(?:ersion)? ?2 0",
    "cc0-grant": r"to the extent possible under law .{1,200} waived all copyright and related or neighboring rights",
    "unlicense-grant": r"this is free and unencumbered software released into the public domain",
}


class LicenseRule(NamedTuple):
    """``sentences`` in this order, with no other known sentence between them, are ``license``."""

    license: str
    use: str
    sentences: tuple[str, ...]


#: In the order in which they are tried: a licence before those that are part of it.
RULES = [
    LicenseRule("MIT", "permissive", ("mit-name", "mit-grant", "mit-notice")),
    LicenseRule("MIT", "permissive", ("mit-grant", "mit-notice")),
    LicenseRule("MIT", "permissive", ("mit-name",)),
    LicenseRule("Apache-2.0", "permissive", ("apache2-name", "apache2-terms")),
    LicenseRule("Apache-2.0", "permissive", ("apache2-name",)),
    LicenseRule("BSD-3-Clause", "permissive", ("bsd-grant", "bsd-names")),
    LicenseRule("BSD-3-Clause", "permissive", ("bsd3-name",)),
    LicenseRule("BSD-2-Clause", "permissive", ("bsd-grant",)),
    LicenseRule("BSD-2-Clause", "permissive", ("bsd2-name",)),
    LicenseRule("MIT", "permissive", ("mit-grant",)),
    LicenseRule("MIT", "permissive", ("mit-notice",)),
    LicenseRule("ISC", "permissive", ("isc-grant",)),
    LicenseRule("ISC", "permissive", ("isc-name",)),
    LicenseRule("CC0-1.0", "permissive", ("cc0-grant",)),
    LicenseRule("CC0-1.0", "permissive", ("cc0-name",)),
    LicenseRule("Unlicense", "permissive", ("unlicense-grant",)),
    LicenseRule("Unlicense", "permissive", ("unlicense-name",)),
    LicenseRule("CC-BY-4.0", "permissive", ("cc-by4-name",)),
    LicenseRule("GPL-3.0", "share-alike", ("gpl3-grant",)),
    LicenseRule("GPL-3.0", "share-alike", ("gpl3-name",)),
    LicenseRule("GPL-2.0", "share-alike", ("gpl2-name",)),
    LicenseRule("LGPL-2.0", "share-alike", ("lgpl2-name",)),
    LicenseRule("LGPL-2.1", "share-alike", ("lgpl21-name",)),
    LicenseRule("LGPL-3.0", "share-alike", ("lgpl3-name",)),
    LicenseRule("AGPL-3.0", "share-alike", ("agpl3-name",)),
    LicenseRule("MPL-2.0", "share-alike", ("mpl2-grant",)),
    LicenseRule("MPL-2.0", "share-alike", ("mpl2-name",)),
    LicenseRule("CC-BY-SA-4.0", "share-alike", ("cc-by-sa4-name",)),
    LicenseRule("CC-BY-NC-4.0", "restricted", ("cc-by-nc4-name",)),
    LicenseRule("all-rights-reserved", "restricted", ("reserved",)),
]

#: Kinds of use, the most limited first.
USES = ["restricted", "share-alike", "permissive"]

#: Marks of comments and lists at the start of a line.
_LINE_MARKS = r"(?md)^(?:[\p{Punct}\p{Blank}\r]++|(?:rem|dnl)\b)+"
#: Only sentences with one of these are searched for names and wording.
_HINTS = "licen[sc]e|permission|permitted|copyright|public domain|under"


def _known(sentences: dict[str, list[str]]) -> Column:
    entries = [(normal_form(t), name) for name, texts in sentences.items() for t in texts]
    return F.create_map(*[F.lit(x) for entry in dict(entries).items() for x in entry])


def _within(sentence: Column) -> Column:
    """Identifiers of the names and the wording in a sentence in normal form, in its order."""
    patterns = [(name, rf"{_GRANTS}(?:{p})\b") for name, p in NAMES.items()]
    patterns += [(name, p) for name, p in WORDING.items()]
    places = F.array(*[F.struct(F.regexp_instr(sentence, F.lit(p)).alias("at"), F.lit(name).alias("name"))
                       for name, p in patterns])
    return F.transform(F.array_sort(F.filter(places, lambda x: x["at"] > 0)), lambda x: x["name"])


def with_licenses(docs: DataFrame, text: str = "text", rules: list[LicenseRule] = RULES,
                  sentences: dict[str, list[str]] = SENTENCES) -> DataFrame:
    """Add the licences that each whole text names.

    ``license_sentences``: identifiers of the known sentences, wording and names, in the text's order;
    ``licenses``: what the rules make of them, each once, in the rules' order;
    ``license_use``: the most limited use among them, null without a licence. Both
    arrays are empty for a null or empty text. Rows and other columns stay;
    columns named like the added ones are replaced.
    """
    known = _known(sentences)
    none = F.array().cast("array<string>")
    # A sentence ends at its mark or at an empty line, and an SPDX line is one. Those that aren't known
    # as a whole are also looked at line by line, since headings and notices often lack a mark.
    lines = F.regexp_replace(F.lower(F.coalesce(F.col(text), F.lit(""))), _LINE_MARKS, "")
    lines = F.regexp_replace(lines, r"spdx-license-identifier:[ \t]*([^\n]*)", "\n\nspdx license identifier $1\n\n")
    whole = F.split(lines, r"(?<=[.!?;:])(?<!\bv\.)\s++(?!either version )|\n\s*\n")

    def normal(sentence: Column) -> Column:
        return F.trim(F.regexp_replace(sentence, _NOT_LETTERS, " "))

    def identifiers(sentence: Column) -> Column:
        of_all = F.try_element_at(known, normal(sentence))
        by_line = F.when(F.contains(sentence, F.lit("\n")), F.array_compact(F.transform(
            F.split(sentence, "\n"), lambda x: F.try_element_at(known, normal(x))))).otherwise(none)
        within = F.when(sentence.rlike(_HINTS), _within(normal(sentence))).otherwise(none)
        return F.when(of_all.isNotNull(), F.array(of_all)).otherwise(
            F.concat(by_line, F.array_except(within, by_line)))

    found = F.array_compact(F.flatten(F.transform(whole, identifiers)))
    tried = F.array(*[F.struct(F.lit(r.license).alias("license"), F.lit(r.use).alias("use"),
                               F.lit("".join(f"<{s}>" for s in r.sentences)).alias("sentences"))
                      for r in rules])

    def match(state: Column, rule: Column) -> Column:
        return F.when(F.contains(state["rest"], rule["sentences"]), F.struct(
            F.replace(state["rest"], rule["sentences"], F.lit("|")).alias("rest"),
            F.array_append(state["licenses"], rule["license"]).alias("licenses"),
            F.array_append(state["uses"], rule["use"]).alias("uses"))).otherwise(state)

    start = F.struct(F.concat_ws("", F.transform("license_sentences", lambda s: F.concat(
        F.lit("<"), s, F.lit(">")))).alias("rest"), none.alias("licenses"), none.alias("uses"))
    matched = F.when(F.size("license_sentences") > 0, F.aggregate(tried, start, match))
    state = "_license_state"
    return (docs.withColumn("license_sentences", found).withColumn(state, matched)
            .withColumns({
                "licenses": F.coalesce(F.array_distinct(F.col(state)["licenses"]), none),
                "license_use": F.coalesce(*[F.when(F.array_contains(F.col(state)["uses"], u), u)
                                            for u in USES])})
            .drop(state))
