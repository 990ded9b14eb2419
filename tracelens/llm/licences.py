"""Recognition of licences by their wording.

Texts are reduced to words, with marks where lines and sentences end, and
searched for known sentences: those of licence texts, and notices that name a
licence, such as "released under the MIT License".  Both may run over the ends
of lines and start anywhere.  Every sentence has an identifier, a notice that of
the licence it names.  Rules alone decide: each is a licence and the ordered
identifiers that state it.  Unknown sentences in between, such as names or
addresses, don't matter.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Identifier and wording of the known sentences, or of the part of them that
#: doesn't vary, whatever names of holders stand before it.
SENTENCES = {
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and '
                 'associated documentation files (the "Software"), to deal in the Software without restriction',
    "mit-condition": "shall be included in all copies or substantial portions of the Software.",
    "mit-warranty": 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED',
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                 "that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice",
    "bsd-advertising": "All advertising materials mentioning features or use of this software must display the following",
    "bsd-names": "may be used to endorse or promote products derived from this software without specific prior "
                 "written permission.",
    "bsd-author": "may not be used to endorse or promote products derived from this software without specific prior "
                  "written permission.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
                 "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "isc-grant-and": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is "
                     "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
                  'hereby granted. THE SOFTWARE IS PROVIDED "AS IS"',
    "apache-text": '"License" shall mean the terms and conditions for use, reproduction, and distribution as defined by '
                   "Sections 1 through 9 of this document.",
    "mpl-1.1-text": '"Covered Code" means the Original Code or Modifications or the combination of the Original Code and '
                    "Modifications",
    "mpl-2-text": '"Covered Software" means Source Code Form to which the initial Contributor has attached the notice in '
                  "Exhibit A",
    "epl-1-text": "Eclipse Public License - v 1.0 THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE "
                  "PUBLIC LICENSE",
    "epl-2-text": "Eclipse Public License - v 2.0 THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE "
                  "PUBLIC LICENSE",
    "cc0-text": 'the person associating CC0 with a Work (the "Affirmer")',
    "cc0-waiver": "has waived all copyright and related or neighboring rights to",
    "unlicense-text": "This is free and unencumbered software released into the public domain.",
    "zlib-text": "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
                 "and to alter it and redistribute it freely",
    "boost-text": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the "
                  "software and accompanying documentation covered by this license",
}
#: First and last sentence of licence texts that hold a notice for others to
#: use.  What lies between them, that notice included, states nothing more.  A
#: text without its last sentence reaches to the end of its terms.
TEXTS = {
    "gpl-1-text": ("By contrast, our General Public License is intended to guarantee your freedom to share and change",
                   "That's all there is to it!"),
    "gpl-2-text": ("By contrast, the GNU General Public License is intended to guarantee your freedom to share and change",
                   "General Public License instead of this License."),
    "gpl-3-text": ("The GNU General Public License is a free, copyleft license for software and other kinds of works.",
                   "General Public License instead of this License."),
    "agpl-3-text": ("The GNU Affero General Public License is a free, copyleft license for software and other kinds of works",
                    "For more information on this, and how to apply and follow the GNU AGPL"),
    "lgpl-2-text": ("This license, the Library General Public License, applies to some specially designated",
                    "That's all there is to it!"),
    "lgpl-2.1-text": ("This license, the Lesser General Public License, applies to some specially designated",
                      "That's all there is to it!"),
    "lgpl-3-text": ("This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3",
                    "permanent authorization for you to choose that version for the Library."),
}
TERMS_END = "END OF TERMS AND CONDITIONS"
#: Licence, and the sentences that state it, in their order.  Of rules that
#: begin at the same sentence the longest holds.  Rules for notices follow below.
RULES = [
    ("MIT", ["mit-grant", "mit-condition", "mit-warranty"]),
    ("MIT-0", ["mit-grant", "mit-warranty"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    *[("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", names]) for names in ("bsd-names", "bsd-author")],
    *[("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", names]) for names in ("bsd-names", "bsd-author")],
    ("ISC", ["isc-grant"]),
    ("ISC", ["isc-grant-and"]),
    ("0BSD", ["0bsd-grant"]),
    ("Apache-2.0", ["apache-text"]),
    ("GPL-1.0-only", ["gpl-1-text"]),
    ("GPL-2.0-only", ["gpl-2-text"]),
    ("GPL-3.0-only", ["gpl-3-text"]),
    ("AGPL-3.0-only", ["agpl-3-text"]),
    ("LGPL-2.0-only", ["lgpl-2-text"]),
    ("LGPL-2.1-only", ["lgpl-2.1-text"]),
    ("LGPL-3.0-only", ["lgpl-3-text"]),
    ("MPL-1.1", ["mpl-1.1-text"]),
    ("MPL-2.0", ["mpl-2-text"]),
    ("EPL-1.0", ["epl-1-text"]),
    ("EPL-2.0", ["epl-2-text"]),
    ("CC0-1.0", ["cc0-text"]),
    ("CC0-1.0", ["cc0-waiver"]),
    ("Unlicense", ["unlicense-text"]),
    ("Zlib", ["zlib-text"]),
    ("BSL-1.0", ["boost-text"]),
    ("all-rights-reserved", ["reserved"]),
]
CC = "(?:cc|creative commons) (?:by|attribution)"
NC, SA, ND = "(?: nc| non(?: )?commercial)", "(?: sa| share(?: )?alike)", "(?: nd| no(?: )?deriv(?:ative)?s?(?: works)?)"
#: Licences that notices name with a version, and how they write the name.
VERSIONED = {
    "LGPL": "(?:gnu )?(?:lesser|library) (?:general public license|gpl)|(?:gnu )?lgpl",
    "AGPL": "(?:gnu )?affero (?:general public license|gpl)|(?:gnu )?agpl",
    "GPL": "(?:gnu )?general public license|(?:gnu )?gpl",
    "Apache": "apache(?: software)?", "MPL": "mozilla public license|mpl", "EPL": "eclipse public license|epl",
    "CC-BY-NC-SA": CC + NC + SA, "CC-BY-NC-ND": CC + NC + ND, "CC-BY-NC": CC + NC, "CC-BY-SA": CC + SA, "CC-BY-ND": CC + ND, "CC-BY": CC,
}
#: The same for licences whose name says all.
NAMED = {
    "CC0-1.0": "(?:creative commons )?(?:cc0|zero)", "MIT-0": "mit 0|mit no attribution", "MIT": "mit|expat",
    "0BSD": "0bsd|(?:bsd )?zero clause(?: bsd)?",
    "BSD-2-Clause": "bsd 2 clause|(?:2|two) clause bsd|simplified bsd|freebsd",
    "BSD-3-Clause": "bsd 3 clause|(?:3|three) clause bsd|(?:new|modified|revised) bsd",
    "BSD-4-Clause": "bsd 4 clause|(?:4|four) clause bsd|original bsd", "BSD": "bsd(?! style)",
    "ISC": "isc", "Unlicense": "unlicense", "Zlib": "zlib", "BSL-1.0": "boost software|bsl 1 0",
}
#: Versions that notices may name, besides none.
VERSIONS = {"GPL": ("1.0", "2.0", "3.0"), "LGPL": ("2.0", "2.1", "3.0"), "AGPL": ("1.0", "3.0"), "Apache": ("1.0", "1.1", "2.0"),
            "MPL": ("1.0", "1.1", "2.0"), "EPL": ("1.0", "2.0"), "CC": ("1.0", "2.0", "2.5", "3.0", "4.0")}
RULES += [(licence, [f"notice {licence}"]) for licence in [*NAMED, *VERSIONED, *[
    f"{name}-{version}{later}" for name in VERSIONED for version in VERSIONS[name.partition("-")[0]]
    for later in (("-only", "-or-later") if "GPL" in name else ("",))]]]

#: Ends of sentences: a stop before white space, a line without words.
END = re.compile(r"(?<=[.!?])\s+|\n[^\w\n]*(?=\n)")
OTHER = re.compile(r"[^a-z0-9+\n\0]+")


def normalised(text: str) -> str:
    """Words of letters and digits in lower case, separated by a space, a line
    break, or a zero where a sentence ends; line breaks enclose the whole."""
    words = OTHER.sub(" ", END.sub("\0", text.lower().replace("licence", "license")))
    for mark in "\n\0":
        words = words.replace(" " + mark, mark).replace(mark + " ", mark)
    return f"\n{words.strip(' ')}\n"


def pattern(words: str) -> str:
    """A regular expression whose spaces fit whatever separates words."""
    return words.replace(" ", r"[\x20\n\0]+")


def wording(sentence: str) -> str:
    return pattern(re.escape(OTHER.sub(" ", sentence.lower()).strip()).replace(r"\ ", " ")) + r"(?![a-z0-9])"


# A number without "version" before it must stand on the line of the name.
NUMBER = r"(\d)(?:\x20(\d)(?![a-z0-9]))?(?![0-9])"
VERSION = (r"(?: license)?(?: as published by the free software foundation)?(?: either)?"
           rf"(?:(?:(?: )?(?:version|v)(?: )?|\x20?){NUMBER})")
LATER = (r"(?: of the license)?(?: as published by the free software foundation)?"
         r"(?:\+| or(?: at your option)?(?: any)? (?:later|newer|higher))")
NAME = pattern(rf"(?:version {NUMBER} of the )?(?:" + "|".join(f"({p})" for p in [*NAMED.values(), *VERSIONED.values()])
               + rf")(?=v?\d|[^a-z0-9])(?:{VERSION})?({LATER})?")
NAMES = re.compile(NAME)
ANY_NAME = re.sub(r"(?<!\\)\((?!\?)", "(?:", NAME)
LISTED = re.compile(pattern(rf"{ANY_NAME}(?:(?: license)?(?: and| or)+(?: the)? {ANY_NAME})*"))
#: What leads to the names in a notice.
LEADS = [f"{verb}(?: to you)? under" for verb in ("licensed", "released", "distributed", "available", "published", "provided",
                                                  "covered", "offered", "shared", "licenses this file")]
LEADS += ["is under", "subject to", "under the terms(?: and conditions)? of", "bound by the terms and conditions of",
          "spdx license identifier"]
LEAD_END = "(?: the terms(?: and conditions)? of)?(?: either)?(?: the| an?| this)? "
NEGATED = ("not", "never", "no longer")
# Every pattern begins with a letter or mark of its own, and its group is empty
# and comes last: so the search can pass over most places at once.
KNOWN = ([(name, wording(s)) for name, s in sorted(SENTENCES.items(), key=lambda item: -len(item[1]))]
         + [(name, wording(first)) for name, (first, _) in TEXTS.items()]
         + [(last, wording(last)) for last in dict.fromkeys([*[last for _, last in TEXTS.values()], TERMS_END])]
         + [("reserved", mark + pattern("all rights reserved") + r"(?=[\n\0])") for mark in (r"\n", r"\0")]
         + [("notice", pattern(lead + LEAD_END)) for lead in LEADS]
         # A line or heading that only says which licence holds.
         + [("label", mark + "(?=license)") for mark in (r"\n", r"\0")])
SEARCH = re.compile("|".join(f"{p}()" for _, p in KNOWN))
LABEL = re.compile(pattern("license ") + LISTED.pattern + pattern("(?: license)?") + r"(?=[\n\0])")


ENDS = {TERMS_END, *[last for _, last in TEXTS.values()]}
STARTING = {first: [(licence, rule) for licence, rule in RULES if rule[0] == first] for first in {rule[0] for _, rule in RULES}}


def named(notice: str) -> Iterator[str]:
    """The licences that a notice names.  One of several versions, named without any, is given without."""
    for found in NAMES.finditer(notice + "\n"):
        before, names, after = found.groups()[:2], found.groups()[2:-3], found.groups()[-3:]
        licence = [*NAMED, *VERSIONED][next(i for i, name in enumerate(names) if name)]
        major, minor = before if before[0] else after[:2]
        if licence in VERSIONED and major:
            licence += f"-{major}.{minor or 0}"
            if "GPL" in licence:
                licence += "-or-later" if after[2] else "-only"
        yield licence


def sentences(text: str) -> list[str]:
    """Identifiers of the known sentences in text order, outside of licence texts'
    own notices."""
    names, words = [], normalised(text)
    for found in SEARCH.finditer(words):
        name, start = KNOWN[found.lastindex - 1][0], found.start()
        if start and words[start].isalnum() and words[start - 1].isalnum():
            continue
        if name not in ("notice", "label"):
            names.append(name)
        elif (listed := (LABEL if name == "label" else LISTED).match(words, found.end())) and not words.endswith(
                NEGATED, max(0, start - 12), max(0, start - 1)):
            names += [f"notice {licence}" for licence in named(listed[0])]
    ends, after = {}, [0] * len(names)      # where each text that begins here ends
    for at in range(len(names) - 1, -1, -1):
        ends[names[at]] = at
        if names[at] in TEXTS:
            after[at] = ends.get(TEXTS[names[at]][1], ends.get(TERMS_END, at))
    kept, at = [], 0
    while at < len(names):
        if names[at] not in ENDS:
            kept.append(names[at])
        at = max(at, after[at]) + 1
    return kept


def licences(text: str) -> tuple[list[str], list[str]]:
    """Licences in code-point order, and the known sentences in text order."""
    names, stated, at = sentences(text), set(), 0
    while at < len(names):
        size, licence = max(((len(rule), licence) for licence, rule in STARTING.get(names[at], [])
                             if names[at:at + len(rule)] == rule), default=(1, None))
        stated |= {licence} - {None}
        at += size
    return sorted(stated), names


def recognise(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, licences, sentences)``, one row per row of ``docs``; both
    lists are empty for a null or empty text and where nothing is known."""

    @F.pandas_udf("licences array<string>, sentences array<string>")
    def scanned(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([licences(t or "") for t in texts], columns=["licences", "sentences"])

    return docs.select(id_col, scanned(F.col(text_col)).alias("_found")).select(id_col, "_found.licences", "_found.sentences")
