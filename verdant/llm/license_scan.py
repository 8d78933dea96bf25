"""Licence scans by sentence rules.

Texts are reduced to lower-case letters, digits and sentence ends, so line
breaks, comment signs and punctuation do not matter.  Known licence sentences
have identifiers; a text thus becomes a short sequence of identifiers, which
is read from left to right against ordered licence rules.  The first rule that
fits the next identifiers names the licence.

A notice names a licence after words like "licensed under", "subject to the
terms of" or "SPDX-License-Identifier:", whatever its subject and ending.  The
version it gives is reported, whether or not it allows later ones.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm.shared import model_udf

_LICENSE = "licen[sc]e"


def _gnu(name: str, short: str, version: str) -> str:
    """A GNU licence with its version after or before the name."""
    name = rf"(?:gnu )?(?:{name}general public {_LICENSE}|{short})"
    by = "(?: as published by the free software foundation)?(?: either)?"
    v = version.replace(".0", "(?: 0)?").replace(".", " ")
    return rf"(?:{name}(?: {short})?(?: {_LICENSE})?{by} (?:version |v ?)?{v}|version {v} of the {name}|gnu {short}v{v}|{short}v{v})"


def _creative_commons() -> dict[str, str]:
    nc, sa = "(?:nc|noncommercial|non commercial) ", "(?:sa|sharealike|share alike) "
    nd = "(?:nd|noderivatives|noderivs|no derivatives) "
    parts = {"NC-SA": nc + sa, "NC-ND": nc + nd, "NC": nc, "SA": sa, "ND": nd, "": ""}
    names = {}
    for part, words in parts.items():
        for version in ("4.0", "3.0", "2.5", "2.0", "1.0"):
            name = "-".join(x for x in ("CC-BY", part, version) if x)
            names[name] = (
                rf"(?:creative commons |cc )(?:attribution|by) {words}(?:(?:international |unported )?(?:public )?{_LICENSE} )?"
                rf"(?:version |v ?)?{version.replace('.', ' ')}"
            )
    return names


# Licences and the normalised wordings of their names; earlier ones come first.
NAMES = {
    "MIT": "(?:mit|expat)",
    "Apache-2.0": rf"(?:apache(?: software)?(?: {_LICENSE})? (?:version |v ?)?2(?: 0)?|asl 2 0)",
    "AGPL-3.0": _gnu("affero ", "agpl", "3.0"),
    "LGPL-3.0": _gnu("lesser ", "lgpl", "3.0"),
    "LGPL-2.1": _gnu("lesser ", "lgpl", "2.1"),
    "LGPL-2.0": _gnu("(?:library|lesser) ", "lgpl", "2.0"),
    "GPL-3.0": _gnu("", "gpl", "3.0"),
    "GPL-2.0": _gnu("", "gpl", "2.0"),
    "MPL-2.0": rf"(?:mozilla public {_LICENSE}|mpl)(?: mpl)? (?:version |v ?)?2(?: 0)?",
    "MPL-1.1": rf"(?:mozilla public {_LICENSE}|mpl)(?: mpl)? (?:version |v ?)?1 1",
    "BSD-3-Clause": "(?:bsd (?:3|three) clause|(?:3|three) clause bsd|(?:new|modified|revised) bsd)",
    "BSD-2-Clause": "(?:bsd (?:2|two) clause|(?:2|two) clause bsd|(?:simplified|freebsd) bsd)",
    "0BSD": "(?:0bsd|bsd zero clause|zero clause bsd)",
    "ISC": "isc",
    "CC0-1.0": "(?:creative commons |cc )?(?:cc0|zero)(?: (?:version |v ?)?1 0)?",
    **_creative_commons(),
    "Unlicense": "unlicense",
    # no version is given
    "AGPL": rf"(?:gnu )?(?:affero general public {_LICENSE}|agpl)",
    "LGPL": rf"(?:gnu )?(?:lesser general public {_LICENSE}|lgpl)",
    "GPL": rf"(?:gnu )?(?:general public {_LICENSE}|gpl)",
    "Apache": "apache",
    "BSD": "bsd(?: style)?",
}
# Identifier and normalised wording of each known sentence of licence texts.
SENTENCES = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit-condition": "the above copyright notice and this permission notice(?: including the next paragraph)? shall be included in all copies",
    "mit-warranty": "the software is provided as is without warranty of any kind",
    "isc-grant": "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided that",
    "0bsd-grant": "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted(?! provided)",
    "isc-warranty": "the software is provided as is and (?:[a-z0-9]+ ){1,12}?disclaims? all warranties",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that",
    "bsd-source": "redistributions of source code must retain the above copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd-names": "(?:neither the names? of|the names? of) (?:[a-z0-9]+ ){1,30}?(?:may|must) (?:not )?be used to endorse or promote products",
    "bsd-adverts": "all advertising materials mentioning features or use of this software must display",
    "bsd-warranty": "this software is provided by (?:[a-z0-9]+ ){1,20}?as is and any express or implied warranties",
    "unlicense-grant": "this is free and unencumbered software released into the public domain",
    "cc0-waiver": "to the extent possible under law (?:[a-z0-9]+ ){1,20}?waived all copyright and related or neighboring rights",
    "gnu-end": "end of terms and conditions",
    "lgpl-3-end": "permanent authorization for you to choose that version for the library",
    "mpl-end": "this source code form is incompatible with secondary licenses as defined by the mozilla public license v 2 0",
    "cc-end": "creative commons (?:may be contacted at creativecommons org|is not a party to this document and has no duty)",
    "reserved": "(?<!not )all rights (?:are )?reserved",
}


def _full(title: str, end: str) -> str:
    """From a licence's title to its last sentence, whatever it mentions between them."""
    return rf"title:{re.escape(title)} (?:(?!title:)\S+ )*?{end} "


# Licence and the identifiers it needs in a row; earlier rules come first.
RULES = [
    *[(name, _full(name, "gnu-end")) for name in ("Apache-2.0", "AGPL-3.0", "LGPL-2.1", "LGPL-2.0", "GPL-3.0", "GPL-2.0")],
    ("LGPL-3.0", _full("LGPL-3.0", "lgpl-3-end")),
    ("MPL-2.0", _full("MPL-2.0", "mpl-end")),
    *[(name, _full(name, "cc-end")) for name in NAMES if name.startswith("CC")],
    ("MIT", "(?:title:MIT )?(?:reserved )?mit-grant mit-condition mit-warranty "),
    ("ISC", "(?:title:ISC )?(?:reserved )?isc-grant isc-warranty "),
    ("0BSD", "(?:title:0BSD )?(?:reserved )?0bsd-grant isc-warranty "),
    ("BSD-4-Clause", r"(?:title:BSD\S* )?(?:reserved )?bsd-grant bsd-source bsd-binary bsd-adverts bsd-names bsd-warranty "),
    ("BSD-3-Clause", r"(?:title:BSD\S* )?(?:reserved )?bsd-grant bsd-source bsd-binary bsd-names bsd-warranty "),
    ("BSD-2-Clause", r"(?:title:BSD\S* )?(?:reserved )?bsd-grant bsd-source bsd-binary bsd-warranty "),
    ("Unlicense", "(?:title:Unlicense )?unlicense-grant "),
    ("CC0-1.0", "cc0-waiver "),
    ("all rights reserved", "reserved "),
    *[(name, rf"(?:title|notice):{re.escape(name)} ") for name in NAMES],
]
_RULES = [(name, re.compile(rule)) for name, rule in RULES]
# Every known sentence holds one of these, so other texts need not be read.
_CUES = ("licen", "reserved", "permission", "redistribut", "waived", "public domain", " under")
_ANY_NAME = "|".join(f"(?P<n{k}>{wording})" for k, wording in enumerate(NAMES.values()))
_NAME = rf"(?:{_ANY_NAME})(?![a-z0-9])"
_UNDER = (
    r"(?:(?<!not )(?:(?:re)?licen[sc](?:ed|ing)|released|(?:re)?distributed?|modify|available|published|provided|offered|covered|shared|used?)"
    r"(?: [a-z0-9]+){0,5}? under|governed by|subject to)"
)
_TERMS = r"(?: either of| both)?(?: the| an?)?(?: (?:terms|conditions)(?: and conditions)? of(?: the)?)?(?: (?:open source|permissive|free|standard))?"
_NOTICE = re.compile(rf"\b(?:{_UNDER}{_TERMS}|spdx {_LICENSE} identifier|(?<=\. ){_LICENSE}(?: \.)?) {_NAME}")
_ALSO = re.compile(rf"(?: {_LICENSE})?(?: and or| or| and)(?: under)?(?: the)? {_NAME}")
_TITLE = re.compile(
    rf"(?<=\. )(?:the )?(?=[^.]*{_LICENSE}|creative|cc0){_NAME}(?: {_LICENSE})?(?: (?:international|universal)(?: public {_LICENSE})?)?"
    r"(?: (?:mit|isc|[0-9]{1,2} [a-z]+ [0-9]{4}|[a-z]+ [0-9]{4}))?(?: http[^.]*)?(?= \.)"
)
_SENTENCE = re.compile("|".join(f"(?P<s{k}>{wording})" for k, wording in enumerate(SENTENCES.values())))
# Words, sentence ends, and lines without any word; the point of "v. 2" ends no sentence.
_PIECE = re.compile(r"[A-Za-z0-9]+|(?<!\bv)(?<!\bV)[.!?]+(?=\s|$)|\n[^\w\n]*(?=\n)")
_FOUND_SQL = "array<struct<license:string,start:bigint,end:bigint>>"
_FOUND = pa.list_(pa.struct([("license", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def _named(match: re.Match, names: list[str]) -> str:
    return names[int(match.lastgroup[1:])]


def known_sentences(text: str) -> list[tuple[str, int, int]]:
    """(identifier, start, end) of every known sentence, in characters.

    Sentences end at their last mark or at a line without words, not at other line breaks.
    A line before the first known words may be unfinished prose, so it is left out.
    """
    low = text.lower()
    if not any(cue in low for cue in _CUES):
        return []
    pieces = list(_PIECE.finditer(text))
    plain = [m[0].lower() if m[0][0].isalnum() else "." for m in pieces]
    at, places = 2, []
    for word in plain:
        places.append(at)
        at += len(word) + 1
    whole, names, found = f". {' '.join(plain)} .", list(NAMES), []
    for m in _SENTENCE.finditer(whole):
        found.append((m.start(), m.end(), _named(m, list(SENTENCES))))
    for m in _TITLE.finditer(whole):
        found.append((m.start(), m.end(), f"title:{_named(m, names)}"))
    for m in _NOTICE.finditer(whole):
        while m:
            found.append((m.start(), m.end(), f"notice:{_named(m, names)}"))
            m = _ALSO.match(whole, m.end())
    out, stops = [], [i for i, word in enumerate(plain) if word == "."]
    for start, end, name in sorted(found):
        first, last = (max(bisect_right(places, x) - 1, 0) for x in (start + (whole[start] == " "), end - 1))
        line = text.rfind("\n", 0, pieces[first].start()) + 1
        before, after = bisect_left(stops, first), bisect_right(stops, last)
        first = stops[before - 1] + 1 if before else 0
        last = (stops[after] if after < len(stops) else len(plain)) - 1
        a = max(line, pieces[first - 1].end() if first else 0)
        b = pieces[last + 1].start() if last + 1 < len(plain) else len(text)
        out.append((name, b - len(text[a:b].lstrip()), a + len(text[a:b].rstrip())))
    return out


def licenses_of(text: str) -> list[dict]:
    """Licences in the order of their sentences; sentences that complete no rule name none."""
    known, out, at = known_sentences(text), [], 0
    names = "".join(f"{k[0]} " for k in known)
    place = 0
    while at < len(known):
        rule, m = next(((r, m) for r, wording in _RULES if (m := wording.match(names, place))), (None, None))
        used = m[0].count(" ") if m else 1
        if rule:
            out.append({"license": rule, "start": known[at][1], "end": known[at + used - 1][2]})
        place += m.end() - m.start() if m else len(known[at][0]) + 1
        at += used
    return out


def _scan(_: None, texts: pa.Array) -> pa.Array:
    return pa.array([licenses_of(t.as_py() or "") for t in texts], _FOUND)


def with_licenses(docs: DataFrame, into: str = "licenses") -> DataFrame:
    """Add the licences stated in every whole text; NULL and empty texts state none."""
    return docs.withColumn(into, model_udf(docs.sparkSession, None, _scan, _FOUND_SQL)(F.col("text").cast("string")))


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: number of licence statements, the licences, and where they stand."""
    found = with_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
    spans = F.transform("licenses", lambda s: F.concat_ws(":", s["license"], s["start"], s["end"]))
    names = F.array_sort(F.array_distinct(F.transform("licenses", lambda s: s["license"])))
    return found.select(
        "doc_id",
        F.size("licenses").cast("long").alias("n_licenses"),
        F.array_join(names, ",").alias("licenses"),
        F.array_join(spans, ",").alias("spans"),
    )
