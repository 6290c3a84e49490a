"""License notices in texts, found by ordered signature rules.

Each rule has a pattern, a rank and two lists of words, signs and keywords; whatever the pattern
matches holds at least one of each. A text is first tested for the signs of all rules; then only
patterns are run of which it holds a sign and a keyword. White space and comment marks at the start
of a line count as one space. Of overlapping detections, one inside another
goes, and otherwise the one of better rank stays. Everything is built-in column expressions.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluice.llm.expressions import bound

#: Phrases that always count, as consecutive words, with their labels.
PHRASES = {
    "mit": ("mit", "license"),
    "apache": ("apache", "license"),
    "gpl": ("general", "public", "license"),
}

#: Licenses by label: keyword, pattern of the name as written in notices, identifier as in tags.
#: Patterns see lower-cased text; the more specific license stands before the more general one.
NAMES = {
    "agpl-3.0": (("affero",), r"(?:gnu )?affero general public license,?(?: \(?agpl\)?)?,? (?:version |v)?3(?:\.0)?", r"agpl-3\.0(?:-only|-or-later|\+)?"),
    "agpl": (("affero",), r"(?:gnu )?affero general public license", r"agpl(?:-1\.0)?"),
    "lgpl-3.0": (("lesser",), r"(?:gnu )?lesser general public license,? (?:version |v)?3(?:\.0)?", r"lgpl-3\.0(?:-only|-or-later|\+)?"),
    "lgpl-2.1": (("lesser",), r"(?:gnu )?lesser general public license,? (?:version |v)?2\.1", r"lgpl-2\.1(?:-only|-or-later|\+)?"),
    "lgpl": (("general public",), r"(?:gnu )?(?:lesser|library) general public license", r"lgpl(?:-2\.0)?"),
    "gpl-3.0": (("general public",), r"(?:gnu )?general public license,?(?: \(?gpl\)?)?,? (?:version |v)?3(?:\.0)?", r"gpl-3\.0(?:-only|-or-later|\+)?"),
    "gpl-2.0": (("general public",), r"(?:gnu )?general public license,?(?: \(?gpl\)?)?,? (?:version |v)?2(?:\.0)?", r"gpl-2\.0(?:-only|-or-later|\+)?"),
    "gpl": (("general public",), r"(?:gnu )?general public license", r"gpl(?:-1\.0)?"),
    "gfdl": (("documentation",), r"(?:gnu )?free documentation license", r"gfdl-1\.[123](?:-only|-or-later)?"),
    "apache-2.0": (("apache",), r"apache(?: software)? license,? (?:version |v)?2(?:\.0)?", r"apache-2\.0"),
    "apache-1.1": (("apache",), r"apache(?: software)? license,? (?:version |v)?1\.1", r"apache-1\.1"),
    "apache": (("apache",), r"apache(?: software)? license", r"apache-1\.0"),
    "mit-0": (("no attribution",), r"mit[- ]no attribution(?: license)?", r"mit-0"),
    "mit": (("mit", "expat"), r"(?:mit|expat)(?:/x11)? license", r"mit"),
    "x11": (("x11",), r"x11 license", r"x11"),
    "bsd-4-clause": (("bsd",), r"(?:4-clause|original) bsd license", r"bsd-4-clause"),
    "bsd-3-clause": (("bsd",), r"(?:3-clause|new|modified|revised) bsd license", r"bsd-3-clause(?:-clear)?"),
    "bsd-2-clause": (("2-clause", "simplified", "freebsd"), r"(?:2-clause|simplified|freebsd) (?:bsd )?license", r"bsd-2-clause(?:-patent)?"),
    "bsd-0-clause": (("bsd",), r"(?:zero-clause|0-clause|free public) bsd license", r"0bsd"),
    "bsd": (("bsd",), r"bsd(?:-style)? license", r"bsd-1-clause"),
    "isc": (("isc",), r"isc license", r"isc"),
    "zlib": (("zlib",), r"zlib(?:/libpng)? license", r"zlib"),
    "libpng": (("libpng",), r"libpng license", r"libpng-2\.0"),
    "boost": (("boost",), r"boost software license", r"bsl-1\.0"),
    "mpl-2.0": (("mozilla",), r"mozilla public license,? (?:version |v)?2(?:\.0)?", r"mpl-2\.0"),
    "mpl-1.1": (("mozilla",), r"mozilla public license,? (?:version |v)?1\.1", r"mpl-1\.1"),
    "mpl": (("mozilla",), r"mozilla public license", r"mpl-1\.0"),
    "epl-2.0": (("eclipse",), r"eclipse public license,? (?:version |v|- v ?)?2(?:\.0)?", r"epl-2\.0"),
    "epl-1.0": (("eclipse",), r"eclipse public license(?:,? (?:version |v|- v ?)?1(?:\.0)?)?", r"epl-1\.0"),
    "cddl": (("development and distribution",), r"common development and distribution license", r"cddl-1\.[01]"),
    "eupl": (("european union public",), r"european union public licen[cs]e", r"eupl-1\.[012]"),
    "cecill": (("cecill",), r"cecill(?:-[bc])? (?:free software )?license", r"cecill(?:-[bc]|-[12]\.[01])?"),
    "artistic-2.0": (("artistic",), r"artistic license,? (?:version |v)?2(?:\.0)?", r"artistic-2\.0"),
    "artistic": (("artistic",), r"(?:clarified )?artistic license", r"artistic-1\.0(?:-perl)?"),
    "python": (("python", "psf"), r"(?:psf|python(?: software foundation)?) license", r"(?:psf|python)-2\.0"),
    "php": (("php",), r"php license", r"php-3\.0[1]?"),
    "ruby": (("ruby",), r"ruby license", r"ruby"),
    "perl": (("same terms as perl",), r"same terms as perl(?: itself)?", r"perl"),
    "unlicense": (("unlicen",), r"(?:the )?unlicense", r"unlicense"),
    "wtfpl": (("what the",), r"do what the f\S{1,5} you want to public license", r"wtfpl"),
    "ofl": (("open font",), r"(?:sil )?open font license", r"ofl-1\.[01]"),
    "odbl": (("open database",), r"open database license", r"odbl-1\.0"),
    "odc-by": (("open data commons",), r"open data commons attribution license", r"odc-by-1\.0"),
    "pddl": (("public domain dedication",), r"public domain dedication and license", r"pddl-1\.0"),
    "bsl": (("business source",), r"business source license", r"busl-1\.1"),
    "sspl": (("server side",), r"server side public license", r"sspl-1\.0"),
    "elastic": (("elastic",), r"elastic license", r"elastic-2\.0"),
    "ms-pl": (("microsoft",), r"microsoft public license", r"ms-pl"),
    "ms-rl": (("microsoft",), r"microsoft reciprocal license", r"ms-rl"),
    "upl": (("universal permissive",), r"universal permissive license", r"upl-1\.0"),
    "afl": (("academic free",), r"academic free license", r"afl-[123]\.[012]"),
    "osl": (("open software",), r"open software license", r"osl-[123]\.[01]"),
    "cpl": (("common public",), r"common public license", r"cpl-1\.0"),
    "ncsa": (("ncsa",), r"(?:university of illinois/)?ncsa open source license", r"ncsa"),
    "postgresql": (("postgresql",), r"postgresql licen[cs]e", r"postgresql"),
    "vim": (("vim",), r"vim license", r"vim"),
    "openssl": (("openssl",), r"openssl license", r"openssl"),
    "cc0-1.0": (("cc0",), r"(?:creative commons )?cc0(?: 1\.0)?(?: universal)?", r"cc0-1\.0"),
    "cc-by-nc-nd": (("cc by", "cc-by"), r"cc[- ]by[- ]nc[- ]nd(?:[- ][1234]\.[05])?", r"cc-by-nc-nd-[1234]\.[05]"),
    "cc-by-nc-sa": (("cc by", "cc-by"), r"cc[- ]by[- ]nc[- ]sa(?:[- ][1234]\.[05])?", r"cc-by-nc-sa-[1234]\.[05]"),
    "cc-by-nc": (("cc by", "cc-by"), r"cc[- ]by[- ]nc(?:[- ][1234]\.[05])?", r"cc-by-nc-[1234]\.[05]"),
    "cc-by-nd": (("cc by", "cc-by"), r"cc[- ]by[- ]nd(?:[- ][1234]\.[05])?", r"cc-by-nd-[1234]\.[05]"),
    "cc-by-sa": (("cc by", "cc-by"), r"cc[- ]by[- ]sa(?:[- ][1234]\.[05])?", r"cc-by-sa-[1234]\.[05]"),
    "cc-by": (("cc by", "cc-by"), r"cc[- ]by(?:[- ][1234]\.[05])?", r"cc-by-[1234]\.[05]"),
    "creative-commons": (("creative commons",), r"creative commons(?: attribution)?(?:-\w+)* license", r"cc-pddc"),
}

#: Licenses whose names are signs themselves, as they can do without the word license.
SPEAKING = {"mit-0", "perl", "cc0-1.0", "cc-by-nc-nd", "cc-by-nc-sa", "cc-by-nc", "cc-by-nd", "cc-by-sa", "cc-by"}

VERSION = r"(?:,? ?-?(?:version |v\.? ?)?)"
#: Short names by label: keywords and pattern. They count only beside a word such as license.
SHORT = {
    "agpl-3.0": (("agpl",), rf"(?:gnu )?agpl{VERSION}3(?:\.0)?"),
    "agpl": (("agpl",), r"(?:gnu )?agpl"),
    "lgpl-3.0": (("lgpl",), rf"(?:gnu )?lgpl{VERSION}3(?:\.0)?"),
    "lgpl-2.1": (("lgpl",), rf"(?:gnu )?lgpl{VERSION}2\.1"),
    "lgpl": (("lgpl",), r"(?:gnu )?lgpl"),
    "gpl-3.0": (("gpl",), rf"(?:gnu )?gpl{VERSION}3(?:\.0)?"),
    "gpl-2.0": (("gpl",), rf"(?:gnu )?gpl{VERSION}2(?:\.0)?"),
    "gpl": (("gpl",), r"(?:gnu )?gpl"),
    "gfdl": (("fdl",), r"(?:gnu |g)fdl"),
    "apache-2.0": (("apache", "asl"), rf"(?:apache|asl){VERSION}2(?:\.0)?"),
    "apache-1.1": (("apache",), rf"apache{VERSION}1\.1"),
    "apache": (("apache",), r"apache"),
    "mit-0": (("mit-0",), r"mit-0"),
    "mit": (("mit", "expat"), r"(?:mit|expat)(?:/x11)?"),
    "x11": (("x11",), r"x11"),
    "bsd-4-clause": (("bsd",), r"(?:bsd[- ](?:4|four)[- ]clause|(?:4|four)[- ]clause bsd)"),
    "bsd-3-clause": (("bsd",), r"(?:bsd[- ](?:3|three)[- ]clause|(?:3|three)[- ]clause bsd|(?:new|modified|revised) bsd)"),
    "bsd-2-clause": (("bsd",), r"(?:bsd[- ](?:2|two)[- ]clause|(?:2|two)[- ]clause bsd|simplified bsd)"),
    "bsd-0-clause": (("bsd",), r"(?:0bsd|bsd[- ](?:0|zero)[- ]clause)"),
    "bsd": (("bsd",), r"bsd"),
    "isc": (("isc",), r"isc"),
    "zlib": (("zlib",), r"zlib(?:/libpng)?"),
    "boost": (("boost", "bsl-1.0"), r"(?:boost(?: 1\.0)?|bsl-1\.0)"),
    "mpl-2.0": (("mpl",), rf"mpl{VERSION}2(?:\.0)?"),
    "mpl-1.1": (("mpl",), rf"mpl{VERSION}1\.1"),
    "mpl": (("mpl",), r"mpl"),
    "epl-2.0": (("epl",), rf"epl{VERSION}2(?:\.0)?"),
    "epl-1.0": (("epl",), rf"epl(?:{VERSION}1(?:\.0)?)?"),
    "cddl": (("cddl",), rf"cddl(?:{VERSION}1\.[01])?"),
    "eupl": (("eupl",), rf"eupl(?:{VERSION}1\.[012])?"),
    "cecill": (("cecill",), r"cecill(?:-[bc])?"),
    "artistic-2.0": (("artistic",), rf"artistic{VERSION}2(?:\.0)?"),
    "python": (("psf",), r"psf"),
    "wtfpl": (("wtfpl",), r"wtfpl"),
    "ofl": (("ofl",), rf"(?:sil )?ofl(?:{VERSION}1\.[01])?"),
    "odbl": (("odbl",), r"odbl"),
    "bsl": (("busl",), r"busl(?:-1\.1)?"),
    "sspl": (("sspl",), r"sspl(?:v1)?"),
    "ms-pl": (("ms-pl",), r"ms-pl"),
    "ms-rl": (("ms-rl",), r"ms-rl"),
    "afl": (("afl",), rf"afl(?:{VERSION}[123]\.[012])?"),
    "osl": (("osl",), rf"osl(?:{VERSION}[123]\.[01])?"),
    "ncsa": (("ncsa",), r"ncsa"),
    "cc0-1.0": (("cc0", "cc zero"), r"cc(?:0| zero)"),
}

#: Typical sentences of notices and license texts: label, words that all matches hold, pattern (none: the words).
SENTENCES = (
    ("agpl-3.0", "affero general public license as published by", r"affero general public license as published by the free software foundation[,;:]? (?:either )?version 3"),
    ("agpl-3.0", "of the gnu affero general public license", r"version 3(?:\.0)? of the gnu affero general public license"),
    ("lgpl-3.0", "lesser general public license as published by", r"lesser general public license as published by the free software foundation[,;:]? (?:either )?version 3"),
    ("lgpl-2.1", "lesser general public license as published by", r"lesser general public license as published by the free software foundation[,;:]? (?:either )?version 2\.1"),
    ("lgpl-3.0", "of the gnu lesser general public license", r"version 3(?:\.0)? of the gnu lesser general public license"),
    ("lgpl-2.1", "of the gnu lesser general public license", r"version 2\.1 of the gnu lesser general public license"),
    ("lgpl", "this library is free software", r"this library is free software[;:,] you can redistribute it and/or modify it"),
    ("gpl-3.0", "gnu general public license as published by", r"gnu general public license as published by the free software foundation[,;:]? (?:either )?version 3"),
    ("gpl-2.0", "gnu general public license as published by", r"gnu general public license as published by the free software foundation[,;:]? (?:either )?version 2"),
    ("gpl-3.0", "of the gnu general public license", r"version 3(?:\.0)? of the gnu general public license"),
    ("gpl-2.0", "of the gnu general public license", r"version 2(?:\.0)? of the gnu general public license"),
    ("gfdl", "modify this document under the terms of the gnu free documentation", ""),
    ("apache-2.0", "of the apache", r"version 2(?:\.0)? of the apache(?: software)? license"),
    ("apache-2.0", "agreed to in writing, software distributed under the license", r"unless required by applicable law or agreed to in writing, software distributed under the license"),
    ("apache-1.1", "includes software developed by the apache software foundation", ""),
    ("boost", "free of charge, to any person or organization obtaining", r"permission is hereby granted, free of charge, to any person or organization obtaining"),
    ("ncsa", "to deal with the software without restriction", ""),
    ("mit", "permission is hereby granted, free of charge", r"permission is hereby granted, free of charge(?!,? to any person or organization)"),
    ("x11", "shall not be used in advertising or otherwise to promote the sale", ""),
    ("bsd-4-clause", "all advertising materials mentioning features or use of this software", ""),
    ("bsd-3-clause", "be used to endorse or promote products derived from this software", ""),
    ("bsd", "redistribution and use in source and binary forms", ""),
    ("isc", "distribute this software for any purpose with or without fee", r"permission to use, copy, modify,? and(?:/or)? distribute this software for any purpose with or without fee"),
    ("zlib", "this software is provided 'as-is', without any express or implied warranty", ""),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public", ""),
    ("mpl-2.0", "of the mozilla public license", r"version 2(?:\.0)? of the mozilla public license"),
    ("epl-2.0", "of the eclipse public license", r"version 2(?:\.0)? of the eclipse public license"),
    ("unlicense", "this is free and unencumbered software released into the public domain", ""),
    ("wtfpl", "you just do what the f", r"you just do what the f\S{1,5} you want to"),
    ("postgresql", "without fee, and without a written agreement is hereby granted", ""),
    ("python", "psf is making python", r"psf is making python(?: [0-9.]+)? available to licensee"),
    ("openssl", "includes software developed by the openssl project", ""),
    ("cc0-1.0", "has waived all copyright and related or neighboring rights", ""),
    ("cc-by-nc-nd", "creative commons attribution", r"creative commons attribution[- ]non-?commercial[- ]no-?deriv(?:ative)?s"),
    ("cc-by-nc-sa", "creative commons attribution", r"creative commons attribution[- ]non-?commercial[- ]share[- ]?alike"),
    ("cc-by-nc", "creative commons attribution", r"creative commons attribution[- ]non-?commercial"),
    ("cc-by-nd", "creative commons attribution", r"creative commons attribution[- ]no-?deriv(?:ative)?s"),
    ("cc-by-sa", "creative commons attribution", r"creative commons attribution[- ]share[- ]?alike"),
    ("cc-by", "creative commons attribution", r"creative commons attribution(?: [1234]\.[05])?(?: international)?"),
)

#: Addresses of license texts, by label.
ADDRESSES = {
    "apache-2.0": r"apache\.org/licenses/license-2\.0",
    "gpl": r"gnu\.org/(?:licenses/(?:old-licenses/)?gpl|copyleft/gpl)",
    "lgpl": r"gnu\.org/(?:licenses/(?:old-licenses/)?lgpl|copyleft/lesser)",
    "agpl": r"gnu\.org/licenses/agpl",
    "mit": r"opensource\.org/licenses?/mit",
    "mpl-2.0": r"mozilla\.org/(?:en-us/)?mpl/2\.0",
    "epl-2.0": r"eclipse\.org/legal/epl-2\.0",
    "boost": r"boost\.org/license_1_0",
    "unlicense": r"unlicense\.org",
    "ofl": r"scripts\.sil\.org/ofl",
    "cc0-1.0": r"creativecommons\.org/publicdomain/zero",
    "cc-by-nc-nd": r"creativecommons\.org/licenses/by-nc-nd",
    "cc-by-nc-sa": r"creativecommons\.org/licenses/by-nc-sa",
    "cc-by-nc": r"creativecommons\.org/licenses/by-nc/",
    "cc-by-nd": r"creativecommons\.org/licenses/by-nd",
    "cc-by-sa": r"creativecommons\.org/licenses/by-sa",
    "cc-by": r"creativecommons\.org/licenses/by/",
}

#: What a license is granted by: each of these before the word under.
GRANTS = ("licensed", "licenced", "released", "distributed", "published", "available", "provided", "offered")
UNDER = rf"(?:is |are )?(?:dual[- ])?(?:{'|'.join(GRANTS)}) under (?:the |an? )?(?:terms (?:and conditions )?of )?(?:the |an? )?{{name}}(?!\w)"
LICENSE = ("licen",)

#: Words are runs of ASCII letters and digits and of anything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]++"
#: White space, with marks of comments that begin a line.
GAP = r"\s+(?:(?:[*#;]+|//+)\s+)*"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    label: str
    signs: tuple[str, ...]
    keywords: tuple[str, ...]
    pattern: str
    certainty: float


def rules() -> list[Rule]:
    """All rules, best rank first."""
    names = {k: (words, name.replace("license", "licen[sc]e")) for k, (words, name, _) in NAMES.items()}
    found = [Rule(k, LICENSE, ("spdx",), rf"spdx-license-identifier: *{tag}(?![\w.+-])", 1.0) for k, (_, _, tag) in NAMES.items()]
    for label, pattern in ADDRESSES.items():
        host = (pattern.split("/")[0].replace("\\", ""),)
        found.append(Rule(label, host, host, pattern, 0.9))
    found += [Rule(k, (words,), (words,), pattern or re.escape(words).replace("\\ ", " "), 0.9) for k, words, pattern in SENTENCES]
    grants = tuple(f"{x} under" for x in GRANTS)
    for known in (names, SHORT):
        found += [Rule(k, grants, words, UNDER.format(name=f"(?:{name})"), 0.95) for k, (words, name) in known.items()]
    found += [Rule(k, words if k in SPEAKING else LICENSE, words, rf"\b(?:{name})\b", 0.7) for k, (words, name) in names.items()]
    found += [Rule(k, LICENSE, words, rf"\b(?:{name})[- ]licen[sc]ed?\b", 0.7) for k, (words, name) in SHORT.items()]
    found += [Rule(k, LICENSE, words, rf"\blicen[sc]e ?[:=] ?(?:the )?(?:{name})(?!\w)", 0.7) for k, (words, name) in SHORT.items()]
    return found


def any_sign() -> str:
    """Pattern for the signs of all rules in texts as they are, grouped by first letter so that few are tried at a place."""
    signs = {sign for rule in rules() for sign in rule.signs}
    least = sorted(x for x in signs if not any(y in x for y in signs - {x}))
    groups = groupby(least, key=lambda x: x[0])
    written = lambda x: re.escape(x[1:]).replace("\\ ", GAP)
    return f"(?i)(?:{'|'.join(f'{first}(?:{"|".join(map(written, group))})' for first, group in groups)})"


def _detections(text: Column, rule: Column) -> Column:
    """Every match of one rule: array of struct<begin, end, rank, label, certainty>.

    Places follow from the lengths of the matches and of what lies between them.
    """
    matches = F.regexp_extract_all(text, rule["pattern"], F.lit(0))
    between = F.split(text, rule["pattern"], -1)
    empty = F.array().cast("array<struct<begin: int, end: int, rank: int, label: string, certainty: double>>")

    def after(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["between"])
        end = begin + F.length(pair["match"])
        one = F.struct(begin.alias("begin"), end.alias("end"), rule["rank"].alias("rank"), rule["label"].alias("label"), rule["certainty"].alias("certainty"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(one)).alias("found"))

    pairs = F.zip_with(matches, between, lambda m, b: F.struct(m.alias("match"), b.alias("between")))
    pairs = F.filter(pairs, lambda p: p["match"].isNotNull())
    return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), empty.alias("found")), after, lambda s: s["found"])


def _resolved(found: Column) -> Column:
    """Detections in order of place, without those inside another or, where two overlap, the worse-ranked."""
    ordered = F.array_sort(found, lambda a, b: F.when(a["begin"] != b["begin"], a["begin"] - b["begin"]).when(a["end"] != b["end"], b["end"] - a["end"]).otherwise(a["rank"] - b["rank"]))

    def keep(kept: Column, one: Column) -> Column:
        last = F.element_at(kept, -1)
        free = (F.size(kept) == 0) | (one["begin"] >= F.coalesce(F.try_element_at(kept, F.lit(-1))["end"], F.lit(0)))
        better = (one["end"] > last["end"]) & (one["rank"] < last["rank"])
        return (
            F.when(free, F.concat(kept, F.array(one)))
            .when(better, F.concat(F.slice(kept, 1, F.size(kept) - 1), F.array(one)))
            .otherwise(kept)
        )

    return F.aggregate(ordered, F.filter(found, lambda x: F.lit(False)), keep)


def signatures(text: Column) -> Column:
    """Detections that stand in a lower-cased text."""
    ranked = rules()
    lists = list(dict.fromkeys(words for rule in ranked for words in (rule.signs, rule.keywords)))
    rows = [
        {"rank": rank, "label": x.label, "sign": lists.index(x.signs), "keyword": lists.index(x.keywords), "pattern": x.pattern, "certainty": x.certainty}
        for rank, x in enumerate(ranked)
    ]
    table = F.from_json(F.lit(json.dumps(rows)), "array<struct<rank: int, label: string, sign: int, keyword: int, pattern: string, certainty: double>>")
    words = F.from_json(F.lit(json.dumps(lists)), "array<array<string>>")

    def found(plain: Column) -> Column:
        there = F.transform(words, lambda some: F.exists(some, lambda word: F.contains(plain, word)))
        hit = bound(there, lambda t: F.filter(table, lambda rule: F.get(t, rule["sign"]) & F.get(t, rule["keyword"])))
        return F.flatten(F.transform(hit, lambda rule: _detections(plain, rule)))

    return bound(bound(F.regexp_replace(text, F.lit(GAP), F.lit(" ")), found), _resolved)


def phrase_places(words: Column) -> Column:
    """Where the words of a phrase stand in a row: array of struct<at, label>, at counting from 0."""

    def label(i: Column) -> Column:
        found = F.lit(None).cast("string")
        for name, phrase in PHRASES.items():
            same = F.lit(True)
            for k, word in enumerate(phrase):
                same = same & F.coalesce(F.get(words, i + k) == word, F.lit(False))
            found = F.when(same, name).otherwise(found)
        return F.struct(i.alias("at"), found.alias("label"))

    return F.filter(F.transform(F.sequence(F.lit(0), F.size(words)), label), lambda x: x["label"].isNotNull())


def license_scan(text: Column) -> Column:
    """License findings in a text, as a struct.

    n_words; n_base, first_word and last_word: number, first and last place of the phrases in
    ``PHRASES`` (places null if there are none); base_labels: their labels; labels: these and the
    labels of all rules; score: certainty of the surest finding. Label lists are distinct, sorted and
    joined by commas. Null texts count as empty.
    """

    def findings(places: Column, detections: Column) -> Column:
        base = F.array_distinct(F.transform(places, lambda x: x["label"]))
        every = F.array_union(base, F.transform(detections, lambda x: x["label"]))
        sure = F.array_max(F.transform(detections, lambda x: x["certainty"]))
        return F.struct(
            F.size(places).cast("long").alias("n_base"),
            F.array_min(F.transform(places, lambda x: x["at"])).cast("long").alias("first_word"),
            F.array_max(F.transform(places, lambda x: x["at"])).cast("long").alias("last_word"),
            F.array_join(F.array_sort(base), ",").alias("base_labels"),
            F.array_join(F.array_sort(every), ",").alias("labels"),
            F.greatest(F.coalesce(sure, F.lit(0.0)), F.when(F.size(places) > 0, 0.7).otherwise(0.0)).alias("score"),
        )

    def scan(low: Column) -> Column:
        places = bound(F.regexp_extract_all(low, F.lit(WORD), F.lit(0)), phrase_places)
        return bound(places, lambda p: bound(signatures(low), lambda d: findings(p, d)))

    none = F.struct(
        F.lit(0).cast("long").alias("n_base"), F.lit(None).cast("long").alias("first_word"), F.lit(None).cast("long").alias("last_word"),
        F.lit("").alias("base_labels"), F.lit("").alias("labels"), F.lit(0.0).alias("score"),
    )
    return F.when(text.rlike(any_sign()), bound(F.translate(text, UPPER, LOWER), scan)).otherwise(none)


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
