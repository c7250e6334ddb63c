"""License scan by ordered signature rules.

Each rule is a regular expression over a text's normalised words, gated by a
keyword: the expression runs only where the keyword occurs. Overlapping
detections are settled by order and containment: a detection inside another
one gives way to it, and of two over the same words the earlier rule stands.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.texts import documents, map_texts, plain_words

#: Phrases that count as a license mention on their own, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: label | keyword | expression for the license's name. Specific names come first. A space stands for a word break.
NAMES = """
agpl-3.0 | affero | gnu affero general public license( as published by the free software foundation)?( either)?( version| v)? ?3( 0)?
agpl-1.0 | affero | affero general public license( version| v)? ?1( 0)?
agpl | agpl | agpl( ?v?3( 0)?)?( only| or later)?
agpl | affero | (gnu )?affero (general public )?license
lgpl-3.0 | lesser | gnu lesser general public license( version| v)? ?3( 0)?
lgpl-2.1 | lesser | gnu lesser general public license( version| v)? ?2 1
lgpl-2.0 | library general | gnu library general public license( version| v)? ?2( 0)?
lgpl | lesser | (gnu )?lesser general public license
lgpl | lgpl | lgpl( ?v?[23]( [01])?)?( only| or later)?
gpl-3.0 | general public | (gnu )?general public license( gpl)?( as published by the free software foundation)?( either)?( version| v) ?3( 0)?( or later| or any later version)?
gpl-2.0 | general public | (gnu )?general public license( gpl)?( as published by the free software foundation)?( either)?( version| v) ?2( 0)?( or later| or any later version)?
gpl-1.0 | general public | (gnu )?general public license( version| v) ?1( 0)?
gpl-3.0 | gpl | (gnu )?gpl ?v? ?3( 0)?( only| or later)?
gpl-2.0 | gpl | (gnu )?gpl ?v? ?2( 0)?( only| or later)?
gpl | general public | (gnu )?general public license
gfdl | free documentation | gnu free documentation license( version 1 [123])?
apache-2.0 | apache | apache( software)?( license)?( version| v)? ?2( 0)?
apache-1.1 | apache | apache( software)? license( version| v)? ?1 1
apache-1.0 | apache | apache( software)? license( version| v)? ?1 0
apache | apache | apache( software)? license
bsd-3-clause | bsd | (the )?(3 clause|three clause|new|modified|revised) bsd( license)?|bsd 3 clause( license)?
bsd-2-clause | bsd | (the )?(2 clause|two clause|simplified|freebsd) bsd( license)?|bsd 2 clause( license)?
bsd-4-clause | bsd | (the )?(4 clause|four clause|original) bsd( license)?|bsd 4 clause( license)?
0bsd | bsd | zero clause bsd( license)?|0bsd
bsd | bsd | bsd( style)? license
mit-0 | mit | mit no attribution( license)?|mit 0
mit | mit | mit( style| x11)? license|mit licence
mit | expat | expat license
x11 | x11 | x11 license
isc | isc | isc license
mpl-2.0 | mozilla | mozilla public license( version| v)? ?2( 0)?
mpl-1.1 | mozilla | mozilla public license( version| v)? ?1 1
mpl | mozilla | mozilla public license
mpl-2.0 | mpl | mpl ?v?2( 0)?
epl-2.0 | eclipse | eclipse public license( version| v)? ?2( 0)?
epl-1.0 | eclipse | eclipse public license( version| v)? ?1( 0)?
epl | eclipse | eclipse public license
edl-1.0 | eclipse | eclipse distribution license( version| v)? ?1 0
cddl-1.1 | common development | common development and distribution license( version| v)? ?1 1
cddl-1.0 | common development | common development and distribution license( version| v)? ?1 0
cddl | common development | common development and distribution license
cpl-1.0 | common public | common public license( version| v)?( 1 0)?
eupl-1.2 | european union | european union public licen[cs]e( version| v)? ?1 2
eupl | european union | european union public licen[cs]e
cecill | cecill | cecill( [abc])?( free software)?( license)?
artistic-2.0 | artistic | artistic license( version)? 2( 0)?
artistic-1.0 | artistic | artistic license( version)? 1( 0)?
artistic | artistic | artistic license
bsl-1.0 | boost | boost software license( version)?( 1 0)?
busl-1.1 | business source | business source license( version)?( 1 1)?
sspl-1.0 | server side | server side public license( version)?( 1)?
elastic-2.0 | elastic | elastic license( version)?( 2 0)?
commons-clause | commons clause | commons clause( license condition)?( v?1 0)?
cc-by-nc-nd-4.0 | nc nd | (cc|creative commons) by nc nd 4 0
cc-by-nc-sa-4.0 | nc sa | (cc|creative commons) by nc sa 4 0
cc-by-nc-4.0 | by nc | (cc|creative commons) by nc 4 0
cc-by-nd-4.0 | by nd | (cc|creative commons) by nd 4 0
cc-by-sa-4.0 | by sa | (cc|creative commons) by sa 4 0
cc-by-4.0 | by 4 | (cc|creative commons) by 4 0
cc-by-nc-nd | nc nd | (cc|creative commons) by nc nd( [123] [05])?
cc-by-nc-sa | nc sa | (cc|creative commons) by nc sa( [123] [05])?
cc-by-nc | by nc | (cc|creative commons) by nc( [123] [05])?
cc-by-sa | by sa | (cc|creative commons) by sa( [123] [05])?
cc-by-nd | by nd | (cc|creative commons) by nd( [123] [05])?
cc-by | cc by | cc by( [123] [05])?
cc-by-nc-nd | noncommercial | creative commons attribution noncommercial no ?deriv(ative)?s( works)?( license)?
cc-by-nc-sa | noncommercial | creative commons attribution noncommercial share ?alike( license)?
cc-by-nc | noncommercial | creative commons attribution non ?commercial( license)?
cc-by-sa | creative | creative commons attribution share ?alike( license)?
cc-by-nd | creative | creative commons attribution no ?deriv(ative)?s( license)?
cc-by | creative | creative commons attribution( license)?
cc0-1.0 | cc0 | cc0( 1 0)?( universal)?( public domain dedication)?
cc | creative | creative commons( license)?
unlicense | unlicense | (the )?unlicense
wtfpl | do what the | do what the [a-z]+ you want to public license
zlib | zlib | zlib( libpng)? license
libpng | libpng | libpng license
openssl | openssl | openssl license
python-2.0 | python | python software foundation license( version 2)?
php-3.01 | php | php license( version)?( 3 01)?
ruby | ruby | ruby license
postgresql | postgresql | postgresql licen[cs]e
ofl-1.1 | open font | (sil )?open font license( version)?( 1 1)?
odbl-1.0 | open database | open( data commons)?( open)? database license( odbl)?( v?1 0)?
odc-by-1.0 | open data commons | open data commons attribution license( v?1 0)?
pddl-1.0 | public domain dedication | (open data commons )?public domain dedication and license( v?1 0)?
ms-pl | microsoft | microsoft public license
ms-rl | microsoft | microsoft reciprocal license
afl-3.0 | academic free | academic free license( version| v)?( 3 0)?
osl-3.0 | open software | open software license( version| v)?( 3 0)?
ncsa | ncsa | (university of illinois )?ncsa( open source)? license
upl-1.0 | universal permissive | universal permissive license( v?1 0)?
vim | vim | vim license
json | json | json license
beerware | beerware | beerware( license)?
openrail | openrail | (creativeml )?(bigscience )?openrail( m)?( license)?
public-domain | public domain | (in|into|to) the public domain
proprietary | all rights | all rights reserved
"""

#: label | keyword | expression for wording of a license that does not name it.
CLAUSES = """
mit | permission is | permission is hereby granted free of charge to any person obtaining a copy
mit | substantial portions | this permission notice shall be included in all copies or substantial portions
isc | permission to | permission to use copy modify and or distribute this software for any purpose with or without fee
apache-2.0 | apache org | you may obtain a copy of the license at( http| https)? www apache org licenses license 2 0
apache-2.0 | as is basis | distributed on an as is basis without warranties or conditions of any kind
bsd | redistribution and | redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause | endorse or | may be used to endorse or promote products derived from this software
gpl | free software | this program is free software you can redistribute it and or modify it
gpl | without even | without even the implied warranty of merchantability
mpl-2.0 | mozilla org | a copy of the mpl was not distributed with this file you can obtain one at( http| https)? mozilla org mpl 2 0
unlicense | unencumbered | this is free and unencumbered software released into the public domain
zlib | origin of | the origin of this software must not be misrepresented
bsl-1.0 | boost org | distributed under the boost software license
wtfpl | you just | you just do what the [a-z]+ you want to
proprietary | confidential | (proprietary and confidential|confidential and proprietary)
proprietary | reproduction | unauthorized (copying|reproduction|use|distribution) .{0,60}?(prohibited|forbidden)
"""

#: How a text applies a name to itself. The last form is the bare name.
USES = (
    (r"(?:dual |double )?(?:licen[cs]ed|released|distributed|available|published|provided|made available|shared) (?:under|using|subject to)(?: the)?(?: terms of)?(?: the)? (?:{})(?: license| licence)?", 1.0),
    (r"spdx license identifier (?:{})", 1.0),
    (r"(?:license|licence|copyright) (?:{})", 0.9),
    (r"(?:{})", 0.7),
)


@dataclass(frozen=True)
class Rule:
    """A signature; of rules that match the same words, the one with the smaller order stands."""

    order: int
    label: str
    keyword: bytes
    pattern: re.Pattern[bytes]
    certainty: float


def _table(text: str) -> list[list[str]]:
    return [[part.strip() for part in line.split(" | ")] for line in text.strip().splitlines()]


@cache
def rules() -> tuple[Rule, ...]:
    """All rules in order: wording first, then every name in each of its uses, about 400 in all."""
    found = [(label, key, expression, 0.8) for label, key, expression in _table(CLAUSES)]
    found += [(label, key, form.format(name), sure) for form, sure in USES for label, key, name in _table(NAMES)]
    return tuple(Rule(i, label, key.encode(), re.compile(rf"(?<![^ ])(?:{e})(?![^ ])".encode()), sure) for i, (label, key, e, sure) in enumerate(found))


def detect(words: bytes) -> list[tuple[int, int, Rule]]:
    """The standing detections in normalised words: byte ranges and their rules, in order of place."""
    present = {key for key in {r.keyword for r in rules()} if key in words}
    found = [(m.start(), m.end(), r) for r in rules() if r.keyword in present for m in r.pattern.finditer(words)]
    found.sort(key=lambda f: (f[0], -f[1], f[2].order))
    standing: list[tuple[int, int, Rule]] = []
    reach = -1
    for start, end, rule in found:  # earlier starts and longer ranges come first, so only they can contain this one
        if end > reach:
            standing.append((start, end, rule))
            reach = end
    return standing


def license_scanner() -> Callable[[bytes], tuple]:
    """Scans one text for base phrases and rules."""
    phrases = [(tuple(p.encode().split()), label) for p, label in PHRASES.items()]

    def of(text: bytes) -> tuple:
        words = plain_words(text)
        joined = b" ".join(words)
        places, base = [], set()
        if b"license" in joined:
            for at, word in enumerate(words):
                if word == b"license":
                    for phrase, label in phrases:
                        start = at + 1 - len(phrase)
                        if start >= 0 and tuple(words[start : at + 1]) == phrase:
                            places.append(start)
                            base.add(label)
        found = detect(joined)
        labels = base | {rule.label for _, _, rule in found}
        detections = [{"label": r.label, "first_word": joined.count(b" ", 0, start), "last_word": joined.count(b" ", 0, end)} for start, end, r in found]
        score = max([1.0 if base else 0.0, *(r.certainty for _, _, r in found)])
        return (
            len(words), len(places), min(places, default=None), max(places, default=None),
            ",".join(sorted(base)), ",".join(sorted(labels)), score, detections,
        )

    return of


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License mentions of every text, one row per document.

    n_base counts the places of the base phrases, first_word and last_word are
    their smallest and largest start (null without any). labels joins the
    labels of phrases and rules; detections has each standing rule's label and
    word range. Null and empty texts have no words, no labels and score 0.
    """
    return map_texts(
        docs, license_scanner,
        "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
        "detections array<struct<label: string, first_word: int, last_word: int>>",
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License mentions of every document of the table."""
    return scan_licenses(documents(spark, root))
