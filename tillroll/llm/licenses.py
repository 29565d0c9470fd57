"""License notices in texts, by signature rules in order of their weight.

Rules are regular expressions over the words of a text, so line breaks and
punctuation don't matter. A rule is only tried where its keyword, a word that
every match contains, is among the text's words; most texts have none. A notice
often matches several rules: one that lies within a match of the same or a
higher priority says nothing new and is left out, so "Apache License 2.0" counts
as that version and not as some Apache license too.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .textbatch import ASCII_LOWER, map_texts, pieces

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

#: Phrases that always count, whatever else stands there: label, keyword, words.
PHRASES = """
cc-by | cc | cc by
gpl | general | general public license
reserved | reserved | all rights reserved
"""

#: Licenses by name: label, keyword, name without a closing "license". Each name also gives a rule for its grant
#: ("released under the ...") and one for its machine-readable tag.
NAMES = """
0bsd | 0bsd | 0bsd
0bsd | bsd | bsd zero clause
afl-3.0 | academic | academic free(?: license)?(?: version| v)?(?: 3(?: 0)?)?
agpl-3.0 | affero | (?:gnu )?affero general public(?: license)?(?: version| v)?(?: 3(?: 0)?)?
agpl-3.0 | agpl | agpl(?: v)?(?: 3(?: 0)?)?
agpl-3.0 | agplv3 | agplv3
apache-1.1 | apache | apache(?: software)?(?: license)?(?: version| v)? 1 1
apache-2.0 | apache | apache(?: software)?(?: license)?(?: version| v)? 2(?: 0)?
apache | apache | apache(?: software)?
apsl-2.0 | apple | apple public source(?: license)?(?: version| v)?(?: 2(?: 0)?)?
artistic-1.0 | artistic | artistic(?: license)?(?: version| v)? 1(?: 0)?
artistic-2.0 | artistic | artistic(?: license)?(?: version| v)? 2(?: 0)?
beerware | beerware | beerware
blueoak-1.0.0 | oak | blue oak model(?: license)?(?: 1 0 0)?
bsd-2-clause | bsd | bsd 2 clause
bsd-2-clause | simplified | simplified bsd
bsd-2-clause | freebsd | freebsd
bsd-3-clause | bsd | bsd 3 clause
bsd-3-clause | bsd | (?:new|modified|revised) bsd
bsd-4-clause | bsd | bsd 4 clause
bsd | bsd | bsd(?: style)?
bsl-1.0 | boost | boost software(?: license)?(?: version| v)?(?: 1(?: 0)?)?
busl-1.1 | business | business source(?: license)?(?: version| v)?(?: 1 1)?
cc0-1.0 | cc0 | cc0(?: 1 0)?(?: universal)?
cc-by-1.0 | cc | cc by 1 0
cc-by-2.0 | cc | cc by 2 0
cc-by-2.5 | cc | cc by 2 5
cc-by-3.0 | cc | cc by 3 0
cc-by-4.0 | cc | cc by 4 0
cc-by-nc-2.0 | cc | cc by nc 2 0
cc-by-nc-3.0 | cc | cc by nc 3 0
cc-by-nc-4.0 | cc | cc by nc 4 0
cc-by-nc-nd-3.0 | cc | cc by nc nd 3 0
cc-by-nc-nd-4.0 | cc | cc by nc nd 4 0
cc-by-nc-nd | cc | cc by nc nd
cc-by-nc-sa-3.0 | cc | cc by nc sa 3 0
cc-by-nc-sa-4.0 | cc | cc by nc sa 4 0
cc-by-nc-sa | cc | cc by nc sa
cc-by-nc | cc | cc by nc
cc-by-nd-3.0 | cc | cc by nd 3 0
cc-by-nd-4.0 | cc | cc by nd 4 0
cc-by-nd | cc | cc by nd
cc-by-sa-2.0 | cc | cc by sa 2 0
cc-by-sa-3.0 | cc | cc by sa 3 0
cc-by-sa-4.0 | cc | cc by sa 4 0
cc-by-sa | cc | cc by sa
cc-by | creative | creative commons attribution(?: [1-4] [05])?(?: international| unported| generic)?
cc-by-nc | creative | creative commons attribution non ?commercial(?: [1-4] [05])?(?: international| unported| generic)?
cc-by-nc-nd | creative | creative commons attribution non ?commercial no ?deriv(?:s|atives)(?: [1-4] [05])?(?: international| unported| generic)?
cc-by-nc-sa | creative | creative commons attribution non ?commercial share ?alike(?: [1-4] [05])?(?: international| unported| generic)?
cc-by-nd | creative | creative commons attribution no ?deriv(?:s|atives)(?: works)?(?: [1-4] [05])?(?: international| unported| generic)?
cc-by-sa | creative | creative commons attribution share ?alike(?: [1-4] [05])?(?: international| unported| generic)?
creative-commons | creative | creative commons
cddl-1.0 | cddl | cddl(?: 1 0)?
cddl-1.0 | common | common development and distribution(?: license)?(?: version| v)?(?: 1 0)?
cecill-2.1 | cecill | cecill(?: version| v)?(?: 2 1)?
cpl-1.0 | common | common public(?: license)?(?: version| v)?(?: 1 0)?
ecl-2.0 | educational | educational community(?: license)?(?: version| v)?(?: 2 0)?
elastic-2.0 | elastic | elastic(?: license)?(?: version| v)?(?: 2(?: 0)?)?
epl-1.0 | eclipse | eclipse public(?: license)?(?: version| v)? 1 0
epl-2.0 | eclipse | eclipse public(?: license)?(?: version| v)? 2 0
epl | eclipse | eclipse public
eupl-1.2 | european | european union public(?: licence| license)?(?: version| v)?(?: 1 2)?
eupl-1.2 | eupl | eupl(?: 1 2)?
gfdl-1.3 | documentation | (?:gnu )?free documentation(?: license)?(?: version| v)?(?: 1 [123])?
gpl-1.0 | general | (?:gnu )?general public license(?: version| v)? 1(?: 0)?
gpl-2.0 | general | (?:gnu )?general public license(?: version| v)? 2(?: 0)?
gpl-3.0 | general | (?:gnu )?general public license(?: version| v)? 3(?: 0)?
gpl | general | (?:gnu )?general public
gpl-2.0 | gpl | (?:gnu )?gpl(?: version| v)? 2(?: 0)?
gpl-2.0 | gplv2 | (?:gnu )?gplv2
gpl-3.0 | gpl | (?:gnu )?gpl(?: version| v)? 3(?: 0)?
gpl-3.0 | gplv3 | (?:gnu )?gplv3
gpl | gpl | (?:gnu )?gpl
isc | isc | isc
lgpl-2.1 | lesser | (?:gnu )?lesser general public license(?: version| v)? 2 1
lgpl-3.0 | lesser | (?:gnu )?lesser general public license(?: version| v)? 3(?: 0)?
lgpl | lesser | (?:gnu )?lesser general public
lgpl-2.0 | library | (?:gnu )?library general public(?: license)?(?: version| v)?(?: 2(?: 0)?)?
lgpl-2.1 | lgpl | lgpl(?: version| v)? 2 1
lgpl-3.0 | lgpl | lgpl(?: version| v)? 3(?: 0)?
lgpl-3.0 | lgplv3 | lgplv3
lgpl | lgpl | lgpl
lppl-1.3c | latex | latex project public(?: license)?(?: 1 3c)?
mit-0 | attribution | mit no attribution
mit | mit | mit
mit | expat | expat
mpl-1.1 | mozilla | mozilla public(?: license)?(?: version| v)? 1 1
mpl-2.0 | mozilla | mozilla public(?: license)?(?: version| v)? 2 0
mpl | mozilla | mozilla public
ms-pl | microsoft | microsoft public
ms-rl | microsoft | microsoft reciprocal
odbl-1.0 | database | open (?:data commons open )?database(?: license)?(?: version| v)?(?: 1 0)?
odc-by-1.0 | commons | open data commons attribution(?: license)?(?: version| v)?(?: 1 0)?
ofl-1.1 | font | (?:sil )?open font(?: license)?(?: version| v)?(?: 1 1)?
openssl | openssl | openssl
osl-3.0 | software | open software(?: license)?(?: version| v)?(?: 3 0)?
php-3.01 | php | php(?: license)?(?: version| v)?(?: 3 01)?
postgresql | postgresql | postgresql
psf-2.0 | python | python software foundation(?: license)?(?: version| v)?(?: 2)?
sspl-1.0 | server | server side public(?: license)?(?: version| v)?(?: 1)?
unlicense | unlicense | unlicense
upl-1.0 | universal | universal permissive(?: license)?(?: version| v)?(?: 1 0)?
vim | vim | vim
w3c | w3c | w3c software(?: notice and)?
wtfpl | wtfpl | wtfpl
x11 | x11 | x11
zlib | zlib | zlib(?: libpng)?
zpl-2.1 | zope | zope public(?: license)?(?: version| v)?(?: 2 1)?
"""

#: Passages of license texts: label, keyword, words.
PASSAGES = """
apache-2.0 | asf | licensed to the apache software foundation asf under one or more contributor license agreements
apache-2.0 | warranties | distributed on an as is basis without warranties or conditions of any kind either express or implied
bsd | redistribution | redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause | endorse | neither the names? of .{1,80}? may be used to endorse or promote products derived from this software
bsl-1.0 | organization | permission is hereby granted free of charge to any person or organization obtaining a copy of the software
cc0-1.0 | waived | has waived all copyright and related or neighbou?ring rights
creative-commons | creativecommons | creativecommons org licen[cs]es [a-z]+(?: [a-z]+){0,3} [1-4] [05]
gpl | gnu | you should have received a copy of the gnu general public license
gpl | redistribute | redistribute it and or modify it under the terms of the gnu general public license
gpl-2.0 | either | either version 2 of the license or at your option any later version
gpl-3.0 | either | either version 3 of the license or at your option any later version
isc | fee | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
mit | sublicense | to use copy modify merge publish distribute sublicense and or sell copies of the software
mit | hereby | permission is hereby granted free of charge to any person obtaining a copy of this software
mpl-2.0 | mozilla | this source code form is subject to the terms of the mozilla public license v 2 0
ofl-1.1 | font | this font software is licensed under the sil open font license
unlicense | unencumbered | this is free and unencumbered software released into the public domain
zlib | misrepresented | the origin of this software must not be misrepresented
"""

#: Notices that name no license: label, keyword, words.
NOTICES = """
copyright | copyright | copyright (?:c )?(?:19|20)[0-9][0-9]
no-redistribution | reproduced | (?:may not|no part of this \\w+ may) be reproduced
proprietary | proprietary | proprietary and confidential
proprietary | confidential | confidential and proprietary
proprietary | unauthorized | unauthorized (?:copying|reproduction|distribution|use)(?: or \\w+)? .{0,60}?is (?:strictly )?prohibited
public-domain | domain | (?:in|into|to) the public domain
reserved | reserved | (?:some|no) rights reserved
reserved | derechos | todos los derechos reservados
reserved | droits | tous droits réservés
reserved | rechte | alle rechte vorbehalten
reserved | diritti | tutti i diritti riservati
"""

GRANT = (r"(?:licensed|released|distributed|redistributed|available|published|provided|offered|shared)(?: to you)? "
         r"(?:under|in accordance with)(?: an?| the)?(?: terms of(?: the)?)? (?:{name})(?: licen[cs]e)?"
         r"(?:(?: version| v)? [0-9](?: [0-9])?)?")
TAG = r"spdx license identifier {tag}"
MENTION = r"(?:{name})(?: licen[cs]e)?"


class Rule(NamedTuple):
    """``priority`` 0 is the highest; ``sure`` says how certain a match is, from 0 to 1.

    Fixed rules always count. A match has to hold ``needs``.
    """

    label: str
    keyword: bytes
    pattern: re.Pattern
    priority: int
    sure: float
    fixed: bool = False
    needs: bytes = b""


def _table(text: str) -> list[tuple[str, str, str]]:
    return [tuple(part.strip() for part in line.split("|", 2)) for line in text.strip().splitlines()]


def signature_rules() -> list[Rule]:
    """All rules, in order: where two match the same words, the first one counts."""
    out = []

    def add(label: str, keyword: str, words: str, *rest) -> None:
        out.append(Rule(label, keyword.encode(), re.compile(f"(?<![^ ])(?:{words})(?![^ ])".encode()), *rest))

    for label, keyword, words in _table(PHRASES):
        add(label, keyword, words, 3, 0.6, True)
    for label in dict.fromkeys(label for label, *_ in _table(NAMES)):
        add(label, "spdx", TAG.format(tag=re.sub(r"[^a-z0-9]+", " ", label)), 0, 1.0)
    for label, keyword, words in _table(PASSAGES):
        add(label, keyword, words, 0, 0.95)
    for label, keyword, name in _table(NAMES):
        add(label, keyword, GRANT.format(name=name), 1, 0.9)
    for label, keyword, name in _table(NAMES):
        add(label, keyword, MENTION.format(name=name), 2, 0.7, False, b" licen")
    for label, keyword, words in _table(NOTICES):
        add(label, keyword, words, 3, 0.4)
    return out


class Match(NamedTuple):
    start: int
    end: int
    rule: int


class Scanner:
    """Rules by keyword, ready to scan the words of texts."""

    def __init__(self, rules: list[Rule]):
        self.rules = rules
        self.by_keyword = defaultdict(list)
        for number, rule in enumerate(rules):
            self.by_keyword[rule.keyword].append(number)
        self.keywords = frozenset(self.by_keyword)

    def scan(self, words: list[bytes]) -> list[Match]:
        """The matches that count, by place; starts and ends count words, ends exclusive."""
        present = self.keywords.intersection(words)
        if not present:
            return []
        text = b" ".join(words)
        begins = list(accumulate((len(w) + 1 for w in words), initial=0))
        found = [Match(bisect_left(begins, m.start()), bisect_left(begins, m.end()), number)
                 for keyword in present for number in self.by_keyword[keyword]
                 for m in self.rules[number].pattern.finditer(text) if self.rules[number].needs in m[0]]
        return self.without_contained(found)

    def without_contained(self, found: list[Match]) -> list[Match]:
        """Leave out matches within others of the same or a higher priority; fixed ones stay.

        Sorted by start, longer ones first, a match lies within an earlier one
        exactly if that one ends no sooner.
        """
        rules, out = self.rules, []
        reach = [-1] * (1 + max(r.priority for r in rules))
        for match in sorted(found, key=lambda m: (m.start, -m.end, rules[m.rule].priority, m.rule)):
            rule = rules[match.rule]
            if rule.fixed:
                out.append(match)
            elif max(reach[:rule.priority + 1]) < match.end:
                out.append(match)
                reach[rule.priority] = match.end
        return out


FOUND = "doc_id long, n_words long, found array<struct<label:string,start:long,end:long,sure:double,fixed:boolean>>"
_FOUND_TYPE = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                                  ("sure", pa.float64()), ("fixed", pa.bool_())]))


def find_licenses(documents: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """doc_id, n_words and found (label, start, end, sure, fixed) for every row of ``documents``.

    Words are runs of letters and digits, every character beyond ASCII counted
    among them; found notices come in the order of their place, ends exclusive. A
    null or empty text has no words. Repeated rows and null ids get a row each.
    """
    rules = rules or signature_rules()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules)
        for batch, texts in pieces(batches, "text"):
            sizes, rows = [], []
            for text in texts:
                words = WORD.findall(text.translate(ASCII_LOWER))
                sizes.append(len(words))
                rows.append([(rules[m.rule].label, m.start, m.end, rules[m.rule].sure, rules[m.rule].fixed)
                             for m in scanner.scan(words)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(rows, _FOUND_TYPE)],
                                             ["doc_id", "n_words", "found"])

    return map_texts(documents.select("doc_id", "text"), run, FOUND)


def license_report(spark: SparkSession, location: str) -> DataFrame:
    """Words, fixed phrases, license labels and certainty for every document in a folder of tables."""
    fixed = F.filter("found", lambda m: m["fixed"])
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    starts = F.transform(fixed, lambda m: m["start"])
    sure = F.array_max(F.transform("found", lambda m: m["sure"]))
    return find_licenses(spark.read.parquet(f"{location}/documents.parquet")).select(
        "doc_id", "n_words", F.size(fixed).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(fixed).alias("base_labels"), labels("found").alias("labels"),
        F.coalesce(sure, F.lit(0.0)).alias("score"))
