"""Finding licences by their sentences.

Sentences are normalised to lower-case words and looked up among known licence sentences. A
text thus becomes a sequence of sentence numbers, which is matched against ordered rules: a
licence is found where its sentences follow each other, whatever stands between them.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Licence identifiers with their sentences, in order. Identifiers follow the SPDX list.
RULES: list[tuple[str, list[str]]] = [
    ("MIT", ["Released under the MIT License."]),
    ("MIT", ["Licensed under the MIT License."]),
    (
        "MIT",
        [
            'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
            "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        ],
    ),
    ("Apache-2.0", ["Licensed under the Apache License, Version 2.0."]),
    (
        "Apache-2.0",
        [
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
            "You may obtain a copy of the License at",
        ],
    ),
    ("GPL-3.0-only", ["This work is licensed under the GNU General Public License, version 3."]),
    (
        "BSD-2-Clause",
        [
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
            "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
        ],
    ),
    ("Apache-2.0", ["Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"]),
    ("MPL-1.1", ["Mozilla Public License Version 1.1"]),
    ("MPL-1.1", ['The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use this file except in compliance with the License.']),
    ("MPL-2.0", ["Mozilla Public License Version 2.0"]),
    ("MPL-2.0", ["This Source Code Form is subject to the terms of the Mozilla Public License, v."]),
    (
        "Artistic-1.0-Perl",
        [
            'The "Artistic License"',
            "You may embed this Package's interpreter within an executable of yours (by linking); this shall be construed as a mere form of aggregation, provided that the complete Standard Version of the interpreter is so embedded.",
        ],
    ),
    ("BSL-1.0", ["Boost Software License - Version 1.0 - August 17th, 2003"]),
    ("EPL-2.0", ["Eclipse Public License - v 2.0"]),
    ("Unlicense", ["This is free and unencumbered software released into the public domain."]),
    (
        "Zlib",
        [
            "This software is provided 'as-is', without any express or implied warranty.",
            "In no event will the authors be held liable for any damages arising from the use of this software.",
        ],
    ),
    ("CC0-1.0", ["CC0 1.0 Universal"]),
    (
        "ISC",
        [
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        ],
    ),
    ("CC-BY-NC-4.0", ["Licensed under CC BY-NC 4.0."]),
    ("CC-BY-4.0", ["Licensed under CC BY 4.0."]),
    ("CC-BY-SA-4.0", ["Licensed under CC BY-SA 4.0."]),
    ("LicenseRef-all-rights-reserved", ["All rights reserved."]),
]

# The notice itself goes on to reserve rights.
_MPL_NOTICE = next(sentences[0] for name, sentences in RULES if name == "MPL-1.1" and sentences[0].startswith("The contents"))
RULES.insert(0, ("MPL-1.1", [_MPL_NOTICE, "All rights reserved."]))

_BSD_2 = next(sentences for name, sentences in RULES if name == "BSD-2-Clause")
_NO_ENDORSEMENT = "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."
_ADVERTISING = "All advertising materials mentioning features or use of this software must display the following acknowledgement:"
RULES.append(("BSD-3-Clause", [*_BSD_2, _NO_ENDORSEMENT]))
RULES.append(("BSD-4-Clause", [*_BSD_2, _ADVERTISING, _NO_ENDORSEMENT]))

# Other wordings of a sentence. A star stands for words that differ, such as a name.
WORDINGS: dict[str, list[str]] = {
    _NO_ENDORSEMENT: [
        "Neither the name of * may be used to endorse or promote products derived from this software without specific prior written permission.",
        "Neither the names of * may be used to endorse or promote products derived from this software without specific prior written permission.",
        "The name of * may not be used to endorse or promote products derived from this software without specific prior written permission.",
        # What is left of the sentence after a name that ends with a full stop.
        "nor the names of * may be used to endorse or promote products derived from this software without specific prior written permission.",
    ],
}

# Characters that the words in place of a star add to the longest sentence at most.
LONGEST_NAME = 500

# Licences of the Free Software Foundation: identifier, name, version and date in the title.
_GNU = [
    ("GPL-1.0", "GNU General Public License", "1", "February 1989"),
    ("GPL-2.0", "GNU General Public License", "2", "June 1991"),
    ("GPL-3.0", "GNU General Public License", "3", "29 June 2007"),
    ("LGPL-2.0", "GNU Library General Public License", "2", "June 1991"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1", "February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3", "29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License", "3", "19 November 2007"),
]
for _id, _name, _version, _date in _GNU:
    _title = f"{_name} Version {_version}, {_date}"
    _terms = f"you can redistribute it and/or modify it under the terms of the {_name} as published by the Free Software Foundation"
    _later, _only = (
        [
            f"{start}{_terms}; {version}."
            for start in ("This program is free software; ", "This library is free software; ", "")
            for version in versions
        ]
        for versions in (
            [f"either version {_version} of the License, or (at your option) any later version", f"either version {_version}, or (at your option) any later version"],
            [f"version {_version} of the License", f"version {_version}"],
        )
    )
    WORDINGS |= {_later[0]: _later[1:], _only[0]: _only[1:]}
    # The licence's own text ends with the notice to use, which grants nothing there.
    RULES += [(f"{_id}-only", [_title]), (f"{_id}-only", [_title, _later[0]]), (f"{_id}-only", [_only[0]]), (f"{_id}-or-later", [_later[0]])]

for _version, _date in (("1.2", "November 2002"), ("1.3", "3 November 2008")):
    _title = f"GNU Free Documentation License Version {_version}, {_date}"
    _later = f"Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation License, Version {_version} or any later version published by the Free Software Foundation"
    WORDINGS[_later] = [f"{_later}; with *"]
    RULES += [(f"GFDL-{_version}-only", [_title]), (f"GFDL-{_version}-only", [_title, _later]), (f"GFDL-{_version}-or-later", [_later])]

for _id, _name in (
    ("CC-BY-4.0", "Attribution"),
    ("CC-BY-SA-4.0", "Attribution-ShareAlike"),
    ("CC-BY-ND-4.0", "Attribution-NoDerivatives"),
    ("CC-BY-NC-4.0", "Attribution-NonCommercial"),
    ("CC-BY-NC-SA-4.0", "Attribution-NonCommercial-ShareAlike"),
    ("CC-BY-NC-ND-4.0", "Attribution-NonCommercial-NoDerivatives"),
):
    _title = f"{_name} 4.0 International"
    WORDINGS[_title] = [f"Creative Commons {_title} Public License", f"This work is licensed under a Creative Commons {_title} License."]
    RULES.append((_id, [_title]))

# A sentence ends at a mark before white space, at an empty line, or with the text.
SENTENCE_END = r"(?<=[.!?:])[\x20\x09-\x0D]+|\n[\x20\x09-\x0D]*\n"


def normal(sentence: str) -> str:
    """Lower-case letters and digits, other characters as single spaces."""
    return re.sub("[^a-z0-9]+", " ", re.sub("[A-Z]", lambda m: m[0].lower(), sentence)).strip()


def _sentences(text: Column) -> Column:
    plain = lambda s: F.trim(F.regexp_replace(F.lower(s), "[^a-z0-9]+", " "))
    return F.transform(F.split(text, SENTENCE_END), plain)


def licences(documents: DataFrame, rules: list[tuple[str, list[str]]] = RULES) -> DataFrame:
    """doc_id, licences (sorted identifiers), n_sentences (recognised ones) and licensed, for every document.

    Null and empty texts have none. A licence whose sentences are split over lines is found;
    a sentence that follows text without an end mark is found when it has a line of its own.
    Each text is read both ways, and n_sentences is that of the reading which recognises more.
    The full text of a licence with later versions counts as that version only.
    """
    numbers = {s: n for n, s in enumerate(dict.fromkeys(normal(s) for _, sentences in rules for s in sentences), 1)}
    others = [(w, numbers[normal(s)]) for s, found in WORDINGS.items() if normal(s) in numbers for w in found]
    fixed = numbers | {normal(w): n for w, n in others if "*" not in w}
    known = F.create_map(*(F.lit(x) for pair in fixed.items() for x in pair))

    def number(sentence: Column) -> Column:
        found = F.element_at(known, sentence)
        for start, end, n in ((*map(normal, w.split("*")), n) for w, n in others if "*" in w):
            found = F.when(F.startswith(sentence, F.lit(f"{start} ")) & F.endswith(sentence, F.lit(f" {end}" if end else "")), n).otherwise(found)
        return found

    text = F.coalesce("text", F.lit(""))
    longest = max(map(len, fixed)) + LONGEST_NAME

    def recognised(whole: Column) -> Column:
        found = F.transform(_sentences(whole), lambda s: F.when(F.length(s) <= longest, number(s)))
        return F.filter(found, lambda n: n.isNotNull())

    def sequence(numbers: str) -> Column:
        return F.concat(F.lit(" "), F.array_join(F.transform(numbers, lambda n: n.cast("string")), "  "), F.lit(" "))

    sequences = {}
    for name, sentences in rules:
        sequences.setdefault(name, []).append("".join(f" {numbers[normal(s)]} " for s in sentences))
    every = [s for found in sequences.values() for s in found]

    def stated(found: list[str]) -> Column:
        """Whether a rule is met in either reading, other than as a part of a longer rule."""
        conditions = []
        for s in found:
            longer = [t for t in every if s in t and s != t]
            alone, covered = [], []
            for reading in ("whole", "lines"):
                rest = F.col(reading)
                for t in longer:
                    rest = F.replace(rest, F.lit(t), F.lit("|"))
                alone.append(F.contains(rest, F.lit(s)))
                covered += [F.contains(F.col(reading), F.lit(t)) & ~alone[-1] for t in longer]
            conditions.append(_any(alone) & ~_any(covered) if covered else _any(alone))
        return _any(conditions)

    matches = F.array_compact(F.array(*(F.when(stated(found), F.lit(name)) for name, found in sorted(sequences.items()))))
    lines = F.regexp_replace(text, r"\n", "\n\n")
    return (
        documents.select("doc_id", recognised(text).alias("numbers"), recognised(lines).alias("by_line"))
        .select("doc_id", sequence("numbers").alias("whole"), sequence("by_line").alias("lines"), F.greatest(F.size("numbers"), F.size("by_line")).alias("n_sentences"))
        .select("doc_id", matches.alias("licences"), "n_sentences")
        .withColumn("licensed", F.size("licences") > 0)
    )


def _any(conditions: list[Column]) -> Column:
    found = conditions[0]
    for condition in conditions[1:]:
        found = found | condition
    return found
