"""Licences named or quoted in a text, recognised sentence by sentence.

A text is normalised and searched for known licence sentences, which start and
end where a sentence or a line does.
The identifiers that are found, in the order of the text, are then matched
against rules: each rule names the licence that a run of identifiers grants.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Known sentences and their identifiers.
SENTENCES = {
    "Released under the MIT License.": "mit-named",
    "Licensed under the MIT License.": "mit-named",
    "This project is licensed under the MIT License.": "mit-named",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:": "mit-grant",
    "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.": "mit-notice",
    "Licensed under the Apache License, Version 2.0.": "apache-2-named",
    "Licensed under the Apache License, Version 2.0 (the \"License\");": "apache-2-named",
    "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.": "apache-2-named",
    "This work is licensed under the GNU General Public License, version 3.": "gpl-3-named",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.": "gpl-3-or-later",
    "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.": "gpl-2-or-later",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.": "agpl-3-or-later",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.": "lgpl-3-or-later",
    "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.": "lgpl-2-1-or-later",
    "Licensed under CC BY 4.0.": "cc-by-4-named",
    "Licensed under CC BY-SA 4.0.": "cc-by-sa-4-named",
    "Licensed under CC BY-NC 4.0.": "cc-by-nc-4-named",
    "This work is licensed under a Creative Commons Attribution 4.0 International License.": "cc-by-4-named",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:": "bsd-grant",
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.": "bsd-source",
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.": "bsd-binary",
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.": "bsd-endorse",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.": "isc-grant",
    "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.": "isc-grant",
    "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:": "zlib-grant",
    "This is free and unencumbered software released into the public domain.": "unlicense-grant",
    "Distributed under the Boost Software License, Version 1.0.": "bsl-1-named",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2-named",
}

# Identifier sequences and the licence each grants. A longer sequence comes
# before its own beginning, and what a rule has matched is not matched again.
RULES = [
    ("bsd-grant bsd-source bsd-binary bsd-endorse", "BSD-3-Clause"),
    ("bsd-grant bsd-source bsd-binary", "BSD-2-Clause"),
    ("mit-grant mit-notice", "MIT"),
    ("mit-named", "MIT"),
    ("isc-grant", "ISC"),
    ("apache-2-named", "Apache-2.0"),
    ("gpl-3-or-later", "GPL-3.0-or-later"),
    ("gpl-2-or-later", "GPL-2.0-or-later"),
    ("gpl-3-named", "GPL-3.0-only"),
    ("agpl-3-or-later", "AGPL-3.0-or-later"),
    ("lgpl-3-or-later", "LGPL-3.0-or-later"),
    ("lgpl-2-1-or-later", "LGPL-2.1-or-later"),
    ("zlib-grant", "Zlib"),
    ("unlicense-grant", "Unlicense"),
    ("bsl-1-named", "BSL-1.0"),
    ("mpl-2-named", "MPL-2.0"),
    ("cc-by-nc-4-named", "CC-BY-NC-4.0"),
    ("cc-by-sa-4-named", "CC-BY-SA-4.0"),
    ("cc-by-4-named", "CC-BY-4.0"),
]

# Every known sentence holds one of these, so other texts need no look at their sentences.
MARKS = "(?i)licen[cs]e|redistribut|permission|copyright|unencumbered"
# A known sentence can start and end at a mark before white space and at a line break; numbers before a clause are left out.
BREAK = r"(?<=[.!?:;])[\x20\x09-\x0D]+|[\r\n]+"
CLAUSE_NUMBER = r"(?m)^[\x20\x09*/#-]*(?:[0-9]+\)|\([0-9a-z]\))[\x20\x09]+"

# A notice may name its holder where the known sentence says "the copyright holder".
HOLDER = r"(neither[\x20\n]the[\x20\n]names?[\x20\n]of)[\x20\n](?:[^\x20\n]+[\x20\n]){1,20}?(nor[\x20\n]the[\x20\n]names)"
# A licence tag: identifiers joined by AND or OR, each with an exception after WITH if it has one.
TAG_NAME = r"\(*[A-Za-z0-9](?:[A-Za-z0-9.+-]*[A-Za-z0-9+])?\)*"
TAG = rf"SPDX-License-Identifier:[\x20\t]*({TAG_NAME}(?:[\x20\t]+(?:AND|OR|WITH)[\x20\t]+{TAG_NAME})*)"
BETWEEN_NAMES = r"[\x20\t()]+(?:WITH[\x20\t]+[^\x20\t()]+[\x20\t()]*)?(?:(?:AND|OR)[\x20\t(]+)?"


def tagged(text: Column) -> Column:
    """The licences that the tags of a text name, without exceptions."""
    tags = F.regexp_extract_all(text, F.lit(TAG), F.lit(1))
    names = F.flatten(F.transform(tags, lambda tag: F.split(F.concat(tag, F.lit(" ")), BETWEEN_NAMES)))
    return F.filter(names, lambda name: name != "")


def normalised(text: Column) -> Column:
    """Lower-case words and numbers one space apart, with a line break for every break and at both ends."""
    broken = F.regexp_replace(F.lower(F.regexp_replace(text, CLAUSE_NUMBER, "")), BREAK, "\n")
    words = F.regexp_replace(broken, r"[^\p{L}\p{N}\n]+", " ")
    return F.regexp_replace(F.concat(F.lit("\n"), words, F.lit("\n")), r"\x20?\n[\x20\n]*", "\n")


def _identifiers(text: Column) -> Column:
    """The identifiers of the known sentences in a text, in its order; breaks within a sentence do not matter."""
    known = {" ".join(re.findall("[a-z0-9]+", sentence.lower())): name for sentence, name in SENTENCES.items()}
    # Of sentences that begin alike, the longest is tried first.
    choices = "|".join(sentence.replace(" ", r"[\x20\n]") for sentence in sorted(known, key=len, reverse=True))
    names = F.create_map(*[F.lit(part) for pair in known.items() for part in pair])
    plain = F.regexp_replace(normalised(text), HOLDER, "$1 the copyright holder $2")
    found = F.regexp_extract_all(plain, F.lit(rf"\n({choices})(?=\n)"), F.lit(1))
    return F.transform(found, lambda sentence: F.try_element_at(names, F.translate(sentence, "\n", " ")))


def recognise_licences(docs: DataFrame) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text) that names a licence: doc_id, sentences, licences.

    ``sentences`` holds the identifiers in the order of the text, ``licences``
    the distinct licences that the rules find in them and those named by licence
    tags (``SPDX-License-Identifier``), in alphabetical order.
    Sentences may be wrapped, and may stand beside unpunctuated lines such as a
    title or a copyright line, and a holder may be named. A null text, and one in
    which no licence is found, give no row. Texts are searched whole, and repeated
    rows each for itself.
    """
    found = docs.where(F.col("text").rlike(MARKS)).select(
        "doc_id", _identifiers(F.col("text")).alias("sentences"), tagged(F.col("text")).alias("tags")
    )
    # Each identifier has its own brackets, so that a run can follow another one directly.
    rest = F.concat(F.lit("<"), F.array_join("sentences", "><"), F.lit(">"))
    licences = []
    for sequence, licence in RULES:
        run = F.lit("".join(f"<{name}>" for name in sequence.split()))
        licences.append(F.when(F.contains(rest, run), F.lit(licence)))
        rest = F.replace(rest, run, F.lit(" "))
    return (
        found.select("doc_id", "sentences", F.array_sort(F.array_union(F.array_compact(F.array(*licences)), "tags")).alias("licences"))
        .where(F.size("licences") > 0)
    )
