"""Licence notices as they stand in source files, with holders made up for the test."""

from tenderscope.llm.licences import recognise_licences

BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
ENDORSE = """3. Neither the name of Example University nor the names of its contributors
   may be used to endorse or promote products derived from this software
   without specific prior written permission.
"""
LGPL = """# This library is free software; you can redistribute it and/or
# modify it under the terms of the GNU Lesser General Public
# License as published by the Free Software Foundation; either
# version 2.1 of the License, or (at your option) any later version.
"""
ISC = """Permission to use, copy, modify, and distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.
"""


def test_notices(spark):
    cases = [
        (BSD, ["BSD-2-Clause"]),
        (BSD + ENDORSE, ["BSD-3-Clause"]),
        (LGPL, ["LGPL-2.1-or-later"]),
        (ISC, ["ISC"]),
        ("This is free and unencumbered software released into the public domain.\n", ["Unlicense"]),
        ("// SPDX-License-Identifier: BSD-3-Clause\n", ["BSD-3-Clause"]),
        ("/* SPDX-License-Identifier: GPL-2.0-only */", ["GPL-2.0-only"]),
        ("SPDX-License-Identifier: MIT OR Apache-2.0\nint x;", ["Apache-2.0", "MIT"]),
        ("SPDX-License-Identifier: (GPL-2.0-or-later WITH Classpath-exception-2.0 OR MIT) AND Zlib.", ["GPL-2.0-or-later", "MIT", "Zlib"]),
        ("words SPDX-License-Identifier: MIT more words", ["MIT"]),
        ("a licence of some kind", None),
        ("word " * 100_000 + "\n" + ISC, ["ISC"]),
    ]
    rows = [(i, text) for i, (text, _) in enumerate(cases)]
    found = recognise_licences(spark.createDataFrame([*rows, rows[0]], "doc_id int, text string")).collect()
    assert sorted((r["doc_id"], r["licences"]) for r in found) == [(0, cases[0][1])] + [(i, x) for i, (_, x) in enumerate(cases) if x]
