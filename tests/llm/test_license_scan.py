"""Licence rules over sequences of known sentences."""

from __future__ import annotations

import pytest

from verdant.llm.license_scan import licenses_of, with_licenses

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."""


def test_rules_and_odd_rows(spark):
    mit = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software to use it.\n"
        "The above copyright notice and this permission notice shall be included in all copies of it.\n"
        'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, express or implied.'
    )
    texts = ["é prose. Licensed under the Apache License, Version 2.0. More", mit, mit.split("\n")[0], None, "",
             "All rights reserved.\nLicensed under CC BY-NC 4.0.", "a licence to fish " * 20_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: [s.license for s in r.licenses] for r in with_licenses(docs).collect()}
    assert found == {0: ["Apache-2.0"], 1: ["MIT"], 2: [], 3: [], 4: [], 5: ["all rights reserved", "CC-BY-NC-4.0"], 6: []}
    span = licenses_of(texts[0])[0]
    assert texts[0][span["start"] : span["end"]] == "Licensed under the Apache License, Version 2.0"


@pytest.mark.parametrize("leader", ["", "# ", " * ", "// "])
def test_wrapped_text(leader):
    text = "import os\n\n" + "\n".join(leader + line for line in MIT.split("\n")) + "\n\nprint(1)\n"
    (found,) = licenses_of(text)
    assert found["license"] == "MIT"
    span = text[found["start"] : found["end"]]
    assert span.startswith(f"{leader}Permission".lstrip()) and span.endswith("NONINFRINGEMENT")


BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED."""
ENDORSE = """3. Neither the name of the copyright holder nor the names of its contributors
   may be used to endorse or promote products derived from this software."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES."""
GNU = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU {}General Public License as published by
the Free Software Foundation, either version {} of the License, or
(at your option) any later version."""


@pytest.mark.parametrize(
    ("text", "licenses"),
    [
        (BSD.format(""), ["BSD-2-Clause"]),
        (BSD.format(ENDORSE), ["BSD-3-Clause"]),
        (ISC, ["ISC"]),
        (GNU.format("", 2), ["GPL-2.0"]),
        (GNU.format("", 3), ["GPL-3.0"]),
        (GNU.format("Lesser ", "2.1"), ["LGPL-2.1"]),
        (GNU.format("Affero ", 3), ["AGPL-3.0"]),
        ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. More", ["MPL-2.0"]),
        ("This project is licensed under the MIT License - see LICENSE for details", ["MIT"]),
        ("The photos are shared under a Creative Commons Attribution-ShareAlike 4.0 licence.", ["CC-BY-SA-4.0"]),
        ("// SPDX-License-Identifier: LGPL-3.0-or-later", ["LGPL-3.0"]),
        ("# SPDX-License-Identifier: MIT OR Apache-2.0", ["MIT", "Apache-2.0"]),
        ("To the extent possible under law, the author has waived all copyright and related or\nneighboring rights.", ["CC0-1.0"]),
        ("Use of this source is governed by a BSD-style\nlicense.", ["BSD"]),
        ("This is not licensed under the MIT License. MIT is a university.", []),
    ],
)
def test_common_licenses(text, licenses):
    assert [s["license"] for s in licenses_of(text)] == licenses
