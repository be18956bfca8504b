"""Default catalog of license texts and notices used for license scanning.

Licenses are keyed by SPDX identifier. Any DataFrame with the same schema can replace or extend
this catalog; ``read_licenses`` builds one from the SPDX license list's text files.
"""

from collections.abc import Iterator
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    map_from_arrays,
    regexp_replace,
    try_element_at,
)

from tripgrid.sources.locations import escape_glob

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "non_commercial",
    "proprietary",
)

# SPDX identifier -> (category, aliases used in notices).
_LICENSES = {
    "CC0-1.0": ("public_domain", ["CC0", "CC0 1.0 Universal"]),
    "Unlicense": ("public_domain", []),
    "0BSD": ("permissive", ["BSD Zero Clause"]),
    "Apache-2.0": ("permissive", ["Apache License 2.0", "Apache License, Version 2.0"]),
    "Artistic-1.0-Perl": ("permissive", []),
    "BSD-2-Clause": ("permissive", ["2-Clause BSD", "Simplified BSD"]),
    "BSD-3-Clause": ("permissive", ["3-Clause BSD", "New BSD"]),
    "CC-BY-4.0": ("permissive", ["Creative Commons Attribution 4.0 International"]),
    "ISC": ("permissive", []),
    "MIT": ("permissive", []),
    "Zlib": ("permissive", []),
    "AGPL-3.0-only": (
        "copyleft",
        ["AGPLv3", "GNU Affero General Public License, version 3"],
    ),
    "CC-BY-SA-4.0": (
        "copyleft",
        ["Creative Commons Attribution-ShareAlike 4.0 International"],
    ),
    "GFDL-1.2-only": ("copyleft", ["GNU Free Documentation License, version 1.2"]),
    "GFDL-1.3-only": ("copyleft", ["GNU Free Documentation License, version 1.3"]),
    "GPL-1.0-only": ("copyleft", ["GNU General Public License, version 1"]),
    "GPL-2.0-only": (
        "copyleft",
        ["GPL-2.0", "GPLv2", "GNU General Public License, version 2"],
    ),
    "GPL-3.0-only": (
        "copyleft",
        ["GPL-3.0", "GPLv3", "GNU General Public License, version 3"],
    ),
    "LGPL-2.0-only": ("copyleft", ["GNU Library General Public License, version 2"]),
    "LGPL-2.1-only": (
        "copyleft",
        ["LGPLv2.1", "GNU Lesser General Public License, version 2.1"],
    ),
    "LGPL-3.0-only": (
        "copyleft",
        ["LGPLv3", "GNU Lesser General Public License, version 3"],
    ),
    "MPL-1.1": (
        "copyleft",
        ["Mozilla Public License 1.1", "Mozilla Public License, version 1.1"],
    ),
    "MPL-2.0": (
        "copyleft",
        ["Mozilla Public License 2.0", "Mozilla Public License, version 2.0"],
    ),
    "CC-BY-NC-4.0": (
        "non_commercial",
        ["Creative Commons Attribution-NonCommercial 4.0 International"],
    ),
    "LicenseRef-All-Rights-Reserved": ("proprietary", []),
}

# A notice consists of a subject, a verb, an article, a name and an optional "license" suffix.
_SUBJECTS = ("", "This work is", "This file is", "This project is", "This software is")
_VERBS = ("licensed under", "released under", "distributed under", "available under")
_ARTICLES = ("", "the", "a", "the terms of the")

# Standard texts of some short licenses, excluding the title and copyright line.
_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted"""
_ISC_CONDITION = """, provided that the above copyright notice and this permission notice appear in
all copies"""
_ISC_DISCLAIMER = """.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.
"""
_BSD_CLAUSES = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""
_ZLIB = """
This software is provided 'as-is', without any express or implied warranty. In no event will the
authors be held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial
applications, and to alter it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the
original software. If you use this software in a product, an acknowledgment in the product
documentation would be appreciated but is not required.

2. Altered source versions must be plainly marked as such, and must not be misrepresented as being
the original software.

3. This notice may not be removed or altered from any source distribution.
"""
FULL_TEXTS = {
    "0BSD": _ISC_GRANT + _ISC_DISCLAIMER,
    "Apache-2.0": _APACHE_HEADER,
    "BSD-2-Clause": _BSD_CLAUSES + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CLAUSES + _BSD_THIRD_CLAUSE + _BSD_DISCLAIMER,
    "ISC": _ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER,
    "MIT": _MIT,
    "Zlib": _ZLIB,
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}

# Precomputed scan digests of the long licenses as published. A license's second digest excludes the
# appendix, and its third also excludes the line "END OF TERMS AND CONDITIONS".
DIGESTS = [
    ("Apache-2.0", "f213b407df637bc294997de205aecfc82e06a5e4ef6d75893ec348ca26dd13c2"),
    ("Apache-2.0", "24ba171ebbbd6eca7b8e3ff38b568cbcf55acee49ca31ff39168122f6ddc98fe"),
    ("Apache-2.0", "d4660dd61c430428a5a8a94b10068fbbbf015ab69577e38e518d54f2a6b291c6"),
    (
        "Artistic-1.0-Perl",
        "b06eda62b7e0c69e6f8a5960610095b69349654af941a79eca834edcd5e64e49",
    ),
    ("CC0-1.0", "39d45f9c62b038145006a228a201a41f601ba17dc8b3133443fa291466ba1913"),
    (
        "GFDL-1.2-only",
        "7bd3a9b625b0b9c72d575e34948a31aa1d9a92600e54323c0abd84a9844ce82d",
    ),
    (
        "GFDL-1.3-only",
        "3e03599855be6f5154c1bba1c4189768a3518f5863527559438fa78fa2262af5",
    ),
    (
        "GPL-1.0-only",
        "ac910954c3184907f3947de0193b0169b8c69656ff2de7f3330438f6ba4fb746",
    ),
    (
        "GPL-1.0-only",
        "0460830f1601ab5f615dd93818221b48820590af661686bdf540c70fe3d696a4",
    ),
    (
        "GPL-2.0-only",
        "2e8e378a3d24393c0f3fd1439ffbe84e750886c09715e622426a6a0e54fa1bee",
    ),
    (
        "GPL-2.0-only",
        "80edaf5771a2ca5e7df6a5c023beb15391e60cf1bbae81a82600bb184fecef39",
    ),
    (
        "GPL-3.0-only",
        "3695e90f7fe4b461853cec533de5675ab2b6b1fcafcb504d6c64ded76f675d64",
    ),
    (
        "GPL-3.0-only",
        "8c24ccf35998bd73317aa0801f6e6cbd865514baf55f246a48a8e890d1abc3d1",
    ),
    (
        "LGPL-2.0-only",
        "4a1b1cb15d45262f049457ae26945909d0e5af93e2e3fb5de82c9f72ac6bebe2",
    ),
    (
        "LGPL-2.0-only",
        "2894b2cb46a2c83844eec54a57337498c55bc0779fe2dbdd14bc94a567a3c32e",
    ),
    (
        "LGPL-2.1-only",
        "f2755dc4b609b314faab32d30ca6d0466b60adc931cece2ea4f0b61f483bfc98",
    ),
    (
        "LGPL-2.1-only",
        "303c35384a2d8ff561e8480f4d8bc87bd79ea2d92d62ba0b24d22e2c1f88f1e3",
    ),
    (
        "LGPL-3.0-only",
        "cb8c0f424bdd5c42a0b18285893829d988e9fb9a00d0cd604a59ebe8da7eeb45",
    ),
    ("MPL-1.1", "a1ea0c4b634aa7b4256d56525c941092a1facf7d3e96c4ecb68ba71bc6744f7d"),
    ("MPL-2.0", "8dce888cb942d93cebeb8e0fea8afac43e084f54254ac4d9b99cfde68a62468b"),
]


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return the default catalog: ``license``, ``category`` and either ``text`` or ``digest``."""
    rows = [
        (license_id, category, text, None)
        for license_id, (category, aliases) in _LICENSES.items()
        for text in _license_text_variants(license_id, [license_id, *aliases])
    ]
    rows += [
        (license_id, _LICENSES[license_id][0], None, digest)
        for license_id, digest in DIGESTS
    ]
    columns = ["license", "category", "text", "digest"]
    return spark.createDataFrame(pa.table(list(zip(*rows)), columns))


def read_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Read a catalog from ``<license>.txt`` files. Unknown licenses get a null ``category``."""
    files = spark.read.text(escape_glob(folder), wholetext=True, pathGlobFilter="*.txt")
    file_name = expr("url_decode(replace(_metadata.file_name, '+', '%2B'))")
    license_id = regexp_replace(file_name, r"\.txt\z", "")
    category_map = map_from_arrays(
        lit(list(_LICENSES)), lit([category for category, _ in _LICENSES.values()])
    )
    return files.select(
        license_id.alias("license"),
        try_element_at(category_map, license_id).alias("category"),
        col("value").alias("text"),
        expr("STRING(NULL) AS digest"),
    )


def _license_text_variants(license_id: str, names: list[str]) -> Iterator[str]:
    titles = [title for name in names for title in (name, f"{name} License")]
    yield f"SPDX-License-Identifier: {license_id}"
    yield from map(" ".join, product(_SUBJECTS, _VERBS, _ARTICLES, titles))
    if license_id in FULL_TEXTS:
        headings = ["", *titles, *(f"The {title}" for title in titles)]
        for heading in [*headings, f"The {license_id} License ({license_id})"]:
            yield f"{heading}\n{FULL_TEXTS[license_id]}"
