"""Text templates for common licences and licence notices, keyed by SPDX identifier."""

from typing import NamedTuple


class Template(NamedTuple):
    """A licence text or notice that identifies ``licence``."""

    licence: str
    text: str


# Format strings for short notices; the placeholder takes a licence name.
NOTICE_FORMS = (
    "Licensed under {}",
    "Released under {}",
    "Distributed under {}",
    "Distributed under the terms of {}",
    "This work is licensed under {}",
    "This project is licensed under {}",
    "Text is available under {}",
)

# Names used in notices for licences outside the versioned families below.
NAMES = {
    "MIT": ("the MIT License",),
    "ISC": ("the ISC License",),
    "Zlib": ("the zlib License",),
    "Unlicense": ("the Unlicense",),
    "Apache-2.0": (
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "the Apache 2.0 License",
    ),
    "BSD-2-Clause": ("the BSD 2-Clause License", "the Simplified BSD License"),
    "BSD-3-Clause": ("the BSD 3-Clause License", "the New BSD License"),
    "BSL-1.0": ("the Boost Software License, Version 1.0",),
    "EPL-2.0": ("the Eclipse Public License 2.0",),
    "MPL-2.0": (
        "the Mozilla Public License, version 2.0",
        "the Mozilla Public License 2.0",
    ),
    "CC0-1.0": ("CC0 1.0", "CC0 1.0 Universal"),
}

# Variants and versions of the GNU and Creative Commons licence families.
GNU_FAMILY = {
    "GPL": ("General Public License", ("2", "3")),
    "LGPL": ("Lesser General Public License", ("2.1", "3")),
    "AGPL": ("Affero General Public License", ("3",)),
}
CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
CC_VARIANTS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
CC_VERSIONS = {"3.0": "Unported", "4.0": "International"}

# Official text of the short licences, and standard headers of the long ones.
MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""
MIT_TERMS = """The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
ISC_TERMS = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH
THE USE OR PERFORMANCE OF THIS SOFTWARE."""
BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution."""
BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
BSD_TERMS = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
APACHE_GRANT = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""
APACHE_TERMS = """http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY
KIND, either express or implied. See the License for the specific language governing permissions and limitations
under the License."""
GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}
as published by the Free Software Foundation, either version {} of the License, or (at your option) any later
version."""
MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""
UNLICENSE_HEADER = (
    "This is free and unencumbered software released into the public domain."
)


def build_standard_templates() -> list[Template]:
    """Build templates for all notice/name combinations, standard headers, and short licences (full and grant-only)."""
    aliases_by_licence = dict(NAMES)
    templates = [
        Template("LicenseRef-All-Rights-Reserved", "All rights reserved."),
        Template("MPL-2.0", MOZILLA_HEADER),
        Template("Unlicense", UNLICENSE_HEADER),
    ]
    for abbreviation, (title, versions) in GNU_FAMILY.items():
        for version in versions:
            licence = f"{abbreviation}-{float(version)}"
            aliases_by_licence[licence] = (
                f"the GNU {title}, version {version}",
                f"the GNU {abbreviation} v{version}",
            )
            templates.append(
                Template(f"{licence}-or-later", GNU_HEADER.format(title, version))
            )
    for variant in CC_VARIANTS:
        title = "-".join(CC_TERMS[term] for term in variant.split("-"))
        for version, scope in CC_VERSIONS.items():
            full_name = f"a Creative Commons {title} {version} {scope} License"
            aliases_by_licence[f"CC-{variant}-{version}"] = (
                f"CC {variant} {version}",
                full_name,
            )
    for licence, grant, terms in [
        ("MIT", MIT_GRANT, MIT_TERMS),
        ("ISC", ISC_GRANT, ISC_TERMS),
        ("BSD-2-Clause", BSD_GRANT, BSD_TERMS),
        ("BSD-3-Clause", f"{BSD_GRANT} {BSD_THIRD_CLAUSE}", BSD_TERMS),
        ("Apache-2.0", APACHE_GRANT, APACHE_TERMS),
    ]:
        templates += [Template(licence, grant), Template(licence, f"{grant} {terms}")]
    for licence, aliases in aliases_by_licence.items():
        templates += [
            Template(licence, form.format(alias))
            for alias in aliases
            for form in NOTICE_FORMS
        ]
    return templates
