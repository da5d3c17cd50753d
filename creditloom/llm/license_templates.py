"""Templates for common license texts and notices, keyed by SPDX identifier."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license text or notice to match.

    Braced phrases in ``wording`` identify the license. At least one is required, and the first is the search anchor.
    A one-line notice requires an exact match on all of them. A longer text can match from any part, and requires only
    the phrases containing a digit, which identify the version. A passage containing an ``excluded`` phrase belongs to
    a different license.
    """

    license: str
    category: str
    wording: str
    excluded: tuple[str, ...] = ()


RESERVED = "reserved"

# Each license's category, followed by the names used for it in one-line notices.
_LICENSES = {
    "MIT": ("permissive", "the {MIT License}"),
    "ISC": ("permissive", "the {ISC License}"),
    "BSD-2-Clause": ("permissive", "the {BSD 2-Clause} License"),
    "BSD-3-Clause": ("permissive", "the {BSD 3-Clause} License"),
    "Apache-2.0": (
        "permissive",
        "the {Apache} License, Version {2.0}",
        "the {Apache 2.0} License",
    ),
    "MPL-2.0": ("copyleft", "the {Mozilla Public License}, version {2.0}"),
    "GPL-2.0": (
        "copyleft",
        "the {GNU General Public License}, version {2}",
        "the {GPLv2}",
    ),
    "GPL-3.0": (
        "copyleft",
        "the {GNU General Public License}, version {3}",
        "the {GPLv3}",
    ),
    "LGPL-2.1": ("copyleft", "the {GNU Lesser General Public License}, version {2.1}"),
    "LGPL-3.0": ("copyleft", "the {GNU Lesser General Public License}, version {3}"),
    "AGPL-3.0": ("copyleft", "the {GNU Affero General Public License}, version {3}"),
    "CC-BY-4.0": (
        "permissive",
        "{CC BY 4.0}",
        "a {Creative Commons Attribution 4.0} International License",
    ),
    "CC-BY-SA-4.0": (
        "copyleft",
        "{CC BY-SA 4.0}",
        "a {Creative Commons Attribution-ShareAlike 4.0} License",
    ),
    "CC-BY-ND-4.0": (
        "restricted",
        "{CC BY-ND 4.0}",
        "a {Creative Commons Attribution-NoDerivatives 4.0} License",
    ),
    "CC-BY-NC-4.0": (
        "restricted",
        "{CC BY-NC 4.0}",
        "a {Creative Commons Attribution-NonCommercial 4.0} License",
    ),
    "CC-BY-NC-SA-4.0": (
        "restricted",
        "{CC BY-NC-SA 4.0}",
        "{Attribution-NonCommercial-ShareAlike 4.0}",
    ),
    "CC-BY-NC-ND-4.0": (
        "restricted",
        "{CC BY-NC-ND 4.0}",
        "{Attribution-NonCommercial-NoDerivatives 4.0}",
    ),
    "CC0-1.0": ("public-domain", "{CC0 1.0}"),
    "Unlicense": ("public-domain", "the {Unlicense}"),
}

_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the
{{GNU {name}General Public License}} as published by the Free Software Foundation, either version {{{version}}} of the
License, or (at your option) any later version."""

# The GNU notices differ by a single word, so each excludes the names of the others.
_EXCLUDED_PHRASES = {
    **dict.fromkeys(["GPL-2.0", "GPL-3.0"], ("Lesser", "Library General", "Affero")),
    **dict.fromkeys(["LGPL-2.1", "LGPL-3.0"], ("Affero",)),
    "AGPL-3.0": ("Lesser", "Library General"),
}

_BSD_TEXT = """{{Redistribution and use}} in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution. {endorsement} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY
EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR
A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

# Full license texts, and the per-file header notices of longer licenses.
_LICENSE_TEXTS = {
    "MIT": """{Permission is hereby granted}, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """{Permission to use}, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE
IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.""",
    "BSD-2-Clause": _BSD_TEXT.format(endorsement=""),
    "BSD-3-Clause": _BSD_TEXT.format(endorsement=_BSD_ENDORSEMENT),
    "Apache-2.0": """Licensed under the {Apache License}, Version {2.0} (the "License"); you may not use this file
except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either
express or implied. See the License for the specific language governing permissions and limitations under the
License.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the {Mozilla Public License}, v. {2.0}. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "GPL-2.0": _GNU_NOTICE.format(name="", version="2"),
    "GPL-3.0": _GNU_NOTICE.format(name="", version="3"),
    "LGPL-2.1": _GNU_NOTICE.format(name="Lesser ", version="2.1"),
    "LGPL-3.0": _GNU_NOTICE.format(name="Lesser ", version="3"),
    "AGPL-3.0": _GNU_NOTICE.format(name="Affero ", version="3"),
    "Unlicense": """This is free and {unencumbered software} released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
for any purpose, commercial or non-commercial, and by any means.""",
}

# Maps words used interchangeably in notices to a canonical form.
SYNONYMS = {
    "licence": "license",
    "licenced": "licensed",
    "released": "licensed",
    "distributed": "licensed",
    "published": "licensed",
    "available": "licensed",
    "v": "version",
    "https": "http",
}


def _build_template_texts(spdx_id: str, names: list[str]) -> list[str]:
    notices = [f"Licensed under {name}" for name in names]
    return [
        *notices,
        f"{{SPDX-License-Identifier: {spdx_id}}}",
        *filter(None, [_LICENSE_TEXTS.get(spdx_id)]),
    ]


TEMPLATES = (
    *(
        Template(spdx_id, category, text, _EXCLUDED_PHRASES.get(spdx_id, ()))
        for spdx_id, (category, *names) in _LICENSES.items()
        for text in _build_template_texts(spdx_id, names)
    ),
    Template("LicenseRef-AllRightsReserved", RESERVED, "{All rights reserved}"),
)
