"""Text templates for licence detection, labelled by SPDX identifier."""

from collections.abc import Iterator
from importlib import resources
from typing import NamedTuple


class Template(NamedTuple):
    """One text variant of a licence.

    Licences share most of their wording, so similarity alone cannot distinguish them. A passage
    must also contain every bigram of the required phrases in ``naming``, and no bigram of the
    excluded phrases in ``unless``.
    """

    license: str
    text: str
    naming: tuple[str, ...] = ()
    unless: tuple[str, ...] = ()


# Opening phrases, negations and licence names used in one-line notices.
NOTICE_OPENINGS = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
)
NOTICE_DENIALS = ("not licensed", "not released", "not distributed", "no longer")
NOTICE_NAMES = {
    "AGPL-3.0": ("GNU Affero General Public License, version 3",),
    "Apache-1.1": ("Apache License, Version 1.1",),
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache 2.0 License",
        "Apache License 2.0",
    ),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "EPL-1.0": ("Eclipse Public License 1.0",),
    "EPL-2.0": ("Eclipse Public License 2.0",),
    "GFDL-1.2": ("GNU Free Documentation License, version 1.2",),
    "GFDL-1.3": ("GNU Free Documentation License, version 1.3",),
    "GPL-1.0": ("GNU General Public License, version 1",),
    "GPL-2.0": ("GNU General Public License, version 2",),
    "GPL-3.0": ("GNU General Public License, version 3",),
    "ISC": ("ISC License",),
    "LGPL-2.0": ("GNU Library General Public License, version 2",),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3",),
    "MIT": ("MIT License",),
    "MPL-1.1": ("Mozilla Public License, version 1.1",),
    "MPL-2.0": ("Mozilla Public License, version 2.0",),
}

# Creative Commons licence types, and the jurisdiction label that follows each version number.
CC_LICENSE_TYPES = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
CC_VERSIONS = {
    "2.0": "Generic",
    "2.5": "Generic",
    "3.0": "Unported",
    "4.0": "International",
}

# Titles of the full licence texts in the ``license_files`` directory.
TITLES = {
    "Apache-2.0": "Apache License Version 2.0",
    "Artistic-1.0-Perl": "Artistic License",
    "CC0-1.0": "CC0 1.0 Universal",
    "GFDL-1.2": "GNU Free Documentation License Version 1.2, November 2002",
    "GFDL-1.3": "GNU Free Documentation License Version 1.3, 3 November 2008",
    "GPL-1.0": "GNU General Public License Version 1, February 1989",
    "GPL-2.0": "GNU General Public License Version 2, June 1991",
    "GPL-3.0": "GNU General Public License Version 3, 29 June 2007",
    "LGPL-2.0": "GNU Library General Public License Version 2, June 1991",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1, February 1999",
    "LGPL-3.0": "GNU Lesser General Public License Version 3, 29 June 2007",
    "MPL-1.1": "Mozilla Public License Version 1.1",
    "MPL-2.0": "Mozilla Public License Version 2.0",
}

# Published licence texts and file headers.
APACHE_GRANT = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at"""
APACHE_TERMS = """http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""
BSD_ADVERTISING_CLAUSE = """All advertising materials mentioning features or use of this software
must display the following acknowledgement: This product includes software developed by the
copyright holder."""
BSD_TERMS = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY
EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""

GPL_GRANT = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU {name} as published by the Free Software Foundation, either version {version} of
the License, or (at your option) any later version."""
GPL_TERMS = """This program is distributed in the hope that it will be useful, but WITHOUT ANY
WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.
See the GNU {name} for more details.
You should have received a copy of the GNU {name} along with this program. If not, see
<https://www.gnu.org/licenses/>."""

GPL_ONLY_GRANT = """This program is free software; you can redistribute it and/or modify it under
the terms of the GNU {name} version {version} as published by the Free Software Foundation."""
GNU_LICENSES = {
    "AGPL-3.0": ("Affero General Public License", "3"),
    "GPL-1.0": ("General Public License", "1"),
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.0": ("Library General Public License", "2"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
}

ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with
or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies."""
ISC_TERMS = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD
TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL
THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""

MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:"""
MIT_TERMS = """The above copyright notice and this permission notice shall be included in all copies
or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

MPL_GRANT = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
MPL_TERMS = """If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""


def _notice_templates() -> Iterator[Template]:
    names = [
        (spdx_id, "the ", name)
        for spdx_id, aliases in NOTICE_NAMES.items()
        for name in aliases
    ]
    names.append(("CC0-1.0", "", "CC0 1.0 Universal"))
    for cc_type, terms in CC_LICENSE_TYPES.items():
        for version, jurisdiction in CC_VERSIONS.items():
            type_name = (
                terms
                if version == "4.0"
                else terms.replace("NoDerivatives", "NoDerivs")
            )
            spdx_id = f"CC-{cc_type}-{version}"
            names.append((spdx_id, "", f"CC {cc_type} {version}"))
            names.append(
                (
                    spdx_id,
                    "a ",
                    f"Creative Commons {type_name} {version} {jurisdiction} License",
                )
            )
    for spdx_id, article, name in names:
        for opening in NOTICE_OPENINGS:
            yield Template(
                spdx_id, f"{opening} {article}{name}.", (name,), NOTICE_DENIALS
            )


def _header_templates() -> Iterator[Template]:
    bsd2_phrases = ("source code must retain", "binary form must reproduce")
    bsd3_phrases = (*bsd2_phrases, "endorse or promote")
    bsd4_grant = f"{BSD_GRANT}\n3. {BSD_ADVERTISING_CLAUSE}\n{BSD_THIRD_CLAUSE.replace('3', '4')}"
    headers = {
        "Apache-2.0": (APACHE_GRANT, APACHE_TERMS, "Apache License, Version 2.0"),
        "BSD-2-Clause": (BSD_GRANT, BSD_TERMS, *bsd2_phrases),
        "BSD-3-Clause": (f"{BSD_GRANT}\n{BSD_THIRD_CLAUSE}", BSD_TERMS, *bsd3_phrases),
        "BSD-4-Clause": (
            bsd4_grant,
            BSD_TERMS,
            *bsd3_phrases,
            "All advertising materials",
        ),
        "ISC": (
            ISC_GRANT,
            ISC_TERMS,
            "for any purpose with or without fee",
            "provided that",
        ),
        "MIT": (
            MIT_GRANT,
            MIT_TERMS,
            "free of charge",
            "without restriction",
            "or sell copies",
        ),
        "MPL-2.0": (MPL_GRANT, MPL_TERMS, "Mozilla Public License, v. 2.0"),
    }
    for spdx_id, (name, version) in GNU_LICENSES.items():
        texts = (GPL_ONLY_GRANT, GPL_GRANT, GPL_TERMS)
        version_only_grant, grant, terms = (
            text.format(name=name, version=version) for text in texts
        )
        yield Template(
            spdx_id, version_only_grant, (f"GNU {name} version {version} as",)
        )
        headers[spdx_id] = (grant, terms, f"GNU {name}", f"version {version} of")
    for spdx_id, (grant, terms, *required_phrases) in headers.items():
        yield Template(spdx_id, grant, tuple(required_phrases))
        yield Template(spdx_id, f"{grant}\n{terms}", tuple(required_phrases))


def _full_text_templates() -> Iterator[Template]:
    for spdx_id, title in TITLES.items():
        license_file = resources.files(__package__) / "license_files" / f"{spdx_id}.txt"
        yield Template(spdx_id, license_file.read_text("utf-8").strip(), (title,))


ALL_RIGHTS_RESERVED = "All rights reserved."
SHORT_TEMPLATES = (
    Template(
        "LicenseRef-All-Rights-Reserved", ALL_RIGHTS_RESERVED, (ALL_RIGHTS_RESERVED,)
    ),
    *_notice_templates(),
    *_header_templates(),
)
TEMPLATES = (*SHORT_TEMPLATES, *_full_text_templates())
