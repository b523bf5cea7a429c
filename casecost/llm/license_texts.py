"""Known licence texts and notices by SPDX identifier.

Whole texts: those in the folder ``licenses``, and MIT, ISC, 0BSD, BSD-2-Clause,
BSD-3-Clause, Zlib, BSL-1.0 and Unlicense; each with its usual titles and without, the
long ones also without their appendix. Notices: the usual sentences that name one
of the licences in ``_NAMES``, and the longer ones for the heads of files. A bare
GNU text counts as the ``-only`` licence. Other licences, and texts with names
or conditions of their own, aren't known.
"""

import re
from collections.abc import Iterator
from pathlib import Path

_AS_IS = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
{endorsement}
THIS SOFTWARE IS PROVIDED BY {givers} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL {liable} BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_ENDORSEMENT = """
3. Neither the name of {owner} nor the names of {others} may be used to endorse or promote products derived from this software without specific prior written permission.
"""
_BSD_PARTIES = [
    ("THE COPYRIGHT HOLDERS AND CONTRIBUTORS", "THE COPYRIGHT HOLDER OR CONTRIBUTORS"),
    ("THE COPYRIGHT HOLDERS AND CONTRIBUTORS", "THE COPYRIGHT HOLDERS OR CONTRIBUTORS"),
    ("THE REGENTS AND CONTRIBUTORS", "THE REGENTS OR CONTRIBUTORS"),
    ("THE AUTHOR AND CONTRIBUTORS", "THE AUTHOR OR CONTRIBUTORS"),
    ("THE AUTHORS AND CONTRIBUTORS", "THE AUTHORS OR CONTRIBUTORS"),
    ("THE AUTHOR", "THE AUTHOR"),
]
_BSD_OWNERS = ["the copyright holder", "the copyright holders", "the University", "the author", "the organization", "the project"]

_ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.
3. This notice may not be removed or altered from any source distribution."""

_BOOST = """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to do so, all subject to the following:

The copyright notices in the Software and this entire statement, including the above license grant, this restriction and the following disclaimer, must be included in all copies of the Software, in whole or in part, and all derivative works of the Software, unless such copies or derivative works are solely in the form of machine-executable object code generated by a source language processor.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE, TITLE AND NON-INFRINGEMENT. IN NO EVENT SHALL THE COPYRIGHT HOLDERS OR ANYONE DISTRIBUTING THE SOFTWARE BE LIABLE FOR ANY DAMAGES OR OTHER LIABILITY, WHETHER IN CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_UNLICENSE = """This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.

In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any and all copyright interest in the software to the public domain. We make this dedication for the benefit of the public at large and to the detriment of our heirs and successors. We intend this dedication to be an overt act of relinquishment in perpetuity of all present and future rights to this software under copyright law.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."""

_MPL_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""

_GNU_NOTICE = """This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind}General Public License as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."""
_GNU_WARRANTY = """

This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {kind}General Public License for more details."""
_GNU_COPY = """

You should have received a copy of the GNU {kind}General Public License along with this {work}. If not, see <https://www.gnu.org/licenses/>."""

#: Lines of title in each whole text of the folder.
_TITLE_LINES = {
    "Apache-2.0": 3, "Artistic-1.0-Perl": 1, "CC0-1.0": 2, "GFDL-1.2-only": 2, "GFDL-1.3-only": 2, "GPL-1.0-only": 2, "GPL-2.0-only": 2,
    "GPL-3.0-only": 2, "LGPL-2.0-only": 2, "LGPL-2.1-only": 2, "LGPL-3.0-only": 2, "MPL-1.1": 2, "MPL-2.0": 1,
}
_FSF_ADDRESS = re.compile(r"51 Franklin St(reet)?, Fifth Floor, Boston,? MA\s+02110-1301,?\s+USA")
_FSF_LETTER = re.compile(r"write to the Free\s+Software\s+Foundation,\s+Inc\.,\s+" + _FSF_ADDRESS.pattern)
_FSF_ADDRESSES = [
    "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "51 Franklin St, Fifth Floor, Boston, MA 02110-1301 USA",
    "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA", "675 Mass Ave, Cambridge, MA 02139, USA",
]

#: How notices name each licence.
_NAMES = {
    "MIT": ["the MIT License", "the MIT License (MIT)", "MIT", "the Expat License"],
    "ISC": ["the ISC License", "ISC"],
    "0BSD": ["the BSD Zero Clause License", "0BSD"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the 2-Clause BSD License", "the Simplified BSD License", "BSD-2-Clause"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the 3-Clause BSD License", "the New BSD License", "the Modified BSD License", "BSD-3-Clause"],
    "Zlib": ["the zlib License"],
    "BSL-1.0": ["the Boost Software License, Version 1.0", "the Boost Software License 1.0"],
    "Unlicense": ["the Unlicense"],
    "Apache-2.0": [
        "the Apache License, Version 2.0", "the Apache License 2.0", "the Apache License v2.0", "the Apache 2.0 License", "Apache 2.0",
    ],
    "MPL-2.0": ["the Mozilla Public License, Version 2.0", "the Mozilla Public License 2.0", "the Mozilla Public License, v. 2.0", "MPL 2.0"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "CC0"],
}
for _kind, _short, _versions in [("", "GPL", ("2", "3")), ("Lesser ", "LGPL", ("2.1", "3")), ("Affero ", "AGPL", ("3",))]:
    for _version in _versions:
        _full, _number = f"the GNU {_kind}General Public License", _version if "." in _version else f"{_version}.0"
        _named = [f"{_full}, version {_version}", f"{_full} v{_version}", f"{_full} v{_number}", f"the GNU {_short}v{_version}"]
        _named += [f"the {_short}v{_version}", f"{_short}v{_version}", f"{_short}-{_number}"]
        _NAMES[f"{_short}-{_number}-only"] = _named
        _NAMES[f"{_short}-{_number}-or-later"] = [f"{name} or later" for name in _named] + [f"{_named[0]}, or any later version"]
for _parts, _words in [
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
]:
    for _version in ("3.0", "4.0"):
        _NAMES[f"CC-{_parts}-{_version}"] = [f"CC {_parts} {_version}"] + [
            f"{article} Creative Commons {_words} {_version} {rest}".strip()
            for article, rest in [("", ""), ("a", "License"), ("the", "License"), ("a", "International License"), ("the", "International License")]
        ]

_VERBS = ["licensed", "released", "distributed", "available", "published"]
_WORKS = ["project", "software", "work", "program", "package", "library", "file", "code", "document", "text"]


def _notices() -> Iterator[tuple[str, str]]:
    """One-line notices."""
    for license_id, names in _NAMES.items():
        yield license_id, f"SPDX-License-Identifier: {license_id}"
        for name in names:
            yield license_id, f"License: {name.removeprefix('the ').removeprefix('a ')}"
            for verb in _VERBS:
                yield license_id, f"{verb.capitalize()} under {name}."
                yield license_id, f"{verb.capitalize()} under the terms of {name}."
            for work in _WORKS:
                for verb in _VERBS[:3]:
                    yield license_id, f"This {work} is {verb} under {name}."


def _file_notices() -> Iterator[tuple[str, str]]:
    """Longer notices for the heads of files."""
    yield "Apache-2.0", _APACHE_NOTICE
    yield "MPL-2.0", _MPL_NOTICE
    for kind, short, version in [("", "GPL", "2"), ("", "GPL", "3"), ("Lesser ", "LGPL", "2.1"), ("Lesser ", "LGPL", "3"), ("Affero ", "AGPL", "3")]:
        for work in ("program", "library", "file"):
            for text in (_GNU_NOTICE, _GNU_NOTICE + _GNU_WARRANTY, _GNU_NOTICE + _GNU_WARRANTY + _GNU_COPY):
                filled = text.format(work=work, kind=kind, version=version)
                yield f"{short}-{version if '.' in version else version + '.0'}-or-later", filled


def _short_texts() -> Iterator[tuple[str, str]]:
    """Whole texts of a few paragraphs, with each usual title and without."""
    isc = "Permission to use, copy, modify, {} distribute this software for any purpose with or without fee is hereby granted"
    isc_terms = ", provided that the above copyright notice and this permission notice appear in all copies.\n\n"
    texts = [
        ("MIT", ["MIT License", "The MIT License (MIT)", "The MIT License", "MIT", "Expat License"], [_MIT]),
        ("ISC", ["ISC License", "The ISC License", "ISC License (ISC)", "ISC"], [isc.format(x) + isc_terms + _AS_IS for x in ("and/or", "and")]),
        ("0BSD", ["BSD Zero Clause License", "Zero-Clause BSD", "0BSD"], [isc.format("and/or") + ".\n\n" + _AS_IS]),
        ("Zlib", ["zlib License", "The zlib License"], [_ZLIB]),
        ("BSL-1.0", ["Boost Software License - Version 1.0 - August 17th, 2003", "Boost Software License 1.0"], [_BOOST]),
        ("Unlicense", ["The Unlicense", "Unlicense"], [_UNLICENSE, _UNLICENSE + "\n\nFor more information, please refer to <http://unlicense.org/>"]),
    ]
    two = [_BSD.format(endorsement="", givers=givers, liable=liable) for givers, liable in _BSD_PARTIES]
    three = [
        _BSD.format(endorsement=_ENDORSEMENT.format(owner=owner, others=others), givers=givers, liable=liable)
        for givers, liable in _BSD_PARTIES
        for owner in _BSD_OWNERS
        for others in ("its contributors", "contributors")
    ]
    for number, names, wordings in [("2", ["Simplified"], two), ("3", ["New", "Modified"], three)]:
        titles = [f"BSD {number}-Clause License", f"The BSD {number}-Clause License", f"The {number}-Clause BSD License", "BSD License", "The BSD License"]
        bulleted = [re.sub(r"(?m)^[123]\. ", "* ", text) for text in wordings]
        texts.append((f"BSD-{number}-Clause", titles + [f"{name} BSD License" for name in names], wordings + bulleted))
    for license_id, titles, wordings in texts:
        for text in wordings:
            yield from ((license_id, f"{title}\n\n{text}") for title in titles)
            yield license_id, text


def _long_texts() -> Iterator[tuple[str, str]]:
    """The folder's texts with and without title and appendix, in the editions that are about."""
    for license_id, title_lines in _TITLE_LINES.items():
        text = (Path(__file__).parent / "licenses" / f"{license_id}.txt").read_text()
        editions = {text, *(_FSF_ADDRESS.sub(address, text) for address in _FSF_ADDRESSES)}
        editions.add(text.replace("licenses/why-not-lgpl", "philosophy/why-not-lgpl"))
        # Later copies of the older GNU texts give links in place of addresses.
        linked = _FSF_LETTER.sub("see <https://www.gnu.org/licenses/>", text).replace("Ty Coon", "Moe Ghoul")
        editions.add(_FSF_ADDRESS.sub("<https://fsf.org/>", linked))
        found = set()
        for edition in editions:
            lines = [line for line in edition.splitlines() if line.strip()]
            ends = [len(lines)]
            for number, line in enumerate(lines):
                if line.strip() == "END OF TERMS AND CONDITIONS":
                    ends += [number, number + 1]
                elif line.startswith("ADDENDUM: "):
                    ends.append(number)
            found |= {"\n".join(lines[start:end]) for start in (0, title_lines) for end in ends}
        yield from ((license_id, text) for text in sorted(found))


#: (identifier, whole text). A licence may have several texts, such as its full
#: wording and the notices that name it.
KNOWN_LICENSES = [*_short_texts(), *_long_texts(), *_file_notices(), *_notices()]
