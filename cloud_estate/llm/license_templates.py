"""Text templates for common licences and their notices, by SPDX identifier."""

_GNU_NOTICE = """
    This program is free software; you can redistribute it and/or modify it under the terms of the
    {name} as published by the Free Software Foundation; either version {version} of the License, or
    (at your option) any later version. This program is distributed in the hope that it will be
    useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or
    FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details. You should have received a
    copy of the {name} along with this program."""

_GNU_LICENSES = {
    "GPL-1.0": ("GNU General Public License", "1", "February 1989"),
    "GPL-2.0": ("GNU General Public License", "2", "June 1991"),
    "GPL-3.0": ("GNU General Public License", "3", "29 June 2007"),
    "LGPL-2.0": ("GNU Library General Public License", "2", "June 1991"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3", "29 June 2007"),
    "AGPL-3.0": ("GNU Affero General Public License", "3", "19 November 2007"),
}

# Licences matched by title only.
_TITLES = {
    "BSL-1.0": "Boost Software License Version 1.0",
    "EPL-1.0": "Eclipse Public License v 1.0",
    "EPL-2.0": "Eclipse Public License v 2.0",
    "GFDL-1.2": "GNU Free Documentation License Version 1.2",
    "GFDL-1.3": "GNU Free Documentation License Version 1.3",
    "MPL-1.1": "Mozilla Public License Version 1.1",
    "PSF-2.0": "Python Software Foundation License Version 2",
}

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_BSD = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the
    above copyright notice, this list of conditions and the following disclaimer. Redistributions in
    binary form must reproduce the above copyright notice, this list of conditions and the following
    disclaimer in the documentation and/or other materials provided with the distribution. {clause}
    THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
    IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
    FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
    CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
    CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
    SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
    THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
    OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
    POSSIBILITY OF SUCH DAMAGE."""

_BSD_THIRD_CLAUSE = """
    Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission."""

_BSD_ADVERTISING_CLAUSE = """
    All advertising materials mentioning features or use of this software must display the following
    acknowledgement: This product includes software developed by the copyright holder."""

_MIT_CONDITION = """
    subject to the following conditions: The above copyright notice and this permission notice shall
    be included in all copies or substantial portions of the Software."""

_MIT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, {condition}
    THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
    INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE
    AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
    DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
    OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_CONDITION = """
    provided that the above copyright notice and this permission notice appear in all copies."""

_ISC = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without
    fee is hereby granted, {condition}
    THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES
    WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN
    NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES
    OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
    CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
    PERFORMANCE OF THIS SOFTWARE."""

_ZLIB = """
    This software is provided 'as-is', without any express or implied warranty. In no event will the
    authors be held liable for any damages arising from the use of this software. Permission is
    granted to anyone to use this software for any purpose, including commercial applications, and
    to alter it and redistribute it freely, subject to the following restrictions: The origin of
    this software must not be misrepresented; you must not claim that you wrote the original
    software. If you use this software in a product, an acknowledgment in the product documentation
    would be appreciated but is not required. Altered source versions must be plainly marked as
    such, and must not be misrepresented as being the original software. This notice may not be
    removed or altered from any source distribution."""

_APACHE_NOTICE = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
    in compliance with the License. You may obtain a copy of the License at
    http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
    writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
    WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
    specific language governing permissions and limitations under the License."""

_MOZILLA_NOTICE = """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
    of the MPL was not distributed with this file, You can obtain one at
    https://mozilla.org/MPL/2.0/."""

_UNLICENSE = """
    This is free and unencumbered software released into the public domain. Anyone is free to copy,
    modify, publish, use, compile, sell, or distribute this software, either in source code form or
    as a compiled binary, for any purpose, commercial or non-commercial, and by any means."""

# Grants no rights; any licence found alongside it takes precedence.
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def _build_short_notices(title: str) -> list[str]:
    return [f"{verb} under {title}" for verb in ("Licensed", "Released", "Distributed")]


_LICENSE_TEXTS = {
    "MIT": [
        _MIT.format(condition=_MIT_CONDITION),
        *_build_short_notices("the MIT License"),
    ],
    "MIT-0": [_MIT.format(condition="")],
    "ISC": [
        _ISC.format(condition=_ISC_CONDITION),
        *_build_short_notices("the ISC License"),
    ],
    "0BSD": [_ISC.format(condition="")],
    "Zlib": [_ZLIB, *_build_short_notices("the zlib License")],
    "BSD-2-Clause": [
        _BSD.format(clause=""),
        *_build_short_notices("the BSD 2-Clause License"),
    ],
    "BSD-3-Clause": [
        _BSD.format(clause=_BSD_THIRD_CLAUSE),
        *_build_short_notices("the BSD 3-Clause License"),
    ],
    "BSD-4-Clause": [_BSD.format(clause=_BSD_ADVERTISING_CLAUSE + _BSD_THIRD_CLAUSE)],
    "Apache-2.0": [
        _APACHE_NOTICE,
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
        *_build_short_notices("the Apache License, Version 2.0"),
    ],
    "MPL-2.0": [
        _MOZILLA_NOTICE,
        "Mozilla Public License Version 2.0",
        *_build_short_notices("the Mozilla Public License Version 2.0"),
    ],
    "Unlicense": [_UNLICENSE],
    "CC0-1.0": [
        "Creative Commons CC0 1.0 Universal Public Domain Dedication",
        "CC0 1.0 Universal",
    ],
    **{
        identifier: [title, *_build_short_notices(f"the {title}")]
        for identifier, title in _TITLES.items()
    },
    **{
        identifier: [
            _GNU_NOTICE.format(name=name, version=version),
            f"{name} Version {version}, {date}",
            *_build_short_notices(f"the {name}, version {version}"),
        ]
        for identifier, (name, version, date) in _GNU_LICENSES.items()
    },
    **{
        f"CC-{code}-4.0": [
            f"This work is licensed under a Creative Commons {name} 4.0 International License",
            *_build_short_notices(f"CC {code} 4.0"),
        ]
        for code, name in _CREATIVE_COMMONS.items()
    },
}

TEMPLATES = [
    *((name, text) for name, texts in _LICENSE_TEXTS.items() for text in texts),
    *((name, f"SPDX-License-Identifier: {name}") for name in _LICENSE_TEXTS),
    (ALL_RIGHTS_RESERVED, "Copyright. All rights reserved"),
]
