"""Text templates for detecting common licences."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A licence text variant. Words in braces distinguish it from similar ones and must match."""

    license: str
    category: str
    text: str


# The terms of short public licences, and the standard file header notices of longer ones.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software. THE
SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.
IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""
_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to {endorse} or promote products derived from this software without specific prior
written permission."""
_ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event
will the authors be held liable for any damages arising from the use of this software. Permission is
granted to anyone to use this software for any purpose, including commercial applications, and to
alter it and redistribute it freely, subject to the following restrictions"""
_UNLICENSE = """This is free and {unencumbered} software released into the public domain. Anyone is
free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means."""
_APACHE = """Licensed under the {Apache} License, Version {2.0} (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""
_MOZILLA = """This Source Code Form is subject to the terms of the {Mozilla} Public License, v.
{2.0}. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""
_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of
the %s as published by the Free Software Foundation, either version {%s} of the License, or (at your
option) any later version."""

# GNU licence identifier -> (name, version).
_GNU_LICENSES = {
    "GPL-2.0": ("{GNU General} Public License", "2"),
    "GPL-3.0": ("{GNU General} Public License", "3"),
    "LGPL-2.1": ("GNU {Lesser} General Public License", "2.1"),
    "LGPL-3.0": ("GNU {Lesser} General Public License", "3"),
    "AGPL-3.0": ("GNU {Affero} General Public License", "3"),
}

# Creative Commons licence code -> (name, category).
_CREATIVE_COMMONS_LICENSES = {
    "BY": ("Attribution", "permissive"),
    "BY-SA": ("Attribution-ShareAlike", "copyleft"),
    "BY-ND": ("Attribution-NoDerivatives", "restricted"),
    "BY-NC": ("Attribution-NonCommercial", "restricted"),
    "BY-NC-SA": ("Attribution-NonCommercial-ShareAlike", "restricted"),
    "BY-NC-ND": ("Attribution-NonCommercial-NoDerivatives", "restricted"),
}


def standard_templates() -> list[LicenseTemplate]:
    """Return templates for licence terms, notices, names, SPDX tags and 'all rights reserved'."""
    texts_by_license = {
        ("MIT", "permissive"): [_MIT, "released under the {MIT License}"],
        ("ISC", "permissive"): [_ISC, "released under the {ISC License}"],
        ("BSD-2-Clause", "permissive"): [_BSD_2, "under the {BSD 2-Clause} License"],
        ("BSD-3-Clause", "permissive"): [
            f"{_BSD_2} {_BSD_THIRD_CLAUSE}",
            "under the {BSD 3-Clause} License",
        ],
        ("Zlib", "permissive"): [_ZLIB],
        ("Apache-2.0", "permissive"): [
            _APACHE,
            "licensed under the {Apache} License, Version {2.0}",
        ],
        ("MPL-2.0", "copyleft"): [
            _MOZILLA,
            "under the {Mozilla} Public License, version {2.0}",
        ],
        ("Unlicense", "public domain"): [_UNLICENSE],
        ("CC0-1.0", "public domain"): ["{CC0} 1.0 Universal"],
    }
    for license_id, (name, version) in _GNU_LICENSES.items():
        short_notice = f"licensed under the {name}, version {{{version}}}"
        texts_by_license[license_id, "copyleft"] = [
            _GNU % (name, version),
            short_notice,
        ]
    for code, (name, category) in _CREATIVE_COMMONS_LICENSES.items():
        for version in ("3.0", "4.0"):
            texts_by_license[f"CC-{code}-{version}", category] = [
                f"licensed under {{CC {code} {version}}}",
                f"licensed under a Creative Commons {{{name} {version}}} International License",
            ]
    templates = [
        LicenseTemplate(license_id, category, text)
        for (license_id, category), texts in texts_by_license.items()
        for text in [*texts, f"{{SPDX-License-Identifier: {license_id}}}"]
    ]
    all_rights_reserved = LicenseTemplate(
        "All-Rights-Reserved", "restricted", "{all rights reserved}"
    )
    return [*templates, all_rights_reserved]
