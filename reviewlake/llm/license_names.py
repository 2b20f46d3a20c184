"""License notices by SPDX identifier, and the phrases in them that tell licenses apart."""

from __future__ import annotations

from pathlib import Path

# Names that notices call a license by. "BSD" stands for a BSD license of unknown clauses.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "BSD": ["BSD License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "BSD-4-Clause": ["BSD 4-Clause License", "4-Clause BSD License", "Original BSD License"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License 2.0"],
    "CC0-1.0": ["CC0 1.0"],
}
# (SPDX identifier, name, version) of the GNU licenses.
GNU = [("GPL-2.0", "GNU General Public License", "2"), ("GPL-3.0", "GNU General Public License", "3"),
       ("LGPL-2.1", "GNU Lesser General Public License", "2.1"), ("LGPL-3.0", "GNU Lesser General Public License", "3"),
       ("AGPL-3.0", "GNU Affero General Public License", "3")]
for _id, _name, _version in GNU:
    _called = [f"{_name}{link}{v}" for link in (", version ", " v", " ") for v in sorted({_version, _id.split("-")[1]})]
    NAMES[f"{_id}-only"] = _called
    NAMES[f"{_id}-or-later"] = [f"{name} or {later}" for name in _called for later in ("later", "any later version")]
for _short, _long in {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
                      "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                      "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items():
    for _version in ("3.0", "4.0"):
        NAMES[f"CC-{_short}-{_version}"] = [f"CC {_short} {_version}", f"CC-{_short} {_version}", f"Creative Commons {_long} {_version}"]

# Short names. Those with a version stand for a GNU license wherever they occur; the others need a word about licensing beside them.
_SHORT = {name: [name] for name in NAMES if not name.endswith(("-only", "-or-later"))}
_VERSIONED = {f"{_id}-{kind}": [] for _id, _, _ in GNU for kind in ("only", "or-later")}
for _id, _, _version in GNU:
    _letters = _id.split("-")[0]
    _called = [_id, *[f"{gnu}{_letters}{link}{_version}" for gnu in ("", "GNU ") for link in ("v", " v", " version ")]]
    _VERSIONED[f"{_id}-only"] = [*_called, f"{_id}-only"]
    _VERSIONED[f"{_id}-or-later"] = [f"{_id}-or-later", f"{_id}+", f"{_letters}v{_version}+", *[
        f"{name} or {later}" for name in _called for later in ("later", "any later version")]]

NOTICES = {name: [f"Licensed under the {called}." for called in names] for name, names in NAMES.items()}
# Every phrase of a license that one of its notices holds must stand in a text word by word.
PHRASES = {name: list(names) for name, names in NAMES.items()}


def add(license: str, phrases: list[str], *notices: str) -> None:
    NOTICES[license] += notices
    PHRASES[license][:0] = phrases


for _id, _names in _SHORT.items():
    for _short in _names:
        _lines = [f"License: {_short}", f"Licensed under {_short}", f"Released under {_short}", f"{_short} licensed"]
        add(_id, _lines, *_lines)
for _id, _names in _VERSIONED.items():
    add(_id, _names, *_names)
add("MIT", ["to deal in the Software without restriction", "subject to the following conditions"],
    "Released under the MIT License.",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
    "permit persons to whom the Software is furnished to do so, subject to the following conditions:")
add("GPL-3.0-only", [], "This work is licensed under the GNU General Public License, version 3.")
BSD_OPENING = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
               "following conditions are met:")
add("BSD", ["Redistribution and use in source and binary forms"], BSD_OPENING)
add("CC-BY-NC-4.0", [], "Licensed under CC BY-NC 4.0.")
add("CC-BY-4.0", [], "This work is licensed under a Creative Commons Attribution 4.0 International License.")

# Standard headers of source files.
for _id, _name, _version in GNU:
    _start = (f"This program is free software; you can redistribute it and/or modify it under the terms of the {_name} as published by "
              "the Free Software Foundation")
    _published = f"{_name} as published by the Free Software Foundation"
    add(f"{_id}-or-later", [f"either version {_version} of the License, or (at your option) any later version", _published],
        f"{_start}; either version {_version} of the License, or (at your option) any later version.")
    add(f"{_id}-only", [f"{_published}, version {_version} of the License"], f"{_start}, version {_version} of the License.")
add("MPL-2.0", [], "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
    "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.")
for _id in NAMES:
    if _id != "BSD":
        add(_id, [f"SPDX-License-Identifier: {_id}"], f"SPDX-License-Identifier: {_id}")

# Whole texts. A GNU license's text alone does not say whether later versions hold too; it counts as "only".
_TITLES = {
    "Apache-2.0": "Apache License Version 2.0, January 2004",
    "GPL-2.0-only": "GNU General Public License Version 2, June 1991",
    "GPL-3.0-only": "GNU General Public License Version 3, 29 June 2007",
    "LGPL-2.1-only": "GNU Lesser General Public License Version 2.1, February 1999",
    "LGPL-3.0-only": "GNU Lesser General Public License Version 3, 29 June 2007",
    "MPL-2.0": "Mozilla Public License Version 2.0 1. Definitions",
    "CC0-1.0": "Creative Commons Legal Code CC0 1.0 Universal",
}
for _id, _title in _TITLES.items():
    add(_id, [_title], (Path(__file__).with_name("license_texts") / f"{_id}.txt").read_text(encoding="utf-8"))

_AS_IS = ("THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE "
          "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR "
          "COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR "
          "OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.")
add("MIT", [], f"{NOTICES['MIT'][-2]} The above copyright notice and this permission notice shall be included in all copies or "
    f"substantial portions of the Software. {_AS_IS}")
add("ISC", ["with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"],
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
    "provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED \"AS IS\" "
    "AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND "
    "FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES "
    "WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS "
    "ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.")

_KEEP = ("Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
         "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
         "disclaimer in the documentation and/or other materials provided with the distribution.")
_ADVERTISING = ("All advertising materials mentioning features or use of this software must display the following acknowledgement: "
                "This product includes software developed by the organization.")
_ENDORSE = ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
            "derived from this software without specific prior written permission.")
_DISCLAIMER = ("THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, "
               "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
               "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
               "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
               "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
               "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE "
               "OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")
_PROMOTE = "endorse or promote products derived from this software"
add("BSD-2-Clause", ["Redistributions in binary form must reproduce"], f"{BSD_OPENING} {_KEEP} {_DISCLAIMER}")
add("BSD-3-Clause", [_PROMOTE], f"{BSD_OPENING} {_KEEP} {_ENDORSE} {_DISCLAIMER}")
add("BSD-4-Clause", ["All advertising materials mentioning features or use of this software must display", _PROMOTE],
    f"{BSD_OPENING} {_KEEP} {_ADVERTISING} {_ENDORSE} {_DISCLAIMER}")
