"""Names and official standard notices of common licences, keyed by SPDX id."""

ALL_RIGHTS_RESERVED = "LicenseRef-Proprietary"

_LICENCE_NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "Apache License, Version 2.0, January 2004",
    ],
    "MPL-1.1": ["Mozilla Public License, Version 1.1"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0"],
    "EPL-1.0": ["Eclipse Public License, Version 1.0"],
    "EPL-2.0": ["Eclipse Public License, Version 2.0"],
    "GPL-1.0": ["GNU General Public License, Version 1"],
    "GPL-2.0": [
        "GNU General Public License, Version 2",
        "GNU General Public License, Version 2, June 1991",
    ],
    "GPL-3.0": [
        "GNU General Public License, Version 3",
        "GNU General Public License, Version 3, 29 June 2007",
    ],
    "LGPL-2.0": ["GNU Library General Public License, Version 2"],
    "LGPL-2.1": ["GNU Lesser General Public License, Version 2.1"],
    "LGPL-3.0": [
        "GNU Lesser General Public License, Version 3",
        "GNU Lesser General Public License, Version 3, 29 June 2007",
    ],
    "AGPL-3.0": ["GNU Affero General Public License, Version 3"],
    "GFDL-1.2": ["GNU Free Documentation License, Version 1.2"],
    "GFDL-1.3": ["GNU Free Documentation License, Version 1.3"],
    "CC0-1.0": ["Creative Commons CC0 1.0 Universal"],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
    ALL_RIGHTS_RESERVED: ["All rights reserved."],
}

_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CREATIVE_COMMONS_VARIANTS = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
following conditions: The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above
copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form
must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution. {third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY
DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO,
PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)
HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
POSSIBILITY OF SUCH DAMAGE."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be
used to endorse or promote products derived from this software without specific prior written permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at"""

_MPL_1_1 = """The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License");
you may not use this file except in compliance with the License. You may obtain a copy of the License at"""

_MPL_2_0 = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at"""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{kind} Public License as published by the Free Software Foundation, either version {version} of the License,
or (at your option) any later version."""

_NOTICES = {
    "MIT": _MIT,
    "ISC": _ISC,
    "BSD-2-Clause": _BSD.format(third_clause=""),
    "BSD-3-Clause": _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
    "Apache-2.0": _APACHE,
    "MPL-1.1": _MPL_1_1,
    "MPL-2.0": _MPL_2_0,
    "GPL-1.0": _GNU.format(kind="General", version="1"),
    "GPL-2.0": _GNU.format(kind="General", version="2"),
    "GPL-3.0": _GNU.format(kind="General", version="3"),
    "LGPL-2.0": _GNU.format(kind="Library General", version="2"),
    "LGPL-2.1": _GNU.format(kind="Lesser General", version="2.1"),
    "LGPL-3.0": _GNU.format(kind="Lesser General", version="3"),
    "AGPL-3.0": _GNU.format(kind="Affero General", version="3"),
}


def get_standard_templates() -> list[tuple[str, str]]:
    """Return ``(licence, text)`` pairs. Each id is also a template, to match ``SPDX-License-Identifier`` lines."""
    names = dict(_LICENCE_NAMES)
    for variant in _CREATIVE_COMMONS_VARIANTS:
        full_name = "-".join(
            _CREATIVE_COMMONS_TERMS[term] for term in variant.split("-")
        )
        names[f"CC-{variant}-4.0"] = [f"Creative Commons {full_name} 4.0 International"]
        names[f"CC-{variant}-3.0"] = [f"Creative Commons {full_name} 3.0 Unported"]
    return [
        (licence, text)
        for licence, texts in names.items()
        for text in (licence, *texts)
    ] + list(_NOTICES.items())
