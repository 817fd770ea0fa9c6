"""Text templates for common public licenses and license notices, identified by SPDX id."""

from importlib.resources import files
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license text variant. A match must contain all `key_words`, which distinguish similar licenses.

    An SPDX tag must match word for word, and the expression it starts may list additional licenses.
    """

    license: str
    text: str
    key_words: str = ""
    is_tag: bool = False


# (SPDX id, license name used in one-line notices, required keywords)
_LICENSE_NAMES = (
    ("MIT", "the MIT License", "MIT"),
    ("ISC", "the ISC License", "ISC"),
    ("BSD-2-Clause", "the BSD 2-Clause License", "BSD 2"),
    ("BSD-3-Clause", "the BSD 3-Clause License", "BSD 3"),
    ("Apache-2.0", "the Apache License, Version 2.0", "Apache 2"),
    ("Apache-2.0", "the Apache 2.0 License", "Apache 2"),
    ("MPL-2.0", "the Mozilla Public License, Version 2.0", "Mozilla 2"),
    ("GPL-2.0", "the GNU General Public License, version 2", "General 2"),
    ("GPL-3.0", "the GNU General Public License, version 3", "General 3"),
    ("LGPL-2.1", "the GNU Lesser General Public License, version 2.1", "Lesser 2"),
    ("LGPL-3.0", "the GNU Lesser General Public License, version 3", "Lesser 3"),
    ("AGPL-3.0", "the GNU Affero General Public License, version 3", "Affero 3"),
    ("CC0-1.0", "CC0 1.0", "CC0"),
)
_VERBS = ("Licensed", "Released", "Distributed")

# Creative Commons conditions as (abbreviation, full name).
_CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)

_MIT = """\
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
following conditions: The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""

_ISC = """\
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all
copies."""

_BSD = """\
Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must
reproduce the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution."""

_BSD_THIRD_CLAUSE = """\
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""

_APACHE = """\
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing
permissions and limitations under the License."""

_MOZILLA = """\
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_UNLICENSE = """\
This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
binary, for any purpose, commercial or non-commercial, and by any means."""

_GNU = """\
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{kind} General Public License as published by the Free Software Foundation, either version {version} of
the License, or (at your option) any later version."""

_GNU_LICENSES = (
    ("GPL-1.0", "", "1"),
    ("GPL-2.0", "", "2"),
    ("GPL-3.0", "", "3"),
    ("LGPL-2.0", "Library", "2"),
    ("LGPL-2.1", "Lesser", "2.1"),
    ("LGPL-3.0", "Lesser", "3"),
    ("AGPL-3.0", "Affero", "3"),
)

# Full texts of the long licenses, verbatim as published upstream, in one file per SPDX id.
FULL_TEXTS = {
    file.name.removesuffix(".txt"): file.read_text(encoding="utf-8")
    for file in sorted(
        (files("flybyte.llm") / "license_texts").iterdir(), key=lambda file: file.name
    )
}

_WORDINGS = (
    LicenseTemplate("MIT", _MIT, "sublicense"),
    LicenseTemplate("ISC", _ISC),
    LicenseTemplate("BSD-2-Clause", _BSD),
    LicenseTemplate("BSD-3-Clause", f"{_BSD} {_BSD_THIRD_CLAUSE}", "endorse"),
    LicenseTemplate("Apache-2.0", _APACHE, "Apache 2"),
    LicenseTemplate("MPL-2.0", _MOZILLA, "Mozilla 2"),
    LicenseTemplate("Unlicense", _UNLICENSE, "unencumbered"),
    LicenseTemplate("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    *(
        LicenseTemplate(
            spdx_id, _GNU.format(kind=kind, version=version), f"{kind} {version}"
        )
        for spdx_id, kind, version in _GNU_LICENSES
    ),
    *(
        LicenseTemplate(spdx_id, f"{verb} under {name}", key_words)
        for spdx_id, name, key_words in _LICENSE_NAMES
        for verb in _VERBS
    ),
    *(
        LicenseTemplate(f"CC-{abbreviation}-4.0", notice, f"{conditions} 4")
        for abbreviation, full_name in _CREATIVE_COMMONS
        for conditions, notice in (
            (abbreviation, f"Licensed under CC {abbreviation} 4.0"),
            (
                full_name,
                f"Licensed under a Creative Commons {full_name} 4.0 International License",
            ),
        )
    ),
    *map(LicenseTemplate, FULL_TEXTS, FULL_TEXTS.values()),
)

TEMPLATES = (
    *_WORDINGS,
    *(
        LicenseTemplate(spdx_id, f"SPDX-License-Identifier: {spdx_id}", is_tag=True)
        for spdx_id in dict.fromkeys(template.license for template in _WORDINGS)
    ),
)
