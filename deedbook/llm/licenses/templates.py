"""Templates for the published texts of common licenses and the short notices that refer to them."""

from collections.abc import Iterator
from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "proprietary",
)


class Template(NamedTuple):
    """One text variant of a ``license`` (an SPDX identifier). Matching ignores case, punctuation and whitespace."""

    license: str
    category: str
    text: str


_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software. The Software is
provided "as is", without warranty of any kind, express or implied, including but not limited to the warranties of
merchantability, fitness for a particular purpose and noninfringement. In no event shall the authors or copyright
holders be liable for any claim, damages or other liability, whether in an action of contract, tort or otherwise,
arising from, out of or in connection with the Software or the use or other dealings in the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies. The software is
provided "as is" and the author disclaims all warranties with regard to this software including all implied warranties
of merchantability and fitness. In no event shall the author be liable for any special, direct, indirect, or
consequential damages or any damages whatsoever resulting from loss of use, data or profits, whether in an action of
contract, negligence or other tortious action, arising out of or in connection with the use or performance of this
software."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution. {} This software is provided by the copyright holders and contributors "as is" and any express or
implied warranties, including, but not limited to, the implied warranties of merchantability and fitness for a
particular purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any direct,
indirect, incidental, special, exemplary, or consequential damages (including, but not limited to, procurement of
substitute goods or services; loss of use, data, or profits; or business interruption) however caused and on any theory
of liability, whether in contract, strict liability, or tort (including negligence or otherwise) arising in any way out
of the use of this software, even if advised of the possibility of such damage."""

_NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "as is"
basis, without warranties or conditions of any kind, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""

_GNU_WARRANTY = """ This program is distributed in the hope that it will be useful, but without any warranty; without
even the implied warranty of merchantability or fitness for a particular purpose. See the {name} for more details."""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means."""

_GNU_LICENSES = (
    ("GPL", "General Public License", ("2", "3")),
    ("LGPL", "Lesser General Public License", ("2.1", "3")),
    ("AGPL", "Affero General Public License", ("3",)),
)
_CREATIVE_COMMONS_TERMS = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "no_derivatives"),
    ("BY-NC", "Attribution-NonCommercial", "non_commercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "non_commercial"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "non_commercial"),
)
_RIGHTS_RESERVED_NOTICES = (
    "All rights reserved",
    "Alle Rechte vorbehalten",
    "Tous droits réservés",
    "Todos los derechos reservados",
)


def _iter_license_texts() -> Iterator[tuple[str, ...]]:
    """Yield ``(spdx_id, category, *texts)`` for each license."""
    yield "MIT", "permissive", _MIT, "under the MIT License", "under MIT License", "terms of the MIT License"
    yield "ISC", "permissive", _ISC, "under the ISC License"
    yield "BSD-2-Clause", "permissive", _BSD.format(""), "BSD 2-Clause License"
    yield "BSD-3-Clause", "permissive", _BSD.format(
        _NO_ENDORSEMENT
    ), "BSD 3-Clause License"
    yield "Apache-2.0", "permissive", _APACHE, "Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"
    yield "MPL-2.0", "copyleft", _MOZILLA, "Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"
    yield "Unlicense", "public_domain", _UNLICENSE, "under the Unlicense"
    yield "CC0-1.0", "public_domain", "CC0 1.0"
    for abbrev, name, versions in _GNU_LICENSES:
        for version in versions:
            texts = (
                text.format(name=f"GNU {name}", version=version)
                for text in (_GNU, _GNU + _GNU_WARRANTY)
            )
            notices = (
                f"GNU {name}, version {version}",
                f"GNU {name} v{version}",
                f"under the {abbrev}v{version}",
            )
            yield f"{abbrev}-{float(version)}", "copyleft", *texts, *notices
    for abbrev, name, category in _CREATIVE_COMMONS_TERMS:
        for version in ("2.0", "3.0", "4.0"):
            yield f"CC-{abbrev}-{version}", category, f"CC {abbrev} {version}", f"Creative Commons {name} {version}"


TEMPLATES = (
    *(
        Template(name, category, text)
        for name, category, *texts in _iter_license_texts()
        for text in (*texts, f"SPDX-License-Identifier: {name}")
    ),
    *(
        Template("All-Rights-Reserved", "proprietary", text)
        for text in _RIGHTS_RESERVED_NOTICES
    ),
)
