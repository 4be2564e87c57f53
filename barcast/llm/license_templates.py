"""Templates for common license notices, labelled with SPDX identifiers where available."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license notice template. Matching is anchored on ``cue``, a word or phrase in it that is rare in prose."""

    license_id: str
    wording: str
    cue: str = "license"


# Adding, removing or replacing any of these words changes the license or the meaning of a notice.
# The same applies to numbers.
DECISIVE_WORDS = frozenset(
    "not no never without except only later "
    "mit apache bsd isc mozilla gnu general lesser library affero eclipse boost "
    "cc cc0 by nc nd sa attribution noncommercial noderivatives sharealike".split()
)

# Creative Commons condition codes mapped to their full names.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# License names as they appear in one-line notices.
_LICENSE_NAMES = (
    ("MIT", "the MIT License"),
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("ISC", "the ISC License"),
    ("BSL-1.0", "the Boost Software License, Version 1.0"),
    ("MPL-2.0", "the Mozilla Public License, version 2.0"),
    ("EPL-2.0", "the Eclipse Public License, version 2.0"),
    ("GPL-2.0", "the GNU General Public License, version 2"),
    ("GPL-3.0", "the GNU General Public License, version 3"),
    ("LGPL-2.1", "the GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", "the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "the GNU Affero General Public License, version 3"),
    ("CC0-1.0", "CC0 1.0"),
    *(
        (f"CC-{code}-{version}", f"CC {code} {version}")
        for code in _CREATIVE_COMMONS
        for version in ("3.0", "4.0")
    ),
    *(
        (f"CC-{code}-4.0", f"a Creative Commons {conditions} 4.0 International License")
        for code, conditions in _CREATIVE_COMMONS.items()
    ),
)
_NOTICE_PREFIXES = ("licensed under", "released under", "distributed under")

# Standard file headers and license grant paragraphs.
_GNU_HEADER = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as "
    "published by the Free Software Foundation, either version {} of the License, or (at your option) any later "
    "version."
)
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials "
    "provided with the distribution."
)
_BSD_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
_PARAGRAPHS = (
    LicenseTemplate(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
        "hereby granted",
    ),
    LicenseTemplate(
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "hereby granted",
    ),
    LicenseTemplate(
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
    ),
    LicenseTemplate(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    LicenseTemplate("BSD-2-Clause", _BSD_CONDITIONS, "redistributions"),
    LicenseTemplate(
        "BSD-3-Clause", f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT}", "redistributions"
    ),
    LicenseTemplate("GPL-2.0-or-later", _GNU_HEADER.format("General", "2")),
    LicenseTemplate("GPL-3.0-or-later", _GNU_HEADER.format("General", "3")),
    LicenseTemplate("LGPL-2.1-or-later", _GNU_HEADER.format("Lesser General", "2.1")),
    LicenseTemplate("LGPL-3.0-or-later", _GNU_HEADER.format("Lesser General", "3")),
    LicenseTemplate("AGPL-3.0-or-later", _GNU_HEADER.format("Affero General", "3")),
    LicenseTemplate(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
        "public domain",
    ),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", "All rights reserved.", "rights reserved"
    ),
)

_NOTICES = (
    *(
        LicenseTemplate(license_id, f"{prefix} {name}", prefix)
        for license_id, name in _LICENSE_NAMES
        for prefix in _NOTICE_PREFIXES
    ),
    *_PARAGRAPHS,
)
_SPDX_IDS = dict.fromkeys(
    notice.license_id
    for notice in _NOTICES
    if not notice.license_id.startswith("LicenseRef")
)

TEMPLATES = (
    *_NOTICES,
    *(
        LicenseTemplate(spdx_id, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id in _SPDX_IDS
    ),
)
