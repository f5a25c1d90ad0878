"""Reference texts for detecting common licences. Each entry is a (label, text) pair."""

# Names that identify a licence wherever they appear in a document.
NAMES = (
    ("mit", "MIT License"),
    ("apache", "Apache License"),
    ("gpl", "General Public License"),
)

# Creative Commons licence versions, and the conditions beyond attribution, mapped from abbreviation to full names.
CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
CC_CONDITIONS = {
    "sa": ("ShareAlike",),
    "nc": ("NonCommercial",),
    "nd": ("NoDerivatives", "NoDerivs"),
    "nc-sa": ("NonCommercial-ShareAlike",),
    "nc-nd": ("NonCommercial-NoDerivatives", "NonCommercial-NoDerivs"),
}

# Prefixes of common SPDX identifiers, without the version.
SPDX_FAMILIES = (
    "MIT",
    "Apache",
    "GPL",
    "LGPL",
    "AGPL",
    "BSD",
    "ISC",
    "MPL",
    "EPL",
    "EUPL",
    "Zlib",
    "Unlicense",
)

# Licence grants, standard notices, and the one-line declarations that authors use to apply them.
TEMPLATES = (
    (
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial portions of the
        Software.""",
    ),
    ("mit", "Released under the MIT License"),
    (
        "apache",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
        on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License
        for the specific language governing permissions and limitations under the License.""",
    ),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    (
        "gpl",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
        option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY
        WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU
        General Public License for more details.""",
    ),
    ("gpl", "Licensed under the GNU General Public License"),
    ("lgpl", "GNU Lesser General Public License"),
    ("agpl", "GNU Affero General Public License"),
    (
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met: Redistributions of source code must retain the above copyright notice, this
        list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above
        copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
        materials provided with the distribution.""",
    ),
    (
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    (
        "mpl",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    ),
    (
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
        for any purpose, commercial or non-commercial, and by any means.""",
    ),
    *(
        ("cc-by", f"{name} {version}")
        for name in ("CC BY", "Creative Commons Attribution")
        for version in CC_VERSIONS
    ),
    *(
        (f"cc-by-{abbreviation}", f"CC BY-{abbreviation}")
        for abbreviation in CC_CONDITIONS
    ),
    *(
        (f"cc-by-{abbreviation}", f"Creative Commons Attribution-{name}")
        for abbreviation, names in CC_CONDITIONS.items()
        for name in names
    ),
    *(
        (family.lower(), f"SPDX-License-Identifier: {family}")
        for family in SPDX_FAMILIES
    ),
    ("cc0", "CC0 1.0"),
    ("all-rights-reserved", "All rights reserved"),
)
