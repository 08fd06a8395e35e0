"""Templates for common license notices.

Licenses in the same family differ by only a word or two, so a notice without its own template would be misclassified as
a related license. Each family is therefore generated from one pattern and a list of its variants.
"""

# Creative Commons conditions beyond attribution, mapped from abbreviation to full name.
_COMMONS_CONDITIONS = {
    "": "",
    "-NC": "-NonCommercial",
    "-NC-ND": "-NonCommercial-NoDerivatives",
    "-NC-SA": "-NonCommercial-ShareAlike",
    "-ND": "-NoDerivatives",
    "-SA": "-ShareAlike",
}

# SPDX identifiers of the GNU licenses, with their titles and versions.
_GNU_TITLES = {
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
    "GPL-1.0": ("GNU General Public License", "1"),
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.0": ("GNU Library General Public License", "2"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
}

# Short license declarations and publisher-recommended standard notices, keyed by SPDX identifier.
_NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        """Unless required by applicable law or agreed to in writing, software distributed under the License is
        distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
    ],
    "BSD-2-Clause": ["licensed under the BSD 2-Clause License"],
    "BSD-3-Clause": [
        "licensed under the BSD 3-Clause License",
        """nor the names of its contributors may be used to endorse or promote products derived from this software
        without specific prior written permission.""",
    ],
    **{
        f"CC-BY{short}-4.0": [
            f"licensed under CC BY{short} 4.0",
            f"licensed under a Creative Commons Attribution{long} 4.0 International License",
        ]
        for short, long in _COMMONS_CONDITIONS.items()
    },
    "CC0-1.0": ["CC0 1.0 Universal"],
    **{
        spdx_id: [
            f"licensed under the {title}, version {version}",
            f"""you can redistribute it and/or modify it under the terms of the {title} as published by the Free
            Software Foundation; either version {version} of the License""",
        ]
        for spdx_id, (title, version) in _GNU_TITLES.items()
    },
    "ISC": [
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
    ],
    "MIT": [
        "Released under the MIT License",
        "Licensed under the MIT License",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction""",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain"
    ],
}

TEMPLATES = {
    **{
        spdx_id: [*notices, f"SPDX-License-Identifier: {spdx_id}"]
        for spdx_id, notices in _NOTICES.items()
    },
    "LicenseRef-All-Rights-Reserved": ["All rights reserved"],
}
