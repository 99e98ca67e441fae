"""Common license notice texts, each paired with its SPDX identifier."""

from itertools import product

# SPDX identifiers and the license names used in notices.
_LICENSE_NAMES = [
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("Apache-2.0", "the Apache License 2.0"),
    ("MIT", "the MIT License"),
    ("ISC", "the ISC License"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("MPL-2.0", "the Mozilla Public License, Version 2.0"),
    ("EPL-2.0", "the Eclipse Public License 2.0"),
    ("BSL-1.0", "the Boost Software License, Version 1.0"),
    ("GPL-2.0", "the GNU General Public License, version 2"),
    ("GPL-3.0", "the GNU General Public License, version 3"),
    ("LGPL-2.1", "the GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", "the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "the GNU Affero General Public License, version 3"),
    ("GFDL-1.3", "the GNU Free Documentation License, Version 1.3"),
    ("CC0-1.0", "CC0 1.0"),
]
# Creative Commons license variants as (abbreviation, full name) pairs.
_CC_VARIANTS = [
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
]
_LICENSE_NAMES += [
    (f"CC-{short_name}-{version}", f"{name} {version}")
    for (short_name, full_name), version in product(_CC_VARIANTS, ("3.0", "4.0"))
    for name in (f"CC {short_name}", f"a Creative Commons {full_name}")
]
# Excerpts from license texts and standard headers.
_NOTICE_SENTENCES = [
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    (
        "LicenseRef-BSD",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    *[
        (
            license_id,
            f"under the terms of the GNU {name} Public License as published by the Free Software "
            f"Foundation, either version {version} of the License",
        )
        for license_id, name, version in (
            ("GPL-2.0", "General", "2"),
            ("GPL-3.0", "General", "3"),
            ("LGPL-2.1", "Lesser General", "2.1"),
            ("LGPL-3.0", "Lesser General", "3"),
            ("AGPL-3.0", "Affero General", "3"),
        )
    ],
]

# The "under" prefix matches "licensed", "released", "distributed" or "available under".
NOTICES = (
    *[(license_id, f"under {name}") for license_id, name in _LICENSE_NAMES],
    *[
        (license_id, f"SPDX-License-Identifier: {license_id}")
        for license_id in dict(_LICENSE_NAMES)
    ],
    *_NOTICE_SENTENCES,
)
