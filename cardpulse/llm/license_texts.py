"""Default phrases and templates for the license scan."""

from itertools import product

#: Maps each phrase to its label. A phrase matches wherever its words appear consecutively.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Spelling variants of the Creative Commons restrictions, and their valid combinations.
_RESTRICTIONS = {
    "nc": ("NonCommercial", "Non-Commercial"),
    "nd": ("NoDerivatives", "NoDerivs", "No Derivatives", "No Derivative Works"),
    "sa": ("ShareAlike", "Share Alike"),
}
_COMBINATIONS = ("nc", "nd", "sa", "nc-nd", "nc-sa")

#: SPDX identifiers that match anywhere in a text, and those that only match after the SPDX tag.
#: A GNU version without a suffix is equivalent to its "-only" form.
_GNU_VERSIONS = (
    "AGPL-3.0",
    "GFDL-1.3",
    "GPL-2.0",
    "GPL-3.0",
    "LGPL-2.0",
    "LGPL-2.1",
    "LGPL-3.0",
)
_IDENTIFIERS = (
    *map("".join, product(_GNU_VERSIONS, ("", "-or-later"))),
    *("BSD-2-Clause", "BSD-3-Clause", "BSL-1.0", "BUSL-1.1", "CC0-1.0", "CDDL-1.0"),
    *("EPL-1.0", "EPL-2.0", "EUPL-1.2", "MPL-2.0", "ODbL-1.0", "SSPL-1.0"),
)
_TAGGED_IDENTIFIERS = (
    "0BSD",
    "Apache-2.0",
    "Artistic-2.0",
    "ISC",
    "MIT",
    "Unlicense",
    "Zlib",
)

#: (label, text) pairs, where the text is a standard notice or a well-known sentence from the license.
TEMPLATES = (
    *((identifier.lower(), identifier) for identifier in _IDENTIFIERS),
    *(
        (identifier.lower(), f"SPDX-License-Identifier: {identifier}")
        for identifier in _TAGGED_IDENTIFIERS
    ),
    *((f"cc-by-{terms}", f"CC BY-{terms}") for terms in _COMBINATIONS),
    *(
        (f"cc-by-{terms}", f"Creative Commons Attribution-{'-'.join(spellings)}")
        for terms in _COMBINATIONS
        for spellings in product(*(_RESTRICTIONS[term] for term in terms.split("-")))
    ),
    ("agpl", "under the terms of the GNU Affero General Public License"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    ("cc-by", "licensed under a Creative Commons Attribution License"),
    ("cc0", "has waived all copyright and related or neighboring rights to this work"),
    ("gpl", "licensed under the GNU General Public License"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    ("lgpl", "under the terms of the GNU Lesser General Public License"),
    ("mit", "under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
    ),
    ("mpl-2.0", "subject to the terms of the Mozilla Public License"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)
