"""License text templates used by the license scanner."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license text to match and the label assigned to its matches.

    Matching is fuzzy, but the `required` words, which distinguish similar licenses, must match
    exactly. A `literal` template must match word for word, and every occurrence is reported.
    """

    label: str
    text: str
    required: str = ""
    literal: bool = False


PHRASES = (
    Template("cc-by", "CC BY", literal=True),
    Template("gpl", "General Public License", literal=True),
    Template("reserved", "All rights reserved", literal=True),
)

# Names commonly used to cite each license.
_LICENSE_NAMES = {
    "agpl": ("GNU Affero General Public License",),
    "apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0"),
    "bsd": ("BSD 2-Clause License", "BSD 3-Clause License", "under the BSD License"),
    "cc-by": ("Creative Commons Attribution",),
    "cc-by-nc": ("CC BY-NC", "Creative Commons Attribution-NonCommercial"),
    "cc-by-nc-nd": (
        "CC BY-NC-ND",
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
    ),
    "cc-by-nc-sa": (
        "CC BY-NC-SA",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
    ),
    "cc-by-nd": ("CC BY-ND", "Creative Commons Attribution-NoDerivatives"),
    "cc-by-sa": ("CC BY-SA", "Creative Commons Attribution-ShareAlike"),
    "cc0": ("CC0 1.0",),
    "lgpl": ("GNU Lesser General Public License",),
    "mit": ("the MIT License",),
    "mpl": ("Mozilla Public License",),
}

# Web pages link to a license more often than they name it, and source files use SPDX identifiers.
_CC_TERMS = ("by", "by-nc", "by-nc-nd", "by-nc-sa", "by-nd", "by-sa")
_SPDX_FAMILIES = (
    "agpl",
    "apache-2.0",
    "bsd",
    "gpl",
    "isc",
    "lgpl",
    "mit",
    "mpl",
    "unlicense",
)
_LICENSE_REFERENCES = (
    *((f"cc-{terms}", f"creativecommons.org/licenses/{terms}") for terms in _CC_TERMS),
    ("cc0", "creativecommons.org/publicdomain/zero"),
    ("apache-2.0", "apache.org/licenses/LICENSE-2.0"),
    *((label, f"gnu.org/licenses/{label}") for label in ("agpl", "gpl", "lgpl")),
    *((label, f"opensource.org/licenses/{label}") for label in _SPDX_FAMILIES),
    *((label, f"SPDX-License-Identifier: {label}") for label in _SPDX_FAMILIES),
)

# Standard license notices and opening grant clauses.
_NOTICES = (
    Template(
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License.",
        required="Apache",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
        required="GNU General",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

TEMPLATES = (
    *PHRASES,
    *(
        Template(label, name, required=name)
        for label, names in _LICENSE_NAMES.items()
        for name in names
    ),
    *(
        Template(label, reference, required=reference)
        for label, reference in _LICENSE_REFERENCES
    ),
    *_NOTICES,
)
