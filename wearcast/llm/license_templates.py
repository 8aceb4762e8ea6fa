"""Templates that identify licence families by their names and standard notices."""

from __future__ import annotations

from typing import NamedTuple


class LicenseFamily(NamedTuple):
    """A licence family's names and excerpts from its published notice or text."""

    names: tuple[str, ...]
    notices: tuple[str, ...] = ()

    @property
    def templates(self) -> list[str]:
        """The notices, plus every statement pattern formatted with each name."""
        return [
            *self.notices,
            *(fmt.format(name) for fmt in STATEMENTS for name in self.names),
        ]


# Common patterns for declaring a licence by name.
STATEMENTS = (
    "SPDX-License-Identifier: {}",
    "License: {}",
    *(
        f"{verb} under {article}{{}}"
        for verb in ("licensed", "released", "distributed", "available", "published")
        for article in ("", "the ", "a ", "the terms of the ")
    ),
)

# Common statement prefixes and suffixes, shared by all licence families.
SUBJECTS = (
    "",
    "",
    "This work is",
    "This software is",
    "This file is",
    "The text is",
    "Content",
)
VERSIONS = (
    "",
    "",
    "2.0",
    "3.0",
    "4.0",
    "version 2",
    "version 3",
    "Version 2.0",
    "or later",
)


def _make_gnu_family(title: str, abbrev: str) -> LicenseFamily:
    return LicenseFamily(
        (f"GNU {title}", f"GNU {abbrev}", abbrev, f"{abbrev}v2", f"{abbrev}v3"),
        (
            f"you can redistribute it and/or modify it under the terms of the GNU {title} as "
            "published by the Free Software Foundation",
            f"You should have received a copy of the GNU {title} along with this program",
        ),
    )


def _make_creative_commons_family(title: str, abbrev: str) -> LicenseFamily:
    return LicenseFamily(
        (f"Creative Commons {title}", f"CC {abbrev}"),
        (f"creativecommons.org/licenses/{abbrev.lower()}",),
    )


FAMILIES = {
    "MIT": LicenseFamily(
        ("MIT", "MIT License", "Expat License"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files",
            "The above copyright notice and this permission notice shall be included in all "
            "copies or substantial portions of the Software",
        ),
    ),
    "Apache": LicenseFamily(
        ("Apache License", "Apache Software License", "Apache-2.0"),
        (
            "you may not use this file except in compliance with the License",
            "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        ),
    ),
    "BSD": LicenseFamily(
        ("BSD License", "BSD-2-Clause", "BSD-3-Clause", "New BSD License"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met",
            "Use of this source code is governed by a BSD-style license",
        ),
    ),
    "ISC": LicenseFamily(
        ("ISC", "ISC License"),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose "
            "with or without fee is hereby granted",
        ),
    ),
    "MPL": LicenseFamily(
        ("Mozilla Public License", "MPL"),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License",
        ),
    ),
    "GPL": _make_gnu_family("General Public License", "GPL"),
    "LGPL": _make_gnu_family("Lesser General Public License", "LGPL"),
    "AGPL": _make_gnu_family("Affero General Public License", "AGPL"),
    "CC-BY": _make_creative_commons_family("Attribution", "BY"),
    "CC-BY-SA": _make_creative_commons_family("Attribution-ShareAlike", "BY-SA"),
    "CC-BY-NC": _make_creative_commons_family("Attribution-NonCommercial", "BY-NC"),
    "CC-BY-ND": _make_creative_commons_family("Attribution-NoDerivatives", "BY-ND"),
    "CC-BY-NC-SA": _make_creative_commons_family(
        "Attribution-NonCommercial-ShareAlike", "BY-NC-SA"
    ),
    "CC-BY-NC-ND": _make_creative_commons_family(
        "Attribution-NonCommercial-NoDerivatives", "BY-NC-ND"
    ),
    "public-domain": LicenseFamily(
        ("CC0", "Creative Commons Zero", "Unlicense"),
        (
            "This is free and unencumbered software released into the public domain",
            "dedicated to the public domain",
        ),
    ),
    "proprietary": LicenseFamily(
        (),
        (
            "All rights reserved",
            "Unauthorized copying of this file, via any medium, is strictly prohibited",
            "No part of this publication may be reproduced",
        ),
    ),
}

# Sentences that share vocabulary with the templates but do not declare a licence.
HARD_NEGATIVES = (
    "She studied physics at MIT",
    "The site runs on an Apache web server",
    "The exhibition is open to the general public",
    "You need a license to drive",
    "The bar is licensed under the laws of the state",
    "He was released under the supervision of the court",
    "All seats are reserved",
    "All rights come with duties",
    "The bill passed the House of Commons",
    "A creative approach to attribution",
    "The GNU compiler also runs on BSD",
    "Mozilla makes a web browser",
    "The domain name is public",
    "Permission is granted to leave early",
)
