"""Licence family definitions and training data for the licence classifier."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

UNKNOWN = "unknown"


@dataclass(frozen=True)
class LicenseFamily:
    """A licence family, with its known `titles` and standard notice `passages`."""

    name: str
    titles: tuple[str, ...]
    passages: tuple[str, ...] = ()

    @property
    def templates(self) -> tuple[str, ...]:
        """Reference texts used to confirm a prediction of this family."""
        return self.titles + self.passages


# Titles, SPDX identifiers and standard wording of widely used public licences.
LICENSE_FAMILIES = (
    LicenseFamily(
        "MIT",
        (
            "MIT License",
            "MIT licensed",
            "License: MIT",
            "Expat License",
            "Identifier: MIT",
        ),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files, to deal in the Software without "
            "restriction",
            "The above copyright notice and this permission notice shall be included in all copies "
            "or substantial portions of the Software.",
        ),
    ),
    LicenseFamily(
        "Apache",
        (
            "Apache License",
            "Apache License, Version 2.0",
            "Apache-2.0",
            "Apache Software License",
        ),
        (
            "Licensed to the Apache Software Foundation (ASF) under one or more contributor "
            "license agreements.",
            "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        ),
    ),
    LicenseFamily(
        "BSD",
        (
            "BSD License",
            "BSD 3-Clause License",
            "BSD-2-Clause",
            "BSD-3-Clause",
            "BSD-style",
        ),
        (
            "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met",
            "Redistributions of source code must retain the above copyright notice, this list of "
            "conditions and the following disclaimer.",
        ),
    ),
    LicenseFamily(
        "ISC",
        ("ISC License", "ISC licensed", "License: ISC", "Identifier: ISC"),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with "
            "or without fee is hereby granted",
        ),
    ),
    LicenseFamily(
        "GPL",
        (
            "GNU General Public License",
            "GNU General Public License, version 2",
            "GNU General Public License, version 3",
            "GNU GPL",
            "GPL-2.0",
            "GPL-3.0",
            "GPLv2",
            "GPLv3",
        ),
        (
            "This program is free software: you can redistribute it and/or modify it under the "
            "terms of the GNU General Public License as published by the Free Software Foundation",
        ),
    ),
    LicenseFamily(
        "LGPL",
        (
            "GNU Lesser General Public License",
            "GNU Lesser General Public License, version 3",
            "GNU Library General Public License",
            "GNU LGPL",
            "LGPL-2.1",
            "LGPL-3.0",
            "LGPLv3",
        ),
        (
            "This library is free software; you can redistribute it and/or modify it under the "
            "terms of the GNU Lesser General Public License as published by the Free Software "
            "Foundation",
        ),
    ),
    LicenseFamily(
        "AGPL",
        (
            "GNU Affero General Public License",
            "GNU Affero General Public License, version 3",
            "GNU AGPL",
            "AGPL-3.0",
            "AGPLv3",
        ),
        (
            "This program is free software: you can redistribute it and/or modify it under the "
            "terms of the GNU Affero General Public License as published by the Free Software "
            "Foundation",
        ),
    ),
    LicenseFamily(
        "MPL",
        (
            "Mozilla Public License",
            "Mozilla Public License, v. 2.0",
            "MPL-2.0",
            "MPL 1.1",
        ),
        (
            "If a copy of the MPL was not distributed with this file, You can obtain one at",
        ),
    ),
    LicenseFamily(
        "EPL",
        ("Eclipse Public License", "Eclipse Public License 2.0", "EPL-1.0", "EPL-2.0"),
    ),
    LicenseFamily(
        "CC-BY",
        (
            "CC BY 3.0",
            "CC BY 4.0",
            "CC BY license",
            "Creative Commons Attribution License",
            "Creative Commons Attribution 4.0 International License",
        ),
    ),
    LicenseFamily(
        "CC-BY-SA",
        (
            "CC BY-SA",
            "CC BY-SA 3.0",
            "CC BY-SA 4.0",
            "Creative Commons Attribution-ShareAlike",
            "Creative Commons Attribution-ShareAlike 4.0 International License",
        ),
    ),
    LicenseFamily(
        "CC-BY-NC",
        (
            "CC BY-NC",
            "CC BY-NC 4.0",
            "CC BY-NC-SA 4.0",
            "CC BY-NC-ND 3.0",
            "Creative Commons Attribution-NonCommercial",
            "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
        ),
    ),
    LicenseFamily(
        "CC-BY-ND",
        (
            "CC BY-ND",
            "CC BY-ND 4.0",
            "Creative Commons Attribution-NoDerivs",
            "Creative Commons Attribution-NoDerivatives 4.0 International License",
        ),
    ),
    LicenseFamily(
        "Public-Domain",
        ("CC0", "CC0 1.0 Universal", "Unlicense", "Public Domain Dedication"),
        (
            "This is free and unencumbered software released into the public domain.",
            "This work is in the public domain.",
            "dedicated to the public domain",
        ),
    ),
    LicenseFamily(
        "Proprietary",
        ("proprietary license",),
        (
            "All rights reserved.",
            "Alle Rechte vorbehalten.",
            "Tous droits réservés.",
            "Todos los derechos reservados.",
            "Proprietary and confidential.",
            "Unauthorized copying of this file, via any medium, is strictly prohibited.",
            "No part of this publication may be reproduced without prior written permission.",
        ),
    ),
)

# Format strings that embed a licence title in a notice, or a standard passage in surrounding text.
_NOTICE_TEMPLATES = (
    "{}",
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "This work is licensed under a {}.",
    "Distributed under the terms of the {}.",
    "Text is available under the {}; additional terms may apply.",
    "This Source Code Form is subject to the terms of the {}.",
    "Use of this source code is governed by a {} that can be found in the LICENSE file.",
    'Licensed under the {} (the "License"); you may not use this file except in compliance.',
    "You should have received a copy of the {} along with this program.",
    "Copyright (c) 2019 The Authors. All rights reserved. Published under {}.",
    "SPDX-License-Identifier: {}",
)
_CONTEXT_TEMPLATES = (
    "{}",
    "Copyright (c) 2019 The Authors. {}",
    "Copyright 2004-2023 Example, Inc. {}",
    "{} See the LICENSE file for details.",
    "Home | About | Contact | Privacy {}",
    "{} Thank you for reading this far.",
)
# Hard negatives: licences outside the known families, and prose that only shares words with notices.
_OTHER_LICENSE_TITLES = (
    "Artistic License 2.0",
    "Boost Software License, Version 1.0",
    "European Union Public License, version 1.2",
    "GNU Free Documentation License, version 1.3",
    "Microsoft Public License",
    "Open Government Licence 3.0",
    "SIL Open Font License",
    "Example Community License 4.0 International",
    "same license",
    "zlib License",
)
_NEGATIVE_EXAMPLES = (
    "The general public was invited to the opening of the library.",
    "She studied at MIT and later joined a software foundation.",
    "Wir fahren mit dem Zug und kommen mit Freunden.",
    "The Apache web server restarts after version 2.0 is installed.",
    "Apache Spark reads the source files in parallel.",
    "You need a driving license to rent a car.",
    "All seats were reserved, and all of the rights were sold.",
    "The House of Commons debated a creative plan.",
    "Please cc me by Friday, and attach a copy of the file.",
    "GNU tools and BSD tools differ in their options.",
    "The domain is public, and the work is free of charge.",
    "Permission was granted to use the hall without a fee.",
    "Raleigh, NC and Fargo, ND are served by Example SA.",
    "This program is distributed in the hope that it will be useful.",
    "Alle Gäste kennen ihre Rechte. Tous les droits de douane. Todos los asientos.",
    "It is in the nature of this and that to be as it was, or to end with a few more.",
)


def generate_labelled_paragraphs(
    families: Sequence[LicenseFamily] = LICENSE_FAMILIES,
) -> Iterator[tuple[str, str]]:
    """Yield `(paragraph, family)` for every templated title and passage, plus `UNKNOWN` examples."""
    for family in (
        *families,
        LicenseFamily(UNKNOWN, _OTHER_LICENSE_TITLES, _NEGATIVE_EXAMPLES),
    ):
        for templates, texts in (
            (_NOTICE_TEMPLATES, family.titles),
            (_CONTEXT_TEMPLATES, family.passages),
        ):
            yield from (
                (template.format(text), family.name)
                for template in templates
                for text in texts
            )
