"""Notice templates for common licences, and labelled training paragraphs generated from them."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from random import Random

UNKNOWN = "unknown"

# Each family's common one-line notices, its SPDX tag and the opening of its published text.
TEMPLATES = {
    "Apache": (
        "Licensed under the Apache License, Version 2.0",
        "under the Apache 2.0 license",
        "SPDX-License-Identifier: Apache-2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "BSD": (
        "under the BSD 3-Clause License",
        "governed by a BSD-style license",
        "SPDX-License-Identifier: BSD",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0",
        "under a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0",
        "Licensed under CC BY-NC-SA 4.0",
        "Licensed under CC BY-NC-ND 4.0",
        "under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0",
        "under a Creative Commons Attribution-ShareAlike 4.0 International License",
        "under the Creative Commons Attribution-ShareAlike License",
    ),
    "GPL": (
        "under the GNU General Public License, version 3",
        "under the GNU Affero General Public License",
        "under the GNU GPL",
        "SPDX-License-Identifier: GPL",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ),
    "LGPL": (
        "under the GNU Lesser General Public License",
        "under the GNU LGPL",
        "SPDX-License-Identifier: LGPL",
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation",
    ),
    "MIT": (
        "Released under the MIT License",
        "under the terms of the MIT license",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    "MPL": (
        "under the Mozilla Public License",
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    "proprietary": (
        "All rights reserved",
        "No part of this publication may be reproduced without the prior written permission",
        "Unauthorized copying of this file, via any medium, is strictly prohibited",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain",
        "dedicated to the public domain",
        "CC0 1.0 Universal",
    ),
}

# Phrases that commonly precede a notice.
NOTICE_PREFIXES = (
    "",
    "This work is licensed",
    "This project is distributed",
    "Text is available",
    "Copyright (c) 2019 the authors.",
)
# Also a common prefix; the licence notice that follows it takes precedence.
RIGHTS_RESERVED_NOTICE = "Copyright 2021. All rights reserved."

# Sentences that use licence vocabulary but grant or reserve nothing, or name an unsupported licence.
HARD_NEGATIVES = (
    "She renewed her driving license under the new rules.",
    "The general public is free to visit the foundation.",
    "He studied at MIT and was released from his contract.",
    "The Apache web server reached version 2.0 long ago.",
    "All seats are reserved, and all rights come with duties.",
    "The House of Commons found a creative use for the library.",
    "You may not park here without written permission.",
    "The gnu lives under the trees of the public park.",
    "Mozilla published the source code of this program.",
    "The domain is in the public register.",
    "Licensed under the Eclipse Public License, version 2.0.",
    "Released under the terms of the Artistic License.",
    "SPDX-License-Identifier: Zlib",
)


def generate_labelled_paragraphs(
    templates: Mapping[str, Sequence[str]],
    plain_texts: Sequence[str],
    n_variants: int,
    rng: Random,
) -> Iterator[tuple[str, str]]:
    """Yield (paragraph, family) for ``plain_texts`` and variants of each notice and hard negative.

    Variants are augmented by randomly adding a prefix, dropping a word or adding surrounding text.
    """
    yield from ((paragraph, UNKNOWN) for paragraph in plain_texts)
    for family, notices in {**templates, UNKNOWN: HARD_NEGATIVES}.items():
        prefixes = (
            NOTICE_PREFIXES
            if family == UNKNOWN
            else (*NOTICE_PREFIXES, RIGHTS_RESERVED_NOTICE)
        )
        for notice in notices * n_variants:
            words = notice.split()
            if len(words) > 6 and rng.random() < 0.5:
                lowercase_indices = [
                    i for i, word in enumerate(words) if word.islower()
                ]
                del words[rng.choice(lowercase_indices or [0])]
            before, after = (
                rng.choice(plain_texts) if plain_texts and rng.random() < 0.3 else ""
                for _ in range(2)
            )
            yield " ".join([before, rng.choice(prefixes), *words, after]), family
