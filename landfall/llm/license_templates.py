"""Reference text for each licence family: common names, SPDX identifiers and standard notices."""

from typing import NamedTuple


class LicenseFamily(NamedTuple):
    names: tuple[str, ...] = ()
    identifiers: tuple[str, ...] = ()
    notices: tuple[str, ...] = ()


def _gnu_family(name: str, short_name: str) -> LicenseFamily:
    notice = (
        "This program is free software: you can redistribute it and/or modify it under the terms of the "
        f"{name} as published by the Free Software Foundation."
    )
    return LicenseFamily(
        (f"the {name}", f"the GNU {short_name}"),
        (f"{short_name}-3.0-or-later",),
        (notice,),
    )


def _creative_commons_family(variants: dict[str, str]) -> LicenseFamily:
    names = [
        name
        for code, title in variants.items()
        for name in (f"CC {code}", f"a Creative Commons {title} License")
    ]
    return LicenseFamily(tuple(names), tuple(f"CC-{code}-4.0" for code in variants))


LICENSE_FAMILIES = {
    "agpl": _gnu_family("GNU Affero General Public License", "AGPL"),
    "apache": LicenseFamily(
        ("the Apache License, Version 2.0",),
        ("Apache-2.0",),
        (
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
            "compliance with the License.",
            "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        ),
    ),
    "bsd": LicenseFamily(
        ("the BSD License", "the BSD 3-Clause License"),
        ("BSD-3-Clause",),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met.",
            "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        ),
    ),
    "cc-by": _creative_commons_family({"BY": "Attribution"}),
    "cc-by-nc": _creative_commons_family(
        {
            "BY-NC": "Attribution-NonCommercial",
            "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
            "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
        }
    ),
    "cc-by-nd": _creative_commons_family({"BY-ND": "Attribution-NoDerivatives"}),
    "cc-by-sa": _creative_commons_family({"BY-SA": "Attribution-ShareAlike"}),
    "epl": LicenseFamily(
        ("the Eclipse Public License",),
        ("EPL-2.0",),
        (
            "This program and the accompanying materials are made available under the terms of the Eclipse Public "
            "License 2.0.",
        ),
    ),
    "gfdl": LicenseFamily(
        ("the GNU Free Documentation License",),
        ("GFDL-1.3-or-later",),
        (
            "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
            "Documentation License.",
        ),
    ),
    "gpl": _gnu_family("GNU General Public License", "GPL"),
    "isc": LicenseFamily(
        ("the ISC License",),
        ("ISC",),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted.",
        ),
    ),
    "lgpl": _gnu_family("GNU Lesser General Public License", "LGPL"),
    "mit": LicenseFamily(
        ("the MIT License",),
        ("MIT",),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            'associated documentation files (the "Software"), to deal in the Software without restriction.',
        ),
    ),
    "mpl": LicenseFamily(
        ("the Mozilla Public License",),
        ("MPL-2.0",),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ),
    ),
    "proprietary": LicenseFamily(
        notices=(
            "All rights reserved.",
            "No part of this publication may be reproduced without the prior written permission of the publisher.",
            "Unauthorized copying of this file is strictly prohibited. Proprietary and confidential.",
        )
    ),
    "public-domain": LicenseFamily(
        ("CC0 1.0 Universal", "the Unlicense"),
        ("CC0-1.0", "Unlicense"),
        (
            "This is free and unencumbered software released into the public domain.",
            "This work has been dedicated to the public domain.",
        ),
    ),
}

# Common phrasings of a licence grant, formatted with the licence name.
GRANT_TEMPLATES = (
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
    "Distributed under {}.",
)

# Synthetic sentences that share vocabulary with licences but grant nothing. Used to train the unknown class.
HARD_NEGATIVES = (
    "You may not drive without a valid license.",
    "The restaurant is licensed under the city's new rules.",
    "A new version of the software was released under pressure from customers.",
    "The prisoner was released under the terms of an amnesty.",
    "They studied at MIT and now work for a foundation.",
    "Wir fahren mit dem Zug und mit dem Bus.",
    "The Apache lived in the mountains of the southwest.",
    "The museum is open to the general public free of charge.",
    "All seats are reserved, and all members have equal rights.",
    "Please copy this file and cc me on the reply.",
    "A creative speech was given in the House of Commons.",
    "The public watched the eclipse from the roof.",
    "The gnu is an antelope, and the lesser kudu is another.",
    "Permission to land was granted provided that the weather conditions are met.",
    "This work was published by the university and distributed to schools.",
    "The domain name is the subject of a dispute with Mozilla.",
    "The source code and documentation of the program can be found online.",
)


def templates() -> list[tuple[str, str]]:
    """Return all ``(family, text)`` templates used to train the classifier and confirm its predictions."""
    return [
        (family, text)
        for family, (names, identifiers, notices) in LICENSE_FAMILIES.items()
        for text in (
            *(grant.format(name) for name in names for grant in GRANT_TEMPLATES),
            *(f"SPDX-License-Identifier: {identifier}" for identifier in identifiers),
            *notices,
        )
    ]
