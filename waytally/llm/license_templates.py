"""Default license texts and notices for the license scanner."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A license text variant. A match must include the `required` words, which distinguish it from similar licenses."""

    license: str
    family: str
    text: str
    required: str = ""


# Ordered from most to least restrictive.
FAMILIES = ("proprietary", "restricted", "copyleft", "permissive", "public_domain")

# Each entry is (SPDX identifier, family, required words, names used in notices).
_LICENSE_NAMES = (
    ("MIT", "permissive", "MIT", ["the MIT License"]),
    ("ISC", "permissive", "ISC", ["the ISC License"]),
    ("BSD-2-Clause", "permissive", "BSD 2", ["the BSD 2-Clause License"]),
    ("BSD-3-Clause", "permissive", "BSD 3", ["the BSD 3-Clause License"]),
    (
        "Apache-2.0",
        "permissive",
        "Apache 2",
        ["the Apache License, Version 2.0", "Apache 2.0"],
    ),
    ("MPL-2.0", "copyleft", "Mozilla 2", ["the Mozilla Public License, version 2.0"]),
    (
        "GPL-2.0",
        "copyleft",
        "General GPL 2",
        ["the GNU General Public License, version 2", "the GPL 2.0"],
    ),
    (
        "GPL-3.0",
        "copyleft",
        "General GPL 3",
        ["the GNU General Public License, version 3", "the GPL 3.0"],
    ),
    (
        "LGPL-2.1",
        "copyleft",
        "Lesser 2",
        ["the GNU Lesser General Public License, version 2.1"],
    ),
    (
        "LGPL-3.0",
        "copyleft",
        "Lesser 3",
        ["the GNU Lesser General Public License, version 3"],
    ),
    (
        "AGPL-3.0",
        "copyleft",
        "Affero 3",
        ["the GNU Affero General Public License, version 3"],
    ),
    ("GFDL", "copyleft", "Documentation", ["the GNU Free Documentation License"]),
    ("CC0-1.0", "public_domain", "CC0", ["CC0 1.0"]),
)
_NOTICE_PREFIXES = (
    "licensed under",
    "released under",
    "distributed under",
    "this work is licensed under",
)

# Creative Commons license conditions, and the family of each combination.
_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CREATIVE_COMMONS = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-ND": "restricted",
    "BY-NC": "restricted",
    "BY-NC-SA": "restricted",
    "BY-NC-ND": "restricted",
}

# License grants and standard headers, as published by the license stewards.
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

_BSD_THIRD_CLAUSE = """ 3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{name} Public License as published by the Free Software Foundation, either version {version} of the License, or (at
your option) any later version."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means."""


def default_templates() -> list[Template]:
    """Return templates for common software and content licenses: grants, headers, one-line notices and SPDX tags."""
    templates = [
        Template("all-rights-reserved", "proprietary", "All rights reserved."),
        Template("MIT", "permissive", _MIT_GRANT),
        Template("ISC", "permissive", _ISC_GRANT),
        Template("BSD-2-Clause", "permissive", _BSD_GRANT),
        Template(
            "BSD-3-Clause", "permissive", _BSD_GRANT + _BSD_THIRD_CLAUSE, "endorse"
        ),
        Template("Apache-2.0", "permissive", _APACHE_HEADER, "Apache"),
        Template("MPL-2.0", "copyleft", _MPL_HEADER, "Mozilla"),
        Template(
            "GPL-2.0", "copyleft", _GNU_HEADER.format(name="General", version="2"), "2"
        ),
        Template(
            "GPL-3.0", "copyleft", _GNU_HEADER.format(name="General", version="3"), "3"
        ),
        Template(
            "LGPL-2.1",
            "copyleft",
            _GNU_HEADER.format(name="Lesser General", version="2.1"),
            "Lesser 2",
        ),
        Template(
            "LGPL-3.0",
            "copyleft",
            _GNU_HEADER.format(name="Lesser General", version="3"),
            "Lesser 3",
        ),
        Template(
            "AGPL-3.0",
            "copyleft",
            _GNU_HEADER.format(name="Affero General", version="3"),
            "Affero 3",
        ),
        Template("Unlicense", "public_domain", _UNLICENSE),
    ]
    for spdx_id, family, required_words, names in (
        *_LICENSE_NAMES,
        *map(_make_creative_commons_entry, _CREATIVE_COMMONS),
    ):
        notices = [f"{prefix} {name}" for name in names for prefix in _NOTICE_PREFIXES]
        templates += [
            Template(spdx_id, family, notice, required_words) for notice in notices
        ]
        templates.append(
            Template(spdx_id, family, f"SPDX-License-Identifier: {spdx_id}", spdx_id)
        )
    return templates


def _make_creative_commons_entry(code: str) -> tuple[str, str, str, list[str]]:
    full_name = "-".join(_CONDITIONS[condition] for condition in code.split("-"))
    names = [
        f"CC {code} 4.0",
        f"a Creative Commons {full_name} 4.0 International License",
    ]
    return f"CC-{code}-4.0", _CREATIVE_COMMONS[code], f"{code} {full_name} 4", names
