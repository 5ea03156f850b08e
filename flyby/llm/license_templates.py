"""Templates for licence detection: the standard notices recommended by licence publishers, and bare licence names."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A text pattern for ``label``. Phrases in braces are mandatory. ``weight`` is the score of a perfect match."""

    name: str
    label: str
    text: str
    weight: float = 1.0


# A bare name only identifies the licence family, and may be a mention rather than a grant.
FAMILY_NAME_TEMPLATES = (
    Template("mit-name", "mit", "{MIT License}", 0.5),
    Template("apache-name", "apache", "{Apache License}", 0.5),
    Template("gpl-name", "gpl", "{General Public License}", 0.5),
)

# Opening words of the standard notices.
_NOTICES = {
    "mit": (
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software {without restriction}'
    ),
    "apache-2.0": (
        'Licensed under the {Apache License, Version 2.0} (the "License"); you may not use this file except in '
        "compliance with the License."
    ),
    "bsd": (
        "{Redistribution and use in source and binary forms}, with or without modification, {are permitted} provided "
        "that the following conditions are met"
    ),
    "bsd-3-clause": (
        "nor the names of its contributors may be used to {endorse or promote products} derived from this software "
        "{without specific prior written permission}"
    ),
    "isc": (
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose {with or without fee} is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"
    ),
    "mpl-2.0": "This Source Code Form is subject to the terms of the {Mozilla Public License}, v. {2.0}",
    "epl-2.0": "made available under the terms of the {Eclipse Public License} {2.0}",
    "bsl-1.0": "Distributed under the {Boost Software License}, Version {1.0}",
    "unlicense": "This is {free and unencumbered software} released into the {public domain}",
    "cc0-1.0": "{CC0 1.0}",
}

# Maps each GNU licence label to its name and version.
_GNU_LICENSES = {
    "gpl-2.0": ("GNU General Public License", "2"),
    "gpl-3.0": ("GNU General Public License", "3"),
    "lgpl-2.1": ("GNU Lesser General Public License", "2.1"),
    "lgpl-3.0": ("GNU Lesser General Public License", "3"),
    "agpl-3.0": ("GNU Affero General Public License", "3"),
}

# Creative Commons licence conditions, their valid combinations, and versions.
_CC_CONDITIONS = {
    "by": "Attribution",
    "nc": "NonCommercial",
    "nd": "NoDerivatives",
    "sa": "ShareAlike",
}
_CC_COMBINATIONS = ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
_CC_VERSIONS = ("3.0", "4.0")

# Identifiers that are recognised after an SPDX tag.
_SPDX_LABELS = (
    "mit",
    "apache-2.0",
    "bsd-2-clause",
    "bsd-3-clause",
    "isc",
    "mpl-2.0",
    "epl-2.0",
    "unlicense",
    *_GNU_LICENSES,
)


def _build_standard_templates() -> list[Template]:
    templates = [
        *FAMILY_NAME_TEMPLATES,
        *(Template(f"{label}-notice", label, text) for label, text in _NOTICES.items()),
    ]
    templates += [
        Template("mit-grant", "mit", "under the {MIT License}", 0.9),
        Template("apache-2.0-name", "apache-2.0", "{Apache License, Version 2.0}", 0.9),
        Template(
            "rights-reserved", "all-rights-reserved", "{All rights reserved}", 0.4
        ),
    ]
    for label, (name, version) in _GNU_LICENSES.items():
        notice = (
            f"you can redistribute it and/or modify it under the terms of the {{{name}}} as published by the Free "
            f"Software Foundation, either {{version {version}}} of the License"
        )
        templates.append(Template(f"{label}-notice", label, notice))
        templates.append(
            Template(f"{label}-name", label, f"{{{name}, version {version}}}", 0.9)
        )
    for combination in _CC_COMBINATIONS:
        full_name = "-".join(
            _CC_CONDITIONS[condition] for condition in combination.split("-")
        )
        for version in _CC_VERSIONS:
            label = f"cc-{combination}-{version}"
            templates.append(
                Template(
                    f"{label}-notice",
                    label,
                    f"{{Creative Commons {full_name} {version}}}",
                )
            )
            templates.append(Template(f"{label}-name", label, f"{{{label}}}", 0.9))
    return templates + [
        Template(f"{label}-tag", label, f"{{SPDX-License-Identifier: {label}}}")
        for label in _SPDX_LABELS
    ]


TEMPLATES = tuple(_build_standard_templates())
