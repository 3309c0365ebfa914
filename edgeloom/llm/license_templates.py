"""License templates for the license scanner. Labels are lowercase SPDX identifiers where one exists."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product


@dataclass(frozen=True)
class LicenseTemplate:
    """A text template that identifies the license ``label``.

    ``key_phrases`` are the parts of the text that must match verbatim. If there are none, the entire text must match.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Unversioned names of the four most common licenses.
BASE_TEMPLATES = (
    LicenseTemplate("gpl", "GNU General Public License"),
    LicenseTemplate("apache", "Apache License"),
    LicenseTemplate("cc-by", "CC BY"),
    LicenseTemplate("mit", "MIT License"),
)

# Versioned public licenses, as identifier prefix -> (full name, space-separated versions).
LICENSE_FAMILIES = {
    "afl": ("Academic Free License", "2.1 3.0"),
    "agpl": ("GNU Affero General Public License", "3.0"),
    "apache": ("Apache License", "1.1 2.0"),
    "artistic": ("Artistic License", "1.0 2.0"),
    "bsl": ("Boost Software License", "1.0"),
    "busl": ("Business Source License", "1.1"),
    "cddl": ("Common Development and Distribution License", "1.0 1.1"),
    "epl": ("Eclipse Public License", "1.0 2.0"),
    "eupl": ("European Union Public Licence", "1.1 1.2"),
    "gfdl": ("GNU Free Documentation License", "1.2 1.3"),
    "gpl": ("GNU General Public License", "2.0 3.0"),
    "lgpl": ("GNU Lesser General Public License", "2.1 3.0"),
    "mpl": ("Mozilla Public License", "1.1 2.0"),
    "odbl": ("Open Database License", "1.0"),
    "ofl": ("SIL Open Font License", "1.1"),
    "sspl": ("Server Side Public License", "1.0"),
}
# Families whose notices state whether later versions apply, and families whose unversioned name needs no template.
GNU_FAMILIES = ("agpl", "gfdl", "gpl", "lgpl")
SPECIALLY_NAMED_FAMILIES = ("apache", "artistic", "gpl")

# SPDX identifiers of other public licenses.
SPDX_IDENTIFIERS = "0bsd bsd-2-clause bsd-3-clause bsd-4-clause cc0-1.0 isc mit mit-0 ms-pl psf-2.0 unlicense wtfpl zlib"

# Creative Commons license terms, as label suffix -> spelling variants.
CC_COMMERCIAL_TERMS = {"": [""], "-nc": ["NonCommercial", "Non-Commercial"]}
CC_ADAPTATION_TERMS = {
    "": [""],
    "-nd": ["NoDerivatives", "NoDerivs", "No Derivatives", "No Derivative Works"],
    "-sa": ["ShareAlike", "Share Alike"],
}

# Additional public license names, plus the "All rights reserved" notice.
NAME_TEMPLATES = (
    LicenseTemplate("bsd", "BSD License"),
    *(
        LicenseTemplate(f"bsd-{n}-clause", name)
        for n in (2, 3, 4)
        for name in (f"BSD {n}-Clause", f"{n}-Clause BSD")
    ),
    LicenseTemplate("isc", "ISC License"),
    LicenseTemplate("zlib", "zlib License"),
    LicenseTemplate("ms-pl", "Microsoft Public License"),
    LicenseTemplate("psf-2.0", "Python Software Foundation License"),
    LicenseTemplate("cc0-1.0", "CC0 1.0"),
    LicenseTemplate("cc0-1.0", "creativecommons.org/publicdomain/zero/1.0"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
)

# Standard opening clauses of public licenses whose text does not include the license name.
NOTICE_TEMPLATES = (
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
        ("permission is hereby granted", "without restriction"),
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
        ("redistribution and use", "are permitted"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted",
        ("with or without fee", "is hereby granted"),
    ),
    LicenseTemplate(
        "zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial "
        "applications, and to alter it and redistribute it freely",
        ("permission is granted to anyone", "redistribute it freely"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered", "public domain"),
    ),
)


def _generate_versioned_templates() -> Iterator[LicenseTemplate]:
    """Yield templates for each family name and for each version's identifier and common name variants."""
    for family, (name, versions) in LICENSE_FAMILIES.items():
        if family not in SPECIALLY_NAMED_FAMILIES:
            yield LicenseTemplate(family, name)
        for version in versions.split():
            label, short_version = f"{family}-{version}", version.removesuffix(".0")
            for text in (
                label,
                f"{name} {version}",
                f"{name}, version {short_version}",
                f"{name}, v. {short_version}",
            ):
                yield LicenseTemplate(label, text)
            yield LicenseTemplate(label, f"{name} v{short_version}")
            if family in GNU_FAMILIES:
                yield LicenseTemplate(label, f"{family}v{short_version}")
                yield from (
                    LicenseTemplate(f"{label}-{scope}", f"{label}-{scope}")
                    for scope in ("only", "or-later")
                )
                yield from _generate_gnu_notice_templates(
                    label, name, f"version {short_version}"
                )


def _generate_gnu_notice_templates(
    label: str, name: str, version: str
) -> Iterator[LicenseTemplate]:
    """Yield templates for the standard GNU license grant, without and with the "any later version" clause."""
    grant = f"{name} as published by the Free Software Foundation, either {version} of the License"
    yield LicenseTemplate(label, grant, (name, version))
    yield LicenseTemplate(
        f"{label}-or-later",
        f"{grant}, or (at your option) any later version",
        (name, version, "any later"),
    )


def _generate_creative_commons_templates() -> Iterator[LicenseTemplate]:
    """Yield templates for the abbreviations, URLs and full names of the six Creative Commons licenses."""
    for (use_suffix, use_names), (adaptation_suffix, adaptation_names) in product(
        CC_COMMERCIAL_TERMS.items(), CC_ADAPTATION_TERMS.items()
    ):
        label = f"cc-by{use_suffix}{adaptation_suffix}"
        if use_suffix or adaptation_suffix:
            yield LicenseTemplate(label, label)
        yield LicenseTemplate(
            label, f"creativecommons.org/licenses/by{use_suffix}{adaptation_suffix}"
        )
        for names in product(use_names, adaptation_names):
            yield LicenseTemplate(
                label, " ".join(["Creative Commons Attribution", *filter(None, names)])
            )


DEFAULT_TEMPLATES = (
    *NAME_TEMPLATES,
    *NOTICE_TEMPLATES,
    *(
        LicenseTemplate(label, f"SPDX-License-Identifier: {label}")
        for label in SPDX_IDENTIFIERS.split()
    ),
    *_generate_versioned_templates(),
    *_generate_creative_commons_templates(),
)
