"""Text templates that the license scan uses to detect common public licenses."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A passage that identifies a license. Without ``key_phrases``, the full text must match."""

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Names of the three most common license families.
LICENSE_NAMES = (
    LicenseTemplate("mit", "MIT License"),
    LicenseTemplate("apache", "Apache License"),
    LicenseTemplate("gpl", "General Public License"),
)

# Additional license names and distinctive sentences from the published license texts.
LICENSE_NOTICES = (
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
        ("hereby granted", "free of charge"),
    ),
    LicenseTemplate(
        "apache", "www.apache.org/licenses/LICENSE-2.0", ("apache.org/licenses",)
    ),
    LicenseTemplate("lgpl", "Lesser General Public License"),
    LicenseTemplate("agpl", "Affero General Public License"),
    LicenseTemplate("mpl", "Mozilla Public License"),
    LicenseTemplate("epl", "Eclipse Public License"),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        ("with or without fee", "hereby granted"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered", "public domain"),
    ),
    LicenseTemplate("cc0", "CC0 1.0"),
    LicenseTemplate("cc-by", "CC BY 4.0"),
    LicenseTemplate("cc-by", "Creative Commons Attribution 4.0"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
)

# Machine-readable tags for the license families whose SPDX identifiers start with their label.
LICENSE_TAGS = tuple(
    LicenseTemplate(label, f"SPDX-License-Identifier: {label}")
    for label in "mit apache gpl lgpl agpl mpl epl bsd isc unlicense cc0".split()
)

TEMPLATES = (*LICENSE_NAMES, *LICENSE_NOTICES, *LICENSE_TAGS)
