"""Notice templates for licence detection, in the standard wording of each licence."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A licence notice and the key phrases that a text must contain to match it.

    A template without key phrases is a licence name and must match word for word.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


def _build_gnu_notice(label: str, name: str, version: str) -> LicenseTemplate:
    text = (
        f"is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published "
        f"by the Free Software Foundation, either version {version} of the License, "
        "or (at your option) any later version"
    )
    return LicenseTemplate(label, text, (f"GNU {name}", f"version {version} of"))


NAME_TEMPLATES = (
    LicenseTemplate("mit", "MIT License"),
    LicenseTemplate("apache", "Apache License"),
    LicenseTemplate("gpl", "General Public License"),
)

NOTICE_TEMPLATES = (
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software without restriction",
        ("free of charge", "without restriction"),
    ),
    LicenseTemplate(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
    ),
    LicenseTemplate(
        "gpl-2.0",
        "licensed under the GNU General Public License, version 2",
        ("GNU General Public", "version 2"),
    ),
    LicenseTemplate(
        "gpl-3.0",
        "licensed under the GNU General Public License, version 3",
        ("GNU General Public", "version 3"),
    ),
    _build_gnu_notice("gpl-2.0", "General Public License", "2"),
    _build_gnu_notice("gpl-3.0", "General Public License", "3"),
    _build_gnu_notice("lgpl-2.1", "Lesser General Public License", "2.1"),
    _build_gnu_notice("lgpl-3.0", "Lesser General Public License", "3"),
    _build_gnu_notice("agpl-3.0", "Affero General Public License", "3"),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
        ("with or without fee", "appear in all copies"),
    ),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
    LicenseTemplate(
        "cc0-1.0", "CC0 1.0 Universal Public Domain Dedication", ("CC0 1.0",)
    ),
    LicenseTemplate("cc-by-4.0", "Licensed under CC BY 4.0", ("CC BY 4.0",)),
    LicenseTemplate(
        "cc-by-4.0",
        "Creative Commons Attribution 4.0 International",
        ("Commons Attribution 4.0",),
    ),
    LicenseTemplate("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0", ("CC BY-SA 4.0",)),
    LicenseTemplate(
        "cc-by-sa-4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International",
        ("Attribution-ShareAlike 4.0",),
    ),
    LicenseTemplate("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0", ("CC BY-NC 4.0",)),
    LicenseTemplate(
        "cc-by-nc-4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International",
        ("NonCommercial 4.0",),
    ),
    LicenseTemplate(
        "all-rights-reserved", "All rights reserved", ("All rights reserved",)
    ),
)

TEMPLATES = NAME_TEMPLATES + NOTICE_TEMPLATES
