"""Text templates used for license detection."""

from __future__ import annotations

from dataclasses import dataclass
from pathlib import Path


@dataclass(frozen=True)
class LicenseTemplate:
    """A license label, its reference text, and the minimum fraction of its words a passage must match in order."""

    label: str
    text: str
    min_similarity: float = 0.8


# Phrases that identify a license regardless of context.
KEY_PHRASES = (
    LicenseTemplate("cc-by", "cc by", 1.0),
    LicenseTemplate("gpl", "general public license", 1.0),
    LicenseTemplate("reserved", "all rights reserved", 1.0),
)

# Names of common public licenses and excerpts from their standard notices.
NOTICES = (
    LicenseTemplate("agpl", "Affero General Public License"),
    LicenseTemplate("apache-2.0", "Apache License, Version 2.0", 1.0),
    LicenseTemplate(
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    LicenseTemplate("cc-by", "Creative Commons Attribution"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc0", "CC0 1.0"),
    LicenseTemplate(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    LicenseTemplate("gpl-2.0", "GNU General Public License, version 2", 1.0),
    LicenseTemplate("gpl-3.0", "GNU General Public License, version 3", 1.0),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    LicenseTemplate("lgpl", "Lesser General Public License"),
    LicenseTemplate("mit", "MIT License"),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    LicenseTemplate("mpl", "Mozilla Public License"),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

# SPDX identifiers of common licenses, which source files declare in a one-line tag.
SPDX_IDENTIFIERS = """
    0BSD AGPL-3.0 Apache-2.0 Artistic-2.0 BSD-2-Clause BSD-3-Clause BSL-1.0 CC-BY-4.0 CC-BY-SA-4.0 CC0-1.0 EPL-1.0
    EPL-2.0 EUPL-1.2 GPL-2.0 GPL-3.0 ISC LGPL-2.1 LGPL-3.0 MIT MPL-2.0 Unlicense Zlib
""".split()
SPDX_TAGS = tuple(
    LicenseTemplate(name.lower(), f"SPDX-License-Identifier: {name}", 1.0)
    for name in SPDX_IDENTIFIERS
)


def load_full_text_templates(
    folder: str | Path = Path(__file__).with_name("license_texts"),
) -> tuple[LicenseTemplate, ...]:
    """Load a template from each ``LABEL.txt`` in a local folder. Defaults to the bundled public licenses."""
    return tuple(
        LicenseTemplate(path.stem.lower(), path.read_text("utf-8"))
        for path in sorted(Path(folder).glob("*.txt"))
    )


TEMPLATES = (*KEY_PHRASES, *NOTICES, *SPDX_TAGS, *load_full_text_templates())
