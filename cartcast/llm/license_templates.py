"""Built-in licence templates: common notices, grant clauses and full licence texts."""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from cartcast.session import create_small_df

# Phrases that precede the licence name in a one-line notice.
NOTICE_OPENINGS = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "Available under",
    "This work is licensed under",
    "This project is licensed under",
    "This software is distributed under the terms of",
)

# Maps each SPDX identifier to its licence family and the names used in notices.
LICENSES = {
    "MIT": ("permissive", ["the MIT License"]),
    "ISC": ("permissive", ["the ISC License"]),
    "BSD-2-Clause": ("permissive", ["the BSD 2-Clause License"]),
    "BSD-3-Clause": ("permissive", ["the BSD 3-Clause License"]),
    "Apache-2.0": (
        "permissive",
        ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    ),
    "CC-BY-4.0": (
        "permissive",
        ["CC BY 4.0", "a Creative Commons Attribution 4.0 International License"],
    ),
    "CC0-1.0": (
        "public_domain",
        ["CC0 1.0", "the CC0 1.0 Universal Public Domain Dedication"],
    ),
    "Unlicense": ("public_domain", ["the Unlicense"]),
    "MPL-2.0": ("copyleft", ["the Mozilla Public License, version 2.0"]),
    "LGPL-2.1": ("copyleft", ["the GNU Lesser General Public License, version 2.1"]),
    "LGPL-3.0": ("copyleft", ["the GNU Lesser General Public License, version 3"]),
    "GPL-2.0": ("copyleft", ["the GNU General Public License, version 2", "the GPLv2"]),
    "GPL-3.0": ("copyleft", ["the GNU General Public License, version 3", "the GPLv3"]),
    "AGPL-3.0": ("copyleft", ["the GNU Affero General Public License, version 3"]),
    "CC-BY-SA-4.0": (
        "copyleft",
        [
            "CC BY-SA 4.0",
            "a Creative Commons Attribution-ShareAlike 4.0 International License",
        ],
    ),
    "CC-BY-NC-4.0": (
        "restricted",
        [
            "CC BY-NC 4.0",
            "a Creative Commons Attribution-NonCommercial 4.0 International License",
        ],
    ),
    "CC-BY-ND-4.0": (
        "restricted",
        [
            "CC BY-ND 4.0",
            "a Creative Commons Attribution-NoDerivatives 4.0 International License",
        ],
    ),
    "CC-BY-NC-SA-4.0": (
        "restricted",
        [
            "CC BY-NC-SA 4.0",
            "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
        ],
    ),
    "CC-BY-NC-ND-4.0": (
        "restricted",
        [
            "CC BY-NC-ND 4.0",
            "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
        ],
    ),
    "LicenseRef-All-Rights-Reserved": ("restricted", []),
}

GNU_HEADER = (
    "This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as "
    "published by the Free Software Foundation, either version {version} of the License, or (at your option) any "
    "later version."
)

# The grant clause of each licence, as it appears in licence files and source headers.
GRANTS = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions:"
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "BSD-2-Clause": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:"
    ),
    "BSD-3-Clause": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission."
    ),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at"
    ),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at"
    ),
    "LGPL-2.1": GNU_HEADER.format(
        work="library", name="Lesser General Public License", version="2.1"
    ),
    "LGPL-3.0": GNU_HEADER.format(
        work="library", name="Lesser General Public License", version="3"
    ),
    "GPL-2.0": GNU_HEADER.format(
        work="program", name="General Public License", version="2"
    ),
    "GPL-3.0": GNU_HEADER.format(
        work="program", name="General Public License", version="3"
    ),
    "AGPL-3.0": GNU_HEADER.format(
        work="program", name="Affero General Public License", version="3"
    ),
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}

# The text after this marker explains how to apply the licence and is often omitted from copies.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def full_license_texts() -> dict[str, str]:
    """Load the bundled full licence texts, keyed by SPDX identifier.

    Texts in `reconstructed` were derived from a closely related licence by substituting the clauses that differ.
    They prevent misclassification as that related licence and are not authoritative copies.
    """
    license_dir = files("cartcast.llm") / "license_texts"
    paths = [*license_dir.iterdir(), *(license_dir / "reconstructed").iterdir()]
    return {
        path.name.removesuffix(".txt"): path.read_text("utf-8")
        for path in paths
        if path.name.endswith(".txt")
    }


def common_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in templates (`license`, `family`, `text`). Union with your own rows to add more."""
    templates, full_texts = [], full_license_texts()
    for spdx_id, (family, names) in LICENSES.items():
        notices = [f"{prefix} {name}" for prefix in NOTICE_OPENINGS for name in names]
        texts = [f"SPDX-License-Identifier: {spdx_id}", *notices, GRANTS.get(spdx_id)]
        terms, end_marker, appendix = full_texts.get(spdx_id, "").partition(
            END_OF_TERMS
        )
        texts += (
            [terms + end_marker, terms + end_marker + appendix]
            if appendix
            else [terms + end_marker]
        )
        templates += [(spdx_id, family, text) for text in texts if text]
    return create_small_df(
        spark, templates, "license string, family string, text string"
    )
