"""Default license phrases and notices, used when the caller provides no templates."""

from pyspark.sql import DataFrame, SparkSession

from mealmill.session import create_small_df

# The most common license declarations, keyed by label. These require an exact word match.
BASE_PHRASES = {
    "mit": "under the MIT License",
    "apache-2": "Apache License, Version 2",
    "cc-by-nc": "CC BY-NC",
}

# Additional license names, mapped to their labels. These also require an exact word match.
PHRASES = {
    "all rights reserved": "all-rights-reserved",
    "GNU Affero General Public License version 3": "agpl-3",
    "GNU General Public License version 2": "gpl-2",
    "GNU General Public License version 3": "gpl-3",
    "GNU Lesser General Public License": "lgpl",
    "GNU Free Documentation License": "gfdl",
    "Mozilla Public License version 2": "mpl-2",
    "BSD 2-Clause License": "bsd-2",
    "BSD 3-Clause License": "bsd-3",
    "CC BY 4.0": "cc-by",
    "CC BY-SA": "cc-by-sa",
    "CC BY-ND": "cc-by-nd",
    "CC0 1.0": "cc0",
    "Creative Commons Attribution 4.0": "cc-by",
    "Creative Commons Attribution-ShareAlike": "cc-by-sa",
    "Creative Commons Attribution-NonCommercial": "cc-by-nc",
    "SPDX-License-Identifier: MIT": "mit",
    "SPDX-License-Identifier: Apache-2.0": "apache-2",
    "SPDX-License-Identifier: GPL-2.0": "gpl-2",
    "SPDX-License-Identifier: GPL-3.0": "gpl-3",
    "SPDX-License-Identifier: BSD-3-Clause": "bsd-3",
}

_GNU_NOTICE = """
    This program is free software: you can redistribute it and/or modify it under the terms of the
    GNU {} as published by the Free Software Foundation, either version {} of the License, or (at
    your option) any later version.
"""

# The grant clauses of public licenses, keyed by label. These are fuzzy-matched to allow small edits.
NOTICES = {
    "mit": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions:
    """,
    "apache-2": """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
    """,
    "bsd": """
        Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: Redistributions of source code
        must retain the above copyright notice, this list of conditions and the following
        disclaimer.
    """,
    "isc": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.
    """,
    "mpl-2": """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at
    """,
    "unlicense": """
        This is free and unencumbered software released into the public domain. Anyone is free to
        copy, modify, publish, use, compile, sell, or distribute this software, either in source
        code form or as a compiled binary, for any purpose, commercial or non-commercial, and by
        any means.
    """,
    "gpl-2": _GNU_NOTICE.format("General Public License", 2),
    "gpl-3": _GNU_NOTICE.format("General Public License", 3),
    "agpl-3": _GNU_NOTICE.format("Affero General Public License", 3),
}


def standard_templates(spark: SparkSession) -> DataFrame:
    """Return the default phrases and notices as templates. A phrase uses its text as its name."""
    rows = [
        *[(text, label, text, True) for label, text in BASE_PHRASES.items()],
        *[(text, label, text, True) for text, label in PHRASES.items()],
        *[(f"{label} notice", label, text, False) for label, text in NOTICES.items()],
    ]
    return create_small_df(
        spark, rows, "name string, label string, text string, exact boolean"
    )
