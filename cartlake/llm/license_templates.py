"""Text templates for license detection."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A license text and its similarity threshold; 1 requires a word-for-word match."""

    name: str
    label: str
    text: str
    min_similarity: float = 0.75


# Names of the three most common license families, as exact phrases.
PHRASES = (
    Template("mit phrase", "mit", "MIT License", 1.0),
    Template("apache phrase", "apache", "Apache License", 1.0),
    Template("gpl phrase", "gpl", "General Public License", 1.0),
)

# Grant clauses of public licenses and the standard notices recommended by their stewards.
NOTICES = (
    Template(
        "mit grant",
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software""",
    ),
    Template(
        "apache notice",
        "apache",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
        file except in compliance with the License. You may obtain a copy of the License at""",
    ),
    Template(
        "gpl notice",
        "gpl",
        """This program is free software: you can redistribute it and/or modify it under the terms
        of the GNU General Public License as published by the Free Software Foundation, either
        version 3 of the License, or (at your option) any later version.""",
    ),
    Template("lgpl name", "lgpl", "Lesser General Public License", 1.0),
    Template("agpl name", "agpl", "Affero General Public License", 1.0),
    Template(
        "bsd grant",
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: Redistributions of source code
        must retain the above copyright notice, this list of conditions and the following
        disclaimer.""",
    ),
    Template(
        "isc grant",
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    Template(
        "mpl notice",
        "mpl",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If
        a copy of the MPL was not distributed with this file, You can obtain one at""",
    ),
    Template(
        "unlicense grant",
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free
        to copy, modify, publish, use, compile, sell, or distribute this software""",
    ),
    Template("cc0 name", "cc0", "CC0 1.0", 1.0),
    Template("cc-by code", "cc-by", "CC BY 4.0", 1.0),
    Template("cc-by name", "cc-by", "Creative Commons Attribution 4.0", 1.0),
    Template("cc-by-sa code", "cc-by-sa", "CC BY-SA", 1.0),
    Template(
        "cc-by-sa name", "cc-by-sa", "Creative Commons Attribution-ShareAlike", 1.0
    ),
    Template("cc-by-nc code", "cc-by-nc", "CC BY-NC", 1.0),
    Template(
        "cc-by-nc name", "cc-by-nc", "Creative Commons Attribution-NonCommercial", 1.0
    ),
    Template("cc-by-nd code", "cc-by-nd", "CC BY-ND", 1.0),
    Template(
        "cc-by-nd name", "cc-by-nd", "Creative Commons Attribution-NoDerivatives", 1.0
    ),
)

TEMPLATES = PHRASES + NOTICES
