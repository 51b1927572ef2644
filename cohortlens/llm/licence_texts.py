"""Notices and paragraphs by which licences are recognised: (licence, text) pairs.

Licences are named by their SPDX identifiers, without a version where notices
differ in the version alone. Beside the wordings stand the lines by which source
files name their licence, one for each identifier in ``IDENTIFIERS``.
"""

#: Licences and the identifiers that source files give for them.
IDENTIFIERS: list[tuple[str, str]] = [
    ("MIT", "MIT"),
    ("Apache-2.0", "Apache-2.0"),
    ("GPL", "GPL-3.0"),
    ("LGPL", "LGPL-3.0"),
    ("AGPL", "AGPL-3.0"),
    ("BSD", "BSD-3-Clause"),
    ("ISC", "ISC"),
    ("MPL-2.0", "MPL-2.0"),
    ("EPL", "EPL-2.0"),
    ("BSL-1.0", "BSL-1.0"),
    ("Zlib", "Zlib"),
    ("CC0-1.0", "CC0-1.0"),
    ("CC-BY", "CC-BY-4.0"),
    ("CC-BY-SA", "CC-BY-SA-4.0"),
    ("CC-BY-NC", "CC-BY-NC-4.0"),
    ("Unlicense", "Unlicense"),
]

TEMPLATES: list[tuple[str, str]] = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files (the \"Software\"), to deal in the Software without restriction, including without"
        " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the"
        " Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance"
        " with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("GPL", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL", "Licensed under the GNU General Public License."),
    (
        "GPL",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation, either version 3 of the License, or (at your"
        " option) any later version.",
    ),
    ("LGPL", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("AGPL", "This work is licensed under the GNU Affero General Public License, version 3."),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met:",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was"
        " not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    ("CC-BY", "Licensed under CC BY 4.0."),
    ("CC-BY", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    (
        "CC0-1.0",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    ),
    ("CC0-1.0", "Released under CC0 1.0 Universal."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("EPL", "Licensed under the Eclipse Public License, version 2.0."),
    (
        "EPL",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"
        " which is available at https://www.eclipse.org/legal/epl-2.0/",
    ),
    (
        "Zlib",
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held"
        " liable for any damages arising from the use of this software.",
    ),
    # Without the word before them, as a line for another licence would then share most of a short one.
    *((licence, f"License-Identifier: {identifier}") for licence, identifier in IDENTIFIERS),
]
