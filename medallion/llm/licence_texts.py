"""Notices by which files state their licence, by the label of the licence.

These are the public wordings of the licences' own notices and openings.
"""

# Short phrases that name a licence by themselves.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Words that tell versions and variants apart. A notice with a version is only found with it,
# and a notice is only found with the variants that it names, and no others.
VERSIONS = ["version 1", "version 2", "version 2 1", "version 3"]
VARIANTS = ["lesser general", "library general", "affero general", "noncommercial", "sharealike", "noderivatives"]

_FREE = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
_PUBLISHED = "General Public License as published by the Free Software Foundation; either version "
_LATER = " of the License, or (at your option) any later version."
_VERBATIM = " Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed."

NOTICES = [
    ("mit", "Released under the MIT License."),
    ("mit", "Licensed under the MIT License."),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software",
    ),
    ("apache-2", "Licensed under the Apache License, Version 2.0."),
    (
        "apache-2",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    ("cc-by", "Licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("cc-by-nc", "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0."),
    ("cc-by-sa", "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("gpl-2", "This work is licensed under the GNU General Public License, version 2."),
    ("gpl-3", "This work is licensed under the GNU General Public License, version 3."),
    (
        "gpl-3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License",
    ),
    ("gpl-2", f"{_FREE}{_PUBLISHED}2{_LATER}"),
    ("gpl-2", f"{_FREE}General Public License version 2 as published by the Free Software Foundation."),
    ("gpl-3", f"{_FREE}{_PUBLISHED}3{_LATER}"),
    ("lgpl-2", f"{_FREE}Library {_PUBLISHED}2{_LATER}"),
    ("lgpl-2.1", f"{_FREE}Lesser {_PUBLISHED}2.1{_LATER}"),
    ("lgpl-3", f"{_FREE}Lesser {_PUBLISHED}3{_LATER}"),
    ("agpl-3", f"{_FREE}Affero {_PUBLISHED}3{_LATER}"),
    ("lgpl-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("lgpl-3", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("agpl-3", "This work is licensed under the GNU Affero General Public License, version 3."),
    (
        "gpl-2",
        "GNU General Public License Version 2, June 1991 Copyright (C) 1989, 1991 Free Software Foundation, Inc., "
        f"51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA{_VERBATIM}",
    ),
    (
        "gpl-3",
        "GNU General Public License Version 3, 29 June 2007 Copyright (C) 2007 Free Software Foundation, Inc. "
        f"<https://fsf.org/>{_VERBATIM}",
    ),
    (
        "lgpl-2.1",
        "GNU Lesser General Public License Version 2.1, February 1999 Copyright (C) 1991, 1999 Free Software "
        f"Foundation, Inc. 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA{_VERBATIM}",
    ),
    (
        "lgpl-3",
        "GNU Lesser General Public License Version 3, 29 June 2007 Copyright (C) 2007 Free Software Foundation, Inc. "
        f"<https://fsf.org/>{_VERBATIM}",
    ),
    (
        "agpl-3",
        "GNU Affero General Public License Version 3, 19 November 2007 Copyright (C) 2007 Free Software Foundation, "
        f"Inc. <https://fsf.org/>{_VERBATIM}",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    (
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0.",
    ),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
]
