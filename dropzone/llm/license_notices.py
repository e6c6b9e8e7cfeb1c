"""Wordings that place a text or program under a licence.

Each entry is a licence, named by its SPDX identifier where it has one, and a
wording. A name without ``-or-later`` stands for that version alone or for a
wording that leaves later versions open. Phrases in braces tell a licence from
its relatives and must occur; the rest of a wording may differ a little.

Short notices name the licence after words such as "licensed under the". Long
licences are known by the title or opening of their text, short ones by their
grant and conditions.
"""

from __future__ import annotations

_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
    " documentation files (the \"Software\"), to deal in the Software without restriction, including without"
    " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the"
    " Software"
)
_BSD_START = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
    " the following conditions are met"
)
_BSD_SOURCE = (
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following"
    " disclaimer."
)
_BSD_BINARY = (
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following"
    " disclaimer in the {documentation and/or other materials} provided with the distribution."
)
_BSD_ADVERTISING = (
    "All {advertising materials mentioning features} or use of this software must display the following acknowledgement:"
    " This product includes software developed by the organization."
)
_BSD_NAMES = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or"
    " {promote products derived} from this software without specific prior written permission."
)
_ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"

_TEXTS = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", _MIT_GRANT),
    (
        "MIT-0",
        f"{_MIT_GRANT}, and to permit persons to whom the Software is furnished {{to do so. THE SOFTWARE}} IS PROVIDED"
        " \"AS IS\", WITHOUT WARRANTY OF ANY KIND",
    ),
    ("BSD", _BSD_START),
    ("ISC", f"{_ISC_GRANT} {{granted, provided that}} the above copyright notice and this permission notice appear in all copies"),
    ("0BSD", f"{_ISC_GRANT} {{granted. THE SOFTWARE IS}} PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES"),
    (
        "Zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to"
        " alter it and redistribute it freely, subject to the following restrictions",
    ),
    (
        "BSL-1.0",
        "Permission is hereby granted, free of charge, to any {person or organization} obtaining a copy of the software"
        " and accompanying documentation covered by this license",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish,"
        " use, compile, sell, or distribute this software",
    ),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("CC0-1.0", "have dedicated all copyright and related and neighboring rights to this software to the public domain"),
    ("CC0-1.0", "Creative Commons Legal Code {CC0 1.0 Universal}"),
    ("WTFPL", "Do What The Fuck You Want To Public License"),
    (
        "Unicode-3.0",
        "Permission is hereby granted, free of charge, to any person obtaining {a copy of data files} and any associated"
        " documentation (the \"Data Files\") or software and any associated documentation",
    ),
    ("Apache-2.0", "{Apache License Version 2.0}, January 2004"),
    ("Apache-2.0", "licensed under {either of Apache License, Version 2.0}"),
    ("MIT", "MIT license (LICENSE-MIT or http://opensource.org/licenses/MIT)"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}."),
    ("MPL-2.0", "{Mozilla Public License Version 2.0} 1. Definitions"),
    ("MPL-1.1", "The contents of this file are subject to the {Mozilla Public License Version 1.1}"),
    ("MPL-1.1", "{Mozilla Public License Version 1.1} 1. Definitions"),
    ("EPL-1.0", "{Eclipse Public License - v 1.0} THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE"),
    ("EPL-2.0", "{Eclipse Public License - v 2.0} THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE"),
    ("Artistic-1.0", "The intent of this document is to state the conditions under which a Package may be copied"),
    ("Artistic-2.0", "{The Artistic License 2.0} Copyright (c) 2000-2006, The Perl Foundation"),
    ("GPL-1.0", "{GNU General Public License Version 1, February 1989}"),
    ("GPL-2.0", "{GNU General Public License Version 2, June 1991}"),
    ("GPL-3.0", "{GNU General Public License Version 3, 29 June 2007}"),
    ("LGPL-2.0", "{GNU Library General Public License Version 2, June 1991}"),
    ("LGPL-2.1", "{GNU Lesser General Public License Version 2.1, February 1999}"),
    ("LGPL-3.0", "{GNU Lesser General Public License Version 3, 29 June 2007}"),
    ("AGPL-3.0", "{GNU Affero General Public License Version 3, 19 November 2007}"),
    ("GFDL-1.2", "{GNU Free Documentation License Version 1.2, November 2002}"),
    ("GFDL-1.3", "{GNU Free Documentation License Version 1.3, 3 November 2008}"),
]

_BSD_CONDITIONS = {
    "BSD-2-Clause": [_BSD_SOURCE, _BSD_BINARY],
    "BSD-3-Clause": [_BSD_SOURCE, _BSD_BINARY, _BSD_NAMES],
    "BSD-4-Clause": [_BSD_SOURCE, _BSD_BINARY, _BSD_ADVERTISING, _BSD_NAMES],
}

# Licences of the GNU family: identifier, version, full name and short name.
_GNU = [
    ("GPL-1.0", "1", "General Public License", "GPL"),
    ("GPL-2.0", "2", "General Public License", "GPL"),
    ("GPL-3.0", "3", "General Public License", "GPL"),
    ("LGPL-2.0", "2", "Library General Public License", "LGPL"),
    ("LGPL-2.1", "2.1", "Lesser General Public License", "LGPL"),
    ("LGPL-3.0", "3", "Lesser General Public License", "LGPL"),
    ("AGPL-3.0", "3", "Affero General Public License", "AGPL"),
]
_LATER = ["or later", "or any later version", "or (at your option) any later version"]

# Other licences by the names that short notices use.
_NAMES = {
    "MIT": ["MIT"],
    "ISC": ["ISC"],
    "Zlib": ["zlib"],
    "Unlicense": ["Unlicense"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD", "Modified BSD"],
    "Apache-1.1": ["Apache License, Version 1.1", "Apache Software License, Version 1.1"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache Software License 2.0", "Apache 2.0"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "MPL-1.1": ["Mozilla Public License, Version 1.1", "Mozilla Public License 1.1", "MPL 1.1"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "EPL-1.0": ["Eclipse Public License, Version 1.0", "Eclipse Public License v1.0", "Eclipse Public License 1.0", "EPL 1.0"],
    "EPL-2.0": [
        "Eclipse Public License, Version 2.0", "Eclipse Public License v. 2.0", "Eclipse Public License v2.0",
        "Eclipse Public License 2.0", "EPL 2.0",
    ],
    "EUPL-1.2": ["European Union Public Licence, Version 1.2", "EUPL, Version 1.2", "EUPL 1.2"],
    "OFL-1.1": ["SIL Open Font License, Version 1.1", "SIL Open Font License 1.1"],
    "Artistic-2.0": ["Artistic License 2.0", "Artistic License, Version 2.0"],
    "GFDL-1.2": ["GNU Free Documentation License, Version 1.2"],
    "GFDL-1.3": ["GNU Free Documentation License, Version 1.3"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons CC0", "Creative Commons Zero"],
}
_CREATIVE_COMMONS = {
    "BY": ["Attribution"],
    "BY-SA": ["Attribution-ShareAlike", "Attribution-Share Alike"],
    "BY-NC": ["Attribution-NonCommercial"],
    "BY-ND": ["Attribution-NoDerivatives", "Attribution-NoDerivs"],
    "BY-NC-SA": ["Attribution-NonCommercial-ShareAlike", "Attribution-Noncommercial-Share Alike"],
    "BY-NC-ND": ["Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs"],
}
_VERBS = ["licensed", "released", "distributed", "available", "published", "provided"]


def _named(name: str) -> list[str]:
    """Short notices that name a licence; each has five words at least, so that it has a whole shingle."""
    words = len(name.replace("-", " ").replace(".", " ").split())
    if words >= 3:
        return [f"{{{lead} {name}}}" for lead in ("under the", "terms of the")]
    leads = [f"{verb} under the" for verb in _VERBS] + ["under the terms of the"]
    return [f"{{{lead} {name} License}}" for lead in leads]


def _bsd_notices() -> list[tuple[str, str]]:
    """Conditions of the BSD licences, with numbers and with other list signs."""
    notices = []
    for license, conditions in _BSD_CONDITIONS.items():
        numbered = [f"{number}. {condition}" for number, condition in enumerate(conditions, 1)]
        notices += [(license, " ".join([_BSD_START, *items])) for items in (numbered, conditions)]
    return notices


def _gnu_notices() -> list[tuple[str, str]]:
    notices = []
    for license, version, full, short in _GNU:
        for name in (f"GNU {full}", f"GNU {short}", short):
            for number in (f"version {version}", f"v{version}", version):
                leads = ["under the", "terms of the"] if name != short else ["licensed under the", "terms of the"]
                for lead in leads:
                    notices.append((license, f"{{{lead} {name} {number}}}"))
                    notices += [(f"{license}-or-later", f"{{{lead} {name} {number} {later}}}") for later in _LATER]
        header = (
            f"free software: you can redistribute it and/or modify it under the terms of the {{GNU {full}}} as published"
            f" by the Free Software Foundation, either {{version {version}}}"
            f"{'' if version == '1' else ' of the License'}"
        )
        later = f"{header}, or (at your option) {{any later version}}"
        # the model header at the end of the licence's own text places nothing under it
        model = f"what it does. Copyright (C) <year> {{name of author}} This program is {later}"
        notices += [(license, header), (f"{license}-or-later", later), (license, model)]
    return notices


def _creative_commons_notices() -> list[tuple[str, str]]:
    notices = []
    for kind, names in _CREATIVE_COMMONS.items():
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            license = f"CC-{kind}-{version}"
            notices += [(license, f"{{{lead} CC {kind} {version}}}") for lead in ("under", "under a", "under the")]
            for name in names:
                leads = ("under a", "under the", "terms of the", "conditions of this")
                notices += [(license, f"{{{lead} Creative Commons {name} {version}}}") for lead in leads]
    return notices


LICENSE_NOTICES = [
    *_TEXTS,
    *_bsd_notices(),
    *_gnu_notices(),
    *_creative_commons_notices(),
    *((license, notice) for license, names in _NAMES.items() for name in names for notice in _named(name)),
]
