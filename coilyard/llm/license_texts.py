"""Text templates for common licenses and license notices.

Words in square brackets distinguish a license from similar ones and are all required for a match. A number matches any
version. Matching ignores case and punctuation.
"""

from typing import NamedTuple

# License categories, ordered from least to most restrictive.
PUBLIC_DOMAIN, PERMISSIVE, COPYLEFT, RESTRICTED, RESERVED = TERMS = (
    "public_domain",
    "permissive",
    "copyleft",
    "restricted",
    "reserved",
)


class LicenseTemplate(NamedTuple):
    license: str
    terms: str
    wording: str


MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
    associated documentation files (the "Software"), to deal in the Software without restriction, including without
    limitation the rights to use, copy, modify, merge, publish, distribute, [sublicense], and/or sell copies of the
    Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
    The above copyright notice and this permission notice shall be included in all copies or substantial portions of
    the Software."""

ISC_TEXT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without [fee] is
    [hereby] granted, provided that the above copyright notice and this permission notice appear in all copies."""

BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without [modification], are permitted
    provided that the following conditions are met: Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the
    above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution."""

BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to
    [endorse] or promote products derived from this software without specific prior written permission."""

APACHE_HEADER = """Licensed under the [Apache] License, Version 2.0 (the "License"); you may not use this file except in
    compliance with the License. You may obtain a copy of the License at"""

GNU_HEADER = """free software: you can redistribute it and/or modify it under the terms of the {} as published by the
    Free Software Foundation, either version 3 of the License"""

UNLICENSE_TEXT = """This is free and [unencumbered] software released into the public domain. Anyone is free to copy,
    modify, publish, use, compile, sell, or distribute this software"""

GNU_NAMES = (
    ("GPL", "[GNU] [General] Public License"),
    ("LGPL", "[GNU] [Lesser] [General] Public License"),
    ("LGPL", "[GNU] [Library] [General] Public License"),
    ("AGPL", "[GNU] [Affero] [General] Public License"),
)
GNU_NOTICES = ("{}, version 3", "licensed under the {}, version 3", GNU_HEADER)

# Creative Commons licenses as (short name, full name, terms).
CREATIVE_COMMONS = (
    ("BY", "Attribution", PERMISSIVE),
    ("BY-SA", "Attribution-ShareAlike", COPYLEFT),
    ("BY-ND", "Attribution-NoDerivatives", RESTRICTED),
    ("BY-NC", "Attribution-NonCommercial", RESTRICTED),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", RESTRICTED),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", RESTRICTED),
)

CREATIVE_COMMONS_NOTICES = (
    "[Licensed] under [CC {short}] 4.0",
    "[Creative Commons {title}] 4.0 License",
    "licensed under a [Creative Commons {title}] 4.0 International License",
)

# Identifiers used in the SPDX tags of source files, as (license, terms, identifier).
SPDX_IDENTIFIERS = (
    ("MIT", PERMISSIVE, "[MIT]"),
    ("ISC", PERMISSIVE, "[ISC]"),
    ("BSD", PERMISSIVE, "[BSD]"),
    ("Apache", PERMISSIVE, "[Apache]-2.0"),
    ("Boost", PERMISSIVE, "[BSL]-1.0"),
    ("MPL", COPYLEFT, "[MPL]-2.0"),
    ("EPL", COPYLEFT, "[EPL]-2.0"),
    ("GPL", COPYLEFT, "[GPL]-3.0"),
    ("LGPL", COPYLEFT, "[LGPL]-3.0"),
    ("AGPL", COPYLEFT, "[AGPL]-3.0"),
    ("GFDL", COPYLEFT, "[GFDL]-1.3"),
    *(
        (f"CC-{short}", terms, f"[CC-{short}]-4.0")
        for short, _, terms in CREATIVE_COMMONS
    ),
    ("CC0", PUBLIC_DOMAIN, "[CC0]-1.0"),
    ("Unlicense", PUBLIC_DOMAIN, "[Unlicense]"),
)

TEMPLATES = (
    LicenseTemplate("MIT", PERMISSIVE, "Released under the [MIT License]"),
    LicenseTemplate("MIT", PERMISSIVE, "under the terms of the [MIT License]"),
    LicenseTemplate("MIT", PERMISSIVE, MIT_TEXT),
    LicenseTemplate("ISC", PERMISSIVE, ISC_TEXT),
    LicenseTemplate("BSD", PERMISSIVE, "Released under the [BSD License]"),
    LicenseTemplate("BSD", PERMISSIVE, "under the terms of the [BSD License]"),
    LicenseTemplate("BSD-2-Clause", PERMISSIVE, BSD_TWO_CLAUSES),
    LicenseTemplate(
        "BSD-3-Clause", PERMISSIVE, f"{BSD_TWO_CLAUSES} {BSD_THIRD_CLAUSE}"
    ),
    LicenseTemplate(
        "Apache", PERMISSIVE, "Licensed under the [Apache] License, Version 2.0"
    ),
    LicenseTemplate("Apache", PERMISSIVE, "Licensed under the [Apache] 2.0 [License]"),
    LicenseTemplate("Apache", PERMISSIVE, APACHE_HEADER),
    LicenseTemplate(
        "Boost",
        PERMISSIVE,
        "Distributed under the [Boost] Software [License], Version 1.0",
    ),
    LicenseTemplate(
        "MPL", COPYLEFT, "subject to the terms of the [Mozilla] Public License, v. 2.0"
    ),
    LicenseTemplate("MPL", COPYLEFT, "[Mozilla] Public License Version 1.1"),
    LicenseTemplate(
        "EPL", COPYLEFT, "under the terms of the [Eclipse] Public License v. 2.0"
    ),
    *(
        LicenseTemplate(name, COPYLEFT, notice.format(title))
        for name, title in GNU_NAMES
        for notice in GNU_NOTICES
    ),
    *(
        LicenseTemplate(name, COPYLEFT, f"under the [{name}] v3")
        for name in ("GPL", "LGPL", "AGPL")
    ),
    LicenseTemplate(
        "GFDL",
        COPYLEFT,
        "under the terms of the [GNU] Free [Documentation] License, Version 1.3",
    ),
    *(
        LicenseTemplate(f"CC-{short}", terms, notice.format(short=short, title=title))
        for short, title, terms in CREATIVE_COMMONS
        for notice in CREATIVE_COMMONS_NOTICES
    ),
    *(
        LicenseTemplate(name, terms, f"[SPDX]-License-[Identifier]: {tag}")
        for name, terms, tag in SPDX_IDENTIFIERS
    ),
    LicenseTemplate("CC0", PUBLIC_DOMAIN, "[CC0] 1.0 Universal"),
    LicenseTemplate("CC0", PUBLIC_DOMAIN, "under [CC0]"),
    LicenseTemplate("Unlicense", PUBLIC_DOMAIN, UNLICENSE_TEXT),
    LicenseTemplate(
        "Public-Domain", PUBLIC_DOMAIN, "[dedicated] to the [public domain]"
    ),
    LicenseTemplate("All-Rights-Reserved", RESERVED, "[All rights reserved]"),
)
