"""Patterns and rules for detecting common public licences and their notices.

Patterns are Java regular expressions, and ``$1`` in a name refers to a capture group.
Licences are named by their SPDX identifiers.
"""

# Sentences with none of these keywords are filtered out. Every known sentence contains one.
KEYWORDS = (
    "licen[sc]",
    "copyright",
    "©",
    "rights",
    "permission",
    "redistribution",
    "warrant",
    "liable",
    "software",
    "domain",
    "commons",
    "apache",
    "bsd",
    "gpl",
    r"under\W+(?:\w+\W+){0,6}?(?:mit|isc|mpl|cc0?)\b",
)

# (pattern, canonical form) pairs for equivalent phrases. They are applied in order, after
# sentences have been lowercased and their punctuation replaced with single spaces.
EQUIVALENTS = (
    ("licence", "license"),
    ("general public license", "gpl"),
    ("(?:lesser|library) gpl", "lgpl"),
    ("affero gpl", "agpl"),
    ("mozilla public license", "mpl"),
    ("creative commons", "cc"),
    ("cc (?:zero|cc0)", "cc0"),
    ("attribution", "by"),
    ("non ?commercial", "nc"),
    ("share ?alike", "sa"),
    ("no ?deriv(?:s|atives|ative works)", "nd"),
    (r"gplv(?=\d)", "gpl v"),
    (r"(?:\b(?:version|ver|v) ?|(?<=gpl ))(\d)(?![.\d])", "$1.0"),
    (r"\b(?:version|ver|v) ?(?=\d)", ""),
)

_NOT_NEGATED = "(?<!not |never |no longer |n t |not be |not been )"
_LICENSED_UNDER = (
    f"(?:spdx license identifier|{_NOT_NEGATED}"
    "(?:licensed|released|distributed|published|provided|available|modify it|to you) under|"
    f"{_NOT_NEGATED}(?:subject to|governed by))"
    "(?: the terms(?: and conditions)? of)?(?: the| an?)? "
)
_GNU = "(?:gnu )?([al]?gpl)"
_PUBLISHER = "(?: as published by the free software foundation)?"
_GNU_VERSION = rf"{_LICENSED_UNDER}{_GNU}(?: license)?{_PUBLISHER}(?: either)? (\d\.\d)"
_OR_LATER = f"(?: of the license)?{_PUBLISHER} or(?: at your option)?(?: any)? later"

# (sentence id, pattern) pairs for the known sentences, matched after normalisation.
SENTENCE_PATTERNS = (
    ("COPYRIGHT", r"copyright(?: c)? \d{4}"),
    ("RIGHTS-RESERVED", "all rights reserved"),
    (
        "APACHE-NOTICE:$1",
        rf"{_LICENSED_UNDER}apache(?: software)?(?: license)? (\d\.\d)",
    ),
    ("APACHE-TITLE", r"apache license 2\.0 january 2004"),
    (
        "APACHE-COMPLIANCE",
        "you may not use this file except in compliance with the license",
    ),
    ("APACHE-COPY", "you may obtain a copy of the license at"),
    ("APACHE-AS-IS", "distributed under the license is distributed on an as is basis"),
    ("APACHE-SEE", "see the license for the specific language governing permissions"),
    ("GNU-LATER:$1-$2", f"{_GNU_VERSION}{_OR_LATER}"),
    ("GNU-ONLY:$1-$2", f"{_GNU_VERSION}(?!{_OR_LATER})"),
    (
        "GNU-TITLE:$1-$2",
        rf"^{_GNU} (\d\.\d)(?: \d+)? (?:february|june|november) \d{{4}}",
    ),
    (
        "GNU-NO-WARRANTY",
        "distributed in the hope that it will be useful but without any warranty",
    ),
    ("GNU-SEE", f"see the {_GNU} for more details"),
    ("GNU-COPY", f"you should have received a copy of the {_GNU}"),
    ("MPL-NOTICE:$1", rf"{_LICENSED_UNDER}mpl (\d\.\d)"),
    (
        "MIT-NOTICE",
        f"{_LICENSED_UNDER}(?:mit|expat)(?: license|$)|spdx license identifier mit(?! 0)",
    ),
    ("MIT-TITLE", "^(?:the )?mit license(?: mit)?$"),
    (
        "MIT-GRANT",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "MIT-CONDITION",
        "notice and this permission notice shall be included in all copies",
    ),
    ("MIT-AS-IS", "the software is provided as is without warranty of any kind"),
    ("ISC-NOTICE", f"{_LICENSED_UNDER}isc"),
    (
        "ISC-GRANT",
        "permission to use copy modify and(?: or)? distribute this software for any",
    ),
    (
        "ISC-AS-IS",
        "the software is provided as is and the authors? disclaims? all warranties",
    ),
    ("BSD-NOTICE:$1$2", f"{_LICENSED_UNDER}(?:bsd ([234]) clause|([234]) clause bsd)"),
    (
        "BSD-GRANT",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "BSD-SOURCE",
        "redistributions of source code must retain the above copyright notice",
    ),
    (
        "BSD-BINARY",
        "redistributions in binary form must reproduce the above copyright notice",
    ),
    (
        "BSD-ADVERTISING",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "BSD-ENDORSEMENT",
        "be used to endorse or promote products derived from this software",
    ),
    ("BSD-AS-IS", "this software is provided by .{1,200}? as is and any express"),
    ("NO-LIABILITY", "in no event shall .{1,200}? be liable for any"),
    (
        "CC-NOTICE:$1-$2",
        rf"{_LICENSED_UNDER}cc (by(?: nc)?(?: sa| nd)?)(?: license)? (\d\.\d)",
    ),
    ("CC0-NOTICE", f"{_LICENSED_UNDER}cc0"),
    ("UNLICENSE-NOTICE", f"{_LICENSED_UNDER}unlicense"),
    ("UNLICENSE-GRANT", "this is free and unencumbered software"),
    (
        "PUBLIC-DOMAIN",
        f"{_NOT_NEGATED}(?:released into|dedicated to|placed in) the public domain",
    ),
)

# (licence, consecutive sentence ids) pairs. Each rule consumes the sentences it matches, so
# longer sequences must come before the sequences they contain.
RULES = (
    (
        "BSD-4-Clause",
        "BSD-GRANT BSD-SOURCE BSD-BINARY BSD-ADVERTISING BSD-ENDORSEMENT BSD-AS-IS",
    ),
    ("BSD-3-Clause", "BSD-GRANT BSD-SOURCE BSD-BINARY BSD-ENDORSEMENT BSD-AS-IS"),
    ("BSD-2-Clause", "BSD-GRANT BSD-SOURCE BSD-BINARY BSD-AS-IS"),
    ("BSD-$1-Clause", r"BSD-NOTICE:(\S+)"),
    ("MIT", "MIT-GRANT MIT-CONDITION MIT-AS-IS"),
    ("MIT", "MIT-NOTICE"),
    ("ISC", "ISC-GRANT ISC-AS-IS"),
    ("ISC", "ISC-NOTICE"),
    ("Apache-2.0", "APACHE-TITLE"),
    ("Apache-$1", r"APACHE-NOTICE:(\S+)"),
    ("$1-or-later", r"GNU-LATER:(\S+)"),
    ("$1-only", r"GNU-(?:ONLY|TITLE):(\S+)"),
    ("MPL-$1", r"MPL-NOTICE:(\S+)"),
    ("CC-$1", r"CC-NOTICE:(\S+)"),
    ("CC0-1.0", "CC0-NOTICE"),
    ("Unlicense", "UNLICENSE-GRANT PUBLIC-DOMAIN"),
    ("Unlicense", "UNLICENSE-NOTICE"),
    ("LicenseRef-Public-Domain", "PUBLIC-DOMAIN"),
    ("LicenseRef-All-Rights-Reserved", "RIGHTS-RESERVED"),
)

# Copyright and "all rights reserved" notices directly before a licence count as part of it.
PREAMBLE = "(?:(?:COPYRIGHT|RIGHTS-RESERVED) ){0,64}"

# (category, licence name pattern) pairs, ordered from most to least restrictive.
LICENSE_CATEGORIES = (
    ("reserved", "All-Rights-Reserved"),
    ("restricted", "-N[CD]-"),
    ("copyleft", "GPL|MPL|-SA-"),
    ("permissive", "MIT|ISC|BSD|Apache|CC-BY"),
    ("public domain", "CC0|Unlicense|Public-Domain"),
)
