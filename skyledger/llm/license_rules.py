"""Signature rules for the license scanner.

Patterns match normalized text (lower-case, single-spaced words), so "GPL-3.0" becomes "gpl 3 0".
Each entry is (label, keywords, pattern); every match must contain a keyword as a whole word.
"""

from collections.abc import Iterable
from typing import NamedTuple


class Rule(NamedTuple):
    """A license signature. ``priority`` is 1 to 100; unlabeled rules only suppress other matches."""

    label: str | None
    keywords: tuple[str, ...]
    pattern: str
    priority: int


_LICENSE = "licen[sc]e"
_VERSION_PREFIX = "(?:version |v ?)?"
_OR_LATER = "or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?"
_BY_FSF = "(?:as published by the free software foundation )?(?:either )?"
_GPL = f"(?:gnu )?general public {_LICENSE} (?:gpl )?{_BY_FSF}{_VERSION_PREFIX}"
_LGPL = f"(?:gnu )?(?:lesser|library) general public {_LICENSE} (?:lgpl )?{_BY_FSF}{_VERSION_PREFIX}"
_AGPL = (
    f"(?:gnu )?affero general public {_LICENSE} (?:agpl )?{_BY_FSF}{_VERSION_PREFIX}"
)
_GFDL = f"(?:gnu )?free documentation {_LICENSE} {_VERSION_PREFIX}"
_OF_THE_LICENSE = f"(?: of the {_LICENSE})?"
_ATTRIBUTION = "creative commons attribution"
_NC = "non ?commercial"
_SA = "share ?alike"
_ND = "no ?deriv(?:s|atives|ative works)"
_CC_SITE = "creativecommons org licenses"
_OSI_SITE = "opensource org licenses?"

# Phrases that resemble license notices but should not be reported.
_FALSE_POSITIVES = (
    (
        None,
        "not",
        "not (?:licensed|released|distributed|available) under (?:the )?[^ ]+",
    ),
    (None, "longer", "no longer (?:licensed|released|available) under (?:the )?[^ ]+"),
    (None, "not", "not (?:yet )?in the public domain"),
    (None, "domain", "public domain (?:names?|registry|suffix)"),
    (None, "cc", "cc by (?:e ?mail|mistake|accident|default)"),
    (None, "plate plates", f"[^ ]+ {_LICENSE} plates?"),
)

# Excerpts from license texts and their standard headers.
_LICENSE_TEXTS = (
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "mit",
        "substantial",
        "be included in all copies or substantial portions of the software",
    ),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    (
        "isc",
        "fee",
        "for any purpose with or without fee is hereby granted provided that the above",
    ),
    (
        "0bsd",
        "fee",
        "purpose with or without fee is hereby granted the software is provided",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without",
    ),
    (
        "bsd",
        "redistributions",
        "redistributions in binary form must reproduce the above copyright",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "neither the names? of (?:[^ ]+ ){1,14}may be used to endorse",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this",
    ),
    (
        "bsd-3-clause-clear",
        "patent",
        "no express or implied licenses to any party s patent rights",
    ),
    ("apache-2.0", "apache", f"apache {_LICENSE} version 2 0 january 2004"),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more",
    ),
    (
        "apache-1.1",
        "apache",
        "products derived from this software may not be called apache",
    ),
    (
        "gpl",
        "gnu",
        "the gnu general public license is a free copyleft license for software",
    ),
    ("gpl-2.0", "june", "gnu general public license version 2 june 1991"),
    ("gpl-3.0", "june", "gnu general public license version 3 29 june 2007"),
    (
        "lgpl-2.1",
        "february",
        "gnu lesser general public license version 2 1 february 1999",
    ),
    ("lgpl-3.0", "june", "gnu lesser general public license version 3 29 june 2007"),
    (
        "agpl-3.0",
        "affero",
        "gnu affero general public license version 3 19 november 2007",
    ),
    (
        "gfdl",
        "invariant",
        "no invariant sections no front cover texts and no back cover texts",
    ),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "mpl-2.0",
        "secondary",
        "this source code form is incompatible with secondary licenses",
    ),
    (
        "epl",
        "eclipse",
        "the accompanying program is provided under the terms of this eclipse",
    ),
    ("cddl", "cddl", "when distributing covered code include this cddl header"),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    ("zlib", "altered", "altered source versions must be plainly marked as such"),
    (
        "bsl-1.0",
        "organization",
        "to any person or organization obtaining a copy of the software",
    ),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    ("cc0", "waived", "has waived all copyright and related or neighbou?ring rights"),
    (
        "cc0",
        "dedicated",
        "dedicated all copyright and related and neighbou?ring rights",
    ),
    (
        "beerware",
        "beer",
        "you think this stuff is worth it you can buy (?:me|us) a beer",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    (
        "postgresql",
        "fee",
        "without fee and without a written agreement is hereby granted",
    ),
    (
        "hpnd",
        "fee",
        "its documentation for any purpose and without fee is hereby granted",
    ),
    ("ncsa", "deal", "to deal with the software without restriction"),
    ("openssl", "openssl", "includes software developed by the openssl project"),
    ("ofl", "font", "neither the font software nor any of its individual components"),
    (
        "fsfap",
        "royalty",
        "are permitted in any medium without royalty provided the copyright",
    ),
    ("fsful", "unlimited", "gives unlimited permission to copy (?:and or )?distribute"),
    (
        "perl",
        "perl",
        "same terms as (?:the )?perl(?: 5)?(?: programming language)? itself",
    ),
    ("ruby", "ruby", "under the same terms as ruby"),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    ("gutenberg", "ebook", "this ebook is for the use of anyone anywhere"),
    ("ietf-trust", "bcp", "this document is subject to bcp 78"),
    (
        "us-government",
        "government",
        "a work of the (?:u s|united states) (?:federal )?government",
    ),
    ("ogl", "sector", "contains public sector information licensed under"),
    ("proprietary", "reproduced", "no part of this (?:[^ ]+ ){1,3}may be reproduced"),
    (
        "proprietary",
        "prohibited",
        "unauthori[sz]ed copying (?:[^ ]+ ){0,8}is strictly prohibited",
    ),
    (
        "proprietary",
        "rewritten",
        "may not be published broadcast rewritten or redistributed",
    ),
)

# URLs where licenses are published.
_LICENSE_URLS = (
    ("cc-by", "creativecommons", f"{_CC_SITE} by"),
    ("cc-by-sa", "creativecommons", f"{_CC_SITE} by sa"),
    ("cc-by-nd", "creativecommons", f"{_CC_SITE} by nd"),
    ("cc-by-nc", "creativecommons", f"{_CC_SITE} by nc"),
    ("cc-by-nc-sa", "creativecommons", f"{_CC_SITE} by nc sa"),
    ("cc-by-nc-nd", "creativecommons", f"{_CC_SITE} by (?:nc nd|nd nc)"),
    ("cc0", "creativecommons", "creativecommons org publicdomain zero"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("gpl", "gnu", "gnu org (?:licenses|copyleft) (?:old licenses )?gpl"),
    ("lgpl", "gnu", "gnu org (?:licenses|copyleft) (?:old licenses )?(?:lgpl|lesser)"),
    ("agpl", "gnu", "gnu org licenses agpl"),
    ("gfdl", "gnu", "gnu org (?:licenses|copyleft) fdl"),
    ("mit", "opensource", f"{_OSI_SITE} mit"),
    ("mit", "mit", "mit license org"),
    ("isc", "opensource", f"{_OSI_SITE} isc"),
    ("bsd-2-clause", "opensource", f"{_OSI_SITE} bsd 2 clause"),
    ("bsd-3-clause", "opensource", f"{_OSI_SITE} bsd 3 clause"),
    ("mpl-2.0", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("bsl-1.0", "boost", "boost org license 1 0"),
    ("unlicense", "unlicense", "unlicense org"),
    ("ofl", "sil", "scripts sil org ofl"),
    ("odbl", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by", "opendatacommons", "opendatacommons org licenses by"),
    ("pddl", "opendatacommons", "opendatacommons org licenses pddl"),
    ("lppl", "lppl", "latex project org lppl"),
    ("php", "php", "php net license"),
    ("gutenberg", "gutenberg", "gutenberg org license"),
)

# License names that specify a version or variant.
_VERSIONS = (
    ("gpl-2.0-or-later", "general", f"{_GPL}2(?: 0)?{_OF_THE_LICENSE} {_OR_LATER}"),
    ("gpl-3.0-or-later", "general", f"{_GPL}3(?: 0)?{_OF_THE_LICENSE} {_OR_LATER}"),
    ("gpl-1.0", "general", f"{_GPL}1(?: 0)?"),
    ("gpl-2.0", "general", f"{_GPL}2(?: 0)?"),
    ("gpl-3.0", "general", f"{_GPL}3(?: 0)?"),
    ("gpl-2.0", "gnu", f"version 2 of the gnu general public {_LICENSE}"),
    ("gpl-3.0", "gnu", f"version 3 of the gnu general public {_LICENSE}"),
    (
        "gpl-2.0-or-later",
        "gpl gpl2 gplv2",
        f"(?:gpl {_VERSION_PREFIX}|gplv?)2(?: 0)? {_OR_LATER}",
    ),
    (
        "gpl-3.0-or-later",
        "gpl gpl3 gplv3",
        f"(?:gpl {_VERSION_PREFIX}|gplv?)3(?: 0)? {_OR_LATER}",
    ),
    ("gpl-2.0", "gpl gpl2 gplv2", f"(?:gpl {_VERSION_PREFIX}|gplv?)2(?: 0)?"),
    ("gpl-3.0", "gpl gpl3 gplv3", f"(?:gpl {_VERSION_PREFIX}|gplv?)3(?: 0)?"),
    (
        "lgpl-2.0-or-later",
        "lesser library",
        f"{_LGPL}2(?: 0)?{_OF_THE_LICENSE} {_OR_LATER}",
    ),
    ("lgpl-2.1-or-later", "lesser library", f"{_LGPL}2 1{_OF_THE_LICENSE} {_OR_LATER}"),
    (
        "lgpl-3.0-or-later",
        "lesser library",
        f"{_LGPL}3(?: 0)?{_OF_THE_LICENSE} {_OR_LATER}",
    ),
    ("lgpl-2.0", "lesser library", f"{_LGPL}2(?: 0)?"),
    ("lgpl-2.1", "lesser library", f"{_LGPL}2 1"),
    ("lgpl-3.0", "lesser library", f"{_LGPL}3(?: 0)?"),
    (
        "lgpl-2.1-or-later",
        "lgpl lgplv2",
        f"(?:lgpl {_VERSION_PREFIX}|lgplv)2 1 {_OR_LATER}",
    ),
    (
        "lgpl-3.0-or-later",
        "lgpl lgplv3",
        f"(?:lgpl {_VERSION_PREFIX}|lgplv)3(?: 0)? {_OR_LATER}",
    ),
    ("lgpl-2.0", "lgpl lgplv2", f"(?:lgpl {_VERSION_PREFIX}|lgplv)2(?: 0)?"),
    ("lgpl-2.1", "lgpl lgplv2", f"(?:lgpl {_VERSION_PREFIX}|lgplv)2 1"),
    ("lgpl-3.0", "lgpl lgplv3", f"(?:lgpl {_VERSION_PREFIX}|lgplv)3(?: 0)?"),
    ("agpl-3.0-or-later", "affero", f"{_AGPL}3(?: 0)?{_OF_THE_LICENSE} {_OR_LATER}"),
    ("agpl-1.0", "affero", f"{_AGPL}1(?: 0)?"),
    ("agpl-3.0", "affero", f"{_AGPL}3(?: 0)?"),
    (
        "agpl-3.0-or-later",
        "agpl agplv3",
        f"(?:agpl {_VERSION_PREFIX}|agplv)3(?: 0)? {_OR_LATER}",
    ),
    ("agpl-3.0", "agpl agplv3", f"(?:agpl {_VERSION_PREFIX}|agplv)3(?: 0)?"),
    ("gfdl-1.1", "documentation gfdl", f"(?:{_GFDL}|gfdl {_VERSION_PREFIX})1 1"),
    ("gfdl-1.2", "documentation gfdl", f"(?:{_GFDL}|gfdl {_VERSION_PREFIX})1 2"),
    ("gfdl-1.3", "documentation gfdl", f"(?:{_GFDL}|gfdl {_VERSION_PREFIX})1 3"),
    ("apache-1.0", "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 0"),
    ("apache-1.1", "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 1"),
    (
        "apache-2.0",
        "apache",
        f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}2(?: 0)?",
    ),
    ("apache-2.0", "apache", f"apache {_VERSION_PREFIX}2(?: 0)? {_LICENSE}d?"),
    (
        "apache-2.0",
        "apache",
        f"(?:identifier|{_LICENSE}|under(?: the)?) apache {_VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "mpl-1.0",
        "mozilla mpl",
        f"(?:mozilla public {_LICENSE}|mpl) {_VERSION_PREFIX}1 0",
    ),
    (
        "mpl-1.1",
        "mozilla mpl",
        f"(?:mozilla public {_LICENSE}|mpl) {_VERSION_PREFIX}1 1",
    ),
    (
        "mpl-2.0",
        "mozilla mpl",
        f"(?:mozilla public {_LICENSE}|mpl) {_VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "epl-1.0",
        "eclipse epl",
        f"(?:eclipse public {_LICENSE}|epl) {_VERSION_PREFIX}1 0",
    ),
    (
        "epl-2.0",
        "eclipse epl",
        f"(?:eclipse public {_LICENSE}|epl) {_VERSION_PREFIX}2 0",
    ),
    (
        "cddl-1.0",
        "distribution cddl",
        f"(?:development and distribution {_LICENSE}|cddl) {_VERSION_PREFIX}1 0",
    ),
    (
        "cddl-1.1",
        "distribution cddl",
        f"(?:development and distribution {_LICENSE}|cddl) {_VERSION_PREFIX}1 1",
    ),
    (
        "eupl-1.1",
        "union eupl",
        f"(?:european union public {_LICENSE}|eupl) {_VERSION_PREFIX}1 1",
    ),
    (
        "eupl-1.2",
        "union eupl",
        f"(?:european union public {_LICENSE}|eupl) {_VERSION_PREFIX}1 2",
    ),
    ("artistic-1.0", "artistic", f"artistic (?:{_LICENSE} )?{_VERSION_PREFIX}1 0"),
    ("artistic-2.0", "artistic", f"artistic (?:{_LICENSE} )?{_VERSION_PREFIX}2 0"),
    (
        "afl-2.1",
        "academic afl",
        f"(?:academic free {_LICENSE}|afl) {_VERSION_PREFIX}2 1",
    ),
    (
        "afl-3.0",
        "academic afl",
        f"(?:academic free {_LICENSE}|afl) {_VERSION_PREFIX}3 0",
    ),
    (
        "osl-3.0",
        "software osl",
        f"(?:open software {_LICENSE}|osl) {_VERSION_PREFIX}3 0",
    ),
    ("ofl-1.1", "font ofl", f"(?:open font {_LICENSE}|ofl) {_VERSION_PREFIX}1 1"),
    ("bsl-1.0", "boost bsl", f"(?:boost software {_LICENSE}|bsl) {_VERSION_PREFIX}1 0"),
    (
        "busl-1.1",
        "business busl",
        f"(?:business source {_LICENSE}|busl) {_VERSION_PREFIX}1 1",
    ),
    ("elastic-2.0", "elastic", f"elastic {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    (
        "ecl-2.0",
        "educational ecl",
        f"(?:educational community {_LICENSE}|ecl) {_VERSION_PREFIX}2 0",
    ),
    ("cecill-2.1", "cecill", f"cecill {_VERSION_PREFIX}2 1"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("mulanpsl-2.0", "mulan mulanpsl", f"mulan ?psl {_VERSION_PREFIX}2(?: 0)?"),
    ("0bsd", "0bsd bsd", "0bsd|(?:zero|0) clause bsd|bsd (?:zero|0) clause"),
    ("bsd-2-clause", "bsd", "bsd (?:2|two) clause|(?:2|two) clause bsd"),
    ("bsd-2-clause", "bsd freebsd", f"(?:simplified bsd|freebsd) {_LICENSE}"),
    ("bsd-2-clause-patent", "bsd", "bsd 2 clause (?:plus )?patent"),
    ("bsd-3-clause", "bsd", "bsd (?:3|three) clause|(?:3|three) clause bsd"),
    ("bsd-3-clause", "bsd", f"(?:new|modified|revised) bsd {_LICENSE}"),
    ("bsd-3-clause-clear", "bsd", f"bsd 3 clause clear|clear bsd {_LICENSE}"),
    (
        "bsd-4-clause",
        "bsd",
        f"bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd {_LICENSE}",
    ),
    ("mit", "spdx", "spdx license identifier mit"),
    ("mit-0", "spdx attribution", "spdx license identifier mit 0|mit no attribution"),
    ("isc", "spdx", "spdx license identifier isc"),
    ("zlib", "spdx", "spdx license identifier zlib"),
    ("cc-by", "cc", "cc by [1-4] [05]"),
    ("cc-by-sa", "cc", "cc by sa"),
    ("cc-by-nd", "cc", "cc by nd"),
    ("cc-by-nc", "cc", "cc by nc"),
    ("cc-by-nc-sa", "cc", "cc by nc sa"),
    ("cc-by-nc-nd", "cc", "cc by nc nd"),
    ("cc-by", "attribution", _ATTRIBUTION),
    ("cc-by-sa", "attribution", f"(?:creative commons )?attribution {_SA}"),
    ("cc-by-nd", "attribution", f"(?:creative commons )?attribution {_ND}"),
    ("cc-by-nc", "attribution", f"(?:creative commons )?attribution {_NC}"),
    ("cc-by-nc-sa", "attribution", f"(?:creative commons )?attribution {_NC} {_SA}"),
    ("cc-by-nc-nd", "attribution", f"(?:creative commons )?attribution {_NC} {_ND}"),
    ("cc-by", "namensnennung", "creative commons namensnennung"),
    (
        "cc-by-sa",
        "weitergabe",
        "(?:creative commons )?namensnennung weitergabe unter gleichen",
    ),
    (
        "cc-by-nc",
        "kommerziell",
        "(?:creative commons )?namensnennung nicht kommerziell",
    ),
    (
        "cc-by-sa",
        "partage",
        "(?:creative commons )?attribution partage dans les mêmes conditions",
    ),
    (
        "cc-by-nc",
        "commerciale",
        "creative commons attribution pas d[ ’]utilisation commerciale",
    ),
    ("cc-by", "commons", "creative commons (?:atribución|reconocimiento)"),
    ("cc-by-sa", "compartirigual", "(?:creative commons )?atribución compartirigual"),
    ("cc-by-nc", "nocomercial", "(?:creative commons )?atribución nocomercial"),
    ("cc0", "cc0 zero", "cc0(?: 1 0)?|(?:creative commons|cc) zero"),
    (
        "cdla-permissive",
        "cdla agreement",
        "(?:cdla|community data license agreement) permissive",
    ),
    (
        "cdla-sharing",
        "cdla agreement",
        "(?:cdla|community data license agreement) sharing",
    ),
    ("polyform-noncommercial", "polyform", "polyform noncommercial"),
    ("polyform-small-business", "polyform", "polyform small business"),
)

# Unversioned license names and rights-reserved notices.
_NAMES = (
    ("gpl", "gnu", f"gnu (?:general public {_LICENSE}|public {_LICENSE}|gpl)"),
    (
        "lgpl",
        "lesser library",
        f"(?:gnu )?(?:lesser|library) (?:general public {_LICENSE}|gpl)",
    ),
    ("agpl", "affero", f"(?:gnu )?affero (?:general public {_LICENSE}|gpl)"),
    ("gfdl", "documentation", f"(?:gnu )?free documentation {_LICENSE}"),
    (
        "mit",
        "license licence licensed licenced",
        f"(?:mit|expat) (?:style )?{_LICENSE}d?",
    ),
    (
        "mit",
        "under",
        "(?:licensed|released|distributed) under (?:the )?(?:terms of the )?mit",
    ),
    ("mit", "lizenz", "der mit lizenz"),
    ("mit", "licence licencia licenza", "(?:licence|licencia|licenza) mit"),
    ("x11", "x11", f"x11 {_LICENSE}"),
    ("isc", "isc", f"isc {_LICENSE}d?"),
    ("bsd", "bsd", f"bsd (?:style |like )?{_LICENSE}d?"),
    ("apache", "apache", f"apache (?:software )?{_LICENSE}d?"),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}"),
    ("npl", "netscape", f"netscape public {_LICENSE}"),
    ("epl", "eclipse", f"eclipse public {_LICENSE}"),
    ("bsd-3-clause", "eclipse", f"eclipse distribution {_LICENSE}"),
    ("cpl", "common", f"common public {_LICENSE}"),
    ("cpal", "attribution", f"common public attribution {_LICENSE}"),
    ("cddl", "distribution", f"common development and distribution {_LICENSE}"),
    ("eupl", "european", f"european union public {_LICENSE}"),
    (
        "artistic",
        "artistic",
        f"artistic {_LICENSE} (?:or|and) the (?:gnu|gpl)|perl artistic",
    ),
    ("afl", "academic", f"academic free {_LICENSE}"),
    ("osl", "software", f"open software {_LICENSE}"),
    ("ofl", "font", f"(?:sil )?open font {_LICENSE}"),
    ("bsl-1.0", "boost", f"boost software {_LICENSE}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}"),
    ("libpng", "libpng", f"libpng {_LICENSE}"),
    ("curl", "curl", f"curl {_LICENSE}"),
    ("openssl", "openssl ssleay", f"(?:openssl|ssleay) {_LICENSE}"),
    ("openldap", "openldap", f"openldap public {_LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("python", "python psf", f"(?:python software foundation|psf) {_LICENSE}"),
    ("php", "php", f"php {_LICENSE}"),
    ("ruby", "ruby", f"ruby {_LICENSE}"),
    ("vim", "vim", f"vim {_LICENSE}"),
    ("zpl", "zope", f"zope public {_LICENSE}"),
    ("qpl", "q", f"q public {_LICENSE}"),
    ("lppl", "latex", f"latex project public {_LICENSE}"),
    ("ncsa", "ncsa", f"ncsa open source {_LICENSE}"),
    ("ms-pl", "microsoft", f"microsoft public {_LICENSE}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {_LICENSE}"),
    ("apsl", "apple", f"apple public source {_LICENSE}"),
    ("ipl", "ibm", f"ibm public {_LICENSE}"),
    ("spl", "sun", f"sun public {_LICENSE}"),
    ("upl", "permissive", f"universal permissive {_LICENSE}"),
    ("rpl", "reciprocal", f"reciprocal public {_LICENSE}"),
    ("nasa", "nasa", "nasa open source agreement"),
    ("blueoak", "oak", f"blue oak model {_LICENSE}"),
    ("sspl", "server", f"server side public {_LICENSE}"),
    ("busl", "business", f"business source {_LICENSE}"),
    ("commons-clause", "commons", "commons clause"),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
    ("cern-ohl", "cern", f"cern (?:open hardware {_LICENSE}|ohl)"),
    ("unicode", "unicode", f"unicode (?:inc )?{_LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software|document)(?: and document| notice and)? {_LICENSE}",
    ),
    ("unlicense", "unlicense", "the unlicense"),
    ("beerware", "beer beerware", f"beer ?ware {_LICENSE}"),
    ("odbl", "database", f"open database {_LICENSE}"),
    ("odc-by", "commons", f"open data commons attribution {_LICENSE}"),
    ("pddl", "dedication", f"public domain dedication (?:and )?{_LICENSE}"),
    ("ogl", "government", f"open government {_LICENSE}"),
    ("open-parliament", "parliament", f"open parliament {_LICENSE}"),
    ("open-publication", "publication", f"open publication {_LICENSE}"),
    ("open-game", "game", f"open game {_LICENSE}"),
    ("etalab", "ouverte", "licence ouverte"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("free-art", "art", f"free art {_LICENSE}|licence art libre"),
    ("openrail", "rail openrail", f"open ?rail (?:m|{_LICENSE})"),
    ("gutenberg", "gutenberg", f"project gutenberg (?:tm )?{_LICENSE}"),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    ),
    ("public-domain", "domain", "public domain mark"),
    ("public-domain", "restrictions", "no known copyright restrictions"),
    ("crown-copyright", "crown", "crown copyright"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "agreement", f"end user {_LICENSE} agreement"),
    (
        "noncommercial",
        "only",
        f"for (?:personal (?:and )?)?{_NC} (?:use|purposes) only",
    ),
    ("no-training", "train", "not be used to train (?:ai|artificial intelligence)"),
    (
        "no-training",
        "mining",
        "reserved including (?:those|rights) for text and data mining",
    ),
    ("reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("reserved", "réservés", "tous droits réservés"),
    ("reserved", "reservados", "todos (?:los derechos|os direitos) reservados"),
    ("reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("reserved", "voorbehouden", "alle rechten voorbehouden"),
)

# Three baseline phrases that any license report should count, regardless of context.
_PHRASES = (
    ("cc-by", "cc", "cc by"),
    ("gpl", "general", "general public license"),
    ("reserved", "reserved", "all rights reserved"),
)

# Bare abbreviations and other weak signals.
_HINTS = (
    ("gpl", "gpl", "gpl"),
    ("lgpl", "lgpl", "lgpl"),
    ("agpl", "agpl", "agpl"),
    ("gfdl", "gfdl", "gfdl"),
    ("eupl", "eupl", "eupl"),
    ("cddl", "cddl", "cddl"),
    ("cecill", "cecill", "cecill"),
    ("sspl", "sspl", "sspl"),
    ("odbl", "odbl", "odbl"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("creative-commons", "commons", "creative commons"),
    ("creative-commons", "reserved", "some rights reserved"),
    ("public-domain", "domain gemeinfrei", "public domain|gemeinfrei"),
    ("copyright", "copyright ©", "(?:copyright(?: c| ©)?|©) (?:19|20)[0-9]{2}"),
)

PHRASE_PRIORITY = 50


def _build_rules(
    priority: int, entries: Iterable[tuple[str | None, str, str]]
) -> list[Rule]:
    return [
        Rule(label, tuple(keywords.split()), pattern, priority)
        for label, keywords, pattern in entries
    ]


RULES = (
    *_build_rules(100, _FALSE_POSITIVES),
    *_build_rules(95, _LICENSE_TEXTS),
    *_build_rules(90, _LICENSE_URLS),
    *_build_rules(85, _VERSIONS),
    *_build_rules(70, _NAMES),
    *_build_rules(PHRASE_PRIORITY, _PHRASES),
    *_build_rules(30, _HINTS),
)
