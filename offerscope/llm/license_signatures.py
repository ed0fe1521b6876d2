"""Regex signatures for licence detection.

A pattern is a regular expression over a text's lower-cased words, joined by single spaces, so
``Apache-2.0`` is normalised to ``apache 2 0``. It matches whole words only. Angle brackets mark its
keyword, or alternative keywords: a rare word that must be present for the pattern to match.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from enum import IntEnum

_KEYWORD_PATTERN = re.compile(r"<([\w|©]+)>")


class Priority(IntEnum):
    """Strength of a signature's evidence. When detections overlap, the higher priority wins."""

    MENTION = 0
    NAME = 1
    TEXT = 2
    TAG = 3
    DENIAL = 4


@dataclass(frozen=True)
class LicenseSignature:
    """A detection rule. A rule without a ``label`` only suppresses overlapping detections."""

    label: str | None
    priority: Priority
    pattern: str

    def __post_init__(self) -> None:
        if len(_KEYWORD_PATTERN.findall(self.pattern)) != 1:
            raise ValueError(f"Mark one keyword in angle brackets: {self.pattern}")

    @property
    def keywords(self) -> list[str]:
        return _KEYWORD_PATTERN.search(self.pattern)[1].split("|")

    @property
    def regex(self) -> str:
        """The regex for this pattern. A match includes the space before each word."""
        body = _KEYWORD_PATTERN.sub(r"(?:\1)", self.pattern)
        return f" (?:{body})(?= )"


# Unversioned names of the three most common licence families. They come first in the rule order.
FAMILY_SIGNATURES = (
    LicenseSignature("mit", Priority.MENTION, "<mit> license"),
    LicenseSignature("apache", Priority.MENTION, "<apache> license"),
    LicenseSignature("gpl", Priority.MENTION, "general public <license>"),
)

_LICENSE = "licen[cs]e"
_VERSION_PREFIX = "(?:version |v |v)?"
_GPL = "general public <license|licence>"
_FSF = "as published by the free software <foundation> (?:either )?version"
_OR_LATER = f"(?:of the {_LICENSE} )?or (?:at your option )?(?:any )?later(?: version)?"
_GRANTED = "(?:licen[cs]ed|released|distributed|published|available)"
_LICENSED_UNDER = f"{_GRANTED} under (?:the terms of )?(?:the )?"
_CC = "creative <commons> attribution"
_NC = "non ?commercial"
_ND = "no ?deriv(?:s|atives|ative works)"
_SA = "share ?alike"
_CC_SITE = "<creativecommons> org"
_OSI_SITE = "<opensource> org licenses?"
_GNU_SITE = "<gnu> org licenses (?:old licenses )?"
_SPDX = "<spdx> license identifier"

# Machine-readable SPDX tags and licence URLs.
_TAG_PATTERNS = {
    "0bsd": [f"{_SPDX} 0bsd"],
    "agpl-3.0": [f"{_SPDX} agpl 3 0", f"{_GNU_SITE}agpl(?: 3 0)?"],
    "apache-1.1": [f"{_SPDX} apache 1 1", "<apache> org licenses license 1 1"],
    "apache-2.0": [
        f"{_SPDX} apache 2 0",
        "<apache> org licenses license 2 0",
        f"{_OSI_SITE} apache 2 0",
    ],
    "artistic-2.0": [
        f"{_SPDX} artistic 2 0",
        "<perlfoundation> org artistic license 2 ?0",
    ],
    "bsd-2-clause": [f"{_SPDX} bsd 2 clause", f"{_OSI_SITE} bsd 2 clause"],
    "bsd-3-clause": [f"{_SPDX} bsd 3 clause", f"{_OSI_SITE} bsd 3 clause"],
    "bsd-4-clause": [f"{_SPDX} bsd 4 clause"],
    "bsl-1.0": [f"{_SPDX} bsl 1 0", "<boost> org license 1 0"],
    "busl-1.1": [f"{_SPDX} busl 1 1"],
    "cc-by": [f"{_SPDX} cc by [1-4] [05]", f"{_CC_SITE} licenses by [1-4] [05]"],
    "cc-by-nc": [
        f"{_SPDX} cc by nc [1-4] [05]",
        f"{_CC_SITE} licenses by nc [1-4] [05]",
    ],
    "cc-by-nc-nd": [f"{_SPDX} cc by nc nd", f"{_CC_SITE} licenses by (?:nc nd|nd nc)"],
    "cc-by-nc-sa": [f"{_SPDX} cc by nc sa", f"{_CC_SITE} licenses by nc sa"],
    "cc-by-nd": [f"{_SPDX} cc by nd", f"{_CC_SITE} licenses by nd [1-4] [05]"],
    "cc-by-sa": [f"{_SPDX} cc by sa", f"{_CC_SITE} licenses by sa"],
    "cc0": [f"{_SPDX} cc0 1 0", f"{_CC_SITE} publicdomain zero"],
    "cddl": [f"{_SPDX} cddl 1 [01]", f"{_OSI_SITE} cddl ?1"],
    "cecill": [f"{_SPDX} cecill", "<cecill> info licences"],
    "epl-1.0": [f"{_SPDX} epl 1 0", "<eclipse> org legal epl v10"],
    "epl-2.0": [f"{_SPDX} epl 2 0", "<eclipse> org legal epl (?:2 0|v20)"],
    "eupl": [f"{_SPDX} eupl 1 [012]"],
    "gfdl": [f"{_SPDX} gfdl 1 [123]", "<gnu> org (?:licenses|copyleft) fdl"],
    "gpl-2.0": [f"{_SPDX} gpl 2 0", f"{_GNU_SITE}gpl 2 0"],
    "gpl-2.0-or-later": [f"{_SPDX} gpl 2 0 or later"],
    "gpl-3.0": [f"{_SPDX} gpl 3 0", f"{_GNU_SITE}gpl 3 0"],
    "gpl-3.0-or-later": [f"{_SPDX} gpl 3 0 or later"],
    "isc": [f"{_SPDX} isc", f"{_OSI_SITE} isc"],
    "lgpl-2.1": [f"{_SPDX} lgpl 2 1", f"{_GNU_SITE}lgpl 2 1"],
    "lgpl-3.0": [f"{_SPDX} lgpl 3 0", f"{_GNU_SITE}lgpl 3 0"],
    "mit": [f"{_SPDX} mit", f"{_OSI_SITE} mit", "<choosealicense> com licenses mit"],
    "mit-0": [f"{_SPDX} mit 0"],
    "mpl-1.1": [f"{_SPDX} mpl 1 1", "<mozilla> org mpl (?:mpl )?1 1"],
    "mpl-2.0": [f"{_SPDX} mpl 2 0", "<mozilla> org (?:en us )?mpl 2 0"],
    "odbl": [f"{_SPDX} odbl 1 0", "<opendatacommons> org licenses odbl"],
    "odc-by": [f"{_SPDX} odc by 1 0", "<opendatacommons> org licenses by"],
    "ofl": [f"{_SPDX} ofl 1 [01]", "scripts sil org <ofl>"],
    "pddl": [f"{_SPDX} pddl 1 0", "<opendatacommons> org licenses pddl"],
    "public-domain": [f"{_CC_SITE} publicdomain mark"],
    "unlicense": [f"{_SPDX} unlicense", "<unlicense> org"],
    "wtfpl": [f"{_SPDX} wtfpl", "<wtfpl> net"],
    "zlib": [f"{_SPDX} zlib", f"{_OSI_SITE} zlib"],
}

# Excerpts from licence texts and their standard notices.
_TEXT_PATTERNS = {
    "0bsd": [
        "for any purpose with or without fee is <hereby> granted the software is provided"
    ],
    "agpl-3.0": [f"affero general public {_LICENSE} {_FSF} 3"],
    "apache-2.0": [
        f"<apache> {_LICENSE} version 2 0 the {_LICENSE} you may not use this file except in compliance",
        f"to the <apache> software foundation asf under one or more contributor {_LICENSE} agreements",
    ],
    "beerware": ["you think this stuff is worth it you can buy me a <beer> in return"],
    "bsd": [
        "<redistribution> and use in source and binary forms with or without modification"
    ],
    "bsd-3-clause": [
        "nor the names of (?:its|their) contributors may be used to <endorse>"
    ],
    "bsd-4-clause": [
        "all advertising materials <mentioning> features or use of this software"
    ],
    "bsl-1.0": [
        "any person or organization <obtaining> a copy of the software and accompanying"
    ],
    "cc0": ["has <waived> all copyright and related or neighbou?ring rights"],
    "cddl": [
        f"subject to the terms of the common development and <distribution> {_LICENSE}"
    ],
    "cecill": ["ce logiciel est régi par la licence <cecill>"],
    "gfdl": [
        f"modify this document under the terms of the <gnu> free documentation {_LICENSE}"
    ],
    "gpl-2.0": [f"gnu general public {_LICENSE} {_FSF} 2"],
    "gpl-2.0-or-later": [f"gnu general public {_LICENSE} {_FSF} 2 {_OR_LATER}"],
    "gpl-3.0": [f"gnu general public {_LICENSE} {_FSF} 3"],
    "gpl-3.0-or-later": [f"gnu general public {_LICENSE} {_FSF} 3 {_OR_LATER}"],
    "hpnd": [
        "and its documentation for any purpose and without fee is <hereby> granted"
    ],
    "isc": [
        "for any purpose with or without fee is <hereby> granted provided that the above"
    ],
    "json": ["the software shall be used for good not <evil>"],
    "lgpl-2.0": [f"library general public {_LICENSE} {_FSF} 2"],
    "lgpl-2.1": [f"lesser general public {_LICENSE} {_FSF} 2 1"],
    "lgpl-3.0": [f"lesser general public {_LICENSE} {_FSF} 3"],
    "mit": [
        "permission is <hereby> granted free of charge to any person obtaining a copy",
        "this permission notice shall be included in all copies or substantial <portions>",
    ],
    "mpl-2.0": ["if a copy of the <mpl> was not distributed with this file"],
    "postgresql": ["without fee and without a written agreement is <hereby> granted"],
    "proprietary": [
        "<unauthorized|unauthorised> copying of this file via any medium is strictly prohibited",
        "no part of this (?:publication|book|document|work) may be <reproduced>",
        "may not be published broadcast <rewritten> or redistributed",
    ],
    "public-domain": ["the author <disclaims> copyright to this source code"],
    "unlicense": [
        "this is free and <unencumbered> software released into the public domain"
    ],
    "zlib": ["the origin of this software must not be <misrepresented>"],
}

# Names that identify a specific licence.
_NAME_PATTERNS = {
    "0bsd": ["<bsd> zero clause", "zero clause <bsd>"],
    "afl": [f"<academic> free {_LICENSE}"],
    "agpl-3.0": [
        f"(?:gnu )?<affero> general public {_LICENSE} {_VERSION_PREFIX}3",
        f"<agpl> {_VERSION_PREFIX}3",
        "<agplv3>",
    ],
    "apache-1.1": [f"<apache> (?:software )?(?:{_LICENSE} )?{_VERSION_PREFIX}1 1"],
    "apache-2.0": [
        f"<apache> (?:software )?{_LICENSE} {_VERSION_PREFIX}2(?: 0)?",
        f"<apache> {_VERSION_PREFIX}2(?: 0)? {_LICENSE}d?",
        f"{_LICENSED_UNDER}<apache> {_VERSION_PREFIX}2(?: 0)?",
    ],
    "apsl": [f"<apple> public source {_LICENSE}"],
    "artistic-1.0": [
        f"<artistic> {_LICENSE} {_VERSION_PREFIX}1 0",
        f"perl <artistic> {_LICENSE}",
    ],
    "artistic-2.0": [f"<artistic> {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"],
    "beerware": [f"<beerware> {_LICENSE}", f"beer <ware> {_LICENSE}"],
    "blueoak": [f"blue <oak> model {_LICENSE}"],
    "bsd-2-clause": [
        "<bsd> 2 clause",
        "(?:2|two) clause <bsd>",
        f"simplified <bsd> {_LICENSE}",
    ],
    "bsd-3-clause": [
        "<bsd> 3 clause",
        "(?:3|three) clause <bsd>",
        f"(?:new|modified|revised) <bsd> {_LICENSE}",
    ],
    "bsd-4-clause": ["<bsd> 4 clause", f"original <bsd> {_LICENSE}"],
    "bsl-1.0": [f"<boost> software {_LICENSE}"],
    "busl-1.1": ["business source <license|licence>"],
    "cc-by": [
        "<cc> by [1-4] [05]",
        f"<cc> by {_LICENSE}d?",
        f"{_LICENSED_UNDER}<cc> by",
        _CC,
    ],
    "cc-by-nc": [
        f"(?:{_LICENSED_UNDER})?<cc> by nc",
        f"{_CC} {_NC}",
        f"{_CC} pas d[ ’]utilisation commerciale",
        "<namensnennung> nicht ?kommerziell",
        "<atribución|reconocimiento> no ?comercial",
    ],
    "cc-by-nc-nd": [f"(?:{_LICENSED_UNDER})?<cc> by nc nd", f"{_CC} {_NC} {_ND}"],
    "cc-by-nc-sa": [f"(?:{_LICENSED_UNDER})?<cc> by nc sa", f"{_CC} {_NC} {_SA}"],
    "cc-by-nd": [
        f"(?:{_LICENSED_UNDER})?<cc> by nd",
        f"{_CC} {_ND}",
        f"{_CC} pas de modification",
        "<namensnennung> keine bearbeitung(?:en)?",
    ],
    "cc-by-sa": [
        f"(?:{_LICENSED_UNDER})?<cc> by sa",
        f"{_CC} {_SA}",
        f"{_CC} partage dans les mêmes conditions",
        "<namensnennung> weitergabe unter gleichen bedingungen",
        "<atribución|reconocimiento> compartir ?igual",
    ],
    "cc0": ["<cc0>", "creative <commons> (?:zero|public domain dedication)"],
    "cddl": [
        f"common development and <distribution> {_LICENSE}",
        f"<cddl> {_VERSION_PREFIX}1 [01]",
    ],
    "cdla": ["community data <license> agreement", "<cdla> (?:permissive|sharing)"],
    "cecill": [
        f"{_LICENSE} <cecill>",
        f"<cecill> (?:[bc]|{_VERSION_PREFIX}2|{_LICENSE})",
    ],
    "cpl": ["common public <license|licence>"],
    "dl-de": ["<datenlizenz> deutschland"],
    "ecl": [f"<educational> community {_LICENSE}"],
    "elastic-2.0": [f"<elastic> {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"],
    "epl-1.0": [
        f"<eclipse> public {_LICENSE} {_VERSION_PREFIX}1 0",
        f"<epl> {_VERSION_PREFIX}1 0",
    ],
    "epl-2.0": [
        f"<eclipse> public {_LICENSE} {_VERSION_PREFIX}2 0",
        f"<epl> {_VERSION_PREFIX}2 0",
    ],
    "etalab": ["licence <ouverte>", f"<etalab> (?:open {_LICENSE}|2 0)"],
    "eupl": [f"european <union> public {_LICENSE}", f"<eupl> {_VERSION_PREFIX}1 [012]"],
    "free-art": ["free art <license|licence>", "licence art <libre>"],
    "gfdl": [
        f"<gnu> free documentation {_LICENSE}",
        "licence de documentation libre <gnu>",
        "<gfdl>",
    ],
    "gpl-1.0": [f"{_GPL} {_VERSION_PREFIX}1"],
    "gpl-2.0": [
        f"{_GPL} (?:gpl )?{_VERSION_PREFIX}2",
        f"<gpl> {_VERSION_PREFIX}2",
        "<gplv2|gpl2>",
    ],
    "gpl-2.0-or-later": [
        f"{_GPL} {_VERSION_PREFIX}2(?: 0)? {_OR_LATER}",
        f"<gplv2> {_OR_LATER}",
    ],
    "gpl-3.0": [
        f"{_GPL} (?:gpl )?{_VERSION_PREFIX}3",
        f"<gpl> {_VERSION_PREFIX}3",
        "<gplv3|gpl3>",
    ],
    "gpl-3.0-or-later": [
        f"{_GPL} {_VERSION_PREFIX}3(?: 0)? {_OR_LATER}",
        f"<gplv3> {_OR_LATER}",
    ],
    "isc": [f"<isc> {_LICENSE}d?"],
    "lgpl-2.0": [f"library {_GPL} {_VERSION_PREFIX}2"],
    "lgpl-2.1": [
        f"<lesser> general public {_LICENSE} {_VERSION_PREFIX}2 1",
        f"<lgpl> {_VERSION_PREFIX}2 1",
        "<lgplv2> 1",
    ],
    "lgpl-3.0": [
        f"<lesser> general public {_LICENSE} {_VERSION_PREFIX}3",
        f"<lgpl> {_VERSION_PREFIX}3",
        "<lgplv3>",
    ],
    "lppl": [f"<latex> project public {_LICENSE}"],
    "mit": [
        f"{_LICENSED_UNDER}<mit>(?: {_LICENSE})?",
        f"<expat> {_LICENSE}",
        "sous licence <mit>",
    ],
    "mit-0": ["<mit> no attribution"],
    "mpl-1.1": [
        f"<mozilla> public {_LICENSE} {_VERSION_PREFIX}1 1",
        f"<mpl> {_VERSION_PREFIX}1 1",
    ],
    "mpl-2.0": [
        f"<mozilla> public {_LICENSE} {_VERSION_PREFIX}2(?: 0)?",
        f"<mpl> {_VERSION_PREFIX}2(?: 0)?",
    ],
    "ms-pl": [f"<microsoft> public {_LICENSE}"],
    "ms-rl": [f"microsoft <reciprocal> {_LICENSE}"],
    "mulan": [f"<mulan> (?:permissive software {_LICENSE}|psl)"],
    "ncsa": [f"<ncsa> open source {_LICENSE}"],
    "odbl": ["open database <license|licence>", "<odbl>"],
    "odc-by": [f"open data <commons> attribution {_LICENSE}", "<odc> by"],
    "ofl": [f"open <font> {_LICENSE}", f"<ofl> {_VERSION_PREFIX}1 1"],
    "ogl": ["open government <license|licence>"],
    "openrail": ["<openrail>", "responsible ai <license|licence>"],
    "openssl": [f"<openssl> {_LICENSE}"],
    "osl": [f"open software <license|licence> {_VERSION_PREFIX}[123] [01]"],
    "pddl": [f"public domain <dedication> and {_LICENSE}"],
    "php": [f"<php> {_LICENSE} {_VERSION_PREFIX}3 01?"],
    "polyform": ["<polyform> (?:noncommercial|shield|strict|small business|perimeter)"],
    "postgresql": [f"<postgresql> {_LICENSE}"],
    "psf": [f"<python> software foundation {_LICENSE}", f"<psf> {_LICENSE}"],
    "sspl": [f"<server> side public {_LICENSE}", f"<sspl> {_VERSION_PREFIX}1"],
    "unicode": [f"<unicode> (?:inc )?{_LICENSE}"],
    "unlicense": ["the <unlicense>"],
    "upl": [f"universal <permissive> {_LICENSE}"],
    "w3c": [
        f"<w3c> (?:software|document) (?:and document )?(?:notice and )?{_LICENSE}"
    ],
    "wtfpl": ["<wtfpl>"],
    "zlib": [f"<zlib> (?:libpng )?{_LICENSE}"],
    "zpl": [f"<zope> public {_LICENSE}"],
}

# Unversioned licence families and rights-reserved notices.
_MENTION_PATTERNS = {
    "agpl": [f"<affero> (?:general public {_LICENSE}|gpl)", "<agpl>"],
    "all-rights-reserved": [
        "all rights <reserved>",
        "tous <droits> r[éeÉ]serv[éeÉ]s",
        "alle rechte <vorbehalten>",
        "todos los derechos <reservados>",
        "todos os direitos <reservados>",
        "tutti i diritti (?:sono )?<riservati>",
        "alle rechten <voorbehouden>",
    ],
    "apache": [
        "<apache> (?:licence|licen[cs]ed)",
        f"<apache> software {_LICENSE}",
        "licence <apache>",
    ],
    "bsd": [f"<bsd> (?:style )?{_LICENSE}d?"],
    "copyright-notice": [r"<copyright> (?:c |© ?)?(?:19|20)\d\d", r"<©> (?:19|20)\d\d"],
    "creative-commons": ["creative <commons>", "some rights <reserved>"],
    "epl": [f"<eclipse> public {_LICENSE}"],
    "gpl": [
        "general public <licence>",
        "gnu <gpl>",
        f"<gpl> {_LICENSE}d?",
        f"{_LICENSED_UNDER}<gpl>",
        "licence publique générale <gnu>",
    ],
    "lgpl": [f"(?:lesser|library) {_GPL}", "<lgpl>"],
    "mit": ["<mit> (?:licence|licen[cs]ed)", f"<mit> (?:style|x11) {_LICENSE}"],
    "mpl": [f"<mozilla> public {_LICENSE}"],
    "non-commercial": [
        "for non <commercial> (?:use|purposes) only",
        "<noncommercial> use only",
    ],
    "proprietary": [
        "<proprietary> and confidential",
        "confidential and <proprietary>",
        "end user <license|licence> agreement",
    ],
}

# Phrases that mention a licence without granting it.
_ANY_LICENSE_NAME = rf"(?:[^ ]+ ){{1,4}}?{_LICENSE}"
_SUPPRESSION_PATTERNS = {
    None: [
        f"(?:not|no longer|never) <licensed|licenced|released|distributed> under {_ANY_LICENSE_NAME}",
        f"<compatible|incompatible> with {_ANY_LICENSE_NAME}",
        f"<unlike> the {_ANY_LICENSE_NAME}",
    ],
}

SIGNATURES = FAMILY_SIGNATURES + tuple(
    LicenseSignature(label, priority, pattern)
    for priority, patterns_by_label in zip(
        Priority,
        (
            _MENTION_PATTERNS,
            _NAME_PATTERNS,
            _TEXT_PATTERNS,
            _TAG_PATTERNS,
            _SUPPRESSION_PATTERNS,
        ),
    )
    for label, patterns in patterns_by_label.items()
    for pattern in patterns
)
