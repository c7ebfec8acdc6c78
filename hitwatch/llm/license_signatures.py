"""Signatures for detecting licence notices, derived from the public licence texts and their standard headers.

Each pattern is a regular expression over whole lowercase words, with ASCII punctuation normalized to single
spaces: "GPL-2.0+" becomes `gpl 2 0`. Its keyword, used as a prefilter, is a word that every match contains.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Signature:
    """A text pattern that identifies the licence `label`. `priority` is the confidence, from 1 to 100."""

    label: str
    priority: int
    keyword: str
    pattern: str


_VERSION_PREFIX = "(?:version |ver |v ?)?"
_GRANTED = (
    "(?:licensed|licenced|released|distributed|published|available|provided|offered)"
)
_GRANTED_UNDER = f"{_GRANTED} under (?:the terms of )?(?:the |an? )?"
_LICENSE = "licen[sc]e"
_SPDX = "spdx license identifier"
_GPL = f"general public {_LICENSE}"
_FSF = "as published by the free software foundation (?:either )?"
_CC_VERSION = f"(?: {_VERSION_PREFIX}[1-4] [05])?"
_CC_URL = "creativecommons org licenses"
_NC = "non ?commercial"
_SA = "share ?alike"
_ND = "no ?deriv(?:s|atives|ative works)"
_OSI_URL = "opensource org licenses?"

# Each entry is a (label, keyword, pattern) tuple.
_SPDX_IDENTIFIERS = (
    ("mit-0", "spdx", f"{_SPDX} mit 0"),
    ("mit", "spdx", f"{_SPDX} mit"),
    ("apache-2", "spdx", f"{_SPDX} apache 2 0"),
    ("apache-1.1", "spdx", f"{_SPDX} apache 1 1"),
    ("gpl-3", "spdx", f"{_SPDX} gpl 3 0(?: only| or later)?"),
    ("gpl-2", "spdx", f"{_SPDX} gpl 2 0(?: only| or later)?"),
    ("gpl-1", "spdx", f"{_SPDX} gpl 1 0(?: only| or later)?"),
    ("lgpl-3", "spdx", f"{_SPDX} lgpl 3 0(?: only| or later)?"),
    ("lgpl-2.1", "spdx", f"{_SPDX} lgpl 2 1(?: only| or later)?"),
    ("lgpl-2", "spdx", f"{_SPDX} lgpl 2 0(?: only| or later)?"),
    ("agpl-3", "spdx", f"{_SPDX} agpl 3 0(?: only| or later)?"),
    ("gfdl", "spdx", f"{_SPDX} gfdl 1 [123]"),
    ("bsd-2", "spdx", f"{_SPDX} bsd 2 clause"),
    ("bsd-3", "spdx", f"{_SPDX} bsd 3 clause"),
    ("bsd-4", "spdx", f"{_SPDX} bsd 4 clause"),
    ("bsd-0", "spdx", f"{_SPDX} 0bsd"),
    ("isc", "spdx", f"{_SPDX} isc"),
    ("mpl-2", "spdx", f"{_SPDX} mpl 2 0"),
    ("mpl-1.1", "spdx", f"{_SPDX} mpl 1 1"),
    ("epl-2", "spdx", f"{_SPDX} epl 2 0"),
    ("epl-1", "spdx", f"{_SPDX} epl 1 0"),
    ("cddl", "spdx", f"{_SPDX} cddl 1 [01]"),
    ("eupl", "spdx", f"{_SPDX} eupl 1 [012]"),
    ("boost-1", "spdx", f"{_SPDX} bsl 1 0"),
    ("busl-1.1", "spdx", f"{_SPDX} busl 1 1"),
    ("artistic-2", "spdx", f"{_SPDX} artistic 2 0"),
    ("zlib", "spdx", f"{_SPDX} zlib"),
    ("unlicense", "spdx", f"{_SPDX} unlicense"),
    ("ofl", "spdx", f"{_SPDX} ofl 1 [01]"),
    ("cc0", "spdx", f"{_SPDX} cc0 1 0"),
    ("cc-by", "spdx", f"{_SPDX} cc by [1-4] [05]"),
    ("cc-by-sa", "spdx", f"{_SPDX} cc by sa [1-4] [05]"),
)

_LICENSE_TEXTS = (
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "mit",
        "substantial",
        "this permission notice shall be included in all copies or substantial portions",
    ),
    (
        "apache-2",
        "compliance",
        "apache license version 2 0 the license you may not use this file except in compliance",
    ),
    (
        "apache-2",
        "asf",
        "licensed to the apache software foundation asf under one or more contributor license",
    ),
    ("apache-2", "january", "apache license version 2 0 january 2004"),
    ("gpl-3", "foundation", f"gnu {_GPL} {_FSF}version 3"),
    ("gpl-2", "foundation", f"gnu {_GPL} {_FSF}version 2"),
    ("gpl-1", "foundation", f"gnu {_GPL} {_FSF}version 1"),
    ("gpl-3", "june", f"gnu {_GPL} version 3 29 june 2007"),
    ("gpl-2", "june", f"gnu {_GPL} version 2 june 1991"),
    (
        "gpl-3",
        "copyleft",
        f"gnu {_GPL} is a free copyleft license for software and other kinds of works",
    ),
    ("lgpl-3", "lesser", f"gnu lesser {_GPL} {_FSF}version 3"),
    ("lgpl-2.1", "lesser", f"gnu lesser {_GPL} {_FSF}version 2 1"),
    ("lgpl-2.1", "february", f"gnu lesser {_GPL} version 2 1 february 1999"),
    ("lgpl-2", "library", f"gnu library {_GPL} {_FSF}version 2"),
    ("agpl-3", "affero", f"gnu affero {_GPL} {_FSF}version 3"),
    ("agpl-3", "affero", f"gnu affero {_GPL} version 3 19 november 2007"),
    (
        "gfdl",
        "invariant",
        "no invariant sections (?:with )?no front cover texts and (?:with )?no back cover texts",
    ),
    (
        "gcc-exception",
        "gcc",
        "permissions described in the gcc runtime library exception",
    ),
    (
        "classpath-exception",
        "classpath",
        "designates this particular file as subject to the classpath exception",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd-3",
        "endorse",
        "neither the names? of (?:[^ ]+ ){1,20}?may be used to endorse or promote products",
    ),
    (
        "bsd-4",
        "advertising",
        "all advertising materials mentioning features or use of this software must display",
    ),
    (
        "isc",
        "fee",
        "for any purpose with or without fee is hereby granted provided that the above copyright notice",
    ),
    (
        "bsd-0",
        "fee",
        "for any purpose with or without fee is hereby granted the software is provided as is",
    ),
    (
        "mpl-2",
        "mozilla",
        "this source code form is subject to the terms of the mozilla public license v 2 0",
    ),
    ("mpl-2", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "mpl-1.1",
        "mozilla",
        "the contents of this file are subject to the mozilla public license version 1 1",
    ),
    (
        "epl-2",
        "eclipse",
        f"materials are made available under the terms of the eclipse public license {_VERSION_PREFIX}2 0",
    ),
    (
        "epl-1",
        "eclipse",
        f"materials are made available under the terms of the eclipse public license {_VERSION_PREFIX}1 0",
    ),
    (
        "cddl",
        "development",
        "this file are subject to the terms of the common development and distribution license",
    ),
    (
        "eupl",
        "eupl",
        "as soon they will be approved by the european commission subsequent versions of the eupl",
    ),
    (
        "boost-1",
        "organization",
        "free of charge to any person or organization obtaining a copy of the software",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    ("zlib", "altered", "altered source versions must be plainly marked as such"),
    (
        "unlicense",
        "unencumbered",
        "this is free and unencumbered software released into the public domain",
    ),
    ("artistic-1", "perl", "modify it under the same terms as perl(?: 5)? itself"),
    (
        "psf-2",
        "psf",
        "this license agreement is between the python software foundation psf",
    ),
    (
        "postgresql",
        "fee",
        "for any purpose without fee and without a written agreement is hereby granted",
    ),
    ("ncsa", "deal", "to deal with the software without restriction"),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    (
        "openssl",
        "openssl",
        "this product includes software developed by the openssl project",
    ),
    ("php", "php", "this source file is subject to version 3 01? of the php license"),
    ("json", "evil", "the software shall be used for good not evil"),
    (
        "beerware",
        "beer",
        "you think this stuff is worth it you can buy me a beer in return",
    ),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    (
        "fsf-permissive",
        "royalty",
        "with or without modification are permitted in any medium without royalty",
    ),
    (
        "fsf-unlimited",
        "unlimited",
        "gives unlimited permission to copy (?:and or )?distribute",
    ),
    ("ofl", "font", "this font software is licensed under the sil open font license"),
    (
        "cc0",
        "neighboring",
        "(?:waived|dedicated) all copyright and related (?:or|and) neighboring rights",
    ),
    (
        "odbl",
        "database",
        "any rights in individual contents of the database are licensed under",
    ),
    (
        "ogl",
        "sector",
        "contains public sector information licensed under the open government licence",
    ),
)

_GRANTS = (
    ("mit-0", "mit", f"{_GRANTED_UNDER}mit (?:0|no attribution)(?: {_LICENSE})?"),
    ("mit", "mit", f"{_GRANTED_UNDER}mit(?: x11| expat)?(?: {_LICENSE})?"),
    ("mit", "governed", f"governed by (?:the |an? )?mit(?: style)? {_LICENSE}"),
    (
        "apache-2",
        "apache",
        f"{_GRANTED_UNDER}apache(?: software)?(?: {_LICENSE})? {_VERSION_PREFIX}2(?: 0)?(?: {_LICENSE})?",
    ),
    (
        "gpl-3",
        "general",
        f"{_GRANTED_UNDER}(?:gnu )?{_GPL}(?: gpl)? {_VERSION_PREFIX}3(?: 0)?",
    ),
    (
        "gpl-2",
        "general",
        f"{_GRANTED_UNDER}(?:gnu )?{_GPL}(?: gpl)? {_VERSION_PREFIX}2(?: 0)?",
    ),
    ("gpl-3", "gpl", f"{_GRANTED_UNDER}(?:gnu )?gpl {_VERSION_PREFIX}3(?: 0)?"),
    ("gpl-2", "gpl", f"{_GRANTED_UNDER}(?:gnu )?gpl {_VERSION_PREFIX}2(?: 0)?"),
    ("lgpl-3", "lgpl", f"{_GRANTED_UNDER}(?:gnu )?lgpl {_VERSION_PREFIX}3(?: 0)?"),
    ("lgpl-2.1", "lgpl", f"{_GRANTED_UNDER}(?:gnu )?lgpl {_VERSION_PREFIX}2 1"),
    ("agpl-3", "agpl", f"{_GRANTED_UNDER}(?:gnu )?agpl {_VERSION_PREFIX}3(?: 0)?"),
    (
        "bsd-3",
        "bsd",
        f"{_GRANTED_UNDER}(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)(?: {_LICENSE})?",
    ),
    (
        "bsd-2",
        "bsd",
        f"{_GRANTED_UNDER}(?:bsd 2 clause|2 clause bsd|simplified bsd)(?: {_LICENSE})?",
    ),
    ("bsd", "governed", f"governed by (?:the |a )?bsd(?: style)? {_LICENSE}"),
    ("isc", "isc", f"{_GRANTED_UNDER}isc(?: {_LICENSE})?"),
    ("mpl-2", "mpl", f"{_GRANTED_UNDER}mpl {_VERSION_PREFIX}2(?: 0)?"),
    (
        "boost-1",
        "boost",
        f"{_GRANTED_UNDER}boost software {_LICENSE}(?: {_VERSION_PREFIX}1 0)?",
    ),
    ("eupl", "eupl", f"{_GRANTED_UNDER}eupl(?: {_VERSION_PREFIX}1 [012])?"),
    ("zlib", "zlib", f"{_GRANTED_UNDER}zlib(?: libpng)?(?: {_LICENSE})?"),
    ("unlicense", "unlicense", f"{_GRANTED_UNDER}unlicense"),
    ("cc0", "cc0", f"{_GRANTED_UNDER}cc0(?: 1 0)?(?: universal)?"),
    ("cc-by-nc-sa", "cc", f"{_GRANTED_UNDER}cc by nc sa{_CC_VERSION}"),
    ("cc-by-nc-nd", "cc", f"{_GRANTED_UNDER}cc by nc nd{_CC_VERSION}"),
    ("cc-by-nc", "cc", f"{_GRANTED_UNDER}cc by nc{_CC_VERSION}"),
    ("cc-by-sa", "cc", f"{_GRANTED_UNDER}cc by sa{_CC_VERSION}"),
    ("cc-by-nd", "cc", f"{_GRANTED_UNDER}cc by nd{_CC_VERSION}"),
    ("cc-by", "cc", f"{_GRANTED_UNDER}cc by{_CC_VERSION}"),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated|put) (?:in|into|to) the public domain",
    ),
)

_LICENSE_URLS = (
    ("apache-2", "apache", "apache org licenses license 2 0"),
    ("apache-1.1", "apache", "apache org licenses license 1 1"),
    ("gpl-3", "gnu", "gnu org licenses gpl 3 0"),
    ("gpl-2", "gnu", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl", "gnu", "gnu org (?:licenses|copyleft) gpl"),
    ("lgpl-3", "gnu", "gnu org licenses lgpl 3 0"),
    ("lgpl-2.1", "gnu", "gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("lgpl", "gnu", "gnu org (?:licenses lgpl|copyleft lesser)"),
    ("agpl-3", "gnu", "gnu org licenses agpl(?: 3 0)?"),
    ("gfdl", "gnu", "gnu org (?:licenses|copyleft) fdl"),
    ("mit", "opensource", f"{_OSI_URL} mit(?: license)?"),
    ("mit", "mit", "mit license org"),
    ("bsd-3", "opensource", f"{_OSI_URL} bsd 3 clause"),
    ("bsd-2", "opensource", f"{_OSI_URL} bsd (?:2 clause|license)"),
    ("isc", "opensource", f"{_OSI_URL} isc"),
    ("mpl-2", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("epl-2", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("epl-1", "eclipse", "eclipse org legal epl v10"),
    ("boost-1", "boost", "boost org license 1 0"),
    ("unlicense", "unlicense", "unlicense org"),
    ("wtfpl", "wtfpl", "wtfpl net"),
    ("ofl", "sil", "scripts sil org ofl"),
    ("lppl", "lppl", "latex project org lppl"),
    ("cc-by-nc-sa", "creativecommons", f"{_CC_URL} by nc sa"),
    ("cc-by-nc-nd", "creativecommons", f"{_CC_URL} by (?:nc nd|nd nc)"),
    ("cc-by-nc", "creativecommons", f"{_CC_URL} by nc"),
    ("cc-by-sa", "creativecommons", f"{_CC_URL} by sa"),
    ("cc-by-nd", "creativecommons", f"{_CC_URL} by nd"),
    ("cc-by", "creativecommons", f"{_CC_URL} by"),
    ("cc0", "creativecommons", "creativecommons org publicdomain zero"),
    (
        "public-domain",
        "creativecommons",
        "creativecommons org (?:publicdomain mark|licenses publicdomain)",
    ),
    ("odbl", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by", "opendatacommons", "opendatacommons org licenses by"),
    ("pddl", "opendatacommons", "opendatacommons org licenses pddl"),
)

_FULL_NAMES = (
    (
        "apache-2",
        "apache",
        f"apache(?: software)? {_LICENSE} {_VERSION_PREFIX}2(?: 0)?",
    ),
    ("apache-1.1", "apache", f"apache(?: software)? {_LICENSE} {_VERSION_PREFIX}1 1"),
    ("gpl-3", "general", f"(?:gnu )?{_GPL}(?: gpl)? {_VERSION_PREFIX}3(?: 0)?"),
    ("gpl-2", "general", f"(?:gnu )?{_GPL}(?: gpl)? {_VERSION_PREFIX}2(?: 0)?"),
    ("gpl-3", "general", f"version 3 of the gnu {_GPL}"),
    ("gpl-2", "general", f"version 2 of the gnu {_GPL}"),
    ("lgpl-3", "lesser", f"(?:gnu )?lesser {_GPL}(?: lgpl)? {_VERSION_PREFIX}3(?: 0)?"),
    (
        "lgpl-2.1",
        "lesser",
        f"(?:gnu )?lesser {_GPL}(?: lgpl)? {_VERSION_PREFIX}2(?: [01])?",
    ),
    ("lgpl-2", "library", f"(?:gnu )?library {_GPL} {_VERSION_PREFIX}2(?: 0)?"),
    (
        "agpl-3",
        "affero",
        f"(?:gnu )?affero {_GPL}(?: agpl)?(?: {_VERSION_PREFIX}3(?: 0)?)?",
    ),
    ("gfdl", "documentation", f"gnu free documentation {_LICENSE}"),
    ("mpl-2", "mozilla", f"mozilla public {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("mpl-1.1", "mozilla", f"mozilla public {_LICENSE} {_VERSION_PREFIX}1 1"),
    ("epl-2", "eclipse", f"eclipse public {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("epl-1", "eclipse", f"eclipse public {_LICENSE} {_VERSION_PREFIX}1(?: 0)?"),
    ("bsd-3", "eclipse", f"eclipse distribution {_LICENSE}"),
    ("bsd-3", "bsd", f"(?:new|modified|revised|(?:3|three) clause) bsd {_LICENSE}"),
    ("bsd-2", "bsd", f"(?:simplified|(?:2|two) clause) bsd {_LICENSE}"),
    ("bsd-4", "bsd", f"(?:original|(?:4|four) clause) bsd {_LICENSE}"),
    ("bsd-0", "bsd", f"(?:bsd zero clause|zero clause bsd)(?: {_LICENSE})?"),
    ("cddl", "development", f"common development and distribution {_LICENSE}"),
    ("cpl-1", "common", f"common public {_LICENSE}"),
    ("cpal-1", "attribution", f"common public attribution {_LICENSE}"),
    ("eupl", "european", f"european union public {_LICENSE}"),
    ("artistic-2", "artistic", f"artistic {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("afl", "academic", f"academic free {_LICENSE}"),
    ("osl", "software", f"open software {_LICENSE} {_VERSION_PREFIX}[123] [01]"),
    ("ecl-2", "educational", f"educational community {_LICENSE}"),
    ("ms-pl", "microsoft", f"microsoft public {_LICENSE}"),
    ("ms-rl", "reciprocal", f"microsoft reciprocal {_LICENSE}"),
    ("upl-1", "permissive", f"universal permissive {_LICENSE}"),
    ("mulan-2", "mulan", f"mulan (?:permissive software {_LICENSE}|psl)"),
    ("blueoak-1", "oak", f"blue oak model {_LICENSE}"),
    ("psf-2", "python", f"python software foundation {_LICENSE}"),
    ("ncsa", "ncsa", f"university of illinois ncsa open source {_LICENSE}"),
    ("lppl", "latex", f"latex project public {_LICENSE}"),
    ("boost-1", "boost", f"boost software {_LICENSE}"),
    ("ofl", "font", f"(?:sil )?open font {_LICENSE}"),
    ("sspl-1", "server", f"server side public {_LICENSE}"),
    ("busl-1.1", "business", f"business source {_LICENSE}"),
    ("elastic-2", "elastic", f"elastic {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("commons-clause", "commons", f"commons clause {_LICENSE} condition"),
    ("polyform-nc", "polyform", f"polyform {_NC} {_LICENSE}"),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
    ("openrail", "rail", f"open rail m(?: {_LICENSE})?"),
    ("odbl", "database", f"open database {_LICENSE}"),
    ("odc-by", "commons", f"open data commons attribution {_LICENSE}"),
    ("pddl", "dedication", f"public domain dedication and {_LICENSE}"),
    (
        "cdla-permissive",
        "permissive",
        f"community data {_LICENSE} agreement permissive",
    ),
    ("cdla-sharing", "sharing", f"community data {_LICENSE} agreement sharing"),
    ("ogl", "government", f"open government {_LICENSE}"),
    ("free-art", "art", f"free art {_LICENSE}|licence art libre"),
    ("etalab", "ouverte", "licence ouverte (?:open licence|etalab|version [12] 0)"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("cc0", "zero", "creative commons zero"),
    (
        "cc-by-nc-sa",
        "attribution",
        f"(?:creative commons )?attribution {_NC} {_SA}{_CC_VERSION}",
    ),
    (
        "cc-by-nc-nd",
        "attribution",
        f"(?:creative commons )?attribution {_NC} {_ND}{_CC_VERSION}",
    ),
    (
        "cc-by-nc",
        "attribution",
        f"(?:creative commons )?attribution {_NC}{_CC_VERSION}",
    ),
    (
        "cc-by-sa",
        "attribution",
        f"(?:creative commons )?attribution {_SA}{_CC_VERSION}",
    ),
    (
        "cc-by-nd",
        "attribution",
        f"(?:creative commons )?attribution {_ND}{_CC_VERSION}",
    ),
    ("cc-by", "attribution", f"creative commons attribution{_CC_VERSION}"),
    (
        "cc-by-nc-sa",
        "namensnennung",
        "namensnennung nicht ?kommerziell weitergabe unter gleichen bedingungen",
    ),
    (
        "cc-by-nc-nd",
        "namensnennung",
        "namensnennung nicht ?kommerziell keine bearbeitung(?:en)?",
    ),
    ("cc-by-nc", "namensnennung", "namensnennung nicht ?kommerziell"),
    (
        "cc-by-sa",
        "namensnennung",
        "namensnennung weitergabe unter gleichen bedingungen",
    ),
    ("cc-by-nc", "commerciale", "attribution pas d[ ’]utilisation commerciale"),
    ("cc-by-sa", "partage", "attribution partage dans les mêmes conditions"),
    ("cc-by-nc", "atribución", "atribución no ?comercial"),
    ("cc-by-sa", "atribución", "atribución compartir ?igual"),
    ("gpl", "publique", "licence publique générale gnu"),
    ("gpl", "pública", "licencia pública general (?:de )?gnu"),
)

_SHORT_NAMES = (
    ("mit", "mit", f"mit(?: style)? {_LICENSE}d?"),
    ("mit", "mit", f"{_LICENSE} mit"),
    ("mit", "expat", f"expat {_LICENSE}"),
    (
        "apache-2",
        "apache",
        f"apache {_VERSION_PREFIX}2(?: 0)? {_LICENSE}d?|{_LICENSE} apache 2(?: 0)?",
    ),
    ("gpl-3", "gplv3", "(?:gnu )?gplv3"),
    ("gpl-2", "gplv2", "(?:gnu )?gplv2"),
    ("gpl-3", "gpl", f"(?:gnu )?gpl {_VERSION_PREFIX}3(?: 0)?"),
    ("gpl-2", "gpl", f"(?:gnu )?gpl {_VERSION_PREFIX}2(?: 0)?"),
    ("lgpl-3", "lgplv3", "lgplv3"),
    ("lgpl-2.1", "lgplv2", "lgplv2 1"),
    ("lgpl-3", "lgpl", f"(?:gnu )?lgpl {_VERSION_PREFIX}3(?: 0)?"),
    ("lgpl-2.1", "lgpl", f"(?:gnu )?lgpl {_VERSION_PREFIX}2 1"),
    ("agpl-3", "agplv3", "agplv3"),
    ("agpl-3", "agpl", f"(?:gnu )?agpl {_VERSION_PREFIX}3(?: 0)?"),
    ("gfdl", "gfdl", f"gfdl {_VERSION_PREFIX}1 [123]"),
    ("bsd-3", "bsd", f"bsd 3 clause(?: {_LICENSE})?"),
    ("bsd-2", "bsd", f"bsd 2 clause(?: {_LICENSE})?"),
    ("bsd-2", "freebsd", f"freebsd {_LICENSE}"),
    ("isc", "isc", f"isc {_LICENSE}d?|{_LICENSE} isc"),
    ("mpl-2", "mpl", f"mpl {_VERSION_PREFIX}2 0"),
    ("epl-2", "epl", f"epl {_VERSION_PREFIX}2 0"),
    ("cddl", "cddl", f"cddl (?:{_VERSION_PREFIX}1 [01]|header start|{_LICENSE})"),
    ("eupl", "eupl", f"eupl {_VERSION_PREFIX}1 [012]"),
    ("cecill", "cecill", f"cecill(?: [bc])? {_LICENSE}|licence cecill"),
    ("zlib", "zlib", f"zlib(?: libpng)? {_LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("ruby", "ruby", f"ruby {_LICENSE}|same terms as ruby"),
    ("unlicense", "unlicense", "the unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("cc0", "cc0", f"cc0 (?:1 0(?: universal)?|{_LICENSE})"),
    ("cc-by-nc-sa", "cc", f"cc by nc sa{_CC_VERSION}"),
    ("cc-by-nc-nd", "cc", f"cc by nc nd{_CC_VERSION}"),
    ("cc-by-nc", "cc", f"cc by nc{_CC_VERSION}"),
    ("cc-by-sa", "cc", f"cc by sa{_CC_VERSION}"),
    ("cc-by-nd", "cc", f"cc by nd{_CC_VERSION}"),
    ("cc-by", "cc", f"cc by (?:[1-4] [05]|{_LICENSE})"),
    ("odbl", "odbl", "odbl(?: 1 0)?"),
)

_RIGHTS_RESERVED_NOTICES = (
    ("all-rights-reserved", "reserved", "all rights (?:are )?reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "réservés", "tous (?:les )?droits réservés"),
    (
        "all-rights-reserved",
        "reservados",
        "todos (?:los derechos|os direitos) reservados",
    ),
    ("all-rights-reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    (
        "proprietary",
        "confidential",
        "proprietary and confidential|confidential and proprietary",
    ),
    (
        "proprietary",
        "prohibited",
        "unauthori[sz]ed (?:copying|reproduction|distribution) (?:[^ ]+ ){0,10}?prohibited",
    ),
    ("proprietary", "reproduced", "no part of this [^ ]+ may be reproduced"),
    (
        "proprietary",
        "rewritten",
        "may not be published broadcast rewritten or redistributed",
    ),
    ("proprietary", "agreement", f"end user {_LICENSE} agreement"),
    (
        "non-commercial",
        "only",
        f"for (?:personal (?:and )?)?{_NC} (?:use|purposes) only",
    ),
    ("research-only", "research", "for (?:academic )?research (?:use|purposes) only"),
    ("no-training", "mining", "(?:rights|those) for text and data mining"),
    (
        "no-training",
        "train",
        "(?:may|must|shall) not be used to train (?:ai|artificial intelligence|machine learning)",
    ),
)

_FAMILIES = (
    ("gpl", "general", f"(?:gnu )?{_GPL}"),
    ("gpl", "gpl", f"gnu gpl|gpl {_LICENSE}d?|under the gpl"),
    ("lgpl", "lesser", f"(?:gnu )?lesser {_GPL}"),
    ("lgpl", "library", f"(?:gnu )?library {_GPL}"),
    ("lgpl", "lgpl", f"gnu lgpl|lgpl {_LICENSE}d?|under the lgpl"),
    ("apache", "apache", f"apache(?: software)? {_LICENSE}"),
    ("bsd", "bsd", f"bsd(?: style| like)? {_LICENSE}d?"),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}"),
    ("epl", "eclipse", f"eclipse public {_LICENSE}"),
    ("artistic-1", "artistic", f"(?:perl|under the) artistic {_LICENSE}"),
    ("creative-commons", "commons", f"creative commons {_LICENSE}"),
    ("public-domain", "domain", "(?:is|are) in the public domain"),
)

SIGNATURES = tuple(
    Signature(label, priority, keyword, pattern)
    for priority, group in (
        (100, _SPDX_IDENTIFIERS),
        (95, _LICENSE_TEXTS),
        (90, _GRANTS),
        (85, _LICENSE_URLS),
        (80, _FULL_NAMES),
        (70, _SHORT_NAMES),
        (60, _RIGHTS_RESERVED_NOTICES),
        (50, _FAMILIES),
    )
    for label, keyword, pattern in group
)
