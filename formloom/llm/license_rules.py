"""Signature rules for detecting licenses and rights reservations.

Labels are lowercase SPDX identifiers where one exists, with no version if the text does not specify one. Patterns
match license names, URLs, standard notices and the opening words of license texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

from formloom.llm.signatures import Signature

# Signature factories by evidence type, in ascending order of priority.
_hint_signature = partial(Signature, priority=10, confidence=0.4)
_name_signature = partial(Signature, priority=20, confidence=0.6)
_version_signature = partial(Signature, priority=30, confidence=0.8)
_url_signature = partial(Signature, priority=40, confidence=0.85)
_notice_signature = partial(Signature, priority=50, confidence=0.9)
_license_text_signature = partial(Signature, priority=60, confidence=0.95)
_tag_signature = partial(Signature, priority=70, confidence=1.0)
_negation_signature = partial(Signature, None, priority=80, confidence=0.0)

_LICENSE_PATTERN = "licen[sc]e"
_GRANT_PATTERN = f"({_LICENSE_PATTERN}d|released|distributed|published|provided|available|offered) under (the terms of )?(the |an? )?"
_SPDX_PATTERN = f"<spdx> {_LICENSE_PATTERN} identifier"
_BSD_OPENING = "redistribution and use in <source and binary forms> with or without modification are permitted"

# Phrases worth reporting wherever they occur, regardless of other matches nearby.
BASE_SIGNATURES = (
    _name_signature("cc-by", "<cc by>"),
    _name_signature("gpl", "<general public license>"),
    _notice_signature("reserved", "<all rights reserved>"),
)


def _gap_pattern(max_terms: int) -> str:
    return rf"( \S+){{0,{max_terms}}}?"


def _number(version: str) -> str:
    """Return the regex for a version number. ``2.0`` also matches ``2``, but not as a prefix of ``2.1``."""
    major, _, minor = version.partition(".")
    return f"{major}( 0|(?! [0-9] ))" if minor == "0" else version.replace(".", " ")


def _build_version_signatures(
    label: str, versions: str, *names: str
) -> Iterator[Signature]:
    """Yield signatures for each name on its own, and followed or preceded by each version."""
    for name in names:
        yield _name_signature(label, name)
        for version in versions.split():
            yield _version_signature(
                f"{label}-{version}",
                f"{name}( {_LICENSE_PATTERN})? ?(version |ver |v ?)?{_number(version)}",
            )
            yield _version_signature(
                f"{label}-{version}", f"version {_number(version)} of the {name}"
            )


def _build_gnu_signatures(label: str, versions: str, title: str) -> Iterator[Signature]:
    yield from _build_version_signatures(
        label, versions, f"(gnu )?{title} {_LICENSE_PATTERN}", f"(gnu )?<{label}>"
    )
    yield _url_signature(label, f"<gnu org> (licenses|copyleft) {label}")
    for version in versions.split():
        versioned_label = f"{label}-{version}"
        version_pattern = _number(version)
        notice_prefix = f"(gnu )?{title} {_LICENSE_PATTERN} as published by the free software foundation"
        yield _url_signature(
            versioned_label,
            f"<gnu org> licenses (old licenses )?{label} {version_pattern}",
        )
        yield _notice_signature(
            versioned_label, f"{notice_prefix} version {version_pattern}"
        )
        yield _notice_signature(
            f"{versioned_label}-or-later",
            f"{notice_prefix} either version {version_pattern}{_gap_pattern(7)} any later version",
        )
        yield _version_signature(
            f"{versioned_label}-or-later",
            f"(gnu )?<{label}> ?v?{version_pattern} or (any )?(later|newer|higher)",
        )
        yield _version_signature(
            f"{versioned_label}-or-later",
            f"(gnu )?{title} {_LICENSE_PATTERN} (version |v ?){version_pattern} or (any )?later",
        )
        yield _tag_signature(
            versioned_label, f"{_SPDX_PATTERN} {label} {version_pattern}( only)?"
        )
        yield _tag_signature(
            f"{versioned_label}-or-later",
            f"{_SPDX_PATTERN} {label} {version_pattern} or later",
        )


def _build_creative_commons_signatures(
    code: str, conditions: str
) -> Iterator[Signature]:
    label = "cc-" + code.replace(" ", "-")
    versions = "1.0 2.0 2.5 3.0 4.0"
    yield from _build_version_signatures(
        label,
        versions,
        f"<cc {code}>",
        f"<creative commons> (attribution{conditions}|{code})",
    )
    for version in versions.split():
        yield _url_signature(
            f"{label}-{version}",
            f"<creativecommons org> licenses {code} {_number(version)}",
        )
        yield _tag_signature(
            f"{label}-{version}", f"{_SPDX_PATTERN} cc {code} {_number(version)}"
        )


def _build_identifier_signatures(labels: str) -> Iterator[Signature]:
    for label in labels.split():
        normalized_label = label.replace("-", " ").replace(".", " ")
        yield _tag_signature(label, f"{_SPDX_PATTERN} {normalized_label}")
        yield _url_signature(
            label,
            f"(opensource org|spdx org|choosealicense com) <licenses {normalized_label}>",
        )


_COPYLEFT = (
    *_build_gnu_signatures("agpl", "1.0 3.0", "<affero> general public"),
    *_build_gnu_signatures("lgpl", "2.0 2.1 3.0", "(lesser|library) <general public>"),
    *_build_gnu_signatures("gpl", "1.0 2.0 3.0", "<general public>"),
    *_build_gnu_signatures("gfdl", "1.1 1.2 1.3", "<free documentation>"),
    _name_signature("agpl", "(gnu )?<affero> gpl"),
    _name_signature("lgpl", "(gnu )?(lesser|library) <gpl>"),
    _name_signature("lgpl", "<licence publique> g[ée]n[ée]rale (limit[ée]e|amoindrie)"),
    _name_signature("lgpl", "<licencia p>[úu]blica general (reducida|menor)"),
    _name_signature("gpl", f"<gnu public> {_LICENSE_PATTERN}"),
    _name_signature("gpl", "<licence publique> g[ée]n[ée]rale"),
    _name_signature("gpl", "<licencia p>[úu]blica general"),
    _name_signature("gpl", "<allgemeine>n? [öÖ]ffentlichen? (gnu )?lizenz"),
    _license_text_signature(
        "gpl-3.0",
        f"gnu general public {_LICENSE_PATTERN} is a free <copyleft> {_LICENSE_PATTERN} for software",
    ),
    _license_text_signature(
        "gpl-2.0",
        f"gnu general public {_LICENSE_PATTERN} is intended to <guarantee your freedom> to share and change",
    ),
    _license_text_signature(
        "agpl-3.0",
        "ensure cooperation with the community in the case of <network server software>",
    ),
    _notice_signature("gfdl", "with no <invariant sections> no front cover texts"),
    _notice_signature("classpath-exception-2.0", "<classpath exception>"),
    _notice_signature("gcc-exception-3.1", "gcc <runtime library exception>"),
    _notice_signature("llvm-exception", "with <llvm exception>s?"),
    *_build_version_signatures(
        "mpl", "1.0 1.1 2.0", f"<mozilla public> {_LICENSE_PATTERN}"
    ),
    _version_signature("mpl-1.1", "<mpl> ?v?1 1"),
    _version_signature("mpl-2.0", "<mpl> ?v?2( 0)?"),
    _url_signature("mpl-2.0", "<mozilla org> (en us )?mpl 2 0"),
    _notice_signature(
        "mpl-2.0",
        f"this source code form is subject to the terms of the <mozilla public> {_LICENSE_PATTERN} v 2 0",
    ),
    *_build_version_signatures(
        "epl", "1.0 2.0", f"<eclipse public> {_LICENSE_PATTERN}"
    ),
    _url_signature("epl-1.0", "<eclipse org> legal epl v10"),
    _url_signature("epl-2.0", "<eclipse org> legal epl (v20|2 0)"),
    *_build_version_signatures(
        "cddl",
        "1.0 1.1",
        f"<common development and distribution> {_LICENSE_PATTERN}",
        "<cddl>",
    ),
    *_build_version_signatures(
        "eupl", "1.0 1.1 1.2", f"<european union public> {_LICENSE_PATTERN}", "<eupl>"
    ),
    _name_signature("eupl", "<licence publique> de l( |’)union europ[ée]enne"),
    *_build_version_signatures(
        "osl", "1.0 2.0 2.1 3.0", f"<open software> {_LICENSE_PATTERN}"
    ),
    *_build_version_signatures("cecill", "1.1 2.0 2.1", "<cecill>"),
    _version_signature("cecill-b", "<cecill> b"),
    _version_signature("cecill-c", "<cecill> c"),
    *_build_version_signatures(
        "apsl", "1.2 2.0", f"<apple public source> {_LICENSE_PATTERN}"
    ),
    *_build_version_signatures(
        "lppl", "1.2 1.3 1.3c", f"<latex project public> {_LICENSE_PATTERN}", "<lppl>"
    ),
    _name_signature("cpl-1.0", f"<common public> {_LICENSE_PATTERN}"),
    _name_signature("cpal-1.0", f"<common public> attribution {_LICENSE_PATTERN}"),
    _name_signature("ipl-1.0", f"<ibm public> {_LICENSE_PATTERN}"),
    _name_signature("npl", f"<netscape public> {_LICENSE_PATTERN}"),
    _name_signature("spl-1.0", f"<sun public> {_LICENSE_PATTERN}"),
    _name_signature("qpl-1.0", f"<q public> {_LICENSE_PATTERN}"),
    _name_signature("rpl", f"<reciprocal public> {_LICENSE_PATTERN}"),
    _name_signature("erlpl-1.1", f"<erlang public> {_LICENSE_PATTERN}"),
    _name_signature("ms-rl", f"<microsoft reciprocal> {_LICENSE_PATTERN}"),
    _name_signature("sleepycat", f"<sleepycat> (public )?{_LICENSE_PATTERN}"),
    _name_signature("cern-ohl", f"<cern o>(hl|pen hardware {_LICENSE_PATTERN})"),
    _name_signature("nasa-1.3", "<nasa open source> agreement"),
    _hint_signature("copyleft", "<copyleft>"),
)

_PERMISSIVE = (
    *_build_version_signatures(
        "apache", "1.0 1.1 2.0", f"<apache> (software )?{_LICENSE_PATTERN}"
    ),
    _version_signature(
        "apache-2.0", f"<apache> v?2( 0)? ({_LICENSE_PATTERN}d?|lizenz)"
    ),
    _version_signature(
        "apache-2.0",
        f"({_LICENSE_PATTERN}|licencia|lizenz) <apache> (versi[oó]n |v)?2( 0)?",
    ),
    _url_signature("apache-2.0", f"<apache org> licenses {_LICENSE_PATTERN} 2 0"),
    _notice_signature(
        "apache-2.0",
        f"{_GRANT_PATTERN}<apache> ({_LICENSE_PATTERN} )?(version |v ?)?2( 0)?",
    ),
    _notice_signature(
        "apache-2.0",
        "licensed to the <apache software foundation> asf under one or more contributor",
    ),
    _license_text_signature(
        "apache-2.0", "terms and conditions for <use reproduction and distribution>"
    ),
    _name_signature("mit", "<mit licen>[sc]ed?"),
    _name_signature("mit", "<expat licen>[sc]e"),
    _name_signature("mit", "<licen>(se|ce|cia) mit"),
    _notice_signature("mit", "unter der <mit lizenz>"),
    _notice_signature("mit", f"{_GRANT_PATTERN}<mit licen>[sc]e"),
    _url_signature("mit", "<mit license org>"),
    _license_text_signature(
        "mit",
        "permission is <hereby granted> free of charge to any person obtaining a copy of this software",
    ),
    _version_signature("mit-0", "<mit no attribution>"),
    _name_signature("x11", f"<x11> {_LICENSE_PATTERN}"),
    _name_signature("bsd", f"<bsd> (style |like )?({_LICENSE_PATTERN}d?|lizenz)"),
    _name_signature("bsd", f"({_LICENSE_PATTERN}|licencia) <bsd>"),
    _notice_signature(
        "bsd",
        f"use of this source code is governed by a <bsd> style {_LICENSE_PATTERN}",
    ),
    _version_signature("0bsd", "(zero clause |0 clause |0)<bsd>"),
    _version_signature("bsd-2-clause", "<bsd> (2|two) clause"),
    _version_signature(
        "bsd-2-clause",
        f"(2 clause |two clause |simplified |free)<bsd> {_LICENSE_PATTERN}",
    ),
    _version_signature("bsd-3-clause", "<bsd> (3|three) clause"),
    _version_signature(
        "bsd-3-clause",
        f"(3 clause|three clause|new|modified|revised) <bsd> {_LICENSE_PATTERN}",
    ),
    _version_signature("bsd-3-clause-clear", f"clear <bsd> {_LICENSE_PATTERN}"),
    _version_signature("bsd-4-clause", "<bsd> (4|four) clause"),
    _version_signature(
        "bsd-4-clause", f"(4 clause|four clause|original|old) <bsd> {_LICENSE_PATTERN}"
    ),
    _license_text_signature("bsd-2-clause", _BSD_OPENING),
    _license_text_signature(
        "bsd-3-clause",
        f"{_BSD_OPENING}{_gap_pattern(110)} to endorse or promote products",
    ),
    _license_text_signature(
        "bsd-4-clause",
        f"{_BSD_OPENING}{_gap_pattern(80)} advertising materials{_gap_pattern(70)} products derived",
    ),
    _name_signature("isc", "<isc licen>[sc]ed?"),
    _license_text_signature(
        "isc",
        "to use copy modify and (or )?distribute this software for <any purpose with or> without fee",
    ),
    _name_signature("zlib", f"<zlib> (libpng )?{_LICENSE_PATTERN}"),
    _license_text_signature(
        "zlib", "the origin of this software must not be <misrepresented>"
    ),
    _name_signature("bsl-1.0", f"<boost software> {_LICENSE_PATTERN}"),
    _url_signature("bsl-1.0", f"<boost org> {_LICENSE_PATTERN} 1 0"),
    _license_text_signature(
        "bsl-1.0",
        "permission is <hereby granted> free of charge to any person or organization obtaining",
    ),
    *_build_version_signatures(
        "artistic", "1.0 2.0", f"(the|perl) <artistic> {_LICENSE_PATTERN}"
    ),
    _notice_signature("artistic-1.0-perl", "under the <same terms as perl> itself"),
    *_build_version_signatures("afl", "2.1 3.0", f"<academic free> {_LICENSE_PATTERN}"),
    *_build_version_signatures(
        "ecl", "1.0 2.0", f"<educational community> {_LICENSE_PATTERN}"
    ),
    *_build_version_signatures("zpl", "2.0 2.1", f"<zope public> {_LICENSE_PATTERN}"),
    *_build_version_signatures(
        "ofl", "1.0 1.1", f"(sil )?<open font> {_LICENSE_PATTERN}", "<sil ofl>"
    ),
    _url_signature("ofl", "<scripts sil org> ofl"),
    _name_signature("psf-2.0", f"<python software foundation> {_LICENSE_PATTERN}"),
    _name_signature("psf-2.0", "<psf licen>[sc]e"),
    _name_signature("php", "<php licen>[sc]e"),
    _name_signature("ruby", "<ruby licen>[sc]e"),
    _name_signature("postgresql", f"<postgresql> {_LICENSE_PATTERN}"),
    _name_signature("openssl", f"<openssl> {_LICENSE_PATTERN}"),
    _license_text_signature(
        "openssl", "this product includes software developed by the <openssl> project"
    ),
    _name_signature("oldap", f"<openldap public> {_LICENSE_PATTERN}"),
    _name_signature("ncsa", f"<ncsa> (open source )?{_LICENSE_PATTERN}"),
    _name_signature("upl-1.0", f"<universal permissive> {_LICENSE_PATTERN}"),
    _name_signature("ms-pl", f"<microsoft public> {_LICENSE_PATTERN}"),
    _name_signature("blueoak-1.0.0", f"<blue oak model> {_LICENSE_PATTERN}"),
    _name_signature(
        "mulanpsl", f"<mulan> ?(psl|permissive software {_LICENSE_PATTERN})"
    ),
    _name_signature("unicode", f"<unicode> (inc )?{_LICENSE_PATTERN}"),
    _name_signature(
        "w3c",
        f"<w3c> (software |document )(and document )?(notice and )?{_LICENSE_PATTERN}",
    ),
    _name_signature("ftl", f"<freetype> (project )?{_LICENSE_PATTERN}"),
    _name_signature("hpnd", "<historical permission> notice and disclaimer"),
    _license_text_signature(
        "fsfap",
        "are permitted in <any medium without royalty> provided the copyright notice",
    ),
    _license_text_signature("json", "the software shall be used for <good not evil>"),
    _name_signature("beerware", f"<beer> ?ware {_LICENSE_PATTERN}"),
    _name_signature("wtfpl", "<wtfpl>"),
)

_NON_COMMERCIAL = " non ?commercial"
_SHARE_ALIKE = " share ?alike"
_NO_DERIVATIVES = " no ?deriv(s|atives|ative works)"
_CONTENT = (
    *_build_creative_commons_signatures("by nc nd", _NON_COMMERCIAL + _NO_DERIVATIVES),
    *_build_creative_commons_signatures("by nc sa", _NON_COMMERCIAL + _SHARE_ALIKE),
    *_build_creative_commons_signatures("by nc", _NON_COMMERCIAL),
    *_build_creative_commons_signatures("by nd", _NO_DERIVATIVES),
    *_build_creative_commons_signatures("by sa", _SHARE_ALIKE),
    *_build_creative_commons_signatures("by", ""),
    _version_signature(
        "cc-by-nc-nd", "<namensnennung> nicht ?kommerziell keine ?bearbeitung(en)?"
    ),
    _version_signature(
        "cc-by-nc-sa",
        "<namensnennung> nicht ?kommerziell weitergabe unter gleichen bedingungen",
    ),
    _version_signature("cc-by-nc", "<namensnennung> nicht ?kommerziell"),
    _version_signature("cc-by-nd", "<namensnennung> keine ?bearbeitung(en)?"),
    _version_signature(
        "cc-by-sa", "<namensnennung> weitergabe unter gleichen bedingungen"
    ),
    _version_signature(
        "cc-by-nc-nd",
        "<attribution pas> d( |’)utilisation commerciale pas de modification",
    ),
    _version_signature(
        "cc-by-nc-sa",
        "<attribution pas> d( |’)utilisation commerciale partage dans les m[êe]mes conditions",
    ),
    _version_signature("cc-by-nc", "<attribution pas> d( |’)utilisation commerciale"),
    _version_signature("cc-by-nd", "<attribution pas> de modification"),
    _version_signature(
        "cc-by-sa", "<attribution partage> dans les m[êe]mes conditions"
    ),
    _version_signature(
        "cc-by-nc-nd",
        "(atribuci[óo]n|reconocimiento) no ?<comercial> sin ?(obra ?)?derivadas?",
    ),
    _version_signature(
        "cc-by-nc-sa", "(atribuci[óo]n|reconocimiento) no ?<comercial> compartir ?igual"
    ),
    _version_signature("cc-by-nc", "(atribuci[óo]n|reconocimiento) no ?<comercial>"),
    _version_signature(
        "cc-by-nd", "(atribuci[óo]n|reconocimiento) sin ?(obra ?)?<derivada>s?"
    ),
    _version_signature("cc-by-sa", "(atribuci[óo]n|reconocimiento) <compartir> ?igual"),
    _name_signature(
        "cc-by",
        "<creative commons> (namensnennung|paternit[ée]|atribuci[óo]n|reconocimiento)",
    ),
    _hint_signature("cc", "<creative commons>"),
    _hint_signature("cc", "<some rights reserved>"),
    _name_signature("odbl-1.0", f"<open database> {_LICENSE_PATTERN}"),
    _name_signature("odbl-1.0", "<odbl>"),
    _url_signature("odbl-1.0", "<opendatacommons org> licenses odbl"),
    _name_signature(
        "odc-by-1.0", f"<open data commons> attribution {_LICENSE_PATTERN}"
    ),
    _name_signature("odc-by-1.0", "<odc by>"),
    _name_signature(
        "cdla-permissive",
        f"(cdla|community data {_LICENSE_PATTERN} agreement) <permissive>",
    ),
    _name_signature(
        "cdla-sharing", f"(cdla|community data {_LICENSE_PATTERN} agreement) <sharing>"
    ),
    *_build_version_signatures(
        "ogl-uk", "1.0 2.0 3.0", f"<open government> {_LICENSE_PATTERN}"
    ),
    _version_signature("ogl-canada", f"<open government> {_LICENSE_PATTERN} canada"),
    _name_signature("etalab", "<licence ouverte>"),
    _version_signature(
        "dl-de-by-2.0", r"<datenlizenz deutschland>( \S)? namensnennung"
    ),
    _version_signature("dl-de-zero-2.0", r"<datenlizenz deutschland>( \S)? zero"),
    _name_signature("nlod", f"<norwegian> {_LICENSE_PATTERN} for open government data"),
    _name_signature("lal", f"<free art> {_LICENSE_PATTERN}"),
    _name_signature("lal", "<licence art libre>"),
    _name_signature("opubl-1.0", f"<open publication> {_LICENSE_PATTERN}"),
    _name_signature("open-game", f"<open game> {_LICENSE_PATTERN}"),
)

_PUBLIC_DOMAIN = (
    _name_signature("cc0-1.0", "<cc0>( 1 0)?( universal)?( public domain dedication)?"),
    _name_signature("cc0-1.0", "(creative commons|cc) <zero>"),
    _url_signature("cc0-1.0", "<creativecommons org> publicdomain zero"),
    _license_text_signature(
        "cc0-1.0", "has <waived all copyright> and related or neighbou?ring rights"
    ),
    _name_signature(
        "pddl-1.0", f"<public domain> dedication (and )?{_LICENSE_PATTERN}"
    ),
    _name_signature("unlicense", "the <unlicense>"),
    _url_signature("unlicense", "<unlicense> org"),
    _license_text_signature(
        "unlicense",
        "this is free and <unencumbered software> released into the public domain",
    ),
    _url_signature("public-domain", "<creativecommons org> publicdomain mark"),
    _notice_signature(
        "public-domain",
        "(released|placed|dedicated|put) (in|into|to) the <public domain>",
    ),
    _notice_signature(
        "public-domain",
        "this (work|file|image|text|code|software|document) is in the <public domain>",
    ),
    _notice_signature("public-domain", "<no known copyright> restrictions"),
    _notice_signature(
        "public-domain", "a <work of the u>(nited states| s) (federal )?government"
    ),
    _hint_signature("public-domain", "<public domain>"),
    _hint_signature("public-domain", "<gemeinfrei>(e[nrs]?)?"),
    _hint_signature("public-domain", "<domaine public>"),
    _hint_signature("public-domain", "<dominio p>[úu]blico"),
)

_RESTRICTED = (
    _name_signature("busl-1.1", f"<business source> {_LICENSE_PATTERN}"),
    _name_signature("sspl-1.0", f"<server side public> {_LICENSE_PATTERN}"),
    _name_signature("elastic", "<elastic licen>[sc]e"),
    _name_signature("fsl", f"<functional source> {_LICENSE_PATTERN}"),
    _name_signature("confluent-community", f"<confluent community> {_LICENSE_PATTERN}"),
    _name_signature("commons-clause", "<commons clause>"),
    _name_signature("polyform-noncommercial", "<polyform> non ?commercial"),
    _name_signature("polyform-small-business", "<polyform> small business"),
    _name_signature("hippocratic", f"<hippocratic> {_LICENSE_PATTERN}"),
    _name_signature("openrail", "(creativeml |bigscience )?<openrail>( m)?"),
    _notice_signature("reserved", "<alle rechte> (sind |bleiben )?vorbehalten"),
    _notice_signature("reserved", "<tous droits> (de reproduction )?r[ée]serv[ée]s"),
    _notice_signature("reserved", "(todos los )?<derechos reservados>"),
    _notice_signature("reserved", "<reservados todos> los derechos"),
    _notice_signature("reserved", "<tutti i diritti> (sono )?riservati"),
    _notice_signature("reserved", "<todos os direitos> reservados"),
    _notice_signature("reserved", "<alle rechten> voorbehouden"),
    _notice_signature(
        "reserved",
        f"<no part of this>{_gap_pattern(4)} may be (reproduced|copied|transmitted)",
    ),
    _notice_signature(
        "reserved", "may not be published <broadcast rewritten> or redistributed"
    ),
    _notice_signature(
        "reserved",
        f"<may not be >(reproduced|copied|republished){_gap_pattern(12)} (permission|consent)",
    ),
    _notice_signature(
        "reserved",
        f"<unauthori>[sz]ed (copying|reproduction|distribution){_gap_pattern(10)} prohibited",
    ),
    _notice_signature(
        "reserved", f"<nachdruck>{_gap_pattern(6)} (verboten|genehmigung)"
    ),
    _notice_signature("reserved", f"<reproduction>{_gap_pattern(4)} interdite"),
    _notice_signature("reserved", "<prohibida> (su|la) reproducci[óo]n"),
    _notice_signature("proprietary", "<proprietary> and confidential"),
    _notice_signature("proprietary", "confidential and <proprietary>"),
    _notice_signature("proprietary", "is <licensed not sold>"),
    _name_signature("proprietary", f"<end user> {_LICENSE_PATTERN} agreement"),
    _notice_signature(
        "non-commercial",
        "for (your )?(personal (and )?)?non ?<commercial> (use|purposes) only",
    ),
    _notice_signature(
        "non-commercial",
        "<commercial> use is (strictly )?(prohibited|forbidden|not (permitted|allowed))",
    ),
    _notice_signature(
        "non-commercial", "for (academic|research|educational) (use|purposes)< only>"
    ),
    _notice_signature(
        "no-training",
        f"<not be used>{_gap_pattern(4)} train(ing)?{_gap_pattern(3)} (ai|artificial|machine|language)",
    ),
    _notice_signature(
        "no-training",
        f"including those for <text and data mining>{_gap_pattern(2)} training",
    ),
    _notice_signature(
        "no-training",
        f"<text and data mining>{_gap_pattern(5)} (prohibited|not permitted|reserved)",
    ),
    _notice_signature(
        "no-training",
        f"<text und data mining>{_gap_pattern(10)} (vor|vorbehalten|untersagt)",
    ),
    _tag_signature("no-training", "<tdm reservation> (content )?1"),
    _tag_signature("no-training", "<noai noimageai>"),
    _hint_signature("copyright", "<copyright> (c |© ?)?(19|20)[0-9][0-9]"),
    _hint_signature("copyright", "<©> ?(19|20)[0-9][0-9]"),
    _hint_signature("copyright", "<urheberrechtlich> gesch[üu]e?tzt"),
)

_IDENTIFIERS = tuple(
    _build_identifier_signatures(
        "0bsd afl-3.0 apache-1.1 apache-2.0 artistic-2.0 bsd-2-clause bsd-3-clause bsd-3-clause-clear bsd-4-clause "
        "bsl-1.0 busl-1.1 cc0-1.0 cddl-1.0 epl-1.0 epl-2.0 eupl-1.2 isc mit mit-0 mpl-1.1 mpl-2.0 ms-pl ncsa odbl-1.0 "
        "ofl-1.1 osl-3.0 postgresql psf-2.0 sspl-1.0 unlicense upl-1.0 wtfpl x11 zlib"
    )
)

_VERSION_PATTERN = "( version| v)?( v?[0-9]){0,2}"
_LICENSE_NAME_PATTERN = f"({_gap_pattern(3)} {_LICENSE_PATTERN}|( gnu)? [al]?gpl(v[0-9])?| cc by( nc| nd| sa){{0,3}}){_VERSION_PATTERN}"
_NEGATIONS = (
    _negation_signature(
        f"(not|never|no longer) ({_LICENSE_PATTERN}d|released|distributed|available)< under>( the| an?)?{_LICENSE_NAME_PATTERN}"
    ),
    _negation_signature(f"<not covered by>( the| an?)?{_LICENSE_NAME_PATTERN}"),
    _negation_signature(f"(in)?<compatible with>( the| an?)?{_LICENSE_NAME_PATTERN}"),
    _negation_signature("[al]?<gpl> (in)?compatible"),
    _negation_signature(
        "not ((released|placed) )?(in|into|part of) the <public domain>"
    ),
)

SIGNATURES = tuple(
    dict.fromkeys(
        BASE_SIGNATURES
        + _NEGATIONS
        + _IDENTIFIERS
        + _COPYLEFT
        + _PERMISSIVE
        + _CONTENT
        + _PUBLIC_DOMAIN
        + _RESTRICTED
    )
)
