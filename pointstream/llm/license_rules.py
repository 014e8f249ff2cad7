"""License detection rules, grouped from highest to lowest priority.

Each signature is a regular expression over normalized text (lowercase words separated by single
spaces), so "v2.0" becomes ``v2 0``. The keyword between ``<`` and ``>`` is a literal that every
match contains, starting at a word boundary; the rule is evaluated only on texts that contain it.
``VERSION``, ``LATER`` and ``GRANTED`` are macros defined in `_PATTERN_MACROS`.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

MAX_PRIORITY = 100


class Rule(NamedTuple):
    """Report ``label`` for whole-word matches of ``pattern``, which must contain ``keyword``."""

    label: str
    priority: int
    keyword: str
    pattern: str
    pinned: bool = False


_PATTERN_MACROS = {
    "VERSION": r"(version |ver |v ?)?",
    "LATER": r"(of the licen[cs]e )?or (at your option )?(any )?(later|newer|higher)( version)?",
    "GRANTED": r"(licen[cs]ed|released|distributed|published|available|provided) under"
    r"( the terms( and conditions)? of)?( the| an?)?",
}

# Statements that a license does not apply. These suppress the license names they contain.
_NEGATION_RULES = r"""
negated             <not> (licen[cs]ed|released|distributed|covered) (under|by) (the |an? )?(gnu )?(mit|bsd|apache|[al]?gpl|mpl|creative commons|general public)( licen[cs]e)?
negated             <no longer> GRANTED (gnu )?(mit|bsd|apache|[al]?gpl|mpl|general public)( licen[cs]e)?
negated             (not|never) (yet )?(in|part of) the <public domain>
"""

# SPDX identifiers and license URLs.
_SPDX_ID_RULES = r"""
0bsd                <spdx> license identifier 0bsd
afl-3               <spdx> license identifier afl 3 0
agpl-3              <spdx> license identifier agpl 3 0( only)?
agpl-3-or-later     <spdx> license identifier agpl 3 0 or later
apache-1.1          <spdx> license identifier apache 1 1
apache-2            <spdx> license identifier apache 2 0
artistic-2          <spdx> license identifier artistic 2 0
boost-1             <spdx> license identifier bsl 1 0
bsd-2-clause        <spdx> license identifier bsd 2 clause
bsd-3-clause        <spdx> license identifier bsd 3 clause
bsd-4-clause        <spdx> license identifier bsd 4 clause
busl-1.1            <spdx> license identifier busl 1 1
cddl                <spdx> license identifier cddl 1 [01]
epl-1               <spdx> license identifier epl 1 0
epl-2               <spdx> license identifier epl 2 0
eupl                <spdx> license identifier eupl 1 [012]
gfdl                <spdx> license identifier gfdl 1 [123]
gpl-2               <spdx> license identifier gpl 2 0( only)?
gpl-2-or-later      <spdx> license identifier gpl 2 0 or later
gpl-3               <spdx> license identifier gpl 3 0( only)?
gpl-3-or-later      <spdx> license identifier gpl 3 0 or later
isc                 <spdx> license identifier isc
lgpl-2.1            <spdx> license identifier lgpl 2 1( only)?
lgpl-2.1-or-later   <spdx> license identifier lgpl 2 1 or later
lgpl-3              <spdx> license identifier lgpl 3 0( only)?
lgpl-3-or-later     <spdx> license identifier lgpl 3 0 or later
mit                 <spdx> license identifier mit
mit-0               <spdx> license identifier mit 0
mpl-1.1             <spdx> license identifier mpl 1 1
mpl-2               <spdx> license identifier mpl 2 0
ms-pl               <spdx> license identifier ms pl
ofl                 <spdx> license identifier ofl 1 [01]
unlicense           <spdx> license identifier unlicense
zlib                <spdx> license identifier zlib
agpl-3              <gnu org> licenses agpl( 3 0)?
apache-2            <apache org> licenses license 2 0
boost-1             <boost org> license 1 0 txt
bsd-2-clause        <opensource org> licenses? bsd 2 clause
bsd-3-clause        <opensource org> licenses? bsd 3 clause
cc-by               <creativecommons org> licenses by [1-4] [05]
cc-by-nc            <creativecommons org> licenses by nc [1-4] [05]
cc-by-nc-nd         <creativecommons org> licenses by (nc nd|nd nc)
cc-by-nc-sa         <creativecommons org> licenses by nc sa
cc-by-nd            <creativecommons org> licenses by nd [1-4] [05]
cc-by-sa            <creativecommons org> licenses by sa
cc0                 <creativecommons org> publicdomain zero
epl-1               <eclipse org> legal epl v10
epl-2               <eclipse org> legal epl (2 0|v20)
gfdl                <gnu org> (licenses|copyleft) fdl
gpl-2               <gnu org> licenses (old licenses )?gpl 2 0
gpl-3               <gnu org> licenses gpl 3 0
isc                 <opensource org> licenses? isc
lgpl-2.1            <gnu org> licenses (old licenses )?lgpl 2 1
lgpl-3              <gnu org> licenses lgpl 3 0
mit                 <opensource org> licenses? mit
mit                 <mit license> org
mpl-2               <mozilla org> (en us )?mpl 2 0
odbl                <opendatacommons org> licenses odbl
odc-by              <opendatacommons org> licenses by
ofl                 scripts <sil org> ofl
ogl-uk              <nationalarchives> gov uk doc open government licence
pddl                <opendatacommons org> licenses pddl
public-domain       <creativecommons org> publicdomain mark
unlicense           <unlicense> org
"""

# Distinctive phrases from a license's full text or standard header.
_LICENSE_TEXT_RULES = r"""
0bsd                for any purpose <with or without fee> is hereby granted the software is provided
agpl-3              <remote network interaction> use with the gnu general public license
apache-1.1          this product includes software developed by the <apache software> foundation
apache-2            licensed to the <apache software> foundation asf under one or more contributor license agreements
apache-2            terms and conditions for use <reproduction and distribution> 1 definitions
artistic-1          maintains some <semblance of artistic> control over the development of the package
beerware            you think this stuff is worth it you can <buy me a beer> in return
boost-1             to any <person or organization> obtaining a copy of the software and accompanying documentation
bsd                 <redistribution and use> in source and binary forms with or without modification are permitted
bsd-3-clause        <neither the name> of( \S+){1,12} may be used to endorse or promote products
bsd-4-clause        all <advertising materials> mentioning features or use of this software must display
busl-1.1            effective on the <change date> or the fourth anniversary of the first publicly available distribution
commons-clause      the license does not grant to you the <right to sell> the software
elastic-2           may not provide the software to third parties as a <hosted or managed> service
isc                 for any purpose <with or without fee> is hereby granted provided that the above copyright notice
json                the software shall be used for <good not evil>
mit                 <permission is hereby> granted free of charge to any person obtaining a copy of this software
mpl-2               this <source code form> is subject to the terms of the mozilla public license v 2 0
ncsa                <to deal with the software> without restriction
ofl                 to any person obtaining a copy of the <font software>
openssl             this product includes software developed by the <openssl> project
postgresql          for any purpose without fee and <without a written agreement> is hereby granted
psf-2               this license agreement is between the <python software> foundation
sspl-1              make the <service source code> available via network download
unlicense           this is free and <unencumbered> software released into the public domain
zlib                the origin of this software must not be <misrepresented>
"""

# License names that include a version or variant.
_VERSIONED_NAME_RULES = r"""
afl-3               <academic free> licen[cs]e (afl )?VERSION3( 0)?
agpl-3              (gnu )?<affero> (general public licen[cs]e|gpl) VERSION3( 0)?
agpl-3              (gnu )?<agpl> ?VERSION3( 0)?
agpl-3-or-later     (gnu )?<affero> general public licen[cs]e (\S+ ){0,8}VERSION3( 0)? LATER
apache-1.1          <apache> (software )?licen[cs]e VERSION1 1
apache-2            <apache> (software |public )?licen[cs]e VERSION2( 0)?
apache-2            <apache> ?VERSION2( 0)? licen[cs]ed?
apache-2            GRANTED <apache> ?VERSION2( 0)?
apsl-2              <apple public> source licen[cs]e VERSION2( 0)?
artistic-1          <artistic licen>[cs]e VERSION1( 0)?
artistic-2          <artistic licen>[cs]e VERSION2( 0)?
blueoak-1           <blue oak> model licen[cs]e( VERSION1 0 0)?
boost-1             <boost software> licen[cs]e( VERSION1( 0)?)?
bsd-2-clause        (2|two) clause <bsd>( licen[cs]e)?
bsd-2-clause        <bsd> (2|two) clause( simplified)?( licen[cs]e)?
bsd-2-clause        simplified <bsd> licen[cs]e
bsd-3-clause        (3|three) clause <bsd>( licen[cs]e)?
bsd-3-clause        <bsd> (3|three) clause( new or revised)?( licen[cs]e)?
bsd-3-clause        (new|modified|revised) <bsd> licen[cs]e
bsd-4-clause        (4 clause|four clause|original) <bsd> licen[cs]e
0bsd                (zero|0) clause <bsd>( licen[cs]e)?
busl-1.1            <business source> licen[cs]e( VERSION1 1)?
cc-by               <cc by> [1-4] [05]
cc-by               <creative commons> attribution( [1-4] [05])?
cc-by               <creative commons> (namensnennung|reconocimiento|atribución|paternité)
cc-by-nc            <cc by> nc( [1-4] [05])?
cc-by-nc            (creative commons )?<attribution non> ?commercial( [1-4] [05])?
cc-by-nc            (creative commons )?<namensnennung> nicht ?kommerziell
cc-by-nc            (creative commons )?<attribution pas> d utilisation commerciale
cc-by-nc            <creative commons> (reconocimiento|atribución) no ?comercial
cc-by-nc-nd         <cc by> nc nd( [1-4] [05])?
cc-by-nc-nd         (creative commons )?<attribution non> ?commercial no ?deriv(s|atives|ative works)
cc-by-nc-sa         <cc by> nc sa( [1-4] [05])?
cc-by-nc-sa         (creative commons )?<attribution non> ?commercial share ?alike
cc-by-nd            <cc by> nd( [1-4] [05])?
cc-by-nd            (creative commons )?<attribution no> ?deriv(s|atives|ative works)
cc-by-nd            (creative commons )?<namensnennung> keine bearbeitung(en)?
cc-by-sa            <cc by> sa( [1-4] [05])?
cc-by-sa            (creative commons )?<attribution share> ?alike
cc-by-sa            (creative commons )?<namensnennung> weitergabe unter gleichen bedingungen
cc-by-sa            (creative commons )?<attribution partage> dans les mêmes conditions
cc-by-sa            (creative commons )?(reconocimiento|atribución) <compartir> ?igual
cc0                 <cc0>( 1 0)?( universal)?( public domain dedication)?
cc0                 <creative commons> (zero|cc0)
cddl                <common development> and distribution licen[cs]e( VERSION1 [01])?
cdla-permissive     <community data> licen[cs]e agreement permissive
cdla-sharing        <community data> licen[cs]e agreement sharing
cecill-2            <cecill> (free software licen[cs]e agreement )?VERSION2( [01])?
cecill-b            <cecill> b
cecill-c            <cecill> c
cern-ohl            <cern> (open hardware licen[cs]e|ohl)
cpl-1               <common public> licen[cs]e( VERSION1 0)?
ecl-2               <educational community> licen[cs]e VERSION2( 0)?
elastic-2           <elastic licen>[cs]e VERSION2( 0)?
epl-1               <eclipse public> licen[cs]e VERSION1( 0)?
epl-2               <eclipse public> licen[cs]e VERSION2( 0)?
eupl                <european union public> licen[cs]e( VERSION1 [012])?
eupl                <eupl> VERSION1 [012]
gfdl                (gnu )?<free documentation> licen[cs]e( VERSION1 [123])?
gpl-1               (gnu )?<general public> licen[cs]e VERSION1( 0)?
gpl-2               (gnu )?<general public> licen[cs]e (gpl )?VERSION2( 0)?
gpl-2               (gnu )?<gpl> ?VERSION2( 0)?
gpl-2               version 2 of the gnu <general public> licen[cs]e
gpl-2-or-later      (gnu )?<general public> licen[cs]e (\S+ ){0,8}VERSION2( 0)? LATER
gpl-2-or-later      (gnu )?<gpl> ?VERSION2( 0)? LATER
gpl-3               (gnu )?<general public> licen[cs]e (gpl )?VERSION3( 0)?
gpl-3               (gnu )?<gpl> ?VERSION3( 0)?
gpl-3               version 3 of the gnu <general public> licen[cs]e
gpl-3-or-later      (gnu )?<general public> licen[cs]e (\S+ ){0,8}VERSION3( 0)? LATER
gpl-3-or-later      (gnu )?<gpl> ?VERSION3( 0)? LATER
lgpl-2              (gnu )?<library general> public licen[cs]e( VERSION2( 0)?)?
lgpl-2-or-later     (gnu )?<library general> public licen[cs]e (\S+ ){0,8}VERSION2( 0)? LATER
lgpl-2.1            (gnu )?<lesser general> public licen[cs]e (lgpl )?VERSION2( 1)?
lgpl-2.1            (gnu )?<lgpl> ?VERSION2 1
lgpl-2.1-or-later   (gnu )?<lesser general> public licen[cs]e (\S+ ){0,8}VERSION2( 1)? LATER
lgpl-3              (gnu )?<lesser general> public licen[cs]e (lgpl )?VERSION3( 0)?
lgpl-3              (gnu )?<lgpl> ?VERSION3( 0)?
lgpl-3-or-later     (gnu )?<lesser general> public licen[cs]e (\S+ ){0,8}VERSION3( 0)? LATER
lppl                <latex project> public licen[cs]e( VERSION1 [0-3][abc]?)?
mit-0               <mit no attribution>( licen[cs]e)?
mpl-1.1             <mozilla public> licen[cs]e VERSION1 1
mpl-2               <mozilla public> licen[cs]e VERSION2( 0)?
mpl-2               <mpl> ?VERSION2( 0)?
ms-pl               <microsoft public> licen[cs]e
ms-rl               <microsoft reciprocal> licen[cs]e
mulan-2             <mulan> (permissive software licen[cs]e|psl) VERSION2
odbl                <open database> licen[cs]e
odc-by              <open data commons> attribution licen[cs]e
ofl                 (sil )?<open font> licen[cs]e( VERSION1 [01])?
ogl-canada          <open government> licen[cs]e canada
ogl-uk              <open government> licen[cs]e VERSION[123]( 0)?
osl-3               <open software> licen[cs]e (osl )?VERSION3( 0)?
pddl                <public domain> dedication and licen[cs]e
php-3               <php licen>[cs]e VERSION3( 01?)?
polyform-nc         <polyform> noncommercial licen[cs]e
psf-2               <python software> foundation licen[cs]e( VERSION2)?
qpl-1               <q public> licen[cs]e( VERSION1 0)?
sspl-1              <server side public> licen[cs]e( VERSION1)?
upl-1               <universal permissive> licen[cs]e( VERSION1 0)?
zpl-2               <zope public> licen[cs]e (zpl )?VERSION2 [01]
"""

# Unversioned license names and rights reservations.
_NAME_RULES = r"""
agpl                (gnu )?<affero> (general public licen[cs]e|gpl)
apache              <apache> (software )?licen[cs]e
artistic            <artistic licen>[cs]e
artistic            under the same terms as <perl itself>
bsd                 <bsd> (style |like )?licen[cs]ed?
creative-commons    <creative commons> (licen[cs]e|lizenz)
creative-commons    (licence|licencia) <creative commons>
dl-de               <datenlizenz> deutschland
epl                 <eclipse public> licen[cs]e
etalab              <licence ouverte>( etalab| open licence| version [12] 0)
free-art            <licence art libre>
free-art            <free art licen>[cs]e
gpl                 (gnu )?<general public> licen[cs]e
gpl                 GRANTED (gnu )?<gpl>
gpl                 <gpl> licen[cs]ed?
gpl                 <licence publique> générale gnu
gpl                 <licencia pública> general (de )?gnu
isc                 <isc licen>[cs]ed?
lgpl                (gnu )?<lesser general> public licen[cs]e
lgpl                GRANTED (gnu )?<lgpl>
mit                 <mit licen>[cs]ed?
mit                 <mit style> licen[cs]e
mit                 <expat licen>[cs]e
mit                 <licen>(se|ce|cia) mit
mit                 unter der <mit lizenz>
mpl                 <mozilla public> licen[cs]e
ncsa                <ncsa> open source licen[cs]e
openrail            <openrail>( m)?( licen[cs]e)?
public-domain       (dedicated to|released into|placed in(to)?|is in|are in) the <public domain>
public-domain       (ist|sind) <gemeinfrei>
public-domain       (est|sont) dans le <domaine public>
public-domain       (es de|está en el) <dominio público>
unlicense           the <unlicense>
wtfpl               <wtfpl>
x11                 <x11 licen>[cs]e
zlib                <zlib> (libpng )?licen[cs]e
all-rights-reserved <all rights> (are )?reserved
all-rights-reserved <alle rechte> vorbehalten
all-rights-reserved <tous droits> r[éÉe]serv[éÉe]s
all-rights-reserved <todos los derechos> reservados
all-rights-reserved <todos os direitos> reservados
all-rights-reserved <tutti i diritti> (sono )?riservati
no-ai-training      (may|must|shall) <not be used> (for|to) train(ing)? (of )?(any )?(ai|artificial intelligence|machine learning|language models)
no-ai-training      <text and data mining>( \S+){0,6} (reserved|prohibited)
no-redistribution   (may|must|shall) <not be re>(produced|distributed|published)( \S+){0,12} without( \S+){0,4} (permission|consent)
no-redistribution   <no part of this> (publication|book|work|document) may be reproduced
non-commercial      for (personal (and |or )?)?<non> ?commercial (use|purposes) only
proprietary         <proprietary and confidential>
proprietary         <unauthori>[sz]ed (copying|reproduction|distribution)( \S+){0,8} is (strictly )?prohibited
"""

# Weak signals: a bare abbreviation may be a mention rather than a license statement.
_MENTION_RULES = r"""
agpl                <agpl>
cddl                <cddl>
creative-commons    <creative commons>
eupl                <eupl>
gfdl                <gfdl>
gpl                 <gpl>
lgpl                <lgpl>
odbl                <odbl>
public-domain       <public domain>
sspl-1              <sspl>
copyright           <copyright> (c |© )?(19|20)[0-9][0-9]
"""


def parse_rules(table: str, priority: int) -> Iterator[Rule]:
    """Parse a table with one label and signature per line into rules, expanding macros."""
    for line in filter(None, table.splitlines()):
        label, signature = line.split(maxsplit=1)
        prefix, keyword, suffix = re.split("[<>]", signature)
        pattern = re.sub(
            "|".join(_PATTERN_MACROS),
            lambda match: _PATTERN_MACROS[match[0]],
            prefix + keyword + suffix,
        )
        yield Rule(label, priority, keyword, pattern)


RULES = (
    *parse_rules(_SPDX_ID_RULES, MAX_PRIORITY),
    *parse_rules(_LICENSE_TEXT_RULES, 90),
    *parse_rules(_NEGATION_RULES, 85),
    *parse_rules(_VERSIONED_NAME_RULES, 80),
    *parse_rules(_NAME_RULES, 60),
    *parse_rules(_MENTION_RULES, 30),
)
