"""License detection rules, ordered from highest to lowest confidence.

Each line has a label, the keywords a text must contain, and a regular expression. The expression
is matched on word boundaries against the normalized text (lowercase words separated by single
spaces), so `CC-BY-NC 4.0` becomes `cc by nc 4 0`. An indented line continues the previous one.
"""

import re
from typing import NamedTuple


class Rule(NamedTuple):
    """A license detection rule, evaluated only on texts containing all its `keywords` as words."""

    label: str
    keywords: tuple[str, ...]
    pattern: str
    confidence: float


_PATTERN_MACROS = {
    "LICENSE": "licen[cs]e",
    "VERSION": "(?:version |ver |v |v)?",
    "LATER": "or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?",
    "FSF": "(?:as published by the free software foundation )?(?:either )?",
    "SPDX": "spdx license identifier",
    "CC": "creative commons",
    "NC": "non ?commercial",
    "ND": "no ?deriv(?:s|atives|ative works)",
    "SA": "share ?alike",
    "EDITION": "(?: [1-4] [05])?",
}

_SPDX_ID_RULES = """
mit               | spdx mit        | SPDX mit
mit-0             | spdx mit        | SPDX mit 0
apache-2.0        | spdx apache     | SPDX apache 2 0
apache-1.1        | spdx apache     | SPDX apache 1 1
gpl-2.0-or-later  | spdx gpl        | SPDX gpl 2 0 or later
gpl-3.0-or-later  | spdx gpl        | SPDX gpl 3 0 or later
gpl-2.0           | spdx gpl        | SPDX gpl 2 0(?: only)?
gpl-3.0           | spdx gpl        | SPDX gpl 3 0(?: only)?
lgpl-2.1          | spdx lgpl       | SPDX lgpl 2 1(?: only| or later)?
lgpl-3.0          | spdx lgpl       | SPDX lgpl 3 0(?: only| or later)?
agpl-3.0          | spdx agpl       | SPDX agpl 3 0(?: only| or later)?
bsd-2-clause      | spdx bsd        | SPDX bsd 2 clause
bsd-3-clause      | spdx bsd        | SPDX bsd 3 clause
bsd-4-clause      | spdx bsd        | SPDX bsd 4 clause
0bsd              | spdx 0bsd       | SPDX 0bsd
isc               | spdx isc        | SPDX isc
mpl-2.0           | spdx mpl        | SPDX mpl 2 0
epl-1.0           | spdx epl        | SPDX epl 1 0
epl-2.0           | spdx epl        | SPDX epl 2 0
bsl-1.0           | spdx bsl        | SPDX bsl 1 0
cc0-1.0           | spdx cc0        | SPDX cc0 1 0
unlicense         | spdx unlicense  | SPDX unlicense
zlib              | spdx zlib       | SPDX zlib
custom            | spdx licenseref | SPDX licenseref [^ ]+
"""

# Phrases from the license texts and their standard notices.
_CLAUSE_RULES = """
mit          | hereby obtaining    | permission is hereby granted free of charge to any person
                                     obtaining a copy of this software
mit          | substantial         | this permission notice shall be included in all copies or
                                     substantial portions of the software
bsl-1.0      | hereby organization | permission is hereby granted free of charge to any person or
                                     organization obtaining a copy of the software
ofl-1.1      | hereby font         | permission is hereby granted free of charge to any person
                                     obtaining a copy of the font software
unicode      | hereby unicode      | permission is hereby granted free of charge to any person
                                     obtaining a copy of the unicode data files
ncsa         | deal restriction    | to deal with the software without restriction
x11          | consortium          | the name of the x consortium shall not be used in advertising
isc          | fee hereby          | permission to use copy modify and (?:or )?distribute this
                                     software for any purpose with or without fee is hereby granted
                                     provided that
0bsd         | fee hereby          | for any purpose with or without fee is hereby granted the
                                     software is provided
hpnd         | documentation       | distribute (?:and sell )?this software and its documentation
                                     for any purpose (?:and without fee )?is hereby granted
                                     (?:without fee )?provided
postgresql   | fee agreement       | for any purpose without fee and without a written agreement is
                                     hereby granted
bsd          | redistribution      | redistribution and use in source and binary forms with or
                                     without modification are permitted
bsd-3-clause | endorse promote     | (?:may|shall) (?:not )?be used to endorse or promote products
                                     derived from this software
bsd-4-clause | advertising         | all advertising materials mentioning features or use of this
                                     software must display
apache-2.0   | apache compliance   | apache LICENSE VERSION2 0 the LICENSE you may not use this file
                                     except in compliance
apache-2.0   | asf contributor     | licensed to the apache software foundation asf under one or
                                     more contributor license agreements
apache-2.0   | reproduction        | conditions for use reproduction and distribution as defined by
                                     sections 1 through 9
gpl-3.0      | copyleft kinds      | general public license is a free copyleft license for software
                                     and other kinds of works
agpl-3.0     | affero copyleft     | affero general public license is a free copyleft license for
                                     software and other kinds of works
gpl-2.0      | guarantee freedom   | general public license is intended to guarantee your freedom to
                                     share and change free software
lgpl-2.1     | lesser designated   | lesser general public license applies to some specially
                                     designated software packages
lgpl-3.0     | lesser incorporates | lesser general public license incorporates the terms and
                                     conditions of version 3 of the gnu general public license
gfdl         | invariant           | with no invariant sections (?:with )?no front cover texts
mpl-2.0      | mpl copy            | if a copy of the mpl was not distributed with this file
epl          | accompanying        | the accompanying program is provided under the terms of this
                                     eclipse public license
cddl         | cddl header         | include this cddl header in each file
zlib         | misrepresented      | the origin of this software must not be misrepresented
unlicense    | unencumbered        | this is free and unencumbered software released into the public
                                     domain
cc0-1.0      | waived              | has waived all copyright and related or neighbou?ring rights
wtfpl        | fuck                | you just do what the fuck you want to
beerware     | beer                | you can buy me a beer in return
json         | evil                | the software shall be used for good not evil
openssl      | openssl             | includes software developed by the openssl project
artistic     | semblance           | maintains some semblance of artistic control
python-2.0   | psf                 | agreement is between the python software foundation psf
blessing     | blessing            | in place of a legal notice here is a blessing
fsfap        | royalty medium      | copying and distribution of this file with or without
                                     modification are permitted in any medium without royalty
fsful        | unlimited           | gives unlimited permission to copy (?:and or )?distribute
ms-pl        | governs             | this license governs use of the accompanying software
busl-1.1     | licensor production | the licensor hereby grants you the right to copy modify create
                                     derivative works redistribute and make non production use
elastic-2.0  | hosted managed      | you may not provide the software to third parties as a hosted
                                     or managed service
"""

_URL_RULES = """
cc-by-nc-nd   | creativecommons | creativecommons org licenses by nc ndEDITION
cc-by-nc-sa   | creativecommons | creativecommons org licenses by nc saEDITION
cc-by-nc      | creativecommons | creativecommons org licenses by ncEDITION
cc-by-nd      | creativecommons | creativecommons org licenses by ndEDITION
cc-by-sa      | creativecommons | creativecommons org licenses by saEDITION
cc-by         | creativecommons | creativecommons org licenses byEDITION
cc0-1.0       | creativecommons | creativecommons org publicdomain zero
public-domain | creativecommons | creativecommons org publicdomain mark
apache-2.0    | apache org      | apache org licenses license 2 0
gpl-2.0       | gnu org         | gnu org licenses (?:old licenses )?gpl 2 0
gpl-3.0       | gnu org         | gnu org licenses gpl 3 0
gpl           | gnu org         | gnu org (?:licenses|copyleft) gpl
lgpl          | gnu org         | gnu org (?:licenses|copyleft) (?:old licenses )?(?:lgpl|lesser)
agpl-3.0      | gnu org         | gnu org licenses agpl
gfdl          | gnu org         | gnu org (?:licenses|copyleft) fdl
mit           | opensource      | opensource org licenses? mit(?: license)?
bsd-2-clause  | opensource      | opensource org licenses? bsd 2 clause
bsd-3-clause  | opensource      | opensource org licenses? bsd 3 clause
isc           | opensource      | opensource org licenses? isc
mpl-2.0       | mozilla org     | mozilla org (?:en us )?mpl 2 0
epl-1.0       | eclipse org     | eclipse org legal epl v10
epl-2.0       | eclipse org     | eclipse org legal epl (?:2 0|v20)
bsl-1.0       | boost org       | boost org license 1 0
unlicense     | unlicense org   | unlicense org
wtfpl         | wtfpl net       | wtfpl net
ofl-1.1       | sil ofl         | scripts sil org ofl
odbl-1.0      | opendatacommons | opendatacommons org licenses odbl
odc-by-1.0    | opendatacommons | opendatacommons org licenses by
pddl-1.0      | opendatacommons | opendatacommons org licenses pddl
lppl          | latex lppl      | latex project org lppl
php-3.01      | php net         | php net license 3 01
"""

_VERSIONED_NAME_RULES = """
agpl-3.0         | affero        | affero (?:general public LICENSE|gpl) FSFVERSION3(?: 0)?
agpl-1.0         | affero        | affero (?:general public LICENSE|gpl) FSFVERSION1(?: 0)?
agpl-3.0         | agpl          | agpl VERSION3(?: 0)?
agpl-3.0         | agplv3        | agplv3
lgpl-3.0         | lesser        | lesser (?:general public LICENSE|gpl) FSFVERSION3(?: 0)?
lgpl-2.1         | lesser        | lesser (?:general public LICENSE|gpl) FSFVERSION2 1
lgpl-2.0         | library       | library general public LICENSE FSFVERSION2(?: 0)?
lgpl-3.0         | lgpl          | lgpl VERSION3(?: 0)?
lgpl-2.1         | lgpl          | lgpl VERSION2 1
lgpl-3.0         | lgplv3        | lgplv3
lgpl-2.1         | lgplv2        | lgplv2 1
lgpl-2.0         | lgplv2        | lgplv2
gpl-3.0-or-later | general       | general public LICENSE FSFVERSION3
                                   (?:0 )?(?:of the LICENSE )?LATER
gpl-2.0-or-later | general       | general public LICENSE FSFVERSION2
                                   (?:0 )?(?:of the LICENSE )?LATER
gpl-3.0          | general       | general public LICENSE (?:gpl )?FSFVERSION3(?: 0)?
gpl-2.0          | general       | general public LICENSE (?:gpl )?FSFVERSION2(?: 0)?
gpl-1.0          | general       | general public LICENSE (?:gpl )?FSFVERSION1(?: 0)?
gpl-3.0          | general       | version 3 of the (?:gnu )?general public LICENSE
gpl-2.0          | general       | version 2 of the (?:gnu )?general public LICENSE
gpl-3.0-or-later | gpl           | gpl VERSION3 (?:0 )?LATER
gpl-2.0-or-later | gpl           | gpl VERSION2 (?:0 )?LATER
gpl-3.0          | gpl           | gpl VERSION3(?: 0)?
gpl-2.0          | gpl           | gpl VERSION2(?: 0)?
gpl-3.0-or-later | gplv3         | gplv3 LATER
gpl-2.0-or-later | gplv2         | gplv2 LATER
gpl-3.0          | gplv3         | gplv3
gpl-2.0          | gplv2         | gplv2
gfdl-1.3         | documentation | free documentation LICENSE VERSION1 3
gfdl-1.2         | documentation | free documentation LICENSE VERSION1 2
gfdl-1.1         | documentation | free documentation LICENSE VERSION1 1
apache-2.0       | apache        | apache (?:software |public )?LICENSE VERSION2(?: 0)?
apache-2.0       | apache        | apache VERSION2 (?:0 )?LICENSEd?
apache-2.0       | apache        | (?:under|LICENSE) (?:the )?apache VERSION2(?: 0)?
apache-1.1       | apache        | apache (?:software )?LICENSE VERSION1 1
apache-1.0       | apache        | apache (?:software )?LICENSE VERSION1 0
mpl-2.0          | mozilla       | mozilla public LICENSE (?:mpl )?VERSION2(?: 0)?
mpl-1.1          | mozilla       | mozilla public LICENSE (?:mpl )?VERSION1 1
mpl-1.0          | mozilla       | mozilla public LICENSE (?:mpl )?VERSION1 0
mpl-2.0          | mpl           | mpl VERSION2 0
mpl-1.1          | mpl           | mpl VERSION1 1
epl-2.0          | eclipse       | eclipse public LICENSE (?:epl )?VERSION2(?: 0)?
epl-1.0          | eclipse       | eclipse public LICENSE (?:epl )?VERSION1(?: 0)?
cddl-1.1         | development   | common development and distribution LICENSE (?:cddl )?VERSION1 1
cddl-1.0         | development   | common development and distribution LICENSE (?:cddl )?VERSION1 0
cddl-1.1         | cddl          | cddl VERSION1 1
cddl-1.0         | cddl          | cddl VERSION1 0
eupl-1.2         | european      | european union public LICENSE (?:eupl )?VERSION1 2
eupl-1.1         | european      | european union public LICENSE (?:eupl )?VERSION1 1
eupl-1.2         | eupl          | eupl VERSION1 2
eupl-1.1         | eupl          | eupl VERSION1 1
bsd-4-clause     | bsd           | bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd LICENSE
bsd-3-clause     | bsd           | bsd (?:3|three) clause|(?:3|three) clause bsd
bsd-2-clause     | bsd           | bsd (?:2|two) clause|(?:2|two) clause bsd
bsd-3-clause     | bsd           | (?:new|modified|revised) bsd LICENSE
bsd-2-clause     | bsd           | simplified bsd LICENSE
bsd-2-clause     | freebsd       | freebsd LICENSE
0bsd             | bsd           | bsd (?:0|zero) clause|(?:0|zero) clause bsd
mit-0            | attribution   | mit no attribution
artistic-2.0     | artistic      | artistic LICENSE VERSION2(?: 0)?
artistic-1.0     | artistic      | artistic LICENSE VERSION1(?: 0)?
afl-3.0          | academic      | academic free LICENSE (?:afl )?VERSION3(?: 0)?
afl-2.1          | academic      | academic free LICENSE (?:afl )?VERSION2 1
osl-3.0          | open software | open software LICENSE (?:osl )?VERSION3(?: 0)?
osl-2.1          | open software | open software LICENSE (?:osl )?VERSION2 1
ecl-2.0          | educational   | educational community LICENSE VERSION2(?: 0)?
ofl-1.1          | font          | open font LICENSE (?:ofl )?VERSION1 1
lppl-1.3         | latex         | latex project public LICENSE (?:either )?VERSION1 3[abc]?
php-3.01         | php           | php LICENSE VERSION3 01|version 3 01 of the php LICENSE
zpl-2.1          | zope          | zope public LICENSE (?:zpl )?VERSION2 1
apsl-2.0         | apple         | apple public source LICENSE VERSION2(?: 0)?
cecill-2.1       | cecill        | cecill (?:LICENSE )?VERSION2 1
cecill-b         | cecill        | cecill b
cecill-c         | cecill        | cecill c
mulanpsl-2.0     | mulan         | mulan (?:psl|permissive software LICENSE) VERSION2
elastic-2.0      | elastic       | elastic LICENSE VERSION2(?: 0)?
busl-1.1         | business      | business source LICENSE VERSION1 1
cc-by-nc-nd      | attribution   | (?:CC )?attribution NC NDEDITION
cc-by-nc-sa      | attribution   | (?:CC )?attribution NC SAEDITION
cc-by-nc         | attribution   | (?:CC )?attribution NCEDITION
cc-by-nd         | attribution   | (?:CC )?attribution NDEDITION
cc-by-sa         | attribution   | (?:CC )?attribution SAEDITION
cc-by            | attribution   | CC attributionEDITION
cc-by-nc-nd      | cc nc nd      | cc by nc ndEDITION
cc-by-nc-sa      | cc nc sa      | cc by nc saEDITION
cc-by-nc         | cc nc         | cc by ncEDITION
cc-by-nd         | cc nd         | cc by ndEDITION
cc-by-sa         | cc sa         | cc by saEDITION
cc-by            | cc            | cc by (?:[1-4] [05]|LICENSE)
cc0-1.0          | cc0           | cc0 (?:1 0|universal|LICENSE|public domain)|under (?:the )?cc0
cc0-1.0          | commons       | CC (?:zero|cc0)
cc-by-nc         | namensnennung | namensnennung nicht ?kommerziell
cc-by-sa         | namensnennung | namensnennung weitergabe unter gleichen bedingungen
cc-by-nc         | commerciale   | attribution pas d utilisation commerciale
cc-by-sa         | partage       | attribution partage dans les mêmes conditions
cc-by-nc         | atribución    | atribución no ?comercial
cc-by-sa         | atribución    | atribución compartir ?igual
"""

_NAME_RULES = """
agpl                | affero          | affero (?:general public LICENSE|gpl)
lgpl                | lesser          | lesser (?:gnu )?(?:general public LICENSE|gpl)
lgpl                | library general | library general public LICENSE
gpl                 | general license | general public license
apache              | apache license  | apache license
mit                 | license mit     | mit license
gpl                 | general licence | general public licence
gpl                 | gnu             | gnu (?:gpl|public LICENSE)
apache              | apache          | apache (?:software LICENSE|licence|licensed)
mit                 | licence mit     | mit licence
mit                 | licensed mit    | mit licensed|licensed under (?:the )?mit
mit                 | expat           | expat LICENSE
x11                 | x11             | x11 LICENSE
bsd                 | bsd             | bsd (?:style |like )?LICENSEd?
isc                 | isc             | isc LICENSEd?
zlib                | zlib            | zlib (?:libpng )?LICENSE
libpng              | libpng          | libpng LICENSE
mpl                 | mozilla         | mozilla public LICENSE
npl                 | netscape        | netscape public LICENSE
epl                 | eclipse         | eclipse public LICENSE
bsd-3-clause        | eclipse         | eclipse distribution LICENSE
cddl                | development     | common development and distribution LICENSE
cpl-1.0             | common public   | common public LICENSE
cpal-1.0            | attribution     | common public attribution LICENSE
ipl-1.0             | ibm             | ibm public LICENSE
spl-1.0             | sun public      | sun public LICENSE
qpl-1.0             | q public        | q public LICENSE
erlpl-1.1           | erlang          | erlang public LICENSE
rpl                 | reciprocal      | reciprocal public LICENSE
eupl                | european        | european union public LICENSE
gfdl                | documentation   | free documentation LICENSE
artistic            | artistic        | (?:perl|under the(?: terms of the)?) artistic LICENSE
artistic            | perl            | same terms as perl(?: 5)? itself
afl                 | academic        | academic free LICENSE
osl                 | open software   | open software LICENSE
ecl                 | educational     | educational community LICENSE
bsl-1.0             | boost           | boost software LICENSE
ms-pl               | microsoft       | microsoft public LICENSE
ms-rl               | microsoft       | microsoft reciprocal LICENSE
ofl                 | font            | open font LICENSE
lppl                | latex           | latex project public LICENSE
python-2.0          | python          | python software foundation LICENSE
php                 | php             | php LICENSE
ruby                | ruby            | ruby (?:s )?LICENSE
vim                 | vim             | vim LICENSE
openssl             | openssl         | openssl LICENSE
oldap               | openldap        | openldap public LICENSE
postgresql          | postgresql      | postgresql LICENSE
sleepycat           | sleepycat       | sleepycat (?:public )?LICENSE
ncsa                | ncsa            | ncsa open source LICENSE
nasa-1.3            | nasa            | nasa open source agreement
w3c                 | w3c             | w3c (?:software|document) (?:notice and )?LICENSE
unicode             | unicode         | unicode (?:inc )?LICENSE
zpl                 | zope            | zope public LICENSE
apsl                | apple           | apple public source LICENSE
cecill              | cecill          | cecill (?:free software )?LICENSE|LICENSE cecill
upl-1.0             | universal       | universal permissive LICENSE
blueoak-1.0.0       | oak             | blue oak model LICENSE
wtfpl               | fuck            | do what the fuck you want to public LICENSE
beerware            | beer ware       | beer ware LICENSE
unlicense           | unlicense       | the unlicense
sspl-1.0            | server side     | server side public LICENSE
busl                | business        | business source LICENSE
elastic             | elastic         | elastic LICENSE
fsl                 | functional      | functional source LICENSE
polyform            | polyform        | polyform (?:[a-z]+ ){1,2}LICENSE
hippocratic         | hippocratic     | hippocratic LICENSE
commons-clause      | commons clause  | commons clause LICENSE condition
odbl-1.0            | database        | open database LICENSE
odc-by-1.0          | data commons    | open data commons attribution LICENSE
pddl-1.0            | dedication      | public domain dedication (?:and )?LICENSE
cdla-permissive     | community       | community data LICENSE agreement permissive
cdla-sharing        | community       | community data LICENSE agreement sharing
ogl                 | government      | open government LICENSE
etalab              | ouverte         | licence ouverte
dl-de               | datenlizenz     | datenlizenz deutschland
fal                 | art free        | free art LICENSE
opl                 | publication     | open publication LICENSE
openrail            | rail            | open rail (?:m )?LICENSE|creativeml open rail
classpath-exception | classpath       | classpath exception
llvm-exception      | llvm            | llvm exceptions?
gcc-exception       | gcc runtime     | gcc runtime library exception
"""

_HINT_RULES = """
agpl             | agpl                  | agpl
lgpl             | lgpl                  | lgpl
gpl              | gpl                   | gpl
gfdl             | gfdl                  | gfdl
wtfpl            | wtfpl                 | wtfpl
odbl-1.0         | odbl                  | odbl
mit              | license mit           | license mit
creative-commons | creative commons      | CC(?: LICENSE)?
public-domain    | public domain         | (?:in|into|to) the public domain
proprietary      | rights reserved       | all rights reserved
proprietary      | rechte vorbehalten    | alle rechte vorbehalten
proprietary      | droits                | tous droits r[eé]serv[eé]s
proprietary      | derechos reservados   | todos los derechos reservados
proprietary      | diritti riservati     | tutti i diritti (?:sono )?riservati
proprietary      | direitos reservados   | todos os direitos reservados
proprietary      | rechten voorbehouden  | alle rechten voorbehouden
proprietary      | confidential          | proprietary and confidential|confidential and
                                           proprietary
proprietary      | reproduced            | no part of this (?:[a-z]+ ){1,3}may be reproduced
proprietary      | prohibited            | unauthori[sz]ed (?:copying|reproduction|distribution)
                                           (?:[a-z]+ ){0,9}prohibited
eula             | user agreement        | end user LICENSE agreement
non-commercial   | only                  | for NC (?:use|purposes) only
research-only    | only                  | for (?:academic|research) (?:use|purposes) only
no-text-mining   | mining                | text and data mining (?:[a-z]+
                                           ){0,6}(?:reserved|prohibited)
dual-licensed    | dual                  | dual LICENSEd?
"""


def _parse_rules(table: str, confidence: float) -> list[Rule]:
    rules = []
    for line in re.sub(r"\n +", " ", table).strip().splitlines():
        label, keywords, pattern = (field.strip() for field in line.split(" | ", 2))
        pattern = re.sub(
            "|".join(_PATTERN_MACROS), lambda match: _PATTERN_MACROS[match[0]], pattern
        )
        rules.append(Rule(label, tuple(keywords.split()), pattern, confidence))
    return rules


RULES = (
    *_parse_rules(_SPDX_ID_RULES, 1.0),
    *_parse_rules(_CLAUSE_RULES, 0.95),
    *_parse_rules(_URL_RULES, 0.9),
    *_parse_rules(_VERSIONED_NAME_RULES, 0.85),
    *_parse_rules(_NAME_RULES, 0.7),
    *_parse_rules(_HINT_RULES, 0.4),
)
