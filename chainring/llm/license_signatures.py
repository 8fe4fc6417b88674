"""Hand-written license signatures, in order of precedence.

Each line has a label, a keyword and a regex. The regex matches whole words in text normalized to
lowercase words separated by single spaces, so "GPL-3.0" becomes "gpl 3 0". Every match must contain
the keyword as a whole word, because texts are prefiltered by keyword before the regex is evaluated.
"""

from __future__ import annotations

from typing import NamedTuple


class Signature(NamedTuple):
    """A license detection rule. A rule without a label only suppresses overlapping detections."""

    label: str | None
    keyword: str
    pattern: str
    priority: int
    confidence: float
    is_base: bool


_SHORTHANDS = {
    "<license>": "licen[cs]e",
    "<v>": "(?:version |ver |v ?)?",
    "<under>": "(?:licen[cs]ed|released|distributed|available|published) under (?:the )?(?:terms of (?:the )?)?",
    "<later>": "or (?:at your option )?(?:any )?later(?: version)?",
    "<fsf>": "as published by the free software foundation",
    "<cc>": "creative commons (?:licen[cs]e )?attribution",
    "<nc>": "non ?commercial",
    "<nd>": "no ?deriv(?:s|atives|ative works)",
    "<sa>": "share ?alike",
}

# Statements that a license does not apply.
_NEGATION_RULES = """
-  not           not <under>(?:gnu|apache|mit|bsd|mozilla|creative|cc0?|[al]?gpl(?:v[23])?)
-  longer        no longer <under>(?:gnu|apache|mit|bsd|mozilla|creative|cc0?|[al]?gpl(?:v[23])?)
-  incompatible  incompatible with (?:the )?(?:gnu|apache|mit|bsd|mozilla|cc|[al]?gpl(?:v[23])?)
-  compatible    not compatible with (?:the )?(?:gnu|apache|mit|bsd|mozilla|cc|[al]?gpl(?:v[23])?)
-  domain        not (?:yet )?in the public domain
"""

# Distinctive phrases from license texts and standard headers.
_NOTICE_RULES = """
agpl-3.0-or-later  affero        gnu affero general public <license> <fsf> either version 3 of the <license> <later>
lgpl-3.0-or-later  lesser        gnu lesser general public <license> <fsf> either version 3 of the <license> <later>
lgpl-2.1-or-later  lesser        gnu lesser general public <license> <fsf> either version 2 1 of the <license> <later>
lgpl-2.0-or-later  library       gnu library general public <license> <fsf> either version 2 of the <license> <later>
gpl-3.0-or-later   gnu           gnu general public <license> <fsf> either version 3 (?:of the <license> )?<later>
gpl-2.0-or-later   gnu           gnu general public <license> <fsf> either version 2 (?:of the <license> )?<later>
gpl-3.0            gnu           gnu general public <license> <fsf> version 3
gpl-2.0            gnu           gnu general public <license> <fsf> version 2
gpl-3.0            copyleft      gnu general public license is a free copyleft license for software
gfdl               invariant     with no invariant sections no front cover texts and no back cover texts
apache-2.0         asf           licensed to the apache software foundation asf under one or more contributor
apache-2.0         apache        apache license version 2 0 the license you may not use this file except in compliance
apache-1.1         apache        this product includes software developed by the apache software foundation
mit                hereby        permission is hereby granted free of charge to any person obtaining a copy of this
mit                substantial   this permission notice shall be included in all copies or substantial portions
x11                consortium    the name of the x consortium shall not be used in advertising
bsl-1.0            organization  granted free of charge to any person or organization obtaining a copy of the software
ofl-1.1            font          free of charge to any person obtaining a copy of the font software
unicode            unicode       to any person obtaining a copy of the unicode data files
ncsa               deal          to deal with the software without restriction
bsd                binary        redistribution and use in source and binary forms with or without modification
bsd-3-clause       endorse       neither the names? of (?:[^ ]+ ){1,16}may be used to endorse or promote products
bsd-4-clause       advertising   all advertising materials mentioning features or use of this software must display
isc                fee           for any purpose with or without fee is hereby granted provided that the above
0bsd               fee           for any purpose with or without fee is hereby granted the software is provided
hpnd               fee           and its documentation for any purpose and without fee is hereby granted
postgresql         agreement     for any purpose without fee and without a written agreement is hereby granted
zlib               origin        the origin of this software must not be misrepresented
mpl-2.0            mozilla       this source code form is subject to the terms of the mozilla public license v 2 0
mpl-1.1            mozilla       the contents of this file are subject to the mozilla public license version 1 1
unlicense          unencumbered  this is free and unencumbered software released into the public domain
cc0-1.0            waived        (?:has|have) waived all copyright and related or neighbou?ring rights
cc0-1.0            dedicated     dedicated all copyright and related and neighbou?ring rights
beerware           beer          you can buy me a beer in return
json               evil          the software shall be used for good not evil
fsfap              royalty       are permitted in any medium without royalty provided the copyright notice
fsful              unlimited     free software foundation gives unlimited permission to copy
blessing           blessing      in place of a legal notice here is a blessing
openssl            openssl       this product includes software developed by the openssl project
proprietary        prohibited    unauthori[sz]ed (?:copying|use|distribution) (?:[^ ]+ ){1,10}is strictly prohibited
proprietary        reproduced    no part of this (?:book|publication|document|work) may be reproduced
"""

# License names with a version or variant, short identifiers, and license URLs.
_VERSION_RULES = """
agpl-3.0-or-later  agpl             agpl <v>3(?: 0)? <later>
agpl-3.0           agpl             (?:gnu )?agpl <v>3(?: 0)?
agpl-3.0           agplv3           (?:gnu )?agplv3
agpl-3.0           affero           (?:gnu )?affero (?:general public <license>|gpl) <v>3(?: 0)?
agpl-1.0           affero           affero general public <license> <v>1(?: 0)?
lgpl-3.0-or-later  lgpl             lgpl <v>3(?: 0)? <later>
lgpl-2.1-or-later  lgpl             lgpl <v>2 1 <later>
lgpl-3.0           lgpl             lgpl <v>3(?: 0)?
lgpl-3.0           lgplv3           (?:gnu )?lgplv3
lgpl-3.0           lesser           (?:gnu )?lesser (?:general public <license>|gpl) <v>3(?: 0)?
lgpl-2.1           lgpl             lgpl <v>2 1
lgpl-2.1           lgplv2           (?:gnu )?lgplv2 1
lgpl-2.1           lesser           (?:gnu )?lesser (?:general public <license>|gpl) <v>2 1
lgpl-2.0           lgpl             lgpl <v>2(?: 0)?
lgpl-2.0           library          (?:gnu )?library general public <license> <v>2(?: 0)?
gpl-3.0-or-later   gpl              gpl <v>3(?: 0)? <later>
gpl-3.0-or-later   gplv3            gplv3 <later>
gpl-3.0-or-later   general          (?:gnu )?general public <license> <v>3(?: 0)? <later>
gpl-2.0-or-later   gpl              gpl <v>2(?: 0)? <later>
gpl-2.0-or-later   gplv2            gplv2 <later>
gpl-2.0-or-later   general          (?:gnu )?general public <license> <v>2(?: 0)? <later>
gpl-2.0-classpath  classpath        gpl ?<v>2(?: 0)?(?: only)? with (?:the )?classpath exception
gpl-3.0-gcc        gcc              gpl ?<v>3(?: 0)? with (?:the )?gcc (?:runtime library )?exception
gpl-3.0            gpl              gpl <v>3(?: 0)?
gpl-3.0            gplv3            gplv3
gpl-3.0            general          (?:gnu )?general public <license> (?:gpl )?<v>3(?: 0)?
gpl-3.0            gnu              version 3 of the gnu general public <license>
gpl-2.0            gpl              gpl <v>2(?: 0)?
gpl-2.0            gplv2            gplv2
gpl-2.0            general          (?:gnu )?general public <license> (?:gpl )?<v>2(?: 0)?
gpl-2.0            gnu              version 2 of the gnu general public <license>
gpl-1.0            gnu              gnu general public <license> <v>1(?: 0)?
gfdl-1.3           documentation    (?:gnu )?free documentation <license> <v>1 3
gfdl-1.2           documentation    (?:gnu )?free documentation <license> <v>1 2
gfdl-1.3           gfdl             gfdl <v>1 3
gfdl-1.2           gfdl             gfdl <v>1 2
apache-2.0-llvm    llvm             apache (?:<license> )?<v>2 0 with llvm exceptions?
apache-2.0         apache           apache (?:software )?<license> <v>2(?: 0)?
apache-2.0         apache           apache org licenses license 2 0
apache-2.0         apache           (?:<under>|<license> (?:identifier )?)apache <v>2(?: 0)?
apache-2.0         apache           apache <v>2(?: 0)? <license>d?
apache-1.1         apache           apache (?:software )?<license> <v>1 1
apache-1.0         apache           apache (?:software )?<license> <v>1 0
mit-0              attribution      mit no attribution(?: <license>)?
mit-0              spdx             spdx license identifier mit 0
mit                spdx             spdx license identifier mit
mit                under            <under>mit(?: <license>)?
mit                opensource       opensource org licenses? mit(?: license)?
mit                expat            (?:mit )?expat <license>
bsd-4-clause       bsd              (?:bsd (?:4|four) clause|(?:4|four) clause bsd)(?: <license>)?
bsd-4-clause       bsd              (?:original|old) bsd <license>
bsd-3-clause-clear bsd              (?:bsd 3 clause clear|clear bsd)(?: <license>)?
bsd-3-clause       bsd              (?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: <license>)?
bsd-3-clause       bsd              (?:new|modified|revised) bsd <license>
bsd-2-clause-patent bsd             bsd 2 clause (?:plus )?patent(?: <license>)?
bsd-2-clause       bsd              (?:bsd (?:2|two) clause|(?:2|two) clause bsd)(?: <license>)?
bsd-2-clause       bsd              simplified bsd <license>
bsd-2-clause       freebsd          freebsd <license>
0bsd               0bsd             0bsd
0bsd               bsd              (?:bsd zero clause|zero clause bsd)(?: <license>)?
mpl-2.0            mozilla          mozilla public <license> <v>2(?: 0)?
mpl-2.0            mpl              mpl <v>2 0
mpl-1.1            mozilla          mozilla public <license> <v>1 1
mpl-1.1            mpl              mpl <v>1 1
epl-2.0            eclipse          eclipse public <license> <v>2(?: 0)?
epl-2.0            epl              epl <v>2 0
epl-1.0            eclipse          eclipse public <license> <v>1(?: 0)?
epl-1.0            epl              epl (?:<v>1 0|v10)
cddl-1.1           cddl             cddl <v>1 1
cddl-1.0           cddl             cddl <v>1 0
cpl-1.0            common           common public <license> <v>1 0
eupl-1.2           eupl             eupl <v>1 2
eupl-1.1           eupl             eupl <v>1 1
eupl-1.2           european         european union public <license> <v>1 2
artistic-2.0       artistic         artistic (?:<license> )?<v>2 0
artistic-1.0       artistic         artistic (?:<license> )?<v>1 0
afl-3.0            academic         academic free <license> (?:afl )?<v>3 0
afl-2.1            academic         academic free <license> (?:afl )?<v>2 1
osl-3.0            open             open software <license> (?:osl )?<v>3 0
ecl-2.0            educational      educational community <license> <v>2 0
bsl-1.0            boost            boost software <license>(?: <v>1 0)?
busl-1.1           business         business source <license>(?: <v>1 1)?
sspl-1.0           server           server side public <license>(?: <v>1(?: 0)?)?
elastic-2.0        elastic          elastic <license> <v>2(?: 0)?
ofl-1.1            font             (?:sil )?open font <license> <v>1 1
ofl-1.1            ofl              ofl <v>1 1
lppl-1.3           latex            latex project public <license> (?:either )?<v>1 3[abc]?
psf-2.0            python           python software foundation <license>(?: <v>2(?: 0)?)?
php-3.01           php              php <license> <v>3 01
zpl-2.1            zope             zope public <license> (?:zpl )?<v>2 1
cecill-2.1         cecill           cecill <v>2 1
cecill-b           cecill           cecill b
cecill-c           cecill           cecill c
upl-1.0            permissive       universal permissive <license>(?: (?:upl )?<v>1 0)?
mulanpsl-2.0       mulan            mulan (?:psl|permissive software <license>) <v>2
blueoak-1.0.0      oak              blue oak model <license>
polyform-nc        polyform         polyform <nc>(?: <license>)?
polyform-sb        polyform         polyform small business(?: <license>)?
cc-by-nc-nd        cc               cc by nc nd
cc-by-nc-sa        cc               cc by nc sa
cc-by-nc           cc               cc by nc
cc-by-nd           cc               cc by nd
cc-by-sa           cc               cc by sa
cc-by-nc-nd-4.0    cc               cc by nc nd <v>4 0
cc-by-nc-sa-4.0    cc               cc by nc sa <v>4 0
cc-by-nc-sa-3.0    cc               cc by nc sa <v>3 0
cc-by-nc-4.0       cc               cc by nc <v>4 0
cc-by-nc-3.0       cc               cc by nc <v>3 0
cc-by-nd-4.0       cc               cc by nd <v>4 0
cc-by-sa-4.0       cc               cc by sa <v>4 0
cc-by-sa-3.0       cc               cc by sa <v>3 0
cc-by-4.0          cc               cc by <v>4 0
cc-by-3.0          cc               cc by <v>3 0
cc-by-2.0          cc               cc by <v>2 0
cc-by-nc-nd        commons          <cc> <nc> <nd>
cc-by-nc-sa        commons          <cc> <nc> <sa>
cc-by-nc           commons          <cc> <nc>
cc-by-nd           commons          <cc> <nd>
cc-by-sa           commons          <cc> <sa>
cc-by-sa-4.0       commons          <cc> <sa> (?:<license> )?4 0
cc-by-sa-3.0       commons          <cc> <sa> (?:<license> )?3 0
cc-by-4.0          commons          <cc> (?:<license> )?4 0
cc-by-3.0          commons          <cc> (?:<license> )?3 0
cc-by-nc-nd        creativecommons  creativecommons org licenses by nc nd
cc-by-nc-sa        creativecommons  creativecommons org licenses by nc sa
cc-by-nc           creativecommons  creativecommons org licenses by nc
cc-by-nd           creativecommons  creativecommons org licenses by nd
cc-by-sa           creativecommons  creativecommons org licenses by sa
cc-by              creativecommons  creativecommons org licenses by
cc-by-sa           namensnennung    namensnennung weitergabe unter gleichen bedingungen
cc-by-nc           namensnennung    namensnennung nicht ?kommerziell
cc-by-sa           partage          attribution partage dans les mêmes conditions
cc-by-nc           commerciale      attribution pas d[ ’]utilisation commerciale
cc-by-sa           atribución       atribución compartir ?igual
cc-by-nc           atribución       atribución no ?comercial
cc0-1.0            creativecommons  creativecommons org publicdomain zero
cc0-1.0            cc0              cc0 <v>1 0(?: universal)?(?: public domain dedication)?
cc-pdm-1.0         creativecommons  creativecommons org publicdomain mark
odbl-1.0           database         open database <license>(?: odbl)?(?: <v>1 0)?
odc-by-1.0         commons          open data commons attribution <license>
pddl-1.0           dedication       public domain dedication and <license>
cdla-permissive    agreement        community data <license> agreement permissive
cdla-sharing       agreement        community data <license> agreement sharing
ogl-uk-3.0         government       open government <license> <v>3(?: 0)?
etalab-2.0         ouverte          licence ouverte (?:open licence )?<v>2 0
dl-de-by-2.0       datenlizenz      datenlizenz deutschland namensnennung <v>2 0
openrail-m         creativeml       creativeml open ?rail m
"""

# Base phrases that are always reported, regardless of overlapping detections.
_BASE_RULES = """
gpl     gnu      gnu general public license
apache  apache   apache license
cc-by   cc       cc by
mit     license  mit license
"""

# License names without a version.
_MENTION_RULES = """
agpl            affero        (?:gnu )?affero (?:general public <license>|gpl)
agpl            agpl          (?:gnu )?agpl
lgpl            lesser        (?:gnu )?lesser (?:gnu )?(?:general public <license>|gpl)
lgpl            library       (?:gnu )?library general public <license>
lgpl            lgpl          (?:gnu )?lgpl
gpl             general       (?:gnu )?general public <license>
gpl             gpl           (?:gnu )?gpl
gpl             générale      licence publique générale gnu
gpl             pública       licencia pública general (?:de )?gnu
gfdl            documentation gnu free documentation <license>
gfdl            gfdl          gfdl
apache          apache        apache (?:software <license>|licence)
mit             licence       (?:mit licence|licence mit)
mit             licensed      mit (?:style )?licensed
mit             licencia      licencia mit
bsd             bsd           bsd (?:style )?<license>d?
isc             isc           isc <license>d?
zlib            zlib          zlib (?:libpng )?<license>d?
x11             x11           x11 <license>
ncsa            ncsa          ncsa open source <license>
postgresql      postgresql    postgresql <license>
openssl         openssl       openssl <license>
mpl             mozilla       mozilla public <license>
epl             eclipse       eclipse public <license>
edl             eclipse       eclipse distribution <license>
cddl            distribution  common development and distribution <license>
eupl            european      european union public <license>
cecill          cecill        cecill
artistic        artistic      (?:perl|clarified) artistic <license>
artistic        perl          under the same terms as perl(?: 5)? itself
ruby            ruby          under the (?:same terms as ruby|ruby <license>)
ms-pl           microsoft     microsoft public <license>
ms-rl           microsoft     microsoft reciprocal <license>
apsl            apple         apple public source <license>
ipl             ibm           ibm public <license>
npl             netscape      netscape public <license>
ofl             font          (?:sil )?open font <license>
lppl            latex         latex project public <license>
w3c             w3c           w3c (?:software|document) (?:and document )?(?:notice and )?<license>
wtfpl           wtfpl         wtfpl
unlicense       unlicense     unlicense
beerware        beerware      beerware
commons-clause  clause        commons clause
cc-by           commons       <cc>
cc0-1.0         cc0           cc0
cc0-1.0         commons       creative commons zero
cc              commons       creative commons
odbl-1.0        odbl          odbl
ogl-uk          government    open government <license>
public-domain   domain        (?:in|into|to) the public domain
public-domain   gemeinfrei    gemeinfrei
proprietary     confidential  (?:proprietary and confidential|confidential and proprietary)
proprietary     agreement     end user <license> agreement
reserved        reserved      all rights reserved
reserved        vorbehalten   alle rechte vorbehalten
reserved        réservés      tous droits réservés
reserved        reservados    todos los derechos reservados
non-commercial  only          for (?:personal )?<nc> (?:use|purposes) only
research-only   research      for (?:academic )?research (?:use|purposes) only
"""


def _parse_signatures(
    table: str, priority: int, confidence: float, is_base: bool = False
) -> list[Signature]:
    for shorthand, expansion in _SHORTHANDS.items():
        table = table.replace(shorthand, expansion)
    rows = (line.split(maxsplit=2) for line in table.strip().splitlines())
    return [
        Signature(
            None if label == "-" else label,
            keyword,
            pattern,
            priority,
            confidence,
            is_base,
        )
        for label, keyword, pattern in rows
    ]


SIGNATURES = (
    *_parse_signatures(_NEGATION_RULES, priority=4, confidence=0.0),
    *_parse_signatures(_NOTICE_RULES, priority=3, confidence=1.0),
    *_parse_signatures(_VERSION_RULES, priority=2, confidence=0.9),
    *_parse_signatures(_BASE_RULES, priority=1, confidence=0.6, is_base=True),
    *_parse_signatures(_MENTION_RULES, priority=1, confidence=0.5),
)
