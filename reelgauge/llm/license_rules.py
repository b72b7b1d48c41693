"""Signature rules for detecting licenses and usage restrictions.

A pattern is a regular expression over lowercase words, where a space matches any word separator:
``2 0`` matches "2.0", and ``by nc`` matches "BY-NC". ``_`` is a single-word wildcard. Each line in the
tables below has a label, a list of keywords (a match must contain at least one), and the pattern.
Labels follow SPDX identifiers where available.
"""

from collections.abc import Iterator
from typing import NamedTuple

# Rule priorities. Signatures that identify a license more specifically rank higher.
HINT, NAME, WORDING, VERSION = 30, 60, 80, 95


class Rule(NamedTuple):
    """A license signature. If ``lasting`` is set, its label is reported even when the detection is suppressed."""

    label: str
    keywords: tuple[str, ...]
    pattern: str
    priority: int
    lasting: bool = False


# Base license names, which are always reported.
_BASE_RULES = """
mit                 mit                  mit license
apache              apache               apache license
gpl                 general              general public license
"""

_NAME_RULES = """
0bsd                0bsd,bsd             0bsd|(zero|0) clause bsd|bsd (zero|0) clause
aal                 assurance            attribution assurance licen[cs]e
afl                 academic             academic free licen[cs]e
agpl                affero               (gnu )?affero (gnu )?(general public licen[cs]e|gpl)
agpl                agpl                 (gnu )?agpl
aladdin             aladdin              aladdin free public licen[cs]e
apache              apache               apache (software licen[cs]e|licence|licen[cs]ed)
apl                 adaptive             adaptive public licen[cs]e
apsl                apple                apple public source licen[cs]e
arphic              arphic               arphic public licen[cs]e
artistic            artistic             (perl |clarified )?artistic licen[cs]e (version|v[12])
beerware            beerware,beer        beerware|beer ware licen[cs]e
bitstream-vera      bitstream            bitstream vera (fonts? )?(licen[cs]e|copyright)
bittorrent          bittorrent           bittorrent open source licen[cs]e
blueoak             oak                  blue oak model licen[cs]e
bsd                 bsd                  bsd (style |like |type )?licen[cs]ed?
bsd-1-clause        bsd                  (1|one) clause bsd( licen[cs]e)?|bsd (1|one) clause
bsd-2-clause        bsd                  (2|two) clause bsd( licen[cs]e)?|bsd (2|two) clause
bsd-2-clause        bsd,freebsd          (simplified bsd|freebsd) licen[cs]e
bsd-2-clause-patent bsd                  bsd (2 clause )?(plus )?patent
bsd-3-clause        bsd                  (3|three) clause bsd( licen[cs]e)?|bsd (3|three) clause
bsd-3-clause        bsd                  (new|modified|revised) bsd licen[cs]e
bsd-3-clause-clear  bsd                  clear bsd licen[cs]e|bsd 3 clause clear
bsd-4-clause        bsd                  (4|four) clause bsd( licen[cs]e)?|bsd (4|four) clause
bsd-4-clause        bsd                  (original|old) bsd licen[cs]e
bsl                 boost                boost software licen[cs]e
busl                business             business source licen[cs]e
bzip2               bzip2                bzip2 (and libbzip2 )?licen[cs]e
c-uda               computational        computational use of data agreement
cal                 cryptographic        cryptographic autonomy licen[cs]e
cc-pdm              domain               public domain mark
cc0                 cc0                  cc0( 1 0)?( universal)?
cc0                 cc,commons           (cc|creative commons) zero
cddl                distribution         common development and distribution licen[cs]e
cddl                cddl                 cddl licen[cs]ed?
cdla-permissive     cdla,permissive      (cdla|community data licen[cs]e agreement) permissive
cdla-sharing        cdla,sharing         (cdla|community data licen[cs]e agreement) sharing
cecill              cecill               cecill
cecill-b            cecill               cecill b
cecill-c            cecill               cecill c
cern-ohl            cern                 cern (ohl|open hardware licen[cs]e)
cnri-python         cnri                 cnri (python |open source )licen[cs]e
commons-clause      commons              commons clause (licen[cs]e|restriction)
condor              condor               condor public licen[cs]e
confluent-community confluent            confluent community licen[cs]e
cpal                attribution          common public attribution licen[cs]e
cpl                 license,licence      common public licen[cs]e
cpol                cpol,license,licence cpol|code project open licen[cs]e
curl                curl                 curl licen[cs]e
design-science      design               design science licen[cs]e
dl-de               datenlizenz          datenlizenz deutschland
ecl                 educational          educational community licen[cs]e
edl                 eclipse              eclipse distribution licen[cs]e
efl                 eiffel               eiffel forum licen[cs]e
elastic             elastic              elastic licen[cs]e
entessa             entessa              entessa public licen[cs]e
epl                 eclipse              eclipse public licen[cs]e
erlpl               erlang               erlang public licen[cs]e
etalab              ouverte,etalab       licence ouverte|etalab open licen[cs]e
eupl                eupl,european        eupl|european union public licen[cs]e
fal                 license,licence      free art licen[cs]e|licence art libre
fsl                 functional           functional source licen[cs]e
ftl                 freetype             freetype (project )?licen[cs]e
gfdl                documentation        (gnu )?free documentation licen[cs]e
gfdl                gfdl,fdl             gfdl|gnu fdl
gpl                 licence              general public licence
gpl                 gpl                  gnu gpl|gpl licen[cs]ed?|under (the )?gpl
gpl                 gnu                  gnu public licen[cs]e
gpl                 générale             licence publique générale( gnu)?
gpl                 licencia             licencia pública general( de)?( gnu)?
gsoap               gsoap                gsoap public licen[cs]e
gust-font           gust                 gust font licen[cs]e
hippocratic         hippocratic          hippocratic licen[cs]e
hpnd                historical           historical permission notice and disclaimer
icu                 icu                  icu licen[cs]e
ijg                 jpeg                 independent jpeg group( s)? licen[cs]e
imagemagick         imagemagick          imagemagick licen[cs]e
info-zip            zip                  info zip licen[cs]e
intel               intel                intel open source licen[cs]e
interbase           interbase            interbase public licen[cs]e
iodl                iodl,italian         iodl|italian open data licen[cs]e
ipa                 ipa                  ipa font licen[cs]e
ipl                 ibm                  ibm public licen[cs]e
isc                 isc                  isc licen[cs]ed?
lgpl                lesser,library       (gnu )?(lesser|library) (gnu )?(general public licen[cs]e|gpl)
lgpl                lgpl                 (gnu )?lgpl
libpng              libpng               libpng licen[cs]e
liliq               québec               licence libre du québec
lpl                 lucent               lucent public licen[cs]e
lppl                lppl,latex           lppl|latex project public licen[cs]e
miros               miros                miros licen[cs]e
mit                 mit                  mit (licence|licen[cs]ed|lizenz|(style|x11|expat) licen[cs]e)
mit                 mit                  (licen[cs]e|licencia|licen[cs]ed under( the)?) mit
mit                 expat                expat licen[cs]e
mit-0               attribution          mit no attribution
motosoto            motosoto             motosoto (open source )?licen[cs]e
mpl                 mozilla              mozilla public licen[cs]e
ms-pl               microsoft            microsoft (public|permissive) licen[cs]e
ms-rl               microsoft            microsoft reciprocal licen[cs]e
mulanpsl            mulan,mulanpsl       mulanpsl|mulan (psl|permissive software licen[cs]e)
nasa                nasa                 nasa open source agreement
ncsa                ncsa                 (illinois )?ncsa (open source )?licen[cs]e
ngpl                nethack              nethack general public licen[cs]e
nlod                norwegian            norwegian licen[cs]e for open government data
nokia               nokia                nokia open source licen[cs]e
npl                 netscape             netscape public licen[cs]e
nposl               profit               non profit open software licen[cs]e
o-uda               agreement            open use of data agreement
oclc                oclc                 oclc research public licen[cs]e
odbl                odbl,database        odbl|open database licen[cs]e
odc-by              odc,commons          odc by|open data commons attribution
ofl                 font,ofl             (sil )?open font licen[cs]e|sil ofl
ogl                 government           open government licen[cs]e
oldap               openldap             openldap public licen[cs]e
open-game           game                 open game licen[cs]e
open-parliament     parliament           open parliament licen[cs]e
openrail            openrail,rail        openrail( m)?|open rail( m)? licen[cs]e
openssl             openssl,ssleay       (openssl|ssleay) licen[cs]e
opl                 publication          open publication licen[cs]e
osl                 license,licence      open software licen[cs]e
parity              parity               parity public licen[cs]e
pddl                dedication           public domain dedication (and )?licen[cs]e
php                 php                  php licen[cs]e
polyform-nc         polyform             polyform (noncommercial|non commercial)
polyform-shield     polyform             polyform shield
polyform-small      polyform             polyform small business
postgresql          postgresql           postgresql licen[cs]e
prosperity          prosperity           prosperity public licen[cs]e
psf                 python,psf           (python software foundation|psf) licen[cs]e
qpl                 license,licence      q public licen[cs]e
rpl                 reciprocal           reciprocal public licen[cs]e
rpsl                realnetworks         realnetworks public source licen[cs]e
ruby                ruby                 ruby( s)? licen[cs]e
sendmail            sendmail             sendmail licen[cs]e
sgi-b               sgi                  sgi free software licen[cs]e( b)?
sissl               standards            sun industry standards source licen[cs]e
sleepycat           sleepycat            sleepycat (public )?licen[cs]e
solderpad           solderpad            solderpad hardware licen[cs]e
spl                 license,licence      sun public licen[cs]e
sspl                sspl,server          sspl|server side public licen[cs]e
tapr-ohl            tapr                 tapr open hardware licen[cs]e
tcl                 tcl                  tcl( tk)? licen[cs]e
ubuntu-font         ubuntu               ubuntu font licen[cs]e
unicode             unicode              unicode (inc )?licen[cs]e
unlicense           unlicense            unlicense
upl                 permissive           universal permissive licen[cs]e
vim                 vim                  vim licen[cs]e
w3c                 w3c                  w3c (software|document)( and document)?( notice and)? licen[cs]e
watcom              watcom               open watcom public licen[cs]e
wtfpl               wtfpl                wtfpl
wxwindows           wxwindows            wxwindows library licen[cs]e
x11                 x11                  x11 licen[cs]e
xfree86             xfree86              xfree86 licen[cs]e
zend                zend                 zend engine licen[cs]e
zimbra              zimbra               zimbra public licen[cs]e
zlib                zlib                 zlib( libpng)? licen[cs]e
zpl                 zope                 zope public licen[cs]e
"""

# Phrases from license texts and their standard notices.
_WORDING_RULES = """
agpl                remotely             interacting with it remotely through a computer network
apache-2.0          apache               licensed to the apache software foundation( asf)? under one or more
apache-2.0          reproduction         terms and conditions for use reproduction and distribution
beerware            beer                 you can buy me a beer in return
bsd                 redistribution       redistribution and use in source and binary forms
bsd                 redistributions      redistributions of source code must retain the above copyright
bsd-3-clause        endorse              neither the name of( _){1,12} may be used to endorse or promote
bsd-4-clause        advertising          all advertising materials mentioning features or use of this software
bsl                 organization         to any person or organization obtaining a copy of the software
cc0                 waived               has waived all copyright and related or neighbou?ring rights
classpath-exception classpath            classpath exception
fsfap               royalty              are permitted in any medium without royalty provided the copyright notice
fsful               unlimited            gives unlimited permission to copy (and or )?distribute
gcc-exception       gcc                  gcc runtime library exception
gfdl                invariant            with no invariant sections
hpnd                distribute           permission to use copy modify and distribute this software and its
isc                 distribute           distribute this software for any purpose with or without fee is hereby granted
json                evil                 the software shall be used for good not evil
linux-syscall-note  syscall              with linux syscall note
llvm-exception      llvm                 with llvm exceptions?
mit                 hereby               permission is hereby granted free of charge to any person obtaining a copy
mit                 substantial          included in all copies or substantial portions of the software
mpl-2.0             mpl                  if a copy of the mpl was not distributed with this file
ofl                 font                 with reserved font names?
postgresql          agreement            without fee and without a written agreement is hereby granted
sqlite-blessing     blessing             in place of a legal notice here is a blessing
unlicense           unencumbered         free and unencumbered software released into the public domain
zlib                misrepresented       the origin of this software must not be misrepresented
"""

# Rights statements that do not name a license.
_HINT_RULES = """
all-rights-reserved reserved             all rights (are )?reserved
all-rights-reserved vorbehalten          alle rechte vorbehalten
all-rights-reserved réservés             tous droits réservés
all-rights-reserved reservados           todos (los derechos|os direitos) reservados
all-rights-reserved riservati            tutti i diritti (sono )?riservati
all-rights-reserved voorbehouden         alle rechten voorbehouden
all-rights-reserved zastrzeżone          wszelkie prawa zastrzeżone
all-rights-reserved защищены             [Вв]се права защищены
cc                  commons              creative commons
cc                  reserved             some rights reserved
copyleft            copyleft             copyleft
copyright           copyright            copyright( c| ©)? (19|20)[0-9][0-9]
copyright           ©                    © (19|20)[0-9][0-9]
crown-copyright     crown                crown copyright
dual-licensed       dual,dually          dual(ly)? licen[cs]ed
eula                eula,agreement       eula|end user licen[cs]e agreement
freeware            freeware             (distributed|released|provided) as freeware
no-ai-training      train,training       not be used (to train|for training)( _){0,3} (ai|models?|intelligence)
no-data-mining      mining               text and data mining (is|are|rights are) (prohibited|reserved|not permitted)
no-redistribution   reproduced           no part of this( _){1,3} may be reproduced
no-redistribution   redistribute         do not (copy or )?redistribute
no-redistribution   redistributed        may not be( _){0,5} redistributed
no-redistribution   prohibited           unauthori[sz]ed (copying|reproduction|distribution|use)( _){0,8} prohibited
non-commercial      commercial           non commercial (use|purposes) only|not for commercial use
non-commercial      noncommercial        noncommercial (use|purposes) only
permission-required written              without (the )?(prior |express ){1,2}written (permission|consent)
proprietary         proprietary          proprietary and confidential|confidential and proprietary
proprietary         proprietary          proprietary (software )?licen[cs]e
public-domain       domain               (released|placed|dedicated|is) (in|into|to) the public domain
public-domain       gemeinfrei,domaine   gemeinfrei|dans le domaine public
research-only       research,academic    for (research|academic) (use|purposes) only
shareware           shareware            (distributed|released|provided) as shareware
used-by-permission  permission           (reprinted|reproduced|used) (by|with) (kind )?permission
"""

# Versioned licenses: (label, abbreviation, full-name keyword, full-name pattern, versions).
_VERSIONED_LICENSES = [
    ("afl", "afl", "academic", "academic free licen[cs]e", "1.1 1.2 2.0 2.1 3.0"),
    (
        "agpl",
        "agpl",
        "affero",
        "(gnu )?affero (general public licen[cs]e|gpl)",
        "1.0 3.0",
    ),
    (
        "apache",
        "apache",
        "apache",
        "apache (software )?licen[cs]e|apache org licenses license",
        "1.0 1.1 2.0",
    ),
    ("artistic", "artistic", "artistic", "artistic licen[cs]e", "1.0 2.0"),
    (
        "cddl",
        "cddl",
        "distribution",
        "common development and distribution licen[cs]e",
        "1.0 1.1",
    ),
    ("epl", "epl", "eclipse", "eclipse public licen[cs]e", "1.0 2.0"),
    ("eupl", "eupl", "european", "european union public licen[cs]e", "1.0 1.1 1.2"),
    (
        "gfdl",
        "gfdl",
        "documentation",
        "(gnu )?free documentation licen[cs]e",
        "1.1 1.2 1.3",
    ),
    ("gpl", "gpl", "general", "(gnu )?general public licen[cs]e", "1.0 2.0 3.0"),
    (
        "lgpl",
        "lgpl",
        "general",
        "(gnu )?(lesser|library) general public licen[cs]e",
        "2.0 2.1 3.0",
    ),
    ("mpl", "mpl", "mozilla", "mozilla public licen[cs]e", "1.0 1.1 2.0"),
    ("ofl", "ofl", "font", "(sil )?open font licen[cs]e", "1.0 1.1"),
]
_OR_LATER_LICENSES = {"agpl", "gfdl", "gpl", "lgpl"}

# Creative Commons license conditions and their combinations.
_CC_TERMS = {
    "by": "attribution",
    "nc": "(noncommercial|non commercial)",
    "nd": "(noderivs|noderivatives|no derivs|no derivatives|no derivative works)",
    "sa": "(sharealike|share alike)",
}
_CC_KINDS = ["by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd"]
_CC_VERSIONS = ["1.0", "2.0", "2.5", "3.0", "4.0"]


def parse_rules(table: str, priority: int, lasting: bool = False) -> list[Rule]:
    """Parse a text table with one signature per line into rules."""
    rows = [line.split(maxsplit=2) for line in table.strip().splitlines()]
    return [
        Rule(
            label,
            tuple(keywords.split(",")),
            pattern.replace("_", "[^<>]+"),
            priority,
            lasting,
        )
        for label, keywords, pattern in rows
    ]


def _version_rules() -> Iterator[Rule]:
    for label, abbrev, keyword, name_pattern, versions in _VERSIONED_LICENSES:
        for version in versions.split():
            major, minor = version.split(".")
            version_pattern = f"{major}( 0)?" if minor == "0" else f"{major} {minor}"
            publisher_clause = (
                "( as published by the free software foundation)?( either)?"
            )
            full_name_pattern = f"({name_pattern})( {abbrev})?{publisher_clause} (version |v |v)?{version_pattern}"
            # Without a "version" or "v" prefix, a major version alone is only safe to match after a GNU abbreviation.
            bare_version = (
                version_pattern if label in _OR_LATER_LICENSES else f"{major} {minor}"
            )
            pattern = f"{full_name_pattern}|{abbrev}( version | v | v|v){version_pattern}|{abbrev} {bare_version}"
            keywords = (keyword, abbrev, f"{abbrev}v{major}")
            if label in _OR_LATER_LICENSES:
                or_later_pattern = f"({pattern})( of the licen[cs]e)? or( at your option)?( any)? (later|newer|higher)"
                yield Rule(
                    f"{label}-{version}-or-later", keywords, or_later_pattern, VERSION
                )
            yield Rule(f"{label}-{version}", keywords, pattern, VERSION)


def _creative_commons_rules() -> Iterator[Rule]:
    for kind in _CC_KINDS:
        abbrev = kind.replace("-", " ")
        name_pattern = " ".join(_CC_TERMS[term] for term in kind.split("-"))
        pattern = f"(cc|creative commons|creativecommons org licenses) ({abbrev}|{name_pattern})"
        keywords = ("cc", "commons", "creativecommons")
        for version in _CC_VERSIONS:
            versioned_pattern = (
                f"{pattern}( licen[cs]e)? (version |v)?{version.replace('.', ' ')}"
            )
            yield Rule(f"cc-{kind}-{version}", keywords, versioned_pattern, VERSION)
        yield Rule(f"cc-{kind}", keywords, pattern, NAME)


RULES = (
    *_version_rules(),
    *_creative_commons_rules(),
    *parse_rules(_WORDING_RULES, WORDING),
    *parse_rules(_BASE_RULES, NAME, lasting=True),
    *parse_rules(_NAME_RULES, NAME),
    *parse_rules(_HINT_RULES, HINT),
)
