"""Signatures of software and content licences.

Signatures are regular expressions over normalised text: lower case, words of letters
and digits, one space between them. Every rule names a word that its matches hold, so
that texts without it skip the expression. Rules of a smaller priority number win where
detections coincide.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    label: str
    priority: int
    keyword: str
    pattern: str
    confidence: float


#: Label, a word of its name, its name, its SPDX identifier in words. Names without a common word have a row each.
LICENSES = (
    ("mit", "mit", "mit licen[cs]e", "mit"),
    ("mit-0", "mit", "mit no attribution", "mit 0"),
    ("apache-1.1", "apache", "apache( software)? licen[cs]e( version)? 1 1", "apache 1 1"),
    ("apache-2.0", "apache", "apache( software)? licen[cs]e( version)? v?2( 0)?", "apache 2 0"),
    ("apache", "apache", "apache( software)? licen[cs]e", "apache"),
    ("gpl-1.0", "gnu", "gnu general public licen[cs]e( version)? v?1( 0)?", "gpl 1 0( only| or later)?"),
    ("gpl-2.0", "gnu", "gnu general public licen[cs]e( version)? v?2( 0)?", "gpl 2 0( only| or later)?"),
    ("gpl-3.0", "gnu", "gnu general public licen[cs]e( version)? v?3( 0)?", "gpl 3 0( only| or later)?"),
    ("gpl", "general", "(gnu )?general public licen[cs]e", "gpl"),
    ("lgpl-2.0", "gnu", "gnu library general public licen[cs]e( version)? v?2( 0)?", "lgpl 2 0( only| or later)?"),
    ("lgpl-2.1", "gnu", "gnu lesser general public licen[cs]e( version)? v?2 1", "lgpl 2 1( only| or later)?"),
    ("lgpl-3.0", "gnu", "gnu lesser general public licen[cs]e( version)? v?3( 0)?", "lgpl 3 0( only| or later)?"),
    ("lgpl", "lesser", "(gnu )?lesser general public licen[cs]e", "lgpl"),
    ("agpl-3.0", "affero", "(gnu )?affero general public licen[cs]e( version)? v?3( 0)?", "agpl 3 0( only| or later)?"),
    ("agpl", "affero", "(gnu )?affero general public licen[cs]e", "agpl"),
    ("gfdl", "documentation", "gnu free documentation licen[cs]e", "gfdl 1 [123]( only| or later)?"),
    ("bsd-2-clause", "bsd", "(bsd 2 clause|simplified bsd) licen[cs]e", "bsd 2 clause"),
    ("bsd-2-clause", "freebsd", "freebsd licen[cs]e", "bsd 2 clause"),
    ("bsd-3-clause", "bsd", "(bsd 3 clause|new bsd|revised bsd|modified bsd) licen[cs]e", "bsd 3 clause"),
    ("bsd-4-clause", "bsd", "(bsd 4 clause|original bsd) licen[cs]e", "bsd 4 clause"),
    ("0bsd", "bsd", "(zero clause bsd|bsd zero clause)( licen[cs]e)?", "0bsd"),
    ("0bsd", "0bsd", "0bsd( licen[cs]e)?", "0bsd"),
    ("bsd", "bsd", "bsd( style)? licen[cs]e", "bsd"),
    ("isc", "isc", "isc licen[cs]e", "isc"),
    ("mpl-1.1", "mozilla", "mozilla public licen[cs]e( version)? v?1 1", "mpl 1 1"),
    ("mpl-2.0", "mozilla", "mozilla public licen[cs]e( version)? v?2( 0)?", "mpl 2 0"),
    ("mpl", "mozilla", "mozilla public licen[cs]e", "mpl"),
    ("epl-1.0", "eclipse", "eclipse public licen[cs]e( version)? v?1( 0)?", "epl 1 0"),
    ("epl-2.0", "eclipse", "eclipse public licen[cs]e( version)? v?2( 0)?", "epl 2 0"),
    ("edl-1.0", "eclipse", "eclipse distribution licen[cs]e", "edl 1 0"),
    ("cddl-1.0", "development", "common development and distribution licen[cs]e( version)? v?1( 0)?", "cddl 1 0"),
    ("cddl-1.1", "development", "common development and distribution licen[cs]e( version)? v?1 1", "cddl 1 1"),
    ("cpl-1.0", "common", "common public licen[cs]e", "cpl 1 0"),
    ("cpal-1.0", "attribution", "common public attribution licen[cs]e", "cpal 1 0"),
    ("ipl-1.0", "ibm", "ibm public licen[cs]e", "ipl 1 0"),
    ("eupl-1.1", "european", "european union public licen[cs]e( version)? v?1 1", "eupl 1 1"),
    ("eupl-1.2", "european", "european union public licen[cs]e( version)? v?1 2", "eupl 1 2"),
    ("artistic-1.0", "artistic", "artistic licen[cs]e( version)? 1( 0)?", "artistic 1 0"),
    ("artistic-2.0", "artistic", "artistic licen[cs]e( version)? 2( 0)?", "artistic 2 0"),
    ("artistic", "artistic", "artistic licen[cs]e", "artistic"),
    ("bsl-1.0", "boost", "boost software licen[cs]e", "bsl 1 0"),
    ("busl-1.1", "business", "business source licen[cs]e", "busl 1 1"),
    ("sspl-1.0", "server", "server side public licen[cs]e", "sspl 1 0"),
    ("elastic-2.0", "elastic", "elastic licen[cs]e( version)?( 2 0)?", "elastic 2 0"),
    ("unlicense", "unlicense", "(the )?unlicense", "unlicense"),
    ("wtfpl", "want", "do what the fuck you want to public licen[cs]e", "wtfpl"),
    ("zlib", "zlib", "zlib( libpng)? licen[cs]e", "zlib"),
    ("libpng", "libpng", "libpng licen[cs]e", "libpng( 2 0)?"),
    ("openssl", "openssl", "openssl licen[cs]e", "openssl"),
    ("curl", "curl", "curl licen[cs]e", "curl"),
    ("python-2.0", "python", "python software foundation licen[cs]e", "(python 2 0|psf 2 0)"),
    ("php-3.01", "php", "php licen[cs]e", "php 3 01"),
    ("ruby", "ruby", "ruby licen[cs]e", "ruby"),
    ("postgresql", "postgresql", "postgresql licen[cs]e", "postgresql"),
    ("ncsa", "illinois", "university of illinois ncsa open source licen[cs]e", "ncsa"),
    ("afl-3.0", "academic", "academic free licen[cs]e", "afl 3 0"),
    ("osl-3.0", "open", "open software licen[cs]e", "osl 3 0"),
    ("ms-pl", "microsoft", "microsoft public licen[cs]e", "ms pl"),
    ("ms-rl", "microsoft", "microsoft reciprocal licen[cs]e", "ms rl"),
    ("apsl-2.0", "apple", "apple public source licen[cs]e", "apsl 2 0"),
    ("qpl-1.0", "public", "q public licen[cs]e", "qpl 1 0"),
    ("upl-1.0", "universal", "universal permissive licen[cs]e", "upl 1 0"),
    ("mulan-psl-2.0", "mulan", "mulan permissive software licen[cs]e", "mulanpsl 2 0"),
    ("ofl-1.1", "font", "(sil )?open font licen[cs]e", "ofl 1 1"),
    ("lppl-1.3c", "latex", "latex project public licen[cs]e", "lppl 1 3c"),
    ("vim", "vim", "vim licen[cs]e", "vim"),
    ("w3c", "w3c", "w3c software( notice and)? licen[cs]e", "w3c"),
    ("x11", "x11", "x11 licen[cs]e", "x11"),
    ("odbl-1.0", "database", "open database licen[cs]e", "odbl 1 0"),
    ("odc-by-1.0", "commons", "open data commons attribution licen[cs]e", "odc by 1 0"),
    ("pddl-1.0", "dedication", "public domain dedication and licen[cs]e", "pddl 1 0"),
    ("cc0-1.0", "cc0", "cc0( 1 0)?( universal)?", "cc0 1 0"),
    ("cc-by-3.0", "creative", "creative commons attribution 3 0", "cc by 3 0"),
    ("cc-by-4.0", "creative", "creative commons attribution 4 0", "cc by 4 0"),
    ("cc-by-sa-3.0", "creative", "creative commons attribution share ?alike 3 0", "cc by sa 3 0"),
    ("cc-by-sa-4.0", "creative", "creative commons attribution share ?alike 4 0", "cc by sa 4 0"),
    ("cc-by-nd-4.0", "creative", "creative commons attribution no ?deriv(ative)?s 4 0", "cc by nd 4 0"),
    ("cc-by-nc-4.0", "creative", "creative commons attribution non ?commercial 4 0", "cc by nc 4 0"),
    ("cc-by-nc-sa-4.0", "creative", "creative commons attribution non ?commercial share ?alike 4 0", "cc by nc sa 4 0"),
    ("cc-by-nc-nd-4.0", "creative", "creative commons attribution non ?commercial no ?deriv(ative)?s 4 0",
     "cc by nc nd 4 0"),
    ("creative-commons", "creative", "creative commons", "cc by"),
)

#: Label, a word of it, a sentence that only this licence's text or notice holds.
SENTENCES = (
    ("mit", "obtaining", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("apache-2.0", "compliance", "you may not use this file except in compliance with the licen[cs]e"),
    ("apache-2.0", "apache", "(www )?apache org licenses license 2 0"),
    ("gpl", "redistribute", "redistribute it and or modify it under the terms of the gnu general public licen[cs]e"),
    ("lgpl", "redistribute",
     "redistribute it and or modify it under the terms of the gnu lesser general public licen[cs]e"),
    ("agpl", "redistribute",
     "redistribute it and or modify it under the terms of the gnu affero general public licen[cs]e"),
    ("gpl", "gnu", "www gnu org licenses( gpl)?"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification"),
    ("bsd-3-clause", "endorse", "may be used to endorse or promote products derived from this software"),
    ("bsd-4-clause", "advertising", "all advertising materials mentioning features or use of this software"),
    ("isc", "permission", "permission to use copy modify and or distribute this software for any purpose"),
    ("mpl-2.0", "mozilla", "subject to the terms of the mozilla public licen[cs]e"),
    ("bsl-1.0", "reproduce", "to use reproduce display distribute execute and transmit the software"),
    ("zlib", "misrepresented", "the origin of this software must not be misrepresented"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("public-domain", "domain", "(released|placed|dedicated) (in|into|to) the public domain"),
    ("cc0-1.0", "waived", "has waived all copyright and related or neighboring rights"),
    ("creative-commons", "creativecommons", "creativecommons org licenses( by( nc)?( sa| nd)?)?"),
    ("proprietary", "reserved", "all rights reserved"),
    ("proprietary", "confidential", "proprietary and confidential"),
)


def rules() -> list[Rule]:
    """All rules: an identifier tag, a grant and a bare name of each licence, and the sentences."""
    found = [Rule(label, 0, word, text, 0.95) for label, word, text in SENTENCES]
    for label, word, name, spdx in LICENSES:
        found += [
            Rule(label, 1, "spdx", f"spdx licen[cs]e identifier {spdx}", 1.0),
            Rule(label, 2, word, f"(licen[cs]ed|released|distributed|available) under( the)?( terms of the)? {name}", 0.9),
            Rule(label, 3, word, name, 0.7),
        ]
    return list(dict.fromkeys(found))
