"""Finds software licences named in documents, by ordered signature rules.

The text is reduced to lower-case words. A rule is a regular expression over whole words with a
keyword, a label and a weight; it is only tried on texts that hold its keyword. Rules stand in order
of priority: a detection whose words all lie inside those of an earlier rule's detection is dropped,
so that "gnu lesser general public license" isn't also taken for the general public licence.

Everything is SQL expressions on one row at a time, so the scan needs no shuffle.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Label, keyword and names of the licences, as lower-case words; the more specific ones first.
FAMILIES = [
    ("agpl-3.0", "affero", "(gnu )?affero general public license( v(ersion)? ?3( 0)?)?"),
    ("agpl-3.0", "agpl", "(gnu )?agpl( ?v?3( 0)?)?"),
    ("lgpl-2.1", "lesser", "(gnu )?lesser general public license v(ersion)? ?2( 1)?"),
    ("lgpl-3.0", "lesser", "(gnu )?lesser general public license v(ersion)? ?3( 0)?"),
    ("lgpl", "lesser", "(gnu )?lesser general public license"),
    ("lgpl", "library", "(gnu )?library general public license"),
    ("lgpl", "lgpl", "(gnu )?lgpl( ?v?[23]( [01])?)?"),
    ("gpl-2.0", "general", "(gnu )?general public license v(ersion)? ?2( 0)?"),
    ("gpl-3.0", "general", "(gnu )?general public license v(ersion)? ?3( 0)?"),
    ("gpl-2.0", "gplv2", "(gnu )?gplv2"),
    ("gpl-3.0", "gplv3", "(gnu )?gplv3"),
    ("gpl-2.0", "gpl", "(gnu )?gpl (v(ersion)? ?)?2( 0)?"),
    ("gpl-3.0", "gpl", "(gnu )?gpl (v(ersion)? ?)?3( 0)?"),
    ("gfdl", "documentation", "(gnu )?free documentation license"),
    ("apache-1.1", "apache", "apache( software)? license v(ersion)? ?1 1"),
    ("apache-2.0", "apache", "apache( software)? license (v(ersion)? ?)?2( 0)?"),
    ("apache-2.0", "apache", "apache 2 0"),
    ("mit-0", "attribution", "mit no attribution"),
    ("mit", "mit", "(the )?mit( x11)? license"),
    ("mit", "expat", "expat license"),
    ("bsd-4-clause", "bsd", "(bsd 4 clause|4 clause bsd|original bsd)"),
    ("bsd-3-clause", "bsd", "(bsd 3 clause|3 clause bsd|new bsd|modified bsd)"),
    ("bsd-2-clause", "bsd", "(bsd 2 clause|2 clause bsd|simplified bsd|freebsd)"),
    ("0bsd", "bsd", "(zero clause bsd|bsd zero clause)"),
    ("bsd", "bsd", "bsd( style)? license"),
    ("isc", "isc", "isc license"),
    ("mpl-1.1", "mozilla", "mozilla public license v(ersion)? ?1 1"),
    ("mpl-2.0", "mozilla", "mozilla public license (v(ersion)? ?)?2( 0)?"),
    ("mpl", "mozilla", "mozilla public license"),
    ("mpl-2.0", "mpl", "mpl 2 0"),
    ("epl-1.0", "eclipse", "eclipse public license (v(ersion)? ?)?1 0"),
    ("epl-2.0", "eclipse", "eclipse public license (v(ersion)? ?)?2 0"),
    ("epl", "eclipse", "eclipse public license"),
    ("edl", "eclipse", "eclipse distribution license"),
    ("cddl", "cddl", "cddl( 1 [01])?"),
    ("cddl", "distribution", "common development and distribution license"),
    ("cpl", "common", "common public license"),
    ("cpal", "common", "common public attribution license"),
    ("eupl", "european", "european union public license"),
    ("eupl", "eupl", "eupl( 1 [012])?"),
    ("cc0-1.0", "cc0", "cc0( 1 0)?"),
    ("cc-by-nc-nd", "creative", "creative commons attribution non ?commercial no ?deriv(ative)?s"),
    ("cc-by-nc-sa", "creative", "creative commons attribution non ?commercial share ?alike"),
    ("cc-by-nc", "creative", "creative commons attribution non ?commercial"),
    ("cc-by-nd", "creative", "creative commons attribution no ?deriv(ative)?s"),
    ("cc-by-sa", "creative", "creative commons attribution share ?alike"),
    ("cc-by", "creative", "creative commons attribution"),
    ("cc", "creative", "creative commons license"),
    ("cc-by-nc-nd", "nd", "cc by nc nd"),
    ("cc-by-nc-sa", "nc", "cc by nc sa"),
    ("cc-by-nc", "nc", "cc by nc"),
    ("cc-by-sa", "sa", "cc by sa"),
    ("cc-by-nd", "nd", "cc by nd"),
    ("cc-by", "cc", "cc by"),
    ("unlicense", "unlicense", "(the )?unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("zlib", "zlib", "zlib( libpng)? license"),
    ("bsl-1.0", "boost", "boost software license"),
    ("busl-1.1", "business", "business source license"),
    ("sspl", "server", "server side public license"),
    ("elastic", "elastic", "elastic license"),
    ("artistic", "artistic", "(clarified )?artistic license( 2 0)?"),
    ("python", "python", "python( software foundation)? license"),
    ("php", "php", "php license"),
    ("ruby", "ruby", "ruby license"),
    ("openssl", "openssl", "openssl license"),
    ("ofl", "font", "(sil )?open font license"),
    ("odbl", "database", "open database license"),
    ("postgresql", "postgresql", "postgresql license"),
    ("ms-pl", "microsoft", "microsoft public license"),
    ("ms-rl", "microsoft", "microsoft reciprocal license"),
    ("upl", "universal", "universal permissive license"),
    ("w3c", "w3c", "w3c( software)?( notice and)? license"),
    ("afl", "academic", "academic free license"),
    ("osl", "open", "open software license"),
    ("ecl", "educational", "educational community license"),
    ("gpl", "general", "(gnu )?general public license"),
    ("apache", "apache", "apache( software)? license"),
]
#: Short names that mean a licence only after words that announce one.
SHORT_NAMES = [
    ("mit-0", "mit", "mit 0"),
    ("mit", "mit", "mit"),
    ("isc", "isc", "isc"),
    ("zlib", "zlib", "zlib"),
    ("0bsd", "0bsd", "0bsd"),
    ("bsd", "bsd", "bsd"),
    ("gpl", "gpl", "(gnu )?gpl"),
    ("gfdl", "gfdl", "(gnu )?gfdl( 1 [123])?"),
    ("apache-1.1", "apache", "apache 1 1"),
    ("apache", "apache", "apache"),
    ("mpl-1.1", "mpl", "mpl 1 1"),
    ("mpl", "mpl", "mpl"),
    ("epl-1.0", "epl", "epl (v ?)?1 0"),
    ("epl-2.0", "epl", "epl (v ?)?2 0"),
    ("epl", "epl", "epl"),
    ("cpl", "cpl", "cpl( 1 0)?"),
    ("cpal", "cpal", "cpal( 1 0)?"),
    ("bsl-1.0", "bsl", "bsl 1 0"),
    ("busl-1.1", "busl", "busl( 1 1)?"),
    ("sspl", "sspl", "sspl( 1 0)?"),
    ("ofl", "ofl", "(sil )?ofl( 1 [01])?"),
    ("odbl", "odbl", "odbl( 1 0)?"),
    ("ms-pl", "ms", "ms pl"),
    ("ms-rl", "ms", "ms rl"),
    ("upl", "upl", "upl( 1 0)?"),
    ("afl", "afl", "afl( [123] [012])?"),
    ("osl", "osl", "osl( [123] [01])?"),
    ("ecl", "ecl", "ecl( [12] 0)?"),
]
#: SPDX identifiers that are common words or product names elsewhere.
IDENTIFIERS = [
    ("elastic", "elastic", "elastic 2 0"),
    ("artistic", "artistic", "artistic [12] 0"),
    ("python", "python", "python 2 0"),
    ("python", "psf", "psf 2 0"),
    ("php", "php", "php 3 01?"),
    ("ruby", "ruby", "ruby"),
    ("openssl", "openssl", "openssl"),
    ("postgresql", "postgresql", "postgresql"),
    ("w3c", "w3c", "w3c"),
]
#: How a licence is given, from the surest form to the weakest, with its weight.
FORMS = [
    ("spdx license identifier {}", 1.0),
    ("(licensed|released|distributed|published|available|covered) under( the)?( terms of)?( the)? {}", 0.95),
    ("{}", 0.7),
]
#: Headers that name the version after the publisher: label, first words of the licence's name, version.
PUBLISHED = [
    ("agpl-3.0", "gnu affero", "3"),
    ("lgpl-2.1", "gnu lesser", "2 1"),
    ("lgpl-3.0", "gnu lesser", "3"),
    ("lgpl-2.0", "gnu library", "2"),
    ("gpl-2.0", "gnu", "2"),
    ("gpl-3.0", "gnu", "3"),
]
#: Sentences of licence texts and file headers: label, keyword, words and weight.
NOTICES = [
    ("mit", "permission", "permission is hereby granted free of charge to any person obtaining a copy", 1.0),
    ("bsl-1.0", "permission", "permission is hereby granted free of charge to any person or organization obtaining a copy", 1.0),
    ("isc", "permission", "permission to use copy modify and( or)? distribute this software for any purpose", 1.0),
    ("postgresql", "permission", "permission to use copy modify and distribute this software and its documentation "
                                 "for any purpose without fee and without a written agreement", 1.0),
    ("bsd-4-clause", "advertising", "all advertising materials mentioning features or use of this software must display", 1.0),
    ("bsd-3-clause", "endorse", "may be used to endorse or promote products derived from this software without", 1.0),
    ("bsd", "redistribution", "redistribution and use in source and binary forms", 1.0),
    ("zlib", "liable", "in no event will the authors be held liable for any damages arising from the use of this software", 1.0),
    ("apache-2.0", "compliance", "apache license version 2 0 the license you may not use this file except in compliance", 1.0),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file", 1.0),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain", 1.0),
    ("cc0-1.0", "waived", "waived all copyright and related or neighboring rights", 1.0),
    ("openssl", "openssl", "this product includes software developed by the openssl project", 1.0),
    ("python", "psf", "psf is making python available to licensee", 1.0),
]
#: Weaker signs, tried last.
SIGNS = [
    ("public-domain", "domain", "(released|dedicated|placed) (in|in?to) the public domain", 0.9),
    ("proprietary", "confidential", "proprietary and confidential", 0.6),
    ("proprietary", "reserved", "all rights reserved", 0.3),
]
#: A sign of less weight counts only where nothing surer is found: many free licences reserve rights too.
LEAST_ALONE = 0.5
#: Phrases that are always counted, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_OTHER = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def rules() -> list[dict]:
    """All rules in order of priority."""
    names = [[*FAMILIES, *SHORT_NAMES, *IDENTIFIERS], [*FAMILIES, *SHORT_NAMES], FAMILIES]
    named = [
        (label, key, form.format(f"({name})"), weight)
        for (form, weight), known in zip(FORMS, names, strict=True) for label, key, name in known
    ]
    published = [
        (label, "foundation", f"{name} general public license as published by the free software foundation (either )?version {version}", 1.0)
        for label, name, version in PUBLISHED
    ]
    every = [(label, key, words.replace("license", "licen[cs]e"), weight) for label, key, words, weight in [*NOTICES, *published, *named, *SIGNS]]
    return [
        {"priority": i, "label": label, "keyword": f" {key} ", "pattern": f"(?<= )(?:{words})(?= )", "weight": weight}
        for i, (label, key, words, weight) in enumerate(every)
    ]


def _spaces(text: str) -> str:
    return f"(length({text}) - length(replace({text}, ' ', '')))"


def _detections() -> Column:
    """All rules' matches in ``words``: the label, weight, priority, and first and last word of each."""
    kind = "struct<priority int, label string, keyword string, pattern string, weight double>"
    known = json.dumps(rules()).replace("\\", "\\\\").replace("'", "\\'")
    match = "struct<priority:int,label:string,weight:double,first:int,last:int>"
    return F.expr(f"""
        flatten(transform(
            filter(from_json('{known}', 'array<{kind}>'), r -> contains(words, r.keyword)),
            r -> aggregate(
                arrays_zip(split(words, r.pattern, -1), regexp_extract_all(words, r.pattern, 0)),
                named_struct('at', -1, 'found', cast(array() as array<{match}>)),
                (state, x) -> named_struct(
                    'at', state.at + {_spaces('x.`0`')} + coalesce({_spaces('x.`1`')}, 0),
                    'found', if(x.`1` is null, state.found, array_append(state.found, named_struct(
                        'priority', r.priority, 'label', r.label, 'weight', r.weight,
                        'first', state.at + {_spaces('x.`0`')},
                        'last', state.at + {_spaces('x.`0`')} + {_spaces('x.`1`')})))),
                state -> state.found)))""")


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id`` with the licences that each whole text names.

    ``n_words``; ``n_base, first_word, last_word, base_labels`` for the places of the fixed phrases;
    ``detections``, those that no earlier rule's detection contains, weak signs only where they stand alone; ``labels`` of both, and
    ``score``, the greatest weight of a detection. Null and empty texts have no words and no labels.
    """
    reduced = F.regexp_replace(F.translate("text", _CAPITALS, _SMALL), _OTHER, " ")
    gate = F.col("text").rlike(r"(?i)licen[sc]e|gpl|bsd|apache|spdx|commons|cc0|cc[\W_]+by|cddl|mpl|eupl|wtfpl|permission|"
                               "redistribution|domain|reserved|confidential|attribution|openssl|unencumbered|"
                               r"held[\W_]+liable|waived[\W_]+all|advertising[\W_]+materials|"
                               r"(released|distributed|published|available|covered)[\W_]+under")
    rows = docs.select(
        F.col("doc_id"),
        F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long").alias("n_words"),
        F.when(gate, F.concat(F.lit(" "), F.trim(reduced), F.lit(" "))).otherwise("").alias("words"),
    )
    for i, phrase in enumerate(PHRASES):
        around = F.when(F.col("words").contains(phrase), F.split("words", f"(?<= ){phrase}(?= )", -1))
        rows = rows.withColumn(f"around_{i}", F.coalesce(around, F.array("words")))
    found = [F.size(f"around_{i}") - 1 for i in range(len(PHRASES))]
    first = [F.expr(f"if(size(around_{i}) > 1, {_spaces(f'around_{i}[0]')} - 1, null)") for i in range(len(PHRASES))]
    last = [
        F.expr(f"if(size(around_{i}) > 1, n_words + 1 - {_spaces(f'element_at(around_{i}, -1)')} - {len(p.split())}, null)")
        for i, p in enumerate(PHRASES)
    ]
    base = F.array_compact(F.array(*(F.when(n > 0, F.lit(x)) for n, x in zip(found, PHRASES.values(), strict=True))))
    rows = rows.select(
        "doc_id",
        "n_words",
        sum(found[1:], found[0]).cast("long").alias("n_base"),
        F.least(*first).cast("long").alias("first_word"),
        F.greatest(*last).cast("long").alias("last_word"),
        F.array_sort(base).alias("base_labels"),
        F.when(F.col("words") != "", _detections()).alias("every"),
    )
    inside = "o.priority < d.priority and o.first <= d.first and o.last >= d.last"
    surer = f"d.weight < {LEAST_ALONE} and o.weight > d.weight"
    rows = rows.withColumn(
        "detections", F.expr(f"filter(coalesce(every, array()), d -> not exists(every, o -> ({inside}) or ({surer})))")
    )
    return rows.drop("every").withColumns({
        "labels": F.expr("array_sort(array_union(base_labels, transform(detections, d -> d.label)))"),
        "score": F.expr("coalesce(array_max(transform(detections, d -> d.weight)), 0d)"),
    })


def license_scan(spark: SparkSession, base: str) -> DataFrame:
    """Licence labels of every document, with the places of the three best-known licences' names."""
    found = scan_licenses(spark.read.parquet(f"{base}/documents.parquet"))
    return found.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.concat_ws(",", "base_labels").alias("base_labels"), F.concat_ws(",", "labels").alias("labels"), "score",
    )
