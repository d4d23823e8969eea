"""Licence recognition by sentences.

Known licence sentences have identifiers.  They are looked up in a document's normalised text, and
the identifiers found, in order, are matched against rules: sequences of identifiers that name a licence.
All of it is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_GNU_TERMS = "you can redistribute it and or modify it under the terms of the gnu"
_BY_FSF = "as published by the free software foundation"
_LATER = "of the license or at your option any later version"
# Name, wording and version of the GNU licences, and the date in the title of their texts.
_GNU = [
    ("gpl-2", "general public license", "2", "june 1991"),
    ("gpl-3", "general public license", "3", "29 june 2007"),
    ("lgpl-2-1", "lesser general public license", "2 1", "february 1999"),
    ("lgpl-3", "lesser general public license", "3", "29 june 2007"),
    ("agpl-3", "affero general public license", "3", "19 november 2007"),
]
_CC = [
    ("cc-by-4", "by", "attribution"),
    ("cc-by-sa-4", "by sa", "attribution sharealike"),
    ("cc-by-nc-4", "by nc", "attribution noncommercial"),
]
# Identifier and normalised wording of each known sentence: lower case, digits and letters only.
# "*" stands for up to six words, such as the name of a work, and at the end for any rest.
SENTENCES = [
    ("apache-2-notice", "licensed under the apache license version 2 0"),
    ("apache-2-notice", "licensed under the apache license version 2 0 the license"),
    ("apache-2-notice", "* is licensed under the apache license version 2 0"),
    ("apache-2-notice", "* licenses this file to you under the apache license version 2 0 the license"),
    ("apache-2-notice", "apache license version 2 0 january 2004 *"),
    ("apache-2-use", "you may not use this file except in compliance with the license"),
    ("mit-notice", "released under the mit license"),
    ("mit-notice", "* is licensed under the mit license"),
    ("mit-notice", "licensed under the mit license"),
    ("mit-grant", "permission is hereby granted free of charge to any person obtaining a copy of this software *"),
    ("as-is", "the software is provided as is without warranty of any kind *"),
    (
        "isc-grant",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
        "provided that the above copyright notice and this permission notice appear in all copies",
    ),
    (
        "isc-grant",
        "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted "
        "provided that the above copyright notice and this permission notice appear in all copies",
    ),
    ("mpl-2-notice", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("mpl-2-notice", "mozilla public license version 2 0"),
    ("cc0-title", "cc0 1 0 universal"),
    ("cc0-title", "creative commons legal code cc0 1 0 universal"),
    ("cc0-waiver", "to the extent possible under law * waived all copyright and related or neighboring rights to *"),
    ("cc0-waiver", "to the extent possible under law * dedicated all copyright and related and neighboring rights to *"),
    ("gpl-3-notice", "* is licensed under the gnu general public license version 3"),
    ("gpl-3-notice", "licensed under the gnu general public license version 3"),
    ("gpl-free", "this program is free software *"),
    ("gpl-2-later", "either version 2 of the license or at your option any later version"),
    ("gpl-3-later", "either version 3 of the license or at your option any later version"),
    *((f"{name}-or-later", f"{_GNU_TERMS} {kind} {_BY_FSF} either version {version} {_LATER}") for name, kind, version, _ in _GNU),
    *((f"{name}-only", f"{_GNU_TERMS} {kind} {_BY_FSF} version {version}") for name, kind, version, _ in _GNU),
    *((f"{name}-only", f"{_GNU_TERMS} {kind} version {version} {_BY_FSF}") for name, kind, version, _ in _GNU),
    *((f"{name}-text", f"gnu {kind} version {version} {date} *") for name, kind, version, date in _GNU),
    *((f"{name}-notice", f"licensed under cc {short} 4 0") for name, short, _ in _CC),
    *((f"{name}-notice", f"* is licensed under cc {short} 4 0") for name, short, _ in _CC),
    *(
        (f"{name}-notice", f"* is licensed under {article} creative commons {full} 4 0 international license")
        for name, _, full in _CC
        for article in ("a", "the")
    ),
    *((f"{name}-notice", f"creative commons {full} 4 0 international public license") for name, _, full in _CC),
    ("bsd-redistribution", "redistribution and use in source and binary forms with or without modification are permitted *"),
    ("bsd-advertising", "all advertising materials mentioning features or use of this software must display *"),
    ("bsd-no-endorsement", "neither the name of * may be used to endorse or promote products *"),
    ("bsd-no-endorsement", "neither the name of * nor the names of its contributors may be used to endorse or promote products *"),
    ("bsd-no-endorsement", "the name of * may not be used to endorse or promote products *"),
]
# Licence and the identifiers that must follow each other, with other sentences between them or not.
RULES = [
    ("Apache-2.0", ["apache-2-notice"]),
    ("Apache-2.0", ["apache-2-notice", "apache-2-use"]),
    ("MIT", ["mit-notice"]),
    ("MIT", ["mit-grant", "as-is"]),
    ("GPL-3.0-only", ["gpl-3-notice"]),
    ("GPL-2.0-or-later", ["gpl-free", "gpl-2-later"]),
    ("GPL-3.0-or-later", ["gpl-free", "gpl-3-later"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4-notice"]),
    ("CC-BY-4.0", ["cc-by-4-notice"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4-notice"]),
    ("BSD-4-Clause", ["bsd-redistribution", "bsd-advertising", "bsd-no-endorsement"]),
    ("BSD-3-Clause", ["bsd-redistribution", "bsd-no-endorsement"]),
    ("BSD-2-Clause", ["bsd-redistribution"]),
    ("ISC", ["isc-grant"]),
    ("MPL-2.0", ["mpl-2-notice"]),
    ("CC0-1.0", ["cc0-title"]),
    ("CC0-1.0", ["cc0-waiver"]),
]
for _name, _, _version, _ in _GNU:
    _licence = f"{_name.split('-')[0].upper()}-{_version.replace(' ', '.') if ' ' in _version else _version + '.0'}"
    RULES += [(f"{_licence}-only", [f"{_name}-only"]), (f"{_licence}-or-later", [f"{_name}-or-later"])]
    # The full text ends with a sample notice, which says "or later".
    RULES += [(f"{_licence}-only", [f"{_name}-text"]), (f"{_licence}-or-later", [f"{_name}-text", f"{_name}-or-later"])]
# Every known sentence has one of these words, so texts without them are passed over.
_HINT = r"(?i)licen[sc]e|permission|software|redistribution|endorse|copyright|cc0"


def _pattern(sentence: str) -> str:
    """The sentence with any breaks between its words."""
    rest = sentence.endswith(" *")
    words = sentence.removesuffix(" *").replace("* ", r"(?:[^ \n]+ ){1,6}?").replace(" ", r"[ \n]")
    return words.replace(r"[^[ \n]\n]", r"[^ \n]") + (r"(?![^ \n])" if rest else r"(?![^\n])")


# Sentences begin where another ends or at a line's start, perhaps with a number.  Those that begin with
# any words are tried last, so that they do not swallow another.
_START = r"(?<![^\n])(?:\d+ )?"
_ANY = _START + f"(?:{'|'.join(_pattern(words) for _, words in sorted(SENTENCES, key=lambda known: known[1][0] == '*'))})"


def _identifier(sentence: Column) -> Column:
    found = F.lit(None).cast("string")
    for name, words in reversed(SENTENCES):
        found = F.when(F.regexp_like(sentence, F.lit(f"^(?:\\d+ )?{_pattern(words)}$")), name).otherwise(found)
    return found


def scan_licenses(rows: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """For each row with a known licence sentence its ``doc_id``, ``licenses`` and ``sentences``.

    ``sentences`` are the identifiers in the order of the text, and ``licenses`` the sorted names of the
    rules that they fulfil, which may be none.  A rule that is part of another fulfilled one adds
    nothing.  Whole texts are scanned.  Null and empty texts give no row, repeated rows one each.
    """
    found = rows.select(rows[doc_id].alias("doc_id"), rows[text].alias("text")).where(F.regexp_like("text", F.lit(_HINT)))
    # Only words are left, with a line break where a line or a sentence ends.
    normal = F.regexp_replace(F.lower("text"), r"[.!?;:](?=\s|$)|(?<=free software),", "\n")
    normal = F.regexp_replace(F.regexp_replace(normal, r"[^\p{L}\p{N}\n]+", " "), r" ?\n[ \n]*", "\n")
    known = F.regexp_extract_all(F.trim(normal), F.lit(_ANY), F.lit(0))
    found = found.select("doc_id", F.transform(known, _identifier).alias("sentences"))
    found = found.where(F.size("sentences") > 0)
    line = F.concat(F.lit(" "), F.array_join("sentences", " "), F.lit(" "))
    matched = []
    for name, sequence in RULES:
        longer = [other for _, other in RULES if len(other) > len(sequence) and set(sequence) < set(other)]
        holds, covered = (F.regexp_like(line, F.lit(_in_order(sequence))), F.lit(False))
        for other in longer:
            covered = covered | F.regexp_like(line, F.lit(_in_order(other)))
        matched.append(F.when(holds & ~covered, F.lit(name)))
    names = F.array_sort(F.array_distinct(F.array_compact(F.array(*matched))))
    return found.select("doc_id", names.alias("licenses"), "sentences")


def _in_order(sequence: list[str]) -> str:
    return "".join(f" {name} .*" if k + 1 < len(sequence) else f"(?<= ){name} " for k, name in enumerate(sequence))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licences that documents state."""
    return scan_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))
