"""Licences that texts name, by rules over sentences.

Texts are brought to a common form (lower case, single spaces, no punctuation), in which
line breaks and comment marks make no difference. Known licence sentences have identifiers
and are found wherever they stand, also after other words, but not after "not". The notice
that a licence's own text proposes to its users says nothing about that text. A rule lists the identifiers that a licence needs, in order. A text has a licence when its known
sentences hold the rule's identifiers in that order, with anything in between.

Everything runs as column functions on single rows, so nothing is shuffled.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Licence identifiers (SPDX) and, for each way a text states the licence, its sentences in order.
RULES = [
    ("MIT", ["Released under the MIT License"]),
    ("MIT", ["Licensed under the MIT License"]),
    ("MIT", ["Distributed under the MIT License"]),
    ("MIT", ["Available under the MIT License"]),
    ("MIT", ["Licensed under the terms of the MIT License"]),
    ("MIT", [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ]),
    ("Apache-2.0", ["Licensed under the Apache License, Version 2.0"]),
    ("Apache-2.0", [
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ]),
    ("GPL-3.0", ["This work is licensed under the GNU General Public License, version 3"]),
    ("GPL-3.0-or-later", [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    ]),
    ("MPL-2.0", [
        "This Source Code Form is subject to the terms of the Mozilla Public License",
        "If a copy of the MPL was not distributed with this file, You can obtain one at",
    ]),
    ("MPL-2.0", ["Mozilla Public License Version 2.0"]),
    ("BSD-2-Clause", [
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    ]),
    ("BSD-3-Clause", [
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
        "nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    ]),
    ("ISC", ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."]),
    ("ISC", ["Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."]),
    ("ISC", ["Licensed under the ISC License"]),
    ("Apache-2.0", ["Apache License Version 2.0, January 2004"]),
    ("MPL-2.0", ["Licensed under the Mozilla Public License, version 2.0"]),
    ("GPL-2.0", ["GNU General Public License Version 2, June 1991"]),
    ("GPL-2.0", ["under the terms of the GNU General Public License version 2 as published by the Free Software Foundation"]),
    ("GPL-2.0", ["Licensed under the GNU General Public License, version 2"]),
    ("GPL-3.0", ["GNU General Public License Version 3, 29 June 2007"]),
    ("GPL-3.0", ["Licensed under the GNU General Public License, version 3"]),
    *[(f"GPL-{v}.0-or-later", [f"{start} under the GNU General Public License, version {v} {end}"])
      for v in (2, 3) for start in ("Licensed", "This work is licensed") for end in ("or later", "or any later version")],
    ("LGPL-2.1", ["GNU Lesser General Public License Version 2.1, February 1999"]),
    ("LGPL-3.0", ["GNU Lesser General Public License Version 3, 29 June 2007"]),
    ("AGPL-3.0", ["GNU Affero General Public License Version 3, 19 November 2007"]),
    ("GPL-2.0-or-later", ["you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2 of the License, or (at your option) any later version."]),
    ("LGPL-2.1-or-later", ["you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 2.1 of the License, or (at your option) any later version."]),
    ("LGPL-3.0-or-later", ["you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."]),
    ("AGPL-3.0-or-later", ["you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."]),
    ("CC-BY-4.0", ["Licensed under CC BY 4.0"]),
    ("CC-BY-NC-4.0", ["Licensed under CC BY-NC 4.0"]),
    ("CC-BY-SA-4.0", ["Licensed under CC BY-SA 4.0"]),
    ("CC0-1.0", ["To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"]),
    ("CC0-1.0", ["CC0 1.0 Universal"]),
]
# Lines such as "SPDX-License-Identifier: MIT" name a licence by its identifier.
RULES += [(name, [f"SPDX-License-Identifier: {name}"]) for name in sorted({name for name, _ in RULES})]
RULES += [(name, [f"SPDX-License-Identifier: {name}-only"]) for name in ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0")]

# Heading in a licence's text, before the notice that it proposes.
_PROPOSAL = "how to apply these terms to your new"


# Where the statement of a rule is cut: at a line break, or at white space after a full stop.
_ENDS = r"\n|\s(?<=[.!?]\s)"


def _common_form(text: Column) -> Column:
    return F.regexp_replace(F.concat(F.lit(" "), F.lower(text), F.lit(" ")), r"[^\p{L}\p{N}]+", " ")


def _known_sentences(rules: list[tuple[str, list[str]]]) -> tuple[dict[str, int], list[tuple[str, list[int]]]]:
    """Identifier of every sentence that the rules use, and the rules as identifiers in order."""
    numbers: dict[str, int] = {}
    numbered = []
    for name, statement in rules:
        lines = [re.sub(r"[\W_]+", " ", s.lower()).strip() for part in statement for s in re.split(_ENDS, part)]
        numbered.append((name, [numbers.setdefault(line, len(numbers)) for line in lines if line]))
    return numbers, numbered


def scan_licenses(
    docs: DataFrame, rules: list[tuple[str, list[str]]] = RULES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Licences that whole texts state.

    Returns one row per input row: the id; `licenses`, the names met, sorted and without
    repeats; and `sentence_ids`, the recognised sentences in the order of the text. Both
    arrays are empty for null and empty texts and for texts without a licence. Repeated
    rows stay, and other columns are ignored.
    """
    numbers, numbered = _known_sentences(rules)
    proposal = numbers.setdefault(_PROPOSAL, len(numbers))
    known = F.create_map(*(F.lit(x) for pair in numbers.items() for x in pair))
    # Of sentences that start alike, the longest is tried first.
    stated = rf"(?<= )(?<! not )(?<!n t )(?:{'|'.join(sorted(numbers, key=len, reverse=True))})(?= )"
    text = _common_form(F.coalesce(F.col(text_col), F.lit("")))
    found = F.transform(F.regexp_extract_all(text, F.lit(stated), F.lit(0)), lambda s: F.element_at(known, s))
    rows = docs.select(F.col(id_col), found.alias("sentence_ids"))
    text = F.concat(F.lit(" "), F.array_join(F.transform("sentence_ids", lambda n: n.cast("string")), "  "), F.lit(" "))
    text = F.regexp_replace(text, rf" {proposal}  \d+ ", " ")
    met = []
    for name, ids in numbered:
        # Where another licence is this one and a further sentence, that sentence must not follow.
        longer = "".join(f"(?! {more[len(ids)]} )" for _, more in numbered if more[: len(ids)] == ids and len(more) > len(ids))
        met.append(F.when(text.rlike(".*".join(f" {n} " for n in ids) + longer), F.lit(name)))
    licenses = F.array_sort(F.array_distinct(F.array_compact(F.array(*met))))
    return rows.select(id_col, licenses.alias("licenses"), "sentence_ids")
