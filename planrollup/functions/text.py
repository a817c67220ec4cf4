"""Article-code folding, for finding near-miss spellings of catalogue keys.

Reports match article codes exactly, so a trailing space, lower case or a
Cyrillic letter typed in place of its Latin look-alike silently loses the
catalogue row.  ``fold_sku`` maps those variants onto one spelling so that a
report can say which unmatched codes would match once folded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Cyrillic letters that look like Latin ones, upper then lower case, in alphabet order.
CYRILLIC_LOOKALIKES = "АВЕКМНОРСТХавекмнорстх"
#: Their Latin look-alikes, position by position.
LATIN_LOOKALIKES = "ABEKMHOPCTXABEKMHOPCTX"

#: White space trimmed before folding, including the no-break space.
_EDGE_SPACE = r"^[\s\u00a0]+|[\s\u00a0]+$"


def fold_sku(c: Column | str) -> Column:
    text = F.col(c) if isinstance(c, str) else c
    trimmed = F.regexp_replace(text, _EDGE_SPACE, "")
    return F.upper(F.translate(trimmed, CYRILLIC_LOOKALIKES, LATIN_LOOKALIKES))
