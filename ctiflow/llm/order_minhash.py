"""Order MinHash: document fingerprints that follow edit distance.

A text's k-mers are runs of words, numbered by occurrence so that repeats
count.  Each field of the fingerprint has its own random order of all numbered
k-mers, selects the first few of the text, puts them back into text order and
hashes them together.  Two texts agree in a field only if they share its k-mers
in the same order, so moving passages around lowers the likeness, which plain
MinHash would miss.

To save hashing every k-mer for every field, a first hash deals the k-mers to
the fields, and a field's order begins with those dealt to it.  Only where the
text has too few of them does the field hash the others, with its own seed.

Everything is a column expression over built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .common import bind, words_of

FIELDS = 64
EMPTY = "-"
SEPARATOR = "."


def fingerprint(text: Column, k: int = 3, length: int = 2, fields: int = FIELDS) -> Column:
    """The fingerprint of a text, ``fields`` fields of eight digits.

    ``k`` words make a k-mer and ``length`` k-mers a field.  A text of fewer
    words than ``k`` is one k-mer, and one of fewer k-mers than ``length`` has
    them all in every field.  The fields of a text without words are marked as
    empty.
    """

    def dealt(h: Column, at: Column) -> Column:
        return F.struct(
            F.pmod(h, F.lit(fields)).cast("int").alias("field"), h.alias("h"), at.alias("at")
        )

    def hashes(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - (k - 1), F.lit(1)))
        return F.transform(
            starts, lambda at: bind(F.xxhash64(F.slice(words, at, k)), lambda h: dealt(h, at))
        )

    def numbered(ordered: Column) -> Column:
        """Occurrences of a k-mer after its first, which stand behind it in
        ``ordered``, get hashes of their own from their number."""

        def split(starts: Column) -> Column:
            runs = F.filter(
                F.transform(
                    starts,
                    lambda at, i: F.struct(
                        at.alias("at"),
                        (F.coalesce(F.get(starts, i + 1), F.size(ordered)) - at).alias("n"),
                    ),
                ),
                lambda run: run["n"] > 1,
            )
            later = F.flatten(
                F.transform(
                    runs,
                    lambda run: F.transform(
                        F.slice(ordered, run["at"] + 2, run["n"] - 1),
                        lambda x, i: bind(F.xxhash64(x["h"], -i - 1), lambda h: dealt(h, x["at"])),
                    ),
                )
            )
            firsts = F.transform(starts, lambda at: F.get(ordered, at))
            return F.when(F.size(starts) == F.size(ordered), ordered).otherwise(
                F.sort_array(F.concat(firsts, later))
            )

        places = F.sequence(F.lit(0), F.size(ordered) - 1)
        return bind(
            F.filter(
                places,
                lambda i: ~(F.get(ordered, i - 1)["h"] == F.get(ordered, i)["h"]).eqNullSafe(True),
            ),
            split,
        )

    def full(ordered: Column) -> Column:
        """The fields that were dealt enough k-mers, as a map."""
        # The last of the first ``length`` k-mers dealt to a field.
        last = F.filter(
            F.sequence(F.lit(length - 1), F.greatest(F.size(ordered), F.lit(length)) - 1),
            lambda i: (F.get(ordered, i)["field"] == F.get(ordered, i - (length - 1))["field"])
            & ~(F.get(ordered, i)["field"] == F.get(ordered, i - length)["field"]).eqNullSafe(True),
        )
        return F.map_from_entries(
            F.transform(
                last,
                lambda i: F.struct(
                    F.get(ordered, i)["field"],
                    tuple_hash(F.slice(ordered, i - (length - 2), length)),
                ),
            )
        )

    def sparse(ordered: Column, field: Column) -> Column:
        """A field that was dealt fewer than ``length`` k-mers: these, then the
        smallest others by the field's own hash."""
        ranks = F.transform(
            ordered,
            lambda x: F.when(x["field"] == field, -x["at"].cast("long")).otherwise(
                F.shiftrightunsigned(F.xxhash64(x["h"], field), 1)
            ),
        )
        return bind(ranks, lambda ranks: chosen_by(ordered, ranks))

    def chosen_by(ordered: Column, ranks: Column) -> Column:
        def least(left: Column, found: list[Column]) -> Column:
            """The hash of the k-mers with the ``length`` smallest ranks."""
            smallest = F.array_min(left)
            if len(found) < length - 1:
                return bind(
                    smallest, lambda r: least(F.array_remove(left, r), [*found, r])
                )
            chosen = F.filter(F.array(*found, smallest), lambda r: r.isNotNull())
            return tuple_hash(
                F.transform(
                    chosen, lambda r: F.element_at(ordered, F.array_position(ranks, r).cast("int"))
                )
            )

        return least(ranks, [])

    def tuple_hash(members: Column) -> Column:
        """Hashes the numbered k-mers in text order."""
        placed = F.sort_array(
            F.transform(members, lambda x: F.struct(x["at"].alias("at"), x["h"].alias("h")))
        )
        digest = F.hex(F.xxhash64(F.transform(placed, lambda x: x["h"])))
        return F.right(F.lpad(digest, 16, "0"), F.lit(8))

    def all_fields(ordered: Column) -> Column:
        return bind(
            full(ordered),
            lambda found: F.transform(
                F.sequence(F.lit(0), F.lit(fields - 1)),
                lambda field: F.coalesce(F.element_at(found, field), sparse(ordered, field)),
            ),
        )

    return bind(
        words_of(text),
        lambda words: F.when(F.size(words) == 0, F.lit(SEPARATOR.join([EMPTY] * fields))).otherwise(
            F.array_join(
                bind(bind(F.sort_array(hashes(words)), numbered), all_fields),
                SEPARATOR,
            )
        ),
    )


def likeness(a: Column, b: Column) -> Column:
    """The share of equal fields among those filled in either fingerprint.

    Between 0 and 1; two texts without words are alike.
    """

    def share(pairs: Column) -> Column:
        filled = F.filter(pairs, lambda p: (p["a"] != EMPTY) | (p["b"] != EMPTY))
        return bind(
            filled, lambda x: F.size(F.filter(x, lambda p: p["a"] == p["b"])) / F.size(x)
        )

    fields = F.arrays_zip(
        F.split(a, r"\.", -1).alias("a"), F.split(b, r"\.", -1).alias("b")
    )
    return F.when(a == b, F.lit(1.0)).otherwise(share(fields))
