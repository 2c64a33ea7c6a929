"""Secret scan that tells copied examples from live credentials.

Candidates are found in every text with built-in functions.  A credential that
documentation repeats turns up at many owners; one that only its owner holds
looks live.  The scan therefore counts, over the whole corpus, the distinct
owners and repositories of every candidate value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import bind, stored, text_or_empty

# Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "opaque")

ASSIGN = (
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*"""
    r"""["']?([A-Za-z0-9+/_.=-]+)"""
)
# Runs are maximal, so a minimum length in the pattern drops the same matches
# as a check afterwards.
ACCESS = r"(AKIA[A-Z0-9]{14,})"
HEX = r"([0-9a-f]{16,})"
# Unlabelled keys: long unbroken runs that mix digits with both letter cases.
OPAQUE = r"([A-Za-z0-9_-]{20,})"


def running(values: Column, combine) -> Column:
    """What ``combine`` makes of each value of an array and all before it.

    Each round combines twice as many, so an array of n takes log2(n) passes and no
    copy for each element.  A missing value reaches ``combine`` as null.
    """
    rounds = F.sequence(F.lit(0), F.length(F.bin(F.size(values))) - 1)
    return F.aggregate(
        rounds,
        values,
        lambda done, k: F.transform(
            done, lambda x, i: combine(x, F.get(done, i - F.call_function("shiftleft", F.lit(1), k)))
        ),
    )


def sums(values: Column) -> Column:
    return running(values, lambda x, before: x + F.coalesce(before, F.lit(0)))


def greatest(values: Column) -> Column:
    return running(values, F.greatest)


def matches(text: Column, pattern: str, group: int) -> Column:
    """Leftmost non-overlapping matches as (start, end, value) structs.

    Starts and ends count code points.  The text between matches, which
    ``split`` returns, gives the distance from one match to the next.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    gaps = F.split(text, pattern, -1)
    zipped = F.arrays_zip(
        F.slice(gaps, 1, F.size(whole)).alias("gap"), whole.alias("whole"), value.alias("value")
    )

    def place(parts: Column) -> Column:
        ends = sums(F.transform(parts, lambda p: F.length(p["gap"]) + F.length(p["whole"])))
        return bind(
            ends,
            lambda at: F.transform(
                parts,
                lambda p, i: F.struct(
                    (F.get(at, i) - F.length(p["whole"])).alias("start"),
                    F.get(at, i).alias("end"),
                    p["value"].alias("value"),
                ),
            ),
        )

    return F.when(text.rlike(pattern), bind(zipped, place)).otherwise(
        F.array().cast("array<struct<start:int,end:int,value:string>>")
    )


def candidates(text: Column) -> Column:
    """All candidate spans of a text, by start and then kind.

    ``kind`` is the place in ``KINDS``; ``value`` is the hash of what would be
    the secret itself.
    """
    assigned = F.filter(matches(text, ASSIGN, 2), lambda m: F.length(m["value"]) >= 12)
    opaque = F.filter(
        matches(text, OPAQUE, 1),
        lambda m: m["value"].rlike("[0-9].*[0-9]")
        & m["value"].rlike("[a-z].*[a-z]")
        & m["value"].rlike("[A-Z].*[A-Z]"),
    )
    found = (assigned, matches(text, ACCESS, 1), matches(text, HEX, 1), opaque)
    return F.sort_array(F.concat(*[of_kind(k, spans) for k, spans in enumerate(found)]))


def of_kind(kind: int, spans: Column) -> Column:
    return F.transform(
        spans,
        lambda m: F.struct(
            m["start"].alias("start"),
            F.lit(kind).alias("kind"),
            m["end"].alias("end"),
            F.sha2(m["value"], 256).alias("value"),
        ),
    )


def ownership(found: DataFrame) -> DataFrame:
    """Distinct owners and repositories of every candidate value.

    ``found`` has ``value``, ``owner`` and ``repository``.  Rows are reduced to
    distinct triples before they are shuffled by value, so that an example
    copied into a third of all documents costs no more than its repositories.
    """
    return (
        found.select("value", "owner", "repository")
        .distinct()
        .groupBy("value", "owner")
        .agg(F.count(F.lit(1)).alias("repositories"))
        .groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("n_owners"),
            F.sum("repositories").alias("n_repositories"),
        )
    )


def scan(
    docs: DataFrame,
    text: str = "text",
    owner: str = "source",
    repository: tuple[str, ...] = ("source", "lang"),
    max_owners: int = 2,
    carry: tuple[str, ...] = ("doc_id",),
) -> DataFrame:
    """Find secrets in every row of ``docs``.

    A value is live when at most ``max_owners`` owners hold it, else a copied
    example.  Labelled secrets (kinds assign, access and hex) are always
    reported; an unlabelled opaque key only when it is live and lies outside
    the labelled ones.

    Returns one row per input row: the columns ``carry`` and ``spans``, an
    array of (start, kind, end, live) by start and kind, empty if there are
    none.  Null texts count as empty, null owners as one owner; other columns
    are ignored.
    """
    scanned = stored(
        docs.select(
            *[F.col(c).alias(f"carry_{c}") for c in carry],
            F.col(owner).alias("owner"),
            F.concat_ws("/", *repository).alias("repository"),
            candidates(text_or_empty(text)).alias("spans"),
        ).withColumn("row", F.monotonically_increasing_id())
    )
    each = scanned.where(F.size("spans") > 0).select(
        "row", "owner", "repository", F.explode("spans").alias("span")
    ).select("row", "owner", "repository", "span.*")
    judged = (
        each.join(ownership(each), "value")
        .groupBy("row")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct("start", "kind", "end", (F.col("n_owners") <= max_owners).alias("live"))
                )
            ).alias("judged")
        )
    )
    return scanned.join(judged, "row", "left").select(
        *[F.col(f"carry_{c}").alias(c) for c in carry],
        bind(
            F.coalesce(
                "judged", F.array().cast("array<struct<start:int,kind:int,end:int,live:boolean>>")
            ),
            reported,
        ).alias("spans"),
    )


def reported(spans: Column) -> Column:
    """The labelled spans, and the live opaque ones that touch none of them.

    Spans come by start and then kind, so an opaque one touches a labelled one if one
    before it ends later than it starts, or the next one starts before it ends.
    """
    opaque = KINDS.index("opaque")
    ends = greatest(F.transform(spans, lambda s: F.when(s["kind"] < opaque, s["end"]).otherwise(0)))
    # From the back, the smallest start is the greatest negative one.
    starts = F.transform(F.reverse(spans), lambda s: F.when(s["kind"] < opaque, -s["start"]).otherwise(-(2**31 - 1)))
    around = F.struct(ends.alias("ends"), F.reverse(greatest(starts)).alias("starts"))
    free = bind(
        around,
        lambda near: F.filter(
            F.transform(
                spans,
                lambda s, i: F.when(
                    (s["kind"] < opaque)
                    | (s["live"] & (F.get(near["ends"], i) <= s["start"]) & (-F.get(near["starts"], i) >= s["end"])),
                    s,
                ),
            ),
            lambda s: s.isNotNull(),
        ),
    )
    return F.when(F.exists(spans, lambda s: s["kind"] == opaque), free).otherwise(spans)


def described(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(
        F.transform(
            spans,
            lambda s: F.concat_ws(
                ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string")
            ),
        ),
        ",",
    )


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with every span replaced by ``mark``; overlaps become one.

    ``spans`` come by start.
    """

    def masked(spans: Column, ends: Column, characters: Column) -> Column:
        # The spans that no earlier one reaches into, and the end of the text.
        first = F.filter(
            F.sequence(F.lit(0), F.size(spans)),
            lambda i: (i == 0) | (i == F.size(spans)) | (F.get(spans, i)["start"] >= F.get(ends, i - 1)),
        )

        def piece(i: Column) -> Column:
            at = F.coalesce(F.get(ends, i - 1), F.lit(0))
            to = F.coalesce(F.get(spans, i)["start"], F.size(characters))
            return F.array_join(F.slice(characters, at + 1, to - at), "")

        return F.array_join(F.transform(first, piece), mark)

    return F.when(F.size(spans) == 0, text).otherwise(
        bind(
            F.struct(
                spans.alias("spans"),
                greatest(F.transform(spans, lambda s: s["end"])).alias("ends"),
                F.regexp_extract_all(text, F.lit("(?s)."), F.lit(0)).alias("characters"),
            ),
            lambda x: masked(x["spans"], x["ends"], x["characters"]),
        )
    )
