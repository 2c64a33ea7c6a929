"""Hostname cleaning for certificate-transparency names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ctiflow.functions.text import strip_unicode


def is_valid_hostname(host: Column) -> Column:
    """Two or more dot-separated labels of [a-z0-9-], none empty and none
    starting or ending with a hyphen.

    Labels are checked one by one (split + forall) rather than with one
    repeated-group pattern, which overflows the regex stack on names with
    tens of thousands of labels.
    """
    labels = F.split(host, r"\.", -1)
    return (F.size(labels) >= 2) & F.forall(
        labels,
        lambda label: label.rlike(r"^[a-z0-9-]+\z")
        & ~label.startswith("-")
        & ~label.endswith("-"),
    )


def ct_names(name_values: Column) -> Column:
    """The names of certificates, cleaned but not checked.

    ``name_values`` is an array of newline-separated name lists.  Each name
    is stripped, lower-cased and loses every leading '*' and '.'.
    """
    names = F.flatten(
        F.transform(
            F.filter(name_values, lambda v: v.isNotNull()),
            lambda v: F.split(v, "\n", -1),
        )
    )
    return F.transform(names, lambda n: F.regexp_replace(F.lower(strip_unicode(n)), r"^[*.]+", ""))


def clean_ct_names(name_values: Column, domain: Column) -> Column:
    """Distinct valid hosts at or under ``domain`` from certificate names.

    A name is kept when it equals the domain or ends with '.' + domain; the
    domain is compared as given, not lower-cased.
    """
    suffix = F.concat(F.lit("."), domain)
    kept = F.filter(
        ct_names(name_values),
        lambda n: ((n == domain) | n.endswith(suffix)) & is_valid_hostname(n),
    )
    return F.array_distinct(kept)


def parent_domains(host: Column, most: int) -> Column:
    """A host and the domains above it that have up to ``most`` labels.

    The bound keeps names of tens of thousands of labels from growing to their
    square.
    """
    labels = F.split(host, r"\.", -1)
    counts = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(most)))
    return F.transform(counts, lambda n: F.array_join(F.slice(labels, -n, n), "."))
