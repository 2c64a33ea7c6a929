"""Which certificates matter: those of malicious times, and the last of each host."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctiflow.functions.text import strip_unicode
from ctiflow.operators.temporal import overlaps


def malicious_certificates(certificates: DataFrame, periods: DataFrame) -> DataFrame:
    """Certificates that were valid while their domain was rated malicious.

    ``certificates`` are those of watched domains' searches; ``periods`` are indicators.
    ``periods`` counts the domain's periods that a certificate overlaps, and
    ``first_overlap_at`` is when the first overlap begins.
    """
    columns = ["domain", "certificate_id", "not_before", "not_after"]
    issued = certificates.select(*columns).dropna().distinct()
    bad = periods.select("domain", "valid_from", "valid_until")
    met = overlaps(issued, bad, "domain", ("not_before", "valid_from"), ("not_after", "valid_until"))
    return met.groupBy(*columns).agg(
        F.count(F.lit(1)).alias("periods"),
        F.greatest("not_before", F.min("valid_from")).alias("first_overlap_at"),
    )


def certificate_expiry(hosts: DataFrame, certificates: DataFrame) -> DataFrame:
    """When the last certificate that covers each host runs out.

    A certificate covers the hosts it names, and a wildcard those one label below it.
    ``hosts`` has distinct ``hostname``s; those that nothing covers get nulls.
    """
    # A name comes back in many certificates, of which the last counts.
    last = (
        certificates.where("certificate_id IS NOT NULL AND not_after IS NOT NULL")
        .select(
            F.struct("not_after", "certificate_id").alias("last"),
            F.explode(F.split("name_value", "\n", -1)).alias("part"),
        )
        .groupBy(F.lower(strip_unicode(F.col("part"))).alias("name"))
        .agg(F.max("last").alias("last"))
    )
    wildcard = F.concat(F.lit("*."), F.expr("substring(hostname, locate('.', hostname) + 1)"))
    asked = hosts.select("hostname", F.explode(F.array("hostname", wildcard)).alias("name"))
    covering = asked.join(last, "name").groupBy("hostname").agg(F.max("last").alias("last"))
    return hosts.join(covering, "hostname", "left").select(
        "hostname", F.col("last.not_after").alias("valid_until"), F.col("last.certificate_id").alias("certificate_id")
    )
