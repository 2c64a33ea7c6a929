"""Record identity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def content_hash(source_name: Column, external_id: Column, title: Column, url: Column) -> Column:
    """Lower-case hex SHA-256 of 'source_name|basis'.

    The basis is external_id when it is neither NULL nor empty, else
    'title|url' with a NULL url read as ''.  The same item from two sources
    therefore has two identities.
    """
    basis = F.when(external_id.isNotNull() & (external_id != ""), external_id).otherwise(
        F.concat(F.coalesce(title, F.lit("")), F.lit("|"), F.coalesce(url, F.lit("")))
    )
    return F.sha2(F.concat(source_name, F.lit("|"), basis), 256)
