"""Group securities into families: the share classes and successors of one company."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.components import connected_components
from tickloom.operators.joins import lookup_join
from tickloom.session import materialize

_ISSUER_LENGTH = 6


def families(names_df: DataFrame) -> DataFrame:
    """Return each security's ``family``, identified by its minimum permno, and the ``family_size``.

    A family is a connected component of securities linked by shared issuer codes. Each security is linked only
    to its issuer's minimum permno, so the edge count grows linearly rather than quadratically with issuer size.
    """
    cusip_prefix = F.substring("ncusip", 1, _ISSUER_LENGTH)
    issuer = F.when(
        (F.length(cusip_prefix) == _ISSUER_LENGTH) & ~cusip_prefix.contains(" "),
        cusip_prefix,
    )
    securities_df = materialize(
        names_df.select("permno", issuer.alias("issuer")).distinct(), "issuers"
    )
    row_count = securities_df.count()

    with_issuer_df = securities_df.filter(F.isnotnull("issuer"))
    min_permno_df = with_issuer_df.groupBy("issuer").agg(F.min("permno").alias("first"))
    components_df = connected_components(
        lookup_join(with_issuer_df, min_permno_df, "issuer", row_count).select(
            "permno", "first"
        )
    )

    singletons_df = securities_df.select("permno", F.col("permno").alias("family"))
    members_df = materialize(
        singletons_df.union(components_df)
        .groupBy("permno")
        .agg(F.min("family").alias("family")),
        "families",
    )
    sizes_df = members_df.groupBy("family").agg(F.count("*").alias("family_size"))
    return lookup_join(members_df, sizes_df, "family", row_count).select(
        "permno", "family", "family_size"
    )
