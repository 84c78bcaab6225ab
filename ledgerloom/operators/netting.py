"""NFT netting: a signed count per holder, collection and id.

Each id received adds one and each id sent subtracts one. Positive ids are held
(``deposit``), negative ones were sent but never received (``debit``). Counting
is associative, so the result does not depend on partitioning or order; the
stored state keeps the count so that a later update can cancel it exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.ids import join_ids

KEY = ("address", "token_address")


def net_ids(legs: DataFrame) -> DataFrame:
    """(address, token_address, token_id, net) from (address, token_address, token_id, sign)."""
    return legs.groupBy(*KEY, "token_id").agg(F.sum("sign").cast("long").alias("net"))


# Ids are grouped by their first characters before a key's lists are joined. The
# order of strings is preserved under truncation, so sorting inside each prefix
# bucket and concatenating buckets in prefix order gives code-point order.
ID_PREFIX = 3


def id_lists(state: DataFrame, by: tuple[str, ...] = (), sides: tuple[str, ...] = ("deposit", "debit")) -> DataFrame:
    """Published form: one row per key (and ``by`` columns) with sorted, space-joined
    ``deposit`` and ``debit``; keys whose ids all cancel keep '' and ''. ``sides``
    may name just one of the two lists.

    A key that holds very many ids (a mint address, a collection's treasury) is
    not sorted in one task: the ids are first joined per (key, id prefix), each
    bucket in its own group, and the key's row then concatenates the already
    sorted bucket texts in prefix order. Only the output text itself is gathered
    per key.
    """
    keys = (*by, *KEY)
    listed = {"deposit": F.when(F.col("net") > 0, F.col("token_id")), "debit": F.when(F.col("net") < 0, F.col("token_id"))}
    bucket = F.coalesce(F.substring("token_id", 1, ID_PREFIX), F.lit(""))
    per_bucket = state.groupBy(*keys, bucket.alias("_bucket")).agg(
        *[join_ids(F.collect_list(listed[side])).alias(side) for side in sides])
    pieces = F.array_sort(F.collect_list(F.struct("_bucket", *sides)))

    def joined(field: str):
        texts = F.transform(pieces, lambda p: p[field])
        return F.array_join(F.filter(texts, lambda t: t != ""), " ")

    return per_bucket.groupBy(*keys).agg(*[joined(side).alias(side) for side in sides])
